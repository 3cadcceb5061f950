"""Toxicity scoring with weak supervision.

1. Lexicons and regex patterns act as labelling functions that vote on every document. If labels are provided,
   additional lexicons are mined from them.
2. A generative label model estimates the voters' accuracies and correlations from the votes on the whole corpus.
3. A linear classifier over words and stems is trained on that model's posterior labels, and scores the texts.

Scores depend only on the text. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.columns import column
from tidyloom.llm.corpus import (
    ROW_KEY,
    ColumnBatch,
    left_join_narrow,
    select_standard_columns,
    map_texts,
    inner_join_narrow,
)
from tidyloom.llm.label_model import (
    UNKNOWN,
    LabelModel,
    fit_label_model,
    encode_vote_patterns,
)
from tidyloom.llm.linear import Features, LinearScorer, fit_scorer
from tidyloom.llm.sampling import get_deduplicated_keys, sample_texts
from tidyloom.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    Voters,
    build_fixed_lexicons,
    mine_lexicons,
    extract_terms,
)
from tidyloom.llm.words import Words
from tidyloom.runtime import materialize, scratch_scope, spread

THRESHOLD = 0.5
_L2_PENALTY = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """The ``classifier`` that scores texts, and the ``label_model`` whose accuracies and correlations explain it."""

    label_model: LabelModel
    classifier: LinearScorer


def _extract_features(texts: Sequence[str]) -> Features:
    words = Words.of(texts)
    return Features(
        [(words.rows[positions], hashes) for positions, hashes in extract_terms(words)],
        np.ones(len(texts)),
    )


def _get_labelled_texts(docs: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Return the ``text`` and ``label`` of the labelled documents, with duplicates removed."""
    if labels is None:
        return docs.select("text", F.lit(0).alias("label")).limit(0)
    doc_labels = (
        labels.select(
            "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled = materialize(inner_join_narrow(docs, doc_labels, ["doc_id"]), "labelled")
    # Duplicates are usually the minority, so joining on their keys shuffles fewer texts.
    duplicate_keys = (
        labelled.select(*ROW_KEY)
        .subtract(get_deduplicated_keys(labelled).select(*ROW_KEY))
        .withColumn("is_copy", F.lit(True))
    )
    return (
        left_join_narrow(labelled, duplicate_keys, ROW_KEY)
        .filter("is_copy IS NULL")
        .select("text", "label")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_size: int = 30_000,
    max_features: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model to a corpus.

    ``labels`` may cover any subset of the corpus and has the columns ``doc_id`` and ``toxic`` (0 or 1). Rows with a
    null label or id are ignored, and a document with conflicting labels is treated as toxic.

    Lexicons are mined from all labelled documents, and votes are counted over all documents. The classifier is
    trained on at most ``sample_size`` texts. It uses every word and stem associated with toxicity in that sample,
    or only the ``max_features`` most informative ones if set.
    """
    corpus = spread(select_standard_columns(docs, id_column, text_column))
    with scratch_scope():
        labelled = _get_labelled_texts(corpus, labels)
        voters = Voters.of(
            build_fixed_lexicons(lexicons) | mine_lexicons(labelled), patterns
        )

        def compute_vote_patterns(
            texts: list[str], known_labels: np.ndarray
        ) -> ColumnBatch:
            return {"pattern": encode_vote_patterns(voters.vote(texts, known_labels))}

        all_texts = corpus.select("text", F.lit(UNKNOWN).alias("label")).unionByName(
            labelled
        )
        votes = map_texts(
            all_texts, compute_vote_patterns, "pattern long", ["label"], ["label"]
        )
        label_model = fit_label_model(
            votes, voters.names, rare_label=1, correlated=True
        )

        def compute_posteriors(texts: list[str]) -> ColumnBatch:
            return {"target": label_model.posterior(voters.vote(texts))}

        examples = map_texts(
            sample_texts(corpus, sample_size),
            compute_posteriors,
            "target double",
            ["text"],
        )
        return ToxicityModel(
            label_model,
            fit_scorer(examples, _extract_features, max_features, _L2_PENALTY),
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document: ``doc_id``, a ``score`` in [0, 1] and a ``toxic`` flag (``score >= THRESHOLD``).

    Identical texts get the same score regardless of id. Null and empty texts score the same as any text that matches
    none of the model's features.
    """
    corpus = spread(select_standard_columns(docs, id_column, text_column))
    scored = corpus.select(
        "doc_id", model.classifier.score(F.col("text")).alias("score")
    )
    return scored.withColumn("toxic", F.col("score") >= THRESHOLD)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Filter out the rows of ``docs`` that ``score_toxicity`` flags as toxic, leaving the rest unchanged."""
    return docs.filter(model.classifier.score(column(text_column)) < THRESHOLD)
