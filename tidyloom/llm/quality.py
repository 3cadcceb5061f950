"""A weakly supervised text quality classifier that needs no labelled data.

1. Overlapping heuristics vote on every document, or abstain.
2. Expectation-maximisation estimates each heuristic's accuracy from their agreement over the whole corpus.
3. The posterior labels train a linear scorer on hashed text features: words, separators, word shapes and
   repetitions. The scorer replaces the heuristics' hard thresholds with a single continuous score.

Scoring takes one pass and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.llm.corpus import ColumnBatch, select_standard_columns, map_texts
from tidyloom.llm.label_model import (
    UNKNOWN,
    LabelModel,
    fit_label_model,
    encode_vote_patterns,
)
from tidyloom.llm.linear import Features, LinearScorer, fit_scorer
from tidyloom.llm.quality_heuristics import (
    HEURISTICS,
    Heuristic,
    classify_characters,
    find_repeated_words,
    vote,
)
from tidyloom.llm.sampling import sample_texts
from tidyloom.llm.words import Words, combine_hashes
from tidyloom.runtime import scratch_scope, spread

THRESHOLD = 0.5
_L2_PENALTY = 0.05
# Smoothing term added to the word count, so that one unusual word does not dominate a very short text.
_DAMPING_WORDS = 8
_REPEAT_DISTANCES = (1, 2, 3)


@dataclass(frozen=True)
class QualityModel:
    """A fitted text ``scorer`` and the ``label_model`` that holds the heuristics' estimated accuracies."""

    label_model: LabelModel
    scorer: LinearScorer


def _extract_features(texts: Sequence[str]) -> Features:
    words = Words.of(texts)
    first_classes, last_classes = (
        classify_characters(words.codes[positions])
        for positions in (words.starts, words.ends - 1)
    )
    # Include the second character after each word, unless it belongs to a word or to the next text.
    lookahead_positions = np.minimum(
        words.ends + 1, words.first_codes[words.rows + 1] - 1
    )
    separator_hashes = combine_hashes(
        words.codes[words.ends],
        words.codes[lookahead_positions] * (words.letters[lookahead_positions] == 0),
        seed=1,
    )
    shape_hashes = combine_hashes(
        first_classes, last_classes, np.minimum(words.ends - words.starts, 4), seed=2
    )
    occurrences = [
        (words.rows, hashes)
        for hashes in (words.hashes, separator_hashes, shape_hashes)
    ]
    for distance in _REPEAT_DISTANCES:
        text_indices = words.rows[find_repeated_words(words, distance)]
        occurrences.append(
            (text_indices, combine_hashes(np.full(len(text_indices), distance), seed=3))
        )
    return Features(occurrences, 1 / (words.counts + _DAMPING_WORDS))


def fit_quality(
    docs: DataFrame,
    heuristics: Sequence[Heuristic] = HEURISTICS,
    *,
    sample_size: int = 20_000,
    max_features: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a quality model to a corpus.

    Votes are counted over all documents; the scorer is trained on at most ``sample_size`` texts. It uses every feature
    associated with quality in that sample, unless ``max_features`` limits it to the most informative ones.
    """
    corpus_df = spread(select_standard_columns(docs, id_column, text_column))
    votes_df = map_texts(
        corpus_df,
        lambda texts: {"pattern": encode_vote_patterns(vote(texts, heuristics))},
        "pattern long",
    )
    heuristic_names = [heuristic.measure for heuristic in heuristics]
    label_model = fit_label_model(
        votes_df.withColumn("label", F.lit(UNKNOWN)),
        heuristic_names,
        rare_label=0,
        correlated=False,
    )

    def compute_posteriors(texts: list[str]) -> ColumnBatch:
        return {"target": label_model.posterior(vote(texts, heuristics))}

    with scratch_scope():
        training_df = map_texts(
            sample_texts(corpus_df, sample_size),
            compute_posteriors,
            "target double",
            ["text"],
        )
        return QualityModel(
            label_model,
            fit_scorer(training_df, _extract_features, max_features, _L2_PENALTY),
        )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, quality ``score`` from 0 (worst) to 1, and ``kept`` flag (score >= 0.5).

    Identical texts get the same score regardless of id. Null texts and texts with no letters or digits score 0.
    """
    corpus_df = spread(select_standard_columns(docs, id_column, text_column))
    score = F.when(
        F.col("text").rlike(r"[\p{L}\p{N}]"), model.scorer.score(F.col("text"))
    ).otherwise(0.0)
    return corpus_df.select("doc_id", score.alias("score")).withColumn(
        "kept", F.col("score") >= THRESHOLD
    )
