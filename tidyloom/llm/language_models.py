"""Language models fitted on a whole corpus to score how predictable each text is.

``ContextTree`` is a byte-level model based on context-tree weighting (CTW). ``WordFrequencies`` is a unigram
baseline. Both lowercase ASCII letters, append an end-of-text marker to every text, and are not updated during scoring.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tidyloom.llm.byte_words import split_words
from tidyloom.llm.context_tree import (
    BRANCH_DEPTH,
    Mixture,
    compute_branch_evidence,
    log10_probabilities,
    compute_trunk_mixture,
)
from tidyloom.llm.unit_scores import (
    Splitter,
    Units,
    select_binary_texts,
    count_units,
    score_texts,
)
from tidyloom.runtime import materialize_with_count, materialize_with_metrics

# This byte never occurs in UTF-8, so it serves as both the end-of-text marker and the initial context padding.
_BOUNDARY_BYTE = b"\xff"
# An n-gram must fit in a long.
_MAX_DEPTH = 6
NGRAMS_PER_SHARD = 100_000


def _split_ngrams(texts: Sequence[bytes], depth: int) -> Units:
    data = (_BOUNDARY_BYTE * depth).join([b"", *texts, bytes(8)]).lower()
    offsets = np.cumsum([0, *[len(text) + 1 for text in texts]])
    windows = (
        np.ndarray(len(data) - depth - 8, "<i8", data, strides=1)
        & (1 << 8 * (depth + 1)) - 1
    )
    padding_indices = np.repeat(offsets[1:], depth - 1) + np.arange(
        len(texts) * (depth - 1)
    )
    return Units(pa.array(np.delete(windows, padding_indices)), offsets)


def _split_words(texts: Sequence[bytes]) -> Units:
    tokens = split_words([text + b" " + _BOUNDARY_BYTE for text in texts])
    return Units(tokens.words, tokens.bounds)


def _shard_by_branch(ngrams_df: DataFrame, n_grams: int, depth: int) -> GroupedData:
    """Group n-grams into shards by branch hash, so that no branch is split across shards.

    A branch has one row per distinct n-gram, regardless of how often its context occurs.
    """
    branch = F.shiftright("unit", 8 * (depth - BRANCH_DEPTH)) % 256**BRANCH_DEPTH
    n_shards = max(
        n_grams // NGRAMS_PER_SHARD,
        ngrams_df.sparkSession.sparkContext.defaultParallelism,
    )
    return ngrams_df.withColumn("shard", F.pmod(F.xxhash64(branch), n_shards)).groupBy(
        "shard"
    )


@dataclass(frozen=True, eq=False)
class ContextTree:
    """Fitted CTW model: the n-gram ``counts``, from which any task can rebuild a branch, and the 1 MB ``trunk``."""

    counts: DataFrame
    n_grams: int
    depth: int
    trunk: Mixture

    @property
    def split(self) -> Splitter:
        return partial(_split_ngrams, depth=self.depth)

    def rate(self, units_df: DataFrame, n_units: int) -> DataFrame:
        depth, trunk = self.depth, self.trunk

        def score_shard(shard: pa.Table) -> pa.Table:
            ngrams = shard["unit"].to_numpy()
            counts = shard["count"].to_numpy()
            is_query = counts == 0
            log_probs = log10_probabilities(ngrams, counts, depth, trunk)
            is_known = np.isin(ngrams[is_query], ngrams[~is_query], assume_unique=True)
            return pa.table(
                {
                    "unit": ngrams[is_query],
                    "log10_probability": log_probs[is_query],
                    "known": is_known,
                }
            )

        ngrams_df = self.counts.unionByName(units_df.withColumn("count", F.lit(0)))
        shards = _shard_by_branch(ngrams_df, self.n_grams + n_units, depth)
        return shards.applyInArrow(
            score_shard, "unit long, log10_probability double, known boolean"
        )


def fit_context_tree(
    docs: DataFrame, depth: int = 4, *, text_column: str = "text"
) -> ContextTree:
    """Fit a CTW model on every byte of the corpus, with contexts of up to ``depth`` bytes.

    Duplicate rows are counted each time. Each task holds whole branches of at most 256 ** (depth - 1) n-grams each.
    A model fitted on an empty corpus assigns 8 bits to every byte.
    """
    if not BRANCH_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(
            f"The depth must be from {BRANCH_DEPTH} to {_MAX_DEPTH} bytes."
        )
    ngrams_df = count_units(
        select_binary_texts(docs, text_column),
        partial(_split_ngrams, depth=depth),
        "long",
    )
    counts_df, n_grams = materialize_with_count(ngrams_df, "grams")

    def compute_shard_evidence(shard: pa.Table) -> pa.Table:
        return pa.table(
            compute_branch_evidence(
                shard["unit"].to_numpy(), shard["count"].to_numpy(), depth
            )
        )

    evidence = (
        _shard_by_branch(counts_df, n_grams, depth)
        .applyInArrow(
            compute_shard_evidence, "node long, zeros long, ones long, below double"
        )
        .groupBy("node")
        .sum("zeros", "ones", "below")
        .toArrow()
    )
    return ContextTree(
        counts_df,
        n_grams,
        depth,
        compute_trunk_mixture(*[column.to_numpy() for column in evidence.columns]),
    )


@dataclass(frozen=True, eq=False)
class WordFrequencies:
    """Unigram model with additive smoothing.

    ``counts`` covers ``n_tokens`` words and end-of-text markers. ``smoothing`` is added to every count, including
    that of the unknown word.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    smoothing: float

    @property
    def split(self) -> Splitter:
        return _split_words

    def rate(self, units_df: DataFrame, n_units: int) -> DataFrame:
        smoothed_total = self.n_tokens + self.smoothing * (self.n_distinct + 1)
        log_prob = F.log10(
            (F.coalesce("count", F.lit(0)) + self.smoothing) / smoothed_total
        )
        joined_df = units_df.join(self.counts.hint("merge"), "unit", "left")
        return joined_df.select(
            "unit",
            log_prob.alias("log10_probability"),
            F.isnotnull("count").alias("known"),
        )


def fit_word_frequencies(
    docs: DataFrame, smoothing: float = 0.1, *, text_column: str = "text"
) -> WordFrequencies:
    """Fit a unigram model on words split at ASCII whitespace. Duplicate rows are counted each time."""
    counts_df, metrics = materialize_with_metrics(
        count_units(select_binary_texts(docs, text_column), _split_words, "binary"),
        "words",
        F.sum("count").alias("tokens"),
        F.count("unit").alias("distinct"),
    )
    return WordFrequencies(
        counts_df, metrics["tokens"] or 0, metrics["distinct"], smoothing
    )


def bits_per_unit(score: Column) -> Column:
    """Return the mean code length in bits, given one model's score column from ``score_texts``."""
    return -score["log10_probability"] * math.log2(10) / score["n_units"]


def compute_code_lengths(
    docs: DataFrame,
    tree: ContextTree,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_bytes``, ``log10_probability`` and ``bits_per_byte``.

    The end-of-text marker counts as a byte, so null and empty texts have a length of one. Duplicate rows and null ids
    are scored like any other row. Empty input produces no rows.
    """
    scored_df = score_texts(
        docs, {"tree": tree}, id_column=id_column, text_column=text_column
    )
    bits_per_byte = bits_per_unit(F.col("tree")).alias("bits_per_byte")
    return scored_df.select(
        "doc_id",
        F.col("tree.n_units").alias("n_bytes"),
        "tree.log10_probability",
        bits_per_byte,
    )
