"""Sampling and deduplication of training documents, so that each group of duplicates counts only once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.llm.corpus import (
    ROW_KEY,
    ColumnBatch,
    build_list_array,
    map_texts,
    inner_join_narrow,
)
from tidyloom.llm.words import Words, combine_hashes, hash_ngrams

_PRINTS, _PRINT_WORDS = 3, 4


def _compute_fingerprints(texts: list[str], text_hashes: np.ndarray) -> ColumnBatch:
    words = Words.of(texts)
    positions, shingles = hash_ngrams(words.hashes, words.rows, _PRINT_WORDS)
    shingled_rows = np.flatnonzero(words.counts >= _PRINT_WORDS)
    shingle_offsets = np.searchsorted(positions, words.first_words[shingled_rows])
    fingerprints = np.stack(
        [combine_hashes(text_hashes, seed=seed) for seed in range(_PRINTS)], axis=1
    )
    for seed in range(_PRINTS):
        fingerprints[shingled_rows, seed] = np.minimum.reduceat(
            combine_hashes(shingles, seed=seed), shingle_offsets
        )
    return {"prints": build_list_array(fingerprints.view(np.int64))}


def get_deduplicated_keys(df: DataFrame) -> DataFrame:
    """Return the ``ROW_KEY`` of roughly one document per group of exact or near duplicates.

    ``df`` must have the standard columns. Each document gets several MinHash fingerprints of its shingles, and is
    kept only if it has the smallest ``(text_hash, doc_id)`` for every one of them.
    """
    return (
        map_texts(
            df, _compute_fingerprints, "prints array<long>", ROW_KEY, ["text_hash"]
        )
        .select(
            F.explode("prints").alias("print"),
            F.struct("text_hash", "doc_id").alias("holder"),
        )
        .groupBy("print")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder")
        .count()
        .filter(F.col("count") == _PRINTS)
        .select("holder.*")
    )


def sample_texts(df: DataFrame, sample_size: int) -> DataFrame:
    """Return ``text`` and ``text_hash`` for up to ``sample_size`` distinct texts, independent of partitioning."""
    sampled_hashes = (
        df.select("text_hash").distinct().orderBy("text_hash").limit(sample_size)
    )
    return inner_join_narrow(
        df.select("text", "text_hash"), sampled_hashes, ["text_hash"]
    ).distinct()
