"""Synthetic documents and helpers for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row text_hash spans found score kept toxic label count component component_id n_shingles leaks shard key
    start length offset window _found draw point vector group confidence""".split()
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_COMMON_WORDS = "the of and to in a is it".split()


def words(rng: Random, count: int) -> list[str]:
    """Generate synthetic words, nearly all of them unique."""
    return ["".join(rng.choices(_SYLLABLES, k=4)) for _ in range(count)]


def prose(rng: Random, count: int) -> str:
    """Generate sentences totaling about ``count`` synthetic words, with the skewed word frequencies of real text."""

    def sample_word() -> str:
        rare_word = "".join(
            rng.choices(_SYLLABLES[: rng.randint(5, 70)], k=rng.randint(1, 3))
        )
        return rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else rare_word

    sentences = [
        [sample_word() for _ in range(rng.randint(5, 15))]
        for _ in range(max(count // 10, 1))
    ]
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with ids from 0 and extra columns that collide with the operators' column names."""
    return make_documents_df_with_ids(spark, list(enumerate(texts)))


def make_documents_df_with_ids(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
