"""Sparse word count vectors for documents over a shared vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.operators.joins import lookup
from tidyloom.operators.series import Series
from tidyloom.runtime import materialize


def index_vocabulary(counts: DataFrame) -> DataFrame:
    """Assign each distinct ``word`` a 0-based ``word_index`` in code point order, without a global window."""
    words = materialize(counts.select("word").distinct(), "words")
    indexed_df = Series(["word"]).split(words).fill(words, position="word_index")
    return indexed_df.withColumn("word_index", F.col("word_index").cast("int"))


def count_vectors(
    docs: DataFrame, counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Build one sparse vector per document, stored as ascending ``word_indexes`` and their ``word_counts``."""
    entries = (
        lookup(counts, vocabulary, ["word"])
        .filter("word_index IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("word_index", "freq"))).alias(
                "entries"
            )
        )
    )
    return (
        docs.select("doc_id")
        .join(entries, "doc_id", "left")
        .selectExpr(
            "doc_id",
            f"{vocabulary.count()} AS vocabulary_size",
            "coalesce(entries.word_index, array()) AS word_indexes",
            "coalesce(entries.freq, array()) AS word_counts",
        )
    )
