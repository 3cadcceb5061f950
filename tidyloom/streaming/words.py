"""Update corpus word counts and inverse document frequencies as documents arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyloom.operators.text.weights import inverse_document_frequency
from tidyloom.operators.text.words import Language, extract_filtered_words
from tidyloom.sources.incremental import IncrementalTable, summed_by
from tidyloom.streaming.run import start_foreach_batch

# The empty term is a sentinel counted once per document, so the corpus size is stored in the same
# atomic write as the word counts.
_ALL_DOCUMENTS = ""


def _term_counts(spark: SparkSession, output: str) -> IncrementalTable:
    return IncrementalTable(spark, f"{output}/terms", summed_by(["term"]))


def start_document_frequency(
    docs: DataFrame, language: Language, output: str, interval: str | None = None
) -> StreamingQuery:
    """Add each batch's term counts to the stored totals, so no document is tokenized twice."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        terms = extract_filtered_words(batch, language).groupBy(
            "doc_id", F.lower("word").alias("term")
        )
        counts = terms.agg(F.count("*").alias("total_freq")).selectExpr(
            "term", "total_freq", "1L AS doc_freq"
        )
        sentinel_rows = batch.select(F.lit(_ALL_DOCUMENTS), F.lit(0), F.lit(1))
        _term_counts(batch.sparkSession, output).add(
            counts.union(sentinel_rows), batch_id
        )

    return start_foreach_batch(docs, process_batch, output, interval)


def document_frequencies(spark: SparkSession, output: str) -> DataFrame:
    """Return ``total_freq``, ``doc_freq`` and ``idf`` for every ``term`` seen so far."""
    counts = _term_counts(spark, output).read()
    n_docs = (
        counts.filter(F.col("term") == _ALL_DOCUMENTS).agg(F.sum("doc_freq")).scalar()
    )
    terms = counts.filter(F.col("term") != _ALL_DOCUMENTS)
    return terms.withColumn(
        "idf", inverse_document_frequency(F.col("doc_freq"), n_docs)
    )
