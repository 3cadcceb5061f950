"""Classify files as they arrive, and maintain running totals per day and class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyloom.operators.classify import catalog_files
from tidyloom.plans.catalog import ENTRY
from tidyloom.sources.formats import write_parquet
from tidyloom.sources.incremental import IncrementalTable, summed_by
from tidyloom.streaming.run import start_foreach_batch


def daily_totals(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table of ``n_files`` and ``n_bytes`` per ``modified_on``, ``family`` and ``kind``."""
    return IncrementalTable(
        spark, f"{output}/totals", summed_by(["modified_on", "family", "kind"])
    )


def start_file_catalog(
    files: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each batch's entries to ``catalog``, partitioned by family and kind. Batch retries are idempotent."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        classified = catalog_files(batch).select(
            *ENTRY, F.length("file_bytes").cast("long").alias("n_bytes")
        )
        entries = write_parquet(
            classified, f"{output}/catalog/batch={batch_id}", ["family", "kind"]
        )
        counts = entries.selectExpr(
            "date(modified_at) AS modified_on",
            "family",
            "kind",
            "1L AS n_files",
            "n_bytes",
        )
        daily_totals(batch.sparkSession, output).add(counts, batch_id)

    return start_foreach_batch(files, process_batch, output, interval)
