"""Raise alerts on a streaming series using outlier bounds fitted on its history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidyloom.operators.outliers import BOUNDS, fit_bounds, find_outlier_cells
from tidyloom.runtime import collect_to_local_table
from tidyloom.sources.formats import write_parquet
from tidyloom.streaming.run import start


def save_bounds(
    history: DataFrame, columns: Sequence[str], output: str, detector: str = "iqr"
) -> None:
    """Fit and save the outlier bounds once, so that every run of the stream uses the same ones."""
    bounds = fit_bounds(history, columns, detector).select("column_name", *BOUNDS)
    write_parquet(bounds.coalesce(1), f"{output}/bounds")


def start_outlier_alerts(
    stream: DataFrame,
    keep_columns: Sequence[str],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every cell outside the saved bounds to ``alerts`` exactly once, along with ``keep_columns``."""
    bounds = collect_to_local_table(
        stream.sparkSession.read.parquet(f"{output}/bounds")
    )
    alerts = find_outlier_cells(
        stream, bounds, [row.column_name for row in bounds.collect()], keep_columns
    ).drop("slack")
    return start(
        alerts.writeStream.format("parquet").option("path", f"{output}/alerts"),
        output,
        interval,
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/alerts")
