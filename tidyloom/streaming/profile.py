"""Monitor a stream's missing-value rates and distribution per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidyloom.functions.columns import column
from tidyloom.operators import statistics
from tidyloom.session import session_setting
from tidyloom.sources.incremental import IncrementalTable, latest_by
from tidyloom.streaming.run import start_foreach_batch

_STATE_PARTITIONS = 4


def daily_profile(spark: SparkSession, output: str) -> IncrementalTable:
    """Return statistics per ``day`` and ``column_name``. A day's row count only grows, so it serves as the version."""
    return IncrementalTable(
        spark, f"{output}/profile", latest_by(["day", "column_name"], ["n_rows"])
    )


def start_daily_profile(
    stream: DataFrame,
    time_column: str,
    columns: Sequence[str],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``daily_profile`` up to date. Rows with a null time are excluded.

    The state is only one row per day and column, so no watermark is needed and late rows are never dropped.
    """
    dated = stream.withColumn("_day", column(time_column).cast("date")).filter(
        "_day IS NOT NULL"
    )
    profile = statistics.moments(dated, columns, ["_day"]).selectExpr(
        "_day AS day",
        "column_name",
        "n_rows",
        "n_rows - n AS n_missing",
        "mean",
        "stddev",
        "min_value",
        "max_value",
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # A retried batch must still be executed, because that rebuilds its streaming state.
        if not daily_profile(updates.sparkSession, output).add(updates, batch_id):
            updates.write.format("noop").mode("append").save()

    # The number of state partitions is fixed when a stream first starts, and every batch commits each of them.
    with session_setting(
        stream.sparkSession, "spark.sql.shuffle.partitions", str(_STATE_PARTITIONS)
    ):
        return start_foreach_batch(profile, process_batch, output, interval)
