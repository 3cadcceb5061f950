"""Interpolate gaps in streaming panel data as readings arrive, updating earlier fills when rows arrive late.

A row may be arbitrarily late and one entity may be huge, so the history is kept in a stored table rather
than in per-entity state. It is partitioned by time period and entity hash bucket. A new row changes only
the fills between the known values on either side of it, so a batch reads just the partitions of those segments.

An index locates the segment boundaries. It lists each entity's runs of consecutive periods, so a series without long
interruptions takes one row regardless of its age.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.streaming import StreamingQuery

from tidyloom.functions.columns import column, number, quote_identifiers
from tidyloom.operators.joins import null_safe_join, lookup
from tidyloom.operators.series import Series
from tidyloom.runtime import run_concurrently, materialize, materialize_with_count
from tidyloom.sources.incremental import IncrementalTable, latest_by
from tidyloom.streaming.run import start_foreach_batch

_PARTITION_COLUMNS = ["_period", "_bucket"]
# Rows with a null time sort last in their series, so they are assigned the last period.
_LAST_PERIOD = 2**52
_INDEX_BATCHES = 4


@dataclass(frozen=True)
class LiveInterpolation:
    """Interpolate ``measure`` per ``entity``, ordered by ``time`` and ``row_key``, storing results under ``output``.

    ``period`` is in seconds, or in the units of a numeric time column; string times all share one period. ``period``
    and ``n_buckets`` set the partition granularity of the history. They do not affect the filled values, but must stay
    the same for a given ``output``.
    """

    output: str
    row_key: str
    entity: str
    time: str
    measure: str
    period: float = 7 * 86_400
    n_buckets: int = 4

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        readings = stream.select(
            *quote_identifiers([self.row_key, self.entity, self.time]),
            number(self.measure).alias("filled"),
            self._period_of(stream.schema[self.time].dataType).alias("_period"),
            F.pmod(F.xxhash64(column(self.entity)), self.n_buckets).alias("_bucket"),
        )
        return start_foreach_batch(readings, self._revise, self.output, interval)

    def read_fills(self, spark: SparkSession) -> DataFrame:
        """Return one row per missing reading, with its current estimate in ``filled``."""
        return self._fills(spark).read().drop("batch")

    def _fills(self, spark: SparkSession) -> IncrementalTable:
        return IncrementalTable(
            spark, f"{self.output}/fills", latest_by([self.row_key], ["batch"])
        )

    def _index(self, spark: SparkSession) -> IncrementalTable:
        return IncrementalTable(
            spark, f"{self.output}/index", self._join_runs, _INDEX_BATCHES
        )

    def _period_of(self, data_type: DataType) -> Column:
        """Return a period number that is non-decreasing in time, regardless of the session time zone."""
        time = column(self.time)
        if isinstance(data_type, NumericType):
            elapsed = number(self.time)
        elif isinstance(data_type, TimestampType):
            elapsed = F.unix_seconds(time)
        elif isinstance(data_type, (DateType, TimestampNTZType)):
            time_ntz = time.cast("timestamp_ntz")
            elapsed = (
                (F.unix_date(time.cast("date")) * 24.0 + F.hour(time_ntz)) * 60
                + F.minute(time_ntz)
            ) * 60
        else:
            elapsed = F.lit(0)
        return F.greatest(
            F.least(F.floor(elapsed / self.period), F.lit(_LAST_PERIOD)),
            F.lit(-_LAST_PERIOD),
        )

    def _join_runs(self, runs: DataFrame) -> DataFrame:
        """Merge adjacent or overlapping runs, and drop gap-only runs once their periods have known values.

        An entity has at most a few runs per period, regardless of its row count.
        """
        keys = [*quote_identifiers([self.entity]), "_has_known"]
        run_window = Window.partitionBy(*keys).orderBy("_first")
        max_previous_end = F.max("_last").over(
            run_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        numbered = runs.repartition(keys[0]).withColumn(
            "_is_apart", F.col("_first") > max_previous_end + 1
        )
        numbered = numbered.withColumn("_run", F.count_if("_is_apart").over(run_window))
        run_bounds = F.min("_first").alias("_first"), F.max("_last").alias("_last")
        known_until = F.expr("max(if(_has_known, _last, NULL))").over(
            Window.partitionBy(keys[0]).orderBy("_first")
        )
        merged = (
            numbered.groupBy(*keys, "_run")
            .agg(*run_bounds)
            .withColumn("_known_until", known_until)
        )
        return merged.filter("_has_known OR (_known_until >= _last) IS NOT TRUE").drop(
            "_run", "_known_until"
        )

    def _revise(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        series = Series([self.time, self.row_key], [self.entity])
        new_rows = materialize(batch, "readings")
        _, required_periods = run_concurrently(
            spark,
            lambda: self._file(new_rows, batch_id),
            lambda: self._wanted_periods(new_rows, batch_id),
        )
        segments, n_rows = materialize_with_count(
            self._stretches(required_periods, new_rows, series), "stretches"
        )
        fills = (
            series.split(segments, n_rows)
            .fill(segments, interpolate=["filled"])
            .filter("_is_gap")
            .drop("_is_gap")
        )
        self._fills(spark).add(
            fills.withColumn("batch", F.lit(batch_id).cast("long")), batch_id
        )

    def _file(self, new_rows: DataFrame, batch_id: int) -> None:
        """Write rows to the history. A retried batch overwrites only its own partitions."""
        writer = (
            new_rows.hint("rebalance", *_PARTITION_COLUMNS)
            .withColumn("_batch", F.lit(batch_id))
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{self.output}/history", "overwrite", [*_PARTITION_COLUMNS, "_batch"]
        )

    def _wanted_periods(self, new_rows: DataFrame, batch_id: int) -> DataFrame:
        """Index the new rows and return their periods, extended each way to the nearest one with a known value.

        ``_opens`` marks a period needed only as a segment's start, and ``_closes`` one needed only as a segment's end.
        """
        entity = quote_identifiers([self.entity])
        index = self._index(new_rows.sparkSession)
        updated_periods = materialize(
            new_rows.groupBy(*entity, *_PARTITION_COLUMNS).agg(
                F.expr("count(filled) > 0 AS _has_known")
            ),
            "touched",
        )
        index.add(
            updated_periods.selectExpr(
                *entity, "_has_known", "_period AS _first", "_period AS _last"
            ),
            batch_id,
        )
        period_window = Window.partitionBy(*entity, "_period")
        bounds = {
            "_since": F.expr(
                "max(if(_has_known AND _first < _period, least(_last, _period - 1), NULL))"
            ),
            "_until": F.expr(
                "min(if(_has_known AND _last > _period, greatest(_first, _period + 1), NULL))"
            ),
        }
        required_periods = (
            null_safe_join(
                updated_periods.drop("_has_known"), index.read(), [self.entity]
            )
            .withColumns(
                {name: bound.over(period_window) for name, bound in bounds.items()}
            )
            .withColumns(
                {
                    "_first": F.greatest("_first", "_since"),
                    "_last": F.least("_last", "_until"),
                }
            )
            .filter("_first <= _last")
            .withColumn("_period", F.explode(F.sequence("_first", "_last")))
            .groupBy(*entity, *_PARTITION_COLUMNS)
            .agg(
                F.expr("every(_period <=> _since) AS _opens"),
                F.expr("every(_period <=> _until) AS _closes"),
            )
        )
        return materialize(required_periods, "wanted")

    def _history(self, required_periods: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Read the partitions of the required periods (at most ``n_buckets`` each) without listing any others."""
        base_path = f"{self.output}/history"
        partitions = required_periods.select(*_PARTITION_COLUMNS).distinct().collect()
        paths = [
            f"{base_path}/_period={period}/_bucket={bucket}"
            for period, bucket in partitions
        ]
        return (
            new_rows.sparkSession.read.schema(new_rows.schema)
            .option("basePath", base_path)
            .parquet(*paths)
            if paths
            else new_rows
        )

    def _stretches(
        self, required_periods: DataFrame, new_rows: DataFrame, series: Series
    ) -> DataFrame:
        """Return the rows to re-interpolate. Segments are bounded by known values, so they are independent."""
        keys = [self.entity, "_period"]
        sort_key = series.order_key(new_rows)
        history = lookup(
            self._history(required_periods, new_rows),
            required_periods.drop("_bucket"),
            keys,
        ).filter("_opens IS NOT NULL")
        history = materialize(history, "periods")
        bounds = (
            history.filter("(_opens OR _closes) AND filled IS NOT NULL")
            .groupBy(*quote_identifiers(keys))
            .agg(
                F.max(F.when(F.col("_opens"), sort_key)).alias("_from"),
                F.min(F.when(F.col("_closes"), sort_key)).alias("_to"),
            )
        )
        is_out_of_bounds = F.coalesce(
            (sort_key < F.col("_from")) | (sort_key > F.col("_to")), F.lit(False)
        )
        segments = lookup(history, bounds, keys).filter(~is_out_of_bounds)
        return segments.select(
            *quote_identifiers(new_rows.drop(*_PARTITION_COLUMNS).columns),
            F.isnull("filled").alias("_is_gap"),
        )
