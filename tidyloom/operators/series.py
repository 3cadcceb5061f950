"""Ordered operations on series of any length: row positions, forward fill and interpolation.

Partitioning a window by entity would put a long series into one task. Instead, long series are split into chunks at
boundaries (cuts) sampled from the sort key. Windows run within chunks, and a summary with one row per chunk propagates
row counts and the nearest non-null values across boundaries. Boundaries affect only performance, never the result.
If they can be placed on rows without missing values, filling skips the summary and needs one scan and one shuffle.

A filled table can retain each row's chunk ID and position. Values that become missing later can then be filled from
the adjacent rows alone, without sorting the whole table again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import WindowSpec

from tidyloom.functions.columns import (
    MICROSECOND_FORMATS,
    column,
    known_sql,
    number_sql,
    quote_identifier,
    quote_identifiers,
)
from tidyloom.functions.rules import interpolate_linear
from tidyloom.operators.joins import null_safe_join
from tidyloom.runtime import repartition_by_cell_count, rows_per_task

MIN_CHUNK_ROWS = 500
MAX_CHUNK_ROWS = 1_000_000
# Caps the sample size, the boundaries in the query plan and the summary's rows; beyond it, chunks grow and spill.
MAX_CHUNKS = 32_768
# Each summary cell holds a position and a value in about 32 bytes.
MAX_BROADCAST_CELLS = 1_000_000
# Below this many rows per chunk, scheduling overhead outweighs the extra parallelism.
_MIN_ROWS_TO_CHUNK = 50_000
_SAMPLES_PER_CHUNK = 16
# Whole chunks are hash-partitioned, so a task stays near its target size only if it fits several.
_CHUNKS_PER_TASK = 2
# Output columns for each row's chunk ID and position within the chunk, mapped to their internal names.
LAYOUT_COLUMNS = {"_series_chunk": "_chunk", "_series_at": "_at"}


@dataclass(frozen=True)
class Series:
    """How rows form series: one per value of ``entity``, ascending by ``order`` with missing values last.

    The order columns must tell any two rows of a series apart, so they usually end with a row key.
    """

    order: Sequence[str]
    entity: Sequence[str] = ()

    def order_key(self, df: DataFrame) -> Column:
        """Return a struct sort key that orders the rows within a series."""
        values = [known_sql(df.schema[name]) for name in self.order]
        fields = [
            f"{value} IS NULL AS missing_{i}, {value} AS value_{i}"
            for i, value in enumerate(values)
        ]
        return F.expr(f"struct({', '.join(fields)})")

    def entity_sql(self) -> str:
        fields = [
            f"{quote_identifier(name)} AS value_{i}"
            for i, name in enumerate(self.entity)
        ]
        return f"struct({', '.join(fields) or '0 AS whole'})"

    def full_key(self, df: DataFrame) -> Column:
        return F.struct(
            F.expr(self.entity_sql()).alias("entity"), self.order_key(df).alias("place")
        )

    def split(
        self, df: DataFrame, n_rows: int | None = None, complete_in: Sequence[str] = ()
    ) -> ChunkedSeries:
        """Choose chunk boundaries for the long series in ``df``, reusable for any table with the same rows.

        Boundaries are placed on rows with no missing values in ``complete_in``, unless such rows are so rare that a
        chunk would exceed about three times its target size. Use ``ChunkedSeries.for_any_values`` for a table with
        additional missing values in those columns.
        """
        n_rows = df.count() if n_rows is None else n_rows
        target_rows = max(
            n_rows / (4 * df.sparkSession.sparkContext.defaultParallelism),
            _MIN_ROWS_TO_CHUNK,
        )
        max_rows = min(rows_per_task(df) / _CHUNKS_PER_TASK, MAX_CHUNK_ROWS)
        chunk_rows = math.ceil(
            max(
                min(target_rows, n_rows / 5, max_rows),
                MIN_CHUNK_ROWS,
                n_rows / MAX_CHUNKS,
            )
        )
        if n_rows <= chunk_rows:
            return ChunkedSeries(self, n_rows)
        keys_df = df.select(
            self.full_key(df).alias("key"),
            _is_complete(df, complete_in).alias("is_complete"),
        )
        cuts_type = ArrayType(keys_df.schema["key"].dataType)
        # Every 16th sampled key ends a segment, provided the previous 15 keys belong to the same series.
        last_index = _SAMPLES_PER_CHUNK - 1
        is_segment_end = f"at % {_SAMPLES_PER_CHUNK} = {last_index} AND one.key.entity = get(sample, at - {last_index}).key.entity"
        segment_sql = f"if({is_segment_end}, slice(sample, at - {last_index} + 1, {_SAMPLES_PER_CHUNK}), NULL)"
        last_complete_key = (
            "try_element_at(filter(stretch, one -> one.is_complete), -1).key"
        )
        is_dense = F.expr(
            "size(filter(found, (key, at) -> at > 0 AND key IS NULL AND get(found, at - 1) IS NULL)) = 0"
        )
        # Boundaries are embedded in the plan as JSON. One altered by the round trip would no longer match its row.
        is_lossless = F.from_json(
            F.to_json("found", MICROSECOND_FORMATS), cuts_type, MICROSECOND_FORMATS
        ) == F.col("found")
        [(cuts_json, entity_hashes, on_complete_rows)] = (
            keys_df.sample(fraction=min(1.0, _SAMPLES_PER_CHUNK / chunk_rows), seed=0)
            .agg(
                F.sort_array(F.collect_list(F.struct("key", "is_complete"))).alias(
                    "sample"
                )
            )
            .selectExpr(
                f"array_compact(transform(sample, (one, at) -> {segment_sql})) AS stretches"
            )
            .selectExpr(
                "stretches",
                f"transform(stretches, stretch -> {last_complete_key}) AS found",
            )
            .withColumn("fits", F.coalesce(is_dense & is_lossless, F.lit(False)))
            .selectExpr(
                "fits",
                f"if(fits, array_compact(found), transform(stretches, own -> own[{last_index}].key)) AS cuts",
            )
            .selectExpr(
                "fits",
                "filter(cuts, (cut, at) -> NOT cut <=> get(cuts, at - 1)) AS cuts",
            )
            .selectExpr("*", "transform(cuts, cut -> xxhash64(cut.entity)) AS hashes")
            .select(F.to_json("cuts", MICROSECOND_FORMATS), "hashes", "fits")
            .collect()
        )
        cuts = F.from_json(F.lit(cuts_json), cuts_type, MICROSECOND_FORMATS)
        return ChunkedSeries(
            self, n_rows, cuts, entity_hashes, complete_in if on_complete_rows else ()
        )


def _is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.expr(
        " AND ".join(f"{known_sql(df.schema[name])} IS NOT NULL" for name in columns)
        or "true"
    )


def _last_before(point: str, window: WindowSpec) -> Column:
    return F.expr(f"last({point}, true)").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def has_missing(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{number_sql(name)} IS NULL" for name in columns))


def _keep_gaps_and_neighbors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop complete rows whose two neighbors in the batch are also complete and adjacent to them in the same chunk."""
    for batch in filter(len, batches):
        chunk_hashes, positions, is_complete = (
            batch[name].to_numpy(False)
            for name in ("_run", "_series_at", "_is_complete")
        )
        is_complete_pair = (
            (chunk_hashes[1:] == chunk_hashes[:-1])
            & (np.diff(positions) == 1)
            & is_complete[1:]
            & is_complete[:-1]
        )
        yield batch.filter(
            ~(np.r_[False, is_complete_pair] & np.r_[is_complete_pair, False])
        )


def _is_arrow_compatible(schema: StructType) -> bool:
    try:
        to_arrow_schema(schema)
    except TypeError:
        return False
    return True


@dataclass(frozen=True, eq=False)
class ChunkedSeries:
    """Series with their chunk boundaries (``cuts``, a sorted array of keys) and the entity hash of each boundary.

    Every boundary is on a row with no missing values in the ``complete_in`` columns.
    """

    series: Series
    n_rows: int
    cuts: Column | None = None
    cut_entities: Sequence[int] = ()
    complete_in: Sequence[str] = ()

    def for_any_values(self) -> ChunkedSeries:
        """Return a copy with the same boundaries that no longer assumes the boundary rows are complete."""
        return replace(self, complete_in=())

    def _is_cut(self) -> Column:
        hashes = ", ".join(f"{entity_hash}L" for entity_hash in set(self.cut_entities))
        return F.expr(
            f"xxhash64({self.series.entity_sql()}) IN ({hashes})" if hashes else "false"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_chunk``: the number of boundaries up to the row, found by binary search, or 0 in an unsplit series."""
        chunk = F.col("_chunk")
        chunked_df = df.withColumns(
            {
                "_chunk": F.lit(0),
                "_key": F.when(self._is_cut(), self.series.full_key(df)),
            }
        )
        for bit in reversed(range(len(self.cut_entities).bit_length())):
            reaches_boundary = F.get(self.cuts, chunk + (2**bit - 1)) <= F.col("_key")
            chunked_df = chunked_df.withColumn(
                "_chunk", F.when(reaches_boundary, chunk + 2**bit).otherwise(chunk)
            )
        return chunked_df.drop("_key")

    def _by_chunk(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Repartition to limit how many chunks each task sorts; chunking alone only limits window partition size."""
        # Without boundaries the chunk ID is a constant, which Catalyst drops from window keys but not repartition keys.
        keys = [
            *quote_identifiers(self.series.entity),
            *(["_chunk"] if self.cut_entities else []),
        ]
        return (
            repartition_by_cell_count(df, keys, n_rows * len(df.columns))
            if keys
            else df
        )

    def fill(
        self,
        df: DataFrame,
        *,
        interpolate: Sequence[str] = (),
        carry_forward: Sequence[str] = (),
        position: str | None = None,
        keep_layout: bool = False,
    ) -> DataFrame:
        """Fill missing values along each series, using a single sort for all columns.

        Args:
            interpolate: numeric columns to interpolate linearly by row position; both ends take the nearest value.
            carry_forward: columns to forward-fill; leading missing values stay missing.
            position: name of a column to add with each row's zero-based position in its series.
            keep_layout: whether to add ``LAYOUT_COLUMNS`` for a later ``refill``.
        """
        sort_order = [
            F.expr(known_sql(df.schema[name])).asc_nulls_last()
            for name in self.series.order
        ]
        chunked_df = self.assign(df).withColumn("_is_copy", F.lit(False))
        self_contained = position is None and {*interpolate, *carry_forward} <= set(
            self.complete_in
        )
        if self_contained and self.cut_entities:
            # Each boundary row is complete and starts a chunk. For interpolation, a copy of it ends the previous chunk.
            is_complete = _is_complete(df, [*interpolate, *carry_forward])
            # Windows share a sort only when ordered by columns, not by equivalent expressions.
            chunked_df = chunked_df.withColumn("_has_no_gap", is_complete)
            sort_order.append(F.desc("_has_no_gap"))
            if interpolate:
                is_boundary = is_complete & (
                    F.get(self.cuts, F.col("_chunk") - 1) == self.series.full_key(df)
                )
                is_copy = F.explode(
                    F.when(is_boundary, F.lit([False, True])).otherwise(F.lit([False]))
                )
                chunked_df = chunked_df.withColumn("_is_copy", is_copy).withColumn(
                    "_chunk", F.expr("_chunk - int(_is_copy)")
                )
        window = Window.partitionBy(
            *quote_identifiers(self.series.entity), "_chunk"
        ).orderBy(*sort_order)
        indexed_df = self._by_chunk(chunked_df, self.n_rows).withColumn(
            "_at", F.row_number().over(window).cast("long") - 1
        )
        if keep_layout:
            indexed_df = indexed_df.withColumns(
                {output: F.col(internal) for output, internal in LAYOUT_COLUMNS.items()}
            )
        filled_df = self._fill(
            indexed_df,
            window,
            interpolate,
            carry_forward,
            position,
            across_cuts=not self_contained,
        )
        return filled_df.where("NOT _is_copy").drop("_is_copy", "_has_no_gap")

    def around_gaps(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select the rows with missing values in ``columns``, plus the context rows that ``refill`` needs.

        ``df`` must include ``LAYOUT_COLUMNS``. Context rows are those next to an incomplete row or at either end of a
        chunk, and are selected in one pass without a shuffle. Few are kept if the table is still in its stored order;
        any other order keeps extra rows but never drops a required one. A column type that Arrow does not support
        requires a second scan.
        """
        required_columns = [*self.series.entity, *LAYOUT_COLUMNS, *columns]
        is_incomplete = has_missing(columns)
        passthrough_columns = (
            [name for name in df.columns if name not in required_columns]
            if _is_arrow_compatible(df.schema)
            else []
        )
        # A struct lets dotted column names pass through Python. Passthrough columns are set to null on complete rows.
        fields = [
            *quote_identifiers(required_columns),
            *[
                F.when(is_incomplete, column(name)).alias(name)
                for name in passthrough_columns
            ],
        ]
        packed_df = df.select(
            F.struct(*fields).alias("row"),
            F.expr(f"xxhash64({self.series.entity_sql()}, _series_chunk) AS _run"),
            "_series_at",
            (~is_incomplete).alias("_is_complete"),
        )
        filtered_df = packed_df.mapInArrow(
            _keep_gaps_and_neighbors, packed_df.schema
        ).select("row.*", "_is_complete")
        if passthrough_columns:
            return filtered_df
        incomplete_df = df.where(is_incomplete).withColumn("_is_complete", F.lit(False))
        return filtered_df.where("_is_complete").unionByName(
            incomplete_df, allowMissingColumns=True
        )

    def refill(
        self, gaps_df: DataFrame, columns: Sequence[str], n_rows: int = 0
    ) -> DataFrame:
        """Return the incomplete rows from ``around_gaps``, interpolated exactly as ``fill`` would on the whole table.

        If given, ``n_rows`` is the row count of ``gaps_df`` and determines the number of partitions.
        """
        window = Window.partitionBy(
            *quote_identifiers(self.series.entity), "_chunk"
        ).orderBy("_at")
        indexed_df = self._by_chunk(
            gaps_df.withColumns(
                {internal: F.col(output) for output, internal in LAYOUT_COLUMNS.items()}
            ),
            n_rows,
        )
        return (
            self._fill(indexed_df, window, columns)
            .where("NOT _is_complete")
            .drop("_is_complete")
        )

    def _fill(
        self,
        indexed_df: DataFrame,
        window: WindowSpec,
        interpolate: Sequence[str],
        carry_forward: Sequence[str] = (),
        position: str | None = None,
        across_cuts: bool = True,
    ) -> DataFrame:
        values = {name: number_sql(name) for name in interpolate}
        values.update(
            {name: known_sql(indexed_df.schema[name]) for name in carry_forward}
        )
        points = [
            f"if({value} IS NULL, NULL, struct(_at AS at, {value} AS value))"
            for value in values.values()
        ]
        before = {f"_before_{i}": point for i, point in enumerate(points)}
        after = {
            f"_after_{i}": point for i, point in enumerate(points[: len(interpolate)])
        }

        # Use lead, because an unbounded following window frame would take quadratic time.
        neighbors_df = indexed_df.withColumns(
            {name: _last_before(point, window) for name, point in before.items()}
            | {
                name: F.expr(f"lead({point}) IGNORE NULLS").over(window)
                for name, point in after.items()
            }
        )
        nearest, row_position = {name: F.col(name) for name in before | after}, F.col(
            "_at"
        )
        if across_cuts and self.cut_entities:
            neighbors_df = self._with_summary(
                neighbors_df, self._across_cuts(indexed_df, before, after)
            )
            nearest = {name: F.coalesce(name, f"_far{name}") for name in nearest}
            row_position = F.expr("_at + coalesce(_offset, 0)")

        output_columns = {
            name: column(name) for name in indexed_df.drop("_chunk", "_at").columns
        }
        for i, (name, value) in enumerate(values.items()):
            prev_point = nearest[f"_before_{i}"]
            next_point = nearest.get(f"_after_{i}")
            fill_value = (
                prev_point["value"]
                if next_point is None
                else interpolate_linear(F.col("_at"), prev_point, next_point)
            )
            output_columns[name] = F.coalesce(F.expr(value), fill_value)
        if position:
            output_columns[position] = row_position
        return neighbors_df.select(
            *[expr.alias(name) for name, expr in output_columns.items()]
        )

    def running_total(
        self, df: DataFrame, value_column: str, output_column: str
    ) -> DataFrame:
        """Add ``output_column``, the inclusive cumulative sum per series of a column with no missing values."""
        keys = [*self.series.entity, "_chunk"]
        chunk_window = Window.partitionBy(*quote_identifiers(keys)).orderBy(
            self.series.order_key(df)
        )
        series_window = Window.partitionBy(
            *quote_identifiers(self.series.entity)
        ).orderBy("_chunk")
        chunked_df = self.assign(df)
        chunk_totals = (
            chunked_df.where(self._is_cut())
            .groupBy(*quote_identifiers(keys))
            .agg(F.sum(column(value_column)).alias("_total"))
        )
        offsets = chunk_totals.select(
            *quote_identifiers(keys),
            (F.sum("_total").over(series_window) - F.col("_total")).alias("_offset"),
        )
        total = F.sum(column(value_column)).over(chunk_window) + F.coalesce(
            "_offset", F.lit(0)
        )
        return (
            self._with_summary(chunked_df, offsets)
            .withColumn(output_column, total)
            .drop("_chunk", "_offset")
        )

    def _with_summary(self, df: DataFrame, summary: DataFrame) -> DataFrame:
        """Left join the per-chunk summary, which has at most two rows per boundary.

        A summary too wide to broadcast is shuffled instead; chunk sizes are bounded, so the join keys are not skewed.
        """
        if 2 * len(self.cut_entities) * len(summary.columns) <= MAX_BROADCAST_CELLS:
            summary = F.broadcast(summary)
        return null_safe_join(df, summary, [*self.series.entity, "_chunk"], "left")

    def _across_cuts(
        self, indexed_df: DataFrame, before: dict[str, str], after: dict[str, str]
    ) -> DataFrame:
        """For each chunk of a split series, return its row offset and the nearest non-null points in other chunks."""

        def shift_point(point: str, offset: str) -> str:
            return f"if({point} IS NULL, NULL, struct({point}.at + {offset} AS at, {point}.value AS value))"

        entity = quote_identifiers(self.series.entity)
        agg_exprs = [
            f"max(xxhash64({self.series.entity_sql()})) AS _series",
            "max(_at) + 1 AS _size",
            *[f"max({point}) AS {name}" for name, point in before.items()],
            *[f"min({point}) AS {name}" for name, point in after.items()],
        ]
        chunk_stats = (
            indexed_df.where(self._is_cut())
            .groupBy(*entity, "_chunk")
            .agg(*map(F.expr, agg_exprs))
        )
        asc_window, desc_window = (
            Window.partitionBy(*entity, "_series").orderBy(direction("_chunk"))
            for direction in (F.asc, F.desc)
        )
        windows = dict.fromkeys(before, asc_window) | dict.fromkeys(after, desc_window)
        return (
            chunk_stats.withColumn(
                "_offset", F.sum("_size").over(asc_window) - F.col("_size")
            )
            .withColumns(
                {
                    name: _last_before(shift_point(name, "_offset"), window)
                    for name, window in windows.items()
                }
            )
            .selectExpr(
                *entity,
                "_chunk",
                "_offset",
                *[f"{shift_point(name, '-_offset')} AS _far{name}" for name in windows],
            )
        )
