"""Divide the large files of a file table into splits: record-aligned byte ranges that any task can process.

A large file is stored either on disk at ``file_path`` or inline in ``file_bytes``. A file on disk is never read whole.
Tasks scan its ranges in parallel, without knowing yet whether a range begins inside a quoted value. A window over the
scan results resolves the quote state and produces a table of exact ranges, so only range metadata is shuffled. Inline
content is already loaded in one task, so that task splits it and the splits are then repartitioned.

Every split of a CSV file repeats the header, so decoders treat it as a small file and use one grammar for all sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import WindowSpec

from tidyloom.filesystem import open_in_task
from tidyloom.functions.columns import quote_identifiers
from tidyloom.runtime import fits_broadcast, materialize, max_partition_bytes
from tidyloom.sources.records import RecordSplitter

# These three limits bound per-task memory and do not affect results.
LARGE_FILE_BYTES = 16 << 20
SPLIT_BYTES = 4 << 20
SPLIT_CELLS = 200_000
# A longer record (excluding its line feed) is assumed to come from an unbalanced quote and makes its file unreadable.
MAX_RECORD_BYTES = 32 << 20

CONTENT_COLUMNS = ("file_bytes", "file_path", "file_size")
_SPLIT_SCHEMA = "part long, file_bytes binary, split_error string"
_PARSE_STATES_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "ends_inside": pa.bool_()})
)
_MAX_TASKS = 200_000


def with_locations(files: DataFrame) -> DataFrame:
    """Add ``file_size`` and ``file_path`` if missing, as they may be when all content is stored inline."""
    defaults = {
        "file_size": F.length("file_bytes").cast("long"),
        "file_path": F.lit(None).cast("string"),
    }
    return files.withColumns(
        {name: value for name, value in defaults.items() if name not in files.columns}
    )


def separate_by_size(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the files of up to ``LARGE_FILE_BYTES`` and the materialized larger files (None if there are none)."""
    located_files = with_locations(files)
    is_large = F.col("file_size") > LARGE_FILE_BYTES
    if located_files.where(is_large).isEmpty():
        return files, None
    small_files = located_files.where(~is_large | F.isnull("file_size")).select(
        *quote_identifiers(files.columns)
    )
    return small_files, materialize(located_files.where(is_large), "large_files")


def _flat_map_rows(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the columns after the ``about`` struct, prefixing each result with that struct's fields.

    Results are yielded one at a time, so a task holds a single split in memory however many it produces.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                for values in func(*[column[i] for column in batch.columns[1:]]):
                    arrays = [
                        pa.array([value], field.type)
                        for value, field in zip(values, arrow_schema)
                    ]
                    yield pa.record_batch(
                        [batch["about"].take([i]), *arrays],
                        ["about", *arrow_schema.names],
                    )

    return rows.mapInArrow(
        flat_map_batches, StructType([rows.schema["about"], *result_schema])
    ).select("about.*", *result_schema.names)


def _select_with_metadata(files: DataFrame, *columns: Column | str) -> DataFrame:
    return files.select(
        F.struct(*quote_identifiers(files.drop(*CONTENT_COLUMNS).columns)).alias(
            "about"
        ),
        *columns,
    )


def _compute_num_tasks(files: DataFrame) -> int:
    spark = files.sparkSession
    n_bytes = files.agg(F.sum("file_size")).first()[0] or 0
    return min(
        max(
            n_bytes // max_partition_bytes(spark), spark.sparkContext.defaultParallelism
        ),
        _MAX_TASKS,
    )


def map_files(
    files: DataFrame, func: Callable[..., Iterable[tuple]], schema: str, *args: Column
) -> DataFrame:
    """Flat-map ``func`` over each file's ``args``, prefixing each result with the file's non-content columns."""
    aliased_args = [arg.alias(f"argument_{i}") for i, arg in enumerate(args)]
    return _flat_map_rows(
        _select_with_metadata(files, *aliased_args),
        lambda *values: func(*[value.as_py() for value in values]),
        schema,
    )


def repartition_by_file_size(parts: DataFrame, files: DataFrame) -> DataFrame:
    """Redistribute parts produced by single tasks, with a partition count based on the total size of ``files``."""
    return parts.repartition(_compute_num_tasks(files), "file_id", "part")


def with_quote_state(
    chunks: DataFrame, end_states: Column, window: WindowSpec
) -> DataFrame:
    """Flag whether consecutive file chunks begin and end in a quoted value (0/1 ``begins_inside``, ``ends_inside``).

    ``end_states`` gives whether a chunk ends inside quotes for each initial state: outside, then inside. A chunk
    therefore either resets the state to a fixed value, preserves it, or flips it. The state after any chunk is
    derived from the last reset and the number of flips since.
    """
    if_outside, if_inside = (end_states[state].cast("int") for state in (0, 1))
    last_reset = F.last(
        F.when(if_outside == if_inside, if_outside + F.col("flips")), ignorenulls=True
    ).over(window)
    return (
        chunks.withColumn("flips", F.count_if(if_outside > if_inside).over(window))
        .withColumn(
            "ends_inside",
            ((F.coalesce(last_reset, F.lit(0)) + F.col("flips")) % 2).cast("int"),
        )
        .withColumn("begins_inside", F.lag("ends_inside", 1, 0).over(window))
        .drop("flips")
    )


def _split_offsets(files: DataFrame, n_tasks: int) -> DataFrame:
    offset = F.expr(f"explode(sequence(0L, file_size - 1, {SPLIT_BYTES}L))")
    return (
        _select_with_metadata(files, "file_id", "file_path", "file_size")
        .withColumn("offset", offset)
        .repartition(n_tasks)
    )


def _record_ranges(
    files: DataFrame, splitter: RecordSplitter, n_tasks: int
) -> DataFrame:
    """Compute each on-disk split's ``part``, ``start`` and ``end``, and the start of its file's ``first`` split."""

    @F.arrow_udf("array<struct<start: long, ends_inside: boolean>>")
    def scan_chunks(paths: pa.Array, offsets: pa.Array) -> pa.Array:
        def scan_chunk(path: str, offset: int) -> list[tuple]:
            with open_in_task(path) as file:
                return splitter.survey(file, offset)

        return pa.array(
            map(scan_chunk, paths.to_pylist(), offsets.to_pylist()), _PARSE_STATES_TYPE
        )

    offset_window = Window.partitionBy("file_id").orderBy("offset")
    file_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scanned_chunks = _split_offsets(files, n_tasks).withColumn(
        "readings", scan_chunks("file_path", "offset")
    )
    return (
        with_quote_state(scanned_chunks, F.col("readings.ends_inside"), offset_window)
        .withColumn("start", F.get("readings", "begins_inside")["start"])
        .withColumn("first", F.coalesce(F.min("start").over(file_window), "file_size"))
        .where("start IS NOT NULL OR offset = 0 AND first = file_size")
        .withColumn("start", F.coalesce("start", "first"))
        .withColumn("end", F.coalesce(F.lead("start").over(offset_window), "file_size"))
        .withColumn("part", F.row_number().over(offset_window) - 1)
    )


def split_files(large_files: DataFrame, *, is_csv: bool) -> DataFrame:
    """Split the large files from ``separate_by_size`` into one row per zero-based ``part``.

    Each part's ``file_bytes`` can be decoded independently. A part with a record longer than ``MAX_RECORD_BYTES``
    has a ``split_error`` instead.
    """
    splitter = RecordSplitter(is_csv, SPLIT_BYTES, MAX_RECORD_BYTES)
    is_on_disk = F.isnull("file_bytes")
    n_tasks = _compute_num_tasks(large_files)

    def read_range(
        path: pa.Scalar, part: pa.Scalar, *bounds: pa.Scalar
    ) -> Iterator[tuple]:
        with open_in_task(path.as_py()) as file:
            yield part.as_py(), *splitter.read(
                file, *[bound.as_py() for bound in bounds]
            )

    def split_inline_content(content: pa.Scalar) -> Iterator[tuple]:
        file = pa.BufferReader(content.as_buffer())
        ranges = splitter.ranges(file)
        return (
            (part, *splitter.read(file, ranges[0][0], *bounds))
            for part, bounds in enumerate(ranges)
        )

    ranges = _record_ranges(
        large_files.where(is_on_disk), splitter, n_tasks
    ).repartition(n_tasks)
    disk_splits = _flat_map_rows(
        ranges.select("about", "file_path", "part", "first", "start", "end"),
        read_range,
        _SPLIT_SCHEMA,
    )
    inline_splits = _flat_map_rows(
        _select_with_metadata(large_files.where(~is_on_disk), "file_bytes"),
        split_inline_content,
        _SPLIT_SCHEMA,
    )
    return disk_splits.union(inline_splits.repartition(n_tasks, "file_id", "part"))


def read_raw_chunks(files: DataFrame) -> DataFrame:
    """Read the raw bytes of the files at ``file_path``, returning one row of ``file_bytes`` per ``offset``."""
    chunk_size = SPLIT_BYTES

    def read_chunk(path: pa.Scalar, offset: pa.Scalar) -> Iterator[tuple]:
        with open_in_task(path.as_py()) as file:
            yield offset.as_py(), file.read_at(chunk_size, offset.as_py())

    offsets = _split_offsets(files, _compute_num_tasks(files))
    return _flat_map_rows(
        offsets.select("about", "file_path", "offset"),
        read_chunk,
        "offset long, file_bytes binary",
    )


def with_file_totals(splits: DataFrame) -> DataFrame:
    """Replace each stored split's ``n_rows`` and ``error`` with file-level values; add ``rows_before``, ``n_parts``.

    If any split of a file has an error, only part 0 of that file is kept.
    """
    part_window = Window.partitionBy("file_id").orderBy("part")
    file_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = splits.select(
        "file_id",
        "part",
        F.first("error", ignorenulls=True).over(file_window).alias("error"),
        (F.sum("n_rows").over(part_window) - F.col("n_rows")).alias("rows_before"),
        F.sum("n_rows").over(file_window).alias("n_rows"),
        F.count("*").over(file_window).alias("n_parts"),
    )
    filtered_totals = materialize(totals.where("error IS NULL OR part = 0"), "totals")
    return splits.drop("error", "n_rows").join(filtered_totals, ["file_id", "part"])


def join_to_parts(
    parts: DataFrame, metadata: DataFrame, keys: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Left-join ``metadata``, which has one row per key and an ``n_parts`` column, to every ``part`` of that key.

    Parts are few but large, and joining on the keys alone would shuffle a whole file into one task. Metadata that is
    too large to broadcast is therefore replicated for each part, and ``part`` is added to the join key.
    """
    metadata = materialize(metadata, "facts")
    if fits_broadcast(metadata):
        return parts.join(F.broadcast(metadata.drop("n_parts")), list(keys), "left")
    replicated = metadata.withColumn(
        "part", F.expr("explode(sequence(0L, n_parts - 1))")
    ).drop("n_parts")
    return parts.join(replicated, [*keys, "part"], "left")
