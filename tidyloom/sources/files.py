"""Load input files into a DataFrame and decode the tables and text they contain.

A file table has one row per file: ``file_id``, ``folder``, ``file_name``, ``modified_at``, ``file_bytes``
and the column names ``id_col`` and ``time_col`` declared by the sender. When read from a folder, it also has
``file_size`` and references large files by ``file_path`` instead of loading them. Small files are decoded in parallel
without a shuffle, and large files in ``splits``. An unreadable file yields an ``error`` instead of failing the job.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidyloom import filesystem
from tidyloom.functions.batches import sliced_udf
from tidyloom.functions.columns import quote_identifiers
from tidyloom.functions.files import (
    EXTENSIONS_BY_KIND,
    get_extension,
    is_decimal,
    unless_missing,
    try_decode_utf8,
)
from tidyloom.runtime import local_table, materialize, scratch_path, spread
from tidyloom.sources import splits
from tidyloom.sources.decoders import DECODERS, DECODING_ERRORS, decode, scan_document

logger = logging.getLogger(__name__)

_DECODED_SCHEMA = "error string, names array<string>, numeric array<boolean>, n_rows long, rows array<array<string>>"
_STAGING_LABEL = "tidyloom-hidden"
_DOCUMENT_EXTENSIONS = ("json", "xlsx")
# These formats are not splittable, so each file is loaded as a single value regardless of size.
_UNSPLITTABLE_EXTENSIONS = (*_DOCUMENT_EXTENSIONS, "txt", *EXTENSIONS_BY_KIND["audio"])

# A file table, or the path of a folder to read as one.
Files = DataFrame | str
# Maps each file name to its (id column, time column); "*" sets the default for unlisted files.
Roles = Mapping[str, Sequence[str | None]]


def as_file_table(
    spark: SparkSession, source: Files, roles: Roles | None = None
) -> DataFrame:
    """Return a file table unchanged, or read a folder into one using the given ``roles``."""
    if isinstance(source, str):
        return read_folder(spark, source, roles=roles)
    if roles:
        raise ValueError(
            "A file table declares its roles in id_col and time_col; give roles only with a folder."
        )
    return source


def as_file_table_with_roles(
    spark: SparkSession, source: Files, roles: Roles | None
) -> DataFrame:
    """Call ``as_file_table``, warning if a folder has no roles. For jobs that treat only files with roles as tables."""
    if isinstance(source, str) and not any(
        any(role_cols) for role_cols in (roles or {}).values()
    ):
        logger.warning(
            "No roles are given for %s, so none of its files will count as a structured table.",
            source,
        )
    return as_file_table(spark, source, roles)


def with_unique_headers(files_df: DataFrame) -> DataFrame:
    """Flag files so that every job applies ``normalize_header``, preserving columns with blank or duplicate names."""
    return files_df.withColumn("unique_headers", F.lit(True))


def readable_paths(
    spark: SparkSession, paths: Sequence[str], endings: tuple[str, ...] = ("",)
) -> tuple[list[str], dict[str, str]]:
    """Return Spark-readable glob patterns for the files, and a mapping from staged file names to original paths.

    Spark cannot read files whose names start with "_" or ".". Those with a suffix in ``endings`` are staged in
    scratch space under new names, preserving their partition folders.
    """
    patterns = [filesystem.to_glob_pattern(spark, path) for path in paths]
    original_paths = {}
    hidden_files = [
        hidden
        for pattern in patterns
        for hidden in filesystem.list_hidden_files(spark, pattern)
    ]
    if to_stage := [
        (folders, entry)
        for folders, entry in hidden_files
        if entry.name.lower().endswith(endings)
    ]:
        patterns.append(staging_dir := scratch_path(spark, _STAGING_LABEL))
        for index, (folders, entry) in enumerate(to_stage):
            original_paths[name := f"{_STAGING_LABEL}-{index}-{entry.name}"] = (
                entry.path
            )
            filesystem.copy_file(
                spark, entry.path, "/".join([staging_dir, *folders, name])
            )
    return patterns, original_paths


def scan_paths(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Load files, folders or glob patterns, adding each row's source ``file`` and split start offset (``block``)."""
    patterns, original_paths = readable_paths(spark, paths)
    file_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    if original_paths:
        path_lookup = F.map_from_arrays(
            F.lit(list(original_paths)), F.lit(list(original_paths.values()))
        )
        file_path = F.coalesce(
            F.try_element_at(path_lookup, F.substring_index(file_path, "/", -1)),
            file_path,
        )
    # List partition folders explicitly, because partition discovery would skip files stored alongside them.
    partition_dirs = [
        folder
        for pattern in patterns
        for _, folder in filesystem.list_partition_folders(spark, pattern)
    ]
    scanned_df = reader.load(patterns + partition_dirs)
    return scanned_df.select(
        "*", file_path.alias("file"), F.col("_metadata.file_block_start").alias("block")
    )


def read_files(
    spark: SparkSession, paths: str | Sequence[str], *, leave_large: bool = False
) -> DataFrame:
    """Read files, including hidden and empty ones, into a file table whose ``file_name`` is the full path.

    With ``leave_large``, files that tasks can read in splits are not loaded.
    """
    paths = [paths] if isinstance(paths, str) else paths
    patterns = [filesystem.to_glob_pattern(spark, path) for path in paths]
    empty_files = [
        (file, b"", 0)
        for pattern in patterns
        for file in filesystem.list_empty_files(spark, pattern)
    ]
    scanned_df = scan_paths(spark, spark.read.format("binaryFile"), paths).selectExpr(
        "file AS file_name", "content AS file_bytes", "length AS file_size"
    )
    if leave_large and all(filesystem.tasks_can_open(spark, path) for path in paths):
        scanned_df = _defer_content_read(
            scanned_df, F.col("file_size") > splits.LARGE_FILE_BYTES
        )
    files_df = scanned_df.union(local_table(spark, empty_files, scanned_df.schema))
    return files_df.selectExpr(
        "xxhash64(file_name) AS file_id",
        "*",
        "nvl2(file_bytes, NULL, file_name) AS file_path",
    )


def _defer_content_read(df: DataFrame, is_deferred: Column) -> DataFrame:
    """Null ``file_bytes`` for deferred files without opening them: one scan prunes them, the other reads no content."""
    return df.where(~is_deferred).union(
        df.where(is_deferred).withColumn("file_bytes", F.lit(None).cast("binary"))
    )


def _should_defer_read(name: str, size: str) -> Column:
    return (F.col(size) > splits.LARGE_FILE_BYTES) & ~get_extension(name).isin(
        *_UNSPLITTABLE_EXTENSIONS
    )


def read_folder(
    spark: SparkSession, path: str, pattern: str = "*", roles: Roles | None = None
) -> DataFrame:
    """Read a folder's top-level files whose names match the glob ``pattern`` into a file table.

    Large files are referenced by ``file_path`` rather than loaded, unless they are unsplittable or only Spark can
    open the file system.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    scanned_df = reader.load(filesystem.to_glob_pattern(spark, path))
    uri = filesystem.get_full_uri(spark, path)
    depth = len([segment for segment in uri.split("/") if segment]) + 1
    visible_df = scanned_df.where(
        F.size(F.array_remove(F.split("_metadata.file_path", "/"), "")) == depth
    ).select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("file_size"),
        F.col("content").alias("file_bytes"),
    )
    if is_task_readable := filesystem.tasks_can_open(spark, path):
        files_df = _defer_content_read(
            visible_df, _should_defer_read("_metadata.file_name", "_metadata.file_size")
        )
        files_df = files_df.union(_read_skipped_files(spark, path, pattern))
    else:
        files_df = visible_df.union(
            _read_skipped_files_via_hadoop(spark, path, pattern)
        )
    roles_df = local_table(
        spark,
        [(name, *cols) for name, cols in (roles or {}).items()],
        "named string, id_col string, time_col string",
    )
    defaults = zip(("id_col", "time_col"), (roles or {}).get("*", (None, None)))
    file_path = F.concat(F.lit(f"{filesystem.qualify_path(spark, path)}/"), "file_name")
    return files_df.join(roles_df, F.col("file_name") == F.col("named"), "left").select(
        F.xxhash64(F.lit(uri), "file_name").alias("file_id"),
        F.lit(path.rstrip("/").rpartition("/")[2]).alias("folder"),
        "file_name",
        F.col("modified_at").cast("timestamp_ntz"),
        "file_bytes",
        *[
            F.when(F.isnull("named"), default).otherwise(F.col(role)).alias(role)
            for role, default in defaults
        ],
        "file_size",
        F.when(
            _should_defer_read("file_name", "file_size") & is_task_readable, file_path
        ).alias("file_path"),
    )


def _read_skipped_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read the files Spark skips: empty files and names starting with "_" or ".". Both occur in source data."""
    arrow_fs, folder = filesystem.get_arrow_filesystem(
        filesystem.qualify_path(spark, path)
    )
    skipped_files = [
        (entry.base_name, entry.mtime, entry.size, entry.path)
        for entry in arrow_fs.get_file_info(FileSelector(folder))
        if entry.is_file and fnmatchcase(entry.base_name, pattern)
        if not entry.size or filesystem.is_ignored_by_spark(entry.base_name)
    ]

    @F.arrow_udf("binary")
    def read_bytes(paths: pa.Array) -> pa.Array:
        return pa.array(
            [
                path and arrow_fs.open_input_file(path).read()
                for path in paths.to_pylist()
            ],
            pa.binary(),
        )

    files_df = local_table(
        spark,
        skipped_files,
        "file_name string, modified_at timestamp, file_size long, path string",
    )
    return files_df.withColumn(
        "path",
        read_bytes(
            F.when(~_should_defer_read("file_name", "file_size"), F.col("path"))
        ),
    )


def _read_skipped_files_via_hadoop(
    spark: SparkSession, path: str, pattern: str
) -> DataFrame:
    """Read skipped files from a file system that only Spark can open. Slower than ``_read_skipped_files``."""
    entries = filesystem.glob_files(
        spark, f"{filesystem.to_glob_pattern(spark, path)}/{pattern}"
    )
    skipped_files = [
        entry[1:]
        for entry in entries
        if not entry.size or filesystem.is_hidden_data_file(entry.name)
    ]
    files_df = local_table(
        spark, skipped_files, "file_name string, file_size long, modified_at timestamp"
    ).select("file_name", "modified_at", "file_size")
    if not (
        hidden_paths := [
            entry.path
            for entry in entries
            if entry.size and filesystem.is_hidden_data_file(entry.name)
        ]
    ):
        return files_df.withColumn("file_bytes", F.lit(b""))
    bytes_df = read_files(spark, hidden_paths).selectExpr(
        "substring_index(file_name, '/', -1) AS file_name", "file_bytes"
    )
    return files_df.join(bytes_df, "file_name", "left").select(
        *files_df.columns, F.coalesce("file_bytes", F.lit(b""))
    )


def decode_tables(
    files_df: DataFrame,
    *,
    with_rows: bool = True,
    with_types: bool = True,
    only: Column | None = None,
) -> DataFrame:
    """Decode loaded files, adding ``error``, ``names``, ``numeric``, ``n_rows`` and ``rows`` (string cells).

    All five are null for files that are not CSV, JSON or ``.xlsx``, whose bytes never leave the JVM. ``only`` is an
    array of the column names to select from each file. If both ``with_rows`` and ``with_types`` are false, no cells
    are sent back to the JVM.
    """
    return _decode(spread(files_df), with_rows, with_types, only)


def decode_splits(
    large_df: DataFrame,
    *,
    with_rows: bool = True,
    with_types: bool = True,
    only: Column | None = None,
) -> DataFrame:
    """Decode the large files from ``splits.separate_by_size`` like ``decode_tables``, with one row per ``part``.

    Each row describes only its own part. JSON documents and workbooks are not splittable, so each is read by a single
    task and its parts are then repartitioned.
    """
    parts_df = splits.split_files(filter_by_extension(large_df, "csv"), is_csv=True)
    csv_df = _decode(parts_df, with_rows, with_types, only).withColumn(
        "error", F.coalesce("split_error", "error")
    )
    documents_df = splits.repartition_by_file_size(
        _decode_in_parts(
            filter_by_extension(large_df, *_DOCUMENT_EXTENSIONS), with_rows, only
        ),
        large_df,
    )
    return csv_df.drop("file_bytes", "split_error").unionByName(documents_df)


def decode_in_order(files_df: DataFrame) -> DataFrame:
    """Decode like ``decode_tables`` and drop the raw content. A large document yields consecutive rows in one task."""
    is_large_doc = (F.col("file_size") > splits.LARGE_FILE_BYTES) & get_extension(
        "file_name"
    ).isin(*_DOCUMENT_EXTENSIONS)
    unsplit_df = decode_tables(files_df.where(~is_large_doc)).drop(
        *splits.CONTENT_COLUMNS
    )
    return unsplit_df.unionByName(
        _decode_in_parts(files_df.where(is_large_doc), True, None).drop("part")
    )


def _decode_in_parts(
    documents: DataFrame, with_rows: bool, only: Column | None
) -> DataFrame:
    """Decode documents into one row per ``part`` of at most ``splits.SPLIT_CELLS`` cells.

    A task holds a document's bytes in memory, but not all of its decoded cells.
    """
    max_cells = splits.SPLIT_CELLS

    def iter_parts(
        extension: str,
        content: bytes,
        unique_headers: bool,
        selected_cols: list[str | None] | None,
    ) -> Iterator[tuple]:
        part = 0
        try:
            for table in scan_document(extension, content, unique_headers).parts(
                max_cells
            ):
                names, numeric, rows = (
                    table if selected_cols is None else table.select(selected_cols)
                )
                yield part, None, names, numeric, len(rows), rows if with_rows else None
                part += 1
        except DECODING_ERRORS as exc:
            yield part, _format_error(exc), None, None, None, None

    return splits.map_files(
        documents,
        iter_parts,
        f"part long, {_DECODED_SCHEMA}",
        *_decoder_arguments(documents, only),
    )


def _decoder_arguments(files_df: DataFrame, only: Column | None) -> list[Column]:
    """Build the decoder inputs: extension, content (tabular formats only), unique-headers flag and column selection."""
    extension = get_extension("file_name")
    unique_headers = (
        F.col("unique_headers")
        if "unique_headers" in files_df.columns
        else F.lit(False)
    )
    return [
        extension,
        F.when(extension.isin(*DECODERS), F.col("file_bytes")),
        unique_headers,
        F.lit(only).cast("array<string>"),
    ]


def _format_error(problem: Exception) -> str:
    return f"{type(problem).__name__}: {problem}"


def decode_large_tables(
    large_df: DataFrame, *, with_rows: bool = True, with_types: bool = True
) -> DataFrame:
    """Materialize ``decode_splits`` in scratch space. Results are file-level, except ``rows`` and ``rows_before``."""
    parts_df = materialize(
        decode_splits(large_df, with_rows=with_rows, with_types=with_types), "splits"
    )
    types_df = per_column_totals(parts_df, F.col("numeric"), "every").withColumnRenamed(
        "totals", "numeric"
    )
    tables_df = splits.join_to_parts(
        splits.with_file_totals(parts_df.drop("numeric")), types_df
    )
    result_cols = ("names", "numeric", "n_rows", "rows")
    return tables_df.withColumns(
        {name: F.when(F.isnull("error"), F.col(name)) for name in result_cols}
    )


def per_column_totals(parts_df: DataFrame, values: Column, agg_func: str) -> DataFrame:
    """Aggregate the per-column array ``values`` across parts, returning ``totals`` and ``n_parts`` per ``file_id``."""
    cells_df = parts_df.select(
        "file_id", "part", F.posexplode(values).alias("at", "value")
    )
    totals_df = cells_df.groupBy("file_id", "at").agg(
        F.expr(f"{agg_func}(value) AS total"), F.max("part").alias("last")
    )
    agg_exprs = [
        "sort_array(collect_list(struct(at, total))).total AS totals",
        "max(last) + 1 AS n_parts",
    ]
    return totals_df.groupBy("file_id").agg(*map(F.expr, agg_exprs))


def decode_any_size(
    files_df: DataFrame, *, with_rows: bool = True, with_types: bool = True
) -> DataFrame:
    """Decode all tabular files once and materialize them in scratch space. A small file has a single ``part`` 0."""
    small_df, large_df = splits.separate_by_size(
        filter_by_extension(files_df, *DECODERS)
    )
    options = {"with_rows": with_rows, "with_types": with_types}
    zero = F.lit(0).cast("long")
    tables_df = materialize(
        decode_tables(small_df, **options).drop(*splits.CONTENT_COLUMNS), "decoded"
    )
    unsplit_df = tables_df.withColumns(
        {"part": zero, "n_parts": zero + 1, "rows_before": zero}
    )
    return (
        unsplit_df
        if large_df is None
        else unsplit_df.unionByName(decode_large_tables(large_df, **options))
    )


def _decode(
    files_df: DataFrame, with_rows: bool, with_types: bool, only: Column | None
) -> DataFrame:
    def decode_file(
        extension: str,
        content: bytes | None,
        unique_headers: bool,
        selected_cols: list[str | None] | None,
    ) -> dict:
        if content is None:
            return {}
        try:
            table = decode(extension, content, unique_headers)
        except DECODING_ERRORS as exc:
            return {"error": _format_error(exc)}
        names, numeric, rows = (
            table if selected_cols is None else table.select(selected_cols)
        )
        needs_rows = with_rows or (with_types and numeric is None)
        return {
            "names": names,
            "numeric": numeric,
            "n_rows": len(rows),
            "rows": rows if needs_rows else None,
        }

    schema = StructType.fromDDL(_DECODED_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @sliced_udf(schema)
    def decode_batch(*arguments: pa.Array) -> pa.Array:
        # Convert one file at a time, because cells use many times more memory as Python objects.
        tables = [
            pa.array([decode_file(*[arg.as_py() for arg in row])], arrow_type)
            for row in zip(*arguments)
        ]
        return pa.chunked_array(tables, arrow_type).combine_chunks()

    # Marked non-deterministic only so that a later filter on the result does not decode every file twice.
    decoded_col = decode_batch.asNondeterministic()(*_decoder_arguments(files_df, only))
    # The generator stops Catalyst from inlining type inference into later expressions, where it would run per cell.
    typed_cols = F.inline_outer(
        F.array(_with_inferred_types(F.col("_decoded"), with_rows))
    )
    return files_df.withColumn("_decoded", decoded_col).select(
        *quote_identifiers(files_df.columns), typed_cols
    )


def _with_inferred_types(table: Column, with_rows: bool) -> Column:
    """Replace missing-value markers with null and infer numeric columns if the table's source format is untyped."""

    def is_numeric_column(_: Column, index: Column) -> Column:
        return F.forall(
            table["rows"],
            lambda row: F.coalesce(is_decimal(unless_missing(row[index])), F.lit(True)),
        )

    inferred_numeric = F.when(
        table["rows"].isNotNull(), F.transform(table["names"], is_numeric_column)
    )
    numeric = F.coalesce(table["numeric"], inferred_numeric)
    cleaned_rows = F.transform(
        table["rows"], lambda row: F.transform(row, unless_missing)
    )
    rows = F.when(
        F.lit(with_rows),
        F.when(table["numeric"].isNull(), cleaned_rows).otherwise(table["rows"]),
    )
    return table.withField("numeric", numeric).withField("rows", rows)


def table_cells(tables: DataFrame) -> DataFrame:
    """Explode the output of ``decode_any_size`` into one row per cell.

    Each row sets either ``number_value`` or ``text_value``; both are null for a missing value.
    """
    rows_df = tables.selectExpr(
        "file_id",
        "names",
        "numeric",
        "rows_before",
        "posexplode(rows) AS (row_at, row)",
    )
    return rows_df.selectExpr("*", "posexplode(row) AS (at, cell)").selectExpr(
        "file_id",
        "rows_before + row_at + 1 AS row_no",
        "at + 1 AS column_no",
        "names[at] AS column_name",
        "if(numeric[at], try_cast(cell AS double), NULL) AS number_value",
        "if(numeric[at], NULL, cell) AS text_value",
    )


def filter_by_extension(files_df: DataFrame, *extensions: str) -> DataFrame:
    return files_df.where(get_extension("file_name").isin(*extensions))


def text_corpus(files_df: DataFrame) -> DataFrame:
    """Return one document per ``.txt`` file, with line endings normalized to LF; ``body`` is null for invalid UTF-8."""
    documents_df = files_df.where(F.col("file_name").endswith(".txt")).select(
        "file_id",
        F.expr("left(file_name, length(file_name) - 4) AS doc_name"),
        F.regexp_replace(try_decode_utf8("file_bytes"), r"\r\n?", "\n").alias("body"),
    )
    return documents_df.withColumn("n_chars", F.length("body").cast("long"))


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.txt`` files as ``doc_id`` (the file name without its extension) and ``body``."""
    return text_corpus(read_folder(spark, folder, "*.txt")).selectExpr(
        "doc_name AS doc_id", "body"
    )


def _text_lines(files_df: DataFrame) -> DataFrame:
    """Return the non-empty ``lines`` and their ``rows_before`` offset for each small file or large-file split."""
    text = F.ltrim(try_decode_utf8("file_bytes"), F.lit("\N{BYTE ORDER MARK}"))
    lines = F.array_remove(F.split(text, r"\r?\n"), "").alias("lines")
    error = F.when(F.isnull("lines"), "not UTF-8")
    small_df, large_df = splits.separate_by_size(files_df)
    unsplit_df = small_df.select("file_id", "file_name", lines).withColumns(
        {"error": error, "rows_before": F.lit(0)}
    )
    if large_df is None:
        return unsplit_df
    parts_df = splits.split_files(large_df, is_csv=False).select(
        "file_id", "file_name", "part", "split_error", lines
    )
    counted_df = parts_df.withColumns(
        {"error": F.coalesce("split_error", error), "n_rows": F.array_size("lines")}
    )
    return unsplit_df.union(
        splits.with_file_totals(materialize(counted_df, "lines")).select(
            *unsplit_df.columns
        )
    )


def name_headerless_columns(
    files_df: DataFrame, columns: Mapping[str, bool]
) -> DataFrame:
    """Parse headerless, unquoted CSV files. ``columns`` maps each column name to whether it is numeric.

    ``line_no`` counts a file's non-empty lines. Lines with too many fields, and files that are not UTF-8 or
    have no lines, are returned with an ``error`` alongside their ``file_name``.
    """

    def parse_cell(cell: Column, is_numeric: bool) -> Column:
        return (
            F.when(is_decimal(cell), cell.try_cast("double"))
            if is_numeric
            else unless_missing(cell)
        )

    line = F.posexplode_outer(F.when(F.isnull("error"), F.col("lines"))).alias(
        "at", "line"
    )
    fields = F.col("fields")
    lines_df = _text_lines(files_df).select(
        "file_id", "file_name", "error", "rows_before", line
    )
    parse_error = F.when(F.isnull("at"), "no lines").when(
        F.size(fields) > len(columns), "too many fields"
    )
    return lines_df.withColumn("fields", F.split("line", ",")).select(
        "file_id",
        F.expr("rows_before + at + 1L AS line_no"),
        *[
            parse_cell(F.get(fields, i), is_numeric).alias(name)
            for i, (name, is_numeric) in enumerate(columns.items())
        ],
        "file_name",
        F.coalesce("error", parse_error).alias("error"),
    )
