"""CSV, JSON Lines and Parquet I/O for large tables. Writers overwrite existing output and return the written data."""

from __future__ import annotations

from collections.abc import Container, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructField, StructType

from tidyloom.filesystem import require_safe_to_overwrite
from tidyloom.functions.columns import (
    MICROSECOND_FORMATS,
    NUMERIC_TEXT_KEY,
    column,
    known_sql,
    nan_to_null,
    quote_identifier,
    quote_identifiers,
)
from tidyloom.functions.files import (
    EXACT_BELOW,
    WHOLE_NUMBER,
    is_decimal,
    unless_missing,
)
from tidyloom.runtime import local_table

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **MICROSECOND_FORMATS,
}


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    require_safe_to_overwrite(df.sparkSession, path)
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*quote_identifiers(df.columns))
    )


def _csv_value_sql(field: StructField) -> str:
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"to_json({quote_identifier(field.name)})"
    return (
        f"hex({quote_identifier(field.name)})"
        if isinstance(field.dataType, BinaryType)
        else known_sql(field)
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 CSV files, each with a header row.

    Null, NaN and the empty string become an empty field. Nested values are written as JSON and binary values as hex.
    """
    require_safe_to_overwrite(df.sparkSession, path)
    flat_df = df.selectExpr(
        *[
            f"{_csv_value_sql(field)} AS {quote_identifier(field.name)}"
            for field in df.schema
        ]
    )
    flat_df.write.options(**_CSV_OPTIONS, emptyValue="", lineSep="\n").csv(
        path, "overwrite"
    )
    return read_csv(df.sparkSession, path, flat_df.schema, lineSep="\n")


def write_report(df: DataFrame, path: str) -> None:
    """Write a small summary table (a few rows per source column) as a single human-readable CSV file."""
    write_csv(df.coalesce(1), path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Read CSV with a header row. All columns are strings unless ``schema`` is given.

    Quoted line breaks are allowed, so each file is read by one task; ``large_csv`` avoids that limitation.
    """
    return spark.read.options(**{**_CSV_OPTIONS, "multiLine": True, **options}).csv(
        path, schema
    )


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines with ISO 8601 timestamps, omitting null and NaN fields."""
    require_safe_to_overwrite(df.sparkSession, path)
    nan_to_null(df).write.options(**MICROSECOND_FORMATS).json(path, "overwrite")
    return df.sparkSession.read.options(**MICROSECOND_FORMATS).json(path, df.schema)


class TypedTable(NamedTuple):
    """A typed table and its per-column summary of ``inferred_type``, ``n_rows`` and ``n_missing``."""

    table: DataFrame
    columns: DataFrame


def _narrowest_numeric_type(stats: Row, is_verbatim: bool) -> str:
    """Return the narrowest type that preserves precision. Identifiers stay strings if no numeric type is lossless."""
    if is_verbatim and stats.padded:
        return "string"
    if 0 < stats.longs == stats.known:
        return "long"
    if stats.huge and stats.decimals == stats.known:
        return "decimal(38, 0)"
    return "string" if is_verbatim and stats.huge else "double"


def infer_types(
    df: DataFrame,
    verbatim_cols: Container[str] = (),
    numeric: Sequence[bool] | None = None,
) -> TypedTable:
    """Cast string columns to types inferred from all rows, treating missing-value markers as null.

    A column is a "number" (bigint or decimal if all values are integers, else double), a "boolean", or else "text".
    Columns in ``verbatim_cols`` keep leading zeros, as strings tagged with ``NUMERIC_TEXT_KEY`` metadata. For a typed
    source format, pass the per-column ``numeric`` flags; only the specific numeric type is then inferred.
    """

    def nullify_missing(cell: Column) -> Column:
        return unless_missing(cell) if numeric is None else cell

    cell = F.col("cell")
    cells_df = df.select(
        F.posexplode(
            F.array(*quote_identifiers(df.columns)).cast("array<string>")
        ).alias("slot", "cell")
    )
    predicates = {
        "rows": F.lit(True),
        "known": cell.isNotNull(),
        "numbers": F.col("is_number"),
        "booleans": cell.isin("true", "false"),
        "longs": F.col("is_whole")
        & ~cell.contains(".")
        & cell.try_cast("long").isNotNull(),
        "decimals": F.col("is_whole") & (F.length(cell) <= 38),
        "huge": F.col("is_whole") & (F.abs(cell.try_cast("double")) >= EXACT_BELOW),
        "padded": F.col("is_whole") & cell.startswith("0") & cell.rlike("^0[0-9]"),
    }
    stats_df = (
        cells_df.withColumn("cell", nullify_missing(cell))
        .withColumns(
            {"is_number": is_decimal(cell), "is_whole": cell.rlike(WHOLE_NUMBER)}
        )
        .groupBy("slot")
        .agg(
            *[
                F.count_if(predicate).alias(name)
                for name, predicate in predicates.items()
            ]
        )
    )
    stats_by_index = {row.slot: row for row in stats_df.collect()}
    typed_cols, report_rows = [], []
    for index, name in enumerate(df.columns):
        stats = stats_by_index.get(index, Row(**dict.fromkeys(predicates, 0)))
        inferred_type, spark_type = "text", "string"
        if stats.numbers == stats.known and (numeric is None or numeric[index]):
            inferred_type = "number"
            spark_type = _narrowest_numeric_type(stats, name in verbatim_cols)
        elif stats.booleans == stats.known and numeric is None:
            inferred_type = spark_type = "boolean"
        metadata = (
            {NUMERIC_TEXT_KEY: True}
            if (inferred_type, spark_type) == ("number", "string")
            else None
        )
        typed_cols.append(
            nullify_missing(column(name))
            .cast(spark_type)
            .alias(name, metadata=metadata)
        )
        report_rows.append(
            (name, index + 1, inferred_type, stats.rows, stats.rows - stats.known)
        )
    schema = "column_name string, column_no int, inferred_type string, n_rows long, n_missing long"
    return TypedTable(
        df.select(*typed_cols), local_table(df.sparkSession, report_rows, schema)
    )
