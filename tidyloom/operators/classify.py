"""Classify input files by media kind and tables by shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.columns import known_sql, quote_identifiers, trim_whitespace
from tidyloom.functions.files import (
    normalize_for_comparison,
    get_extension,
    get_media_kind,
)
from tidyloom.functions.rules import UNDECIDED, infer_table_shape
from tidyloom.operators.joins import lookup
from tidyloom.runtime import local_table, materialize
from tidyloom.sources.files import decode_splits, decode_tables
from tidyloom.sources.splits import join_to_parts, separate_by_size

STRUCTURED = "structure_data"
UNSTRUCTURED = "unstructured_data"


def classify_by_name(files_df: DataFrame) -> DataFrame:
    """Add ``extension``, ``size_bytes`` and the media ``kind`` to a file table."""
    size = (
        F.col("file_size")
        if "file_size" in files_df.columns
        else F.length("file_bytes")
    )
    enriched_df = files_df.withColumns(
        {"extension": get_extension("file_name"), "size_bytes": size.cast("long")}
    )
    return enriched_df.withColumn("kind", get_media_kind(F.col("extension")))


def classify_shape(
    df: DataFrame, id_column: str | None = None, time_column: str | None = None
) -> DataFrame:
    """Return one row with a large table's exact distinct counts (``n_ids``, ``n_times``) and inferred ``shape``.

    The shape is "undecided" if neither role column (ID or time) is specified, or if a specified one does not exist.
    """
    role_cols = {"n_ids": id_column, "n_times": time_column}
    specified_cols = [name for name in role_cols.values() if name]
    if not specified_cols or not set(specified_cols) <= set(df.columns):
        return local_table(
            df.sparkSession,
            [(None, None, UNDECIDED)],
            "n_ids long, n_times long, shape string",
        )
    count_exprs = [
        (
            f"count(DISTINCT {known_sql(df.schema[name])}) AS {alias}"
            if name
            else f"bigint(NULL) AS {alias}"
        )
        for alias, name in role_cols.items()
    ]
    return df.selectExpr(*count_exprs).withColumn(
        "shape", infer_table_shape(F.col("n_ids"), F.col("n_times"))
    )


def infer_shape(
    df: DataFrame, id_column: str | None = None, time_column: str | None = None
) -> str:
    """Return only the table shape. Distinct counts capped at two are sufficient, which avoids a shuffle."""

    def capped_distinct_count(name: str | None) -> Column:
        if not name:
            return F.lit(None).cast("int")
        value_sql = known_sql(df.schema[name])
        return F.expr(f"coalesce(int(min({value_sql}) < max({value_sql})) + 1, 0)")

    return df.select(
        infer_table_shape(
            capped_distinct_count(id_column), capped_distinct_count(time_column)
        )
    ).collect()[0][0]


def role_column_name(name: str) -> Column:
    """Return the trimmed column name stored in ``id_col`` or ``time_col``, or null if none is given."""
    return F.nullif(trim_whitespace(F.col(name)), F.lit(""))


def _role_column_names() -> dict[str, Column]:
    return {"id": role_column_name("id_col"), "time": role_column_name("time_col")}


def _with_role_indexes(tables_df: DataFrame) -> DataFrame:
    role_cols = _role_column_names().items()
    return tables_df.withColumns(
        {
            f"{role}_at": F.array_position("names", name).cast("int") - 1
            for role, name in role_cols
        }
    )


def _role_values(role: str, as_numeric: Column) -> Column:
    return F.transform(
        "rows",
        lambda row: normalize_for_comparison(
            F.get(row, F.col(f"{role}_at")), as_numeric
        ),
    )


def _is_numeric(role: str) -> Column:
    return F.get("numeric", F.col(f"{role}_at"))


def _role_cardinality_by_file(splits_df: DataFrame) -> DataFrame:
    """Return each file's first ``error``, role column indexes, and distinct count per role, capped at two.

    Only the minimum and maximum of each split are needed. They are computed both as strings and as numbers, because
    a non-numeric value in any other split makes the whole column a string column.
    """

    def capped_distinct_count(values: Column) -> Column:
        return F.coalesce(
            (F.min(F.array_min(values)) < F.max(F.array_max(values))).cast("int") + 1,
            F.lit(0),
        )

    def count_role_values(role: str) -> Column:
        numeric_count, string_count = (
            capped_distinct_count(_role_values(role, flag))
            for flag in (_is_numeric(role), F.lit(False))
        )
        return (
            F.when(F.every(_is_numeric(role)), numeric_count)
            .otherwise(string_count)
            .alias(f"n_{role}s")
        )

    first_error = F.min_by("error", F.when(F.isnotnull("error"), F.col("part"))).alias(
        "error"
    )
    file_metadata = F.expr(
        "struct(max(part) + 1 AS n_parts, max(id_at) AS id_at, max(time_at) AS time_at) AS places"
    )
    counts_df = splits_df.groupBy("file_id").agg(
        first_error, file_metadata, *map(count_role_values, _role_column_names())
    )
    return counts_df.select("*", "places.*").drop("places")


def classify_cataloged_tables(tables_df: DataFrame) -> DataFrame:
    """Add role indexes and ``shape``, as in ``classify_tables``, to decoded structured files or splits of known ``kind``."""
    return _with_role_indexes(tables_df).withColumn(
        "shape", F.regexp_replace("kind", "_data$", "")
    )


def classify_tables(tables_df: DataFrame) -> DataFrame:
    """Add each file's ``family``, ``kind`` and ``problem`` to decoded files, or to every ``part`` of large ones.

    A readable table whose declared role columns all exist is structured: it gets a ``shape``, and ``id_at`` and
    ``time_at`` hold the indexes of its role columns. Any other file is unstructured and classified by media kind.
    """
    indexed_df = _with_role_indexes(tables_df)
    if "part" in tables_df.columns:
        counts_df = _role_cardinality_by_file(indexed_df).select(
            "file_id", "n_parts", "n_ids", "n_times"
        )
        return _with_classification(join_to_parts(indexed_df, counts_df))
    values = {
        role: F.array_compact(_role_values(role, _is_numeric(role)))
        for role in _role_column_names()
    }
    return _with_classification(
        indexed_df.withColumns(
            {f"n_{role}s": F.size(F.array_distinct(values[role])) for role in values}
        )
    )


def classify_files(files_df: DataFrame) -> DataFrame:
    """Decode and classify files whose bytes are stored inline."""
    return classify_tables(decode_tables(files_df))


def catalog_files(files_df: DataFrame) -> DataFrame:
    """Add ``problem``, ``family`` and ``kind`` to files of any size, retaining and inferring types for role columns only."""
    (small_df, large_df), role_cols = separate_by_size(files_df), F.array(
        *_role_column_names().values()
    )
    output_cols = [*quote_identifiers(files_df.columns), "problem", "family", "kind"]
    catalog_df = classify_tables(decode_tables(small_df, only=role_cols)).select(
        *output_cols
    )
    if large_df is None:
        return catalog_df
    counts_df = materialize(
        _role_cardinality_by_file(
            _with_role_indexes(decode_splits(large_df, only=role_cols))
        ),
        "roles",
    )
    return catalog_df.union(
        _with_classification(lookup(large_df, counts_df, ["file_id"])).select(
            *output_cols
        )
    )


def _with_classification(tables_df: DataFrame) -> DataFrame:
    role_cols = _role_column_names()
    min_role_index = F.least("id_at", "time_at")
    counts = [
        F.when(F.isnotnull(f"{role}_at"), F.col(f"n_{role}s")) for role in role_cols
    ]
    missing_cols = F.concat_ws(
        ", ",
        *[F.when(F.col(f"{role}_at") < 0, name) for role, name in role_cols.items()],
    )
    shape = F.when(
        F.isnull("error") & (min_role_index >= 0), infer_table_shape(*counts)
    )
    return (
        tables_df.withColumn("shape", shape)
        .drop("n_ids", "n_times")
        .withColumns(
            {
                "family": F.when(F.isnull("shape"), UNSTRUCTURED).otherwise(STRUCTURED),
                "kind": F.coalesce(
                    F.concat("shape", F.lit("_data")),
                    get_media_kind(get_extension("file_name")),
                ),
                "problem": F.coalesce(
                    "error",
                    F.when(
                        min_role_index < 0,
                        F.concat(F.lit("no such column: "), missing_cols),
                    ),
                ),
            }
        )
    )
