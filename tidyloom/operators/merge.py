"""Operators for combining tables: chained left joins, unions and per-key summaries.

Joins are null-safe, duplicate keys multiply rows, and NaN becomes null. Column names are matched exactly; when
names differ only in case, the later ones get a numeric suffix. A key read with leading zeros is matched by
numeric value and keeps its original formatting.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tidyloom.functions.columns import (
    NUMERIC_TEXT_KEY,
    column,
    deduplicate_column_names,
    nan_to_null,
    quote_identifiers,
)
from tidyloom.functions.files import normalize_for_comparison
from tidyloom.operators.joins import left_join, lookup
from tidyloom.runtime import run_concurrently, local_table

MERGED = "merged"
NO_SHARED_COLUMN = "no_shared_column"
NO_KEY = "no_key"
TYPE_CLASH = "type_clash"
UNREADABLE = "unreadable"


@dataclass(frozen=True)
class MergeStep:
    """A table to join onto the accumulated result.

    Attributes:
        keys: the join keys; those missing from either side are ignored. All shared columns if None.
        columns: the new columns to add; all of them if None. Shared columns keep their left values.
        match_missing: whether null keys match each other.
        status: set by ``resolve_steps``: "merged", or the reason the table is skipped.
        overruled: set by ``resolve_steps``: the shared non-key columns, whose right-side values are ignored.
    """

    name: str
    table: DataFrame
    keys: Sequence[str] | None = None
    columns: Sequence[str] | None = None
    match_missing: bool = True
    status: str | None = None
    overruled: Sequence[str] = ()


def merge_status(
    left: Mapping[str, object], right: Mapping[str, object], keys: Sequence[str]
) -> tuple[str, list[str]]:
    """Return the merge status and usable join keys, given each side's mapping of column name to type family."""
    shared_keys = [key for key in dict.fromkeys(keys) if key in left and key in right]
    if not any(name in left for name in right):
        return NO_SHARED_COLUMN, []
    if not shared_keys:
        return NO_KEY, []
    return (
        (TYPE_CLASH, [])
        if any(left[key] != right[key] for key in shared_keys)
        else (MERGED, shared_keys)
    )


def _is_numeric_string(field: StructField) -> bool:
    return NUMERIC_TEXT_KEY in field.metadata and isinstance(field.dataType, StringType)


def type_families(df: DataFrame) -> dict[str, str]:
    """Map each column to its type family, a label shared by types whose values are comparable."""

    def get_type_family(field: StructField) -> str:
        dtype = field.dataType
        if isinstance(dtype, NumericType) or _is_numeric_string(field):
            return "number"
        return (
            "time"
            if isinstance(dtype, (DateType, TimestampType, TimestampNTZType))
            else dtype.simpleString()
        )

    return {field.name: get_type_family(field) for field in df.schema}


def _numeric_string_columns(base: DataFrame, steps: Sequence[MergeStep]) -> set[str]:
    tables = [base, *[step.table for step in steps]]
    return {
        field.name
        for table in tables
        for field in table.schema
        if _is_numeric_string(field)
    }


def _canonicalize_numbers(df: DataFrame, columns: Collection[str]) -> dict[str, Column]:
    """Return canonical string expressions for numeric ``columns``, so equal values match across types and formats."""
    numeric_cols = [
        name
        for name, family in type_families(df).items()
        if name in columns and family == "number"
    ]
    return {
        name: normalize_for_comparison(column(name).cast("string"), F.lit(True))
        for name in numeric_cols
    }


def _disambiguate_column_names(
    tables: Sequence[DataFrame],
) -> tuple[list[DataFrame], dict[str, str]]:
    """Rename columns that are ambiguous to Spark, and return the tables with the old-to-new name mapping."""
    original_names = list(
        dict.fromkeys(name for table in tables for name in table.columns)
    )
    renames = dict(zip(original_names, deduplicate_column_names(original_names)))
    return [
        table.toDF(*[renames[name] for name in table.columns]) for table in tables
    ], renames


def _normalize_inputs(
    base: DataFrame, steps: Sequence[MergeStep]
) -> tuple[DataFrame, list[MergeStep]]:
    resolved = resolve_steps(base, steps)
    column_attrs = ("keys", "columns", "overruled")
    projected = [
        step.table.select(
            *quote_identifiers([*step.keys, *step.columns, *step.overruled])
        )
        for step in resolved
    ]
    (base, *tables), renames = _disambiguate_column_names([base, *projected])
    return nan_to_null(base), [
        replace(
            step,
            table=nan_to_null(table),
            **{attr: [*map(renames.get, getattr(step, attr))] for attr in column_attrs},
        )
        for step, table in zip(resolved, tables)
    ]


def compared_by_value(
    base: DataFrame, steps: Sequence[MergeStep]
) -> tuple[DataFrame, list[MergeStep]]:
    """Return the base and resolved steps with numeric strings canonicalized, so reports compare them by value."""
    base, resolved = _normalize_inputs(base, steps)
    numeric_string_cols = _numeric_string_columns(base, resolved)

    def canonicalize(table: DataFrame) -> DataFrame:
        return table.withColumns(_canonicalize_numbers(table, numeric_string_cols))

    return canonicalize(base), [
        replace(step, table=canonicalize(step.table)) for step in resolved
    ]


def resolve_steps(base: DataFrame, steps: Sequence[MergeStep]) -> list[MergeStep]:
    """Resolve each step's status, join keys and added columns from the schemas alone.

    A step may join on a column that an earlier step added.
    """
    left_types, resolved = type_families(base), []
    for step in steps:
        right_types = type_families(step.table)
        status, keys = merge_status(
            left_types,
            right_types,
            list(right_types) if step.keys is None else step.keys,
        )
        requested_cols = (
            dict.fromkeys(right_types if step.columns is None else step.columns)
            if keys
            else {}
        )
        added_cols = [
            name
            for name in requested_cols
            if name in right_types and name not in left_types
        ]
        overlapping_cols = [
            name
            for name in right_types
            if keys and name in left_types and name not in keys
        ]
        left_types.update({name: right_types[name] for name in added_cols})
        resolved.append(
            replace(
                step,
                keys=keys,
                columns=added_cols,
                status=step.status or status,
                overruled=overlapping_cols,
            )
        )
    return resolved


def select_matchable_rows(right: DataFrame, step: MergeStep) -> DataFrame:
    """Select the rows and columns of a resolved step's right side that can appear in the join result."""
    right = right.drop(*step.overruled)
    return (
        right
        if step.match_missing
        else right.dropna(subset=quote_identifiers(step.keys))
    )


def merge_chain(base: DataFrame, steps: Sequence[MergeStep]) -> DataFrame:
    """Left-join the tables onto ``base`` in order, skipping those that cannot be merged."""
    merged_df, resolved = _normalize_inputs(base, steps)
    numeric_string_cols = _numeric_string_columns(merged_df, resolved)
    for step in (step for step in resolved if step.status == MERGED):
        canonical_keys = _canonicalize_numbers(
            step.table, numeric_string_cols.intersection(step.keys)
        )
        temp_keys = {
            f"_key_{i}": expr for i, expr in enumerate(canonical_keys.values())
        }
        right = (
            select_matchable_rows(step.table, step)
            .withColumns(temp_keys)
            .drop(*canonical_keys)
        )
        keys = [*temp_keys, *[key for key in step.keys if key not in canonical_keys]]
        merged_df = left_join(merged_df.withColumns(temp_keys), right, keys).drop(
            *temp_keys
        )
    return merged_df


def left_enrich(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Run a single merge, raising ``ValueError`` instead of skipping it if a join key is missing or incompatible."""
    [step] = resolve_steps(left, [MergeStep("right", right, keys, columns)])
    if list(step.keys) != list(keys):
        raise ValueError(
            f"Cannot merge on {list(keys)}: both tables need these columns, with matching types."
        )
    return merge_chain(left, [step])


def merge_statistics(base: DataFrame, steps: Sequence[MergeStep]) -> DataFrame:
    """Compute ``rows_before``, ``rows_after`` and ``n_missing`` per step and added column, without running the merge.

    Each side is reduced to row counts per key and the counts are multiplied, so the cost does not grow
    with the fan-out. Steps that add no columns, including skipped steps, get one row with a null ``column_name``.
    """
    base, resolved = compared_by_value(base, steps)

    def aggregate_by_keys(
        df: DataFrame, from_step: int, *aggregates: Column
    ) -> DataFrame:
        remaining_keys = {key for step in resolved[from_step:] for key in step.keys}
        return df.groupBy(
            *quote_identifiers(name for name in df.columns if name in remaining_keys)
        ).agg(*aggregates)

    left_counts = aggregate_by_keys(base, 0, F.count("*").alias("_rows"))
    totals = {-1: base.agg(F.count("*"))}
    for i, step in enumerate(resolved):
        if step.status == MERGED:
            non_null_counts = [
                F.count(column(name)).alias(f"_known_{slot}")
                for slot, name in enumerate(step.columns)
            ]
            right_counts = aggregate_by_keys(
                select_matchable_rows(step.table, step),
                i,
                F.count("*").alias("_partners"),
                *non_null_counts,
            )
            joined_df = left_join(left_counts, right_counts, step.keys)
            row_count = F.expr("sum(_rows * coalesce(_partners, 1)) AS _rows")
            totals[i] = joined_df.agg(
                row_count,
                *[
                    F.expr(f"sum(_rows * _known_{slot})")
                    for slot in range(len(non_null_counts))
                ],
            )
            left_counts = aggregate_by_keys(joined_df, i + 1, row_count)
    results = run_concurrently(
        base.sparkSession, *[total.collect for total in totals.values()]
    )
    counts = {i: [count or 0 for count in row] for i, [row] in zip(totals, results)}

    report, [rows_before] = [], counts[-1]
    for i, step in enumerate(resolved):
        rows_after, *non_null_counts = counts.get(i, [rows_before])
        missing_counts = [
            (name, rows_after - n_non_null)
            for name, n_non_null in zip(step.columns, non_null_counts)
        ] or [(None, 0)]
        report += [
            (i + 1, step.name, step.status, name, rows_before, rows_after, n_missing)
            for name, n_missing in missing_counts
        ]
        rows_before = rows_after
    schema = (
        "step int, table_name string, status string, column_name string, "
        "rows_before long, rows_after long, n_missing long"
    )
    return local_table(base.sparkSession, report, schema)


def union_tables(
    tables: Mapping[str, DataFrame], source_col: str = "source_table"
) -> DataFrame:
    """Union all tables by column name, recording each row's source table in ``source_col``."""
    renamed_dfs, _ = _disambiguate_column_names(list(tables.values()))
    labelled_dfs = [
        nan_to_null(table).select(F.lit(name).alias(source_col), "*")
        for name, table in zip(tables, renamed_dfs)
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def attach_summary(
    base: DataFrame,
    detail: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    count_cols: Sequence[str] = (),
) -> DataFrame:
    """Join per-key aggregates of ``detail`` onto ``base`` without changing its row count.

    The aggregates named in ``count_cols`` are 0 instead of null for keys with no detail rows.
    """
    summary = (
        nan_to_null(detail)
        .groupBy(*quote_identifiers(keys))
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    merged_df = lookup(nan_to_null(base), summary, keys)
    return merged_df.withColumns(
        {name: F.coalesce(column(name), F.lit(0)) for name in count_cols}
    )
