"""Report what a chain of left merges silently loses: unmatched join keys and discarded right-side values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.columns import column, quote_identifiers, string_array
from tidyloom.operators.joins import left_join
from tidyloom.operators.merge import (
    MERGED,
    MergeStep,
    compared_by_value,
    select_matchable_rows,
    type_families,
)
from tidyloom.runtime import materialize

COUNTS = ("n_left", "n_right", "n_conflicts", "n_unused")


def reconcile(base: DataFrame, steps: Sequence[MergeStep]) -> dict[str, DataFrame]:
    """Return a reconciliation report for every merge that ``merge_chain`` would perform, keyed by right table name.

    Each report has one row per join key on either side, with its ``status`` ("matched", "left_only" or "right_only")
    and row counts ``n_left`` and ``n_right``. A merge keeps the left value of a shared column. Across all shared
    columns and all row pairs for the key, ``n_conflicts`` counts the right values that differ from a non-null left
    value, and ``n_unused`` counts those that could have filled a missing one. ``conflicting_columns`` lists the
    columns with conflicts.

    Both sides are aggregated to counts, which are then multiplied, so the row-level joins are never executed.
    """
    base, resolved_steps = compared_by_value(base, steps)
    merges = [step for step in resolved_steps if step.status == MERGED]

    def aggregate_counts(df: DataFrame, from_step: int, weight_sql: str) -> DataFrame:
        required = {
            name
            for step in merges[from_step:]
            for name in (*step.keys, *step.overruled)
        }
        return df.groupBy(
            *quote_identifiers(name for name in df.columns if name in required)
        ).agg(F.expr(f"sum({weight_sql}) AS _n"))

    reports, left = {}, aggregate_counts(base, 0, "1")
    for i, step in enumerate(merges):
        left = materialize(left, "left_counts")
        right = materialize(aggregate_counts(step.table, i, "1"), "right_counts")
        reports[step.name] = _compare_sides(left, right, step)
        if merges[i + 1 :]:
            match_counts = aggregate_counts(
                select_matchable_rows(right, step), i, "_n"
            ).withColumnRenamed("_n", "_partners")
            left = aggregate_counts(
                left_join(left, match_counts, step.keys),
                i + 1,
                "_n * coalesce(_partners, 1)",
            )
    return reports


def _compare_sides(left: DataFrame, right: DataFrame, step: MergeStep) -> DataFrame:
    """Build the report for one merge by aggregating the union of both sides, so skewed keys cannot overload a task."""
    keys = quote_identifiers(step.keys)
    families = [type_families(side) for side in (left, right)]

    def prepare_side(df: DataFrame, side_index: int) -> DataFrame:
        values = [
            (
                column(name)
                if families[0][name] == families[1][name]
                else column(name).cast("string")
            )
            for name in step.overruled
        ]
        has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
        unmatchable_side = F.when(
            has_null_key & (not step.match_missing), side_index
        ).alias("_alone")
        weights = [
            (F.col("_n") * int(i == side_index)).alias(name)
            for i, name in enumerate(("_left", "_right"))
        ]
        return df.select(*keys, *values, unmatchable_side, *weights)

    combined_df = prepare_side(left, 0).union(prepare_side(right, 1))
    group_keys = [*keys, "_alone"]

    def cast_to_string(name: str) -> Column:
        is_numeric = type_families(combined_df)[name] == "number"
        return (column(name) + 0 if is_numeric else column(name)).cast("string")

    cells = F.posexplode_outer(
        F.array(*map(cast_to_string, step.overruled)).cast("array<string>")
    ).alias("_slot", "_value")
    left_non_null, right_non_null, equal_pairs = (
        f"sum(nvl2(_value, {term}, 0))"
        for term in ("_left", "_right", "_left * _right")
    )
    count_exprs = [
        "sum(_left)",
        "sum(_right)",
        f"{left_non_null} * {right_non_null} - {equal_pairs}",
    ]
    count_exprs.append(f"(sum(_left) - {left_non_null}) * {right_non_null}")
    conflicting_column = F.when(
        F.col("n_conflicts") > 0, F.get(string_array(step.overruled), "_slot")
    )
    status = "CASE WHEN n_right = 0 THEN 'left_only' WHEN n_left = 0 THEN 'right_only' ELSE 'matched' END AS status"
    return (
        combined_df.select(*group_keys, "_left", "_right", cells)
        .groupBy(*group_keys, "_slot", "_value")
        .agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
        .groupBy(*group_keys, "_slot")
        .agg(*[F.expr(sql).alias(name) for name, sql in zip(COUNTS, count_exprs)])
        .groupBy(*group_keys)
        .agg(
            *[
                agg_func(name).alias(name)
                for name, agg_func in zip(COUNTS, (F.max, F.max, F.sum, F.sum))
            ],
            F.sort_array(F.collect_list(conflicting_column)).alias(
                "conflicting_columns"
            ),
        )
        .selectExpr(*keys, status, *COUNTS, "conflicting_columns")
    )
