"""Outlier detection and treatment, using bounds derived from each column's distribution.

Treatments never remove rows, and missing values are never outliers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.columns import number, quote_identifiers
from tidyloom.functions.rules import (
    DEFAULT_RULES,
    OUTLIER_TREATMENTS,
    CleaningRules,
    clipped,
    is_out_of_bounds,
    outlier_bounds,
)
from tidyloom.operators import statistics
from tidyloom.operators.log import Decision, LoggedResult

BOUNDS = ("lower_bound", "upper_bound", "slack")

# One of OUTLIER_TREATMENTS for all columns, or one per column. Unknown or unspecified treatments default to "null".
Treatment = str | Mapping[str, str]


class Detection(NamedTuple):
    """A table, possibly with helper columns, and the predicate that flags outliers in each column."""

    table: DataFrame
    flags: dict[str, Column]


def fit_bounds(
    df: DataFrame,
    columns: Sequence[str],
    detector: str = "auto",
    by: Sequence[str] = (),
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute statistics, including ``detector`` and ``BOUNDS``, for each group and column.

    "sigma" sets the bounds three sample standard deviations from the mean, and "iqr" 1.5 interquartile ranges
    beyond the exact quartiles. "auto" uses "sigma" for normally distributed columns and "iqr" otherwise.
    """
    bounds = outlier_bounds(detector, rules)
    if detector == "auto":
        return statistics.describe(df, columns, by, rules=rules).withColumns(bounds)
    compute_stats = statistics.moments if detector == "sigma" else statistics.quantiles
    return compute_stats(df, columns, by).withColumns(bounds)


def estimate_bounds(
    df: DataFrame,
    columns: Sequence[str],
    rank_error: float = 0.001,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate IQR bounds from the approximate quartiles ``q1`` and ``q3`` in a single pass."""
    sketches = statistics.approximate_quantiles(df, columns, (0.25, 0.75), rank_error)
    quartiles = sketches.selectExpr(
        "column_name", "estimates[0] AS q1", "estimates[1] AS q3"
    )
    return quartiles.withColumns(outlier_bounds("iqr", rules))


def find_outlier_cells(
    df: DataFrame,
    bounds: DataFrame,
    columns: Sequence[str],
    keep_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per out-of-bounds cell, with ``keep_cols``, ``by``, ``cell_value`` and the ``bounds`` columns."""
    cells = statistics.unpivot_with_parameters(df, bounds, columns, by, keep_cols)
    is_outlier = is_out_of_bounds(
        F.col("value"), {name: F.col(name) for name in BOUNDS}
    )
    detail_cols = [name for name in bounds.columns if name not in (*by, "column_name")]
    return cells.filter(is_outlier).selectExpr(
        *quote_identifiers([*keep_cols, *by]),
        "column_name",
        "value AS cell_value",
        *detail_cols,
    )


def detect_by_bounds(
    df: DataFrame,
    stats: DataFrame,
    detector: str = "auto",
    rules: CleaningRules = DEFAULT_RULES,
) -> Detection:
    """Flag cells outside the bounds derived from ungrouped ``statistics.describe`` results."""
    parameters = statistics.as_literals(
        stats.withColumns(outlier_bounds(detector, rules)), BOUNDS
    )
    return Detection(
        df,
        {
            name: is_out_of_bounds(number(name), bounds)
            for name, bounds in parameters.items()
        },
    )


def count_flags(detection: Detection) -> dict[str, int]:
    if not detection.flags:
        return {}
    [counts] = detection.table.agg(
        *[F.count_if(flag) for flag in detection.flags.values()]
    ).collect()
    return dict(zip(detection.flags, counts))


def columns_with_outliers(
    stats: DataFrame, detector: str = "auto", rules: CleaningRules = DEFAULT_RULES
) -> list[str] | None:
    """Return the columns ``detect_by_bounds`` would flag based on their min and max, or None if any is undetermined."""
    extrema = [number("min_value"), number("max_value")]
    bounds = outlier_bounds(detector, rules)
    violations = [
        F.when(value.isNotNull() | (F.col("n") == 0), is_out_of_bounds(value, bounds))
        for value in extrema
    ]
    column_flags = dict(
        stats.select("column_name", violations[0] | violations[1]).collect()
    )
    return (
        None
        if None in column_flags.values()
        else [name for name, has_outliers in column_flags.items() if has_outliers]
    )


def treat(
    detection: Detection,
    stats: DataFrame,
    treatment: Treatment = "null",
    rules: CleaningRules = DEFAULT_RULES,
    affected_cols: Sequence[str] | None = None,
) -> LoggedResult:
    """Null out, clip, mean-impute or keep the flagged cells, and log each column that has outliers.

    "mean" uses the mean of the whole column, including outliers. "clip" always uses bounds derived from
    the column's own distribution, because forest and residual detectors provide no bounds to clip to.
    Passing ``affected_cols`` avoids a scan, but omits the counts from the log.
    """
    df, flags = detection.table, detection.flags
    counts = (
        count_flags(detection)
        if affected_cols is None
        else dict.fromkeys(affected_cols)
    )
    counts = {name: count for name, count in counts.items() if count != 0}
    requested_methods = {
        name: treatment if isinstance(treatment, str) else treatment.get(name)
        for name in counts
    }
    methods = {
        name: method if method in OUTLIER_TREATMENTS else "null"
        for name, method in requested_methods.items()
    }

    exprs = {name: number(name) for name in flags}
    parameters = statistics.as_literals(
        stats.withColumns(outlier_bounds("auto", rules)), ("mean", *BOUNDS)
    )
    for name, method in methods.items():
        value = exprs[name]
        column_stats = parameters[name]
        if method == "clip":
            exprs[name] = F.when(
                is_out_of_bounds(value, column_stats), clipped(value, column_stats)
            ).otherwise(value)
        elif method != "keep":
            exprs[name] = F.when(
                flags[name], column_stats["mean"] if method == "mean" else None
            ).otherwise(value)
    return LoggedResult(
        df.withColumns(exprs),
        [Decision(name, "outlier", methods[name], counts[name]) for name in methods],
    )


def treat_outliers(
    df: DataFrame,
    columns: Sequence[str],
    treatment: Treatment = "null",
    rules: CleaningRules = DEFAULT_RULES,
) -> LoggedResult:
    """Detect and treat outliers, selecting a detector for each column based on its distribution."""
    stats = statistics.describe(df, columns, rules=rules)
    return treat(detect_by_bounds(df, stats, rules=rules), stats, treatment, rules)
