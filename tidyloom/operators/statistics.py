"""Compute global or per-group statistics for numeric columns and join them back to the source rows.

Statistics have one row per group in ``by`` and per ``column_name``. Null keys form their own group.
``n_rows`` is the group's row count and ``n`` is its count of non-null, non-NaN values. For ungrouped data,
pass the result of ``column_summary.bin_columns`` as ``binned`` to skip the first scan.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.arrays import summarize_samples
from tidyloom.functions.columns import (
    any_group_names,
    number,
    unpivot_numeric_columns,
    quote_identifiers,
    slot_to_column_name,
    string_array,
)
from tidyloom.functions.normality import (
    MIN_MOMENT_TEST_SIZE,
    MIN_SAMPLE_SIZE,
    with_normality,
)
from tidyloom.functions.rules import DEFAULT_RULES, Parameters, CleaningRules
from tidyloom.operators.column_summary import ColumnBins, summarize_columns
from tidyloom.operators.group_summary import moment_aggregates, summarize_groups
from tidyloom.operators.joins import lookup
from tidyloom.runtime import collect_to_local_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _with_sample_statistics(stats: DataFrame) -> DataFrame:
    return stats.selectExpr(
        "*",
        "sqrt(try_divide(var_pop * n, n - 1)) AS stddev",
        """CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0D
                ELSE skew_pop * sqrt(n * (n - 1D)) / (n - 2) END AS skewness""",
    )


@any_group_names
def moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, range, mean, variance, skewness and kurtosis in a single lazy aggregation."""
    stats = (
        unpivot_numeric_columns(df, columns, by)
        .groupBy(*quote_identifiers(by), "slot")
        .agg(*moment_aggregates())
    )
    return _with_sample_statistics(
        stats.withColumn("column_name", slot_to_column_name(columns)).drop("slot")
    )


@any_group_names
def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
    binned: ColumnBins | None = None,
) -> DataFrame:
    """Compute ``moments`` plus exact, linearly interpolated quantiles named by the keys of ``probabilities``."""
    return _with_sample_statistics(
        _summarize(
            df, columns, by, probabilities, DEFAULT_RULES, tails=False, binned=binned
        )
    )


@any_group_names
def describe(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    *,
    rules: CleaningRules = DEFAULT_RULES,
    tails: bool = False,
    binned: ColumnBins | None = None,
) -> DataFrame:
    """Compute the statistics used by the cleaning rules: ``moments``, exact quartiles and a normality test.

    ``tails`` adds the statistics needed to select a scaling method, at the cost of extra passes: ``mean_abs_dev``,
    ``n_extreme`` and, for right-skewed values above 1, ``log_is_normal``.
    """
    stats = with_normality_tests(
        _summarize(df, columns, by, QUARTILES, rules, tails, binned), rules, tails
    )
    return stats if by else collect_to_local_table(stats)


def describe_arrays(
    df: DataFrame,
    values: Column | str,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    tails: bool = False,
) -> DataFrame:
    """Add the ``describe`` statistics to each row, computed from the small sample in its ``values`` array."""
    samples = df.withColumn("sample", F.sort_array(F.array_compact(values)))
    return with_normality_tests(
        summarize_samples(samples, QUARTILES, rules, tails), rules, tails
    )


def _summarize(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    probabilities: Mapping[str, float],
    rules: CleaningRules,
    tails: bool,
    binned: ColumnBins | None,
) -> DataFrame:
    if by:
        return summarize_groups(df, columns, by, probabilities, rules, tails)
    return summarize_columns(df, columns, probabilities, rules, tails, binned or {})


def with_normality_tests(
    stats: DataFrame, rules: CleaningRules, tails: bool = False
) -> DataFrame:
    """Add sample standard deviation, sample skewness and normality tests to the base statistics."""
    stats = with_normality(_with_sample_statistics(stats), rules.alpha)
    if tails:
        log_stats = stats.withColumn(
            "log_few_values", F.transform("few_values", F.log1p)
        )
        stats = with_normality(log_stats, rules.alpha, "log_").drop("log_few_values")
    return stats


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute ``n`` and quantile ``estimates`` per column in one pass, within a relative ``rank_error``."""
    # Use a safety margin, since merging sketches from many tasks can slightly exceed the nominal error.
    accuracy = math.ceil(4 / rank_error)
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(number(name)).alias("n"),
            F.percentile_approx(number(name), list(probabilities), accuracy).alias(
                "estimates"
            ),
        )
        for name in columns
    ]
    return df.agg(F.array(*sketches).alias("sketches")).select(F.inline("sketches"))


@any_group_names
def normality_of_large_groups(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    alpha: float = DEFAULT_RULES.alpha,
) -> DataFrame:
    """Run the D'Agostino-Pearson test for each group and column with at least 20 values."""
    stats = moments(df, columns, by).filter(F.col("n") >= MIN_MOMENT_TEST_SIZE)
    normality_df = with_normality(
        stats.withColumn("few_values", F.lit(None).cast("array<double>")), alpha
    )
    return normality_df.select(
        *quote_identifiers(by),
        "column_name",
        "n",
        F.col("statistic").alias("k2"),
        "p_value",
        "is_normal",
    )


@any_group_names
def normality_of_small_groups(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    alpha: float = DEFAULT_RULES.alpha,
) -> DataFrame:
    """Run the Shapiro-Wilk test for each group and column with 3 to 19 values, without collecting larger groups."""
    keys = [*by, "slot"]
    unpivoted_df = unpivot_numeric_columns(df, columns, by).filter("value IS NOT NULL")
    group_sizes = unpivoted_df.groupBy(*quote_identifiers(keys)).agg(
        F.count("*").alias("_size")
    )
    small_groups = group_sizes.filter(
        F.col("_size").between(MIN_SAMPLE_SIZE, MIN_MOMENT_TEST_SIZE - 1)
    )
    samples = (
        lookup(unpivoted_df, small_groups, keys)
        .filter("_size IS NOT NULL")
        .groupBy(*quote_identifiers(keys))
        .agg(F.sort_array(F.collect_list("value")).alias("sample"))
    )
    normality_df = with_normality(
        summarize_samples(samples, {}, DEFAULT_RULES, tails=False), alpha
    )
    result_cols = [
        F.col("n").cast("int"),
        F.col("statistic").alias("w"),
        "p_value",
        "is_normal",
    ]
    return normality_df.select(
        *quote_identifiers(by), slot_to_column_name(columns), *result_cols
    )


def unpivot_with_parameters(
    df: DataFrame,
    params_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per ``value``, retaining the ``keep`` columns, and join ``params_df`` by group and column."""
    column_index = (
        F.array_position(string_array(columns), F.col("column_name")) - 1
    ).cast("int")
    unpivoted_df = unpivot_numeric_columns(df, columns, [*keep, *by])
    indexed_params = params_df.withColumn("slot", column_index).drop("column_name")
    # Ungrouped parameters have one row per column, so they are always small enough to broadcast.
    joined_df = (
        lookup(unpivoted_df, indexed_params, [*by, "slot"])
        if by
        else unpivoted_df.join(F.broadcast(indexed_params), "slot", "left")
    )
    return joined_df.withColumn("column_name", slot_to_column_name(columns))


def as_literals(params_df: DataFrame, fields: Sequence[str]) -> dict[str, Parameters]:
    """Collect ``fields`` from a table with one row per ``column_name`` as literals keyed by column and field."""
    typed_nulls = {
        field: F.lit(None).cast(params_df.schema[field].dataType) for field in fields
    }
    literals = {
        row.column_name: {
            field: typed_nulls[field] if row[field] is None else F.lit(row[field])
            for field in fields
        }
        for row in params_df.select("column_name", *fields).collect()
    }
    return defaultdict(lambda: typed_nulls, literals)


def attach_parameters(
    df: DataFrame,
    params_df: DataFrame,
    columns: Sequence[str],
    fields: Sequence[str],
    by: Sequence[str] = (),
) -> tuple[DataFrame, dict[str, Parameters]]:
    """Make ``fields`` of ``params_df`` (one row per group and column) available to expressions over ``df``.

    Ungrouped parameters become literals. Grouped parameters are joined as extra columns, which the
    caller must drop from its result. Returns the DataFrame and each column's parameters.
    """
    if not by:
        return df, as_literals(params_df, fields)
    aliases = {
        name: {field: f"_{field}_{index}" for field in fields}
        for index, name in enumerate(columns)
    }
    pivot_exprs = [
        F.max(F.when(F.col("column_name") == name, F.col(field))).alias(alias)
        for name in columns
        for field, alias in aliases[name].items()
    ]
    joined_df = lookup(
        df, params_df.groupBy(*quote_identifiers(by)).agg(*pivot_exprs), by
    )
    return joined_df, {
        name: {field: F.col(alias) for field, alias in aliases[name].items()}
        for name in columns
    }
