"""Exact statistics for any number of groups of any size, computed entirely in Spark.

Groups verified to be small are sorted as arrays after one shuffle. Larger groups are never collected:
their moments use standard aggregates and their quantiles come from iterative histogram refinement.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyloom.functions.arrays import summarize_samples
from tidyloom.functions.bins import bin_aggregates, magnitude_bin, sub_bin_sql
from tidyloom.functions.columns import (
    unpivot_numeric_columns,
    quote_identifiers,
    slot_to_column_name,
)
from tidyloom.functions.rules import CleaningRules
from tidyloom.operators.joins import null_safe_join, lookup
from tidyloom.runtime import run_concurrently, materialize, materialize_with_metrics

MAX_SORTED_GROUP = 50_000


def moment_aggregates() -> list[Column]:
    """Return aggregates for the counts, range and population moments of ``value``, exact for a constant group."""
    is_constant = "min(value) = max(value)"
    definitions = {
        "n_rows": "count(*)",
        "n": "count(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean": f"if({is_constant}, min(value), avg(value))",
        "var_pop": f"if({is_constant}, 0D, var_pop(value))",
        "skew_pop": "skewness(value)",
        "kurt_pop": "kurtosis(value)",
    }
    return [F.expr(f"{sql} AS {name}") for name, sql in definitions.items()]


def summarize_groups(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    probabilities: Mapping[str, float],
    rules: CleaningRules,
    include_tails: bool,
) -> DataFrame:
    """Compute the base statistics of ``statistics.describe``, with one row per group and column."""
    keys = [*by, "slot"]
    df = df.select(*quote_identifiers(dict.fromkeys([*by, *columns])))
    group_sizes = df.groupBy(*quote_identifiers(by)).agg(F.count("*").alias("_size"))
    oversized_groups = group_sizes.filter(F.col("_size") > MAX_SORTED_GROUP)
    large_groups, metrics = materialize_with_metrics(
        oversized_groups, "large-groups", F.count("*").alias("n_large")
    )

    def summarize_by_sorting(input_df: DataFrame) -> DataFrame:
        samples = (
            unpivot_numeric_columns(
                input_df.repartition(*quote_identifiers(by)), columns, by
            )
            .groupBy(*quote_identifiers(keys))
            .agg(
                F.count("*").alias("n_rows"),
                F.sort_array(F.collect_list("value")).alias("sample"),
            )
        )
        return summarize_samples(samples, probabilities, rules, include_tails)

    if not metrics["n_large"]:
        summary = summarize_by_sorting(df)
    else:
        sized_df = lookup(df, large_groups, by)
        cells = unpivot_numeric_columns(
            sized_df.filter("_size IS NOT NULL"), columns, by
        )
        large_summary = _summarize_by_histogram(
            cells, keys, probabilities, rules, include_tails
        )
        summary = summarize_by_sorting(sized_df.filter("_size IS NULL")).unionByName(
            large_summary, allowMissingColumns=True
        )
    return summary.withColumn("column_name", slot_to_column_name(columns)).drop("slot")


def _summarize_by_histogram(
    cells: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    rules: CleaningRules,
    include_tails: bool,
) -> DataFrame:
    moments, quantiles = run_concurrently(
        cells.sparkSession,
        lambda: materialize(
            cells.groupBy(*quote_identifiers(keys)).agg(*moment_aggregates()), "moments"
        ),
        lambda: _quantiles_by_histogram(
            cells.filter("value IS NOT NULL"), keys, probabilities
        ),
    )
    summary = null_safe_join(moments, quantiles, keys, "left")
    if include_tails:
        deviation_exprs = ["avg(abs(value - mean)) AS mean_abs_dev"]
        extreme_exprs = [
            f"count_if(abs(value - median) > {rules.extreme_deviations}D * mean_abs_dev) AS n_extreme"
        ]
        log_moment_exprs = [
            f"{moment}(log1p(value)) FILTER (WHERE min_value > 1) AS log_{name}"
            for name, moment in (
                ("var_pop", "var_pop"),
                ("skew_pop", "skewness"),
                ("kurt_pop", "kurtosis"),
            )
        ]
        for aggregates in (deviation_exprs + log_moment_exprs, extreme_exprs):
            summary = materialize(summary, "summary")
            tail_stats = (
                lookup(cells, summary, keys)
                .groupBy(*quote_identifiers(keys))
                .agg(*map(F.expr, aggregates))
            )
            summary = null_safe_join(summary, tail_stats, keys)
    return summary


def _quantiles_by_histogram(
    cells: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles by refining bins. Windows run over a group's bounded set of bins, never its values."""
    group_cols = quote_identifiers(keys)
    ranks = {
        name: probability * (F.col("n") - 1)
        for name, probability in probabilities.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (F.col("below") <= rank) & (rank < F.col("below") + F.col("bin_size"))

    def count_preceding(*extra_keys: str) -> Column:
        return F.sum("bin_size").over(
            Window.partitionBy(*group_cols, *extra_keys).orderBy("low")
        ) - F.col("bin_size")

    is_target_bin = reduce(
        or_,
        [
            contains_rank(round_fn(rank))
            for rank in ranks.values()
            for round_fn in (F.floor, F.ceil)
        ],
    )
    bins = (
        cells.groupBy(*group_cols, magnitude_bin().alias("bin"))
        .agg(*bin_aggregates())
        .withColumns(
            {
                "n": F.sum("bin_size").over(Window.partitionBy(*group_cols)),
                "below": count_preceding(),
            }
        )
    )
    resolved_bins = []
    while True:
        bins = bins.filter(is_target_bin).select(
            *group_cols, "n", "low", "high", "bin_size", "below"
        )
        bins, metrics = materialize_with_metrics(
            bins, "bins", F.expr("count_if(low < high) AS n_open")
        )
        resolved_bins.append(bins.filter("low = high"))
        if not metrics["n_open"]:
            break
        bins = (
            lookup(cells, bins.filter("low < high"), keys)
            .filter("value BETWEEN low AND high")
            .groupBy(
                *group_cols,
                "n",
                "below",
                F.expr(sub_bin_sql("low", "high", "bin_size")).alias("bin"),
            )
            .agg(*bin_aggregates())
            .withColumn("below", F.col("below") + count_preceding("below"))
        )

    def interpolate_quantile(rank: Column) -> Column:
        low, high = (
            F.max(F.when(contains_rank(round_fn(rank)), F.col("low")))
            for round_fn in (F.floor, F.ceil)
        )
        return low + (high - low) * F.max(rank - F.floor(rank))

    resolved_df = reduce(DataFrame.unionByName, resolved_bins)
    return resolved_df.groupBy(*group_cols).agg(
        *[interpolate_quantile(rank).alias(name) for name, rank in ranks.items()]
    )
