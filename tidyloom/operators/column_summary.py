"""Exact summary statistics for all columns at once, computed in a few aggregation passes without a sort.

Only bin counts are collected between passes, and their number is bounded regardless of table size. Bins refined for
imputation provide a column's statistics both before and after imputation, without another pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product, zip_longest
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.bins import (
    MAX_SUB_BINS,
    bin_aggregates,
    magnitude_bin,
    sub_bin_sql,
)
from tidyloom.functions.boxcox import (
    LOG_MOMENTS_SQL,
    box_cox,
    fit_exponent,
    log_bin_sql,
    moment_matched_points,
)
from tidyloom.functions.columns import (
    known_sql,
    number,
    unpivot_numeric_columns,
    per_slot_sql,
)
from tidyloom.functions.normality import MIN_MOMENT_TEST_SIZE
from tidyloom.functions.rules import CleaningRules
from tidyloom.runtime import run_concurrently, local_table

# Wider tables are summarised in column batches to bound both the generated code size and the collected counts.
_COLUMNS_PER_SCAN = 32
# A quartile search splits this many bins at a time. Searches over more bins share the same limit on collected values.
_TYPICAL_CANDIDATE_BINS = 3
_RANGE_AGGREGATES = {"low": F.min, "high": F.max, "bin_size": F.count, "total": F.sum}

# One column's bins in ascending order, as an array per aggregate. Missing values form a trailing NaN bin.
_BinCounts = dict[str, np.ndarray]
# First-pass bins keyed by column name. Passing them to a summary avoids recomputing them.
ColumnBins = Mapping[str, _BinCounts]

MOMENTS = ("mean", "var_pop", "skew_pop", "kurt_pop")
# Prefixes for a right-skewed column's moments under each nonlinear transform, reported with the tail statistics.
TRANSFORM_PREFIXES = {"log1p": "log_", "boxcox": "box_cox_"}


class _Bin(NamedTuple):
    """A bin of ``size`` values from ``low`` to ``high``, preceded by ``below`` smaller values."""

    low: float | None = None
    high: float | None = None
    size: int | None = None
    below: int | None = None


@dataclass
class _RankSearch:
    """Tracks the narrowest bin known to contain each target rank of a column."""

    bins: dict[int, _Bin]

    @property
    def open_bins(self) -> list[_Bin]:
        return sorted(
            {
                candidate
                for candidate in self.bins.values()
                if candidate.low < candidate.high
            }
        )

    def narrow(self, counts: _BinCounts) -> None:
        for rank, parent in self.bins.items():
            if parent.low < parent.high:
                in_parent = (counts["low"] >= parent.low) & (
                    counts["high"] <= parent.high
                )
                low, high, size = (
                    counts[name][in_parent] for name in ("low", "high", "bin_size")
                )
                cum_counts = parent.below + size.cumsum()
                idx = cum_counts.searchsorted(rank, "right")
                self.bins[rank] = _Bin(
                    float(low[idx]),
                    float(high[idx]),
                    int(size[idx]),
                    int(cum_counts[idx] - size[idx]),
                )

    def around(self, position: float) -> list[float]:
        return [
            self.bins[round_fn(position)].low for round_fn in (math.floor, math.ceil)
        ]


def bin_columns(
    df: DataFrame, numeric_columns: Sequence[str], other_columns: Collection[str] = ()
) -> ColumnBins:
    """Compute first-pass bins. For ``other_columns``, which may be of any type, only count missing values."""
    encoded_df = df.withColumns(
        {
            name: F.expr(f"nvl2({known_sql(df.schema[name])}, 0D, NULL)")
            for name in other_columns
        }
    )

    def bin_batch(names: Sequence[str]) -> list[_BinCounts]:
        return _count_bins(encoded_df, names, magnitude_bin(), ["sum(value) AS total"])

    columns = [*numeric_columns, *other_columns]
    return dict(zip(columns, _map_column_batches(df, columns, bin_batch)))


def range_aggregates(
    columns: Sequence[str], among: Column | bool = True
) -> list[Column]:
    """Build first-pass aggregates with one bin per column, which can be attached to any write as observed metrics."""
    row_filter = F.lit(among)
    values = enumerate(F.when(row_filter, number(name)) for name in columns)
    range_exprs = [
        agg_fn(value).alias(f"{stat}_{idx}")
        for idx, value in values
        for stat, agg_fn in _RANGE_AGGREGATES.items()
    ]
    return [F.count_if(row_filter).alias("n_rows"), *range_exprs]


def merge_ranges(
    columns: Sequence[str], *partial_metrics: Mapping[str, float]
) -> dict[str, float | None]:
    """Merge ``range_aggregates`` results from disjoint subsets of a table into metrics for the whole table."""
    merged = {"n_rows": sum(metrics["n_rows"] for metrics in partial_metrics)}
    for idx, (stat, merge_fn) in product(
        range(len(columns)), zip(_RANGE_AGGREGATES, (min, max, sum, sum))
    ):
        non_null_values = [
            value
            for metrics in partial_metrics
            if (value := metrics[f"{stat}_{idx}"]) is not None
        ]
        merged[f"{stat}_{idx}"] = merge_fn(non_null_values) if non_null_values else None
    return merged


def ranges_to_bins(columns: Sequence[str], metrics: Mapping[str, float]) -> ColumnBins:
    """Convert ``range_aggregates`` results to bins, skipping columns that have no values or an infinite value."""
    binned = {}
    for idx, name in enumerate(columns):
        value_bin = {stat: metrics[f"{stat}_{idx}"] for stat in _RANGE_AGGREGATES}
        if value_bin["bin_size"] and math.isfinite(
            value_bin["high"] - value_bin["low"]
        ):
            missing_bin = dict.fromkeys(_RANGE_AGGREGATES, math.nan) | {
                "bin_size": metrics["n_rows"] - value_bin["bin_size"]
            }
            binned[name] = {
                stat: np.array([value_bin[stat], missing_bin[stat]])
                for stat in _RANGE_AGGREGATES
            }
    return binned


def count_rows_and_missing(counts: _BinCounts) -> tuple[int, int]:
    return int(counts["bin_size"].sum()), int(
        counts["bin_size"][np.isnan(counts["low"])].sum()
    )


def impute_bins(binned: ColumnBins, fill_values: Mapping[str, float]) -> ColumnBins:
    """Return the bins that result from imputing each column in ``fill_values`` with its constant."""

    def impute_column(counts: _BinCounts, fill_value: float) -> _BinCounts:
        non_missing = ~np.isnan(counts["low"])
        n_missing = count_rows_and_missing(counts)[1]
        empty_bin, increments = {"low": fill_value, "high": fill_value}, {
            "bin_size": n_missing,
            "total": n_missing * fill_value,
        }
        if "center" in counts:
            empty_bin["center"] = counts["center"][0]
            increments |= {
                f"power_{power}": n_missing
                * (fill_value - empty_bin["center"]) ** power
                for power in range(1, 5)
            }
        empty_bin |= dict.fromkeys(increments, 0)
        bins = {name: counts[name][non_missing] for name in empty_bin}
        idx = bins["high"].searchsorted(fill_value)
        if idx == len(bins["low"]) or fill_value < bins["low"][idx]:
            bins = {
                name: np.insert(array, idx, empty_bin[name])
                for name, array in bins.items()
            }
        for name, increment in increments.items():
            bins[name][idx] += increment
        return bins

    impute_columns = [
        name
        for name in binned
        if not math.isnan(fill_values.get(name, math.nan))
        and count_rows_and_missing(binned[name])[1]
    ]
    return {
        **binned,
        **{
            name: impute_column(binned[name], fill_values[name])
            for name in impute_columns
        },
    }


def refine_bins_for_imputation(
    df: DataFrame, binned: ColumnBins, probabilities: Collection[float]
) -> ColumnBins:
    """Split first-pass bins until they determine each column's moments and quantiles, including the median.

    The bins remain sufficient after ``impute_bins`` with the mean or median. Imputation either shifts a value's rank
    by the missing count or leaves it unchanged, so both ranks are searched at once. Each bin also stores its power
    sums about a shared ``center``.
    """

    def refine_batch(names: Sequence[str]) -> list[_BinCounts]:
        bins = {name: binned[name] for name in names}
        centers = {name: _mean(binned[name]) for name in names}
        unresolved = {
            name: _unresolved_bin_mask(bins[name], probabilities) for name in names
        }
        # The first scan computes power sums for all bins. Offset magnitude bin indexes below the sub-bin indexes.
        fallback_index = magnitude_bin().cast("long") - MAX_SUB_BINS
        while unresolved:
            bin_index = _sub_bin_index(
                [
                    _to_candidate_bins(bins[name], mask)
                    for name, mask in unresolved.items()
                ],
                fallback_index,
            )
            sum_exprs = [
                "sum(value) AS total",
                *_power_sums(f"value - {per_slot_sql(map(centers.get, unresolved))}")[
                    1:
                ],
            ]
            for (name, mask), sub_bins in zip(
                unresolved.items(),
                _count_bins(df, list(unresolved), bin_index, sum_exprs),
            ):
                sub_bins["center"] = np.full(len(sub_bins["low"]), centers[name])
                bins[name] = (
                    _replace_with_sub_bins(bins[name], mask, sub_bins)
                    if "center" in bins[name]
                    else sub_bins
                )
            masks = {
                name: _unresolved_bin_mask(bins[name], probabilities)
                for name in unresolved
            }
            unresolved, fallback_index = {
                name: mask for name, mask in masks.items() if mask.any()
            }, None
        return [bins[name] for name in names]

    def can_split(counts: _BinCounts) -> bool:
        non_missing = ~np.isnan(counts["low"])
        return (
            non_missing.any()
            and counts["low"][0] < counts["high"][non_missing][-1]
            and math.isfinite(_mean(counts))
        )

    splittable_cols = [
        name for name in df.columns if name in binned and can_split(binned[name])
    ]
    return {
        **binned,
        **dict(
            zip(splittable_cols, _map_column_batches(df, splittable_cols, refine_batch))
        ),
    }


def _mean(counts: _BinCounts) -> float:
    non_missing = ~np.isnan(counts["low"])
    return sum(counts["total"][non_missing].tolist()) / int(
        counts["bin_size"][non_missing].sum()
    )


def _unresolved_bin_mask(
    counts: _BinCounts, probabilities: Collection[float]
) -> np.ndarray:
    """Return a mask of the non-constant bins that contain a target rank or the mean, before or after imputation."""
    low = counts["low"]
    high = counts["high"]
    cum_counts = counts["bin_size"].cumsum()
    (n_rows, n_missing), mean = count_rows_and_missing(counts), _mean(counts)
    n = n_rows - n_missing
    imputed_ranks = _ranks(n_rows, probabilities)
    ranks = {
        *_ranks(n, probabilities),
        *imputed_ranks,
        *[rank - n_missing for rank in imputed_ranks],
    }
    target_mask = ((low <= mean) & (mean <= high)) | (n < MIN_MOMENT_TEST_SIZE)
    target_mask[
        cum_counts.searchsorted([rank for rank in ranks if 0 <= rank < n], "right")
    ] = True

    # Median imputation shifts the mean. If the new mean could fall in too many bins, narrow down the median first.
    lower_idx, upper_idx = cum_counts.searchsorted([(n - 1) // 2, n // 2], "right")
    min_mean, max_mean = (
        mean + (median - mean) * (n_missing / n_rows)
        for median in (low[lower_idx], high[upper_idx])
    )
    mean_mask = (low <= max_mean) & (min_mean <= high) & (low < high)
    return (low < high) & (
        target_mask | mean_mask
        if mean_mask.sum() <= _TYPICAL_CANDIDATE_BINS
        else target_mask
    )


def _to_candidate_bins(counts: _BinCounts, mask: np.ndarray) -> list[_Bin]:
    """Return the masked bins, inflating their sizes when there are many so fewer are split into single values at once."""
    sizes = counts["bin_size"][mask]
    weighted_sizes = np.maximum(
        sizes, np.minimum(sizes.sum(), sizes * len(sizes)) // _TYPICAL_CANDIDATE_BINS
    )
    return [
        _Bin(*fields)
        for fields in zip(counts["low"][mask], counts["high"][mask], weighted_sizes)
    ]


def _replace_with_sub_bins(
    counts: _BinCounts, mask: np.ndarray, sub_bins: _BinCounts
) -> _BinCounts:
    """Replace the bins selected by ``mask`` with the ``sub_bins`` they contain."""
    low = counts["low"][mask]
    high = counts["high"][mask]
    in_parent = (
        (sub_bins["low"][:, None] >= low) & (sub_bins["high"][:, None] <= high)
    ).any(axis=1)
    merged = {
        name: np.concatenate([counts[name][~mask], sub_bins[name][in_parent]])
        for name in counts
    }
    order = merged["low"].argsort()
    return {name: array[order] for name, array in merged.items()}


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    rules: CleaningRules,
    include_tail_stats: bool,
    binned: ColumnBins,
) -> DataFrame:
    """Return the base statistics for ``statistics.describe`` as a local table with one row per column.

    Each quantile also has a ``<name>_between`` column with the two adjacent values it is interpolated from.
    """
    double_cols = [
        "mean",
        "min_value",
        "max_value",
        *probabilities,
        "var_pop",
        "skew_pop",
        "kurt_pop",
        "mean_abs_dev",
    ]
    array_cols = ["few_values", *[f"{name}_between" for name in probabilities]]
    dtypes = {"column_name": "string", "n_rows": "long", "n": "long"}
    dtypes |= dict.fromkeys(double_cols, "double") | dict.fromkeys(
        array_cols, "array<double>"
    )
    if include_tail_stats:
        dtypes |= {"n_extreme": "long", "box_cox_exponent": "double"}
        dtypes |= {
            prefix + name: "double"
            for prefix in TRANSFORM_PREFIXES.values()
            for name in MOMENTS
        }
    binned = {
        **binned,
        **bin_columns(df, [name for name in columns if name not in binned]),
    }

    def summarize_batch(names: Sequence[str]) -> list[dict]:
        summaries = _summarize(df, names, probabilities, binned)
        if include_tail_stats:
            _add_tail_stats(df, summaries, rules)
        return summaries

    rows = [
        [summary.get(name) for name in dtypes]
        for summary in _map_column_batches(df, columns, summarize_batch)
    ]
    return local_table(
        df.sparkSession,
        rows,
        ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items()),
    )


def _map_column_batches(
    df: DataFrame, columns: Sequence[str], batch_fn: Callable[[Sequence[str]], list]
) -> list:
    batches = [
        columns[start : start + _COLUMNS_PER_SCAN]
        for start in range(0, len(columns), _COLUMNS_PER_SCAN)
    ]
    batch_results = run_concurrently(
        df.sparkSession, *[lambda names=names: batch_fn(names) for names in batches]
    )
    return [result for results in batch_results for result in results]


def _summarize(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    binned: ColumnBins,
) -> list[dict]:
    summaries, searches = [], []
    for name in columns:
        summary, search = _initial_summary(binned[name], probabilities.values())
        summaries.append({"column_name": name, **summary})
        searches.append(search)

    non_constant = [
        idx
        for idx, stats in enumerate(summaries)
        if stats["n"] and stats["min_value"] < stats["max_value"]
    ]
    pending = []
    for idx in non_constant:
        if searches[idx].open_bins or not (
            power_sums := _power_sums_from_bins(
                binned[columns[idx]], summaries[idx]["mean"]
            )
        ):
            pending.append(idx)
        else:
            summaries[idx] |= _moments_from_power_sums(power_sums, summaries[idx]["n"])

    # The means are already known, so the first refinement pass also computes the power sums of the deviations.
    sum_exprs = _power_sums(
        f"value - {per_slot_sql(summaries[idx]['mean'] for idx in pending)}"
    )
    while pending:
        bin_index = _sub_bin_index([searches[idx].open_bins for idx in pending])
        # In an unsplit range, one extreme outlier would put all other values in a single equal-width sub-bin. Sub-bin
        # and magnitude bin indexes both increase with the value, so their sum splits at the boundaries of both.
        is_unsplit = [
            any(
                candidate.size == summaries[idx]["n"]
                for candidate in searches[idx].open_bins
            )
            for idx in pending
        ]
        if any(is_unsplit):
            bin_index += (magnitude_bin() * F.expr(per_slot_sql(is_unsplit))).cast(
                "long"
            )
        for idx, counts in zip(
            pending,
            _count_bins(df, [columns[idx] for idx in pending], bin_index, sum_exprs),
        ):
            searches[idx].narrow(counts)
            if sum_exprs:
                power_sums = [
                    float(np.nansum(counts[f"power_{power}"])) for power in range(5)
                ]
                summaries[idx] |= _moments_from_power_sums(
                    power_sums, summaries[idx]["n"]
                )
        pending, sum_exprs = [idx for idx in pending if searches[idx].open_bins], []

    for summary, search in zip(summaries, searches):
        n = summary["n"]
        for name, probability in probabilities.items() if n else ():
            position = probability * (n - 1)
            low, high = summary[f"{name}_between"] = search.around(position)
            summary[name] = (
                low
                if low == high
                else low + (high - low) * (position - math.floor(position))
            )
        if n < MIN_MOMENT_TEST_SIZE:
            summary["few_values"] = [search.bins[rank].low for rank in range(n)]
    return summaries


def _count_bins(
    df: DataFrame, columns: Sequence[str], bin_index: Column, extra_aggs: Sequence[str]
) -> list[_BinCounts]:
    grouped = unpivot_numeric_columns(df, columns).groupBy(
        "slot", bin_index.alias("bin")
    )
    table = (
        grouped.agg(*bin_aggregates(), *map(F.expr, extra_aggs))
        .drop("bin")
        .toArrow()
        .sort_by("low")
    )
    arrays = {name: table[name].to_numpy() for name in table.column_names}
    return [
        {name: array[arrays["slot"] == slot] for name, array in arrays.items()}
        for slot in range(len(columns))
    ]


def _ranks(n: int, probabilities: Iterable[float]) -> set[int]:
    return {
        round_fn(probability * (n - 1))
        for probability in probabilities
        for round_fn in (math.floor, math.ceil)
    }


def _power_sums_from_bins(counts: _BinCounts, mean: float) -> list[float] | None:
    """Derive the ``_power_sums`` results from bins, or return None if they have no center or one straddles the mean."""
    if (
        "center" not in counts
        or ((counts["low"] < mean) & (mean < counts["high"])).any()
    ):
        return None
    abs_deviations = np.abs(
        counts["power_1"] - counts["bin_size"] * (mean - counts["center"])
    )
    return [
        float(np.nansum(sums))
        for sums in (
            abs_deviations,
            *[counts[f"power_{power}"] for power in range(1, 5)],
        )
    ]


def _initial_summary(
    counts: _BinCounts, probabilities: Iterable[float]
) -> tuple[dict, _RankSearch]:
    non_missing = ~np.isnan(counts["low"])
    n = int(counts["bin_size"][non_missing].sum())
    summary = {"n_rows": int(counts["bin_size"].sum()), "n": n, "n_extreme": 0}
    if not n:
        return summary, _RankSearch({})
    low = float(counts["low"][0])
    high = float(counts["high"][non_missing][-1])
    mean = low if low == high else _mean(counts)
    ranks = _ranks(n, probabilities)
    search = _RankSearch(
        dict.fromkeys(
            ranks if n >= MIN_MOMENT_TEST_SIZE else range(n), _Bin(low, high, n, 0)
        )
    )
    search.narrow(counts)
    return (
        summary
        | {
            "min_value": low,
            "max_value": high,
            "mean": mean,
            "var_pop": 0.0,
            "mean_abs_dev": 0.0,
        },
        search,
    )


def _sub_bin_index(
    candidate_bins: Sequence[Sequence[_Bin]], fallback_index: Column | None = None
) -> Column:
    """Build the sub-bin index for each column's candidate bins. Other values get ``fallback_index``, or -1 by default."""
    index_exprs = []
    for idx, bins in enumerate(zip_longest(*candidate_bins, fillvalue=_Bin())):
        low, high, size, _ = map(per_slot_sql, zip(*bins))
        index_sql = f"{sub_bin_sql(low, high, size)} + {2 * idx * MAX_SUB_BINS}"
        index_exprs.append(
            F.expr(f"if(value >= {low} AND value <= {high}, {index_sql}, NULL)")
        )
    return F.coalesce(
        *index_exprs, F.expr("-1L") if fallback_index is None else fallback_index
    )


def _power_sums(deviation_sql: str) -> list[str]:
    """Build SQL aggregates that sum a deviation's absolute value and its first four powers."""
    terms = [
        f"abs({deviation_sql})",
        *[" * ".join([f"({deviation_sql})"] * power) for power in range(1, 5)],
    ]
    return [f"sum({term}) AS power_{power}" for power, term in enumerate(terms)]


def _moments_from_power_sums(
    power_sums: Sequence[float], n: int, prefix: str = ""
) -> dict:
    """Compute central moments from power sums about any point within roughly one standard deviation of the mean."""
    mean_abs_dev, shift, raw_m2, raw_m3, raw_m4 = (total / n for total in power_sums)
    variance = max(raw_m2 - shift * shift, 0.0)
    moments = {"mean_abs_dev": mean_abs_dev, "var_pop": variance}
    if variance * variance > 0:
        central_m3 = raw_m3 - shift * (3 * raw_m2 - 2 * shift * shift)
        central_m4 = raw_m4 - shift * (
            4 * raw_m3 - shift * (6 * raw_m2 - 3 * shift * shift)
        )
        moments |= {
            "skew_pop": central_m3 / (variance * math.sqrt(variance)),
            "kurt_pop": central_m4 / (variance * variance) - 3,
        }
    return {prefix + name: value for name, value in moments.items()}


def _add_tail_stats(
    df: DataFrame, summaries: Sequence[dict], rules: CleaningRules
) -> None:
    """Add extreme value counts to ``summaries`` in place, using one extra pass.

    Right-skewed columns whose minimum exceeds 1 also get their moments under each transform in ``TRANSFORM_PREFIXES``.
    """

    def get_threshold(summary: dict) -> float:
        return rules.extreme_deviations * summary["mean_abs_dev"]

    def has_extremes(summary: dict) -> bool:
        return max(
            summary["max_value"] - summary["median"],
            summary["median"] - summary["min_value"],
        ) > get_threshold(summary)

    def get_log_center(summary: dict) -> float | None:
        return (
            math.log1p(summary["median"])
            if summary["min_value"] > 1 and summary.get("skew_pop", 0) > 0.4
            else None
        )

    selected = [
        stats
        for stats in summaries
        if stats["n"] and (has_extremes(stats) or get_log_center(stats))
    ]
    if not selected:
        return
    median_sql = per_slot_sql(stats["median"] for stats in selected)
    threshold_sql = per_slot_sql(map(get_threshold, selected))
    center_sql = per_slot_sql(map(get_log_center, selected))
    log_bounds = (
        [get_log_center(stats) and math.log(stats[bound]) for stats in selected]
        for bound in ("min_value", "max_value")
    )
    values_df = (
        unpivot_numeric_columns(df, [stats["column_name"] for stats in selected])
        .where("value IS NOT NULL")
        .selectExpr(
            "*",
            f"{log_bin_sql(*map(per_slot_sql, log_bounds))} AS bin",
            f"abs(value - {median_sql}) > {threshold_sql} AS is_extreme",
            f"if({center_sql} IS NULL, NULL, log1p(value) - {center_sql}) AS log_deviation",
        )
    )
    agg_exprs = [
        "count_if(is_extreme) AS n_extreme",
        f"{LOG_MOMENTS_SQL} AS moments",
        *_power_sums("log_deviation"),
    ]
    for slot, bins in (
        values_df.groupBy("slot", "bin")
        .agg(*map(F.expr, agg_exprs))
        .toArrow()
        .to_pandas()
        .groupby("slot")
    ):
        summary, sums = selected[slot], [
            float(bins[f"power_{power}"].sum()) for power in range(5)
        ]
        summary["n_extreme"] = int(bins["n_extreme"].sum())
        if sums[0]:
            summary |= _moments_from_power_sums(sums, summary["n"], "log_") | {
                "log_mean": get_log_center(summary) + sums[1] / summary["n"]
            }
            summary |= _box_cox_moments(
                *moment_matched_points(bins["moments"].tolist()), summary["n"]
            )


def _box_cox_moments(log_values: np.ndarray, weights: np.ndarray, n: int) -> dict:
    exponent = fit_exponent(log_values, weights)
    values = box_cox(log_values, exponent)
    mean = float(np.average(values, weights=weights))
    sums = [
        weights @ np.abs(values - mean),
        *[weights @ (values - mean) ** power for power in range(1, 5)],
    ]
    return {
        "box_cox_exponent": exponent,
        "box_cox_mean": mean,
    } | _moments_from_power_sums(list(map(float, sums)), n, "box_cox_")
