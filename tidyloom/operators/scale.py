"""Scale numeric columns with a given method or one selected from each column's distribution.

Fitting returns a DataFrame of parameters, which can be stored and applied to new data later.
Missing values stay missing, and a constant column becomes 0.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.boxcox import (
    LOG_MOMENTS_SQL,
    fit_exponent,
    log_bin_sql,
    moment_matched_points,
)
from tidyloom.functions.columns import (
    any_group_names,
    number,
    unpivot_numeric_columns,
    per_slot_sql,
    quote_identifiers,
)
from tidyloom.functions.rules import (
    DEFAULT_RULES,
    SCALING_METHODS,
    Parameters,
    CleaningRules,
    scaled,
    choose_scaling_method,
    scaling_parameters,
)
from tidyloom.operators import statistics
from tidyloom.operators.column_summary import TRANSFORM_PREFIXES, MOMENTS, ColumnBins
from tidyloom.operators.joins import null_safe_join
from tidyloom.operators.log import Decision, LoggedResult
from tidyloom.runtime import local_table, materialize, collect_to_local_table

PARAMETERS = ("method", "center", "divisor", "exponent", "min_value", "max_value")


@any_group_names
def choose_scalings(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rules: CleaningRules = DEFAULT_RULES,
    binned: ColumnBins | None = None,
) -> DataFrame:
    """Return statistics per group and column, with the scaling ``method`` selected from them."""
    stats = statistics.describe(df, columns, by, rules=rules, tails=True, binned=binned)
    return stats.withColumn("method", choose_scaling_method(rules))


def fit_scalings(
    df: DataFrame,
    columns: Sequence[str],
    method: str | Mapping[str, str] = "auto",
    by: Sequence[str] = (),
    rules: CleaningRules = DEFAULT_RULES,
    binned: ColumnBins | None = None,
) -> DataFrame:
    """Fit the scaling ``PARAMETERS`` per group and column, and return them with the underlying statistics.

    ``method`` is one of ``SCALING_METHODS``, "auto", or a mapping that overrides "auto" for some columns.
    Box-Cox falls back to min-max if any value is non-positive or all values are equal.
    """
    overrides = {} if isinstance(method, str) else method
    unknown_methods = (
        {method} - {"auto"} if isinstance(method, str) else set(overrides.values())
    ) - set(SCALING_METHODS)
    if unknown_methods:
        raise ValueError(
            f"Unknown scaling {sorted(unknown_methods)}; choose from {SCALING_METHODS}."
        )
    if method == "robust":
        stats = statistics.quantiles(df, columns, by).withColumn(
            "method", F.lit(method)
        )
    elif method in SCALING_METHODS:
        null_quartiles = dict.fromkeys(statistics.QUARTILES, F.lit(None).cast("double"))
        stats = statistics.moments(df, columns, by).withColumns(
            {"method": F.lit(method), **null_quartiles}
        )
    else:
        stats = choose_scalings(df, columns, by, rules, binned)
    selected_method = F.coalesce(
        *[
            F.when(F.col("column_name") == name, override)
            for name, override in overrides.items()
        ],
        "method",
    )
    needs_fallback = (selected_method == "boxcox") & F.expr(
        "(ln(min_value) < ln(max_value)) IS NOT TRUE"
    )
    resolved_df = stats.withColumn(
        "method", F.when(needs_fallback, "minmax").otherwise(selected_method)
    )
    fitted = resolved_df.withColumns(
        {**scaling_parameters(), "exponent": F.lit(None).cast("double")}
    )
    if not by:
        return _with_column_exponents(df, fitted)
    may_need_exponents = method == "boxcox" or method not in SCALING_METHODS
    return (
        _with_group_exponents(df, fitted, columns, by) if may_need_exponents else fitted
    )


def _log_histograms(
    unpivoted_df: DataFrame, keys: Sequence[str], log_min: str, log_max: str
) -> DataFrame:
    """Aggregate log values into narrow bins with per-bin moments, in a single pass for any sample size."""
    binned = unpivoted_df.selectExpr(
        *quote_identifiers(keys), "value", f"{log_bin_sql(log_min, log_max)} AS bin"
    ).where("bin IS NOT NULL")
    return binned.groupBy(*quote_identifiers(keys), "bin").agg(
        F.expr(f"{LOG_MOMENTS_SQL} AS moments")
    )


def _fit_exponent_from_bins(bins: pd.Series) -> float:
    return fit_exponent(*moment_matched_points(bins.tolist()))


def _with_column_exponents(df: DataFrame, fitted: DataFrame) -> DataFrame:
    rows = [row.asDict() for row in fitted.collect()]
    for row in rows:
        row["exponent"] = (
            row.get("box_cox_exponent") if row["method"] == "boxcox" else None
        )
    if rows_to_fit := [
        row for row in rows if row["method"] == "boxcox" and row["exponent"] is None
    ]:
        unpivoted_df = unpivot_numeric_columns(
            df, [row["column_name"] for row in rows_to_fit]
        )
        log_min, log_max = (
            per_slot_sql(math.log(row[bound]) for row in rows_to_fit)
            for bound in ("min_value", "max_value")
        )
        for slot, bins in (
            _log_histograms(unpivoted_df, ["slot"], log_min, log_max)
            .toArrow()
            .to_pandas()
            .groupby("slot")
        ):
            rows_to_fit[slot]["exponent"] = _fit_exponent_from_bins(bins["moments"])
    return local_table(df.sparkSession, [row.values() for row in rows], fitted.schema)


def _with_group_exponents(
    df: DataFrame, fitted: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    keys = [*by, "column_name"]
    fitted = materialize(fitted, "scalings")
    unpivoted_df = statistics.unpivot_with_parameters(
        df, fitted.where("method = 'boxcox'"), columns, by
    )
    bins = _log_histograms(
        unpivoted_df, keys, "ln(min_value)", "ln(max_value)"
    ).groupBy(*quote_identifiers(keys))
    exponents = bins.agg(
        F.pandas_udf(_fit_exponent_from_bins, "double")("moments").alias("exponent")
    )
    return null_safe_join(fitted.drop("exponent"), exponents, keys, "left")


def apply_scalings(
    df: DataFrame,
    fitted: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    *,
    unit_range: bool = False,
) -> DataFrame:
    """Scale ``columns`` with the ``fitted`` parameters. ``unit_range`` then maps the fitted range to [0, 1]."""
    df_with_parameters, parameters = statistics.attach_parameters(
        df, fitted, columns, PARAMETERS, by
    )
    transform = _scaled_to_unit_range if unit_range else scaled
    scaled_columns = {
        name: transform(number(name), parameters[name]) for name in columns
    }
    return df_with_parameters.withColumns(scaled_columns).select(
        *quote_identifiers(df.columns)
    )


def _scaled_to_unit_range(value: Column, fitted: Parameters) -> Column:
    """Scale ``value`` and map the fitted range to [0, 1].

    Every scaling is monotonically increasing, so the new bounds follow from the fitted ones without another pass.
    """
    low = scaled(fitted["min_value"], fitted)
    high = scaled(fitted["max_value"], fitted)
    return (scaled(value, fitted) - low) / F.when(high > low, high - low).otherwise(1.0)


@any_group_names
def scale(
    df: DataFrame, columns: Sequence[str], method: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit and apply one scaling method, over the whole table or within each group."""
    return apply_scalings(df, fit_scalings(df, columns, method, by), columns, by)


def scale_auto(
    df: DataFrame,
    columns: Sequence[str],
    *,
    unit_range: bool = False,
    fitted: DataFrame | None = None,
) -> LoggedResult:
    """Scale each column with a method suited to its distribution, or with ``fitted`` if given, and log the method."""
    fitted = fit_scalings(df, columns) if fitted is None else fitted
    log = [Decision(row.column_name, "scale", row.method) for row in fitted.collect()]
    if unit_range:
        log += [Decision(name, "final_scale", "unit_range") for name in columns]
    return LoggedResult(apply_scalings(df, fitted, columns, unit_range=unit_range), log)


def describe_scaled(
    scaled_df: DataFrame,
    fitted: DataFrame,
    *,
    unit_range: bool = False,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute ``statistics.describe`` for automatically scaled columns, avoiding a rescan where possible.

    An increasing transform preserves ranks, so the quartiles follow from the fitted ones. A linear transform also
    preserves the distribution's shape, and the moments under a log or power transform were computed during method
    selection. Only columns for which such a nonlinear transform was forced are scanned.
    """
    # Bind to ``fitted``; inside a lambda, unqualified names would resolve to the new aliases in the same select.
    parameters = {name: fitted[name] for name in PARAMETERS}

    def scale_value(value: Column) -> Column:
        return (_scaled_to_unit_range if unit_range else scaled)(value, parameters)

    def scale_quartile(name: str) -> Column:
        low, high = (scale_value(F.get(f"{name}_between", i)) for i in (0, 1))
        return low + (high - low) * (statistics.QUARTILES[name] * (F.col("n") - 1) % 1)

    low = F.col("min_value")
    high = F.col("max_value")
    is_nonlinear = F.col("center").isNull()
    moments = {name: F.when(~is_nonlinear, F.col(name)) for name in MOMENTS}
    if "box_cox_mean" in fitted.columns:
        for method, prefix in TRANSFORM_PREFIXES.items():
            moments = {
                name: expr.when(F.col("method") == method, F.col(prefix + name))
                for name, expr in moments.items()
            }
    # After any nonlinear transform, the remaining mapping is linear, so the range endpoints determine it.
    start, end = (
        F.when(is_nonlinear, scaled(value, parameters)).otherwise(value)
        for value in (low, high)
    )
    slope = F.coalesce(
        F.try_divide(scale_value(high) - scale_value(low), end - start), F.lit(0.0)
    )
    mean = F.when(
        is_nonlinear, scale_value(low) + (moments["mean"] - start) * slope
    ).otherwise(scale_value(F.col("mean")))
    derived_stats = fitted.select(
        "column_name",
        "n_rows",
        "n",
        *[scale_value(F.col(name)).alias(name) for name in ("min_value", "max_value")],
        *[scale_quartile(name).alias(name) for name in statistics.QUARTILES],
        mean.alias("mean"),
        (moments["var_pop"] * slope * slope).alias("var_pop"),
        *[moments[name].alias(name) for name in ("skew_pop", "kurt_pop")],
        F.transform("few_values", scale_value).alias("few_values"),
    )
    rows = {row.column_name: row.asDict() for row in derived_stats.collect()}
    columns_to_scan = [
        name for name, row in rows.items() if row["mean"] is None and row["n"]
    ]
    for recomputed in (
        statistics.moments(scaled_df, columns_to_scan).collect()
        if columns_to_scan
        else ()
    ):
        rows[recomputed.column_name] |= {name: recomputed[name] for name in MOMENTS}
    stats = local_table(
        fitted.sparkSession,
        [row.values() for row in rows.values()],
        derived_stats.schema,
    )
    return collect_to_local_table(statistics.with_normality_tests(stats, rules))
