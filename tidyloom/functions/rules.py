"""Decision rules that select a cleaning method from column statistics, and the corresponding transforms.

Rules are expressions over the output rows of ``operators.statistics.describe``, so the same definition applies to
a whole table, each entity in a panel, or each column across thousands of small files.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CROSS_SECTIONAL = "cross_sectional"
TIME_SERIES = "time_series"
PANEL = "panel"
UNDECIDED = "undecided"
SCALING_METHODS = ("robust", "zscore", "log1p", "boxcox", "decimal", "minmax")
OUTLIER_TREATMENTS = ("null", "clip", "mean", "keep")

# A value must exceed a bound by this fraction of the spread, so floating-point error is not flagged as an outlier.
TOLERANCE = 1e-9

# Fitted parameters keyed by name: either a struct column or a mapping to literal columns.
Parameters = Column | Mapping[str, Column]


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for adaptive cleaning.

    Attributes:
        max_missing: fraction of missing values above which a column is dropped instead of imputed.
        alpha: significance level; a column is considered normal if its normality test p-value exceeds it.
        extreme_deviations: number of mean absolute deviations from the median beyond which a value is extreme.
        extreme_share: fraction of rows with extreme values above which robust scaling is used.
        large_magnitude: maximum value, or ratio of magnitudes, above which decimal scaling is used.
        sigmas: outlier bounds for normal columns and residuals, in standard deviations.
        iqr_factor: outlier bounds for other columns, in interquartile ranges beyond the quartiles.
        wide_columns: number of numeric columns above which an isolation forest detects row-level outliers.
        contamination: fraction of rows flagged by the isolation forest.
        max_distinct: fraction of distinct values above which a column is high-cardinality.
        min_nonzero: fraction of non-zero values below which a column is sparse.
    """

    max_missing: float = 0.3
    alpha: float = 0.05
    extreme_deviations: float = 6.0
    extreme_share: float = 0.01
    large_magnitude: float = 1e4
    sigmas: float = 3.0
    iqr_factor: float = 1.5
    wide_columns: int = 10
    contamination: float = 0.01
    max_distinct: float = 0.9
    min_nonzero: float = 0.01


DEFAULT_RULES = CleaningRules()


def infer_table_shape(n_ids: Column, n_times: Column) -> Column:
    """Classify a table as panel, time series or cross-sectional from its distinct id and time counts.

    A count is null if the corresponding id or time column is not specified.
    """
    return (
        F.when((n_times > 1) & (n_ids > 1), PANEL)
        .when((n_times > 1) & (F.coalesce(n_ids, F.lit(1)) == 1), TIME_SERIES)
        .otherwise(CROSS_SECTIONAL)
    )


def choose_imputation() -> dict[str, Column]:
    """Choose the imputation for unordered numeric data: the mean if normally distributed, otherwise the median."""
    return {
        "fill_method": F.expr("if(is_normal, 'mean', 'median')"),
        "fill_value": F.expr("if(is_normal, mean, median)"),
    }


def choose_scaling_method(rules: CleaningRules) -> Column:
    """Choose a scaling method for a column's distribution, using the first rule that matches."""
    return F.expr(
        f"""CASE WHEN try_divide(n_extreme, n_rows) > {rules.extreme_share}D THEN 'robust'
                 WHEN is_normal THEN 'zscore'
                 WHEN min_value > 1 AND skewness > 1 THEN if(log_is_normal, 'log1p', 'boxcox')
                 WHEN max_value > {rules.large_magnitude}D
                   OR greatest(abs(min_value), abs(max_value))
                      / if(abs(min_value) > {1 / rules.large_magnitude}D, abs(min_value), 1D)
                      > {rules.large_magnitude}D THEN 'decimal'
                 ELSE 'minmax' END"""
    )


# The center and divisor of each linear scaling method, as SQL over column statistics.
_LINEAR_SCALINGS = {
    "robust": ("median", "q3 - q1"),
    "zscore": ("mean", "sqrt(var_pop)"),
    "decimal": (
        "0D",
        "pow(10D, ceil(log10(greatest(abs(min_value), abs(max_value)))))",
    ),
    "minmax": ("min_value", "max_value - min_value"),
}


def scaling_parameters() -> dict[str, Column]:
    """Return ``center`` and ``divisor`` expressions based on the ``method`` column. A zero divisor becomes 1."""
    center_cases, divisor_cases = (
        " ".join(
            f"WHEN '{method}' THEN {exprs[idx]}"
            for method, exprs in _LINEAR_SCALINGS.items()
        )
        for idx in (0, 1)
    )
    return {
        "center": F.expr(f"CASE method {center_cases} END"),
        "divisor": F.expr(f"coalesce(nullif(CASE method {divisor_cases} END, 0D), 1D)"),
    }


def scaled(value: Column, fitted: Parameters) -> Column:
    """Scale ``value`` using the fitted ``method``, ``center``, ``divisor`` and ``exponent``.

    Values outside the method's domain become null.
    """
    method = fitted["method"]
    exponent = fitted["exponent"]
    boxcox_value = F.coalesce(
        F.try_divide(F.expm1(exponent * F.ln(value)), exponent), F.ln(value)
    )
    return (
        F.when(method.isin("log1p"), F.log1p(value))
        .when(method.isin("boxcox"), boxcox_value)
        .otherwise((value - fitted["center"]) / fitted["divisor"])
    )


def outlier_bounds(detector: str, rules: CleaningRules) -> dict[str, Column]:
    """Return ``detector``, ``lower_bound``, ``upper_bound`` and ``slack`` expressions for "sigma", "iqr" or "auto"."""
    detectors = {
        "sigma": ("'sigma'", "mean", "mean", "stddev", f"{rules.sigmas}D"),
        "iqr": ("'iqr'", "q1", "q3", "(q3 - q1)", f"{rules.iqr_factor}D"),
    }
    detectors["auto"] = tuple(
        f"if(is_normal, {a}, {b})" for a, b in zip(detectors["sigma"], detectors["iqr"])
    )
    if detector not in detectors:
        raise ValueError(
            f"Unknown detector {detector!r}; choose from {list(detectors)}."
        )
    name, low, high, spread, factor = detectors[detector]
    return {
        "detector": F.expr(name),
        "lower_bound": F.expr(f"{low} - {factor} * {spread}"),
        "upper_bound": F.expr(f"{high} + {factor} * {spread}"),
        "slack": F.expr(f"{TOLERANCE}D * {spread}"),
    }


def is_out_of_bounds(value: Column, bounds: Parameters) -> Column:
    """Return whether a value is outside the fitted bounds, or false if the value or the bounds are missing."""
    excess = F.greatest(bounds["lower_bound"] - value, value - bounds["upper_bound"])
    return F.coalesce(excess > bounds["slack"], F.lit(False))


def clipped(value: Column, bounds: Parameters) -> Column:
    """A value moved to the nearer bound if it lies beyond one; a missing value stays missing."""
    low = bounds["lower_bound"]
    high = bounds["upper_bound"]
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def interpolate_linear(
    position: Column, before: Parameters, after: Parameters
) -> Column:
    """Interpolate linearly between two ``(at, value)`` points. If one is missing, return the value of the other."""
    rise = (after["value"] - before["value"]) * (position - before["at"])
    interpolated = before["value"] + F.try_divide(rise, after["at"] - before["at"])
    return F.coalesce(interpolated, before["value"], after["value"])


def redundancy_flags(rules: CleaningRules) -> dict[str, Column]:
    """Derive ``is_high_cardinality`` and ``is_sparse`` from ``n_distinct``, ``n_nonzero`` and ``n_rows``."""
    return {
        "is_high_cardinality": F.expr(
            f"(try_divide(n_distinct, n_rows) > {rules.max_distinct}D) IS TRUE"
        ),
        "is_sparse": F.expr(
            f"(try_divide(n_nonzero, n_rows) < {rules.min_nonzero}D) IS TRUE"
        ),
    }


def redundancy_reason(rules: CleaningRules) -> Column:
    """Return the reason a column would be pruned, or null if it would be retained."""
    flags = redundancy_flags(rules)
    return F.when(flags["is_high_cardinality"], "high_cardinality").when(
        flags["is_sparse"], "sparse"
    )
