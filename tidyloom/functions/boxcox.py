"""Maximum-likelihood estimation of the Box-Cox exponent for a small weighted sample (Box and Cox 1964)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MAX_EXPONENT = 5.0
LOG_MOMENTS_SQL = "array(double(count(*)), avg(ln(value)), stddev_pop(ln(value)), coalesce(skewness(ln(value)), 0D))"
_BISECTION_STEPS = 44
_NUM_LOG_BINS = 2048


def fit_exponent(log_values: np.ndarray, weights: np.ndarray | None = None) -> float:
    """Fit the maximum-likelihood exponent in [-5, 5] from log-transformed values.

    After dividing the values by their geometric mean, maximizing the likelihood is equivalent to minimizing the
    variance of the transformed values. That variance is convex in the exponent, so bisection on its slope finds
    the optimum.
    """
    norm_weights = (
        np.full(len(log_values), 1 / len(log_values))
        if weights is None
        else weights / weights.sum()
    )
    centered = log_values - norm_weights @ log_values
    low, high = -MAX_EXPONENT, MAX_EXPONENT
    with np.errstate(over="ignore", invalid="ignore"):
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            low, high = (
                (low, mid)
                if _variance_slope(centered, norm_weights, mid) > 0
                else (mid, high)
            )
    return (low + high) / 2


def _variance_slope(
    log_values: np.ndarray, norm_weights: np.ndarray, exponent: float
) -> float:
    if exponent == 0:
        transformed = log_values
        derivative = log_values * log_values / 2
    else:
        transformed = np.expm1(exponent * log_values) / exponent
        derivative = log_values * transformed + (log_values - transformed) / exponent
    slope = norm_weights @ ((transformed - norm_weights @ transformed) * derivative)
    # Overflow only occurs far beyond the optimum, where the slope has the same sign as the exponent.
    return slope if np.isfinite(slope) else exponent


def box_cox(log_values: np.ndarray, exponent: float) -> np.ndarray:
    return np.expm1(exponent * log_values) / exponent if exponent else log_values


def log_bin_sql(min_log: str, max_log: str) -> str:
    """Return SQL for the equal-width bin index of ``ln(value)`` between ``min_log`` and ``max_log``."""
    return f"floor(try_divide(ln(value) - {min_log}, {max_log} - {min_log}) * {_NUM_LOG_BINS})"


def moment_matched_points(
    bins: Sequence[Sequence[float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return log values and weights for two points per bin that match the bin's ``LOG_MOMENTS_SQL`` moments."""
    moments = np.stack(bins)
    size, mean, stddev, skew = moments[np.argsort(moments[:, 1])].T
    half_skew = np.nan_to_num(skew) / 2
    half_width = np.sqrt(1 + half_skew**2)
    lower_fraction = (1 + half_skew / half_width) / 2
    log_values = np.concatenate(
        [
            mean + stddev * (half_skew - half_width),
            mean + stddev * (half_skew + half_width),
        ]
    )
    return log_values, np.concatenate(
        [size * lower_fraction, size * (1 - lower_fraction)]
    )
