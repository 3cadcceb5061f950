"""Reference pandas implementations of the cleaning rules, applied to one column and one series at a time."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from numpy.polynomial.polynomial import polyval


def shapiro(sample: np.ndarray) -> tuple[float, float]:
    """Return the Shapiro-Wilk W statistic and p-value, using algorithm AS R94."""
    x, n = np.sort(sample), len(sample)
    m = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    a_n = m[-1] / math.sqrt(m @ m) + polyval(
        n**-0.5, [0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
    )
    a_n_minus_1 = m[-2] / math.sqrt(m @ m) + polyval(
        n**-0.5, [0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
    )
    if n == 3:
        a, a_n = np.zeros(3), math.sqrt(0.5)
    elif n <= 5:
        a = m / math.sqrt((m @ m - 2 * m[-1] ** 2) / (1 - 2 * a_n**2))
    else:
        a = m / math.sqrt(
            (m @ m - 2 * m[-1] ** 2 - 2 * m[-2] ** 2)
            / (1 - 2 * a_n**2 - 2 * a_n_minus_1**2)
        )
        a[1], a[-2] = -a_n_minus_1, a_n_minus_1
    a[0], a[-1] = -a_n, a_n
    w = min((a @ (x - x.mean())) ** 2 / ((x - x.mean()) ** 2).sum(), 1 - 1e-16)
    if n == 3:
        return w, max(
            0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        )
    if n <= 11:
        y = -math.log(-2.273 + 0.459 * n - math.log(1 - w))
        mean = polyval(n, [0.544, -0.39978, 0.025054, -6.714e-4])
        log_std = polyval(n, [1.3822, -0.77857, 0.062767, -0.0020322])
    else:
        y = math.log(1 - w)
        mean = polyval(math.log(n), [-1.5861, -0.31082, -0.083751, 0.0038915])
        log_std = polyval(math.log(n), [-0.4803, -0.082676, 0.0030302])
    return w, 1 - NormalDist(mean, math.exp(log_std)).cdf(y)


def omnibus_p_value(sample: np.ndarray) -> float:
    n, d = len(sample), sample - sample.mean()
    g1 = (d**3).mean() / (d**2).mean() ** 1.5
    b2 = (d**4).mean() / (d**2).mean() ** 2
    beta = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2 = math.sqrt(2 * (beta - 1)) - 1
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    z1 = math.asinh(y * math.sqrt((w2 - 1) / 2)) / math.sqrt(math.log(w2) / 2)
    u = (b2 - 3 * (n - 1) / (n + 1)) / math.sqrt(
        24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    )
    r = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    a = 6 + 8 / r * (2 / r + math.sqrt(1 + 4 / r**2))
    z2 = (
        1 - 2 / (9 * a) - np.cbrt((1 - 2 / a) / (1 + u * math.sqrt(2 / (a - 4))))
    ) / math.sqrt(2 / (9 * a))
    return math.exp(-(z1**2 + z2**2) / 2)


def is_normal(column: pd.Series) -> bool:
    x = column.dropna().to_numpy(float)
    if len(x) < 3 or x.min() == x.max():
        return False
    return (omnibus_p_value(x) if len(x) >= 20 else shapiro(x)[1]) > 0.05


def fit_box_cox_exponent(column: pd.Series) -> float:
    """Fit the Box-Cox exponent by ternary search on the profile likelihood, in extended precision."""
    logs = np.log(column.dropna().to_numpy(np.longdouble))
    logs -= logs.mean()
    low, high = np.longdouble(-5), np.longdouble(5)
    while high - low > 1e-10:
        a = low + (high - low) * 0.45
        b = low + (high - low) * 0.56
        low, high = (
            (low, b)
            if np.var(np.expm1(a * logs) / a) < np.var(np.expm1(b * logs) / b)
            else (a, high)
        )
    return float(low)


def choose_scaling_method(column: pd.Series) -> str:
    x = column.dropna()
    n_extreme = ((x - x.median()).abs() > 6 * (x - x.mean()).abs().mean()).sum()
    is_skewed = x.min() > 1 and x.skew() > 1
    conditions = {
        "robust": 100 * n_extreme > len(column),
        "zscore": is_normal(x),
        "log1p": is_skewed and is_normal(np.log1p(x)),
        "boxcox": is_skewed,
        "decimal": x.max() > 1e4
        or x.abs().max() > 1e4 * (abs(x.min()) if abs(x.min()) > 1e-4 else 1),
        "minmax": True,
    }
    return next(method for method, is_applicable in conditions.items() if is_applicable)


def scale(
    column: pd.Series, method: str, fit_data: pd.Series | None = None
) -> pd.Series:
    x = column if fit_data is None else fit_data
    if method == "log1p":
        return np.log1p(column.where(column > -1))
    if method == "boxcox":
        exponent = fit_box_cox_exponent(x)
        return np.expm1(exponent * np.log(column.where(column > 0))) / exponent
    if method == "decimal":
        return column / 10.0 ** math.ceil(math.log10(x.abs().max()))
    center, spread = {
        "robust": (x.median(), x.quantile(0.75) - x.quantile(0.25)),
        "zscore": (x.mean(), x.std(ddof=0)),
        "minmax": (x.min(), x.max() - x.min()),
    }[method]
    return (column - center) / (spread or 1)


def bounds(
    column: pd.Series, *, by_quartiles: bool = False
) -> tuple[str, float, float, pd.Series]:
    """Return the outlier detection method, its lower and upper bounds, and the outlier mask."""
    if not by_quartiles and is_normal(column):
        method, spread = "sigma", column.std()
        low = column.mean() - 3 * spread
        high = column.mean() + 3 * spread
    else:
        method = "iqr"
        spread = column.quantile(0.75) - column.quantile(0.25)
        low = column.quantile(0.25) - 1.5 * spread
        high = column.quantile(0.75) + 1.5 * spread
    return (
        method,
        low,
        high,
        (column < low - 1e-9 * spread) | (column > high + 1e-9 * spread),
    )


def fill(column: pd.Series, entities: pd.Series | None = None) -> tuple[pd.Series, str]:
    """Impute missing values and return the column and the method used.

    Rows must already be sorted. If ``entities`` is given, numeric values are interpolated within each entity.
    """
    if column.dtype.kind in "fi":
        if entities is not None:
            return (
                column.groupby(entities).transform(
                    pd.Series.interpolate, limit_direction="both"
                ),
                "interpolate",
            )
        method = "mean" if is_normal(column) else "median"
        return column.fillna(column.agg(method)), method
    non_null = column.dropna()
    if len(non_null) and not isinstance(non_null.iloc[0], (str, bool)):
        source_idx = pd.Series(column.index, column.index).where(column.notna())
        source_idx = (
            source_idx.ffill()
            if entities is None
            else source_idx.groupby(entities).ffill()
        )
        return source_idx.map(column), "ffill"
    ranked = sorted(Counter(non_null).items(), key=lambda item: (-item[1], item[0]))
    return (
        pd.Series(
            [ranked[0][0] if pd.isna(cell) else cell for cell in column],
            column.index,
            object,
        ),
        "mode",
    )


@cache
def _regression_weights(first: int, size: int, window: int) -> np.ndarray:
    """Return weights that evaluate a tricube-weighted linear fit at offset 0.

    The fit uses ``size`` points starting at offset ``first``.
    """
    d = np.arange(first, first + size)
    w = (1 - (np.abs(d) / (np.abs(d).max() + (window - size) // 2)) ** 3) ** 3
    s0, s1, s2 = w.sum(), w @ d, w @ d**2
    return w * (s2 - s1 * d) / (s0 * s2 - s1 * s1) if s2 else w


def _loess(y: np.ndarray, window: int, positions: Sequence[int]) -> np.ndarray:
    size, fitted = min(len(y), window), []
    for pos in positions:
        start = max(0, min(pos - window // 2, len(y) - window))
        fitted.append(
            _regression_weights(start - pos, size, window) @ y[start : start + size]
        )
    return np.array(fitted)


def stl(
    y: np.ndarray, period: int = 24, windows: tuple[int, int, int] = (13, 25, 41)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the STL trend and seasonal components, fitting a weighted regression at every point of each smoother."""
    n, trend = len(y), np.zeros(len(y))
    for _ in range(5):
        cycle = np.empty(n + 2 * period)
        for phase in range(period):
            subseries = (y - trend)[phase::period]
            cycle[phase::period] = _loess(
                subseries, windows[0], range(-1, len(subseries) + 1)
            )
        low_pass = cycle
        for width in (period, period, 3):
            low_pass = np.convolve(low_pass, np.ones(width) / width, "valid")
        seasonal = cycle[period:-period] - _loess(low_pass, windows[1], range(n))
        trend = _loess(y - seasonal, windows[2], range(n))
    return trend, seasonal


def decompose(column: pd.Series, entities: pd.Series) -> pd.DataFrame:
    """Return per-row STL components and the outlier threshold for each series with at least 48 rows and no nulls."""
    frames = []
    for _, observed in column.groupby(entities):
        if len(observed) >= 48 and observed.notna().all():
            trend, seasonal = stl(observed.to_numpy())
            components = pd.DataFrame(
                {"observed": observed, "trend": trend, "seasonal": seasonal}
            )
            components["residual"] = observed - trend - seasonal
            frames.append(
                components.assign(
                    threshold=max(
                        3 * components.residual.std(), 1e-9 * observed.abs().max()
                    )
                )
            )
    return pd.concat(frames)


def get_prune_reason(column: pd.Series) -> str | None:
    if 10 * column.nunique() > 9 * len(column):
        return "high_cardinality"
    return "sparse" if 100 * sum(cell != 0 for cell in column) < len(column) else None


def clean_column(
    column: pd.Series,
    entities: pd.Series | None,
    *,
    spare: bool,
    seasonal: bool = False,
    flags: pd.Series | None = None,
    treatment: str = "null",
    drop_if_incomplete: bool = False,
) -> tuple[pd.Series | None, list[tuple]]:
    """Run the six cleaning stages on one column.

    Return the cleaned column (None if dropped) and a log of (stage, action, reason, cell count) rows.
    ``spare`` exempts the column from the final pruning stage.
    """
    log = []
    if 10 * column.isna().sum() > 3 * len(column):
        return None, [(1, "drop", "missing", column.isna().sum())]
    if column.isna().any():
        column, method = fill(column, entities)
        log.append((2, "impute", method, None))
    if column.dtype.kind in "fi":
        method = choose_scaling_method(column)
        column = scale(column, method)
        log.append((3, "scale", method, None))
        if flags is None:
            flags = bounds(column, by_quartiles=entities is not None)[3]
        if seasonal:
            components = decompose(column, entities)
            flags.loc[components.index] = (
                components.residual.abs() > components.threshold
            )
        if flags.any():
            clipped = column.clip(*bounds(column)[1:3])
            mean_imputed = column.mask(flags, column.mean())
            column = {
                "null": column.mask(flags),
                "clip": clipped,
                "mean": mean_imputed,
                "keep": column,
            }[treatment]
            log.append((4, "outlier", treatment, flags.sum()))
    if column.isna().any():
        if drop_if_incomplete:
            return None, [*log, (5, "drop", "manual", None)]
        column, method = fill(column, entities)
        log.append((5, "impute", method, None))
        log += (
            [(5, "unresolved", "missing", column.isna().sum())]
            if column.isna().any()
            else []
        )
    reason = None if spare else get_prune_reason(column)
    return (None, [*log, (6, "drop", reason, None)]) if reason else (column, log)


def sort_by_series(
    df: pd.DataFrame, order_by: Sequence[str], entity_col: str | None = None
) -> tuple[pd.DataFrame, pd.Series]:
    """Return the sorted DataFrame and a series id for each row."""
    df = df.sort_values(list(order_by), na_position="last")
    return df, (
        df.groupby(entity_col, dropna=False).ngroup()
        if entity_col
        else pd.Series(0, df.index)
    )


def compute_chart_data(x: np.ndarray) -> tuple:
    """Return a sample's min, max, box plot statistics, histogram and kernel density estimate."""
    (q1, median, q3), span, n = np.quantile(x, [0.25, 0.5, 0.75]), np.ptp(x), len(x)
    if span < 1e-12:
        return x.min(), x.max(), x.min(), q1, median, q3, x.max(), 0, 1, [1], [n], []
    inliers = x[~bounds(pd.Series(x), by_quartiles=True)[3]]
    freedman_diaconis_bins = (
        span * n ** (1 / 3) / (2 * (q3 - q1)) if q3 - q1 >= 1e-9 * span else 0
    )
    n_bins = math.ceil(max(math.log2(n) + 1, freedman_diaconis_bins) - 1e-9)
    bins = np.unique(
        [min(int((v - x.min()) / (span / n_bins) + 1e-9) + 1, n_bins) for v in x],
        return_counts=True,
    )
    bandwidth = x.std(ddof=1) * n**-0.2
    kernels = np.exp(
        -(((np.linspace(x.min(), x.max(), 200)[:, None] - x) / bandwidth) ** 2) / 2
    )
    box_stats = inliers.min(), q1, median, q3, inliers.max(), n - len(inliers)
    return (
        x.min(),
        x.max(),
        *box_stats,
        n_bins,
        *bins,
        kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi)),
    )
