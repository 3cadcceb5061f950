"""Normality tests expressed as SQL over per-group statistics, so that all groups are tested at once.

Samples of 20 or more values use D'Agostino-Pearson (D'Agostino, Belanger and D'Agostino 1990), which requires
only moments. Samples of 3 to 19 values use Shapiro-Wilk (Royston 1995), which requires the sorted values.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

MIN_SAMPLE_SIZE = 3
MIN_MOMENT_TEST_SIZE = 20
_SHAPIRO_SAMPLE_SIZES = range(MIN_SAMPLE_SIZE, MIN_MOMENT_TEST_SIZE)

# Royston's polynomial coefficients, lowest power first: corrections to the two outermost weights in 1 / sqrt(n),
# then the mean and log standard deviation of the transformed statistic, in n for n <= 11 and in ln(n) otherwise.
_OUTER_WEIGHT_COEFFS = (
    (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
    (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
_SHAPIRO_COEFFS_UP_TO_11 = (
    (0.5440, -0.39978, 0.025054, -0.0006714),
    (1.3822, -0.77857, 0.062767, -0.0020322),
)
_SHAPIRO_COEFFS_FROM_12 = (
    (-1.5861, -0.31082, -0.083751, 0.0038915),
    (-0.4803, -0.082676, 0.0030302),
)

# Abramowitz and Stegun 26.2.17: approximates the upper tail of the normal distribution to within 7.5e-8.
_NORMAL_TAIL_SCALE = 0.2316419
_NORMAL_TAIL_COEFFS = (
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)


def _evaluate_polynomial(coefficients: Sequence[float], x: float) -> float:
    return sum(coefficient * x**power for power, coefficient in enumerate(coefficients))


def shapiro_weights(n: int) -> list[float]:
    """Return the Shapiro-Wilk weights for a sorted sample of size ``n``."""
    if n == 3:
        return [-math.sqrt(0.5), 0.0, math.sqrt(0.5)]
    scores = [
        NormalDist().inv_cdf((rank - 0.375) / (n + 0.25)) for rank in range(1, n + 1)
    ]
    outer_weights = [
        scores[-offset] / math.hypot(*scores)
        + _evaluate_polynomial(correction, n**-0.5)
        for offset, correction in enumerate(
            _OUTER_WEIGHT_COEFFS[: 2 if n > 5 else 1], 1
        )
    ]
    inner_scores = scores[len(outer_weights) : -len(outer_weights)]
    scale = math.sqrt(
        1 - 2 * sum(weight**2 for weight in outer_weights)
    ) / math.hypot(*inner_scores)
    return (
        [-weight for weight in outer_weights]
        + [score * scale for score in inner_scores]
        + outer_weights[::-1]
    )


def _shapiro_constants(n: int) -> dict:
    (mean_coeffs, log_stddev_coeffs), x = (
        (_SHAPIRO_COEFFS_UP_TO_11, n)
        if n <= 11
        else (_SHAPIRO_COEFFS_FROM_12, math.log(n))
    )
    return {
        "weights": shapiro_weights(n),
        "mean": _evaluate_polynomial(mean_coeffs, x),
        "deviation": math.exp(_evaluate_polynomial(log_stddev_coeffs, x)),
    }


_SHAPIRO_BY_SIZE = (
    f"from_json('{json.dumps([_shapiro_constants(n) for n in _SHAPIRO_SAMPLE_SIZES])}', "
    "'array<struct<weights: array<double>, mean: double, deviation: double>>')"
)


def with_normality(stats_df: DataFrame, alpha: float, prefix: str = "") -> DataFrame:
    """Add ``statistic`` (K-squared or W), ``p_value`` and ``is_normal`` to a DataFrame of statistics.

    Requires the columns ``n``, ``min_value``, ``max_value``, ``var_pop``, ``skew_pop``, ``kurt_pop`` (excess) and
    ``few_values``. ``prefix`` applies to the last four and to the output columns, for testing a transform of the
    same values. Constant samples and samples with fewer than three values are never classified as normal.
    """
    values_col = f"{prefix}few_values"
    p_value_col = f"{prefix}p_value"
    use_shapiro = f"min_value < max_value AND n BETWEEN {_SHAPIRO_SAMPLE_SIZES[0]} AND {_SHAPIRO_SAMPLE_SIZES[-1]}"
    tail_sql = " + ".join(
        f"{coeff}D * pow(_t, {power})"
        for power, coeff in enumerate(_NORMAL_TAIL_COEFFS, 1)
    )
    projections = (
        {
            "_n": f"if(min_value < max_value AND n >= {MIN_MOMENT_TEST_SIZE}, double(n), NULL)",
            "_small": f"if({use_shapiro}, {_SHAPIRO_BY_SIZE}[int(n) - {MIN_SAMPLE_SIZE}], NULL)",
        },
        {
            "_skew": f"{prefix}skew_pop * sqrt((_n + 1D) * (_n + 3D) / (6D * (_n - 2D)))",
            "_w2": """sqrt(6D * (_n * _n + 27D * _n - 70D) * (_n + 1D) * (_n + 3D)
                           / ((_n - 2D) * (_n + 5D) * (_n + 7D) * (_n + 9D)) - 2D) - 1D""",
            "_kurt": f"""({prefix}kurt_pop + 6D / (_n + 1D)) * (_n + 1D)
                         / sqrt(24D * _n * (_n - 2D) * (_n - 3D) / ((_n + 3D) * (_n + 5D)))""",
            "_r": """6D * (_n * _n - 5D * _n + 2D) / ((_n + 7D) * (_n + 9D))
                     * sqrt(6D * (_n + 3D) * (_n + 5D) / (_n * (_n - 2D) * (_n - 3D)))""",
            "_w": f"""try_divide(
                          pow(aggregate(zip_with(_small.weights, {values_col}, (a, x) -> a * (x - {values_col}[0])),
                                        0D, (total, term) -> total + term), 2D),
                          n * {prefix}var_pop)""",
        },
        {
            "_a": "6D + 8D / _r * (2D / _r + sqrt(1D + 4D / (_r * _r)))",
            "_z": """(if(n <= 11, -ln(0.459D * n - 2.273D - ln(1D - _w)), ln(1D - _w)) - _small.mean)
                     / _small.deviation""",
        },
        {
            "_k2": """pow(asinh(_skew * sqrt((_w2 - 1D) / 2D)), 2D) / (ln(_w2) / 2D)
                      + 4.5D * _a * pow(1D - 2D / (9D * _a)
                          - cbrt(try_divide(1D - 2D / _a, 1D + _kurt * sqrt(2D / (_a - 4D)))), 2D)""",
            "_t": f"1D / (1D + {_NORMAL_TAIL_SCALE}D * abs(_z))",
        },
        {
            f"{prefix}statistic": "if(_w > 1D, 1D, coalesce(_w, _k2))",
            p_value_col: f"""CASE WHEN _w IS NULL THEN exp(-_k2 / 2D)
                              WHEN _w >= 1D THEN 1D
                              WHEN n = 3 THEN greatest(0D, 6D / pi() * asin(sqrt(_w)) - 2D)
                              WHEN _z IS NULL THEN 0D
                              ELSE abs(double(_z < 0D) - exp(-_z * _z / 2D) / sqrt(2D * pi()) * ({tail_sql}))
                         END""",
        },
        {f"{prefix}is_normal": f"coalesce(nanvl({p_value_col}, 0D) > {alpha}D, false)"},
    )
    for projection in projections:
        stats_df = stats_df.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in projection.items()]
        )
    return stats_df.drop(
        *[
            name
            for projection in projections
            for name in projection
            if name.startswith("_")
        ]
    )
