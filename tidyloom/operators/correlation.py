"""Correlation matrix for tables with missing values, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.columns import number_sql
from tidyloom.operators import statistics
from tidyloom.operators.features import gram_matrix, standardized_sql
from tidyloom.runtime import local_table

# A variance below this fraction of its uncentered sum of squares has lost too much precision to cancellation.
_CONDITIONING_THRESHOLD = 1e-3


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of ``column_a`` and ``column_b`` over their ``n_pairs`` complete rows.

    The correlation is null if either column is constant. One matrix product per batch yields the sums for all column
    pairs. In the rare case that a pair's values are constant, or far from the rest of their column, the correlation
    is recomputed from that pair's rows alone.
    """
    schema = "column_a string, column_b string, n_pairs long, correlation double"
    if not columns:
        return local_table(df.sparkSession, [], schema)
    scaling_params = {
        row.column_name: (row.mean, row.stddev)
        for row in statistics.moments(df, columns).collect()
    }
    z_scores = [
        standardized_sql(name, *scaling_params.get(name, (None, None)))
        for name in columns
    ]
    not_null_flags = [f"double({number_sql(name)} IS NOT NULL)" for name in columns]
    vector = F.expr(
        f"array({', '.join([*not_null_flags, *z_scores, *[f'{z_score} * {z_score}' for z_score in z_scores]])})"
    )
    n_cols = len(columns)
    blocks = gram_matrix(df, vector, 3 * n_cols).reshape(3, n_cols, 3, n_cols)
    counts = blocks[0, :, 0]
    sums = blocks[1, :, 0]
    sum_squares = blocks[2, :, 0]
    cross_products = blocks[1, :, 1]

    divisors = np.maximum(counts, 1)
    centered_ss = sum_squares - sums * sums / divisors
    stable_ss = np.where(
        centered_ss > _CONDITIONING_THRESHOLD * sum_squares, centered_ss, np.nan
    )
    matrix = (cross_products - sums * sums.T / divisors) / np.sqrt(
        stable_ss * stable_ss.T
    )
    has_variance = np.diag(sum_squares) > 0
    unstable_pairs = np.argwhere(
        np.triu(np.isnan(matrix) & (counts > 1) & np.outer(has_variance, has_variance))
    ).tolist()
    for idx, correlation in _recompute_pairwise_correlations(
        df, [(columns[a], columns[b]) for a, b in unstable_pairs]
    ).items():
        a, b = unstable_pairs[idx]
        matrix[a, b] = matrix[b, a] = correlation

    rows = [
        (
            columns[a],
            columns[b],
            int(counts[a, b]),
            None if np.isnan(value) else float(value),
        )
        for (a, b), value in np.ndenumerate(matrix.clip(-1, 1))
    ]
    return local_table(df.sparkSession, rows, schema)


def _recompute_pairwise_correlations(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> dict[int, float]:
    """Return correlations keyed by pair index, for the pairs whose columns both vary over their complete rows."""
    if not column_pairs:
        return {}
    stack_args = ", ".join(
        f"{idx}, {number_sql(a)}, {number_sql(b)}"
        for idx, (a, b) in enumerate(column_pairs)
    )
    complete_df = df.selectExpr(
        f"stack({len(column_pairs)}, {stack_args}) AS (entry, a, b)"
    ).dropna()
    corr_sql = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    corr_df = complete_df.groupBy("entry").agg(
        F.expr(f"if(min(a) < max(a) AND min(b) < max(b), {corr_sql}, NULL) AS ratio")
    )
    return dict(corr_df.dropna().collect())
