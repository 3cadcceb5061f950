"""Dry run that reports the effect of imputation and outlier clipping on each measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidyloom.functions.rules import DEFAULT_RULES, CleaningRules, choose_imputation
from tidyloom.operators import outliers, statistics
from tidyloom.operators.impute import apply_fill_values
from tidyloom.runtime import local_table


def cleaning_impact(
    df: DataFrame, columns: Sequence[str], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each column's imputed and clipped counts, and its mean and sample stddev before and after cleaning."""
    stats_before = statistics.describe(df, columns, rules=rules).withColumns(
        choose_imputation()
    )
    imputed_df = apply_fill_values(df, stats_before, columns)
    clipped_df, log = outliers.treat_outliers(imputed_df, columns, "clip", rules)
    clipped_counts = {decision.column_name: decision.n_cells for decision in log}
    stats_after = {
        row.column_name: (row.mean, row.stddev)
        for row in statistics.moments(clipped_df, columns).collect()
    }
    rows = [
        (
            name,
            n_rows - n if n else 0,
            clipped_counts.get(name, 0),
            mean,
            stddev,
            *stats_after.get(name, (None, None)),
        )
        for name, n_rows, n, mean, stddev in stats_before.select(
            "column_name", "n_rows", "n", "mean", "stddev"
        ).collect()
    ]
    schema = (
        "column_name string, n_filled long, n_clipped long, "
        "mean_before double, stddev_before double, mean_after double, stddev_after double"
    )
    return local_table(df.sparkSession, rows, schema)
