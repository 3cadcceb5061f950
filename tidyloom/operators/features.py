"""Dimensionality reduction: principal component analysis (PCA) and ANOVA feature selection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.columns import (
    column,
    nan_to_null,
    number_sql,
    unpivot_numeric_columns,
    quote_identifiers,
)
from tidyloom.functions.matrices import principal_axes, to_matrix
from tidyloom.operators import statistics
from tidyloom.operators.group_summary import moment_aggregates
from tidyloom.runtime import local_table


def gram_matrix(df: DataFrame, vector: Column, vector_size: int) -> np.ndarray:
    """Sum the outer product of ``vector`` with itself over all rows. Each task emits one small partial matrix."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((vector_size, vector_size))
        for batch in batches:
            if batch.num_rows:
                rows = to_matrix(batch.column(0))
                total += rows.T @ rows
        yield pa.record_batch(
            {"entry": np.arange(vector_size * vector_size), "total": total.ravel()}
        )

    partial_df = df.select(vector.alias("vector")).mapInArrow(
        compute_partial_sums, "entry long, total double"
    )
    sums = partial_df.groupBy("entry").agg(F.sum("total").alias("total")).toArrow()
    gram = np.zeros(vector_size * vector_size)
    gram[sums["entry"].to_numpy()] = sums["total"].to_numpy()
    return gram.reshape(vector_size, vector_size)


def standardized_sql(name: str, mean: float | None, stddev: float | None) -> str:
    """Build SQL for a column's z-score. Missing values (imputed with the mean) and constant columns become 0."""
    return (
        f"coalesce(({number_sql(name)} - {mean!r}D) / {stddev!r}D, 0D)"
        if stddev
        else "0D"
    )


def fit_components(
    df: DataFrame, columns: Sequence[str], n_components: int = 3
) -> DataFrame:
    """Fit PCA on the mean-imputed, standardised columns and return the model as a table that can be persisted.

    The table has one row per ``component`` (1-based) and ``column_name``, with ``mean``, ``deviation``, ``loading``
    and the component's ``explained_variance``.
    """
    if not 0 < n_components <= len(columns):
        raise ValueError(
            f"Cannot take {n_components} components of {len(columns)} columns."
        )
    imputed_stddev_sql = "sqrt(var_pop * n / n_rows)"
    moments = (
        statistics.moments(df, columns)
        .selectExpr("column_name", "n_rows", "mean", imputed_stddev_sql)
        .collect()
    )
    scaling_params = dict.fromkeys(columns, (None, None)) | {
        name: (mean, stddev) for name, _, mean, stddev in moments
    }
    z_scores_sql = ", ".join(
        standardized_sql(name, *params) for name, params in scaling_params.items()
    )
    gram = gram_matrix(df, F.expr(f"array({z_scores_sql})"), len(columns))
    variances, axes = principal_axes(gram / (moments[0].n_rows if moments else 1))
    rows = [
        (
            component + 1,
            name,
            *scaling_params[name],
            float(axes[slot, component]),
            float(variances[component]),
        )
        for component in range(n_components)
        for slot, name in enumerate(columns)
    ]
    schema = "component int, column_name string, mean double, deviation double, loading double, explained_variance double"
    return local_table(df.sparkSession, rows, schema)


def apply_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Replace the fitted columns with the principal component scores ``pc1``, ``pc2`` and so on."""
    loadings = sorted(
        components_df.select(
            "component", "column_name", "mean", "deviation", "loading"
        ).collect()
    )
    component_terms: dict[int, list[str]] = {}
    for component, name, mean, stddev, loading in loadings:
        component_terms.setdefault(component, []).append(
            f"{standardized_sql(name, mean, stddev)} * {loading!r}D"
        )
    feature_cols = {row.column_name for row in loadings}
    passthrough_cols = quote_identifiers(
        name for name in df.columns if name not in feature_cols
    )
    return df.selectExpr(
        *passthrough_cols,
        *[
            f"{' + '.join(terms)} AS pc{component}"
            for component, terms in component_terms.items()
        ],
    )


def rank_features(
    df: DataFrame, columns: Sequence[str], label: str, n_selected: int = 5
) -> DataFrame:
    """Compute each column's one-way ANOVA ``f_value`` against ``label``; flag the top ``n_selected`` as ``is_selected``.

    The F-value is null if there are fewer than two classes or no within-class variance.
    """
    labelled_df = (
        nan_to_null(df).withColumn("_label", column(label)).filter("_label IS NOT NULL")
    )
    values_df = unpivot_numeric_columns(labelled_df, columns, ["_label"]).filter(
        "value IS NOT NULL"
    )
    class_stats_df = (
        values_df.groupBy("slot", "_label")
        .agg(*moment_aggregates())
        .select("slot", "n", "mean", "var_pop")
    )
    grand_mean_df = class_stats_df.groupBy("slot").agg(
        F.expr("sum(n * mean) / sum(n) AS grand_mean")
    )
    ms_between = "try_divide(sum(n * pow(mean - grand_mean, 2)), count(*) - 1)"
    ms_within = "try_divide(sum(n * var_pop), sum(n) - count(*))"
    f_values_df = (
        class_stats_df.join(grand_mean_df, "slot")
        .groupBy("slot")
        .agg(F.sum("n"), F.expr(f"try_divide({ms_between}, {ms_within})"))
    )
    scores = dict.fromkeys(columns, (0, None)) | {
        columns[slot]: (n, f_value) for slot, n, f_value in f_values_df.collect()
    }
    ranking = sorted(
        (-f_value, name) for name, (_, f_value) in scores.items() if f_value is not None
    )
    selected = {name for _, name in ranking[:n_selected]}
    rows = [
        (name, n, f_value, name in selected) for name, (n, f_value) in scores.items()
    ]
    return local_table(
        df.sparkSession,
        rows,
        "column_name string, n long, f_value double, is_selected boolean",
    )
