"""Fit imputation and scaling parameters once and apply them to new batch or streaming data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidyloom.functions.rules import DEFAULT_RULES, CleaningRules
from tidyloom.operators.impute import apply_fill_values, fit_fill_values
from tidyloom.operators.scale import PARAMETERS, apply_scalings, fit_scalings
from tidyloom.runtime import local_table, collect_to_local_table


def fit_recipe(
    df: DataFrame, columns: Sequence[str], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per column with its fill value and scaling parameters, which can be saved as a regular table."""
    fill_values = fit_fill_values(df, columns, rules=rules)
    imputed_df = apply_fill_values(df, fill_values, columns)
    scaling_params = fit_scalings(imputed_df, columns, rules=rules).select(
        "column_name", *PARAMETERS
    )
    params_by_column = {name: params for name, *params in scaling_params.collect()}
    rows = [(*row, *params_by_column[row.column_name]) for row in fill_values.collect()]
    return local_table(
        df.sparkSession,
        rows,
        StructType([*fill_values.schema, *scaling_params.schema[1:]]),
    ).coalesce(1)


def apply_recipe(df: DataFrame, recipe: DataFrame) -> DataFrame:
    """Apply imputation and scaling as a stateless, row-wise projection, without refitting or clipping."""
    local_recipe = collect_to_local_table(recipe)
    columns = [row.column_name for row in local_recipe.collect()]
    return apply_scalings(
        apply_fill_values(df, local_recipe, columns), local_recipe, columns
    )
