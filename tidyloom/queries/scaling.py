"""Queries for feature scaling and dimensionality reduction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyloom.functions.columns import resolve_columns
from tidyloom.operators import features, scale, statistics
from tidyloom.plans.cleaning import write_log
from tidyloom.plans.recipe import apply_recipe, fit_recipe
from tidyloom.queries.tables import (
    ASSAYS,
    FIRM_MEASURES,
    GRID_MEASURES,
    load,
    output_folder,
)
from tidyloom.sources.formats import write_parquet


def scale_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each firm measure with one of six methods based on its distribution, and log the selected methods."""
    firms = load(spark, data_dir, "firm_survey").select("response_id", *FIRM_MEASURES)
    scaled_df, log = scale.scale_auto(firms, FIRM_MEASURES)
    write_log(spark, log, f"{output_folder(spark, 'scale_auto')}/log")
    return scaled_df


def scale_auto_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each grid measure based on its distribution, rescale it to [0, 1] and log both steps."""
    ticks = load(spark, data_dir, "grid_load").select("tick_id", *GRID_MEASURES)
    scaled_df, log = scale.scale_auto(ticks, GRID_MEASURES, unit_range=True)
    write_log(spark, log, f"{output_folder(spark, 'scale_auto_unit')}/log")
    return scaled_df


def exclude_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the assays to [0, 1], leaving columns excluded by position or name unchanged."""
    assays = load(spark, data_dir, "specimen_assays")
    excluded_columns = resolve_columns(assays.columns, "3, assay_05, 40, Assay_06")
    return scale.scale(
        assays, [name for name in ASSAYS if name not in excluded_columns], "minmax"
    )


def scale_choice_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a scaling method for each firm and measure based on that firm's readings."""
    readings = load(spark, data_dir, "meter_readings").filter("firm_id IS NOT NULL")
    scaling_methods = scale.choose_scalings(
        readings, ["energy_kwh", "voltage", "temp_c"], ["firm_id"]
    )
    return scaling_methods.selectExpr(
        "firm_id", "column_name", "n_rows", "n AS n_values", "method"
    )


def _scale_per_firm(
    spark: SparkSession, data_dir: str, measures: Sequence[str], method: str
) -> DataFrame:
    readings = load(spark, data_dir, "meter_readings").select(
        "reading_id", "firm_id", *measures
    )
    return scale.scale(readings, measures, method, ["firm_id"])


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply robust scaling to outlier-prone meter measures using each firm's exact median and IQR."""
    return _scale_per_firm(spark, data_dir, ["energy_kwh", "voltage"], "robust")


def scale_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise voltage and temperature to mean 0 and population standard deviation 1 within each firm."""
    return _scale_per_firm(spark, data_dir, ["voltage", "temp_c"], "zscore")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each assay to [0, 1]. Constant columns map to 0."""
    return scale.scale(
        load(spark, data_dir, "specimen_assays").drop("grade"), ASSAYS, "minmax"
    )


def scale_log1p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ln(1 + x) to right-skewed firm measures, returning null where it is undefined."""
    measures = ["payroll", "floor_area", "revenue"]
    return scale.scale(
        load(spark, data_dir, "firm_survey").select("response_id", *measures),
        measures,
        "log1p",
    )


def scale_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale large monetary measures to [-1, 1] by dividing each by a power of ten."""
    measures = ["revenue", "capital", "subsidy"]
    return scale.scale(
        load(spark, data_dir, "firm_survey").select("response_id", *measures),
        measures,
        "decimal",
    )


def scale_boxcox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a maximum-likelihood Box-Cox transform to skewed firm measures, falling back to min-max if none exists."""
    firms = load(spark, data_dir, "firm_survey")
    measures = ["payroll", "floor_area", "staff", "revenue"]
    params = scale.fit_scalings(firms, measures, "boxcox")
    long_df = statistics.unpivot_with_parameters(
        scale.apply_scalings(firms, params, measures),
        params,
        measures,
        keep=["response_id"],
    )
    return long_df.selectExpr(
        "response_id", "column_name", "exponent", "value AS scaled"
    )


def fit_once_apply_later(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an imputation and scaling recipe on pre-2023 responses, then apply it to all other responses."""
    firms = load(spark, data_dir, "firm_survey")
    measures = [
        "audit_score",
        "margin_pct",
        "payroll",
        "floor_area",
        "revenue",
        "capital",
        "staff",
    ]
    is_historical = F.col("fiscal_year") < 2023
    path = f"{output_folder(spark, 'fit_once_apply_later')}/recipe"
    saved_recipe = write_parquet(
        fit_recipe(firms.filter(is_historical), measures), path
    )
    return apply_recipe(
        firms.filter(~is_historical | is_historical.isNull()).select(
            "response_id", *measures
        ),
        saved_recipe,
    )


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the standardised assays onto their first three principal components and save the components."""
    assays = load(spark, data_dir, "specimen_assays").drop("grade")
    components = features.fit_components(assays, ASSAYS)
    write_parquet(
        components.coalesce(1), f"{output_folder(spark, 'principal_components')}/axes"
    )
    return features.apply_components(assays, components)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the assays by how well they separate the grades, and write a table with only the top five features."""
    assays = load(spark, data_dir, "specimen_assays")
    ranking = features.rank_features(assays, ASSAYS, "grade")
    selected_columns = [row.column_name for row in ranking.collect() if row.is_selected]
    write_parquet(
        assays.select("specimen_id", "grade", *selected_columns),
        f"{output_folder(spark, 'select_features')}/table",
    )
    return ranking
