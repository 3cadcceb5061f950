"""Queries for outlier detection and treatment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidyloom.functions.columns import number
from tidyloom.functions.rules import clipped
from tidyloom.functions.stl import Cycle
from tidyloom.operators import isolation, outliers, seasonal, statistics
from tidyloom.plans.cleaning import write_log
from tidyloom.queries.filling import METER_SERIES
from tidyloom.queries.tables import (
    ASSAYS,
    FIRM_MEASURES,
    METER_MEASURES,
    load,
    output_folder,
)
from tidyloom.runtime import local_table
from tidyloom.sources.formats import write_report

_DAILY_CYCLE = Cycle(period=24)


def outliers_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in firm measures, using three sigma for normally distributed columns and IQR fences otherwise.

    Writes a report of each column's detector and outlier count.
    """
    firms = load(spark, data_dir, "firm_survey")
    bounds = outliers.fit_bounds(firms, FIRM_MEASURES)
    outlier_counts = outliers.count_flags(outliers.detect_by_bounds(firms, bounds))
    report_rows = [
        (row.column_name, row.detector, outlier_counts[row.column_name])
        for row in bounds.collect()
    ]
    report = local_table(
        spark, report_rows, "column_name string, detector string, n_flagged long"
    )
    write_report(report, f"{output_folder(spark, 'outliers_auto')}/detectors")
    outliers_df = outliers.find_outlier_cells(
        firms, bounds, FIRM_MEASURES, ["response_id"]
    )
    return outliers_df.select(
        "response_id",
        "column_name",
        "detector",
        "cell_value",
        "lower_bound",
        "upper_bound",
    )


def outliers_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voltage readings more than three standard deviations from their firm's mean."""
    readings = load(spark, data_dir, "meter_readings").select(
        "reading_id", "firm_id", "voltage"
    )
    bounds = outliers.fit_bounds(readings, ["voltage"], "sigma", ["firm_id"])
    return outliers.find_outlier_cells(
        readings, bounds, ["voltage"], ["reading_id"], ["firm_id"]
    ).selectExpr(
        "reading_id",
        "firm_id",
        "cell_value AS voltage",
        "mean AS firm_mean",
        "stddev AS firm_stddev",
    )


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meter values outside their column's IQR fences, using exact quartiles across all firms."""
    readings = load(spark, data_dir, "meter_readings")
    bounds = outliers.fit_bounds(readings, METER_MEASURES, "iqr")
    outliers_df = outliers.find_outlier_cells(
        readings, bounds, METER_MEASURES, ["reading_id"]
    )
    return outliers_df.select(
        "reading_id", "column_name", "cell_value", "lower_bound", "upper_bound"
    )


def _run_outlier_treatment(
    df: DataFrame,
    key: str,
    measures: Sequence[str],
    treatment: outliers.Treatment,
    query_name: str,
) -> DataFrame:
    treated_df, log = outliers.treat_outliers(
        df.select(key, *measures), measures, treatment
    )
    write_log(df.sparkSession, log, f"{output_folder(df.sparkSession, query_name)}/log")
    return treated_df


def outlier_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a per-column outlier treatment (clip, mean, keep or null) to firm measures and log the counts."""
    measures = [
        "audit_score",
        "margin_pct",
        "payroll",
        "floor_area",
        "revenue",
        "staff",
    ]
    policy = {
        "audit_score": "clip",
        "revenue": "clip",
        "payroll": "mean",
        "floor_area": "keep",
        "staff": "null",
    }
    return _run_outlier_treatment(
        load(spark, data_dir, "firm_survey"),
        "response_id",
        measures,
        policy,
        "outlier_policy",
    )


def outliers_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace spikes and spurious zeros in grid load and price with null so they can be interpolated."""
    return _run_outlier_treatment(
        load(spark, data_dir, "grid_load"),
        "tick_id",
        ["load_mw", "spot_price"],
        "null",
        "outliers_to_null",
    )


def outliers_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip energy and voltage outliers to bounds computed from exact statistics."""
    readings = load(spark, data_dir, "meter_readings")
    return _run_outlier_treatment(
        readings, "reading_id", ["energy_kwh", "voltage"], "clip", "outliers_clip"
    )


def outliers_to_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace assay outliers with the column mean."""
    return _run_outlier_treatment(
        load(spark, data_dir, "specimen_assays"),
        "specimen_id",
        ASSAYS,
        "mean",
        "outliers_to_mean",
    )


def outliers_clip_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip energy to approximate IQR fences. Fitting takes one pass, whereas exact quartiles take several."""
    readings = load(spark, data_dir, "meter_readings")
    bounds = outliers.estimate_bounds(readings, ["energy_kwh"])
    _, params_by_column = statistics.attach_parameters(
        readings, bounds, ["energy_kwh"], ["q1", "q3", *outliers.BOUNDS]
    )
    energy_params = params_by_column["energy_kwh"]
    output_columns = {
        "q1": energy_params["q1"],
        "q3": energy_params["q3"],
        "clipped": clipped(number("energy_kwh"), energy_params),
    }
    return readings.withColumns(output_columns).select("reading_id", *output_columns)


def _load_energy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "meter_readings").select(
        "reading_id", "firm_id", "read_at", "energy_kwh"
    )


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each firm's energy use into trend, seasonal and residual components with a period of 24 readings."""
    readings = _load_energy_series(spark, data_dir)
    components = seasonal.decompose(
        readings, ["energy_kwh"], METER_SERIES.split(readings), _DAILY_CYCLE
    )
    return components.select(
        "reading_id", "firm_id", "observed", "trend", "seasonal", "residual"
    )


def outliers_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that deviate from their firm's daily seasonality, even if they are within the usual range."""
    readings = _load_energy_series(spark, data_dir)
    outliers_df = seasonal.residual_outliers(
        readings, ["energy_kwh"], METER_SERIES.split(readings), _DAILY_CYCLE
    )
    return outliers_df.select(
        "reading_id", "firm_id", "observed", "residual", "threshold"
    )


def outliers_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each specimen with an isolation forest over all assays and flag the top 1% as outliers."""
    assays = load(spark, data_dir, "specimen_assays").drop("grade")
    scored_df = isolation.detect_isolated_rows(assays, ASSAYS, "specimen_id").table
    return scored_df.selectExpr(
        "specimen_id",
        f"{isolation.SCORE} AS score",
        f"{isolation.IS_ISOLATED} AS is_outlier",
    )
