"""Queries for individual cleaning steps: imputation, dropping redundant columns and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyloom.operators import impute, prune
from tidyloom.operators.log import build_log_table
from tidyloom.operators.series import Series
from tidyloom.plans import cleaning
from tidyloom.queries.tables import load, output_folder
from tidyloom.runtime import run_concurrently
from tidyloom.sources.formats import write_parquet

RESPONSE_ORDER = Series(["response_id"])
GRID_SERIES = Series(["measured_at", "tick_id"])
METER_SERIES = Series(["read_at", "reading_id"], entity=["firm_id"])


def impute_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing firm survey values, choosing each column's method from its type and distribution."""
    firms = load(spark, data_dir, "firm_survey").drop("firm_id", "fiscal_year")
    imputed_df, log = impute.fill_auto(firms, firms.columns[1:], RESPONSE_ORDER)
    cleaning.write_log(spark, log, f"{output_folder(spark, 'impute_auto')}/log")
    return imputed_df


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing voltage and temperature values with the mean per firm."""
    measures = ["voltage", "temp_c"]
    readings = load(spark, data_dir, "meter_readings").select(
        "reading_id", "firm_id", *measures
    )
    return impute.fill_with_mean(readings, measures, ["firm_id"])


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in skewed firm measures with the exact median per sector."""
    measures = ["revenue", "capital", "staff"]
    firms = load(spark, data_dir, "firm_survey").select(
        "response_id", "sector", *measures
    )
    return impute.fill_with_median(firms, measures, ["sector"])


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing tariffs with the mode per firm."""
    readings = load(spark, data_dir, "meter_readings").select(
        "reading_id", "firm_id", "tariff"
    )
    return impute.fill_with_mode(readings, ["tariff"], ["firm_id"])


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the inspection date across the entire grid series."""
    ticks = load(spark, data_dir, "grid_load").select(
        "tick_id", "measured_at", "inspected_on"
    )
    return impute.forward_fill(ticks, ["inspected_on"], GRID_SERIES)


def interpolate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing load, price and wind values across the entire grid series, regardless of gap length."""
    measures = ["load_mw", "spot_price", "wind_mw"]
    ticks = load(spark, data_dir, "grid_load").select(
        "tick_id", "measured_at", *measures
    )
    return impute.interpolate(ticks, measures, GRID_SERIES)


def interpolate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing energy, voltage and temperature values within each firm."""
    measures = ["energy_kwh", "voltage", "temp_c"]
    readings = load(spark, data_dir, "meter_readings").select(
        "reading_id", "firm_id", "read_at", *measures
    )
    return impute.interpolate(readings, measures, METER_SERIES)


def drop_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each firm column is dropped, imputed, complete or user-excluded, and write the pruned table."""
    firms = load(spark, data_dir, "firm_survey")
    output_dir = output_folder(spark, "drop_missing_columns")
    assessment = prune.assess_missing_values(firms, exclude="1, 2,remarks, 99, Revenue")
    write_parquet(
        prune.drop_incomplete_columns(firms, assessment).table, f"{output_dir}/table"
    )
    return assessment.select("column_name", "column_no", "missing_rate", "decision")


def repair_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing assay values based on each column's distribution, and missing grades with the mode."""
    assays = load(spark, data_dir, "specimen_assays")
    return impute.fill_auto(assays, assays.columns[1:], Series(["specimen_id"])).table


def prune_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redundant grid columns except ``load_mw``, write the result and return the reason for each drop."""
    ticks = load(spark, data_dir, "grid_load")
    pruned_df, log = prune.drop_redundant_columns(
        ticks, ticks.columns[1:], keep=["load_mw"]
    )
    write_parquet(pruned_df, f"{output_folder(spark, 'prune_features')}/table")
    return build_log_table(spark, log).select("column_name", "reason")


def repair_and_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each firm column's missing values before and after imputation, and whether pruning retains it.

    Writes the cleaned table and the log.
    """
    firms = load(spark, data_dir, "firm_survey")
    output_dir = output_folder(spark, "repair_and_prune")
    features = [
        name
        for name in firms.columns
        if name not in ("response_id", "firm_id", "fiscal_year")
    ]
    (cleaned_df, log), report = cleaning.repair_and_prune(
        firms,
        features,
        RESPONSE_ORDER,
        drop=["rd_spend", "remarks"],
        keep=["audit_score", "margin_pct", "revenue"],
    )
    run_concurrently(
        spark,
        lambda: write_parquet(cleaned_df, f"{output_dir}/table"),
        lambda: cleaning.write_log(spark, log, f"{output_dir}/log"),
    )
    return report


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate meter readings, returning the first occurrence of each with its number of copies.

    Writes the deduplicated table with all columns.
    """
    deduplicated_df = prune.drop_duplicate_rows(
        load(spark, data_dir, "meter_readings"), "reading_id"
    )
    saved_df = write_parquet(
        deduplicated_df, f"{output_folder(spark, 'drop_duplicate_rows')}/table"
    )
    return saved_df.select("reading_id", "firm_id", "read_at", "energy_kwh", "n_copies")
