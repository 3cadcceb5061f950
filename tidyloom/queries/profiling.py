"""Queries for profiling raw tables: missing values, distributions, redundant columns and chart data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyloom.operators import census, charts, correlation, prune, statistics
from tidyloom.operators.classify import classify_shape
from tidyloom.operators.merge import union_tables
from tidyloom.queries.tables import (
    ASSAYS,
    FIRM_MEASURES,
    GRID_MEASURES,
    METER_MEASURES,
    load,
)
from tidyloom.runtime import run_concurrently

_MEASURES = {
    "firm_survey": FIRM_MEASURES,
    "grid_load": GRID_MEASURES,
    "meter_readings": METER_MEASURES,
}


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    profile: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    results = run_concurrently(
        spark,
        *[
            lambda name=name: profile(load(spark, data_dir, name), name)
            for name in names
        ],
    )
    return union_tables(dict(zip(names, results)), "table_name")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five meter readings deterministically, regardless of storage layout."""
    return prune.preview(load(spark, data_dir, "meter_readings"), "reading_id")


def classify_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each large table as cross-sectional, time series or panel data based on its ID and time columns."""
    column_roles = {
        "firm_survey": ("firm_id", None),
        "firm_filings": ("firm_id", "fiscal_year"),
        "meter_readings": ("firm_id", "read_at"),
        "grid_load": (None, "measured_at"),
        "specimen_assays": ("specimen_id", "sampled_at"),
    }
    return _profile_tables(
        spark,
        data_dir,
        list(column_roles),
        lambda df, name: classify_shape(df, *column_roles[name]),
    )


def missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of null or NaN values in each column of the raw tables."""
    return _profile_tables(
        spark, data_dir, list(_MEASURES), lambda df, _: census.missing_rates(df)
    )


def completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assay columns with missing values, which would prevent model training."""
    return census.missing_rates(load(spark, data_dir, "specimen_assays")).filter(
        "n_missing > 0"
    )


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact statistics used in cleaning decisions for each firm and meter measure."""

    def profile_table(df: DataFrame, name: str) -> DataFrame:
        return statistics.describe(df, _MEASURES[name], tails=True).select(
            "column_name",
            "n",
            "mean",
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
            "stddev",
            "skewness",
            "mean_abs_dev",
            "n_extreme",
        )

    return _profile_tables(
        spark, data_dir, ["firm_survey", "meter_readings"], profile_table
    )


def quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles in a single pass, with a rank error of at most 0.1%."""
    percentiles = [1, 25, 50, 75, 99]

    def profile_table(df: DataFrame, name: str) -> DataFrame:
        quantiles_df = statistics.approximate_quantiles(
            df, _MEASURES[name], [percentile / 100 for percentile in percentiles]
        )
        exploded_df = quantiles_df.select(
            "*", F.posexplode(F.lit(percentiles)).alias("at", "pct")
        )
        return exploded_df.selectExpr(
            "column_name", "pct", "n", "estimates[at] AS estimate"
        )

    return _profile_tables(
        spark, data_dir, ["meter_readings", "grid_load"], profile_table
    )


def normality_k2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the D'Agostino-Pearson normality test on each firm measure for sectors with at least 20 values."""
    firms = load(spark, data_dir, "firm_survey").filter("sector IS NOT NULL")
    return statistics.normality_of_large_groups(firms, FIRM_MEASURES, ["sector"])


def normality_shapiro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test for each firm and measure with 3 to 19 readings."""
    readings = load(spark, data_dir, "meter_readings").filter("firm_id IS NOT NULL")
    return statistics.normality_of_small_groups(
        readings, ["energy_kwh", "voltage", "temp_c"], ["firm_id"]
    )


def redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify high-cardinality and sparse columns using exact counts."""
    counts = _profile_tables(
        spark,
        data_dir,
        ["firm_survey", "meter_readings"],
        lambda df, _: census.census(df),
    )
    return counts.drop("n_rows", "n_missing")


def high_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each filings column and flag high-cardinality columns."""
    counts = census.census(load(spark, data_dir, "firm_filings"))
    return counts.select("column_name", "n_rows", "n_distinct", "is_high_cardinality")


def sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-zero values in each grid measure and flag measures that are non-zero in under 1% of rows."""
    return census.sparsity(load(spark, data_dir, "grid_load"), GRID_MEASURES)


def high_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-cardinality columns at low cost using approximate distinct counts."""
    return _profile_tables(
        spark, data_dir, list(_MEASURES), lambda df, _: census.estimate_cardinality(df)
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty histogram bins for each meter measure, choosing the bin count from its distribution."""
    return charts.histogram(load(spark, data_dir, "meter_readings"), METER_MEASURES)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth 200-point density curve for each grid measure."""
    return charts.density_curve(load(spark, data_dir, "grid_load"), GRID_MEASURES)


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each firm measure by sector."""
    firms = load(spark, data_dir, "firm_survey").filter("sector IS NOT NULL")
    return charts.box_summary(firms, FIRM_MEASURES, ["sector"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the assay correlation matrix using pairwise complete observations."""
    return correlation.correlation_matrix(
        load(spark, data_dir, "specimen_assays"), ASSAYS
    )
