"""Queries that replay a stored table through a streaming job until all input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyloom.queries.tables import METER_MEASURES, load, output_folder
from tidyloom.queries.texts import load_language
from tidyloom.streaming import alerts, catalog, profile, words
from tidyloom.streaming.interpolation import LiveInterpolation
from tidyloom.streaming.run import replay_as_stream


def stream_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming files and incrementally update file counts and byte totals per day and class."""
    output_dir = output_folder(spark, "stream_file_catalog")
    catalog.start_file_catalog(
        replay_as_stream(load(spark, data_dir, "inbox_files"), "file_id"), output_dir
    ).awaitTermination()
    return catalog.daily_totals(spark, output_dir).read()


def stream_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each meter measure's missing values and distribution by event date, including late-arriving rows."""
    output_dir = output_folder(spark, "stream_daily_profile")
    readings = load(spark, data_dir, "meter_readings").select(
        "reading_id", "read_at", *METER_MEASURES
    )
    profile.start_daily_profile(
        replay_as_stream(readings, "reading_id"), "read_at", METER_MEASURES, output_dir
    ).awaitTermination()
    return (
        profile.daily_profile(spark, output_dir)
        .read()
        .withColumnRenamed("day", "read_on")
    )


def stream_interpolate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing energy readings, update them as new and late data arrives, and return the final values."""
    columns = ["reading_id", "firm_id", "read_at", "energy_kwh"]
    interpolator = LiveInterpolation(
        output_folder(spark, "stream_interpolate_panel"), *columns
    )
    interpolator.start(
        replay_as_stream(
            load(spark, data_dir, "meter_readings").select(*columns), "reading_id"
        )
    ).awaitTermination()
    return interpolator.read_fills(spark).withColumnRenamed("filled", "filled_kwh")


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect grid outliers from February 2024 onward using IQR fences fitted on earlier data."""
    ticks = load(spark, data_dir, "grid_load")
    output_dir = output_folder(spark, "stream_outlier_alerts")
    is_historical = F.expr("measured_at < TIMESTAMP_NTZ '2024-02-01'")
    alerts.save_bounds(
        ticks.filter(is_historical),
        ["load_mw", "frequency_hz", "spot_price", "wind_mw"],
        output_dir,
    )
    stream_df = replay_as_stream(ticks, "tick_id").filter(
        ~is_historical | is_historical.isNull()
    )
    alerts.start_outlier_alerts(
        stream_df, ["tick_id", "measured_at"], output_dir
    ).awaitTermination()
    return alerts.read_alerts(spark, output_dir).select(
        "tick_id",
        "column_name",
        "measured_at",
        "cell_value",
        "lower_bound",
        "upper_bound",
    )


def stream_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's counts and inverse document frequency, updated incrementally as documents arrive."""
    output_dir = output_folder(spark, "stream_document_frequency")
    docs = replay_as_stream(load(spark, data_dir, "text_docs"), "doc_id")
    words.start_document_frequency(
        docs, load_language(spark, data_dir), output_dir
    ).awaitTermination()
    return words.document_frequencies(spark, output_dir)
