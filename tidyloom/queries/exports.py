"""Queries that export results for downstream tools. Each query reads its output back and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyloom.queries.tables import load, output_folder
from tidyloom.sources.formats import write_csv, write_json
from tidyloom.sources.keyed_results import KeyedResults


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the firm survey as standard CSV, preserving quotes, line breaks, padding and strings such as "NA"."""
    return write_csv(
        load(spark, data_dir, "firm_survey"),
        f"{output_folder(spark, 'csv_export')}/table",
    )


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the grid series as JSON Lines, preserving full numeric precision and microsecond timestamps."""
    return write_json(
        load(spark, data_dir, "grid_load"),
        f"{output_folder(spark, 'json_export')}/table",
    )


def keyed_result_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the firm survey keyed by sector, overwrite one sector and read all sectors back."""
    firms = load(spark, data_dir, "firm_survey")
    sink = KeyedResults(
        spark, f"{output_folder(spark, 'keyed_result_sink')}/by_sector", "sector"
    )
    sink.write_all(firms)
    sink.replace(firms.filter("sector = 'machinery'"))
    return sink.read_all().select("response_id", "sector", "firm_name", "revenue")
