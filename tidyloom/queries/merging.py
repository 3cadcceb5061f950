"""Queries for merging large tables, as well as the small tables in delivery folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyloom.operators import folders, merge
from tidyloom.operators.reconcile import COUNTS, reconcile
from tidyloom.plans.merge_folders import run_folder_merges
from tidyloom.plans.merging import run_merge
from tidyloom.queries.tables import load, output_folder
from tidyloom.sources.formats import write_parquet

_CHAIN_KEYS = {
    "firm_filings": ["firm_id", "fiscal_year"],
    "districts": ["district_code"],
}


def left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each meter reading to all of its firm's survey responses to add sector and staff."""
    readings = load(spark, data_dir, "meter_readings").select(
        "reading_id", "firm_id", "read_at", "energy_kwh"
    )
    firms = load(spark, data_dir, "firm_survey")
    return merge.left_enrich(
        readings, firms, ["firm_id"], ["response_id", "sector", "staff"]
    )


def merge_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join firms to filings, then to districts. The unrelated assays table is reported as skipped."""
    names = ("firm_survey", "firm_filings", "specimen_assays", "districts")
    tables = {name: load(spark, data_dir, name) for name in names}
    return run_merge(
        spark,
        tables,
        "firm_survey",
        output_folder(spark, "merge_chain"),
        keys=_CHAIN_KEYS,
    ).table.select(
        "response_id",
        "firm_id",
        "fiscal_year",
        "sector",
        "revenue",
        "district_code",
        "assets",
        "tax_paid",
        "filed_on",
        "district_name",
        "province",
        "population",
        "area_km2",
    )


def merge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data loss in ``merge_chain``: unmatched join keys on either side and discarded sector values."""
    steps = [
        merge.MergeStep(name, load(spark, data_dir, name), join_keys)
        for name, join_keys in _CHAIN_KEYS.items()
    ]
    reports = merge.union_tables(
        reconcile(load(spark, data_dir, "firm_survey"), steps), "table_name"
    )
    return reports.select(
        "table_name", "firm_id", "fiscal_year", "district_code", "status", *COUNTS
    )


def merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fan-out and missing values that joining filings and districts onto meter readings would produce."""
    steps = [
        merge.MergeStep(
            "firm_filings", load(spark, data_dir, "firm_filings"), ["firm_id"]
        ),
        merge.MergeStep(
            "districts", load(spark, data_dir, "districts"), ["district_code"]
        ),
    ]
    return merge.merge_statistics(load(spark, data_dir, "meter_readings"), steps).drop(
        "status"
    )


def concat_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union firm survey responses and filings by column name and write the result."""
    union_df = merge.union_tables(
        {name: load(spark, data_dir, name) for name in ("firm_survey", "firm_filings")}
    )
    return write_parquet(union_df, f"{output_folder(spark, 'concat_merge')}/table")


def aggregate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate meter readings by firm and join the result onto each survey response."""
    aggregations = {
        "n_readings": F.count("*"),
        "total_energy_kwh": F.sum("energy_kwh"),
        "mean_voltage": F.avg("voltage"),
        "last_read_at": F.max("read_at"),
    }
    firms = load(spark, data_dir, "firm_survey").select("response_id", "firm_id")
    return merge.attach_summary(
        firms,
        load(spark, data_dir, "meter_readings"),
        ["firm_id"],
        aggregations,
        ["n_readings"],
    )


def folder_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mergeable tables in each delivery folder with their sizes."""
    return folders.list_tables(
        folders.mergeable_tables(load(spark, data_dir, "inbox_files"))
    )


def folder_column_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each folder and column name, count the tables that contain the column and those where it is numeric."""
    return folders.column_usage(
        folders.mergeable_tables(load(spark, data_dir, "inbox_files"), with_types=True)
    )


def join_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidate join keys for pairs of tables in the same folder, and the columns each join would add."""
    return folders.key_candidates(
        folders.mergeable_tables(load(spark, data_dir, "inbox_files"))
    )


def merge_folder_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each folder's tables onto its first table, write the results and return the outcome of each step."""
    return run_folder_merges(
        load(spark, data_dir, "inbox_files"),
        output_folder(spark, "merge_folder_tables"),
    )
