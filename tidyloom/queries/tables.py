"""Input table schemas, table loading and output paths for the queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidyloom.runtime import scratch_path

FIRM_MEASURES = [
    "audit_score",
    "margin_pct",
    "payroll",
    "floor_area",
    "revenue",
    "capital",
    "staff",
    "subsidy",
    "rd_spend",
    "export_share",
]
GRID_MEASURES = [
    "load_mw",
    "frequency_hz",
    "spot_price",
    "wind_mw",
    "reserve_mw",
    "shed_mw",
]
METER_MEASURES = ["energy_kwh", "voltage", "temp_c", "reactive_kvarh", "alarm_count"]
ASSAYS = [f"assay_{number:02d}" for number in range(1, 13)]

# Explicit schemas avoid a schema inference job per table and are required for streaming reads.
SCHEMAS = {
    "firm_survey": """
        response_id long, firm_id long, fiscal_year int, firm_name string, sector string, is_exporter boolean,
        founded_on date, audit_score double, margin_pct double, payroll double, floor_area double, revenue double,
        capital double, staff int, subsidy double, rd_spend double, export_share double, remarks string""",
    "specimen_assays": "specimen_id long, grade string, "
    + ", ".join(f"{name} double" for name in ASSAYS),
    "grid_load": """
        tick_id long, measured_at timestamp_ntz, load_mw double, frequency_hz double, spot_price double,
        wind_mw double, reserve_mw double, shed_mw double, grid_state string, inspected_on date""",
    "meter_readings": """
        reading_id long, firm_id long, read_at timestamp_ntz, energy_kwh double, voltage double, temp_c double,
        reactive_kvarh double, alarm_count int, tariff string, calibrated_on date""",
    "firm_filings": """
        firm_id long, fiscal_year int, district_code string, sector string, assets double, tax_paid double,
        filed_on date""",
    "districts": "district_code string, district_name string, province string, population long, area_km2 double",
    "inbox_files": """
        file_id long, folder string, file_name string, modified_at timestamp_ntz, file_bytes binary,
        id_col string, time_col string""",
    "text_docs": "doc_id long, firm_id long, posted_at timestamp_ntz, body string",
    "rated_reviews": "review_id long, polarity int, body string",
    "lexicon_entries": "word string, freq long, pos string",
    "word_list_lines": "line_id long, list_name string, line_text string",
    "image_batch": "image_id long, fine_label int, pixels array<smallint>",
    "sound_files": "file_id long, file_name string, file_bytes binary",
    "documents": "doc_id long, text string",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def output_folder(spark: SparkSession, query_name: str) -> str:
    """Return a new output path for a query, under ``spark.tidyloom.outputDir`` if set, otherwise in scratch space."""
    root = spark.conf.get("spark.tidyloom.outputDir", None)
    return (
        f"{root}/{query_name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        if root
        else scratch_path(spark, query_name)
    )
