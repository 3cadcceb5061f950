"""Convert input files to a standard format, reporting unreadable inputs instead of failing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidyloom.operators.images import (
    DEFAULT_SHAPE,
    ImageShape,
    to_channels_last,
    extract_image_features,
    image_validation_error,
)
from tidyloom.operators.recordings import extract_recording_features
from tidyloom.runtime import run_concurrently, spread
from tidyloom.sources import files as file_tables
from tidyloom.sources.files import Files
from tidyloom.sources.formats import write_csv, write_parquet


def scan_tables(
    spark: SparkSession, source: Files, extension: str, output: str
) -> DataFrame:
    """Return the typed cells of every "csv", "json" or "xlsx" file, and write a CSV list of ``unreadable`` files."""
    files = file_tables.filter_by_extension(
        file_tables.as_file_table(spark, source), extension
    )
    tables = file_tables.decode_any_size(
        files.drop("folder", "modified_at", "id_col", "time_col")
    )
    write_csv(
        tables.filter("error IS NOT NULL").select("file_id", "file_name", "error"),
        f"{output}/unreadable",
    )
    return file_tables.table_cells(tables)


def convert_headerless(
    spark: SparkSession,
    source: DataFrame | str | Sequence[str],
    columns: Mapping[str, bool],
    output: str,
) -> DataFrame:
    """Assign column names to headerless files, given as a file table or as paths.

    ``columns`` maps each name to whether it is numeric. Writes ``table`` and ``rejected`` as CSV.
    """
    files = (
        source
        if isinstance(source, DataFrame)
        else file_tables.read_files(spark, source, leave_large=True)
    )
    parsed_df = file_tables.name_headerless_columns(files, columns)
    valid_df = parsed_df.filter("error IS NULL").drop("file_name", "error")
    rejected_df = parsed_df.filter("error IS NOT NULL").select(
        "file_id", "file_name", "line_no", "error"
    )
    run_concurrently(
        spark,
        lambda: write_csv(valid_df, f"{output}/table"),
        lambda: write_csv(rejected_df, f"{output}/rejected"),
    )
    return valid_df


def tabulate_recordings(files: DataFrame, output: str) -> DataFrame:
    """Write each recording's ``features`` as Parquet, and the names and statuses of ``undecodable`` files as CSV."""
    features = write_parquet(extract_recording_features(files), f"{output}/features")
    failed_df = features.filter("status != 'ok'").select("file_id", "status")
    write_csv(
        files.select("file_id", "file_name").join(failed_df, "file_id"),
        f"{output}/undecodable",
    )
    return features


def convert_images(
    images: DataFrame, output: str, shape: ImageShape = DEFAULT_SHAPE
) -> DataFrame:
    """Write valid ``images`` in channels-last order as Parquet, and metadata for ``rejected`` images as CSV."""
    return _write_with_rejects(
        to_channels_last(spread(images), shape), "images", images, shape, output
    )


def tabulate_images(
    images: DataFrame, output: str, shape: ImageShape = DEFAULT_SHAPE
) -> DataFrame:
    """Write each image's ``features`` and labels as Parquet, and metadata for ``rejected`` images as CSV."""
    return _write_with_rejects(
        extract_image_features(spread(images), shape), "features", images, shape, output
    )


def _write_with_rejects(
    result_df: DataFrame, name: str, images: DataFrame, shape: ImageShape, output: str
) -> DataFrame:
    rejected_df = (
        images.withColumn("problem", image_validation_error(shape))
        .filter("problem IS NOT NULL")
        .drop("pixels")
    )
    written_df, _ = run_concurrently(
        images.sparkSession,
        lambda: write_parquet(result_df, f"{output}/{name}"),
        lambda: write_csv(rejected_df, f"{output}/rejected"),
    )
    return written_df
