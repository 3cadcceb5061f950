"""Column expressions for classifying files by extension and parsing raw cell values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions for each media kind. Unlisted extensions are classified as "other".
EXTENSIONS_BY_KIND = {
    "bioinformatics": ("fasta", "fastq", "fna", "bam", "vcf"),
    "raster": ("tif", "tiff", "geotiff"),
    "audio": ("wav", "mp3", "flac", "m4a", "aac", "aiff"),
    "image": ("jpg", "jpeg", "png", "bmp", "gif", "svg", "ico"),
    "text": ("txt", "md", "pdf", "log", "csv", "tsv", "htm", "html"),
}

# Missing-value markers used by spreadsheets and statistics packages.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A decimal number with an optional exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# The pattern captures an integer's sign and significant digits. Doubles represent integers below the limit exactly.
WHOLE_NUMBER = r"\A\+?(-?)0*([0-9]+)(?:\.0*)?\z"
EXACT_BELOW = 1e15


def get_raw_extension(file_name: Column | str) -> Column:
    """Return the file extension in its original case, or an empty string if there is none. Leading dots are ignored."""
    return F.regexp_extract(file_name, r"(?s)\A\.*[^.].*\.([^.]*)\z", 1)


def get_extension(file_name: Column | str) -> Column:
    return F.lower(get_raw_extension(file_name))


def get_media_kind(file_extension: Column) -> Column:
    entries = ", ".join(
        f"'{ext}', '{kind}'"
        for kind, extensions in EXTENSIONS_BY_KIND.items()
        for ext in extensions
    )
    return F.coalesce(
        F.try_element_at(F.expr(f"map({entries})"), file_extension), F.lit("other")
    )


def try_decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(
        (F.col(content) if isinstance(content, str) else content).cast("string")
    )


def unless_missing(cell: Column) -> Column:
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def is_decimal(cell: Column) -> Column:
    return cell.rlike(rf"\A{DECIMAL_PATTERN}\z")


def normalize_for_comparison(cell: Column, is_numeric: Column) -> Column:
    """Convert a cell to a canonical string, so that 7, 7.0 and 07 compare equal in a numeric column.

    Integers that exceed double precision, such as identifiers, retain every digit.
    """
    value = cell.try_cast("double") + 0.0
    digits = F.when(
        cell.rlike(WHOLE_NUMBER), F.regexp_replace(cell, WHOLE_NUMBER, "$1$2")
    )
    exact_text = F.coalesce(
        digits,
        F.regexp_replace(cell.try_cast("decimal(38, 8)").cast("string"), r"\.0*$", ""),
    )
    normalized = F.coalesce(
        F.when(F.abs(value) >= EXACT_BELOW, exact_text), value.cast("string")
    )
    return F.when(is_numeric, normalized).otherwise(cell)
