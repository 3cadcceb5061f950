"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tidyloom.queries.tables import SCHEMAS
from tidyloom.runtime import local_table

NAN = float("nan")


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return local_table(spark, rows, schema)


def numbers(spark: SparkSession, **columns: Sequence[float | None]) -> DataFrame:
    """Create a DataFrame of double columns with a zero-based row key ``k``."""
    schema = ", ".join(["k long", *[f"{name} double" for name in columns]])
    return table(
        spark, schema, [(key, *row) for key, row in enumerate(zip(*columns.values()))]
    )


def values(df: DataFrame, column: str, sort_key: str = "k") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[sort_key])]


def make_files_df(
    spark: SparkSession,
    files: Iterable[tuple],
    folder: str = "inbox",
    first_id: int = 1,
) -> DataFrame:
    """Create an ``inbox_files`` DataFrame from (name, content) tuples, optionally extended with id and time column names."""
    rows = [
        (
            file_id,
            folder,
            name,
            datetime(2024, 1, 1),
            content.encode() if isinstance(content, str) else content,
            *key_columns,
        )
        for file_id, (name, content, *key_columns) in enumerate(files, first_id)
    ]
    return table(spark, SCHEMAS["inbox_files"], rows)


def write_files(folder: Path, contents: Mapping[str, str | bytes]) -> str:
    """Write files under ``folder``, creating subdirectories as needed, and return its path."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def make_workbook(sheet_rows: str, shared_strings: str = "") -> bytes:
    """Build an ``.xlsx`` file whose first sheet, stored as ``sheet2.xml``, contains the given ``<row>`` elements."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def build_relationships(*targets: tuple[str, str]) -> str:
        elements = [
            f'<Relationship Id="r{i}" Type="{rels_namespace}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheets_xml = '<sheet name="First" r:id="r1"/><sheet name="Second" r:id="r0"/>'
    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_namespace}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData><row><c><v>0</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_rows}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value: object) -> object:
    if value is None or type(value) in (int, float, str):
        return value
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    return value.item() if isinstance(value, np.generic) else value


def _rows(result: DataFrame | pd.DataFrame | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = zip(*[column.to_pylist() for column in result.toArrow().columns])
    elif isinstance(result, pd.DataFrame):
        result = (
            result.astype(object).where(result.notna(), None).itertuples(index=False)
        )
    return [_normalize_value(tuple(row)) for row in result]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right


def assert_same_rows(
    actual: DataFrame,
    expected: DataFrame | pd.DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order. A pandas DataFrame is aligned by column name, with NaN treated as null."""
    if isinstance(expected, pd.DataFrame):
        expected = expected[actual.columns]
    sort_indices = sorted(
        range(len(actual.columns)), key=lambda i: "double" in actual.dtypes[i][1]
    )

    def sort_key(row: tuple) -> list:
        return [(row[i] is None, row[i]) for i in sort_indices]

    actual_rows = sorted(_rows(actual), key=sort_key)
    expected_rows = sorted(_rows(expected), key=sort_key)
    differences = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not _is_close(a, b, tolerance)
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not differences
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}; {len(differences)} differ, first: {differences[:2]}"
