"""Reference file ingestion that reads one file at a time, using regular expressions instead of the library's parsers."""

from __future__ import annotations

import html
import io
import json
import os
import re
import zipfile

import pandas as pd

MISSING_VALUE_PATTERN = re.compile(
    r"|NA|N/A|n/a|NULL|null|<NA>|#NA|#N/A|#N/A N/A|-?(NaN|nan|1\.#IND|1\.#QNAN)"
)
_CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|(?!")([^,\r\n]*))(,|\r?\n)')


def get_extension(file_name: str) -> str:
    return os.path.splitext(file_name)[1][1:]


def _build_dataframe(header: list[str], rows: list[list]) -> pd.DataFrame:
    """Build a DataFrame from None, string or (number, raw text) cells. Columns without string cells are numeric."""
    columns = {}
    for col_idx, name in enumerate(header):
        cells = [row[col_idx] if col_idx < len(row) else None for row in rows]
        if any(isinstance(cell, str) for cell in cells):
            columns[name] = pd.Series(
                [cell[1] if isinstance(cell, tuple) else cell for cell in cells],
                dtype=object,
            )
        else:
            columns[name] = pd.Series([cell and cell[0] for cell in cells], dtype=float)
    return pd.DataFrame(columns)


def _read_csv(content: bytes) -> pd.DataFrame:
    text = content.decode().removeprefix("﻿") + "\n"
    pos = 0
    records = [[]]
    while pos < len(text):
        match = _CSV_FIELD_PATTERN.match(text, pos)
        pos = match.end()
        if records[-1] or match[0].strip("\r\n"):
            records[-1].append(
                match[2] if match[1] is None else match[1].replace('""', '"')
            )
            records += [] if match[3] == "," else [[]]
    header, *rows = records[:-1]
    assert all(len(row) <= len(header) for row in rows)

    def parse_field(field: str):
        if MISSING_VALUE_PATTERN.fullmatch(field):
            return None
        return (
            (float(field), field)
            if re.fullmatch(r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", field)
            else field
        )

    return _build_dataframe(
        header, [[parse_field(field) for field in row] for row in rows]
    )


def _read_json(content: bytes) -> pd.DataFrame:
    document = json.loads(content.decode())
    if isinstance(document, dict):
        labels = dict.fromkeys(
            label for column in document.values() for label in column.keys()
        )
        header, records = list(document), [
            {name: document[name].get(label) for name in document} for label in labels
        ]
    else:
        header, records = (
            list(dict.fromkeys(name for record in document for name in record.keys())),
            document,
        )
    rows = [[record.get(name) for name in header] for record in records]
    return _build_dataframe(
        header,
        [
            [(x, json.dumps(x)) if isinstance(x, (int, float)) else x for x in row]
            for row in rows
        ],
    )


def _read_workbook(content: bytes) -> pd.DataFrame:
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet = parts[
        "xl/"
        + re.search(
            rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    ]
    shared_strings = re.findall(
        r"<si><t[^>]*>(.*?)</t>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    cells = {}
    for col_letter, row, cell_type, cell_xml in re.findall(
        r'<c r="([A-Z])(\d+)"(?: t="(\w+)")?>(.*?)</c>', sheet, re.DOTALL
    ):
        raw_value = re.sub("<[^>]+>", "", cell_xml)
        text = html.unescape(
            shared_strings[int(raw_value)] if cell_type == "s" else raw_value
        )
        value = text if cell_type else (float(text), text)
        cells[int(row), ord(col_letter) - 65] = (
            None if MISSING_VALUE_PATTERN.fullmatch(text) else value
        )
    n_cols = sum(row == 1 for row, _ in cells)
    n_rows = max(row for row, _ in cells)
    header, *rows = [
        [cells.get((row, col_idx)) for col_idx in range(n_cols)]
        for row in range(1, n_rows + 1)
    ]
    return _build_dataframe(header, rows)


def read_table(file) -> pd.DataFrame | None:
    try:
        return {"csv": _read_csv, "json": _read_json, "xlsx": _read_workbook}[
            get_extension(file.file_name).lower()
        ](file.file_bytes)
    except (
        AssertionError,
        AttributeError,
        KeyError,
        TypeError,
        ValueError,
        zipfile.BadZipFile,
    ):
        return None


def roles(file) -> tuple[str | None, str | None]:
    return (file.id_col or "").strip() or None, (file.time_col or "").strip() or None


def classify_table(file, df: pd.DataFrame | None) -> str | None:
    entity_col, time_col = roles(file)
    key_cols = [name for name in (entity_col, time_col) if name]
    if df is None or not key_cols or not set(key_cols) <= set(df.columns):
        return None
    if (
        time_col
        and df[time_col].nunique() > 1
        and not (entity_col and df[entity_col].nunique() == 0)
    ):
        return (
            "panel_data"
            if entity_col and df[entity_col].nunique() > 1
            else "time_series_data"
        )
    return "cross_sectional_data"


def group_tables_by_folder(files: pd.DataFrame) -> dict[str, list]:
    """Return each folder's mergeable (file, table) pairs, ordered by ``file_id``."""
    tables_by_folder = {}
    for file in files.sort_values("file_id").itertuples():
        if (
            get_extension(file.file_name) in ("csv", "xlsx")
            and (df := read_table(file)) is not None
        ):
            tables_by_folder.setdefault(file.folder, []).append((file, df))
    return tables_by_folder


def merge_folder(tables: list) -> tuple[pd.DataFrame, list[tuple]]:
    """Left-join the tables in order and return the merged table with per-step statistics."""
    (_, result), *right_tables = tables
    step_stats = []
    for file, df in right_tables:
        shared_cols = set(result.columns) & set(df.columns)
        join_keys = list(shared_cols & set(roles(file)))
        failures = {
            "no_shared_column": not shared_cols,
            "no_key": not join_keys,
            "type_clash": any(result[key].dtype != df[key].dtype for key in join_keys),
        }
        status = next((name for name, failed in failures.items() if failed), "merged")
        rows_before = len(result)
        new_cols = [
            name
            for name in df.columns
            if name not in shared_cols and status == "merged"
        ]
        if status == "merged":
            result = result.merge(df[join_keys + new_cols], how="left", on=join_keys)
        step_stats.append(
            (
                file.file_id,
                file.folder,
                status,
                rows_before,
                len(result),
                len(new_cols),
                result[new_cols].isna().sum().sum(),
            )
        )
    return result, step_stats
