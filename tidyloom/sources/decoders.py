"""Decode the bytes of a tabular file into string cells, eagerly or in chunks. All further processing runs in Spark."""

from __future__ import annotations

import csv
import io
import json
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple
from xml.etree import ElementTree

from tidyloom.functions.columns import normalize_header
from tidyloom.functions.files import MISSING_MARKERS

_MISSING = frozenset(MISSING_MARKERS)
# A CR without LF is data, but would end a record in the csv module. Mask it with a surrogate, which UTF-8 cannot contain.
_LONE_RETURN = re.compile(r"\r(?!\n)")
_STAND_IN = "\ud800"
_JSON_WHITESPACE = re.compile(r"[ \t\n\r]*")

# Exceptions that the standard library's parsers raise on malformed input.
DECODING_ERRORS = (
    ValueError,
    LookupError,
    EOFError,
    OSError,
    RuntimeError,
    csv.Error,
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
)


class DecodedTable(NamedTuple):
    """Column names, per-column numeric flags, and equal-length rows with None for missing cells.

    For untyped formats, ``numeric`` is None and missing-value markers remain as strings.
    """

    names: list[str]
    numeric: list[bool] | None
    rows: list[list[str | None]]

    def select(self, columns: Collection[str | None]) -> DecodedTable:
        col_indices = [
            col_idx for col_idx, name in enumerate(self.names) if name in columns
        ]

        def project(cells: list) -> list:
            return [cells[col_idx] for col_idx in col_indices]

        return DecodedTable(
            project(self.names),
            self.numeric and project(self.numeric),
            list(map(project, self.rows)),
        )


class LazyTable(NamedTuple):
    """The schema and row count from a first pass that retains no cells, plus a function to read rows lazily."""

    names: list[str]
    numeric: list[bool]
    n_rows: int
    read_rows: Callable[[], Iterator[list[str | None]]]

    def parts(self, max_cells: int) -> Iterator[DecodedTable]:
        """Yield chunks of up to ``max_cells`` cells, but at least one row. An empty table yields one empty chunk."""
        rows = self.read_rows()
        chunk_size = max(max_cells // max(len(self.names), 1), 1)
        for _ in range(0, max(self.n_rows, 1), chunk_size):
            yield DecodedTable(self.names, self.numeric, list(islice(rows, chunk_size)))


def decode_csv(content: bytes) -> DecodedTable:
    """Decode UTF-8 CSV with a header and RFC 4180 quoting. Empty lines are skipped and short records are padded."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    text, n_masked = _LONE_RETURN.subn(_STAND_IN, content.decode("utf-8-sig"))
    records = [
        record
        for record in csv.reader(io.StringIO(text, newline=""), strict=True)
        if record
    ]
    if n_masked:
        records = [
            [cell.replace(_STAND_IN, "\r") for cell in record] for record in records
        ]
    if not records:
        raise ValueError("no header")
    names, *records = records
    if any(len(record) > len(names) for record in records):
        raise ValueError("a record is longer than the header")
    return DecodedTable(
        names,
        None,
        [record + [None] * (len(names) - len(record)) for record in records],
    )


class _NumberLiteral(float):
    """A float that preserves its original JSON text."""

    def __init__(self, text: str) -> None:
        self.text = text


def decode_json(content: bytes) -> DecodedTable:
    """Decode a JSON array of records, or a column-oriented object of arrays or row-label-to-value mappings."""
    table = _scan_parsed_json(content.decode("utf-8-sig"))
    return DecodedTable(table.names, table.numeric, list(table.read_rows()))


def scan_json(content: bytes) -> LazyTable:
    """Like ``decode_json``, but lazy. Column-oriented JSON is parsed eagerly, as no row is complete until the end."""
    text = content.decode("utf-8-sig")
    if text.startswith("[", start := _JSON_WHITESPACE.match(text).end()):
        return _scan_records(lambda: _iter_array_records(text, start))
    return _scan_parsed_json(text)


def _json_parser() -> json.JSONDecoder:
    return json.JSONDecoder(parse_float=_NumberLiteral, parse_constant=_reject_constant)


def _scan_parsed_json(text: str) -> LazyTable:
    document = _json_parser().decode(text)
    if isinstance(document, list) and all(
        isinstance(record, dict) for record in document
    ):
        return _scan_records(lambda: document)
    if not (
        isinstance(document, dict)
        and all(isinstance(cells, (dict, list)) for cells in document.values())
    ):
        raise ValueError("the document is not a table")
    records_by_label: dict[str, dict] = {}
    for name, cells in document.items():
        for label, value in (
            cells.items() if isinstance(cells, dict) else enumerate(cells)
        ):
            records_by_label.setdefault(str(label), {})[name] = value
    return _scan_records(records_by_label.values, list(document))


def _iter_array_records(text: str, start: int) -> Iterator[dict]:
    """Yield the records of the JSON array at offset ``start``, which must span the rest of the text."""
    parser = _json_parser()
    offset = _JSON_WHITESPACE.match(text, start + 1).end()
    has_more = not text.startswith("]", offset)
    while has_more:
        record, end = parser.raw_decode(text, offset)
        if not isinstance(record, dict):
            raise ValueError("the document is not a table")
        yield record
        offset = _JSON_WHITESPACE.match(text, end).end()
        if has_more := text.startswith(",", offset):
            offset = _JSON_WHITESPACE.match(text, offset + 1).end()
    if not (
        text.startswith("]", offset) and _JSON_WHITESPACE.fullmatch(text, offset + 1)
    ):
        raise json.JSONDecodeError("Expecting the end of the array", text, offset)


def _scan_records(
    read_records: Callable[[], Iterable[dict]], declared_columns: Iterable[str] = ()
) -> LazyTable:
    numeric = dict.fromkeys(declared_columns, True)
    n_rows = 0
    for record in read_records():
        n_rows += 1
        for name, value in record.items():
            numeric[name] = numeric.get(name, True) and type(value) in (
                int,
                _NumberLiteral,
                type(None),
            )

    def read_rows() -> Iterator[list[str | None]]:
        return (
            [_json_text(record.get(name)) for name in numeric]
            for record in read_records()
        )

    return LazyTable(
        [_json_text(name) for name in numeric],
        list(numeric.values()),
        n_rows,
        read_rows,
    )


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _json_text(value: Any) -> str | None:
    if value is None:
        return None
    if isinstance(value, _NumberLiteral):
        return value.text
    text = (
        value
        if isinstance(value, str)
        else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    )
    # Encode to reject unpaired surrogates here, instead of failing the whole batch later.
    return text if text.isascii() else text.encode().decode()


def decode_workbook(content: bytes, *, beyond_header: bool = False) -> DecodedTable:
    """Decode the stored values of an ``.xlsx`` file's first sheet in tab order, using the first row as the header.

    Columns extend to the last header cell, or to the last non-empty column if ``beyond_header`` is set.
    """
    header: dict[int, str] = {}
    rows: list[list[str | None]] = []
    text_cols = set()
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for row_no, col_idx, cell_type, text in _iter_cells(archive):
            if row_no == 1:
                header[col_idx] = text
                continue
            rows += ([] for _ in range(row_no - 1 - len(rows)))
            if _is_value(cell_type, text):
                row = rows[row_no - 2]
                row += [None] * (col_idx + 1 - len(row))
                row[col_idx] = text
                if cell_type != "n":
                    text_cols.add(col_idx)
    n_cols = max(
        [max(header, default=-1) + 1, *(map(len, rows) if beyond_header else ())]
    )
    for row in rows:
        row[n_cols:] = [None] * (n_cols - len(row))
    return DecodedTable(
        [header.get(i, "") for i in range(n_cols)],
        [i not in text_cols for i in range(n_cols)],
        rows,
    )


def scan_workbook(content: bytes, *, beyond_header: bool = False) -> LazyTable:
    """Like ``decode_workbook``, but lazy. Rows are sorted in memory only if the sheet stores them out of order."""

    def read_cells() -> Iterator[tuple[int, int, str, str]]:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            yield from _iter_cells(archive)

    header, numeric, last_row, is_ordered = {}, {}, 1, True
    for row_no, col_idx, cell_type, text in read_cells():
        is_ordered, last_row = is_ordered and row_no >= last_row, max(row_no, last_row)
        if row_no == 1:
            header[col_idx] = text
        elif _is_value(cell_type, text):
            numeric[col_idx] = numeric.get(col_idx, True) and cell_type == "n"
    col_indices = range(max([-1, *header, *(numeric if beyond_header else ())]) + 1)

    def read_rows() -> Iterator[list[str | None]]:
        data_cells, prev_row_no = (cell for cell in read_cells() if cell[0] > 1), 1
        for row_no, row_cells in groupby(
            data_cells if is_ordered else sorted(data_cells, key=itemgetter(0)),
            itemgetter(0),
        ):
            yield from (
                [None] * len(col_indices) for _ in range(prev_row_no + 1, row_no)
            )
            values, prev_row_no = {
                i: text
                for _, i, cell_type, text in row_cells
                if _is_value(cell_type, text)
            }, row_no
            yield [values.get(col_idx) for col_idx in col_indices]

    names = [header.get(col_idx, "") for col_idx in col_indices]
    return LazyTable(
        names,
        [numeric.get(col_idx, True) for col_idx in col_indices],
        last_row - 1,
        read_rows,
    )


def _is_value(cell_type: str, text: str) -> bool:
    return cell_type != "e" and text not in _MISSING


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements matching ``tag`` from an XML part, clearing each after use to limit memory usage."""
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return a part's relationship target paths, keyed by both relationship ID and the last segment of the type URI."""
    folder, name = posixpath.split(part_path)
    paths = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[rel.attrib["Type"].rpartition("/")[2]] = path
    return paths


def _rich_text(item: ElementTree.Element) -> str:
    text = "".join(
        element.text or ""
        for element in [*item.findall("{*}t"), *item.findall("{*}r/{*}t")]
    )
    return re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _column_index(cell_ref: str) -> int:
    letters = re.findall("[A-Z]", cell_ref[:3])
    return (
        sum(
            (ord(letter) - 64) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        - 1
    )


def _iter_cells(archive: zipfile.ZipFile) -> Iterator[tuple[int, int, str, str]]:
    """Yield the row number, column index, cell type and text of each populated cell in the first sheet."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    rels = _read_relationships(archive, workbook_path)
    first_sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    [rel_id] = [
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    ]
    shared_strings = (
        list(map(_rich_text, _iter_elements(archive, rels["sharedStrings"], "si")))
        if "sharedStrings" in rels
        else []
    )
    row_no = 0
    for row in _iter_elements(archive, rels[rel_id], "row"):
        row_no = int(row.get("r", row_no + 1))
        col_idx = -1
        if not 0 < row_no <= 2**20:
            raise ValueError("a row lies outside the sheet")
        for cell in row.iterfind("{*}c"):
            col_idx = (
                _column_index(cell.attrib["r"]) if "r" in cell.attrib else col_idx + 1
            )
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext("{*}v")
            inline_string = cell.find("{*}is")
            if inline_string is not None:
                yield row_no, col_idx, "s", _rich_text(inline_string)
            elif raw_value:
                yield row_no, col_idx, cell_type, (
                    shared_strings[int(raw_value)] if cell_type == "s" else raw_value
                )


DECODERS = {"csv": decode_csv, "json": decode_json, "xlsx": decode_workbook}


def decode(
    file_format: str, content: bytes, unique_headers: bool = False
) -> DecodedTable:
    """Decode a file based on its extension. If ``unique_headers`` is set, make CSV and workbook column names unique."""
    if not unique_headers or file_format == "json":
        return DECODERS[file_format](content)
    table = (
        decode_csv(content)
        if file_format == "csv"
        else decode_workbook(content, beyond_header=True)
    )
    return table._replace(names=normalize_header(table.names))


def scan_document(
    file_format: str, content: bytes, unique_headers: bool = False
) -> LazyTable:
    """Like ``decode``, but return a ``LazyTable``. Supports JSON documents and workbooks only."""
    if file_format == "json":
        return scan_json(content)
    table = scan_workbook(content, beyond_header=unique_headers)
    return (
        table._replace(names=normalize_header(table.names)) if unique_headers else table
    )
