"""Test that decoding large workbooks and JSON documents in chunks matches decoding them in full.

All test data, including the corrupt files, is synthetic.
"""

import json
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, make_files_df, make_workbook
from tidyloom.operators.classify import catalog_files
from tidyloom.sources import splits
from tidyloom.sources.decoders import DECODING_ERRORS, decode, scan_document
from tidyloom.sources.files import decode_any_size, table_cells

COLUMN_NAMES = ("id", "t", "x", "late_text")
ROWS = [
    (i % 3, i // 3, None if i % 11 == 5 else i % 7, i % 2 if i < 59 else "odd")
    for i in range(60)
]


def sheet(rows):
    def render_cell(value):
        cell_type = "str" if isinstance(value, str) else "n"
        return "<c/>" if value is None else f'<c t="{cell_type}"><v>{value}</v></c>'

    return make_workbook(
        "".join(
            f"<row>{''.join(map(render_cell, row))}</row>"
            for row in [COLUMN_NAMES, *rows]
        )
    )


def records(rows):
    return json.dumps([dict(zip(COLUMN_NAMES, row)) for row in rows]).encode()


DOCUMENTS = {
    "sheet.xlsx": sheet(ROWS),
    "records.json": records(ROWS),
    "columns.json": json.dumps(dict(zip(COLUMN_NAMES, zip(*ROWS)))).encode(),
}
CORRUPT_DOCUMENTS = {
    "cut.xlsx": sheet(ROWS)[:-200],
    "cut.json": records(ROWS)[:-1],
    "half a pair.json": records([*ROWS, (1, 99, 1, "\ud800")]),
}


@pytest.fixture
def lower_limits(monkeypatch):
    """Return a function that lowers the limits so every test document is treated as large, with seven-row chunks."""

    def patch_limits():
        monkeypatch.setattr(splits, "LARGE_FILE_BYTES", 100)
        monkeypatch.setattr(splits, "SPLIT_CELLS", 7 * len(COLUMN_NAMES))

    return patch_limits


def assert_chunked_decode_matches_full(kind, content, unique_headers, max_cells):
    try:
        expected = decode(kind, content, unique_headers)
    except DECODING_ERRORS:
        with pytest.raises(DECODING_ERRORS):
            list(scan_document(kind, content, unique_headers).parts(max_cells))
    else:
        chunks = list(scan_document(kind, content, unique_headers).parts(max_cells))
        assert chunks and all(chunk[:2] == expected[:2] for chunk in chunks)
        assert [row for chunk in chunks for row in chunk.rows] == expected.rows


CELL_STRATEGY = st.tuples(
    st.sampled_from("ABCE"),
    st.sampled_from(["n", "str", "e"]),
    st.sampled_from(["1", "x", "NA", ""]),
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 9), st.lists(CELL_STRATEGY, max_size=4)), max_size=6
    ),
    st.booleans(),
    st.booleans(),
)
def test_chunked_decode_handles_sparse_duplicate_and_unordered_sheet_rows(
    rows, sort_rows, unique_headers
):
    def render_row(row_no, cells):
        cells_xml = "".join(
            f'<c r="{col}{row_no}" t="{cell_type}"><v>{text}</v></c>'
            for col, cell_type, text in cells
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    content = make_workbook(
        "".join(render_row(*row) for row in (sorted(rows) if sort_rows else rows))
    )
    assert_chunked_decode_matches_full("xlsx", content, unique_headers, max_cells=7)


JSON_ITEMS = [
    '{"a": 1.50}',
    '{"b": "],", "a": null}',
    "{}",
    ' {"c": [{}]}\n',
    '{"a": true}',
    '{"a": NaN}',
    "1",
    "",
]


@settings(max_examples=500, deadline=None)
@given(
    st.sampled_from(["[", "\N{BYTE ORDER MARK}\n[ ", ""]),
    st.lists(st.sampled_from(JSON_ITEMS), max_size=4),
    st.sampled_from([",", " ,\r\n", " "]),
    st.sampled_from(["]", "\t]\n", "", "]]"]),
)
def test_chunked_decode_handles_valid_and_malformed_json_arrays(
    opening, items, separator, closing
):
    assert_chunked_decode_matches_full(
        "json", (opening + separator.join(items) + closing).encode(), False, max_cells=3
    )


@pytest.mark.parametrize("kind, write", [("xlsx", sheet), ("json", records)])
def test_chunked_decode_uses_less_memory_than_full_decode(kind, write):
    content = write([(i, i + 0.5, i + 0.25, i + 0.75) for i in range(6000)])

    def measure_peak_memory(func):
        tracemalloc.start()
        try:
            func()
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    chunked_peak = measure_peak_memory(
        lambda: sum(len(part.rows) for part in scan_document(kind, content).parts(100))
    )
    assert chunked_peak < measure_peak_memory(lambda: decode(kind, content)) / 2


def test_chunking_preserves_cells_errors_and_classification(spark, lower_limits):
    files_df = make_files_df(
        spark, [(*file, "id", "t") for file in (DOCUMENTS | CORRUPT_DOCUMENTS).items()]
    )

    def decode_and_catalog():
        tables = decode_any_size(files_df)
        return (
            tables,
            table_cells(tables),
            catalog_files(files_df).selectExpr("file_name", "kind", "problem IS NULL"),
        )

    _, *full_results = decode_and_catalog()
    lower_limits()
    tables, *chunked_results = decode_and_catalog()
    for actual, expected in zip(chunked_results, full_results):
        assert_same_rows(actual, expected)
    chunk_counts = [
        *[(name, 9) for name in DOCUMENTS],
        *[(name, 1) for name in CORRUPT_DOCUMENTS],
    ]
    assert_same_rows(tables.groupBy("file_name").count(), chunk_counts)
