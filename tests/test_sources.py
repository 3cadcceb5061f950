"""Tests for file readers and writers. The corrupt and unusually encoded inputs are synthetic."""

import csv
import io
import json
import wave
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    assert_same_rows,
    make_files_df,
    get_physical_plan,
    table,
    make_workbook,
)
from tidyloom.operators import audio
from tidyloom.operators.audio import extract_audio_features
from tidyloom.operators.images import ImageShape
from tidyloom.plans.convert import convert_headerless, convert_images, scan_tables
from tidyloom.session import session_setting
from tidyloom.sources import files
from tidyloom.sources.decoders import (
    DECODING_ERRORS,
    decode_csv,
    decode_json,
    decode_workbook,
)
from tidyloom.sources.formats import (
    infer_types,
    read_csv,
    write_csv,
    write_json,
    write_parquet,
)
from tidyloom.sources.incremental import IncrementalTable, latest_by, summed_by
from tidyloom.sources.keyed_results import KeyedResults

EDGE_CASE_TEXTS = [
    " padded ",
    'say "hi"',
    "a,b",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "crlf\r\nend",
    "cr\rend",
    "NA",
    "null",
    "汉字",
    " ",
    "#x",
    "\n",
]


def test_csv_quoting_padding_and_types(spark):
    content = (
        '﻿a,"b,""c""",d\r\n1e3,"two\nlines",7\r\n\r\n"NA", x \n-.5,5, 7\n'.encode()
    )
    rows = [["1e3", "two\nlines", "7"], [None, " x ", None], ["-.5", "5", " 7"]]
    decoded = files.decode_tables(make_files_df(spark, [("t.csv", content)])).select(
        "names", "numeric", "rows"
    )
    assert tuple(decoded.first()) == (["a", 'b,"c"', "d"], [True, False, False], rows)


def test_decode_tables_infers_types_with_rows_omitted_or_columns_pruned(spark):
    files_df = make_files_df(
        spark,
        [
            ("t.csv", "a,b\nx,1\ny,NA\n"),
            ("t.json", '{"a": ["x", "y"], "b": [1, null]}'),
        ],
    )
    headers = files.decode_tables(files_df, with_rows=False)
    assert_same_rows(
        headers.select("numeric", "n_rows", "rows"), [([False, True], 2, None)] * 2
    )
    pruned_df = files.decode_tables(files_df, only=F.lit(["b", None, "absent"])).select(
        "names", "numeric", "rows"
    )
    assert (
        list(map(tuple, pruned_df.collect())) == [(["b"], [True], [["1"], [None]])] * 2
    )


def test_record_and_column_oriented_json_decode_to_same_table():
    expected = (
        ["n", "t"],
        [True, False],
        [["1", None], [None, "NA"], ["2.5", '[true,{"é":1}]']],
    )
    assert (
        decode_json(
            '[{"n": 1}, {"t": "NA", "n": null}, {"n": 2.5, "t": [true, {"é": 1}]}]'.encode()
        )
        == expected
    )
    assert (
        decode_json(
            '{"n": [1, null, 2.5], "t": {"2": [true, {"é": 1}], "1": "NA"}}'.encode()
        )
        == expected
    )


def test_decode_workbook_handles_all_cell_types():
    shared_strings = "<si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t>N/A</t></si>"
    sheet = """
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>a &amp; b</t></is></c></row>
        <row r="2"><c r="A2"><f>1+1</f><v>2</v></c><c r="B2" t="b"><v>1</v></c><c r="AA2"><v>9</v></c></row>
        <row r="4"><c r="A4" t="e"><v>#DIV/0!</v></c><c r="B4" t="inlineStr"><is><t>x_x000D_</t></is></c></row>
        <row r="5"><c r="A5" t="s"><v>1</v></c></row>
        <row r="6"><c r="A6" s="3"/></row>"""
    rows = [["2", "1"], [None, None], [None, "x\r"], [None, None]]
    assert decode_workbook(make_workbook(sheet, shared_strings)) == (
        ["rich", "a & b"],
        [True, False],
        rows,
    )


@pytest.mark.parametrize(
    ("decode", "content"),
    [
        (decode_csv, b""),
        (decode_csv, b'a\n"open'),
        (decode_csv, b"a\n1,2\n"),
        (decode_csv, "a\n1\n".encode("utf-16")),
        (decode_json, b'{"owner": "x"}'),
        (decode_json, b"[1]"),
        (decode_json, b'[{"a": NaN}]'),
        (decode_json, b'[{"a": "\\ud800"}]'),
        (decode_json, b"[" * 100_000),
        (decode_workbook, b"PK"),
        (decode_workbook, make_workbook("<row>")),
        (decode_workbook, make_workbook('<row><c t="s"><v>4</v></c></row>')),
    ],
    ids=lambda value: getattr(value, "__name__", None) or len(value),
)
def test_unreadable_content_raises_decoding_error(decode, content):
    with pytest.raises(DECODING_ERRORS):
        decode(content)


def test_read_folder_reads_all_files_non_recursively(spark, tmp_path):
    contents = {
        "a b+c%20#[1].txt": b"x",
        "_hidden.txt": b"y",
        ".dot.txt": b"z",
        "empty.txt": b"",
        "记录.csv": b"id\n1\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "year=1").mkdir()
    (tmp_path / "year=1" / "deep.txt").write_text("deep")
    files_df = files.read_folder(
        spark, str(tmp_path), roles={"记录.csv": ("id", None), "*": (None, "day")}
    )
    expected = [
        (name, content, *(("id", None) if "csv" in name else (None, "day")))
        for name, content in contents.items()
    ]
    assert_same_rows(
        files_df.select("file_name", "file_bytes", "id_col", "time_col"), expected
    )
    assert_same_rows(
        files.read_corpus(spark, str(tmp_path)),
        [("a b+c%20#[1]", "x"), ("_hidden", "y"), (".dot", "z"), ("empty", "")],
    )


def test_scan_tables_reports_and_skips_unreadable_files(spark, tmp_path):
    files_df = make_files_df(
        spark,
        [
            ("good.CSV", "a,b\n1,x\n"),
            ("bad.csv", b"\xff"),
            (".csv", "a\n1\n"),
            ("x.json", "[]"),
        ],
    )
    cells = scan_tables(spark, files_df, "csv", str(tmp_path))
    assert_same_rows(cells, [(1, 1, 1, "a", 1, None), (1, 1, 2, "b", None, "x")])
    assert_same_rows(
        read_csv(spark, str(tmp_path / "unreadable")).select("file_name"),
        [("bad.csv",)],
    )


def test_text_corpus_handles_line_endings_bom_and_encodings(spark):
    files_df = make_files_df(
        spark,
        [
            ("a.txt", "﻿x\r\ny\r😀"),
            ("b.txt", b"\xed\xa0\x80"),
            ("c.TXT", "no"),
            (".txt", ""),
        ],
    )
    assert_same_rows(
        files.text_corpus(files_df),
        [(1, "a", "﻿x\ny\n😀", 6), (2, "b", None, None), (4, "", "", 0)],
    )


def test_convert_headerless_preserves_line_numbers_and_reports_rejects(spark, tmp_path):
    files_df = make_files_df(
        spark,
        [("a.data", "1.5,x\r\n\n?,NA\n1,2,3\nInfinity\n1d,?"), ("b.data", b"\xff")],
    )
    converted_df = convert_headerless(
        spark, files_df, {"size": True, "class": False}, str(tmp_path)
    )
    assert_same_rows(
        converted_df,
        [(1, 1, 1.5, "x"), (1, 2, None, None), (1, 4, None, None), (1, 5, None, "?")],
    )
    rejected = [
        ("1", "a.data", "3", "too many fields"),
        ("2", "b.data", None, "not UTF-8"),
    ]
    assert_same_rows(read_csv(spark, str(tmp_path / "rejected")), rejected)


def test_csv_round_trips_edge_case_text_in_spark_and_stdlib_readers(spark, tmp_path):
    rows = [(text, 0.1 + 0.2, date(1999, 12, 31), text) for text in EDGE_CASE_TEXTS]
    df = table(
        spark,
        "first string, x double, day date, last string",
        [*rows, ("", NAN, None, None)],
    )
    assert_same_rows(
        write_csv(df.coalesce(2), str(tmp_path / "out")), [*rows, (None,) * 4], 0
    )
    texts = [
        part_file.read_bytes().decode() for part_file in tmp_path.glob("out/*.csv")
    ]
    actual = [
        record["last"]
        for text in texts
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]
    assert sorted(actual) == sorted([*EDGE_CASE_TEXTS, ""])


@pytest.mark.parametrize("write", [write_csv, write_json, write_parquet])
def test_writers_overwrite_only_their_own_output(spark, tmp_path, write):
    write(spark.range(5), str(tmp_path / "result"))
    assert write(spark.range(2), str(tmp_path / "result")).count() == 2
    (tmp_path / "notes.txt").write_text("mine")
    for existing_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(2), str(existing_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_write_json_preserves_microseconds_and_omits_nan(spark, tmp_path):
    ts = datetime(2024, 3, 31, 2, 30, 0, 123456)
    df = table(
        spark,
        "at timestamp_ntz, x double, s string",
        [(ts, 5e-324, ""), (None, NAN, "\n")],
    )
    assert_same_rows(
        write_json(df.coalesce(1), str(tmp_path / "out")),
        [(ts, 5e-324, ""), (None, None, "\n")],
        0,
    )
    [part_file] = tmp_path.glob("out/*.json")
    assert [json.loads(line) for line in part_file.read_text().splitlines()][1] == {
        "s": "\n"
    }


def test_infer_types_considers_all_rows(spark):
    rows = [("1", "1", "true", "NA", "2024-01-01")] * 500 + [
        ("n/a", " ", "NULL", "", "x"),
        ("7", "2", "false", None, ""),
    ]
    inferred = infer_types(
        table(
            spark,
            "whole string, spoilt string, flag string, none string, day string",
            rows,
        )
    )
    assert [dtype for _, dtype in inferred.table.dtypes] == [
        "bigint",
        "string",
        "boolean",
        "double",
        "string",
    ]
    assert [row.n_missing for row in inferred.columns.collect()] == [1, 0, 1, 502, 1]


def test_keyed_results_replace_overwrites_only_matching_keys(spark, tmp_path):
    names = [None, "", "a/b", "Food", "food", "food ", "建材", "007", "x" * 400]
    results = KeyedResults(spark, str(tmp_path / "store"), "name")
    results.write_all(
        table(spark, "name string, version int", [(name, 1) for name in names])
    )
    results.replace(table(spark, "name string, version int", [("food", 2), (None, 2)]))
    assert_same_rows(
        results.read_all(),
        [(name, 2 if name in ("food", None) else 1) for name in names],
    )
    assert_same_rows(results.read(""), [("", 1)])
    assert "PartitionFilters: [isnotnull(result_key" in get_physical_plan(
        results.read(None)
    )


def test_incremental_table_ignores_duplicate_and_uncommitted_batches(spark, tmp_path):
    totals = IncrementalTable(
        spark, str(tmp_path), summed_by(["key"]), snapshot_every=2
    )
    committed = [
        totals.add(table(spark, "key string, n long", [("a", 1), (None, batch)]), batch)
        for batch in (0, 1, 1, 2, 3)
    ]
    assert committed == [True, True, False, True, True]
    (tmp_path / "000000000004-changes").mkdir()
    (tmp_path / "000000000004-changes" / "part-0.parquet").write_text("cut off")
    assert_same_rows(totals.read(), [("a", 4), (None, 6)])
    assert {path.split("/")[-2] for path in totals.read().inputFiles()} == {
        "000000000002-snapshot",
        "000000000003-changes",
    }


def test_out_of_order_upsert_keeps_latest_version(spark, tmp_path):
    entries = IncrementalTable(spark, str(tmp_path), latest_by(["key"], ["version"]))
    for row in [("a", "new", 2), ("a", "old", 1), ("b", None, 1)]:
        entries.add(table(spark, "key string, text string, version int", [row]))
    assert_same_rows(entries.read(), [("a", "new", 2), ("b", None, 1)])


def test_convert_images_interleaves_channels_and_reports_invalid_images(
    spark, tmp_path
):
    pixels = list(range(12))
    images = table(
        spark,
        "id int, pixels array<smallint>",
        enumerate([pixels, None, pixels[1:], [256] * 12, [None, *pixels[1:]]]),
    )
    assert_same_rows(
        convert_images(images, str(tmp_path), ImageShape(3, 2, 2)),
        [(0, [0, 4, 8, 1, 5, 9, 2, 6, 10, 3, 7, 11])],
    )
    reject_reasons = ["no pixels", "wrong size", "value out of range", "missing value"]
    assert_same_rows(
        read_csv(spark, str(tmp_path / "rejected")), zip("1234", reject_reasons)
    )


def make_tone(width, channels):
    """Return WAV bytes with 0.5 s of a 1 kHz sine wave at half of full scale, followed by 0.5 s of silence."""
    signal = np.append(
        0.5 * np.sin(2 * np.pi * 1000 * (np.arange(8192) + 0.3) / 16384), np.zeros(8192)
    )
    samples = (
        np.repeat(signal * 2 ** (8 * width - 1) + (128 if width == 1 else 0), channels)
        .round()
        .astype("<i4")
    )
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as wav_file:
        wav_file.setparams((channels, width, 16384, 0, "NONE", ""))
        wav_file.writeframes(samples.view(np.uint8).reshape(-1, 4)[:, :width].tobytes())
    return buffer.getvalue()


def test_audio_features_match_known_tone(spark):
    audio_files = [
        ("a.wav", make_tone(1, 1)),
        ("b.WAV", make_tone(2, 2)),
        ("c.wav", make_tone(3, 1)),
        ("d.wav", b"RIFF"),
        ("e.mp3", b"x"),
    ]
    rows = sorted(
        extract_audio_features(
            make_files_df(spark, [*audio_files, ("f.png", b"")])
        ).collect()
    )
    assert [row.status for row in rows] == ["decoded"] * 3 + [
        "unreadable",
        "no_decoder",
    ]
    for row in rows[:3]:
        actual = (
            row.duration_s,
            row.rms,
            row.peak,
            row.zero_crossing_rate,
            row.centroid_hz,
            row.silent_share,
        )
        assert actual == pytest.approx(
            (1, 0.25, 0.5, 1000 / 16384, 1000, 0.5), rel=0.01
        )


@pytest.mark.parametrize("width", [1, 2, 3, 4])
def test_audio_features_are_exact_when_recording_spans_partitions(spark, width):
    scale = 2 ** (8 * width - 1)
    samples = np.random.default_rng(width).integers(-scale, scale, (20_000, 3))
    pcm_bytes = (
        (samples + (128 if width == 1 else 0))
        .astype("<i4")
        .view(np.uint8)
        .reshape(-1, 4)[:, :width]
    )
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as wav_file:
        wav_file.setparams((3, width, 8000, 0, "NONE", ""))
        wav_file.writeframes(pcm_bytes.tobytes())
    # Simulate corruption by truncating the last sample.
    recording = make_files_df(spark, [("a.wav", buffer.getvalue()[:-1])])
    signal = samples[:-1].mean(axis=1) / scale
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert (
            len(
                set(
                    audio._compute_frame_features(recording)
                    .select(F.spark_partition_id())
                    .collect()
                )
            )
            > 1
        )
        [row] = extract_audio_features(recording).collect()
    expected = (
        len(signal) / 8000,
        np.sqrt(np.mean(signal**2)),
        abs(signal).max(),
        np.diff(signal < 0).sum(),
    )
    assert (
        row.duration_s,
        row.rms,
        row.peak,
        row.zero_crossing_rate * len(signal),
    ) == pytest.approx(expected)
