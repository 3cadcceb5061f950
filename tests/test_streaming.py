"""Tests for streaming queries under restarts, lost commits and late-arriving rows."""

from datetime import date, datetime
from random import Random

import pytest

from tests.support import NAN, assert_same_rows, make_files_df, numbers, table
from tidyloom.operators.impute import interpolate
from tidyloom.operators.series import Series
from tidyloom.operators.text.words import Language
from tidyloom.streaming import alerts, catalog, profile, words
from tidyloom.streaming.interpolation import LiveInterpolation


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends a DataFrame to the landing directory and runs a streaming query over it.

    With ``crash=True``, it then deletes the last checkpoint commit to simulate a crash and restarts the query.
    """

    def run_stream(df, start_query, *, crash=False):
        df.coalesce(1).write.parquet(str(tmp_path / "landing"), "append")
        start_query(
            spark.readStream.schema(df.schema).parquet(str(tmp_path / "landing"))
        ).awaitTermination()
        if crash:
            commits_dir = tmp_path / "out" / "checkpoint" / "commits"
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
            start_query(
                spark.readStream.schema(df.schema).parquet(str(tmp_path / "landing"))
            ).awaitTermination()

    return run_stream


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize("period", [1000, 7])
def test_late_rows_update_interpolated_values(spark, deliver, output, period):
    interpolator = LiveInterpolation(output, "k", "entity", "t", "x", period)

    def ingest_and_read_fills(*rows, crash=False):
        deliver(
            table(spark, "k long, entity string, t int, x double", rows),
            interpolator.start,
            crash=crash,
        )
        return {row.k: row.filled for row in interpolator.read_fills(spark).collect()}

    assert ingest_and_read_fills(
        (1, "a", 10, 0.0), (2, "a", 30, None), (3, None, 10, NAN)
    ) == {2: 0, 3: None}
    assert ingest_and_read_fills(
        (4, "a", 50, 12.0), (5, "a", 60, 1.0), (6, "a", None, None)
    ) == {2: 6, 3: None, 6: 1}
    assert ingest_and_read_fills(
        (7, "a", 20, None), (8, None, None, 5.0), crash=True
    ) == {2: 8, 3: 5, 6: 1, 7: 4}
    assert ingest_and_read_fills((9, "a", 70, 3.0)) == {2: 8, 3: 5, 6: 3, 7: 4}


def test_history_reads_are_limited_to_affected_ranges(
    spark, deliver, output, monkeypatch
):
    rng = Random(1)
    schema = "k long, entity string, t int, x double"
    read_counts = []
    # Each batch holds one period of three series, one of which has a long run of nulls. A few rows arrive late.
    points = [(entity, t) for t in range(200) for entity in ("a", "b", None)]
    is_missing = {
        (entity, t): rng.random() < 0.3 or (entity == "b" and 55 < t < 85)
        for entity, t in points
    }
    rows = [
        (key, *point, None if is_missing[point] else rng.random())
        for key, point in enumerate(points)
    ]
    batch_by_key = {key: key // 30 for key in range(600)} | {
        rng.randrange(30 * i): i for i in range(1, 20)
    }
    read_history = LiveInterpolation._history

    def read_history_spy(*args):
        read_counts.append((history := read_history(*args)).count())
        return history

    monkeypatch.setattr(LiveInterpolation, "_history", read_history_spy)
    interpolator = LiveInterpolation(
        output, "k", "entity", "t", "x", period=10, n_buckets=16
    )
    for batch_id in range(20):
        deliver(
            table(
                spark, schema, [row for row in rows if batch_by_key[row[0]] == batch_id]
            ),
            interpolator.start,
        )

    full_df = table(spark, schema, rows).selectExpr("*", "x IS NULL AS is_gap")
    expected = (
        interpolate(full_df, ["x"], Series(["t", "k"], ["entity"]))
        .filter("is_gap")
        .drop("is_gap")
    )
    assert_same_rows(interpolator.read_fills(spark), expected)
    assert len(read_counts) == 20 and max(read_counts) <= 120
    assert interpolator._index(spark).read().count() <= 6


def test_daily_profile_counts_late_rows_once(spark, deliver, output):
    def start_query(stream_df):
        return profile.start_daily_profile(stream_df, "at", ["x"], output)

    schema = "at timestamp_ntz, x double"
    early_ts = datetime(2024, 1, 1, 23)
    later_ts = datetime(2024, 6, 1)
    deliver(
        table(spark, schema, [(early_ts, 1.0), (later_ts, None), (None, 9.0)]),
        start_query,
        crash=True,
    )
    deliver(table(spark, schema, [(early_ts, 3.0), (early_ts, NAN)]), start_query)
    assert_same_rows(
        profile.daily_profile(spark, output).read(),
        [
            (early_ts.date(), "x", 3, 1, 2, 2**0.5, 1, 3),
            (later_ts.date(), "x", 1, 1, None, None, None, None),
        ],
    )


def test_alerts_are_written_exactly_once(spark, deliver, output):
    def start_query(stream_df):
        return alerts.start_outlier_alerts(stream_df, ["k"], output)

    alerts.save_bounds(
        numbers(spark, x=[1, 2, 3, 4, 5], unseen=[None] * 5), ["x", "unseen"], output
    )
    deliver(numbers(spark, x=[7, NAN], unseen=[1e9, 0]), start_query)
    assert alerts.read_alerts(spark, output).count() == 0
    deliver(numbers(spark, x=[7.5, -2], unseen=[0, 0]), start_query, crash=True)
    assert_same_rows(
        alerts.read_alerts(spark, output), [(0, "x", 7.5, -1, 7), (1, "x", -2, -1, 7)]
    )


def test_file_totals_are_idempotent_on_batch_replay(spark, deliver, output):
    def start_query(files_df):
        return catalog.start_file_catalog(files_df, output)

    deliver(
        make_files_df(spark, [("a.png", "123"), ("empty.csv", "", "id")]), start_query
    )
    deliver(
        make_files_df(spark, [("a.png", "45")], first_id=3), start_query, crash=True
    )
    day = date(2024, 1, 1)
    expected = [
        (day, "unstructured_data", "image", 2, 5),
        (day, "unstructured_data", "text", 1, 0),
    ]
    assert_same_rows(catalog.daily_totals(spark, output).read(), expected)
    assert spark.read.parquet(f"{output}/catalog").count() == 3


def test_document_frequencies_count_empty_documents(spark, deliver, output):
    language = Language.load(
        table(spark, "word string, freq long, pos string", [("数据", 5, "n")])
    )

    def start_query(docs_df):
        return words.start_document_frequency(docs_df, language, output)

    deliver(
        table(spark, "doc_id long, body string", [(1, "Aa aa"), (2, None)]),
        start_query,
        crash=True,
    )
    deliver(table(spark, "doc_id long, body string", [(3, "AA 数据")]), start_query)
    assert_same_rows(
        words.document_frequencies(spark, output),
        [("aa", 3, 2, 1.287682), ("数据", 1, 1, 1.693147)],
        1e-6,
    )
