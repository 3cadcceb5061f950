"""End-to-end tests for cleaning jobs: file input, edge-case tables, reruns, and resuming after an interruption."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import tables as plain
from tests.support import NAN, assert_same_rows, numbers, table
from tidyloom.operators.merge import MergeStep
from tidyloom.plans import prepare
from tidyloom.plans.cleaning import CleaningSpec, clean, run_cleaning
from tidyloom.session import session_setting
from tidyloom.sources.formats import read_csv


@pytest.fixture(scope="module")
def panel():
    rng = np.random.default_rng(5)
    df = pd.DataFrame(
        {
            "unit id": np.repeat(["a", "b", None], 20),
            "年份": np.tile(np.arange(1.0, 21), 3),
            "rate.pct": rng.normal(50, 5, 60).round(2),
            "value": (2 + rng.gamma(1, 10, 60)).round(2),
            "zone": rng.choice(["north", "south", None], 60, p=[0.5, 0.4, 0.1]),
            "note": [f"n{i}" for i in range(60)],
            "gappy": np.where(np.arange(60) % 3, 1.0, NAN),
        }
    )
    df.loc[[0, 7, 8, 39], "rate.pct"], df.loc[25, "rate.pct"], df.loc[3, "年份"] = (
        NAN,
        75,
        NAN,
    )
    return df.sample(frac=1, random_state=0).reset_index(drop=True)


def expected_cleaned_table(df, id_column, time_column):
    entities = None
    if time_column:
        df, entities = plain.sort_by_series(
            df.rename_axis("at"), [time_column, "at"], id_column
        )
    value_columns = [name for name in df if name not in (id_column, time_column)]
    cleaned = {
        name: plain.clean_column(df[name], entities, spare=df[name].dtype == float)[0]
        for name in value_columns
    }
    return df.assign(**cleaned).drop(
        columns=[name for name in value_columns if cleaned[name] is None]
    )


def test_detects_and_cleans_csv_panel_and_overwrites_output(spark, tmp_path, panel):
    panel.to_csv(tmp_path / "panel.csv", index=False)
    (tmp_path / "out" / "table").mkdir(parents=True)
    (tmp_path / "out" / "table" / "part-99999.csv").write_text("from,an,earlier,run\n")
    spec = CleaningSpec(
        id_column="unit id", time_column="年份", keep=["rate.pct", "value"]
    )
    result = run_cleaning(
        spark, str(tmp_path / "panel.csv"), str(tmp_path / "out"), spec
    )

    expected = expected_cleaned_table(panel, "unit id", "年份")
    assert (
        result.table.columns
        == list(expected.columns)
        == ["unit id", "年份", "rate.pct", "value", "zone"]
    )
    assert_same_rows(result.table, expected, 1e-7)
    assert_same_rows(
        result.table, pd.concat(map(pd.read_csv, tmp_path.glob("out/table/*.csv")))
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "table",
        "flagged_cells",
        "density",
        "log",
        "missing_rates",
        "histogram",
        "box_plot",
    }
    [log] = map(pd.read_csv, tmp_path.glob("out/log/*.csv"))
    assert log.stage.is_monotonic_increasing and set(log.stage) == {1, 2, 3, 4, 5, 6}


@pytest.mark.parametrize("shape", ["cross_sectional", "time_series", "panel"])
@pytest.mark.parametrize("n_rows", [0, 1])
def test_handles_empty_and_single_row_tables(spark, tmp_path, shape, n_rows):
    df = table(
        spark,
        "k int, id int, x double, s string, m map<int, int>",
        [(1, 1, 5.0, "a", [(1, 2)])][:n_rows],
    )
    spec = CleaningSpec("id", "k", "k", shape, keep=["x"], period=4)
    assert run_cleaning(spark, df, str(tmp_path), spec).table.count() == n_rows


def test_handles_table_without_numeric_columns(spark, tmp_path):
    df = table(spark, "s string", [("a",), ("a",), ("b",), (None,)])
    assert_same_rows(
        run_cleaning(spark, df, str(tmp_path), CleaningSpec()).table,
        [("a",), ("a",), ("b",), ("a",)],
    )


def test_thresholds_are_exclusive_and_user_overrides_apply(spark):
    df = numbers(
        spark,
        thirty=[None] * 3 + [1, 2, 1, 2, 1, 2, 1],
        forty=[NAN] * 4 + [1] * 6,
        shielded=[None] * 9 + [3],
        spiky=[1, 2, 3, 4, 5, 1, 2, 3, 4, 900],
        ninety=[1, *range(1, 10)],
        unique=range(10),
    )
    result = clean(
        df,
        CleaningSpec(
            row_key="k", exclude="4, 77, Thirty", drop_if_incomplete=["spiky", "thirty"]
        ),
    )
    assert result.table.columns == ["k", "thirty", "shielded", "ninety"]
    drops = [
        (entry.stage, entry.column_name, entry.reason)
        for entry in result.log
        if entry.action == "drop"
    ]
    assert drops == [
        (1, "forty", "missing"),
        (5, "spiky", "manual"),
        (6, "unique", "high_cardinality"),
    ]


def test_unknown_id_column_raises(spark):
    with pytest.raises(ValueError, match="no column"):
        clean(numbers(spark, x=[1]), CleaningSpec(id_column="K2"))


def test_spark_job_count_is_independent_of_column_count(spark):
    def count_jobs(n_columns):
        df = numbers(
            spark, **{f"c{i}": [None, *range(40), 500] for i in range(n_columns)}
        )
        spark.sparkContext.setJobGroup(f"width-{n_columns}", "counting jobs")
        clean(df, CleaningSpec(row_key="k"))
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"width-{n_columns}")
        )

    assert 0 < count_jobs(2) == count_jobs(10) <= 16


def test_full_job_scans_input_at_most_eight_times(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = numbers(
        spark,
        even=[None, 70, *rng.normal(50, 5, 998)],
        skewed=[None, *(2 + rng.gamma(2, 9, 999))],
    )
    spec = CleaningSpec(row_key="k", keep=["even"], scalings={"skewed": "boxcox"})
    result = run_cleaning(
        spark, df.coalesce(1).mapInArrow(count_rows, df.schema), str(tmp_path), spec
    )
    assert {entry.stage for entry in result.log} == {2, 3, 4, 5, 6}
    assert rows_read.value <= 8 * 1000


def test_preparation_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    source = numbers(spark, group=[1, 1, 2, 2], x=[1, None, 3, 5])
    merges = [
        MergeStep(
            "names", table(spark, "group int, name string", [(1, "one"), (1, "uno")])
        )
    ]
    pipeline = prepare.PreparationPipeline(
        spark, source, str(tmp_path), CleaningSpec("group", row_key="k"), merges
    )
    with pytest.raises(RuntimeError, match="needs"):
        pipeline.run_stage("merge")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(prepare, "write_merge", raise_interrupted)
        pipeline.run()
    assert list(pipeline.finished()) == ["classify", "clean"]

    monkeypatch.setattr(prepare, "clean", raise_interrupted)
    assert (
        pipeline.run(resume=True).count()
        == read_csv(spark, str(tmp_path / "result")).count()
        == 6
    )
    assert {"merge_statistics", "histogram", "box_plot", "correlation"} <= {
        path.name for path in tmp_path.iterdir()
    }
    pipeline.run_stage("merge")
    assert list(pipeline.finished()) == ["classify", "clean", "merge"]
    assert list(
        replace(pipeline, merges=[replace(merges[0], columns=[])]).finished()
    ) == ["classify", "clean"]
    assert not replace(pipeline, spec=replace(pipeline.spec, keep=["x"])).finished()
    assert not replace(pipeline, source=source.where("k > 0")).finished()


def test_series_is_checkpointed_once_and_only_outlier_rows_are_rewritten(
    spark, tmp_path
):
    df = numbers(spark, t=range(43), x=[None, *range(20), 500, *range(21)])
    with session_setting(
        spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    ):
        with session_setting(spark, "spark.checkpoint.dir", str(tmp_path)):
            result = clean(df, CleaningSpec(time_column="t", row_key="k"))
    assert sorted(path.name for path in tmp_path.glob("*/*")) == [
        "filled",
        "flagged_cells",
        "refilled",
    ]
    assert list(pd.read_parquet(*tmp_path.glob("*/refilled")).k) == [21]
    assert_same_rows(
        result.flagged_cells.select("row_id", "raw_value", "detector"),
        [(21, 500, "iqr")],
    )
