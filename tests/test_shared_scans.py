"""Tests for single-scan statistics shared across stages, and for the number of table scans in cleaning jobs."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import NAN, assert_same_rows, numbers, table
from tidyloom.operators.census import census, compute_modes_and_profile
from tidyloom.operators.impute import Imputer, fill_with_mode
from tidyloom.operators.series import Series
from tidyloom.plans.cleaning import CleaningSpec, clean
from tidyloom.session import session_setting


@pytest.fixture
def scans(spark, monkeypatch):
    """Record the source file or folder name for each scan in every Spark action run during the test."""
    scanned_names = []

    def patch_action(cls, method):
        original_action = getattr(cls, method)

        def wrapper(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            plan = df._jdf.queryExecution().sparkPlan().toString()
            scanned_names.extend(
                re.findall(r"InMemoryFileIndex\(1 paths\)\[[^]]*/([^]/]+)]", plan)
            )
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    for method in (
        "collect",
        "count",
        "toArrow",
        "toPandas",
        "toLocalIterator",
        "isEmpty",
    ):
        patch_action(type(spark.range(0)), method)
    for method in ("parquet", "csv", "save"):
        patch_action(DataFrameWriter, method)
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        yield scanned_names


def test_compute_modes_and_profile_returns_modes_and_post_imputation_profile(spark):
    rows = [
        ("b", False, None, 0.0),
        ("a", None, None, NAN),
        (None, False, None, 2.0),
        (None, True, None, 2.0),
    ]
    df = table(spark, "`a.b` string, flag boolean, void string, slot double", rows)
    fill_cols = ["a.b", "flag", "void"]
    modes, profile = compute_modes_and_profile(df, fill_cols, df.columns[1:])
    assert modes == {"a.b": "a", "flag": False}
    assert_same_rows(profile, census(fill_with_mode(df, fill_cols), df.columns[1:]))


def test_flagged_cells_reflect_downstream_stages(spark):
    sample = [*[i % 5 for i in range(60)], 1000]
    spec = CleaningSpec(
        row_key="k", treatment={"clipped": "clip"}, drop_if_incomplete=["dropped"]
    )
    cleaned = clean(
        numbers(spark, refilled=sample, dropped=sample, clipped=sample), spec
    )
    [row] = cleaned.table.where("k = 60").collect()
    assert_same_rows(
        cleaned.flagged_cells.select(
            "row_id", "column_name", "final_value", "column_kept"
        ),
        [
            (60, "refilled", row.refilled, True),
            (60, "dropped", None, False),
            (60, "clipped", row.clipped, True),
        ],
    )
    assert row.refilled < row.clipped


@pytest.mark.parametrize(
    "extra",
    ["map('a.b', array(k))", "make_ym_interval(0, int(k))"],
    ids=["nested", "interval"],
)
def test_series_reimputation_computes_stats_over_all_rows_and_preserves_other_columns(
    spark, extra
):
    df = numbers(
        spark,
        x=[None if i % 9 == 4 else i**2 for i in range(200)],
        y=range(200),
        void=[None] * 200,
    )
    imputer = Imputer(
        Series(["k"]), 200, in_time_order=True, measure=["x", "y", "void"]
    )
    filled = imputer.fill(
        df.withColumn("c.d", F.expr(extra)), {"x": 22}, keep_layout=True
    )[0].table

    def assert_stats_match(imputed_df):
        actual = {
            name: [stats[metric][0] for metric in stats]
            for name, stats in imputer.binned.items()
        }
        expected = (
            imputed_df.select("x", "y").toPandas().agg(["min", "max", "count", "sum"])
        )
        assert actual == {
            name: pytest.approx(expected[name].tolist()) for name in expected
        }

    assert_stats_match(filled)
    repaired = imputer.repair(
        filled.withColumn("x", F.expr("if(k IN (0, 50, 199), NULL, x)")), {"x": 3}
    ).table
    assert_stats_match(repaired)
    assert_same_rows(
        imputer.refilled.select("k", "x"), [(0, 1), (50, 2501.5), (199, 198**2)]
    )
    assert repaired.where(f"string(`c.d`) = string({extra}) AND y = k").count() == 200


@pytest.mark.parametrize("treatment", ["null", "clip"])
def test_flagged_cells_include_all_series_outliers_for_each_treatment(spark, treatment):
    columns = {
        name: [1000 if i == spike else i % 5 for i in range(60)]
        for name, spike in (("a", 12), ("b", 41))
    }
    spec = CleaningSpec(time_column="k", row_key="k", treatment={"b": treatment})
    cleaned = clean(numbers(spark, **columns), spec)
    rows = {row.k: row for row in cleaned.table.collect()}
    expected = [(12, "a", 1000, rows[12].a), (41, "b", 1000, rows[41].b)]
    assert_same_rows(
        cleaned.flagged_cells.select(
            "row_id", "column_name", "raw_value", "final_value"
        ),
        expected,
    )
    assert rows[12].a == pytest.approx(rows[2].a)
