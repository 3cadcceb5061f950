"""Tests for statistical and time series imputation of missing values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import NAN, assert_same_rows, numbers, table, values
from tidyloom.operators import impute, series
from tidyloom.operators.series import Series


def test_interpolate_uses_row_position_and_fills_edges_with_nearest_value(spark):
    df = numbers(spark, t=[0, 1, 2, 50, 51, None], x=[None, 1, NAN, None, 7, None])
    assert values(impute.interpolate(df, ["x"], Series(["t", "k"])), "x") == [
        1,
        1,
        3,
        5,
        7,
        7,
    ]


def test_forward_fill_preserves_leading_nulls(spark):
    first, second = date(2020, 1, 1), date(2021, 1, 1)
    df = table(spark, "k int, day date", enumerate([None, first, None, second, None]))
    assert values(impute.forward_fill(df, ["day"], Series(["k"])), "day") == [
        None,
        first,
        first,
        second,
        second,
    ]


@pytest.fixture(scope="module")
def skewed_panel():
    """Build a panel with two hot keys (one null), gaps spanning several chunks, and duplicate or null timestamps."""
    rng = np.random.default_rng(0)
    n_rows = 4000
    offsets = rng.integers(0, 900, n_rows)
    df = pd.DataFrame(
        {
            "k": rng.permutation(n_rows),
            "entity": rng.choice(
                ["hot", None, *"abcdefgh"], n_rows, p=[0.4, 0.36, *[0.03] * 8]
            ),
            "t": [
                (
                    None
                    if us < 60
                    else datetime(2024, 1, 1) + timedelta(microseconds=int(us))
                )
                for us in offsets
            ],
            "x": np.where(
                (rng.random(n_rows) < 0.3)
                | (abs(offsets - 500) < 250)
                | (offsets < 200),
                NAN,
                rng.random(n_rows),
            ),
            "rare": np.where(
                np.arange(n_rows) % 1500 == 1, 1.0 + np.arange(n_rows), NAN
            ),
        }
    )
    return df.assign(carried=df.x).sort_values(["t", "k"])


def test_fill_with_mode_breaks_ties_by_smallest_value(spark):
    df = table(
        spark,
        "k int, s string, b boolean",
        zip(range(5), ["b", "b", "a", "a", None], [True, False, None, None, None]),
    )
    filled = impute.fill_with_mode(df, ["s", "b"])
    assert (values(filled, "s")[-1], values(filled, "b")[-1]) == ("a", False)


def test_fill_auto_selects_strategy_by_type_and_distribution(spark):
    day = date(2024, 5, 1)
    rows = zip(
        range(6),
        [1, 2, 3, 4, 6, None],
        map(Decimal, "1 1 1 2 90".split() + ["1"]),
        [*"aab", "", None, None],
    )
    df = table(
        spark, "k int, `a b` int, `c.d` decimal(5, 1), `名称` string", rows
    ).withColumns(
        {
            "c.d": F.when(F.col("k") < 5, F.col("`c.d`")),
            "day": F.when(F.col("k") == 2, day),
            "nothing": F.lit(None).cast("string"),
            "nested": F.when(F.col("k") == 0, F.array("k")),
        }
    )
    filled, log = impute.fill_auto(df, df.columns[1:], Series(["k"]))
    assert_same_rows(filled.where("k = 5"), [(5, 3.2, 1, "a", day, None, None)])
    assert [entry.reason for entry in log if entry.action == "impute"] == [
        "mean",
        "median",
        "mode",
        "ffill",
        "mode",
    ]
    assert {
        entry.column_name: entry.n_cells
        for entry in log
        if entry.action == "unresolved"
    } == {"day": 2, "nothing": 6}
