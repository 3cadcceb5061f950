"""Tests for outlier bounds, treatments, seasonal residuals and isolation forests on small samples."""

import numpy as np
import pytest

from tests.brute_force import tables as plain
from tests.support import NAN, assert_same_rows, numbers, table, values
from tidyloom.operators import outliers
from tidyloom.operators.log import Decision
from tidyloom.operators.series import Series


@pytest.mark.parametrize(
    ("choice", "logged", "result"),
    [
        ("null", "null", None),
        ("clip", "clip", 7),
        ("mean", "mean", 22),
        ("keep", "keep", 100),
        ("5", "null", None),
    ],
)
def test_treat_outliers_applies_and_logs_each_treatment(spark, choice, logged, result):
    treated, log = outliers.treat_outliers(
        numbers(spark, x=[1, 2, 3, 4, 100, NAN]), ["x"], choice
    )
    assert values(treated, "x") == [1, 2, 3, 4, result, None]
    assert log == [Decision("x", "outlier", logged, 1)]


def test_iqr_bounds_are_inclusive_and_zero_iqr_flags_any_deviation(spark):
    df = numbers(spark, edge=[0.1, 0.2, 0.3, 0.4, 0.7], flat=[5, 5, 5, 5, 5.0001])
    cells = outliers.find_outlier_cells(
        df, outliers.fit_bounds(df, ["edge", "flat"], "iqr"), ["edge", "flat"], ["k"]
    )
    assert_same_rows(cells.select("k", "column_name"), [(4, "flat")])
