"""Tests for exact statistics, normality tests and chart data on small edge-case samples."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import tables as plain
from tests.support import NAN, assert_same_rows, numbers, table
from tidyloom.operators import census, statistics
from tidyloom.operators.correlation import correlation_matrix
from tidyloom.operators.column_summary import bin_columns, impute_bins
from tidyloom.operators.scale import choose_scalings, scale

RNG = np.random.default_rng(7)
SAMPLES = {
    "bell": RNG.normal(5, 2, 9000),
    "narrow": 1e9 + RNG.normal(0, 1e-3, 9000),
    "spike_in_narrow": np.append(1 + RNG.normal(0, 1e-12, 8998), [0.99, 1.01]),
    "all_magnitudes": RNG.choice([-1, 1], 9000) * 10.0 ** RNG.uniform(-60, 60, 9000),
    "mostly_zero": RNG.exponential(1, 9000)
    * (RNG.random(9000) < 0.02)
    * RNG.choice([-1, 1], 9000),
    "few_values": RNG.integers(0, 4, 9000).astype(float),
}
PROBABILITIES = {"p01": 0.01, "median": 0.5, "p777": 0.777, "top": 1.0}


def test_describe_matches_known_values(spark):
    [row] = statistics.describe(
        numbers(spark, x=[1, 2, None, 4, NAN, 10]), ["x"], tails=True
    ).collect()
    assert (row.n_rows, row.n, row.q1, row.median, row.q3, row.mean_abs_dev) == (
        6,
        4,
        1.75,
        3,
        5.5,
        2.875,
    )
    assert (row.skewness, row.skew_pop) == pytest.approx((1.469335, 0.848321), abs=1e-6)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=60))
def test_quartiles_match_numpy_for_arbitrary_doubles(spark, sample):
    [row] = statistics.quantiles(numbers(spark, x=sample), ["x"]).collect()
    assert [row.q1, row.median, row.q3] == pytest.approx(
        np.quantile(sample, [0.25, 0.5, 0.75]), rel=1e-12, abs=1e-300
    )


def test_describe_handles_degenerate_columns(spark):
    df = numbers(
        spark, empty=[None, NAN, None], one=[4, None, None], flat=[0.1, 0.1, 0.1]
    )
    stats = statistics.describe(df, ["empty", "one", "flat"], tails=True)
    assert_same_rows(
        stats.select(
            "column_name", "n", "median", "stddev", "skewness", "n_extreme", "is_normal"
        ),
        [
            ("empty", 0, None, None, None, 0, False),
            ("one", 1, 4, None, None, 0, False),
            ("flat", 3, 0.1, 0, 0, 0, False),
        ],
        tolerance=0,
    )


def test_group_column_name_can_collide_with_statistic_name(spark):
    df = numbers(spark, method=[1, 1], sample=[5, 5], x=[2, 4])
    scalings_df = choose_scalings(df, ["x"], ["method", "sample"])
    assert_same_rows(
        scalings_df.select("group_method", "sample", "method"), [(1, 5, "minmax")]
    )
    assert_same_rows(
        scale(df, ["x"], "robust", ["method", "sample"]), [(0, 1, 5, -1), (1, 1, 5, 1)]
    )


def test_quantiles_of_wide_table_requiring_multiple_scans(spark):
    columns = {f"c{i}": [i, i + 1, i + 5] for i in range(70)}
    medians = statistics.quantiles(numbers(spark, **columns), list(columns)).select(
        "column_name", "median"
    )
    assert_same_rows(medians, [(name, sample[1]) for name, sample in columns.items()])


def test_shapiro_wilk_matches_published_example(spark):
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    [row] = statistics.normality_of_small_groups(
        numbers(spark, x=weights), ["x"]
    ).collect()
    assert (row.w, row.p_value) == pytest.approx((0.7888, 0.0067), abs=5e-5)


def test_normality_test_is_selected_by_sample_size(spark):
    samples = {n: np.random.default_rng(n).normal(size=n) for n in range(1, 24)}
    df = table(
        spark,
        "size int, x double",
        [(n, x) for n, sample in samples.items() for x in sample],
    )
    expected = [
        (
            n,
            (
                None
                if n < 3
                else plain.shapiro(x)[1] if n < 20 else plain.omnibus_p_value(x)
            ),
        )
        for n, x in samples.items()
    ]
    assert_same_rows(
        statistics.describe(df, ["x"], ["size"]).select("size", "p_value"),
        expected,
        1e-6,
    )


def test_census_counts_missing_distinct_and_nonzero_values(spark):
    rows = [
        (0.0, "", False, 0),
        (-0.0, "0", True, 0),
        (NAN, "NA", None, None),
        (None, None, False, 2**60 + 1),
    ]
    counts = census.census(
        table(spark, "x double, `a.b` string, flag boolean, big long", rows)
    )
    assert_same_rows(
        counts.select("column_name", "n_missing", "n_distinct", "n_nonzero"),
        [("x", 2, 1, 2), ("a.b", 1, 3, 4), ("flag", 1, 2, 2), ("big", 1, 2, 2)],
    )


def test_profiling_handles_empty_table(spark):
    empty_df = numbers(spark, x=[]).drop("k")
    assert_same_rows(census.missing_rates(empty_df), [("x", 0, 0, None)])
    assert_same_rows(census.census(empty_df), [("x", 0, 0, 0, 0, False, False)])
    assert_same_rows(census.estimate_cardinality(empty_df), [("x", 0, 0, False)])
    assert_same_rows(correlation_matrix(empty_df, ["x"]), [("x", "x", 0, None)])
    assert_same_rows(
        statistics.approximate_quantiles(empty_df, ["x"], [0.5]), [("x", 0, None)]
    )


def test_correlation_uses_pairwise_complete_rows(spark):
    columns = {
        "a": [1, 2, 3, 1e12, None],
        "b": [2, 1, 7, None, 3],
        "c": [0.1, 0.1, 0.1, 5, NAN],
    }
    expected = pd.DataFrame(columns).corr()
    for a, b, _, correlation in correlation_matrix(
        numbers(spark, **columns), list(columns)
    ).collect():
        assert correlation == (
            None if {a, b} == {"b", "c"} else pytest.approx(expected[a][b])
        )


@pytest.mark.parametrize("value", [-7.0, 2.0, 2.01, 40.0, 1e6])
def test_bins_reflect_constant_imputation_without_recounting(spark, value):
    df = numbers(spark, x=[None, NAN, None, 1, 2, 2.02, 3, 99], whole=range(8))
    binned = impute_bins(bin_columns(df, ["x", "whole"]), {"x": value, "whole": value})
    imputed_df = df.fillna(value)
    expected = statistics.quantiles(imputed_df, ["x", "whole"])
    assert_same_rows(
        statistics.quantiles(imputed_df, ["x", "whole"], binned=binned), expected
    )
