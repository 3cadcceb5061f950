"""Tests for feature scaling, saved recipes and dimensionality reduction on small samples."""

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import tables as plain
from tests.support import NAN, assert_same_rows, numbers, table, values
from tidyloom.functions.boxcox import fit_exponent
from tidyloom.functions.rules import SCALING_METHODS
from tidyloom.operators import features, statistics
from tidyloom.operators.scale import describe_scaled, fit_scalings, scale, scale_auto
from tidyloom.plans.recipe import apply_recipe, fit_recipe


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("robust", [-8 / 15, -4 / 15, 4 / 15, 28 / 15]),
        ("zscore", list((np.array([1, 2, 4, 10]) - 4.25) / np.std([1, 2, 4, 10]))),
        ("log1p", list(np.log1p([1, 2, 4, 10]))),
        ("decimal", [0.1, 0.2, 0.4, 1]),
        ("minmax", [0, 1 / 9, 3 / 9, 1]),
    ],
)
def test_scale_returns_expected_values_for_each_method(spark, method, expected):
    scaled = values(scale(numbers(spark, x=[1, 2, 4, 10, NAN]), ["x"], method), "x")
    assert scaled == pytest.approx([*expected, None])


@pytest.mark.parametrize("method", ["robust", "zscore", "minmax", "boxcox", "auto"])
def test_constant_column_scales_to_zero(spark, method):
    df = numbers(spark, x=[0.1] * 30, empty=[None] * 30).repartition(7)
    assert_same_rows(
        scale(df, ["x", "empty"], method).drop("k").distinct(), [(0, None)], 0
    )


def test_scale_rejects_unknown_method(spark):
    with pytest.raises(ValueError, match="Unknown scaling"):
        scale(numbers(spark, x=[1]), ["x"], "squash")


@pytest.mark.parametrize("power", [-3.0, -0.5, 0.001, 0.4, 2.0])
def test_box_cox_fit_finds_maximum_likelihood_exponent(power):
    sample = (1 + power * np.random.default_rng(0).normal(0, 0.08, 400)) ** (
        1 / power
    ) * 1e5
    assert fit_exponent(np.log(sample)) == pytest.approx(
        plain.fit_box_cox_exponent(pd.Series(sample)), abs=1e-6
    )


def test_binned_box_cox_fit_matches_unbinned_fit(spark):
    rng = np.random.default_rng(1)
    samples = {
        "gamma": rng.gamma(2, 50, 30_000),
        "heavy": 1 + rng.pareto(0.7, 30_000),
        "zero": np.arange(5.0),
    }
    df = table(
        spark,
        "g string, x double",
        [(name, x) for name, sample in samples.items() for x in sample],
    )
    expected = [
        (name, "boxcox", fit_exponent(np.log(samples[name])))
        for name in ("gamma", "heavy")
    ]
    fitted = fit_scalings(df, ["x"], "boxcox", ["g"]).select("g", "method", "exponent")
    assert_same_rows(fitted, [*expected, ("zero", "minmax", None)])


def test_scale_auto_logs_overrides_and_unit_range_rescaling(spark):
    df = numbers(spark, x=[2, 3, 50, None], y=[1, 2, 3, 4])
    scaled, log = scale_auto(
        df,
        ["x", "y"],
        fitted=fit_scalings(df, ["x", "y"], {"x": "log1p"}),
        unit_range=True,
    )
    assert values(scaled, "x") == pytest.approx(
        [0, np.log(4 / 3) / np.log(51 / 3), 1, None]
    )
    assert [decision.reason for decision in log] == [
        "log1p",
        "zscore",
        "unit_range",
        "unit_range",
    ]


@pytest.mark.parametrize("unit_range", [False, True])
@pytest.mark.parametrize("size", [12, 302])
def test_derived_statistics_match_statistics_of_scaled_values(spark, unit_range, size):
    sample = [None, *np.exp(np.random.default_rng(4).normal(3, 0.7, size))]
    df = numbers(
        spark,
        **dict.fromkeys(SCALING_METHODS, sample),
        flat=[2] * (size + 1),
        empty=[None] * (size + 1),
    )
    fitted = fit_scalings(
        df, df.columns[1:], {method: method for method in SCALING_METHODS}
    )
    scaled, _ = scale_auto(df, df.columns[1:], fitted=fitted, unit_range=unit_range)
    stat_cols = ["column_name", "mean", "stddev", "q1", "q3", "p_value", "is_normal"]
    derived_stats = describe_scaled(scaled, fitted, unit_range=unit_range).select(
        stat_cols
    )
    assert_same_rows(
        derived_stats, statistics.describe(scaled, df.columns[1:]).select(stat_cols)
    )


def test_saved_recipe_does_not_refit_or_clip(spark, tmp_path):
    rng = np.random.default_rng(2)
    train_df = numbers(
        spark,
        flat=np.linspace(10, 20, 401),
        skewed=2 + rng.gamma(1.5, 1, 401),
        empty=[None] * 401,
    )
    fit_recipe(train_df, ["flat", "skewed", "empty"]).write.parquet(
        str(tmp_path / "recipe")
    )
    new_df = numbers(spark, flat=[30, None], skewed=[-1, 1], empty=[5, None])
    assert_same_rows(
        apply_recipe(new_df, spark.read.parquet(str(tmp_path / "recipe"))),
        [(0, 2, None, None), (1, 0.5, 0, None)],
    )


def test_pca_ignores_constant_and_all_null_columns(spark):
    df = numbers(
        spark, a=[1, 3, None], b=[-2, -6, NAN], flat=[5, 5, 5], empty=[None] * 3
    )
    fitted = features.fit_components(df, df.columns[1:], 1)
    assert [
        abs(x) for x in values(features.apply_components(df, fitted), "pc1")
    ] == pytest.approx([3**0.5, 3**0.5, 0])
    assert fitted.first().explained_variance == pytest.approx(2)


def test_feature_ranking_breaks_ties_by_name_and_skips_undefined_ratios(spark):
    df = numbers(
        spark,
        label=[0, 0, 1, 1, None],
        b=[1, 2, 5, 6, 99],
        a=[1, 2, 5, 6, 0],
        step=[1, 1, 2, 2, 3],
        none=[None] * 5,
    )
    assert_same_rows(
        features.rank_features(df, ["b", "a", "step", "none"], "label", n_selected=1),
        [
            ("a", 4, 32, True),
            ("b", 4, 32, False),
            ("step", 4, None, False),
            ("none", 0, None, False),
        ],
    )
