"""Tests that compare the adaptive table queries with per-column pandas reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import tables as plain
from tests.support import assert_same_rows
from tidyloom.queries import anomalies, filling, profiling, scaling
from tidyloom.queries.tables import ASSAYS, FIRM_MEASURES, GRID_MEASURES

# The likelihood is too flat at its maximum for a derivative-free search to estimate the Box-Cox exponent more precisely.
BOX_COX_TOLERANCE = 1e-7
METER_COLUMNS = ["energy_kwh", "voltage", "temp_c"]


def test_normality_shapiro(spark, data_dir, raw):
    expected = []
    for firm_id, readings in raw("meter_readings").groupby("firm_id"):
        for name in METER_COLUMNS:
            sample = readings[name].dropna().to_numpy()
            if 3 <= len(sample) < 20:
                w, p = plain.shapiro(sample) if np.ptp(sample) else (None, None)
                expected.append(
                    (firm_id, name, len(sample), w, p, bool(p and p > 0.05))
                )
    assert_same_rows(profiling.normality_shapiro(spark, data_dir), expected, 1e-6)


def assert_rank_is_close(column, probability, estimate):
    non_null = column.dropna()
    assert (non_null < estimate).sum() <= (probability + 0.001) * len(non_null) + 1
    assert (non_null <= estimate).sum() >= (probability - 0.001) * len(non_null) - 1


def test_quantiles_approx_is_within_rank_error_bound(spark, data_dir, raw):
    rows = profiling.quantiles_approx(spark, data_dir).collect()
    assert len(rows) == 55
    for table_name, name, percent, n, estimate in rows:
        assert n == raw(table_name)[name].count()
        assert_rank_is_close(raw(table_name)[name], percent / 100, estimate)


def test_high_cardinality_approx_is_within_five_percent(spark, data_dir, raw):
    rows = profiling.high_cardinality_approx(spark, data_dir).collect()
    assert len(rows) == 38
    for table_name, name, n_rows, estimate, is_high_cardinality in rows:
        column = raw(table_name)[name]
        assert estimate == pytest.approx(column.nunique(), rel=0.05, abs=2)
        assert estimate <= n_rows == len(column)
        assert is_high_cardinality == (10 * estimate > 9 * n_rows)


def impute_table(df, sort_key):
    return df.sort_values(sort_key).apply(
        lambda column: plain.fill(column)[0] if column.isna().any() else column
    )


def test_impute_auto(spark, data_dir, raw):
    assert_same_rows(
        filling.impute_auto(spark, data_dir),
        impute_table(raw("firm_survey"), "response_id"),
    )


def test_repair_gaps(spark, data_dir, raw):
    assert_same_rows(
        filling.repair_gaps(spark, data_dir),
        impute_table(raw("specimen_assays"), "specimen_id"),
    )


def test_repair_and_prune(spark, data_dir, raw):
    raw_df = raw("firm_survey")
    imputed_df = impute_table(raw("firm_survey"), "response_id")
    expected = []
    for name in raw_df.columns[3:]:
        reason = (
            None
            if name in ("audit_score", "margin_pct", "revenue")
            else plain.get_prune_reason(imputed_df[name])
        )
        summary = (
            imputed_df[name].isna().sum(),
            imputed_df[name].nunique(),
            reason or "kept",
        )
        is_dropped = name in ("rd_spend", "remarks")
        expected.append(
            (
                name,
                raw_df[name].isna().sum(),
                *((None, None, "manual") if is_dropped else summary),
            )
        )
    assert_same_rows(filling.repair_and_prune(spark, data_dir), expected)


def auto_scaled(column):
    return plain.scale(column, plain.choose_scaling_method(column))


def test_scale_auto(spark, data_dir, raw):
    df = raw("firm_survey")
    df[FIRM_MEASURES] = df[FIRM_MEASURES].apply(auto_scaled)
    assert_same_rows(scaling.scale_auto(spark, data_dir), df, BOX_COX_TOLERANCE)


def test_scale_auto_unit(spark, data_dir, raw):
    df = raw("grid_load")
    df[GRID_MEASURES] = df[GRID_MEASURES].apply(
        lambda column: plain.scale(auto_scaled(column), "minmax")
    )
    assert_same_rows(scaling.scale_auto_unit(spark, data_dir), df, BOX_COX_TOLERANCE)


def test_scale_choice_by_entity(spark, data_dir, raw):
    expected = [
        (
            firm_id,
            name,
            len(readings),
            readings[name].count(),
            plain.choose_scaling_method(readings[name]),
        )
        for firm_id, readings in raw("meter_readings").groupby("firm_id")
        for name in METER_COLUMNS
    ]
    assert_same_rows(scaling.scale_choice_by_entity(spark, data_dir), expected)


def test_scale_boxcox(spark, data_dir, raw):
    df, expected_dfs = raw("firm_survey"), []
    for name in ("payroll", "floor_area", "staff", "revenue"):
        all_positive = df[name].min() > 0
        scaled = plain.scale(df[name], "boxcox" if all_positive else "minmax")
        exponent = plain.fit_box_cox_exponent(df[name]) if all_positive else np.nan
        expected_dfs.append(
            df[["response_id"]].assign(
                column_name=name, exponent=exponent, scaled=scaled
            )
        )
    assert_same_rows(
        scaling.scale_boxcox(spark, data_dir),
        pd.concat(expected_dfs),
        BOX_COX_TOLERANCE,
    )


def test_fit_once_apply_later(spark, data_dir, raw):
    df = raw("firm_survey")
    train_df = df[df.fiscal_year < 2023]
    test_df = df[~(df.fiscal_year < 2023)].copy()
    for name in FIRM_MEASURES[:7]:
        fill_value = train_df[name].agg(plain.fill(train_df[name])[1])
        train_col = train_df[name].fillna(fill_value)
        test_df[name] = plain.scale(
            test_df[name].fillna(fill_value),
            plain.choose_scaling_method(train_col),
            train_col,
        )
    assert_same_rows(
        scaling.fit_once_apply_later(spark, data_dir), test_df, BOX_COX_TOLERANCE
    )


def test_principal_components(spark, data_dir, raw):
    df = raw("specimen_assays")
    imputed_df = df[ASSAYS].fillna(df[ASSAYS].mean())
    z_scores = (
        ((imputed_df - imputed_df.mean()) / imputed_df.std(ddof=0)).fillna(0).to_numpy()
    )
    for i, component in enumerate(
        np.linalg.svd(z_scores, full_matrices=False).Vh[:3], 1
    ):
        df[f"pc{i}"] = (
            z_scores @ component * np.sign(component[np.abs(component).argmax()])
        )
    assert_same_rows(scaling.principal_components(spark, data_dir), df)


def test_outliers_auto(spark, data_dir, raw):
    df, expected = raw("firm_survey"), []
    for name in FIRM_MEASURES:
        detector, low, high, mask = plain.bounds(df[name])
        expected += [
            (key, name, detector, x, low, high)
            for key, x in zip(df.response_id[mask], df[name][mask])
        ]
    assert_same_rows(anomalies.outliers_auto(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "name", "policy"),
    [
        (
            anomalies.outlier_policy,
            "firm_survey",
            {
                "audit_score": "clip",
                "revenue": "clip",
                "payroll": "mean",
                "staff": "null",
                "margin_pct": "null",
            },
        ),
        (
            anomalies.outliers_to_null,
            "grid_load",
            {"load_mw": "null", "spot_price": "null"},
        ),
        (
            anomalies.outliers_clip,
            "meter_readings",
            {"energy_kwh": "clip", "voltage": "clip"},
        ),
        (anomalies.outliers_to_mean, "specimen_assays", dict.fromkeys(ASSAYS, "mean")),
    ],
)
def test_outlier_treatments(spark, data_dir, raw, query, name, policy):
    df = raw(name)
    for column, treatment in policy.items():
        _, low, high, mask = plain.bounds(df[column])
        replacement = {
            "null": np.nan,
            "clip": df[column].clip(low, high),
            "mean": df[column].mean(),
        }[treatment]
        df[column] = df[column].mask(mask, replacement)
    assert_same_rows(query(spark, data_dir), df)


def test_outliers_clip_approx(spark, data_dir, raw):
    result = anomalies.outliers_clip_approx(spark, data_dir)
    df = raw("meter_readings")
    _, q1, q3, _ = result.first()
    assert_rank_is_close(df.energy_kwh, 0.25, q1)
    assert_rank_is_close(df.energy_kwh, 0.75, q3)
    clipped = df.energy_kwh.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    assert_same_rows(result, df.assign(q1=q1, q3=q3, clipped=clipped))


def test_seasonal_decomposition_and_residual_outliers(spark, data_dir, raw):
    df, entities = plain.sort_by_series(
        raw("meter_readings"), ["read_at", "reading_id"], "firm_id"
    )
    expected = plain.decompose(plain.fill(df.energy_kwh, entities)[0], entities).join(
        df
    )
    assert_same_rows(anomalies.seasonal_decompose(spark, data_dir), expected)
    assert_same_rows(
        anomalies.outliers_seasonal(spark, data_dir),
        expected.query("abs(residual) > threshold"),
    )


def reference_isolation_depths(points, rng):
    """Return each point's mean path length across 100 recursively built isolation trees."""
    path_length_sums = np.zeros(len(points))

    def split_node(sample, indices, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(splittable_features):
            path_length_sums[indices] += depth + 2 * sum(
                1 / size for size in range(2, len(sample) + 1)
            )
            return
        feature = rng.choice(splittable_features)
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for op in (np.less_equal, np.greater):
            split_node(
                sample[op(sample[:, feature], split)],
                indices[op(points[indices, feature], split)],
                depth + 1,
            )

    for _ in range(100):
        split_node(
            rng.choice(points, min(256, len(points)), replace=False),
            np.arange(len(points)),
            0,
        )
    return path_length_sums / 100


def test_outliers_isolation(spark, data_dir, raw):
    result = anomalies.outliers_isolation(spark, data_dir)
    df = raw("specimen_assays").merge(result.toArrow().to_pandas(), on="specimen_id")
    features = df[ASSAYS].fillna(0)
    assert (
        len(df) == len(raw("specimen_assays")) and df.score.between(0, 1, "right").all()
    )
    assert (df.is_outlier == (df.score > df.score.quantile(0.99))).all()
    assert (df.score.groupby([features[name] for name in ASSAYS]).nunique() == 1).all()

    depths = pd.Series(
        reference_isolation_depths(features.to_numpy(), np.random.default_rng(1))
    )
    assert df.score.rank().corr(-depths.rank()) >= 0.85
    q1 = features.quantile(0.25)
    q3 = features.quantile(0.75)
    is_extreme = (
        (features < q1 - 3 * (q3 - q1)) | (features > q3 + 3 * (q3 - q1))
    ).sum(axis=1) >= 6
    assert df.is_outlier[is_extreme].sum() >= 0.9 * is_extreme.sum()
