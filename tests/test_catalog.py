"""Tests for file and table classification."""

import pytest

from tests.support import assert_same_rows, make_files_df, table
from tidyloom.operators.classify import classify_by_name, classify_shape, infer_shape
from tidyloom.sources.formats import read_csv


def test_classifies_files_by_last_extension(spark):
    expected = [
        (".csv", "", "other"),
        ("draft.", "", "other"),
        ("a.csv.gz", "gz", "other"),
        ("..x.M4A", "m4a", "audio"),
        ("scan.tif ", "tif ", "other"),
        ("图 (1).GeoTIFF", "geotiff", "raster"),
    ]
    classified_df = classify_by_name(
        make_files_df(spark, [(name, "") for name, _, _ in expected])
    )
    assert_same_rows(classified_df.select("file_name", "extension", "kind"), expected)


@pytest.mark.parametrize(
    ("rows", "roles", "shape"),
    [
        ([(1, 1), (2, 2)], ("id", "t"), "panel"),
        ([(1, 1), (None, 2)], ("id", "t"), "time_series"),
        ([(1, 1), (2, 1)], ("id", "t"), "cross_sectional"),
        ([(None, 1), (None, 2)], ("id", "t"), "cross_sectional"),
        ([(1, 1), (2, 2)], (None, "t"), "time_series"),
        ([(1, 1), (2, 2)], ("id", None), "cross_sectional"),
        ([], ("id", "t"), "cross_sectional"),
    ],
)
def test_classifies_table_shapes(spark, rows, roles, shape):
    df = table(spark, "id int, t int", rows)
    assert classify_shape(df, *roles).first().shape == infer_shape(df, *roles) == shape
