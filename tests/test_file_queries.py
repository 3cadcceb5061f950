"""Compare the input file queries with reference implementations that process one file at a time."""

import io
import wave
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tests.brute_force import files as plain
from tests.brute_force import tables as plain_tables
from tests.support import assert_same_rows
from tidyloom.queries import merging
from tidyloom.queries.tables import load


@pytest.fixture(scope="module")
def parsed(raw):
    return [(file, plain.read_table(file)) for file in raw("inbox_files").itertuples()]


@pytest.fixture(scope="module")
def folders(raw):
    return plain.group_tables_by_folder(raw("inbox_files"))


def sort_structured_tables(parsed):
    """Yield each structured file, its table in series order, its series IDs, and its non-entity, non-time columns."""
    for file, df in parsed:
        if kind := plain.classify_table(file, df):
            (entity_col, time_col), series_ids = plain.roles(file), None
            if kind != "cross_sectional_data":
                order_cols = [time_col, "row number"]
                partition_col = kind == "panel_data" and entity_col
                df, series_ids = plain_tables.sort_by_series(
                    df.rename_axis("row number"), order_cols, partition_col
                )
            yield file, df, series_ids, [
                name for name in df if name not in (entity_col, time_col)
            ]


def get_isolation_forest_columns(df, series_ids, columns):
    """Return the columns that qualify for isolation forest outlier detection."""
    numeric_cols = [
        name
        for name in columns
        if df[name].dtype == float and 10 * df[name].isna().sum() <= 3 * len(df)
    ]
    return numeric_cols if series_ids is None and len(numeric_cols) > 10 else []


def test_folder_tables(spark, data_dir, folders):
    expected = [
        (file.file_id, folder, file.file_name, *df.shape, len(tables) > 1)
        for folder, tables in folders.items()
        for file, df in tables
    ]
    assert_same_rows(merging.folder_tables(spark, data_dir), expected)


def test_folder_column_usage(spark, data_dir, folders):
    expected = []
    for folder, tables in folders.items():
        usage = Counter(name for _, df in tables for name in df)
        numeric_usage = Counter(
            name for _, df in tables for name in df.select_dtypes(float)
        )
        expected += [
            (folder, name, n, numeric_usage[name], len(tables), n == len(tables))
            for name, n in usage.items()
        ]
    assert_same_rows(merging.folder_column_usage(spark, data_dir), expected)


def test_join_key_candidates(spark, data_dir, folders):
    expected = []
    for folder, tables in folders.items():
        headers = {file.file_id: set(df) for file, df in tables}
        common_cols = sorted(set.intersection(*headers.values()))
        for (left_id, left), (right_id, right) in permutations(headers.items(), 2):
            expected.append(
                (
                    left_id,
                    right_id,
                    folder,
                    sorted(left & right),
                    sorted(right - left),
                    common_cols,
                )
            )
    assert_same_rows(merging.join_key_candidates(spark, data_dir), expected)


def test_merge_folder_tables(spark, data_dir, folders):
    expected = [
        step for tables in folders.values() for step in plain.merge_folder(tables)[1]
    ]
    assert_same_rows(merging.merge_folder_tables(spark, data_dir), expected)
