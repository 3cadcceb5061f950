"""Test that each query with a DuckDB equivalent returns the same columns and rows in both engines."""

import duckdb
import pytest

from tests.support import assert_same_rows
from tidyloom.queries import all_queries, equivalent_sql
from tidyloom.queries.tables import SCHEMAS


@pytest.fixture(scope="module")
def database(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.mark.parametrize("name", equivalent_sql())
def test_query_matches_duckdb_sql(spark, data_dir, database, name):
    result = all_queries()[name](spark, data_dir)
    expected = database.sql(equivalent_sql()[name])
    assert result.columns == expected.columns
    assert_same_rows(
        result, expected.fetchall(), 1e-11 if name == "density_curve" else 1e-9
    )
