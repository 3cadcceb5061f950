from __future__ import annotations

import contextlib
import os
from collections.abc import Callable
from functools import cache

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tidyloom.functions import bins
from tidyloom.operators import series
from tidyloom.session import get_session


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that query tests read",
    )
    parser.addoption(
        "--as-if-huge",
        action="store_true",
        help="take the code paths for huge inputs in every test",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    # Start Spark from a temporary directory so Python workers cannot import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("cwd")):
        session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture(scope="session")
def data_dir(pytestconfig: pytest.Config) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], pytestconfig.getoption("--tables"))


@pytest.fixture(scope="session")
def raw(data_dir: str) -> Callable[[str], pd.DataFrame]:
    """Return a function that loads a table from ``data_dir`` as a pandas DataFrame."""
    read_cached = cache(lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet"))
    return lambda name: read_cached(name).copy()
