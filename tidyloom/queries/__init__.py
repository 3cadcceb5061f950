"""Predefined queries over a folder of business tables. Each query is a function taking ``(spark, data_dir)``.

The queries also serve as usage examples for the operators and jobs. Those that can be expressed in SQL have an
independent DuckDB implementation of the same name in the ``sql`` folder, which the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tidyloom.queries import (
    anomalies,
    exports,
    filling,
    merging,
    profiling,
    scaling,
    streams,
    texts,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public functions with the signature ``(spark, data_dir)``, keyed by name."""
    modules = (profiling, filling, scaling, anomalies, merging, texts, exports, streams)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def equivalent_sql() -> dict[str, str]:
    """Return the DuckDB reference SQL, keyed by query name."""
    scripts = sorted(
        files(__name__).joinpath("sql").iterdir(), key=lambda script: script.name
    )
    return {
        script.name.removesuffix(".sql"): script.read_text("utf-8")
        for script in scripts
    }
