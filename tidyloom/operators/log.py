"""Audit log of the decisions made by adaptive operators and their reasons."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidyloom.runtime import local_table


class Decision(NamedTuple):
    """An action applied to a column. Multi-stage jobs set ``stage``."""

    column_name: str
    action: str
    reason: str
    n_cells: int | None = None
    stage: int | None = None


class LoggedResult(NamedTuple):
    """An output table and its decision log."""

    table: DataFrame
    log: list[Decision]


def build_log_table(spark: SparkSession, log: Iterable[Decision]) -> DataFrame:
    """Convert decisions to a single-partition DataFrame, so the log keeps its order when written."""
    rows = [(d.stage, d.column_name, d.action, d.reason, d.n_cells) for d in log]
    schema = "stage int, column_name string, action string, reason string, n_cells long"
    return local_table(spark, rows, schema).coalesce(1)
