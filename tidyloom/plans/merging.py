"""Left-join a small number of large tables onto a base table."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidyloom.operators.merge import (
    UNREADABLE,
    MergeStep,
    merge_chain,
    merge_statistics,
)
from tidyloom.runtime import run_concurrently
from tidyloom.sources.formats import write_parquet, write_report
from tidyloom.sources.tables import Source, folder_table_paths, read_table

logger = logging.getLogger(__name__)


class MergeResult(NamedTuple):
    table: DataFrame
    statistics: DataFrame


class _AllColumns:
    def __contains__(self, name: object) -> bool:
        return True


def write_merge(
    base: DataFrame, steps: Sequence[MergeStep], table_path: str, statistics_path: str
) -> MergeResult:
    """Write the merged table as Parquet and the statistics for all steps, including skipped ones, as CSV."""

    def write_statistics() -> DataFrame:
        stats_df = merge_statistics(base, steps)
        write_report(stats_df, statistics_path)
        return stats_df

    return MergeResult(
        *run_concurrently(
            base.sparkSession,
            lambda: write_parquet(merge_chain(base, steps), table_path),
            write_statistics,
        )
    )


def run_merge(
    spark: SparkSession,
    tables: Mapping[str, Source] | str,
    base: str,
    output: str,
    *,
    order: Sequence[str] | None = None,
    keys: Mapping[str, Sequence[str]] | None = None,
    columns: Mapping[str, Sequence[str]] | None = None,
) -> MergeResult:
    """Left-join named tables, or a folder's CSV and workbook files, onto the table named ``base``.

    By default, all other tables are joined in the given order, using all shared columns as join keys and adding
    all new columns. ``keys`` and ``columns`` override these defaults by table name.

    Writes ``<base>_merged`` and ``merge_statistics``, which reports unreadable tables as skipped. Zero-padded
    codes in files, such as 000001, are preserved in the output but still match 1 in a join.
    """
    if isinstance(tables, str):
        tables = folder_table_paths(spark, tables)
    if len(tables) < 2:
        raise ValueError(
            f"Merging needs at least two tables, but there are only {list(tables)}."
        )
    order = [name for name in tables if name != base] if order is None else order
    unknown_tables = [name for name in (base, *order) if name not in tables]
    if unknown_tables:
        raise ValueError(f"Unknown tables {unknown_tables}; there are {list(tables)}.")

    def read_source(name: str) -> DataFrame:
        return read_table(spark, tables[name], verbatim=_AllColumns())

    def build_step(name: str) -> MergeStep:
        try:
            return MergeStep(
                name,
                read_source(name),
                (keys or {}).get(name),
                (columns or {}).get(name),
            )
        except ValueError as exc:
            logger.warning("%s", exc)
            return MergeStep(name, spark.range(0).drop("id"), status=UNREADABLE)

    steps = run_concurrently(
        spark, *[lambda name=name: build_step(name) for name in order]
    )
    result_name = re.sub(r"\W", "_", base).lstrip("_") + "_merged"
    return write_merge(
        read_source(base),
        steps,
        f"{output}/{result_name}",
        f"{output}/merge_statistics",
    )
