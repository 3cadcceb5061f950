"""Helpers shared by all jobs: scratch space, size checks, small local tables and concurrent actions."""

from __future__ import annotations

import math
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyloom import filesystem

# Sorting or grouping this many cells takes a few hundred megabytes of memory per task.
CELLS_PER_TASK = 4_000_000

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_stored: WeakKeyDictionary[DataFrame, filesystem.TemporaryFolder] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, in the shared folder named by ``spark.checkpoint.dir``.

    It lies in a new folder made here, which is removed when the application or a ``scratch_scope`` ends.
    """
    return f"{_scratch_folder(spark).path}/{label}"


def _scratch_folder(spark: SparkSession) -> filesystem.TemporaryFolder:
    folder = filesystem.TemporaryFolder(spark, _shared_folder(spark))
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created inside the block on exit. DataFrames that depend on it are unusable afterwards."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, so that it is computed only once.

    Unlike a cache, the copy survives executor loss. Parquet also gives downstream reads column
    pruning and accurate size statistics.
    """
    folder = _scratch_folder(df.sparkSession)
    path = f"{folder.path}/{label}"
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _stored[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the named aggregate metrics observed during the write."""
    observation = Observation()
    return materialize(df.observe(observation, *metrics), label), observation.get


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(
        df, label, F.count(F.lit(1)).alias("rows")
    )
    return materialized_df, metrics["rows"]


def release(*dfs: DataFrame) -> None:
    """Delete the scratch data of DataFrames returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if (folder := _stored.pop(df, None)) is not None:
            folder.remove()


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate without running a job. It greatly overestimates after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(df) <= _sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def max_partition_bytes(spark: SparkSession) -> int:
    """Return ``spark.sql.files.maxPartitionBytes``, the maximum size of a file scan partition."""
    return _sql_conf(spark).filesMaxPartitionBytes()


def _sql_conf(spark: SparkSession) -> Any:
    return spark._jsparkSession.sessionState().conf()


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input too small for the scan to split across all cores, before expensive per-row work.

    Streams and inputs with at least one file or file split per core are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimated_bytes(df) >= cores * max_partition_bytes(df.sparkSession)
        or len(df.inputFiles()) >= cores
    ):
        return df
    return df.repartition(cores)


def repartition_by_cell_count(
    df: DataFrame, keys: Sequence[Column | str], n_cells: float
) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from ``n_cells``.

    A subsequent window, aggregation or join on these keys avoids its own shuffle, whose partitions would grow with
    the input because the session caps their number. A DataFrame that fits in one task is returned unchanged.
    """
    n_tasks = math.ceil(n_cells / CELLS_PER_TASK)
    return (
        df.repartition(
            max(n_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
        )
        if n_tasks > 1
        else df
    )


def rows_per_task(df: DataFrame) -> float:
    """Return the target rows per task for ``repartition_by_cell_count``, given the column count of ``df``."""
    return CELLS_PER_TASK / len(df.columns)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a few rows, so that projecting or collecting them does not trigger a job."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_to_local_table(df: DataFrame) -> DataFrame:
    """Collect a small DataFrame, such as per-column statistics, into a ``local_table`` so it is evaluated only once."""
    return local_table(df.sparkSession, df.collect(), df.schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=min(len(actions), 8)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
