"""Helpers for starting streaming queries and replaying a stored table as a stream."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidyloom.functions.columns import column
from tidyloom.runtime import scratch_path, scratch_scope


def start(
    writer: DataStreamWriter, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that checkpoints under ``output``, so that it resumes where an earlier run stopped.

    With a trigger ``interval`` such as "1 minute" it keeps running; otherwise it stops after all available data.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """``start`` a stream that calls ``process_batch`` on each micro-batch. A batch may be retried after a failure."""

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, batch_id)

    return start(
        stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup),
        output,
        interval,
    )


def replay_as_stream(
    table: DataFrame, arrival_key: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches, for backfills and test runs.

    Rows are partitioned by ranges of the numeric ``arrival_key`` without a shuffle, so they arrive roughly in order.
    """
    spark = table.sparkSession
    key = column(arrival_key)
    [(min_key, max_key)] = table.agg(F.min(key), F.max(key)).collect()
    replay_path = scratch_path(spark, "replay")
    if min_key is None:
        table.write.parquet(replay_path)
    else:
        batch_no = F.width_bucket(key, F.lit(min_key), F.lit(max_key + 1), n_batches)
        table.withColumn("batch_no", batch_no).write.parquet(
            replay_path, partitionBy="batch_no"
        )
    read_options = {"recursiveFileLookup": True}
    n_files = len(
        spark.read.options(**read_options)
        .schema(table.schema)
        .parquet(replay_path)
        .inputFiles()
    )
    files_per_batch = max(1, math.ceil(n_files / n_batches))
    return (
        spark.readStream.options(**read_options, maxFilesPerTrigger=files_per_batch)
        .schema(table.schema)
        .parquet(replay_path)
    )
