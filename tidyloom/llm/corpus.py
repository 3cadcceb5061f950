"""Helpers for document DataFrames: standard columns, size-bounded batches, and joins that avoid shuffling text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyloom.functions.columns import column
from tidyloom.llm import sieve
from tidyloom.operators.joins import null_safe_join, left_join
from tidyloom.runtime import materialize_with_count

# Processing a batch uses tens of times its text size in memory.
BATCH_BYTES = 1 << 19
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 1 << 20
# Narrow tables with up to this many rows are broadcast, which takes at most tens of megabytes.
MAX_BROADCAST_ROWS = 300_000
# Identifies a document even when ids are null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]
# Fixed overhead per row, so that batches of empty texts are bounded too.
_ROW_BYTES = 32

ColumnBatch = Mapping[str, Any]


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def select_standard_columns(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and its ``text_hash``, followed by ``extra_columns``."""
    text = text_or_empty(column(text_column))
    standard_columns = [
        column(id_column).alias("doc_id"),
        text.alias("text"),
        F.xxhash64(text).alias("text_hash"),
    ]
    return docs.select(*standard_columns, *extra_columns)


def pack_keyed_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return the ``ROW_KEY`` columns and the original ``row``, packed into a struct to avoid column name collisions."""
    return select_standard_columns(
        docs, id_column, text_column, F.struct("*").alias("row")
    ).drop("text")


def left_join_narrow(
    wide: DataFrame, narrow: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join wide rows, which are expensive to shuffle, to a table of a few small columns. The join is null-safe.

    The narrow table is materialized, counted and broadcast if small. Above ``MAX_BROADCAST_ROWS``, only a Bloom filter
    of its keys is broadcast, and the rows that pass it are shuffled with skewed keys salted. Above ``sieve.MAX_KEYS``,
    all rows are shuffled.
    """
    narrow, n_rows = materialize_with_count(narrow, "narrow")
    if n_rows <= MAX_BROADCAST_ROWS:
        return null_safe_join(wide, F.broadcast(narrow), join_keys, "left")
    if (
        n_rows > sieve.MAX_KEYS
        or wide.select(*join_keys).dtypes != narrow.select(*join_keys).dtypes
    ):
        return left_join(wide, narrow, join_keys)
    candidates, unmatched = sieve.split_by_bloom_filter(wide, narrow, join_keys, n_rows)
    return left_join(candidates, narrow, join_keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def inner_join_narrow(
    wide: DataFrame, narrow: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner-join using the same strategy as ``left_join_narrow``."""
    return (
        left_join_narrow(wide, narrow.withColumn("_found", F.lit(True)), join_keys)
        .where("_found")
        .drop("_found")
    )


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 1 MB, unless the user has already configured a size.

    Spark's default is 64 MB, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Table]:
    """Rebatch rows so that each table ends with the row that brings its ``text`` column to ``batch_bytes``."""
    pending, remaining_bytes = [], batch_bytes
    for batch in batches:
        cumulative_bytes = np.r_[
            0,
            np.cumsum(
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
            ),
        ]
        start = 0
        while (
            stop := int(
                np.searchsorted(
                    cumulative_bytes, cumulative_bytes[start] + remaining_bytes
                )
            )
        ) <= batch.num_rows:
            yield pa.Table.from_batches([*pending, batch.slice(start, stop - start)])
            pending = []
            remaining_bytes = batch_bytes
            start = stop
        if start < batch.num_rows:
            pending.append(batch.slice(start))
            remaining_bytes -= cumulative_bytes[-1] - cumulative_bytes[start]
    if pending:
        yield pa.Table.from_batches(pending)


def map_texts(
    df: DataFrame,
    func: Callable[..., ColumnBatch],
    schema: str,
    passthrough_columns: Sequence[str] = (),
    using: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func(texts, *using)`` to size-bounded batches and prepend ``passthrough_columns`` to its output.

    ``func`` returns either one value per text in each column, or any number of rows plus a ``row`` column holding the
    index of each one's source text.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    output_schema = StructType(
        [
            *[df.schema[name] for name in passthrough_columns],
            *StructType.fromDDL(schema),
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, batch_bytes):
            output = func(
                batch["text"].to_pylist(), *[batch[name].to_numpy() for name in using]
            )
            source_indices = pa.array(
                output.get("row", np.arange(batch.num_rows)), pa.int64()
            )
            passthrough = {
                name: batch[name].take(source_indices) for name in passthrough_columns
            }
            yield from pa.table({**passthrough, **output}, arrow_schema).to_batches()

    return df.select(*dict.fromkeys([*passthrough_columns, *using, "text"])).mapInArrow(
        map_partition, output_schema
    )


def build_list_array(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Build a list array by slicing ``values`` at ``offsets``, or with one list per matrix row if none are given."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.ravel())
