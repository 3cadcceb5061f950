"""Count text units, such as words or bytes in context, and score texts by summing over their units.

A model is a table that grows with the corpus, so only its most frequent units are broadcast, up to a fixed byte limit.
The broadcast table scores nearly all of a text map-side, and the remaining units are scored exactly by a join. Texts
are never shuffled, and the hot keys that would skew that join never enter it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyloom.functions.columns import column
from tidyloom.llm.corpus import (
    ColumnBatch,
    limit_arrow_batch_bytes,
    map_texts,
    rebatch_by_text_bytes,
    text_or_empty,
)
from tidyloom.operators.joins import left_join
from tidyloom.runtime import (
    run_concurrently,
    materialize,
    materialize_with_count,
    spread,
)

# These limits bound memory use and do not affect results.
MAX_BROADCAST_BYTES = 16 << 20
MAX_BUFFERED_UNITS = 1_000_000
_BATCH_BYTES = 2 << 20
_BANDS_PER_DOUBLING = 8
# Log probabilities are summed as integer multiples of this step, so totals do not depend on summation order.
_QUANTISATION_STEP = 2.0**-32


class Units(NamedTuple):
    """The concatenated units of a batch of texts. ``bounds`` holds each text's start offset, plus the end offset."""

    values: pa.Array
    bounds: np.ndarray


Splitter = Callable[[Sequence[bytes]], Units]


class UnitModel(Protocol):
    """A model that ``split``s texts into units and has the ``count`` of each ``unit`` that it was trained on."""

    split: Splitter
    counts: DataFrame

    def rate(self, units: DataFrame, n_units: int) -> DataFrame:
        """Return each of the ``n_units`` distinct units with its ``log10_probability`` and a ``known`` flag."""


def select_binary_texts(
    docs: DataFrame, text_column: str, **extra_columns: str
) -> DataFrame:
    """Select ``text`` as non-null binary, plus ``extra_columns`` given as ``alias=source_column``."""
    text = text_or_empty(column(text_column)).cast("binary").alias("text")
    return spread(
        docs.select(
            text, *[column(name).alias(alias) for alias, name in extra_columns.items()]
        )
    )


def count_units(docs: DataFrame, split: Splitter, unit_type: str) -> DataFrame:
    """Return the ``count`` of each ``unit`` in the output of ``select_binary_texts``.

    Counts are pre-aggregated within each partition before the shuffle.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    schema = StructType.fromDDL(f"unit {unit_type}, count long")
    buffer_limit = MAX_BUFFERED_UNITS
    arrow_schema = to_arrow_schema(schema)

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by("unit", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return pa.table([totals["unit"], totals["count_sum"]], schema=arrow_schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            buffer.append(
                pa.table(
                    split(batch["text"].to_pylist()).values.value_counts().flatten(),
                    schema=arrow_schema,
                )
            )
            if sum(map(len, buffer)) > buffer_limit:
                buffer = [merge_counts(buffer)]
                if 3 * len(buffer[0]) > 2 * buffer_limit:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    return (
        docs.select("text")
        .mapInArrow(count_partition, schema)
        .groupBy("unit")
        .agg(F.sum("count").alias("count"))
    )


def _score_units(model: UnitModel, units: DataFrame, n_units: int) -> DataFrame:
    steps = F.rint(F.col("log10_probability") / _QUANTISATION_STEP).cast("long")
    return model.rate(units, n_units).select("unit", steps.alias("steps"), "known")


def _collect_frequent_units(model: UnitModel) -> pa.Table:
    """Score and collect the most frequent units, taking whole frequency bands up to ``MAX_BROADCAST_BYTES``."""
    band = F.floor(F.log2("count") * _BANDS_PER_DOUBLING).alias("band")
    row_bytes = (
        F.lit(17)
        if dict(model.counts.dtypes)["unit"] == "bigint"
        else F.octet_length("unit") + 13
    )
    min_band = None
    n_units = 0
    remaining_bytes = MAX_BROADCAST_BYTES
    for band_id, n_rows, n_bytes in sorted(
        model.counts.groupBy(band).agg(F.count("*"), F.sum(row_bytes)).collect()
    )[::-1]:
        if (remaining_bytes := remaining_bytes - n_bytes) < 0:
            break
        min_band, n_units = band_id, n_units + n_rows
    return (
        _score_units(
            model, model.counts.where(band >= min_band).select("unit"), n_units
        )
        .toArrow()
        .combine_chunks()
    )


def _score_broadcast_units(units: Units, frequent_units: pa.Table) -> pa.StructArray:
    """Return each text's unit count, its totals over ``frequent_units``, and its unmatched units as ``others``."""
    indexes = pc.index_in(
        units.values, frequent_units["unit"].combine_chunks().cast(units.values.type)
    )
    unmatched = np.flatnonzero(indexes.is_null().to_numpy(False))

    def sum_per_text(name: str) -> np.ndarray:
        values = (
            frequent_units[name]
            .combine_chunks()
            .cast(pa.int64())
            .take(indexes)
            .fill_null(0)
            .to_numpy()
        )
        return np.add.reduceat(values, units.bounds[:-1])

    remaining_units = pa.ListArray.from_arrays(
        unmatched.searchsorted(units.bounds), units.values.take(unmatched)
    )
    fields = {
        "n_units": np.diff(units.bounds),
        "n_known": sum_per_text("known"),
        "steps": sum_per_text("steps"),
        "others": remaining_units,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _score_remaining_units(
    partial_scores: DataFrame, model_column: str, model: UnitModel
) -> DataFrame:
    """Score the units that were not broadcast and aggregate their totals by ``row_key``."""
    remaining_units = partial_scores.select(
        "row_key", F.explode(f"{model_column}.others").alias("unit")
    )
    unit_scores = materialize(
        _score_units(
            model,
            *materialize_with_count(remaining_units.select("unit").distinct(), "units"),
        ),
        "rated",
    )
    totals = F.struct(
        F.count_if("known").alias("n_known"), F.sum("steps").alias("steps")
    )
    joined = left_join(
        remaining_units, unit_scores, ["unit"], right_may_be_skewed=False
    )
    return joined.groupBy("row_key").agg(totals.alias(f"{model_column}_rest"))


def score_texts(
    docs: DataFrame,
    models: Mapping[str, UnitModel],
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and a struct column named after each model.

    Each struct holds ``n_units``, ``n_known`` and ``log10_probability``. All models share a single pass over the full
    texts. Every text has an end-of-text unit, which is the only unit of a null or empty text. Rows are scored
    independently, so identical texts get the same scores regardless of id.
    """
    spark = docs.sparkSession
    models_by_column = {f"model_{i}": model for i, model in enumerate(models.values())}
    tables = run_concurrently(
        spark,
        *[
            lambda model=model: _collect_frequent_units(model)
            for model in models_by_column.values()
        ],
    )
    broadcast_tables = spark.sparkContext.broadcast(tables)
    splitters = {col: model.split for col, model in models_by_column.items()}

    def score_batch(texts: list[bytes]) -> ColumnBatch:
        return {
            col: _score_broadcast_units(split(texts), table)
            for (col, split), table in zip(splitters.items(), broadcast_tables.value)
        }

    schema = ", ".join(
        f"{col} struct<n_units: long, n_known: long, steps: long, others: array<{dict(model.counts.dtypes)['unit']}>>"
        for col, model in models_by_column.items()
    )
    binary_texts = select_binary_texts(docs, text_column, doc_id=id_column)
    map_side_scores = map_texts(
        binary_texts, score_batch, schema, ["doc_id"], batch_bytes=_BATCH_BYTES
    )
    partial_scores = result = materialize(
        map_side_scores.withColumn("row_key", F.monotonically_increasing_id()),
        "settled",
    )
    for remaining_scores in run_concurrently(
        spark,
        *[
            lambda entry=entry: _score_remaining_units(partial_scores, *entry)
            for entry in models_by_column.items()
        ],
    ):
        result = result.join(remaining_scores.hint("merge"), "row_key", "left")
    scores = [
        F.struct(
            f"{col}.n_units",
            F.expr(f"{col}.n_known + coalesce({col}_rest.n_known, 0) AS n_known"),
            (
                F.expr(f"{col}.steps + coalesce({col}_rest.steps, 0)")
                * _QUANTISATION_STEP
            ).alias("log10_probability"),
        ).alias(name)
        for col, name in zip(models_by_column, models)
    ]
    return result.select("doc_id", *scores)
