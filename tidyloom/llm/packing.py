"""Order-preserving packing of documents into training sequences, with cut points chosen by dynamic programming.

Documents are concatenated into one token stream, ordered by id. Ending a sequence costs nothing at a document boundary,
incurs a penalty at a sentence boundary, and a higher one inside a long sentence. Each padding token costs one.
``CutSearch`` finds the minimum-cost cuts with a monotonic queue.

The stream is split into shards of roughly equal size, one per task. Each task tokenises its shard in chunks and
buffers the tokens whose cuts are not yet final, so chunk boundaries do not affect the result. Shard boundaries depend
only on the data, so packing is deterministic.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tidyloom.llm.corpus import (
    ColumnBatch,
    select_standard_columns,
    limit_arrow_batch_bytes,
    build_list_array,
    rebatch_by_text_bytes,
)
from tidyloom.llm.cut_search import CutSearch
from tidyloom.llm.tokenizing import Encoder

STRETCH_BYTES = 2 << 20
# By default, the shard size is derived from a target shard count and clamped to these limits.
MIN_SHARD_BYTES = 2 << 20
MAX_SHARD_BYTES = 96 << 20
_USUAL_SHARDS = 12
# Limits the number of shard boundaries in the query plan; larger corpora get larger shards instead.
_MAX_SHARDS = 100_000
_MARKS_PER_SHARD = 16
_SEQUENCE_BITS = 32
_PIECE_SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"


@dataclass(frozen=True)
class PackingRules:
    """Configuration for sequence packing.

    Penalties are measured in padding tokens. A sentence longer than ``long_sentence`` may be cut at multiples of it.

    Each cut takes at least the next ``lookahead`` tokens of its shard into account, and a task buffers at most about
    twice that many. A shard holds about ``shard_bytes`` of text, and sequences never span shards. By default the shard
    size scales with the corpus, from 2 to 96 MB.
    """

    length: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    truncation_penalty: int = 96
    long_sentence: int = 64
    lookahead: int = 1 << 21
    shard_bytes: int | None = None

    def __post_init__(self) -> None:
        if min(self.length, self.long_sentence, self.lookahead) < 1:
            raise ValueError(
                "A sequence, a sentence and the lookahead must hold at least one token."
            )
        if self.shard_bytes is not None and self.shard_bytes < _MARKS_PER_SHARD:
            raise ValueError(f"A shard must hold at least {_MARKS_PER_SHARD} bytes.")


def _find_candidate_cuts(
    is_sentence_end: np.ndarray, doc_ends: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, ...]:
    """Return the token positions (exclusive) where a sequence may end, and the penalty for each."""
    penalties = np.full(len(is_sentence_end) + 1, -1, np.int32)
    penalties[1:][is_sentence_end] = rules.sentence_penalty
    penalties[0] = penalties[doc_ends] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    step = min(rules.long_sentence, rules.length)
    for i in np.flatnonzero(np.diff(boundaries) > step):
        penalties[boundaries[i] + step : boundaries[i + 1] : step] = (
            rules.truncation_penalty
        )
    positions = np.flatnonzero(penalties >= 0)[1:]
    return positions, penalties[positions]


class _TokenBuffer:
    """Buffer of a shard's tokens and documents since the last finalised cut. Positions are shard-relative."""

    def __init__(self, id_type: pa.DataType) -> None:
        self._stream = np.zeros(0, "<i4")
        self._doc_ids = pa.array([], id_type)
        self._doc_bounds = np.zeros(1, np.int64)
        self._start = self._n_sequences = 0

    @property
    def end(self) -> int:
        return self._start + len(self._stream)

    def add(
        self, doc_ids: pa.ChunkedArray, tokens: np.ndarray, doc_ends: np.ndarray
    ) -> None:
        self._doc_ids = pa.concat_arrays(
            [self._doc_ids, *doc_ids.cast(self._doc_ids.type).chunks]
        )
        self._doc_bounds = np.r_[self._doc_bounds, self.end + doc_ends]
        self._stream = np.concatenate([self._stream, tokens], dtype="<i4")

    def take(self, new_cuts: Sequence[int], shard_id: int) -> ColumnBatch:
        """Remove the sequences ending at ``new_cuts`` from the buffer and return their document segments."""
        cuts = np.r_[self._start, new_cuts] - self._start
        doc_bounds = self._doc_bounds - self._start
        bounds = np.union1d(cuts, doc_bounds.clip(0, cuts[-1]))
        tokens = self._stream[: cuts[-1]]
        doc_indices, seq_indices = (
            np.searchsorted(edges, bounds[:-1], "right") - 1
            for edges in (doc_bounds, cuts)
        )
        segments = {
            "doc_id": self._doc_ids.take(doc_indices),
            "start": bounds[:-1] - doc_bounds[doc_indices],
            "length": np.diff(bounds),
            "ids_crc32": [
                zlib.crc32(segment) for segment in np.split(tokens, bounds[1:-1])
            ],
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "sequence_id": (shard_id << _SEQUENCE_BITS)
            + self._n_sequences
            + seq_indices,
            "offset": bounds[:-1] - cuts[seq_indices],
            "ids": build_list_array(tokens, bounds),
        }
        self._doc_ids, self._doc_bounds = (
            self._doc_ids[doc_indices[-1] :],
            self._doc_bounds[doc_indices[-1] :],
        )
        self._stream, self._start = self._stream[cuts[-1] :], new_cuts[-1]
        self._n_sequences += len(new_cuts)
        return segments


def _assign_shards(rows: DataFrame, shard_bytes: int | None) -> DataFrame:
    """Range-partition and sort the rows, with one ``shard`` per partition.

    Documents are hash-sampled with probability proportional to size, and every sixteenth sampled key starts a shard.
    """
    doc_bytes = F.octet_length("text").cast("long") + 1
    total_bytes = rows.agg(F.sum(doc_bytes)).first()[0] or 0
    default_shard_bytes = max(
        min(total_bytes // _USUAL_SHARDS, MAX_SHARD_BYTES), MIN_SHARD_BYTES
    )
    shard_bytes = max(shard_bytes or default_shard_bytes, total_bytes // _MAX_SHARDS)
    keyed_df = rows.withColumn(
        "key", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    )
    boundaries_json, n_boundaries = (
        keyed_df.where(
            F.pmod(F.xxhash64("key"), F.lit(shard_bytes // _MARKS_PER_SHARD))
            < doc_bytes
        )
        .agg(F.sort_array(F.collect_set("key")).alias("marks"))
        .select(
            F.filter("marks", lambda _, i: (i + 1) % _MARKS_PER_SHARD == 0).alias(
                "starts"
            )
        )
        .select(F.to_json("starts"), F.size("starts"))
        .first()
    )
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(keyed_df.schema["key"].dataType)
    )

    def binary_search_step(low: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, low + stride - 1) <= F.col("key"), low + stride
        ).otherwise(low)

    strides = F.lit([1 << bit for bit in range(n_boundaries.bit_length(), -1, -1)])
    sharded_df = keyed_df.withColumn(
        "shard", F.aggregate(strides, F.lit(0), binary_search_step)
    ).drop("key")
    return sharded_df.repartitionById(n_boundaries + 1, "shard").sortWithinPartitions(
        F.asc_nulls_last("doc_id"), "text_hash"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    rules: PackingRules = PackingRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into training sequences and return one row per document segment.

    The columns are ``doc_id``, the segment's ``start`` in the document, its ``length``, ``ids_crc32`` (a checksum of
    its token ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``, its ``offset`` in the sequence,
    and its token ``ids``. Sequence ids increase in document order but are not consecutive.

    Every document ends with ``rules.end_id``; a null or empty text yields only that token. Duplicate rows are
    each packed separately, rows that share an id are ordered by text hash, and null ids sort last.
    The file at ``tokenizer_path`` is read on the driver and broadcast to the executors.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    tokenizer_spec = Path(tokenizer_path).read_text("utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_spec, Encoder(tokenizer_spec).sentence_ends())
    )
    sharded_df = _assign_shards(
        select_standard_columns(docs, id_column, text_column), rules.shard_bytes
    ).select("shard", "doc_id", "text")
    schema = StructType(
        [sharded_df.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    chunk_bytes = STRETCH_BYTES

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value[0])
        sentence_ends = tokenizer_broadcast.value[1]
        search = CutSearch(rules.length, rules.lookahead)
        buffer = _TokenBuffer(arrow_schema.field("doc_id").type)
        for chunk in rebatch_by_text_bytes(batches, chunk_bytes):
            shard_id = chunk["shard"][0].as_py()
            chunk_start = buffer.end
            token_ids, text_ends = encoder.encode(
                chunk["text"].cast(pa.large_binary()).to_pylist()
            )
            doc_ends = text_ends + np.arange(1, len(text_ends) + 1)
            positions, penalties = _find_candidate_cuts(
                np.insert(sentence_ends.take(token_ids), text_ends, False),
                doc_ends,
                rules,
            )
            buffer.add(
                chunk["doc_id"], np.insert(token_ids, text_ends, rules.end_id), doc_ends
            )
            if cuts := search.extend(
                (chunk_start + positions).tolist(), penalties.tolist()
            ):
                yield from pa.table(
                    buffer.take(cuts, shard_id), arrow_schema
                ).to_batches()
        if cuts := search.finish():
            yield from pa.table(buffer.take(cuts, shard_id), arrow_schema).to_batches()

    return sharded_df.mapInArrow(pack_shard, schema)


def assemble_sequences(
    segments_df: DataFrame, length: int = PackingRules.length, pad_id: int = 0
) -> DataFrame:
    """Assemble the segments from ``pack_documents`` into one row per sequence.

    The columns are ``sequence_id``, ``n_tokens``, the padded ``ids`` and the segment ``offsets``.
    """
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    padding = F.array_repeat(F.lit(pad_id), (length - F.col("n_tokens")).cast("int"))
    padded_ids = F.concat(F.flatten("pieces.ids"), padding)
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )
