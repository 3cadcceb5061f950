"""Exact counts of the frequent words and phrases in a corpus. The vocabulary does not need to fit on one machine.

1. Texts are tokenised once, in blocks of a few megabytes that are each dictionary-encoded with block-local ids.
2. Frequent words are ranked over the whole corpus, and the ranks are joined back to each block.
3. Each block counts its sliding windows of ranks and partitions them into buckets of bounded size. A bucket covers a
   strided subset of the word pair matrix, so every bucket has a dense region and no single word causes skew.
4. Each bucket counts its pairs tile by tile, re-ranks the frequent ones, and extends them one word at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.llm.byte_words import is_in_byte_set, split_words
from tidyloom.llm.corpus import (
    limit_arrow_batch_bytes,
    build_list_array,
    rebatch_by_text_bytes,
)
from tidyloom.llm.pair_tiles import (
    NO_WORD,
    Windows,
    find_frequent_phrases,
    is_in_first_tile,
    merge_duplicate_windows,
)
from tidyloom.llm.words import combine_hashes
from tidyloom.operators.series import Series
from tidyloom.runtime import materialize, materialize_with_metrics, release, spread

# These limit per-task memory and do not affect the results.
BLOCK_BYTES = 6 << 20
WINDOWS_PER_BUCKET = 1_000_000
_MAX_TASKS = 100_000

_LINE_ENDS = b"\n\v\f\r"
_BLOCK_SCHEMA = "n_tokens long, tokens binary, words array<struct<group: string, word: binary, count: long>>"
_ID_DTYPE = np.dtype("<u4")
# A word's global rank and block-local id are bit-packed into one long.
_LOCAL_BITS = 31


class PhraseCounts(NamedTuple):
    """Word and phrase counts for a corpus.

    ``totals`` has the word count ``n`` per ``group``. ``words`` has the ``id``, ``group``, ``word`` and ``count`` of
    each frequent word. ``phrases`` has the ``ids`` and ``count`` of each frequent phrase.
    """

    totals: DataFrame
    words: DataFrame
    phrases: DataFrame


def _encode_block(batch: pa.Table, delimiters: bytes) -> pa.RecordBatch:
    """Dictionary-encode a batch as one row: its vocabulary and 1-based token ids, with ``NO_WORD`` at delimiters."""
    tokenized = split_words(batch["text"].to_pylist(), delimiters)
    encoded_words = tokenized.words.dictionary_encode()
    encoded_groups = batch["group"].combine_chunks().dictionary_encode()
    n_groups = len(encoded_groups.dictionary)
    token_groups = np.repeat(
        encoded_groups.indices.to_numpy(), np.diff(tokenized.bounds)
    )
    encoded_keys = pa.array(
        encoded_words.indices.to_numpy().astype(np.int64) * n_groups + token_groups
    ).dictionary_encode()
    local_ids, (
        word_indices,
        group_indices,
    ) = encoded_keys.indices.to_numpy(), np.divmod(
        encoded_keys.dictionary.to_numpy(), n_groups
    )
    fields = [
        encoded_groups.dictionary.take(group_indices),
        encoded_words.dictionary.take(word_indices).cast("binary"),
        np.bincount(local_ids),
    ]
    vocabulary = pa.ListArray.from_arrays(
        [0, len(group_indices)],
        pa.StructArray.from_arrays(fields, ["group", "word", "count"]),
    )
    delimiter_positions = np.unique(
        tokenized.starts.searchsorted(
            np.flatnonzero(is_in_byte_set(tokenized.data, delimiters + _LINE_ENDS))
        )
    )
    tokens = np.insert(local_ids + 1, delimiter_positions, NO_WORD).astype(_ID_DTYPE)
    # Byte-shuffle first: grouping bytes of equal significance compresses much better.
    compressed = pa.compress(
        tokens.view(np.uint8).reshape(-1, _ID_DTYPE.itemsize).T.tobytes(),
        "zstd",
        asbytes=True,
    )
    return pa.record_batch(
        {"n_tokens": [len(tokens)], "tokens": [compressed], "words": vocabulary}
    )


def _map_tokens_to_ranks(
    compressed: bytes, n_tokens: int, packed_ranks: np.ndarray
) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, n_tokens * _ID_DTYPE.itemsize, "zstd"), np.uint8
    ).reshape(_ID_DTYPE.itemsize, -1)
    tokens = byte_planes.T.copy().view(_ID_DTYPE).ravel()
    rank_lookup = np.full(tokens.max() + 1, NO_WORD, _ID_DTYPE)
    rank_lookup[packed_ranks & (1 << _LOCAL_BITS) - 1] = packed_ranks >> _LOCAL_BITS
    return rank_lookup[tokens]


def _iter_windows(tokens: np.ndarray, width: int, chunk_size: int) -> Iterator[Windows]:
    """Yield the distinct windows that start with two frequent words. Very long inputs are processed in chunks."""
    views = np.lib.stride_tricks.sliding_window_view(np.pad(tokens, (0, width)), width)
    for start in range(0, len(tokens), chunk_size):
        chunk = views[start : start + chunk_size]
        ids = chunk[(chunk[:, 0] != NO_WORD) & (chunk[:, 1] != NO_WORD)]
        for i in range(3, width):
            ids[ids[:, i - 1] == NO_WORD, i] = NO_WORD
        yield merge_duplicate_windows(Windows(ids, np.ones(len(ids), _ID_DTYPE)))


def _partition_windows(windows: Windows, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition windows and their counts, returning one row per non-empty bucket.

    To avoid skew, windows that start with the most frequent pairs are also hashed on the words that follow.
    """
    ids = windows.ids
    buckets = (
        np.where(
            is_in_first_tile(ids),
            combine_hashes(*ids.T),
            combine_hashes(ids[:, 0]) % n_buckets + ids[:, 1],
        )
        % n_buckets
    )
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    used_buckets, bucket_sizes = np.unique(buckets, return_counts=True)
    records = np.column_stack([ids, windows.counts.astype(_ID_DTYPE)])[order]
    offsets = (
        np.r_[0, np.cumsum(bucket_sizes)] * records.shape[1] * _ID_DTYPE.itemsize
    ).astype(np.int32)
    payloads = pa.Array.from_buffers(
        pa.binary(),
        len(used_buckets),
        [None, *map(pa.py_buffer, (offsets, records.ravel()))],
    )
    return pa.record_batch({"lane": used_buckets.astype(np.int32), "windows": payloads})


def _merge_bucket_windows(
    payloads: Iterable[bytes], width: int, capacity: int
) -> Windows:
    """Deserialise and concatenate a bucket's windows.

    Duplicates are merged as the buffer grows past ``capacity``, so a frequent pair cannot exhaust memory.
    """
    windows, buffer = (
        Windows(np.empty((0, width), _ID_DTYPE), np.empty(0, np.int64)),
        bytearray(),
    )

    def concat_buffered() -> Windows:
        records = np.frombuffer(buffer, _ID_DTYPE).reshape(-1, width + 1)
        return Windows(
            np.concatenate([windows.ids, records[:, :-1]]),
            np.r_[windows.counts, records[:, -1]],
        )

    for payload in payloads:
        buffer += payload
        if (
            len(buffer)
            > max(capacity, len(windows.ids)) * (width + 1) * _ID_DTYPE.itemsize
        ):
            windows, buffer = merge_duplicate_windows(concat_buffered()), bytearray()
    return concat_buffered()


def _count_windows(
    blocks_df: DataFrame, n_words: int, width: int, min_count: int
) -> DataFrame:
    capacity = WINDOWS_PER_BUCKET
    n_buckets = max(
        -(-n_words // capacity), blocks_df.sparkSession.sparkContext.defaultParallelism
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for compressed, n_tokens, packed_ranks in zip(*batch.columns):
                tokens = _map_tokens_to_ranks(
                    compressed.as_py(), n_tokens.as_py(), packed_ranks.values.to_numpy()
                )
                yield from (
                    _partition_windows(windows, n_buckets)
                    for windows in _iter_windows(tokens, width, capacity)
                )

    def count_bucket_phrases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, bucket_rows in groupby(rows, lambda row: row[0]):
            windows = _merge_bucket_windows(
                (payload for _, payload in bucket_rows), width, capacity
            )
            for ids, counts in find_frequent_phrases(windows, min_count, n_buckets):
                yield pa.record_batch(
                    {"ids": build_list_array(ids.astype(np.int64)), "count": counts}
                )

    return (
        blocks_df.select("tokens", "n_tokens", "ranks")
        .mapInArrow(assign_buckets, "lane int, windows binary")
        .repartitionById(min(n_buckets, _MAX_TASKS), "lane")
        .sortWithinPartitions("lane")
        .mapInArrow(count_bucket_phrases, "ids array<long>, count long")
        .groupBy("ids")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )


def _rank_words(words_df: DataFrame, n_rows: int) -> DataFrame:
    """Add an ``id`` column with each word's 1-based rank by descending count."""
    keyed_df = words_df.withColumn("rarity", -F.col("count"))
    ranked_df = (
        Series(["rarity", "group", "word"])
        .split(keyed_df, n_rows)
        .fill(keyed_df, position="place")
    )
    return ranked_df.select(F.expr("place + 1 AS id"), *words_df.columns)


def count_phrases(
    df: DataFrame, delimiters: bytes, max_words: int, min_count: int
) -> PhraseCounts:
    """Count frequent words and phrases in the binary ``text`` column per ``group``. Neither column may be null.

    Phrases have 2 to ``max_words`` words, may overlap, and never span a line ending or any byte in ``delimiters``.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    block_bytes = BLOCK_BYTES
    is_frequent = F.col("count") >= min_count

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _encode_block(batch, delimiters)
            for batch in rebatch_by_text_bytes(batches, block_bytes)
        )

    encoded_df = (
        spread(df)
        .mapInArrow(encode_blocks, _BLOCK_SCHEMA)
        .withColumn("block", F.monotonically_increasing_id())
    )
    blocks_df = materialize(encoded_df, "blocks")
    block_words_df = blocks_df.selectExpr(
        "block", "posexplode(words) AS (at, entry)"
    ).select("block", "at", "entry.*")
    vocabulary_df, metrics = materialize_with_metrics(
        block_words_df.groupBy("group", "word").agg(F.sum("count").alias("count")),
        "vocabulary",
        F.count_if(is_frequent).alias("distinct"),
        F.sum(F.when(is_frequent, F.col("count"))).alias("uses"),
    )
    totals_df = materialize(
        vocabulary_df.groupBy("group").agg(F.sum("count").alias("n")), "totals"
    )
    words_df = materialize(
        _rank_words(vocabulary_df.filter(is_frequent), metrics["distinct"]), "words"
    )
    release(vocabulary_df)
    # A word has one row per block regardless of its frequency, so the join has no hot keys.
    packed_rank = F.shiftleft("id", _LOCAL_BITS) + F.col("at") + 1
    ranks_df = (
        block_words_df.join(words_df, ["group", "word"])
        .groupBy("block")
        .agg(F.collect_list(packed_rank).alias("ranks"))
    )
    ranked_blocks_df = blocks_df.drop("words").join(ranks_df.hint("merge"), "block")
    phrases_df = materialize(
        _count_windows(ranked_blocks_df, metrics["uses"] or 0, max_words, min_count),
        "phrases",
    )
    release(blocks_df)
    return PhraseCounts(totals_df, words_df, phrases_df)
