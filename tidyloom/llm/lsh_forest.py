"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), implemented by sorting instead of tries.

Each tree sorts the documents by their signature, starting at a different offset. Documents that share the first
``MIN_DEPTH`` values form a region (an LSH bucket). In a small region, every pair is a candidate. In a dense region,
the prefix is extended until few documents share it, so the depth adapts to the density and every document has a
bounded number of neighbours per tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.llm.words import Words, combine_hashes, mix_hash, hash_ngrams, unspaced
from tidyloom.runtime import materialize

# A band packs four 16-bit MinHash values into a long. Each tree is sorted by its own band and the next two.
MIN_DEPTH = 4
_DEEPER_BANDS = ("second", "third")
MAX_DEPTH = MIN_DEPTH * (1 + len(_DEEPER_BANDS))
MAX_NEIGHBOURHOOD = 8
_SHINGLE_BATCH_SIZE = 1024
# Limits how many sorted rows a task buffers in memory. Does not affect which links are found.
ROWS_AT_ONCE = 500_000
_BOUNDARY_COLUMNS = (*_DEEPER_BANDS, "n_shingles")


def shingle_sets(texts: Sequence[str], size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``size``-word shingles.

    If a text has fewer than ``size`` words, its words form a single shingle.
    """
    words = Words.of(texts, unspaced)
    positions, hashes = hash_ngrams(words.hashes, words.rows, size)
    sets = np.split(hashes, np.searchsorted(positions, words.first_words[1:-1]))
    for row in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        sets[row] = combine_hashes(
            *words.hashes[words.first_words[row] : words.first_words[row + 1], None]
        )
    return [_sorted_distinct(shingles) for shingles in sets]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values, is_first = np.sort(values), np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def signatures(sets: Sequence[np.ndarray], n_trees: int) -> np.ndarray:
    """Compute the MinHash signature of each shingle set, packed into one band per tree."""
    multipliers = (
        mix_hash(np.arange(1, n_trees * MIN_DEPTH + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )[:, None]
    minhashes = np.full(
        (len(sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(minhashes, sets):
        odd_hashes = shingles.astype(np.uint32) | 1
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                (multipliers * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
                out=signature,
            )
    return (minhashes >> 1).astype(">u2").view(">i8").astype(np.int64)


def find_neighbourhoods(signatures_df: DataFrame, min_size_ratio: float) -> DataFrame:
    """Find candidate neighbours from ``doc_id``, ``n_shingles`` and ``bands``.

    Returns a row for each document and tree in which the document shares its region with another. The row holds the
    ``region``, whether it is dense (``crowded``), and the ``neighbours`` that rank before the document (by set size,
    then id) and meet ``min_size_ratio``.

    Range partitioning distributes a skewed region over many tasks. The first and last regions of each sorted block
    may be split, so their boundary rows are regrouped in a second pass. Wherever the splits fall, small regions are
    fully reassembled and every member of a large region is flagged as ``crowded``.
    """
    next_bands = [
        F.get("bands", (F.col("tree") + shift) % F.size("bands"))
        for shift in range(1, len(_DEEPER_BANDS) + 1)
    ]
    sort_columns = ["region", *_DEEPER_BANDS, "doc_id"]
    entries_df = signatures_df.select(
        "*", F.posexplode("bands").alias("tree", "band")
    ).select(
        F.xxhash64("tree", "band").alias("region"),
        *[band.alias(name) for band, name in zip(next_bands, _DEEPER_BANDS)],
        "doc_id",
        "n_shingles",
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            combined = pa.concat_tables(
                [_find_neighbours(block, min_size_ratio), _get_boundary_rows(block)],
                promote_options="default",
            )
            yield from combined.to_batches()

    def find_boundary_neighbours(boundary_rows: pa.Table) -> pa.Table:
        return _find_neighbours(
            boundary_rows.sort_by([(name, "ascending") for name in sort_columns]),
            min_size_ratio,
        )

    id_type = signatures_df.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, region long, crowded boolean, neighbours array<{id_type}>"
    )
    scan_schema = ", ".join([schema, *[f"{name} long" for name in _BOUNDARY_COLUMNS]])
    sorted_df = entries_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    scanned_df = materialize(
        sorted_df.mapInArrow(scan_partition, scan_schema), "forest"
    )
    boundary_df = (
        scanned_df.filter("crowded IS NULL")
        .select(*entries_df.columns)
        .groupBy("region")
        .applyInArrow(find_boundary_neighbours, schema)
    )
    return (
        scanned_df.filter("crowded IS NOT NULL")
        .drop(*_BOUNDARY_COLUMNS)
        .union(materialize(boundary_df, "rejoined"))
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        n_buffered_rows = n_buffered_rows + batch.num_rows
        if n_buffered_rows >= ROWS_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)


def _get_boundary_rows(block: pa.Table) -> pa.Table:
    """Return the rows of a block's first and last regions, each capped at the count needed to detect a dense region."""
    regions = block["region"].to_numpy()
    first_indices, last_indices = (
        np.flatnonzero(regions == regions[index])[: MAX_NEIGHBOURHOOD + 1]
        for index in (0, -1)
    )
    return block.select(["doc_id", "region", *_BOUNDARY_COLUMNS]).take(
        np.union1d(first_indices, last_indices)
    )


def _compute_common_prefix_lengths(entries: pa.Table) -> np.ndarray:
    """Return each sorted row's common MinHash prefix length with the previous row, or 0 if below ``MIN_DEPTH``."""
    deeper_hashes = (
        np.stack([entries[name].to_numpy() for name in _DEEPER_BANDS], axis=1)
        .astype(">i8")
        .view(">u2")
    )
    n_matching = np.logical_and.accumulate(
        deeper_hashes[1:] == deeper_hashes[:-1], axis=1
    ).sum(axis=1)
    regions = entries["region"].to_numpy()
    return np.r_[0, (regions[1:] == regions[:-1]) * (MIN_DEPTH + n_matching)]


def _find_prefix_runs(
    prefix_lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each row's run, where rows in a run share a prefix of length ``depth``."""
    is_run_start = prefix_lengths < depth
    run_ids = np.cumsum(is_run_start) - 1
    return np.flatnonzero(is_run_start)[run_ids], np.bincount(run_ids)[run_ids]


def _generate_prefix_pairs(prefix_lengths: np.ndarray) -> np.ndarray:
    """Pair each row with the previous row in its region and with all earlier rows in its prefix run.

    The run is taken at the smallest depth where it has at most ``MAX_NEIGHBOURHOOD`` rows.
    """
    rows = np.arange(len(prefix_lengths))
    window_starts = rows - (prefix_lengths > 0)
    for depth in range(MIN_DEPTH, MAX_DEPTH + 1):
        run_starts, run_sizes = _find_prefix_runs(prefix_lengths, depth)
        window_starts = np.where(
            run_sizes <= MAX_NEIGHBOURHOOD,
            np.minimum(run_starts, window_starts),
            window_starts,
        )
    source_rows = np.repeat(rows, rows - window_starts)
    return np.c_[
        source_rows,
        source_rows
        - 1
        - (np.arange(len(source_rows)) - np.searchsorted(source_rows, source_rows)),
    ]


def _find_neighbours(entries: pa.Table, min_size_ratio: float) -> pa.Table:
    regions = entries["region"].to_numpy()
    is_same_region = regions[1:] == regions[:-1]
    entries = entries.filter(
        np.r_[is_same_region, False] | np.r_[False, is_same_region]
    ).combine_chunks()

    def build_result(is_dense: pa.Array, neighbour_lists: pa.Array) -> pa.Table:
        return (
            entries.select(["doc_id", "region"])
            .append_column("crowded", is_dense)
            .append_column("neighbours", neighbour_lists)
        )

    if not is_same_region.any():
        return build_result(
            pa.array([], pa.bool_()), pa.array([], pa.list_(entries["doc_id"].type))
        )
    prefix_lengths = _compute_common_prefix_lengths(entries)
    n_rows = entries.num_rows
    rows_by_rank = (
        pc.sort_indices(entries, [("n_shingles", "ascending"), ("doc_id", "ascending")])
        .to_numpy()
        .astype(int)
    )
    ranks = np.argsort(rows_by_rank)
    # Also pair each row with the first-ranked row of its region, so duplicates form a star graph instead of a chain.
    hub_ranks = np.minimum.reduceat(ranks, np.flatnonzero(prefix_lengths == 0))[
        np.cumsum(prefix_lengths == 0) - 1
    ]
    pairs = rows_by_rank[
        np.sort(
            np.r_[
                ranks[_generate_prefix_pairs(prefix_lengths)], np.c_[ranks, hub_ranks]
            ],
            axis=1,
        )
    ]
    source_rows, neighbour_rows = np.divmod(
        _sorted_distinct(pairs[:, 1] * n_rows + pairs[:, 0]), n_rows
    )
    set_sizes = entries["n_shingles"].to_numpy()
    is_candidate = (source_rows != neighbour_rows) & (
        set_sizes[neighbour_rows] / set_sizes[source_rows] >= min_size_ratio
    )
    offsets = pa.array(
        np.searchsorted(source_rows[is_candidate], np.arange(n_rows + 1)), pa.int32()
    )
    neighbour_lists = pa.ListArray.from_arrays(
        offsets, entries["doc_id"].chunk(0).take(neighbour_rows[is_candidate])
    )
    return build_result(
        pa.array(_find_prefix_runs(prefix_lengths, MIN_DEPTH)[1] > MAX_NEIGHBOURHOOD),
        neighbour_lists,
    )
