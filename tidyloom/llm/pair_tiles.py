"""Task-local counting of frequency-ranked id pairs, using a tiled co-occurrence matrix.

Ranking ids by frequency concentrates most pairs at the low indices of the matrix, which is split into square tiles.
Dense tiles are counted by direct addressing, using each cell's offset in its tile. Sparse tiles are counted by sorting
their coordinates. A longer phrase is also treated as a pair: its re-ranked prefix and its last word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Word ids start at 1. This sentinel pads a window that reaches a delimiter or an infrequent word.
NO_WORD = 0
_TILE_BITS = 8
TILE_SIDE = 1 << _TILE_BITS
_TILE_CELLS = TILE_SIDE**2
# With this threshold, dense tiles allocate at most four cells per entry.
DENSE_ENTRIES = _TILE_CELLS // 4


class Windows(NamedTuple):
    """Sliding windows of consecutive word ``ids``, one per row, with their occurrence ``counts``."""

    ids: np.ndarray
    counts: np.ndarray


def count_pairs(
    left: np.ndarray, right: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's pair id and the sum of ``counts`` per distinct pair. All ``counts`` must be positive."""
    left = left.astype(np.int64, copy=False)
    right = right.astype(np.int64, copy=False)
    tile_keys = (left >> _TILE_BITS) * ((right.max(initial=0) >> _TILE_BITS) + 1) + (
        right >> _TILE_BITS
    )
    tile_ids = pa.array(tile_keys).dictionary_encode().indices.to_numpy()
    cell_offsets = (
        (left & TILE_SIDE - 1) << _TILE_BITS | right & TILE_SIDE - 1
    ).astype(np.int32)
    is_dense_tile = np.bincount(tile_ids) >= DENSE_ENTRIES
    dense_mask = is_dense_tile[tile_ids]
    pair_ids = np.empty(len(tile_ids), np.int64)

    addresses = (np.cumsum(is_dense_tile) - 1)[
        tile_ids[dense_mask]
    ] * _TILE_CELLS + cell_offsets[dense_mask]
    cell_totals = np.bincount(addresses, counts[dense_mask])
    pair_ids[dense_mask], dense_totals = (np.cumsum(cell_totals > 0) - 1)[
        addresses
    ], cell_totals[cell_totals > 0]

    _, sparse_ids = np.unique(
        tile_ids[~dense_mask].astype(np.int64) * _TILE_CELLS
        + cell_offsets[~dense_mask],
        return_inverse=True,
    )
    pair_ids[~dense_mask] = len(dense_totals) + sparse_ids
    return pair_ids, np.r_[
        dense_totals, np.bincount(sparse_ids, counts[~dense_mask])
    ].astype(np.int64)


def _compute_ranks(totals: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(totals), np.int64)
    ranks[np.argsort(-totals, kind="stable")] = np.arange(len(totals))
    return ranks


def _select_pair_representatives(pair_ids: np.ndarray, n_pairs: int) -> np.ndarray:
    """Return the index of one entry for each distinct pair."""
    entry_indices = np.empty(n_pairs, np.int64)
    entry_indices[pair_ids] = np.arange(len(pair_ids))
    return entry_indices


def merge_duplicate_windows(windows: Windows) -> Windows:
    """Deduplicate windows, summing their counts."""
    prefix_ranks = windows.ids[:, 0]
    for next_word_ids in windows.ids.T[1:]:
        pair_ids, totals = count_pairs(prefix_ranks, next_word_ids, windows.counts)
        prefix_ranks = _compute_ranks(totals)[pair_ids]
    return Windows(
        windows.ids[_select_pair_representatives(pair_ids, len(totals))], totals
    )


def is_in_first_tile(ids: np.ndarray) -> np.ndarray:
    """Return whether each window's leading pair is in the first tile.

    No pair outside that tile can account for more than 1/256 of all word occurrences.
    """
    return (ids[:, 0] < TILE_SIDE) & (ids[:, 1] < TILE_SIDE)


def find_frequent_phrases(
    windows: Windows, min_count: int, stride: int
) -> Iterator[Windows]:
    """Yield the window prefixes that occur at least ``min_count`` times: bigrams, then trigrams, and so on.

    Windows matching ``is_in_first_tile`` give only partial counts for their shorter prefixes, so those are yielded
    unfiltered. In all other windows, the second-word ids for a given first word must differ by multiples of ``stride``,
    which allows the matrix columns to be compacted.
    """

    def extend_prefixes(
        candidates: Windows, left: np.ndarray, right: np.ndarray, length: int
    ) -> Iterator[Windows]:
        pair_ids, totals = count_pairs(left, right, candidates.counts)
        phrases = candidates.ids[
            _select_pair_representatives(pair_ids, len(totals)), :length
        ]
        is_max_length = length == candidates.ids.shape[1]
        keep_mask = (totals >= min_count) | (
            is_in_first_tile(phrases) & (not is_max_length)
        )
        yield Windows(phrases[keep_mask], totals[keep_mask])
        if not is_max_length:
            extend_mask = keep_mask[pair_ids] & (candidates.ids[:, length] != NO_WORD)
            extendable = Windows(
                candidates.ids[extend_mask], candidates.counts[extend_mask]
            )
            yield from extend_prefixes(
                extendable,
                _compute_ranks(totals)[pair_ids[extend_mask]],
                extendable.ids[:, length],
                length + 1,
            )

    first_ids, second_ids = windows.ids.T[:2]
    return extend_prefixes(
        windows,
        first_ids,
        np.where(
            is_in_first_tile(windows.ids), second_ids, TILE_SIDE + second_ids // stride
        ),
        2,
    )
