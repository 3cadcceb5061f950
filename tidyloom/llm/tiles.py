"""Tiled pairwise comparison for groups too large for one task, without materialising a row per pair.

Each group is split into blocks of bounded size. A task processes one tile: a block paired with itself or another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

_COLUMN_BATCH_SIZE = 2048


def group_by_tile(
    df: DataFrame, group_column: str, block_id: Column, n_partner_blocks: Column
) -> GroupedData:
    """Group rows by tile, replicating each row to pair its block with blocks 0 to ``n_partner_blocks - 1``."""
    replicated_df = df.withColumn("block", block_id).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1))
    )
    tile_keys = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return (
        replicated_df.withColumns(tile_keys)
        .drop("other")
        .groupBy(group_column, *tile_keys)
    )


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask that selects each pair of rows exactly once."""
    block_ids = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[name][0].as_py())
        for name in ("low_block", "high_block")
    )
    return (
        left,
        right,
        (left[:, None] < right) | (block_ids[left, None] != block_ids[right]),
    )


def count_shared_items(
    item_lists: pa.ChunkedArray,
    left: np.ndarray,
    right: np.ndarray,
    cluster_ids: np.ndarray,
) -> np.ndarray:
    """Count the items each ``left`` row shares with each ``right`` row. Exact for rows in different clusters.

    Items that occur in only one cluster are dropped first, which usually keeps the matrix product small.
    """
    rows = np.repeat(
        np.arange(len(item_lists)), pc.list_value_length(item_lists).to_numpy()
    )
    items, first_indices, columns = np.unique(
        pc.list_flatten(item_lists).to_numpy(), return_index=True, return_inverse=True
    )
    item_clusters = cluster_ids[rows]
    is_cross_cluster = (
        np.bincount(
            columns[item_clusters != item_clusters[first_indices][columns]],
            minlength=len(items),
        )
        > 0
    )
    keep_mask = is_cross_cluster[columns]
    rows = rows[keep_mask]
    columns = (np.cumsum(is_cross_cluster) - 1)[columns[keep_mask]]
    counts = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, int(is_cross_cluster.sum()), _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence_matrix = np.zeros(
            (len(item_lists), columns[in_batch].max() - start + 1), np.float32
        )
        incidence_matrix[rows[in_batch], columns[in_batch] - start] = 1
        counts += (incidence_matrix[left] @ incidence_matrix[right].T).astype(np.int32)
    return counts
