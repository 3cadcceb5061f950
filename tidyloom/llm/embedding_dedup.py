"""Group near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated into one point. A random-projection forest assigns the points to overlapping
leaves, where they are compared in double precision. A pair that shares several leaves is counted only in the first,
so each leaf can emit just its link counts and a spanning forest. The full pair list is never shuffled, regardless of
group size. An oversized leaf that cannot be split because it is one dense cluster is compared tile by tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.columns import column
from tidyloom.llm.components import (
    connected_components,
    find_local_roots,
    with_component,
)
from tidyloom.llm.projection_forest import (
    ForestConfig,
    assign_leaves,
    normalise_vectors,
)
from tidyloom.llm.tiles import count_shared_items, split_tile, group_by_tile
from tidyloom.operators.joins import lookup
from tidyloom.runtime import materialize

BLOCK_VECTORS = 1024
# Two independent hashes of the group and vector. Together they make the collision risk negligible at any scale.
_FINGERPRINT_HASHES = {"draw": F.xxhash64, "check": F.hash}


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked point's link count and local component root, ignoring pairs that share an earlier leaf."""
    left, right, pair_mask = split_tile(tile)
    vectors = normalise_vectors(tile["vector"])
    copies = tile["copies"].to_numpy()
    src, dst = np.nonzero(pair_mask & (vectors[left] @ vectors[right].T >= threshold))
    linked_rows, endpoints = np.unique(
        np.r_[left[src], right[dst]], return_inverse=True
    )
    src, dst = np.split(endpoints, 2)
    all_indices = np.arange(len(linked_rows))
    is_new = (
        count_shared_items(
            tile["earlier"].take(linked_rows), all_indices, all_indices, all_indices
        )[src, dst]
        == 0
    )
    src, dst = src[is_new], dst[is_new]
    link_counts = np.bincount(
        np.r_[src, dst], copies[linked_rows[np.r_[dst, src]]], len(linked_rows)
    ).astype(np.int64)
    roots = tile["first_id"].take(
        linked_rows[find_local_roots(len(linked_rows), src, dst)]
    )
    linked_points = tile.select(["point", "first_id"]).take(linked_rows)
    return (
        linked_points.append_column("root_id", roots)
        .append_column("links", pa.array(link_counts))
        .filter(link_counts > 0)
    )


def _find_links(points: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return ``point``, its ``first_id``, its local component's ``root_id`` and a partial ``links`` count per tile."""
    leaf_assignments = assign_leaves(points, forest)
    block_counts = (
        leaf_assignments.groupBy("leaf")
        .agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
        .filter("blocks > 1")
    )
    leaves_by_point = (
        lookup(leaf_assignments, block_counts, ["leaf"])
        .groupBy("point")
        .agg(
            F.sort_array(
                F.collect_list(F.expr("struct(leaf, coalesce(blocks, 1) AS blocks)"))
            ).alias("homes")
        )
    )
    leaf_members = (
        points.join(leaves_by_point, "point")
        .select("*", F.posexplode("homes").alias("at", "home"))
        .selectExpr(
            "point",
            "first_id",
            "copies",
            "vector",
            "home.*",
            "slice(homes.leaf, 1, at) AS earlier",
        )
    )
    id_type = points.schema["first_id"].dataType.simpleString()
    return group_by_tile(
        leaf_members, "leaf", F.pmod(F.xxhash64("point"), "blocks"), F.col("blocks")
    ).applyInArrow(
        lambda tile: _find_tile_links(tile.sort_by("first_id"), forest.threshold),
        f"point long, first_id {id_type}, root_id {id_type}, links long",
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    forest: ForestConfig = ForestConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
) -> DataFrame:
    """Group near-duplicates and return one row per vector with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their cosine similarity is at least the forest's threshold and they match on
    ``group_column``, if given. ``component_id`` is the smallest id in the connected component, and that vector is the
    one kept. A row is never linked if its id or group is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite value. Vectors of different lengths are never linked. Duplicate rows are linked to each other.
    """
    group_key = F.lit(0) if group_column is None else column(group_column)
    rows = vectors.select(column(id_column), column(vector_column), group_key).toDF(
        "vec_id", "vector", "group"
    )
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("group")
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    rows = rows.withColumns(
        {
            name: F.when(is_valid, hash_fn("group", "vector"))
            for name, hash_fn in _FINGERPRINT_HASHES.items()
        }
    )
    points = materialize(
        rows.filter(is_valid)
        .groupBy(
            *_FINGERPRINT_HASHES, F.xxhash64("group", F.size("vector")).alias("family")
        )
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        .withColumn("point", F.monotonically_increasing_id()),
        "points",
    )
    links = materialize(_find_links(points, forest), "links")
    link_counts = links.groupBy("point").agg(F.sum("links").alias("links"))
    linked_points = (
        points.join(link_counts, "point", "left")
        .selectExpr(
            *_FINGERPRINT_HASHES,
            "first_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    components = connected_components(links.select("first_id", "root_id"))
    point_components = with_component(
        materialize(linked_points, "linked"), components, "first_id"
    )
    return lookup(
        rows.select("vec_id", *_FINGERPRINT_HASHES),
        point_components,
        list(_FINGERPRINT_HASHES),
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )
