"""Exact similarity matching within the dense regions of an LSH forest.

In a dense region, a document is compared with only a few neighbours. Its near-duplicate may not be among them, and may
share no other region with it. This module therefore checks all members of regions that still span several components:

1. Shingles exclusive to one component cannot be in any cross-component intersection. Counting them prunes, in linear
   time, the many documents that share a long passage but otherwise differ too much.
2. The remaining candidates are compared on their full shingle sets, tile by tile. Members of the largest component
   in a ``crowd`` (a group of dense regions), which may make up most of it, are not compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.llm.components import find_local_roots, with_component
from tidyloom.llm.corpus import inner_join_narrow
from tidyloom.llm.tiles import count_shared_items, split_tile, group_by_tile
from tidyloom.operators.joins import lookup
from tidyloom.runtime import materialize, materialize_with_count

BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 500_000
# Prevents floating-point error from rejecting a value that meets a bound exactly.
_TOLERANCE = 1e-6


def _find_multi_component_crowds(
    memberships: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``crowd``, ``doc_id`` and ``component`` for the members of regions that span several components.

    Regions with the same minimum component id form one crowd.
    """
    doc_regions = materialize(
        memberships.groupBy("doc_id").agg(F.collect_set("region").alias("regions")),
        "crowded",
    )
    members = with_component(doc_regions, components, "doc_id").withColumn(
        "region", F.explode("regions")
    )
    multi_component_regions = (
        members.groupBy("region")
        .agg(F.min("component").alias("crowd"), F.max("component").alias("last"))
        .filter("crowd != last")
    )
    return (
        inner_join_narrow(members.drop("regions"), multi_component_regions, ["region"])
        .select("crowd", "doc_id", "component")
        .distinct()
    )


def _compute_overlap_bounds(members: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``shareable``, an upper bound on shingles shared with another component."""
    exclusive_counts = (
        members.select("component", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("component").alias("component"),
            F.max("component").alias("last"),
            F.count("*").alias("holders"),
        )
        .filter("component = last")
        .groupBy("component", "holders")
        .agg(F.count("*").alias("private"))
    )
    component_sizes = members.groupBy("component").agg(F.count("*").alias("holders"))
    exclusive_in_all_members = exclusive_counts.join(
        component_sizes, ["component", "holders"]
    )
    return lookup(
        members.select("doc_id", "component", "n_shingles"),
        exclusive_in_all_members,
        ["component"],
    ).selectExpr(
        "doc_id", "n_shingles", "n_shingles - coalesce(private, 0) AS shareable"
    )


def _filter_candidates(
    crowds: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep the documents whose overlap bound could meet ``threshold`` against the smallest candidate in their crowd."""
    bounds = _compute_overlap_bounds(
        inner_join_narrow(
            shingle_sets, crowds.select("doc_id", "component").distinct(), ["doc_id"]
        )
    )
    max_overlap = F.col("shareable") + _TOLERANCE
    candidates = materialize(
        crowds.join(
            bounds.filter(max_overlap >= threshold * F.col("n_shingles")), "doc_id"
        ),
        "hopeful",
    )
    min_sizes = candidates.groupBy("crowd").agg(F.min("n_shingles").alias("smallest"))
    required_overlap = (
        threshold / (1 + threshold) * (F.col("n_shingles") + F.col("smallest"))
    )
    return (
        lookup(candidates, min_sizes, ["crowd"])
        .filter(max_overlap >= required_overlap)
        .select(*crowds.columns, "n_shingles")
    )


def _plan_blocks(candidates: DataFrame) -> DataFrame:
    """For each multi-component crowd, return its ``largest`` component and the block counts for it and for the rest."""

    def count_blocks(n_documents_sql: str, n_shingles_sql: str) -> Column:
        return F.ceil(
            F.greatest(
                F.expr(n_documents_sql) / BLOCK_DOCUMENTS,
                F.expr(n_shingles_sql) / BLOCK_SHINGLES,
            )
        )

    return (
        candidates.groupBy("crowd", "component")
        .agg(F.count("*").alias("documents"), F.sum("n_shingles").alias("shingles"))
        .groupBy("crowd")
        .agg(
            F.max(F.struct("documents", "shingles", "component")).alias("top"),
            *[F.sum(name).alias(name) for name in ("documents", "shingles")],
        )
        .filter("documents > top.documents")
        .select(
            "crowd",
            F.col("top.component").alias("largest"),
            count_blocks("documents - top.documents", "shingles - top.shingles").alias(
                "outer_blocks"
            ),
            count_blocks("top.documents", "top.shingles").alias("inner_blocks"),
        )
    )


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    left, right, pair_mask = split_tile(tile)
    encoded = tile["component"].combine_chunks().dictionary_encode()
    components = encoded.dictionary
    component_codes = encoded.indices.to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    overlap = count_shared_items(tile["shingles"], left, right, component_codes)
    left_matches, right_matches = np.nonzero(
        pair_mask
        & (overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold)
    )
    roots = find_local_roots(
        len(components),
        component_codes[left[left_matches]],
        component_codes[right[right_matches]],
    )
    merged = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"doc_id": components.take(merged), "partner": components.take(roots[merged])}
    )


def find_dense_region_links(
    memberships: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
) -> DataFrame:
    """Find links between components by comparing documents that share a dense region.

    ``memberships`` has a ``doc_id`` and ``region`` for each member of a dense region.
    """
    crowds, n_members = materialize_with_count(
        _find_multi_component_crowds(memberships, components), "crowds"
    )
    if not n_members:
        return components.limit(0)
    candidates = _filter_candidates(crowds, shingle_sets, threshold)
    candidate_sets = inner_join_narrow(
        shingle_sets,
        inner_join_narrow(
            candidates.drop("n_shingles"), _plan_blocks(candidates), ["crowd"]
        ),
        ["doc_id"],
    )
    in_largest = F.col("component") == F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    outer_blocks = F.col("outer_blocks")
    inner_blocks = F.col("inner_blocks")
    block = F.when(in_largest, outer_blocks + F.pmod(doc_hash, inner_blocks)).otherwise(
        F.pmod(doc_hash, outer_blocks)
    )
    grouped = group_by_tile(
        candidate_sets,
        "crowd",
        block,
        F.when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks),
    )
    id_type = shingle_sets.schema["doc_id"].dataType.simpleString()
    return grouped.applyInArrow(
        lambda tile: _find_tile_links(tile, threshold),
        f"doc_id {id_type}, partner {id_type}",
    )
