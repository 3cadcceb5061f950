"""A forest of random-projection spill trees (Liu et al., 2004) that scales to any number of vectors.

Each node splits its vectors by their projection onto a random direction. Vectors within a margin of the split point go
to both children. Each Spark pass grows several levels below every node that is still too large: the splits are fitted
on a bounded sample of the node, and then all its vectors are routed through them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.llm.corpus import build_list_array
from tidyloom.llm.words import combine_hashes
from tidyloom.operators.joins import lookup
from tidyloom.runtime import materialize, materialize_with_metrics

SAMPLE_PER_NODE = 2048
_LEVELS_PER_PASS = 7
_MIN_SAMPLE_SIZE = 48
_DIRECTIONS, _TRIED_DIRECTIONS = 1024, 4
_CANDIDATE_QUANTILES = np.linspace(0.1, 0.9, 17)
# Candidate spill region widths, as multiples of the distance between two vectors at the similarity threshold.
_CANDIDATE_WIDTHS = np.array([0.5, 0.7, 0.9, 1.1])
# Maximum fraction of pairs at the similarity threshold that a split may separate, per unit of their distance.
_LOSS_PER_DISTANCE = 0.2
# Maximum fraction of a node's pairwise comparisons left after a split. A tight cluster exceeds it and stays one leaf.
_MAX_COST = 0.9
# Parent-to-child size ratio. Spill leaves each child with slightly more than half of its parent's vectors.
_SHRINKAGE = 1.8
# Sentinel direction values for a leaf and for a node deferred to the next pass.
_LEAF, _OPEN = -1, -2
_SPLIT_SCHEMA = (
    "node long, directions array<short>, cuts array<float>, margins array<float>"
)


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for a random-projection forest.

    The number of trees is chosen so that a pair with cosine similarity ``threshold`` shares no leaf with a probability
    of about ``miss_rate``.
    """

    threshold: float = 0.93
    leaf_size: int = 512
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold < 1
            or not 0 < self.miss_rate < 1
            or self.leaf_size < 2
        ):
            raise ValueError(
                "Threshold and miss rate must lie between 0 and 1, and a leaf must hold a pair."
            )

    @property
    def distance(self) -> float:
        return math.sqrt(2 - 2 * self.threshold)

    def trees(self, n_vectors: Column) -> Column:
        """Return the number of trees needed for a group of ``n_vectors``.

        Deeper trees separate more pairs, so larger groups get more trees. A group that fits in a leaf needs only one.
        """
        depth = F.ceil(F.log(n_vectors / self.leaf_size) / math.log(_SHRINKAGE))
        tree_recall = F.pow(F.lit(1 - _LOSS_PER_DISTANCE * self.distance), depth)
        return F.when(
            n_vectors > self.leaf_size,
            F.ceil(math.log(self.miss_rate) / F.log1p(-tree_recall)),
        ).otherwise(1)

    def directions(self, dimensions: int) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (_DIRECTIONS, dimensions), np.float32
        )


def normalise_vectors(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Return the vectors as L2-normalised matrix rows. They must be non-zero and have the same dimension."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix.astype(dtype, copy=False)


def _estimate_separation_rate(width: float) -> float:
    """Estimate the fraction of threshold pairs a split separates, relative to the fraction of vectors that spill."""
    expected_excess = (
        math.exp(-(width**2) / 2) / math.sqrt(2 * math.pi)
        - width * math.erfc(width / math.sqrt(2)) / 2
    )
    return 2 * expected_excess / width


def _find_best_split(
    projections: np.ndarray, distance: float
) -> tuple[int, float, float] | None:
    """Return the direction, split point and margin that minimise comparisons without separating too many close pairs.

    Return ``None`` if no split qualifies.
    """
    margins = _CANDIDATE_WIDTHS * distance / 2
    separation_rates = np.array(
        [_estimate_separation_rate(width) for width in _CANDIDATE_WIDTHS]
    )
    best_split, best_cost = None, _MAX_COST
    for direction, sorted_projections in enumerate(np.sort(projections, axis=1)):
        split_points = sorted_projections[
            (_CANDIDATE_QUANTILES * len(sorted_projections)).astype(int), None
        ]
        left_frac = np.searchsorted(sorted_projections, split_points + margins) / len(
            sorted_projections
        )
        right_frac = 1 - np.searchsorted(
            sorted_projections, split_points - margins
        ) / len(sorted_projections)
        costs = np.where(
            (left_frac + right_frac - 1) * separation_rates
            <= _LOSS_PER_DISTANCE * distance,
            left_frac**2 + right_frac**2,
            np.inf,
        )
        split_index, margin_index = np.unravel_index(costs.argmin(), costs.shape)
        if costs[split_index, margin_index] < best_cost:
            best_split = (
                direction,
                split_points[split_index, 0],
                margins[margin_index],
            )
            best_cost = costs[split_index, margin_index]
    return best_split


def _fit_levels(sample: pa.Table, config: ForestConfig) -> pa.Table:
    """Fit a subtree to one node's sample and return its splits in heap order, with the root at index 1."""
    node_id = sample["node"][0].as_py()
    sample_weight = sample["size"][0].as_py() / sample.num_rows
    vectors = normalise_vectors(sample["vector"], np.float32)
    direction_pool = config.directions(vectors.shape[1])
    rng = np.random.default_rng(node_id % (1 << 64))
    directions = np.full(1 << _LEVELS_PER_PASS, _OPEN, np.int16)
    split_points, margins = np.zeros((2, len(directions)), np.float32)
    stack = [(1, vectors)]
    while stack:
        heap_index, node_vectors = stack.pop()
        has_enough_samples = (
            heap_index == 1
            or sample_weight == 1
            or len(node_vectors) >= _MIN_SAMPLE_SIZE
        )
        if len(node_vectors) * sample_weight <= config.leaf_size:
            directions[heap_index] = _LEAF
        elif has_enough_samples and 2 * heap_index < len(directions):
            candidates = rng.choice(len(direction_pool), _TRIED_DIRECTIONS)
            projections = direction_pool[candidates] @ node_vectors.T
            directions[heap_index] = _LEAF
            if split := _find_best_split(projections, config.distance):
                (
                    directions[heap_index],
                    split_points[heap_index],
                    margins[heap_index],
                ) = (candidates[split[0]], *split[1:])
                offsets = projections[split[0]] - split_points[heap_index]
                stack.append(
                    (2 * heap_index, node_vectors[offsets < margins[heap_index]])
                )
                stack.append(
                    (2 * heap_index + 1, node_vectors[offsets >= -margins[heap_index]])
                )
    list_arrays = [
        build_list_array(values[None]) for values in (directions, split_points, margins)
    ]
    return pa.table(
        [pa.array([node_id], pa.int64()), *list_arrays],
        ["node", "directions", "cuts", "margins"],
    )


def _route_vectors(
    batch: pa.RecordBatch, config: ForestConfig
) -> Iterator[pa.RecordBatch]:
    """Route each vector through its fitted subtree to one or more nodes. Vectors must have the same dimension."""
    vectors = normalise_vectors(batch["vector"], np.float32)
    direction_pool = config.directions(vectors.shape[1])
    node_ids = batch["node"].to_numpy()
    directions, split_points, margins = (
        batch[name].flatten().to_numpy().reshape(len(vectors), -1)
        for name in ("directions", "cuts", "margins")
    )
    rows = np.arange(len(vectors))
    heap_indices = np.ones(len(vectors), np.int64)
    while len(rows):
        direction = directions[rows, heap_indices]
        is_terminal = direction < 0
        point_ids = batch["point"].take(rows[is_terminal])
        terminal_ids = combine_hashes(
            node_ids[rows[is_terminal]], heap_indices[is_terminal]
        ).view(np.int64)
        yield pa.record_batch(
            {
                "point": point_ids,
                "node": terminal_ids,
                "open": direction[is_terminal] == _OPEN,
            }
        )
        rows = rows[~is_terminal]
        heap_indices = heap_indices[~is_terminal]
        offsets = (
            np.einsum(
                "ij,ij->i", vectors[rows], direction_pool[direction[~is_terminal]]
            )
            - split_points[rows, heap_indices]
        )
        left_mask = offsets < margins[rows, heap_indices]
        right_mask = offsets >= -margins[rows, heap_indices]
        rows = np.r_[rows[left_mask], rows[right_mask]]
        heap_indices = np.r_[
            2 * heap_indices[left_mask], 2 * heap_indices[right_mask] + 1
        ]


def _grow_trees(assignments_df: DataFrame, config: ForestConfig) -> DataFrame:
    """Grow the trees by one pass. Return each ``point``, its ``node``, and whether that is ``open`` for splitting."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = pc.list_value_length(batch["vector"])
            for dimension in dimensions.unique():
                yield from _route_vectors(
                    batch.filter(pc.equal(dimensions, dimension)), config
                )

    node_sizes_df = assignments_df.groupBy("node").agg(F.count("*").alias("size"))
    with_size_df = lookup(
        assignments_df,
        materialize(
            node_sizes_df.filter(F.col("size") > config.leaf_size), "large_nodes"
        ),
        ["node"],
    )
    sample_df = with_size_df.filter(
        F.pmod(F.xxhash64("node", "draw"), "size") < SAMPLE_PER_NODE
    )
    splits_df = materialize(
        sample_df.groupBy("node").applyInArrow(
            lambda sample: _fit_levels(sample, config), _SPLIT_SCHEMA
        ),
        "splits",
    )
    with_splits_df = lookup(assignments_df, splits_df, ["node"]).filter(
        "cuts IS NOT NULL"
    )
    leaf_points_df = with_size_df.filter("size IS NULL").select(
        "point", "node", F.lit(False).alias("open")
    )
    return with_splits_df.mapInArrow(
        route_batches, "point long, node long, open boolean"
    ).unionByName(leaf_points_df)


def assign_leaves(points_df: DataFrame, config: ForestConfig) -> DataFrame:
    """Build the forest and return its (``point``, ``leaf``) assignments.

    The input columns are ``point``, ``vector``, ``draw`` (a hash of the vector) and ``family``. Each family with at
    least two points gets its own trees. Vectors within a family must have the same dimension.
    """
    family_sizes_df = points_df.groupBy("family").count().filter("count > 1")
    assignments_df = (
        lookup(
            points_df,
            materialize(
                family_sizes_df.select(
                    "family", config.trees(F.col("count")).alias("trees")
                )
            ),
            ["family"],
        )
        .withColumn("tree", F.explode(F.sequence(F.lit(1), "trees")))
        .select(
            "point",
            "vector",
            "draw",
            F.xxhash64("family", "tree", F.lit(config.seed)).alias("node"),
        )
    )
    leaf_dfs = []
    while True:
        routed_df, metrics = materialize_with_metrics(
            _grow_trees(assignments_df, config),
            "nodes",
            F.count_if("open").alias("open"),
        )
        leaf_dfs.append(
            routed_df.filter("NOT open").selectExpr("point", "node AS leaf")
        )
        if not metrics["open"]:
            return reduce(DataFrame.union, leaf_dfs)
        assignments_df = (
            routed_df.filter("open")
            .drop("open")
            .join(points_df.select("point", "vector", "draw"), "point")
        )
