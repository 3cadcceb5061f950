"""A tree-structured conditional random field, with exact inference by sum-product message passing.

Every node is ``BOILERPLATE``, part of the ``ARTICLE``, or a ``WRAPPER`` around both. A node's unary log potential
is linear in its features, and a table of pairwise potentials links it to its parent. Trees are processed in
batches, level by level, so deep nesting does not require recursion.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

from tidyloom.llm.optimise import minimise

BOILERPLATE, WRAPPER, ARTICLE = STATES = range(3)
FEATURE_BUCKETS = 1 << 15
EDGE_KINDS = 3
_PENALTY, _TRAINING_STEPS = 1.0, 80


class TreeBatch(NamedTuple):
    """Per-node arrays: parent index (-1 for roots), depth, parent edge kind, and a row of feature buckets."""

    parents: np.ndarray
    depths: np.ndarray
    edges: np.ndarray
    features: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """Return node indices grouped by depth, roots first."""
        return np.split(
            np.argsort(self.depths, kind="stable"),
            np.cumsum(np.bincount(self.depths))[:-1],
        )


class Beliefs(NamedTuple):
    """Node marginals, pairwise marginals by [node, parent state, state], and the sum of log partition functions."""

    nodes: np.ndarray
    pairs: np.ndarray
    log_partition: float


def _softmax_with_log_sum(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of ``logits`` along the last axis."""
    max_logit = reduce(np.maximum, [logits[..., state] for state in STATES])
    weights = np.exp(logits - max_logit[..., None])
    total = sum(weights[..., state] for state in STATES)
    return weights / total[..., None], max_logit + np.log(total)


def sum_product(
    trees: TreeBatch, unary: np.ndarray, transitions: np.ndarray
) -> Beliefs:
    """Compute exact marginals by belief propagation.

    ``unary[node, state]`` and ``transitions[edge, parent state, state]`` are log potentials.
    """
    roots, *levels = trees.levels()
    upward = unary.copy()
    pair_marginals = np.zeros((len(unary), len(STATES), len(STATES)))
    for level in reversed(levels):
        pair_marginals[level], messages = _softmax_with_log_sum(
            transitions[trees.edges[level]] + upward[level, None, :]
        )
        for state in STATES:
            np.add.at(upward[:, state], trees.parents[level], messages[:, state])
    node_marginals = np.zeros_like(unary)
    node_marginals[roots], log_partitions = _softmax_with_log_sum(upward[roots])
    for level in levels:
        pair_marginals[level] = joint = (
            pair_marginals[level] * node_marginals[trees.parents[level], :, None]
        )
        node_marginals[level] = sum(joint[:, state] for state in STATES)
    return Beliefs(node_marginals, pair_marginals, float(log_partitions.sum()))


@dataclass(frozen=True, eq=False)
class ContentModel:
    """CRF parameters. ``weights[bucket, state]`` and ``transitions[edge, parent state, state]`` are log potentials."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, trees: TreeBatch) -> np.ndarray:
        """Return each node's probability of belonging to the article."""
        unary = sum(self.weights.take(column, axis=0) for column in trees.features.T)
        return sum_product(trees, unary, self.transitions).nodes[:, ARTICLE]


def train(trees: TreeBatch, states: np.ndarray) -> ContentModel:
    """Fit by L2-regularised maximum likelihood of ``states``. The loss gradient is expected minus observed counts."""
    unique_rows, row_ids = np.unique(trees.features, axis=0, return_inverse=True)
    used_buckets, columns = np.unique(unique_rows, return_inverse=True)
    row_ids, columns = row_ids.ravel(), columns.reshape(unique_rows.shape)
    children = np.flatnonzero(trees.parents >= 0)
    observed = np.eye(len(STATES))[states]
    observed_pairs = np.zeros((EDGE_KINDS, len(STATES), len(STATES)))
    np.add.at(
        observed_pairs,
        (trees.edges[children], states[trees.parents[children]], states[children]),
        1,
    )
    edge_one_hot = np.eye(EDGE_KINDS)[trees.edges].T

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, transitions = np.split(params, [len(used_buckets) * len(STATES)])
        return weights.reshape(-1, len(STATES)), transitions.reshape(
            observed_pairs.shape
        )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack(params)
        unary = sum(weights.take(column, axis=0) for column in columns.T).take(
            row_ids, axis=0
        )
        beliefs = sum_product(trees, unary, transitions)
        residuals = [
            np.bincount(row_ids, errors, len(unique_rows))
            for errors in (beliefs.nodes - observed).T
        ]
        weight_grads = [
            np.bincount(
                columns.ravel(), np.repeat(errors, columns.shape[1]), len(used_buckets)
            )
            for errors in residuals
        ]
        transition_grads = np.tensordot(edge_one_hot, beliefs.pairs, 1) - observed_pairs
        neg_log_likelihood = (
            beliefs.log_partition
            - (unary * observed).sum()
            - (transitions * observed_pairs).sum()
        )
        gradient = np.r_[
            np.stack(weight_grads, axis=1).ravel(), transition_grads.ravel()
        ]
        return (
            neg_log_likelihood + _PENALTY / 2 * params @ params,
            gradient + _PENALTY * params,
        )

    weights = np.zeros((FEATURE_BUCKETS, len(STATES)))
    weights[used_buckets], transitions = unpack(
        minimise(
            loss_and_grad,
            len(used_buckets) * len(STATES) + observed_pairs.size,
            _TRAINING_STEPS,
        )
    )
    return ContentModel(weights, transitions)
