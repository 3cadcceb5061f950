"""Vectorized context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each of the 255 possible decisions has a context tree that branches on
the preceding bytes, most recent first. A node gives equal weight to two models of its bits: its own Krichevsky-Trofimov
(KT) estimate, and the product of its children's weighted probabilities. Predicting with the resulting posterior
averages over every pruning of the tree, and therefore over all depths.

An n-gram packs a byte and the ``depth`` preceding bytes into one integer, with later bytes more significant. A node's
key is its decision followed by its context, so dropping the last byte of a key gives the parent's key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Shorter contexts form the trunk, which is shared by all tasks. Each context of this length is the root of a branch.
BRANCH_DEPTH = 2
TRUNK_NODES = 256**BRANCH_DEPTH
_LOG_GAMMA_OF_HALVES = np.array(
    [math.inf, *[math.lgamma(numerator / 2) for numerator in range(1, 512)]]
)


class TreeLevel(NamedTuple):
    """The nodes at one depth, sorted by ``keys``, with their bit counts and weighted log probabilities.

    ``own_share`` is the posterior weight of a node's KT estimate. ``parents`` maps each child row to its node's index.
    """

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    own_share: np.ndarray
    parents: np.ndarray


class Mixture(NamedTuple):
    """Per-node mixture state: the ancestors' contribution to P(bit = 1) in ``one``, the remaining weight in ``left``."""

    one: np.ndarray
    left: np.ndarray

    def at(self, nodes: np.ndarray) -> Mixture:
        return Mixture(self.one[nodes], self.left[nodes])


def _log_gamma_of_half(numerators: np.ndarray) -> np.ndarray:
    """Compute ``lgamma(numerators / 2)``, using a lookup table for small values and Stirling's series otherwise."""
    result = _LOG_GAMMA_OF_HALVES.take(numerators, mode="clip")
    is_large = numerators >= len(_LOG_GAMMA_OF_HALVES)
    x = numerators[is_large] / 2
    result[is_large] = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return result


def log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    log_numerator = _log_gamma_of_half(2 * zeros + 1) + _log_gamma_of_half(2 * ones + 1)
    return (
        log_numerator
        - _log_gamma_of_half(2 * (zeros + ones + 1))
        - 2 * _LOG_GAMMA_OF_HALVES[1]
    )


def _compute_weighted_levels(
    keys: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_evidence: np.ndarray | None,
    height: int,
) -> list[TreeLevel]:
    """Build ``height`` levels bottom-up from rows sorted by key. ``log_evidence`` comes from their children, if any."""
    levels = []
    for _ in range(height):
        is_new_key = np.r_[True, keys[1:] != keys[:-1]]
        starts = np.flatnonzero(is_new_key)
        keys = keys[starts]
        zeros = np.add.reduceat(zeros, starts)
        ones = np.add.reduceat(ones, starts)
        log_kt = log_kt_estimate(zeros, ones)
        if log_evidence is None:
            log_evidence = log_kt
            kt_posterior = np.ones(len(log_kt))
        else:
            log_total = np.logaddexp(log_kt, np.add.reduceat(log_evidence, starts))
            log_evidence = log_total - math.log(2)
            kt_posterior = np.exp(log_kt - log_total)
        levels.append(
            TreeLevel(
                keys, zeros, ones, log_evidence, kt_posterior, np.cumsum(is_new_key) - 1
            )
        )
        keys = keys >> 8
    return levels


def _propagate_mixture(levels: Sequence[TreeLevel], mixture: Mixture) -> Mixture:
    """Propagate the mixture from the top level's nodes down to the bottom level's input rows."""
    for level in reversed(levels):
        weight = mixture.left * level.own_share
        estimate = (level.ones + 0.5) / (level.zeros + level.ones + 1)
        mixture = Mixture(mixture.one + weight * estimate, mixture.left - weight).at(
            level.parents
        )
    return mixture


def _iter_bit_decisions(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """For each bit position, yield the n-grams' sort order by node, their bits in that order, and the branch levels."""
    symbols = ngrams >> 8 * depth | 256
    contexts = ngrams & (1 << 8 * depth) - 1
    for shift in reversed(range(8)):
        keys = symbols >> shift + 1 << 8 * depth | contexts
        order = np.argsort(keys)
        bits = symbols[order] >> shift & 1
        sorted_counts = counts[order]
        yield order, bits, _compute_weighted_levels(
            keys[order],
            sorted_counts * (1 - bits),
            sorted_counts * bits,
            None,
            depth - BRANCH_DEPTH + 1,
        )


def compute_branch_evidence(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> dict[str, np.ndarray]:
    """Aggregate complete branches by trunk ``node`` into ``zeros``, ``ones`` and the log evidence ``below``."""
    roots = [
        levels[-1][:4] for _, _, levels in _iter_bit_decisions(ngrams, counts, depth)
    ]
    keys, *root_stats = map(np.concatenate, zip(*roots))
    nodes, starts = np.unique(keys >> 8, return_index=True)
    totals = [np.add.reduceat(values, starts) for values in root_stats]
    return dict(zip(("node", "zeros", "ones", "below"), [nodes, *totals]))


def compute_trunk_mixture(
    node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray
) -> Mixture:
    """Compute the mixture each trunk node passes to its branches from the summed ``compute_branch_evidence`` output."""

    def to_dense(values: np.ndarray) -> np.ndarray:
        dense = np.zeros(TRUNK_NODES, values.dtype)
        dense[node] = values
        return dense

    levels = _compute_weighted_levels(
        np.arange(TRUNK_NODES),
        to_dense(zeros),
        to_dense(ones),
        to_dense(below),
        BRANCH_DEPTH,
    )
    return _propagate_mixture(levels, Mixture(np.zeros(256), np.ones(256)))


def log10_probabilities(
    ngrams: np.ndarray, counts: np.ndarray, depth: int, trunk: Mixture
) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte given its context.

    ``ngrams`` must cover complete branches. Unseen n-grams have a count of 0.
    """
    probabilities = np.ones(len(ngrams))
    for order, bits, levels in _iter_bit_decisions(ngrams, counts, depth):
        prob_one = _propagate_mixture(levels, trunk.at(levels[-1].keys >> 8)).one
        probabilities[order] *= np.where(bits, prob_one, 1 - prob_one)
    return np.log10(probabilities)
