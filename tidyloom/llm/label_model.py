"""A generative label model for noisy voters, fitted by expectation-maximisation (EM) without ground-truth labels.

Votes are generated by a latent binary label. With conditionally independent voters, this is the model of Dawid and
Skene (1979). To handle correlated voters, each voter may also depend on one parent in the tree that maximises
conditional mutual information given the label (Chow and Liu, 1968), so redundant voters are not double-counted.
Abstentions carry no information about the label.

Fitting only requires the count of each vote pattern. Spark aggregates these counts over the whole corpus, and the
number of distinct patterns is bounded in terms of the number of voters, regardless of the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from tidyloom.llm.optimise import sigmoid

NO, YES, ABSTAIN = range(3)
UNKNOWN = -1
# Pseudo-count, in documents, that shrinks each estimate towards the voter's vote distribution across both labels.
_SMOOTHING = 1.0
_MAX_STEPS, _CONVERGED = 200, 1e-7
# Minimum normalised mutual information needed to link two voters in each EM phase. A dependency can explain away
# agreement that is due to the label, so weaker links are only allowed once the label posterior has converged.
_LINK_STRENGTHS = (0.5, 0.0)
# The total weight of unlabelled documents is capped at the labelled count or this value, whichever is larger.
_MIN_UNLABELLED_WEIGHT = 200


def encode_vote_patterns(votes: np.ndarray) -> np.ndarray:
    """Encode each row of the vote matrix as a base-3 integer."""
    return votes.astype(np.int64) @ 3 ** np.arange(votes.shape[1], dtype=np.int64)


@dataclass(frozen=True, eq=False)
class LabelModel:
    """A fitted label model.

    ``tables[voter, label, parent vote, vote]`` holds conditional probabilities. ``parents`` is -1 for voters with
    no parent.
    """

    voters: Sequence[str]
    prior: float
    parents: np.ndarray
    tables: np.ndarray
    accuracies: dict[str, float]
    correlations: dict[tuple[str, str], float]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_ratios = np.log(self.tables[:, 1] / self.tables[:, 0])
        vote_log_ratios = log_ratios[
            np.arange(len(self.voters)), _get_parent_votes(votes, self.parents), votes
        ]
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + vote_log_ratios.sum(axis=1)
        )


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], ABSTAIN)


def _compute_joint_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return expected document counts indexed by [label, voter, vote, other voter, other vote]."""
    n_voters = votes.shape[1]
    one_hot = np.eye(3)[votes].reshape(len(votes), 3 * n_voters)
    return np.stack([(one_hot.T * weight) @ one_hot for weight in weights.T]).reshape(
        2, n_voters, 3, n_voters, 3
    )


def _build_dependency_tree(joint: np.ndarray, min_strength: float) -> np.ndarray:
    """Return each voter's parent in a maximum spanning forest, keeping links whose gain exceeds a complexity penalty."""
    total = joint.sum(axis=(2, 4), keepdims=True)
    expected = (
        joint.sum(axis=4, keepdims=True)
        * joint.sum(axis=2, keepdims=True)
        / np.maximum(total, 1e-9)
    )
    gain = (joint * np.log((joint + 1e-9) / (expected + 1e-9))).sum(axis=(0, 2, 4))
    gain = gain * (
        gain >= min_strength * np.minimum.outer(np.diag(gain), np.diag(gain))
    )
    penalty = np.log1p(total[:, 0, 0, 0, 0].sum())
    parents = np.full(len(gain), -1)
    unvisited = np.arange(len(gain)) > 0
    while unvisited.any():
        parent, child = np.unravel_index(
            np.argmax(np.where(~unvisited[:, None] & unvisited, gain, -np.inf)),
            gain.shape,
        )
        parents[child], unvisited[child] = (
            parent if gain[parent, child] > penalty else -1
        ), False
    return parents


def _run_m_step(
    voters: Sequence[str],
    votes: np.ndarray,
    weights: np.ndarray,
    min_strength: float | None,
) -> LabelModel:
    parents = np.full(len(voters), -1)
    if min_strength is not None:
        parents = _build_dependency_tree(
            _compute_joint_counts(votes, weights), min_strength
        )
    counts = np.zeros((len(voters), 3, 3, 2))
    np.add.at(
        counts,
        (np.arange(len(voters)), _get_parent_votes(votes, parents), votes),
        weights[:, None, :],
    )
    vote_counts = counts.transpose(0, 3, 1, 2)[..., :ABSTAIN]
    pooled_counts = vote_counts.sum(axis=1, keepdims=True) + 0.5
    vote_counts = vote_counts + _SMOOTHING * pooled_counts / pooled_counts.sum(
        axis=3, keepdims=True
    )
    tables = np.concatenate(
        [
            vote_counts / vote_counts.sum(axis=3, keepdims=True),
            np.ones_like(vote_counts[..., :1]),
        ],
        axis=3,
    )
    n_correct = (counts[:, :, NO, 0] + counts[:, :, YES, 1]).sum(axis=1)
    accuracies = (n_correct + 0.5) / (counts[:, :, :ABSTAIN].sum(axis=(1, 2, 3)) + 1)
    prior = (weights[:, 1].sum() + 0.5) / (weights.sum() + 1)
    return LabelModel(
        voters, prior, parents, tables, dict(zip(voters, accuracies.tolist())), {}
    )


def _compute_correlations(indicators: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the voters' pooled within-class correlation matrix. ``weights`` has one column per class."""
    covariance = np.eye(indicators.shape[1]) * 1e-9
    for weight in weights.T:
        centred = indicators - weight @ indicators / max(weight.sum(), 1e-9)
        covariance += (centred.T * weight) @ centred
    return covariance / np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))


def fit_label_model(
    votes_df: DataFrame, voters: Sequence[str], rare_label: int, *, correlated: bool
) -> LabelModel:
    """Fit the model to one row per document, with a vote ``pattern`` and a ``label`` of 0, 1 or ``UNKNOWN``.

    EM is initialised by assuming that a document has the rare label if uncorrelated voters vote for it. Known labels
    anchor the latent label to its intended meaning, so the total weight of unlabelled documents is capped.
    """
    if 3 ** len(voters) > np.iinfo(np.int64).max:
        raise ValueError(
            f"The votes of {len(voters)} voters do not fit into one pattern."
        )
    pattern_counts = np.array(
        sorted(votes_df.groupBy("pattern", "label").count().collect()), np.int64
    ).reshape(-1, 3)
    patterns, labels, counts = pattern_counts.T
    votes = patterns[:, None] // 3 ** np.arange(len(voters)) % 3
    is_labelled = labels != UNKNOWN
    if is_labelled.any():
        unlabelled_scale = max(counts[is_labelled].sum(), _MIN_UNLABELLED_WEIGHT) / max(
            counts[~is_labelled].sum(), 1
        )
        counts = counts * np.where(is_labelled, 1, min(unlabelled_scale, 1))
    voted_rare = votes == rare_label
    rare_prob = 1 - 0.2 ** (
        voted_rare
        @ (1 / (_compute_correlations(voted_rare, counts[:, None]) ** 2).sum(axis=1))
    )
    posterior = np.where(
        is_labelled, labels, rare_prob if rare_label else 1 - rare_prob
    )
    for min_strength in _LINK_STRENGTHS if correlated else [None]:
        for _ in range(_MAX_STEPS):
            weights = counts[:, None] * np.c_[1 - posterior, posterior]
            model = _run_m_step(voters, votes, weights, min_strength)
            posterior, prev_posterior = (
                np.where(is_labelled, labels, model.posterior(votes)),
                posterior,
            )
            if np.abs(posterior - prev_posterior).max(initial=0) < _CONVERGED:
                break
    within_class_corr = _compute_correlations(voted_rare, weights)
    links = [
        (parent, child) for child, parent in enumerate(model.parents) if parent >= 0
    ]
    return replace(
        model,
        correlations={
            (voters[a], voters[b]): float(within_class_corr[a, b]) for a, b in links
        },
    )
