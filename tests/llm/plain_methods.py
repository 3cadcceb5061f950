"""Unoptimized reference implementations of the operators' algorithms, using strings instead of hashes."""

from __future__ import annotations

import math
import re
from collections import ChainMap, Counter
from collections.abc import Sequence
from itertools import groupby, product

import numpy as np

from tidyloom.llm.decontamination import LeakRules
from tidyloom.llm.label_model import ABSTAIN, LabelModel


def tokenize_with_types(text: str, rules: LeakRules) -> list[tuple[str, str]]:
    """Tokenize ASCII text into (type, lowercase text) pairs. Literal (non-slot) tokens have an empty type."""
    vocab = rules.slot_words
    words_by_kind = {
        "number": vocab.numbers,
        "unit": vocab.units,
        "pronoun": vocab.pronouns,
        "": vocab.never_names,
    }
    tokens: list[tuple[str, str]] = []
    for separator, word in re.findall(r"([^A-Za-z0-9]*)([A-Za-z0-9]+)", text):
        default_kind = (
            "number" if word[0].isdigit() else "name" if word[0].isupper() else ""
        )
        kind = next(
            (kind for kind, words in words_by_kind.items() if word.lower() in words),
            default_kind,
        )
        if (
            kind in ("number", "name")
            and tokens
            and tokens[-1][0] == kind
            and separator in list(" -'.,:/")
        ):
            word = f"{tokens.pop()[1]} {word}"
        tokens.append((kind, word.lower()))
    return tokens


def _find_matched_pairs(
    item: Sequence[tuple], text: Sequence[tuple], offset: int, rules: LeakRules
) -> dict[int, tuple]:
    """Return aligned token pairs by item position, for matching runs with enough tokens and literal words."""
    pairs = {
        pos: (token, text[pos + offset])
        for pos, token in enumerate(item)
        if 0 <= pos + offset < len(text)
    }

    def tokens_match(pos: int) -> bool:
        item_token, text_token = pairs[pos]
        return item_token == text_token or item_token[0] == text_token[0] != ""

    runs = [list(run) for is_match, run in groupby(pairs, tokens_match) if is_match]
    long_runs = [run for run in runs if len(run) >= min(rules.window, len(item))]
    return {
        pos: pairs[pos]
        for run in long_runs
        if sum(not item[pos][0] for pos in run) >= rules.min_words
        for pos in run
    }


def find_best_leak(
    item: str, text: str, rules: LeakRules
) -> tuple[float, float, int] | None:
    """Return the best match's coverage, consistency and changed slot count across all alignment offsets, or None.

    Matches at offsets within half the item's length are combined to allow for inserted or deleted words.
    """
    literal_tokens = [
        [("", word) for word in re.findall("[a-z0-9]+", source.lower())]
        for source in (item, text)
    ]
    typed_tokens = [tokenize_with_types(source, rules) for source in (item, text)]
    candidates = []
    for is_literal, (item_tokens, text_tokens) in enumerate(
        (typed_tokens, literal_tokens)
    ):
        matches = {
            offset: _find_matched_pairs(item_tokens, text_tokens, offset, rules)
            for offset in range(-len(item_tokens), len(text_tokens))
        }
        for offset in filter(matches.get, matches):
            nearby_matches = [
                matches[other]
                for other in matches
                if abs(other - offset) <= len(item_tokens) / 2
            ]
            pairs = list(ChainMap(matches[offset], *nearby_matches).values())
            slots = [pair for pair in pairs if pair[0][0] in ("number", "name", "unit")]
            names = [pair for pair in slots if pair[0][0] == "name"]
            n_split = len(set(slots)) - len(dict(slots))
            n_merged = len(set(names)) - len({new for _, new in names})
            coverage = len(pairs) / len(item_tokens)
            consistency = 1 - max(n_split, n_merged) / max(len(slots), 1)
            has_min_overlap = (
                coverage >= rules.min_coverage or len(pairs) >= rules.min_passage
            )
            if has_min_overlap and consistency >= rules.min_consistency:
                candidates.append(
                    (
                        coverage,
                        is_literal,
                        consistency,
                        sum(old != new for old, new in pairs),
                    )
                )
    return (max(candidates)[0], *max(candidates)[2:]) if candidates else None


def expectation_maximisation(
    votes: Sequence[Sequence[int]], posteriors: Sequence[float], steps: int
) -> list[float]:
    """Estimate per-document posteriors by EM, assuming independent voters and using the label model's smoothing."""
    for _ in range(steps):
        counts: Counter = Counter()
        for (doc_votes, posterior), label in product(zip(votes, posteriors), (0, 1)):
            for voter, vote in enumerate(doc_votes):
                counts[voter, vote, label] += posterior if label else 1 - posterior
        likelihoods = {}
        for voter, vote, label in product(range(len(votes[0])), (0, 1), (0, 1)):
            marginals = [
                counts[voter, value, 0] + counts[voter, value, 1] + 0.5
                for value in (0, 1)
            ]
            entry = counts[voter, 0, label] + counts[voter, 1, label]
            likelihoods[voter, vote, label] = (
                counts[voter, vote, label] + marginals[vote] / sum(marginals)
            ) / (entry + 1)
        prior = (sum(posteriors) + 0.5) / (len(votes) + 1)
        posteriors = []
        for doc_votes in votes:
            p_neg, p_pos = (
                math.prod(
                    likelihoods.get((*entry, label), 1)
                    for entry in enumerate(doc_votes)
                )
                for label in (0, 1)
            )
            posteriors.append(prior * p_pos / (prior * p_pos + (1 - prior) * p_neg))
    return list(posteriors)


def compute_posterior(model: LabelModel, doc_votes: Sequence[int]) -> float:
    parent_votes = [
        doc_votes[parent] if parent >= 0 else ABSTAIN for parent in model.parents
    ]
    p_neg, p_pos = (
        math.prod(
            model.tables[voter, label, parent_votes[voter], vote]
            for voter, vote in enumerate(doc_votes)
        )
        for label in (0, 1)
    )
    return model.prior * p_pos / (model.prior * p_pos + (1 - model.prior) * p_neg)


def logistic_regression_scores(
    texts: Sequence[str], targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a dense logistic regression on target-correlated words using Newton's method and return its scores."""
    counts = [Counter(text.split()) for text in texts]
    features = np.sqrt(
        [
            [doc_counts[word] for word in sorted(set().union(*counts))]
            for doc_counts in counts
        ]
    )
    doc_freq = (features > 0).sum(axis=0)
    correlations = np.array(
        [np.corrcoef(column, targets)[0, 1] for column in features.T]
    )
    association = len(texts) * correlations**2 * doc_freq / (doc_freq + 6)
    selected = (doc_freq > 1) & (association >= min(12, len(texts) / 16))
    design = np.c_[features[:, selected], np.ones(len(texts))]
    ridge = np.diag([*(penalty * association.max() / association[selected]), 0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        scores = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * scores * (1 - scores)) @ design + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (scores - targets) + ridge @ weights
        )
    return scores
