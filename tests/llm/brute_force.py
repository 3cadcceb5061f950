"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from itertools import combinations

import numpy as np

from tests.llm.support import find_component_roots

Span = tuple[str, int, int]


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(float(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
_CREDENTIAL_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def _find_spans(
    text: str | None, patterns: Mapping[str, tuple[str, Callable]]
) -> list[Span]:
    spans = [
        (kind, *match.span())
        for kind, (regex, is_valid) in patterns.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def identifiers(text: str | None) -> list[Span]:
    return _find_spans(text, _PII_PATTERNS)


def credentials(text: str | None) -> list[Span]:
    return _find_spans(text, _CREDENTIAL_PATTERNS)


def find_near_duplicates(texts: Mapping[int, str | None]) -> list[tuple]:
    """Cluster documents using the exact Jaccard similarity of every pair that shares a shingle.

    Return (id, distinct shingle count, component id, keep flag) for each document.
    """
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps: Counter = Counter()
    for doc_ids, n_shingles in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(doc_ids, 2), n_shingles))
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= 75 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in find_component_roots(shingles, edges).items()
    ]


def find_near_duplicate_vectors(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    """Return (index, neighbor count, component id, keep flag) for each vector, using all-pairs cosine similarity."""
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    roots = find_component_roots(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [(i, int(adjacency[i].sum()), root, i == root) for i, root in roots.items()]
