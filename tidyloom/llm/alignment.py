"""Alignment of two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from difflib import SequenceMatcher

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs whose second elements increase, using patience sorting."""
    top_values, top_indices, predecessors = [], [], []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(top_values, value)
        predecessors.append(top_indices[pile - 1] if pile else -1)
        top_values[pile : pile + 1], top_indices[pile : pile + 1] = [value], [index]
    subsequence = []
    index = top_indices[-1] if top_indices else -1
    while index >= 0:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs for the longest common subsequence of words that occur exactly once in each sequence.

    If there are no such words, fall back to the start of the longest matching block.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    positions = {
        word: j
        for j, word in enumerate(template)
        if template_counts[word] == 1 and text_counts[word] == 1
    }
    if positions:
        return longest_increasing_subsequence(
            [(i, positions[word]) for i, word in enumerate(text) if word in positions]
        )
    match = SequenceMatcher(None, text, template, autojunk=False).find_longest_match()
    return [(match.a, match.b)] if match.size else []


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching words in ``text`` and ``template``, increasing in both sequences.

    Anchors are extended over adjacent matching words. The gaps between them are then aligned in the same way,
    because a word that repeats in the full sequence is often unique within a gap.
    """
    aligned = []
    gaps = [((0, 0), (len(text), len(template)))]
    while gaps:
        low, high = gaps.pop()
        if low[0] == high[0] or low[1] == high[1]:
            continue
        anchors = [
            (low[0] + i, low[1] + j)
            for i, j in _find_anchors(
                text[low[0] : high[0]], template[low[1] : high[1]]
            )
        ]
        for (i, j), limit in zip(anchors, [*anchors[1:], high]):
            while i > low[0] and j > low[1] and text[i - 1] == template[j - 1]:
                i, j = i - 1, j - 1
            gaps.append((low, (i, j)))
            while i < limit[0] and j < limit[1] and text[i] == template[j]:
                aligned.append((i, j))
                i, j = i + 1, j + 1
            low = (i, j)
        if anchors:
            gaps.append((low, high))
    return sorted(aligned)
