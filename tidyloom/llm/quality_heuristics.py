"""Overlapping heuristics (labelling functions) that each cast a noisy vote on whether a text is ordinary prose."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tidyloom.llm.label_model import ABSTAIN, NO, YES
from tidyloom.llm.words import Words, combine_hashes, map_characters

LOWER, UPPER, DIGIT, SPACE, STOP, PUNCTUATION, EXCLAMATION, SYMBOL = _CLASSES = range(8)
_PUNCTUATION_CLASSES = {
    **dict.fromkeys(".?。？", STOP),
    **dict.fromkeys("!！", EXCLAMATION),
    **dict.fromkeys(",;:'\"()-–—‘’“”„«»¿¡…，、；：（）《》「」", PUNCTUATION),
}
_SHORT_WORD_LENGTH = 3


@dataclass(frozen=True)
class Heuristic:
    """A threshold rule on the text metric named by ``measure``.

    Votes ``YES`` at or beyond the ``good`` threshold and ``NO`` at or beyond the ``bad`` threshold. Abstains between
    the two, and on texts with fewer than ``min_words`` words.
    """

    measure: str
    good: float
    bad: float
    min_words: int = 4


HEURISTICS = (
    Heuristic("symbols_per_word", good=0.05, bad=0.25),
    Heuristic("letter_share", good=0.92, bad=0.89, min_words=20),
    Heuristic("plain_gap_share", good=0.6, bad=0.3, min_words=8),
    Heuristic("capital_share", good=0.15, bad=0.4),
    Heuristic("exclamations_per_word", good=0.02, bad=0.2),
    Heuristic("short_word_share", good=0.2, bad=0.12, min_words=30),
    Heuristic("stutter_share", good=0.08, bad=0.3),
    Heuristic("repeated_pair_share", good=0.25, bad=0.6, min_words=8),
    Heuristic("vocabulary_growth", good=0.8, bad=0.65, min_words=8),
    Heuristic("stops_per_word", good=0.02, bad=0.005, min_words=100),
    Heuristic("words", good=50, bad=2, min_words=0),
)


def _classify_character(character: str) -> int:
    if character in _PUNCTUATION_CLASSES:
        return _PUNCTUATION_CLASSES[character]
    if character.isalpha() or unicodedata.category(character)[0] == "M":
        return UPPER if character.isupper() else LOWER
    return DIGIT if character.isalnum() else SPACE if character.isspace() else SYMBOL


def classify_characters(code_points: np.ndarray) -> np.ndarray:
    return map_characters(code_points, _classify_character, np.uint8)


def find_repeated_words(words: Words, distance: int = 1) -> np.ndarray:
    """Return the indices of words that repeat the word ``distance`` positions earlier in the same text."""
    is_repeat = (words.hashes[distance:] == words.hashes[:-distance]) & (
        words.rows[distance:] == words.rows[:-distance]
    )
    return np.flatnonzero(is_repeat) + distance


def _count_distinct_per_text(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    sorted_keys = np.sort(text_indices << 40 | (hashes >> 24).view(np.int64))
    return np.bincount(
        sorted_keys[np.diff(sorted_keys, prepend=-1) != 0] >> 40, minlength=n_texts
    )


def measures(texts: Sequence[str]) -> dict[str, np.ndarray]:
    """Compute document-level quality metrics for each text, keyed by metric name."""
    words = Words.of(texts)
    char_classes = classify_characters(words.codes)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * len(_CLASSES), np.diff(words.first_codes))
        + char_classes
    )
    class_counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(_CLASSES))
        .reshape(len(texts), len(_CLASSES))
        .T
    )
    n_words = np.maximum(words.counts, 1)
    n_letters = class_counts[LOWER] + class_counts[UPPER]
    gap_lengths = (
        np.minimum(
            np.r_[words.starts, len(words.codes)][1:], words.first_codes[words.rows + 1]
        )
        - words.ends
    )
    is_plain_gap = (gap_lengths == 0) | (
        (gap_lengths == 1) & (char_classes[words.ends] == SPACE)
    )
    bigram_hashes = combine_hashes(
        words.hashes, np.roll(words.hashes, 1) * (np.diff(words.rows, prepend=-1) == 0)
    )
    return {
        "words": words.counts,
        "symbols_per_word": class_counts[SYMBOL] / n_words,
        "letter_share": (n_letters + class_counts[DIGIT])
        / np.maximum(class_counts.sum(axis=0) - class_counts[SPACE], 1),
        "plain_gap_share": words.tally(is_plain_gap) / n_words,
        "capital_share": class_counts[UPPER] / np.maximum(n_letters, 1),
        "exclamations_per_word": class_counts[EXCLAMATION] / n_words,
        "short_word_share": words.tally(words.ends - words.starts <= _SHORT_WORD_LENGTH)
        / n_words,
        "stutter_share": words.tally(find_repeated_words(words)) / n_words,
        "repeated_pair_share": 1
        - _count_distinct_per_text(words.rows, bigram_hashes, len(texts)) / n_words,
        "vocabulary_growth": np.log1p(
            _count_distinct_per_text(words.rows, words.hashes, len(texts))
        )
        / np.log1p(n_words),
        "stops_per_word": class_counts[STOP] / n_words,
    }


def vote(texts: Sequence[str], heuristics: Sequence[Heuristic]) -> np.ndarray:
    """Return a matrix of ``YES`` (good), ``NO`` or ``ABSTAIN`` votes: one row per text, one column per heuristic."""
    metrics, votes = measures(texts), []
    for heuristic in heuristics:
        scaled_metric = (metrics[heuristic.measure] - heuristic.good) / (
            heuristic.bad - heuristic.good
        )
        conditions = [
            metrics["words"] < heuristic.min_words,
            scaled_metric <= 0,
            scaled_metric >= 1,
        ]
        votes.append(np.select(conditions, [ABSTAIN, YES, NO], ABSTAIN))
    return np.stack(votes, axis=1)
