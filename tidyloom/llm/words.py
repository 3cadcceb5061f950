"""Vectorised tokenisation of text batches into hashed words, without creating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np

# The odd constants of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
# Kana and Han, which are written without spaces. Each character counts as a word.
_UNSPACED_FROM, _UNSPACED_TO = 0x3040, 0x9FFF
_PREFILTER_MASK = (1 << 18) - 1


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def combine_hashes(*columns: np.ndarray, seed: int = 0) -> np.ndarray:
    """Combine equal-length integer arrays into one hash per position. The order of the arrays matters."""
    combined = np.full(len(columns[0]), seed + 1, np.uint64)
    for values in columns:
        combined *= _BASE
        combined += values.astype(np.uint64, copy=False)
    return mix_hash(combined)


def lookup_hashes(
    keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the ``hashes`` found in the sorted ``keys``, and their indexes in ``keys``."""
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[keys & _PREFILTER_MASK] = True
    positions = np.flatnonzero(
        prefilter.take((hashes & _PREFILTER_MASK).view(np.int64))
    )
    indexes = np.searchsorted(keys, hashes[positions])
    found = keys.take(indexes, mode="clip") == hashes[positions]
    return positions[found], indexes[found]


def hash_ngrams(
    hashes: np.ndarray, rows: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each n-gram of ``size`` tokens.

    ``rows`` maps each token to its text. N-grams never cross text boundaries.
    """
    count = max(len(hashes) - size + 1, 0)
    positions = np.flatnonzero(rows[:count] == rows[size - 1 :])
    return (
        positions,
        combine_hashes(*[hashes[offset : offset + count] for offset in range(size)])[
            positions
        ],
    )


def hash_token_ranges(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each token range [start, stop) using prefix sums, so the cost is independent of the range lengths."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), pow(_BASE, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.r_[np.zeros(1, np.uint64), np.cumsum(mix_hash(hashes) * powers)]
    return combine_hashes(
        (prefix_sums[stops] - prefix_sums[starts]) * inverses[starts], stops - starts
    )


def alphanumeric(character: str) -> str:
    """Case-fold a letter, digit or combining mark. Return an empty string (a separator) for anything else."""
    return (
        character.casefold()[0]
        if character.isalnum() or unicodedata.category(character)[0] == "M"
        else ""
    )


def unspaced(character: str) -> str:
    """Return an empty string (a separator) for ASCII whitespace. Keep other characters, lowercasing only A to Z."""
    return (
        ""
        if character in " \t\n\v\f\r"
        else character.lower() if character.isascii() else character
    )


def map_characters(
    codes: np.ndarray, function: Callable[[str], int], dtype: type = bool
) -> np.ndarray:
    """Map code points through ``function`` with a lookup table, calling it once per distinct code point."""
    alphabet = [*range(256), *np.unique(codes[codes > 255]).tolist()]
    table = np.zeros(alphabet[-1] + 1, dtype)
    table[alphabet] = [function(chr(code)) for code in alphabet]
    return table.take(codes)


@dataclass(frozen=True, eq=False)
class Words:
    """A tokenised batch of texts. ``codes`` holds their concatenated code points, with a newline after each text."""

    codes: np.ndarray
    letters: (
        np.ndarray
    )  # per code point: 0 for separators, otherwise the normalised code point + 1
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray  # per word: the index of its text
    first_codes: (
        np.ndarray
    )  # offset of each text's first code point, plus the end offset
    first_words: np.ndarray  # offset of each text's first word, plus the end offset

    @classmethod
    def of(
        cls, texts: Sequence[str], normalise: Callable[[str], str] = alphanumeric
    ) -> Words:
        """Tokenise ``texts``. ``normalise`` returns a character's normalised form, or an empty string for a separator."""
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        letters = map_characters(
            codes,
            lambda char: ord(folded) + 1 if (folded := normalise(char)) else 0,
            np.uint32,
        )
        in_word = letters > 0
        can_join = (
            in_word & ((codes < _UNSPACED_FROM) | (codes > _UNSPACED_TO))
            if normalise is alphanumeric
            else in_word
        )
        is_boundary = ~(can_join[1:] & can_join[:-1])
        starts = np.flatnonzero(in_word & np.r_[True, is_boundary])
        ends = np.flatnonzero(in_word & np.r_[is_boundary, True]) + 1
        # Polynomial hash of the characters, rescaled to be independent of the word's position.
        powers = np.cumprod(np.full(len(codes), _BASE, np.uint64))
        shifts = powers[len(codes) - 1 - starts] * pow(_BASE, -len(codes), 1 << 64)
        powers *= letters
        hashes = mix_hash(np.add.reduceat(powers, starts) * shifts)
        first_codes = np.cumsum([0, *[len(text) + 1 for text in texts]])
        first_words = np.searchsorted(starts, first_codes)
        rows = np.repeat(np.arange(len(texts)), np.diff(first_words))
        return cls(codes, letters, starts, ends, hashes, rows, first_codes, first_words)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_words)

    def tally(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words per text. ``selection`` is a boolean mask or an array of positions."""
        return np.bincount(self.rows[selection], minlength=len(self.first_words) - 1)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word positions and hashes of their first ``length`` characters, skipping shorter words."""
        positions = np.flatnonzero(self.ends - self.starts >= length)
        starts = self.starts[positions]
        return positions, combine_hashes(
            *[self.letters[offset:].take(starts) for offset in range(length)]
        )


def hash_vocabulary(words: Iterable[str]) -> np.ndarray:
    """Return the sorted, distinct hashes of a word list, for use as the keys in ``lookup_hashes``."""
    return np.unique(Words.of([" ".join(words)]).hashes)
