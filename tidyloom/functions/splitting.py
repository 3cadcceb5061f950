"""Dictionary-based maximum-probability word segmentation, vectorized over all characters in a batch of texts."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tidyloom.functions.text import FIRST_HAN, LAST_HAN

_TIE_TOLERANCE = 1e-9
_CODE_POINT_BITS = 21
_MAX_BATCH_CHARS = 200_000


class WordTrie(NamedTuple):
    """A prefix tree. ``edges[k]`` is the edge into node k: its parent's id and a code point packed into one integer."""

    edges: pd.Index
    scores: np.ndarray
    unknown_score: float


def build_word_trie(frequencies: Mapping[str, float], total: float) -> WordTrie:
    """Build a trie that scores terminal nodes with their word's log probability and all other nodes with -inf."""
    node_ids: dict[int, int] = {}
    terminal_nodes = []
    for word in filter(None, frequencies):
        node = -1
        for character in word:
            node = node_ids.setdefault(
                node << _CODE_POINT_BITS | ord(character), len(node_ids)
            )
        terminal_nodes.append(node)
    scores = np.full(len(node_ids), -np.inf)
    scores[terminal_nodes] = np.log(
        [frequency / total for word, frequency in frequencies.items() if word]
    )
    return WordTrie(pd.Index(list(node_ids), dtype="int64"), scores, -math.log(total))


def tokenize_texts(texts: list[str | None], trie: WordTrie) -> pa.Array:
    """Return each text's tokens in order, keeping Latin runs intact and segmenting Han runs into words.

    The segmentation maximizes the product of word probabilities, preferring the longer first word on a tie.
    Where no dictionary word starts, the character is treated as a single token with frequency 1.
    """
    texts = [text or "" for text in texts]
    batch_ids = np.cumsum([len(text) for text in texts]) // _MAX_BATCH_CHARS
    offsets = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    return pa.concat_arrays(
        [
            _tokenize_batch(texts[start:end], trie)
            for start, end in zip(offsets, offsets[1:])
        ]
    )


def _tokenize_batch(texts: list[str], trie: WordTrie) -> pa.Array:
    codes = np.frombuffer(" ".join([*texts, " "]).encode("utf-32-le"), "<i4")
    is_han = (codes >= FIRST_HAN) & (codes <= LAST_HAN)
    is_latin = ((codes >= ord("a")) & (codes <= ord("z"))) | (
        (codes >= ord("A")) & (codes <= ord("Z"))
    )
    starts = np.flatnonzero(
        _find_word_starts(_score_candidate_words(codes, is_han, trie), is_han)
        | (is_latin & ~np.roll(is_latin, 1))
    )

    token_bytes = codes[is_han | is_latin].tobytes().decode("utf-32-le").encode()
    byte_offsets = np.append(0, np.cumsum(3 * is_han + is_latin))
    token_offsets = np.append(byte_offsets[starts], len(token_bytes)).astype(np.int32)
    tokens = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(token_offsets), pa.py_buffer(token_bytes)
    )
    text_starts = np.cumsum([0, *[len(text) + 1 for text in texts]])
    return pa.ListArray.from_arrays(
        starts.searchsorted(text_starts).astype(np.int32), tokens
    )


def _score_candidate_words(
    codes: np.ndarray, is_han: np.ndarray, trie: WordTrie
) -> np.ndarray:
    """Return a matrix whose entry [k, i] is the score of the word of length k + 1 starting at position i."""
    rows, starts = [], np.flatnonzero(is_han)
    nodes = np.full(len(starts), -1)
    while len(starts) or not rows:
        next_positions = starts + len(rows)
        nodes = trie.edges.get_indexer(
            nodes << _CODE_POINT_BITS | codes[next_positions]
        )
        is_prefix = (nodes >= 0) & is_han[next_positions]
        starts = starts[is_prefix]
        nodes = nodes[is_prefix]
        rows.append(np.full(len(codes), -np.inf))
        rows[-1][starts] = trie.scores[nodes]
    scores = np.stack(rows)
    scores[0, np.isinf(scores.max(axis=0))] = trie.unknown_score
    return scores


def _find_word_starts(scores: np.ndarray, is_han: np.ndarray) -> np.ndarray:
    """Return a mask of the word starts in the highest-scoring segmentation, using dynamic programming.

    Boundaries that no candidate word crosses divide the text into independent segments, which are solved together.
    A backward pass computes the best scores, then a forward pass follows the chosen word lengths.
    """
    positions = np.arange(len(is_han))
    max_lengths = np.ones(len(is_han), int)
    for length, row in enumerate(scores[1:], 2):
        max_lengths[row > -np.inf] = length
    is_boundary = np.append(
        True, np.maximum.accumulate(positions + max_lengths) == positions + 1
    )

    best_scores = np.zeros(len(is_boundary))
    best_lengths = np.ones(len(is_boundary), int)
    idx = np.flatnonzero(is_boundary[1:] & is_han)
    suffix_length = 1
    while len(idx):
        lengths = np.arange(1, min(suffix_length, len(scores)) + 1)[:, None]
        path_scores = scores[lengths - 1, idx] + np.where(
            lengths < suffix_length, best_scores[idx + lengths], 0.0
        )
        best_scores[idx] = path_scores.max(axis=0)
        best_lengths[idx] = (
            lengths * (path_scores >= best_scores[idx] - _TIE_TOLERANCE)
        ).max(axis=0)
        idx = idx[~is_boundary[idx]] - 1
        suffix_length = suffix_length + 1

    is_start = np.zeros(len(is_han), bool)
    idx = np.flatnonzero(is_boundary[:-1] & is_han)
    while len(idx):
        is_start[idx] = True
        idx = idx + best_lengths[idx]
        idx = idx[~is_boundary[idx]]
    return is_start
