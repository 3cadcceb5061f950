"""Byte-level word tokenization for batches of UTF-8 texts, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ASCII_WHITESPACE = b" \t\n\v\f\r"


class ByteWords(NamedTuple):
    """A tokenized batch of texts.

    Attributes:
        data: bytes of the concatenated texts.
        starts: byte offset of each word in ``data``.
        words: words of all texts, in order.
        bounds: index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    words: pa.Array
    bounds: np.ndarray


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    lookup = np.zeros(256, bool)
    lookup[list(byte_set)] = True
    return lookup[data]


def split_words(texts: Sequence[bytes], separators: bytes = b"") -> ByteWords:
    """Split texts on ASCII whitespace and ``separators``, lowercasing ASCII letters and preserving all other bytes.

    A line feed is appended to each text in the concatenated buffer.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
    is_word_byte = ~is_in_byte_set(data, ASCII_WHITESPACE + separators)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2]
    offsets = np.r_[0, np.cumsum(boundaries[1::2] - boundaries[::2])]
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, *map(pa.py_buffer, (offsets, data[is_word_byte]))],
    )
    return ByteWords(
        data,
        starts,
        words,
        starts.searchsorted(np.cumsum([0, *[len(text) + 1 for text in texts]])),
    )
