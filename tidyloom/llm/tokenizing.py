"""Batch encoding of texts to token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# Size limit for each task's token id cache.
_MAX_CACHE_BYTES = 32 << 20
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
_SENTENCE_END = re.compile(r"""[.!?。！？…]["')\]]*$|\n""")


def _find_piece_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 byte offsets where byte-level pre-tokenisation always splits, regardless of context.

    Splits occur before whitespace that follows non-whitespace, between a single line feed and an ASCII letter, and
    between an ASCII letter and a comma or full stop.
    """
    padded = np.r_[np.zeros(3, np.uint8), data]
    prev1, prev2, prev3 = (padded[3 - lag : -lag] for lag in (1, 2, 3))
    # Non-ASCII whitespace starts with one of these lead bytes.
    after_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_letter = (padded | 0x20) - ord("a") < 26
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_line_start = (
        is_letter[3:] & (prev1 == ord("\n")) & (prev2 > 0x20) & (prev2 < 0x80)
    )
    return (
        (is_space & ~after_space) | (is_punctuation & is_letter[2:-1]) | is_line_start
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, padding or truncation.

    With a byte-level vocabulary, texts are split into pieces whose encoding is independent of context, and each
    distinct piece is encoded once, which is several times faster. Other vocabularies encode each text whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Imported lazily because only the packing operator needs this package.
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._merge = self._tokenizer.model.tokenize
        self._in_pieces = self._splits_like_bytes(json.loads(tokenizer_json))
        self._forget()
        # Disable parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def _forget(self) -> None:
        """Reset the cache, which stores sorted 64-bit piece hashes and their indices into an array of packed ids."""
        self._hashes, self._places = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._ids = pa.array([], pa.large_binary())

    @staticmethod
    def _splits_like_bytes(config: dict) -> bool:
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        return (
            is_byte_level
            and not pre_tokenizer["add_prefix_space"]
            and not config.get("normalizer")
            and not any(
                token["rstrip"]
                or token["single_word"]
                or re.search(r"[\s,.]", token["content"])
                for token in config["added_tokens"]
            )
        )

    def sentence_ends(self) -> np.ndarray:
        """Return a mask, indexed by token id, of the tokens that end a sentence or a line."""
        ids = [
            [token_id]
            for token_id in range(max(self._tokenizer.get_vocab().values()) + 1)
        ]
        return np.array(
            [
                bool(_SENTENCE_END.search(token))
                for token in self._tokenizer.decode_batch(ids)
            ]
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids and each text's end offset within them."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_ends = np.cumsum([len(text) for text in texts])
        is_boundary = np.r_[_find_piece_starts(data) & self._in_pieces, True]
        is_boundary[0] = is_boundary[text_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        dict_encoded = pieces.dictionary_encode()
        packed_ids = self._packed_ids(dict_encoded.dictionary.to_numpy(False))
        _, offsets, values = packed_ids.take(dict_encoded.indices).buffers()
        ends = (
            np.frombuffer(offsets, np.int64, len(boundaries))[
                np.searchsorted(boundaries, text_ends)
            ]
            // 4
        )
        return np.frombuffer(values, np.int32, ends[-1]), ends

    def _packed_ids(self, pieces: np.ndarray) -> pa.Array:
        """Return the packed 32-bit token ids for each of the distinct ``pieces``, encoding any cache misses."""
        if self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        hashes = np.fromiter(map(hash, pieces), np.int64, len(pieces))
        order = np.argsort(hashes)
        left, right = (
            np.searchsorted(self._hashes, hashes[order], side)
            for side in ("left", "right")
        )
        cache_misses = order[left == right]
        insert_positions = left[left == right]
        self._hashes = np.insert(self._hashes, insert_positions, hashes[cache_misses])
        self._places = np.insert(
            self._places,
            insert_positions,
            len(self._ids) + np.arange(len(cache_misses)),
        )
        new_ids = pa.array(
            list(map(self._encode_piece, pieces[cache_misses])), pa.large_binary()
        )
        # Use the system pool because Arrow's default allocator would retain the memory of every replaced array.
        self._ids = pa.concat_arrays([self._ids, new_ids], pa.system_memory_pool())
        return self._ids.take(
            self._places[np.searchsorted(self._hashes, hashes[order])][
                np.argsort(order)
            ]
        )

    def _encode_piece(self, piece: bytes) -> bytes:
        text = piece.decode(errors="replace")
        if self._in_pieces and _LATIN_WORD.fullmatch(text):
            # Skip pre-tokenisation: it would not split this word, and it dominates the runtime.
            ids = [
                token.id
                for token in self._merge(
                    codecs.charmap_decode(piece, "strict", _BYTE_SYMBOLS)[0]
                )
            ]
        else:
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        return array("i", ids).tobytes()
