"""Conversion of texts to templates, where numbers, names, units and pronouns become typed placeholders (slots)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tidyloom.llm.words import (
    Words,
    combine_hashes,
    lookup_hashes,
    map_characters,
    hash_vocabulary,
)

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

# English vocabulary for each slot type, plus function words that are not names even when capitalised.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen half twice"""
_UNIT_NAMES = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre hectare
    milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year dollar cent euro rupee peso degree watt volt joule newton calorie"""
_UNIT_FORMS = """inch inches foot feet penny pennies pence yen yuan percent
    mm cm m km ft yd mi mg g kg oz lb lbs ml l sec min h hr hrs mph kph kw kwh usd eur gbp"""
_PRONOUNS = "he she they him her them his hers their theirs himself herself themselves"
_FUNCTION_WORDS = """a an the this that these those each every all some any no if when while after before then now there
    how what which who why where in on at by for from of to with without during and but or so as i we you it its
    is are was were has have had do does did can will find calculate compute solve suppose let given determine"""


@dataclass(frozen=True)
class SlotWords:
    """Case-insensitive word lists used to assign slot types for one language."""

    numbers: Sequence[str] = tuple(_NUMBER_WORDS.split())
    units: Sequence[str] = (
        *[name + suffix for name in _UNIT_NAMES.split() for suffix in ("", "s")],
        *_UNIT_FORMS.split(),
    )
    pronouns: Sequence[str] = tuple(_PRONOUNS.split())
    never_names: Sequence[str] = tuple(_FUNCTION_WORDS.split())

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of all vocabulary words and the token type of each."""
        words_by_kind = {
            NUMBER: self.numbers,
            UNIT: self.units,
            PRONOUN: self.pronouns,
            WORD: self.never_names,
        }
        hashes = [hash_vocabulary(words) for words in words_by_kind.values()]
        unique_hashes, first_indices = np.unique(
            np.concatenate(hashes), return_index=True
        )
        return (
            unique_hashes,
            np.repeat(list(words_by_kind), [len(part) for part in hashes])[
                first_indices
            ],
        )


@dataclass(frozen=True, eq=False)
class Tokens:
    """A batch of tokens as parallel arrays: source row, token type, text hash, and start and end code point offsets."""

    rows: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def canonical(self) -> np.ndarray:
        """Token hashes, normalised so that all slots of the same type share one value."""
        return np.where(self.kinds == WORD, self.values, self.kinds.astype(np.uint64))


def tokenize_literal(words: Words) -> Tokens:
    """Treat every word as a literal token. This catches duplicates whose changed casing breaks name detection."""
    return Tokens(
        words.rows,
        np.full(len(words.rows), WORD, np.int8),
        words.hashes,
        words.starts,
        words.ends,
    )


def tokenize_template(
    words: Words, vocab_hashes: np.ndarray, vocab_kinds: np.ndarray
) -> Tokens:
    """Return literal words and typed slots. The parts of "1,250.50", "twenty-one" or "Mary Ann" merge into one slot."""
    kinds = map_characters(
        words.codes[words.starts],
        lambda char: NUMBER if char.isdigit() else NAME * char.isupper(),
        np.int8,
    )
    positions, vocab_indices = lookup_hashes(vocab_hashes, words.hashes)
    kinds[positions] = vocab_kinds[vocab_indices]

    continuations = (
        np.flatnonzero(
            (kinds[1:] == kinds[:-1]) & ((kinds[1:] == NUMBER) | (kinds[1:] == NAME))
        )
        + 1
    )
    previous_ends = words.ends[continuations - 1]
    is_connector = map_characters(
        words.codes[previous_ends], lambda char: char in " -'.,:/"
    )
    continuations = continuations[
        is_connector & (words.starts[continuations] == previous_ends + 1)
    ]
    is_token_start = np.ones(len(kinds), bool)
    is_token_start[continuations] = False
    first_words = np.flatnonzero(is_token_start)
    values = words.hashes[first_words]
    ends = words.ends[first_words]
    token_indices = continuations - np.arange(1, len(continuations) + 1)
    np.add.at(
        values,
        token_indices,
        combine_hashes(
            words.hashes[continuations], continuations - first_words[token_indices]
        ),
    )
    np.maximum.at(ends, token_indices, words.ends[continuations])
    return Tokens(
        words.rows[first_words],
        kinds[first_words],
        values,
        words.starts[first_words],
        ends,
    )
