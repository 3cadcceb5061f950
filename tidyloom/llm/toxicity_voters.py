"""Labelling functions for toxicity: lexicons and regex patterns that each cast a noisy vote on a text."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.llm.corpus import ColumnBatch, map_texts
from tidyloom.llm.label_model import UNKNOWN
from tidyloom.llm.words import Words, combine_hashes, lookup_hashes, hash_vocabulary

# Seed word lists and patterns (in RE2 syntax) for English. Other languages are learned from labels.
LEXICONS = {
    "insults": """idiot idiots moron morons imbecile cretin dimwit halfwit nitwit fool fools jerk loser losers clown
        clowns freak creep dumbass jackass""".split(),
    "contempt": "stupid dumb pathetic worthless useless disgusting repulsive revolting ugly brainless vile".split(),
    "dehumanising": "scum scumbag trash garbage filth vermin parasite parasites subhuman savages degenerate".split(),
    "profanity": "fuck fucking fucker shit bullshit bitch bastard asshole dickhead prick wanker".split(),
}
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are)? (?:such |so |just )?(?:an? )?(?:idiot|moron|stupid|dumb|loser|fool)",
    "threat": r"(?i)\b(?:i(?:'ll| will|'m going to)|gonna) (?:kill|hurt|beat|destroy) you|\bkill yourself|\bgo die\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you|i hate you)\b",
    "disguised": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[1!]d[i1][o0]t|id[i1]0t|id1ot|m0r[o0]n|stup1d)",
}

_STEM_LENGTHS = (4, 5, 6)
# A mined term enters a lexicon if its fraction of toxic occurrences is both high and statistically significant.
# Each tier is (minimum toxic rate, minimum log-likelihood ratio).
_TIERS = {"likely": (0.5, 7), "precise": (0.7, 12), "proven": (0.5, 30)}
# Cap the occurrences counted per text so that a few long texts cannot dominate.
_MAX_USES = 4
# Minimum hit count, and minimum fraction of a text's words, for a lexicon's hits to count as dense.
_DENSE_HITS, _DENSE_SHARE = 2, 0.005

Lexicon = Mapping[int, np.ndarray]


def extract_terms(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (positions, hashes) for whole words, then for each prefix length. Prefixes approximate stems."""
    return [
        (np.arange(len(words.hashes)), words.hashes),
        *[words.stems(length) for length in _STEM_LENGTHS],
    ]


@dataclass(frozen=True, eq=False)
class Voters:
    """A set of labelling functions: two per lexicon (any hit and dense hits) and one per pattern.

    ``listed[label, key]`` is a bitmask of the lexicons that contain the term, for texts with that known label or
    ``UNKNOWN``. Labelled texts are matched against leave-one-out versions of the mined lexicons, so that their votes
    reflect performance on unseen texts.
    """

    lexicons: Sequence[str]
    keys: np.ndarray
    listed: np.ndarray
    patterns: Mapping[str, str]

    @classmethod
    def of(cls, lexicons: Mapping[str, Lexicon], patterns: Mapping[str, str]) -> Voters:
        """Build the voters from the patterns and each lexicon's term hashes per label."""
        keys = np.unique(
            np.concatenate(
                [hashes for lexicon in lexicons.values() for hashes in lexicon.values()]
            )
        )
        bitmasks = np.zeros((3, len(keys)), np.int64)
        for bit, lexicon in enumerate(lexicons.values()):
            for label, hashes in lexicon.items():
                bitmasks[label, np.searchsorted(keys, hashes)] |= 1 << bit
        return cls(list(lexicons), keys, bitmasks, dict(patterns))

    @property
    def names(self) -> list[str]:
        return [
            *[f"{name}{suffix}" for name in self.lexicons for suffix in ("", "_dense")],
            *self.patterns,
        ]

    def vote(
        self, texts: Sequence[str], labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a vote matrix with one row per text and one column per voter: 1 for toxic, otherwise 0."""
        words, votes = Words.of(texts), []
        labels = np.full(len(texts), UNKNOWN) if labels is None else labels
        bitmasks = np.zeros(len(words.hashes), np.int64)
        for positions, hashes in extract_terms(words):
            found, indexes = lookup_hashes(self.keys, hashes)
            bitmasks[positions[found]] |= self.listed[
                labels[words.rows[positions[found]]], indexes
            ]
        hit_positions = np.flatnonzero(bitmasks)
        for bit in range(len(self.lexicons)):
            hits = words.tally(hit_positions[(bitmasks[hit_positions] >> bit) & 1 == 1])
            votes += [
                hits > 0,
                hits >= np.maximum(_DENSE_HITS, _DENSE_SHARE * words.counts),
            ]
        text_array = pa.array(texts, pa.large_string())
        votes += [
            pc.match_substring_regex(text_array, regex).to_numpy(False)
            for regex in self.patterns.values()
        ]
        return np.stack(votes, axis=1).astype(np.int8)


def build_fixed_lexicons(lexicons: Mapping[str, Sequence[str]]) -> dict[str, Lexicon]:
    return {
        name: dict.fromkeys((0, 1, UNKNOWN), hash_vocabulary(words))
        for name, words in lexicons.items()
    }


def _count_terms(texts: list[str], labels: np.ndarray) -> ColumnBatch:
    """Compute the document frequency and occurrence count of each term in a batch, per label."""
    words, parts = Words.of(texts), []
    is_first = np.zeros(len(words.hashes), bool)
    is_first[
        np.unique(combine_hashes(words.rows, words.hashes), return_index=True)[1]
    ] = True
    for term_kind, (positions, hashes) in enumerate(extract_terms(words)):
        rows = words.rows[positions[is_first[positions]]]
        hashes = hashes[is_first[positions]]
        _, first_indexes, occurrences = np.unique(
            combine_hashes(rows, hashes), return_index=True, return_counts=True
        )
        keys, groups = np.unique(hashes[first_indexes], return_inverse=True)
        row_labels = labels[rows[first_indexes]]
        stat_weights = [
            (row_labels == label) * np.minimum(occurrences, cap)
            for label in (0, 1)
            for cap in (1, _MAX_USES)
        ]
        totals = [
            np.bincount(groups, weights, len(keys)).astype(np.int32)
            for weights in stat_weights
        ]
        parts.append((keys.view(np.int64), np.full(len(keys), term_kind > 0), *totals))
    return dict(
        zip(("term", "is_stem", *_TermStats._fields), map(np.concatenate, zip(*parts)))
    )


class _TermStats(NamedTuple):
    """Document and occurrence counts per term. Within a text, a stem counts once per distinct word with that prefix."""

    clean_texts: np.ndarray
    clean_uses: np.ndarray
    toxic_texts: np.ndarray
    toxic_uses: np.ndarray

    def without_one(self, label: int) -> _TermStats:
        """Return leave-one-out counts, with one average text of this label removed."""
        clean_texts = np.maximum(self.clean_texts - (label == 0), 0)
        toxic_texts = self.toxic_texts - (label == 1)
        clean_uses = self.clean_uses * clean_texts / np.maximum(self.clean_texts, 1)
        return _TermStats(
            clean_texts,
            clean_uses,
            toxic_texts,
            self.toxic_uses * toxic_texts / self.toxic_texts,
        )

    def is_telling(
        self, base_rate: float, min_rate: float, min_llr: float
    ) -> np.ndarray:
        total_uses = self.clean_uses + self.toxic_uses
        rate = np.clip(self.toxic_uses / np.maximum(total_uses, 1), 1e-9, 1 - 1e-9)
        llr = total_uses * (
            rate * np.log(rate / base_rate)
            + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
        )
        return (
            (self.toxic_texts > 1)
            & (rate >= max(min_rate, base_rate))
            & (llr >= min_llr)
        )


def mine_lexicons(labelled: DataFrame) -> dict[str, Lexicon]:
    """Mine word and stem lexicons associated with ``label`` 1, using counts over every labelled ``text``.

    Terms are filtered on the executors, and every term that meets a tier's thresholds becomes part of the model.
    """
    n_texts, n_toxic = labelled.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (n_toxic + 0.5) / (n_texts + 1)
    schema = ", ".join(
        ["term long, is_stem boolean", *[f"{name} int" for name in _TermStats._fields]]
    )

    def filter_significant_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_stats = _TermStats(
                *[batch[name].to_numpy() for name in _TermStats._fields]
            )
            leave_one_out_stats = map(batch_stats.without_one, (0, 1, UNKNOWN))
            masks = [
                stats.is_telling(base_rate, *tier)
                for stats in leave_one_out_stats
                for tier in _TIERS.values()
            ]
            yield batch.filter(np.any(masks, axis=0))

    counts = (
        map_texts(labelled, _count_terms, schema, using=["label"])
        .groupBy("term", "is_stem")
        .agg(*[F.sum(name).alias(name) for name in _TermStats._fields])
        .filter("toxic_texts > 1")
    )
    keys, is_stem, *totals = (
        values.to_numpy()
        for values in counts.mapInArrow(
            filter_significant_terms, counts.schema
        ).toArrow()
    )
    stats_by_label = {
        label: _TermStats(*totals).without_one(label) for label in (0, 1, UNKNOWN)
    }
    return {
        f"{tier_name}_{term_kind}": {
            label: keys[kind_mask & stats.is_telling(base_rate, *tier)].view(np.uint64)
            for label, stats in stats_by_label.items()
        }
        for tier_name, tier in _TIERS.items()
        for term_kind, kind_mask in (("words", ~is_stem), ("stems", is_stem))
    }
