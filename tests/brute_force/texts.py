"""Pure-Python reference implementations of the text jobs, using exact fractions for word segmentation."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction

STOP_WORDS = set("及其 各自 所以 但却 其中 可以 通过 因而 由于 而且 如果".split())


def find_best_segmentation(
    text: str, lexicon: dict[str, int], total_freq: int
) -> tuple[Fraction, list[str]]:
    best_by_start = {len(text): (Fraction(1), [])}
    for start in reversed(range(len(text))):
        ends = [
            end
            for end in range(start + 1, min(len(text), start + 20) + 1)
            if text[start:end] in lexicon
        ]
        candidates = [
            (
                Fraction(lexicon.get(text[start:end], 1), total_freq)
                * best_by_start[end][0],
                end,
            )
            for end in ends or [start + 1]
        ]
        probability, end = max(candidates)
        best_by_start[start] = probability, [text[start:end], *best_by_start[end][1]]
    return best_by_start[0]


def tokenize(texts: Iterable[str | None], lexicon: dict[str, int]) -> list[list[str]]:
    total_freq = sum(lexicon.values())
    runs_by_doc = [re.findall("[a-zA-Z]+|[一-龥]+", text or "") for text in texts]
    return [
        [
            t
            for run in runs
            for t in (
                [run]
                if run.isascii()
                else find_best_segmentation(run, lexicon, total_freq)[1]
            )
        ]
        for runs in runs_by_doc
    ]


def apply_user_dictionary(
    lexicon: dict[str, int], lines: Iterable[str]
) -> tuple[dict[str, int], dict[str, str]]:
    """Return the lexicon merged with a user dictionary, and the user-defined tags."""
    entries, total_freq = {}, sum(lexicon.values())
    for line in lines:
        if match := re.fullmatch(r"([一-龥]+)( +\d+)?( +[a-z]+)?", line.strip()):
            entries[match[1]] = match[2], match[3]
    merged = dict(lexicon)
    for word, (freq, _) in entries.items():
        merged[word] = (
            int(freq)
            if freq
            else 1
            + math.floor(
                total_freq * find_best_segmentation(word, lexicon, total_freq)[0]
            )
        )
    return {w: freq for w, freq in merged.items() if freq}, {
        w: tag.strip() for w, (_, tag) in entries.items() if tag
    }


def tfidf(counts: dict[int, Counter]) -> dict[int, dict[str, float]]:
    """Return each document's L2-normalized TF-IDF weights, keyed by term."""
    terms_by_doc = {
        doc: Counter(word.lower() for word in words) for doc, words in counts.items()
    }
    doc_freq = Counter(
        term for term_freq in terms_by_doc.values() for term in term_freq
    )
    weights = {}
    for doc, term_freq in terms_by_doc.items():
        raw = {
            term: tf * (math.log((1 + len(counts)) / (1 + doc_freq[term])) + 1)
            for term, tf in term_freq.items()
        }
        norm = math.hypot(*raw.values())
        weights[doc] = {term: weight / norm for term, weight in raw.items()}
    return weights


def naive_bayes_scores(
    training: list[tuple[int, Counter]], counts: dict[int, Counter]
) -> dict[int, float]:
    word_counts = {1: Counter(), -1: Counter()}
    for label, words in training:
        word_counts[label].update(words)
    vocabulary = set(word_counts[1]) | set(word_counts[-1])
    class_counts = Counter(label for label, _ in training)
    totals = {
        label: word_counts[label].total() + len(vocabulary) for label in word_counts
    }

    def log_joint(label: int, words: Counter) -> float:
        return math.log(class_counts[label]) + sum(
            math.log((word_counts[label][w] + 1) / totals[label])
            for w in words
            if w in vocabulary
        )

    return {
        doc: (1 + math.tanh((log_joint(1, words) - log_joint(-1, words)) / 2)) / 2
        for doc, words in counts.items()
    }
