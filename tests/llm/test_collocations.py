"""Tests for collocation mining against a brute-force reference implementation. All texts are synthetic."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns, words
from tests.support import assert_same_rows, table
from tidyloom.llm import pair_tiles, phrase_counts
from tidyloom.llm.collocations import (
    SCORE_SQL,
    PhraseRules,
    find_collocations,
    top_collocations_per_language,
)
from tidyloom.llm.queries import top_collocations


def make_corpus_df(spark, rows):
    docs_df = with_conflicting_columns(table(spark, "lang string, text string", rows))
    return docs_df.withColumns(
        dict.fromkeys(
            ["phrase", "a", "n", "ids", "word", "block", "rank"], F.lit("extra")
        )
    )


def reference_collocations(rows, rules=PhraseRules(), limit=None):
    counts_by_lang, result = defaultdict(Counter), []
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            tokens = re.findall(rb"[^\x20\x09]+", segment)
            for n in range(1, rules.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*[tokens[i:] for i in range(n)])
                )
    for lang, counts in counts_by_lang.items():
        n_tokens = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        scored = []
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= rules.min_count
        }
        subphrase_pairs = [
            (p[i:j], p)
            for p in candidates
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
        ]
        subsumed = {
            sub
            for sub, p in subphrase_pairs
            if sub != p and 100 * counts[p] >= rules.absorbed_percent * counts[sub]
        }
        for p in candidates - subsumed:
            score, k = min(
                (10**6 * counts[p] ** 2 // (counts[p[:k]] * counts[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append(
                (-score, -counts[p], b" ".join(p), counts[p[:k]], counts[p[k:]])
            )
        for rank, (score, count, phrase, *split_counts) in enumerate(
            sorted(scored)[:limit], 1
        ):
            result.append(
                (lang, rank, phrase.decode(), -count, *split_counts, n_tokens, -score)
            )
    return result


def make_synthetic_rows():
    rng = Random(2)
    vocabulary = [
        *words(rng, 700),
        "É",
        "é",
        "汉字",
        "😀",
        "￿",
        "a\xa0b",
        "The",
        "the",
        "x\x01",
    ]
    phrases = [" ".join(rng.sample(vocabulary, rng.randint(2, 5))) for _ in range(150)]

    def make_text():
        parts = [
            rng.choice(rng.choice([vocabulary, vocabulary[-9:], phrases]))
            for _ in range(60)
        ]
        return "".join(
            part + rng.choice([" "] * 12 + ["\t ", ". ", ",", "\r\n", "\v", "?!"])
            for part in parts
        )

    return [
        (rng.choice(["en", "en", "en", "", "und", None]), make_text())
        for _ in range(300)
    ]


@pytest.mark.parametrize(
    "dense_entries", [1, 300, 10**9], ids=["dense", "mixed", "sparse"]
)
def test_tiled_pair_counts_match_counter(monkeypatch, dense_entries):
    monkeypatch.setattr(pair_tiles, "DENSE_ENTRIES", dense_entries)
    rng = np.random.default_rng(0)
    (left, right), counts = rng.zipf(1.3, (2, 5000)) % 1500, rng.integers(
        1, 2**40, 5000
    )
    expected = Counter()
    for *pair, count in zip(left, right, counts):
        expected[tuple(pair)] += count
    pair_ids, totals = pair_tiles.count_pairs(left, right, counts)
    assert len(totals) == len(expected) and totals[pair_ids].tolist() == [
        expected[pair] for pair in zip(left, right)
    ]


@pytest.mark.parametrize(
    "rules",
    [PhraseRules(2, 3), PhraseRules(), PhraseRules(5, 4, 80)],
    ids=["2", "3", "5"],
)
def test_collocations_match_brute_force(spark, rules):
    rows = make_synthetic_rows()
    expected = [(lang, *rest) for lang, _, *rest in reference_collocations(rows, rules)]
    assert len(expected) > 200
    assert_same_rows(find_collocations(make_corpus_df(spark, rows), rules), expected)


def test_full_bucket_merges_duplicate_windows():
    windows = phrase_counts._merge_bucket_windows(
        [np.array([300, 301, i % 3, 2], "<u4").tobytes() for i in range(999)], 3, 10
    )
    assert len(windows.ids) < 15 and windows.counts.sum() == 1998


def test_handles_nulls_ties_and_long_texts(spark):
    rows = [
        (None, None),
        ("en", ""),
        ("en", " .,\n"),
        ("xx", "ha " * 1_200_000),
        *[("en", "b c. a d. A\tD")] * 10,
    ]
    rows += [("en", "é f, z f2, b c")] * 10
    assert_same_rows(
        top_collocations_per_language(
            find_collocations(make_corpus_df(spark, rows)), 3
        ),
        reference_collocations(rows, limit=3),
    )


@pytest.mark.parametrize("rows", [[], [("en", None)]], ids=["no_rows", "no_words"])
def test_empty_corpus_has_no_collocations(spark, rows):
    assert (
        top_collocations_per_language(
            find_collocations(make_corpus_df(spark, rows), language_column=None), 5
        ).collect()
        == []
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15, 10**15, 10**15 + 1),
        (3 * 10**14 + 1, 9 * 10**14 + 7, 4 * 10**14),
        (10**15,) * 3,
    ]
    scores_df = table(spark, "a long, l long, r long", counts).selectExpr(SCORE_SQL)
    assert_same_rows(
        scores_df,
        [(10**6 * count * count // (left * right),) for count, left, right in counts],
    )


def test_top_collocations_query_matches_brute_force(spark, data_dir, raw):
    rows = raw("documents")[["lang", "text"]].itertuples(index=False)
    assert_same_rows(
        top_collocations(spark, data_dir), reference_collocations(rows, limit=2000)
    )
