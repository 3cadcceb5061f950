"""Tests for tokenization, term weights, sentiment and document features on small synthetic texts."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import texts as plain
from tests.support import assert_same_rows, get_physical_plan, table
from tidyloom.functions.splitting import tokenize_texts, build_word_trie
from tidyloom.functions.text import clean_text
from tidyloom.operators import joins
from tidyloom.operators.text import components, segment, vectors, words
from tidyloom.operators.text.segment import tokenize
from tidyloom.operators.text.word_lists import stop_words
from tidyloom.operators.text.words import Language
from tidyloom.queries.tables import load
from tidyloom.runtime import materialize
from tidyloom.session import session_setting

LEXICON_ENTRIES = [
    ("数据", 500, "n"),
    ("处理", 400, "v"),
    ("数", 50, "m"),
    ("美好", 90, "a"),
    ("失败", 80, "v"),
    ("麻烦", 70, "n"),
]


@pytest.fixture
def lexicon(spark):
    return table(spark, "word string, freq long, pos string", LEXICON_ENTRIES)


def make_documents_df(spark, *bodies):
    return table(spark, "doc_id long, body string", enumerate(bodies))


def make_lines_df(spark, *texts):
    return table(spark, "line_id long, line_text string", enumerate(texts))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("甲乙丙", min_size=1, max_size=4), st.integers(1, 4), min_size=1
    ),
    st.text("甲乙丙丁", min_size=1),
)
def test_segmentation_is_optimal_and_prefers_longer_words_on_ties(word_freqs, text):
    total_freq = sum(word_freqs.values())
    expected = plain.find_best_segmentation(text, word_freqs, total_freq)[1]
    actual = tokenize_texts(
        [text, None, f"{text}Ab😀{text}"], build_word_trie(word_freqs, total_freq)
    )
    assert actual.to_pylist() == [expected, [], [*expected, "Ab", *expected]]


def test_clean_text_preserves_length_in_code_points(spark):
    assert (
        make_documents_df(spark, "Ａé😀a1数龦\n").select(clean_text("body")).first()[0]
        == "   a 数  "
    )


def test_long_text_is_tokenized_without_truncation(spark, lexicon):
    counts = words.word_counts(
        make_documents_df(spark, "数据处理" * 50_000 + "美好"), Language.load(lexicon)
    )
    assert_same_rows(counts, [(0, "数据", 50_000), (0, "处理", 50_000), (0, "美好", 1)])


def test_stop_words_load_from_file_or_fall_back_to_builtin_list(spark, tmp_path):
    assert stop_words(spark, str(tmp_path / "absent.txt")).count() == 41
    (tmp_path / "stop.txt").write_text("﻿The\r\n\n　a b\t\n的\n", "utf-8")
    assert_same_rows(
        stop_words(spark, str(tmp_path / "stop.txt")).filter("NOT is_builtin"),
        [("The", False), ("a b", False)],
    )


def test_count_vectors_include_empty_documents(spark, lexicon):
    docs = make_documents_df(spark, "数据 bb Zz bb", None)
    counts = words.word_counts(docs, Language.load(lexicon))
    actual = vectors.count_vectors(docs, counts, vectors.index_vocabulary(counts))
    assert_same_rows(actual, [(0, 3, [0, 1, 2], [1, 2, 1]), (1, 3, [], [])])


def test_text_substrings_are_never_broadcast(spark, monkeypatch):
    entries = spark.range(20_000).selectExpr(
        "if(id = 0, '数据', string(hash(id))) AS word", "id + 1 AS freq"
    )
    lexicon = materialize(entries)
    docs = materialize(make_documents_df(spark, "数据处理").coalesce(1))
    plans = []
    monkeypatch.setattr(segment, "MAX_BROADCAST_WORDS", 1)
    monkeypatch.setattr(
        joins,
        "materialize",
        lambda df, label: plans.append(get_physical_plan(df)) or materialize(df),
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "50k"):
        tokens = tokenize(docs, segment.Segmenter(lexicon))
        assert not any(
            "BuildLeft" in plan for plan in [*plans, get_physical_plan(tokens)]
        )
        assert_same_rows(tokens, [(0, 1, "数据"), (0, 2, "处"), (0, 3, "理")])
