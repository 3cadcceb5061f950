"""Tests for language models against textbook reference implementations. All texts are synthetic."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_documents_df_with_ids,
    prose,
)
from tests.support import assert_same_rows
from tidyloom.llm.context_tree import log_kt_estimate
from tidyloom.llm.language_models import (
    compute_code_lengths,
    fit_context_tree,
    fit_word_frequencies,
)
from tidyloom.llm.queries import text_likelihoods
from tidyloom.llm.unit_scores import score_texts

TRAINING_TEXTS = [
    *[prose(Random(seed), 40) for seed in range(12)],
    "abcd" * 200,
    "é汉😀",
    "",
    None,
    "twice",
    "twice",
]
HELD_OUT_TEXTS = [prose(Random(99), 40), "ABCDabcdabce", "\x00\x7f~ж", "a"]


class SequentialContextTree:
    """Bit-by-bit reference for context-tree weighting. Each prediction is the ratio of two root probabilities."""

    def __init__(self, depth, texts):
        # Each node stores ((zero count, one count), log KT estimate, log product of children, log mixture).
        self.depth = depth
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))
        for text in texts:
            for decision in self.decisions(text):
                self.nodes.update(self.updated(*decision)[0])

    def decisions(self, text):
        data = b"\xff" * self.depth + (text or "").encode().lower() + b"\xff"
        for offset in range(self.depth, len(data)):
            bits = f"{data[offset]:08b}"
            yield from (
                (bits[:i], data[offset - self.depth : offset], int(bits[i]))
                for i in range(8)
            )

    def updated(self, prefix, context, bit):
        path, log_ratio = {}, 0.0
        for start in range(self.depth + 1):
            counts, log_kt, log_children, log_mixture = self.nodes[
                prefix, context[start:]
            ]
            log_kt = log_kt + math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            log_children = log_children + log_ratio
            log_ratio = (
                np.logaddexp(log_kt, log_children) - math.log(2) if start else log_kt
            ) - log_mixture
            path[prefix, context[start:]] = (
                (counts[0] + 1 - bit, counts[1] + bit),
                log_kt,
                log_children,
                log_mixture + log_ratio,
            )
        return path, log_ratio

    def log10_probability(self, text):
        return float(
            sum(self.updated(*decision)[1] for decision in self.decisions(text))
            / math.log(10)
        )


def reference_word_scores(training_texts, texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    freqs_per_text = [[counts[token] for token in tokenize(text)] for text in texts]
    scores = [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 0.1) / smoothed_total) for c in freqs),
        )
        for freqs in freqs_per_text
    ]
    return counts.total(), scores


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_code_lengths_match_sequential_reference(spark, depth):
    reference = SequentialContextTree(depth, TRAINING_TEXTS)
    expected = []
    for doc_id, text in enumerate(TRAINING_TEXTS + HELD_OUT_TEXTS):
        n_bytes = len((text or "").encode()) + 1
        log10_prob = reference.log10_probability(text)
        expected.append(
            (doc_id, n_bytes, log10_prob, -log10_prob / math.log10(2) / n_bytes)
        )
    tree = fit_context_tree(make_documents_df(spark, TRAINING_TEXTS), depth)
    assert_same_rows(
        compute_code_lengths(
            make_documents_df(spark, TRAINING_TEXTS + HELD_OUT_TEXTS), tree
        ),
        expected,
        1e-7,
    )


def test_next_byte_probabilities_sum_to_one(spark):
    contexts = [
        int.from_bytes(context, "little")
        for context in (b"abcd", b"zzcd", b"\x01\x02\x03\x04", b" the")
    ]
    ngrams_df = spark.range(256).select(
        "id", F.explode(F.lit(contexts)).alias("context")
    )
    scored_df = fit_context_tree(make_documents_df(spark, TRAINING_TEXTS)).rate(
        ngrams_df.selectExpr("(id << 32) + context AS unit"), 1024
    )
    totals_df = scored_df.groupBy(F.col("unit") % 2**32).agg(
        F.sum(F.pow(10, "log10_probability"))
    )
    assert_same_rows(totals_df, [(context, 1) for context in contexts])


def test_kt_estimate_is_accurate_for_large_counts():
    counts = np.array([(0, 0), (1, 0), (255, 256), (3, 10**6), (10**12, 10**11)])
    expected = [
        math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1)
        for a, b in counts
    ]
    assert log_kt_estimate(*counts.T) + math.log(math.pi) == pytest.approx(
        expected, rel=1e-9
    )


def test_handles_nulls_duplicates_and_long_texts(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "abcd"),
        (3, "abcd"),
        (None, "ABCD"),
        (4, "abcd" * 800_000 + "?"),
    ]
    result_df = compute_code_lengths(
        make_documents_df_with_ids(spark, rows),
        fit_context_tree(make_documents_df(spark, TRAINING_TEXTS)),
    )
    actual = collect_by_id(result_df)
    assert (
        result_df.count() == 6
        and actual[1][1:] == actual[2][1:]
        and actual[3][1:] == actual[None][1:]
    )
    assert (
        actual[1].n_bytes == 1
        and actual[4].n_bytes == 3_200_002
        and actual[4].bits_per_byte < 0.1
    )


def test_handles_empty_inputs(spark):
    empty_df = make_documents_df(spark, [])
    tree = fit_context_tree(empty_df)
    word_model = fit_word_frequencies(empty_df)
    assert (
        score_texts(empty_df, {"tree": tree, "words": word_model}).collect() == []
        and word_model.n_tokens == 0
    )
    assert_same_rows(
        compute_code_lengths(make_documents_df(spark, ["any text"]), tree).select(
            "bits_per_byte"
        ),
        [(8,)],
    )


def test_text_likelihoods_query_matches_word_scores_and_predicts_held_out_texts(
    spark, data_dir, raw
):
    docs_pdf = raw("documents")
    result_df = text_likelihoods(spark, data_dir)
    held_out_mask = docs_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    total_tokens, scores = reference_word_scores(
        docs_pdf.text[~held_out_mask], docs_pdf.text
    )
    expected = [
        (doc_id, is_held_out, n_tokens, n_known, total_tokens, log10_prob)
        for doc_id, is_held_out, (n_tokens, n_known, log10_prob) in zip(
            docs_pdf.doc_id, held_out_mask, scores
        )
    ]
    assert_same_rows(result_df.drop("score", "bits_per_byte"), expected)
    assert (
        1 < result_df.filter("held_out").agg(F.median("bits_per_byte")).first()[0] < 3
    )
