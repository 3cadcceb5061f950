"""Tests for the toxicity and quality classifiers. All toxic and low-quality texts are synthetic."""

from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from tests.llm import plain_methods
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_documents_df_with_ids,
    prose,
    words,
)
from tests.support import table
from tidyloom.llm import linear
from tidyloom.llm.label_model import (
    ABSTAIN,
    UNKNOWN,
    fit_label_model,
    encode_vote_patterns,
)
from tidyloom.llm.linear import Features, fit_scorer
from tidyloom.llm.optimise import minimise
from tidyloom.llm.quality import fit_quality, score_quality
from tidyloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tidyloom.llm.words import Words

ENGLISH_TOXIC_WORDS = ["idiot", "stupid", "scum", "moron", "pathetic"]
FOREIGN_TOXIC_WORDS = [
    f"xqwy{suffix}" for suffix in ("ak", "ob", "ul", "ez", "im", "ar")
]
LOW_QUALITY_TRANSFORMS = [
    lambda text: " | ".join(word for word in text.split() if len(word) > 3),
    lambda text: " ".join(f"{word}###" for word in text.split()),
    lambda text: " ".join(f"{word.upper()}!!" for word in text.split()),
    lambda text: " ".join(word for word in text.split()[:6] for _ in range(15)),
]


def make_votes_df(spark, votes):
    return table(
        spark,
        "pattern long, label int",
        [(code, UNKNOWN) for code in encode_vote_patterns(votes).tolist()],
    )


def make_noisy_votes(accuracies, seed):
    rng = np.random.default_rng(seed)
    labels = rng.random(20_000) < 0.2
    return labels, (
        labels[:, None] ^ (rng.random((len(labels), len(accuracies))) > accuracies)
    ).astype(int)


def make_toxic_text(rng, vocabulary):
    tokens = [*prose(rng, 80).split(), *rng.choices(vocabulary, k=3)]
    return " ".join(rng.sample(tokens, len(tokens)))


def test_minimise_solves_least_squares():
    matrix = np.random.default_rng(0).normal(size=(30, 8))
    target = np.arange(30.0)
    solution = minimise(
        lambda x: (
            ((matrix @ x - target) ** 2).sum(),
            2 * matrix.T @ (matrix @ x - target),
        ),
        8,
        100,
    )
    assert solution == pytest.approx(np.linalg.lstsq(matrix, target)[0], abs=1e-3)


def test_label_model_recovers_accuracies_without_labels(spark):
    accuracies = [0.95, 0.85, 0.8, 0.7, 0.5]
    _, votes = make_noisy_votes(accuracies, 1)
    votes[np.random.default_rng(2).random(votes.shape) < 0.2] = ABSTAIN
    model = fit_label_model(
        make_votes_df(spark, votes), "abcde", rare_label=1, correlated=False
    )
    assert [model.prior, *model.accuracies.values()] == pytest.approx(
        [0.2, *accuracies], abs=0.02
    )


def test_correlated_labelling_functions_do_not_dominate(spark):
    labels, votes = make_noisy_votes([0.92, 0.9, 0.88, 0.65], 3)
    votes = votes[:, [0, 1, 2, 3, 3, 3, 3]]
    independent, correlated = (
        fit_label_model(make_votes_df(spark, votes), "abcdefg", 1, correlated=flag)
        for flag in (False, True)
    )
    assert np.mean((independent.posterior(votes) > 0.5) == labels) < 0.7
    assert np.mean((correlated.posterior(votes) > 0.5) == labels) > 0.96
    assert correlated.accuracies["d"] == pytest.approx(0.65, abs=0.02)
    assert {pair for pair, value in correlated.correlations.items() if value > 0.9} == {
        ("d", name) for name in "efg"
    }


@pytest.fixture(scope="module")
def forum():
    """Return (text, is_toxic) pairs, including 40 duplicates of a toxic text that contains rare but harmless words."""
    rng = Random(8)
    rare_words = " ".join(words(Random(9), 5))
    posts = [
        (
            make_toxic_text(
                rng, rng.choice([ENGLISH_TOXIC_WORDS, FOREIGN_TOXIC_WORDS])
            ),
            True,
        )
        for _ in range(160)
    ]
    posts += [(prose(rng, 80), False) for _ in range(1000)] + [
        (f"{make_toxic_text(rng, FOREIGN_TOXIC_WORDS)} {rare_words}", True)
    ] * 40
    return [*rng.sample(posts, len(posts)), (f"{prose(rng, 80)} {rare_words}", False)]


@pytest.fixture(scope="module")
def toxicity(spark, forum):
    label_rows = [
        (doc_id, int(is_toxic)) for doc_id, (_, is_toxic) in enumerate(forum[:600])
    ]
    labels_df = table(
        spark,
        "doc_id long, toxic int",
        [*label_rows, *label_rows[:9], (700, None), (None, 1)],
    )
    return fit_toxicity(
        make_documents_df(spark, [text for text, _ in forum]), labels_df
    )


def test_toxicity_learns_unknown_language_from_labels(spark, forum, toxicity):
    rows = collect_by_id(
        score_toxicity(make_documents_df(spark, [text for text, _ in forum]), toxicity)
    )
    assert [rows[doc_id].toxic for doc_id in range(600, len(forum))] == [
        is_toxic for _, is_toxic in forum[600:]
    ]


def test_toxicity_learns_from_lexicons_without_labels(spark, forum):
    docs_df = make_documents_df(spark, [text for text, _ in forum])
    rows = collect_by_id(score_toxicity(docs_df, fit_toxicity(docs_df)))
    has_english_toxic_word = [
        any(word in text.split() for word in ENGLISH_TOXIC_WORDS) for text, _ in forum
    ]
    assert (
        np.mean(
            [
                rows[doc_id].toxic == expected
                for doc_id, expected in enumerate(has_english_toxic_word)
            ]
        )
        > 0.98
    )


def test_toxicity_learns_every_word_in_large_lexicon(spark):
    rng = Random(18)
    insults = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(400)]
    toxic_texts = [
        f"{prose(rng, 10)} {word}"
        for i, word in enumerate(insults)
        for _ in range(10 + i % 5)
    ]
    docs_df = make_documents_df(
        spark, [*toxic_texts, *[prose(rng, 10) for _ in range(3 * len(toxic_texts))]]
    )
    model = fit_toxicity(
        docs_df, lexicons=dict.fromkeys(["insults", "slurs", "profanity"], insults)
    )
    held_out_texts = [f"{prose(rng, 10)} {word}" for word in [*insults, *[""] * 100]]
    rows = collect_by_id(
        score_toxicity(make_documents_df(spark, held_out_texts), model)
    )
    assert [rows[doc_id].toxic for doc_id in range(len(held_out_texts))] == [
        True
    ] * len(insults) + [False] * 100


def test_toxicity_handles_nulls_duplicates_and_long_texts(spark, toxicity):
    long_text = prose(Random(10), 100_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "hello"),
        (3, "hello"),
        (None, "hello"),
        (4, long_text),
    ]
    toxic_rows = [
        (3, "stupid idiot scum"),
        (None, "stupid idiot scum"),
        (5, f"{long_text} {' '.join(ENGLISH_TOXIC_WORDS * 4)}"),
    ]
    filtered_df = drop_toxic(
        make_documents_df_with_ids(spark, clean_rows + toxic_rows), toxicity
    )
    assert (
        filtered_df.collect() == make_documents_df_with_ids(spark, clean_rows).collect()
    )


@pytest.fixture(scope="module")
def quality(spark):
    rng = Random(11)
    texts = [prose(rng, rng.randint(10, 200)) for _ in range(1200)]
    return fit_quality(
        make_documents_df(
            spark,
            [
                LOW_QUALITY_TRANSFORMS[i % 4](text) if i < 200 else text
                for i, text in enumerate(texts)
            ],
        )
    )


def test_quality_learns_every_low_quality_pattern_without_labels(spark, quality):
    clean_texts = [prose(Random(seed), 40 + seed) for seed in range(40)]
    rows = collect_by_id(
        score_quality(
            make_documents_df(
                spark,
                [
                    *clean_texts,
                    *[
                        transform(text)
                        for transform in LOW_QUALITY_TRANSFORMS
                        for text in clean_texts
                    ],
                ],
            ),
            quality,
        )
    )
    assert [rows[doc_id].kept for doc_id in range(200)] == [True] * 40 + [False] * 160
    assert (
        quality.label_model.accuracies["plain_gap_share"]
        > quality.label_model.accuracies["words"]
    )


def test_quality_handles_nulls_duplicates_and_long_texts(spark, quality):
    text = prose(Random(12), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, text),
        (4, text),
        (None, text[:999] + LOW_QUALITY_TRANSFORMS[1](text)),
    ]
    scored = sorted(
        score_quality(make_documents_df_with_ids(spark, rows), quality).collect(),
        key=lambda row: row.doc_id or 9,
    )
    assert [row.kept for row in scored] == [False, False, False, True, True, False]
    assert scored[0].score == 0 and scored[3] == scored[4]


def test_clean_corpus_retains_all_documents(spark):
    docs_df = make_documents_df(
        spark, [prose(Random(seed), 10 + seed) for seed in range(150)]
    )
    assert all(
        row.kept for row in score_quality(docs_df, fit_quality(docs_df)).collect()
    )
    assert drop_toxic(docs_df, fit_toxicity(docs_df)).count() == 150


@pytest.mark.parametrize("texts", [[], [None, "", None]], ids=["no_rows", "no_words"])
def test_models_fit_on_empty_corpus(spark, texts):
    docs_df = make_documents_df(spark, texts)
    labels_df = table(spark, "doc_id long, toxic int", [(0, 0)])
    assert [
        row.toxic
        for row in score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)).collect()
    ] == [False] * len(texts)
    assert [
        row.score for row in score_quality(docs_df, fit_quality(docs_df)).collect()
    ] == [0] * len(texts)


def test_posteriors_match_per_document_reference(spark):
    rng = np.random.default_rng(25)
    labels = rng.random((400, 1)) < 0.25
    votes = np.where(
        rng.random((400, 5)) < 0.2, ABSTAIN, labels ^ (rng.random((400, 5)) < 0.12)
    )
    model = fit_label_model(
        make_votes_df(spark, votes), list("abcde"), rare_label=1, correlated=False
    )
    majority_labels = (
        ((votes == 1).sum(axis=1) > (votes == 0).sum(axis=1)).astype(float).tolist()
    )
    expected = plain_methods.expectation_maximisation(
        votes.tolist(), majority_labels, steps=100
    )
    assert model.posterior(votes) == pytest.approx(expected, abs=1e-5)

    correlated_votes = np.c_[votes, votes[:, 0]]
    model = fit_label_model(
        make_votes_df(spark, correlated_votes),
        list("abcdef"),
        rare_label=1,
        correlated=True,
    )
    assert model.correlations["a", "f"] == pytest.approx(1)
    assert model.posterior(correlated_votes) == pytest.approx(
        [plain_methods.compute_posterior(model, row) for row in correlated_votes]
    )
    assert np.abs(model.posterior(correlated_votes) - expected).mean() < 0.02


@pytest.mark.parametrize(
    "max_cells", [linear.MAX_GATHERED_CELLS, 0], ids=["gathered", "on_executors"]
)
def test_hashed_feature_scores_match_dense_logistic_regression(
    spark, monkeypatch, max_cells
):
    monkeypatch.setattr(linear, "MAX_GATHERED_CELLS", max_cells)

    def extract_unigram_features(texts):
        tokens = Words.of(texts)
        return Features([(tokens.rows, tokens.hashes)], np.ones(len(texts)))

    rng = Random(26)
    vocabulary = words(rng, 60)
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 25))) for _ in range(500)
    ]
    keyword_counts = np.array(
        [sum(word in vocabulary[:5] for word in text.split()) for text in texts]
    )
    targets = 1 / (
        1 + np.exp(2 - 1.5 * keyword_counts + [rng.gauss(0, 1) for _ in texts])
    )
    training_df = table(
        spark, "text string, target double", zip(texts, targets.tolist())
    )
    scorer = fit_scorer(training_df, extract_unigram_features, None, penalty=0.5)
    assert 5 <= len(scorer.buckets) < 60
    assert scorer.probabilities(texts) == pytest.approx(
        plain_methods.logistic_regression_scores(texts, targets, 0.5), abs=1e-3
    )
