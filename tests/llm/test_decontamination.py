"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from random import Random

import pytest

from tests.llm import plain_methods
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_documents_df_with_ids,
    prose,
    words,
)
from tests.support import assert_same_rows, table
from tidyloom.llm import decontamination
from tidyloom.llm.decontamination import LeakRules, drop_contaminated, find_leaks

QUESTION_TEMPLATE = "{} walks {} {} to the market and {} walks {} {} more. How far do {} and {} walk before {} rests?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 5, "miles", "Sue", 3, "miles", "Tom", "Sue", "he"
)
LONG_ITEM = words(Random(5), 60)


@pytest.fixture
def benchmark(spark):
    items = [
        ORIGINAL_QUESTION,
        " ".join(LONG_ITEM),
        "name the largest ocean",
        "yes",
        "",
        None,
    ]
    return table(
        spark, "item_id long, text string", [*enumerate(items), (0, ORIGINAL_QUESTION)]
    )


def test_questions_with_many_slots_have_full_coverage(spark):
    race_template = (
        "{} ran {} {}, {} ran {} {}, {} ran {} {}, {} ran {} {}. How far did they run"
    )
    sum_template = "add {0} to {0} and {0}"
    items = [
        race_template.format(
            "Tom", 5, "miles", "Sue", 3, "miles", "Ann", 4, "miles", "Bob", 9, "miles"
        ),
        sum_template.format(", ".join(map(str, range(15)))),
    ]
    variants = [
        race_template.format(
            "Al", 7, "km", "Bo", 2, "km", "Cy", 8, "km", "Di", 6, "km"
        ),
        sum_template.format(", ".join(map(str, range(50, 65)))),
    ]
    non_matches = [
        race_template.format(
            "Al", 7, "km", "Al", 2, "feet", "Al", 8, "yards", "Al", 6, "hours"
        ),
        variants[1].replace(" to ", " or "),
        ", ".join(map(str, range(100, 199))),
    ]
    texts = [f"see here: {passage}, it says" for passage in variants + non_matches]
    rows = collect_by_id(
        find_leaks(
            make_documents_df(spark, texts),
            table(spark, "item_id long, text string", enumerate(items)),
        )
    )
    for doc_id, variant in enumerate(variants):
        actual = [
            (leak.item_id, leak.coverage, texts[doc_id][leak.start : leak.end])
            for leak in rows[doc_id].leaks
        ]
        assert actual == [(doc_id, 1, variant)]
    assert not any(
        rows[doc_id].contaminated for doc_id in range(len(variants), len(texts))
    )


def test_variants_in_same_document_are_matched_separately(spark, benchmark):
    variants = [
        QUESTION_TEMPLATE.format(a, 1, "km", b, 2, "km", a, b, "he")
        for a, b in (("Al", "Bo"), ("Cy", "Di"))
    ]
    [row] = find_leaks(
        make_documents_df(spark, [" ".join(variants)]), benchmark
    ).collect()
    assert [(leak.start, leak.consistency) for leak in row.leaks] == [(0, 1)]


@pytest.mark.parametrize(
    "ending", ["", " ".join(LONG_ITEM)], ids=["whole item", "passage of a long item"]
)
def test_inconsistent_variant_does_not_mask_adjacent_leak(spark, ending):
    inconsistent = QUESTION_TEMPLATE.format(
        "Al", 7, "km", "Bo", 2, "feet", "Cy", "Di", "she"
    )
    leaked = QUESTION_TEMPLATE.format("Mo", 8, "km", "Li", 4, "km", "Mo", "Li", "she")
    texts = [
        " ".join(parts)
        for parts in (
            [inconsistent, leaked],
            [leaked, inconsistent],
            [inconsistent, inconsistent, leaked, inconsistent],
            [inconsistent] * 3,
        )
    ]
    benchmark_df = table(
        spark, "item_id long, text string", [(0, f"{ORIGINAL_QUESTION} {ending}")]
    )
    rows = collect_by_id(find_leaks(make_documents_df(spark, texts), benchmark_df))
    actual = [
        [(text[leak.start : leak.end], leak.consistency) for leak in rows[doc_id].leaks]
        for doc_id, text in enumerate(texts)
    ]
    assert actual == [[(leaked[:-1], 1)]] * 3 + [[]]


def test_common_phrase_counts_towards_leak_without_extra_candidate_pairs(
    spark, monkeypatch
):
    rng = Random(7)
    phrase = "pick the best answer to the question below"
    questions = [words(rng, 20) for _ in range(30)]
    items = [f"{phrase} {' '.join(question)}" for question in questions] + [
        f"{phrase} please"
    ]
    benchmark_df = table(spark, "item_id long, text string", enumerate(items))
    # Eight words from the phrase plus five from the question exactly meet the match threshold.
    prefixes = [questions[3][:5], questions[3][:4], *[words(rng, 9) for _ in range(20)]]
    docs_df = make_documents_df(
        spark, [f"{phrase} {' '.join(prefix)}" for prefix in prefixes]
    )
    original_align = decontamination._aligned_tokens
    pair_counts = []

    def count_pairs_and_align(matches_df):
        pair_counts.append(matches_df.select("doc_id", "item_id").distinct().count())
        return original_align(matches_df)

    monkeypatch.setattr(decontamination, "_aligned_tokens", count_pairs_and_align)
    rows = collect_by_id(find_leaks(docs_df, benchmark_df))
    assert [[leak.item_id for leak in rows[doc_id].leaks] for doc_id in range(3)] == [
        [3, 30],
        [30],
        [30],
    ]
    monkeypatch.setattr(decontamination, "MAX_RARE_USES", len(items))
    assert collect_by_id(find_leaks(docs_df, benchmark_df)) == rows
    assert pair_counts == [len(prefixes) + 2, len(prefixes) * len(items)]


def test_ignores_shared_instruction_but_flags_templated_questions(spark, monkeypatch):
    rng = Random(8)
    instruction = "read the passage below with care and then choose the one answer that fits it best"
    questions = [" ".join(words(rng, 4 + i % 20)) for i in range(200)]
    variants = [
        QUESTION_TEMPLATE.format(
            "Tom", 9 + i, "miles", "Sue", 3, "miles", "Tom", "Sue", "he"
        )
        for i in range(30)
    ]
    items = [*[f"{instruction} {question}" for question in questions], *variants]
    contaminated_texts = [
        items[0],
        f"{instruction} {questions[19][:53]}",
        questions[18],
    ]
    contaminated_texts.append(
        QUESTION_TEMPLATE.format("Al", 1, "km", "Bo", 2, "km", "Al", "Bo", "she")
    )
    clean_texts = [
        f"{instruction} {questions[i][:8]} {prose(rng, 20)}" for i in range(100)
    ]
    original_align = decontamination._aligned_tokens
    pair_counts = []

    def count_pairs_and_align(matches_df):
        pair_counts.append(matches_df.select("doc_id", "item_id").distinct().count())
        return original_align(matches_df)

    monkeypatch.setattr(decontamination, "_aligned_tokens", count_pairs_and_align)
    benchmark_df = table(spark, "item_id long, text string", enumerate(items))
    rows = collect_by_id(
        find_leaks(
            make_documents_df(spark, contaminated_texts + clean_texts), benchmark_df
        )
    )
    actual = [
        [leak.item_id for leak in rows[doc_id].leaks] for doc_id in range(len(rows))
    ]
    assert actual == [[0], [19], [18], list(range(200, 230)), *[[]] * 100]
    assert pair_counts == [3 + 30 + 100]


def test_handles_nulls_duplicates_and_long_texts(spark, benchmark):
    clean_rows = [(1, "clean"), (None, "clean"), (2, None), (3, ""), (3, "")]
    contaminated_rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (4, "word " * 300_000 + ORIGINAL_QUESTION),
    ]
    docs_df = make_documents_df_with_ids(spark, clean_rows + contaminated_rows)
    expected = [
        *[(doc_id, False) for doc_id, _ in clean_rows],
        *[(doc_id, True) for doc_id, _ in contaminated_rows],
    ]
    assert_same_rows(find_leaks(docs_df, benchmark).drop("leaks"), expected)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark),
        make_documents_df_with_ids(spark, clean_rows),
    )


def test_handles_empty_inputs(spark, benchmark):
    assert find_leaks(make_documents_df(spark, []), benchmark).collect() == []
    assert (
        not find_leaks(
            make_documents_df(spark, [ORIGINAL_QUESTION]), benchmark.limit(0)
        )
        .first()
        .contaminated
    )


def test_leaks_match_brute_force(spark):
    rng, rules = Random(21), LeakRules()
    slot_values = {
        "<name>": ["Tom", "Sue", "Mary Ann", "Li", "Omar"],
        "<number>": ["3", "12", "1,250.5", "twenty-one", "half"],
        "<unit>": ["km", "miles", "kg", "hours", "cents"],
        "<pronoun>": ["he", "she", "they", "him", "them"],
    }

    def make_template(length):
        tokens = [
            rng.choice([*slot_values]) if rng.random() < 0.35 else word
            for word in words(rng, length)
        ]
        return [(token, rng.randrange(3)) for token in tokens]

    def render_template(
        template, value_offset=0, slot_noise_rate=0.0, word_noise_rate=0.0
    ):
        def render_token(token, value_index):
            if token in slot_values:
                return slot_values[token][
                    (
                        rng.randrange(5)
                        if rng.random() < slot_noise_rate
                        else (value_index + value_offset) % 5
                    )
                ]
            return words(rng, 1)[0] if rng.random() < word_noise_rate else token

        return " ".join(render_token(*part) for part in template)

    templates = [make_template(length) for length in (5, 9, 14, 20, 26, 32, 40)]
    items = [render_template(template) for template in templates]
    texts = []
    for template in templates * 25:
        excerpt = template[rng.choice([0, 0, rng.randrange(len(template))]) :]
        passage = render_template(
            excerpt, rng.randrange(3), rng.choice([0, 0.3, 1]), rng.choice([0, 0.1])
        )
        texts.append(
            " ".join(
                [*words(rng, rng.randrange(6)), passage, *words(rng, rng.randrange(6))]
            )
        )
    expected = [
        (doc_id, item_id, *leak)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (leak := plain_methods.find_best_leak(item, text, rules))
    ]
    assert 50 < len(expected) < len(texts) - 25 and any(
        consistency < 1 for *_, consistency, _ in expected
    )
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        table(spark, "item_id long, text string", enumerate(items)),
    )
    assert_same_rows(
        leaks_df.selectExpr("doc_id", "inline(leaks)").drop("start", "end"), expected
    )
