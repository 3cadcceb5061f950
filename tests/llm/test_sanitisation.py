"""All addresses, numbers and names in these tests are synthetic."""

import math
import re
from random import Random

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_documents_df_with_ids,
    words,
)
from tests.support import assert_same_rows, get_physical_plan
from tidyloom.llm import sanitisation
from tidyloom.llm.sanitisation import (
    PII_PATTERNS,
    SanitisationPolicy,
    phrases,
    generalise_by_prefix,
    sanitise,
    generalise_by_taxonomy,
)

EDGE_CASE_TEXTS = [
    "😀 ann@example.org, then 10.0.0.255 and 10.0.0.256 or 000255.1.1.1",
    "a@b.c_d@e.f a@b a@@b.c x@y.z@w.v",
    "4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 4111111111111111",
    "+1 (555) 010-0199, +12 345, +4111111111111111 and +378282246310005",
    "4111111111111111@example.org 1.2.3.4.5.6.7.8 " + "9" * 400 + ".1.1.1",
    "",
    None,
]
BACKGROUND_TEXTS = [
    f"the weather report number {number} mentions a clinic in zanzara near quito"
    for number in range(60)
]
PATIENT_TEXTS = [
    "write to ann@example.org about the Zanzibar clinic and xylitol",
    "ANN@example.org left zanzibar with xylitol",
    "the zanzibar report on xylitol is with ann@example.org",
]


def test_pii_detection_matches_reference_regexes(spark):
    rng = Random(1)
    fragments = [
        "4111111111111111",
        "1.2.3.4",
        "a@b.c",
        "+1 555 010 0199",
        *"ab19 .-+@()é😀\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=30)) for _ in range(300)],
    ]
    result = sanitise(
        make_documents_df(spark, texts), SanitisationPolicy(min_support=1000)
    )
    actual = {
        doc_id: [span[:3] for span in row.spans]
        for doc_id, row in collect_by_id(result).items()
    }
    assert actual == {
        doc_id: brute_force.identifiers(text) for doc_id, text in enumerate(texts)
    }
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_quasi_identifiers_are_generalised_or_removed(spark):
    rows = collect_by_id(
        sanitise(
            make_documents_df(
                spark,
                [
                    *PATIENT_TEXTS,
                    *BACKGROUND_TEXTS,
                    "bob@example.org went to Ouagadougou",
                ],
            )
        )
    )
    assert rows[0].text == "write to [EMAIL] about the zan* clinic and [REMOVED]"
    assert [span.kind for span in rows[0].spans] == ["email", "generalised", "removed"]
    assert [rows[doc_id].text for doc_id in range(3, 63)] == BACKGROUND_TEXTS
    assert rows[63].text == "[EMAIL] went to Ouagadougou"


@pytest.mark.parametrize(("alpha", "treated"), [(1.0, False), (1.5, True)])
def test_alpha_controls_disclosure_threshold(spark, alpha, treated):
    # Half of the documents containing the term mention the entity, so the term discloses 77% of its information content.
    texts = [*PATIENT_TEXTS, *["holiday in zanzibar"] * 3, *BACKGROUND_TEXTS]
    policy = SanitisationPolicy(
        alpha=alpha,
        generalisations=[
            generalise_by_taxonomy({"zanzibar": "island", "quito": "island"})
        ],
        everywhere=True,
    )
    assert collect_by_id(sanitise(make_documents_df(spark, texts), policy))[3].text == (
        "holiday in [island]" if treated else texts[3]
    )


def reference_sanitise(texts, alpha, min_support):
    """Sanitise texts of lower-case words and e-mail addresses, computing term-entity disclosure by brute force."""

    def get_forms(term):
        return [term, *[term[:size] + "*" for size in (3, 1) if len(term) >= 2 * size]]

    term_sets = [
        {form for term in re.findall("[a-z]+", text) for form in get_forms(term)}
        | {*text.split()}
        for text in texts
    ]

    def discloses_entity(form, entity):
        matching_texts = [
            text for text, terms in zip(texts, term_sets) if {form, entity} <= terms
        ]
        p_entity, p_form = (
            sum(term in terms for terms in term_sets) / len(texts)
            for term in (entity, form)
        )
        pmi = math.log(len(matching_texts) / len(texts) / (p_entity * p_form))
        return len(set(matching_texts)) >= min_support and pmi >= max(
            -math.log(p_entity) / alpha - 1e-9, 1e-9
        )

    def sanitise_word(word, entities):
        safe_forms = (
            form
            for form in get_forms(word)
            if not any(discloses_entity(form, entity) for entity in entities)
        )
        return "[EMAIL]" if "@" in word else next(safe_forms, "[REMOVED]")

    return [
        " ".join(
            sanitise_word(word, re.findall(r"\S+@\S+", text)) for word in text.split()
        )
        for text in texts
    ]


@pytest.mark.parametrize(("alpha", "min_support"), [(1.1, 1), (1.6, 2), (2.5, 3)])
def test_sanitisation_matches_brute_force(spark, monkeypatch, alpha, min_support):
    monkeypatch.setattr(sanitisation, "ENTITIES_PER_BLOCK", 2)
    rng = Random(2)
    terms_by_entity = {f"{name}@example.org": words(rng, 3) for name in words(rng, 25)}
    common_words = words(rng, 60)

    def make_text(n_entities):
        entities = rng.sample(list(terms_by_entity), n_entities)
        return " ".join(
            [
                *entities,
                *[rng.choice(terms_by_entity[entity]) for entity in entities],
                *rng.sample(common_words, 4),
            ]
        )

    texts = [
        make_text(n_entities) for n_entities in [20, 12, *rng.choices([0, 1, 2], k=120)]
    ]
    texts += texts[:9]
    expected = reference_sanitise(texts, alpha, min_support)
    assert sum("*" in text for text in expected) > 10
    result = sanitise(
        make_documents_df(spark, texts),
        SanitisationPolicy(alpha=alpha, min_support=min_support),
    )
    assert_same_rows(result.drop("spans"), enumerate(expected))


def test_long_list_of_recurring_addresses_avoids_quadratic_pairs(spark, monkeypatch):
    lines = [f"u{i}@example.org named{i}" for i in range(20_000)]
    original_co_occurrences = sanitisation._co_occurrences
    pair_counts = []

    def spy_co_occurrences(*args):
        pair_counts.append((pairs_df := original_co_occurrences(*args)).count())
        return pairs_df

    monkeypatch.setattr(sanitisation, "_co_occurrences", spy_co_occurrences)
    [row] = (
        sanitise(make_documents_df(spark, [" ".join(lines), *lines]))
        .where("doc_id = 0")
        .collect()
    )
    assert row.text == " ".join(["[EMAIL] nam*"] * len(lines)) and pair_counts[
        0
    ] < 5 * len(lines)


def test_named_entities_can_be_protected(spark):
    texts = [
        "Has Kuru and takes ozempix",
        "kuru, hence ozempix",
        "kurukulla is no diagnosis",
        *BACKGROUND_TEXTS,
        "oh",
    ]
    policy = SanitisationPolicy(
        [*PII_PATTERNS, phrases("diagnosis", ["kuru"])],
        alpha=1,
        generalisations=[generalise_by_prefix(1)],
    )
    rows = collect_by_id(sanitise(make_documents_df(spark, texts), policy))
    assert [rows[doc_id].text for doc_id in range(3)] == [
        "Has [DIAGNOSIS] and takes o*",
        "[DIAGNOSIS], hence o*",
        texts[2],
    ]


def test_handles_duplicates_nulls_and_very_long_texts(spark):
    long_text = (
        "é 10.0.0.1 " * 30_000 + "a" * 300_000 + " @ " + "1 " * 100_000 + "x a@b.c"
    )
    rows = [
        (1, "a@b.c x"),
        (1, "a@b.c x"),
        (1, "other"),
        (None, "to c@d.e"),
        (2, None),
        (3, long_text),
    ]
    sanitised = long_text.replace("10.0.0.1", "[IP]").replace(
        "x a@b.c", "[REMOVED] [EMAIL]"
    )
    expected = [
        *[(1, "[EMAIL] [REMOVED]")] * 2,
        (1, "other"),
        (None, "to [EMAIL]"),
        (2, ""),
        (3, sanitised),
    ]
    assert_same_rows(
        sanitise(make_documents_df_with_ids(spark, rows)).drop("spans"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents_df(spark, [])).collect() == []
