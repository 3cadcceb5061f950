import textwrap
from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_documents_df_with_ids,
    prose,
    words,
)
from tests.support import assert_same_rows
from tidyloom.llm.alignment import align, longest_increasing_subsequence
from tidyloom.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from tidyloom.llm.licenses import scan_licenses

MIT = COMMON_LICENSES[0].text


def longest_common_length(left, right):
    lengths = [0] * (len(right) + 1)
    for left_token in left:
        prev_lengths = lengths[:]
        for i, right_token in enumerate(right):
            lengths[i + 1] = (
                prev_lengths[i] + 1
                if left_token == right_token
                else max(prev_lengths[i + 1], lengths[i])
            )
    return lengths[-1]


@given(st.permutations(range(8)))
def test_patience_sorting_finds_longest_increasing_subsequence(values):
    max_length = max(
        size
        for size in range(9)
        for subseq in combinations(values, size)
        if list(subseq) == sorted(subseq)
    )
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert len(actual) == max_length and actual == sorted(actual)


@given(
    st.lists(st.integers(0, 6), max_size=30), st.lists(st.integers(0, 6), max_size=30)
)
def test_alignment_is_maximal_common_subsequence(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    for (i, j), (next_i, next_j) in pairwise(
        [(-1, -1), *pairs, (len(text), len(template))]
    ):
        assert i < next_i and j < next_j
        assert not set(text[i + 1 : next_i]) & set(template[j + 1 : next_j])


@given(
    st.lists(st.integers(0, 40), unique=True), st.lists(st.integers(0, 40), unique=True)
)
def test_alignment_is_optimal_for_unique_tokens(text, template):
    assert len(align(text, template)) == longest_common_length(text, template)


def test_distinguishes_each_template_from_similar_licenses(spark):
    rng = Random(3)
    comments = [
        textwrap.indent(textwrap.fill(template.text.upper(), 50), " * ")
        for template in COMMON_LICENSES
    ]
    texts = [f"{prose(rng, 99)}\n{comment}\n{prose(rng, 99)}" for comment in comments]
    rows = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    actual = [
        [(finding.license_id, finding.coverage) for finding in rows[doc_id].findings]
        for doc_id in range(len(comments))
    ]
    assert actual == [[(template.license_id, 1.0)] for template in COMMON_LICENSES]


def test_edits_reduce_coverage_and_scattered_words_do_not_match(spark):
    rng, tokens = Random(4), MIT.split()
    texts = [
        " ".join(
            "changed" if i % 12 == 11 else token for i, token in enumerate(tokens)
        ),
        " ".join(tokens[: len(tokens) // 2]),
        " ".join(rng.sample(tokens, len(tokens))),
        " ".join(f"{token} {prose(rng, 10)}" for token in tokens),
        "Released under the Acme License. Licensed under the Apache License, Version 1.0. Wir kommen mit.",
    ]
    rows = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    assert rows[0].license_id == "MIT" and 0.88 < rows[0].coverage < 0.95
    assert [rows[doc_id].findings for doc_id in range(1, 5)] == [[]] * 4


def test_most_restrictive_license_takes_precedence(spark):
    text = "😀 All rights reserved. Released under the MIT License. Photos licensed under CC BY-NC 4.0."
    [row] = scan_licenses(make_documents_df(spark, [text])).collect()
    assert (row.license_id, row.category) == ("CC-BY-NC-4.0", "restricted")
    passages = [text[finding.start : finding.end] for finding in row.findings]
    assert passages == [
        "All rights reserved",
        "Released under the MIT License",
        "licensed under CC BY-NC 4.0",
    ]


def test_detects_spdx_tags_and_license_titles(spark):
    cases = {
        "// SPDX-License-Identifier: LGPL-2.1-or-later\nint main() {}": "LGPL-2.1",
        "# SPDX-License-Identifier: CC-BY-NC-SA-4.0": "CC-BY-NC-SA-4.0",
        "# SPDX-License-Identifier: Acme-2.0": None,
        "      GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991": "GPL-2.0",
        "      Apache License\n   Version 2.0, January 2004": "Apache-2.0",
    }
    assert_same_rows(
        scan_licenses(make_documents_df(spark, cases)).select("doc_id", "license_id"),
        enumerate(cases.values()),
    )


def test_parses_all_license_expression_operands_and_breaks_ties_by_position(spark):
    cases = {
        "SPDX-License-Identifier: Apache-2.0 AND GPL-3.0-only": (
            "GPL-3.0",
            ["Apache-2.0", "GPL-3.0"],
        ),
        "# SPDX-License-Identifier: (MIT OR ISC) AND (Acme-1 OR MPL-2.0)": (
            "MPL-2.0",
            ["MIT", "ISC", "MPL-2.0"],
        ),
        "😀 License: CC BY-NC 4.0": ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"]),
        '{"license": "Zlib OR MIT"}': ("Zlib", ["Zlib", "MIT"]),
        "License: see below.\nHarvard and MIT license it from ISC.": (None, []),
    }
    result_df = scan_licenses(make_documents_df(spark, cases)).select(
        "doc_id", "license_id", "findings.license_id"
    )
    assert [tuple(row[1:]) for row in sorted(result_df.collect())] == list(
        cases.values()
    )


def test_handles_nulls_duplicates_and_long_texts(spark):
    rows = [
        (1, MIT),
        (1, MIT),
        (None, "All rights reserved. " * 2000),
        (2, None),
        (3, ""),
        (4, "the " * 300_000 + MIT),
    ]
    result_df = scan_licenses(make_documents_df_with_ids(spark, rows)).selectExpr(
        "doc_id", "license_id", "size(findings)"
    )
    expected = [
        (1, "MIT", 1),
        (1, "MIT", 1),
        (None, "All-Rights-Reserved", 2000),
        (2, None, 0),
        (3, None, 0),
    ]
    assert_same_rows(result_df, [*expected, (4, "MIT", 1)])
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_rejects_keywords_missing_from_template(spark):
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(
            make_documents_df(spark, []),
            [LicenseTemplate("Own", "permissive", "use it freely", "gladly")],
        )


def test_findings_match_longest_common_subsequence_reference(spark):
    # Synthetic licenses with repeated words. Each text embeds a copy with word deletions, substitutions and insertions.
    rng, licenses, texts = Random(22), [], []
    for size in (20, 40, 80):
        tokens = [
            rng.choice(["the", "of"]) if i % 4 == 3 else word
            for i, word in enumerate(words(rng, size))
        ]
        licenses.append(tokens)
        for edit_rate in (0, 0.1, 0.2, 0.3, 0.4) * 8:
            edits = [
                rng.choice([[], words(rng, 1), [word, *words(rng, 1)]])
                for word in tokens
            ]
            edited_parts = [
                edit if rng.random() < edit_rate else [word]
                for word, edit in zip(tokens, edits)
            ]
            texts.append(
                [
                    *words(rng, 30),
                    *[word for part in edited_parts for word in part],
                    *words(rng, 30),
                ]
            )
    expected = [
        (doc_id, f"Made-Up-{i}", coverage)
        for doc_id, text in enumerate(texts)
        for i, tokens in enumerate(licenses)
        if tokens[8] in text
        and (coverage := longest_common_length(text, tokens) / len(tokens)) >= 0.8
    ]
    assert 40 < len(expected) < len(texts) - 20
    templates = [
        LicenseTemplate(f"Made-Up-{i}", "copyleft", " ".join(tokens), tokens[8])
        for i, tokens in enumerate(licenses)
    ]
    findings_df = scan_licenses(
        make_documents_df(spark, map(" ".join, texts)), templates
    ).selectExpr("doc_id", "inline(findings)")
    assert_same_rows(findings_df.select("doc_id", "license_id", "coverage"), expected)


def test_breaks_restrictiveness_ties_by_coverage_then_position(spark):
    # Two synthetic licenses.
    first = words(Random(23), 20)
    second = words(Random(24), 20)
    licenses = {"First": first, "Second": second}
    templates = [
        LicenseTemplate(name, "copyleft", " ".join(tokens), tokens[0])
        for name, tokens in licenses.items()
    ]
    texts = map(" ".join, [first + second, second + first, first[:-1] + second])
    result_df = scan_licenses(make_documents_df(spark, texts), templates).select(
        "doc_id", "license_id"
    )
    assert_same_rows(result_df, [(0, "First"), (1, "Second"), (2, "Second")])
