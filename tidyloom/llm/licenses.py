"""Detect license texts and notices by patience alignment against templates.

Matching ignores case, punctuation and line breaks, so it tolerates comment markers and rewrapped lines. A text is
aligned with a template only if it contains all of the template's keywords, and only within a window around the rarest
one. This keeps the cost linear in text length and prevents false matches from words scattered across a long text.

A bare license name matches only as the value of a field such as "License:", or as an AND/OR operand in that value.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.columns import string_array
from tidyloom.llm.alignment import align
from tidyloom.llm.corpus import ColumnBatch, select_standard_columns, map_texts
from tidyloom.llm.license_templates import CATEGORIES, COMMON_LICENSES, LicenseTemplate
from tidyloom.llm.words import Words, lookup_hashes
from tidyloom.runtime import spread

_FINDING_SCHEMA = "struct<license_id: string, category: string, coverage: double, start: int, end: int>"
# The alignment window is padded on each side by this fraction of the template length plus this many words.
# The padding is always shorter than the template itself.
_SLACK_SHARE, _SLACK_WORDS = 0.25, 4
_LICENSE_FIELD = r"""(?i)licen[cs]e(?:-identifier)?["']?[ \t]*[:=]"""
_LICENSE_FIELD_PATTERN = re.compile(_LICENSE_FIELD)
_OPERAND_PREFIX_PATTERN = re.compile(
    rf"""{_LICENSE_FIELD}[ \t"'(]*+(?:[\w.+() -]+[ )](?:AND|OR)[ (]+)?\Z"""
)
_MAX_FIELD_LENGTH = 1000


class _Match(NamedTuple):
    """A template match. ``merit`` is aligned words minus missing words; ``first`` and ``last`` are word indices."""

    merit: int
    first: int
    last: int
    coverage: float
    template: LicenseTemplate


@dataclass(frozen=True)
class _HashedTemplate:
    template: LicenseTemplate
    words: list[int]
    keys: frozenset[int]

    @classmethod
    def of(cls, template: LicenseTemplate) -> _HashedTemplate:
        word_hashes, keyword_hashes = (
            Words.of([text]).hashes.tolist()
            for text in (template.text, template.key_words)
        )
        if (
            not keyword_hashes
            or not set(keyword_hashes) <= set(word_hashes)
            or template.category not in CATEGORIES
        ):
            raise ValueError(
                f"{template.license_id} needs key words from its text and a category of {CATEGORIES}."
            )
        return cls(template, word_hashes, frozenset(keyword_hashes))

    def matches(
        self,
        word_hashes: np.ndarray,
        keyword_positions: dict[int, list[int]],
        min_coverage: float,
    ) -> Iterator[_Match]:
        """Yield this template's matches in a text. ``keyword_positions`` maps each keyword hash to its word indices."""
        n_words = len(self.words)
        rarest_keyword = min(
            self.keys, key=lambda keyword: (len(keyword_positions[keyword]), keyword)
        )
        slack = min(int(n_words * _SLACK_SHARE) + _SLACK_WORDS, n_words - 1)
        template_counts = Counter(self.words)
        for position in keyword_positions[rarest_keyword]:
            expected_start = position - self.words.index(rarest_keyword)
            start = max(expected_start - slack, 0)
            window = word_hashes[start : expected_start + n_words + slack].tolist()
            if (template_counts & Counter(window)).total() / n_words < min_coverage:
                continue
            pairs = align(window, self.words)
            coverage = len(pairs) / n_words
            if (
                self.template.is_tight
                and pairs
                and pairs[-1][0] - pairs[0][0] >= n_words
            ):
                continue
            if coverage >= min_coverage and self.keys <= {
                window[index] for index, _ in pairs
            }:
                yield _Match(
                    2 * len(pairs) - n_words,
                    start + pairs[0][0],
                    start + pairs[-1][0],
                    coverage,
                    self.template,
                )


def _match_templates(
    templates: Sequence[_HashedTemplate],
    word_hashes: np.ndarray,
    keyword_positions: dict[int, list[int]],
    min_coverage: float,
) -> list[_Match]:
    candidates = [
        template for template in templates if template.keys <= keyword_positions.keys()
    ]
    return [
        match
        for template in candidates
        for match in template.matches(word_hashes, keyword_positions, min_coverage)
    ]


def _suppress_overlapping_matches(matches: list[_Match], n_words: int) -> list[_Match]:
    """Drop matches that are at least half covered by higher-ranked ones and return the rest in text order."""
    is_covered, selected = np.zeros(n_words, bool), []
    for match in sorted(
        matches, key=lambda m: (-m.merit, m.last - m.first, m.template.license_id)
    ):
        if is_covered[match.first : match.last + 1].mean() < 0.5:
            is_covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected, key=lambda m: m.first)


def _scan_licenses_batch(
    texts: list[str],
    templates: Sequence[_HashedTemplate],
    name_templates: Sequence[_HashedTemplate],
    min_coverage: float,
) -> ColumnBatch:
    words = Words.of(texts)
    keyword_hashes = np.array(
        sorted(
            {
                keyword
                for template in (*templates, *name_templates)
                for keyword in template.keys
            }
        ),
        np.uint64,
    )
    positions_by_row: dict[int, dict[int, list[int]]] = defaultdict(
        lambda: defaultdict(list)
    )
    batch_positions, _ = lookup_hashes(keyword_hashes, words.hashes)
    rows = words.rows[batch_positions]
    text_positions = batch_positions - words.first_words[rows]
    for row, keyword, position in zip(
        rows.tolist(), words.hashes[batch_positions].tolist(), text_positions.tolist()
    ):
        positions_by_row[row][keyword].append(position)
    findings: list[list[tuple]] = [[] for _ in texts]
    for row, keyword_positions in positions_by_row.items():
        span = slice(*words.first_words[row : row + 2])
        text, word_hashes = texts[row], words.hashes[span]
        matches = _match_templates(
            templates, word_hashes, keyword_positions, min_coverage
        )
        for match in (
            _match_templates(name_templates, word_hashes, keyword_positions, 1.0)
            if _LICENSE_FIELD_PATTERN.search(text)
            else ()
        ):
            start = int(words.starts[span][match.first] - words.first_codes[row])
            if _OPERAND_PREFIX_PATTERN.search(
                text, max(start - _MAX_FIELD_LENGTH, 0), start
            ):
                matches.append(match)
        for _, first, last, coverage, template in _suppress_overlapping_matches(
            matches, span.stop - span.start
        ):
            start, end = (
                np.array([words.starts[span][first], words.ends[span][last]])
                - words.first_codes[row]
            )
            findings[row].append(
                (template.license_id, template.category, coverage, start, end)
            )
    return {"findings": findings}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    *,
    min_coverage: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``license_id``, ``category``, ``coverage`` and ``findings``.

    A finding is a span that aligns with at least ``min_coverage`` of a template's words; its ``start`` and ``end``
    are code point offsets. The top-level license columns come from the most restrictive finding, even when "OR"
    offers a choice, with ties broken by highest coverage and then earliest position. They are null for texts with no
    findings, including null and empty texts. Each row is scanned independently.
    """
    hashed_templates = [_HashedTemplate.of(template) for template in templates]
    category_by_id = {template.license_id: template.category for template in templates}
    name_templates = [
        _HashedTemplate.of(LicenseTemplate(name, category, name, name, True))
        for name, category in category_by_id.items()
    ]
    texts_df = spread(select_standard_columns(docs, id_column, text_column))
    schema = f"findings array<{_FINDING_SCHEMA}>"
    findings_df = map_texts(
        texts_df,
        lambda texts: _scan_licenses_batch(
            texts, hashed_templates, name_templates, min_coverage
        ),
        schema,
        ["doc_id"],
    )

    def build_sort_key(finding: Column) -> Column:
        restrictiveness = F.array_position(
            string_array(CATEGORIES), finding["category"]
        )
        return F.struct(
            restrictiveness,
            finding["coverage"],
            -finding["start"],
            finding.alias("finding"),
        )

    resolved_df = findings_df.withColumn(
        "best", F.array_max(F.transform("findings", build_sort_key))["finding"]
    )
    return resolved_df.select(
        "doc_id", "best.license_id", "best.category", "best.coverage", "findings"
    )
