"""Column expressions that find, sort and replace text spans in time roughly linear in the text length.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code points, and ``end`` is exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending copies the array and substring scans from the start, so both work in blocks to limit the cost.
_BLOCK_VALUES = 128
_BLOCK_CHARACTERS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return zero followed by the running result of an associative ``combine`` over non-negative integer ``values``."""

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_BLOCK_VALUES)
        )
        return F.transform(starts, lambda start: F.slice(items, start, _BLOCK_VALUES))

    def scan_blocks(blocks: Column) -> Column:
        prefixes = scan(
            F.transform(
                blocks,
                lambda block: F.aggregate(
                    block, F.lit(0), lambda acc, x: combine(acc, x)
                ),
            ),
            zero,
        )
        block_scans = F.zip_with(
            blocks,
            prefixes,
            lambda block, prefix: F.slice(scan(block, prefix), 2, _BLOCK_VALUES),
        )
        return F.concat(F.array(zero), F.flatten(F.array_compact(block_scans)))

    zero = F.lit(0)
    return let(let(values, split_into_blocks), scan_blocks)


def matches(text: Column, regex: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for each leftmost non-overlapping match.

    ``regex`` must never produce an empty match.
    """

    def locate_matches(values: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            return F.transform(
                values, lambda value, index: build_span(value, ends[index + 1])
            )

        def build_span(value: Column, end: Column) -> Column:
            return F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            )

        gaps = F.slice(F.split(text, regex), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.when(
            F.size(values) > 0, let(prefix_scan(lengths, operator.add), build_spans)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(regex), 0), locate_matches)


@dataclass(frozen=True)
class SpanPattern:
    """A pattern for one kind of span. Matches that fail ``accept`` are dropped, and their text is not rescanned.

    ``marker`` is a substring of every match, used as a prefilter so that most texts skip the regex search.
    ``canonical`` normalises different representations of a value to the same string.
    """

    kind: str
    regex: str
    marker: str = ""
    accept: Callable[[Column], Column] = F.isnotnull
    canonical: Callable[[Column], Column] = F.lower

    def find(self, text: Column) -> Column:
        """Return the matching spans in ``text``, each with its ``value``."""
        accepted = F.filter(
            matches(text, self.regex), lambda match: self.accept(match["value"])
        )
        kind = F.lit(self.kind).alias("kind")
        spans = F.transform(
            accepted,
            lambda match: F.struct(
                kind, *select_fields(match, "start", "end", "value")
            ),
        )
        return F.when(text.contains(self.marker), spans).otherwise(F.array())


def select_fields(struct: Column, *names: str) -> list[Column]:
    return [struct[name].alias(name) for name in names]


def find_spans(text: Column, patterns: Sequence[SpanPattern]) -> Column:
    """Return the spans matched by each pattern in one array. Spans of different kinds may overlap."""
    return F.concat(*[pattern.find(text) for pattern in patterns])


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable."""
    keyed_spans = F.transform(
        spans,
        lambda span, index: F.struct(
            *select_fields(span, "start"), index.alias("at"), span.alias("span")
        ),
    )
    return F.sort_array(keyed_spans)["span"]


def compute_running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each sorted span, followed by the overall maximum."""
    return prefix_scan(spans["end"], F.greatest)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace sorted spans in ``text``. Overlapping spans are merged and use the first span's replacement."""

    def rewrite(sorted_spans: Column, blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            block_indices = F.sequence(
                *[(offset / _BLOCK_CHARACTERS).cast("int") for offset in (start, end)]
            )
            block_text = F.array_join(
                F.transform(block_indices, lambda index: F.get(blocks, index)), ""
            )
            return F.substring(block_text, start % _BLOCK_CHARACTERS + 1, end - start)

        def build_segment(span: Column, max_end: Column) -> Column:
            tail = F.when(span.isNull(), slice_text(max_end, F.length(text)))
            return tail.when(
                span["start"] >= max_end,
                F.concat(slice_text(max_end, span["start"]), replacement(span)),
            )

        return F.array_join(
            F.zip_with(
                sorted_spans, compute_running_max_ends(sorted_spans), build_segment
            ),
            "",
        )

    def rewrite_if_needed(sorted_spans: Column) -> Column:
        blocks = F.regexp_extract_all(
            text, F.lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}+"), 0
        )
        return F.when(
            F.size(sorted_spans) > 0,
            let(blocks, lambda bound_blocks: rewrite(sorted_spans, bound_blocks)),
        ).otherwise(text)

    return let(spans, rewrite_if_needed)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", *select_fields(span, "kind", "start", "end")),
        ),
        ",",
    )
