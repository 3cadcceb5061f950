"""Detect benchmark contamination in a corpus, including items whose numbers, names or units have been changed.

1. Canonicalise items and documents into templates and split them into sliding token windows. A window that is
   mostly slots is extended with surrounding tokens until it has enough fixed (non-slot) words, then hashed.
2. Join windows on their hashes. A Bloom filter built from the benchmark drops nearly all corpus windows first, so
   only likely matches are shuffled. Boilerplate common to many items is joined only for documents that share
   another window with the item, which does not reduce recall.
3. Group matching windows into occurrences of the item. Align each occurrence's tokens to compute its coverage.
4. Check slot consistency. Each item value must map to a single document value, and distinct names must stay
   distinct. Otherwise the document only shares phrasing with the item.
5. Require some item-specific tokens to match. An instruction shared by many questions does not leak any of them.

The same steps run on literal tokens, and the best qualifying occurrence from either tokenisation is reported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyloom.llm.corpus import (
    ROW_KEY,
    ColumnBatch,
    left_join_narrow,
    select_standard_columns,
    pack_keyed_rows,
    build_list_array,
    map_texts,
    inner_join_narrow,
)
from tidyloom.llm.templates import (
    NAME,
    NUMBER,
    UNIT,
    WORD,
    SlotWords,
    Tokens,
    tokenize_literal,
    tokenize_template,
)
from tidyloom.llm.words import Words, combine_hashes, hash_ngrams, hash_token_ranges
from tidyloom.operators.joins import null_safe_join, lookup
from tidyloom.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    spread,
)

# The Bloom filter takes between 512 KB and 32 MB. Exceeding its capacity only raises the false positive rate.
_MIN_FILTER_BITS = 1 << 22
_MAX_FILTER_BITS = 1 << 28
_BITS_PER_WINDOW = 64
_PROBE_SHIFTS = (0, 32)
_WINDOW_SCHEMA = """templated boolean, window long, at int, tokens int, start int, end int,
    kinds array<tinyint>, values array<long>"""
_WINDOW_KEY = ["templated", "window"]
_ITEM_KEY = ["item_id", "item_hash", "templated"]
_MATCH_KEY = [*ROW_KEY, *_ITEM_KEY]
# Windows more frequent than this in the benchmark may be boilerplate. Affects the query plan, never the result.
MAX_RARE_USES = 16


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    A document must match ``min_coverage`` of the item's tokens, or ``min_passage`` tokens of a longer item, and at
    least ``min_consistency`` of the matched slots must be consistent. Items shorter than ``window`` must match in full.
    A matching run of tokens counts in full, regardless of slot density, if it contains ``min_words`` fixed words.
    Items with fewer fixed words only match verbatim, and items with fewer words in total never match.

    A passage is shared if it appears in more than ``max_sharing`` templates; items that differ only in their slots
    count as one template. Outside shared passages, a leak must match ``min_own`` tokens or ``min_coverage`` of the
    item-specific tokens. Items with fewer than ``min_words`` item-specific tokens are evaluated as a whole instead.
    """

    window: int = 6
    min_words: int = 3
    min_coverage: float = 0.6
    min_passage: int = 13
    min_consistency: float = 0.8
    slot_words: SlotWords = SlotWords()
    max_sharing: int = 16
    min_own: int = 5

    def suffices(self, n_tokens: Column, coverage: Column) -> Column:
        return (coverage >= self.min_coverage) | (n_tokens >= self.min_passage)


def _hash_informative_windows(
    tokens: Tokens, row_offsets: np.ndarray, size: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window positions and hashes that match if and only if they lie in a shared run with enough fixed words.

    A window with too few fixed words gets one hash for each way of extending it to the nearest ones on either side.
    """
    canonical = tokens.canonical
    is_fixed = tokens.kinds == WORD
    positions, hashes = hash_ngrams(canonical, tokens.rows, size)
    n_fixed_before = np.r_[0, np.cumsum(is_fixed)]
    is_informative = (
        n_fixed_before[positions + size] - n_fixed_before[positions] >= min_words
    )
    if is_informative.all():
        return positions, hashes
    fixed_positions = np.flatnonzero(is_fixed)
    sparse_positions = positions[~is_informative]
    window_starts, rows = np.repeat(sparse_positions, min_words + 1), np.repeat(
        tokens.rows[sparse_positions], min_words + 1
    )
    word_starts = (
        n_fixed_before[sparse_positions, None] - np.arange(min_words + 1)
    ).ravel()
    word_stops = word_starts + min_words
    in_bounds = (word_starts >= n_fixed_before[row_offsets[rows]]) & (
        word_stops <= n_fixed_before[row_offsets[rows + 1]]
    )
    window_starts, word_starts, word_stops = (
        arr[in_bounds & (word_stops >= n_fixed_before[window_starts + size])]
        for arr in (window_starts, word_starts, word_stops)
    )
    starts = np.minimum(window_starts, fixed_positions[word_starts])
    stops = np.maximum(window_starts + size, fixed_positions[word_stops - 1] + 1)
    extended_hashes = combine_hashes(
        hash_token_ranges(canonical, starts, stops), window_starts - starts, seed=size
    )
    return (
        np.r_[positions[is_informative], window_starts],
        np.r_[hashes[is_informative], extended_hashes],
    )


def _extract_windows(
    texts: list[str],
    rules: LeakRules,
    slot_word_hashes: tuple[np.ndarray, np.ndarray],
    sizes: Sequence[int],
    hash_filter: Callable[[np.ndarray], np.ndarray] | None,
) -> ColumnBatch:
    """Extract literal and templated windows that pass ``hash_filter`` or, without one, are sized to fit their text."""
    words, batches = Words.of(texts), []
    for templated, tokens in enumerate(
        (tokenize_literal(words), tokenize_template(words, *slot_word_hashes))
    ):
        row_offsets = np.searchsorted(tokens.rows, np.arange(len(texts) + 1))
        token_counts = np.diff(row_offsets)
        for size in sizes:
            positions, hashes = _hash_informative_windows(
                tokens, row_offsets, size, rules.min_words
            )
            selected = (
                hash_filter(hashes)
                if hash_filter
                else np.minimum(token_counts, rules.window)[tokens.rows[positions]]
                == size
            )
            token_indices = positions[selected, None] + np.arange(size)
            hashes = hashes[selected]
            rows = tokens.rows[token_indices[:, 0]]
            batches.append(
                {
                    "row": rows,
                    "size": np.full(len(rows), size),
                    "templated": np.full(len(rows), bool(templated)),
                    "window": hashes.view(np.int64),
                    "at": token_indices[:, 0] - row_offsets[rows],
                    "tokens": token_counts[rows],
                    "start": tokens.starts[token_indices[:, 0]]
                    - words.first_codes[rows],
                    "end": tokens.ends[token_indices[:, -1]] - words.first_codes[rows],
                    "kinds": tokens.kinds[token_indices].ravel(),
                    "values": tokens.values[token_indices].ravel().view(np.int64),
                }
            )
    columns = {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }
    offsets = np.r_[0, np.cumsum(columns.pop("size"))]
    return columns | {
        name: build_list_array(columns[name], offsets) for name in ("kinds", "values")
    }


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    n_bits = min(
        max(1 << (n_windows * _BITS_PER_WINDOW).bit_length(), _MIN_FILTER_BITS),
        _MAX_FILTER_BITS,
    )
    probes = F.array(
        *[
            F.shiftrightunsigned("window", shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
    )
    nonzero_cells = (
        windows.select(F.explode(probes).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    positions = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bits = ((hashes >> shift) & (8 * len(bloom) - 1)).view(np.int64)
        hits = np.flatnonzero(
            (bloom.take(bits >> 3) >> (bits.astype(np.uint8) & 7)) & 1
        )
        positions, hashes = positions[hits], hashes[hits]
    return positions


def _item_positions() -> Column:
    return F.sequence("item_at", F.col("item_at") + F.size("item_values") - 1)


def _find_shared_passages(
    item_windows: DataFrame, rules: LeakRules
) -> DataFrame | None:
    """Return ``shared_places`` and the item-specific token count ``n_own`` for items with both, or None if there are none."""
    template_hash = F.bit_xor(
        F.when(F.col("templated"), F.xxhash64("item_at", "window"))
    )
    with_template = item_windows.withColumn(
        "template", template_hash.over(Window.partitionBy("item_id", "item_hash"))
    )
    template_counts = with_template.groupBy(*_WINDOW_KEY).agg(
        F.count_distinct(F.coalesce("template", "item_hash")).alias("templates")
    )
    windows, n_windows = materialize_with_count(
        template_counts.filter(F.col("templates") > rules.max_sharing), "shared_windows"
    )
    if not n_windows:
        return None
    shared_positions = F.array_distinct(
        F.flatten(F.collect_list(_item_positions()))
    ).alias("shared_places")
    items = (
        inner_join_narrow(item_windows, windows, _WINDOW_KEY)
        .groupBy(*_ITEM_KEY, "item_tokens")
        .agg(shared_positions)
    )
    passages = items.selectExpr(
        *_ITEM_KEY, "shared_places", "item_tokens - size(shared_places) AS n_own"
    )
    return materialize(
        passages.filter(F.col("n_own") >= rules.min_words), "shared_passages"
    )


def _find_boilerplate_windows(
    common_windows: DataFrame, passages: DataFrame | None, rules: LeakRules
) -> DataFrame:
    """Return the subset of each item's common windows that cannot form a leak even when combined.

    These are the windows inside its shared passages or, if it has none, its most frequent windows (by ``uses``)
    whose combined coverage stays below the leak thresholds.
    """
    if passages is not None:
        with_passages = lookup(common_windows, passages, _ITEM_KEY)
        frequent_windows = _find_boilerplate_windows(
            with_passages.filter("n_own IS NULL").select(*common_windows.columns),
            None,
            rules,
        )
        passage_windows = with_passages.filter(
            F.array_size(F.array_except(_item_positions(), "shared_places")) == 0
        )
        return frequent_windows.union(passage_windows.select(*frequent_windows.columns))
    by_frequency = Window.partitionBy(*_ITEM_KEY).orderBy(
        F.desc("uses"), "item_at", "window"
    )
    return (
        common_windows.withColumn("rank", F.row_number().over(by_frequency))
        .filter(F.col("rank") < rules.min_passage)
        .withColumn(
            "covered",
            F.size(
                F.array_distinct(
                    F.flatten(F.collect_list(_item_positions()).over(by_frequency))
                )
            ),
        )
        .filter(
            ~rules.suffices(F.col("covered"), F.col("covered") / F.col("item_tokens"))
        )
        .drop("uses", "rank", "covered")
    )


def _join_windows(
    found: DataFrame,
    item_windows: DataFrame,
    passages: DataFrame | None,
    rules: LeakRules,
) -> DataFrame:
    """Join document and item windows on their hashes, skipping document-item pairs that share only boilerplate."""
    window_counts = item_windows.groupBy(*_WINDOW_KEY).agg(F.count("*").alias("uses"))
    common_windows, n_common = materialize_with_count(
        window_counts.filter(F.col("uses") > MAX_RARE_USES), "common_windows"
    )
    if not n_common:
        return inner_join_narrow(found, item_windows, _WINDOW_KEY)
    found = materialize(found, "found_windows")
    boilerplate = materialize(
        _find_boilerplate_windows(
            inner_join_narrow(item_windows, common_windows, _WINDOW_KEY),
            passages,
            rules,
        ),
        "stock_windows",
    )
    join_keys = [*_ITEM_KEY, "item_at", "window"]
    informative_matches = inner_join_narrow(
        found,
        null_safe_join(
            item_windows, boilerplate.select(*join_keys), join_keys, "left_anti"
        ),
        _WINDOW_KEY,
    )
    boilerplate_candidates = inner_join_narrow(
        informative_matches.select(*_MATCH_KEY).distinct(), boilerplate, _ITEM_KEY
    )
    return informative_matches.unionByName(
        null_safe_join(found, boilerplate_candidates, [*ROW_KEY, *_WINDOW_KEY])
    )


def _find_candidate_windows(
    rows: DataFrame, items: DataFrame, rules: LeakRules
) -> tuple[DataFrame, DataFrame]:
    """Return the document windows that pass the Bloom filter, and all benchmark item windows."""
    slot_word_hashes = rules.slot_words.hashed()
    all_sizes = range(rules.min_words, rules.window + 1)
    item_windows, metrics = materialize_with_metrics(
        map_texts(
            items.distinct(),
            lambda texts: _extract_windows(
                texts, rules, slot_word_hashes, all_sizes, None
            ),
            _WINDOW_SCHEMA,
            ROW_KEY,
        ),
        "item_windows",
        F.count("window").alias("windows"),
        F.collect_set(F.size("kinds")).alias("sizes"),
    )
    sizes = sorted(metrics["sizes"]) or [rules.window]
    bloom = rows.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, metrics["windows"])
    )

    def extract_candidates(texts: list[str]) -> ColumnBatch:
        return _extract_windows(
            texts,
            rules,
            slot_word_hashes,
            sizes,
            lambda hashes: _probe_bloom_filter(bloom.value, hashes),
        )

    renamed_item_windows = item_windows.selectExpr(
        "templated",
        "window",
        "doc_id AS item_id",
        "text_hash AS item_hash",
        "at AS item_at",
        "tokens AS item_tokens",
        "values AS item_values",
    )
    # Deduplicate here, before each document's windows are shuffled to a single task.
    return (
        map_texts(spread(rows), extract_candidates, _WINDOW_SCHEMA, ROW_KEY).distinct(),
        renamed_item_windows,
    )


def _find_contiguous_runs(shared: DataFrame) -> DataFrame:
    """Find contiguous runs of item windows, ``first`` to ``last``, that are offset by ``shift`` tokens in a document."""
    by_match = Window.partitionBy(*_MATCH_KEY)
    positions = F.sequence("item_at", F.col("item_at") + F.size("kinds") - 1)
    token_fields = {"kind": "kinds", "original": "item_values", "found": "values"}
    tokens = F.arrays_zip(
        positions.alias("place"),
        *[F.col(source).alias(name) for name, source in token_fields.items()],
    )
    return (
        shared.withColumn("shift", F.col("at") - F.col("item_at"))
        .withColumn(
            "run",
            F.col("item_at")
            - F.dense_rank().over(by_match.orderBy("shift", "item_at")),
        )
        .groupBy(*_MATCH_KEY, "item_tokens", "shift", "run")
        .agg(
            F.min("item_at").alias("first"),
            F.max("item_at").alias("last"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.flatten(F.collect_list(tokens)).alias("tokens"),
        )
        .withColumn(
            "support",
            F.sum(F.expr("last - first + 1")).over(
                by_match.orderBy("shift").rangeBetween(0, 0)
            ),
        )
    )


def _assign_occurrences(runs: DataFrame) -> DataFrame:
    """Return one row per run and ``occurrence``. An occurrence spans shifts within half the item's length either way.

    Every run seeds an occurrence unless a longer run covers the same text. That occurrence excludes runs that repeat
    the seed's part of the item, since they belong to other variants. The shift with the highest local support also
    seeds an occurrence, which includes all runs in range.
    """
    neighbourhood = (
        Window.partitionBy(*_MATCH_KEY).orderBy("stretch").rangeBetween(-1, 1)
    )
    in_range = "abs(other.shift - shift) <= item_tokens / 2"
    ranks_higher = (
        "(other.support > support OR other.support = support AND other.shift < shift)"
    )
    encloses = """other.last - other.first > last - first
        AND other.first + other.shift <= first + shift AND other.last + other.shift >= last + shift"""
    occurrence_seeds = f"""array_compact(array(
        if(exists(near, other -> {encloses}), NULL, struct(shift, first, last)),
        if(exists(near, other -> {in_range} AND {ranks_higher}), NULL, struct(shift, -1 AS first, -1 AS last))))"""
    in_occurrence = f"{in_range} AND (other.shift = shift OR other.last < first OR other.first > last)"
    return (
        runs.withColumn("stretch", F.floor(F.col("shift") / F.col("item_tokens")))
        .withColumn(
            "near",
            F.collect_list(F.struct("shift", "first", "last", "support")).over(
                neighbourhood
            ),
        )
        .withColumn("started", F.expr(occurrence_seeds))
        .withColumn(
            "near",
            F.array_distinct(F.flatten(F.collect_list("started").over(neighbourhood))),
        )
        .select(
            *runs.columns,
            F.explode(F.expr(f"filter(near, other -> {in_occurrence})")).alias(
                "occurrence"
            ),
        )
    )


def _aligned_tokens(shared: DataFrame) -> DataFrame:
    """Align matched item tokens to document tokens per occurrence, preferring its own shift, then the highest support."""
    rank = F.struct(
        F.col("shift") == F.col("occurrence.shift"), "support", -F.col("shift")
    )
    return (
        _assign_occurrences(_find_contiguous_runs(shared))
        .withColumn("token", F.explode("tokens"))
        .groupBy(*_MATCH_KEY, "occurrence", "item_tokens", "token.place")
        .agg(
            F.max_by("token", rank).alias("token"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .select("*", "token.kind", "token.original", "token.found")
    )


def _detect_item_leaks(
    rows: DataFrame, items: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return ``ROW_KEY`` and a ``leak`` struct for each benchmark item found in a document."""
    is_slot = F.col("kind").isin(NUMBER, NAME, UNIT)
    is_name = F.col("kind") == NAME

    def count_distinct_if(condition: Column, *columns: str) -> Column:
        return F.size(F.collect_set(F.when(condition, F.struct("kind", *columns))))

    split_values = count_distinct_if(is_slot, "original", "found") - count_distinct_if(
        is_slot, "original"
    )
    merged_names = count_distinct_if(is_name, "original", "found") - count_distinct_if(
        is_name, "found"
    )
    conflicts = F.greatest(split_values, merged_names)
    leak = F.struct(
        "item_id", "coverage", "consistency", "changed_slots", "start", "end"
    )
    tie_breakers = [-F.col(name) for name in ("start", "end", "changed_slots")]
    rank = F.struct("coverage", ~F.col("templated"), "consistency", *tie_breakers)
    doc_windows, item_windows = _find_candidate_windows(rows, items, rules)
    passages = _find_shared_passages(item_windows, rules) if rules.min_own > 0 else None
    occurrences = (
        _aligned_tokens(_join_windows(doc_windows, item_windows, passages, rules))
        .groupBy(*_MATCH_KEY, "occurrence")
        .agg(
            F.count("*").alias("matched"),
            F.collect_list("place").alias("places"),
            (F.count("*") / F.max("item_tokens")).alias("coverage"),
            (1 - conflicts / F.greatest(F.count_if(is_slot), F.lit(1))).alias(
                "consistency"
            ),
            F.count_if(F.col("original") != F.col("found")).alias("changed_slots"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .filter(rules.suffices(F.col("matched"), F.col("coverage")))
        .filter(F.col("consistency") >= rules.min_consistency)
    )
    if passages is not None:
        min_specific_tokens = F.least(
            F.lit(rules.min_own), rules.min_coverage * F.col("n_own")
        )
        is_specific = F.isnull("n_own") | (
            F.size(F.array_except("places", "shared_places")) >= min_specific_tokens
        )
        occurrences = lookup(
            materialize(occurrences, "occurrences"), passages, _ITEM_KEY
        ).filter(is_specific)
    return occurrences.groupBy(*ROW_KEY, "item_id", "item_hash").agg(
        F.max_by(leak, rank).alias("leak")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``contaminated`` and the ``leaks`` found in it.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each leak contains the ``item_id``, the ``coverage`` and
    slot ``consistency`` (0 to 1), the number of ``changed_slots``, and ``start`` and ``end`` offsets in code points.
    Ties go to the earliest occurrence. Documents are matched on their text, regardless of id. Null and empty texts
    never match on either side, and duplicate items count once.
    """
    rows = select_standard_columns(docs, id_column, text_column)
    leaks = _detect_item_leaks(
        rows, select_standard_columns(benchmark, "item_id", "text"), rules
    )
    leaks_by_doc = leaks.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list("leak")).alias("leaks")
    )
    return lookup(
        materialize(rows.select(*ROW_KEY), "keys"),
        materialize(leaks_by_doc, "leaks"),
        ROW_KEY,
    ).select(
        "doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` flags as contaminated and return the rest unchanged."""
    leaks = _detect_item_leaks(
        select_standard_columns(docs, id_column, text_column),
        select_standard_columns(benchmark, "item_id", "text"),
        rules,
    )
    contaminated_keys = leaks.select(*ROW_KEY, F.lit(True).alias("leaks")).distinct()
    return (
        left_join_narrow(
            pack_keyed_rows(docs, id_column, text_column), contaminated_keys, ROW_KEY
        )
        .filter("leaks IS NULL")
        .select("row.*")
    )
