"""Repair chat logs so that each has an optional system turn followed by alternating user and assistant turns.

Most conversations fit in one segment, which needs one shuffle and one call to the search in ``turn_edits``. Longer ones
are split into size-bounded segments that any task can process. Segment boundaries act as a second level of checkpoints:
a backward scan over small per-segment summaries computes the suffix costs, then a forward scan finds each segment's
entry state. The resulting edits do not depend on where a conversation is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tidyloom.functions.columns import column
from tidyloom.llm import turn_edits
from tidyloom.llm.corpus import limit_arrow_batch_bytes, text_or_empty
from tidyloom.llm.turn_edits import (
    BLANK,
    DUPLICATE,
    FAULTS,
    START,
    STATES,
    TRUNCATED,
    EditCosts,
    EditSearch,
    TurnSignature,
)
from tidyloom.operators.joins import lookup
from tidyloom.runtime import materialize, materialize_with_count, release

# Limits how much of one conversation a task holds in memory. Does not affect results.
SEGMENT_BYTES = 4 << 20
# Fixed overhead per turn, so that segments of empty texts are bounded too.
_TURN_BYTES = 128
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
# Allowed role transitions, as pairs of role initials.
_LEGAL_TRANSITIONS = ("su", "ua", "au")
_TOTALS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS) + ", audit string"
_TURNS_SCHEMA = (
    "turns array<struct<turn: long, role: string, text: string, edit: string>>"
)


def _classify_turns(rows: Sequence[dict]) -> list[TurnSignature]:
    seen, signatures = set(), []
    for row in rows:
        dedup_key = (row["role"], row["text"])
        content = row["text"].rstrip(_SPACE)
        if not content:
            fault = BLANK
        elif row["said_before"] or dedup_key in seen:
            fault = DUPLICATE
        else:
            fault = None if content.endswith(_SENTENCE_ENDS) else TRUNCATED
        seen.add(dedup_key)
        signatures.append(turn_edits.get_turn_signature(row["role"], fault))
    return signatures


def _repair_segment(
    search: EditSearch,
    rows: list[dict],
    previous: dict | None,
    state: int,
    ahead: list | None,
) -> dict:
    """Return a segment's counts, edits and repaired turns. ``previous`` is the turn preceding the segment."""
    signatures = _classify_turns(rows)
    row_iter = iter(rows)
    turns = []
    edits = list(search.walk(signatures, state, ahead))
    for edit in edits:
        row = (
            {"turn": None, "text": ""}
            if edit.initial == turn_edits.INSERT
            else next(row_iter)
        )
        if edit.initial != turn_edits.DELETE:
            role = (
                row["role"]
                if edit.initial == turn_edits.KEEP
                else turn_edits.EXPECTED_ROLES[edit.before]
            )
            turns.append((row["turn"], role, row["text"], edit.initial))
    adjacent_pairs = list(pairwise([previous, *rows] if previous else rows))
    faults = [fault for _, fault in signatures]
    return {
        "gaps": sum(
            max(b["turn"] - a["turn"] - 1, 0)
            for a, b in adjacent_pairs
            if a["turn"] is not None
        ),
        **{fault: faults.count(fault) for fault in FAULTS},
        "illegal": sum(
            a["role"][:1] + b["role"][:1] not in _LEGAL_TRANSITIONS
            for a, b in adjacent_pairs
        ),
        "cost": sum(edit.cost for edit in edits),
        "audit": "".join(edit.initial for edit in edits),
        "turns": turns,
    }


def _apply_per_segment(
    func: Callable[..., Any], return_type: str, *args: Column | str
) -> Column:
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *[values.to_pylist() for values in columns])), arrow_type
        )

    return F.arrow_udf(apply, spark_type)(*args)


def _scan_segments(
    segments: DataFrame,
    order: Column,
    scan_func: Callable[[Iterable[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Stream each conversation's segments through ``scan_func`` in ``order``, holding only a few in memory."""
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            result
            for _, group in groupby(rows, lambda row: row["conv_id"])
            for result in scan_func(group)
        )
        while chunk := list(islice(results, 1024)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        segments.repartition("conv_id")
        .sortWithinPartitions("conv_id", order)
        .mapInArrow(scan_partition, schema)
    )


def _compute_suffix_costs(segments: Iterable[dict]) -> Iterator[dict]:
    suffix_costs = None
    for segment in segments:
        yield {"segment": segment["segment"], "ahead": suffix_costs}
        exit_costs = suffix_costs or segment["at_end"]
        suffix_costs = [
            min(
                segment["transfers"][exit_state][state] + exit_costs[exit_state]
                for exit_state in STATES
            )
            for state in STATES
        ]


def _entries(segments: Iterable[dict]) -> Iterator[dict]:
    previous, state = None, START
    for segment in segments:
        yield {
            "segment": segment["segment"],
            "previous": previous,
            "state": state,
            "ahead": segment["ahead"],
        }
        previous = segment["last"]
        state = segment["exits"][state]


def _collect_sorted_turns(is_duplicate: Column) -> Column:
    row = F.struct("turn", "role", "text", is_duplicate.alias("said_before"))
    return F.sort_array(F.collect_list(row)).alias("rows")


def _split_into_segments(rows: DataFrame) -> DataFrame:
    """Split long conversations into ``rows`` per ``segment``, a unique id that increases within each conversation."""
    # Adding the source partition id to the sort key spreads even identical rows across tasks.
    ordered = rows.withColumn("origin", F.spark_partition_id()).orderBy(
        "conv_id", "turn", "role", "text", "origin"
    )
    index_columns = {
        "place": F.monotonically_increasing_id(),
        "digest": F.unhex(F.sha2("text", 256)),
    }
    indexed = materialize(ordered.withColumns(index_columns), "turns")
    dedup_keys = ["conv_id", "role", "digest"]
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("conv_id", "stretch").orderBy("place")
    )
    segments = materialize(
        lookup(
            indexed,
            indexed.groupBy(*dedup_keys).agg(F.min("place").alias("first")),
            dedup_keys,
        )
        .withColumn("stretch", F.expr(f"place DIV {SEGMENT_BYTES // _TURN_BYTES}"))
        .withColumn("portion", F.floor(cumulative_bytes / SEGMENT_BYTES))
        .groupBy("conv_id", "stretch", "portion")
        .agg(
            F.min("place").alias("segment"),
            _collect_sorted_turns(F.expr("place > first")),
        )
        .select("conv_id", "segment", "rows"),
        "segments",
    )
    release(indexed)
    return segments


def _with_boundary_state(segments: DataFrame, search: EditSearch) -> DataFrame:
    """Add each segment's ``previous`` turn, its entry ``state`` and the suffix costs after its end (``ahead``)."""

    def compute_exit_states(rows: list[dict], ahead: list | None) -> list[int]:
        signatures = _classify_turns(rows)
        return [
            list(search.walk(signatures, state, ahead))[-1].after for state in STATES
        ]

    transition_costs = _apply_per_segment(
        lambda rows: search.transfers(_classify_turns(rows)),
        "array<array<double>>",
        "rows",
    )
    summaries = segments.withColumns(
        {"transfers": transition_costs, "at_end": F.lit(search.at_end)}
    ).drop("rows")
    suffix_costs = _scan_segments(
        summaries,
        F.desc("segment"),
        _compute_suffix_costs,
        StructType.fromDDL("segment long, ahead array<double>"),
    )
    last_turn = F.element_at("rows", -1).dropFields("text", "said_before").alias("last")
    transitions = segments.join(suffix_costs, "segment").select(
        "conv_id",
        "segment",
        "ahead",
        last_turn,
        _apply_per_segment(compute_exit_states, "array<int>", "rows", "ahead").alias(
            "exits"
        ),
    )
    schema = "segment long, previous struct<turn: long, role: string>, state int, ahead array<double>"
    return segments.join(
        _scan_segments(
            transitions, F.asc("segment"), _entries, StructType.fromDDL(schema)
        ),
        "segment",
    )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per ``conv_id`` and ``segment`` with the ``COUNT_COLUMNS``, ``audit`` and repaired ``turns``.

    Turns are ordered by turn number (nulls first), then role, then text. A null role or text is treated as empty, and
    null ids form one conversation. Roles are identified by their first letter. Only a turn's first matching fault is
    counted: ``blank`` if it has only ASCII whitespace, ``duplicate`` if its role and text occurred earlier, and
    ``truncated`` unless it ends in ".", "!" or "?". Blank and duplicate turns are always deleted, so at most one copy
    of a duplicated row remains. ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions.

    The audit has one letter per edit: Delete, Insert an empty turn, Keep or Reassign the role. Ties in cost go to the
    lexicographically smallest audit. ``is_whole`` flags single-segment conversations. Other columns are ignored, and
    empty input gives an empty result.
    """
    limit_arrow_batch_bytes(turns.sparkSession)
    search = EditSearch(costs)
    rows = turns.select(
        column(id_column).alias("conv_id"),
        column(turn_column).cast("long").alias("turn"),
        text_or_empty(column(role_column)).alias("role"),
        text_or_empty(column(text_column)).alias("text"),
    ).withColumn(
        "size",
        F.octet_length("text").cast("long") + F.octet_length("role") + _TURN_BYTES,
    )

    def repair_segments(
        segments: DataFrame, is_whole: bool, *boundary_columns: Column | str
    ) -> DataFrame:
        result = _apply_per_segment(
            lambda *args: _repair_segment(search, *args),
            f"{_TOTALS_SCHEMA}, {_TURNS_SCHEMA}",
            "rows",
            *boundary_columns,
        )
        metadata_columns = ["conv_id", "segment", F.lit(is_whole).alias("is_whole")]
        return segments.withColumn("result", result).select(
            *metadata_columns, "result.*"
        )

    def repair_short_conversations(df: DataFrame) -> DataFrame:
        segments = df.groupBy("conv_id").agg(
            F.lit(0).cast("long").alias("segment"), _collect_sorted_turns(F.lit(False))
        )
        return repair_segments(segments, True, F.lit(None), F.lit(START), F.lit(None))

    sizes = rows.groupBy("conv_id").agg(F.sum("size").alias("total"))
    long_conversations, n_long = materialize_with_count(
        sizes.where(F.col("total") > SEGMENT_BYTES), "long_conversations"
    )
    if not n_long:
        return repair_short_conversations(rows)
    with_totals = lookup(rows, long_conversations, ["conv_id"])
    segments = _with_boundary_state(
        _split_into_segments(with_totals.where("total IS NOT NULL")), search
    )
    return repair_short_conversations(with_totals.where("total IS NULL")).union(
        repair_segments(segments, False, "previous", "state", "ahead")
    )


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode ``repair_conversations`` output into turns, renumbered from 0, with ``edit`` and ``original_turn``."""
    segments = materialize(
        repaired.select("conv_id", "segment", "is_whole", "turns"), "repaired"
    )
    sizes = segments.where("NOT is_whole").select(
        "conv_id", "segment", F.size("turns").alias("size")
    )
    turn_offset = F.sum("size").over(
        Window.partitionBy("conv_id").orderBy("segment")
    ) - F.col("size")
    with_offsets = lookup(
        segments, sizes.withColumn("earlier", turn_offset), ["conv_id", "segment"]
    )
    return with_offsets.selectExpr(
        "conv_id", "earlier", "posexplode(turns) AS (at, one)"
    ).selectExpr(
        "conv_id",
        "coalesce(earlier, 0) + at AS turn",
        "one.role",
        "one.text",
        "one.edit",
        "one.turn AS original_turn",
    )


def _aggregate_segments(segments: Iterable[dict]) -> Iterator[dict]:
    totals, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for segment in segments:
        totals = {name: total + segment[name] for name, total in totals.items()}
        audits.append(segment["audit"])
        if segment["transcript"]:
            digest.update(separator + segment["transcript"])
            separator = b"\n"
    yield {
        "conv_id": segment["conv_id"],
        **totals,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }


def repair_report(repaired: DataFrame) -> DataFrame:
    """Summarize ``repair_conversations`` output per conversation: ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256``.

    The digest covers the repaired turns formatted as ``role:text`` lines. It cannot be computed in parallel, so the
    segments of a long conversation are streamed sequentially through a single task.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    transcripts = repaired.withColumn(
        "transcript", F.array_join(lines, "\n").cast("binary")
    ).drop("turns")
    digest = F.sha2("transcript", 256).alias("repaired_sha256")
    unsplit_report = transcripts.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    return unsplit_report.union(
        _scan_segments(
            transcripts.where("NOT is_whole"),
            F.asc("segment"),
            _aggregate_segments,
            unsplit_report.schema.toNullable(),
        )
    )
