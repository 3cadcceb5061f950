"""Tests for conversation repair. All chat turns and their defects are synthetic."""

import hashlib
import tracemalloc
from collections import deque
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm import plain_dialogues as plain
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, table
from tidyloom.llm import conversations
from tidyloom.llm.conversations import (
    repair_conversations,
    repair_report,
    explode_repaired_turns,
)
from tidyloom.llm.turn_edits import EditCosts, EditSearch, get_turn_signature

ROLES = ["user", "assistant"] * 3 + ["system", "system", "tool", "admin", "User", ""]


def make_turns_df(spark, rows):
    turns_df = with_conflicting_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )
    return turns_df.withColumns(
        dict.fromkeys(
            ["rows", "size", "segment", "total", "audit", "cost"], F.lit("extra")
        )
    )


def make_random_turns(rng, n_turns):
    def make_edge_case_text():
        return rng.choice(
            [
                f"Said {rng.randrange(30)}.",
                "Said é!\t\n",
                "Why?",
                "cut o",
                "ends.\xa0",
                " \r",
                "",
            ]
        )

    def make_valid_text():
        return f"Turn {rng.random()}."

    turn_numbers = [None, *range(-2, 2 * n_turns)]
    return [
        (
            rng.choice(turn_numbers),
            rng.choice(ROLES),
            rng.choice([make_edge_case_text, make_valid_text])(),
        )
        for _ in range(n_turns)
    ]


@pytest.mark.parametrize(
    "segment_bytes", [conversations.SEGMENT_BYTES, 400], ids=["whole", "segments"]
)
def test_repairs_match_exhaustive_edit_script_search(spark, monkeypatch, segment_bytes):
    monkeypatch.setattr(conversations, "SEGMENT_BYTES", segment_bytes)
    rng = Random(4)
    turns_by_id = {
        conv_id: make_random_turns(rng, rng.randint(1, 18))
        for conv_id in [None, *range(150)]
    }
    repaired_df = repair_conversations(
        make_turns_df(
            spark,
            [(conv_id, *row) for conv_id, rows in turns_by_id.items() for row in rows],
        )
    )
    assert_same_rows(
        repair_report(repaired_df),
        [
            (conv_id, *plain.build_repair_report(rows))
            for conv_id, rows in turns_by_id.items()
        ],
    )

    sorted_turns = {
        conv_id: sorted(rows, key=lambda row: (row[0] is not None, row))
        for conv_id, rows in turns_by_id.items()
    }
    expected = [
        (conv_id, i, *turn)
        for conv_id, rows in sorted_turns.items()
        for i, turn in enumerate(plain.find_min_cost_edit_script(rows)[2])
    ]
    assert_same_rows(
        explode_repaired_turns(repaired_df).select("conv_id", "turn", "role", "text"),
        expected,
    )


def test_low_insert_cost_produces_insertions(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello."),
        (1, 4, "user", "Well?"),
    ]
    repaired_df = repair_conversations(
        make_turns_df(spark, rows), EditCosts(rerole=9, delete=9, insert=1)
    )
    assert_same_rows(
        repaired_df.select("gaps", "illegal", "cost", "audit"), [(2, 1, 2, "KIKKI")]
    )
    assert [
        row[2:] for row in sorted(explode_repaired_turns(repaired_df).collect())
    ] == [
        ("system", "Be brief.", "K", 0),
        ("user", "", "I", None),
        ("assistant", "Hello.", "K", 1),
        ("user", "Well?", "K", 4),
        ("assistant", "", "I", None),
    ]
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)


def test_handles_nulls_duplicates_ties_and_long_texts(spark):
    long_text = "word " * 1_000_000 + "end."
    rows = [
        (1, None, None, None),
        *[(2, 0, "user", "Hi.")] * 3,
        (2, 1, "assistant", long_text),
    ]
    rows += [(3, 0, "user", "B."), (3, 0, "user", "A."), (3, 0, "user", "C.")]
    report_df = repair_report(repair_conversations(make_turns_df(spark, rows)))
    transcripts = {
        1: ("D", ""),
        2: ("KDDK", f"user:Hi.\nassistant:{long_text}"),
        3: ("DKR", "user:B.\nassistant:C."),
    }
    expected = [
        (conv_id, audit, hashlib.sha256(text.encode()).hexdigest())
        for conv_id, (audit, text) in transcripts.items()
    ]
    assert_same_rows(report_df.select("conv_id", "audit", "repaired_sha256"), expected)


def test_empty_input_returns_no_rows(spark):
    repaired_df = repair_conversations(make_turns_df(spark, []))
    assert (
        repair_report(repaired_df).collect()
        == explode_repaired_turns(repaired_df).collect()
        == []
    )


def test_edit_search_checkpointing_limits_peak_memory():
    search = EditSearch(EditCosts())
    signatures = [get_turn_signature("user", None)] * 10_000
    tracemalloc.start()
    deque(search.walk(signatures), 0)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 10 * len(signatures)
