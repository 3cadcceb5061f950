import zlib
from itertools import accumulate, combinations, groupby, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import make_documents_df, make_documents_df_with_ids, prose
from tidyloom.llm import packing
from tidyloom.llm.cut_search import CutSearch
from tidyloom.llm.packing import PackingRules, assemble_sequences, pack_documents
from tidyloom.llm.queries import get_tokenizer_path
from tidyloom.llm.tokenizing import Encoder

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u2028\u3000.,'!aZ7é…汉😀",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(get_tokenizer_path()).read_text("utf-8"))


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def find_min_cost_cuts(
    positions,
    penalties,
    sequence_length,
    batch_size=1,
    lookahead=PackingRules.lookahead,
):
    search = CutSearch(sequence_length, lookahead)
    cuts = [0]
    for start in range(1, len(positions), batch_size):
        cuts += search.extend(
            positions[start : start + batch_size], penalties[start : start + batch_size]
        )
    return cuts + search.finish()


def assert_round_trip(pieces, rows, tokenizer, sequence_length):
    """Assert that the ordered pieces reconstruct the documents in ``rows`` and are contiguous within each sequence."""
    reconstructed = []
    for piece in pieces:
        reconstructed += [(piece.doc_id, piece.doc_tokens, [])] * (piece.start == 0)
        assert (piece.start, piece.length) == (
            len(reconstructed[-1][2]),
            len(piece.ids),
        )
        assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4"))
        reconstructed[-1][2].extend(piece.ids)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert reconstructed == [(doc_id, len(ids), ids) for doc_id, ids in encoded]
    for _, group in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(*[(piece.offset, piece.length) for piece in group])
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1]
            and sum(lengths) <= sequence_length
        )


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_cut_search_minimises_cost(steps):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalties = [0, *[penalty for _, penalty in steps]]

    def compute_cost(cuts):
        return sum(
            10 - (b - a) + penalties[positions.index(b)] if b - a <= 10 else 1e9
            for a, b in pairwise(cuts)
        )

    candidates = [
        (0, *inner_cuts, positions[-1])
        for size in range(len(steps))
        for inner_cuts in combinations(positions[1:-1], size)
    ]
    assert compute_cost(find_min_cost_cuts(positions, penalties, 10)) == min(
        map(compute_cost, candidates)
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=200
    ),
    st.integers(1, 60),
)
def test_cuts_are_independent_of_batch_size_for_any_lookahead(steps, lookahead):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalties = [0, *[penalty for _, penalty in steps]]
    cuts = find_min_cost_cuts(positions, penalties, 10, len(positions), lookahead)
    assert cuts[-1] == positions[-1] and all(0 < b - a <= 10 for a, b in pairwise(cuts))
    assert all(
        find_min_cost_cuts(positions, penalties, 10, batch_size, lookahead) == cuts
        for batch_size in (1, 7)
    )


def test_ties_prefer_later_cuts_and_resolve_with_bounded_delay():
    assert find_min_cost_cuts([0, 4, 8, 12], [0] * 4, 10) == [0, 8, 12]
    search, last_cut = CutSearch(10, lookahead=100), 0
    for position in range(1, 5000):
        last_cut = max(
            [last_cut, *search.extend([position], [0 if position % 10 == 3 else 5])]
        )
        assert position - last_cut <= 2 * 100 + 10


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, end_offsets = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == expected


def test_tokenizer_with_normaliser_encodes_full_texts():
    path = Path(get_tokenizer_path()).with_name("word_bpe_49k.json")
    text = "Hello,  World.\nAgain"
    ids, _ = Encoder(path.read_text("utf-8")).encode([text.encode()])
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )


def test_preserves_order_across_shards_regardless_of_partitioning(
    spark, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "STRETCH_BYTES", 20_000)
    rng = Random(7)
    rules = PackingRules(length=256, shard_bytes=30_000)
    rows = [(i * 7 - 50, prose(rng, rng.randint(10, 300))) for i in range(200)]
    pieces = collect_sorted_pieces(
        pack_documents(
            make_documents_df_with_ids(spark, rows[::-1]), get_tokenizer_path(), rules
        )
    )
    assert_round_trip(pieces, rows, tokenizer, 256)
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 1
    assert sum(piece.length for piece in pieces) > 0.9 * 256 * len(
        {piece.sequence_id for piece in pieces}
    )
    assert {piece.ids[-1] for piece in pieces} == {1, tokenizer.token_to_id(".")}
    assert (
        collect_sorted_pieces(
            pack_documents(
                make_documents_df_with_ids(spark, rows).repartition(3),
                get_tokenizer_path(),
                rules,
            )
        )
        == pieces
    )


def test_packing_is_independent_of_chunk_size(spark, tokenizer, monkeypatch):
    rng = Random(3)
    rules = PackingRules(length=128, lookahead=2000)
    rows = [(doc_id, prose(rng, rng.randint(10, 300))) for doc_id in range(150)]
    baseline = collect_sorted_pieces(
        pack_documents(
            make_documents_df_with_ids(spark, rows), get_tokenizer_path(), rules
        )
    )
    assert_round_trip(baseline, rows, tokenizer, 128)
    for chunk_bytes in (1, 9000):
        monkeypatch.setattr(packing, "STRETCH_BYTES", chunk_bytes)
        assert (
            collect_sorted_pieces(
                pack_documents(
                    make_documents_df_with_ids(spark, rows), get_tokenizer_path(), rules
                )
            )
            == baseline
        )


def test_documents_with_duplicate_ids_are_ordered_by_text_hash(spark, tokenizer):
    rows = [(5, f"Version {number} of the text.") for number in range(12)]
    hashed_rows = (
        make_documents_df_with_ids(spark, rows)
        .selectExpr("xxhash64(text)", "doc_id", "text")
        .collect()
    )
    for input_rows in (rows, rows[::-1]):
        pieces = collect_sorted_pieces(
            pack_documents(
                make_documents_df_with_ids(spark, input_rows), get_tokenizer_path()
            )
        )
        assert_round_trip(
            pieces, [row[1:] for row in sorted(hashed_rows)], tokenizer, 2048
        )


def test_handles_duplicates_nulls_and_very_long_texts(spark, tokenizer):
    rows = [
        (1, "Twice."),
        (1, "Twice."),
        (2, None),
        (3, ""),
        (4, "no full stop " * 30_000),
        (None, "Last."),
    ]
    pieces_df = pack_documents(
        make_documents_df_with_ids(spark, rows), get_tokenizer_path()
    )
    assert_round_trip(collect_sorted_pieces(pieces_df), rows, tokenizer, 2048)
    assert all(
        len(row.ids) == 2048 and not any(row.ids[row.n_tokens :])
        for row in assemble_sequences(pieces_df).collect()
    )
    assert (
        pack_documents(make_documents_df(spark, []), get_tokenizer_path()).collect()
        == []
    )
