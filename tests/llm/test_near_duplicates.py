from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    make_documents_df_with_ids,
    find_component_roots,
    with_conflicting_columns,
    words,
)
from tests.support import NAN, assert_same_rows, table
from tidyloom.llm import embedding_dedup, lsh_forest, minhash_dedup, projection_forest
from tidyloom.llm.components import connected_components
from tidyloom.llm.embedding_dedup import near_duplicate_vectors
from tidyloom.llm.minhash_dedup import drop_near_duplicates, near_duplicates
from tidyloom.llm.projection_forest import ForestConfig
from tidyloom.session import session_setting


def apply_random_edits(rng, tokens, n_edits):
    tokens = list(tokens)
    for position in rng.sample(range(len(tokens)), n_edits):
        [tokens[position]] = words(rng, 1)
    return tokens


def make_edge_case_corpus():
    """Build a corpus with pairs at the threshold, a chain, a large loose cluster, and many variants of one template."""
    rng, texts = Random(13), []
    for n_extra_words in [10, 11] * 20:
        base = words(rng, 34)
        texts += [base, base + words(rng, n_extra_words)]
    stream = words(rng, 500)
    texts += [stream[start : start + 100] for start in range(0, 400, 10)]
    original = words(rng, 150)
    texts += [
        original,
        *[apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(300)],
        *[original] * 50,
    ]
    # Nearby windows of the template match only if their unique suffixes are short enough.
    template = words(rng, 130)
    for _ in range(300):
        start = rng.randint(0, 30)
        texts.append(template[start : start + 100] + words(rng, rng.randint(14, 26)))
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = Random(14)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *[(399, leaf) for leaf in range(100, 400)]]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)]
    expected = [
        pair
        for pair in find_component_roots(range(700), edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(
        connected_components(table(spark, "a long, b long", edges)), expected
    )


def test_matches_pair_sharing_only_one_oversized_bucket(spark):
    rng = Random(17)
    similarity = minhash_dedup.Similarity()
    texts = [words(rng, 60) for _ in range(30)]
    texts[20] = texts[10][:-1] + words(rng, 1)
    # Synthetic signatures: all collide in the first tree only, where the two near-duplicates are not adjacent.
    bands = [
        [0, *[doc_id + 1 << 48] * (similarity.trees - 1)]
        for doc_id in range(len(texts))
    ]
    signatures_df = table(
        spark,
        "doc_id long, n_shingles long, bands array<long>",
        zip(range(30), [56] * 30, bands),
    )
    components = minhash_dedup._cluster_distinct_sets(
        make_documents_df(spark, map(" ".join, texts)), signatures_df, similarity
    )
    assert_same_rows(components, [(20, 10)])


@pytest.mark.parametrize(
    ("partitions", "block_rows"), [(1, 1), (1, 10), (64, 3), (211, 1000)]
)
def test_finds_candidates_across_partition_and_batch_boundaries(
    spark, monkeypatch, partitions, block_rows
):
    # Synthetic single-tree signatures, with buckets of every size around the small-bucket limit.
    buckets = [size for size in (*range(1, 13), 40) for _ in range(size)]
    rows = [(doc_id, 50, [bucket]) for doc_id, bucket in enumerate(buckets)]
    monkeypatch.setattr(lsh_forest, "ROWS_AT_ONCE", block_rows)
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", str(partitions)),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(block_rows)
        ),
    ):
        neighbourhoods_df = lsh_forest.find_neighbourhoods(
            table(spark, "doc_id long, n_shingles long, bands array<long>", rows), 0.75
        )
    actual = neighbourhoods_df.collect()
    assert {row.doc_id for row in actual if row.crowded} == {
        doc_id for doc_id, size in enumerate(buckets) if size > 8
    }
    small_bucket_pairs = {
        (a, b)
        for a, b in combinations(range(len(buckets)), 2)
        if buckets[a] == buckets[b] <= 8
    }
    assert small_bucket_pairs <= {
        (neighbour_id, row.doc_id) for row in actual for neighbour_id in row.neighbours
    }


def test_matches_near_duplicates_with_more_partitions_than_rows(spark):
    tokens = words(Random(19), 400)
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "64"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        clusters_df = near_duplicates(
            make_documents_df(spark, [" ".join(tokens), " ".join(tokens[:-2])])
        )
    assert_same_rows(clusters_df.select("doc_id", "component_id"), [(0, 0), (1, 0)])


def test_handles_short_blank_and_very_long_texts(spark):
    long_tokens = words(Random(15), 100_000)
    texts = [
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "x " * 9,
        "x " * 5,
        "x " * 4,
        "",
        " ",
        None,
        None,
    ]
    texts += [
        " ".join(long_tokens),
        " ".join(long_tokens[20_000:]),
        " ".join(long_tokens[:50_000]),
    ]
    assert_same_rows(
        near_duplicates(make_documents_df(spark, texts)),
        brute_force.find_near_duplicates(dict(enumerate(texts))),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    expected = [
        (1, "same text"),
        (None, "same text"),
        (3, None),
        (4, None),
        (5, "other"),
    ]
    docs = make_documents_df_with_ids(
        spark,
        [*expected, (1, "same text"), (2, "Same  text"), (2, "Same  text"), (3, None)],
    )
    assert_same_rows(
        drop_near_duplicates(docs), make_documents_df_with_ids(spark, expected)
    )


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<float>, label int", rows)
    )


def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(projection_forest, "SAMPLE_PER_NODE", 200)
    rng = np.random.default_rng(16)
    centres = rng.normal(size=(600, 32))
    # Pairs on both sides of the threshold, a tight cluster with a quarter of the rows, and exact duplicates.
    perturbed = centres[:500] + 0.39 * rng.normal(size=(500, 32))
    cluster = centres[0] + 0.1 * rng.normal(size=(400, 32))
    vectors = np.r_[centres, perturbed, cluster, centres[[1] * 30]].astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    result = near_duplicate_vectors(
        make_vectors_df(spark, rows), ForestConfig(leaf_size=100), group_column="label"
    )
    assert_same_rows(result, brute_force.find_near_duplicate_vectors(vectors, labels))


def test_cosine_similarity_threshold_is_inclusive(spark):
    # Vectors 0 and 1 have a cosine similarity of exactly 0.5, with no rounding error. Vectors 0 and 2 are just below it.
    rows = [(0, [1, 0, 0, 0], 0), (1, [1, 1, 1, 1], 0), (2, [1, -1, -1, -1.000001], 0)]
    result = near_duplicate_vectors(
        make_vectors_df(spark, rows), ForestConfig(threshold=0.5)
    )
    assert_same_rows(result, [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)])


def test_invalid_and_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, NAN], [1, float("inf")]]
    singletons = [
        *[(vector, 0) for vector in invalid_vectors * 2],
        ([1, 1], None),
        ([1, 1], None),
        ([1, 1], 1),
        ([1, 1, 0], 0),
    ]
    rows = [(1, [1, 1], 0), (1, [1, 1], 0), (2, [3e38, 3e38], 0), (None, [1, 1], 0)]
    rows += [(vec_id, *row) for vec_id, row in enumerate(singletons, 10)]
    expected = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        *[(vec_id, 0, vec_id, True) for vec_id, *_ in rows[3:]],
    ]
    assert_same_rows(
        near_duplicate_vectors(make_vectors_df(spark, rows), group_column="label"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_documents_df(spark, [])).collect() == []
    assert near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []
