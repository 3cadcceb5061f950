"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a MinHash signature for every text in one pass, and deduplicate documents with identical shingle sets.
2. Generate candidate pairs with an LSH forest, by longest common prefix.
3. Verify candidates against the full shingle sets. Each document's top candidate is checked first, which connects
   most clusters, followed by any pairs that still span two components. Shingle sets are shuffled only for
   documents that have a neighbour.
4. Run an exact search in dense regions, where the forest returns only a subset of the neighbours.

With 32 trees, the probability that a pair with similarity 0.75 shares no region is 5 in a million.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.llm.components import connected_components, with_component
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
from tidyloom.llm.crowds import find_dense_region_links
from tidyloom.llm.lsh_forest import find_neighbourhoods, shingle_sets, signatures
from tidyloom.operators.joins import lookup
from tidyloom.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
    spread,
)


@dataclass(frozen=True)
class Similarity:
    """Settings for near-duplicate detection. Lower thresholds need more trees.

    Words are split at ASCII whitespace, and ASCII letters are lowercased.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    trees: int = 32


def _compute_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_batch_signatures(texts: list[str]) -> ColumnBatch:
        sets = shingle_sets(texts, similarity.shingle_words)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "bands": build_list_array(signatures(sets, similarity.trees)),
        }

    return map_texts(
        spread(docs),
        compute_batch_signatures,
        "n_shingles long, fingerprint binary, bands array<long>",
        ROW_KEY,
    )


def _compute_shingle_sets(
    docs: DataFrame, doc_ids_df: DataFrame, similarity: Similarity
) -> DataFrame:
    def compute_batch_shingles(texts: list[str]) -> ColumnBatch:
        sets = shingle_sets(texts, similarity.shingle_words)
        offsets = np.cumsum([0, *map(len, sets)])
        return {
            "n_shingles": np.diff(offsets),
            "shingles": build_list_array(np.concatenate(sets).view(np.int64), offsets),
        }

    texts_df = inner_join_narrow(
        docs.select("doc_id", "text"), doc_ids_df, ["doc_id"]
    ).distinct()
    return map_texts(
        texts_df,
        compute_batch_shingles,
        "n_shingles long, shingles array<long>",
        ["doc_id"],
    ).filter("n_shingles > 0")


def _verify_candidate_pairs(
    pairs_df: DataFrame, shingles_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the (``doc_id``, ``partner``) pairs whose exact Jaccard similarity is at least ``threshold``."""
    endpoints_df = pairs_df.select(
        "doc_id", "partner", F.explode(F.array("doc_id", "partner")).alias("end")
    )
    endpoint_shingles_df = inner_join_narrow(
        shingles_df.selectExpr("doc_id AS end", "shingles"), endpoints_df, ["end"]
    )
    partner_shingles_df = endpoint_shingles_df.filter("end = partner").selectExpr(
        "doc_id", "partner", "shingles AS others"
    )
    return (
        endpoint_shingles_df.filter("end = doc_id")
        .join(partner_shingles_df, ["doc_id", "partner"])
        .selectExpr(
            "*",
            "size(array_intersect(shingles, others)) AS shared",
            "size(shingles) + size(others) AS total",
        )
        .filter(F.col("shared") / (F.col("total") - F.col("shared")) >= threshold)
        .select("doc_id", "partner")
    )


def _merge_components(components_df: DataFrame, links_df: DataFrame) -> DataFrame:
    links_df, n_links = materialize_with_count(links_df, "links")
    return (
        connected_components(components_df.union(links_df))
        if n_links
        else components_df
    )


def _cluster_distinct_sets(
    docs: DataFrame, distinct_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the connected components of near-duplicate documents in ``distinct_df``."""
    neighbours_df = find_neighbourhoods(distinct_df, similarity.threshold)
    shingles_df = materialize(
        _compute_shingle_sets(
            docs, neighbours_df.select("doc_id").distinct(), similarity
        ),
        "shingle_sets",
    )
    pairs_df = neighbours_df.select("doc_id", F.explode("neighbours").alias("partner"))
    candidates_df = materialize(
        pairs_df.groupBy("doc_id", "partner").agg(F.count("*").alias("trees")),
        "candidates",
    )

    top_partner = F.min_by("partner", F.struct(-F.col("trees"), "partner"))
    top_candidates_df = candidates_df.groupBy("doc_id").agg(
        top_partner.alias("partner")
    )
    components_df = connected_components(
        _verify_candidate_pairs(top_candidates_df, shingles_df, similarity.threshold)
    )
    labelled_df = with_component(
        with_component(candidates_df, components_df, "doc_id"),
        components_df,
        "partner",
        "other",
    )
    components_df = _merge_components(
        components_df,
        _verify_candidate_pairs(
            labelled_df.filter("component != other"), shingles_df, similarity.threshold
        ),
    )

    dense_links_df = find_dense_region_links(
        neighbours_df.filter("crowded"),
        components_df,
        shingles_df,
        similarity.threshold,
    )
    components_df = _merge_components(components_df, dense_links_df)
    release(shingles_df, candidates_df)
    return components_df


def _assign_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``ROW_KEY`` columns, ``n_shingles``, ``component_id`` and ``kept`` for every input row."""
    signatures_df = materialize(_compute_signatures(docs, similarity), "signatures")
    can_link = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    signature_aggs = [F.first(name).alias(name) for name in ("n_shingles", "bands")]
    by_fingerprint = signatures_df.filter(can_link).groupBy("fingerprint")
    distinct_df = materialize(
        by_fingerprint.agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *signature_aggs,
        )
    )
    components_df = _cluster_distinct_sets(docs, distinct_df, similarity)
    canonical_ids_df = distinct_df.filter("copies > 1").selectExpr(
        "fingerprint", "doc_id AS first_copy"
    )
    nodes_df = lookup(
        signatures_df.drop("bands"), canonical_ids_df, ["fingerprint"]
    ).withColumn("node", F.coalesce(F.when(can_link, F.col("first_copy")), "doc_id"))
    return with_component(nodes_df, components_df, "node", "component_id").selectExpr(
        *ROW_KEY, "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and the document with that id is kept. A text
    shorter than the shingle size is treated as a single shingle. Texts with no words (including nulls) and rows with
    a null id are never linked and always kept. Rows with a duplicate id are each assigned by their own text, and
    clusters that have that id as their representative are merged.
    """
    return _assign_components(
        select_standard_columns(docs, id_column, text_column), similarity
    ).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` keeps, unmodified and deduplicated on id and text."""
    outcomes_df = (
        _assign_components(
            select_standard_columns(docs, id_column, text_column), similarity
        )
        .groupBy(*ROW_KEY, "kept")
        .count()
    )
    duplicate_keys_df, metrics = materialize_with_metrics(
        outcomes_df.filter("NOT kept OR count > 1").drop("count"),
        "exceptions",
        F.count_if("kept").alias("repeated"),
    )
    joined_df = left_join_narrow(
        pack_keyed_rows(docs, id_column, text_column), duplicate_keys_df, ROW_KEY
    )
    retained_df = joined_df.filter("kept IS NULL").select("row")
    if metrics["repeated"]:
        deduplicated_df = (
            joined_df.filter("kept")
            .groupBy(*ROW_KEY)
            .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
        )
        retained_df = retained_df.union(deduplicated_df.select("row"))
    return retained_df.select("row.*")
