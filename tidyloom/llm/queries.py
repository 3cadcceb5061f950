"""Predefined queries that run the corpus operators on a data directory. Each takes ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyloom.llm.collocations import find_collocations, top_collocations_per_language
from tidyloom.llm.decontamination import find_leaks
from tidyloom.llm.embedding_dedup import near_duplicate_vectors
from tidyloom.llm.html.extraction import (
    generate_labelled_pages,
    extract_main_text,
    fit_content_model,
)
from tidyloom.llm.language_models import (
    bits_per_unit,
    fit_context_tree,
    fit_word_frequencies,
)
from tidyloom.llm.licenses import scan_licenses
from tidyloom.llm.minhash_dedup import near_duplicates
from tidyloom.llm.packing import pack_documents
from tidyloom.llm.quality import fit_quality, score_quality
from tidyloom.llm.sanitisation import PII_PATTERNS, sanitise
from tidyloom.llm.secrets import CREDENTIAL_PATTERNS, scan_secrets
from tidyloom.llm.spans import SpanPattern, format_spans
from tidyloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tidyloom.llm.unit_scores import score_texts

TOKENIZER_NAME = "byte_bpe_50k.json"
_TOP_PHRASES_LIMIT = 2000


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Check whether a document belongs to the deterministic fold reserved for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding held-out labels."""
    return fit_toxicity(
        docs,
        load(docs.sparkSession, data_dir, "labels").filter(
            ~is_held_out(F.col("doc_id"))
        ),
    )


def _build_span_report(
    scanned_df: DataFrame, patterns: Sequence[SpanPattern], text_alias: str
) -> DataFrame:
    """Return span counts per pattern, a digest of those spans for comparing scans, all spans, and the text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [pattern.kind for pattern in patterns]
    return scanned_df.select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.col("text").alias(text_alias),
    )


def sanitised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of PII and revealing terms in each document, along with the sanitised text."""
    return _build_span_report(
        sanitise(load(spark, data_dir, "documents")), PII_PATTERNS, "sanitised_text"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or with different numbers, names and units."""
    leaks_df = find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return leaks_df.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
        F.to_json("leaks").alias("leaks"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum, without token ids."""
    return pack_documents(
        load(spark, data_dir, "documents"), get_tokenizer_path()
    ).drop("ids")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = load(spark, data_dir, "pages")
    texts = extract_main_text(
        pages,
        fit_content_model(generate_labelled_pages(pages)),
        keep=["page_id", "url"],
    )
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of credentials, private keys and signed tokens in each document, and the redacted text."""
    return _build_span_report(
        scan_secrets(load(spark, data_dir, "documents")),
        CREDENTIAL_PATTERNS,
        "redacted_text",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's governing license and every license text or notice found in it."""
    return scan_licenses(load(spark, data_dir, "documents")).withColumn(
        "findings", F.to_json("findings")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    docs = load(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained only on the corpus, and flag whether to keep it."""
    docs = load(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that have the same label and a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(
        load(spark, data_dir, "embeddings"), group_column="label"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 75% of their five-word shingles."""
    return near_duplicates(load(spark, data_dir, "documents"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated bigrams and trigrams for each language."""
    return top_collocations_per_language(
        find_collocations(load(spark, data_dir, "documents")), _TOP_PHRASES_LIMIT
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under context-tree and unigram models trained on 90% of the corpus."""
    docs = load(spark, data_dir, "documents")
    held_out = is_held_out(F.col("doc_id"), folds=10)
    word_model = fit_word_frequencies(docs.filter(~held_out))
    tree_model = fit_context_tree(docs.filter(~held_out))
    return score_texts(docs, {"words": word_model, "tree": tree_model}).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("words.n_units").alias("n_tokens"),
        "words.n_known",
        F.lit(word_model.n_tokens).cast("long").alias("train_tokens"),
        F.col("words.log10_probability").alias("base_score"),
        F.col("tree.log10_probability").alias("score"),
        bits_per_unit(F.col("tree")).alias("bits_per_byte"),
    )
