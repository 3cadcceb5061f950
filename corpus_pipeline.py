"""Training corpus pipeline: toxicity filtering, deduplication, decontamination, secret redaction and sequence packing.

Every stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``. ``data_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.

Null and empty texts pass every filter and are packed as a single end token. Duplicate rows are reduced to one, and
empty input produces empty output. Texts are never truncated for filtering or packing. Deduplication keeps the smallest
id, and distinct texts that share an id are packed in hash order. Extra columns pass through the filters without being
read, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyloom.llm.decontamination import drop_contaminated
from tidyloom.llm.minhash_dedup import drop_near_duplicates
from tidyloom.llm.packing import pack_documents
from tidyloom.llm.queries import load, get_tokenizer_path, train_toxicity_model
from tidyloom.llm.secrets import redact_secrets
from tidyloom.llm.toxicity import drop_toxic
from tidyloom.runtime import materialize, release


def filter_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a weakly supervised classifier trained on this corpus."""
    return drop_toxic(docs, train_toxicity_model(docs, data_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, including variants with different numbers, names or units."""
    return drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials, private keys and signed tokens without dropping any documents."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, including token ids, into 2,048-token sequences."""
    return pack_documents(docs, get_tokenizer_path())


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, data_dir), name), docs
        release(previous_docs)
    return docs
