"""Per-document word counts, top words and part-of-speech tagging.

Each window partition holds one document's distinct words, so its size is bounded by a single input row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyloom.functions.text import LATIN_CHARS, extract_letter_runs
from tidyloom.operators.text.segment import Segmenter
from tidyloom.operators.text.word_lists import (
    amend_lexicon,
    combine_stop_words,
    read_word_file,
    user_entries,
)
from tidyloom.runtime import repartition_by_cell_count

# A word of about nine bytes becomes a row of three cells.
_TEXT_BYTES_PER_CELL = 3


@dataclass(frozen=True)
class Language:
    """Resources and settings for tokenizing text and filtering words."""

    lexicon: DataFrame
    segmenter: Segmenter
    stop_words: DataFrame
    user_entries: DataFrame | None = None
    min_length: int = 2

    @classmethod
    def load(
        cls,
        lexicon: DataFrame,
        stop_words: DataFrame | str | None = None,
        user_dictionary: DataFrame | str | None = None,
        min_length: int = 2,
    ) -> Language:
        """Build from a lexicon (``word``, ``freq``, ``pos``) and optional word files. Missing files are ignored."""
        spark = lexicon.sparkSession
        dictionary = read_word_file(spark, user_dictionary)
        entries = None if dictionary is None else user_entries(dictionary)
        segmenter = Segmenter(
            lexicon if entries is None else amend_lexicon(lexicon, entries)
        )
        return cls(
            lexicon,
            segmenter,
            combine_stop_words(spark, read_word_file(spark, stop_words)),
            entries,
            min_length,
        )


def extract_filtered_words(
    texts: DataFrame, language: Language, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per ``word`` occurrence with its ``token_no``, excluding stop words and short words."""
    tokenized_df = language.segmenter.split(texts.select(*keep, "body"))
    tokens = tokenized_df.selectExpr(*keep, "posexplode_outer(tokens) AS (at, word)")
    words = tokens.filter(F.length("word") >= language.min_length).join(
        language.stop_words, "word", "left_anti"
    )
    return words.selectExpr(*keep, "at + 1 AS token_no", "word")


def word_counts(docs: DataFrame, language: Language) -> DataFrame:
    """Count each filtered ``word`` per document as ``freq``, partitioned by document for downstream steps."""
    words = extract_filtered_words(docs, language).select("doc_id", "word")
    return (
        words.repartition("doc_id")
        .groupBy("doc_id", "word")
        .agg(F.count("*").alias("freq"))
    )


def latin_word_counts(docs: DataFrame, min_length: int = 2) -> DataFrame:
    """Compute lowercased ``word_counts`` for Latin-script text without a lexicon or Python UDF."""
    texts = docs.select("doc_id", "body")
    [(n_bytes,)] = texts.agg(
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0))
    ).collect()
    words = repartition_by_cell_count(
        texts.repartition("doc_id"), ["doc_id"], n_bytes / _TEXT_BYTES_PER_CELL
    ).select(
        "doc_id",
        F.explode(extract_letter_runs("body", LATIN_CHARS, min_length)).alias("word"),
    )
    return words.groupBy("doc_id", F.lower("word").alias("word")).agg(
        F.count("*").alias("freq")
    )


def top_words(counts: DataFrame, n_words: int = 200) -> DataFrame:
    """Return each document's most frequent words for a word cloud, weighted relative to its highest frequency."""
    rank_window = Window.partitionBy("doc_id").orderBy(F.desc("freq"), "word")
    ranked_df = counts.withColumn("word_rank", F.row_number().over(rank_window)).filter(
        F.col("word_rank") <= n_words
    )
    weight = F.col("freq") / F.max("freq").over(Window.partitionBy("doc_id"))
    return ranked_df.select(
        "doc_id", "word", "word_rank", "freq", weight.alias("weight")
    )


def tag_words(vocabulary: DataFrame, language: Language) -> DataFrame:
    """Add a context-independent part-of-speech tag (``pos``) to a table with one row per ``word``.

    Latin words are tagged "eng". Other words use the user dictionary's tag, falling back to the tag of
    their longest prefix in the lexicon, then to "x".
    """
    is_latin = F.col("word").rlike(f"^[{LATIN_CHARS}]")
    prefixes = F.when(
        ~is_latin,
        F.expr("transform(sequence(1, length(word)), size -> left(word, size))"),
    )
    lexicon_tags = language.lexicon.selectExpr(
        "word AS start", "struct(length(word) AS size, pos) AS match"
    )
    tagged_df = (
        vocabulary.withColumn("start", F.explode_outer(prefixes))
        .join(lexicon_tags, "start", "left")
        .groupBy(*vocabulary.columns)
        .agg(F.max("match")["pos"].alias("pos"))
    )
    tags = [F.col("pos"), F.lit("x")]
    if language.user_entries is not None:
        tagged_df = tagged_df.join(
            language.user_entries.selectExpr("word", "pos AS user_pos"), "word", "left"
        )
        tags.insert(0, F.col("user_pos"))
    return tagged_df.select(
        *vocabulary.columns,
        F.when(is_latin, "eng").otherwise(F.coalesce(*tags)).alias("pos"),
    )
