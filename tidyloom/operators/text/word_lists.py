"""Stop words and user dictionaries. A word file is a table of ``line_id`` and ``line_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyloom import filesystem
from tidyloom.functions.columns import trim_whitespace
from tidyloom.functions.text import HAN_CHARS
from tidyloom.operators.text.segment import Segmenter
from tidyloom.runtime import local_table, materialize
from tidyloom.sources.tables import Source, read_table

# Chinese function words that are always excluded from word counts.
BUILTIN_STOP_WORDS = """
    的 了 在 是 和 与 也 有 不 对 等 就 为 这 及 及其 还 很 各 各自 之 由 所以 但 但却 只 从 其中
    可以 到 被 能 并 通过 因而 而 由于 而且 如果 否 则
""".split()

# Dictionary line format: a Han word, an optional frequency and an optional part-of-speech tag.
_DICTIONARY_LINE = rf"\A([{HAN_CHARS}]+)(?: +([0-9]+))?(?: +([a-z]+))?\z"


def read_word_file(
    spark: SparkSession, source: DataFrame | str | None
) -> DataFrame | None:
    """Read the lines of a UTF-8 word file. Return None if ``source`` is None or the file does not exist."""
    if not isinstance(source, str):
        return source
    if not filesystem.exists(spark, source):
        return None
    line_id = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return spark.read.text(source).select(
        line_id.alias("line_id"), F.ltrim("value", F.lit("﻿")).alias("line_text")
    )


def combine_stop_words(
    spark: SparkSession, lines: DataFrame | None = None
) -> DataFrame:
    """Union the built-in stop words with the trimmed, non-blank ``lines``, without deduplicating."""
    builtin_words = local_table(
        spark,
        [(word, True) for word in BUILTIN_STOP_WORDS],
        "word string, is_builtin boolean",
    )
    if lines is None:
        return builtin_words
    user_words = lines.select(
        trim_whitespace(F.col("line_text")).alias("word"), F.lit(False)
    ).filter("word != ''")
    return builtin_words.coalesce(1).union(user_words)


def stop_words(spark: SparkSession, source: DataFrame | str | None = None) -> DataFrame:
    """Return deduplicated stop words from the built-in list (``is_builtin``) and an optional word file."""
    words = combine_stop_words(spark, read_word_file(spark, source))
    return words.groupBy("word").agg(F.max("is_builtin").alias("is_builtin"))


def user_entries(lines: DataFrame) -> DataFrame:
    """Parse dictionary lines into ``word`` and optional ``freq`` and ``pos``, keeping each word's last valid line."""

    def extract_group(group: int) -> Column:
        return F.nullif(F.regexp_extract("line", _DICTIONARY_LINE, group), F.lit(""))

    parsed_df = lines.withColumn("line", trim_whitespace(F.col("line_text"))).select(
        extract_group(1).alias("word"),
        F.struct(
            "line_id",
            extract_group(2).try_cast("long").alias("freq"),
            extract_group(3).alias("pos"),
        ).alias("entry"),
    )
    latest_entries = (
        parsed_df.filter("word IS NOT NULL")
        .groupBy("word")
        .agg(F.max("entry").alias("entry"))
    )
    return latest_entries.select("word", "entry.freq", "entry.pos")


def read_lexicon(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``word``, ``freq`` and ``pos`` from a table or a ``.txt`` dictionary file."""
    if not (isinstance(source, str) and source.endswith(".txt")):
        return read_table(spark, source).select("word", "freq", "pos")
    lines = read_word_file(spark, source)
    if lines is None:
        raise FileNotFoundError(source)
    return materialize(
        user_entries(lines).fillna({"freq": 1, "pos": "x"}).filter("freq > 0"),
        "lexicon",
    )


def _min_unsplit_frequencies(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the smallest integer ``freq`` that makes each ``word`` more probable than its current segmentation."""
    segmenter = Segmenter(lexicon)
    tokens = segmenter.split(words, "word").select(
        "word", F.explode_outer("tokens").alias("piece")
    )
    token_freqs = tokens.join(
        lexicon.selectExpr("word AS piece", "freq"), "piece", "left"
    )
    freqs_by_word = token_freqs.groupBy("word").agg(
        F.expr("sort_array(collect_list(coalesce(freq, 1D))) AS parts")
    )
    expected_freq_sql = f"aggregate(slice(parts, 2, size(parts)), parts[0], (so_far, part) -> so_far * part / {segmenter.total})"
    return freqs_by_word.selectExpr("word", f"1 + floor({expected_freq_sql}) AS freq")


def amend_lexicon(lexicon: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert user entries into the lexicon and return ``word`` and ``freq``. A frequency of 0 deletes the word.

    An entry without a frequency gets the minimum that prevents it from being split under the original lexicon.
    """
    inferred_entries = _min_unsplit_frequencies(
        entries.filter("freq IS NULL").select("word"), lexicon
    )
    unchanged_entries = lexicon.select("word", "freq").join(
        entries, "word", "left_anti"
    )
    return unchanged_entries.union(
        entries.filter("freq > 0").select("word", "freq")
    ).unionByName(inferred_entries)
