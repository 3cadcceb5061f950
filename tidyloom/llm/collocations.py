"""Collocation extraction: find phrases whose parts rarely occur independently.

A phrase that occurs ``a`` times is split into two parts that occur ``l`` and ``r`` times. Each split is scored as
a^2 / (l r) in integer millionths, and the phrase's score is the minimum over all of its splits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyloom.functions.columns import column
from tidyloom.llm.corpus import text_or_empty
from tidyloom.llm.phrase_counts import PhraseCounts, count_phrases
from tidyloom.operators.joins import left_join, lookup
from tidyloom.runtime import materialize, release

UNKNOWN_LANGUAGE = "und"
_SCORE_SCALE = 1_000_000
# Use decimals so that the products stay exact well beyond 64 bits.
SCORE_SQL = f"(cast(a AS decimal(38, 0)) * a * {_SCORE_SCALE}) DIV (cast(l AS decimal(38, 0)) * r)"
_SCORES_PER_BAND = 1000
_NUM_FREQUENCY_BUCKETS = 64


@dataclass(frozen=True)
class PhraseRules:
    """Rules for selecting candidate phrases.

    Attributes:
        max_words: maximum number of words per phrase. The minimum is two.
        min_count: minimum number of occurrences within a language, including overlapping ones.
        absorbed_percent: drop a phrase if a longer candidate containing it has at least this percentage of its count.
        breaks: ASCII delimiters that, like a line break, end both words and phrases.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50
    breaks: str = ".,;:!?"

    def __post_init__(self) -> None:
        if self.max_words < 2 or not self.breaks.isascii():
            raise ValueError(
                "A phrase has at least two words, and only ASCII characters can break it."
            )


def _score_by_weakest_split(phrases: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Build each phrase's text and score from the ``ids``, ``lang``, ``phrase`` and ``a`` of all shorter n-grams."""
    splits = phrases.selectExpr(
        "ids", "count AS a", "explode(sequence(1, size(ids) - 1)) AS cut"
    ).selectExpr(
        "a",
        "cut",
        "slice(ids, 1, cut) AS first",
        "slice(ids, cut + 1, size(ids)) AS rest",
    )
    prefixes = subphrases.selectExpr(
        "ids AS first", "lang", "phrase AS opening", "a AS l"
    )
    suffixes = subphrases.selectExpr("ids AS rest", "phrase AS ending", "a AS r")
    with_prefix = materialize(
        left_join(splits, prefixes, ["first"], right_may_be_skewed=False), "cuts"
    )
    weakest_splits = (
        left_join(with_prefix, suffixes, ["rest"], right_may_be_skewed=False)
        .groupBy(
            F.expr("concat(first, rest) AS ids"),
            "lang",
            F.expr("concat(opening, ' ', ending) AS phrase"),
            "a",
        )
        .agg(F.expr(f"min(struct({SCORE_SQL} AS score, cut, l, r)) AS weakest"))
        .select("ids", "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )
    scored = materialize(weakest_splits, "scored")
    release(with_prefix)
    return scored


def _score_phrases(counts: PhraseCounts, max_words: int) -> list[DataFrame]:
    subphrases = counts.words.selectExpr(
        "array(id) AS ids", "group AS lang", "string(word) AS phrase", "count AS a"
    )
    scored_by_length = []
    for n_words in range(2, max_words + 1):
        scored_by_length.append(
            _score_by_weakest_split(
                counts.phrases.filter(F.size("ids") == n_words), subphrases
            )
        )
        subphrases = subphrases.union(scored_by_length[-1].select(*subphrases.columns))
    return scored_by_length


def _max_extension_counts(phrases: DataFrame, max_words: int) -> DataFrame:
    """Return each subphrase's ``ids`` and, as ``longer``, the highest count of any longer phrase containing it."""
    slices = [
        F.when(
            F.size("ids") >= max(start + n_words, n_words + 1),
            F.slice("ids", start + 1, n_words),
        )
        for n_words in range(2, max_words)
        for start in range(max_words - n_words + 1)
    ]
    subphrases = phrases.select(
        F.explode(F.array(*slices).cast("array<array<long>>")).alias("ids"), "count"
    )
    return (
        subphrases.filter("ids IS NOT NULL")
        .groupBy("ids")
        .agg(F.max("count").alias("longer"))
    )


def find_collocations(
    docs: DataFrame,
    rules: PhraseRules = PhraseRules(),
    *,
    language_column: str | None = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Return the candidate phrases that are not subsumed by a longer candidate.

    The output columns are ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, where ``n`` is the language's
    total word count. Text is tokenized on ASCII whitespace and ``rules.breaks``, and A to Z are lowercased. Ties
    between splits go to the first. A null language, or ``language_column=None``, maps to "und". Null and empty texts
    are ignored, duplicate rows are counted each time, and empty input gives an empty result.
    """
    language = F.lit(None) if language_column is None else column(language_column)
    texts = docs.select(
        F.coalesce(language.cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("group"),
        text_or_empty(column(text_column)).cast("binary").alias("text"),
    )
    counts = count_phrases(
        texts, rules.breaks.encode(), rules.max_words, rules.min_count
    )
    scored_by_length = _score_phrases(counts, rules.max_words)
    retained_phrases = (
        reduce(DataFrame.union, scored_by_length)
        .join(
            _max_extension_counts(counts.phrases, rules.max_words).hint("merge"),
            "ids",
            "left",
        )
        .filter(f"longer IS NULL OR 100 * longer < {rules.absorbed_percent} * a")
    )
    with_totals = lookup(
        retained_phrases, counts.totals.withColumnRenamed("group", "lang"), ["lang"]
    )
    collocations = materialize(
        with_totals.select("lang", "phrase", "a", "l", "r", "n", "score"),
        "collocations",
    )
    release(*counts, *scored_by_length)
    return collocations


def top_collocations_per_language(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` collocations per language, with their ``rank``.

    Rows are ordered by descending score, then descending count, then phrase bytes. A score histogram prunes most
    phrases, and the rest are ranked within hash buckets first, so no task sorts an entire language.
    """
    banded = collocations.withColumn("band", F.expr(f"score DIV {_SCORES_PER_BAND}"))
    n_better = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("band"))
    ) - F.col("count")
    histogram = banded.groupBy("lang", "band").count().withColumn("n_better", n_better)
    cutoffs = (
        histogram.filter(F.col("n_better") < limit)
        .groupBy("lang")
        .agg(F.min("band").alias("floor"))
    )
    candidates = lookup(banded, cutoffs, ["lang"]).filter("band >= floor")
    for partition_keys in (
        ["lang", F.pmod(F.xxhash64("phrase"), _NUM_FREQUENCY_BUCKETS)],
        ["lang"],
    ):
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(
                F.desc("score"), F.desc("a"), "phrase"
            )
        )
        candidates = candidates.withColumn("rank", rank).filter(F.col("rank") <= limit)
    return candidates.select(
        "lang", F.col("rank").cast("long"), *collocations.drop("lang").columns
    )
