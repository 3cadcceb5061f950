"""Dictionary-based word segmentation using a lexicon table of any size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.splitting import WordTrie, tokenize_texts, build_word_trie
from tidyloom.functions.text import HAN_CHARS, extract_letter_runs
from tidyloom.operators.joins import lookup
from tidyloom.runtime import repartition_by_cell_count, spread

MAX_BROADCAST_WORDS = 1_000_000


def explode_substrings(df: DataFrame, run: Column, max_length: int) -> DataFrame:
    """Explode ``run`` into one ``word`` row per occurrence of each substring of up to ``max_length`` characters."""
    # The lookahead captures a window at every position in one linear pass, regardless of the run's length.
    windows = df.withColumn(
        "_window",
        F.explode(F.regexp_extract_all(run, F.lit(f"(?=(.{{1,{max_length}}}))"), 1)),
    )
    prefixes_sql = (
        "transform(sequence(1, length(_window)), size -> left(_window, size))"
    )
    return windows.withColumn("word", F.explode(F.expr(prefixes_sql))).drop("_window")


def _frequencies_by_word(entries: pa.Table) -> dict[str, float]:
    return dict(zip(entries["word"].to_numpy(), entries["freq"].to_numpy().tolist()))


class Segmenter:
    """Segments text into its most probable word sequence using a lexicon of ``word`` and ``freq`` entries.

    A lexicon of up to ``MAX_BROADCAST_WORDS`` entries is broadcast and text is segmented map-side. A larger
    one stays distributed: each text is joined with only the entries that occur in it. Set ``distributed`` for
    lexicons that grow with the corpus, so that no entries are collected to the driver.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        total: float | None = None,
        *,
        distributed: bool = False,
    ) -> None:
        self._lexicon = lexicon.select("word", "freq")
        entries = (
            None
            if distributed
            else self._lexicon.limit(MAX_BROADCAST_WORDS + 1).toArrow()
        )
        if entries is not None and entries.num_rows <= MAX_BROADCAST_WORDS:
            frequencies = _frequencies_by_word(entries)
            self.total = total or sum(frequencies.values()) or 1
            self.longest = max(map(len, frequencies), default=1)
            # Broadcast a plain tuple, because a broadcast does not ship its value's class to the executors.
            self._shared = lexicon.sparkSession.sparkContext.broadcast(
                tuple(build_word_trie(frequencies, self.total))
            )
        else:
            [(lexicon_total, max_length)] = self._lexicon.agg(
                F.sum("freq"), F.max(F.length("word"))
            ).collect()
            self.total = total or lexicon_total or 1
            self.longest = max_length or 1
            self._shared = None

    def split(self, df: DataFrame, text: str = "body") -> DataFrame:
        """Add a ``tokens`` array with the words of the ``text`` column in their original order."""
        broadcast_trie, total = self._shared, self.total

        @F.arrow_udf("array<string>")
        def split_by_lexicon(texts: pa.Array) -> pa.Array:
            return tokenize_texts(texts.to_pylist(), WordTrie(*broadcast_trie.value))

        @F.arrow_udf("array<string>")
        def split_by_entries(texts: pa.Array, entries: pa.Array) -> pa.Array:
            frequencies = _frequencies_by_word(
                pa.Table.from_struct_array(entries.flatten())
            )
            return tokenize_texts(
                texts.to_pylist(), build_word_trie(frequencies, total)
            )

        if broadcast_trie is not None:
            return spread(df).withColumn("tokens", split_by_lexicon(text))
        joined_df = self._with_matching_entries(spread(df), text)
        return joined_df.withColumn("tokens", split_by_entries(text, "_entries")).drop(
            "_text_hash", "_entries"
        )

    def _with_matching_entries(self, df: DataFrame, text: str) -> DataFrame:
        """Join each text to its lexicon entries. Hash collisions only add entries and do not affect segmentation."""
        hashed_df = df.withColumn("_text_hash", F.xxhash64(text))
        runs = hashed_df.select(
            "_text_hash", F.explode(extract_letter_runs(text, HAN_CHARS)).alias("run")
        )
        candidates = explode_substrings(runs, F.col("run"), self.longest).select(
            "_text_hash", "word"
        )
        run_length = F.length("run").cast("long")
        max_length = F.least(run_length, F.lit(self.longest))
        [(n_candidates,)] = (
            runs.agg(
                F.sum(max_length * (run_length - (max_length - 1) / 2)).cast("long")
            )
            .fillna(0)
            .collect()
        )
        # Catalyst estimates the substrings to be no larger than the source texts. Filtering the matches would turn
        # this into an inner join, which could then broadcast all the substrings.
        matches = lookup(candidates, self._lexicon, ["word"], n_candidates)
        entries = (
            repartition_by_cell_count(
                matches, ["_text_hash"], n_candidates * len(matches.columns)
            )
            .groupBy("_text_hash")
            .agg(
                F.collect_set(
                    F.when(F.isnotnull("freq"), F.struct("word", "freq"))
                ).alias("_entries")
            )
        )
        return lookup(hashed_df, entries, ["_text_hash"], n_candidates)


def tokenize(docs: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return one row per token, numbered from 1 within each document."""
    tokenized_df = segmenter.split(docs.select("doc_id", "body"))
    # With plain posexplode, Catalyst would infer a filter on the tokens and tokenize every text twice.
    tokens = tokenized_df.selectExpr(
        "doc_id", "posexplode_outer(tokens) AS (at, token)"
    )
    return tokens.filter("token IS NOT NULL").selectExpr(
        "doc_id", "at + 1 AS token_no", "token"
    )
