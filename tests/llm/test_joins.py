"""Tests for join helpers that avoid shuffling most document text."""

import pytest

from tests.support import table
from tidyloom.llm.corpus import left_join_narrow
from tidyloom.llm.sieve import split_by_bloom_filter


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 10), ["id"], 10_000
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert 100_000 - unmatched_df.count() == candidates_df.count() < 11_000
