"""Null-safe equi-joins that keep skewed keys from overloading a task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.columns import column, quote_identifiers, scalar_columns
from tidyloom.runtime import fits_broadcast, repartition_by_cell_count, materialize

ROWS_PER_SALT_BUCKET = 100_000
_SAMPLE_RATE = 0.01
# Caps the broadcast list of salted keys. The most frequent are kept, so no other key exceeds 1/10,000 of the sample.
_MAX_SALTED_KEYS = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = [column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_rows: int = 0
) -> DataFrame:
    """Run ``left_join`` against a table with few rows per key, such as an aggregate.

    Catalyst estimates an aggregate to be as large as its input. If it appears too large to broadcast, it is
    materialized first to get its actual size, which usually avoids shuffling the left side.
    """
    if not fits_broadcast(right):
        right = materialize(right, "lookup")
    return left_join(left, right, keys, right_may_be_skewed=False, left_rows=left_rows)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_col: str, *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to every row, like a window function, without moving all of a key's rows to one task.

    Rows are salted by ``salt_col``. The aggregation also collects each key's salts and replicates its result for
    only those, so no sampling or prior knowledge of the key distribution is needed.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(column(salt_col)), _max_salt_buckets(df))
    )
    agg_df = salted_df.groupBy(*quote_identifiers(keys)).agg(
        F.collect_set("_salt").alias("_salt"), *aggregates
    )
    return null_safe_join(
        salted_df, agg_df.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def _max_salt_buckets(df: DataFrame) -> int:
    spark = df.sparkSession
    return 2 * max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    right_may_be_skewed: bool = True,
    left_rows: int = 0,
) -> DataFrame:
    """Left-join two tables, broadcasting the right side if it is small enough and otherwise salting skewed keys.

    Rows of a key that is skewed on one side are split into salt buckets, and the other side's rows for that
    key are replicated to every bucket. A key skewed on both sides is thus spread over a grid of tasks, which
    adaptive query execution cannot do for an outer join. If ``left_rows`` is given, the task count scales with it.
    """
    if fits_broadcast(right):
        return null_safe_join(left, F.broadcast(right), keys, "left")
    left_skewed_keys = (
        None if left.isStreaming else _find_skewed_keys(left, keys, "_left_pieces")
    )
    right_skewed_keys = (
        _find_skewed_keys(right, keys, "_right_pieces") if right_may_be_skewed else None
    )
    if left_skewed_keys is None and right_skewed_keys is None:
        return _shuffled_left_join(left, right, keys, left_rows)

    def add_salt_columns(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = _salt(df, keys)
        for name, skewed_keys in (
            ("_left_pieces", left_skewed_keys),
            ("_right_pieces", right_skewed_keys),
        ):
            if skewed_keys is not None:
                df = null_safe_join(df, F.broadcast(skewed_keys), keys, "left")
            df = df.withColumn(
                name, F.lit(1) if skewed_keys is None else F.coalesce(name, F.lit(1))
            )
        df = df.withColumn(f"_{side}_piece", F.pmod(salt, F.col(f"_{side}_pieces")))
        return df.withColumn(
            f"_{other_side}_piece",
            F.expr(f"explode(sequence(0, _{other_side}_pieces - 1))"),
        )

    salt_cols = ["_left_piece", "_right_piece"]
    salted_right = (
        add_salt_columns(right, "right", "left")
        .drop("_left_pieces")
        .withColumnRenamed("_right_pieces", "_matched")
    )
    joined_df = _shuffled_left_join(
        add_salt_columns(left, "left", "right"),
        salted_right,
        [*keys, *salt_cols],
        left_rows,
    )
    # Left rows are only replicated for keys present on the right side, so unmatched replicas are redundant.
    result_df = joined_df.filter("_matched IS NOT NULL OR _right_pieces = 1")
    return result_df.drop(*salt_cols, "_left_pieces", "_right_pieces", "_matched")


def _shuffled_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_rows: int
) -> DataFrame:
    """Left-join with null-safe keys, repartitioning on a struct key if ``left_rows`` is given.

    Nulls compare equal inside a struct and, unlike a null-safe join, a join on a struct preserves the partitioning.
    """
    if not left_rows:
        return null_safe_join(left, right, keys, "left")
    join_key = F.struct(
        *[column(name).alias(f"key_{i}") for i, name in enumerate(keys)]
    )

    def add_join_key(df: DataFrame) -> DataFrame:
        # If the sides differed in nullability, the join would cast their keys and trigger another shuffle.
        return df.withColumn(
            "_join_key",
            join_key.cast(df.select(join_key).schema[0].dataType.toNullable()),
        )

    partitioned_left = repartition_by_cell_count(
        add_join_key(left), ["_join_key"], left_rows * len(left.columns)
    )
    return partitioned_left.join(
        add_join_key(right).drop(*keys), "_join_key", "left"
    ).drop("_join_key")


def _salt(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt that, unlike a random one, is stable across task retries. The partition ID spreads duplicates."""
    non_key_cols = [name for name in scalar_columns(df) if name not in keys]
    return F.hash(F.spark_partition_id(), *quote_identifiers(non_key_cols[:2]))


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame | None:
    """Sample for keys that need multiple salt buckets, and embed them in the plan so both join sides agree."""
    n_buckets = F.ceil(F.col("_sampled") / (_SAMPLE_RATE * ROWS_PER_SALT_BUCKET))
    sample = df.select(*quote_identifiers(keys)).sample(fraction=_SAMPLE_RATE, seed=0)
    skewed_keys = (
        sample.groupBy(*quote_identifiers(keys))
        .agg(F.count("*").alias("_sampled"))
        .filter(n_buckets > 1)
        .orderBy(F.desc("_sampled"))
        .limit(_MAX_SALTED_KEYS)
        .select(
            *quote_identifiers(keys),
            F.least(n_buckets, F.lit(_max_salt_buckets(df))).cast("int").alias(name),
        )
    )
    arrow_table = skewed_keys.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, skewed_keys.schema)
        if arrow_table.num_rows
        else None
    )
