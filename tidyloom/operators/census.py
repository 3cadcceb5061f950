"""Column profiling for any scalar type: missing, nonzero and distinct counts, and modes.

With ``by``, metrics are computed per group, and the grouping columns are excluded by default. The number of tasks
used to count values scales with the table's ``n_rows``; pass it when known to avoid an extra row count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField, StructType

from tidyloom.functions.columns import (
    any_group_names,
    known_sql,
    quote_identifiers,
    scalar_columns,
    slot_to_column_name,
)
from tidyloom.functions.rules import DEFAULT_RULES, CleaningRules, redundancy_flags
from tidyloom.runtime import repartition_by_cell_count, local_table, rows_per_task

# 2^15 registers give the HyperLogLog sketch a standard error of about 0.6%.
_SKETCH_BITS = 15
# Aggregates that derive a column's profile from its value counts.
_COUNT_EXPRESSIONS = {
    "n_rows": "sum(_n)",
    "n_missing": "sum(if(is_known, 0, _n))",
    "n_distinct": "count_if(is_known)",
    "n_nonzero": "sum(if(is_zero, 0, _n))",
}


def _exclude_group_columns(columns: Sequence[str], by: Sequence[str]) -> list[str]:
    return [name for name in columns if name not in by]


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    agg_template: str,
    alias: str,
) -> DataFrame:
    """Return ``n_rows`` and a count per column. ``agg_template`` is the count's SQL, with ``{0}`` for the column."""
    counts_sql = ", ".join(
        agg_template.format(known_sql(df.schema[column])) for column in columns
    )
    agg_exprs = [
        "count(*) AS n_rows",
        f"cast(array({counts_sql}) AS array<bigint>) AS _counts",
    ]
    totals_df = df.groupBy(*quote_identifiers(by)).agg(*map(F.expr, agg_exprs))
    exploded_df = totals_df.selectExpr(
        *quote_identifiers(by), "n_rows", f"posexplode(_counts) AS (slot, {alias})"
    )
    return exploded_df.select(
        *quote_identifiers(by), slot_to_column_name(columns), "n_rows", alias
    )


@any_group_names
def missing_rates(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``n_missing`` and ``missing_rate`` (null for an empty table) per ``column_name``."""
    columns = _exclude_group_columns(df.columns, by) if columns is None else columns
    counts_df = _aggregate_per_column(
        df, columns, by, "count(*) - count({0})", "n_missing"
    )
    return counts_df.withColumn("missing_rate", F.try_divide("n_missing", "n_rows"))


@any_group_names
def sparsity(
    df: DataFrame,
    columns: Sequence[str],
    rules: CleaningRules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_nonzero`` and ``is_sparse`` for numeric or boolean columns, avoiding the shuffle in ``census``."""
    counts_df = _aggregate_per_column(
        df, columns, by, "count_if(NOT double({0}) <=> 0D)", "n_nonzero"
    )
    return counts_df.withColumn("is_sparse", redundancy_flags(rules)["is_sparse"])


@any_group_names
def estimate_cardinality(
    df: DataFrame, rules: CleaningRules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Flag high-cardinality columns using HyperLogLog sketches, in one scan and without shuffling raw values."""
    sketch_sql = (
        f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {_SKETCH_BITS})"
    )
    estimate_sql = f"least(hll_sketch_estimate({sketch_sql}), count({{0}}))"
    counts_df = _aggregate_per_column(
        df,
        _exclude_group_columns(scalar_columns(df), by),
        by,
        estimate_sql,
        "n_distinct",
    )
    flagged_df = counts_df.withColumn(
        "is_high_cardinality", redundancy_flags(rules)["is_high_cardinality"]
    )
    return flagged_df.withColumnRenamed("n_distinct", "distinct_estimate")


def _count_within_batches(
    df: DataFrame, value_cols: Sequence[str], schema: StructType
) -> DataFrame:
    """Pre-aggregate value counts per Arrow batch, in the output format of ``_compute_value_counts``.

    ``df`` must contain the grouping columns followed by one column per slot.
    """
    input_cols = [f"_input_{index}" for index in range(len(df.columns))]
    group_cols = input_cols[: -len(value_cols)]
    slot_cols = input_cols[-len(value_cols) :]
    output_cols = [*group_cols, *schema.names[len(group_cols) :]]

    def count_slot_values(batch: pa.RecordBatch, slot: int) -> pa.Table:
        keys = [*group_cols, slot_cols[slot]]
        counts = (
            pa.table(batch.select(keys))
            .group_by(keys, use_threads=False)
            .aggregate([([], "count_all")])
        )
        renamed = counts.select([*keys, "count_all"]).rename_columns(
            [*group_cols, value_cols[slot], "_n"]
        )
        return renamed.append_column(
            "slot", pa.repeat(pa.scalar(slot, pa.int32()), len(renamed))
        )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot_counts = [
                count_slot_values(batch, slot) for slot in range(len(slot_cols))
            ]
            yield from pa.concat_tables(slot_counts, promote_options="default").select(
                output_cols
            ).combine_chunks().to_batches()

    # Use placeholder names because column names containing dots cannot be passed to Python workers.
    internal_schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(output_cols, schema)]
    )
    return (
        df.toDF(*input_cols)
        .mapInArrow(aggregate_batches, internal_schema)
        .toDF(*schema.names)
    )


def _compute_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], n_rows: int | None
) -> tuple[DataFrame, list[str]]:
    """Count the occurrences (``_n``) of each value in each column (``slot``) with one scan and one shuffle.

    Columns of the same type share a value column to keep rows narrow. Also returns each column's value column name.

    A plain ``groupBy`` holds every distinct value of a file split, and then of one of a fixed number of shuffle
    partitions. Large tables are instead pre-aggregated per batch, which collapses frequent values, and the partial
    counts are merged in partitions of bounded size.
    """
    fields = [df.schema[name] for name in columns]
    value_col_by_type = {
        dtype: f"_value_{index}"
        for index, dtype in enumerate(dict.fromkeys(f.dataType for f in fields))
    }
    stack_args = ", ".join(
        ", ".join(
            [
                str(slot),
                *[
                    known_sql(field) if field.dataType == dtype else "NULL"
                    for dtype in value_col_by_type
                ],
            ]
        )
        for slot, field in enumerate(fields)
    )
    stacked_df = df.selectExpr(
        *quote_identifiers(by),
        f"stack({len(fields)}, {stack_args}) AS (slot, {', '.join(value_col_by_type.values())})",
    )
    keys = quote_identifiers(stacked_df.columns)
    value_cols = [value_col_by_type[field.dataType] for field in fields]
    counts_df = stacked_df.groupBy(*keys).agg(F.count("*").alias("_n"))
    n_values = len(fields) * (df.count() if n_rows is None else n_rows)
    # Arrow cannot group by nested values.
    if (
        n_values > rows_per_task(stacked_df)
        and scalar_columns(stacked_df) == stacked_df.columns
    ):
        partial_df = _count_within_batches(
            df.selectExpr(*quote_identifiers(by), *map(known_sql, fields)),
            value_cols,
            counts_df.schema,
        )
        counts_df = (
            repartition_by_cell_count(partial_df, keys, n_values * len(keys))
            .groupBy(*keys)
            .agg(F.sum("_n").alias("_n"))
        )
    return counts_df, value_cols


def value_counts(
    df: DataFrame, columns: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Return the frequency (``n_rows``) of each non-missing ``value``, cast to string, per ``column_name``."""
    counts_df, value_cols = _compute_value_counts(df, columns, (), n_rows)
    value = F.coalesce(
        *[F.col(value_col).cast("string") for value_col in dict.fromkeys(value_cols)]
    ).alias("value")
    return counts_df.select(
        slot_to_column_name(columns), value, F.col("_n").alias("n_rows")
    ).filter("value IS NOT NULL")


def compute_modes(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per group with each column's mode, ignoring missing values. Ties resolve to the smallest value."""
    counts_df, value_cols = _compute_value_counts(df, columns, by, n_rows)
    mode_exprs = [
        F.expr(
            f"min(struct(-_n, {value_col})) FILTER (WHERE slot = {slot} AND {value_col} IS NOT NULL)"
        )[value_col].alias(name)
        for slot, (name, value_col) in enumerate(zip(columns, value_cols))
    ]
    return counts_df.groupBy(*quote_identifiers(by)).agg(*mode_exprs)


@any_group_names
def census(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Return exact ``n_rows``, ``n_missing``, ``n_distinct`` and ``n_nonzero`` per column, with redundancy flags.

    Only numeric 0 and boolean false count as zero; missing values count as nonzero.
    """
    columns, group_cols = (
        _exclude_group_columns(scalar_columns(df), by) if columns is None else columns
    ), quote_identifiers(by)
    # Empty input still yields one row per column when ungrouped, but no rows when grouped.
    seed_rows = [] if by else [(slot, 0, False, False) for slot in range(len(columns))]
    count_schema = StructType.fromDDL(
        "slot int, _n long, is_known boolean, is_zero boolean"
    )
    values_df = local_table(
        df.sparkSession,
        seed_rows,
        StructType([*df.select(*group_cols).schema, *count_schema]),
    ).coalesce(1)
    if columns:
        counts_df, value_cols = _compute_value_counts(df, columns, by, n_rows)
        values_df = values_df.union(
            counts_df.selectExpr(
                *group_cols, "slot", "_n", *_value_predicates_sql(counts_df, value_cols)
            )
        )
    totals_df = values_df.groupBy(*group_cols, "slot").agg(
        *[F.expr(sql).alias(name) for name, sql in _COUNT_EXPRESSIONS.items()]
    )
    return totals_df.select(
        *group_cols, slot_to_column_name(columns), *_COUNT_EXPRESSIONS
    ).withColumns(redundancy_flags(rules))


def _value_predicates_sql(counts_df: DataFrame, value_cols: Sequence[str]) -> list[str]:
    dtypes = {name: counts_df.schema[name].dataType for name in value_cols}
    not_null_checks = [f"{name} IS NOT NULL" for name in dtypes]
    zero_checks = [
        f"double({name}) <=> 0D"
        for name, dtype in dtypes.items()
        if isinstance(dtype, (NumericType, BooleanType))
    ]
    return [
        f"{' OR '.join(not_null_checks)} AS is_known",
        f"{' OR '.join(['false', *zero_checks])} AS is_zero",
    ]


def compute_modes_and_profile(
    df: DataFrame,
    impute_columns: Sequence[str],
    columns: Sequence[str],
    rules: CleaningRules = DEFAULT_RULES,
    n_rows: int | None = None,
) -> tuple[dict[str, object], DataFrame]:
    """Return the modes of ``impute_columns`` and the ``census`` that ``columns`` will have after mode imputation.

    Both are derived from the same value counts, so the table is scanned and shuffled only once. A column with only
    missing values has no mode.
    """
    if not impute_columns:
        return {}, census(df, columns, rules, n_rows=n_rows)
    all_columns = list(dict.fromkeys([*impute_columns, *columns]))
    counts_df, value_cols = _compute_value_counts(df, all_columns, (), n_rows)
    mode_exprs = [
        F.expr(
            f"min(struct(-_n, {value_col})) FILTER (WHERE slot < {len(impute_columns)} AND is_known)"
        )[value_col].alias(value_col)
        for value_col in dict.fromkeys(value_cols[: len(impute_columns)])
    ]
    count_exprs = [F.expr(sql).alias(name) for name, sql in _COUNT_EXPRESSIONS.items()]
    modes = {}
    totals = dict.fromkeys(all_columns, (0, 0, 0, 0))
    flagged_df = counts_df.selectExpr(
        "*", *_value_predicates_sql(counts_df, value_cols)
    )
    for row in flagged_df.groupBy("slot").agg(*count_exprs, *mode_exprs).collect():
        name, n_missing, n_nonzero = all_columns[row.slot], row.n_missing, row.n_nonzero
        if name in impute_columns and row.n_distinct:
            modes[name] = row[value_cols[row.slot]]
            n_missing, n_nonzero = 0, n_nonzero - n_missing * (modes[name] == 0)
        totals[name] = row.n_rows, n_missing, row.n_distinct, n_nonzero
    schema = ", ".join(
        ["column_name string", *[f"{name} long" for name in _COUNT_EXPRESSIONS]]
    )
    profile_df = local_table(
        df.sparkSession, [(name, *totals[name]) for name in columns], schema
    )
    return modes, profile_df.withColumns(redundancy_flags(rules))
