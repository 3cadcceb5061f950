"""Drop duplicate rows and uninformative columns: high missing rate, nearly unique or nearly all zero."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.columns import (
    column,
    nan_to_null,
    resolve_columns,
    quote_identifiers,
)
from tidyloom.functions.rules import DEFAULT_RULES, CleaningRules, redundancy_reason
from tidyloom.operators.census import census, missing_rates
from tidyloom.operators.column_summary import ColumnBins, count_rows_and_missing
from tidyloom.operators.log import Decision, LoggedResult
from tidyloom.runtime import local_table


def assess_missing_values(
    df: DataFrame,
    exclude: str | Iterable[str | int] = (),
    rules: CleaningRules = DEFAULT_RULES,
    binned: ColumnBins | None = None,
) -> DataFrame:
    """Return missing-value statistics per column, with a ``decision``: "excluded", "drop", "fill" or "complete".

    ``exclude`` lists columns by name or position, as accepted by ``resolve_columns``. Pass precomputed bins for
    all columns as ``binned`` to avoid scanning the table.
    """
    excluded = resolve_columns(df.columns, exclude)

    def choose_action(name: str, missing_rate: float) -> str:
        if name in excluded:
            return "excluded"
        if missing_rate > rules.max_missing:
            return "drop"
        return "fill" if missing_rate else "complete"

    counts = (
        [(name, *count_rows_and_missing(binned[name])) for name in df.columns]
        if binned
        else missing_rates(df).collect()
    )
    rows = [
        (
            name,
            column_no,
            n_rows,
            n_missing,
            missing_rate := n_missing / max(n_rows, 1),
            choose_action(name, missing_rate),
        )
        for column_no, (name, n_rows, n_missing, *_) in enumerate(counts, 1)
    ]
    schema = "column_name string, column_no int, n_rows long, n_missing long, missing_rate double, decision string"
    return local_table(df.sparkSession, rows, schema)


def drop_incomplete_columns(df: DataFrame, assessment: DataFrame) -> LoggedResult:
    """Drop the columns that ``assess_missing_values`` flagged as exceeding the missing-rate threshold."""
    flagged = [row for row in assessment.collect() if row.decision == "drop"]
    return drop_columns_with_log(
        df,
        [
            Decision(row.column_name, "drop", "missing", row.n_missing)
            for row in flagged
        ],
    )


def drop_redundant_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Collection[str] = (),
    rules: CleaningRules = DEFAULT_RULES,
    counts: DataFrame | None = None,
) -> LoggedResult:
    """Drop any of ``columns`` that are nearly unique or nearly all zero, except those in ``keep``.

    Continuous measures are nearly unique by nature, so they usually belong in ``keep``. Pass a precomputed
    ``census`` result as ``counts`` to reuse it.
    """
    candidates = [name for name in columns if name not in keep]
    if not candidates:
        return LoggedResult(df, [])
    counts = census(df, candidates, rules) if counts is None else counts
    reasons = dict(counts.select("column_name", redundancy_reason(rules)).collect())
    return drop_columns_with_log(
        df,
        [Decision(name, "drop", reasons[name]) for name in candidates if reasons[name]],
    )


def drop_columns_with_log(df: DataFrame, decisions: list[Decision]) -> LoggedResult:
    to_drop = {decision.column_name for decision in decisions}
    return LoggedResult(
        df.select(
            *quote_identifiers(name for name in df.columns if name not in to_drop)
        ),
        decisions,
    )


def drop_duplicate_rows(df: DataFrame, row_key: str) -> DataFrame:
    """Deduplicate on all columns except ``row_key``, keeping the lowest key and adding an ``n_copies`` count.

    Partial aggregation combines duplicates before the shuffle, so heavily duplicated rows do not cause skew.
    """
    dedup_columns = quote_identifiers(name for name in df.columns if name != row_key)
    deduped_df = (
        nan_to_null(df)
        .groupBy(*dedup_columns)
        .agg(F.min(column(row_key)).alias(row_key), F.count("*").alias("n_copies"))
    )
    return deduped_df.select(*quote_identifiers(df.columns), "n_copies")


def preview(df: DataFrame, row_key: str, n_rows: int = 5) -> DataFrame:
    """Return the ``n_rows`` rows with the lowest keys, using a per-partition top-N instead of a full sort."""
    return nan_to_null(df).orderBy(column(row_key)).limit(n_rows)
