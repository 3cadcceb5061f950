"""Missing value imputation. Non-missing values are preserved, and imputed numeric columns are cast to double."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from tidyloom.functions.columns import (
    any_group_names,
    categorical_columns,
    column,
    known_sql,
    number,
    numeric_columns,
    quote_identifiers,
    scalar_columns,
    temporal_columns,
)
from tidyloom.functions.rules import DEFAULT_RULES, CleaningRules, choose_imputation
from tidyloom.operators import statistics
from tidyloom.operators.census import missing_rates, compute_modes
from tidyloom.operators.column_summary import (
    ColumnBins,
    ranges_to_bins,
    merge_ranges,
    range_aggregates,
    refine_bins_for_imputation,
    impute_bins,
)
from tidyloom.operators.joins import lookup
from tidyloom.operators.log import Decision, LoggedResult
from tidyloom.operators.prune import drop_columns_with_log
from tidyloom.operators.series import LAYOUT_COLUMNS, ChunkedSeries, Series, has_missing
from tidyloom.runtime import (
    run_concurrently,
    materialize_with_count,
    materialize_with_metrics,
    release,
)


def fit_fill_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rules: CleaningRules = DEFAULT_RULES,
    binned: ColumnBins | None = None,
) -> DataFrame:
    """Compute ``fill_method`` and ``fill_value`` per numeric column: mean if normally distributed, else median."""
    stats = statistics.describe(
        df, columns, by, rules=rules, binned=binned
    ).withColumns(choose_imputation())
    return stats.select(
        *quote_identifiers(by), "column_name", "fill_method", "fill_value"
    )


def apply_fill_values(
    df: DataFrame,
    fill_values: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    field: str = "fill_value",
) -> DataFrame:
    """Impute numeric columns with ``field`` from ``fill_values``, which has one row per group and column."""
    joined_df, parameters = statistics.attach_parameters(
        df, fill_values, columns, [field], by
    )
    fill_exprs = {
        name: F.coalesce(number(name), parameters[name][field]) for name in columns
    }
    return joined_df.withColumns(fill_exprs).select(*quote_identifiers(df.columns))


@any_group_names
def fill_with_mean(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return apply_fill_values(
        df, statistics.moments(df, columns, by), columns, by, "mean"
    )


@any_group_names
def fill_with_median(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return apply_fill_values(
        df,
        statistics.quantiles(df, columns, by, {"median": 0.5}),
        columns,
        by,
        "median",
    )


@any_group_names
def fill_with_mode(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute with the mode of the column or group, breaking ties by the smallest value."""
    aliases = {name: f"_mode_{slot}" for slot, name in enumerate(columns)}
    modes = compute_modes(df, columns, by).withColumnsRenamed(aliases)
    if by:
        joined_df = lookup(df, modes, by)
    else:
        joined_df = df.withColumn(
            "_modes", modes.select(F.struct("*")).scalar()
        ).select("*", "_modes.*")
    fill_exprs = {
        name: F.coalesce(F.expr(known_sql(df.schema[name])), F.col(alias))
        for name, alias in aliases.items()
    }
    return joined_df.withColumns(fill_exprs).select(*quote_identifiers(df.columns))


def fill_with_constants(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Fill nulls with the per-column values in ``constants``, ignoring columns that are not in ``df``."""
    return df.withColumns(
        {
            name: F.coalesce(column(name), F.lit(value))
            for name, value in constants.items()
            if name in df.columns
        }
    )


def forward_fill(df: DataFrame, columns: Sequence[str], series: Series) -> DataFrame:
    """Forward-fill each series with its last non-missing value. Leading missing values are not filled."""
    return series.split(df, complete_in=columns).fill(df, carry_forward=columns)


def interpolate(df: DataFrame, columns: Sequence[str], series: Series) -> DataFrame:
    """Interpolate each series linearly by row position. Leading and trailing gaps take the nearest known value."""
    return series.split(df, complete_in=columns).fill(df, interpolate=columns)


def count_missing(df: DataFrame, columns: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Return the row count and the missing value count per column, omitting complete columns."""
    rates = missing_rates(df, columns).collect()
    return rates[0].n_rows if rates else 0, {
        row.column_name: row.n_missing for row in rates if row.n_missing
    }


def fill_auto(
    df: DataFrame,
    columns: Sequence[str],
    series: Series,
    *,
    in_time_order: bool = False,
) -> LoggedResult:
    """Impute ``columns`` with an ``Imputer`` and log any remaining missing values."""
    n_rows, missing_counts = count_missing(df, scalar_columns(df, columns))
    cast_df = df.withColumns(
        {name: number(name) for name in numeric_columns(df, columns)}
    )
    return Imputer(series, n_rows, in_time_order).repair(cast_df, missing_counts)


class Imputer:
    """Imputes each column of one table based on its type and distribution. Can be applied repeatedly.

    Numeric columns are interpolated if the rows are ``in_time_order``, and otherwise use the mean or median.
    String and boolean columns use the mode. Temporal columns are forward-filled along ``series``.
    Bin counts passed as ``binned`` are not recomputed. The ``binned`` attribute then holds the bins after imputation,
    and ``constants`` the latest fill values. With ``defer_modes``, mode imputation is logged but not applied, for
    callers that compute value counts later anyway.

    Interpolation and forward fill materialize their result and, in the same pass, bin the numeric columns in
    ``measure`` that are still present. If the last call materialized only the incomplete rows, the ``refilled``
    attribute holds them.
    """

    def __init__(
        self,
        series: Series,
        n_rows: int,
        in_time_order: bool = False,
        rules: CleaningRules = DEFAULT_RULES,
        *,
        defer_modes: bool = False,
        measure: Sequence[str] = (),
    ) -> None:
        self._series = series
        self._n_rows = n_rows
        self._in_time_order = in_time_order
        self._rules = rules
        self._defer_modes = defer_modes
        self._measure = measure
        self._chunks: ChunkedSeries | None = None
        self._gaps_left: dict[str, int] = {}
        self.binned: ColumnBins = {}
        self.constants: dict[str, float] = {}
        self.refilled: DataFrame | None = None

    def chunks(self, df: DataFrame, complete_in: Sequence[str] = ()) -> ChunkedSeries:
        """Return the chunked series, sampling its chunk boundaries lazily on first use."""
        if self._chunks:
            return self._chunks.for_any_values()
        self._chunks = self._series.split(df, self._n_rows, complete_in)
        return self._chunks

    def _fit(
        self, df: DataFrame, columns: Sequence[str], binned: ColumnBins
    ) -> tuple[list[Row], ColumnBins]:
        if not columns:
            return [], binned
        refined_bins = refine_bins_for_imputation(
            df, binned, statistics.QUARTILES.values()
        )
        return (
            fit_fill_values(df, columns, (), self._rules, refined_bins).collect(),
            refined_bins,
        )

    def fill(
        self,
        df: DataFrame,
        missing_counts: Mapping[str, int],
        binned: ColumnBins | None = None,
        *,
        keep_layout: bool = False,
    ) -> tuple[LoggedResult, dict[str, int]]:
        """Impute the columns in ``missing_counts`` and return the result with the remaining missing counts.

        Counts for numeric columns need not be exact, as long as they exceed those left by the previous call. With
        ``keep_layout``, a table that had to be sorted gains helper columns that let the next call skip the sort.
        """
        numeric_cols = numeric_columns(df, missing_counts)
        categorical_cols = categorical_columns(df, missing_counts)
        temporal_cols = temporal_columns(df, missing_counts)
        interpolate_cols, statistic_cols = (
            (numeric_cols, []) if self._in_time_order else ([], numeric_cols)
        )
        # Skip the sort for values that an earlier pass over the series could not fill, as they would stay missing.
        series_cols = [
            name
            for name in interpolate_cols + temporal_cols
            if missing_counts[name] != self._gaps_left.get(name)
        ]
        mode_cols = [] if self._defer_modes else categorical_cols
        (fill_values, binned), modes, chunks = run_concurrently(
            df.sparkSession,
            lambda: self._fit(df, statistic_cols, binned or {}),
            lambda: (
                compute_modes(df, mode_cols, n_rows=self._n_rows).collect()[0].asDict()
                if mode_cols
                else {}
            ),
            lambda: self.chunks(df, series_cols) if series_cols else None,
        )
        fill_exprs = {
            row.column_name: F.coalesce(number(row.column_name), F.lit(row.fill_value))
            for row in fill_values
        }
        result_df = fill_with_constants(df.withColumns(fill_exprs), modes)
        remaining = {
            name: n
            for name, n in missing_counts.items()
            if n == self._n_rows or name in interpolate_cols + temporal_cols
        }
        remaining |= {
            row.column_name: self._n_rows
            for row in fill_values
            if row.fill_value is None
        }
        self.constants = {
            row.column_name: row.fill_value
            for row in fill_values
            if row.fill_value is not None
        }
        reusable_bins = {
            name: counts
            for name, counts in binned.items()
            if name not in missing_counts or name in self.constants
        }
        self.binned = impute_bins(reusable_bins, self.constants)
        self.refilled = None
        if series_cols:
            measure = [name for name in self._measure if name in df.columns]
            if set(LAYOUT_COLUMNS) <= set(df.columns) and set(series_cols) <= set(
                numeric_cols
            ):
                materialized = _refill_incomplete_rows(
                    result_df, series_cols, chunks, measure
                )
                result_df, self.refilled = (
                    result_df.filter(~has_missing(series_cols)).unionByName(
                        materialized.rows
                    ),
                    materialized.rows,
                )
            else:
                materialized = _fill_in_order(
                    result_df, series_cols, chunks, measure, keep_layout
                )
                result_df = materialized.rows
            remaining |= materialized.gaps
            self.binned = {
                **ranges_to_bins(measure, materialized.ranges),
                **self.binned,
            }
        self._gaps_left = {name: n for name, n in remaining.items() if n}

        methods = {row.column_name: row.fill_method for row in fill_values}
        for method, names in (
            ("interpolate", interpolate_cols),
            ("mode", categorical_cols),
            ("ffill", temporal_cols),
        ):
            methods |= dict.fromkeys(names, method)
        return (
            LoggedResult(
                result_df,
                [Decision(name, "impute", methods[name]) for name in missing_counts],
            ),
            self._gaps_left,
        )

    def repair(
        self,
        df: DataFrame,
        missing_counts: Mapping[str, int],
        drop: Collection[str] = (),
        binned: ColumnBins | None = None,
    ) -> LoggedResult:
        """Drop the incomplete columns listed in ``drop``, impute the others once, and log remaining missing values."""
        result_df, drop_log = drop_columns_with_log(
            df,
            [
                Decision(name, "drop", "manual")
                for name in missing_counts
                if name in drop
            ],
        )
        (result_df, fill_log), remaining = self.fill(
            result_df,
            {name: n for name, n in missing_counts.items() if name not in drop},
            binned,
        )
        unresolved_log = [
            Decision(name, "unresolved", "missing", n) for name, n in remaining.items()
        ]
        return LoggedResult(result_df, drop_log + fill_log + unresolved_log)


class _MaterializedResult(NamedTuple):
    """Materialized ``rows``, their remaining missing counts (``gaps``), and the results of ``range_aggregates``."""

    rows: DataFrame
    gaps: dict[str, int]
    ranges: Mapping[str, float]


def _materialize_with_stats(
    df: DataFrame, label: str, columns: Sequence[str], measure: Sequence[str]
) -> _MaterializedResult:
    """Materialize ``df`` to avoid sorting it again later, collecting null counts and ranges in the same pass."""
    null_counts = [
        F.count_if(column(name).isNull()).alias(f"gaps_{i}")
        for i, name in enumerate(columns)
    ]
    materialized_df, metrics = materialize_with_metrics(
        df, label, *null_counts, *range_aggregates(measure)
    )
    return _MaterializedResult(
        materialized_df,
        {name: metrics[f"gaps_{i}"] for i, name in enumerate(columns)},
        metrics,
    )


def _fill_in_order(
    df: DataFrame,
    columns: Sequence[str],
    chunks: ChunkedSeries,
    measure: Sequence[str],
    keep_layout: bool,
) -> _MaterializedResult:
    numeric_cols = numeric_columns(df, columns)
    temporal_cols = temporal_columns(df, columns)
    filled_df = chunks.fill(
        df,
        interpolate=numeric_cols,
        carry_forward=temporal_cols,
        keep_layout=keep_layout,
    )
    return _materialize_with_stats(filled_df, "filled", columns, measure)


def _refill_incomplete_rows(
    df: DataFrame, columns: Sequence[str], chunks: ChunkedSeries, measure: Sequence[str]
) -> _MaterializedResult:
    """Shuffle, impute and materialize only the incomplete rows. The returned ranges also cover the complete rows."""
    observation = Observation()
    # Observed aggregates do not share subexpressions, so compute the completeness flag once up front.
    flagged_df = df.withColumn("_is_whole", ~has_missing(columns))
    observed_df = flagged_df.observe(
        observation, *range_aggregates(measure, among=F.col("_is_whole"))
    ).drop("_is_whole")
    gap_context_df, n_rows = materialize_with_count(
        chunks.around_gaps(observed_df, columns), "gaps"
    )
    materialized = _materialize_with_stats(
        chunks.refill(gap_context_df, columns, n_rows), "refilled", columns, measure
    )
    release(gap_context_df)
    return materialized._replace(
        ranges=merge_ranges(measure, observation.get, materialized.ranges)
    )
