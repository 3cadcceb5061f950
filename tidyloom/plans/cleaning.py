"""Adaptive cleaning pipeline for a single table of any size, in six sequential stages.

1. Drop columns with too many missing values.
2. Impute missing values in the remaining columns.
3. Scale each numeric column with a method suited to its distribution.
4. Detect and treat outliers.
5. Re-impute or drop columns that now have missing values.
6. Drop nearly unique and nearly empty columns.

No stage removes rows. Statistics take a few column-pruned scans, each covering dozens of columns, and are shared across
stages: the counts used to select an imputation method also describe the imputed column, and the counts for stage 6 also
provide the modes, which no earlier stage needs. Rows are shuffled at most once, for sorting; stage 5 then shuffles only
the rows with a nulled value and their neighbours. Both passes also serve as the first scan for the next statistics.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyloom.functions.columns import (
    number,
    numeric_columns,
    resolve_columns,
    quote_identifiers,
    require_columns,
    scalar_columns,
)
from tidyloom.functions.rules import (
    CROSS_SECTIONAL,
    DEFAULT_RULES,
    PANEL,
    TIME_SERIES,
    CleaningRules,
    outlier_bounds,
)
from tidyloom.functions.stl import Cycle
from tidyloom.operators import charts, isolation, outliers, seasonal
from tidyloom.operators.census import census, compute_modes_and_profile
from tidyloom.operators.classify import infer_shape
from tidyloom.operators.column_summary import ColumnBins, bin_columns
from tidyloom.operators.impute import Imputer, count_missing, fill_with_constants
from tidyloom.operators.log import Decision, LoggedResult, build_log_table
from tidyloom.operators.prune import (
    assess_missing_values,
    drop_incomplete_columns,
    drop_redundant_columns,
)
from tidyloom.operators.scale import describe_scaled, fit_scalings, scale_auto
from tidyloom.operators.series import Series
from tidyloom.plans.flagged_cells import store_flagged_cells
from tidyloom.plans.stage_charts import Snapshot, write_stage_charts
from tidyloom.runtime import (
    run_concurrently,
    local_table,
    materialize,
    collect_to_local_table,
)
from tidyloom.sources.formats import write_csv, write_parquet, write_report
from tidyloom.sources.tables import Source, read_table

_ROW_KEY = "_row_key"
_DETECTORS_WITHOUT_BOUNDS = ("seasonal", "isolation")


@dataclass(frozen=True)
class CleaningSpec:
    """Cleaning configuration for one table.

    Attributes:
        id_column: the entity identifier. Like the other role columns, it passes through every stage unchanged.
        time_column: the time of each row.
        row_key: a unique column that breaks ties between rows with the same time. Defaults to read order.
        shape: "cross_sectional", "time_series" or "panel"; inferred from the role columns if None.
        exclude: additional pass-through columns, by name or 1-based position.
        keep: columns that stage 6 must not drop.
        treatment: outlier treatment: "null", "clip", "mean" or "keep", for all columns or per column.
        period: rows per seasonal cycle. If set, outliers in series are detected from seasonal residuals.
        scalings: per-column overrides for the automatically selected scaling method.
        unit_range: whether stage 3 ends by rescaling every numeric column to [0, 1].
        drop_if_incomplete: columns that stage 5 drops instead of re-imputing.
        mark_column: name of an optional output column indicating whether the isolation forest flagged the row.
        stage_charts: whether to also write the distributions at stages 2, 4 and 5, costing about one scan each.
    """

    id_column: str | None = None
    time_column: str | None = None
    row_key: str | None = None
    shape: str | None = None
    exclude: str | Sequence[str | int] = ()
    keep: Sequence[str] = ()
    treatment: outliers.Treatment = "null"
    period: int | None = None
    scalings: Mapping[str, str] = field(default_factory=dict)
    unit_range: bool = False
    drop_if_incomplete: Sequence[str] = ()
    mark_column: str | None = None
    stage_charts: bool = False
    rules: CleaningRules = DEFAULT_RULES

    @property
    def roles(self) -> list[str]:
        return list(
            dict.fromkeys(
                name
                for name in (self.id_column, self.time_column, self.row_key)
                if name
            )
        )


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned table, decision log, input missing rates, scaled columns, outliers and any seasonal components.

    ``binned`` holds the bins of measures whose final values were binned during cleaning. ``snapshots`` capture the
    table after each imputation and at the start of stage 4.
    """

    table: DataFrame
    log: list[Decision]
    missing_rates: DataFrame
    measures: list[str]
    flagged_cells: DataFrame
    components: DataFrame | None = None
    binned: ColumnBins = field(default_factory=dict)
    snapshots: Sequence[Snapshot] = ()


def resolve_table_shape(df: DataFrame, spec: CleaningSpec) -> str:
    """Validate the role columns and return the configured shape, or infer it from the data if unset."""
    require_columns(df, spec.roles)
    required_cols = {
        CROSS_SECTIONAL: [],
        TIME_SERIES: [spec.time_column],
        PANEL: [spec.id_column, spec.time_column],
    }
    if spec.shape is None:
        return (
            infer_shape(df, spec.id_column, spec.time_column)
            if spec.time_column
            else CROSS_SECTIONAL
        )
    if spec.shape not in required_cols or not all(required_cols[spec.shape]):
        raise ValueError(
            f"The shape {spec.shape!r} is unknown, or lacks the id or time column that it needs."
        )
    return spec.shape


def clean(df: DataFrame, spec: CleaningSpec) -> CleaningResult:
    """Run the six cleaning stages."""
    shape = resolve_table_shape(df, spec)
    rules = spec.rules
    passthrough_cols = {*spec.roles, *resolve_columns(df.columns, spec.exclude)}
    included_cols = [
        name for name in scalar_columns(df) if name not in passthrough_cols
    ]
    row_key = spec.row_key or _ROW_KEY
    table = (
        df
        if spec.row_key
        else materialize(df.withColumn(row_key, F.monotonically_increasing_id()))
    )
    log: list[Decision] = []
    snapshots: list[Snapshot] = []

    def record_stage(stage: int, result: LoggedResult) -> DataFrame:
        log.extend(decision._replace(stage=stage) for decision in result.log)
        if imputed_cols := [
            decision.column_name
            for decision in result.log
            if decision.action == "impute"
        ]:
            snapshots.append(Snapshot(stage, result.table, imputed_cols))
        return result.table

    def get_remaining_cols() -> list[str]:
        return [name for name in included_cols if name in table.columns]

    # Unless numeric columns are interpolated, the missing-value scan also serves as the first scan of stages 2 and 3.
    is_time_ordered, numeric_cols = shape != CROSS_SECTIONAL, numeric_columns(
        df, included_cols
    )
    binned = (
        {}
        if is_time_ordered
        else bin_columns(
            table,
            numeric_cols,
            [name for name in df.columns if name not in numeric_cols],
        )
    )
    assessment = assess_missing_values(
        table.drop(_ROW_KEY),
        [name for name in df.columns if name not in included_cols],
        rules,
        binned,
    )
    assessment_rows = assessment.collect()
    n_rows = assessment_rows[0].n_rows
    table = record_stage(1, drop_incomplete_columns(table, assessment))
    # Carry raw numeric values in trace columns until stage 4. After that, only flagged values are retained.
    numeric_cols = numeric_columns(table, get_remaining_cols())
    trace_cols = {name: f"_trace_{index}" for index, name in enumerate(numeric_cols)}
    table = table.withColumns(
        {trace_col: number(name) for name, trace_col in trace_cols.items()}
    )

    sort_keys = [spec.time_column, row_key] if is_time_ordered else [row_key]
    series = Series(sort_keys, [spec.id_column] if shape == PANEL else [])
    unbinned_cols = [name for name in numeric_cols if name not in binned]
    imputer = Imputer(
        series, n_rows, is_time_ordered, rules, defer_modes=True, measure=unbinned_cols
    )
    missing_counts = {
        row.column_name: row.n_missing
        for row in assessment_rows
        if row.decision == "fill"
    }
    imputation_result, missing_counts = imputer.fill(
        table, missing_counts, binned, keep_layout=is_time_ordered
    )
    table = record_stage(2, imputation_result)

    scalings = fit_scalings(
        table, numeric_cols, spec.scalings or "auto", rules=rules, binned=imputer.binned
    )
    snapshots[:] = [snapshot._replace(statistics=scalings) for snapshot in snapshots]
    table = record_stage(
        3, scale_auto(table, numeric_cols, unit_range=spec.unit_range, fitted=scalings)
    )

    stats = describe_scaled(table, scalings, unit_range=spec.unit_range, rules=rules)
    snapshots.append(Snapshot(4, table, numeric_cols, stats))
    detector = "iqr" if is_time_ordered else "auto"
    detection, components = (
        outliers.detect_by_bounds(table, stats, detector, rules),
        None,
    )
    if is_time_ordered and spec.period and numeric_cols:
        detection = seasonal.detect_by_residuals(
            detection, imputer.chunks(table), Cycle(spec.period), rules
        )
        detector = "seasonal"
        components = seasonal.component_rows(detection.table, numeric_cols, spec.roles)
    elif not is_time_ordered and len(numeric_cols) > rules.wide_columns:
        detector, detection = "isolation", isolation.detect_isolated_rows(
            table, numeric_cols, row_key, rules
        )
    trace_exprs = {
        trace_col: F.when(detection.flags[name], F.array(trace_col, number(name)))
        for name, trace_col in trace_cols.items()
    }
    traced_detection = detection._replace(
        table=detection.table.withColumns(trace_exprs)
    )
    outlier_cols = (
        None
        if detector in _DETECTORS_WITHOUT_BOUNDS
        else outliers.columns_with_outliers(stats, detector, rules)
    )
    treatment_result = outliers.treat(
        traced_detection, stats, spec.treatment, rules, outlier_cols
    )
    table = record_stage(4, treatment_result)

    nulled_counts = {
        decision.column_name: decision.n_cells or 1
        for decision in treatment_result.log
        if decision.reason == "null"
    }
    missing_counts = {
        name: n
        for name in get_remaining_cols()
        if (n := missing_counts.get(name, 0) + nulled_counts.get(name, 0))
    }
    audit_args = (
        row_key,
        trace_cols,
        _resolve_detectors(stats, detector, rules),
        [decision.column_name for decision in treatment_result.log],
    )
    if is_time_ordered:
        table = record_stage(
            5, imputer.repair(table, missing_counts, spec.drop_if_incomplete)
        )
        # All nulled and re-imputed cells are in the small subset of rows that stage 5 materialized.
        all_reimputed = all(
            decision.reason == "null" and decision.column_name in table.columns
            for decision in treatment_result.log
        )
        flagged_cells = store_flagged_cells(
            (
                imputer.refilled
                if all_reimputed and imputer.refilled is not None
                else table
            ),
            *audit_args,
        )
    else:
        # Nulled cells are imputed with one constant per column, so the scan that stores them is reused by stage 5.
        flagged_cells = store_flagged_cells(table, *audit_args, measure=numeric_cols)
        table = record_stage(
            5,
            imputer.repair(
                table, missing_counts, spec.drop_if_incomplete, flagged_cells.ranges
            ),
        )
    dropped_cols = [name for name in numeric_cols if name not in table.columns]

    mode_cols = [
        name
        for name in get_remaining_cols()
        if any(
            decision.column_name == name and decision.reason == "mode"
            for decision in log
        )
    ]
    drop_candidates = [name for name in get_remaining_cols() if name not in spec.keep]
    modes, profile = compute_modes_and_profile(
        table, mode_cols, drop_candidates, rules, n_rows
    )
    table = fill_with_constants(table, modes)
    table = record_stage(
        6,
        drop_redundant_columns(table, get_remaining_cols(), spec.keep, rules, profile),
    )

    output_cols = quote_identifiers(
        name for name in df.columns if name in table.columns
    )
    if spec.mark_column:
        is_isolated = (
            F.col(isolation.IS_ISOLATED)
            if isolation.IS_ISOLATED in table.columns
            else F.lit(False)
        )
        output_cols.append(is_isolated.alias(spec.mark_column))
    return CleaningResult(
        table.select(*output_cols),
        [
            (
                decision._replace(n_cells=flagged_cells.counts[decision.column_name])
                if decision.action == "outlier"
                else decision
            )
            for decision in log
        ],
        assessment,
        numeric_columns(table, get_remaining_cols()),
        flagged_cells.with_outcome(imputer.constants, dropped_cols, table.columns),
        components,
        imputer.binned,
        [
            snapshot._replace(
                table=fill_with_constants(snapshot.table, modes), n_rows=n_rows
            )
            for snapshot in snapshots
        ],
    )


def _resolve_detectors(
    stats: DataFrame, detector: str, rules: CleaningRules
) -> dict[str, tuple]:
    """Return each column's outlier detector and bounds. Isolation forest and seasonal detectors have no bounds."""
    if detector in _DETECTORS_WITHOUT_BOUNDS:
        return {row.column_name: (detector, None, None) for row in stats.collect()}
    rows = stats.withColumns(outlier_bounds(detector, rules)).collect()
    return {
        row.column_name: (row.detector, row.lower_bound, row.upper_bound)
        for row in rows
    }


def repair_and_prune(
    df: DataFrame,
    columns: Sequence[str],
    series: Series,
    drop: Collection[str] = (),
    keep: Collection[str] = (),
    rules: CleaningRules = DEFAULT_RULES,
) -> tuple[LoggedResult, DataFrame]:
    """Run only stages 5 and 6, and report each column's missing counts, distinct count and outcome."""
    n_rows, missing_counts = count_missing(df, columns)
    repair_result = Imputer(series, n_rows, rules=rules).repair(
        df, missing_counts, drop
    )
    remaining_cols = [name for name in columns if name in repair_result.table.columns]
    profile = collect_to_local_table(
        census(repair_result.table, remaining_cols, rules, n_rows=n_rows)
    )
    prune_result = drop_redundant_columns(
        repair_result.table, remaining_cols, keep, rules, profile
    )

    log = repair_result.log + prune_result.log
    counts_after = {
        row.column_name: (row.n_missing, row.n_distinct) for row in profile.collect()
    }
    outcomes = {
        decision.column_name: decision.reason
        for decision in log
        if decision.action == "drop"
    }
    rows = [
        (
            name,
            missing_counts.get(name, 0),
            *counts_after.get(name, (None, None)),
            outcomes.get(name, "kept"),
        )
        for name in columns
    ]
    schema = "column_name string, gaps_before long, gaps_after long, n_distinct long, outcome string"
    return LoggedResult(prune_result.table, log), local_table(
        df.sparkSession, rows, schema
    )


def write_log(spark: SparkSession, log: Iterable[Decision], path: str) -> None:
    write_report(build_log_table(spark, log), path)


def write_distributions(
    df: DataFrame,
    columns: Sequence[str],
    output: str,
    binned: ColumnBins | None = None,
    precomputed_stats: DataFrame | None = None,
) -> None:
    """Write ``histogram``, ``box_plot`` and ``density`` data for numeric columns from shared summary statistics."""
    chart_data = charts.distributions(df, columns, binned, precomputed_stats)
    run_concurrently(
        df.sparkSession,
        lambda: write_csv(chart_data.histogram, f"{output}/histogram"),
        lambda: write_report(chart_data.box_plot, f"{output}/box_plot"),
        lambda: write_csv(chart_data.density, f"{output}/density"),
    )


def run_cleaning(
    spark: SparkSession, source: Source, output: str, spec: CleaningSpec
) -> CleaningResult:
    """Read and clean ``source`` and write the results under ``output``, overwriting previous results.

    ``table``, ``log``, ``missing_rates``, ``histogram``, ``box_plot`` and ``density`` are CSV;
    ``flagged_cells`` and ``components`` are Parquet. ``spec.stage_charts`` adds the two ``write_stage_charts`` outputs.
    """
    result = clean(read_table(spark, source, verbatim=spec.roles), spec)
    snapshots, final_stats = list(result.snapshots), None
    if spec.stage_charts and (last_snapshot := snapshots[-1]).stage == 5:
        # Stage 6 does not modify numeric values, so compute quartiles once for both the stage 5 and final charts.
        final_stats = charts.chart_statistics(
            last_snapshot.table,
            sorted({*last_snapshot.numbers, *result.measures}),
            result.binned,
        )
        snapshots[-1] = last_snapshot._replace(statistics=final_stats)
    writes = [
        lambda: write_csv(result.table, f"{output}/table"),
        lambda: write_distributions(
            result.table, result.measures, output, result.binned, final_stats
        ),
        lambda: write_log(spark, result.log, f"{output}/log"),
        lambda: write_report(result.missing_rates, f"{output}/missing_rates"),
        lambda: write_parquet(result.flagged_cells, f"{output}/flagged_cells"),
    ]
    if result.components is not None:
        writes.append(lambda: write_parquet(result.components, f"{output}/components"))
    if spec.stage_charts:
        writes.append(lambda: write_stage_charts(spark, snapshots, output, spec.rules))
    run_concurrently(spark, *writes)
    return result
