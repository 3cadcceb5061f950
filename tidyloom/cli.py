"""Catalog, clean, merge and export tabular and text data on Spark."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidyloom.functions.rules import (
    CROSS_SECTIONAL,
    PANEL,
    TIME_SERIES,
    OUTLIER_TREATMENTS,
    CleaningRules,
)
from tidyloom.operators.merge import MergeStep
from tidyloom.operators.text.word_lists import read_lexicon
from tidyloom.operators.text.words import Language
from tidyloom.plans.catalog import run_catalog
from tidyloom.plans.clean_files import FileChoices, run_file_cleaning, write_charts
from tidyloom.plans.cleaning import CleaningSpec, run_cleaning
from tidyloom.plans.convert import convert_headerless
from tidyloom.plans.deliveries import run_delivery
from tidyloom.plans.handover import run_handover
from tidyloom.plans.merging import run_merge
from tidyloom.plans.prepare import STAGES, PreparationPipeline
from tidyloom.plans.word_tables import run_annotation, run_word_counts
from tidyloom.queries import all_queries
from tidyloom.session import get_session, session_setting
from tidyloom.sources.files import read_folder
from tidyloom.sources.formats import write_csv, write_parquet
from tidyloom.sources.tables import read_table


def _parse_names(text: str) -> list[str]:
    return [name.strip() for name in text.split(",") if name.strip()]


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.rpartition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_named_list(text: str) -> tuple[str, list[str]]:
    name, value = _parse_assignment(text)
    return name, _parse_names(value)


def _rules(options: argparse.Namespace) -> CleaningRules:
    return CleaningRules(
        **{field.name: getattr(options, field.name) for field in fields(CleaningRules)}
    )


def _build_cleaning_spec(options: argparse.Namespace) -> CleaningSpec:
    return CleaningSpec(
        id_column=options.id,
        time_column=options.time,
        row_key=options.row_key,
        shape=options.shape,
        exclude=options.exclude,
        keep=options.keep,
        treatment=dict(options.treat) or options.treatment,
        period=options.period,
        scalings=dict(options.scale),
        unit_range=options.unit_range,
        drop_if_incomplete=options.drop_if_incomplete,
        rules=_rules(options),
    )


def _build_file_choices(options: argparse.Namespace) -> FileChoices:
    exclude = [
        int(entry) if entry.isdecimal() else entry
        for entry in _parse_names(options.exclude)
    ]
    return FileChoices(
        exclude,
        dict(options.treat) or options.treatment,
        options.drop_if_incomplete,
        options.keep,
    )


def _load_language(spark: SparkSession, options: argparse.Namespace) -> Language:
    return Language.load(
        read_lexicon(spark, options.lexicon),
        options.stop_words,
        options.user_dictionary,
    )


def _read_source_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    roles = json.loads(options.roles.read_text("utf-8")) if options.roles else {}
    return read_folder(
        spark, options.source, roles={"*": (options.id, options.time), **roles}
    )


def _run_catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Classify a folder's files, organize them by class and write the file catalog."""
    run_catalog(spark, _read_source_files(spark, options), options.output)


def _run_clean_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean each table in a folder independently, as cross-sectional, time series or panel data."""
    files_df = _read_source_files(spark, options)
    rules = _rules(options)
    write_charts(
        run_file_cleaning(
            spark, files_df, options.output, _build_file_choices(options), rules
        ),
        options.output,
        rules,
    )


def _run_delivery(spark: SparkSession, options: argparse.Namespace) -> None:
    """Catalog a folder once, clean its tables, annotate its documents and report the status of every file."""
    files_df = _read_source_files(spark, options)
    labelled_df = read_table(spark, options.labelled)
    run_delivery(
        files_df,
        _load_language(spark, options),
        labelled_df,
        options.output,
        _build_file_choices(options),
        _rules(options),
    )


def _run_handover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean, annotate and merge a folder's files, then export each result as a separate CSV, with control totals."""
    files_df = _read_source_files(spark, options)
    labelled_df = read_table(spark, options.labelled)
    output_dir = options.output
    totals_df = run_handover(
        files_df,
        _load_language(spark, options),
        labelled_df,
        output_dir,
        _build_file_choices(options),
        _rules(options),
    )
    write_csv(totals_df, f"{output_dir}/control_totals")


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean one table and write it with its log and chart data."""
    run_cleaning(
        spark,
        options.source,
        options.output,
        replace(_build_cleaning_spec(options), stage_charts=options.stage_charts),
    )


def _run_prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Classify, clean, merge and export one table in resumable stages."""
    spec = _build_cleaning_spec(options)
    merge_steps = [
        MergeStep(path, read_table(spark, path, None, spec.roles), keys or None)
        for path, keys in options.merge
    ]
    pipeline = PreparationPipeline(
        spark, options.source, options.output, spec, merge_steps
    )
    if options.stage:
        pipeline.run_stage(options.stage)
    else:
        pipeline.run(resume=options.resume)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Left-join a folder's CSV files and workbooks onto the base file."""
    merge_options = {
        "order": options.order,
        "keys": dict(options.keys),
        "columns": dict(options.columns),
    }
    run_merge(spark, options.source, options.base, options.output, **merge_options)


def _words(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute word counts for a folder's .txt files, with annotations if labelled training data is provided."""
    language = _load_language(spark, options)
    if options.labelled:
        run_annotation(
            options.source,
            language,
            read_table(spark, options.labelled),
            options.output,
        )
    else:
        run_word_counts(options.source, language, options.output)


def _run_name_columns(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite headerless files as CSV with a header."""
    is_numeric_by_column = {name: name not in options.text for name in options.columns}
    convert_headerless(spark, options.source, is_numeric_by_column, options.output)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query over a folder of Parquet tables and write its result."""
    with session_setting(spark, "spark.tidyloom.outputDir", options.output):
        write_parquet(
            all_queries()[options.name](spark, options.source),
            f"{options.output}/{options.name}/result",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidyloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("source")
        subparser.add_argument("output")
        return subparser

    def add_repeatable_arg(
        options: argparse.ArgumentParser,
        flag: str,
        metavar: str,
        parse: Callable,
        help_text: str,
    ) -> None:
        options.add_argument(
            flag,
            metavar=metavar,
            type=parse,
            action="append",
            default=[],
            help=f"{help_text}; repeatable",
        )

    catalog = add_command("catalog", _run_catalog)
    clean_files = add_command("clean-files", _run_clean_files)
    clean = add_command("clean", _clean)
    prepare = add_command("prepare", _run_prepare)
    delivery_parsers = add_command("delivery", _run_delivery), add_command(
        "handover", _run_handover
    )
    for subparser in (catalog, clean_files, *delivery_parsers, clean, prepare):
        subparser.add_argument("--id", help="the entity column")
        subparser.add_argument("--time", help="the time column")
    for subparser in (catalog, clean_files, *delivery_parsers):
        subparser.add_argument(
            "--roles",
            type=Path,
            help="a JSON file that maps file names to their own [id, time]",
        )
    for subparser in (clean, prepare):
        subparser.add_argument(
            "--row-key", help="a unique column that orders rows of equal time"
        )
        subparser.add_argument(
            "--shape",
            choices=(CROSS_SECTIONAL, TIME_SERIES, PANEL),
            help="recognised if omitted",
        )
        subparser.add_argument(
            "--period",
            type=int,
            help="rows per cycle, to find outliers among seasonal residuals",
        )
        subparser.add_argument(
            "--unit-range",
            action="store_true",
            help="bring all scaled numbers into [0, 1]",
        )
        add_repeatable_arg(
            subparser,
            "--scale",
            "COLUMN=METHOD",
            _parse_assignment,
            "override the automatic scaling",
        )
    for subparser in (clean_files, *delivery_parsers, clean, prepare):
        subparser.add_argument(
            "--exclude",
            default="",
            help="columns to pass through, by name or position: 1,3,notes",
        )
        subparser.add_argument(
            "--keep",
            type=_parse_names,
            default=[],
            help="columns never pruned as nearly unique or empty",
        )
        subparser.add_argument(
            "--drop-if-incomplete",
            type=_parse_names,
            default=[],
            help="columns not to fill a second time",
        )
        add_repeatable_arg(
            subparser,
            "--treat",
            "COLUMN=TREATMENT",
            _parse_assignment,
            "treat outliers by column, blanking all others",
        )
        subparser.add_argument(
            "--treatment",
            choices=OUTLIER_TREATMENTS,
            default="null",
            help="what happens to outliers",
        )
        threshold_group = subparser.add_argument_group(
            "thresholds, as described in tidyloom.functions.rules.Rules"
        )
        for field in fields(CleaningRules):
            flag = f"--{field.name.replace('_', '-')}"
            threshold_group.add_argument(
                flag,
                type=type(field.default),
                default=field.default,
                metavar=str(field.default),
            )
    clean.add_argument(
        "--stage-charts",
        action="store_true",
        help="also chart the columns inside stages 2, 4 and 5",
    )
    add_repeatable_arg(
        prepare,
        "--merge",
        "PATH=KEYS",
        _parse_named_list,
        "left-join a table, on all shared columns if KEYS is empty",
    )
    prepare.add_argument("--stage", choices=STAGES, help="run only this stage")
    prepare.add_argument(
        "--resume", action="store_true", help="continue after the last finished stage"
    )

    merge = add_command("merge", _merge)
    merge.add_argument(
        "--base", required=True, help="the file that the others are joined onto"
    )
    merge.add_argument(
        "--order",
        type=_parse_names,
        help="the files to merge; all others by name if omitted",
    )
    add_repeatable_arg(
        merge,
        "--keys",
        "FILE=COLUMNS",
        _parse_named_list,
        "join on these instead of all shared columns",
    )
    add_repeatable_arg(
        merge,
        "--columns",
        "FILE=COLUMNS",
        _parse_named_list,
        "add these instead of all new columns",
    )

    for subparser in (add_command("words", _words), *delivery_parsers):
        subparser.add_argument(
            "--lexicon",
            required=True,
            help="a table of word, freq and pos, or a .txt file of those",
        )
        subparser.add_argument("--stop-words", help="a file with one word per line")
        subparser.add_argument(
            "--user-dictionary", help="a file of lines 'word [freq] [tag]'"
        )
        help_text = (
            "a table of body and polarity (1 or -1) to train the sentiment model on"
        )
        subparser.add_argument(
            "--labelled", required=subparser in delivery_parsers, help=help_text
        )

    name_columns = add_command("name-columns", _run_name_columns)
    name_columns.add_argument(
        "--columns",
        type=_parse_names,
        required=True,
        help="the names of all fields in order",
    )
    name_columns.add_argument(
        "--text",
        type=_parse_names,
        default=[],
        help="those among them that are not numbers",
    )

    add_command("query", _run_query).add_argument(
        "--name", required=True, choices=list(all_queries()), metavar="QUERY"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(get_session(), options)
