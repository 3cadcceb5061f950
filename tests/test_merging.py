"""Tests for skewed joins, merge chains and folder merges."""

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tests.brute_force import files as plain
from tests.support import NAN, assert_same_rows, table, make_workbook
from tidyloom.operators import merge
from tidyloom.operators.merge import MergeStep
from tidyloom.operators.prune import drop_duplicate_rows
from tidyloom.operators.reconcile import reconcile
from tidyloom.plans.merging import run_merge


def test_merge_chain_skips_and_reports_incompatible_tables(spark):
    base_df = table(spark, "id int, name string", [(1, "a"), (2, "b")])
    steps = [
        MergeStep("stranger", table(spark, "other int", [(1,)])),
        MergeStep("wrong key", table(spark, "id int, x int", [(1, 1)]), ["x"]),
        MergeStep("text key", table(spark, "id string, y int", [("1", 1)])),
        MergeStep(
            "codes",
            table(spark, "id long, code string, z int", [(1, "p", 0), (1, "q", 0)]),
            columns=["code"],
        ),
        MergeStep(
            "places",
            table(
                spark, "code string, area double", [("p", NAN), ("q", 2.0), ("q", 3.0)]
            ),
        ),
    ]
    assert_same_rows(
        merge.merge_chain(base_df, steps),
        [(1, "a", "p", None), (1, "a", "q", 2), (1, "a", "q", 3), (2, "b", None, None)],
    )
    assert_same_rows(
        merge.merge_statistics(base_df, steps).drop("table_name"),
        [
            (1, "no_shared_column", None, 2, 2, 0),
            (2, "no_key", None, 2, 2, 0),
            (3, "type_clash", None, 2, 2, 0),
            (4, "merged", "code", 2, 3, 1),
            (5, "merged", "area", 3, 4, 2),
        ],
    )


def test_merge_statistics_does_not_materialize_join_fan_out(spark):
    skewed_df = spark.range(1_000_000).selectExpr(
        "id DIV 1000000 AS key", "id AS payload"
    )
    [row] = merge.merge_statistics(
        skewed_df.drop("payload"), [MergeStep("twin", skewed_df)]
    ).collect()
    assert row.rows_after == 10**12


def test_run_merge_joins_files_in_folder(spark, tmp_path):
    folder, output = tmp_path / "in", tmp_path / "out"
    folder.mkdir()
    (folder / "base.csv").write_text("id,size\n1,NA\n2,5.5\n")
    with pytest.raises(ValueError, match="at least two"):
        run_merge(spark, str(folder), "base.csv", str(output))
    header = '<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row>'
    workbook = make_workbook(
        header + "<row><c><v>2</v></c><c><v>9</v></c></row>",
        "<si><t>id</t></si><si><t>rate.pct</t></si>",
    )
    (folder / "extra.xlsx").write_bytes(workbook)
    assert_same_rows(
        run_merge(spark, str(folder), "base.csv", str(output)).table,
        [(1, None, None), (2, 5.5, 9)],
    )
    assert {path.name for path in output.iterdir()} == {
        "base_csv_merged",
        "merge_statistics",
    }


def test_reconcile_does_not_materialize_row_pairs_for_hot_key_on_both_sides(spark):
    skewed_df = spark.range(300_000).selectExpr("0 AS k", "id % 3 AS shared")
    [row] = reconcile(skewed_df, [MergeStep("again", skewed_df, ["k"])])[
        "again"
    ].collect()
    assert row.n_conflicts == 300_000 * 200_000


def test_deduplication_normalizes_missing_values_and_signed_zeros(spark):
    rows = [
        (5, NAN, "a"),
        (3, None, "a"),
        (1, 0.0, "a"),
        (2, -0.0, "a"),
        (4, 0.0, "a "),
    ]
    deduplicated_df = drop_duplicate_rows(
        table(spark, "k int, x double, s string", rows), "k"
    )
    assert_same_rows(
        deduplicated_df, [(3, None, "a", 2), (1, 0, "a", 2), (4, 0, "a ", 1)]
    )
