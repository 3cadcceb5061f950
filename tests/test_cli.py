"""End-to-end tests of each CLI command, with inputs and outputs on disk."""

import json

import pandas as pd
import pytest

from tidyloom.cli import main


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command on a small input folder and returns a reader for its CSV outputs."""
    input_files = {
        "sales.csv": "shop,month,sold\na,1,10\na,2,\na,3,30\nb,1,5\nb,2,6\n",
        "shops.csv": "shop,town,owner\na,Northby,x\nb,Southby,y\n",
        "note.txt": "美好数据",
        "flowers.data": "5.1,setosa\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in input_files.items():
        (tmp_path / "in" / name).write_text(text, "utf-8")

    def run_command(command, source, *options):
        main(
            [
                command,
                str(tmp_path / "in" / source),
                str(tmp_path / "out"),
                *map(str, options),
            ]
        )
        return lambda name: pd.concat(
            map(pd.read_csv, tmp_path.glob(f"out/{name}/*.csv"))
        )

    return run_command


def test_catalog(run, tmp_path):
    (tmp_path / "roles.json").write_text(json.dumps({"sales.csv": ["shop", "month"]}))
    catalog = run("catalog", "", "--id", "shop", "--roles", tmp_path / "roles.json")(
        "catalog"
    )
    assert list(catalog.sort_values("file_name").kind) == [
        "other",
        "text",
        "panel_data",
        "cross_sectional_data",
    ]


def test_clean(run):
    options = "--id shop --time month --keep sold --scale sold=minmax --treatment keep".split()
    table = run("clean", "sales.csv", *options)("table")
    assert list(table.sort_values(["shop", "month"]).sold) == pytest.approx(
        [0.2, 0.6, 1, 0, 0.04]
    )


def test_clean_files(run, tmp_path):
    run("clean-files", "", "--id", "shop", "--max-missing", 0.1)
    log = pd.read_parquet(tmp_path / "out" / "logs")
    assert list(log[log.stage == 1].column_name) == ["sold"]


def test_prepare(run, tmp_path):
    options = [
        "--id",
        "shop",
        "--time",
        "month",
        "--merge",
        f"{tmp_path}/in/shops.csv=shop",
    ]
    assert (
        sorted(run("prepare", "sales.csv", *options)("result").town)
        == ["Northby"] * 3 + ["Southby"] * 2
    )


def test_merge(run):
    statistics = run("merge", "", "--base", "shops.csv", "--columns", "sales.csv=sold")(
        "merge_statistics"
    )
    assert statistics.to_numpy().tolist() == [
        [1, "sales.csv", "merged", "sold", 2, 5, 1]
    ]


def test_words(run, tmp_path):
    (tmp_path / "lexicon.txt").write_text("美好 5 a\n数据 9\n", "utf-8")
    (tmp_path / "rated.csv").write_text("polarity,body\n1,美好\n-1,数据\n", "utf-8")
    run(
        "words",
        "",
        "--lexicon",
        tmp_path / "lexicon.txt",
        "--labelled",
        tmp_path / "rated.csv",
    )
    words = pd.read_parquet(tmp_path / "out" / "annotated_words")
    assert dict(zip(words.word, words.pos)) == {"美好": "a", "数据": "x"} and set(
        words.sentiment
    ) == {"positive"}


def test_name_columns(run):
    table = run(
        "name-columns", "*.data", "--columns", "length,class", "--text", "class"
    )("table")
    assert table[["length", "class"]].to_numpy().tolist() == [[5.1, "setosa"]]


def test_query(spark, data_dir, tmp_path):
    main(["query", data_dir, str(tmp_path), "--name", "select_features"])
    assert (
        pd.read_parquet(tmp_path / "select_features" / "result").is_selected.sum() == 5
    )
    assert len(list(tmp_path.glob("select_features/*/table/_SUCCESS"))) == 1
