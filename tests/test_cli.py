"""End-to-end tests of the model lifecycle through the CLI."""

from __future__ import annotations

import re

import pytest

from holdfast import cli
from holdfast.sources.csv_files import write_csv
from holdfast.sources.inputs import read_input


@pytest.fixture
def holdfast(spark, warehouse, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        cli.main([*map(str, args), "--warehouse", warehouse.root.path])
        return capsys.readouterr().out

    return run_cli


def test_pipeline_runs_from_ingestion_to_monitoring(
    spark, holdfast, small_dir, tmp_path
):
    write_csv(read_input(spark, small_dir, "raw_customers"), str(tmp_path / "extracts"))
    assert "processed_rows" in holdfast(
        "ingest", tmp_path / "extracts", "--drop", "Town"
    )
    with pytest.raises(LookupError, match="deploy one first"):
        holdfast("score")
    assert "decisiontree" in holdfast(
        "train", "--families", "linear,decision_tree", "--c", 1
    )
    assert "deployed" in holdfast("deploy")
    assert "Production" in holdfast("score")
    assert "drift_detected" in holdfast("monitor", "--inputs", small_dir)
    holdfast("export", tmp_path / "download")
    assert list((tmp_path / "download").glob("*.csv"))


@pytest.fixture
def members(tmp_path):
    """A synthetic CSV file with string IDs and a custom schema. Members under 40 churn."""
    ages = enumerate([*range(20, 70)] * 4)
    lines = [
        f"{n}-VHV,{'FM'[n % 2]},{age},{'Yes' if age < 40 else 'No'}" for n, age in ages
    ]
    (tmp_path / "members.csv").write_text(
        "\n".join(["CustomerID,Gender,Age,Churn", *lines])
    )
    return tmp_path / "members.csv"


def test_string_ids_are_preserved_in_prediction_log(
    spark, holdfast, warehouse, members
):
    ingest_args = ("ingest", members, "--schema", "age int", "--single-line")
    for command in (
        ingest_args,
        ("train", "--c", 1, "--holdout", 20),
        ("deploy",),
        ("score",),
    ):
        holdfast(*command, "--id-type", "string")
    prediction_log_df = spark.read.parquet(warehouse.predictions.folder.path)
    predictions = dict(prediction_log_df.select("customerid", "predicted").collect())
    assert (len(predictions), predictions["0-VHV"], predictions["49-VHV"]) == (
        200,
        1,
        0,
    )


@pytest.mark.parametrize("family", ["linear", "random_forest"])
def test_train_file_and_score_file_support_custom_schema(holdfast, members, family):
    batch_path = members.with_name("batch.csv")
    batch_path.write_text("age,extra,customerid,gender\n22,x,young,other\n65,y,old,F")
    train_args = (
        "--families",
        family,
        "--search",
        1,
        "--depth",
        4,
        6,
        "--scaling-method",
        "robust",
    )
    assert "trained" in holdfast("train-file", members, "--session", 7, *train_args)
    output = holdfast("score-file", batch_path, "--session", 7, "--batch", 1).replace(
        " ", ""
    )
    assert re.findall(r"scored\|(\w+)\|.*\|(\d)\|", output) == [
        ("young", "1"),
        ("old", "0"),
    ]
