"""Tests for pooling uploads with different schemas and labels. All customer data is synthetic."""

from __future__ import annotations

import json

import pytest

from holdfast import cli
from holdfast.columns import FeatureSet
from holdfast.models.preparation import Preparation, Recipe
from holdfast.plans import guided, pooling, uploads
from holdfast.plans.training import Study
from holdfast.sources.inputs import read_input
from holdfast.sources.warehouse import Warehouse
from tests import awkward

MEMBERS_CSV = "customerid,Gender,age,age_index,label,fee (eur),churn\n" + "".join(
    f"{n},{'FM'[n % 2]},{n},1,x,5,{'Y' if n < 50 else 'N'}\n" for n in range(100)
)
MISMATCHED_CSV = "customerid,town,pet,churn\n200,Ely,cat,perhaps\n201,Ely,dog,No\n"


@pytest.fixture
def table(spark, tmp_path):
    def create_input_table(name, *rows):
        awkward.write_input_file(tmp_path, name, list(rows))
        return read_input(spark, str(tmp_path), name)

    return create_input_table


@pytest.fixture
def files(table):
    uploaded_at = awkward.make_timestamp(7)
    return table(
        "upload_files",
        ("gym", "a.csv", uploaded_at, MEMBERS_CSV),
        ("stray", "b.csv", uploaded_at, MISMATCHED_CSV),
    )


def test_guided_flow_trains_on_uploaded_columns_and_writes_pooling_report(
    files, table, warehouse
):
    batch_csv = "customerid,age,gender,churn\n1,5,F,\n2,95,F,\n"
    batches_df = table("score_batches", (1, awkward.make_timestamp(8), batch_csv))

    predictions_df = guided.upload_to_predictions(
        files, batches_df, warehouse, Study("gym"), "decision_tree"
    )

    assert dict(predictions_df.select("customerid", "predicted").collect()) == {
        1: 1,
        2: 0,
    }
    assert sorted(warehouse.pooling_reports.read().collect()) == [
        ("gym", [], 100, 0, "gym"),
        ("stray", [], 2, 1, "gym"),
    ]


def test_preparation_handles_uploads_without_numeric_columns(files):
    features = FeatureSet(("town",), ())
    uploads_df = pooling.upload_rows(uploads.upload_records(files), features)

    assert (
        Preparation.fit(uploads_df, features, Recipe("median", "none", "robust")).stages
        == {}
    )


@pytest.fixture
def uneven_files(table):
    age_lines = "".join(f"{n},{n},{'Yes' if n < 30 else 'No'}\n" for n in range(60))
    plan_lines = "".join(
        f"{n},{'ab'[n % 2]},{('No', 'Yes')[n % 2]}\n" for n in range(100, 400)
    )
    csv_by_job = {
        "small": "customerid,age (y),churn\n" + age_lines,
        "hot": "customerid,plan,churn\n" + plan_lines,
        "gappy": "customerid,height,churn\n500,170,\n",
    }
    return table(
        "upload_files",
        *[
            (job_id, "a.csv", awkward.make_timestamp(7), text)
            for job_id, text in csv_by_job.items()
        ],
    )


def test_guided_flow_uses_feature_from_small_upload(uneven_files, table, warehouse):
    batch_csv = "customerid,age (y),churn\n1,2,\n2,58,\n"
    batches_df = table("score_batches", (1, awkward.make_timestamp(8), batch_csv))

    predictions_df = guided.upload_to_predictions(
        uneven_files, batches_df, warehouse, Study("all")
    )

    assert dict(predictions_df.select("customerid", "predicted").collect()) == {
        1: 1,
        2: 0,
    }


def test_missing_values_are_checked_against_each_upload_schema(
    spark, uneven_files, table, warehouse, tmp_path, monkeypatch
):
    request_fields = (
        "churn",
        "drop",
        "onehot",
        "none",
        None,
        awkward.make_timestamp(7),
    )
    job_ids = ("small", "hot", "gappy")
    table(
        "process_requests",
        *[(n, job_id, *request_fields) for n, job_id in enumerate(job_ids)],
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    for command in ("upload", "process", "train-uploads"):
        cli.main(
            [command, "--inputs", str(tmp_path), "--warehouse", warehouse.root.path]
        )

    row_counts_df = warehouse.processed_uploads.read().groupBy("job_id").count()
    assert dict(row_counts_df.collect()) == {"small": 60, "hot": 300}
    first_preview_rows = {
        n: json.loads(text)[0]
        for n, text in warehouse.request_previews.read().collect()
    }
    assert first_preview_rows == {
        0: {"age_(y)": 0, "churn": 1},
        1: {"plan_a": 1, "churn": 0},
    }
    statuses = dict(
        warehouse.request_receipts.read().select("job_id", "status").collect()
    )
    assert statuses == {"small": "accepted", "hot": "accepted", "gappy": "no_rows_left"}
    model_warehouse = Warehouse(spark, (warehouse.root / "upload_models").path)
    trained_df = model_warehouse.runs.read().select("tags.job_id", "metrics.n_rows")
    assert dict(trained_df.collect()) == {"small": 60, "hot": 300}
    untrainable_df = model_warehouse.untrainable_jobs.read().select("job_id", "problem")
    assert untrainable_df.collect() == [("gappy", "no_rows_left")]
