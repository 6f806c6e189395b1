"""Tests for ingesting extracts, restarting loads, and exporting stored rows."""

from __future__ import annotations

import json
import random

import pytest

from holdfast.operators.cleaning import clean_customers
from holdfast.plans import customers
from holdfast.queries.ingestion import export_job_records
from holdfast.queries.ingestion_sql import (
    APPEND_DATED_LOADS,
    CLEANED_CUSTOMERS,
    UPSERT_LATEST_CUSTOMERS,
)
from holdfast.session import create_small_df
from holdfast.sources.csv_files import read_csv, write_csv
from tests.awkward import make_date
from tests.comparing import assert_same_rows, collect_records

# A synthetic extract in the style of a billing system export.
EXTRACT_CSV = (
    "CustomerID,Support Calls,TotalCharges,Fax,Has Left\r\n"
    '1,2,10.5,"a, b",Yes\r\n2,, ,,No\r\n3,0,"",x,\r\n'
)


def write_extract_file(folder, text, file_name="extract.csv"):
    (folder / file_name).write_bytes(text.encode())
    return str(folder / file_name)


def test_ingest_adds_row_id_and_load_date_and_normalizes_label(warehouse, tmp_path):
    path = write_extract_file(tmp_path, EXTRACT_CSV)
    for load_date in (make_date(6), make_date(6), make_date(13)):
        customers.ingest_extracts(path, warehouse, "Has Left", ["FAX"], load_date)
    stored_df = warehouse.processed_customers.read().orderBy("row_id")
    columns = ["customerid", "support_calls", "totalcharges", "churn", "load_date"]
    assert sorted(stored_df.columns) == sorted(["row_id", *columns])
    assert list(map(tuple, stored_df.select(*columns).collect())) == [
        (*row, make_date(day))
        for day in (6, 13)
        for row in [(1, 2, 10.5, 1), (3, 0, None, 0)]
    ]


def test_same_day_files_are_both_stored_and_replay_is_idempotent(warehouse, tmp_path):
    first_path = write_extract_file(tmp_path, "CustomerID,Churn\n1,Yes\n2,No", "a.csv")
    second_path = write_extract_file(
        tmp_path, "CustomerID,Churn\n3,No\n3,No\n1,Yes", "b.csv"
    )
    for paths in (first_path, second_path, [first_path, second_path]):
        customers.ingest_extracts(paths, warehouse, load_date=make_date(6))
    stored_rows = warehouse.processed_customers.read().collect()
    assert sorted(row.customerid for row in stored_rows) == [1, 1, 2, 3, 3]
    assert len({row.row_id for row in stored_rows}) == 5


def test_ingest_supports_schema_inference(warehouse, tmp_path):
    path = write_extract_file(tmp_path, "Age,Churn\n30,Yes\n,No")
    customers.ingest_extracts(path, warehouse, schema=None)
    assert dict(warehouse.processed_customers.read().dtypes)["age"] == "int"


@pytest.mark.parametrize(
    ("text", "drop", "complaint"),
    [
        ("Support Calls,support_calls\n1,2", [], "clash"),
        (EXTRACT_CSV, ["telex"], "unknown columns"),
        ("tenure,churn\nlong,Yes", [], "FAILED_READ_FILE"),
    ],
)
def test_failed_ingestion_writes_nothing(warehouse, tmp_path, text, drop, complaint):
    with pytest.raises(Exception, match=complaint):
        customers.ingest_extracts(
            write_extract_file(tmp_path, text), warehouse, drop_columns=drop
        )
    assert not warehouse.raw_customers.exists()


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate random strings from characters that commonly break CSV parsers.
    rng = random.Random(2)
    characters = [
        "a",
        "é",
        " ",
        "\t",
        ",",
        '"',
        "'",
        "\\",
        "#",
        "\n",
        "\r",
        "\0",
        "\x1a",
        "\x85",
    ]
    texts = [
        "".join(rng.choices(characters, k=rng.randint(0, 5))) for _ in range(4000)
    ] + [None]
    rows = [{"first": text, "number": i, "last": text} for i, text in enumerate(texts)]
    schema = "first string, number int, last string"
    write_csv(create_small_df(spark, rows, schema), str(tmp_path / "texts"))
    assert_same_rows(
        collect_records(read_csv(spark, str(tmp_path / "texts"), schema)), rows
    )
