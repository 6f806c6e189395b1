"""Tests for request processing against a reference implementation that handles one request at a time."""

from __future__ import annotations

import json

import pytest
from holdfast.queries.preparation import (
    export_processed_records,
    process_upload_requests,
)
from holdfast.queries.preparation_sql import VALIDATE_PROCESS_REQUESTS
from tests import by_hand
from tests.comparing import assert_same_rows, collect_records, fetch_sql_records

_ACCEPTED_REQUESTS_SQL = f"""
FROM process_requests JOIN ({VALIDATE_PROCESS_REQUESTS}) USING (request_id)
WHERE status = 'accepted'"""


def expected_processed_cells(data_dir):
    rows = fetch_sql_records("FROM upload_rows", data_dir)
    accepted_requests = fetch_sql_records(_ACCEPTED_REQUESTS_SQL, data_dir)
    return [
        cell
        for request in accepted_requests
        for cell in by_hand.process_request(request, rows)
    ]


def test_sample_requests_match_reference(spark, medium_dir):
    actual = collect_records(process_upload_requests(spark, medium_dir))
    assert_same_rows(actual, expected_processed_cells(medium_dir))
