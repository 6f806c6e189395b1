"""Tests that approximate and randomized queries stay within their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit
from holdfast.operators import drift
from holdfast.operators.reshape import value_counts
from holdfast.operators.splitting import split_by_customer
from holdfast.queries import preparation
from holdfast.queries.ingestion import cleaned_customers
from holdfast.queries.ingestion_sql import CLEANED_CUSTOMERS
from tests.comparing import collect_records, fetch_sql_records


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_non_null_values(rows, column, period="all"):
    period_rows = [row for row in rows if period in ("all", str(row["load_date"]))]
    return np.array([row[column] for row in period_rows if row[column] is not None])


def is_near_quantile(estimate, values, quantile):
    lower_rank = np.mean(values < estimate)
    upper_rank = np.mean(values <= estimate)
    return (
        estimate in values
        and lower_rank <= quantile + 0.001
        and upper_rank >= quantile - 0.001
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_wasserstein_distance_equals_shift_at_large_offset(spark):
    reference_df = spark.range(3000).select(
        (1e9 + col("id") * col("id") % 977).alias("x")
    )
    shifts_df = reference_df.withColumn("shift", explode(lit([0.0, -0.5, 4096.0])))
    current_counts_df = value_counts(
        shifts_df.withColumn("x", shifts_df.x + shifts_df.shift), ["shift"], ["x"]
    )
    distances_df = drift.wasserstein_distance(
        value_counts(reference_df, [], ["x"]), current_counts_df, ["shift"]
    )
    actual = dict(distances_df.select("shift", "distance").collect())
    assert actual == {
        0.0: 0.0,
        -0.5: pytest.approx(0.5, rel=1e-9),
        4096.0: pytest.approx(4096),
    }


def test_holdout_split_is_unbiased_and_grouped_by_customer(spark, medium_dir):
    split_by_row_id = dict(
        preparation.split_holdout(spark, medium_dir).select("row_id", "side").collect()
    )
    rows = fetch_sql_records(CLEANED_CUSTOMERS, medium_dir)
    load_dates = {row["load_date"] for row in rows}
    loads = [
        [row for row in rows if row["load_date"] == load_date]
        for load_date in load_dates
    ]
    for subset in [rows, [row for row in rows if row["churn"]], *loads]:
        split_by_key = {}
        for row in subset:
            key = (
                ("row", row["row_id"])
                if row["customerid"] is None
                else row["customerid"]
            )
            assert (
                split_by_key.setdefault(key, split_by_row_id[row["row_id"]])
                == split_by_row_id[row["row_id"]]
            )
        n_holdout = list(split_by_key.values()).count("holdout")
        assert abs(n_holdout - 0.3 * len(split_by_key)) <= 2.5 * math.sqrt(
            len(split_by_key)
        )

    repartitioned_df = split_by_customer(
        cleaned_customers(spark, medium_dir).repartition(5)
    )
    assert dict(repartitioned_df.select("row_id", "side").collect()) == split_by_row_id
