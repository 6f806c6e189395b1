"""Tests that per-job fitted values are joined to their rows without a shuffle per column."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, lit, size

from holdfast.models import newton
from holdfast.operators import health, joins
from holdfast.plans import sessions
from holdfast.session import materialize_parquet


@pytest.fixture
def tiny_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "400")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.usefixtures("tiny_broadcasts")
def test_statistics_and_dictionaries_use_one_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "PACKED_ENTRIES", 2)
    df = spark.range(80, numPartitions=1).selectExpr(
        "id div 4 AS job", "string(id % 4) AS a"
    )
    # Each job has two dictionary values per column; job 0 has a third for column "a".
    entries = df.selectExpr(
        "job", "explode(array('a', 'b')) AS column_name", "a AS text_value"
    )
    is_known = "int(text_value) < if(job = 0 AND column_name = 'a', 3, 2)"
    dictionary = entries.filter(is_known).withColumn(
        "code", expr("job * 10 + int(text_value)")
    )
    fill_values = spark.range(20, numPartitions=1).selectExpr(
        "id AS job", "'1' AS fill"
    )
    encoded_df = joins.join_statistics_and_values(
        df,
        fill_values,
        dictionary,
        ["a", "b"],
        "code",
        ["job"],
        lambda r: r.withColumn("b", r.fill),
    ).select("job", "a", "a_code", "b_code")
    assert get_executed_plan(encoded_df).count("SortMergeJoin") == 1
    assert sorted(encoded_df.collect()) == [
        (job, str(a), job * 10 + a if a < 2 + (job == 0) else None, job * 10 + 1)
        for job in range(20)
        for a in range(4)
    ]


@pytest.mark.usefixtures("tiny_broadcasts")
def test_examples_are_shuffled_only_to_partition_by_block(spark):
    examples = spark.range(100, numPartitions=1).selectExpr(
        *(
            "string(least(id, 50)) AS job_id",
            "id AS row_id",
            "'train' AS side",
            "1 AS churn",
        ),
        *("map('age', 1d) AS numbers", "map('plan', 'a') AS texts"),
    )
    jobs_df = spark.range(1, 51, numPartitions=1).selectExpr(
        "string(id) AS job_id", "1d AS c"
    )
    blocks_df = newton._blocks(
        examples, newton._plan_jobs(examples, jobs_df, 500), lit(True)
    )
    assert "SortMergeJoin" not in get_executed_plan(blocks_df)
    assert get_executed_plan(blocks_df).count("Exchange hashpartitioning") == 2
    blocks = blocks_df.collect()
    assert sorted(row.row_id for block in blocks for row in block.rows) == list(
        range(1, 100)
    )
    assert {block.block for block in blocks if block.job_id == "50"} == {0, 1, 2}


def test_preview_assembles_only_first_records(spark):
    cells_df = spark.range(100, numPartitions=1).selectExpr(
        *(
            "1 AS session_id",
            "id div 2 * 3 AS record_no",
            "string(id % 2) AS column_name",
        ),
        *("1d AS num_value", "string(null) AS text_value"),
    )
    preview_df = sessions._build_previews(cells_df).select("record_no", size("cells"))
    assert sorted(preview_df.collect()) == [(3 * n, 2) for n in range(10)]


def test_drift_sampling_evaluates_only_earliest_and_latest_loads(spark):
    df = spark.range(20, numPartitions=2).selectExpr(
        "id AS row_id",
        "if(id = 0, null, date'2025-01-01' + int(id div 4)) AS load_date",
    )
    town = expr("if(row_id BETWEEN 8 AND 11, raise_error('not needed'), 'x')")
    samples = health.sample_windows(
        materialize_parquet(df).withColumn("town", town), 5
    ).collect()
    assert sorted((row.sample_name, row.row_no, row.row_id) for row in samples) == [
        *[("current", n + 1, n + 15) for n in range(5)],
        *[("reference", n + 1, n) for n in range(5)],
    ]
