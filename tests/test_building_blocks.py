"""Unit tests for joins, running aggregates, quantiles, distributions and tables."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    raise_error,
    repeat,
    spark_partition_id,
    when,
)

from holdfast.functions.distributions import chi_square_sf, kolmogorov_sf
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordered import (
    QUARTILES,
    exact_quantiles,
    running_maximum,
    running_totals,
)
from holdfast.session import get_size_setting, create_small_df
from holdfast.sources.folders import Folder
from holdfast.sources.tables import KeyedTable, Table
from tests.comparing import assert_same_rows, collect_records


@pytest.fixture
def skewed(spark):
    """Skewed rows: a third are exact duplicates with key 0, and a tenth of the rest have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 10 != 0, row_id % 500)
    return spark.range(0, 30_000, 1, 64).select(
        key.alias("key"), (key * row_id).alias("payload")
    )


@pytest.fixture
def names(spark):
    return spark.range(400).select(col("id").alias("key"), F.hex("id").alias("name"))


def get_explain_output(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, names, how):
    salted_df = lookup_join(skewed, names, ["key"], how)
    unsalted_df = skewed.join(names, "key", how)
    assert_same_rows(collect_records(salted_df), collect_records(unsalted_df))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_key_is_spread_across_partitions(skewed, names):
    partition_sizes = (
        lookup_join(skewed, names, ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 30_000 / 4


def test_lookup_is_broadcast_only_if_measured_size_is_small(
    spark, skewed, names, capsys
):
    assert "SortMergeJoin" not in get_explain_output(
        lookup_join(skewed, names, ["key"]), capsys
    )
    large_lookup_df = names.withColumn("name", repeat("name", 20_000))
    assert re.search(
        "SortMergeJoin.*_salt",
        get_explain_output(lookup_join(skewed, large_lookup_df, ["key"]), capsys),
    )


@pytest.fixture
def grouped():
    rng = random.Random(1)
    groups = ["hot", "hot", "hot", "a", "z", None]
    return [
        {"g": rng.choice(groups), "x": rng.randint(0, 80), "w": i % 7}
        for i in range(400)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_totals_carry_across_blocks_with_ties_and_null_groups(spark, grouped):
    df = create_small_df(spark, grouped, "g string, x int, w int")
    totals_df = running_totals(df, ["g"], ["x"], ["w"])

    def sum_weights(row, predicate):
        return sum(
            other["w"]
            for other in grouped
            if other["g"] == row["g"] and predicate(other["x"])
        )

    expected = [
        row
        | {
            "w_before": sum_weights(row, row["x"].__gt__),
            "w_through": sum_weights(row, row["x"].__ge__),
        }
        | {"w_total": sum_weights(row, lambda _: True)}
        for row in grouped
    ]
    assert_same_rows(collect_records(totals_df), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_maximum_carries_across_all_null_blocks(spark):
    sparse_df = spark.range(1000).withColumn(
        "mark", when(col("id").isin(5, 900), col("id"))
    )
    actual = dict(running_maximum(sparse_df, [], ["id"], "mark").collect())
    assert actual == {i: None if i < 5 else 5 if i < 900 else 900 for i in range(1000)}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_quantiles_match_numpy(spark, grouped):
    df = create_small_df(spark, grouped, "g string, x int, w int")
    for actual in exact_quantiles(df, ["g"], ["x", "w"], QUARTILES).collect():
        values = [row[actual.column_name] for row in grouped if row["g"] == actual.g]
        assert list(actual[2:]) == pytest.approx(
            np.quantile(values, list(QUARTILES.values()))
        )


@pytest.mark.parametrize(
    ("statistic", "dof", "tail"),
    [
        (0.0, 0, 1.0),
        (1e-9, 1, math.erfc(math.sqrt(5e-10))),
        (3.841458820694124, 1, 0.05),
        (36.0, 1, math.erfc(math.sqrt(18))),
        (7.0, 2, math.exp(-3.5)),
        (18.307038053275146, 10, 0.05),
    ],
)
def test_chi_square_sf_matches_known_values(spark, statistic, dof, tail):
    actual_df = spark.range(1).select(
        chi_square_sf(lit(statistic).cast("double"), lit(dof))
    )
    assert actual_df.first()[0] == pytest.approx(tail, rel=1e-10)


def test_null_statistic_returns_null_p_value(spark):
    null_statistic = lit(None).cast("double")
    p_values_df = spark.range(1).select(
        chi_square_sf(null_statistic, lit(3)), kolmogorov_sf(null_statistic)
    )
    assert tuple(p_values_df.first()) == (None, None)


@pytest.mark.parametrize("half", [49_500, 50_000, 50_002, 51_000])
def test_chi_square_sf_with_large_degrees_of_freedom(spark, half):
    poisson_cdf = sum(
        math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in range(50_000)
    )
    actual = (
        spark.range(1).select(chi_square_sf(lit(2.0 * half), lit(100_000))).first()[0]
    )
    assert actual == pytest.approx(poisson_cdf, rel=1e-8)


@pytest.mark.parametrize("x", [0.15, 0.5, 0.999, 1.0, 1.36, 3.0])
def test_kolmogorov_sf_matches_series_expansion(spark, x):
    expected = 2 * sum(
        (-1) ** (k - 1) * math.exp(-2 * k * k * x * x) for k in range(1, 500)
    )
    actual = spark.range(1).select(kolmogorov_sf(lit(x))).first()[0]
    assert actual == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("10485760b", 10 << 20), ("64MB", 64 << 20)]
)
def test_size_settings_are_parsed_to_bytes(spark, text, size):
    assert get_size_setting(spark, "holdfast.unset", text) == size


def test_append_is_idempotent_per_label_and_history_is_readable(spark, tmp_path):
    table = Table(Folder(spark, tmp_path / "table"))
    assert table.append(spark.range(3), "first")
    assert table.append(spark.range(3, 5), "second-half")
    assert not table.append(spark.range(100), "first")
    assert (table.read().count(), table.read(before="second-half").count()) == (5, 3)
    assert table.read_commit("second-half").count() == table.read_last().count() == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(Folder(spark, tmp_path / "table"))
    table.append(spark.range(3))
    failing_expr = when(col("id") == 9, raise_error("lost executor")).otherwise(
        col("id")
    )
    with pytest.raises(Exception, match="lost executor"):
        table.append(spark.range(10).select(failing_expr.alias("id")), "load")
    assert table.read().count() == spark.read.parquet(table.folder.path).count() == 3
    assert table.append(spark.range(10), "load")


def test_append_rejects_schema_mismatch_and_unsafe_label(spark, tmp_path):
    table = Table(Folder(spark, tmp_path / "table"))
    table.append(spark.range(3))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(3).withColumn("extra", lit(1)))
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(3), "../elsewhere")


def test_compaction_preserves_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER", 2)
    table = KeyedTable(Folder(spark, tmp_path / "table"), ["id"])
    for step in [0, 1, 2, 3, 0]:
        table.upsert(spark.range(step, 5).withColumn("step", lit(step)), f"step-{step}")
    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3}
    assert dict(table.read(before="step-2").collect()) == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1}
    assert not any("step-0" in file for file in table.read().inputFiles())


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_small_appends_are_read_from_compacted_files(
    spark, tmp_path, monkeypatch, partition_by
):
    monkeypatch.setattr(Table, "PACK_AFTER", 2)
    table = Table(Folder(spark, tmp_path / "table"), partition_by)
    for step in [0, 1, 2, 3, 4, 1]:
        step_df = spark.range(step, step + 1, 1, 1).withColumn("day", lit(step // 4))
        table.append(step_df, f"step-{step}")

    def collect_ids(df):
        return sorted(row.id for row in df.collect())

    assert (
        collect_ids(table.read())
        == collect_ids(spark.read.parquet(table.folder.path))
        == [0, 1, 2, 3, 4]
    )
    assert len(table.read().inputFiles()) == 2
    assert collect_ids(table.read(before="step-3")) == [0, 1, 2]
    assert collect_ids(table.read_commit("step-1")) == [1]

    streamed_ids = []
    writer = table.read_stream().writeStream.option(
        "checkpointLocation", str(tmp_path / "stream")
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_ids.extend(collect_ids(batch_df))
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert streamed_ids == [0, 1, 2, 3, 4]


def test_large_appends_are_not_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Table, "PACK_AFTER", 2)
    monkeypatch.setattr(Table, "SMALL_BYTES", 100)
    table = Table(Folder(spark, tmp_path / "table"))
    for label in ("load-1", "load-2"):
        table.append(spark.range(0, 100, 1, 1), label)
    assert ["load-" in file for file in table.read().inputFiles()] == [True, True]


@pytest.mark.parametrize("n_asked", [0, 4, 600])
def test_finds_missing_string_keys_in_small_and_large_lookups(spark, tmp_path, n_asked):
    def add_hash_key(df):
        return df.select("id", md5(col("id").cast("string")).alias("key"))

    table = Table(Folder(spark, tmp_path / "table"))
    table.append(add_hash_key(spark.range(0, 1000, 2)))
    missing_df = table.missing(add_hash_key(spark.range(n_asked)), "key")
    assert sorted(row.id for row in missing_df.collect()) == list(range(1, n_asked, 2))
