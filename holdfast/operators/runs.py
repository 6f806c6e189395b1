"""Queries on the run log: typed views, run rankings, and metric histories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    flatten,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from holdfast.functions.text import format_map_entries
from holdfast.operators.evaluation import SCORES
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordered import first_per_group

ACTIVE = "active"
DELETED = "deleted"
RUNS_KEPT = 3

_STEPS_PER_CHUNK_LOG2 = 12


def is_ranked() -> Column:
    """Return whether a run is eligible for ranking: active and finished."""
    return (col("lifecycle") == ACTIVE) & col("end_ms").isNotNull()


def finished_runs(runs: DataFrame) -> DataFrame:
    """Return one typed row per finished run, deleted or not. Missing scores default to 0."""
    return runs.filter(col("end_ms").isNotNull()).select(
        "run_id",
        "experiment",
        *[coalesce(col("metrics")[name], lit(0.0)).alias(name) for name in SCORES],
        ((col("end_ms") - col("start_ms")) / 1000).alias("seconds"),
        coalesce(col("tags")["model_name"], lit("unknown")).alias("family"),
        sort_array(format_map_entries(col("params"))).alias("params"),
        "artifact_uri",
    )


def ranked_runs(runs: DataFrame) -> DataFrame:
    """Return typed rows for the runs that are eligible for ranking."""
    return finished_runs(runs.filter(is_ranked()))


def best_runs(
    runs: DataFrame, count: int = RUNS_KEPT, group: Sequence[str] = ()
) -> DataFrame:
    """Return the top runs overall or per group, with ``run_rank`` by F1, then shorter run time."""
    order = [desc("f1_score"), "seconds", "run_id"]
    return first_per_group(ranked_runs(runs), group, order, count, "run_rank")


def plan_run_pruning(runs: DataFrame, retained_runs: DataFrame) -> DataFrame:
    """Add ``action`` and ``run_rank``, and soft-delete eligible runs not in ``retained_runs``."""
    with_rank = lookup_join(
        runs, retained_runs.select("run_id", "run_rank"), ["run_id"]
    )
    should_prune = is_ranked() & col("run_rank").isNull()
    action = (
        when(should_prune, "pruned").when(is_ranked(), "kept").otherwise("untouched")
    )
    lifecycle = when(should_prune, DELETED).otherwise(col("lifecycle"))
    return with_rank.withColumns({"action": action, "lifecycle": lifecycle})


def metric_histories(points: DataFrame, metric_columns: Mapping[str, str]) -> DataFrame:
    """Collect each run's metric values in step order; ``metric_columns`` maps metric to column.

    A long series is split into chunks of steps that are deduplicated and sorted in parallel. Only
    the values of the sorted chunks are then concatenated into the output row.
    """
    sorted_points = sort_array(collect_set(struct("step", "logged_ms", "metric_value")))
    chunks = (
        points.filter(col("metric").isin(list(metric_columns)))
        .groupBy(
            "run_id",
            "metric",
            shiftright("step", _STEPS_PER_CHUNK_LOG2).alias("stretch"),
        )
        .agg(sorted_points["metric_value"].alias("metric_values"))
    )

    def collect_history(metric: str) -> Column:
        metric_chunk = when(col("metric") == metric, struct("stretch", "metric_values"))
        return flatten(sort_array(collect_list(metric_chunk))["metric_values"])

    return chunks.groupBy("run_id").agg(
        *[
            collect_history(metric).alias(column)
            for metric, column in metric_columns.items()
        ]
    )
