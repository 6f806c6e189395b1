"""The model registry: an append-only event log, and the current state derived from it.

An event records a version's stage and run, and may assign an alias to it. Within a registered name
the highest ``event_id`` is the latest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from holdfast.operators.evaluation import SCORES
from holdfast.operators.runs import ACTIVE, finished_runs

REGISTERED_NAME = "Churn_models"

UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"

STAGING_ALIAS = "staging"
PRODUCTION_ALIAS = "Production"

VERSION_KEY = ("registered_name", "model_version")
ALIAS_KEY = ("registered_name", "model_alias")


def current_versions(events: DataFrame) -> DataFrame:
    """Return the latest event for each version."""
    return _get_latest_events(events, VERSION_KEY)


def current_aliases(events: DataFrame) -> DataFrame:
    """Return the latest assignment event for each alias."""
    return _get_latest_events(events.filter(col("model_alias").isNotNull()), ALIAS_KEY)


def versions_with_aliases(versions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each version's run, stage, sorted ``aliases`` and last change time."""
    alias_names = sort_array(collect_list("model_alias"))
    aliases_by_version = aliases.groupBy(*VERSION_KEY).agg(alias_names.alias("aliases"))
    return (
        versions.join(aliases_by_version, list(VERSION_KEY), "left")
        .withColumn("aliases", coalesce("aliases", array()))
        .select(*VERSION_KEY, "run_id", "stage", "aliases", "changed_at")
    )


def latest_by_stage(versions: DataFrame) -> DataFrame:
    """Return the highest version, its run and the version count for each name and stage."""
    return versions.groupBy("registered_name", "stage").agg(
        F.max("model_version").alias("model_version"),
        max_by("run_id", "model_version").alias("run_id"),
        count("*").alias("n_versions"),
    )


def with_run_metrics(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the four scores and ``seconds``; null if the run is unknown or unfinished."""
    metrics = (*SCORES, "seconds")
    joined = _join_run_details(versions, finished_runs(runs).select("run_id", *metrics))
    return joined.select(*versions.columns, *metrics)


def resolve_aliases(
    events: DataFrame, runs: DataFrame, stored_models: DataFrame
) -> DataFrame:
    """Resolve each alias to its version and run, and flag whether the run has a stored model."""
    stored = stored_models.select("run_id", lit(True).alias("has_weights"))
    resolved = _join_run_details(
        current_aliases(events), runs.select("run_id", "artifact_uri", "lifecycle")
    )
    return _join_run_details(resolved, stored).select(
        *ALIAS_KEY,
        "model_version",
        "run_id",
        "artifact_uri",
        col("lifecycle").eqNullSafe(ACTIVE).alias("run_active"),
        col("has_weights").isNotNull().alias("has_weights"),
    )


def _join_run_details(versions: DataFrame, details: DataFrame) -> DataFrame:
    """Left-join ``details`` on ``run_id``, salting null keys to avoid skew."""
    salt = when(col("run_id").isNull(), xxhash64(*VERSION_KEY)).otherwise(0)
    salted = versions.withColumn("_run", struct("run_id", salt.alias("spread")))
    join_key = struct("run_id", lit(0).cast("bigint").alias("spread"))
    return salted.join(
        details.withColumn("_run", join_key).drop("run_id"), "_run", "left"
    ).drop("_run")


def _get_latest_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest = max_by(struct(*events.columns), "event_id")
    return events.groupBy(*keys).agg(latest.alias("latest")).select("latest.*")
