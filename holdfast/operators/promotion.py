"""Rules for registering runs as model versions and promoting versions between stages.

Each rule is evaluated for all registered names at once. Its results are expressed as changes: rows
with a version's new stage and alias, which :func:`as_events` converts to registry events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, struct, when

from holdfast.operators.joins import lookup_join
from holdfast.operators.ordered import with_position
from holdfast.operators.registry import (
    ARCHIVED,
    PRODUCTION,
    PRODUCTION_ALIAS,
    STAGING,
    STAGING_ALIAS,
    UNSTAGED,
    VERSION_KEY,
    latest_by_stage,
    with_run_metrics,
)
from holdfast.operators.reshape import union_by_name

NO_MODELS = "no_models"
NO_CHANGE = "no_change"
STAGING_ONLY = "staging_only"
DEPLOYED = "deployed"

_WINNING_OUTCOMES = ("no_champion", "higher_f1", "faster")


def assign_version_numbers(best_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Assign ranked runs the next version numbers of their ``registered_name``, best first."""
    max_versions = events.groupBy("registered_name").agg(
        F.max("model_version").alias("highest")
    )
    version = coalesce("highest", lit(0)) + col("run_rank")
    versioned = best_runs.join(max_versions, "registered_name", "left").withColumn(
        "model_version", version
    )
    return versioned.select(*VERSION_KEY, "run_id", "run_rank", "f1_score", "seconds")


def deployment_decisions(
    new_versions: DataFrame, versions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the outcome for each name's best new version, and the resulting Production version.

    The candidate is compared with the Production version only if it beats the Staging version.
    """
    candidate = struct("f1_score", "seconds")
    outcome = (
        when(
            ~_challenge_outcome(candidate, col("staging")).isin(*_WINNING_OUTCOMES),
            NO_CHANGE,
        )
        .when(
            ~_challenge_outcome(candidate, col("production")).isin(*_WINNING_OUTCOMES),
            STAGING_ONLY,
        )
        .otherwise(DEPLOYED)
    )
    deployed_version = when(outcome == DEPLOYED, col("model_version"))
    return (
        new_versions.filter(col("run_rank") == 1)
        .join(_incumbents(versions, runs), "registered_name", "left")
        .select(
            "registered_name",
            outcome.alias("outcome"),
            "run_id",
            "model_version",
            "f1_score",
            deployed_version.otherwise(col("production.model_version")).alias(
                "production_version"
            ),
        )
    )


def deployment_changes(
    new_versions: DataFrame, decisions: DataFrame, versions: DataFrame
) -> list[DataFrame]:
    """Return changes in order: registrations, Staging transitions, then Production transitions."""
    staged = decisions.filter(col("outcome") != NO_CHANGE)
    return [
        build_registry_change(new_versions, UNSTAGED),
        build_registry_change(staged, STAGING, STAGING_ALIAS),
        *production_changes(decisions.filter(col("outcome") == DEPLOYED), versions),
    ]


def production_decisions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Decide whether each name's Staging challenger replaces its Production champion, and why."""
    staging = col("staging")
    production = col("production")
    reason = (
        when(staging.isNull(), "no_challenger")
        .when(staging.f1_score.isNull(), "no_metrics")
        .otherwise(_challenge_outcome(staging, production))
    )
    return _incumbents(versions, runs).select(
        "registered_name",
        staging.model_version.alias("staging_version"),
        staging.run_id.alias("run_id"),
        production.model_version.alias("production_version"),
        reason.alias("reason"),
        reason.isin(*_WINNING_OUTCOMES).alias("promoted"),
    )


def production_changes(promoted: DataFrame, versions: DataFrame) -> list[DataFrame]:
    """Return the changes that give the ``promoted`` versions the Production stage and alias.

    All existing Production versions of the same registered names are archived.
    """
    in_production = versions.filter(col("stage") == PRODUCTION)
    replaced = lookup_join(
        in_production, promoted.select("registered_name"), ["registered_name"], "semi"
    )
    return [
        build_registry_change(promoted, PRODUCTION, PRODUCTION_ALIAS),
        build_registry_change(replaced, ARCHIVED),
    ]


def production_alias_holders(versions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the version with the Production alias for each name.

    If the alias is unset, fall back to the highest version and flag it as ``promoted``.
    """
    aliased = aliases.filter(col("model_alias") == PRODUCTION_ALIAS).select(
        *VERSION_KEY
    )
    max_versions = versions.groupBy("registered_name").agg(
        F.max("model_version").alias("highest")
    )
    alias_targets = max_versions.join(aliased, "registered_name", "left").select(
        "registered_name",
        coalesce("model_version", "highest").alias("model_version"),
        col("model_version").isNull().alias("promoted"),
    )
    return versions.select(*VERSION_KEY, "run_id", "stage").join(
        alias_targets, list(VERSION_KEY)
    )


def build_registry_change(
    versions: DataFrame, stage: str | None = None, alias: str | None = None
) -> DataFrame:
    """Build a change that sets ``stage`` and ``alias``; without a stage, keep the current one."""
    return versions.select(
        *VERSION_KEY,
        "run_id",
        (col("stage") if stage is None else lit(stage)).alias("stage"),
        lit(alias).cast("string").alias("model_alias"),
    )


def as_events(changes: Sequence[DataFrame], history: DataFrame) -> DataFrame:
    """Convert changes to events in list order, with event IDs that continue from ``history``."""
    last_id = history.agg(F.max("event_id")).first()[0] or 0
    steps = union_by_name(df.withColumn("step", lit(i)) for i, df in enumerate(changes))
    return with_position(steps, [], ["step", *VERSION_KEY]).select(
        (col("position") + last_id + 1).alias("event_id"),
        *changes[0].columns,
        current_timestamp().alias("changed_at"),
    )


def _incumbents(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each name's highest ``staging`` and ``production`` versions, or null if absent."""
    version_info = struct("model_version", "run_id", "f1_score", "seconds")
    latest_versions = with_run_metrics(latest_by_stage(versions), runs)
    return latest_versions.groupBy("registered_name").agg(
        F.max(when(col("stage") == STAGING, version_info)).alias("staging"),
        F.max(when(col("stage") == PRODUCTION, version_info)).alias("production"),
    )


def _challenge_outcome(challenger: Column, incumbent: Column) -> Column:
    """Compare by F1, then by shorter run time. The challenger wins if there is no incumbent F1."""
    same_f1 = challenger.f1_score == incumbent.f1_score
    return (
        when(incumbent.f1_score.isNull(), "no_champion")
        .when(challenger.f1_score > incumbent.f1_score, "higher_f1")
        .when(same_f1 & (challenger.seconds < incumbent.seconds), "faster")
        .otherwise("not_better")
    )
