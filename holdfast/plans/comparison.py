"""Comparing a new model with the current one on the same labelled rows."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdfast.columns import LABEL
from holdfast.functions.text import encode_outcome
from holdfast.models.store import ModelStore
from holdfast.models.training_set import Model
from holdfast.operators import evaluation, registry
from holdfast.plans.deployment import promote_version
from holdfast.session import materialize, new_scratch_path, create_small_df
from holdfast.sources.warehouse import Warehouse

_SCORE_COLUMNS = {"current": "current_score", "new": "new_score"}
_CHALLENGE_SCHEMA = """
    load_date date, n_rows bigint, current_f1 double, current_accuracy double, new_f1 double,
    new_accuracy double, deploy boolean, production_version bigint"""


def score_with_both(df: DataFrame, current_model: Model, new_model: Model) -> DataFrame:
    """Add each model's churn probability, as ``current_score`` and ``new_score``."""
    for model, column in zip((current_model, new_model), _SCORE_COLUMNS.values()):
        df = model.score(df).withColumnRenamed("probability", column)
    return df


def confusion(
    scored: DataFrame, group: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute the confusion counts of both models for each group and threshold."""
    actual = encode_outcome(col(LABEL))
    return evaluation.confusion_by_model(
        scored, group, actual, _SCORE_COLUMNS, thresholds
    )


def compare_models(
    scored: DataFrame, group: Sequence[str], report_path: str
) -> DataFrame:
    """Decide for each group whether to deploy the new model.

    The four evaluation scores are written to ``report_path`` as JSON, partitioned by model.
    """
    counts = confusion(scored, group, [evaluation.EVALUATION_THRESHOLD])
    scores = materialize(evaluation.rounded_scores(counts))
    scores.select(*group, "model", *evaluation.SCORES).write.partitionBy("model").json(
        report_path
    )
    return evaluation.deployment_gate(scores, group)


def challenge_production(
    customers: DataFrame,
    models: ModelStore,
    warehouse: Warehouse,
    label: str,
    load_date: datetime.date | None = None,
    name: str = registry.REGISTERED_NAME,
) -> DataFrame:
    """Promote the Staging model if it beats Production on both F1 and accuracy for one load.

    Uses the latest load by default. Returns the comparison and resulting ``production_version``.
    The result is empty unless both stages have a stored model and the load has customers.
    """
    stage_models = models.stage_leaders(name, [registry.PRODUCTION, registry.STAGING])
    by_stage = {stage_model.role: stage_model for stage_model in stage_models}
    if len(by_stage) < 2:
        return create_small_df(warehouse.spark, [], _CHALLENGE_SCHEMA)
    champion = by_stage[registry.PRODUCTION]
    challenger = by_stage[registry.STAGING]
    load_date = load_date or customers.agg(F.max("load_date")).first()[0]
    batch_df = customers.filter(col("load_date") == lit(load_date))
    scored = score_with_both(batch_df, champion.model, challenger.model)
    decision = compare_models(
        scored, [], new_scratch_path(warehouse.spark, "model-scores")
    ).first()
    if decision.deploy:
        promote_version(warehouse, label, name, challenger.version)
    production = challenger if decision.deploy else champion
    outcome = decision.asDict() | {
        "load_date": load_date,
        "production_version": production.version,
    }
    return create_small_df(
        warehouse.spark, [outcome] if decision.n_rows else [], _CHALLENGE_SCHEMA
    )
