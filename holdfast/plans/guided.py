"""End-to-end guided pipeline: upload, preprocess, train, deploy, score and export."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from holdfast.columns import FeatureSet
from holdfast.models.families import DECISION_TREE, LINEAR, standard_trials
from holdfast.models.preparation import PREPARATION_TAG, Preparation, Recipe
from holdfast.models.store import ModelStore
from holdfast.models.training_set import TrainingSet, is_training
from holdfast.operators.joins import lookup_join
from holdfast.operators.splitting import split_by_customer
from holdfast.plans import deployment, pooling, scoring, uploads
from holdfast.plans.training import Study, train
from holdfast.sources.warehouse import Warehouse

EXPERIMENT = "Uploaded_churn"
DEFAULT_RECIPE = Recipe(missing="median", scaling="standard")


def upload_to_predictions(
    files: DataFrame,
    batches: DataFrame,
    warehouse: Warehouse,
    study: Study,
    families: str | Iterable[str] = (LINEAR, DECISION_TREE),
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Train on all uploads to date and return the champion model's predictions for ``batches``.

    The model uses every column populated in any upload; each upload's exclusions are written to
    ``pooling_reports``. The study's experiment is deployed under its own name. Predictions are
    also exported as CSV to the warehouse's exports folder, under the study's label.
    """
    uploads.store_uploads(files, warehouse)
    records = warehouse.upload_records.read()
    preparation_name = f"{study.experiment}.{study.label}"
    folder = warehouse.preparations / preparation_name
    if not folder.exists():
        features = pooling.infer_pooled_features(records)
        Preparation.fit(
            _split(records, features).filter(is_training()), features, recipe
        ).save(folder)
    preparation = Preparation.load(folder)
    report = pooling.summarize_exclusions(records, preparation.features)
    warehouse.pooling_reports.append(
        report.withColumn("study", lit(study.label)), study.label
    )

    customers = _split(records, preparation.features)
    study = replace(study, tags={**study.tags, PREPARATION_TAG: preparation_name})
    train(
        TrainingSet(preparation.apply(customers)),
        standard_trials(families),
        warehouse,
        study,
    )
    deployment.deploy_experiments(warehouse, study.label, [study.experiment])

    scoring.score_batches(
        batches, ModelStore.of(warehouse).champion(study.experiment), warehouse
    )
    prediction_log = warehouse.predictions.read_near(batches, "batch_id")
    predictions = lookup_join(
        prediction_log, batches.select("batch_id").distinct(), ["batch_id"], "semi"
    )
    export_folder = warehouse.exports / study.label
    export_folder.publish(lambda path: scoring.export_predictions(predictions, path))
    return predictions


def _split(records: DataFrame, features: FeatureSet) -> DataFrame:
    return split_by_customer(
        pooling.labelled_customers(pooling.upload_rows(records, features))
    )
