"""Look up stored models by run ID, alias or stage."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from holdfast.columns import CUSTOMER_FEATURES, FeatureSet
from holdfast.models import job_forests
from holdfast.models.linear import LinearModel
from holdfast.models.preparation import PREPARATION_TAG, Preparation, PreparedModel
from holdfast.models.training_set import Model
from holdfast.models.trees import TreeModel
from holdfast.operators import registry
from holdfast.session import materialize
from holdfast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SERVED_STAGES = (registry.PRODUCTION, registry.STAGING, registry.ARCHIVED)


@dataclass(frozen=True)
class ServedModel:
    """A model version and the role, such as Production, under which its predictions are logged."""

    role: str
    version: int
    model: Model

    @property
    def features(self) -> FeatureSet:
        """The input features of the model's preprocessing, defaulting to the customer features."""
        is_prepared = isinstance(self.model, PreparedModel)
        return self.model.preparation.features if is_prepared else CUSTOMER_FEATURES


@dataclass(frozen=True)
class ModelStore:
    """Loads models using registry events, linear weights and a ``warehouse`` of any tree models."""

    events: DataFrame
    linear_weights: DataFrame
    warehouse: Warehouse | None = None

    @classmethod
    def of(cls, warehouse: Warehouse) -> ModelStore:
        """Create a store from the warehouse's current registry and models."""
        return cls(
            warehouse.registry_events.read(), warehouse.linear_weights.read(), warehouse
        )

    def load(self, run_id: str | None) -> Model | None:
        """Load a run's model with any required preprocessing, or return ``None`` if not found."""
        model = self._classifier(run_id)
        if (
            model is None
            or self.warehouse is None
            or not self.warehouse.preparations.exists()
        ):
            return model
        run_df = self.warehouse.runs.read().filter(col("run_id") == run_id)
        preparation_name = run_df.agg(F.max(col("tags")[PREPARATION_TAG])).first()[0]
        if preparation_name is None:
            return model
        return PreparedModel(
            Preparation.load(self.warehouse.preparations / preparation_name), model
        )

    def champion(
        self,
        name: str = registry.REGISTERED_NAME,
        alias: str = registry.PRODUCTION_ALIAS,
    ) -> ServedModel | None:
        """Load the model that ``alias`` points to. Warn and return ``None`` if either is missing."""
        alias_events_df = self._events_of(name).filter(col("model_alias") == alias)
        latest_event = alias_events_df.orderBy(desc("event_id")).first()
        if latest_event is None:
            logger.warning("No version of %s has the alias %s", name, alias)
            return None
        return self._serve(alias, latest_event)

    def stage_leaders(
        self,
        name: str = registry.REGISTERED_NAME,
        stages: Sequence[str] = SERVED_STAGES,
    ) -> list[ServedModel]:
        """Load the latest model version in each stage, skipping stages without a model."""
        latest_df = registry.latest_by_stage(
            registry.current_versions(self._events_of(name))
        )
        versions = latest_df.filter(col("stage").isin(list(stages))).take(len(stages))
        return [
            served
            for version in versions
            if (served := self._serve(version.stage, version))
        ]

    def _classifier(self, run_id: str | None) -> Model | None:
        warehouse = self.warehouse
        run_filter = col("run_id") == run_id
        if warehouse and run_id and (warehouse.tree_models / run_id).exists():
            return TreeModel.load(warehouse, run_id)
        if warehouse and warehouse.job_forests.exists():
            if forest := warehouse.job_forests.read().filter(run_filter).first():
                return job_forests.as_model(warehouse.spark, forest)
        weights_df = materialize(self.linear_weights.filter(run_filter).drop("run_id"))
        return None if weights_df.isEmpty() else LinearModel(weights_df)

    def _events_of(self, name: str) -> DataFrame:
        return self.events.filter(col("registered_name") == name)

    def _serve(self, role: str, version: Row) -> ServedModel | None:
        model = self.load(version.run_id)
        if model is None:
            logger.warning(
                "No model is stored for %s, version %s", role, version.model_version
            )
            return None
        return ServedModel(role, version.model_version, model)
