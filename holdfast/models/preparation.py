"""Imputation, encoding and scaling stages that are fitted once, saved, and applied to new data."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from holdfast.columns import LABEL, FeatureSet, numeric_columns
from holdfast.models.training_set import Model
from holdfast.operators import encoding, imputing, scaling
from holdfast.operators.cleaning import normalize_text
from holdfast.session import materialize
from holdfast.sources.folders import Folder

# Run tag naming the saved preparation whose output the run was trained on.
PREPARATION_TAG = "preparation"

_MANIFEST = "preparation.json"


@dataclass(frozen=True)
class Recipe:
    """Preprocessing configuration; ``none`` skips a stage.

    ``missing`` is a strategy of :func:`~holdfast.operators.imputing.fit_fills`, ``encoding`` is
    ``label`` or ``target``, and ``scaling`` is ``standard``, ``minmax`` or ``robust``. One-hot
    encoding needs no stage because every model treats unencoded text columns as categorical.
    """

    missing: str = "none"
    encoding: str = "none"
    scaling: str = "none"


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing statistics, keyed by stage: ``fills``, ``codes`` and ``scalers``."""

    features: FeatureSet
    stages: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(cls, rows: DataFrame, features: FeatureSet, recipe: Recipe) -> Preparation:
        """Fit each applicable stage on ``rows`` as transformed by the preceding stages."""
        fitted = cls(features)
        imputable_cols = (
            features.names
            if recipe.missing in ("mode", "constant")
            else features.numeric
        )
        if recipe.missing != "none" and imputable_cols:
            fitted = fitted._then(
                "fills", imputing.fit_fills(rows, features.names, recipe.missing)
            )
        if recipe.encoding != "none":
            imputed_df = fitted.apply(rows)
            fitted = fitted._then(
                "codes", _fit_codes(imputed_df, features, recipe.encoding)
            )
        if recipe.scaling != "none":
            encoded_df = fitted.apply(rows)
            if numeric_cols := numeric_columns(encoded_df, features.names):
                scalers = scaling.fit_scalers(encoded_df, numeric_cols, recipe.scaling)
                fitted = fitted._then("scalers", scalers)
        return fitted

    def apply(self, rows: DataFrame) -> DataFrame:
        """Apply the fitted stages to ``rows``. Each row is transformed independently."""
        if "fills" in self.stages:
            rows = imputing.apply_fills(rows, self.stages["fills"])
        if "codes" in self.stages:
            rows = encoding.apply_codes(rows, self.stages["codes"], self.features.text)
        if "scalers" in self.stages:
            rows = scaling.apply_scalers(rows, self.stages["scalers"])
        return rows

    def save(self, folder: Folder) -> None:
        """Save the statistics to a new folder. An existing folder is left unchanged."""

        def write(path: str) -> None:
            for stage, statistics in self.stages.items():
                statistics.write.parquet(f"{path}/{stage}")
            schemas = {stage: df.schema.toDDL() for stage, df in self.stages.items()}
            manifest = {"stages": schemas, **asdict(self.features)}
            Folder(folder.spark, path).write_text(_MANIFEST, json.dumps(manifest))

        folder.publish(write)

    @classmethod
    def load(cls, folder: Folder) -> Preparation:
        """Load a preparation written by :meth:`save`."""
        manifest = json.loads(folder.read_text(_MANIFEST))
        stages = {
            stage: folder.spark.read.schema(schema).parquet((folder / stage).path)
            for stage, schema in manifest["stages"].items()
        }
        return cls(
            FeatureSet(tuple(manifest["text"]), tuple(manifest["numeric"])), stages
        )

    def _then(self, stage: str, statistics: DataFrame) -> Preparation:
        return Preparation(
            self.features, {**self.stages, stage: materialize(statistics)}
        )


@dataclass(frozen=True)
class PreparedModel:
    """Wraps a model to apply its training-time normalization and preprocessing when scoring."""

    preparation: Preparation
    model: Model

    def score(self, rows: DataFrame) -> DataFrame:
        """Return the original ``rows`` with a churn ``probability`` column added."""
        input_df = rows.select(
            struct("*").alias("_row"), *self.preparation.features.names
        )
        scored_df = self.model.score(self.preparation.apply(normalize_text(input_df)))
        return scored_df.select("_row.*", "probability")


def load_or_fit_preparation(
    rows: DataFrame, features: FeatureSet, recipe: Recipe, folder: Folder
) -> Preparation:
    """Load the preparation in ``folder``, first fitting it on ``rows`` and saving it if missing."""
    if not folder.exists():
        Preparation.fit(rows, features, recipe).save(folder)
    return Preparation.load(folder)


def _fit_codes(rows: DataFrame, features: FeatureSet, method: str) -> DataFrame:
    if method == "label":
        return encoding.fit_label_codes(rows, features.text)
    if method == "target":
        return encoding.fit_target_means(rows, features.text, LABEL)
    raise ValueError(f"Unknown encoding: {method!r}")
