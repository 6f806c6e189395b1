"""Prune fitted tree models by rewriting their saved node tables, as MLlib has no pruning API."""

from __future__ import annotations

import json

from pyspark.ml import Transformer
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, struct, when

from holdfast.session import new_scratch_path
from holdfast.sources.folders import Folder


def prune_small_nodes(
    spark: SparkSession, model: Transformer, min_rows: int
) -> Transformer:
    """Copy a tree or forest, turning nodes with under ``min_rows`` training rows into leaves."""
    source_path, pruned_path = _save_and_copy_metadata(spark, model)
    nodes = spark.read.parquet(f"{source_path}/data")
    is_forest = "nodeData" in nodes.columns
    node = col("nodeData") if is_forest else struct(*nodes.columns)
    leaf = node.withField("leftChild", lit(-1)).withField("rightChild", lit(-1))
    nodes = nodes.withColumn(
        "nodeData", when(node.rawCount < min_rows, leaf).otherwise(node)
    )
    (nodes if is_forest else nodes.select("nodeData.*")).write.parquet(
        f"{pruned_path}/data"
    )
    if is_forest:
        spark.read.parquet(f"{source_path}/treesMetadata").write.parquet(
            f"{pruned_path}/treesMetadata"
        )
    return type(model).load(pruned_path)


def truncate_boosted_model(
    spark: SparkSession, model: Transformer, count: int
) -> Transformer:
    """Return a copy of a boosted model truncated to its first ``count`` boosting rounds."""
    source_path, pruned_path = _save_and_copy_metadata(spark, model, numTrees=count)
    for table in ("data", "treesMetadata"):
        df = spark.read.parquet(f"{source_path}/{table}")
        df.filter(col(df.columns[0]) < count).write.parquet(f"{pruned_path}/{table}")
    return type(model).load(pruned_path)


def _save_and_copy_metadata(
    spark: SparkSession, model: Transformer, **overrides: int
) -> tuple[str, str]:
    """Save the model and a metadata-only copy with ``overrides`` applied, and return both paths."""
    source_path, pruned_path = (new_scratch_path(spark, "trees") for _ in range(2))
    model.save(source_path)
    metadata = json.loads(spark.read.text(f"{source_path}/metadata").first().value)
    Folder(spark, f"{pruned_path}/metadata").write_text(
        "part-00000", json.dumps(metadata | overrides)
    )
    return source_path, pruned_path
