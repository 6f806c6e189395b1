"""Streaming jobs that score customers and CSV requests as they arrive.

Each job calls ``champion`` in every micro-batch to get the current model, so a deployment takes
effect without a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from holdfast.models.store import ServedModel
from holdfast.operators.cleaning import clean_customers, rejected_customers
from holdfast.plans import scoring
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.runner import start_stream

ChampionProvider = Callable[[], ServedModel | None]


def score_customers(
    raw: DataFrame,
    champion: ChampionProvider,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Clean and score each raw row. Rows that cannot be scored are quarantined with a reason."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        model = champion()
        if model is None:
            unscored_df = batch_df.withColumn("reason", lit(scoring.NO_MODEL))
        else:
            unscored_df = rejected_customers(batch_df)
            predictions_df = scoring.predict(
                clean_customers(batch_df), [model], col("load_date")
            )
            warehouse.predictions.append(predictions_df, label)
        warehouse.unscored_customers.append(unscored_df, label)

    return start_stream("score-customers", raw, process_batch, warehouse, every)


def score_batches(
    batches: DataFrame,
    champion: ChampionProvider,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Process each scoring request once, using receipts to deduplicate arbitrarily late retries."""

    def process_batch(batch_df: DataFrame, _label: str) -> None:
        scoring.score_batches(batch_df, champion(), warehouse)

    return start_stream("score-batches", batches, process_batch, warehouse, every)
