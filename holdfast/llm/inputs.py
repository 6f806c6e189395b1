"""Read corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``.

``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and a 0/1 ``quality``,
``benchmark`` has ``item_id`` and ``text``, and ``pages`` has ``page_id``, ``url`` and ``html``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
