"""Store line hashes from previous document batches as LSM-style levels of sorted runs.

A *run* is an immutable Parquet table, bucketed and sorted by ``line_hash``. All runs use the same
bucketing, so a sort-merge join shuffles the incoming batch once and never shuffles the runs. Each
batch adds a run to level 0, and ``fanout`` runs at one level are compacted into one at the next.
Both the runs joined per batch and the rewrites per entry therefore grow logarithmically.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from holdfast.session import get_shuffle_partitions, create_small_df
from holdfast.sources.folders import Folder

FANOUT = 3

_SCHEMA = "line_hash binary, n_documents bigint, keeper bigint"
_RUN_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)")


class SortedRun(NamedTuple):
    """A run covering batches ``first`` to ``last``. Its folder name encodes all its metadata."""

    first: int
    last: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        return f"batches-{self.first}-{self.last}-level-{self.level}-buckets-{self.buckets}"


class LineRunStore:
    """A folder of sorted runs that a later application can reopen to resume processing.

    Runs are published atomically. Runs superseded by compaction are ignored but not deleted.
    ``buckets`` applies to a new folder only, and defaults to the session's shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fanout: int = FANOUT,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("Compaction needs a fanout of at least 2")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._fanout = fanout
        runs = self.runs()
        self._buckets = (
            runs[0].buckets if runs else buckets or get_shuffle_partitions(spark)
        )

    def runs(self) -> list[SortedRun]:
        """Return the runs not superseded by compaction, oldest first."""
        matches = filter(None, map(_RUN_NAME_PATTERN.fullmatch, self._folder.names()))
        all_runs = [SortedRun(*map(int, match.groups())) for match in matches]
        active_runs = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Add a batch of ``line_hash`` and ``doc_id`` rows, skipping batches already added.

        For a new line, ``keeper`` is set to the highest ID in the batch that contains it. Existing
        lines only have their counts incremented. Batches must be added in ascending order.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            batch_entries = lines.groupBy("line_hash").agg(
                count_distinct("doc_id").alias("n_documents"),
                F.max("doc_id").alias("keeper"),
            )
            # Aggregating first reduces even a very common line to one row, avoiding join skew.
            new_entries = self.unseen(batch_entries).withColumn("n_documents", lit(0))
            counts = batch_entries.withColumn("keeper", lit(None).cast("bigint"))
            self._write(
                SortedRun(batch_id, batch_id, 0, self._buckets),
                self._merge([counts, new_entries]),
            )
        elif not any(run.first <= batch_id <= run.last for run in runs):
            raise ValueError(f"Batch {batch_id} comes after batch {runs[-1].last}")
        self._compact()

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the rows whose ``line_hash`` is not in any run."""
        lines = lines.repartition(self._buckets, "line_hash")
        for run in self.runs():
            lines = lines.join(self._read(run).hint("merge"), "line_hash", "left_anti")
        return lines

    def entries(self) -> DataFrame:
        """Return every stored ``line_hash`` with its total ``n_documents`` and its ``keeper``."""
        run_dfs = [self._read(run) for run in self.runs()]
        return (
            self._merge(run_dfs)
            if run_dfs
            else create_small_df(self._spark, [], _SCHEMA)
        )

    def _compact(self) -> None:
        while len(latest := self.runs()[-self._fanout :]) == self._fanout:
            if latest[0].level != latest[-1].level:
                return
            merged = SortedRun(
                latest[0].first, latest[-1].last, latest[0].level + 1, self._buckets
            )
            self._write(merged, self._merge([self._read(run) for run in latest]))

    def _merge(self, dfs: list[DataFrame]) -> DataFrame:
        # Spark 4.1 incorrectly treats a union of plain bucketed scans as bucketed, which produces
        # wrong sums. Aggregate each input before the union to work around this.
        unioned = reduce(DataFrame.union, map(_aggregate_by_line_hash, dfs))
        return _aggregate_by_line_hash(unioned.repartition(self._buckets, "line_hash"))

    def _write(self, run: SortedRun, entries: DataFrame) -> None:
        def write(path: str) -> None:
            writer = entries.write.bucketBy(run.buckets, "line_hash").sortBy(
                "line_hash"
            )
            with self._table_name() as table:
                writer.saveAsTable(table, format="parquet", path=path)

        (self._folder / run.name).publish(write)

    def _read(self, run: SortedRun) -> DataFrame:
        location = (
            (self._folder / run.name).uri().replace("\\", "\\\\").replace("'", "\\'")
        )
        with self._table_name() as table:
            self._spark.sql(f"""CREATE TABLE {table} ({_SCHEMA}) USING parquet
                CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS
                LOCATION '{location}'""")
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing in its catalog. Dropping an external table keeps the files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _aggregate_by_line_hash(entries: DataFrame) -> DataFrame:
    return entries.groupBy("line_hash").agg(
        F.sum("n_documents").alias("n_documents"), F.max("keeper").alias("keeper")
    )
