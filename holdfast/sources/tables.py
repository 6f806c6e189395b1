"""Parquet tables with atomic, idempotent writes.

A table is a folder with one subfolder per commit, named ``commit=<number>-<label>``. Each commit is
atomic, and a write is skipped if its label already exists. A job that uses deterministic labels,
such as a scheduler run id or a streaming batch id, can therefore be restarted at any point. Only
one application may write to a table at a time.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StringType, StructType

from holdfast.operators.joins import lookup_join
from holdfast.session import create_small_df
from holdfast.sources.folders import Folder

_COMMIT_COLUMN = "commit"
_SCHEMA_FILE = "_schema.json"
_COMPACTED_PATTERN = re.compile(r"compacted\.(?P<level>\d+)\.(?P<first>\d+)\.")
_PACK_PATTERN = re.compile(rf"{_COMMIT_COLUMN}=(?P<start>\d+)-(?P<stop>\d+)")
_MAX_LISTED_KEYS = 256


class Table:
    """An append-only table. With a declared ``schema`` it reads as empty before the first write.

    Every ``PACK_AFTER`` commits are compacted into one *pack*, and that many packs into a larger
    one, unless their average size is at least ``SMALL_BYTES``. Reads use the largest packs, which
    avoids the small files problem for long-running streams. The original commits are retained for
    streaming and time travel reads.
    """

    PACK_AFTER = 32
    SMALL_BYTES = 16 << 20

    def __init__(
        self, folder: Folder, partition_by: str | None = None, schema: str | None = None
    ):
        self.folder = folder
        self.spark = folder.spark
        self._partition_by = [partition_by] if partition_by else []
        self._declared_schema = schema
        self._packs = folder / "_packs"
        self._write_lock = threading.RLock()

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first."""
        return [_parse_commit_label(commit) for commit in self._commits()]

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding the commit labelled ``before``, if any."""
        return self._read_parts(*self._parts(self._commits(before)))

    def read_commit(self, label: str) -> DataFrame:
        """Read the commit labelled ``label``. The result is empty if there is no such commit."""
        return self._scan(
            [c for c in self._commits() if _parse_commit_label(c) == label]
        ).drop(_COMMIT_COLUMN)

    def read_last(self) -> DataFrame:
        """Read the latest commit. The result is empty if there are no commits."""
        return self._scan(self._commits()[-1:]).drop(_COMMIT_COLUMN)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in ``df``, plus the null partition."""
        existing_df = self.read()
        for column in self._partition_by:
            partition_values = [
                row[0] for row in df.select(column).distinct().collect()
            ]
            existing_df = existing_df.filter(
                col(column).isin(partition_values) | col(column).isNull()
            )
        return existing_df

    def read_near(self, df: DataFrame, key: str) -> DataFrame:
        """Read the rows that may match ``df`` on ``key``. Each key must belong to one partition.

        Monotonically increasing keys fall into a narrow range, so a range filter skips older files.
        String keys may be random, so small sets use an IN filter for Parquet dictionary filtering.
        """
        existing_df = self.read_partitions_of(df)
        if key in self._partition_by:
            return existing_df
        if isinstance(df.schema[key].dataType, StringType):
            key_values = [
                value
                for (value,) in df.select(key).distinct().take(_MAX_LISTED_KEYS + 1)
            ]
            if len(key_values) <= _MAX_LISTED_KEYS:
                return existing_df.filter(col(key).isin(key_values))
        return existing_df.filter(
            col(key).between(*df.agg(F.min(key), F.max(key)).first())
        )

    def read_stream(self) -> DataFrame:
        """Read existing and future commits as a streaming DataFrame."""
        reader = self.spark.readStream.schema(
            self._schema().add(_COMMIT_COLUMN, StringType())
        )
        return reader.parquet(self.folder.path).drop(_COMMIT_COLUMN)

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append ``df`` unless ``label`` is already committed. Return whether it was appended."""
        label = label or uuid.uuid4().hex
        if not re.fullmatch(r"[\w.-]+", label, re.ASCII):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-': {label!r}"
            )
        with self._write_lock:
            labels = self.labels()
            if label in labels:
                return False
            if labels or self._declared_schema:
                df = self._conformed(df)
            commit = self.folder / f"{_COMMIT_COLUMN}={len(labels):09d}-{label}"
            written = commit.publish(lambda path: self._write(df, path))
            self._tidy(len(labels) + 1)
            return written

    def append_new(self, df: DataFrame, key: str) -> None:
        """Append the rows of ``df`` whose ``key`` is not already in the table."""
        self.append(self.missing(df, key))

    def missing(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` is not in the current snapshot."""
        if not self.exists():
            return df
        return lookup_join(
            df, self.read_near(df, key).select(key).distinct(), [key], "anti"
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.partitionBy(self._partition_by).parquet(path)
        Folder(self.spark, path).write_text(_SCHEMA_FILE, df.schema.json())

    def _tidy(self, n_commits: int) -> None:
        """Write the packs ending at ``n_commits``. If interrupted, reads just open more files."""
        span = self.PACK_AFTER
        while n_commits % span == 0:
            self._pack(n_commits - span, n_commits)
            span *= self.PACK_AFTER

    def _pack(self, start: int, stop: int) -> None:
        packs, unpacked_commits = self._parts(self._commits()[:stop], start)
        parts = [self._packs / name for name in packs] + [
            self.folder / name for name in unpacked_commits
        ]
        if sum(part.size() for part in parts) < self.PACK_AFTER * self.SMALL_BYTES:
            df = self._read_parts(packs, unpacked_commits).hint(
                "rebalance", *self._partition_by
            )
            pack = self._packs / f"{_COMMIT_COLUMN}={start:09d}-{stop:09d}"
            pack.publish(lambda path: self._write(df, path))

    def _parts(
        self, commits: Sequence[str], start: int = 0
    ) -> tuple[list[str], list[str]]:
        """Return the fewest packs and unpacked commits covering ``commits[start:]`` exactly once."""
        matches = filter(None, map(_PACK_PATTERN.fullmatch, self._packs.names()))
        largest_by_start = {
            int(pack["start"]): pack
            for pack in matches
            if int(pack["stop"]) <= len(commits)
        }
        packs, unpacked_commits = [], []
        while start < len(commits):
            if pack := largest_by_start.get(start):
                packs.append(pack.group())
                start = int(pack["stop"])
            else:
                unpacked_commits.append(commits[start])
                start += 1
        return packs, unpacked_commits

    def _read_parts(
        self, packs: Sequence[str], unpacked_commits: Sequence[str]
    ) -> DataFrame:
        df = self._scan(unpacked_commits)
        return (self._scan(packs, self._packs).union(df) if packs else df).drop(
            _COMMIT_COLUMN
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        expected = {
            field.name: field.dataType.simpleString() for field in self._schema()
        }
        if dict(df.dtypes) != expected:
            raise ValueError(
                f"{self.folder.path} holds {expected}, not {dict(df.dtypes)}"
            )
        return df.select(*expected)

    def _commits(self, before: str | None = None) -> list[str]:
        commits = [
            name
            for name in self.folder.names()
            if name.startswith(f"{_COMMIT_COLUMN}=")
        ]
        labels = [_parse_commit_label(commit) for commit in commits]
        return commits[: labels.index(before)] if before in labels else commits

    def _schema(self) -> StructType:
        if self._declared_schema:
            return StructType.fromDDL(self._declared_schema)
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}")
        return StructType.fromJson(
            json.loads((self.folder / commits[0]).read_text(_SCHEMA_FILE))
        )

    def _scan(self, commits: Sequence[str], folder: Folder | None = None) -> DataFrame:
        schema, folder = (
            self._schema().add(_COMMIT_COLUMN, StringType()),
            folder or self.folder,
        )
        if not commits:
            return create_small_df(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema).option("basePath", folder.path)
        return reader.parquet(*[(folder / c).path for c in commits]).select(
            *schema.names
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key. An upsert writes only the changed rows.

    The default merge strategy is last-write-wins. ``merge`` overrides it with a function that
    returns one row per key and must accept its own output as input.

    Compaction is tiered: commits at one level are merged into a single commit at the next. A large
    table is therefore rarely rewritten in full, even after many small upserts.
    """

    COMPACT_AFTER = 64

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        schema: str | None = None,
    ):
        super().__init__(folder, schema=schema)
        self._keys = list(keys)
        self._merge = merge

    def upsert(self, df: DataFrame, label: str | None = None) -> bool:
        """Upsert ``df`` unless ``label`` is already committed. Keys in ``df`` must be unique."""
        return self.append(df, label)

    def compact(self) -> None:
        """Compact all live commits into one, so that later reads skip all earlier commits."""
        with self._write_lock:
            if live_commits := self._live_commits():
                self._compact(live_commits)

    def read(self, before: str | None = None) -> DataFrame:
        """Read one merged row per key, optionally from before the commit labelled ``before``."""
        return self._merged(self._live_commits(before))

    def _tidy(self, n_commits: int) -> None:
        """Compact the newest level if full. The resulting commit may cascade to the next level."""
        if len(level_commits := self._newest_level()) > self.COMPACT_AFTER:
            self._compact(level_commits)

    def _merged(self, commits: Sequence[str]) -> DataFrame:
        df = self._scan(commits)
        if len(commits) <= 1:
            return df.drop(_COMMIT_COLUMN)
        if self._merge:
            return self._merge(df.drop(_COMMIT_COLUMN))
        latest = max_by(struct(*df.drop(_COMMIT_COLUMN).columns), _COMMIT_COLUMN)
        return df.groupBy(*self._keys).agg(latest.alias("latest")).select("latest.*")

    def _compact(self, commits: Sequence[str]) -> None:
        """Merge the newest live ``commits`` into one, labelled with the first commit's number."""
        level = max(map(_parse_compaction_level, commits)) + 1
        label = (
            f"compacted.{level}.{_parse_commit_number(commits[0])}.{uuid.uuid4().hex}"
        )
        self.append(self._merged(commits), label)

    def _newest_level(self) -> list[str]:
        live_commits = self._live_commits()
        return [
            commit
            for commit in live_commits
            if _parse_compaction_level(commit)
            == _parse_compaction_level(live_commits[-1])
        ]

    def _live_commits(self, before: str | None = None) -> list[str]:
        live_commits = []
        for commit in self._commits(before):
            if match := _COMPACTED_PATTERN.match(_parse_commit_label(commit)):
                live_commits = [
                    c
                    for c in live_commits
                    if _parse_commit_number(c) < int(match["first"])
                ]
            live_commits.append(commit)
        return live_commits


def _parse_commit_label(commit: str) -> str:
    return commit.partition("-")[2]


def _parse_commit_number(commit: str) -> int:
    return int(commit.partition("-")[0].partition("=")[2])


def _parse_compaction_level(commit: str) -> int:
    match = _COMPACTED_PATTERN.match(_parse_commit_label(commit))
    return int(match["level"]) if match else 0
