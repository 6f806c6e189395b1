"""Deduplicate lines that appear in many documents, using only built-in functions.

Text is split on ``\\n``; null or empty text counts as one empty line. A line's *key* is the line
with surrounding whitespace trimmed and A-Z lowercased. If a key has at least ``min_length`` code
points and appears in at least ``min_documents`` documents, one document retains all its occurrences
and the line is removed from the rest. Keys are compared by 128-bit hash.

Documents are counted by distinct ID, so rows that share an ID count as one document. Rows with a
null ID are not counted and never retain a deduplicated line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    md5,
    percentile_approx,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    zeroifnull,
)

from holdfast.llm.line_runs import LineRunStore
from holdfast.llm.staging import (
    Stage,
    doc_key,
    join_documents,
    join_staged,
    wrap_with_doc_key,
    staging,
    store,
)
from holdfast.llm.words import WHITESPACE, ascii_lower
from holdfast.session import get_shared_dir
from holdfast.sources.folders import Folder

NUM_BATCHES = 4


@dataclass(frozen=True)
class LineDedupConfig:
    """Minimum length and document frequency for a line to be deduplicated."""

    min_length: int = 40
    min_documents: int = 5


class LineDedupResult:
    """Documents joined with the duplicate lines to drop from each."""

    def __init__(self, docs: DataFrame, dropped_lines: DataFrame):
        lines = col("lines")
        is_changed = col("dropped").isNotNull()
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        deduped_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
        self._columns = docs.columns
        self._rows = (
            join_documents(wrap_with_doc_key(docs), dropped_lines, "left")
            .withColumn("lines", split(coalesce("row.text", lit("")), "\n"))
            .select(
                "row",
                size(lines).cast("bigint").alias("n_lines"),
                zeroifnull(array_size("dropped")).cast("bigint").alias("n_dropped"),
                when(is_changed, deduped_text).otherwise(col("row.text")).alias("text"),
            )
        )

    def report(self) -> DataFrame:
        """Return ``doc_id``, original ``n_lines``, ``n_dropped`` and remaining ``text`` per row."""
        return self._rows.select("row.doc_id", "n_lines", "n_dropped", "text")

    def documents(self) -> DataFrame:
        """Return all rows, even those left empty, updating any ``n_chars`` where text changed."""
        row = col("row").withField("text", col("text"))
        if "n_chars" in self._columns:
            n_chars = when(col("n_dropped") > 0, length("text"))
            data_type = self._rows.schema["row"].dataType["n_chars"].dataType
            row = row.withField(
                "n_chars", coalesce(n_chars.cast(data_type), "row.n_chars")
            )
        return self._rows.select(row.alias("row")).select("row.*")


def dedup_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    batches: int = NUM_BATCHES,
) -> LineDedupResult:
    """Deduplicate a full corpus, keeping each line in the highest ``doc_id`` that contains it.

    The corpus is added to the sorted runs in roughly ``batches`` equal-sized ID ranges, highest
    first, so the first batch to contain a line also contains the document that retains it. The
    number of batches does not affect the result.
    """
    spark = docs.sparkSession
    quantiles = lit([n / batches for n in range(1, batches + 1)])
    ids = (
        docs.agg(percentile_approx(col("doc_id").cast("bigint"), quantiles)).first()[0]
        or []
    )
    bounds = set(ids[:-1])
    batch_col = sum(((col("doc_id") <= bound).cast("int") for bound in bounds), lit(0))

    scratch_dir = Folder(spark, get_shared_dir(spark))
    with staging(spark) as stage, scratch_dir.temporary_child("line-runs") as folder:
        lines = stage(_hash_lines(docs, config))
        run_store = LineRunStore(spark, folder.path)
        for batch_id in range(len(bounds) + 1):
            run_store.add(batch_id, lines.filter(batch_col == batch_id))
        return LineDedupResult(
            docs, _find_lines_to_drop(lines, run_store, config, stage)
        )


def dedup_next_batch(
    docs: DataFrame,
    run_store: LineRunStore,
    batch_id: int,
    config: LineDedupConfig = LineDedupConfig(),
) -> LineDedupResult:
    """Add an incremental batch to ``run_store`` and deduplicate it against all batches so far.

    A line is retained in the first batch that contained it. Batches emitted before the line reached
    ``min_documents`` are not reprocessed. Rerunning the latest batch is idempotent.
    """
    with staging(docs.sparkSession) as stage:
        lines = stage(_hash_lines(docs, config))
        run_store.add(batch_id, lines)
        return LineDedupResult(
            docs, _find_lines_to_drop(lines, run_store, config, stage)
        )


def _hash_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    # Compute the document key in a separate select to avoid rehashing the full text for each line.
    texts = docs.select(doc_key(), "text")
    exploded_lines = posexplode_outer(split("text", "\n")).alias("number", "line")
    lines = texts.select("doc_key", exploded_lines)
    stripped = btrim("line", lit(WHITESPACE))
    line_hash = unhex(md5(ascii_lower(stripped))).alias("line_hash")
    long_lines = lines.filter(length(stripped) >= config.min_length)
    return long_lines.select("doc_key", "doc_key.doc_id", "number", line_hash)


def _find_lines_to_drop(
    lines: DataFrame, run_store: LineRunStore, config: LineDedupConfig, stage: Stage
) -> DataFrame:
    """Return the ``dropped`` line numbers for each document that has lines to remove."""
    frequent_lines = run_store.entries().filter(
        col("n_documents") >= config.min_documents
    )
    occurrences = join_staged(
        lines, stage(frequent_lines.drop("n_documents")), "line_hash"
    )
    duplicates = occurrences.filter(~col("doc_id").eqNullSafe(col("keeper")))
    return store(
        duplicates.groupBy("doc_key").agg(collect_set("number").alias("dropped"))
    )
