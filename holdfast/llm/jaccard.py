"""Exact Jaccard similarity self-join over word shingles, using vertical partitioning.

Each document is represented by its set of lowercased ``width``-word shingles. A shorter text yields
one shingle. A null or blank text yields none and never matches. Two documents are *linked* if their
Jaccard similarity is at least ``percent`` / 100.

1. Deduplicate identical shingle sets, so exact duplicates add no further work.
2. Partition the global shingle order into fragments and count the shingles exclusive to each set.
   Prune sets with too many of them to reach the threshold, which eliminates most of a corpus.
3. Generate candidate pairs from the remaining sets by prefix filtering.
4. Verify each pair by summing its partial overlaps across fragments.

The partitioning follows Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big
Data Analytics", 2017. Shingles are compared by 64-bit hashes; nothing else is approximate.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    zeroifnull,
)

from holdfast.llm import candidate_pairs, shingle_sets
from holdfast.llm.components import connected_components
from holdfast.llm.staging import (
    Stage,
    doc_key,
    join_documents,
    join_staged,
    wrap_with_doc_key,
    staging,
    store,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. ``fragments`` and ``block_size`` affect only the query plan."""

    width: int = 5
    percent: int = 80
    fragments: int = 8
    block_size: int = candidate_pairs.BLOCK_SIZE

    def __post_init__(self):
        if (
            min(self.width, self.fragments, self.block_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Settings out of range: {self}")


class JaccardJoinResult(NamedTuple):
    """``links`` pairs similar representatives; ``members`` maps each row to its representative."""

    links: DataFrame
    members: DataFrame


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Find all similar pairs of distinct shingle sets, each represented by its smallest ``doc_id``.

    ``links`` has ``left_id``, ``right_id``, ``n_shared``, ``n_union`` and ``jaccard``. ``members``
    has ``doc_id``, ``n_shingles`` and ``representative_id`` for every input row. A group of near
    duplicates can have quadratically many links; :func:`near_duplicate_groups` avoids listing them.
    """
    with staging(docs.sparkSession) as stage:
        index = _CorpusIndex(docs, config, stage)
        links = index.links_across(index.holders.withColumn("group", col("set_id")))
        for side in ("left", "right"):
            id_lookup = index.classes.select("set_id", "doc_key.doc_id").toDF(
                side, f"{side}_id"
            )
            links = join_staged(links, id_lookup, side)
        jaccard = (col("n_shared") / col("n_union")).alias("jaccard")
        members = index.with_heads(
            index.classes.select("fingerprint", "doc_key")
        ).select(
            "doc_key.doc_id",
            "n_shingles",
            col("head.doc_id").alias("representative_id"),
        )
        links = links.select("left_id", "right_id", "n_shared", "n_union", jaccard)
        return JaccardJoinResult(store(links), store(members))


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Each row is matched on its own text, even if its ID is null or duplicated. ``component_id`` is
    the smallest ID in the connected component, and is null only if all of its IDs are null.
    """
    return _assign_groups(docs, config).select(
        "doc_key.doc_id", "n_shingles", col("head.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID per near-duplicate group, plus all rows with no words."""
    assignments = _assign_groups(docs, config).filter(col("n_shingles") > 0)
    is_representative = (col("doc_key") == col("head")).alias("is_head")
    key_counts = assignments.groupBy("doc_key", is_representative).count()
    duplicate_keys = store(key_counts.filter("count > 1 OR NOT is_head").drop("count"))
    deduplicated = join_documents(wrap_with_doc_key(docs), duplicate_keys, "anti")
    repeated_representatives = duplicate_keys.filter("is_head")
    if not repeated_representatives.isEmpty():
        representative_rows = join_documents(
            wrap_with_doc_key(docs), repeated_representatives, "semi"
        )
        deduplicated = deduplicated.union(
            representative_rows.dropDuplicates(["doc_key"])
        )
    return deduplicated.select("row.*")


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each row its group's representative in the ``head`` column.

    Links within a known component are redundant, so the first pass compares sets to pivots in
    linear time, and the exhaustive second pass only compares sets across the resulting components.
    """
    with staging(docs.sparkSession) as stage:
        index = _CorpusIndex(docs, config, stage)
        pivot_pairs = candidate_pairs.generate_pivot_pairs(
            index.holders, config.percent, stage
        )
        components = connected_components(
            index.links_among(pivot_pairs).select("left", "right"), stage
        )

        prefix_index = join_staged(
            index.holders, components.toDF("set_id", "root"), "set_id", "left"
        )
        cross_group_links = index.links_across(
            prefix_index.withColumn("group", coalesce("root", "set_id"))
        )
        components = connected_components(
            components.union(cross_group_links.select("left", "right")), stage
        )

        roots = (
            index.classes.join(components.toDF("set_id", "root"), "set_id", "left")
            .filter(col("root").isNotNull() | (col("n_rows") > 1))
            .select("fingerprint", coalesce("root", "set_id").alias("set_id"))
        )
        representatives = join_staged(
            roots, index.classes.select("set_id", "doc_key"), "set_id"
        )
        return store(index.with_heads(stage(representatives.drop("set_id"))))


class _CorpusIndex:
    """Staged fingerprints, shingle sets and prefix index shared by both matching passes."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig, stage: Stage):
        self._similarity, self._stage = config, stage
        self._rows = stage(shingle_sets.compute_fingerprints(docs, config.width))
        # Set IDs increase with document IDs, so a group's smallest set ID is its representative.
        self.classes = stage(
            self._rows.filter(col("n_shingles") > 0)
            .groupBy("fingerprint", "n_shingles")
            .agg(F.min("doc_key").alias("doc_key"), count("*").alias("n_rows"))
            .orderBy("doc_key")
            .withColumn("set_id", monotonically_increasing_id())
        )

        def get_texts(distinct_sets: DataFrame) -> DataFrame:
            id_lookup = distinct_sets.select("doc_key", "set_id")
            return join_documents(docs.select(doc_key(), "text"), id_lookup).drop(
                "doc_key"
            )

        total_shingles = self.classes.agg(F.sum("n_shingles")).first()[0] or 0
        exclusive_counts = shingle_sets.count_exclusive_shingles(
            get_texts(self.classes), config.width, total_shingles
        )
        n_shared = col("n_shingles") - zeroifnull("n_private")
        candidate_sets = stage(
            self.classes.join(exclusive_counts.hint("merge"), "set_id", "left")
            .filter(100 * n_shared >= config.percent * col("n_shingles"))
            .select("doc_key", "set_id")
        )
        texts = get_texts(candidate_sets).dropDuplicates(["set_id"])
        self._sets = stage(
            shingle_sets.segment_shingle_sets(texts, config.width, config.fragments)
        )
        self.holders = candidate_pairs.build_prefix_index(
            self._sets, config.percent, stage
        )

    def links_among(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate ``pairs`` that meet the Jaccard threshold."""
        overlap_counts = shingle_sets.overlaps(
            self._stage(pairs), self._sets, self._similarity.fragments
        )
        meets_threshold = 100 * col("n_shared") >= self._similarity.percent * col(
            "n_union"
        )
        return self._stage(overlap_counts.filter(meets_threshold))

    def links_across(self, prefix_index: DataFrame) -> DataFrame:
        """Return all links between sets with different ``group`` values."""
        percent = self._similarity.percent
        block_size = self._similarity.block_size
        return self.links_among(
            candidate_pairs.generate_cross_group_pairs(
                prefix_index, self._sets, percent, self._stage, block_size
            )
        )

    def with_heads(self, representatives: DataFrame) -> DataFrame:
        """Look up each row's representative (``head``) by fingerprint, defaulting to itself."""
        joined = join_staged(
            self._rows,
            representatives.toDF("fingerprint", "head"),
            "fingerprint",
            "left",
        )
        return joined.select(
            "doc_key", "n_shingles", coalesce("head", "doc_key").alias("head")
        )
