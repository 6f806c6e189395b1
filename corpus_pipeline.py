"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the ``documents`` schema. ``sf_dir`` is the directory of the corpus tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import bpe, decontamination, jaccard, line_dedup, quality
from holdfast.llm.inputs import read_table
from holdfast.session import new_scratch_path
from holdfast.sources.folders import Folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn quality rules from the labelled documents and drop documents that fail them."""
    labelled_docs, labels = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return quality.drop_low_quality(
        docs, quality.learn_quality_rules(labelled_docs, labels)
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping each in one document."""
    return line_dedup.dedup_lines(docs).documents()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids`` and ``n_tokens``."""
    return bpe.encode(docs, bpe.Tokenizer.load())


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage is checkpointed as Parquet to ``<output>/<stage>`` and read back for the next stage.
    Writes are atomic, so a rerun with the same ``output`` resumes after the last completed
    stage. By default, ``output`` is a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = Folder(spark, output or new_scratch_path(spark, "pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = output_dir / name
        if not stage_dir.exists():
            stage_dir.publish(stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(stage_dir.path)
    return docs
