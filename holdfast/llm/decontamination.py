"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each item is split into sliding *windows* of words, and each window is represented by its shingles.

1. A first pass computes the corpus frequency of every window shingle, to rank them by rarity.
2. A passage that meets the overlap threshold must contain one of the window's rarest shingles, its
   *prefix*. For exact matches this is just the rarest one. Only prefixes are joined to documents.
3. The shingle's offset determines the candidate span, which must lie within the document.
4. Each candidate span is verified against the window word by word.

Both passes prefilter shingles with a bounded-size bitmap, so full texts are never shuffled.
A benchmark that saturates the bitmap sends more rows to the join but does not change the result.

Text is lowercased and split on non-alphanumeric ASCII characters. An item shorter than the window
size yields one window; a null item or one with no words yields none. Rows sharing an ``item_id``
count as one item. Items with a null ID still flag documents but are omitted from ``item_ids``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from holdfast.llm.staging import (
    Stage,
    doc_key,
    join_documents,
    join_staged,
    wrap_with_doc_key,
    staging,
    store,
)
from holdfast.llm.tasks import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    apply_text_udf,
    split_batches,
    encode_utf8,
)
from holdfast.llm.words import NON_ALPHANUMERIC, TokenizedTexts, alphanumeric_words

_BITS_PER_SHINGLE = 4096
_MOST_BITS = 1 << 28


@dataclass(frozen=True)
class OverlapConfig:
    """Match settings: at least ``percent`` of a window's shingles must match at their offsets."""

    window_words: int = 10
    shingle_words: int = 4
    percent: int = 100

    def __post_init__(self):
        if (
            not 1 <= self.shingle_words <= self.window_words
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Settings out of range: {self}")


def find_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``start``, ``end`` and ``containment`` per window match.

    Word offsets are zero-based and ``end`` is exclusive. Duplicate input rows are reported once.
    """
    with staging(docs.sparkSession) as stage:
        _, passages = _match_windows(docs, benchmark, overlap, stage)
        return store(
            passages.select("doc_key.doc_id", "item_id", "start", "end", "containment")
        )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``n_words``, ``n_hit`` (matched words), ``item_ids`` and ``contaminated`` per row."""
    with staging(docs.sparkSession) as stage:
        word_counts, passages = _match_windows(docs, benchmark, overlap, stage)
        matched_positions = flatten(collect_set(sequence("start", col("end") - 1)))
        match_stats = passages.groupBy("doc_key").agg(
            size(array_distinct(matched_positions)).cast("bigint").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        report = word_counts.join(match_stats, "doc_key", "left").select(
            "doc_key.doc_id",
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
        return store(report)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that match no benchmark window, unchanged."""
    with staging(docs.sparkSession) as stage:
        _, passages = _match_windows(docs, benchmark, overlap, stage)
        contaminated_keys = store(passages.select("doc_key").distinct())
    return join_documents(wrap_with_doc_key(docs), contaminated_keys, "anti").select(
        "row.*"
    )


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return per-row word counts and matched passages, searching each distinct window once."""
    windows = stage(_build_windows(benchmark, overlap.window_words))
    prefixes = stage(
        _build_window_prefixes(
            docs, windows.select("window").distinct(), overlap, stage
        )
    )
    scanned_docs = stage(
        _scan(docs, _ShingleBitmapFilter(prefixes), overlap.window_words)
    )

    probes = scanned_docs.select("doc_key", "n_words", inline("probes"))
    start = col("place") - col("offset")
    candidates = (
        join_staged(probes, prefixes, "shingle")
        .withColumns({"start": start, "end": start + col("length")})
        .filter((col("start") >= 0) & (col("end") <= col("n_words")))
    )
    context_words = alphanumeric_words(col("surroundings").cast("string"))
    candidate_words = F.slice(
        context_words, col("start") - col("first") + 1, col("length")
    )
    word_matches = zip_with(candidate_words, split("window", " "), lambda a, b: a == b)
    n_shared = _count_complete_runs(word_matches, col("width"))
    matches = stage(
        candidates.select(
            "doc_key", "window", "start", "end", "size", n_shared.alias("n_shared")
        )
        .filter(100 * col("n_shared") >= overlap.percent * col("size"))
        .withColumn("containment", col("n_shared") / col("size"))
        .distinct()
    )
    return scanned_docs.select("doc_key", "n_words"), join_staged(
        matches, windows, "window"
    )


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", alphanumeric_words(col("text")).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = array_join(F.slice("words", col("start"), window_words), " ")
    return (
        items.filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .select("item_id", window.alias("window"))
        .distinct()
    )


def _build_window_prefixes(
    docs: DataFrame, windows: DataFrame, overlap: OverlapConfig, stage: Stage
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where a match may miss at most k."""

    def compute_shingles(texts: list[bytes]) -> Columns:
        words = TokenizedTexts(texts)
        hashes, sizes = words.shingles(overlap.shingle_words)
        return {
            "length": words.counts,
            "shingles": to_list_array(hashes.view(np.int64), sizes),
        }

    shingle_set = apply_text_udf(
        docs.sparkSession,
        lambda: compute_shingles,
        "length int, shingles array<bigint>",
        "window",
    )
    shingles = stage(
        windows.withColumn("set", shingle_set).select(
            "window",
            "set.length",
            least("set.length", lit(overlap.shingle_words)).alias("width"),
            size("set.shingles").alias("size"),
            posexplode_outer("set.shingles").alias("offset", "shingle"),
        )
    )
    bitmap_filter = _ShingleBitmapFilter(shingles)

    def count_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            _, hashes = bitmap_filter.sift(
                TokenizedTexts(batch["text"].to_pylist(), NON_ALPHANUMERIC)
            )
            yield dict(zip(("shingle", "n"), np.unique(hashes, return_counts=True)))

    partial_counts = map_batches(
        docs.select(encode_utf8()), count_shingles, "shingle bigint, n bigint"
    )
    frequencies = stage(partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")))
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("n"), "shingle", "offset"
    )
    return (
        join_staged(shingles, frequencies, "shingle", "left")
        .withColumn("rarer", row_number().over(by_frequency) - 1)
        .filter(100 * (col("size") - col("rarer")) >= overlap.percent * col("size"))
        .filter(col("n").isNotNull())
        .drop("n", "rarer")
    )


def _scan(
    docs: DataFrame, bitmap_filter: _ShingleBitmapFilter, context_size: int
) -> DataFrame:
    """Return each row's word count and ``probes``: candidate prefix shingles with their context."""

    def build_probes(texts: list[bytes]) -> Columns:
        words = TokenizedTexts(texts, NON_ALPHANUMERIC)
        positions, hashes = bitmap_filter.sift(words)
        doc_indices = words.text_of[positions]
        doc_offsets = words.firsts[doc_indices]
        first_word = np.maximum(positions - context_size + 1, doc_offsets)
        last_word = (
            np.minimum(
                positions + context_size, doc_offsets + words.counts[doc_indices]
            )
            - 1
        )
        contexts = [
            words.data[start:end]
            for start, end in zip(words.starts[first_word], words.ends[last_word])
        ]
        probes = pa.StructArray.from_arrays(
            [
                hashes,
                positions - doc_offsets,
                first_word - doc_offsets,
                pa.array(contexts, pa.binary()),
            ],
            ["shingle", "place", "first", "surroundings"],
        )
        probe_counts = np.bincount(doc_indices, minlength=len(texts))
        return {"n_words": words.counts, "probes": to_list_array(probes, probe_counts)}

    schema = """n_words bigint,
        probes array<struct<shingle bigint, place int, first int, surroundings binary>>"""
    scan_result = apply_text_udf(docs.sparkSession, lambda: build_probes, schema)
    return docs.select(doc_key(), scan_result.alias("found")).select(
        "doc_key", "found.*"
    )


def _count_complete_runs(flags: Column, width: Column) -> Column:
    """Count runs of ``width`` consecutive true flags, including overlapping runs."""

    def accumulate(acc: Column, flag: Column) -> Column:
        run_length = when(flag, acc["streak"] + 1).otherwise(0)
        n_runs = acc["runs"] + (run_length >= width).cast("int")
        return struct(run_length.alias("streak"), n_runs.alias("runs"))

    initial = struct(lit(0).alias("streak"), lit(0).alias("runs"))
    return aggregate(flags, initial, accumulate)["runs"]


class _ShingleBitmapFilter:
    """Broadcast membership bitmap (at most 32 MB) with false positives but no false negatives."""

    def __init__(self, shingles: DataFrame):
        n_shingles, self._widths = shingles.agg(
            count("*"), collect_set("width")
        ).first()
        n_bits = min(
            1 << (max(n_shingles, 1) * _BITS_PER_SHINGLE - 1).bit_length(), _MOST_BITS
        )
        self._mask = n_bits - 1
        bit_index = col("shingle").bitwiseAND(self._mask)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
        )
        sparse_bitmap = (
            shingles.groupBy(shiftright(bit_index, 6)).agg(bit_or(bit_mask)).toArrow()
        )
        bitmap = np.zeros(n_bits // 64, np.int64)
        bitmap[sparse_bitmap[0].to_numpy()] = sparse_bitmap[1].to_numpy()
        self._bitmap = shingles.sparkSession.sparkContext.broadcast(bitmap)

    def sift(self, words: TokenizedTexts) -> np.ndarray:
        """Return start positions and hashes of shingles that pass the filter, in position order."""
        hits = [np.empty((2, 0), np.int64)]
        for width in self._widths:
            starts = words.gram_starts(width)
            hashes = words.gram_hashes(starts, width).view(np.int64)
            flags = self._bitmap.value[(hashes & self._mask) >> 6] >> (hashes & 63) & 1
            hit_indices = np.flatnonzero(flags)
            hits.append(np.stack([starts[hit_indices], hashes[hit_indices]]))
        hits = np.hstack(hits)
        return hits[:, np.argsort(hits[0])]
