"""Candidate pair generation for a shingle set similarity join. No filter causes false negatives.

When each set's shingles are ranked rarest first, two similar sets must share a shingle in their
*prefixes* (their first few shingles). The prefix index maps each shingle to its *postings*: the
sets whose prefix contains it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from holdfast.llm.shingle_sets import PARITY_BITS
from holdfast.llm.staging import Stage, join_staged
from holdfast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    chunk_bounds,
)

BLOCK_SIZE = 1024

# Shingles in at most this many sets are treated as equally rare, so their counts need no join.
_RARE_SHINGLE_THRESHOLD = 8
_PAIR_BATCH_SIZE = 1 << 17


def build_prefix_index(sets: DataFrame, percent: int, stage: Stage) -> DataFrame:
    """Return one row per ``shingle`` in each set's prefix, with its zero-based ``rank``."""
    shingles = sets.select(
        "set_id", "size", explode(flatten("segments")).alias("shingle")
    )
    frequent_shingles = stage(
        shingles.groupBy("shingle")
        .count()
        .filter(col("count") > _RARE_SHINGLE_THRESHOLD)
    )
    rarity_window = Window.partitionBy("set_id").orderBy(
        asc_nulls_first("count"), "shingle"
    )
    return stage(
        join_staged(shingles, frequent_shingles, "shingle", "left")
        .select(
            "shingle",
            "set_id",
            "size",
            (row_number().over(rarity_window) - 1).alias("rank"),
        )
        .filter(100 * (col("size") - col("rank")) >= percent * col("size"))
    )


def generate_pivot_pairs(
    prefix_index: DataFrame, percent: int, stage: Stage
) -> DataFrame:
    """Pair each shingle's postings with one pivot set, keeping the number of pairs linear.

    The pivot is the set with the fewest rarer shingles. Among near-duplicates it is the closest to
    the original, so these pairs alone connect most of a group.
    """
    pivot = F.min(struct("rank", "set_id", "size")).alias("pivot")
    pivots = prefix_index.groupBy("shingle").agg(pivot, count("*").alias("n"))
    pivots = stage(pivots.filter(col("n") > 1).drop("n"))
    max_overlap = least(
        col("size") - col("rank"), col("pivot.size") - col("pivot.rank")
    )
    return (
        join_staged(prefix_index, pivots, "shingle")
        .filter(col("set_id") != col("pivot.set_id"))
        .filter(_meets_threshold(max_overlap, col("size") + col("pivot.size"), percent))
        .select(
            least("set_id", "pivot.set_id").alias("left"),
            greatest("set_id", "pivot.set_id").alias("right"),
        )
        .distinct()
    )


def generate_cross_group_pairs(
    prefix_index: DataFrame,
    sets: DataFrame,
    percent: int,
    stage: Stage,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return all candidate pairs of sets with different ``group`` values in ``prefix_index``.

    Each shingle's postings are hashed into blocks of about ``block_size``, and a task processes one
    tile (a pair of blocks) at a time. The largest group gets dedicated blocks, which are never
    compared with each other. Only pairs that pass the size, rank and parity filters are emitted.
    """
    group_counts = prefix_index.groupBy("shingle", "group").count()
    max_group_size = F.max("count")
    multi_group_shingles = (
        group_counts.groupBy("shingle")
        .agg(
            max_by("group", "count").alias("main_group"),
            ceil(max_group_size / block_size).alias("main_blocks"),
            ceil((F.sum("count") - max_group_size) / block_size).alias("other_blocks"),
        )
        .filter(col("other_blocks") > 0)
    )
    members = join_staged(prefix_index, stage(multi_group_shingles), "shingle")
    members = join_staged(members, sets.select("set_id", "parity"), "set_id")

    in_main_group = col("group") == col("main_group")
    n_other_blocks = col("other_blocks")
    id_hash = xxhash64("set_id")
    block = when(
        in_main_group, n_other_blocks + pmod(id_hash, "main_blocks")
    ).otherwise(pmod(id_hash, n_other_blocks))
    n_partners = when(in_main_group, n_other_blocks).otherwise(
        n_other_blocks + col("main_blocks")
    )
    replicated_members = members.select(
        "shingle",
        struct("set_id", "group", "size", "rank", "parity").alias("member"),
        block.alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    row_block = least("block", "partner")
    column_block = greatest("block", "partner")
    tiles = replicated_members.groupBy("shingle", row_block, column_block).agg(
        collect_list(when(col("block") == row_block, col("member"))).alias("rows"),
        collect_list(when(col("block") == column_block, col("member"))).alias(
            "columns"
        ),
    )
    filter_pairs = partial(_filter_tile_pairs, percent=percent)
    pairs = map_batches(
        tiles.select("rows", "columns"), filter_pairs, "left bigint, right bigint"
    )
    return pairs.distinct()


def _meets_threshold[T: (Column, np.ndarray)](
    overlap: T, size_sum: T, percent: int
) -> T:
    """Check whether ``overlap`` shared shingles give a Jaccard similarity of at least ``percent``."""
    return 100 * overlap >= percent * (size_sum - overlap)


def _filter_tile_pairs(batches: Batches, percent: int) -> Iterator[Columns]:
    for batch in batches:
        rows = _TileSide(batch["rows"])
        columns = _TileSide(batch["columns"])
        n_partners = np.repeat(columns.per_tile, rows.per_tile)
        partner_offsets = np.repeat(
            sizes_to_offsets(columns.per_tile)[:-1], rows.per_tile
        )
        for start, stop in chunk_bounds(n_partners, _PAIR_BATCH_SIZE):
            i = np.repeat(np.arange(start, stop), n_partners[start:stop])
            j = concat_ranges(partner_offsets[start:stop], n_partners[start:stop])
            size_sum = rows.size[i] + columns.size[j]
            max_overlap = np.minimum(rows.remaining[i], columns.remaining[j])
            is_candidate = (rows.group[i] != columns.group[j]) & _meets_threshold(
                max_overlap, size_sum, percent
            )
            i = i[is_candidate]
            j = j[is_candidate]
            size_sum = size_sum[is_candidate]
            hamming_distance = np.bitwise_count(rows.parity[i] ^ columns.parity[j]).sum(
                1, np.int64
            )
            is_candidate = _meets_threshold(
                (size_sum - hamming_distance) // 2, size_sum, percent
            )
            pairs = np.sort(
                [rows.set_id[i[is_candidate]], columns.set_id[j[is_candidate]]], axis=0
            )
            left, right = np.unique(pairs, axis=1)
            yield {"left": left, "right": right}


class _TileSide:
    """The row or column side of a batch of tiles, stored as flat arrays."""

    def __init__(self, tiles: pa.ListArray):
        members = tiles.flatten()
        self.per_tile = tiles.value_lengths().to_numpy()
        self.set_id, self.group, self.size, rank = (
            members.field(name).to_numpy()
            for name in ("set_id", "group", "size", "rank")
        )
        self.remaining = self.size - rank
        parity = np.frombuffer(b"".join(members.field("parity").to_pylist()), np.uint64)
        self.parity = parity.reshape(-1, PARITY_BITS // 64)
