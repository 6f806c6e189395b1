"""Represent documents as vertically partitioned sets of word shingles.

Shingles are range-partitioned by their 64-bit hash into *fragments*. The part of a set that falls
in one fragment is a *segment*. Fragments are disjoint, so per-fragment counts can be summed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    explode,
    lit,
    posexplode,
    sequence,
    size,
)

from holdfast.llm.staging import doc_key
from holdfast.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    hash_to_bucket,
    to_list_array,
    map_batches,
    map_buckets,
    sizes_to_offsets,
    pack_buckets,
    apply_text_udf,
    split_batches,
    encode_utf8,
)
from holdfast.llm.words import TokenizedTexts, run_lengths, splitmix64
from holdfast.operators.joins import salted_join

PARITY_BITS = 1024

_SHINGLES_PER_FRAGMENT = 2_000_000
_MIN_FRAGMENTS = 64
_MULTIPLE_OWNERS = -1


def compute_fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_key``, ``n_shingles`` and 128-bit shingle set ``fingerprint``."""

    def fingerprint_texts(texts: list[bytes]) -> Columns:
        hashes, sizes = _sets(texts, width)
        digests = [
            xxhash.xxh3_128_digest(hashes[a:b])
            for a, b in pairwise(sizes_to_offsets(sizes))
        ]
        return {"n_shingles": sizes, "fingerprint": digests}

    set_col = apply_text_udf(
        docs.sparkSession,
        lambda: fingerprint_texts,
        "n_shingles bigint, fingerprint binary",
    )
    return docs.select(doc_key(), set_col.alias("set")).select("doc_key", "set.*")


def count_exclusive_shingles(
    texts: DataFrame, width: int, n_shingles: int
) -> DataFrame:
    """Count the shingles unique to each ``set_id`` as ``n_private``, omitting sets with none.

    The total ``n_shingles`` determines the fragment count, so that each fragment fits in a task.
    A shingle shared by several texts in a chunk is shuffled once, which limits skew from frequent
    shingles. Only the low 32 bits of each hash are shuffled; collisions can only undercount.
    """
    n_fragments = max(_MIN_FRAGMENTS, math.ceil(n_shingles / _SHINGLES_PER_FRAGMENT))

    def partition_shingles(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches, 2 * CHUNK_BYTES):
            hashes, sizes = _sets(chunk["text"].to_pylist(), width)
            owners = np.repeat(chunk["set_id"].to_numpy(), sizes)
            order, starts, lengths = run_lengths(hashes)
            owners[order[starts[lengths > 1]]] = _MULTIPLE_OWNERS
            distinct_indices = np.sort(order[starts])
            hashes = hashes[distinct_indices]
            owners = owners[distinct_indices]
            yield pack_buckets(
                hash_to_bucket(hashes, n_fragments),
                keys=hashes.astype(np.int32),
                owners=owners,
            )

    def count_exclusive(keys: np.ndarray, owners: np.ndarray) -> Columns:
        order, starts, lengths = run_lengths(keys)
        singleton_owners = owners[order[starts[lengths == 1]]]
        owners, counts = np.unique(
            singleton_owners[singleton_owners != _MULTIPLE_OWNERS], return_counts=True
        )
        buckets = hash_to_bucket(splitmix64(owners.view(np.uint64)), n_fragments)
        return pack_buckets(buckets, owners=owners, counts=counts.astype(np.int32))

    def sum_counts(owners: np.ndarray, counts: np.ndarray) -> Columns:
        owners, inverse = np.unique(owners, return_inverse=True)
        return {
            "set_id": owners,
            "n_private": np.bincount(inverse, counts).astype(np.int64),
        }

    fragments = map_batches(
        texts.select("set_id", encode_utf8()),
        partition_shingles,
        "bucket bigint, keys array<int>, owners array<bigint>",
    )
    partial_counts = map_buckets(
        fragments,
        count_exclusive,
        "bucket bigint, owners array<bigint>, counts array<int>",
    )
    return map_buckets(partial_counts, sum_counts, "set_id bigint, n_private bigint")


def segment_shingle_sets(texts: DataFrame, width: int, n_fragments: int) -> DataFrame:
    """Return the ``size``, ``segments`` and ``parity`` bitmap for each ``set_id``.

    Each shingle flips one parity bit, so Hamming distance lower-bounds symmetric difference size.
    """
    segment_texts = partial(_build_segments, width=width, n_fragments=n_fragments)
    schema = "size bigint, segments array<array<bigint>>, parity binary"
    set_col = apply_text_udf(texts.sparkSession, lambda: segment_texts, schema)
    return texts.select("set_id", set_col.alias("set")).select("set_id", "set.*")


def overlaps(pairs: DataFrame, sets: DataFrame, n_fragments: int) -> DataFrame:
    """Compute ``n_shared`` and ``n_union`` for materialized, distinct ``left``/``right`` set pairs.

    Partial overlaps are counted independently per fragment, then summed per pair.
    """
    pair_fragments = pairs.withColumn(
        "fragment", explode(sequence(lit(0), lit(n_fragments - 1)))
    )
    segments = sets.select("set_id", posexplode("segments"))
    joined = pair_fragments
    for side in ("left", "right"):
        side_segments = segments.toDF(side, "fragment", f"{side}_segment")
        joined = salted_join(
            joined, side_segments, [side, "fragment"], "inner", census=pair_fragments
        )
    n_shared = F.sum(size(array_intersect("left_segment", "right_segment")))
    total_size = F.sum(size("left_segment") + size("right_segment"))
    return joined.groupBy("left", "right").agg(
        n_shared.alias("n_shared"), (total_size - n_shared).alias("n_union")
    )


def _sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    hashes, sizes = TokenizedTexts(texts).shingles(width)
    offsets = sizes_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][sizes > 0]] = True
    return hashes[is_first], np.diff(sizes_to_offsets(is_first)[offsets])


def _build_segments(texts: list[bytes], width: int, n_fragments: int) -> Columns:
    hashes, sizes = _sets(texts, width)
    text_indices = np.repeat(np.arange(len(texts)), sizes)

    def count_per_bucket(n_buckets: int) -> np.ndarray:
        flat_indices = text_indices * n_buckets + hash_to_bucket(hashes, n_buckets)
        return np.bincount(flat_indices, minlength=len(texts) * n_buckets)

    segments = to_list_array(hashes.view(np.int64), count_per_bucket(n_fragments))
    parity = np.packbits(count_per_bucket(PARITY_BITS) & 1).reshape(len(texts), -1)
    return {
        "size": sizes,
        "segments": to_list_array(segments, np.full(len(texts), n_fragments)),
        "parity": [bits.tobytes() for bits in parity],
    }
