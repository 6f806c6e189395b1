"""Score documents with a context-mixing language model trained on the corpus.

The model consists of exact counts of every *event* (a byte in its context) in the training texts.
The counts are bucketed by stem, with the number of buckets scaled to the number of events. Each
task trains the mixer online over its buckets. The model is frozen for scoring, so scores are
independent of partitioning and neighboring rows, and held-out texts never affect training. A word
unigram model with add-one smoothing provides a baseline.

Broadcast sizes are bounded: short contexts by the alphabet, the costs of the most frequent events
by ``table_bits`` (50 MB by default), and the most frequent words by ``common_words``. All other
events and words are looked up with shuffle joins, so neither parameter affects the scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from holdfast.llm.context_mixing import (
    Mixer,
    OnlineMixer,
    Predictors,
    ShortContextCounts,
    sum_by_key,
    truncate_to_short_contexts,
    extract_stems,
    extract_events,
)
from holdfast.llm.staging import Stage, staging, store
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
    sum_vectors,
    encode_utf8,
)
from holdfast.llm.words import TokenizedTexts, splitmix64
from holdfast.session import get_shuffle_partitions

TABLE_BITS = 22
MAX_COMMON_WORDS = 1 << 18

_EVENTS_PER_TASK = 2_000_000
_BUCKETS_PER_TASK = 8
_EVENT_BATCH_SIZE = 4096
_PACK_BATCH_SIZE = 1 << 19
_TEXT_BYTES_PER_BUCKET = 4 << 20
_ENCODED_SCHEMA = "common_bits double, n_bytes bigint, rare_events binary"

# Parallel arrays of events and values: either occurrence counts or the row IDs being scored.
_EventArrays = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class EventCounts:
    """A ``table`` of counts (``n``) per training ``event``, plus the broadcast short contexts."""

    table: DataFrame
    n_events: int
    short: Broadcast

    @property
    def n_tasks(self) -> int:
        """The number of tasks needed to hold all events."""
        return max(1, math.ceil(self.n_events / _EVENTS_PER_TASK))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: event counts, the prediction mixer and broadcast costs of common events."""

    counts: EventCounts
    mixer: Mixer
    common_costs: Broadcast


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the ID string's CRC-32 modulo ``folds`` equals ``fold``; false for null IDs."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % folds == fold, lit(False))


def fit_language_model(
    docs: DataFrame, table_bits: int = TABLE_BITS, materialize: Stage = store
) -> LanguageModel:
    """Fit a model on all of ``docs``. Empty input gives a uniform distribution over bytes.

    ``materialize`` stores the counts, which are read each time the model is applied.
    """
    counts_df = materialize(_count_events(docs.select(encode_utf8())))
    broadcast = docs.sparkSession.sparkContext.broadcast
    short_contexts = broadcast(_collect_short_contexts(counts_df))
    counts = EventCounts(counts_df, counts_df.count(), short_contexts)

    def train_mixer(batches: Batches) -> Iterator[np.ndarray]:
        learner = OnlineMixer()
        for (events, occurrences), _ in _iter_buckets(batches):
            predictors = Predictors(short_contexts.value, events, occurrences)
            # Keep each context's events (up to 256) together so their errors offset each other.
            for chunk in _parts(np.lexsort((events, splitmix64(events >> 8)))):
                learner.learn(
                    predictors.predict(events[chunk], leave_out=True),
                    occurrences[chunk],
                )
        yield learner.summary()

    buckets = _bucket_by_stem(counts_df, counts.n_tasks)
    summary = sum_vectors(buckets, train_mixer, OnlineMixer.SUMMARY_LENGTH, np.float64)
    mixer = OnlineMixer.merged(summary)
    return LanguageModel(
        counts, mixer, broadcast(_build_event_cost_table(counts, mixer, table_bits))
    )


def apply_language_model(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row with ``model``.

    Returns ``doc_id``, ``score`` (log10 probability), ``n_bytes`` and ``bits_per_byte``.
    """
    costs = model.common_costs
    encoded = apply_text_udf(
        docs.sparkSession, lambda: costs.value.code, _ENCODED_SCHEMA
    )
    rows = docs.select("doc_id", encoded.alias("coded"))
    rows = store(
        rows.select(monotonically_increasing_id().alias("row"), "doc_id", "coded.*")
    )
    return rows.join(_score_rare_events(rows, model), "row", "left").select(
        "doc_id", *_model_score_columns()
    )


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    table_bits: int = TABLE_BITS,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows with both models.

    Tokens are lowercased, whitespace-delimited words plus one end token per text. The output has
    the columns of :func:`apply_language_model` plus ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens`` and ``base_score`` (the unigram log10 probability).

    Null or blank text contains only the end token. Duplicate rows are not removed before training,
    and a null ``held_out`` is treated as false.
    """
    spark = docs.sparkSession
    rows = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), encode_utf8()
    )
    train_df = rows.filter(~col("held_out"))

    with staging(spark) as stage:
        model = fit_language_model(train_df, table_bits, stage)
        costs = model.common_costs
        schema = "word binary, n bigint, c bigint"
        counts = map_batches(rows.drop("doc_id"), _count_words, schema).groupBy("word")
        vocabulary = stage(counts.agg(F.sum("n").alias("n"), F.sum("c").alias("c")))
        train_vocab = vocabulary.filter(col("c") > 0).select("word", "c")
        n_eos = train_df.count()
        n_distinct, n_words = train_vocab.agg(
            count("*"), coalesce(F.sum("c"), lit(0))
        ).first()
        n_train = n_words + n_eos
        vocab_size = n_distinct + (n_eos > 0)
        common_vocab = spark.sparkContext.broadcast(
            _collect_common_words(vocabulary, common_words)
        )

        def make_encoder():
            return lambda texts: costs.value.code(texts) | _look_up_words(
                texts, common_vocab.value
            )

        udf_schema = f"""{_ENCODED_SCHEMA}, n_words bigint, common_known bigint,
            common_sum double, rare array<binary>"""
        encoded = rows.select(
            "doc_id",
            "held_out",
            apply_text_udf(spark, make_encoder, udf_schema).alias("sums"),
        )
        row_id = monotonically_increasing_id().alias("row")
        encoded = stage(encoded.select(row_id, "doc_id", "held_out", "sums.*"))
        # This join has no hot keys: each rare word makes up under 1 / common_words of all words.
        rare_stats = (
            encoded.select("row", explode("rare").alias("word"))
            .join(train_vocab, "word")
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("c") + 1)).alias("rare_sum"),
            )
        )
        n_tokens = col("n_words") + 1
        log_counts = col("common_sum") + zeroifnull("rare_sum") + math.log10(n_eos + 1)
        joined = encoded.join(rare_stats, "row", "left").join(
            _score_rare_events(encoded, model), "row", "left"
        )
        scores = joined.select(
            "doc_id",
            "held_out",
            n_tokens.alias("n_tokens"),
            (col("common_known") + zeroifnull("rare_known") + int(n_eos > 0)).alias(
                "n_known"
            ),
            lit(n_train).cast("bigint").alias("train_tokens"),
            (log_counts - n_tokens * math.log10(n_train + vocab_size + 1)).alias(
                "base_score"
            ),
            *_model_score_columns(),
        )
        scores = store(scores)
    for broadcast in (common_vocab, costs, model.counts.short):
        broadcast.destroy()
    return scores


def _model_score_columns() -> list[Column]:
    bits = col("common_bits") + zeroifnull("rare_bits")
    return [
        (bits * -math.log10(2)).alias("score"),
        col("n_bytes"),
        (bits / col("n_bytes")).alias("bits_per_byte"),
    ]


class _EventCostTable:
    """A hash table mapping full event keys to costs. On collision, only the first event is kept."""

    def __init__(self, events: np.ndarray, costs: np.ndarray, table_bits: int):
        self._bits = max(1, min(table_bits, len(events).bit_length() + 2))
        # Each empty slot holds a sentinel that hashes to another slot, so lookups never match it.
        self._events = np.zeros(1 << self._bits, np.uint64)
        self._events[0] = 2
        self._costs = np.zeros(1 << self._bits, np.float32)
        slots, first_indices = np.unique(self._slots(events), return_index=True)
        self._events[slots], self._costs[slots] = (
            events[first_indices],
            costs[first_indices],
        )

    def code(self, texts: list[bytes]) -> Columns:
        """Return each text's common-event cost in bits, its size and its rare events to join."""
        events, sizes = extract_events(texts)
        slots = self._slots(events)
        bounds = sizes_to_offsets(sizes)
        costs = self._costs[slots]
        misses = np.flatnonzero(self._events[slots] != events)
        costs[misses] = 0
        buffer = events[misses].tobytes()
        offsets = events.itemsize * misses.searchsorted(bounds)
        return {
            "common_bits": np.add.reduceat(costs, bounds[:-1], dtype=float),
            "n_bytes": sizes,
            "rare_events": [
                buffer[start:stop] for start, stop in pairwise(offsets.tolist())
            ],
        }

    def _slots(self, events: np.ndarray) -> np.ndarray:
        return (splitmix64(events) >> 64 - self._bits).view(np.int64)


def _build_event_cost_table(
    counts: EventCounts, mixer: Mixer, table_bits: int
) -> _EventCostTable:
    """Build a cost table of at most ``2**table_bits`` events, prioritizing the most frequent."""
    short_contexts = counts.short
    min_exponent = _find_frequency_cutoff(counts.table, 1 << table_bits)

    def compute_costs(batches: Batches) -> Iterator[Columns]:
        for (events, occurrences), _ in _iter_buckets(batches):
            if len(common_indices := np.flatnonzero(occurrences >= 2.0**min_exponent)):
                predictors = Predictors(short_contexts.value, events, occurrences)
                yield {
                    "event": events[common_indices].view(np.int64),
                    "cost": _costs(predictors, mixer, events[common_indices]),
                    "magnitude": np.log2(occurrences[common_indices]).astype(np.int8),
                }

    buckets = _bucket_by_stem(counts.table, counts.n_tasks)
    event_costs = map_batches(
        buckets, compute_costs, "event bigint, cost float, magnitude tinyint"
    ).toArrow()
    order = np.argsort(-event_costs["magnitude"].to_numpy(), kind="stable")
    events, costs = (event_costs[name].to_numpy()[order] for name in ("event", "cost"))
    return _EventCostTable(events.view(np.uint64), costs, table_bits)


def _score_rare_events(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``rare_bits`` per ``row``, co-partitioning ``rare_events`` and counts by stem."""
    counts = model.counts
    short_contexts = model.counts.short
    mixer = model.mixer

    def compute_costs(batches: Batches) -> Iterator[Columns]:
        for event_counts, queries in _iter_buckets(batches):
            predictors = Predictors(short_contexts.value, *event_counts)
            for events, row_ids in _coalesce_chunks(queries):
                row_ids, inverse = np.unique(row_ids, return_inverse=True)
                yield {
                    "row": row_ids,
                    "bits": np.bincount(inverse, _costs(predictors, mixer, events)),
                }

    n_tasks = max(counts.n_tasks, get_shuffle_partitions(encoded.sparkSession))
    buckets = _bucket_by_stem(
        counts.table, n_tasks, encoded.select("row", "rare_events")
    )
    partial_sums = map_batches(buckets, compute_costs, "row bigint, bits double")
    return partial_sums.groupBy("row").agg(F.sum("bits").alias("rare_bits"))


def _costs(predictors: Predictors, mixer: Mixer, events: np.ndarray) -> np.ndarray:
    unique_events, inverse = np.unique(events, return_inverse=True)
    predictions = (
        predictors.predict(chunk, leave_out=False) for chunk in _parts(unique_events)
    )
    return np.concatenate([mixer.cost(chunk) for chunk in predictions])[inverse]


def _parts(items: np.ndarray) -> list[np.ndarray]:
    return np.array_split(items, math.ceil(len(items) / _EVENT_BATCH_SIZE))


def _count_events(texts: DataFrame) -> DataFrame:
    """Return each ``event`` with its count ``n``, pre-aggregating per chunk before the shuffle."""
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession), n_bytes // _TEXT_BYTES_PER_BUCKET
    )

    def count_per_chunk(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches, 3 * CHUNK_BYTES):
            events, n = np.unique(
                extract_events(chunk["text"].to_pylist())[0], return_counts=True
            )
            buckets = hash_to_bucket(splitmix64(events), n_buckets)
            yield pack_buckets(
                buckets, events=events.view(np.int64), counts=n.astype(np.int32)
            )

    def merge_counts(events: np.ndarray, counts: np.ndarray) -> Columns:
        unique_events, totals = sum_by_key(events, counts)
        return {"event": unique_events, "n": totals}

    packed = map_batches(
        texts, count_per_chunk, "bucket bigint, events array<bigint>, counts array<int>"
    )
    return map_buckets(packed, merge_counts, "event bigint, n bigint")


def _collect_short_contexts(counts_df: DataFrame) -> ShortContextCounts:
    def count_short_contexts(batches: Batches) -> Iterator[Columns]:
        for events, occurrences in _coalesce_chunks(_iter_event_counts(batches)):
            unique_events, totals = sum_by_key(
                truncate_to_short_contexts(events), occurrences
            )
            yield {"event": unique_events.view(np.int64), "n": totals}

    partial_sums = map_batches(
        counts_df, count_short_contexts, "event bigint, n bigint"
    ).groupBy("event")
    batches = partial_sums.agg(F.sum("n").alias("n")).toArrow().to_batches()
    return ShortContextCounts(*_concat_chunks(_iter_event_counts(batches)))


def _bucket_by_stem(
    counts_df: DataFrame, n_tasks: int, encoded: DataFrame | None = None
) -> DataFrame:
    """Bucket event counts by stem, followed in each bucket by any rare events from ``encoded``."""

    def pack_events(
        df: DataFrame, read: Callable[[Batches], Iterator[_EventArrays]]
    ) -> DataFrame:
        def assign_buckets(batches: Batches) -> Iterator[Columns]:
            for events, values in _coalesce_chunks(read(batches)):
                buckets = hash_to_bucket(
                    splitmix64(extract_stems(events)), n_tasks * _BUCKETS_PER_TASK
                )
                yield pack_buckets(
                    buckets, events=events.view(np.int64), numbers=values
                )

        return map_batches(
            df,
            assign_buckets,
            "bucket bigint, events array<bigint>, numbers array<bigint>",
        )

    packed = pack_events(counts_df, _iter_event_counts).withColumn("asked", lit(False))
    if encoded is not None:
        packed = packed.union(
            pack_events(encoded, _iter_rare_events).withColumn("asked", lit(True))
        )
    return packed.repartition(n_tasks, "bucket").sortWithinPartitions("bucket", "asked")


def _iter_buckets(
    batches: Batches,
) -> Iterator[tuple[_EventArrays, Iterator[_EventArrays]]]:
    """Yield the counts and an iterator of events to score per :func:`_bucket_by_stem` bucket."""

    def iter_runs() -> Iterator[tuple[int, int, _EventArrays]]:
        for batch in batches:
            keys = 2 * batch["bucket"].to_numpy() + batch["asked"].to_numpy(
                zero_copy_only=False
            )
            for start, stop in pairwise(
                [*np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)]
            ):
                run = batch[start:stop]
                events, values = (
                    run[name].flatten().to_numpy() for name in ("events", "numbers")
                )
                yield *divmod(keys[start], 2), (events.view(np.uint64), values)

    for _, bucket_runs in groupby(iter_runs(), lambda run: run[0]):
        count_chunks, queries = [], iter(())
        for _, is_query, chunk in bucket_runs:
            if is_query:
                queries = chain([chunk], (run[2] for run in bucket_runs))
                break
            count_chunks.append(chunk)
        yield _concat_chunks(count_chunks), queries


def _iter_event_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[_EventArrays]:
    for batch in batches:
        yield batch["event"].to_numpy().view(np.uint64), batch["n"].to_numpy()


def _iter_rare_events(batches: Batches) -> Iterator[_EventArrays]:
    for batch in batches:
        events = np.frombuffer(b"".join(batch["rare_events"].to_pylist()), np.uint64)
        sizes = pc.binary_length(batch["rare_events"]).to_numpy() // events.itemsize
        yield events, np.repeat(batch["row"].to_numpy(), sizes)


def _coalesce_chunks(chunks: Iterable[_EventArrays]) -> Iterator[_EventArrays]:
    """Merge consecutive chunks until they reach ``_PACK_BATCH_SIZE``; never yield an empty one."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk[0])
        if size >= _PACK_BATCH_SIZE:
            yield _concat_chunks(buffer)
            buffer, size = [], 0
    if size:
        yield _concat_chunks(buffer)


def _concat_chunks(chunks: Iterable[_EventArrays]) -> _EventArrays:
    events, values = zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *chunks)
    return np.concatenate(events), np.concatenate(values)


def _count_words(batches: Batches) -> Iterator[Columns]:
    """Yield per-chunk word counts over all texts (``n``) and over training texts (``c``)."""
    for chunk in split_batches(batches, 2 * CHUNK_BYTES):
        words = TokenizedTexts(chunk["text"].to_pylist())
        encoded = words.values().dictionary_encode()
        codes = encoded.indices.to_numpy()
        vocab_size = len(encoded.dictionary)
        held_out = np.repeat(
            chunk["held_out"].to_numpy(zero_copy_only=False), words.counts
        )
        yield {
            "word": encoded.dictionary,
            "n": np.bincount(codes, minlength=vocab_size),
            "c": np.bincount(codes[~held_out], minlength=vocab_size),
        }


def _collect_common_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect training counts for at most ``limit`` words, using a power-of-two count cutoff."""
    is_common = floor(log2("n")) >= _find_frequency_cutoff(vocabulary, limit)
    return vocabulary.filter(is_common).select("word", "c").toArrow().combine_chunks()


def _find_frequency_cutoff(counts: DataFrame, limit: int) -> int:
    """Return the lowest observed log2 cutoff on ``n`` that keeps at most ``limit`` rows, or 64."""
    min_exponent, total_rows = 64, 0
    histogram = counts.groupBy(floor(log2("n"))).count().collect()
    for exponent, n_rows in sorted(histogram, reverse=True):
        total_rows += n_rows
        if total_rows > limit:
            break
        min_exponent = exponent
    return min_exponent


def _look_up_words(texts: list[bytes], common_vocab: pa.Table) -> Columns:
    """Return each text's aggregates over common words and its rare words to join."""
    words = TokenizedTexts(texts)
    encoded = words.values().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Common words absent from this chunk map to -1, an unused slot at the end of the array.
    common_codes = (
        pc.index_in(common_vocab["word"], encoded.dictionary).fill_null(-1).to_numpy()
    )
    counts_by_code = np.full(len(encoded.dictionary) + 1, -1)
    counts_by_code[common_codes] = common_vocab["c"].to_numpy()
    counts = counts_by_code[codes]
    is_rare, n_texts = counts < 0, len(texts)
    n_rare = np.bincount(words.text_of[is_rare], minlength=n_texts)
    return {
        "n_words": words.counts,
        "common_known": np.bincount(words.text_of[counts > 0], minlength=n_texts),
        "common_sum": np.bincount(
            words.text_of, np.log10(np.maximum(counts, 0) + 1), n_texts
        ),
        "rare": to_list_array(encoded.dictionary.take(codes[is_rare]), n_rare),
    }
