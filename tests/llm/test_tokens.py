"""Tests for byte-level BPE against tiktoken, and for the length histogram against Python counts."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
from collections import Counter
from fractions import Fraction

import pytest
import tiktoken
from pyspark.sql.functions import col

from holdfast.llm import bpe, queries, token_counts
from holdfast.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    read_table_rows,
)


def load_reference_encoder(file_name=bpe.DEFAULT_RANKS):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    with open(path, "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return path, encoding.encode_ordinary


@pytest.mark.parametrize(
    "file_name", [bpe.DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, file_name):
    path, reference_encode = load_reference_encoder(file_name)
    rng = random.Random(1)
    fragments = [
        *" \n\t\x1c\x85 ▁'sé1٣=-a\x00",
        "'ll",
        "<unk>",
        "<|endoftext|>",
        "漢",
        "🙂",
    ]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(300)
    ]

    encoded_df = bpe.encode(
        documents(spark, rows), bpe.Tokenizer.load(path), round_trip=True
    )

    assert [tuple(row) for row in encoded_df.collect()] == [
        (i, ids := reference_encode(text or ""), len(ids), (text or "").encode())
        for i, text in rows
    ]


def test_code_point_splitting_matches_tiktoken(spark):
    characters = [chr(c) for c in range(0x34000) if not 0xD800 <= c < 0xE000]
    rows = [(n, "".join(f"{c}'s" for c in characters[n::16])) for n in range(16)]
    reference_encode = load_reference_encoder()[1]

    encoded = bpe.encode(documents(spark, rows, 8), bpe.Tokenizer.load()).toArrow()

    assert all(
        ids == reference_encode(t)
        for ids, (_, t) in zip(encoded["token_ids"].to_pylist(), rows)
    )


def test_tokenizer_allows_rank_gaps_and_tokens_unreachable_by_merges(spark):
    ranks = {bytes([b]): 2 * b for b in range(256)} | {
        b"ab": 700,
        b"bc": 600,
        b"xyz": 900,
    }
    docs_df = documents(spark, [(1, "abc"), (2, "xyz"), (3, "xyzx")])

    encoded_df = bpe.encode(docs_df, bpe.Tokenizer.from_ranks(ranks))

    assert [row.token_ids for row in encoded_df.collect()] == [
        [194, 600],
        [900],
        [240, 242, 244, 240],
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer.from_ranks({b"a": 0})


def test_decode_returns_null_for_null_or_unknown_ids(spark):
    token_id_lists = [[31373, 995], [], None, [1, None], [-1], [50256]]
    rows = [{"doc_id": n, "token_ids": ids} for n, ids in enumerate(token_id_lists)]
    encoded_df = create_small_df(spark, rows, "doc_id bigint, token_ids array<int>")

    decoded_df = bpe.decode(encoded_df, bpe.Tokenizer.load())

    assert [row.decoded for row in decoded_df.collect()] == [
        b"hello world",
        b"",
        *[None] * 4,
    ]


def test_sample_corpus_digests_match_reference(spark, small_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = load_reference_encoder()[1]
    assert collect_multiset(queries.token_round_trip(spark, small_dir)) == Counter(
        (
            i,
            len(ids := encode(text)),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(text),
        )
        for i, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    )


def test_histogram_suffix_sums_quantiles_and_truncation_totals(spark):
    rows = EDGE_CASE_ROWS + [
        (n, generate_text(n, n % 29)) for n in range(100 - len(EDGE_CASE_ROWS))
    ]
    encode = load_reference_encoder()[1]
    lengths = sorted(len(encode(text or "")) for _, text in rows)
    quantiles = [0, 0.07, 0.5, 0.99, 1]
    limits = [0, 1, 17, lengths[60], 2048, 10**7]

    histogram_df = token_counts.length_histogram(
        documents(spark, rows), bpe.Tokenizer.load()
    )

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    assert collect_multiset(histogram_df) == Counter(
        (
            n,
            n_docs,
            len(tail),
            sum(tail),
            count_retained_tokens(n),
            (100 - len(tail) + n_docs) / 100,
            100,
            sum(lengths),
        )
        for n, n_docs in Counter(lengths).items()
        for tail in [lengths[lengths.index(n) :]]
    )
    assert dict(token_counts.length_quantiles(histogram_df, quantiles).collect()) == {
        q: lengths[max(math.ceil(Fraction(str(q)) * 100) - 1, 0)] for q in quantiles
    }
    assert collect_multiset(
        token_counts.truncation_totals(histogram_df, limits)
    ) == Counter(
        (
            limit,
            sum(n > limit for n in lengths),
            count_retained_tokens(limit),
            sum(lengths) - count_retained_tokens(limit),
        )
        for limit in limits
    )


def test_histogram_totals_are_computed_per_group(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "a"), (3, "a b c"), (None, "a")])
    docs_df = docs_df.withColumn("source", col("doc_id") % 2)

    histogram_df = token_counts.length_histogram(
        docs_df, bpe.Tokenizer.load(), by=["source"]
    )

    assert set(collect_multiset(histogram_df, "source", "total_tokens")) == {
        (1, 5),
        (0, 1),
        (None, 1),
    }


def test_sample_corpus_histogram_matches_reference(spark, small_dir):
    encode = load_reference_encoder()[1]
    histogram_df = queries.token_length_histogram(spark, small_dir).select(
        "n_tokens", "n_documents"
    )

    assert dict(histogram_df.collect()) == Counter(
        len(encode(text)) for (text,) in read_table_rows(small_dir, "documents", "text")
    )


def test_empty_corpus_returns_no_rows(spark):
    docs_df = documents(spark, [])
    tokenizer = bpe.Tokenizer.load()

    assert bpe.encode(docs_df, tokenizer).collect() == []
    assert token_counts.length_histogram(docs_df, tokenizer).collect() == []
