"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pyarrow.parquet as pq

from holdfast.session import create_small_df

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


# Null, blank, very long and non-Latin texts; a duplicate row; a duplicate id; and null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "ÉCOLE École İstanbul ΟΔΟΣ 漢字 かな 🙂 a\x00b \x1c x y"),
    (9005, generate_text("long", 60_000)),
    (9006, "x" * 70_000),
    (9007, generate_text("twice", 60)),
    (9007, generate_text("twice", 60)),
    (9008, generate_text("one id", 70)),
    (9008, generate_text("two texts", 80)),
    (None, generate_text("no id", 55)),
    (None, None),
    (-5, "Just one"),
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc_key",
    "row",
    "counts",
    "n_words",
    "words",
    "set_id",
    "lines",
    "dropped",
    "a.b",
]


def documents(spark, rows, n_partitions=3):
    """Build a documents DataFrame, adding extra columns to test for name collisions."""
    records = [
        {"doc_id": i, "text": t, **dict.fromkeys(CONFLICTING_COLUMNS, "extra")}
        for i, t in rows
    ]
    schema = "doc_id bigint, text string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMNS
    )
    return create_small_df(spark, records, schema).coalesce(n_partitions)


def read_table_rows(data_dir, table, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def collect_multiset(df, *columns):
    """Collect a DataFrame into a Counter of row tuples for order-insensitive comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def lower(text):
    return (text or "").translate(_TO_LOWER)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def runs(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
