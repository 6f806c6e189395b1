"""Read a single CSV file in the ``functions.csv_text`` dialect, using one task per input split.

Spark's CSV reader cannot split a file in multiline mode and handles unescaped quotes differently.
This module reads the file as text and joins each line that ends inside quotes to the next line.
A carriage return at the end of the file is treated as a line terminator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    last,
    lit,
    map_from_arrays,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from holdfast.functions import csv_text
from holdfast.functions.text import underscored
from holdfast.operators.ordered import running_totals
from holdfast.session import create_small_df, materialize_parquet


def read_file(spark: SparkSession, path: str) -> tuple[str | None, DataFrame]:
    """Return the raw header and the data records, with a 1-based ``record_no`` and ``fields``.

    The header is ``None`` if it is missing, a quote is unclosed or a record has extra fields.
    """
    lines_df = running_totals(_read_lines(spark, path), [], ["split", "line"], ["ends"])
    sorted_lines = sort_array(collect_list(struct("split", "line", "value")))["value"]
    records_df = lines_df.groupBy(col("ends_before").alias("record_no")).agg(
        array_join(sorted_lines, "\n").alias("record"), F.max("ends").alias("ends")
    )
    records_df = materialize_parquet(
        records_df.withColumn("fields", csv_text.parse_fields(col("record")))
    )
    is_header = col("record_no") == 0
    n_fields = size("fields")
    is_well_formed = (F.min("ends") == 1) & (
        F.max(n_fields) == F.max(when(is_header, n_fields))
    )
    header_df = records_df.agg(
        when(is_well_formed, F.max(when(is_header, col("record"))))
    )
    return header_df.first()[0], records_df.filter(~is_header).select(
        "record_no", "fields"
    )


def with_cells(records_df: DataFrame, header: str) -> DataFrame:
    """Replace the ``fields`` array with the ``cells`` map used by ``operators.documents``."""
    names = transform(csv_text.parse_fields(lit(header)), underscored)
    cells = map_from_arrays(names, csv_text.pad_fields(col("fields"), size(names)))
    return records_df.withColumn("cells", cells).drop("fields")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines keyed by ``split`` and ``line``. ``ends`` is 1 on the last line of a record."""
    text_df = spark.read.text(path, lineSep="\n")
    value = col("value")
    # Whether a quote is open at the end of the line, given that it starts outside or inside quotes.
    opens_quote, stays_quoted = (
        csv_text.has_unclosed_quote(v) for v in (value, concat(lit('"'), value))
    )
    lines_df = text_df.select(
        text_df.metadataColumn("_metadata").file_block_start.alias("split"),
        monotonically_increasing_id().alias("line"),
        value,
        when(opens_quote == stays_quoted, opens_quote.cast("int")).alias("settled"),
        (opens_quote & ~stays_quoted).cast("int").alias("flips"),
    )
    # Each line sets, toggles or preserves the quote state, so the state is (anchor + flips) % 2.
    split_window = Window.partitionBy("split").orderBy("line")
    lines_df = materialize_parquet(lines_df).withColumn(
        "flips", F.sum("flips").over(split_window)
    )
    parity_offset = last(col("settled") + col("flips"), ignorenulls=True).over(
        split_window
    )
    lines_df = lines_df.withColumn("anchor", parity_offset)

    split_ends_df = lines_df.groupBy("split").agg(
        max_by(struct("anchor", "flips"), "line")
    )
    initial_states, state = [], 0
    for split, last_line in sorted(split_ends_df.collect()):
        initial_states.append({"split": split, "entry": state})
        state = (
            (state if last_line.anchor is None else last_line.anchor) + last_line.flips
        ) % 2
    lines_df = lines_df.join(
        broadcast(create_small_df(spark, initial_states, "split bigint, entry int")),
        "split",
    )

    is_record_end = (coalesce("anchor", "entry") + col("flips")) % 2 == 0
    content = when(is_record_end, regexp_replace(value, r"\r\z", "")).otherwise(value)
    filtered_df = lines_df.filter(~is_record_end | (content != "")).withColumn(
        "ends", is_record_end.cast("int")
    )
    return materialize_parquet(
        filtered_df.select("split", "line", content.alias("value"), "ends")
    )
