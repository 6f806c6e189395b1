"""Detect license text in documents by n-gram diagonal voting, using only built-in functions.

Hashed n-grams of ``k`` words are joined to an index of template n-grams. Each match votes for a
*diagonal*: its position in the document minus its offset in the template. An inserted or deleted
word shifts subsequent votes to an adjacent diagonal, so nearby diagonals are merged into bands.
Each band's span is then verified by its word-level edit distance from the template.

Only the templates are broadcast, and only matches are shuffled, by document. Words are lowercased
and split on non-alphanumeric ASCII characters, so formatting and comment markers are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    decode,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    lag,
    least,
    levenshtein,
    lit,
    lpad,
    posexplode_outer,
    regexp_count,
    repeat,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from holdfast.llm.license_templates import TEMPLATES, Template
from holdfast.llm.staging import doc_key
from holdfast.llm.words import ALPHANUMERIC_WORD, alphanumeric_words
from holdfast.session import create_small_df

GRAM_WORDS = 3

# Levenshtein compares characters, so encode each word as one character, offset from this value.
_FIRST_SYMBOL_CODE_POINT = 0x10000


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, k: int = GRAM_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``label``, ``start``, ``end`` and ``similarity`` for each verified span.

    Word positions are zero-based and ``end`` is exclusive. Duplicate rows yield each span once.
    """
    spans = _find_verified_spans(docs, templates, k)
    return spans.select("doc_key.doc_id", "label", "start", "end", "similarity")


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, k: int = GRAM_WORDS
) -> DataFrame:
    """Return one row per document with ``n_words`` and a summary of its license matches.

    ``labels`` covers all spans and ``base_labels`` only base templates; both are deduplicated,
    sorted and comma-separated. ``n_base`` counts the base spans, and ``first_word`` and
    ``last_word`` are their minimum and maximum start positions, or null. ``score`` is the highest
    similarity of any span, or 0. Null text counts as zero words.
    """

    def concat_labels(labels: Column) -> Column:
        return array_join(array_sort(collect_set(labels)), ",")

    base_start = when(col("base"), col("start"))
    summary = (
        _find_verified_spans(docs, templates, k)
        .groupBy("doc_key")
        .agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            concat_labels(when(col("base"), col("label"))).alias("base_labels"),
            concat_labels(col("label")).alias("labels"),
            F.max("similarity").alias("score"),
        )
    )
    n_words = (
        regexp_count("text", lit(ALPHANUMERIC_WORD)).cast("bigint").alias("n_words")
    )
    return (
        docs.select(doc_key(), n_words)
        .join(summary, "doc_key", "left")
        .fillna(
            {"n_words": 0, "n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
        )
        .select("doc_key.doc_id", "n_words", *summary.columns[1:])
    )


def _find_verified_spans(
    docs: DataFrame, templates: Sequence[Template], k: int
) -> DataFrame:
    catalogue = _build_template_catalogue(docs.sparkSession, templates, k)
    votes = (
        _find_ngram_matches(docs, catalogue)
        .groupBy(
            "doc_key", "template", (col("place") - col("offset")).alias("diagonal")
        )
        .agg(collect_set("offset").alias("offsets"))
        .join(broadcast(catalogue.select("template", "width", "max_edits")), "template")
    )
    bands = _merge_diagonals(votes).join(broadcast(catalogue), "template")
    # Prune spans that are missing more than max_edits words before encoding them.
    bands = bands.filter(size("matched") >= size("words") - col("max_edits"))

    start = array_min("matched")["place"]
    end = array_max("matched")["place"] + 1
    edits = levenshtein(_encode_span(col("matched"), col("spelling")), "spelling")
    spans = bands.withColumn("edits", edits).filter(col("edits") <= col("max_edits"))
    return spans.select(
        "doc_key",
        "label",
        "base",
        start.cast("bigint").alias("start"),
        end.cast("bigint").alias("end"),
        (1 - col("edits") / size("words")).alias("similarity"),
    )


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    """Tokenize templates and drop empty ones. A template under ``k`` words is a single n-gram."""
    records = [{"template": index, **asdict(t)} for index, t in enumerate(templates)]
    schema = (
        "template int, label string, text string, min_similarity double, base boolean"
    )
    words, n_words = col("words"), size("words")
    symbols = transform(words, lambda word: _to_symbol(array_position(words, word)))
    return (
        create_small_df(spark, records, schema)
        .withColumn("words", alphanumeric_words(col("text")))
        .filter(n_words > 0)
        .select(
            "template",
            "label",
            "base",
            "words",
            least(n_words, lit(k)).alias("width"),
            floor(n_words * (1 - col("min_similarity").cast("decimal(7,6)"))).alias(
                "max_edits"
            ),
            array_join(symbols, "").alias("spelling"),
        )
    )


def _find_ngram_matches(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the document position (``place``), ``template`` and ``offset`` of n-gram matches."""
    widths = sorted({width for (width,) in catalogue.select("width").collect()}) or [1]

    def get_ngram(start_col: str, width: int) -> list[Column]:
        return [get("words", col(start_col) + i) for i in range(width)]

    def hash_ngram(start_col: str, width: int) -> Column:
        return xxhash64(lit(width), *get_ngram(start_col, width))

    offsets = explode(sequence(lit(0), size("words") - col("width"))).alias("offset")
    ngram_hash = coalesce(
        *[when(col("width") == w, hash_ngram("offset", w)) for w in widths]
    )
    template_index = catalogue.select("*", offsets).select(
        ngram_hash.alias("gram"),
        "template",
        "offset",
        F.slice("words", col("offset") + 1, col("width")).alias("expected"),
    )
    # Use outer explodes so Spark does not infer a filter that would tokenize the text again.
    doc_ngrams = (
        docs.select(doc_key(), alphanumeric_words(col("text")).alias("words"))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .withColumn(
            "gram", explode_outer(array(*[hash_ngram("place", w) for w in widths]))
        )
    )
    words_match = lit(True)
    for i, word in enumerate(get_ngram("place", widths[-1])):
        words_match &= (size("expected") <= i) | (word == get("expected", i))
    matches = doc_ngrams.join(broadcast(template_index), "gram").filter(words_match)
    return matches.select("doc_key", "template", "place", "offset")


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge diagonals at most ``max_edits`` apart into bands with sorted ``matched`` words.

    A phrase repeated within a template also votes for a spurious diagonal between two copies of
    that template, so only diagonals with multiple votes can link to their neighbors.
    """
    window = Window.partitionBy("doc_key", "template").orderBy("diagonal")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    diagonal = col("diagonal")
    has_multiple_votes = size("offsets") > 1
    prev_diagonal = when(has_multiple_votes, lag(diagonal).over(window)).otherwise(
        F.max(when(has_multiple_votes, diagonal)).over(preceding_window)
    )
    is_band_start = coalesce(diagonal - prev_diagonal > col("max_edits"), lit(True))

    covered = flatten(transform("offsets", lambda o: sequence(o, o + col("width") - 1)))
    matched = transform(
        array_distinct(covered),
        lambda offset: struct(
            (offset + diagonal).alias("place"), offset.alias("offset")
        ),
    )
    return (
        votes.withColumn("opens_band", is_band_start)
        .withColumn("band", count_if("opens_band").over(window))
        .groupBy("doc_key", "template", "band")
        .agg(sort_array(flatten(collect_list(matched))).alias("matched"))
    )


def _encode_span(matched: Column, encoded_template: Column) -> Column:
    """Encode a span with the template's symbols, using ``?`` for words that no n-gram matched."""

    def encode_word(word: Column, index: Column) -> Column:
        step = coalesce(word["place"] - get(matched, index - 1)["place"], lit(1))
        symbol = substring(encoded_template, word["offset"] + 1, 1)
        return when(step > 0, concat(repeat(lit("?"), step - 1), symbol))

    return array_join(transform(matched, encode_word), "")


def _to_symbol(word_id: Column) -> Column:
    return decode(
        unhex(lpad(F.hex(word_id + _FIRST_SYMBOL_CODE_POINT), 8, "0")), "UTF-32"
    )
