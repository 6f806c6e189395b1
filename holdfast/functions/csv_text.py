"""Expressions that parse entire CSV documents stored in a string column.

The dialect is comma-delimited, with LF or CRLF line endings and a header. A field that starts with
a double quote may contain commas, line breaks and doubled quotes; any other quote is a literal.
A leading byte order mark and empty lines are ignored. Empty fields are null; nothing is trimmed.

``from_csv`` parses one record against one schema, whereas each of these documents has many records
and its own header. All quantifiers are possessive, so matching uses linear time and constant stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
    substr,
    transform,
    when,
)

from holdfast.functions.text import empty_as_null

_UTF8_BOM = "\ufeff"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_LINE_END = r"(?:\r?\n|\z)"
_IGNORED_PREFIX = rf"(?:\A{_UTF8_BOM})?+(?:\r?\n)*+"
_NEXT_RECORD = rf"\G{_IGNORED_PREFIX}(?!\z)({_FIELD}(?:,{_FIELD})*+){_LINE_END}"


def split_records(document: Column) -> Column:
    """Split a document into an array of raw records, starting with the header."""
    return regexp_extract_all(document, lit(_NEXT_RECORD), 1)


def extract_header(document: Column) -> Column:
    """Return the first raw record, or an empty string if there is none."""
    return regexp_extract(document, _NEXT_RECORD, 1)


def parse_fields(record: Column) -> Column:
    """Parse a record into an array of unquoted fields. Empty fields become null."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    unquoted_fields = when(record.contains('"'), transform(raw_fields, _unquote))
    return transform(unquoted_fields.otherwise(split(record, ",")), empty_as_null)


def pad_fields(fields: Column, width: Column) -> Column:
    """Pad ``fields`` with nulls to length ``width``, truncating any extra fields."""
    return F.slice(
        concat(fields, array_repeat(lit(None).cast("string"), width)), 1, width
    )


def is_well_formed(document: Column, width: Column) -> Column:
    """Check that every quote is closed and no record has more than ``width`` fields."""
    pattern = concat(
        lit(rf"\A{_UTF8_BOM}?+(?:{_FIELD}(?:,{_FIELD}){{0,"),
        greatest(width - 1, lit(0)).cast("string"),
        lit(rf"}}+{_LINE_END})*+\z"),
    )
    return regexp_like(document, pattern)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record's first line has an unclosed quote, indicating a multiline record."""
    return line.contains('"') & ~line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def _unquote(field: Column) -> Column:
    quoted_content = regexp_extract(field, rf'\A"({_QUOTED_CONTENT})"', 1)
    suffix = substr(field, length(quoted_content) + 3)
    unquoted = concat(replace(quoted_content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)
