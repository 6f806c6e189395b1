"""Text normalization and strict parsing of numbers and labels."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    lit,
    lower,
    map_entries,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
# The lookbehind keeps matching linear on long runs of internal whitespace.
_TRIM_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Lowercase positive-class values for observed outcomes and uploaded targets.
POSITIVE_OUTCOMES = ("yes", "1")
POSITIVE_TARGETS = ("yes", "true", "1")


def normalized_names(names: Iterable[str]) -> list[str]:
    """Lowercase column names and replace spaces with underscores, raising on name collisions."""
    result = [name.lower().replace(" ", "_") for name in names]
    duplicates = sorted(name for name, count in Counter(result).items() if count > 1)
    if duplicates:
        raise ValueError(f"Column names clash once normalized: {duplicates}")
    return result


def underscored(text: Column | str) -> Column:
    """Lowercase text and replace each space with an underscore, without trimming."""
    return replace(lower(text), lit(" "), lit("_"))


def normalized(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, then apply :func:`underscored`."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: most text starts and ends with visible ASCII and can skip the much slower regex.
    starts_visible, ends_visible = (
        substring(text, pos, 1).between("!", "~") for pos in (1, -1)
    )
    trimmed = when(starts_visible & ends_visible, text).otherwise(
        regexp_replace(text, _TRIM_PATTERN, "")
    )
    return underscored(trimmed)


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only Unicode whitespace."""
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}*+\z")


def to_number(text: Column) -> Column:
    """Parse text as a finite double, returning null if invalid.

    A plain cast would also accept padding, ``NaN``, ``Infinity`` and suffixes such as ``1d``.
    """
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer, returning null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def encode_outcome(churn: Column) -> Column:
    """Encode an observed outcome, string or numeric, as 0 or 1. Null becomes 0."""
    return to_flag(lower(churn.cast("string")).isin(*POSITIVE_OUTCOMES))


def encode_target(target: Column) -> Column:
    """Encode a normalized binary target as 0 or 1, preserving nulls."""
    return target.isin(*POSITIVE_TARGETS).cast("int")


def format_map_entries(map_column: Column) -> Column:
    """Format a map's non-null entries as ``name=value`` strings, preserving their order."""
    pairs = transform(
        map_entries(map_column), lambda e: concat(e.key, lit("="), e.value)
    )
    return coalesce(array_compact(pairs), array())
