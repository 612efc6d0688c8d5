"""Text cleaning and feature extraction.

Regex matching is several times more expensive than a byte search, so patterns that rarely match
are guarded by a substring check.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_replace,
    trim,
    when,
)

from reelmart.functions.columns import ColumnOrName, as_column

# Sentinel value that upstream tools write for missing text.
MISSING_MARKER = "nan"

HANDLE_PATTERN = r"@\w+"
# Unicode ranges for pictographs and emoticons, and for transport and map symbols.
EMOJI_PATTERN = r"[\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]"
EMOJI_UTF8_PREFIX = b"\xf0\x9f"
IRREGULAR_WHITESPACE = ("  ", "\t", "\n", "\v", "\f", "\r")
UNICODE_SPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]+"


def has_text(text: ColumnOrName) -> Column:
    """Check that text is not null, empty or `MISSING_MARKER`. Whitespace counts as text."""
    column = as_column(text)
    return column.isNotNull() & ~column.isin("", MISSING_MARKER)


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the given substrings."""
    return reduce(operator.or_, map(as_column(text).contains, substrings), lit(False))


def empty_as_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(as_column(text), lit(""))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive ASCII whitespace to a single space and trim the result."""
    collapsed = regexp_replace(text, r"\s+", " ")
    return trim(
        when(contains_any(text, IRREGULAR_WHITESPACE), collapsed).otherwise(
            as_column(text)
        )
    )


def clean_text(text: ColumnOrName) -> Column:
    """Collapse and trim Unicode whitespace. Null and `MISSING_MARKER` become empty strings."""
    normalized = trim(regexp_replace(text, UNICODE_SPACE_PATTERN, " "))
    return coalesce(nullif(normalized, lit(MISSING_MARKER)), lit(""))


def text_length(text: ColumnOrName) -> Column:
    """Return the text length in code points."""
    return length(text).cast("long")


def mention_count(text: ColumnOrName) -> Column:
    """Count @mentions. The @domain part of an email address also matches."""
    return when(~as_column(text).contains("@"), 0).otherwise(
        _count_matches(text, HANDLE_PATTERN)
    )


def emoji_count(text: ColumnOrName) -> Column:
    """Count emoji code points. Skin tone modifiers are counted separately."""
    has_emoji_prefix = contains(as_column(text).cast("binary"), lit(EMOJI_UTF8_PREFIX))
    return when(~has_emoji_prefix, 0).otherwise(_count_matches(text, EMOJI_PATTERN))


def number_count(text: ColumnOrName) -> Column:
    """Count sequences of consecutive ASCII digits."""
    return _count_matches(text, r"\d+")


def _count_matches(text: ColumnOrName, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")
