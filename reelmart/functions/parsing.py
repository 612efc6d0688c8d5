"""Lenient parsing of timestamps, counts and durations from strings."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    try_add,
    try_multiply,
    when,
)

from reelmart.functions.columns import ColumnOrName, as_column

# Validate the format before casting, since Spark also accepts bare dates, zone names and tabs.
TIME_PATTERN = r"^ *((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)? *\z"
SHORT_DIGITS_PATTERN = r"^\d{1,18}\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"

SECONDS_PER_UNIT = {"H": 3600, "M": 60, "S": 1}


def read_time(value: ColumnOrName) -> Column:
    """Parse an ISO datetime as `timestamp_ntz`, dropping any offset. Return null if invalid."""
    local_times = regexp_extract_all(as_column(value).cast("string"), lit(TIME_PATTERN))
    return get(local_times, 0).try_cast("timestamp_ntz")


def read_count(value: ColumnOrName) -> Column:
    """Parse a number as a long, rounding half away from zero; null if invalid or out of range."""
    text = as_column(value).cast("string")
    # Check the magnitude as a double first: decimals cannot handle exponents such as e-999999.
    magnitude = F.abs(text.try_cast("double"))
    rounded = when(magnitude < 0.25, 0).when(
        magnitude < 1e19, text.try_cast("decimal(38,0)").try_cast("long")
    )
    return when(text.rlike(SHORT_DIGITS_PATTERN), text.try_cast("long")).when(
        text.rlike(DECIMAL_PATTERN), rounded
    )


def integer_or_zero(value: ColumnOrName) -> Column:
    """Parse an integer string as a long, defaulting to 0 (e.g. for a counter the API hides)."""
    text = as_column(value)
    return coalesce(when(text.rlike(INTEGER_PATTERN), text.try_cast("long")), lit(0))


def duration_seconds(value: ColumnOrName) -> Column:
    """Convert the hours, minutes and seconds of an ISO 8601 duration to total seconds.

    Days are ignored and a missing duration returns 0. The result is null only on overflow.
    """
    text = coalesce(value, lit(""))

    def extract_seconds(unit: str) -> Column:
        digits = regexp_extract(text, rf"(?<!\d)(\d++){unit}", 1)
        amount = concat(lit("0"), digits).try_cast("long")
        return try_multiply(amount, lit(SECONDS_PER_UNIT[unit]))

    return reduce(try_add, map(extract_seconds, SECONDS_PER_UNIT))
