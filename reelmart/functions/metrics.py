"""Ratios, percentages and scores."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nullif, try_divide, when

from reelmart.functions.columns import ColumnOrName, as_column

# Weights of each like, reply and mention in a comment's engagement score.
LIKE_WEIGHT = 10.0
REPLY_WEIGHT = 5.0
MENTION_WEIGHT = 2.0


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0 or either input is null."""
    return try_divide(numerator, denominator)


def percent(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    """Return 100 * part / whole rounded half away from zero, or null if `whole` is 0 or null.

    Rounding uses integer arithmetic because a double cannot represent ties such as 1.005 exactly.
    """
    scale = 10**places
    divisor = nullif(as_column(whole), lit(0))
    half_units = call_function(
        "div", as_column(part) * lit(200 * scale).cast("long"), divisor
    )
    rounded_units = half_units - call_function("div", half_units, lit(2))
    return rounded_units / scale


def engagement_score(
    likes: ColumnOrName,
    replies: ColumnOrName,
    mentions: ColumnOrName,
    length: ColumnOrName,
) -> Column:
    """Return weighted engagement per character: 0 for empty text, else null if a count is null."""
    weighted_sum = (
        as_column(likes) * LIKE_WEIGHT
        + as_column(replies) * REPLY_WEIGHT
        + as_column(mentions) * MENTION_WEIGHT
    )
    char_count = as_column(length)
    return when(char_count > 0, weighted_sum / char_count).otherwise(0.0)
