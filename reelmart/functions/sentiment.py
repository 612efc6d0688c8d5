"""Keyword-based sentiment classification for comments."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from reelmart.functions.columns import ColumnOrName
from reelmart.functions.text import contains_any

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
NEUTRAL = "NEUTRAL"
SENTIMENTS = (POSITIVE, NEGATIVE, NEUTRAL)


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms used to classify text as positive or negative."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    @property
    def terms(self) -> tuple[str, ...]:
        """All terms, with positive terms first."""
        return self.positive + self.negative


# Vietnamese, English and emoji sentiment keywords. Accented letters are precomposed.
DEFAULT_LEXICON = Lexicon(
    positive=(
        "hay",
        "đỉnh",
        "tuyệt",
        "amazing",
        "love",
        "great",
        "excellent",
        "❤",
        "🔥",
    ),
    negative=("dở", "tệ", "kém", "bad", "hate", "terrible", "👎"),
)


def sentiment(text: ColumnOrName, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """Classify text by case-insensitive substring match. Positive terms take precedence."""
    lowercase_text = lower(text)
    return (
        when(contains_any(lowercase_text, lexicon.positive), POSITIVE)
        .when(contains_any(lowercase_text, lexicon.negative), NEGATIVE)
        .otherwise(NEUTRAL)
    )


def sentiment_counts(
    *labels: str, suffix: str = "comments", weight: str | None = None
) -> list[Column]:
    """Build one count aggregate per sentiment label, e.g. `positive_comments`.

    For pre-aggregated input, `weight` names the column holding each row's comment count.
    """

    def count_if(condition: Column) -> Column:
        return (
            F.sum(when(condition, col(weight)).otherwise(0))
            if weight
            else F.count_if(condition)
        )

    return [
        count_if(col("sentiment") == label).alias(f"{label.lower()}_{suffix}")
        for label in labels
    ]
