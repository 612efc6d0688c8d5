"""Predict whether a comment will be liked, using features available at publish time."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, log1p

from reelmart.functions.columns import ColumnOrName
from reelmart.functions.dates import seconds_between
from reelmart.functions.sentiment import NEGATIVE, POSITIVE
from reelmart.learning.models import fit_classifier, published_before

FEATURE_PREFIX = "x_"
MAX_ITERATIONS = 25
REGULARISATION = 0.001


def build_examples(
    comments: DataFrame, stats: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build features and labels for silver comments with a non-null publish time and like count."""
    videos = stats.select(
        "video_id",
        "video_published_at",
        "duration_seconds",
        col("view_count").alias("video_views"),
        col("like_count").alias("video_likes"),
    )
    delay_minutes = seconds_between("video_published_at", "published_at") / 60
    features = {
        "length": _safe_log1p("comment_length"),
        "emojis": _safe_log1p("emoji_count"),
        "mentions": _safe_log1p("mention_count"),
        "numbers": _safe_log1p("number_count"),
        "positive": col("sentiment") == POSITIVE,
        "negative": col("sentiment") == NEGATIVE,
        "delay": _safe_log1p(delay_minutes),
        "delay_unknown": delay_minutes.isNull(),
        "first_day": (delay_minutes < 24 * 60).eqNullSafe(True),
        "views": _safe_log1p("video_views"),
        "views_unknown": isnull("video_views"),
        "video_likes": _safe_log1p("video_likes"),
        "duration": _safe_log1p("duration_seconds"),
    }
    is_liked = col("like_count") > 0
    return (
        comments.dropna(subset=["published_at", "like_count"])
        .join(videos, "video_id", "left")
        .select(
            "comment_id",
            is_liked.alias("liked"),
            published_before(cutoff).alias("is_training"),
            is_liked.cast("double").alias("label"),
            *[
                expr.cast("double").alias(FEATURE_PREFIX + name)
                for name, expr in features.items()
            ],
        )
    )


def fit(dataset: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the dataset's feature columns."""
    feature_cols = [name for name in dataset.columns if name.startswith(FEATURE_PREFIX)]
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(maxIter=MAX_ITERATIONS, regParam=REGULARISATION, tol=1e-4),
    ]
    return fit_classifier(
        Pipeline(stages=stages), dataset, **dict.fromkeys(feature_cols, 0.0)
    )


def _safe_log1p(column: ColumnOrName) -> Column:
    """Return log(1 + x), or 0 if the value is null or negative."""
    return log1p(greatest(column, lit(0)))
