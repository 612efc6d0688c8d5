"""Segment repeat commenters by comment count, video count, comment length and sentiment."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_distinct, ln

from reelmart.functions.sentiment import NEGATIVE, POSITIVE
from reelmart.layers.silver import filter_known_author

NUM_SEGMENTS = 5
MAX_ITERATIONS = 40
# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01


def build_repeat_commenter_profiles(comments: DataFrame) -> DataFrame:
    """Build a profile for every author with at least two distinct comments."""
    sentiment = col("sentiment")
    return (
        filter_known_author(comments)
        .groupBy("author_channel_id")
        .agg(
            count("*").alias("n_comments"),
            count_distinct("video_id").alias("n_videos"),
            avg("comment_length").alias("avg_length"),
            avg((sentiment == POSITIVE).cast("int")).alias("positive_share"),
            avg((sentiment == NEGATIVE).cast("int")).alias("negative_share"),
            (F.min("comment_id") < F.max("comment_id")).alias("repeats"),
        )
        .filter("repeats")
        .drop("repeats")
    )


def fit(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> PipelineModel:
    """Fit a standard scaler and k-means pipeline to commenter profiles."""
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # The block solver fails if there are fewer distinct points than segments.
        KMeans(
            k=num_segments,
            solver="row",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            seed=0,
            predictionCol="segment",
        ),
    ]
    return Pipeline(stages=stages).fit(_with_feature_vectors(profiles))


def assign_segments(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Assign each profile to the `segment` with the nearest centroid."""
    return model.transform(_with_feature_vectors(profiles)).select(
        *profiles.columns, "segment"
    )


def _with_feature_vectors(profiles: DataFrame) -> DataFrame:
    log_features = map(ln, ("n_comments", "n_videos", "avg_length"))
    features = array(*log_features, col("positive_share"), col("negative_share"))
    return profiles.withColumn("point", array_to_vector(features))
