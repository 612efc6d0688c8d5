"""ML jobs that train and save a model, score with the reloaded model, and write metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reelmart.functions.sentiment import NEUTRAL, POSITIVE
from reelmart.learning import (
    likes,
    models,
    recommendations,
    segments,
    sentiment,
    topics,
)
from reelmart.learning.models import TRAINING_CUTOFF
from reelmart.operators.lineage import materialize, materialize_with_totals
from reelmart.plans.dataset import Dataset
from reelmart.sources.tables import Store


def sentiment_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the probability that each comment is positive from its non-keyword tokens."""
    store = Store(spark, output).within("sentiment_model")
    examples = materialize(
        sentiment.examples(Dataset(spark, data_dir).comments, cutoff)
    )
    models.save_model(sentiment.fit(examples), store)
    predictions = models.with_probability(
        models.load_model(store), examples, "p_positive"
    )
    scores = store.publish(
        "scores",
        predictions.select("comment_id", "sentiment", "is_training", "p_positive"),
    )
    labelled = scores.filter(col("sentiment") != NEUTRAL)
    is_positive = col("sentiment") == POSITIVE
    store.publish(
        "quality", models.evaluate_holdout(labelled, is_positive, "p_positive")
    )
    return scores


def comment_like_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the probability that each comment is liked, to surface good comments early."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output).within("comment_like_model")
    examples = materialize(
        likes.build_examples(dataset.comments, dataset.stats, cutoff)
    )
    models.save_model(likes.fit(examples), store)
    predictions = models.with_probability(models.load_model(store), examples, "p_liked")
    scores = store.publish(
        "scores", predictions.select("comment_id", "liked", "is_training", "p_liked")
    )
    store.publish("quality", models.evaluate_holdout(scores, col("liked"), "p_liked"))
    return scores


def commenter_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster repeat commenters into five segments, saving the scaler and centroids as a model."""
    store = Store(spark, output).within("commenter_segments")
    profiles, totals = materialize_with_totals(
        segments.build_repeat_commenter_profiles(Dataset(spark, data_dir).comments),
        authors=count("*"),
    )
    if not totals["authors"]:
        return profiles.withColumn("segment", lit(0))
    models.save_model(segments.fit(profiles), store)
    return segments.assign_segments(models.load_model(store), profiles)


def video_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten videos to each regular commenter.

    Hit rate is evaluated on one held-out video per commenter against a popularity baseline.
    """
    store = Store(spark, output).within("video_recommendations")
    training, holdout = recommendations.split_holdout(Dataset(spark, data_dir).comments)
    model = recommendations.Recommender(training)
    recommended = store.publish(
        "lists", model.recommend(holdout).join(holdout, "author_channel_id")
    )
    store.publish("quality", model.hit_rates(holdout, recommended))
    return recommended


def comment_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_topics: int = topics.NUM_TOPICS,
) -> DataFrame:
    """Infer each commented video's topic distribution, with the top terms of each topic.

    A video's shares sum to 1. Videos with no vocabulary terms (`has_terms` is false) fall back to
    the overall distribution. If the vocabulary is empty, there is a single topic with no terms.
    """
    store = Store(spark, output).within("comment_topics")
    comments = Dataset(spark, data_dir).comments
    videos = comments.select("video_id").distinct()
    term_counts = materialize(topics.count_terms(comments))
    vocabulary = store.publish("vocabulary", topics.build_vocabulary(term_counts))
    vectors = materialize(
        topics.build_document_vectors(term_counts, vocabulary, vocabulary.count())
    )
    if not vectors.isEmpty():
        models.save_model(topics.fit(vectors, n_topics), store)
        model = models.load_model(store)
        topic_terms = store.publish("topics", topics.describe_topics(model, vocabulary))
        distributions = topics.infer_topic_distributions(model, vectors, videos).join(
            topic_terms, "topic"
        )
    else:
        distributions = videos.selectExpr(
            "*", "0 topic", "1D share", "'' top_terms", "false has_terms"
        )
    columns = ["video_id", "topic", "share", "top_terms", "has_terms"]
    return store.publish("video_topics", distributions.select(columns))
