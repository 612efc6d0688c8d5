"""Fit, save and evaluate Spark ML pipelines."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from reelmart.functions.dates import time_literal
from reelmart.functions.metrics import safe_divide
from reelmart.sources.tables import MissingTableError, Store
from reelmart.sources.versions import Versions

# Comments published before this time form the training set; the rest form the test set.
TRAINING_CUTOFF = datetime(2024, 10, 1)

# Number of score bins used to compute ROC AUC, regardless of the row count.
SCORE_LEVELS = 100_000


def published_before(cutoff: datetime) -> Column:
    """Return whether `published_at` is before `cutoff`, treating null as false."""
    return (col("published_at") < time_literal(cutoff)).eqNullSafe(True)


def save_model(model: PipelineModel, store: Store) -> None:
    """Save a fitted pipeline as the store's current model version."""
    versions = Versions(store.spark, store.path_of("model"))
    version_number = versions.next_number()
    model.save(versions.folder(version_number))
    versions.finish(version_number, {})


def load_model(store: Store) -> PipelineModel:
    """Load the store's current model version."""
    versions = Versions(store.spark, store.path_of("model"))
    current_version = versions.current()
    if current_version is None:
        raise MissingTableError(f"No model has been saved in {store.path}")
    return PipelineModel.load(versions.folder(current_version["live"][0]))


def fit_classifier(
    pipeline: Pipeline, examples: DataFrame, **blank: object
) -> PipelineModel:
    """Fit a pipeline to the examples marked `is_training`, whose `label` is 0 or 1.

    `blank` maps each feature column to a neutral value. One synthetic row per class is added with
    these values as a prior, so fitting succeeds even if a class is missing from the training set.
    """
    prior_rows = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double"), *map(lit, blank.values())
    )
    return pipeline.fit(
        examples.filter("is_training").select("label", *blank).union(prior_rows)
    )


def with_probability(
    model: PipelineModel, examples: DataFrame, output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    return model.transform(examples).withColumn(
        output_col, vector_to_array(col("probability"))[1]
    )


def evaluate_holdout(
    predictions: DataFrame, label: Column, score_col: str
) -> DataFrame:
    """Return one row with the holdout set's positive count, negative count and ROC AUC."""
    score_bins = (
        predictions.filter(~col("is_training"))
        .groupBy(F.round(col(score_col) * SCORE_LEVELS).alias("level"))
        .agg(count_if(label).alias("positives"), count_if(~label).alias("negatives"))
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("level")) - col("negatives") / 2
    )
    positives = zeroifnull(F.sum("positives"))
    negatives = zeroifnull(F.sum("negatives"))
    return score_bins.withColumn("wins", col("positives") * negatives_below).select(
        positives.alias("held_out_positives"),
        negatives.alias("held_out_negatives"),
        safe_divide(safe_divide(F.sum("wins"), positives), negatives).alias(
            "area_under_roc"
        ),
    )
