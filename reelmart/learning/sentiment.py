"""Sentiment classifier trained on keyword-labelled comments to also cover those with no keyword."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, regexp_replace

from reelmart.functions.sentiment import DEFAULT_LEXICON, NEUTRAL, POSITIVE, Lexicon
from reelmart.learning.models import fit_classifier, published_before

# Matches a word in any script, or a single symbol such as an emoji.
TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{So}"
HASH_BUCKETS = 2**17
MAX_ITERATIONS = 20
REGULARISATION = 0.003


def examples(
    comments: DataFrame, cutoff: datetime, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Build labelled examples from silver comments, removing keywords to prevent label leakage."""
    keyword_pattern = "|".join(rf"\Q{term}\E" for term in lexicon.terms)
    return comments.select(
        "comment_id",
        "sentiment",
        ((col("sentiment") != NEUTRAL) & published_before(cutoff)).alias("is_training"),
        (col("sentiment") == POSITIVE).cast("double").alias("label"),
        regexp_replace(lower("comment_text"), keyword_pattern, " ").alias("text"),
    )


def fit(dataset: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed tokens, which keeps the model size fixed."""
    stages = [
        RegexTokenizer(
            inputCol="text",
            outputCol="tokens",
            pattern=TOKEN_PATTERN,
            gaps=False,
            toLowercase=False,
        ),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=HASH_BUCKETS,
            binary=True,
        ),
        # Without standardisation, regularisation penalises rare tokens more than frequent ones.
        LogisticRegression(
            maxIter=MAX_ITERATIONS, regParam=REGULARISATION, standardization=False
        ),
    ]
    return fit_classifier(Pipeline(stages=stages), dataset, text="")
