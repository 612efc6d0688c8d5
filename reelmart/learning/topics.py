"""Topic modelling of multilingual comments with latent Dirichlet allocation (LDA).

Individual comments are too short to infer a topic, so each video's comments form one document,
built from term counts without concatenating the text. No stop-word lists are needed: a term is kept
only if it is concentrated in particular videos, which excludes function words in any language.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    from_json,
    isnotnull,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    try_divide,
)
from pyspark.sql.types import StructType

from reelmart.operators.joins import lookup_join
from reelmart.operators.ranking import number_rows
from reelmart.session import shuffle_partitions

NUM_TOPICS = 12
NUM_TOP_TERMS = 8
MIN_TERM_COMMENTS = 5
# Minimum lift over chance in the probability that two comments with a term are on the same video.
MIN_CONCENTRATION = 2.5
PASSES = 20

NON_PROSE_PATTERN = r"https?://\S+|<[^<>]*>|&#?\w+;|@\w+"
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]+"


def count_terms(comments: DataFrame) -> DataFrame:
    """Count the comments containing each term per video, ignoring URLs, markup and mentions."""
    clean_text = lower(regexp_replace("comment_text", NON_PROSE_PATTERN, " "))
    words = array_distinct(regexp_extract_all(clean_text, lit(WORD_PATTERN), 0))
    return (
        comments.select("video_id", explode(words).alias("term"))
        .groupBy("video_id", "term")
        .agg(count("*").cast("double").alias("uses"))
    )


def build_vocabulary(term_counts: DataFrame) -> DataFrame:
    """Select terms concentrated in particular videos, with frequency `rank` and vector `index`."""
    term_freq = col("uses")
    video_totals = term_counts.groupBy("video_id").agg(
        F.sum(term_freq).alias("video_uses")
    )
    video_share = col("video_uses") / term_counts.select(F.sum(term_freq)).scalar()
    # Same-video occurrence pairs, weighted by inverse probability. A random term averages 1.
    concentration = try_divide(col("pairs"), term_freq * (term_freq - 1))
    selected = (
        lookup_join(term_counts, video_totals, ["video_id"])
        .withColumn("pairs", term_freq * (term_freq - 1) / video_share)
        .groupBy("term")
        .agg(F.sum(term_freq).alias("uses"), F.sum("pairs").alias("pairs"))
        .filter((term_freq >= MIN_TERM_COMMENTS) & (concentration >= MIN_CONCENTRATION))
    )
    index = (col("rank") - 1).cast("int").alias("index")
    return number_rows(selected, [desc("uses"), "term"], "rank").select(
        "term", "rank", index
    )


def build_document_vectors(
    term_counts: DataFrame, vocab: DataFrame, vocab_size: int
) -> DataFrame:
    """Build a sparse vector for each video with any vocabulary term, using one dimension per term.

    Counts are log-scaled so that a video with a third of all comments does not dominate the topics.
    """
    entries = sort_array(
        collect_list(struct("index", (1 + ln("uses")).alias("weight")))
    )
    # Use the serialized form of a sparse vector so Spark can build it without a Python UDF.
    serialized = struct(
        lit(0).alias("type"),
        lit(vocab_size).alias("size"),
        col("entries.index").alias("indices"),
        col("entries.weight").alias("values"),
    )
    vector = from_json(
        to_json(struct(serialized.alias("v"))), StructType().add("v", VectorUDT())
    )
    return (
        lookup_join(term_counts, vocab, ["term"])
        .groupBy("video_id")
        .agg(entries.alias("entries"))
        .select("video_id", vector["v"].alias("features"))
    )


def fit(vectors: DataFrame, topics: int = NUM_TOPICS) -> PipelineModel:
    """Fit LDA with variational Bayes. Each iteration samples a batch the size of the corpus."""
    lda = LDA(k=topics, maxIter=PASSES, subsamplingRate=1.0, learningOffset=1.0, seed=0)
    repartitioned = vectors.repartition(
        shuffle_partitions(vectors.sparkSession), "video_id"
    )
    return Pipeline(stages=[lda]).fit(repartitioned.sortWithinPartitions("video_id"))


def describe_topics(model: PipelineModel, vocab: DataFrame) -> DataFrame:
    """Return each `topic` with its most probable terms as `top_terms`."""
    topic_terms = model.stages[0].describeTopics(NUM_TOP_TERMS)
    ranked_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return (
        topic_terms.select("topic", posexplode("termIndices").alias("place", "index"))
        .join(vocab, "index")
        .groupBy("topic")
        .agg(array_join(ranked_terms, " ").alias("top_terms"))
    )


def infer_topic_distributions(
    model: PipelineModel, vectors: DataFrame, videos: DataFrame
) -> DataFrame:
    """Infer each video's `share` of every `topic`, using the prior where `has_terms` is false."""
    prior = model.stages[0].estimatedDocConcentration().toArray()
    inferred = model.transform(vectors).select(
        "video_id", vector_to_array(col("topicDistribution")).alias("shares")
    )
    distribution = coalesce("shares", lit((prior / prior.sum()).tolist()))
    return videos.join(inferred, "video_id", "left").select(
        "video_id",
        posexplode(distribution).alias("topic", "share"),
        isnotnull("shares").alias("has_terms"),
    )
