"""Sentiment, coverage and response-time reports on the collected comments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    size,
    when,
)

from reelmart.functions.dates import midnight_of, seconds_between
from reelmart.functions.sentiment import (
    DEFAULT_LEXICON,
    NEGATIVE,
    POSITIVE,
    Lexicon,
    sentiment_counts,
)
from reelmart.functions.text import has_text
from reelmart.layers.silver import filter_known_publish_time, filter_valid_comments
from reelmart.operators.joins import lookup_join
from reelmart.operators.lineage import materialize
from reelmart.operators.ranking import running_totals

COMMENT_COUNTS = ("n_comments", "positive_comments", "negative_comments")
DELAY_PERCENTILES = {"median_delay_sec": 50, "p90_delay_sec": 90}
DELAY_LIMITS = {"within_hour": 3600, "within_day": 86_400, "within_week": 604_800}


def count_comments(comments: DataFrame, *group_keys: str) -> DataFrame:
    """Count total, positive and negative comment rows per group."""
    return comments.groupBy(*group_keys).agg(
        count("*").alias("n_comments"), *sentiment_counts(POSITIVE, NEGATIVE)
    )


def count_sentiment_term_hits(
    raw_comments: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Count comments per lexicon term: in total, as the only match, and with mixed polarity."""
    lowercase_text = lower("comment_text")
    hits = array(*[when(lowercase_text.contains(term), term) for term in lexicon.terms])
    matched_terms = array_compact("hits")
    positive, negative = (
        lit(list(terms)).cast("array<string>")
        for terms in (lexicon.positive, lexicon.negative)
    )
    has_conflict = arrays_overlap(matched_terms, positive) & arrays_overlap(
        matched_terms, negative
    )
    combination_counts = (
        filter_valid_comments(raw_comments).groupBy(hits.alias("hits")).count()
    )
    # Add a zero-count row containing every term so unmatched terms still appear in the output.
    zero_count_row = raw_comments.sparkSession.range(1).select(
        concat(positive, negative), lit(0)
    )

    def count_comments_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    polarity = when(array_contains(positive, col("term")), POSITIVE).otherwise(NEGATIVE)
    return (
        combination_counts.union(zero_count_row)
        .withColumn("term", explode(matched_terms))
        .groupBy("term", polarity.alias("polarity"))
        .agg(
            F.sum("count").alias("n_comments"),
            count_comments_where(size(matched_terms) == 1).alias("n_alone"),
            count_comments_where(has_conflict).alias("n_conflicting"),
        )
    )


def compute_comment_coverage(stats: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Compare each video's reported comment count with the distinct comments collected."""
    collected = (
        raw_comments.groupBy("video_id", "comment_id")
        .agg(bool_or(has_text("comment_text")).alias("usable"))
        .groupBy("video_id")
        .agg(
            count("*").alias("collected_comments"),
            count_if("usable").alias("usable_comments"),
        )
    )
    reported = stats.select(
        "video_id",
        lit(True).alias("has_stats"),
        col("comment_count").alias("reported_comments"),
    )
    expected = col("reported_comments")
    return (
        reported.join(collected, "video_id", "full")
        .fillna({"has_stats": False, "collected_comments": 0, "usable_comments": 0})
        .withColumn(
            "coverage", when(expected > 0, col("collected_comments") / expected)
        )
    )


def compute_comment_response_curve(stats: DataFrame, comments: DataFrame) -> DataFrame:
    """Summarize publish-to-comment delays per video, including exact percentiles."""
    delay, row_count = col("delay"), col("rows")
    delay_counts = (
        lookup_join(
            comments, stats.select("video_id", "video_published_at"), ["video_id"]
        )
        .withColumn("delay", seconds_between("video_published_at", "published_at"))
        .groupBy("video_id", "delay")
        .agg(count(delay).alias("rows"))
        .filter(row_count > 0)
    )
    percentiles = [
        F.min(when(100 * col("rows_so_far") >= pct * col("rows_in_all"), delay)).alias(
            name
        )
        for name, pct in DELAY_PERCENTILES.items()
    ]
    within_limit_counts = [
        F.sum(when(delay < limit, row_count).otherwise(0)).alias(name)
        for name, limit in DELAY_LIMITS.items()
    ]
    return (
        running_totals(delay_counts, ["video_id"], ["delay"], ["rows"])
        .groupBy("video_id")
        .agg(
            F.sum(row_count).alias("n_comments"),
            F.min(delay).alias("first_delay_sec"),
            *percentiles,
            *within_limit_counts,
        )
    )


def count_comments_by_video_version(
    versions: DataFrame, comments: DataFrame
) -> DataFrame:
    """Count comments by sentiment within the validity interval of each video snapshot version.

    Comments are pre-aggregated by video and time slot. Slots are days split at each load time, so
    no version starts mid-slot. The counts are then unioned with the version starts, and
    `valid_from` is forward-filled. This as-of join keeps the work linear in both inputs.
    """
    versions = materialize(
        versions.select(
            "video_id", "valid_from", "valid_to", "video_title", "view_count"
        )
    )
    daily_loads = versions.groupBy(midnight_of("valid_from").alias("day")).agg(
        collect_set("valid_from").alias("loads")
    )
    last_load = array_max(
        F.filter("loads", lambda load_time: load_time <= col("published_at"))
    )
    slotted_comments = (
        filter_known_publish_time(comments)
        .withColumn("day", midnight_of("published_at"))
        .join(materialize(daily_loads), "day", "left")
        .withColumn("slot", coalesce(last_load, "day"))
    )
    version_starts = versions.select(
        "video_id", "valid_from", col("valid_from").alias("slot")
    )
    slot_window = Window.partitionBy("video_id").orderBy("slot")
    counts_by_version = (
        count_comments(slotted_comments, "video_id", "slot")
        .unionByName(version_starts, allowMissingColumns=True)
        .withColumn("valid_from", F.max("valid_from").over(slot_window))
        .groupBy("video_id", "valid_from")
        .agg(*[F.sum(name).alias(name) for name in COMMENT_COUNTS])
    )
    return versions.join(counts_by_version, ["video_id", "valid_from"], "left").fillna(
        0, COMMENT_COUNTS
    )
