"""Gold layer: the four comment marts. `comments` is always the silver comment table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    posexplode,
    when,
)

from reelmart.functions.dates import days_between, midnight_of
from reelmart.functions.metrics import percent, safe_divide
from reelmart.functions.sentiment import SENTIMENTS, sentiment_counts
from reelmart.layers.silver import filter_known_publish_time
from reelmart.operators.joins import semi_join
from reelmart.operators.lineage import materialize
from reelmart.operators.ranking import number_rows, with_sort_position

AUTHOR_KEY = ("author_name", "author_channel_id")
MEASURES = (
    "like_count",
    "reply_count",
    "comment_length",
    "emoji_count",
    "engagement_score",
)

# Row limit and minimum comment count for the commenter rankings.
TOP_AUTHORS = 100
MIN_AUTHOR_COMMENTS = 2


def compute_daily_totals(comments: DataFrame) -> DataFrame:
    """Pre-aggregate comments for the sentiment and timeline marts in a single scan.

    `published_at` is truncated to the day. Each day, including null, has at most four rows.
    """
    by_day = comments.withColumn("published_at", midnight_of("published_at"))
    return _totals(
        by_day, groups=["published_at"], distinct=["author_name", "video_id"]
    )


def comment_sentiment(
    comments: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Compute each sentiment's share and its like, reply, length, emoji and engagement statistics.

    Pass the output of `compute_daily_totals` as `totals` to avoid rescanning the comments.
    """
    totals = (
        _totals(comments)
        if totals is None
        else totals.filter(isnotnull("comment_rows"))
    )
    row_count = F.sum("comment_rows")
    summary = totals.groupBy("sentiment").agg(
        row_count.alias("comment_count"),
        percent(row_count, F.sum(row_count).over(Window.partitionBy())).alias(
            "percentage"
        ),
        _mean("like_count").alias("avg_likes"),
        F.sum("like_count_sum").alias("total_likes"),
        F.max("max_likes").alias("max_likes"),
        _mean("reply_count").alias("avg_replies"),
        F.sum("total_replies").alias("total_replies"),
        _mean("comment_length").alias("avg_length"),
        F.max("max_length").alias("max_length"),
        F.min("min_length").alias("min_length"),
        _mean("emoji_count").alias("avg_emojis"),
        _mean("engagement_score").alias("avg_engagement_score"),
        F.max("max_engagement_score").alias("max_engagement_score"),
    )
    return with_sort_position(summary, desc("comment_count"), "sentiment")


def comment_timeline(comments: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Compute daily volume, distinct commenters and videos, sentiment and engagement, newest first.

    Pass the output of `compute_daily_totals` as `totals` to avoid rescanning the comments.
    """
    totals = (
        compute_daily_totals(filter_known_publish_time(comments))
        if totals is None
        else filter_known_publish_time(totals)
    )
    daily_stats = totals.groupBy(col("published_at").alias("comment_date")).agg(
        F.sum("comment_rows").alias("daily_comments"),
        F.sum("distinct_author_name").alias("unique_commenters"),
        F.sum("distinct_video_id").alias("videos_with_comments"),
        _mean("like_count").alias("avg_likes"),
        F.sum("like_count_sum").alias("total_likes"),
        _mean("reply_count").alias("avg_replies"),
        *sentiment_counts(*SENTIMENTS, suffix="count", weight="comment_rows"),
        percent("positive_count", "daily_comments").alias("positive_rate"),
        _mean("comment_length").alias("avg_comment_length"),
        _mean("emoji_count").alias("avg_emojis"),
        _mean("engagement_score").alias("avg_engagement_score"),
    )
    return with_sort_position(daily_stats, desc("comment_date"))


def top_commented_videos(
    videos: DataFrame, comments: DataFrame, fan_out: bool = True
) -> DataFrame:
    """Rank all listed videos that have comments by descending comment count.

    `videos` has one row per video. With `fan_out`, reply and sentiment counts are multiplied by
    the video's number of playlist entries (`listings`); otherwise each comment row counts once.
    In both cases comments are aggregated before the join, so their rows are never duplicated.
    """
    per_video = comments.groupBy("video_id").agg(
        count("*").alias("comment_rows"),
        count_distinct("comment_id").alias("total_comments"),
        avg("like_count").alias("avg_comment_likes"),
        F.sum("reply_count").alias("total_replies"),
        avg("comment_length").alias("avg_comment_length"),
        avg("engagement_score").alias("avg_engagement_score"),
        *sentiment_counts(*SENTIMENTS, suffix="rows"),
    )
    weight = col("listings") if fan_out else lit(1)
    commented_videos = videos.join(
        per_video.filter(col("total_comments") > 0), "video_id"
    ).select(
        "video_id",
        "video_title",
        "video_published_at",
        "total_comments",
        "avg_comment_likes",
        (col("total_replies") * weight).alias("total_replies"),
        "avg_comment_length",
        "avg_engagement_score",
        (col("positive_rows") * weight).alias("positive_comments"),
        (col("negative_rows") * weight).alias("negative_comments"),
        (col("neutral_rows") * weight).alias("neutral_comments"),
        percent("positive_rows", "comment_rows").alias("positive_rate"),
        percent("negative_rows", "comment_rows").alias("negative_rate"),
        percent("total_comments", "view_count", places=4).alias("comment_rate"),
        "view_count",
        col("like_count").alias("video_likes"),
        col("comment_count").alias("api_comment_count"),
        col("video_age_days").alias("days_since_published"),
    )
    # Materialize first, or the sort's range-partition sampling would recompute the aggregation.
    materialized = materialize(commented_videos)
    counts = materialized.select("video_id", "total_comments")
    ranks = number_rows(counts, [desc("total_comments"), "video_id"], "sort_position")
    return materialized.join(ranks.drop("total_comments"), "video_id")


def author_sort_keys() -> list[Column]:
    """Return the commenter ranking sort keys: most comments first, then by author, nulls last."""
    return [desc("total_comments"), *map(asc_nulls_last, AUTHOR_KEY)]


def build_top_commenters(
    comments: DataFrame,
    min_comments: int = MIN_AUTHOR_COMMENTS,
    limit: int = TOP_AUTHORS,
) -> DataFrame:
    """Build activity profiles for the authors with the most distinct comments.

    The top `limit` authors are selected using only key columns, so the full aggregation runs on
    just their comments.
    """
    total_comments = count_distinct("comment_id").alias("total_comments")
    top_authors = (
        comments.groupBy(*AUTHOR_KEY)
        .agg(total_comments)
        .filter(col("total_comments") >= min_comments)
        .orderBy(*author_sort_keys())
        .limit(limit)
    )
    first_at = F.min("published_at")
    last_at = F.max("published_at")
    profiles = (
        semi_join(comments, broadcast(top_authors), AUTHOR_KEY)
        .groupBy(*AUTHOR_KEY)
        .agg(
            total_comments,
            count_distinct("video_id").alias("videos_commented"),
            F.sum("like_count").alias("total_likes_received"),
            avg("like_count").alias("avg_likes_per_comment"),
            F.sum("reply_count").alias("total_replies_received"),
            avg("comment_length").alias("avg_comment_length"),
            F.sum("emoji_count").alias("total_emojis_used"),
            F.sum("mention_count").alias("total_mentions"),
            *sentiment_counts(*SENTIMENTS),
            first_at.alias("first_comment_at"),
            last_at.alias("last_comment_at"),
            days_between(first_at, last_at).alias("active_days"),
            avg("engagement_score").alias("avg_engagement_score"),
        )
    )
    return with_sort_position(profiles, *author_sort_keys())


def _totals(
    comments: DataFrame, groups: Sequence[str] = (), distinct: Sequence[str] = ()
) -> DataFrame:
    """Compute partial aggregates (sum, min, max) per group and sentiment for later rollup.

    Distinct counts are not additive across sentiments, so each group has them in a separate row.
    As in Spark's plan for multiple distinct counts, each comment is expanded into one extra row
    per `distinct` column.
    """
    agg_specs = {
        "comment_rows": (F.sum, lit(1)),
        **{f"{name}_rows": (F.sum, isnotnull(name).cast("int")) for name in MEASURES},
        "like_count_sum": (F.sum, col("like_count")),
        # Sum as double: the timeline only needs the mean reply count, which must not overflow.
        "reply_count_sum": (F.sum, col("reply_count").cast("double")),
        "comment_length_sum": (F.sum, col("comment_length")),
        "emoji_count_sum": (F.sum, col("emoji_count")),
        "engagement_score_sum": (F.sum, col("engagement_score")),
        "total_replies": (F.sum, col("reply_count")),
        "max_likes": (F.max, col("like_count")),
        "max_length": (F.max, col("comment_length")),
        "min_length": (F.min, col("comment_length")),
        "max_engagement_score": (F.max, col("engagement_score")),
    }
    agg_exprs = [
        agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()
    ]

    def mask_by_copy(copy_index: int, column: Column) -> Column:
        return when(col("copy") == copy_index, column)

    value = col("value")
    distinct_counts = [
        count(mask_by_copy(copy_index, value)).alias(f"distinct_{name}")
        for copy_index, name in enumerate(distinct, start=1)
    ]
    expand_expr = posexplode(array("sentiment", *distinct)).alias("copy", "value")
    return (
        comments.select(*groups, *MEASURES, expand_expr)
        .withColumns(
            {name: mask_by_copy(0, expr) for name, (_, expr) in agg_specs.items()}
        )
        .groupBy(*groups, "copy", "value")
        .agg(*agg_exprs)
        .groupBy(*groups, mask_by_copy(0, value).alias("sentiment"))
        .agg(*agg_exprs, *distinct_counts)
    )


def _mean(measure: str) -> Column:
    return safe_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_rows"))
