"""Channel-level video metrics. A video counts once for each channel that lists it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, unix_date, when, zeroifnull

from reelmart.analytics.comments import COMMENT_COUNTS, count_comments
from reelmart.functions.dates import date_of, month_of
from reelmart.functions.metrics import safe_divide
from reelmart.functions.videos import video_type
from reelmart.layers.silver import filter_known_publish_time
from reelmart.layers.video_marts import video_mean_aggs
from reelmart.operators.joins import BLOCK_ROWS, join_in_blocks, lookup_join
from reelmart.operators.lineage import materialize
from reelmart.operators.ranking import (
    RANKING,
    value_for_ranking,
    running_totals,
    stack_rankings,
)

TREND_DAYS = 7


def build_channel_scorecard(
    channels: DataFrame,
    channel_videos: DataFrame,
    stats: DataFrame,
    comments: DataFrame,
) -> DataFrame:
    """Aggregate video count, views, mean duration and rates, and comment sentiment per channel."""
    video_metrics = stats.join(count_comments(comments, "video_id"), "video_id", "full")
    channel_metrics = (
        lookup_join(channel_videos, video_metrics, ["video_id"], "left")
        .groupBy("channel_id")
        .agg(
            count("*").alias("n_videos"),
            F.sum("view_count").alias("total_views"),
            *video_mean_aggs(),
            *[F.sum(name).alias(name) for name in COMMENT_COUNTS],
        )
    )
    titles = channels.select("channel_id", col("title").alias("channel_title"))
    return titles.join(channel_metrics, "channel_id", "left").fillna(
        0, ["n_videos", *COMMENT_COUNTS]
    )


def rank_channel_videos(channel_videos: DataFrame, stats: DataFrame) -> DataFrame:
    """Rank titled videos within each channel, nulls last, and add their cumulative view share."""
    titled_videos = stats.filter(col("video_title").isNotNull()).withColumn(
        "like_rate", safe_divide("like_count", "view_count")
    )
    video_cols = ["channel_id", "video_id", "view_count"]
    rank_metrics = {
        "rn_by_views": "view_count",
        "rn_by_like_rate": "like_rate",
        "rn_newest": "video_published_at",
    }
    stacked, sort_keys = stack_rankings(
        channel_videos.join(titled_videos, "video_id"),
        video_cols,
        list(rank_metrics.values()),
        nulls_first=False,
    )
    sum_cols = {"videos": lit(1), "views": zeroifnull("view_count")}
    totals = running_totals(
        stacked.withColumns(sum_cols),
        ["channel_id", RANKING],
        [*sort_keys, "video_id"],
        list(sum_cols),
    )
    return (
        totals.withColumn("share", safe_divide("views_so_far", "views_in_all"))
        .groupBy(*video_cols)
        .agg(
            *[
                value_for_ranking(index, "videos_so_far").alias(name)
                for index, name in enumerate(rank_metrics)
            ],
            value_for_ranking(0, "share").alias("cumulative_view_share"),
        )
    )


def build_content_rollup(channel_videos: DataFrame, stats: DataFrame) -> DataFrame:
    """Roll up video count, views and likes by channel, publish month and video type.

    Includes subtotals and a grand total. The grand total counts each video once, even if several
    channels list it, so it can differ from the sum of the channel subtotals.
    """
    measures = [
        count("*").alias("videos_count"),
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
    ]
    dimensions = ["channel_id", "publish_month", "video_type"]
    grain = (
        when(grouping("publish_month") == 1, "channel")
        .when(grouping("video_type") == 1, "month")
        .otherwise("type")
    )
    by_channel = (
        channel_videos.join(stats, "video_id", "left")
        .withColumn("publish_month", month_of("video_published_at"))
        .withColumn(
            "video_type", video_type("live_scheduled_start", "duration_seconds")
        )
        .groupingSets([dimensions, dimensions[:2], dimensions[:1]], *dimensions)
        .agg(grain.alias("grain"), *measures)
    )
    grand_total = (
        channel_videos.select("video_id")
        .distinct()
        .join(stats, "video_id", "left")
        .groupBy(lit("all").alias("grain"))
        .agg(*measures)
    )
    return by_channel.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *dimensions, "videos_count", "total_views", "total_likes"
    )


def compute_channel_sentiment_trend(
    channel_videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Compute daily comment counts and rolling 7-calendar-day net sentiment per channel."""
    dated_comments = filter_known_publish_time(comments).withColumn(
        "comment_date", date_of("published_at")
    )
    skewed_videos = materialize(
        channel_videos.groupBy("video_id").count().filter(col("count") > BLOCK_ROWS)
    )
    daily_video_counts, listings = (
        df.join(skewed_videos, "video_id", "left")
        for df in (
            count_comments(dated_comments, "video_id", "comment_date"),
            channel_videos,
        )
    )
    daily_channel_counts = (
        join_in_blocks(daily_video_counts, listings, "video_id", "count")
        .groupBy("channel_id", "comment_date")
        .agg(*[F.sum(name).alias(name) for name in COMMENT_COUNTS])
    )
    rolling_window = (
        Window.partitionBy("channel_id")
        .orderBy(unix_date("comment_date"))
        .rangeBetween(1 - TREND_DAYS, 0)
    )
    volume = F.sum("n_comments").over(rolling_window)
    net_positive = F.sum(col("positive_comments") - col("negative_comments")).over(
        rolling_window
    )
    return daily_channel_counts.withColumns(
        {"comments_7d": volume, "net_sentiment_7d": net_positive / volume}
    )
