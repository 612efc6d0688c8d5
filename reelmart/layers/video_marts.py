"""Gold layer: the six channel, playlist and video marts.

A `videos` argument has one row per video, as returned by `silver.deduplicate_videos` and
`silver.build_listed_videos`. An `entries` argument is the silver video table, with one row per
playlist entry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    count_distinct,
    desc,
    hour,
    isnull,
    struct,
)

from reelmart.functions.dates import date_of, weekday_from_sunday
from reelmart.functions.metrics import safe_divide
from reelmart.functions.videos import bucket_sort_key
from reelmart.operators.joins import lookup_join
from reelmart.operators.ranking import rank_by_each, with_sort_position

COUNTER_COLUMNS = ("view_count", "like_count", "comment_count")


def mean_rate_aggs() -> list[Column]:
    """Return aggregate expressions for the unweighted means of per-video like and comment rates."""
    return [
        avg(safe_divide("like_count", "view_count")).alias("avg_like_per_view"),
        avg(safe_divide("comment_count", "view_count")).alias("avg_comment_per_view"),
    ]


def video_mean_aggs() -> list[Column]:
    """Return aggregate expressions for mean video duration, like rate and comment rate."""
    return [avg("duration_seconds").alias("avg_video_length_sec"), *mean_rate_aggs()]


def build_channel_overview(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Combine each channel's totals with global video means computed across all channels."""
    global_means = videos.select(struct(*video_mean_aggs())).scalar()
    channel_stats = _prefix_channel_columns(channels)
    return channel_stats.withColumn("means", global_means).select(
        *channel_stats.columns, "means.*"
    )


def build_channel_overview_own_videos(
    channels: DataFrame, entries: DataFrame
) -> DataFrame:
    """Build the channel overview with per-channel video means, for multi-channel datasets."""
    channel_means = (
        entries.select("channel_id", "video_id", "duration_seconds", *COUNTER_COLUMNS)
        .distinct()
        .groupBy("channel_id")
        .agg(*video_mean_aggs())
    )
    return _prefix_channel_columns(channels).join(channel_means, "channel_id", "left")


def build_video_rankings(
    videos: DataFrame, fill_counts: bool = True, nulls_first: bool = True
) -> DataFrame:
    """Rank all titled videos by views, like rate, comment rate and recency.

    `fill_counts` replaces null counts with 0 without affecting rates or ranks. With
    `nulls_first`, nulls rank above all other values.
    """
    videos_with_rates = videos.filter(col("video_title").isNotNull()).withColumns(
        {
            "like_per_view": safe_divide("like_count", "view_count"),
            "comment_per_view": safe_divide("comment_count", "view_count"),
        }
    )
    rank_measures = {
        "rn_by_views": "view_count",
        "rn_by_like_rate": "like_per_view",
        "rn_by_comment_rate": "comment_per_view",
        "rn_newest": "video_published_at",
    }
    ranked = rank_by_each(
        videos_with_rates, "video_id", rank_measures, nulls_first
    ).select(
        "video_id",
        "video_title",
        "video_desc",
        date_of("video_published_at").alias("published_date"),
        "duration_seconds",
        *COUNTER_COLUMNS,
        "like_per_view",
        "comment_per_view",
        *rank_measures,
    )
    return ranked.fillna(0, COUNTER_COLUMNS) if fill_counts else ranked


def content_mix(videos: DataFrame) -> DataFrame:
    """Compute video count, total views and mean rates per video type, most common type first."""
    type_stats = videos.groupBy("video_type").agg(
        count("*").alias("videos_count"),
        F.sum("view_count").alias("total_views"),
        *mean_rate_aggs(),
    )
    return with_sort_position(type_stats, desc("videos_count"), "video_type")


def build_duration_distribution(videos: DataFrame) -> DataFrame:
    """Compute video count and mean duration per duration bucket, shortest first."""
    bucket_stats = videos.groupBy("duration_bucket").agg(
        count("*").alias("videos_count"),
        avg("duration_seconds").alias("avg_duration_sec"),
    )
    return with_sort_position(bucket_stats, bucket_sort_key("duration_bucket"))


def upload_heatmap(videos: DataFrame) -> DataFrame:
    """Count videos by publish weekday (0 is Sunday) and hour, in UTC."""
    return (
        videos.filter(col("video_published_at").isNotNull())
        .groupBy(
            weekday_from_sunday("video_published_at").alias("published_dow"),
            hour("video_published_at").alias("published_hour"),
        )
        .agg(count("*").alias("videos_count"))
    )


def aggregate_playlist_contents(
    entries: DataFrame, nulls_first: bool = True
) -> DataFrame:
    """Compute each playlist's distinct video count and most viewed video in one aggregation.

    With `nulls_first`, a video with a null view count, such as a private video, ranks first.
    """
    views = col("view_count")
    # The minimum struct is the top video. Bitwise NOT reverses the sort order and cannot overflow.
    sort_key = struct(
        views.isNotNull() if nulls_first else views.isNull(),
        bitwise_not(views),
        isnull("video_id"),
        "video_id",
        "video_title",
        "view_count",
    )
    return (
        entries.filter(col("playlist_id").isNotNull())
        .groupBy("playlist_id")
        .agg(
            count_distinct("video_id").alias("items_detected"),
            F.min(sort_key).alias("top"),
        )
        .select(
            "playlist_id",
            "items_detected",
            col("top.video_id").alias("top_video_id"),
            col("top.video_title").alias("top_video_title"),
            col("top.view_count").alias("top_video_views"),
        )
    )


def build_playlist_performance(
    playlists: DataFrame, entries: DataFrame, nulls_first: bool = True
) -> DataFrame:
    """Return each silver playlist's declared and detected item counts and its top video.

    The detected count and top video columns are null for empty playlists.
    """
    contents = aggregate_playlist_contents(entries, nulls_first)
    return lookup_join(playlists, contents, ["playlist_id"], "left").select(
        "playlist_id",
        "playlist_title",
        col("item_count").alias("item_count_declared"),
        "items_detected",
        "channel_id",
        "channel_title",
        "playlist_thumbnail_url",
        "top_video_id",
        "top_video_title",
        "top_video_views",
    )


def _prefix_channel_columns(channels: DataFrame) -> DataFrame:
    columns = ("title", "custom_url", "published_at", "view_count", "video_count")
    return channels.withColumnsRenamed({name: f"channel_{name}" for name in columns})
