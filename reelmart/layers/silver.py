"""Silver layer: join, classify and score the bronze tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct

from reelmart.functions import text
from reelmart.functions.dates import days_between, time_literal
from reelmart.functions.metrics import engagement_score
from reelmart.functions.sentiment import DEFAULT_LEXICON, Lexicon, sentiment
from reelmart.functions.videos import duration_bucket, video_type
from reelmart.layers.bronze import with_comment_times

STATS_COLUMNS = (
    "video_title",
    "video_desc",
    "video_published_at",
    "view_count",
    "like_count",
    "comment_count",
    "duration_seconds",
)
# Silver video columns that depend only on the video, not on the playlist entry.
VIDEO_FACT_COLUMNS = (*STATS_COLUMNS, "video_age_days", "video_type", "duration_bucket")


def silver_playlists(playlists: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the channel title to each playlist, or null if the channel is unknown."""
    titles = channels.select("channel_id", col("title").alias("channel_title"))
    return playlists.join(titles, "channel_id", "left").select(
        *playlists.columns, "channel_title"
    )


def with_channel(items: DataFrame, playlists: DataFrame) -> DataFrame:
    """Add `channel_id` to six-column playlist items. Duplicate playlists yield duplicate items."""
    return items.join(
        playlists.select("playlist_id", "channel_id"), "playlist_id", "left"
    )


def silver_videos(
    items: DataFrame, playlists: DataFrame, stats: DataFrame, as_of: datetime
) -> DataFrame:
    """Enrich each six-column playlist item with its channel and video facts."""
    wide_items = with_channel(items, playlists).withColumn(
        "video_thumbnail_url_in_playlist", lit(None).cast("string")
    )
    return build_silver_videos_wide(wide_items, stats, as_of)


def build_silver_videos_wide(
    items: DataFrame, stats: DataFrame, as_of: datetime
) -> DataFrame:
    """Enrich each ten-column playlist item with its video facts.

    Titles and publish times come from `stats`, since the values on the item may be stale.
    """
    return (
        items.drop("video_published_at")
        .join(stats, "video_id", "left")
        .select(
            "playlist_item_id",
            "playlist_id",
            "channel_id",
            "video_id",
            *_video_fact_columns(as_of),
            col("added_to_playlist_at").alias("video_added_to_playlist_at"),
            col("position_in_playlist").alias("video_position_in_playlist"),
            col("video_thumbnail_url_in_playlist").alias("video_thumbnail_url"),
        )
    )


def deduplicate_videos(videos: DataFrame) -> DataFrame:
    """Deduplicate silver videos by `video_id`, counting playlist entries as `listings`."""
    return (
        videos.groupBy("video_id")
        .agg(
            F.max(struct(*VIDEO_FACT_COLUMNS)).alias("facts"),
            count("*").alias("listings"),
        )
        .select("video_id", "facts.*", "listings")
    )


def build_listed_videos(
    items: DataFrame, stats: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the `deduplicate_videos` output from bronze, aggregating items before the join."""
    listing_counts = items.groupBy("video_id").agg(count("*").alias("listings"))
    return listing_counts.join(stats, "video_id", "left").select(
        "video_id", *_video_fact_columns(as_of), "listings"
    )


def channel_videos(playlists: DataFrame, items: DataFrame) -> DataFrame:
    """Return the distinct (channel, video) pairs from each channel's playlists."""
    playlist_channels = playlists.select("playlist_id", "channel_id").distinct()
    return (
        items.join(playlist_channels, "playlist_id")
        .select("channel_id", "video_id")
        .distinct()
    )


def filter_valid_comments(comments: DataFrame) -> DataFrame:
    """Keep only comments that contain text."""
    return comments.filter(text.has_text("comment_text"))


def silver_comments(
    comments: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Normalize and score the bronze comments that contain text. No shuffle is needed.

    Sentiment and counts are computed on the raw text, before whitespace normalization.
    """
    enriched = with_comment_times(filter_valid_comments(comments)).select(
        "comment_id",
        "video_id",
        "author_name",
        "author_channel_id",
        text.normalize_whitespace("comment_text").alias("comment_text"),
        sentiment("comment_text", lexicon).alias("sentiment"),
        "like_count",
        "published_at",
        "updated_at",
        "reply_count",
        text.mention_count("comment_text").alias("mention_count"),
        text.text_length("comment_text").alias("comment_length"),
        text.emoji_count("comment_text").alias("emoji_count"),
        text.number_count("comment_text").alias("number_count"),
    )
    score = engagement_score(
        "like_count", "reply_count", "mention_count", "comment_length"
    )
    return enriched.withColumn("engagement_score", score)


def filter_known_author(comments: DataFrame) -> DataFrame:
    """Keep only comments whose author has a stable ID."""
    return comments.filter(col("author_channel_id") != "")


def filter_known_publish_time(comments: DataFrame) -> DataFrame:
    """Keep only comments with a non-null publish time."""
    # The explode blocks predicate pushdown. If the filter were pushed below the type conversion,
    # each timestamp would be parsed again.
    exploded = comments.withColumn("published_at", explode(array("published_at")))
    return exploded.filter(col("published_at").isNotNull())


def _video_fact_columns(as_of: datetime) -> list[Column | str]:
    return [
        *STATS_COLUMNS,
        days_between("video_published_at", time_literal(as_of)).alias("video_age_days"),
        video_type("live_scheduled_start", "duration_seconds").alias("video_type"),
        duration_bucket("duration_seconds").alias("duration_bucket"),
    ]
