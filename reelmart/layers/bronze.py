"""Bronze: rename and cast raw columns, keeping all rows. Invalid times and counts become null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reelmart.functions.parsing import duration_seconds, read_count, read_time


def _parse_timestamps(*names: str) -> list[Column]:
    return [read_time(name).alias(name) for name in names]


def _parse_counts(*names: str) -> list[Column]:
    return [read_count(name).alias(name) for name in names]


def bronze_channels(raw: DataFrame) -> DataFrame:
    """Build bronze channels with their creation time and platform-reported totals."""
    return raw.select(
        "channel_id",
        "title",
        col("customurl").alias("custom_url"),
        read_time("publishedat").alias("published_at"),
        "country",
        read_count("subscribercount").alias("subscriber_count"),
        read_count("viewcount").alias("view_count"),
        read_count("videocount").alias("video_count"),
        col("thumbnail_high").alias("channel_thumbnail_url"),
    )


def bronze_playlists(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Build bronze playlists with their channel and reported item count, plus `extra_columns`."""
    return raw.select(
        "playlist_id",
        "playlist_title",
        "playlist_desc",
        *_parse_timestamps("published_at"),
        "channel_id",
        col("thumb_high").alias("playlist_thumbnail_url"),
        *_parse_counts("item_count"),
        *extra_columns,
    )


def bronze_playlist_items(raw: DataFrame) -> DataFrame:
    """Build bronze playlist items from the six-column schema produced by a crawl."""
    return raw.select(
        col("id").alias("playlist_item_id"),
        "playlist_id",
        "video_id",
        read_time("videopublishedat").alias("video_published_at"),
        read_count("position").alias("position_in_playlist"),
        read_time("publishedat").alias("added_to_playlist_at"),
    )


def build_bronze_playlist_items_wide(raw: DataFrame) -> DataFrame:
    """Build bronze playlist items from the ten-column schema, including channel and thumbnail."""
    return raw.select(
        col("playlistitem_id").alias("playlist_item_id"),
        "playlist_id",
        "video_id",
        col("video_title").alias("video_title_in_playlist"),
        col("video_desc").alias("video_desc_in_playlist"),
        *_parse_timestamps("added_to_playlist_at", "video_published_at"),
        *_parse_counts("position_in_playlist"),
        col("snippet__thumbnails__maxres__url").alias(
            "video_thumbnail_url_in_playlist"
        ),
        "channel_id",
    )


def bronze_video_stats(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Build bronze video statistics with the duration in seconds, plus `extra_columns`."""
    return raw.select(
        "video_id",
        "video_title",
        "video_desc",
        *_parse_timestamps("video_published_at"),
        "duration_iso8601",
        *_parse_counts("view_count", "like_count", "comment_count"),
        duration_seconds("duration_iso8601").alias("duration_seconds"),
        *_parse_timestamps(
            "live_actual_start", "live_actual_end", "live_scheduled_start"
        ),
        *extra_columns,
    )


def bronze_comments(raw: DataFrame) -> DataFrame:
    """Build bronze comments with parsed like and reply counts. Timestamps are parsed in silver."""
    return raw.withColumns(
        {name: read_count(name) for name in ("like_count", "reply_count")}
    )


def with_comment_times(comments: DataFrame) -> DataFrame:
    """Parse the `published_at` and `updated_at` timestamps of bronze comments."""
    return comments.withColumns(
        {name: read_time(name) for name in ("published_at", "updated_at")}
    )
