"""Request planning and sampling limits for a crawl."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    sort_array,
    zeroifnull,
)

from reelmart.operators.ranking import number_rows, top_per_group

# Comment sampling limits per crawl.
VIDEOS_PER_CHANNEL = 20
COMMENTS_PER_VIDEO = 100
# Maximum number of video IDs the API accepts per request.
IDS_PER_REQUEST = 50


def get_videos_to_fetch(playlist_items: DataFrame, stats: DataFrame) -> DataFrame:
    """Return each distinct playlist video with its playlist count and a `has_stats` flag."""
    playlist_counts = playlist_items.groupBy("video_id").agg(
        count_distinct("playlist_id").alias("n_playlists")
    )
    videos_with_stats = stats.select("video_id", lit(True).alias("has_stats"))
    return playlist_counts.join(videos_with_stats, "video_id", "left").fillna(
        {"has_stats": False}
    )


def batch_video_requests(
    playlist_items: DataFrame, batch_size: int = IDS_PER_REQUEST
) -> DataFrame:
    """Batch sorted, distinct video IDs into comma-separated requests of up to `batch_size` IDs."""
    numbered = number_rows(
        playlist_items.select("video_id").distinct(), ["video_id"], "place"
    )
    return numbered.groupBy(ceil(col("place") / batch_size).alias("request_no")).agg(
        array_join(sort_array(collect_list("video_id")), ",").alias("request_id"),
        count("*").alias("n_videos"),
    )


def select_top_by_views(
    videos: DataFrame, limit: int = VIDEOS_PER_CHANNEL
) -> DataFrame:
    """Return each channel's most viewed videos. Expects one row per channel and video."""
    order_by = [desc("view_count"), "video_id"]
    ranked = top_per_group(videos, ["channel_id"], order_by, limit, "view_rank")
    return ranked.select("channel_id", "view_rank", "video_id", "view_count")


def top_viewed_videos(
    channel_videos: DataFrame, stats: DataFrame, limit: int = VIDEOS_PER_CHANNEL
) -> DataFrame:
    """Return each channel's most viewed public videos, treating null view counts as 0."""
    views = stats.select("video_id", zeroifnull("view_count").alias("view_count"))
    return select_top_by_views(channel_videos.join(views, "video_id"), limit)


def sample_comments(
    videos: DataFrame,
    comments: DataFrame,
    videos_per_channel: int = VIDEOS_PER_CHANNEL,
    comments_per_video: int = COMMENTS_PER_VIDEO,
) -> DataFrame:
    """Select the most relevant comments on each crawled channel's top videos from flattened pages.

    The API sorts comments by relevance, so they are ranked by page and item number.
    """
    crawled_videos = videos.groupBy(
        col("crawled_channel_id").alias("channel_id"), "video_id"
    ).agg(F.max("view_count").alias("view_count"))
    top_video_ids = (
        select_top_by_views(crawled_videos, videos_per_channel)
        .select("video_id")
        .distinct()
    )
    top_comments = top_per_group(
        comments,
        ["video_id"],
        ["page_no", "item_no"],
        comments_per_video,
        "comment_rank",
    )
    return top_comments.join(top_video_ids, "video_id").select(top_comments.columns)
