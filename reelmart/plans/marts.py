"""Jobs that rebuild a mart from the raw tables, overwrite it and return the stored table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmart.defaults import LOAD_TIME
from reelmart.layers import comment_marts, silver, video_marts
from reelmart.plans.dataset import Dataset
from reelmart.plans.layers import unique_videos
from reelmart.sources.tables import Store


def channel_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each channel's totals with the mean duration and engagement rates of all videos."""
    dataset = Dataset(spark, data_dir)
    mart = video_marts.build_channel_overview(dataset.channels, dataset.videos)
    return Store(spark, output).publish("channel_overview", mart)


def channel_overview_own_videos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each channel's totals with its own videos' mean duration and engagement rates."""
    dataset = Dataset(spark, data_dir)
    mart = video_marts.build_channel_overview_own_videos(
        dataset.channels, dataset.entries
    )
    return Store(spark, output).publish("channel_overview_own_videos", mart)


def video_rankings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    nulls_first: bool = True,
) -> DataFrame:
    """Publish each listed video's global rank by views, like rate, comment rate and recency."""
    mart = video_marts.build_video_rankings(
        Dataset(spark, data_dir).videos, nulls_first=nulls_first
    )
    return Store(spark, output).publish("video_rankings", mart)


def video_rankings_wide(
    spark: SparkSession, data_dir: str, nulls_first: bool = True
) -> DataFrame:
    """Rank videos from the ten-column playlist items, preserving null counts. Writes no table."""
    dataset = Dataset(spark, data_dir)
    videos = silver.build_listed_videos(
        dataset.raw("playlist_items_wide"), dataset.stats, dataset.run_time
    )
    return video_marts.build_video_rankings(
        videos, fill_counts=False, nulls_first=nulls_first
    )


def content_mix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish video counts, views and engagement by type: live, short, normal and private."""
    mart = video_marts.content_mix(Dataset(spark, data_dir).videos)
    return Store(spark, output).publish("content_mix", mart)


def duration_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the video count and mean duration for each of six duration buckets."""
    mart = video_marts.build_duration_distribution(Dataset(spark, data_dir).videos)
    return Store(spark, output).publish("duration_distribution", mart)


def upload_heatmap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish video counts by day of week and hour of publication."""
    mart = video_marts.upload_heatmap(Dataset(spark, data_dir).videos)
    return Store(spark, output).publish("upload_heatmap", mart)


def playlist_performance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    nulls_first: bool = True,
) -> DataFrame:
    """Publish each playlist's declared and detected item counts and its most viewed video."""
    dataset = Dataset(spark, data_dir)
    playlists = silver.silver_playlists(dataset.playlists, dataset.raw("channels"))
    entries = dataset.raw("playlist_items").join(dataset.stats, "video_id", "left")
    mart = video_marts.build_playlist_performance(playlists, entries, nulls_first)
    return Store(spark, output).publish("playlist_performance", mart)


def comment_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the percentage and summary statistics of comments for each sentiment."""
    mart = comment_marts.comment_sentiment(Dataset(spark, data_dir).comments)
    return Store(spark, output).publish("comment_sentiment", mart)


def comment_timeline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish daily comment volume, distinct commenters and videos, sentiment and engagement."""
    mart = comment_marts.comment_timeline(Dataset(spark, data_dir).comments)
    return Store(spark, output).publish("comment_timeline", mart)


def top_commented_videos(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = LOAD_TIME,
    fan_out: bool = True,
) -> DataFrame:
    """Publish all commented videos by comment count, with sentiment and comments per 100 views."""
    videos = unique_videos(spark, data_dir, run_time)
    mart = comment_marts.top_commented_videos(
        videos, Dataset(spark, data_dir).comments, fan_out
    )
    return Store(spark, output).publish("top_commented_videos", mart)


def top_commenters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish activity metrics for the top 100 authors by comment count."""
    mart = comment_marts.build_top_commenters(Dataset(spark, data_dir).comments)
    return Store(spark, output).publish("top_commenters", mart)
