"""Streaming jobs that process all available input and return the resulting table.

When rerun with the same output, each job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.dataset import Dataset
from reelmart.streaming import comments
from reelmart.streaming.milestones import ViewMilestonesStream
from reelmart.streaming.pages import PageCommentsStream
from reelmart.streaming.sessions import CommenterSessionsStream


def stream_page_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten incoming comment pages. A refetched page overwrites its existing rows."""
    return PageCommentsStream(spark, output).catch_up(data_dir)


def stream_silver_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and score comments as they arrive, and append them to the silver table."""
    return comments.SilverCommentsStream(spark, output).catch_up(data_dir)


def stream_latest_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest record per comment as duplicates, count updates and edits arrive."""
    return comments.LatestCommentsStream(spark, output).catch_up(data_dir)


def stream_comment_timeline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the daily comment timeline, with exact distinct counts."""
    return comments.CommentTimelineStream(spark, output).catch_up(data_dir)


def stream_channel_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update sentiment counts per channel by joining incoming comments to static playlist data."""
    channel_videos = Dataset(spark, data_dir).channel_videos
    return comments.ChannelSentimentStream(spark, channel_videos, output).catch_up(
        data_dir
    )


def stream_comment_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect comment bursts per video over one-hour sliding windows."""
    return comments.CommentBurstsStream(spark, output).catch_up(data_dir)


def stream_commenter_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each author's comments, splitting on inactivity gaps longer than 30 minutes."""
    return CommenterSessionsStream(spark, output).catch_up(data_dir)


def stream_view_milestones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record when each video is first observed at each view milestone (1,000, 10,000, ...)."""
    return ViewMilestonesStream(spark, output).catch_up(data_dir)
