"""Reporting jobs for channels, audiences, playlists, comments and growth."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import (
    audience,
    channels,
    comments,
    communities,
    growth,
    playlists,
    sketches,
)
from reelmart.layers.comment_marts import TOP_AUTHORS
from reelmart.layers.silver import with_channel
from reelmart.plans.dataset import Dataset
from reelmart.sources.inputs import read_input
from reelmart.sources.tables import Store


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average video metrics and comment sentiment over each channel's own videos."""
    dataset = Dataset(spark, data_dir)
    return channels.build_channel_scorecard(
        dataset.raw("channels"), dataset.channel_videos, dataset.stats, dataset.comments
    )


def channel_video_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank videos within each channel and compute their cumulative share of its views."""
    dataset = Dataset(spark, data_dir)
    return channels.rank_channel_videos(dataset.channel_videos, dataset.stats)


def content_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up videos and views by channel, publish month and type, with drill-down subtotals."""
    dataset = Dataset(spark, data_dir)
    return channels.build_content_rollup(dataset.channel_videos, dataset.stats)


def channel_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's daily comment volume and rolling 7-day net sentiment."""
    dataset = Dataset(spark, data_dir)
    return channels.compute_channel_sentiment_trend(
        dataset.channel_videos, dataset.comments
    )


def channel_top_commenters(
    spark: SparkSession, data_dir: str, limit: int = TOP_AUTHORS
) -> DataFrame:
    """Return each channel's top commenters by comment count."""
    dataset = Dataset(spark, data_dir)
    return audience.get_channel_top_commenters(
        dataset.channel_videos, dataset.comments, limit=limit
    )


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel pairs with at least five shared commenters and Jaccard similarity >= 0.05."""
    dataset = Dataset(spark, data_dir)
    return audience.compute_channel_audience_overlap(
        dataset.channel_videos, dataset.comments
    )


def audience_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of channels based on shared commenters."""
    dataset = Dataset(spark, data_dir)
    entries = with_channel(dataset.items, dataset.raw("playlists"))
    return communities.detect_audience_communities(entries, dataset.comments)


def commenter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commenter retention by monthly cohort."""
    return audience.compute_commenter_retention(Dataset(spark, data_dir).comments)


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each commenter's influence based on who mentions them."""
    return audience.compute_mention_influence(Dataset(spark, data_dir).comments)


def playlist_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find playlist pairs with at least two shared videos and Jaccard similarity >= 0.5."""
    return playlists.compute_playlist_overlap(
        read_input(spark, data_dir, "playlist_items")
    )


def playlist_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group playlists into connected components linked by shared videos."""
    return playlists.find_playlist_families(
        read_input(spark, data_dir, "playlist_items")
    )


def sentiment_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments that match each sentiment keyword.

    Also count those where it is the only match or co-occurs with a keyword of opposite polarity.
    """
    return comments.count_sentiment_term_hits(
        read_input(spark, data_dir, "video_comments")
    )


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each video's reported comment count with the number of comments collected."""
    dataset = Dataset(spark, data_dir)
    return comments.compute_comment_coverage(
        dataset.stats, dataset.raw("video_comments")
    )


def comment_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of delays between each video's publish time and its comments."""
    dataset = Dataset(spark, data_dir)
    return comments.compute_comment_response_curve(dataset.stats, dataset.comments)


def video_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's daily growth in views, likes and comments."""
    return growth.compute_video_daily_growth(
        read_input(spark, data_dir, "video_history")
    )


def trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top 20 videos by views gained per day."""
    dataset = Dataset(spark, data_dir)
    return growth.rank_trending_videos(
        dataset.raw("video_history"), dataset.raw("video_stats")
    )


def view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each video's view count seven days ahead."""
    return growth.forecast_views(read_input(spark, data_dir, "video_history"))


def approx_audience_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate daily, monthly and total reach from the sketches alone."""
    daily_sketches = sketches.build_daily_reach_sketches(
        Dataset(spark, data_dir).comments
    )
    return sketches.estimate_audience_reach(
        Store(spark, output).publish("daily_reach_sketches", daily_sketches)
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and upper percentiles of comment metrics, as skew makes means misleading."""
    return sketches.estimate_engagement_quantiles(Dataset(spark, data_dir).comments)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent videos and authors in the comments without counting every key."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).comments)
