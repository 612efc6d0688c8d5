"""Jobs that each build one bronze or silver relation directly from the raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmart.defaults import LOAD_TIME
from reelmart.layers import bronze, silver
from reelmart.plans.dataset import Dataset
from reelmart.quality.casts import report_cast_errors
from reelmart.sources.inputs import read_input
from reelmart.sources.tables import Store


def bronze_channels(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return typed channels. Cast errors are reported, and fail the job in strict mode."""
    return bronze.bronze_channels(
        _read_with_cast_audit(spark, data_dir, "channels", output, strict)
    )


def bronze_playlists(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return typed playlists. Cast errors are reported, and fail the job in strict mode."""
    return bronze.bronze_playlists(
        _read_with_cast_audit(spark, data_dir, "playlists", output, strict)
    )


def bronze_playlist_items(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return typed six-column items. Cast errors are reported, and fail the job in strict mode."""
    return bronze.bronze_playlist_items(
        _read_with_cast_audit(spark, data_dir, "playlist_items", output, strict)
    )


def bronze_playlist_items_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed ten-column playlist items. Unparseable values become null."""
    return Dataset(spark, data_dir).wide_items


def bronze_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed video statistics with durations in seconds, tolerating cast errors."""
    return Dataset(spark, data_dir).stats


def bronze_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite `bronze_comments` with all raw comments, casting their counts to integers."""
    comments = bronze.bronze_comments(read_input(spark, data_dir, "video_comments"))
    return Store(spark, output).publish("bronze_comments", comments)


def silver_playlists(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return typed playlists enriched with the channel title."""
    playlists = bronze_playlists(spark, data_dir, output, strict)
    return silver.silver_playlists(playlists, Dataset(spark, data_dir).channels)


def silver_videos(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Enrich playlist items with their channel, video statistics, age, type and duration bucket."""
    return Dataset(spark, data_dir, run_time).entries


def silver_videos_wide(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build silver videos from ten-column items, which include the channel and thumbnail."""
    dataset = Dataset(spark, data_dir)
    return silver.build_silver_videos_wide(dataset.wide_items, dataset.stats, run_time)


def unique_videos(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return silver videos deduplicated by video ID, with each video's original row count."""
    dataset = Dataset(spark, data_dir)
    playlist_items = silver.with_channel(
        dataset.raw("playlist_items"), dataset.raw("playlists")
    )
    return silver.build_listed_videos(playlist_items, dataset.stats, run_time)


def silver_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite `silver_comments` with cleaned comments, sentiment, text metrics and engagement."""
    return Store(spark, output).publish(
        "silver_comments", Dataset(spark, data_dir).comments
    )


def _read_with_cast_audit(
    spark: SparkSession, data_dir: str, name: str, output: str | None, strict: bool
) -> DataFrame:
    df = read_input(spark, data_dir, name)
    report_cast_errors(
        {name: df}, Store(spark, output).within(f"quality/{name}"), strict
    )
    return df
