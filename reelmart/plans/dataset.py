"""Base DataFrames shared by most jobs, derived lazily from an input directory."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelmart.defaults import LOAD_TIME
from reelmart.layers import bronze, silver
from reelmart.sources.inputs import read_input
from reelmart.sources.schemas import SCHEMAS
from reelmart.sources.tables import MissingTableError


class Dataset:
    """Lazy raw, bronze and silver DataFrames. Nothing is persisted; Spark prunes unused columns."""

    def __init__(
        self, spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.run_time = run_time
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        if name not in self._raw:
            self._raw[name] = read_input(self.spark, self.data_dir, name)
        return self._raw[name]

    def earlier(self, name: str) -> DataFrame:
        """Read an input table from previous runs, or return an empty DataFrame if it is missing."""
        try:
            return self.raw(name)
        except MissingTableError:
            return self.spark.range(0).to(SCHEMAS[name])

    @cached_property
    def channels(self) -> DataFrame:
        """The bronze channels, used unchanged in the silver layer."""
        return bronze.bronze_channels(self.raw("channels"))

    @cached_property
    def playlists(self) -> DataFrame:
        """The bronze playlists."""
        return bronze.bronze_playlists(self.raw("playlists"))

    @cached_property
    def items(self) -> DataFrame:
        """The bronze six-column playlist items."""
        return bronze.bronze_playlist_items(self.raw("playlist_items"))

    @cached_property
    def wide_items(self) -> DataFrame:
        """The bronze ten-column playlist items."""
        return bronze.build_bronze_playlist_items_wide(self.raw("playlist_items_wide"))

    @cached_property
    def stats(self) -> DataFrame:
        """The bronze video statistics."""
        return bronze.bronze_video_stats(self.raw("video_stats"))

    @cached_property
    def entries(self) -> DataFrame:
        """The silver videos: one row per playlist item."""
        return silver.silver_videos(
            self.items, self.raw("playlists"), self.stats, self.run_time
        )

    @cached_property
    def videos(self) -> DataFrame:
        """The videos that appear in any playlist: one row per video."""
        return silver.build_listed_videos(
            self.raw("playlist_items"), self.stats, self.run_time
        )

    @cached_property
    def channel_videos(self) -> DataFrame:
        """The distinct (channel, video) pairs from each channel's playlists."""
        return silver.channel_videos(self.raw("playlists"), self.raw("playlist_items"))

    @cached_property
    def comments(self) -> DataFrame:
        """The silver comments."""
        return silver.silver_comments(
            bronze.bronze_comments(self.raw("video_comments"))
        )
