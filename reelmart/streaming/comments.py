"""Streaming tables built from incoming comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import DataStreamWriter

from reelmart.functions.sentiment import NEGATIVE, SENTIMENTS, sentiment_counts
from reelmart.history.timeline import StoredTimeline
from reelmart.layers.bronze import bronze_comments, with_comment_times
from reelmart.layers.silver import filter_known_publish_time, silver_comments
from reelmart.operators.joins import lookup_join, anti_join
from reelmart.operators.lineage import materialize, release
from reelmart.operators.merging import max_row_per_key
from reelmart.sources.tables import hash_bucket
from reelmart.streaming.base import StreamingAggregateTable, StreamingTable

BURST_WINDOW = "1 hour"
BURST_SLIDE = "15 minutes"
MIN_BURST_COMMENTS = 5


class SilverCommentsStream(StreamingTable):
    """The silver comment table. Spark's file sink commits each batch exactly once."""

    name = "silver_comments"
    source = "video_comments"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        silver_df = silver_comments(bronze_comments(stream_df))
        return silver_df.writeStream.format("parquet").option("path", self.table.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.table.path)


class LatestCommentsStream(StreamingTable):
    """The latest record per comment. Upserts deduplicate rows, so no streaming state is needed."""

    name = "latest_comments"
    source = "video_comments"
    precedence = (
        "updated_at",
        "like_count",
        "reply_count",
        "comment_text",
        "published_at",
        "video_id",
        "author_name",
        "author_channel_id",
    )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return with_comment_times(bronze_comments(stream_df)).writeStream.foreachBatch(
            self._merge
        )

    def _merge(self, batch_df: DataFrame, _: int) -> None:
        latest_df = max_row_per_key(batch_df, ["comment_id"], self.precedence)
        table = self.table.partitioned(hash_bucket("comment_id"))
        table.upsert(latest_df, ["comment_id"], self.precedence)


class CommentTimelineStream(StreamingTable):
    """The daily comment timeline with exact distinct counts."""

    name = "comment_timeline"
    source = "video_comments"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        silver_df = silver_comments(bronze_comments(stream_df)).select(
            StoredTimeline.INPUT_COLUMNS
        )
        return silver_df.writeStream.foreachBatch(StoredTimeline(self.store).apply)

    def read(self) -> DataFrame:
        return StoredTimeline(self.store).read().drop("refreshed")


class ChannelSentimentStream(StreamingTable):
    """Sentiment counts per channel. Comments on unmapped videos count under a null channel ID."""

    name = "channel_sentiment"
    source = "video_comments"
    counts = (
        "n_comments",
        "positive_comments",
        "negative_comments",
        "neutral_comments",
    )

    def __init__(
        self, spark: SparkSession, channel_videos: DataFrame, output: str | None = None
    ):
        super().__init__(spark, output)
        self.channel_videos = materialize(channel_videos)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        silver_df = silver_comments(bronze_comments(stream_df))
        sentiment_df = silver_df.select("video_id", "sentiment", "published_at")
        return sentiment_df.writeStream.foreachBatch(self._add)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        # Pre-aggregate by video to limit join fan-out for videos in many channels. Materializing
        # gives accurate size stats, so small batches are broadcast and the mapping is not shuffled.
        video_counts_df = materialize(
            batch_df.groupBy("video_id").agg(
                count("*").alias("n_comments"),
                *sentiment_counts(*SENTIMENTS),
                F.max("published_at").alias("last_comment_at"),
            )
        )
        matched_df = materialize(
            lookup_join(self.channel_videos, video_counts_df, ["video_id"])
        )
        unmatched_df = anti_join(
            video_counts_df, matched_df.select("video_id").distinct(), ["video_id"]
        )
        counts_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True).drop(
            "video_id"
        )
        if self.table.exists():
            affected_channels_df = counts_df.select("channel_id").distinct()
            counts_df = counts_df.unionByName(
                lookup_join(self.table.read(), affected_channels_df, ["channel_id"])
            )
        totals_df = counts_df.groupBy("channel_id").agg(
            *[F.sum(name).alias(name) for name in self.counts],
            F.max("last_comment_at").alias("last_comment_at"),
        )
        self.table.upsert(totals_df, ["channel_id"], batch_id=batch_id)
        release(video_counts_df, matched_df)


class CommentBurstsStream(StreamingAggregateTable):
    """Comment bursts per video over sliding one-hour windows, with negative comment counts."""

    name = "comment_bursts"
    source = "video_comments"
    key = ("video_id", "window_start")

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_known_publish_time(silver_comments(bronze_comments(stream_df)))
            .groupBy("video_id", window("published_at", BURST_WINDOW, BURST_SLIDE))
            .agg(count("*").alias("n_comments"), *sentiment_counts(NEGATIVE))
            .filter(col("n_comments") >= MIN_BURST_COMMENTS)
            .select(
                "video_id",
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                "n_comments",
                "negative_comments",
            )
        )
