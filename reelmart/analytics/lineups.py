"""Join commenters to channels without duplicating a viral video's audience for every channel.

A video with a million commenters, listed by ten thousand channels, would produce ten billion rows
in a naive join. High-fan-out videos are therefore pooled: a channel's lineup is the set of pooled
videos it lists, and each lineup is computed once for all channels that share it. There are never
more lineups than channels, so pooling never costs more than the naive join, and it does not change
the results. Both the pooled and direct joins run in blocks, so no single task handles a video's
entire fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, concat_ws, count, lit, xxhash64

from reelmart.operators.joins import join_in_blocks, lookup_join, semi_join, anti_join
from reelmart.operators.lineage import materialize

# A video that adds fewer rows than this to a naive join is not worth pooling.
MIN_ADDED_ROWS = 100_000


class Lineups:
    """Maps rows keyed by `video_id` to channels, either through a shared lineup or directly.

    `channels` holds the `lineup` of each channel that lists a pooled video. `pooled_rows` holds the
    rows of pooled videos, repeated once per distinct `lineup` containing the video.
    """

    def __init__(self, channel_videos: DataFrame, rows: DataFrame):
        listings = materialize(channel_videos)
        rows = materialize(rows)
        row_counts = materialize(
            rows.groupBy("video_id").agg(count("*").alias("video_rows"))
        )
        pooled_videos = materialize(_select_videos_to_pool(listings, row_counts))

        # A 128-bit XOR fingerprint identifies a video set of any size without collecting it.
        hash_halves = [bit_xor(xxhash64(lit(seed), "video_id")) for seed in (0, 1)]
        lineup_id = concat_ws(" ", *hash_halves).alias("lineup")
        pooled_listings = semi_join(listings, pooled_videos, ["video_id"])
        self.channels = materialize(
            pooled_listings.groupBy("channel_id").agg(lineup_id)
        )
        lineup_videos = (
            lookup_join(pooled_listings, self.channels, ["channel_id"])
            .drop("channel_id")
            .distinct()
        )
        self.pooled_rows = materialize(_fan_out(lineup_videos, rows, pooled_videos))

        unpooled_videos = anti_join(row_counts, pooled_videos, ["video_id"])
        listings = lookup_join(listings, self.channels, ["channel_id"], "left")
        self._direct_rows = _fan_out(listings, rows, unpooled_videos)

    def direct_rows(self, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows of unpooled videos, once per `channel_id` that lists the video.

        `pooled_too` flags rows that also match a pooled row of the channel's `lineup` on `key_cols`.
        """
        join_keys = ["lineup", *key_cols]
        pooled_keys = (
            self.pooled_rows.select(join_keys)
            .distinct()
            .withColumn("pooled_too", lit(True))
        )
        return lookup_join(self._direct_rows, pooled_keys, join_keys, "left").fillna(
            {"pooled_too": False}
        )


def _select_videos_to_pool(listings: DataFrame, row_counts: DataFrame) -> DataFrame:
    channel_counts = listings.groupBy("video_id").agg(count("*").alias("channels"))
    added_rows = col("video_rows") * (col("channels") - 1.0)
    shared_videos = row_counts.join(channel_counts.filter("channels > 1"), "video_id")
    return shared_videos.filter(added_rows >= MIN_ADDED_ROWS).drop("channels")


def _fan_out(listings: DataFrame, rows: DataFrame, videos: DataFrame) -> DataFrame:
    """Replicate the rows of `videos` for each channel or lineup that lists the video."""
    join_inputs = (lookup_join(df, videos, ["video_id"]) for df in (listings, rows))
    return join_in_blocks(*join_inputs, "video_id", "video_rows").drop("video_rows")
