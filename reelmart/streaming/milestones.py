"""Track view milestones from a stream of view count snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays, when

from reelmart.streaming.base import StreamingAggregateTable

# All powers of ten from 1,000 that fit in a signed 64-bit integer.
MILESTONES = [10**exponent for exponent in range(3, 19)]


class ViewMilestonesStream(StreamingAggregateTable):
    """Tracks when a video was first observed at each milestone, and if it was seen below it before.

    State per video is the earliest timestamp for each milestone. Late data can only lower it.
    """

    name = "view_milestones"
    source = "video_history"
    key = ("video_id", "milestone")

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        reached_at_exprs = [
            F.min(when(col("view_count") >= milestone, col("snapshot_at")))
            for milestone in MILESTONES
        ]
        return (
            stream_df.groupBy("video_id")
            .agg(
                F.min("snapshot_at").alias("first_seen_at"),
                map_from_arrays(lit(MILESTONES), array(*reached_at_exprs)).alias(
                    "times"
                ),
            )
            .select("*", explode("times").alias("milestone", "reached_at"))
            .filter(col("reached_at").isNotNull())
            .withColumn("crossed", col("first_seen_at") < col("reached_at"))
            .select("video_id", "milestone", "reached_at", "crossed")
        )
