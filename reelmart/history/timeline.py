"""Daily comment timeline, updated incrementally without reprocessing earlier comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    md5,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from reelmart.functions.dates import date_of, midnight_of, month_number
from reelmart.functions.metrics import percent, safe_divide
from reelmart.functions.sentiment import SENTIMENTS
from reelmart.layers.silver import filter_known_publish_time
from reelmart.operators.lineage import cached, materialize, release
from reelmart.sources.tables import Store

# Maps each exact daily distinct count to its source column in the comments.
DISTINCT_COUNTS = {
    "unique_commenters": "author_name",
    "videos_with_comments": "video_id",
}


class StoredTimeline:
    """A timeline stored as daily totals (`days`) and daily distinct authors and videos (`members`).

    Batch IDs must increase monotonically. Each table records its last committed batch, so retries
    are idempotent even after a failure between the two writes. A third table, `received`, tracks
    ingested rows to deduplicate overlapping input. The large tables (`members` and `received`)
    are partitioned by month, and each batch reads only the affected partitions.
    """

    INPUT_COLUMNS = [
        "published_at",
        "author_name",
        "video_id",
        "sentiment",
        "like_count",
        "reply_count",
        "comment_length",
        "emoji_count",
        "engagement_score",
    ]

    def __init__(self, store: Store):
        self.days = store.table("days")
        self.members = store.table("members").partitioned(month_number("day"))
        self.received = store.table("received").partitioned(
            month_number("published_at")
        )

    def apply(self, comments: DataFrame, batch_id: int) -> None:
        """Apply a batch of silver comments, upserting only the days they were published on."""
        self._apply(
            filter_known_publish_time(comments).withColumn("copies", lit(1)), batch_id
        )

    def add_unseen(self, comments: DataFrame, run: str) -> None:
        """Apply new silver comments as one batch, including extra duplicates of ingested rows.

        Nothing is written if there are no new rows and the last batch had the same `run`.
        """
        self._apply_received()
        last_commit = self.received.labels()
        valid_comments = filter_known_publish_time(comments)
        row_json = to_json(
            array(*[col(name).cast("string") for name in valid_comments.columns])
        )
        new_rows = valid_comments.groupBy(
            unhex(md5(row_json)).alias("digest"), *self.INPUT_COLUMNS
        ).agg(count("*").alias("copies"))
        if last_commit:
            existing = self.received.read(self.received.partitions_of(valid_comments))
            seen_counts = existing.groupBy("digest").agg(F.sum("copies").alias("seen"))
            count_delta = col("copies") - zeroifnull("seen")
            new_rows = (
                new_rows.join(seen_counts, "digest", "left")
                .withColumn("copies", count_delta)
                .drop("seen")
            )
        batch_id = last_commit.get("batch_id", -1) + 1
        batch = materialize(
            new_rows.filter(col("copies") > 0).select("*", _batch_column(batch_id))
        )
        months = self.received.partitions_of(batch)
        if months or last_commit.get("run") != run:
            self.received.append(batch, batch_id=batch_id, run=run, months=months)
            self._apply(batch, batch_id)
        release(batch)

    def read(self) -> DataFrame:
        """Return the daily timeline. `refreshed` flags the days updated by the latest batch."""
        return self.days.read().select(
            midnight_of("day").alias("comment_date"),
            "daily_comments",
            *DISTINCT_COUNTS,
            safe_divide("total_likes", "known_likes").alias("avg_likes"),
            "total_likes",
            safe_divide("total_replies", "known_replies").alias("avg_replies"),
            "positive_count",
            "negative_count",
            "neutral_count",
            percent("positive_count", "daily_comments").alias("positive_rate"),
            safe_divide("total_length", "daily_comments").alias("avg_comment_length"),
            safe_divide("total_emojis", "daily_comments").alias("avg_emojis"),
            safe_divide("total_score", "known_scores").alias("avg_engagement_score"),
            (col("batch_id") == self.days.labels()["batch_id"]).alias("refreshed"),
        )

    def _apply_received(self) -> None:
        """Recover an interrupted batch that was written to `received` but not yet aggregated."""
        last_commit = self.received.labels()
        if last_commit and not self.days.has_batch(last_commit["batch_id"]):
            batch = self.received.read(last_commit["months"]).filter(
                col("batch_id") == last_commit["batch_id"]
            )
            self._apply(batch, last_commit["batch_id"])

    def _apply(self, comments: DataFrame, batch_id: int) -> None:
        if self.days.has_batch(batch_id):
            return
        dated_comments = comments.withColumn("day", date_of("published_at"))
        with cached(_aggregate_daily_sums(dated_comments)) as daily_sums:
            day_filter = _build_day_filter(daily_sums)
            months = self.members.partitions_of(daily_sums)
            if not self.members.has_batch(batch_id):
                self._add_members(dated_comments, months, day_filter, batch_id)
            self._add_sums(daily_sums, months, day_filter, batch_id)

    def _add_members(
        self, comments: DataFrame, months: list, day_filter: Column, batch_id: int
    ) -> None:
        members = (
            comments.unpivot("day", list(DISTINCT_COUNTS.values()), "of", "member")
            .filter(col("member").isNotNull())
            .distinct()
        )
        if self.members.exists():
            existing = self.members.read(months).filter(day_filter)
            members = members.join(existing, members.columns, "left_anti")
        self.members.append(
            members.select("*", _batch_column(batch_id)), batch_id=batch_id
        )

    def _add_sums(
        self, daily_sums: DataFrame, months: list, day_filter: Column, batch_id: int
    ) -> None:
        counts = [
            F.count_if(col("of") == column).alias(name)
            for name, column in DISTINCT_COUNTS.items()
        ]
        new_members = self.members.read(months).filter(col("batch_id") == batch_id)
        partial_sums = daily_sums.unionByName(
            new_members.groupBy("day").agg(*counts), allowMissingColumns=True
        )
        if self.days.exists():
            partial_sums = partial_sums.unionByName(
                self.days.read().filter(day_filter).drop("batch_id")
            )
        totals = [
            F.sum(name).alias(name) for name in partial_sums.columns if name != "day"
        ]
        updated = partial_sums.groupBy("day").agg(*totals, _batch_column(batch_id))
        self.days.upsert(updated, ["day"], batch_id=batch_id)


def _aggregate_daily_sums(comments: DataFrame) -> DataFrame:
    def weighted_sum(column: str) -> Column:
        return F.sum(col(column) * col("copies"))

    def count_if(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return comments.groupBy("day").agg(
        F.sum("copies").alias("daily_comments"),
        *[
            count_if(col("sentiment") == label).alias(f"{label.lower()}_count")
            for label in SENTIMENTS
        ],
        weighted_sum("like_count").alias("total_likes"),
        count_if(isnotnull("like_count")).alias("known_likes"),
        weighted_sum("reply_count").alias("total_replies"),
        count_if(isnotnull("reply_count")).alias("known_replies"),
        weighted_sum("engagement_score").alias("total_score"),
        count_if(isnotnull("engagement_score")).alias("known_scores"),
        weighted_sum("comment_length").alias("total_length"),
        weighted_sum("emoji_count").alias("total_emojis"),
    )


def _batch_column(batch_id: int) -> Column:
    return lit(batch_id).cast("long").alias("batch_id")


def _build_day_filter(daily_sums: DataFrame) -> Column:
    """Build a predicate for Parquet pushdown. The IN list is bounded by the number of days."""
    days = daily_sums.select(collect_list("day")).first()[0]
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"day IN ({literals})") if days else lit(False)
