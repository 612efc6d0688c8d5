"""Incrementally sessionize comments by author, regardless of arrival order.

Spark's session window cannot handle late data without retaining and re-emitting every session, and
it shuffles all of an author's rows to one task. Instead, events are grouped into time buckets the
size of the session gap. An author's comments in one bucket always share a session, so sessions are
built by merging buckets. Even the most active author has at most two buckets per hour.

Events and sessions are partitioned by month, and a session is stored in every month it overlaps.
A batch therefore reads only the partitions near its own event times, however late the data is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    make_dt_interval,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from reelmart.functions.columns import ColumnOrName
from reelmart.functions.dates import month_number, period_number
from reelmart.layers.bronze import with_comment_times
from reelmart.layers.silver import (
    filter_known_author,
    filter_known_publish_time,
    filter_valid_comments,
)
from reelmart.operators.lineage import cached
from reelmart.streaming.base import StreamingTable

AUTHOR_COLUMN = "author_channel_id"
SESSION_COLUMNS = (AUTHOR_COLUMN, "first_comment_at", "last_comment_at")
SESSION_GAP_SECONDS = 30 * 60


class CommenterSessionsStream(StreamingTable):
    """One row per session. Each batch upserts only the sessions it creates, extends or merges."""

    name = "commenter_sessions"
    source = "video_comments"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        events_df = filter_known_author(
            filter_known_publish_time(
                with_comment_times(filter_valid_comments(stream_df))
            )
        ).select(
            AUTHOR_COLUMN,
            _time_bucket("published_at").alias("slot"),
            "published_at",
            "comment_id",
            "video_id",
        )
        return events_df.writeStream.foreachBatch(self._add)

    def read(self) -> DataFrame:
        is_start_month = col("month") == month_number("first_comment_at")
        return _drop_tombstones(self.table.read()).filter(is_start_month).drop("month")

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        event_log = self.store.table("events").partitioned(month_number("published_at"))
        with cached(batch_df), cached(_merge_spans(self._spans(batch_df))) as spans_df:
            # Only existing sessions need the log. Read it before appending to exclude this batch.
            months = _collect_months(spans_df.filter("new_events = 0"), "start", "end")
            events_df = (
                batch_df.unionByName(event_log.read(months)) if months else batch_df
            )
            if not event_log.has_batch(batch_id):
                event_log.append(batch_df, batch_id=batch_id)
            # Most sessions have one comment and skip aggregation. Superseded ones get null counts.
            unaggregated_df = spans_df.filter(
                "single OR (new_events = 0 AND start > first_comment_at)"
            )
            count = when(col("single"), 1)
            changes_df = _count_session_events(
                spans_df.filter("NOT single"), events_df
            ).union(unaggregated_df.select(AUTHOR_COLUMN, "start", "end", count, count))
            self.table.partitioned(col("month")).upsert(
                changes_df.withColumn(
                    "month", _explode_months("first_comment_at", "last_comment_at")
                ),
                [AUTHOR_COLUMN, "first_comment_at", "month"],
                batch_id=batch_id,
            )

    def _spans(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's time spans per author and bucket, plus its authors' nearby sessions.

        Sessions only grow, so superseded rows fall within current ones and need no deduplication.
        """
        new_spans_df = (
            batch_df.groupBy(AUTHOR_COLUMN, "slot")
            .agg(
                F.min("published_at").alias("start"),
                F.max("published_at").alias("end"),
                F.count("*").alias("new_events"),
            )
            .drop("slot")
        )
        if not self.table.exists():
            return new_spans_df
        event_time = col("published_at")
        candidates_df = self.table.read_unmerged(
            _collect_months(
                batch_df,
                event_time - _session_gap_interval(),
                event_time + _session_gap_interval(),
            )
        )
        existing_df = _drop_tombstones(candidates_df).join(
            batch_df.select(AUTHOR_COLUMN).distinct(), AUTHOR_COLUMN, "left_semi"
        )
        return new_spans_df.union(existing_df.select(*SESSION_COLUMNS, lit(0)))


def _drop_tombstones(sessions_df: DataFrame) -> DataFrame:
    """Drop rows with null counts, which mark sessions that were merged into an earlier one."""
    return sessions_df.filter(isnotnull("n_comments"))


def _session_gap_interval() -> Column:
    return make_dt_interval(secs=lit(SESSION_GAP_SECONDS))


def _explode_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    return explode(sequence(month_number(start), month_number(end)))


def _collect_months(df: DataFrame, start: ColumnOrName, end: ColumnOrName) -> list[int]:
    months_df = df.select(_explode_months(start, end).alias("month"))
    return months_df.select(collect_set("month")).first()[0]


def _time_bucket(timestamp_column: str) -> Column:
    return period_number(timestamp_column, SESSION_GAP_SECONDS)


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Add session start and end times to each span, keeping only sessions with new events."""
    author_window = Window.partitionBy(AUTHOR_COLUMN).orderBy("start", "new_events")
    previous_max_end = F.max("end").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy(AUTHOR_COLUMN, "session_no")
    return (
        spans_df.withColumn(
            "opens", col("start") - previous_max_end > _session_gap_interval()
        )
        .withColumn("session_no", count_if("opens").over(author_window))
        .withColumns(
            {
                "first_comment_at": F.min("start").over(session_window),
                "last_comment_at": F.max("end").over(session_window),
                "touched": F.max("new_events").over(session_window) > 0,
                "single": (F.count("*").over(session_window) == 1)
                & (col("new_events") == 1),
            }
        )
        .filter("touched")
        .select(*SESSION_COLUMNS, "start", "end", "new_events", "single")
    )


def _count_session_events(spans_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Count distinct comments and videos per session, joining by bucket to avoid a range join."""
    bucket = explode(sequence(_time_bucket("start"), _time_bucket("end"))).alias("slot")
    session_buckets_df = spans_df.select(*SESSION_COLUMNS, bucket).distinct()
    return (
        events_df.join(session_buckets_df, [AUTHOR_COLUMN, "slot"])
        .groupBy(*SESSION_COLUMNS)
        .agg(
            count_distinct("comment_id").alias("n_comments"),
            count_distinct("video_id").alias("n_videos"),
        )
    )
