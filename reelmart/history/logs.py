"""Append-only tables for the video counter history and the crawl log."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    substring,
    when,
    zeroifnull,
)

from reelmart.functions.dates import (
    date_of,
    days_between,
    run_scoped_id,
    run_stamp,
    time_literal,
)
from reelmart.layers.video_marts import COUNTER_COLUMNS
from reelmart.sources.tables import Table

ENTITY_KEY = ("entity_type", "entity_id")
SUCCESS = "SUCCESS"


def build_history_rows(stats: DataFrame, run_time: datetime) -> DataFrame:
    """Snapshot every bronze video's counters, even if unchanged. Null counters default to 0."""
    return stats.select(
        run_scoped_id(run_time, "video_id").alias("history_id"),
        "video_id",
        *[zeroifnull(name).alias(name) for name in COUNTER_COLUMNS],
        time_literal(run_time).alias("snapshot_at"),
    )


def build_crawl_log_rows(
    pages: DataFrame,
    videos: DataFrame,
    comments: DataFrame,
    run_time: datetime,
    status: str = SUCCESS,
    error_message: str | None = None,
) -> DataFrame:
    """Build log rows counting the flattened videos and comments for each crawled channel.

    Every channel gets a videos row. Only channels with comments get a comments row.
    """
    entity_id = col("crawled_channel_id").alias("entity_id")
    crawled_channels = pages.select(col("channel_id").alias("entity_id"))
    video_counts = (
        videos.select(entity_id, "video_id")
        .unionByName(crawled_channels, allowMissingColumns=True)
        .groupBy(lit("videos").alias("entity_type"), "entity_id")
        .agg(count_distinct("video_id").alias("items_crawled"))
    )
    comment_counts = comments.groupBy(
        lit("comments").alias("entity_type"), entity_id
    ).agg(count("*").alias("items_crawled"))
    return video_counts.unionByName(comment_counts).select(
        run_scoped_id(run_time, *ENTITY_KEY).alias("crawl_id"),
        *ENTITY_KEY,
        time_literal(run_time).alias("last_crawl_at"),
        "items_crawled",
        lit(status).alias("status"),
        lit(error_message).cast("string").alias("error_message"),
        time_literal(run_time).alias("updated_at"),
    )


def filter_unlogged_rows(
    rows: DataFrame, log: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the run's rows whose ID (the first column) is not already in the log.

    Only IDs ending in the run timestamp can match, so the rest of the log is never shuffled.
    """
    id_column = rows.columns[0]
    run_log = log.filter(col(id_column).endswith(run_stamp(run_time)))
    return rows.join(run_log, id_column, "left_anti")


def append_run(
    table: Table, start: DataFrame, rows: DataFrame, run_time: datetime
) -> None:
    """Idempotently append a run's rows to a log table, initializing it from `start` if missing.

    The log is partitioned by the run date in its IDs, so each run reads only one partition.
    """
    run_timestamp = run_stamp(run_time)
    run_date = run_timestamp.partition("_")[0]
    table = table.partitioned(
        zeroifnull(
            substring(rows.columns[0], -len(run_timestamp), len(run_date)).try_cast(
                "int"
            )
        )
    )
    if not table.exists():
        table.replace(start)
    table.append(filter_unlogged_rows(rows, table.read([int(run_date)]), run_time))


def get_last_crawl_times(log: DataFrame) -> DataFrame:
    """Return the latest crawl time for each entity, regardless of status."""
    return log.groupBy(*ENTITY_KEY).agg(F.max("last_crawl_at").alias("last_crawl_at"))


def find_crawl_gaps(log: DataFrame, end_date: date) -> DataFrame:
    """Find date ranges with no successful crawl, from each entity's first crawl through `end_date`.

    Gap boundaries are derived from the previous and next successful days, so there is no need
    to generate a date spine for days missing from the log.
    """
    last_day = lit(end_date)
    succeeded = col("status") == SUCCESS
    attempts = log.select(
        *ENTITY_KEY,
        date_of("last_crawl_at").alias("day"),
        succeeded.alias("succeeded"),
        when(~succeeded, col("crawl_id")).alias("failed_id"),
    ).filter(col("day") <= last_day)

    asc_window = Window.partitionBy(*ENTITY_KEY).orderBy("day")
    desc_window = Window.partitionBy(*ENTITY_KEY).orderBy(desc("day"))
    success_day = when(col("covered"), col("day"))
    gap_start = coalesce(
        F.max(success_day).over(asc_window) + 1, F.min("day").over(asc_window)
    )
    next_success = F.min(success_day).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_bounds = (
        attempts.groupBy(*ENTITY_KEY, "day")
        .agg(bool_or("succeeded").alias("covered"))
        .withColumns(
            {"gap_start": gap_start, "gap_end": coalesce(next_success - 1, last_day)}
        )
        .filter(col("gap_start") <= col("gap_end"))
    )
    return (
        attempts.distinct()
        .join(gap_bounds, [*ENTITY_KEY, "day"])
        .groupBy(*ENTITY_KEY, "gap_start", "gap_end")
        .agg(
            (days_between("gap_start", "gap_end") + 1).alias("n_days"),
            count_distinct(when(~col("covered"), col("failed_id"))).alias("n_failed"),
        )
    )
