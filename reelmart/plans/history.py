"""Jobs that maintain history tables. Reruns with the same output resume from the stored state."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from reelmart.analytics import comments as comment_analytics
from reelmart.defaults import CRAWL_TIME, LOAD_TIME, PREVIOUS_LOAD_TIME
from reelmart.functions.dates import time_literal, utc_wall_time
from reelmart.history import logs, snapshots
from reelmart.history.timeline import StoredTimeline
from reelmart.history.upserts import UpsertTable
from reelmart.ingest.budget import sample_comments
from reelmart.ingest.crawl import flatten_endpoints, deduplicate_by_latest_fetch
from reelmart.layers import bronze
from reelmart.plans.dataset import Dataset
from reelmart.sources import pages as api
from reelmart.sources.inputs import read_input
from reelmart.sources.tables import Store


def snapshot_videos(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Merge the current load into the SCD Type 2 video snapshot."""
    dataset = Dataset(spark, data_dir, run_time)
    table = Store(spark, output).table("snapshot_videos")
    if not table.exists():
        snapshots.initialize_snapshot(
            table, _past_video_loads(dataset), snapshots.VIDEOS
        )
    snapshots.merge_load(table, dataset.stats, snapshots.VIDEOS, run_time)
    return snapshots.read_snapshot(table)


def snapshot_playlists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Merge the current load into the SCD Type 2 playlist snapshot."""
    dataset = Dataset(spark, data_dir, run_time)
    table = Store(spark, output).table("snapshot_playlists")
    if not table.exists():
        loads = bronze.bronze_playlists(
            _past_loads(dataset, "playlist_loads"), "loaded_at"
        )
        snapshots.initialize_snapshot(table, loads, snapshots.PLAYLISTS)
    snapshots.merge_load(table, dataset.playlists, snapshots.PLAYLISTS, run_time)
    return table.read()


def snapshot_comments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = PREVIOUS_LOAD_TIME,
) -> DataFrame:
    """Merge new comment versions, including late arrivals, into the SCD Type 2 comment snapshot.

    The first run initializes the snapshot from comments updated before `since`.
    """
    raw_comments = read_input(spark, data_dir, "video_comments")
    comments = bronze.with_comment_times(bronze.bronze_comments(raw_comments))
    table = Store(spark, output).table("snapshot_comments")
    if not table.exists():
        snapshots.merge_updates(
            table,
            _filter_updated_before(comments, since),
            snapshots.COMMENTS,
            "updated_at",
        )
    snapshots.merge_updates(table, comments, snapshots.COMMENTS, "updated_at")
    return table.read().select(
        "comment_id",
        "video_id",
        "comment_text",
        "like_count",
        "reply_count",
        "valid_from",
        "valid_to",
    )


def video_change_feed(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive video statistics loads."""
    dataset = Dataset(spark, data_dir, run_time)
    current_load_time = spark.range(1).select(time_literal(run_time))
    load_times = (
        _past_loads(dataset, "video_loads").select("loaded_at").union(current_load_time)
    )
    return snapshots.build_change_feed(
        _all_video_loads(dataset), load_times, snapshots.VIDEOS
    )


def comments_by_video_version(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Count the comments published during each video version's validity interval."""
    dataset = Dataset(spark, data_dir, run_time)
    versions = snapshots.build_versions_from_loads(
        _all_video_loads(dataset), snapshots.VIDEOS
    )
    return comment_analytics.count_comments_by_video_version(versions, dataset.comments)


def append_video_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Append each video's current metrics to the history table and return the full table."""
    dataset = Dataset(spark, data_dir)
    table = Store(spark, output).table("video_history")
    history_rows = logs.build_history_rows(dataset.stats, run_time)
    logs.append_run(table, dataset.earlier("video_history"), history_rows, run_time)
    return table.read()


def append_crawl_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = CRAWL_TIME,
    status: str = logs.SUCCESS,
    error_message: str | None = None,
) -> DataFrame:
    """Append the landed crawl's per-channel item counts to the log and return the full log."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output)
    pages = dataset.raw("api_pages")
    videos, comments = flatten_endpoints(pages, store, api.VIDEOS, api.COMMENT_THREADS)
    log_rows = logs.build_crawl_log_rows(
        pages,
        videos,
        sample_comments(videos, comments),
        run_time,
        status,
        error_message,
    )
    table = store.table("crawl_metadata")
    logs.append_run(table, dataset.earlier("crawl_metadata"), log_rows, run_time)
    return table.read()


def last_crawl_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's last video and comment crawl times, the next run's watermarks."""
    return logs.get_last_crawl_times(read_input(spark, data_dir, "crawl_metadata"))


def crawl_gaps(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Find date ranges before the run date in which a channel had no successful daily crawl."""
    yesterday = utc_wall_time(run_time).date() - timedelta(days=1)
    return logs.find_crawl_gaps(
        read_input(spark, data_dir, "crawl_metadata"), yesterday
    )


def upsert_video_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the landed video statistics into the stored table, avoiding a full reload."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output)
    table = UpsertTable(store.table("current_video_stats"), "video_id")
    table.start(dataset.stats)
    [videos] = flatten_endpoints(dataset.raw("api_pages"), store, api.VIDEOS)
    table.merge(
        bronze.bronze_video_stats(
            deduplicate_by_latest_fetch(videos, "video_id").replace("", None)
        )
    )
    return table.read()


def incremental_comment_timeline(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = PREVIOUS_LOAD_TIME,
) -> DataFrame:
    """Add unprocessed comments to the stored timeline, updating only the affected days.

    Runs are idempotent, and their inputs may overlap. The first run initializes the timeline from
    comments whose `updated_at` is null or before `since`.
    """
    comments = Dataset(spark, data_dir).comments
    timeline = StoredTimeline(Store(spark, output).within("incremental_timeline"))
    if not timeline.received.exists():
        timeline.add_unseen(_filter_updated_before(comments, since), run="start")
    timeline.add_unseen(comments, run=utc_wall_time(since).isoformat())
    return timeline.read()


def _past_loads(dataset: Dataset, table_name: str) -> DataFrame:
    return dataset.earlier(table_name).filter(
        col("loaded_at") < time_literal(dataset.run_time)
    )


def _past_video_loads(dataset: Dataset) -> DataFrame:
    return bronze.bronze_video_stats(_past_loads(dataset, "video_loads"), "loaded_at")


def _all_video_loads(dataset: Dataset) -> DataFrame:
    current_load = dataset.stats.withColumn("loaded_at", time_literal(dataset.run_time))
    return _past_video_loads(dataset).unionByName(current_load)


def _filter_updated_before(comments: DataFrame, since: datetime) -> DataFrame:
    return comments.filter(
        isnull("updated_at") | (col("updated_at") < time_literal(since))
    )
