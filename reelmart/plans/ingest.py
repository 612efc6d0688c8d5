"""Jobs that flatten, validate and export landed API pages."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.defaults import CRAWL_TIME
from reelmart.history import logs
from reelmart.ingest import budget, paging
from reelmart.ingest.crawl import Crawl, get_csv_export, flatten_endpoints
from reelmart.layers.bronze import bronze_video_stats
from reelmart.operators.profiling import row_counts
from reelmart.plans.dataset import Dataset
from reelmart.session import run_concurrently
from reelmart.sources import pages as api
from reelmart.sources.inputs import read_input
from reelmart.sources.schemas import RAW_TABLES
from reelmart.sources.tables import Store


def flatten_channels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten landed channel responses into the raw channel schema."""
    return _flatten_endpoint(spark, data_dir, output, api.CHANNELS)


def flatten_playlists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten landed playlist responses into the raw playlist schema."""
    return _flatten_endpoint(spark, data_dir, output, api.PLAYLISTS)


def flatten_playlist_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten landed playlist item responses into the raw playlist item schema."""
    return _flatten_endpoint(spark, data_dir, output, api.PLAYLIST_ITEMS)


def flatten_video_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten landed video responses into the raw video statistics schema."""
    return _flatten_endpoint(spark, data_dir, output, api.VIDEOS)


def flatten_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten landed threads into top-level comments. One failed video does not block the rest."""
    return _flatten_endpoint(spark, data_dir, output, api.COMMENT_THREADS)


def incomplete_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish requests with incomplete pagination and the page where the next fetch resumes."""
    requests = paging.incomplete_requests(read_input(spark, data_dir, "api_pages"))
    return Store(spark, output).publish("incomplete_requests", requests)


def videos_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct videos across all playlists, whose statistics a crawl must request."""
    dataset = Dataset(spark, data_dir)
    return budget.get_videos_to_fetch(
        dataset.raw("playlist_items"), dataset.raw("video_stats")
    )


def video_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch all playlist videos into statistics requests of up to 50 videos each."""
    return budget.batch_video_requests(read_input(spark, data_dir, "playlist_items"))


def top_viewed_videos(
    spark: SparkSession, data_dir: str, limit: int = budget.VIDEOS_PER_CHANNEL
) -> DataFrame:
    """Return each channel's most viewed videos, whose comments a crawl collects."""
    dataset = Dataset(spark, data_dir)
    return budget.top_viewed_videos(dataset.channel_videos, dataset.stats, limit)


def sample_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the most relevant landed comments on each channel's top videos, within the budget."""
    pages = read_input(spark, data_dir, "api_pages")
    videos, comments = flatten_endpoints(
        pages, Store(spark, output), api.VIDEOS, api.COMMENT_THREADS
    )
    sample = budget.sample_comments(videos, comments)
    return sample.select(*api.COMMENT_THREADS.columns, "comment_rank")


def ingest_crawl(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = CRAWL_TIME,
    comments: bool = True,
    history: bool = True,
) -> DataFrame:
    """Write five CSV exports from a crawl's pages, then append to the video history and crawl log.

    If `comments` is false, the comments export is empty. If `history` is false, neither log is
    updated. Returns the row count of each export and the number of rows added to each input log.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output)
    crawl = Crawl(dataset.raw("api_pages"), store, comments)
    crawl.write_exports()
    written_rows = {name: get_csv_export(store, name).read() for name in RAW_TABLES}
    if not history:
        return row_counts(written_rows)

    new_log_rows = {
        "video_history": logs.build_history_rows(
            bronze_video_stats(written_rows["video_stats"]), run_time
        ),
        "crawl_metadata": logs.build_crawl_log_rows(
            dataset.raw("api_pages"),
            crawl.rows["video_stats"],
            crawl.rows["video_comments"],
            run_time,
        ),
    }
    append_jobs = []
    for name, df in new_log_rows.items():
        existing_log = dataset.earlier(name)
        append_jobs.append(
            partial(logs.append_run, store.table(name), existing_log, df, run_time)
        )
        written_rows[name] = logs.filter_unlogged_rows(df, existing_log, run_time)
    run_concurrently(spark, append_jobs)
    return row_counts(written_rows)


def _flatten_endpoint(
    spark: SparkSession, data_dir: str, output: str | None, endpoint: api.Endpoint
) -> DataFrame:
    [df] = flatten_endpoints(
        read_input(spark, data_dir, "api_pages"), Store(spark, output), endpoint
    )
    return df.select(endpoint.columns)
