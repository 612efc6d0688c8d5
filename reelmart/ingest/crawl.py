"""Transform a crawl's landed API pages into five CSV exports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmart.ingest.budget import sample_comments
from reelmart.operators.lineage import materialize
from reelmart.operators.merging import max_row_per_key
from reelmart.session import run_concurrently
from reelmart.sources import pages as api
from reelmart.sources.csv_exports import CsvExport
from reelmart.sources.pages import Endpoint
from reelmart.sources.schemas import SCHEMAS
from reelmart.sources.tables import Store

# Source API endpoint for each raw table.
ENDPOINTS = {
    "channels": api.CHANNELS,
    "playlists": api.PLAYLISTS,
    "playlist_items": api.PLAYLIST_ITEMS,
    "video_stats": api.VIDEOS,
    "video_comments": api.COMMENT_THREADS,
}


def flatten_endpoints(
    pages: DataFrame, store: Store, *endpoints: Endpoint
) -> list[DataFrame]:
    """Write valid and rejected rows to `flattened/<endpoint>`; return valid rows per endpoint."""
    flattened_store = store.within("flattened")
    jobs = [
        partial(
            api.flatten_to_table, pages, endpoint, flattened_store.table(endpoint.name)
        )
        for endpoint in endpoints
    ]
    return run_concurrently(store.spark, jobs)


def deduplicate_by_latest_fetch(flattened: DataFrame, key: str) -> DataFrame:
    """Return the most recently fetched row for each key."""
    return max_row_per_key(flattened, [key], ["page_id", "item_no"])


def get_csv_export(store: Store, table_name: str) -> CsvExport:
    """Return the CSV export for a raw table."""
    return CsvExport(store.spark, store.within("exports").path_of(table_name))


class Crawl:
    """The flattened pages of one crawl, with comment sampling limits applied."""

    def __init__(self, pages: DataFrame, store: Store, with_comments: bool = True):
        self.store = store
        if not with_comments:
            pages = pages.filter(col("endpoint") != api.COMMENT_THREADS.name)
        self.rows = dict(
            zip(ENDPOINTS, flatten_endpoints(pages, store, *ENDPOINTS.values()))
        )
        self.rows["video_comments"] = materialize(
            sample_comments(self.rows["video_stats"], self.rows["video_comments"])
        )

    def write_exports(self) -> None:
        """Overwrite all five exports, including empty ones, so that no stale data remains.

        Channels and videos are deduplicated. The other tables retain their duplicates.
        """
        tables = {
            **self.rows,
            "channels": deduplicate_by_latest_fetch(
                self.rows["channels"], "channel_id"
            ),
            "video_stats": deduplicate_by_latest_fetch(
                self.rows["video_stats"], "video_id"
            ),
        }
        jobs = [
            partial(
                get_csv_export(self.store, name).overwrite,
                df.select(SCHEMAS[name].names),
            )
            for name, df in tables.items()
        ]
        run_concurrently(self.store.spark, jobs)
