"""Flatten comments from a stream of landed API pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, struct
from pyspark.sql.streaming import DataStreamWriter

from reelmart.sources import pages as api
from reelmart.streaming.base import StreamingTable


class PageCommentsStream(StreamingTable):
    """Comments from the latest fetch of each page.

    The table stores one row per page, containing its comments or, if invalid, its raw body.
    A later fetch therefore replaces all comments from an earlier one, even if it has fewer or none.
    """

    name = "landed_comments"
    source = "api_pages"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        thread_pages_df = stream_df.filter(col("endpoint") == api.COMMENT_THREADS.name)
        return thread_pages_df.writeStream.foreachBatch(self._merge)

    def read(self) -> DataFrame:
        return api.filter_accepted(self._items()).select(api.COMMENT_THREADS.columns)

    def set_aside(self) -> DataFrame:
        """Return the rejected records: invalid pages and items missing an ID."""
        return api.filter_rejected(self._items())

    def _merge(self, batch_df: DataFrame, _: int) -> None:
        items_df = api.flatten_items(
            api.latest_pages(batch_df, api.COMMENT_THREADS), api.COMMENT_THREADS
        )
        page_columns = ["page_id", *api.PAGE_KEY]
        items_agg = collect_list(struct(*items_df.drop(*page_columns).columns)).alias(
            "rows"
        )
        self.table.upsert(
            items_df.groupBy(page_columns).agg(items_agg),
            api.PAGE_KEY,
            precedence=["page_id"],
        )

    def _items(self) -> DataFrame:
        return self.table.read().select("*", inline("rows")).drop("rows")
