"""Schema definitions for all input tables."""

from pyspark.sql.types import StructType

TEXT = "string"
COUNT = "long"
TIME = "timestamp_ntz"


def _schema(*string_columns: str, **typed_columns: str) -> StructType:
    schema = StructType()
    for name, data_type in {
        **dict.fromkeys(string_columns, TEXT),
        **typed_columns,
    }.items():
        schema.add(name, data_type)
    return schema


CHANNELS = _schema(
    "channel_id",
    "title",
    "customurl",
    "publishedat",
    "country",
    "subscribercount",
    "viewcount",
    "videocount",
    "thumbnail_high",
)
PLAYLISTS = _schema(
    "playlist_id",
    "playlist_title",
    "playlist_desc",
    "published_at",
    "channel_id",
    "thumb_high",
    "item_count",
)
PLAYLIST_ITEMS = _schema(
    "id", "playlist_id", "video_id", "videopublishedat", "position", "publishedat"
)
PLAYLIST_ITEMS_WIDE = _schema(
    "playlistitem_id",
    "playlist_id",
    "video_id",
    "video_title",
    "video_desc",
    "added_to_playlist_at",
    "video_published_at",
    "position_in_playlist",
    "snippet__thumbnails__maxres__url",
    "channel_id",
)
VIDEO_STATS = _schema(
    "video_id",
    "video_title",
    "video_desc",
    "video_published_at",
    "duration_iso8601",
    "view_count",
    "like_count",
    "comment_count",
    "live_actual_start",
    "live_actual_end",
    "live_scheduled_start",
)
VIDEO_COMMENTS = _schema(
    "comment_id",
    "video_id",
    "author_name",
    "author_channel_id",
    "comment_text",
    "like_count",
    "published_at",
    "updated_at",
    "reply_count",
)
VIDEO_HISTORY = _schema(
    "history_id",
    "video_id",
    view_count=COUNT,
    like_count=COUNT,
    comment_count=COUNT,
    snapshot_at=TIME,
)
CRAWL_METADATA = _schema(
    "crawl_id",
    "entity_type",
    "entity_id",
    last_crawl_at=TIME,
    items_crawled=COUNT,
    status=TEXT,
    error_message=TEXT,
    updated_at=TIME,
)
API_PAGES = _schema(
    page_id=COUNT,
    channel_id=TEXT,
    endpoint=TEXT,
    request_id=TEXT,
    page_no="integer",
    fetched_at=TIME,
    body=TEXT,
)

SCHEMAS = {
    "channels": CHANNELS,
    "playlists": PLAYLISTS,
    "playlist_items": PLAYLIST_ITEMS,
    "playlist_items_wide": PLAYLIST_ITEMS_WIDE,
    "video_stats": VIDEO_STATS,
    "video_comments": VIDEO_COMMENTS,
    "video_loads": _schema(*VIDEO_STATS.names, loaded_at=TIME),
    "playlist_loads": _schema(*PLAYLISTS.names, loaded_at=TIME),
    "video_history": VIDEO_HISTORY,
    "crawl_metadata": CRAWL_METADATA,
    "api_pages": API_PAGES,
    "csv_files": _schema(file_id=COUNT, table_name=TEXT, csv_text=TEXT),
}

# Raw tables produced by a crawl and used to build the warehouse.
RAW_TABLES = (
    "channels",
    "playlists",
    "playlist_items",
    "video_stats",
    "video_comments",
)
