"""Builders for small test input tables. All channels, people and comments are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.sources.schemas import SCHEMAS


def create_dataframe(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the named input schema; omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), path)


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write every input table to a directory; omitted tables are empty."""
    for name in SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def video(
    video_id,
    duration="PT2M",
    views="1",
    likes="0",
    comments="0",
    published=None,
    **fields,
):
    return {
        "video_id": video_id,
        "video_title": f"Title of {video_id}",
        "duration_iso8601": duration,
        "view_count": views,
        "like_count": likes,
        "comment_count": comments,
        "video_published_at": published,
        **fields,
    }


def item(playlist_id, video_id, **fields):
    return dict(
        fields,
        id=f"{playlist_id}-{video_id}",
        playlist_id=playlist_id,
        video_id=video_id,
    )


def comment(
    comment_id,
    video_id="v1",
    author="a1",
    text="ok",
    likes=0,
    replies=0,
    at=None,
    **fields,
):
    return {
        "comment_id": comment_id,
        "video_id": video_id,
        "author_name": f"@{author}",
        "author_channel_id": author,
        "comment_text": text,
        "like_count": str(likes),
        "reply_count": str(replies),
        "published_at": at,
        "updated_at": at,
        **fields,
    }


def make_api_page(page_id, endpoint, request_id, body, page_no=1, channel_id="c1"):
    return {
        "page_id": page_id,
        "channel_id": channel_id,
        "endpoint": endpoint,
        "request_id": request_id,
        "page_no": page_no,
        "fetched_at": datetime(2025, 1, 2),
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_comment_thread(comment_id, text="ok"):
    return {
        "snippet": {
            "topLevelComment": {"id": comment_id, "snippet": {"textDisplay": text}}
        }
    }


CHANNEL_TOTALS = {"subscribercount": "10", "viewcount": "3000000000", "videocount": "4"}

# v9 is private, v5 is in no playlist, v1 is in two playlists, and p3 is empty.
EXAMPLE_TABLES = {
    "channels": [
        {"channel_id": name, "title": name.upper(), **CHANNEL_TOTALS}
        for name in ("c1", "c2")
    ],
    "playlists": [
        {"playlist_id": name, "channel_id": "c1"} for name in ("p1", "p2", "p3")
    ],
    "playlist_items": [
        *(item("p1", video_id) for video_id in ("v1", "v2", "v9")),
        *(item("p2", video_id) for video_id in ("v1", "v3", "v4")),
    ],
    "video_stats": [
        video("v1", "PT4M10S", "1000", "100", "10", "2024-01-07T10:00:00Z"),
        video("v2", "PT59S", "0", "0", "0", "2024-01-07T10:30:00Z"),
        video("v3", "PT1H", "500", "25", "0", "2024-01-08T23:59:00Z")
        | {"live_scheduled_start": "2024-01-08T23:00:00Z"},
        video("v4", "P1DT1M", "2000", "n/a", "40", "2024-01-13T00:00:00Z"),
        video("v5", "PT5M", "9000", "1", "1", "2024-01-14T00:00:00Z"),
    ],
    "video_comments": [
        comment("m1", "v1", "a1", "love it, bad mix", 3, 2, "2024-02-01T23:59:00Z"),
        comment("m2", "v1", "a1", "whatever", 0, 1, "2024-02-02T00:01:00Z"),
        comment("m3", "v4", "a2", "@Đức @hòa_ a@b.co", 3, 0, "oops"),
        comment("m4", "v4", "a2", "nan", 9, 9, "2024-02-02T08:00:00Z"),
        comment("m5", "v5", "a3", "🔥🔥", 1, 0, "2024-02-02T12:00:00Z"),
    ],
}
