"""Flatten landed API response pages into rows matching the raw table schemas."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_replace,
    when,
    xxhash64,
)

from reelmart.functions.parsing import integer_or_zero
from reelmart.operators.ranking import top_per_group
from reelmart.sources.tables import Table

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
PAGE_KEY = ("request_id", "page_no")

# Items are first parsed as strings so a schema mismatch in one does not affect the others.
STATUS_FIELDS = "nextPageToken: string, error: string"
PAGE_FIELDS = f"items: array<string>, {STATUS_FIELDS}"
# Matches the opening quote of a string array element that could be mistaken for a JSON object.
OBJECT_LIKE_STRING = r'[\[,]\s*+"(?= *+[{\\])'
THUMBNAILS = "thumbnails: struct<high: struct<url: string>>"


@dataclass(frozen=True)
class Field:
    """Extraction rule for one raw column. Items missing a required field are rejected."""

    read: Callable[[], Column]
    required: bool = False


def _id_field(path: str) -> Field:
    return Field(lambda: col(f"item.{path}"), required=True)


def _text_field(path: str) -> Field:
    return Field(lambda: coalesce(f"item.{path}", lit("")))


def _count_field(path: str) -> Field:
    return Field(lambda: integer_or_zero(f"item.{path}"))


REQUEST_ID_FIELD = Field(lambda: col("request_id"))


@dataclass(frozen=True)
class Endpoint:
    """An endpoint's item schema and raw columns. Counts are strings because some are quoted."""

    name: str
    item_schema: str
    fields: dict[str, Field]
    first_item_only: bool = False

    @property
    def columns(self) -> list[str]:
        """The raw column names, preceded by the source page ID and item position."""
        return ["page_id", "item_no", *self.fields]


CHANNELS = Endpoint(
    "channels",
    f"""
    snippet struct<
        title: string, customUrl: string, publishedAt: string, country: string, {THUMBNAILS}
    >,
    statistics struct<subscriberCount: string, viewCount: string, videoCount: string>
    """,
    {
        "channel_id": REQUEST_ID_FIELD,
        "title": _text_field("snippet.title"),
        "customurl": _text_field("snippet.customUrl"),
        "publishedat": _text_field("snippet.publishedAt"),
        "country": _text_field("snippet.country"),
        "subscribercount": _count_field("statistics.subscriberCount"),
        "viewcount": _count_field("statistics.viewCount"),
        "videocount": _count_field("statistics.videoCount"),
        "thumbnail_high": _text_field("snippet.thumbnails.high.url"),
    },
    first_item_only=True,
)

PLAYLISTS = Endpoint(
    "playlists",
    f"""
    id string,
    snippet struct<title: string, description: string, publishedAt: string, {THUMBNAILS}>,
    contentDetails struct<itemCount: string>
    """,
    {
        "playlist_id": _id_field("id"),
        "playlist_title": _text_field("snippet.title"),
        "playlist_desc": _text_field("snippet.description"),
        "published_at": _text_field("snippet.publishedAt"),
        "channel_id": REQUEST_ID_FIELD,
        "thumb_high": _text_field("snippet.thumbnails.high.url"),
        "item_count": _count_field("contentDetails.itemCount"),
    },
)

PLAYLIST_ITEMS = Endpoint(
    "playlist_items",
    """
    id string,
    snippet struct<position: string, publishedAt: string>,
    contentDetails struct<videoId: string, videoPublishedAt: string>
    """,
    {
        "id": _id_field("id"),
        "playlist_id": REQUEST_ID_FIELD,
        "video_id": _id_field("contentDetails.videoId"),
        "videopublishedat": _text_field("contentDetails.videoPublishedAt"),
        "position": _count_field("snippet.position"),
        "publishedat": _text_field("snippet.publishedAt"),
    },
)

VIDEOS = Endpoint(
    "videos",
    """
    id string,
    snippet struct<title: string, description: string, publishedAt: string>,
    contentDetails struct<duration: string>,
    statistics struct<viewCount: string, likeCount: string, commentCount: string>,
    liveStreamingDetails struct<
        actualStartTime: string, actualEndTime: string, scheduledStartTime: string
    >
    """,
    {
        "video_id": _id_field("id"),
        "video_title": _text_field("snippet.title"),
        "video_desc": _text_field("snippet.description"),
        "video_published_at": _text_field("snippet.publishedAt"),
        "duration_iso8601": _text_field("contentDetails.duration"),
        "view_count": _count_field("statistics.viewCount"),
        "like_count": _count_field("statistics.likeCount"),
        "comment_count": _count_field("statistics.commentCount"),
        "live_actual_start": _text_field("liveStreamingDetails.actualStartTime"),
        "live_actual_end": _text_field("liveStreamingDetails.actualEndTime"),
        "live_scheduled_start": _text_field("liveStreamingDetails.scheduledStartTime"),
    },
)

COMMENT_THREADS = Endpoint(
    "comment_threads",
    """
    snippet struct<
        totalReplyCount: string,
        topLevelComment: struct<
            id: string,
            snippet: struct<
                authorDisplayName: string, authorChannelId: struct<value: string>,
                textDisplay: string, likeCount: string, publishedAt: string, updatedAt: string
            >
        >
    >
    """,
    {
        "comment_id": _id_field("snippet.topLevelComment.id"),
        "video_id": REQUEST_ID_FIELD,
        "author_name": _text_field("snippet.topLevelComment.snippet.authorDisplayName"),
        "author_channel_id": _text_field(
            "snippet.topLevelComment.snippet.authorChannelId.value"
        ),
        "comment_text": _text_field("snippet.topLevelComment.snippet.textDisplay"),
        "like_count": _count_field("snippet.topLevelComment.snippet.likeCount"),
        "published_at": _text_field("snippet.topLevelComment.snippet.publishedAt"),
        "updated_at": _text_field("snippet.topLevelComment.snippet.updatedAt"),
        "reply_count": _count_field("snippet.totalReplyCount"),
    },
)


def parse_body(fields: str) -> Column:
    """Parse `fields` from a page body, or return null if it is not one complete JSON object.

    Spark returns partial results for truncated JSON and ignores trailing content. To detect both,
    the body is parsed as the first element of a two-element array. The second is a sentinel that
    is only reached if the body is valid. It holds the body's hash, so the body cannot forge it.

    Spark also returns the same text for an object in an array and for a string containing that
    object. Such strings are prefixed with an escaped quote so they are never parsed as items.
    """
    body_hash = xxhash64("body")
    body = regexp_replace("body", OBJECT_LIKE_STRING, r'$0\\"')
    wrapped = concat(lit('{"pair":['), body, lit(',{"seal":'), body_hash, lit("}]}"))
    parsed = from_json(
        wrapped, f"pair array<struct<{fields}, seal: long>>", STRICT_JSON
    )
    # Filtering a one-element array binds the result to a variable, so the JSON is parsed only once.
    validated = F.filter(
        array(parsed), lambda x: get(x["pair"], 1)["seal"] == body_hash
    )
    return get(get(validated, 0)["pair"], 0)


def page_error(page: Column) -> Column:
    """Return the error reason for a parsed page, or null if it is valid."""
    return when(page.isNull(), "malformed").when(page["error"].isNotNull(), "error")


def latest_pages(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the latest fetch of each page for an endpoint."""
    endpoint_df = pages.filter(col("endpoint") == endpoint.name)
    return top_per_group(endpoint_df, PAGE_KEY, [desc("page_id")], 1, "_fetch").drop(
        "_fetch"
    )


def flatten_items(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one row per item, one per invalid page, and one with null `item_no` per empty page.

    Rows flagged as `rejected` have the reason in `rejection` and the offending JSON in `source`.
    """
    items = F.slice("items", 1, 1) if endpoint.first_item_only else col("items")
    payloads = when(col("fault").isNull(), items).otherwise(array("body"))
    parsed_df = (
        _parse_pages(pages)
        .select("*", posexplode_outer(payloads).alias("index", "source"))
        .drop("items", "body")
        .withColumn("item", from_json("source", endpoint.item_schema, STRICT_JSON))
    )
    missing_field_errors = [
        when(field.read().isNull(), f"missing {name}")
        for name, field in endpoint.fields.items()
        if field.required
    ]
    rejection = when(isnotnull("index"), coalesce("fault", *missing_field_errors))
    return parsed_df.select(
        "page_id",
        (col("index") + 1).alias("item_no"),
        *[field.read().alias(name) for name, field in endpoint.fields.items()],
        "crawled_channel_id",
        *PAGE_KEY,
        rejection.alias("rejection"),
        when(rejection.isNotNull(), col("source")).alias("source"),
        rejection.isNotNull().alias("rejected"),
    )


def filter_accepted(flattened_df: DataFrame) -> DataFrame:
    """Return the valid item rows from flattened pages."""
    accepted_df = flattened_df.filter(~col("rejected") & isnotnull("item_no"))
    return accepted_df.drop("rejection", "source", "rejected")


def filter_rejected(flattened_df: DataFrame) -> DataFrame:
    """Return the invalid pages and rejected items from flattened pages."""
    rejected_df = flattened_df.filter("rejected")
    return rejected_df.select("page_id", "item_no", *PAGE_KEY, "rejection", "source")


def flatten_to_table(pages: DataFrame, endpoint: Endpoint, table: Table) -> DataFrame:
    """Flatten an endpoint's pages in one pass, overwrite `table` and return the valid rows.

    Invalid pages and items missing an ID are quarantined in the table's `rejected` partition.
    """
    flattened_df = flatten_items(latest_pages(pages, endpoint), endpoint)
    return filter_accepted(table.replace(flattened_df, partition_by=["rejected"]))


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page with its `items`. Invalid pages get a `fault` and retain `body`."""
    page = col("page")
    error_reason = when(page["items"].isNull(), page_error(page))
    return pages.withColumn("page", parse_body(PAGE_FIELDS)).select(
        "page_id",
        col("channel_id").alias("crawled_channel_id"),
        *PAGE_KEY,
        "page.items",
        error_reason.alias("fault"),
        when(error_reason.isNotNull(), col("body")).alias("body"),
    )
