"""DuckDB SQL for a crawl's flattened pages, comment budget and exports."""

from reelmart.defaults import CRAWL_TIME
from reelmart.plans.csv_sql import csv_round_trip_sql
from reelmart.plans.layers_sql import BRONZE_VIDEO_STATS, CHANNEL_VIDEOS

CRAWL_STAMP = f"{CRAWL_TIME:%Y%m%d_%H%M%S}"

LATEST_FETCHES = """
SELECT *, TRY_CAST(body AS JSON) AS page,
       count(*) OVER (PARTITION BY endpoint, request_id, page_no) AS n_attempts
FROM api_pages
QUALIFY page_id = max(page_id) OVER (PARTITION BY endpoint, request_id, page_no)
"""


def _items(endpoint: str) -> str:
    return f"""(
        SELECT page_id, request_id, unnest(items) AS item,
               generate_subscripts(items, 1)::INT AS item_no
        FROM (SELECT *, json_extract(page, '$.items[*]') AS items FROM ({LATEST_FETCHES}))
        WHERE endpoint = '{endpoint}'
    )"""


def _at(json_path: str) -> str:
    return f"json_extract_string(item, '$.{json_path}')"


def _text(json_path: str) -> str:
    return f"ifnull({_at(json_path)}, '')"


def _count(json_path: str) -> str:
    return rf"ifnull(TRY_CAST(regexp_extract({_at(json_path)}, '^[+-]?\d+$') AS BIGINT), 0)"


FLAT_CHANNELS = f"""
SELECT page_id, item_no, request_id AS channel_id, {_text("snippet.title")} AS title,
       {_text("snippet.customUrl")} AS customurl, {_text("snippet.publishedAt")} AS publishedat,
       {_text("snippet.country")} AS country,
       {_count("statistics.subscriberCount")} AS subscribercount,
       {_count("statistics.viewCount")} AS viewcount,
       {_count("statistics.videoCount")} AS videocount,
       {_text("snippet.thumbnails.high.url")} AS thumbnail_high
FROM {_items("channels")}
WHERE item_no = 1
"""

FLAT_PLAYLISTS = f"""
SELECT page_id, item_no, {_at("id")} AS playlist_id, {_text("snippet.title")} AS playlist_title,
       {_text("snippet.description")} AS playlist_desc,
       {_text("snippet.publishedAt")} AS published_at, request_id AS channel_id,
       {_text("snippet.thumbnails.high.url")} AS thumb_high,
       {_count("contentDetails.itemCount")} AS item_count
FROM {_items("playlists")}
WHERE playlist_id IS NOT NULL
"""

FLAT_PLAYLIST_ITEMS = f"""
SELECT page_id, item_no, {_at("id")} AS id, request_id AS playlist_id,
       {_at("contentDetails.videoId")} AS video_id,
       {_text("contentDetails.videoPublishedAt")} AS videopublishedat,
       {_count("snippet.position")} AS position, {_text("snippet.publishedAt")} AS publishedat
FROM {_items("playlist_items")}
WHERE id IS NOT NULL AND video_id IS NOT NULL
"""

FLAT_VIDEO_STATS = f"""
SELECT page_id, item_no, {_at("id")} AS video_id, {_text("snippet.title")} AS video_title,
       {_text("snippet.description")} AS video_desc,
       {_text("snippet.publishedAt")} AS video_published_at,
       {_text("contentDetails.duration")} AS duration_iso8601,
       {_count("statistics.viewCount")} AS view_count,
       {_count("statistics.likeCount")} AS like_count,
       {_count("statistics.commentCount")} AS comment_count,
       {_text("liveStreamingDetails.actualStartTime")} AS live_actual_start,
       {_text("liveStreamingDetails.actualEndTime")} AS live_actual_end,
       {_text("liveStreamingDetails.scheduledStartTime")} AS live_scheduled_start
FROM {_items("videos")}
WHERE video_id IS NOT NULL
"""

FLAT_COMMENTS = f"""
SELECT page_id, item_no, {_at("snippet.topLevelComment.id")} AS comment_id, request_id AS video_id,
       {_text("snippet.topLevelComment.snippet.authorDisplayName")} AS author_name,
       {_text("snippet.topLevelComment.snippet.authorChannelId.value")} AS author_channel_id,
       {_text("snippet.topLevelComment.snippet.textDisplay")} AS comment_text,
       {_count("snippet.topLevelComment.snippet.likeCount")} AS like_count,
       {_text("snippet.topLevelComment.snippet.publishedAt")} AS published_at,
       {_text("snippet.topLevelComment.snippet.updatedAt")} AS updated_at,
       {_count("snippet.totalReplyCount")} AS reply_count
FROM {_items("comment_threads")}
WHERE comment_id IS NOT NULL
"""

INCOMPLETE_REQUESTS = f"""
WITH RECURSIVE landed AS (
    SELECT endpoint, request_id, page_no, n_attempts, page ->> '$.nextPageToken' AS token,
           CASE WHEN json_type(page) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(page, '$.error') <> 'NULL' THEN 'error' END AS fault
    FROM ({LATEST_FETCHES})
), needed AS (
    SELECT DISTINCT endpoint, request_id, 1 AS page_no FROM api_pages
    UNION ALL
    SELECT endpoint, request_id, page_no + 1 FROM needed NATURAL JOIN landed
    WHERE fault IS NULL AND token <> ''
)
SELECT endpoint, request_id, page_no AS resume_page_no, ifnull(fault, 'missing') AS reason,
       ifnull(n_attempts, 0) AS n_attempts
FROM needed NATURAL LEFT JOIN landed
WHERE fault IS NOT NULL OR landed.n_attempts IS NULL
"""

VIDEOS_TO_FETCH = """
SELECT video_id, count(DISTINCT playlist_id) AS n_playlists,
       video_id IN (SELECT video_id FROM video_stats) AS has_stats
FROM playlist_items
GROUP BY video_id
"""

VIDEO_REQUESTS = """
SELECT request_no, string_agg(video_id, ',' ORDER BY video_id) AS request_id, count(*) AS n_videos
FROM (
    SELECT DISTINCT video_id, (dense_rank() OVER (ORDER BY video_id) + 49) // 50 AS request_no
    FROM playlist_items
)
GROUP BY request_no
"""

TOP_VIEWED_VIDEOS = f"""
SELECT channel_id,
       row_number() OVER (
           PARTITION BY channel_id ORDER BY ifnull(stats.view_count, 0) DESC, video_id
       )::INT AS view_rank,
       video_id, ifnull(stats.view_count, 0) AS view_count
FROM ({CHANNEL_VIDEOS}) JOIN ({BRONZE_VIDEO_STATS}) AS stats USING (video_id)
QUALIFY view_rank <= 20
"""

COMMENTS_WITHIN_BUDGET = f"""
SELECT flat.*, row_number() OVER (PARTITION BY video_id ORDER BY page_no, item_no)::INT
           AS comment_rank
FROM ({FLAT_COMMENTS}) AS flat JOIN api_pages USING (page_id)
WHERE video_id IN (
    SELECT video_id FROM ({FLAT_VIDEO_STATS}) JOIN api_pages USING (page_id)
    GROUP BY channel_id, video_id
    QUALIFY row_number() OVER (
        PARTITION BY channel_id ORDER BY max(view_count) DESC, video_id
    ) <= 20
)
QUALIFY comment_rank <= 100
"""


def _export(flattened_sql: str, once_per: str | None = None) -> str:
    is_latest = f"row_number() OVER (PARTITION BY {once_per} ORDER BY page_id DESC, item_no DESC) = 1"
    dedup_clause = f"QUALIFY {is_latest}" if once_per else ""
    return csv_round_trip_sql(
        f"(SELECT * EXCLUDE (page_id, item_no) FROM ({flattened_sql}) {dedup_clause})"
    )


EXPORTS = {
    "channels": _export(FLAT_CHANNELS, once_per="channel_id"),
    "playlists": _export(FLAT_PLAYLISTS),
    "playlist_items": _export(FLAT_PLAYLIST_ITEMS),
    "video_stats": _export(FLAT_VIDEO_STATS, once_per="video_id"),
    "video_comments": _export(
        f"SELECT * EXCLUDE (comment_rank) FROM ({COMMENTS_WITHIN_BUDGET})"
    ),
}

NEW_CRAWL_LOG_ROWS = f"""
SELECT concat_ws('_', entity_type, channel_id, '{CRAWL_STAMP}') AS crawl_id, entity_type,
       channel_id AS entity_id, TIMESTAMP '{CRAWL_TIME}' AS last_crawl_at, items_crawled,
       'SUCCESS' AS status, NULL::VARCHAR AS error_message, TIMESTAMP '{CRAWL_TIME}' AS updated_at
FROM (
    SELECT 'videos' AS entity_type, channel_id, count(DISTINCT video_id) AS items_crawled
    FROM api_pages LEFT JOIN ({FLAT_VIDEO_STATS}) USING (page_id) GROUP BY channel_id
    UNION ALL
    SELECT 'comments', channel_id, count(*)
    FROM api_pages JOIN ({COMMENTS_WITHIN_BUDGET}) USING (page_id) GROUP BY channel_id
)
WHERE crawl_id NOT IN (SELECT crawl_id FROM crawl_metadata)
"""

INGESTED_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({query})"
    for name, query in {
        **EXPORTS,
        "video_history": f"""
            FROM ({EXPORTS["video_stats"]})
            WHERE video_id || '_{CRAWL_STAMP}' NOT IN (SELECT history_id FROM video_history)
        """,
        "crawl_metadata": NEW_CRAWL_LOG_ROWS,
    }.items()
)
