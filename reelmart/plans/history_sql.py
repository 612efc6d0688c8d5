"""DuckDB SQL that fully recomputes the snapshots, logs and incremental tables."""

from reelmart.defaults import LOAD_TIME, PREVIOUS_LOAD_TIME
from reelmart.plans.ingest_sql import FLAT_VIDEO_STATS, NEW_CRAWL_LOG_ROWS
from reelmart.plans.layers_sql import (
    BRONZE_VIDEO_STATS,
    SILVER_COMMENTS,
    TYPED_COMMENTS,
    typed_playlists,
    typed_video_stats,
)
from reelmart.plans.marts_sql import COMMENT_TIMELINE, NEGATIVES, POSITIVES

NOW = f"TIMESTAMP '{LOAD_TIME}'"
VIDEO_VALUES = (
    "video_title, video_desc, video_published_at, view_count, like_count, comment_count, "
    "duration_seconds"
)
PLAYLIST_VALUES = "playlist_title, playlist_desc, published_at, channel_id, item_count, playlist_thumbnail_url"


def _all_loads_sql(history_table: str, current_table: str) -> str:
    return f"(FROM {history_table} WHERE loaded_at < {NOW} UNION ALL SELECT *, {NOW} FROM {current_table})"


VIDEO_LOADS = typed_video_stats(
    _all_loads_sql("video_loads", "video_stats"), "loaded_at"
)
PLAYLIST_LOADS = typed_playlists(
    _all_loads_sql("playlist_loads", "playlists"), "loaded_at"
)


def order_desc_nulls_last(columns: str) -> str:
    """Build an ORDER BY list that sorts each comma-separated column descending, nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


def _scd2_sql(loads_sql: str, key: str, tracked_columns: str) -> str:
    return f"""
    SELECT {key}, {tracked_columns}, loaded_at AS valid_from,
           lead(loaded_at) OVER (PARTITION BY {key} ORDER BY loaded_at) AS valid_to
    FROM (
        FROM (
            SELECT *, to_json(struct_pack({tracked_columns}))::VARCHAR AS state FROM ({loads_sql})
            QUALIFY row_number() OVER (
                PARTITION BY {key}, loaded_at ORDER BY {order_desc_nulls_last(tracked_columns)}
            ) = 1
        )
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {key} ORDER BY loaded_at)
    )
    """


VIDEO_VERSIONS = _scd2_sql(VIDEO_LOADS, "video_id", VIDEO_VALUES)

PLAYLIST_VERSIONS = _scd2_sql(PLAYLIST_LOADS, "playlist_id", PLAYLIST_VALUES)

COMMENT_VERSIONS = f"""
SELECT comment_id, video_id, comment_text, like_count, reply_count, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY comment_id ORDER BY updated_at) AS valid_to
FROM (
    FROM ({TYPED_COMMENTS})
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY comment_id, updated_at
        ORDER BY {order_desc_nulls_last("like_count, reply_count, comment_text, video_id")}
    ) = 1
)
"""

CHANGED_VIDEO_COLUMNS = ", ".join(
    f"if(this.{name} IS DISTINCT FROM last.{name}, '{name}', NULL)"
    for name in VIDEO_VALUES.split(", ")
)

VIDEO_CHANGES = f"""
WITH loads AS (SELECT DISTINCT video_id, loaded_at, {VIDEO_VALUES} FROM ({VIDEO_LOADS})),
runs AS (
    SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS run
    FROM (SELECT loaded_at FROM loads UNION SELECT {NOW})
),
this AS (FROM loads JOIN runs USING (loaded_at)),
last AS (SELECT * REPLACE (run + 1 AS run) FROM this)
SELECT video_id, runs.loaded_at AS changed_at,
       if(last.loaded_at IS NULL, 'insert', if(this.loaded_at IS NULL, 'delete', 'update'))
           AS change_type,
       if(change_type = 'update', concat_ws(',', {CHANGED_VIDEO_COLUMNS}), NULL) AS changed_columns
FROM this FULL JOIN last USING (video_id, run) JOIN runs USING (run)
WHERE changed_columns IS DISTINCT FROM ''
"""

COMMENTS_BY_VIDEO_VERSION = f"""
SELECT versions.video_id, valid_from, valid_to, video_title, view_count,
       count(comment_id) AS n_comments,
       {POSITIVES} AS positive_comments, {NEGATIVES} AS negative_comments
FROM ({VIDEO_VERSIONS}) AS versions LEFT JOIN ({SILVER_COMMENTS}) AS comments
    ON comments.video_id = versions.video_id
    AND published_at >= valid_from AND published_at < ifnull(valid_to, 'infinity')
GROUP BY ALL
"""

VIDEO_HISTORY_AFTER_RUN = f"""
FROM video_history
UNION ALL
SELECT video_id || '_{LOAD_TIME:%Y%m%d_%H%M%S}' AS new_id, video_id, ifnull(view_count, 0),
       ifnull(like_count, 0), ifnull(comment_count, 0), {NOW}
FROM ({BRONZE_VIDEO_STATS})
WHERE new_id NOT IN (SELECT history_id FROM video_history)
"""

CRAWL_LOG_AFTER_RUN = f"FROM crawl_metadata UNION ALL {NEW_CRAWL_LOG_ROWS}"

LAST_CRAWL_TIMES = """
SELECT entity_type, entity_id, max(last_crawl_at) AS last_crawl_at FROM crawl_metadata GROUP BY ALL
"""

CRAWL_GAPS = f"""
WITH crawls AS (SELECT *, last_crawl_at::DATE AS day FROM crawl_metadata),
expected AS (
    SELECT entity_type, entity_id, unnest(range(min(day), {NOW}, INTERVAL 1 DAY))::DATE AS day
    FROM crawls GROUP BY entity_type, entity_id
),
uncovered AS (
    SELECT *, day - row_number() OVER (PARTITION BY entity_type, entity_id ORDER BY day)::INT AS gap
    FROM expected
    ANTI JOIN (FROM crawls WHERE status = 'SUCCESS') USING (entity_type, entity_id, day)
)
SELECT entity_type, entity_id, min(day) AS gap_start, max(day) AS gap_end,
       count(DISTINCT day) AS n_days, count(DISTINCT crawl_id) AS n_failed
FROM uncovered LEFT JOIN crawls USING (entity_type, entity_id, day)
GROUP BY entity_type, entity_id, gap
"""

INCOMING_VIDEO_STATS = typed_video_stats(f"""(
    SELECT nullif(COLUMNS(*)::VARCHAR, '')
    FROM (
        FROM ({FLAT_VIDEO_STATS})
        QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY page_id DESC, item_no DESC) = 1
    )
)""")

MERGED_VIDEO_STATS = f"""
WITH stored AS ({BRONZE_VIDEO_STATS}), incoming AS ({INCOMING_VIDEO_STATS})
SELECT *, 'untouched' AS merge_action FROM stored ANTI JOIN incoming USING (video_id)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN stored USING (video_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM stored)
UNION ALL
SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM stored) SEMI JOIN stored USING (video_id)
"""

TIMELINE_AFTER_BATCH = f"""
SELECT * EXCLUDE (sort_position),
       comment_date IN (
           SELECT published_at::DATE FROM ({SILVER_COMMENTS})
           WHERE updated_at >= TIMESTAMP '{PREVIOUS_LOAD_TIME}' AND published_at IS NOT NULL
       ) AS refreshed
FROM ({COMMENT_TIMELINE})
"""
