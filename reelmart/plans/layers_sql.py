"""DuckDB SQL for the bronze and silver relations, over views named after the input tables."""

from reelmart.defaults import LOAD_TIME

# Sentiment keywords are deliberately duplicated from the lexicon so a change to either is detected.
POSITIVE_TERMS = "hay|đỉnh|tuyệt|amazing|love|great|excellent|❤|🔥"
NEGATIVE_TERMS = "dở|tệ|kém|bad|hate|terrible|👎"


def as_time(text: str) -> str:
    """Return a SQL expression that parses a string as a timestamp, or null if invalid."""
    time_pattern = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    pattern = rf"^ *(\d\d\d\d-\d\d-\d\d[T ]{time_pattern})(?:Z|[+-]\d\d:\d\d)? *$"
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS TIMESTAMP)"


def as_count(text: str) -> str:
    """Return a SQL expression that parses a string as a rounded BIGINT, or null if invalid."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    cast_expr = f"TRY_CAST(round(TRY_CAST({text} AS DECIMAL(38, 15))) AS BIGINT)"
    return f"if(regexp_full_match({text}::VARCHAR, '{pattern}'), {cast_expr}, NULL)"


def _seconds(unit: str, seconds_per_unit: int) -> str:
    digits_expr = rf"regexp_extract(duration_iso8601, '(\d+){unit}', 1)"
    return f"{seconds_per_unit} * concat('0', {digits_expr})::BIGINT"


def typed_video_stats(source: str, extra_columns: str = "") -> str:
    """Return SQL that casts a relation with the raw video statistics schema to bronze types."""
    return f"""
    SELECT video_id, video_title, video_desc,
           {as_time("video_published_at")} AS video_published_at,
           duration_iso8601,
           {as_count("view_count")} AS view_count,
           {as_count("like_count")} AS like_count,
           {as_count("comment_count")} AS comment_count,
           TRY({_seconds("H", 3600)} + {_seconds("M", 60)} + {_seconds("S", 1)})
               AS duration_seconds,
           {as_time("live_actual_start")} AS live_actual_start,
           {as_time("live_actual_end")} AS live_actual_end,
           {as_time("live_scheduled_start")} AS live_scheduled_start,
           {extra_columns}
    FROM {source}
    """


def typed_playlists(source: str, extra_columns: str = "") -> str:
    """Return SQL that casts a relation with the raw playlist schema to bronze types."""
    return f"""
    SELECT playlist_id, playlist_title, playlist_desc, {as_time("published_at")} AS published_at,
           channel_id, thumb_high AS playlist_thumbnail_url,
           {as_count("item_count")} AS item_count,
           {extra_columns}
    FROM {source}
    """


BRONZE_CHANNELS = f"""
SELECT channel_id, title, customurl AS custom_url, {as_time("publishedat")} AS published_at,
       country,
       {as_count("subscribercount")} AS subscriber_count,
       {as_count("viewcount")} AS view_count,
       {as_count("videocount")} AS video_count,
       thumbnail_high AS channel_thumbnail_url
FROM channels
"""

BRONZE_PLAYLISTS = typed_playlists("playlists")

BRONZE_PLAYLIST_ITEMS = f"""
SELECT id AS playlist_item_id, playlist_id, video_id,
       {as_time("videopublishedat")} AS video_published_at,
       {as_count("position")} AS position_in_playlist,
       {as_time("publishedat")} AS added_to_playlist_at
FROM playlist_items
"""

BRONZE_PLAYLIST_ITEMS_WIDE = f"""
SELECT playlistitem_id AS playlist_item_id, playlist_id, video_id,
       video_title AS video_title_in_playlist, video_desc AS video_desc_in_playlist,
       {as_time("added_to_playlist_at")} AS added_to_playlist_at,
       {as_time("video_published_at")} AS video_published_at,
       {as_count("position_in_playlist")} AS position_in_playlist,
       snippet__thumbnails__maxres__url AS video_thumbnail_url_in_playlist, channel_id
FROM playlist_items_wide
"""

BRONZE_VIDEO_STATS = typed_video_stats("video_stats")

BRONZE_COMMENTS = f"""
SELECT * REPLACE ({as_count("like_count")} AS like_count, {as_count("reply_count")} AS reply_count)
FROM video_comments
"""

TYPED_COMMENTS = f"""
SELECT * REPLACE ({as_time("published_at")} AS published_at, {as_time("updated_at")} AS updated_at)
FROM ({BRONZE_COMMENTS})
"""

SILVER_PLAYLISTS = f"""
SELECT typed.*, (SELECT title FROM channels WHERE channel_id = typed.channel_id) AS channel_title
FROM ({BRONZE_PLAYLISTS}) AS typed
"""


def _with_video_facts(items_sql: str) -> str:
    return f"""
    SELECT playlist_item_id, playlist_id, channel_id, video_id, video_title, video_desc,
           stats.video_published_at, view_count, like_count, comment_count, duration_seconds,
           DATE '{LOAD_TIME.date()}' - stats.video_published_at::DATE AS video_age_days,
           if(live_scheduled_start IS NOT NULL, 'Live',
              if(duration_seconds IS NULL, 'Private videos',
                 if(duration_seconds < 60, 'Shorts', 'Normal videos'))) AS video_type,
           CASE WHEN duration_seconds < 60 THEN '0-1m'
                WHEN duration_seconds < 300 THEN '1-5m'
                WHEN duration_seconds < 900 THEN '5-15m'
                WHEN duration_seconds < 1800 THEN '15-30m'
                WHEN duration_seconds < 3600 THEN '30-60m'
                ELSE '60m+' END AS duration_bucket,
           added_to_playlist_at AS video_added_to_playlist_at,
           position_in_playlist AS video_position_in_playlist,
           video_thumbnail_url_in_playlist AS video_thumbnail_url
    FROM ({items_sql}) AS entries LEFT JOIN ({BRONZE_VIDEO_STATS}) AS stats USING (video_id)
    """


SILVER_VIDEOS = _with_video_facts(f"""
SELECT items.*, channel_id, NULL::VARCHAR AS video_thumbnail_url_in_playlist
FROM ({BRONZE_PLAYLIST_ITEMS}) AS items LEFT JOIN playlists USING (playlist_id)
""")

SILVER_VIDEOS_WIDE = _with_video_facts(BRONZE_PLAYLIST_ITEMS_WIDE)

UNIQUE_VIDEOS = f"""
SELECT video_id, video_title, video_desc, video_published_at, view_count, like_count,
       comment_count, duration_seconds, video_age_days, video_type, duration_bucket,
       count(*) AS listings
FROM ({SILVER_VIDEOS})
GROUP BY ALL
"""

CHANNEL_VIDEOS = """
SELECT DISTINCT channel_id, video_id FROM playlist_items JOIN playlists USING (playlist_id)
"""

SILVER_COMMENTS = rf"""
SELECT comment_id, video_id, author_name, author_channel_id,
       trim(regexp_replace(written, '[ \t-\r]+', ' ', 'g'), ' ') AS comment_text,
       if(regexp_matches(lower(written), '{POSITIVE_TERMS}'), 'POSITIVE',
          if(regexp_matches(lower(written), '{NEGATIVE_TERMS}'), 'NEGATIVE', 'NEUTRAL'))
           AS sentiment,
       like_count, published_at, updated_at, reply_count,
       len(regexp_extract_all(written, '@[A-Za-z0-9_]')) AS mention_count,
       length(written) AS comment_length,
       len(regexp_extract_all(written, '[\x{{1F300}}-\x{{1F64F}}\x{{1F680}}-\x{{1F6FF}}]'))
           AS emoji_count,
       len(regexp_extract_all(written, '[0-9]+')) AS number_count,
       (10::DOUBLE * like_count + 5::DOUBLE * reply_count + 2 * mention_count) / comment_length
           AS engagement_score
FROM (SELECT * RENAME (comment_text AS written) FROM ({TYPED_COMMENTS}))
WHERE written NOT IN ('', 'nan')
"""
