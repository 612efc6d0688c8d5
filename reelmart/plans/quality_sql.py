"""DuckDB SQL reference queries for data quality violations."""

from reelmart.plans.layers_sql import as_count, as_time
from reelmart.plans.warehouse_sql import DEFINITIONS, union_with_ctes

STRICT_CAST_ERRORS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, #1 AS row_id, {column} AS raw_value
    FROM {table} WHERE {column} <> '' AND {cast_fn(column)} IS NULL
    """
    for table, cast_fn, columns in (
        ("channels", as_time, ["publishedat"]),
        ("channels", as_count, ["subscribercount", "viewcount", "videocount"]),
        ("playlists", as_time, ["published_at"]),
        ("playlists", as_count, ["item_count"]),
        ("playlist_items", as_time, ["videopublishedat", "publishedat"]),
        ("playlist_items", as_count, ["position"]),
    )
    for column in columns
)

MISSING_VALUES = union_with_ctes(
    DEFINITIONS,
    *(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, #1 AS row_id
        FROM {table} WHERE {column} IS NULL
        """
        for table, columns in (
            (
                "video_comments",
                ["comment_id", "video_id", "comment_text", "author_name"],
            ),
            ("bronze_channels", ["subscriber_count", "view_count", "video_count"]),
            ("bronze_video_stats", ["view_count", "like_count", "comment_count"]),
        )
        for column in columns
    ),
)

DUPLICATE_IDS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS key_value,
           sum(copies)::BIGINT AS n_rows, count(*) AS n_variants
    FROM (SELECT *, count(*) AS copies FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL)
    GROUP BY {column} HAVING n_rows > 1
    """
    for table, column in (
        ("channels", "channel_id"),
        ("playlists", "playlist_id"),
        ("playlist_items", "id"),
        ("playlist_items_wide", "playlistitem_id"),
        ("video_stats", "video_id"),
        ("video_comments", "comment_id"),
    )
)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table,
           {column} AS key_value, count(*) AS n_rows
    FROM {child} ANTI JOIN {parent} USING ({column})
    WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for child, column, parent in (
        ("playlists", "channel_id", "channels"),
        ("playlist_items", "playlist_id", "playlists"),
        ("playlist_items_wide", "playlist_id", "playlists"),
        ("video_comments", "video_id", "playlist_items"),
    )
)

ENUMERATED_VALUES = union_with_ctes(
    DEFINITIONS,
    *(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS found_value,
               count(*) AS n_rows, {column} IN {accepted_values} AS accepted
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
        """
        for table, column, accepted_values in (
            ("silver_comments", "sentiment", ["POSITIVE", "NEGATIVE", "NEUTRAL"]),
            (
                "silver_videos",
                "video_type",
                ["Shorts", "Live", "Normal videos", "Private videos"],
            ),
            (
                "silver_videos",
                "duration_bucket",
                ["0-1m", "1-5m", "5-15m", "15-30m", "30-60m", "60m+"],
            ),
            ("crawl_metadata", "status", ["SUCCESS"]),
        )
    ),
)

VALUES_OUT_OF_RANGE = union_with_ctes(
    DEFINITIONS,
    *(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, #1 AS row_id,
               {column} AS found_value
        FROM {table} WHERE NOT {column} {constraint}
        """
        for table, constraint, columns in (
            ("silver_comments", "BETWEEN 1 AND 10000", ["comment_length"]),
            (
                "bronze_video_stats",
                ">= 0",
                ["view_count", "like_count", "comment_count"],
            ),
        )
        for column in columns
    ),
)

DUPLICATE_COMBINATIONS = union_with_ctes(
    DEFINITIONS,
    *(f"""
        SELECT 'playlist_id,{key_column}' AS column_names, playlist_id,
               {key_column}::VARCHAR AS second_value, count(*) AS n_rows
        FROM bronze_playlist_items GROUP BY playlist_id, {key_column} HAVING n_rows > 1
        """ for key_column in ("video_id", "position_in_playlist")),
)
