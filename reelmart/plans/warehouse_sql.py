"""DuckDB SQL for warehouse row counts and data quality check results."""

from collections.abc import Mapping, Sequence

from reelmart.plans import layers_sql, marts_sql
from reelmart.quality import suite
from reelmart.quality.suite import Check

DEFINITIONS = {
    "bronze_channels": layers_sql.BRONZE_CHANNELS,
    "bronze_playlists": layers_sql.BRONZE_PLAYLISTS,
    "bronze_playlist_items": layers_sql.BRONZE_PLAYLIST_ITEMS,
    "bronze_video_stats": layers_sql.BRONZE_VIDEO_STATS,
    "bronze_comments": layers_sql.BRONZE_COMMENTS,
    "silver_channels": layers_sql.BRONZE_CHANNELS,
    "silver_playlists": layers_sql.SILVER_PLAYLISTS,
    "silver_videos": layers_sql.SILVER_VIDEOS,
    "silver_comments": layers_sql.SILVER_COMMENTS,
    "channel_overview": marts_sql.CHANNEL_OVERVIEW,
    "video_rankings": marts_sql.VIDEO_RANKINGS,
    "content_mix": marts_sql.CONTENT_MIX,
    "duration_distribution": marts_sql.DURATION_DISTRIBUTION,
    "upload_heatmap": marts_sql.UPLOAD_HEATMAP,
    "playlist_performance": marts_sql.PLAYLIST_PERFORMANCE,
    "comment_sentiment": marts_sql.COMMENT_SENTIMENT,
    "comment_timeline": marts_sql.COMMENT_TIMELINE,
    "top_commented_videos": marts_sql.TOP_COMMENTED_VIDEOS,
    "top_commenters": marts_sql.TOP_COMMENTERS,
}

WIDE_DEFINITIONS = {
    **{
        name: sql.replace(layers_sql.SILVER_VIDEOS, layers_sql.SILVER_VIDEOS_WIDE)
        for name, sql in DEFINITIONS.items()
    },
    "bronze_playlist_items": layers_sql.BRONZE_PLAYLIST_ITEMS_WIDE,
    "video_rankings": marts_sql.VIDEO_RANKINGS_WIDE,
}


def union_with_ctes(definitions: Mapping[str, str], *queries: str) -> str:
    """Build a UNION ALL of the queries, with each relation definition available as a CTE."""
    ctes = ", ".join(f"{name} AS ({sql})" for name, sql in definitions.items())
    return f"WITH {ctes} {' UNION ALL '.join(queries)}"


def _row_counts_sql(definitions: Mapping[str, str]) -> str:
    count_queries = [
        f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}"
        for name in definitions
    ]
    return f"""
    SELECT table_name,
           ifnull(nullif(regexp_extract(table_name, '^bronze|^silver'), ''), 'gold') AS layer,
           if(layer = 'gold' OR suffix(table_name, '_comments'), 'table', 'view') AS kind,
           n_rows
    FROM ({union_with_ctes(definitions, *count_queries)})
    """


def _failures_sql(check: Check) -> str:
    table, column = check.table, check.column
    low, high = (
        "NULL" if bound is None else bound for bound in (check.low, check.high)
    )
    return {
        suite.NOT_NULL: f"FROM {table} WHERE {column} IS NULL",
        suite.UNIQUE: f"SELECT 1 FROM {table} GROUP BY {column} HAVING count({column}) > 1",
        suite.UNIQUE_COMBINATION: f"SELECT 1 FROM {table} GROUP BY {column} HAVING count(*) > 1",
        suite.ACCEPTED_RANGE: f"FROM {table} WHERE {column} < {low} OR {column} > {high}",
        suite.ACCEPTED_VALUES: (
            f"SELECT DISTINCT {column} FROM {table} WHERE NOT {column} IN {list(check.values)}"
        ),
        suite.RELATIONSHIPS: f"""
            FROM {table} AS child ANTI JOIN {check.parent} AS parent
                ON child.{column} = parent.{check.parent_column or column}
            WHERE child.{column} IS NOT NULL
        """,
    }[check.kind]


def _check_results_sql(checks: Sequence[Check]) -> str:
    check_queries = [f"""
        SELECT '{check.table}' AS table_name, '{check.kind}' AS check_name,
               '{check.column}' AS column_name, (SELECT count(*) FROM {check.table}) AS n_rows,
               (SELECT count(*) FROM ({_failures_sql(check)})) AS failures
        """ for check in checks]
    return union_with_ctes(DEFINITIONS, *check_queries)


RELATION_ROW_COUNTS = _row_counts_sql(DEFINITIONS)

RELATION_ROW_COUNTS_WIDE = _row_counts_sql(WIDE_DEFINITIONS)

RESUMED_RELATIONS = f"""
SELECT table_name, layer, n_rows, if(layer = 'gold', 2, 1) AS attempt FROM ({RELATION_ROW_COUNTS})
"""

BRONZE_CHECK_RESULTS = _check_results_sql(suite.BRONZE_CHECKS)

SILVER_CHECK_RESULTS = _check_results_sql(suite.SILVER_CHECKS)

GOLD_CHECK_RESULTS = _check_results_sql(suite.GOLD_CHECKS)

QUALITY_REPORT = (
    f"SELECT *, failures = 0 AS passed FROM ({_check_results_sql(suite.SUITE)})"
)

FIRST_SNAPSHOT_ROW_COUNTS = """
SELECT *, n_versions AS opened, 0::BIGINT AS closed
FROM (
    SELECT 'videos' AS snapshot, count(DISTINCT video_id) AS n_versions FROM playlist_items
    UNION ALL
    SELECT 'playlists', count(DISTINCT playlist_id) FROM playlists
)
"""
