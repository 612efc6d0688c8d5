"""DuckDB SQL reference queries for the reports, written for clarity rather than scalability."""

from reelmart.plans.layers_sql import (
    BRONZE_VIDEO_STATS,
    CHANNEL_VIDEOS,
    NEGATIVE_TERMS,
    POSITIVE_TERMS,
    SILVER_COMMENTS,
    SILVER_VIDEOS,
)
from reelmart.plans.marts_sql import LIKE_RATE, NEGATIVES, POSITIVES, VIDEO_MEANS

CHANNEL_COMMENTS = f"({CHANNEL_VIDEOS}) JOIN ({SILVER_COMMENTS}) USING (video_id)"
COMMENT_COUNTS = (
    f"count(comment_id) AS n_comments, {POSITIVES} AS positive_comments, "
    f"{NEGATIVES} AS negative_comments"
)

CHANNEL_SCORECARD = f"""
FROM (
    SELECT channel_id, title AS channel_title, count(video_id) AS n_videos,
           sum(view_count)::BIGINT AS total_views, {VIDEO_MEANS}
    FROM channels
    LEFT JOIN ({CHANNEL_VIDEOS}) USING (channel_id)
    LEFT JOIN ({BRONZE_VIDEO_STATS}) USING (video_id)
    GROUP BY ALL
) JOIN (
    SELECT channel_id, {COMMENT_COUNTS}
    FROM channels LEFT JOIN (FROM {CHANNEL_COMMENTS}) USING (channel_id)
    GROUP BY ALL
) USING (channel_id)
"""

CHANNEL_VIDEO_RANKINGS = f"""
SELECT channel_id, video_id, view_count, row_number() OVER by_views AS rn_by_views,
       row_number() OVER (own ORDER BY {LIKE_RATE} DESC NULLS LAST, video_id) AS rn_by_like_rate,
       row_number() OVER (own ORDER BY video_published_at DESC NULLS LAST, video_id) AS rn_newest,
       sum(ifnull(view_count, 0)) OVER by_views / nullif(sum(view_count) OVER own, 0)
           AS cumulative_view_share
FROM ({CHANNEL_VIDEOS}) JOIN ({BRONZE_VIDEO_STATS}) USING (video_id)
WHERE video_title IS NOT NULL
WINDOW own AS (PARTITION BY channel_id),
       by_views AS (PARTITION BY channel_id ORDER BY view_count DESC NULLS LAST, video_id)
"""

CONTENT_ROLLUP = f"""
WITH entries AS (
    SELECT *, date_trunc('month', video_published_at)::DATE AS publish_month
    FROM ({SILVER_VIDEOS}) WHERE channel_id IS NOT NULL
)
SELECT grain, channel_id, publish_month, video_type, count(*) AS videos_count,
       sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes
FROM (
    SELECT 'type' AS grain, channel_id, publish_month, video_type, video_id, view_count, like_count
    FROM entries
    UNION
    SELECT 'month', channel_id, publish_month, NULL, video_id, view_count, like_count FROM entries
    UNION
    SELECT 'channel', channel_id, NULL, NULL, video_id, view_count, like_count FROM entries
    UNION
    SELECT 'all', NULL, NULL, NULL, video_id, view_count, like_count FROM entries
)
GROUP BY ALL
"""

CHANNEL_SENTIMENT_TREND = f"""
SELECT *, (sum(n_comments) OVER week)::BIGINT AS comments_7d,
       sum(positive_comments - negative_comments) OVER week / comments_7d AS net_sentiment_7d
FROM (
    SELECT channel_id, published_at::DATE AS comment_date, {COMMENT_COUNTS}
    FROM {CHANNEL_COMMENTS} WHERE published_at IS NOT NULL GROUP BY ALL
)
WINDOW week AS (PARTITION BY channel_id ORDER BY comment_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

CHANNEL_TOP_COMMENTERS = f"""
SELECT channel_id,
       row_number() OVER (
           PARTITION BY channel_id ORDER BY total_comments DESC, author_name, author_channel_id
       )::INT AS author_rank,
       * EXCLUDE (channel_id)
FROM (
    SELECT channel_id, author_name, author_channel_id, count(DISTINCT comment_id) AS total_comments,
           count(DISTINCT video_id) AS videos_commented, max(published_at) AS last_comment_at
    FROM {CHANNEL_COMMENTS} GROUP BY ALL
)
WHERE total_comments > 1
QUALIFY author_rank <= 100
"""


def _similar_pairs(
    memberships_sql: str, min_shared: int, union_part: int, names: str
) -> str:
    return f"""
    WITH sets AS (
        SELECT *, count(*) OVER (PARTITION BY id) AS size FROM ({memberships_sql}) AS given (id, member)
    )
    FROM (
        SELECT a.id, b.id, a.size, b.size, count(*) AS shared, shared / (a.size + b.size - shared)
        FROM sets AS a JOIN sets AS b ON a.member = b.member AND a.id < b.id
        GROUP BY a.id, b.id, a.size, b.size
        HAVING shared >= {min_shared} AND {union_part} * shared >= a.size + b.size - shared
    ) AS pairs ({names}, jaccard)
    """


CHANNEL_AUDIENCE_OVERLAP = _similar_pairs(
    f"""
    SELECT DISTINCT channel_id, author_channel_id FROM {CHANNEL_COMMENTS}
    WHERE author_channel_id <> ''
    """,
    min_shared=5,
    union_part=20,
    names="channel_a, channel_b, audience_a, audience_b, shared_authors",
)

PLAYLIST_OVERLAP = _similar_pairs(
    "SELECT DISTINCT playlist_id, video_id FROM playlist_items",
    min_shared=2,
    union_part=2,
    names="playlist_a, playlist_b, videos_a, videos_b, shared_videos",
)

PLAYLIST_FAMILIES = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.playlist_id, b.playlist_id AS linked_id
    FROM playlist_items AS a JOIN playlist_items AS b USING (video_id)
), reachable AS (
    SELECT DISTINCT playlist_id, playlist_id AS origin FROM playlist_items
    UNION
    SELECT linked_id, origin FROM reachable JOIN links USING (playlist_id) WHERE origin < linked_id
), members AS (
    SELECT playlist_id, min(origin) AS family_id FROM reachable GROUP BY ALL
)
FROM members JOIN (
    SELECT family_id, count(DISTINCT playlist_id) AS family_playlists,
           count(DISTINCT video_id) AS family_videos
    FROM members JOIN playlist_items USING (playlist_id) GROUP BY ALL
) USING (family_id)
"""

COMMENTER_RETENTION = f"""
WITH activity AS (
    SELECT author_channel_id AS author, published_at,
           date_trunc('month', min(published_at) OVER (PARTITION BY author_channel_id))::DATE
               AS cohort_month
    FROM ({SILVER_COMMENTS}) WHERE author_channel_id <> '' AND published_at IS NOT NULL
)
SELECT *, active_authors / cohort_size AS retention
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, published_at)::INT AS months_since,
           count(DISTINCT author) AS active_authors
    FROM activity GROUP BY ALL
) JOIN (
    SELECT cohort_month, count(DISTINCT author) AS cohort_size FROM activity GROUP BY ALL
) USING (cohort_month)
"""

SENTIMENT_TERM_HITS = f"""
WITH terms AS (
    SELECT unnest(split('{POSITIVE_TERMS}', '|')) AS term, 'POSITIVE' AS polarity,
           split('{NEGATIVE_TERMS}', '|') AS opposites
    UNION ALL
    SELECT unnest(split('{NEGATIVE_TERMS}', '|')), 'NEGATIVE', split('{POSITIVE_TERMS}', '|')
), hits AS (
    SELECT held, unnest(held) AS term
    FROM (
        SELECT [
            one FOR one IN split('{POSITIVE_TERMS}|{NEGATIVE_TERMS}', '|')
            IF contains(lower(comment_text), one)
        ] AS held
        FROM video_comments
    )
)
SELECT term, polarity, count(held) AS n_comments, count(*) FILTER (len(held) = 1) AS n_alone,
       count(*) FILTER (list_has_any(held, opposites)) AS n_conflicting
FROM terms LEFT JOIN hits USING (term)
GROUP BY term, polarity
"""

COMMENT_COVERAGE = f"""
SELECT *, if(reported_comments > 0, collected_comments / reported_comments, NULL) AS coverage
FROM (
    SELECT video_id, count(stats.video_id) > 0 AS has_stats,
           max(comment_count) AS reported_comments,
           count(DISTINCT comment_id) AS collected_comments,
           count(DISTINCT comment_id) FILTER (comment_text NOT IN ('', 'nan')) AS usable_comments
    FROM ({BRONZE_VIDEO_STATS}) AS stats FULL JOIN video_comments USING (video_id)
    GROUP BY video_id
)
"""

COMMENT_RESPONSE_CURVE = f"""
SELECT video_id, count(*) AS n_comments, min(delay) AS first_delay_sec,
       list(delay ORDER BY delay)[(n_comments + 1) // 2] AS median_delay_sec,
       list(delay ORDER BY delay)[(9 * n_comments + 9) // 10] AS p90_delay_sec,
       count(*) FILTER (delay < 3600) AS within_hour,
       count(*) FILTER (delay < 86400) AS within_day,
       count(*) FILTER (delay < 604800) AS within_week
FROM (
    SELECT video_id,
           floor((epoch_us(published_at) - epoch_us(video_published_at)) / 1e6)::BIGINT AS delay
    FROM ({SILVER_COMMENTS}) JOIN ({BRONZE_VIDEO_STATS}) USING (video_id)
)
WHERE delay IS NOT NULL
GROUP BY video_id
"""

VIDEO_DAILY_GROWTH = """
SELECT *, snapshot_date - lag(snapshot_date) OVER days AS days_since_previous,
       view_count - lag(view_count) OVER days AS view_gain,
       like_count - lag(like_count) OVER days AS like_gain,
       comment_count - lag(comment_count) OVER days AS comment_gain,
       view_gain / days_since_previous AS views_per_day
FROM (
    SELECT video_id, snapshot_at::DATE AS snapshot_date, view_count, like_count, comment_count
    FROM video_history
    QUALIFY row_number() OVER (
        PARTITION BY video_id, snapshot_at::DATE
        ORDER BY snapshot_at DESC, view_count DESC, like_count DESC, comment_count DESC
    ) = 1
)
WINDOW days AS (PARTITION BY video_id ORDER BY snapshot_date)
"""

TRENDING_VIDEOS = f"""
WITH chart AS (
    SELECT snapshot_date,
           row_number() OVER (PARTITION BY snapshot_date ORDER BY views_per_day DESC, video_id)::INT
               AS chart_rank,
           video_id, video_title, views_per_day
    FROM ({VIDEO_DAILY_GROWTH}) LEFT JOIN video_stats USING (video_id)
    WHERE views_per_day > 0
    QUALIFY chart_rank <= 20
)
SELECT chart.*, earlier.chart_rank AS previous_rank
FROM chart LEFT JOIN chart AS earlier
    ON earlier.video_id = chart.video_id AND earlier.snapshot_date = chart.snapshot_date - 1
"""

VIEW_FORECAST = f"""
SELECT video_id, count(*) AS n_days, max(snapshot_date) AS last_date,
       arg_max(view_count, snapshot_date) AS last_views,
       greatest(regr_intercept(view_count, day) + 7 * regr_slope(view_count, day), last_views)
           AS forecast_views
FROM (
    SELECT *, snapshot_date - max(snapshot_date) OVER (PARTITION BY video_id) AS day
    FROM ({VIDEO_DAILY_GROWTH})
)
GROUP BY video_id
HAVING n_days >= 3
"""
