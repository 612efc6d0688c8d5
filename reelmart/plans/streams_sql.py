"""DuckDB SQL reference queries that compute the final state of the streaming tables in batch."""

from reelmart.plans.history_sql import order_desc_nulls_last
from reelmart.plans.layers_sql import CHANNEL_VIDEOS, SILVER_COMMENTS, TYPED_COMMENTS
from reelmart.plans.marts_sql import COMMENT_TIMELINE, NEGATIVES, NEUTRALS
from reelmart.plans.reports_sql import COMMENT_COUNTS

LATEST_COMMENTS = f"""
FROM ({TYPED_COMMENTS})
QUALIFY row_number() OVER (
    PARTITION BY comment_id
    ORDER BY {order_desc_nulls_last("updated_at, like_count, reply_count, comment_text, published_at")},
             {order_desc_nulls_last("video_id, author_name, author_channel_id")}
) = 1
"""

DAILY_COMMENTS = f"SELECT * EXCLUDE (sort_position) FROM ({COMMENT_TIMELINE})"

CHANNEL_SENTIMENT = f"""
SELECT channel_id, {COMMENT_COUNTS}, {NEUTRALS} AS neutral_comments,
       max(published_at) AS last_comment_at
FROM ({SILVER_COMMENTS}) LEFT JOIN ({CHANNEL_VIDEOS}) USING (video_id)
GROUP BY channel_id
"""

COMMENT_BURSTS = f"""
SELECT video_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_comments, {NEGATIVES} AS negative_comments
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, published_at) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM ({SILVER_COMMENTS}) WHERE published_at IS NOT NULL
)
GROUP BY video_id, window_start
HAVING n_comments >= 5
"""

COMMENTER_SESSIONS = f"""
SELECT author_channel_id, min(published_at) AS first_comment_at,
       max(published_at) AS last_comment_at, count(DISTINCT comment_id) AS n_comments,
       count(DISTINCT video_id) AS n_videos
FROM (
    SELECT *, count(*) FILTER (published_at > previous_at + INTERVAL 30 MINUTES)
                  OVER (PARTITION BY author_channel_id ORDER BY published_at) AS visit
    FROM (
        SELECT *, lag(published_at) OVER (PARTITION BY author_channel_id ORDER BY published_at)
                      AS previous_at
        FROM ({SILVER_COMMENTS}) WHERE author_channel_id <> '' AND published_at IS NOT NULL
    )
)
GROUP BY author_channel_id, visit
"""

VIEW_MILESTONES = """
SELECT video_id, milestone, min(snapshot_at) FILTER (view_count >= milestone) AS reached_at,
       min(snapshot_at) < reached_at AS crossed
FROM (
    SELECT *, ('1' || repeat('0', unnest(range(3, 19))))::BIGINT AS milestone FROM video_history
)
GROUP BY video_id, milestone
HAVING reached_at IS NOT NULL
"""
