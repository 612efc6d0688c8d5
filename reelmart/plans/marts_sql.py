"""DuckDB SQL reference queries for the marts."""

from reelmart.plans.layers_sql import (
    BRONZE_CHANNELS,
    BRONZE_VIDEO_STATS,
    CHANNEL_VIDEOS,
    SILVER_COMMENTS,
    SILVER_PLAYLISTS,
    SILVER_VIDEOS,
    UNIQUE_VIDEOS,
)

LIKE_RATE = "if(view_count <> 0, like_count / view_count, NULL)"
COMMENT_RATE = "if(view_count <> 0, comment_count / view_count, NULL)"
MEAN_RATES = f"mean({LIKE_RATE}) AS avg_like_per_view, mean({COMMENT_RATE}) AS avg_comment_per_view"
VIDEO_MEANS = f"mean(duration_seconds) AS avg_video_length_sec, {MEAN_RATES}"

POSITIVES = "count(*) FILTER (sentiment = 'POSITIVE')"
NEGATIVES = "count(*) FILTER (sentiment = 'NEGATIVE')"
NEUTRALS = "count(*) FILTER (sentiment = 'NEUTRAL')"


def _percent(numerator: str, denominator: str, scale: int = 2) -> str:
    divisor = f"nullif(abs({denominator}::HUGEINT), 0)"
    scaled_percent = (
        f"(200 * {10**scale} * {numerator}::HUGEINT + {divisor}) // (2 * {divisor})"
    )
    return f"(sign({denominator}) * ({scaled_percent}))::DOUBLE / {10**scale}"


CHANNEL_CARDS = f"""
SELECT * RENAME (
    title AS channel_title, custom_url AS channel_custom_url, published_at AS channel_published_at,
    view_count AS channel_view_count, video_count AS channel_video_count
)
FROM ({BRONZE_CHANNELS})
"""

CHANNEL_OVERVIEW = f"""
SELECT * EXCLUDE (means), unnest(means)
FROM (
    SELECT *,
           (SELECT overall FROM (SELECT {VIDEO_MEANS} FROM ({UNIQUE_VIDEOS})) AS overall) AS means
    FROM ({CHANNEL_CARDS})
)
"""

CHANNEL_OVERVIEW_OWN_VIDEOS = f"""
FROM ({CHANNEL_CARDS}) LEFT JOIN (
    SELECT channel_id, {VIDEO_MEANS}
    FROM ({CHANNEL_VIDEOS}) JOIN ({BRONZE_VIDEO_STATS}) USING (video_id)
    GROUP BY ALL
) USING (channel_id)
"""


def _rankings(items_table: str, count_fill_value: str) -> str:
    def rank_by(metric: str) -> str:
        return f"row_number() OVER (ORDER BY {metric} DESC NULLS FIRST, video_id)"

    return f"""
    SELECT video_id, video_title, video_desc, video_published_at::DATE AS published_date,
           duration_seconds,
           ifnull(COLUMNS(['view_count', 'like_count', 'comment_count']), {count_fill_value}),
           like_per_view, comment_per_view,
           {rank_by("rated.view_count")} AS rn_by_views,
           {rank_by("like_per_view")} AS rn_by_like_rate,
           {rank_by("comment_per_view")} AS rn_by_comment_rate,
           {rank_by("video_published_at")} AS rn_newest
    FROM (
        SELECT *, {LIKE_RATE} AS like_per_view, {COMMENT_RATE} AS comment_per_view
        FROM ({BRONZE_VIDEO_STATS}) SEMI JOIN {items_table} USING (video_id)
        WHERE video_title IS NOT NULL
    ) AS rated
    """


VIDEO_RANKINGS = _rankings("playlist_items", "0")

VIDEO_RANKINGS_WIDE = _rankings("playlist_items_wide", "NULL")

CONTENT_MIX = f"""
SELECT video_type, count(*) AS videos_count, sum(view_count)::BIGINT AS total_views, {MEAN_RATES},
       row_number() OVER (ORDER BY count(*) DESC, video_type) AS sort_position
FROM ({UNIQUE_VIDEOS})
GROUP BY video_type
"""

DURATION_DISTRIBUTION = rf"""
SELECT duration_bucket, count(*) AS videos_count, mean(duration_seconds) AS avg_duration_sec,
       row_number() OVER (ORDER BY regexp_extract(duration_bucket, '\d+')::INT) AS sort_position
FROM ({UNIQUE_VIDEOS})
GROUP BY duration_bucket
"""

UPLOAD_HEATMAP = f"""
SELECT dayofweek(video_published_at)::INT AS published_dow,
       hour(video_published_at)::INT AS published_hour,
       count(*) AS videos_count
FROM ({UNIQUE_VIDEOS})
WHERE published_dow IS NOT NULL
GROUP BY ALL
"""

PLAYLIST_PERFORMANCE = f"""
SELECT playlist_id, playlist_title, item_count AS item_count_declared, items_detected, channel_id,
       channel_title, playlist_thumbnail_url, leader.video_id AS top_video_id,
       leader.video_title AS top_video_title, leader.view_count AS top_video_views
FROM ({SILVER_PLAYLISTS}) LEFT JOIN (
    SELECT playlist_id, count(DISTINCT video_id) AS items_detected,
           first(entry ORDER BY view_count DESC NULLS FIRST, video_id) AS leader
    FROM ({SILVER_VIDEOS}) AS entry
    GROUP BY playlist_id
) USING (playlist_id)
"""

COMMENT_SENTIMENT = f"""
SELECT sentiment, count(*) AS comment_count,
       {_percent("count(*)", "(sum(count(*)) OVER ())")} AS percentage,
       mean(like_count) AS avg_likes, sum(like_count)::BIGINT AS total_likes,
       max(like_count) AS max_likes,
       mean(reply_count) AS avg_replies, sum(reply_count)::BIGINT AS total_replies,
       mean(comment_length) AS avg_length, max(comment_length) AS max_length,
       min(comment_length) AS min_length, mean(emoji_count) AS avg_emojis,
       mean(engagement_score) AS avg_engagement_score,
       max(engagement_score) AS max_engagement_score,
       row_number() OVER (ORDER BY count(*) DESC, sentiment) AS sort_position
FROM ({SILVER_COMMENTS})
GROUP BY sentiment
"""

COMMENT_TIMELINE = f"""
SELECT comment_date, count(*) AS daily_comments,
       count(DISTINCT author_name) AS unique_commenters,
       count(DISTINCT video_id) AS videos_with_comments,
       mean(like_count) AS avg_likes, sum(like_count)::BIGINT AS total_likes,
       mean(reply_count) AS avg_replies,
       {POSITIVES} AS positive_count, {NEGATIVES} AS negative_count, {NEUTRALS} AS neutral_count,
       {_percent("positive_count", "daily_comments")} AS positive_rate,
       mean(comment_length) AS avg_comment_length, mean(emoji_count) AS avg_emojis,
       mean(engagement_score) AS avg_engagement_score,
       row_number() OVER (ORDER BY comment_date DESC) AS sort_position
FROM (SELECT *, published_at::DATE::TIMESTAMP AS comment_date FROM ({SILVER_COMMENTS}))
WHERE comment_date IS NOT NULL
GROUP BY comment_date
"""

TOP_COMMENTED_VIDEOS = f"""
SELECT *, row_number() OVER (ORDER BY total_comments DESC, video_id) AS sort_position
FROM (
    SELECT video_id, video_title, video_published_at,
           count(DISTINCT comment_id) AS total_comments,
           mean(comments.like_count) AS avg_comment_likes,
           sum(reply_count)::BIGINT AS total_replies,
           mean(comment_length) AS avg_comment_length,
           mean(engagement_score) AS avg_engagement_score,
           {POSITIVES} AS positive_comments,
           {NEGATIVES} AS negative_comments,
           {NEUTRALS} AS neutral_comments,
           {_percent(f"({POSITIVES})", "count(*)")} AS positive_rate,
           {_percent(f"({NEGATIVES})", "count(*)")} AS negative_rate,
           {_percent("count(DISTINCT comment_id)", "max(view_count)", 4)} AS comment_rate,
           view_count, entries.like_count AS video_likes, comment_count AS api_comment_count,
           video_age_days AS days_since_published
    FROM ({SILVER_VIDEOS}) AS entries JOIN ({SILVER_COMMENTS}) AS comments USING (video_id)
    GROUP BY ALL
)
"""

TOP_COMMENTERS = f"""
SELECT *,
       row_number() OVER (ORDER BY total_comments DESC, author_name, author_channel_id)
           AS sort_position
FROM (
    SELECT author_name, author_channel_id,
           count(DISTINCT comment_id) AS total_comments,
           count(DISTINCT video_id) AS videos_commented,
           sum(like_count)::BIGINT AS total_likes_received,
           mean(like_count) AS avg_likes_per_comment,
           sum(reply_count)::BIGINT AS total_replies_received,
           mean(comment_length) AS avg_comment_length,
           sum(emoji_count)::BIGINT AS total_emojis_used,
           sum(mention_count)::BIGINT AS total_mentions,
           {POSITIVES} AS positive_comments,
           {NEGATIVES} AS negative_comments,
           {NEUTRALS} AS neutral_comments,
           min(published_at) AS first_comment_at, max(published_at) AS last_comment_at,
           max(published_at)::DATE - min(published_at)::DATE AS active_days,
           mean(engagement_score) AS avg_engagement_score
    FROM ({SILVER_COMMENTS})
    GROUP BY ALL
)
WHERE total_comments > 1
QUALIFY sort_position <= 100
"""
