"""Check that every job with a SQL equivalent returns the same schema and rows as that query."""

import pytest

from reelmart.plans import (
    csv,
    csv_sql,
    daily,
    daily_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    layers,
    layers_sql,
    marts,
    marts_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tests.comparison import assert_matches_sql

SQL_BY_JOB = {
    daily.daily_run: daily_sql.DAILY_SUMMARY,
    warehouse.refresh_warehouse: warehouse_sql.RELATION_ROW_COUNTS,
    warehouse.refresh_warehouse_wide: warehouse_sql.RELATION_ROW_COUNTS_WIDE,
    warehouse.resume_refresh: warehouse_sql.RESUMED_RELATIONS,
    warehouse.build_bronze_layer: warehouse_sql.BRONZE_CHECK_RESULTS,
    warehouse.build_silver_layer: warehouse_sql.SILVER_CHECK_RESULTS,
    warehouse.build_gold_layer: warehouse_sql.GOLD_CHECK_RESULTS,
    warehouse.quality_report: warehouse_sql.QUALITY_REPORT,
    warehouse.snapshot_warehouse: warehouse_sql.FIRST_SNAPSHOT_ROW_COUNTS,
    marts.channel_overview: marts_sql.CHANNEL_OVERVIEW,
    marts.channel_overview_own_videos: marts_sql.CHANNEL_OVERVIEW_OWN_VIDEOS,
    marts.video_rankings: marts_sql.VIDEO_RANKINGS,
    marts.video_rankings_wide: marts_sql.VIDEO_RANKINGS_WIDE,
    marts.content_mix: marts_sql.CONTENT_MIX,
    marts.duration_distribution: marts_sql.DURATION_DISTRIBUTION,
    marts.upload_heatmap: marts_sql.UPLOAD_HEATMAP,
    marts.playlist_performance: marts_sql.PLAYLIST_PERFORMANCE,
    marts.comment_sentiment: marts_sql.COMMENT_SENTIMENT,
    marts.comment_timeline: marts_sql.COMMENT_TIMELINE,
    marts.top_commented_videos: marts_sql.TOP_COMMENTED_VIDEOS,
    marts.top_commenters: marts_sql.TOP_COMMENTERS,
    layers.bronze_channels: layers_sql.BRONZE_CHANNELS,
    layers.bronze_playlists: layers_sql.BRONZE_PLAYLISTS,
    layers.bronze_playlist_items: layers_sql.BRONZE_PLAYLIST_ITEMS,
    layers.bronze_playlist_items_wide: layers_sql.BRONZE_PLAYLIST_ITEMS_WIDE,
    layers.bronze_video_stats: layers_sql.BRONZE_VIDEO_STATS,
    layers.bronze_comments: layers_sql.BRONZE_COMMENTS,
    layers.silver_playlists: layers_sql.SILVER_PLAYLISTS,
    layers.silver_videos: layers_sql.SILVER_VIDEOS,
    layers.silver_videos_wide: layers_sql.SILVER_VIDEOS_WIDE,
    layers.unique_videos: layers_sql.UNIQUE_VIDEOS,
    layers.silver_comments: layers_sql.SILVER_COMMENTS,
    ingest.ingest_crawl: ingest_sql.INGESTED_ROWS,
    ingest.flatten_channels: ingest_sql.FLAT_CHANNELS,
    ingest.flatten_playlists: ingest_sql.FLAT_PLAYLISTS,
    ingest.flatten_playlist_items: ingest_sql.FLAT_PLAYLIST_ITEMS,
    ingest.flatten_video_stats: ingest_sql.FLAT_VIDEO_STATS,
    ingest.flatten_comments: ingest_sql.FLAT_COMMENTS,
    ingest.incomplete_requests: ingest_sql.INCOMPLETE_REQUESTS,
    ingest.videos_to_fetch: ingest_sql.VIDEOS_TO_FETCH,
    ingest.video_requests: ingest_sql.VIDEO_REQUESTS,
    ingest.top_viewed_videos: ingest_sql.TOP_VIEWED_VIDEOS,
    ingest.sample_comments: ingest_sql.COMMENTS_WITHIN_BUDGET,
    csv.export_clean_table: csv_sql.CLEAN_COMMENTS,
    history.snapshot_videos: history_sql.VIDEO_VERSIONS,
    history.snapshot_playlists: history_sql.PLAYLIST_VERSIONS,
    history.snapshot_comments: history_sql.COMMENT_VERSIONS,
    history.video_change_feed: history_sql.VIDEO_CHANGES,
    history.comments_by_video_version: history_sql.COMMENTS_BY_VIDEO_VERSION,
    history.append_video_history: history_sql.VIDEO_HISTORY_AFTER_RUN,
    history.append_crawl_log: history_sql.CRAWL_LOG_AFTER_RUN,
    history.last_crawl_times: history_sql.LAST_CRAWL_TIMES,
    history.crawl_gaps: history_sql.CRAWL_GAPS,
    history.upsert_video_stats: history_sql.MERGED_VIDEO_STATS,
    history.incremental_comment_timeline: history_sql.TIMELINE_AFTER_BATCH,
    quality.strict_cast_errors: quality_sql.STRICT_CAST_ERRORS,
    quality.check_not_null: quality_sql.MISSING_VALUES,
    quality.check_unique: quality_sql.DUPLICATE_IDS,
    quality.check_relationships: quality_sql.ORPHAN_KEYS,
    quality.check_accepted_values: quality_sql.ENUMERATED_VALUES,
    quality.check_accepted_range: quality_sql.VALUES_OUT_OF_RANGE,
    quality.check_unique_combination: quality_sql.DUPLICATE_COMBINATIONS,
    reports.channel_scorecard: reports_sql.CHANNEL_SCORECARD,
    reports.channel_video_rankings: reports_sql.CHANNEL_VIDEO_RANKINGS,
    reports.content_rollup: reports_sql.CONTENT_ROLLUP,
    reports.channel_sentiment_trend: reports_sql.CHANNEL_SENTIMENT_TREND,
    reports.channel_top_commenters: reports_sql.CHANNEL_TOP_COMMENTERS,
    reports.channel_audience_overlap: reports_sql.CHANNEL_AUDIENCE_OVERLAP,
    reports.commenter_retention: reports_sql.COMMENTER_RETENTION,
    reports.playlist_overlap: reports_sql.PLAYLIST_OVERLAP,
    reports.playlist_families: reports_sql.PLAYLIST_FAMILIES,
    reports.sentiment_term_hits: reports_sql.SENTIMENT_TERM_HITS,
    reports.comment_coverage: reports_sql.COMMENT_COVERAGE,
    reports.comment_response_curve: reports_sql.COMMENT_RESPONSE_CURVE,
    reports.video_daily_growth: reports_sql.VIDEO_DAILY_GROWTH,
    reports.trending_videos: reports_sql.TRENDING_VIDEOS,
    reports.view_forecast: reports_sql.VIEW_FORECAST,
    streams.stream_page_ingest: ingest_sql.FLAT_COMMENTS,
    streams.stream_silver_comments: layers_sql.SILVER_COMMENTS,
    streams.stream_latest_comments: streams_sql.LATEST_COMMENTS,
    streams.stream_comment_timeline: streams_sql.DAILY_COMMENTS,
    streams.stream_channel_sentiment: streams_sql.CHANNEL_SENTIMENT,
    streams.stream_comment_bursts: streams_sql.COMMENT_BURSTS,
    streams.stream_commenter_sessions: streams_sql.COMMENTER_SESSIONS,
    streams.stream_view_milestones: streams_sql.VIEW_MILESTONES,
}

LAYER_AND_MART_JOBS = [
    job for job in SQL_BY_JOB if job.__module__ in (layers.__name__, marts.__name__)
]


@pytest.mark.parametrize("job", LAYER_AND_MART_JOBS)
def test_job_matches_sql_on_sample_data(spark, medium_dir, job):
    assert_matches_sql(job(spark, medium_dir), SQL_BY_JOB[job], medium_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_on_edge_cases(spark, odd_dir, job):
    result = job(spark, odd_dir)
    assert_matches_sql(result, SQL_BY_JOB[job], odd_dir, allow_empty=False)
