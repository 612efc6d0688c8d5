"""Test reports and quality checks against hand-computed results. All input data is synthetic."""

from datetime import date, datetime

import pytest

from reelmart.plans import history, ingest, layers, marts, quality, reports, streams
from tests.comparison import assert_rows
from tests.inputs import (
    CHANNEL_TOTALS,
    comment,
    item,
    make_api_page,
    video,
    write_tables,
)

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
NEW_YEAR = datetime(2025, 1, 1)


def december_date(day: int, hour: int | None = None):
    return date(2024, 12, day) if hour is None else datetime(2024, 12, day, hour)


def reading(video_id: str, snapshot_at: datetime, view_count: int) -> dict:
    counters = {"view_count": view_count, "like_count": 1, "comment_count": 0}
    return {"video_id": video_id, "snapshot_at": snapshot_at, **counters}


def crawl(entity_id: str, crawled_at: datetime, status: str) -> dict:
    entity = {"entity_type": "videos", "entity_id": entity_id}
    return {
        "crawl_id": f"{entity_id}{crawled_at}",
        "last_crawl_at": crawled_at,
        "status": status,
        **entity,
    }


V1 = video("v1", "PT2M", "100", "10", "4", "2024-01-01T00:00:00Z")
V2 = video("v2", "PT30S", "100", "50", "0", "2024-02-01T00:00:00Z")
V3 = video("v3", "PT30S", "n/a", "-1", "1")

# Channel c1's playlists contain v1 (twice), v2 and v3; c2's contain v1 and private v9; c3 has none.
INPUT_TABLES = {
    "channels": [
        {"channel_id": "c1", "title": "One", **CHANNEL_TOTALS},
        {"channel_id": "c2", "title": "Two", **CHANNEL_TOTALS},
        {"channel_id": "c3", "title": "Three", **CHANNEL_TOTALS, "videocount": "1,200"},
    ],
    "playlists": [
        {"playlist_id": "p1", "channel_id": "c1"},
        {"playlist_id": "p2", "channel_id": "c2", "item_count": "1"},
        {"playlist_id": "p2", "channel_id": "c2", "item_count": "2"},
    ],
    "playlist_items": [
        item("p1", "v1", position="0"),
        item("p1", "v1", position="1"),
        item("p1", "v2", position="1.0"),
        item("p1", "v3", position="2"),
        item("p2", "v1"),
        item("p2", "v9"),
        item("lost", "V1"),
    ],
    "playlist_items_wide": [
        {
            "playlistitem_id": "w1",
            "playlist_id": "p1",
            "video_id": "v1",
            "video_title": "Stale",
        },
        {"playlistitem_id": "w2", "video_id": "v3", "position_in_playlist": "3.0"},
        {"channel_id": "c9", "position_in_playlist": "third"},
    ],
    "video_stats": [V1, V2, V3],
    "video_loads": [
        V1
        | {"loaded_at": december_date(1, 0), "view_count": "90", "video_title": "Old"},
        V2 | {"loaded_at": december_date(1, 0)},
        V1 | {"loaded_at": december_date(8, 0), "view_count": "1e2"},
        V1 | {"loaded_at": december_date(8, 0)},
    ],
    "video_comments": [
        comment("m1", "v1", "a1", "love it", at="2024-01-01T00:59:59.900Z"),
        comment("m1", "v1", "a1", "love it", at="2024-01-01T00:59:59.900Z"),
        comment("m2", "v1", "a1", "BAD, bad", at="2024-01-07T00:00:00Z"),
        comment("m3", "v1", "a2", "ok", at="2024-01-08T00:00:00Z"),
        comment("m3", "v2", "a2", "great, not bad", at="2024-01-31T23:59:59.500Z"),
        comment("m4", "v7", "a1", "x" * 10_001, at="2024-03-01T00:00:00Z"),
        comment("m5", "v3", "a3", None),
    ],
    "video_history": [
        reading("v1", december_date(18, 6), 900),
        reading("v1", december_date(19, 6), 20_000),
        reading("v1", december_date(19, 9), 1000),
        reading("v1", december_date(21, 6), 1200),
        reading("v2", december_date(18, 6), 1000),
        reading("v2", december_date(19, 6), 1100),
        reading("v2", december_date(19, 6), 1100),
        reading("v2", december_date(20, 6), 1106),
    ],
    "crawl_metadata": [
        crawl("c1", december_date(26, 1), "FAILED"),
        crawl("c1", december_date(26, 1), "FAILED"),
        crawl("c1", december_date(28, 1), "FAILED"),
        crawl("c1", december_date(28, 2), "SUCCESS"),
        crawl("c1", december_date(30, 1), "FAILED"),
        crawl("c2", december_date(31, 1), "SUCCESS"),
    ],
    "api_pages": [
        make_api_page(
            1, "channels", "c1", {"items": [{"snippet": {"title": "Replaced"}}]}
        ),
        make_api_page(
            2,
            "channels",
            "c1",
            {"items": [{"id": "x", "statistics": {"viewCount": "7"}}, {}]},
        ),
        make_api_page(
            3,
            "playlists",
            "c1",
            {"items": [{}, {"id": "p", "contentDetails": {"itemCount": 2.5}}]},
        ),
        make_api_page(
            4,
            "playlist_items",
            "p1",
            {
                "items": [
                    {"id": "i1"},
                    {"id": "i2", "contentDetails": {"videoId": "v1"}},
                ]
            },
        ),
    ],
}

EXPECTED_ROWS_BY_JOB = {
    reports.channel_scorecard: [
        ("c1", "One", 3, 200, 60.0, 0.3, 0.02, 5, 3, 1),
        ("c2", "Two", 2, 100, 120.0, 0.1, 0.04, 4, 2, 1),
        ("c3", "Three", 0, None, None, None, None, 0, 0, 0),
    ],
    reports.channel_video_rankings: [
        ("c1", "v1", 100, 1, 2, 2, 0.5),
        ("c1", "v2", 100, 2, 1, 1, 1.0),
        ("c1", "v3", None, 3, 3, 3, 1.0),
        ("c2", "v1", 100, 1, 1, 1, 1.0),
    ],
    reports.content_rollup: [
        ("type", "c1", JAN, "Normal videos", 1, 100, 10),
        ("type", "c1", FEB, "Shorts", 1, 100, 50),
        ("type", "c1", None, "Shorts", 1, None, -1),
        ("type", "c2", JAN, "Normal videos", 1, 100, 10),
        ("type", "c2", None, "Private videos", 1, None, None),
        ("month", "c1", JAN, None, 1, 100, 10),
        ("month", "c1", FEB, None, 1, 100, 50),
        ("month", "c1", None, None, 1, None, -1),
        ("month", "c2", JAN, None, 1, 100, 10),
        ("month", "c2", None, None, 1, None, None),
        ("channel", "c1", None, None, 3, 200, 59),
        ("channel", "c2", None, None, 2, 100, 10),
        ("all", None, None, None, 4, 200, 59),
    ],
    reports.channel_sentiment_trend: [
        *[(channel, JAN, 2, 2, 0, 2, 1.0) for channel in ("c1", "c2")],
        *[(channel, date(2024, 1, 7), 1, 0, 1, 3, 1 / 3) for channel in ("c1", "c2")],
        *[(channel, date(2024, 1, 8), 1, 0, 0, 2, -0.5) for channel in ("c1", "c2")],
        ("c1", date(2024, 1, 31), 1, 1, 0, 1, 1.0),
    ],
    reports.channel_top_commenters: [
        (channel, 1, "@a1", "a1", 2, 1, datetime(2024, 1, 7))
        for channel in ("c1", "c2")
    ],
    reports.commenter_retention: [(JAN, 0, 2, 2, 1.0), (JAN, 2, 1, 2, 0.5)],
    reports.comment_coverage: [
        ("v1", True, 4, 3, 3, 0.75),
        ("v2", True, 0, 1, 1, None),
        ("v3", True, 1, 1, 0, 1.0),
        ("v7", False, None, 1, 1, None),
    ],
    reports.comment_response_curve: [
        ("v1", 4, 3599, 3599, 604_800, 2, 2, 3),
        ("v2", 1, -1, -1, -1, 1, 1, 1),
    ],
    reports.video_daily_growth: [
        ("v1", december_date(18), 900, 1, 0, None, None, None, None, None),
        ("v1", december_date(19), 1000, 1, 0, 1, 100, 0, 0, 100.0),
        ("v1", december_date(21), 1200, 1, 0, 2, 200, 0, 0, 100.0),
        ("v2", december_date(18), 1000, 1, 0, None, None, None, None, None),
        ("v2", december_date(19), 1100, 1, 0, 1, 100, 0, 0, 100.0),
        ("v2", december_date(20), 1106, 1, 0, 1, 6, 0, 0, 6.0),
    ],
    reports.trending_videos: [
        (december_date(19), 1, "v1", "Title of v1", 100.0, None),
        (december_date(19), 2, "v2", "Title of v2", 100.0, None),
        (december_date(20), 1, "v2", "Title of v2", 6.0, 2),
        (december_date(21), 1, "v1", "Title of v1", 100.0, None),
    ],
    reports.view_forecast: [
        ("v1", 3, december_date(21), 1200, 1900.0),
        ("v2", 3, december_date(20), 1106, 3206 / 3 + 8 * 53),
    ],
    history.video_change_feed: [
        ("v1", december_date(1, 0), "insert", None),
        ("v2", december_date(1, 0), "insert", None),
        ("v1", december_date(8, 0), "update", "video_title,view_count"),
        ("v2", december_date(8, 0), "delete", None),
        ("v2", NEW_YEAR, "insert", None),
        ("v3", NEW_YEAR, "insert", None),
    ],
    history.crawl_gaps: [
        ("videos", "c1", december_date(26), december_date(27), 2, 1),
        ("videos", "c1", december_date(29), december_date(31), 3, 1),
    ],
    history.last_crawl_times: [
        ("videos", "c1", december_date(30, 1)),
        ("videos", "c2", december_date(31, 1)),
    ],
    ingest.videos_to_fetch: [
        ("V1", 1, False),
        ("v1", 2, True),
        ("v2", 1, True),
        ("v3", 1, True),
        ("v9", 1, False),
    ],
    ingest.video_requests: [(1, "V1,v1,v2,v3,v9", 5)],
    ingest.top_viewed_videos: [
        ("c1", 1, "v1", 100),
        ("c1", 2, "v2", 100),
        ("c1", 3, "v3", 0),
        ("c2", 1, "v1", 100),
    ],
    ingest.flatten_channels: [(2, 1, "c1", "", "", "", "", 0, 7, 0, "")],
    ingest.flatten_playlists: [(3, 2, "p", "", "", "", "c1", "", 0)],
    ingest.flatten_playlist_items: [(4, 2, "i2", "p1", "v1", "", 0, "")],
    layers.bronze_playlist_items_wide: [
        ("w1", "p1", "v1", "Stale", None, None, None, None, None, None),
        ("w2", None, "v3", None, None, None, None, 3, None, None),
        (None, None, None, None, None, None, None, None, None, "c9"),
    ],
    quality.check_not_null: [
        ("video_comments", "comment_text", "m5"),
        ("bronze_channels", "video_count", "c3"),
        ("bronze_video_stats", "view_count", "v3"),
    ],
    quality.check_unique: [
        ("playlists", "playlist_id", "p2", 2, 2),
        ("playlist_items", "id", "p1-v1", 2, 2),
        ("video_comments", "comment_id", "m1", 2, 1),
        ("video_comments", "comment_id", "m3", 2, 2),
    ],
    quality.check_relationships: [
        ("playlist_items", "playlist_id", "playlists", "lost", 1),
        ("video_comments", "video_id", "playlist_items", "v7", 1),
    ],
    quality.check_accepted_values: [
        ("silver_comments", "sentiment", "POSITIVE", 3, True),
        ("silver_comments", "sentiment", "NEGATIVE", 1, True),
        ("silver_comments", "sentiment", "NEUTRAL", 2, True),
        ("silver_videos", "video_type", "Normal videos", 4, True),
        ("silver_videos", "video_type", "Shorts", 2, True),
        ("silver_videos", "video_type", "Private videos", 3, True),
        ("silver_videos", "duration_bucket", "1-5m", 4, True),
        ("silver_videos", "duration_bucket", "0-1m", 2, True),
        ("silver_videos", "duration_bucket", "60m+", 3, True),
        ("crawl_metadata", "status", "SUCCESS", 2, True),
        ("crawl_metadata", "status", "FAILED", 4, False),
    ],
    quality.check_accepted_range: [
        ("silver_comments", "comment_length", "m4", 10_001),
        ("bronze_video_stats", "like_count", "v3", -1),
    ],
    quality.check_unique_combination: [
        ("playlist_id,video_id", "p1", "v1", 2),
        ("playlist_id,position_in_playlist", "p1", "1", 2),
        ("playlist_id,position_in_playlist", "p2", None, 2),
    ],
    streams.stream_view_milestones: [
        ("v1", 1000, december_date(19, 6), True),
        ("v1", 10_000, december_date(19, 6), True),
        ("v2", 1000, december_date(18, 6), False),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, worked_dir, job):
    assert_rows(job(spark, worked_dir), EXPECTED_ROWS_BY_JOB[job])


def test_sentiment_term_is_counted_once_per_comment(spark, worked_dir):
    term_hits_df = reports.sentiment_term_hits(spark, worked_dir)
    assert term_hits_df.count() == 16
    matched_terms_df = term_hits_df.filter("n_comments > 0").drop("polarity")
    assert_rows(
        matched_terms_df, [("love", 2, 2, 0), ("bad", 2, 1, 1), ("great", 1, 0, 1)]
    )


def test_wide_playlist_items_are_enriched_from_video_stats(spark, worked_dir):
    videos_df = layers.silver_videos_wide(spark, worked_dir)
    assert_rows(
        videos_df.select("channel_id", "video_title", "video_age_days", "video_type"),
        [
            (None, "Title of v1", 366, "Normal videos"),
            (None, "Title of v3", None, "Shorts"),
            ("c9", None, None, "Private videos"),
        ],
    )
    rankings_df = marts.video_rankings_wide(spark, worked_dir)
    expected = [("v3", None, 1, 1), ("v1", 100, 2, 2)]
    assert_rows(
        rankings_df.select("video_id", "view_count", "rn_by_views", "rn_newest"),
        expected,
    )


def test_comment_burst_window_includes_start_and_excludes_end(spark, make_input):
    times = ["10:00:00", "10:00:00", "10:20:00", "10:40:00", "10:59:59", "11:00:00"]
    rows = [comment("m", text="bad", at=f"2024-12-01T{time}Z") for time in times]
    bursts_df = streams.stream_comment_bursts(spark, make_input(video_comments=rows))
    assert_rows(bursts_df, [("v1", december_date(1, 10), december_date(1, 11), 5, 5)])
