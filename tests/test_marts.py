"""Test the marts against hand-computed results for a small example dataset."""

from datetime import datetime

from reelmart.layers import silver
from reelmart.plans import layers, marts
from reelmart.sources.tables import Store
from tests.comparison import assert_rows
from tests.inputs import comment


def test_silver_comments(spark, example_dir):
    scored_df = layers.silver_comments(spark, example_dir)
    assert_rows(
        scored_df.select(
            "comment_id", "sentiment", "comment_length", "engagement_score"
        ),
        [
            ("m1", "POSITIVE", 16, 2.5),
            ("m2", "NEGATIVE", 8, 0.625),
            ("m3", "NEUTRAL", 17, 2.0),
            ("m5", "POSITIVE", 2, 5.0),
        ],
    )


def test_comment_length_is_computed_before_text_cleaning(spark, make_input):
    scored_df = layers.silver_comments(
        spark, make_input(video_comments=[comment("m", text="   ")])
    )
    assert_rows(scored_df.select("comment_text", "comment_length"), [("", 3)])


def test_deduplicate_videos_matches_unique_videos_job(spark, odd_dir):
    deduplicated_df = silver.deduplicate_videos(layers.silver_videos(spark, odd_dir))
    assert_rows(deduplicated_df, layers.unique_videos(spark, odd_dir).collect())


def test_channel_overview(spark, example_dir):
    columns = [
        "channel_id",
        "avg_video_length_sec",
        "avg_like_per_view",
        "avg_comment_per_view",
    ]
    means = (992.25, 0.075, 0.01)
    overall_df = marts.channel_overview(spark, example_dir)
    assert_rows(overall_df.select(columns), [("c1", *means), ("c2", *means)])
    per_channel_df = marts.channel_overview_own_videos(spark, example_dir)
    assert_rows(
        per_channel_df.select(columns), [("c1", *means), ("c2", None, None, None)]
    )


def test_content_mix(spark, example_dir):
    assert_rows(
        marts.content_mix(spark, example_dir),
        [
            ("Normal videos", 2, 3000, 0.1, 0.015, 1),
            ("Live", 1, 500, 0.05, 0.0, 2),
            ("Private videos", 1, None, None, None, 3),
            ("Shorts", 1, 0, None, None, 4),
        ],
    )


def test_duration_distribution(spark, example_dir):
    expected = [("0-1m", 1, 59.0, 1), ("1-5m", 2, 155.0, 2), ("60m+", 2, 3600.0, 3)]
    assert_rows(marts.duration_distribution(spark, example_dir), expected)


def test_upload_heatmap(spark, example_dir):
    assert_rows(
        marts.upload_heatmap(spark, example_dir), [(0, 10, 2), (1, 23, 1), (6, 0, 1)]
    )


def test_video_rankings(spark, example_dir):
    ranked_df = marts.video_rankings(spark, example_dir)
    assert_rows(
        ranked_df.select(
            "video_id", "like_count", "like_per_view", *ranked_df.columns[-4:]
        ),
        [
            ("v1", 100, 0.1, 2, 3, 3, 4),
            ("v2", 0, None, 4, 1, 1, 3),
            ("v3", 25, 0.05, 3, 4, 4, 2),
            ("v4", 0, None, 1, 2, 2, 1),
        ],
    )


def test_video_rankings_with_nulls_last(spark, example_dir):
    ranked_df = marts.video_rankings(spark, example_dir, nulls_first=False)
    expected = [("v1", 1), ("v3", 2), ("v2", 3), ("v4", 4)]
    assert_rows(ranked_df.select("video_id", "rn_by_like_rate"), expected)


def test_playlist_performance(spark, example_dir):
    columns = ["playlist_id", "items_detected", "top_video_id"]
    other_playlists = [("p2", 3, "v4"), ("p3", None, None)]
    nulls_first_df = marts.playlist_performance(spark, example_dir)
    assert_rows(nulls_first_df.select(columns), [("p1", 3, "v9"), *other_playlists])
    nulls_last_df = marts.playlist_performance(spark, example_dir, nulls_first=False)
    assert_rows(nulls_last_df.select(columns), [("p1", 3, "v1"), *other_playlists])


def test_comment_sentiment(spark, example_dir):
    sentiment_df = marts.comment_sentiment(spark, example_dir)
    assert_rows(
        sentiment_df.select(
            "sentiment", "comment_count", "percentage", "sort_position"
        ),
        [("POSITIVE", 2, 50.0, 1), ("NEGATIVE", 1, 25.0, 2), ("NEUTRAL", 1, 25.0, 3)],
    )


def test_comment_timeline(spark, example_dir):
    timeline_df = marts.comment_timeline(spark, example_dir)
    assert_rows(
        timeline_df.select(
            "comment_date", "daily_comments", "positive_rate", "sort_position"
        ),
        [(datetime(2024, 2, 2), 2, 50.0, 1), (datetime(2024, 2, 1), 1, 100.0, 2)],
    )


def test_top_commented_videos_with_and_without_fan_out(spark, example_dir):
    columns = [
        "video_id",
        "total_comments",
        "total_replies",
        "positive_comments",
        "comment_rate",
    ]
    fan_out_df = marts.top_commented_videos(spark, example_dir)
    assert_rows(
        fan_out_df.select(columns), [("v1", 2, 6, 2, 0.2), ("v4", 1, 0, 0, 0.05)]
    )
    no_fan_out_df = marts.top_commented_videos(spark, example_dir, fan_out=False)
    assert_rows(
        no_fan_out_df.select(columns), [("v1", 2, 3, 1, 0.2), ("v4", 1, 0, 0, 0.05)]
    )


def test_top_commenters(spark, example_dir):
    columns = [
        "author_channel_id",
        "total_comments",
        "active_days",
        "avg_engagement_score",
    ]
    assert_rows(
        marts.top_commenters(spark, example_dir).select(columns), [("a1", 2, 1, 1.5625)]
    )


def test_mart_overwrites_existing_table(spark, odd_dir, example_dir, output):
    marts.upload_heatmap(spark, odd_dir, output)
    marts.upload_heatmap(spark, example_dir, output)
    assert Store(spark, output).table("upload_heatmap").read().count() == 3
