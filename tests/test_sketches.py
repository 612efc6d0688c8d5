"""Test that sketch estimates stay within their stated error bounds of the exact values."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from reelmart.plans import reports
from reelmart.plans.dataset import Dataset
from tests.inputs import comment


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def comments(spark, data_dir):
    return Dataset(spark, data_dir).comments.collect()


def test_audience_reach(spark, data_dir, comments):
    dated_comments = [row for row in comments if row.published_at]
    first_day = min(row.published_at for row in dated_comments).date()
    rows_by_period = defaultdict(list)
    for row in dated_comments:
        day = row.published_at.date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", first_day)):
            rows_by_period[period].append(row)

    estimates = reports.approx_audience_reach(spark, data_dir).collect()
    assert sorted((row.grain, row.period_start) for row in estimates) == sorted(
        rows_by_period
    )
    for grain, period_start, n_comments, approx_commenters, approx_videos in estimates:
        rows = rows_by_period[grain, period_start]
        author_names = {row.author_name for row in rows} - {None}
        assert n_comments == len(rows)
        assert approx_commenters == pytest.approx(len(author_names), rel=0.05)
        assert approx_videos == pytest.approx(
            len({row.video_id for row in rows}), rel=0.05
        )


def test_engagement_quantiles(spark, data_dir, comments):
    values_by_group = defaultdict(list)
    for row in comments:
        for metric in (
            "like_count",
            "reply_count",
            "comment_length",
            "engagement_score",
        ):
            if row[metric] is not None:
                values_by_group[row.sentiment, metric].append(row[metric])

    estimates = reports.approx_engagement_quantiles(spark, data_dir).collect()
    assert len(estimates) == 3 * len(values_by_group)
    for sentiment, metric, pct, n_values, estimate in estimates:
        values = sorted(values_by_group[sentiment, metric])
        low, high = (
            math.ceil(Fraction(2 * pct + sign, 200) * len(values)) for sign in (-1, 1)
        )
        assert n_values == len(values)
        assert values[low - 1] <= estimate <= values[high - 1]


def assert_heavy_hitters(spark, data_dir):
    comments = (
        Dataset(spark, data_dir)
        .comments.select("video_id", "author_channel_id")
        .collect()
    )
    estimates = reports.approx_heavy_hitters(spark, data_dir).collect()
    for dimension, column in (("video", "video_id"), ("author", "author_channel_id")):
        counts = Counter(row[column] for row in comments if row[column])
        total, reported = counts.total(), [
            row for row in estimates if row.dimension == dimension
        ]
        heavy_hitters = {key for key, count in counts.items() if count >= 0.002 * total}
        assert heavy_hitters and heavy_hitters <= {row.key_value for row in reported}
        for row in reported:
            assert row.n_total == total
            assert counts[row.key_value] >= 0.001 * total
            assert abs(row.approx_comments - counts[row.key_value]) <= 0.001 * total


def test_heavy_hitters(spark, data_dir):
    assert_heavy_hitters(spark, data_dir)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, make_input):
    rows = [
        comment(f"m{n}", f"v{n % 400}", f"a{n if n % 3 else n % 450}")
        for n in range(60_000)
    ]
    assert_heavy_hitters(spark, make_input(video_comments=rows))
