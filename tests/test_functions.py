"""Tests for column expressions on hand-picked values. Malformed values are synthetic."""

from datetime import date, datetime, timedelta, timezone

import pytest

from reelmart.functions import dates, metrics, parsing, text, videos
from reelmart.functions.sentiment import Lexicon, sentiment
from tests.inputs import create_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against a dict of inputs to expected outputs."""

    def assert_expression(expression, cases: dict, schema: str = "a string"):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = create_dataframe(spark, schema, rows)
        results = [row[0] for row in df.select(expression(*df.columns)).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_expression


def test_read_time(check):
    noon = datetime(2024, 2, 29, 12)
    valid = [
        "2024-02-29T12:00:00Z",
        " 2024-02-29 12:00:00 ",
        "2024-02-29T12:00:00.0-07:00",
    ]
    invalid = [
        None,
        "",
        "unknown",
        "2024-02-29",
        "2024-02-30T12:00:00Z",
        "2024-02-29T24:00:00",
    ]
    invalid += [
        "2024-02-29T12:00:00.1234567",
        "2024-02-29T12:00:00\n",
        "0000-01-01T00:00:00",
    ]
    invalid += [
        "2024-2-29T12:00:00",
        "2024-02-29T12:00:00 UTC",
        "２０２４-02-29T12:00:00",
    ]
    fractional = {"2024-02-29 12:00:00.12345+00:00": noon.replace(microsecond=123450)}
    check(
        parsing.read_time,
        dict.fromkeys(valid, noon) | dict.fromkeys(invalid) | fractional,
    )


def test_read_count(check):
    valid = {
        "12": 12,
        "007": 7,
        " +3 ": 3,
        "12.5": 13,
        "-12.5": -13,
        "0.4" + "9" * 20: 0,
    }
    valid |= {"1e3": 1000, "1.23E+04": 12300, "5e-1": 1, "1e-999999999": 0, "0e99": 0}
    valid |= {str(2**63 - 1): 2**63 - 1, f"-{2**63}.4": -(2**63)}
    invalid = [
        None,
        "",
        " ",
        "n/a",
        "1,200",
        "\t1",
        "1\n",
        "１２",
        "NaN",
        "1d",
        "0x10",
        ".",
    ]
    invalid += [str(2**63), f"{2**63 - 1}.5", "1e999999999999"]
    check(parsing.read_count, valid | dict.fromkeys(invalid))


def test_integer_or_zero(check):
    invalid = [None, "", "1.0", "1e3", " 1", "true", str(2**63)]
    check(parsing.integer_or_zero, {"12": 12, "-3": -3} | dict.fromkeys(invalid, 0))


def test_duration_seconds(check):
    cases = {
        "PT1H2M3S": 3723,
        "P1DT2H": 7200,
        "PT1.5S": 5,
        "P2MT3M": 120,
        f"PT{2**62}H": None,
    }
    check(parsing.duration_seconds, cases | dict.fromkeys(["P0D", "", None, "pt5s"], 0))


def test_duration_bucket(check):
    cases = {
        59: "0-1m",
        60: "1-5m",
        299: "1-5m",
        300: "5-15m",
        900: "15-30m",
        1800: "30-60m",
    }
    check(
        videos.duration_bucket,
        cases | {3599: "30-60m", 3600: "60m+", None: "60m+"},
        "a long",
    )


def test_video_type(check):
    cases = {
        (datetime(2024, 1, 1), 10): "Live",
        (None, 59): "Shorts",
        (None, 60): "Normal videos",
        (None, None): "Private videos",
    }
    check(videos.video_type, cases, "start timestamp_ntz, seconds long")


def test_sentiment(check):
    cases = {
        "LOVE it, bad mix": "POSITIVE",
        "ĐỈNH": "POSITIVE",
        "❤️": "POSITIVE",
        "": "NEUTRAL",
    }
    check(
        sentiment,
        cases | {"whatever": "NEGATIVE", "tệ": "NEGATIVE", "te\u0323\u0302": "NEUTRAL"},
    )


def test_sentiment_with_custom_lexicon(check):
    lexicon = Lexicon(positive=(), negative=("100%",))
    check(
        lambda column: sentiment(column, lexicon),
        {"love 100%": "NEGATIVE", "1000": "NEUTRAL"},
    )


def test_text_counts(check):
    check(
        text.emoji_count,
        {"🔥🔥": 2, "👍🏽": 2, "❤️": 0, "🥰": 0, "a🚀": 1, "": 0, None: None},
    )
    check(
        text.mention_count, {"@Đức @hòa a@b.co": 2, "@ @@a@_": 2, "none": 0, None: None}
    )
    check(text.number_count, {"12:34 x 5": 3, "２０": 0, None: None})
    check(text.text_length, {"🔥é": 2, "   ": 3})


def test_normalize_whitespace_is_ascii_only(check):
    cases = {
        " a \t\r\n b\x0bc ": "a b c",
        "   ": "",
        "a\u00a0b": "a\u00a0b",
        None: None,
    }
    check(text.normalize_whitespace, cases)


def test_clean_text(check):
    unchanged = {value: value for value in ("NaN", "banana", "a\u200bb")}
    normalized = {"a\u00a0\u2028\x1fb\n": "a b"}
    check(
        text.clean_text,
        unchanged | normalized | dict.fromkeys([None, "nan", "\u3000nan "], ""),
    )


def test_percent_rounds_ties_away_from_zero(check):
    cases = {
        (1, 32): 3.13,
        (201, 20_000): 1.01,
        (23, 4000): 0.58,
        (1, -32): -3.13,
        (1, 3): 33.33,
    }
    check(
        metrics.percent,
        cases | {(1, 0): None, (1, None): None},
        "part long, whole long",
    )


def test_engagement_score(check):
    cases = {
        (3, 2, 0, 16): 2.5,
        (0, 0, 1, 4): 0.5,
        (None, 2, 0, 16): None,
        (3, 2, 0, 0): 0.0,
    }
    check(metrics.engagement_score, cases, "a long, b long, c long, d long")


def test_date_functions_ignore_session_timezone(check):
    # This hour does not exist in the session time zone because daylight saving time starts.
    dst_gap = datetime(2024, 3, 10, 2, 30)
    check(dates.midnight_of, {dst_gap: datetime(2024, 3, 10)}, "a timestamp_ntz")
    check(dates.month_of, {datetime(2024, 3, 1): date(2024, 3, 1)}, "a timestamp_ntz")
    check(
        dates.weekday_from_sunday,
        {dst_gap: 0, datetime(2024, 3, 9): 6},
        "a timestamp_ntz",
    )
    across_dst = (datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4))
    check(
        dates.seconds_between, {across_dst: 10_800}, "a timestamp_ntz, b timestamp_ntz"
    )
    check(
        lambda ts: dates.period_number(ts, 1),
        {dst_gap: 1_710_037_800},
        "a timestamp_ntz",
    )
    across_midnight = (datetime(2024, 3, 9, 23, 59), datetime(2024, 3, 10, 0, 1))
    check(dates.days_between, {across_midnight: 1}, "a timestamp_ntz, b timestamp_ntz")


def test_seconds_between_rounds_down(check):
    start = datetime(2024, 1, 1)
    seconds = {-1: -1, 0: 0, 999_999: 0, 1_000_000: 1, -1_000_000: -1}
    cases = {
        (start, start + timedelta(microseconds=micros)): seconds[micros]
        for micros in seconds
    }
    max_range = {(datetime.min, datetime.max): 315_537_897_599}
    check(dates.seconds_between, cases | max_range, "a timestamp_ntz, b timestamp_ntz")


def test_run_scoped_id_is_in_utc(check):
    run_time = datetime(2025, 1, 1, 7, tzinfo=timezone(timedelta(hours=7)))
    check(
        lambda column: dates.run_scoped_id(run_time, column),
        {"v1": "v1_20250101_000000"},
    )
