"""Streams resume from their checkpoints without losing or doubling rows."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.plans import streams
from reelmart.sources.inputs import LayoutError
from reelmart.sources.tables import Table
from reelmart.sources.versions import Versions
from reelmart.streaming.pages import PageCommentsStream
from tests import odd_rows
from tests.comparison import assert_matches_sql, assert_rows
from tests.inputs import comment, item, make_api_page, make_comment_thread, write_table
from tests.test_jobs_match_sql import SQL_BY_JOB

SOURCE_BY_JOB = {
    streams.stream_page_ingest: "api_pages",
    streams.stream_latest_comments: "video_comments",
    streams.stream_comment_timeline: "video_comments",
    streams.stream_channel_sentiment: "video_comments",
    streams.stream_comment_bursts: "video_comments",
    streams.stream_commenter_sessions: "video_comments",
    streams.stream_view_milestones: "video_history",
}


class LandingZone:
    """An input folder whose tables grow by one file at a time."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.files = 0

    def land(self, name: str, rows: list[dict]) -> str:
        self.files += 1
        write_table(
            self.folder / f"{name}.parquet" / f"{self.files}.parquet", name, rows
        )
        return str(self.folder)


@pytest.fixture
def land(tmp_path):
    return LandingZone(tmp_path / "landing").land


@pytest.mark.parametrize("job", SOURCE_BY_JOB, ids=lambda job: job.__name__)
def test_a_batch_that_was_written_but_not_committed_counts_once(
    spark, land, output, monkeypatch, job
):
    tables = odd_rows.generate_tables(seed=2)
    source = SOURCE_BY_JOB[job]
    for name in ("playlists", "playlist_items"):
        land(name, tables[name])
    data_dir = land(source, tables[source][::2])
    assert_matches_sql(job(spark, data_dir, output), SQL_BY_JOB[job], data_dir)

    finish = Versions.finish

    def finish_then_stop(versions, number, record):
        finished = finish(versions, number, record)
        if versions.path.endswith(("/table", "/days")):
            raise OSError("stopped")
        return finished

    land(source, tables[source][1::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Versions, "finish", finish_then_stop)
        job(spark, data_dir, output)
    assert_matches_sql(job(spark, data_dir, output), SQL_BY_JOB[job], data_dir)


def test_silver_comments_are_appended_once_across_restarts(spark, land, output):
    data_dir = land(
        "video_comments", [comment("m1"), comment("m1"), comment("m2", text="nan")]
    )
    streams.stream_silver_comments(spark, data_dir, output)
    streams.stream_silver_comments(spark, data_dir, output)
    land("video_comments", [comment("m3")])
    stored = streams.stream_silver_comments(spark, data_dir, output)
    assert_rows(stored.select("comment_id"), [("m1",), ("m1",), ("m3",)])


def test_a_single_file_is_read_in_several_batches_and_only_once(
    spark, small_dir, odd_dir, output
):
    first = streams.stream_silver_comments(spark, small_dir, output).count()
    assert streams.stream_silver_comments(spark, small_dir, output).count() == first
    commits = Path(output, "streams/silver_comments/checkpoint/commits").glob("[0-9]")
    assert len(list(commits)) == 3
    with pytest.raises(LayoutError, match="other input"):
        streams.stream_silver_comments(spark, odd_dir, output)


def test_state_is_kept_off_the_heap_without_changing_the_session(
    spark, small_dir, output
):
    settings = spark.conf.getAll
    streams.stream_view_milestones(spark, small_dir, output)
    assert any(Path(output).rglob("*.changelog"))
    assert spark.conf.getAll == settings


def test_a_late_comment_joins_two_sessions(spark, land, output):
    def sessions_after(*clock_times: str):
        rows = [comment(time, at=f"2024-01-01T{time}Z") for time in clock_times]
        sessions = streams.stream_commenter_sessions(
            spark, land("video_comments", rows), output
        )
        return sessions.selectExpr("hour(first_comment_at)", "n_comments")

    assert_rows(
        sessions_after("10:00:00", "11:00:00", "11:30:00.000001"),
        [(10, 1), (11, 1), (11, 1)],
    )
    assert_rows(sessions_after("10:30:00", "09:45:00"), [(9, 4), (11, 1)])


@pytest.mark.parametrize(
    "job", [streams.stream_commenter_sessions, streams.stream_comment_timeline]
)
def test_a_batch_opens_only_the_months_it_touches(spark, land, output, unreadable, job):
    def arrive(*times: str) -> str:
        return land(
            "video_comments", [comment(time, at=f"1970-{time}:00Z") for time in times]
        )

    job(
        spark,
        arrive("01-31T23:50", "02-01T00:10", "06-15T12:00", "10-01T00:10"),
        output,
    )
    with unreadable(output, 5):
        data_dir = arrive("02-01T00:35", "09-30T23:55")
        result = job(spark, data_dir, output)
    assert_matches_sql(result, SQL_BY_JOB[job], data_dir)


def test_new_visits_are_counted_without_the_event_log(spark, land, output, unreadable):
    def arrive(*times: str) -> str:
        return land(
            "video_comments", [comment(time, at=f"1970-{time}:00Z") for time in times]
        )

    streams.stream_commenter_sessions(spark, arrive("01-01T10:00"), output)
    with unreadable(f"{output}/streams/commenter_sessions/events", 0):
        data_dir = arrive("01-02T10:00", "01-02T10:20")
        sessions = streams.stream_commenter_sessions(spark, data_dir, output)
    assert_rows(sessions.select("n_comments"), [(1,), (2,)])


def test_sessions_grow_without_merging_the_stored_rows(
    spark, land, output, monkeypatch
):
    def at(time: str, comment_id: str | None, *more, **fields) -> dict:
        return comment(comment_id, *more, at=f"2024-{time}:00Z", **fields)

    # Made up for the test: two visits grow and join at the turn of a month, among odd rows.
    batches = [
        [
            at("01-31T23:00", "m1"),
            at("01-31T23:55", "m2"),
            at("01-31T23:30", "m3", author=None),
        ],
        [
            at("02-01T00:20", "m2", "v2"),
            at("02-01T00:20", "m2", "v2"),
            at("01-31T23:00", "m1"),
        ],
        [at("01-31T23:30", "m4", text=None), comment("m5", at="oops")],
        [at("01-31T23:28", None, None), at("03-01T12:00", "m6")],
        [at("02-01T00:45", "m7"), at("01-31T22:40", "m1")],
    ]
    job = streams.stream_commenter_sessions
    read = Table.read
    merged = []

    def watched(table, *partitions):
        merged.append(Path(table.path).name)
        return read(table, *partitions)

    monkeypatch.setattr(Table, "read", watched)
    for rows in batches:
        data_dir = land("video_comments", rows)
        sessions = job(spark, data_dir, output)
        assert_matches_sql(sessions, SQL_BY_JOB[job], data_dir)
    assert_rows(sessions.select("n_comments", "n_videos"), [(3, 2), (1, 1)])
    assert merged.count("table") == len(
        batches
    ), "only the result of each run needs merging"


def test_a_batch_rewrites_only_the_channels_it_touches(spark, land, output):
    land(
        "playlists",
        [{"playlist_id": name, "channel_id": name} for name in ("c1", "c2")],
    )
    land("playlist_items", [item("c1", "v1"), item("c2", "v2")])
    for batch in (["v1", "v2", "unlisted"], ["v1"]):
        data_dir = land(
            "video_comments", [comment("m", video_id) for video_id in batch]
        )
        tally = streams.stream_channel_sentiment(spark, data_dir, output)
    assert_rows(
        tally.select("channel_id", "n_comments"), [("c1", 2), ("c2", 1), (None, 1)]
    )
    written = spark.read.parquet(
        f"{output}/streams/channel_sentiment/table/table_version=2"
    )
    assert_rows(written.select("channel_id"), [("c1",)])


def test_a_broken_refetch_replaces_a_page_and_an_older_fetch_does_not(
    spark, land, output
):
    def fetch(page_id, video_id, body):
        return make_api_page(page_id, "comment_threads", video_id, body)

    good = {"items": [make_comment_thread("m1"), make_comment_thread("m2")]}
    land(
        "api_pages",
        [fetch(1, "v1", good), fetch(4, "v2", {"items": [make_comment_thread("m3")]})],
    )
    data_dir = land("api_pages", [fetch(2, "v1", "<html>"), fetch(3, "v2", good)])
    assert_rows(
        streams.stream_page_ingest(spark, data_dir, output).select("comment_id"),
        [("m3",)],
    )
    set_aside = PageCommentsStream(spark, output).set_aside()
    assert_rows(
        set_aside.select("page_id", "rejection", "source"), [(2, "malformed", "<html>")]
    )
