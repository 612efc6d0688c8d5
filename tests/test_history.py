"""Tests for state persisted between runs: merges, idempotency and recovery from interruptions."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from reelmart.history import snapshots
from reelmart.history.snapshots import SnapshotSpec
from reelmart.plans import history, history_sql, streams_sql
from reelmart.sources import tables
from reelmart.sources.tables import Store, Table
from reelmart.sources.versions import Versions
from tests.comparison import assert_matches_sql, assert_rows
from tests.inputs import comment, create_dataframe, video

VIEWS_SNAPSHOT = SnapshotSpec("key", ("views",))
T1, T2, T3, T4 = (datetime(2025, 1, day) for day in (1, 2, 3, 4))
LOADS = {
    T1: [("a", 1), ("a", 1), ("b", None), ("c", 3)],
    T2: [("a", 1), ("b", 2), ("d", 4)],
    T3: [("a", 1), ("b", 2), ("d", 4)],
    T4: [("b", None), ("c", 3)],
}
EXPECTED_VERSIONS = [
    ("a", 1, T1, None),
    ("b", None, T1, T2),
    ("b", 2, T2, T4),
    ("b", None, T4, None),
    ("c", 3, T1, None),
    ("d", 4, T2, None),
]


@pytest.fixture
def table(spark, output):
    return Store(spark, output).table("snapshot")


def merge(table: Table, *load_times: datetime) -> None:
    for loaded_at in load_times:
        load = create_dataframe(table.spark, "key string, views long", LOADS[loaded_at])
        snapshots.merge_load(table, load, VIEWS_SNAPSHOT, loaded_at)


def stop(*_, **__):
    raise KeyboardInterrupt


def test_incremental_merges_match_full_rebuild(spark, table):
    merge(table, T1, T2, T2, T3, T4, T1, T2, T4)
    assert_rows(table.read(), EXPECTED_VERSIONS)
    rows = [(*row, loaded_at) for loaded_at, load in LOADS.items() for row in load]
    loads = create_dataframe(
        spark, "key string, views long, loaded_at timestamp_ntz", rows
    )
    assert_rows(
        snapshots.build_versions_from_loads(loads, VIEWS_SNAPSHOT), EXPECTED_VERSIONS
    )


def test_interrupted_merge_preserves_previous_state(table, monkeypatch):
    merge(table, T1)
    rows_before = table.read().collect()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Versions, "finish", stop)
        merge(table, T2)
    assert_rows(table.read(), rows_before)
    merge(table, T2, T4)
    assert_rows(table.read(), EXPECTED_VERSIONS)


def test_late_arriving_update_is_merged_in_event_time_order(spark, table):
    noon = T1.replace(hour=12)
    for batch in (
        [("a", 1, T1), ("a", 3, T3), ("b", 1, None)],
        [("a", 2, noon), ("a", 0, T3)],
    ):
        updates = create_dataframe(
            spark, "key string, views long, at timestamp_ntz", batch
        )
        snapshots.merge_updates(table, updates, VIEWS_SNAPSHOT, "at")
    assert_rows(
        table.read(), [("a", 1, T1, noon), ("a", 2, noon, T3), ("a", 3, T3, None)]
    )


@pytest.mark.parametrize(
    "job",
    [
        history.snapshot_videos,
        history.snapshot_playlists,
        history.snapshot_comments,
        history.append_video_history,
        history.append_crawl_log,
        history.incremental_comment_timeline,
    ],
)
def test_job_is_idempotent(spark, odd_dir, output, job):
    first_run = job(spark, odd_dir, output).collect()
    assert_rows(job(spark, odd_dir, output), first_run)


def test_repeated_upsert_reports_no_changes(spark, odd_dir, output):
    first_run = history.upsert_video_stats(spark, odd_dir, output)
    second_run = history.upsert_video_stats(spark, odd_dir, output)
    assert_rows(
        second_run.drop("merge_action"), first_run.drop("merge_action").collect()
    )
    assert_rows(
        second_run.select("merge_action").distinct(), [("unchanged",), ("untouched",)]
    )


def test_crawl_log_records_failure(spark, small_dir):
    log = history.append_crawl_log(
        spark, small_dir, status="FAILED", error_message="quota"
    )
    appended = log.filter("crawl_id LIKE '%20250102_000000'").select(
        "status", "error_message"
    )
    assert_rows(appended.distinct(), [("FAILED", "quota")])


def test_timeline_writes_only_affected_days(spark, small_dir, output):
    timeline = history.incremental_comment_timeline(spark, small_dir, output)
    days_table = Store(spark, output).table("incremental_timeline/days")
    written_count = spark.read.parquet(days_table.versions.folder(2)).count()
    assert 0 < written_count == timeline.filter("refreshed").count() < timeline.count()


def test_timeline_merges_successive_batches(spark, make_input, output):
    comments = []
    for day in (1, 2, 3):
        edit = {"updated_at": f"2025-01-0{day}T12:00:00Z"}
        comments.append(
            comment("m1", author=f"a{day % 2}", at="2024-06-01T00:00:00Z") | edit
        )
        data_dir = make_input(video_comments=comments)
        since = datetime(2025, 1, day)
        timeline = history.incremental_comment_timeline(spark, data_dir, output, since)
    assert_rows(
        timeline.select("daily_comments", "unique_commenters", "refreshed"),
        [(3, 2, True)],
    )


def test_timeline_recovers_from_interruption_between_writes(
    spark, odd_dir, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "upsert", stop)
        history.incremental_comment_timeline(spark, odd_dir, output)
    timeline = history.incremental_comment_timeline(spark, odd_dir, output)
    assert_matches_sql(timeline, history_sql.TIMELINE_AFTER_BATCH, odd_dir)


def test_overlapping_late_and_edited_rows_match_full_refresh(spark, make_input, output):
    old = comment("m1", at="2024-06-01T00:00:00Z")
    new = comment("m2", at="2024-12-26T00:00:00Z")
    late = comment("m3", author="a2", at="2023-02-01T00:00:00Z")
    edited = old | {"comment_text": "great", "updated_at": "2024-12-30T00:00:00Z"}
    all_rows = [old, new, new, late, edited]
    for day, rows in ((25, [old, new]), (25, [new, late]), (24, all_rows)):
        data_dir = make_input(video_comments=rows)
        since = datetime(2024, 12, day)
        timeline = history.incremental_comment_timeline(spark, data_dir, output, since)
        versions = history.snapshot_comments(spark, data_dir, output, since)
    assert_matches_sql(timeline.drop("refreshed"), streams_sql.DAILY_COMMENTS, data_dir)
    assert_rows(
        timeline.select("daily_comments", "refreshed"),
        [(1, False), (2, True), (2, True)],
    )
    assert_matches_sql(versions, history_sql.COMMENT_VERSIONS, data_dir)


def test_merge_does_not_read_closed_versions(table, unreadable):
    merge(table, T1, T2)
    with unreadable(table.path, snapshots.CLOSED):
        merge(table, T4)
    assert_rows(table.read(), EXPECTED_VERSIONS)


@pytest.fixture
def shuffles_of_writes(monkeypatch, capsys):
    """Record the hash partitioning keys of every shuffle in each Parquet write."""
    keys_per_write = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        writer._df.explain()
        keys = re.findall(
            r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out
        )
        keys_per_write.append([re.sub(r"#\d+", "", key) for key in keys])
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return keys_per_write


def test_snapshot_shuffles_each_input_once(
    spark, make_input, many_partitions, shuffles_of_writes, capsys
):
    days = [datetime(2024, 12, day) for day in (1, 2)]
    loads = [
        video(f"v{n}", views=str(day.day), loaded_at=day)
        for n in range(100)
        for day in days
    ]
    data_dir = make_input(video_loads=loads, video_stats=[video("v0", views="3")])
    versions = history.snapshot_videos(spark, data_dir)
    assert shuffles_of_writes == [["video_id"], ["video_id", "video_id"]]

    assert len(versions.collect()) == 201
    versions.explain("formatted")
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\).*rowCount=([^,)]+)", capsys.readouterr().out
    )
    assert max(map(float, counts)) == 100, "only the open versions are merged"


def test_hot_key_rows_are_deduplicated_before_shuffle_by_key(
    spark, table, shuffles_of_writes
):
    rows = [("hot", 1, T1), ("hot", 2, T2)] * 15 + [(str(n), n, T1) for n in range(120)]
    loads = create_dataframe(
        spark, "key string, views long, loaded_at timestamp_ntz", rows
    )
    snapshots.initialize_snapshot(table, loads, VIEWS_SNAPSHOT)
    assert shuffles_of_writes == [["key", "key, loaded_at"]]
    assert_rows(
        table.read().filter("key = 'hot'"), [("hot", 1, T1, T2), ("hot", 2, T2, None)]
    )


def test_snapshot_handles_null_duplicate_and_missing_rows(
    spark, make_input, output, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FRAGMENTS", 2)
    assert history.snapshot_videos(spark, make_input()).isEmpty()

    dirty = [
        (None, "1", T1),
        (None, "2", T2),
        ("a", None, T1),
        ("a", "4", T2),
        ("a", "5", T2),
    ]
    clean = [(f"v{n}", "0", T1) for n in range(300)]
    loads = [
        video(key, views=views, loaded_at=ts) for key, views, ts in dirty * 2 + clean
    ]
    for run_time, views in ((T3, "6"), (T4, None), (T4, None), (T3, "6")):
        stats = [video(key, views=views) for key in ("a", "a")]
        data_dir = make_input(video_loads=loads, video_stats=stats)
        versions = history.snapshot_videos(spark, data_dir, output, run_time)
    assert_rows(
        versions.select("video_id", "view_count", "valid_from", "valid_to"),
        [
            (None, 1, T1, T2),
            (None, 2, T2, None),
            ("a", None, T1, T2),
            ("a", 5, T2, T3),
            ("a", 6, T3, T4),
            ("a", None, T4, None),
            *((key, 0, T1, None) for key, _, _ in clean),
        ],
    )


def test_history_append_reads_only_run_date_partition(
    spark, make_input, output, unreadable
):
    data_dir = make_input(video_stats=[video("v1")])
    history.append_video_history(spark, data_dir, output, T1)
    with unreadable(output, 20250101):
        for _ in range(2):
            video_history = history.append_video_history(spark, data_dir, output, T2)
    assert_rows(video_history.select("snapshot_at"), [(T1,), (T2,)])


def test_comments_join_to_video_version_as_of_publish_time(spark, make_input, capsys):
    start_times = [
        T1 - timedelta(days=days_ago, hours=6) for days_ago in range(2000, 0, -1)
    ]
    loads = [
        video("v1", views=str(n), loaded_at=start)
        for n, start in enumerate(start_times)
    ]
    comment_times = [
        *start_times,
        *(start - timedelta.resolution for start in start_times[:3]),
    ]
    comments = [comment("m", at=f"{ts.isoformat()}Z") for ts in comment_times]
    data_dir = make_input(video_loads=loads, video_comments=[*comments, comment("m")])
    counts = history.comments_by_video_version(spark, data_dir).select(
        "view_count", "n_comments"
    )
    assert_rows(counts, [(n, 2 if n < 2 else 1) for n in range(2000)])
    counts.explain()
    join_lines = [
        line for line in capsys.readouterr().out.splitlines() if "Join" in line
    ]
    assert join_lines and not any("<" in line for line in join_lines)
