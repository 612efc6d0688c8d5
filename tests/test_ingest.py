"""Tests for flattening and ingesting API pages. All pages, valid or malformed, are synthetic."""

import json
from datetime import datetime

import pytest

from reelmart.ingest.crawl import get_csv_export
from reelmart.plans import ingest
from reelmart.sources import pages as api
from reelmart.sources.csv_exports import CsvExport
from reelmart.sources.tables import Store
from tests.comparison import assert_rows
from tests.inputs import make_api_page, make_comment_thread, write_table


def make_comment_threads_page(
    page_id, video_id, *comment_ids, page_no=1, **body_fields
):
    body = {
        "items": [make_comment_thread(comment_id) for comment_id in comment_ids],
        **body_fields,
    }
    return make_api_page(page_id, "comment_threads", video_id, body, page_no)


def test_invalid_pages_and_items_are_quarantined(spark, make_input, output):
    truncated_json = json.dumps({"items": [make_comment_thread("lost")]})[:-1]
    pages = [
        make_comment_threads_page(1, "v1", "superseded"),
        make_comment_threads_page(2, "v1", "m1", None, "m3"),
        make_api_page(3, "comment_threads", "v2", truncated_json),
        make_api_page(4, "comment_threads", "v3", '{"error": {"code": 403}}'),
        make_api_page(5, "comment_threads", "v4", "{'items': []}"),
        make_api_page(6, "comment_threads", "v5", {"pageInfo": {}}),
    ]
    comments = ingest.flatten_comments(spark, make_input(api_pages=pages), output)
    assert_rows(
        comments.select("page_id", "item_no", "comment_id"),
        [(2, 1, "m1"), (2, 3, "m3")],
    )

    rejected = api.filter_rejected(
        Store(spark, output).table("flattened/comment_threads").read()
    )
    assert_rows(
        rejected.select("page_id", "rejection"),
        [(2, "missing comment_id"), (3, "malformed"), (4, "error"), (5, "malformed")],
    )
    assert rejected.filter("page_id = 3").first().source == truncated_json


def test_each_body_and_item_must_be_single_json_object(spark, make_input, output):
    video = {"id": "v", "snippet": {"title": ',"{'}}
    valid = json.dumps({"items": [video]})
    bodies = [
        f'{valid},"x":1',
        f"{valid},{{}}",
        f'{valid}],"x":[1',
        f'{valid},"complete":true}}',
    ]
    bodies.append({"items": [json.dumps(video), video, f"\n {json.dumps(video)}"]})
    pages = [make_api_page(i, "videos", f"r{i}", body) for i, body in enumerate(bodies)]
    data_dir = make_input(api_pages=pages)
    videos = ingest.flatten_video_stats(spark, data_dir, output)
    assert_rows(videos.select("page_id", "item_no", "video_title"), [(4, 2, ',"{')])

    rejected = api.filter_rejected(
        Store(spark, output).table("flattened/videos").read()
    )
    malformed = [(f"r{i}", "malformed") for i in range(4)]
    missing_id = [("r4", "missing video_id")] * 2
    assert_rows(rejected.select("request_id", "rejection"), malformed + missing_id)
    incomplete = ingest.incomplete_requests(spark, data_dir)
    assert_rows(incomplete.select("request_id", "reason"), malformed)


def test_incomplete_requests(spark, make_input, output):
    pages = [
        make_comment_threads_page(1, "whole", nextPageToken="next"),
        make_comment_threads_page(2, "whole", page_no=2, nextPageToken=""),
        make_api_page(3, "comment_threads", "whole", "unneeded", page_no=3),
        make_comment_threads_page(4, "gap", nextPageToken="next"),
        make_comment_threads_page(5, "gap", page_no=3),
        make_comment_threads_page(6, "no start", page_no=2),
        make_comment_threads_page(7, "spoilt"),
        make_comment_threads_page(8, "spoilt", error={"code": 500}),
        make_api_page(9, "comment_threads", "mended", None),
        make_comment_threads_page(10, "mended", error=None),
    ]
    ingest.incomplete_requests(spark, make_input(api_pages=pages), output)
    assert_rows(
        Store(spark, output).table("incomplete_requests").read().drop("endpoint"),
        [
            ("gap", 2, "missing", 0),
            ("no start", 1, "missing", 0),
            ("spoilt", 1, "error", 2),
        ],
    )


def test_sample_comments_enforces_video_and_comment_limits(spark, make_input):
    videos = [
        {"id": f"v{views}", "statistics": {"viewCount": str(views)}}
        for views in range(21)
    ]
    pages = [
        make_api_page(1, "videos", "batch", {"items": videos}),
        make_comment_threads_page(2, "v0", "beyond the top twenty"),
        make_comment_threads_page(
            3, "v1", *[f"m{i}" for i in range(61, 121)], page_no=3
        ),
        make_comment_threads_page(4, "v1", None, *[f"m{i}" for i in range(1, 61)]),
    ]
    sample = ingest.sample_comments(spark, make_input(api_pages=pages))
    expected = [(f"m{i}", i) for i in range(1, 101)]
    assert_rows(sample.select("comment_id", "comment_rank"), expected)


def test_ingest_is_idempotent_and_next_day_appends_history(spark, small_dir, output):
    history = Store(spark, output).table("video_history")
    first_run = ingest.ingest_crawl(spark, small_dir, output).collect()
    initial_count = history.read().count()
    assert_rows(ingest.ingest_crawl(spark, small_dir, output), first_run)
    assert history.read().count() == initial_count

    ingest.ingest_crawl(spark, small_dir, output, datetime(2025, 1, 3))
    assert (
        history.read().count()
        == initial_count + dict(first_run)["video_stats"]
        > initial_count
    )


def test_first_crawl_does_not_require_existing_logs(spark, tmp_path, output):
    pages = [make_api_page(1, "videos", "v1", {"items": [{"id": "v1"}]})]
    write_table(tmp_path / "api_pages.parquet", "api_pages", pages)
    ingest.ingest_crawl(spark, str(tmp_path), output)
    history = Store(spark, output).table("video_history").read()
    assert_rows(history, [("v1_20250102_000000", "v1", 0, 0, 0, datetime(2025, 1, 2))])


def test_comments_and_history_can_be_disabled(spark, small_dir, output):
    counts = ingest.ingest_crawl(
        spark, small_dir, output, comments=False, history=False
    )
    store = Store(spark, output)
    assert counts.count() == 5
    assert get_csv_export(store, "video_comments").read().isEmpty()
    assert not get_csv_export(store, "video_stats").read().isEmpty()
    assert not store.table("video_history").exists()
    assert not store.table("crawl_metadata").exists()


def test_crawl_is_not_logged_when_export_fails(spark, small_dir, output, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(CsvExport, "overwrite", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        ingest.ingest_crawl(spark, small_dir, output)
    assert not Store(spark, output).table("crawl_metadata").exists()
