"""Test warehouse publishing, resumed refreshes, data quality checks and the daily run."""

from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmart.defaults import LOAD_TIME
from reelmart.plans import warehouse_sql
from reelmart.plans import warehouse as jobs
from reelmart.plans.daily import daily_run
from reelmart.plans.daily_sql import DAILY_SUMMARY
from reelmart.plans.dataset import Dataset
from reelmart.quality.casts import StrictCastError
from reelmart.sources.inputs import LayoutError
from reelmart.warehouse.catalog import Warehouse
from reelmart.warehouse.relations import RELATIONS, Run, Upstream
from tests.comparison import assert_matches_sql, assert_rows
from tests.inputs import EXAMPLE_TABLES, comment


def files_in(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*"))


@pytest.fixture
def outage(monkeypatch):
    """Return a helper that fails a relation's first N builds and returns all build counts."""
    build_counts = Counter()
    failure_counts = Counter()

    def instrument_relation(relation):
        def build(context):
            build_counts[relation.name] += 1
            if build_counts[relation.name] <= failure_counts[relation.name]:
                raise OSError("outage")
            return relation.build(context)

        return replace(relation, build=build)

    for name, relation in list(RELATIONS.items()):
        monkeypatch.setitem(RELATIONS, name, instrument_relation(relation))

    def inject_failures(**failures_by_relation: int) -> Counter:
        failure_counts.update(failures_by_relation)
        return build_counts

    return inject_failures


@pytest.mark.parametrize(
    "refresh, definitions",
    [
        (jobs.refresh_warehouse, warehouse_sql.DEFINITIONS),
        (jobs.refresh_warehouse_wide, warehouse_sql.WIDE_DEFINITIONS),
    ],
    ids=["six columns", "ten columns"],
)
def test_published_relations_match_sql_definitions(
    spark, odd_dir, output, refresh, definitions
):
    refresh(spark, odd_dir, output)
    warehouse = Warehouse(spark, output)
    for name, sql in definitions.items():
        assert_matches_sql(warehouse.read(name), sql, odd_dir)


def test_refresh_overwrites_only_selected_target(spark, small_dir, example_dir, output):
    jobs.refresh_warehouse(spark, small_dir, output, target="prod")
    prod_files = files_in(f"{output}/prod")
    jobs.refresh_warehouse(spark, small_dir, output, target="dev")
    jobs.refresh_warehouse(spark, example_dir, output, target="dev")

    assert files_in(f"{output}/prod") == prod_files
    assert spark.table("dev_silver_videos").count() == 6
    assert spark.table("dev_upload_heatmap").count() == 3
    assert spark.table("prod_silver_videos").count() > 6


@pytest.mark.parametrize(
    "table, column, message",
    [
        ("video_stats", "view_count", "lacks the columns view_count"),
        ("playlist_items", "id", "neither"),
    ],
)
def test_rejects_table_missing_required_column(
    spark, make_input, output, table, column, message
):
    data_dir = make_input()
    path = f"{data_dir}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(LayoutError, match=message):
        jobs.refresh_warehouse(spark, data_dir, output)
    assert not any(map(Warehouse(spark, output).labels, RELATIONS))


def test_strict_mode_reports_cast_errors_and_fails_before_publishing(
    spark, make_input, output
):
    data_dir = make_input(
        channels=[{"channel_id": "c1", "viewcount": "1,200", "videocount": ""}]
    )
    with pytest.raises(StrictCastError, match="1,200"):
        jobs.refresh_warehouse(spark, data_dir, output, strict=True)
    warehouse = Warehouse(spark, output)
    assert not any(map(warehouse.labels, RELATIONS))
    errors_df = warehouse.store.table("quality/strict_cast_errors").read()
    assert_rows(errors_df, [("channels", "viewcount", "c1", "1,200")])


def test_resumed_refresh_skips_completed_relations(spark, example_dir, output, outage):
    builds = outage(content_mix=1)
    with pytest.raises(OSError, match="outage"):
        jobs.refresh_warehouse(spark, example_dir, output)
    row_counts_df = jobs.refresh_warehouse(spark, example_dir, output, resume=True)
    assert_matches_sql(row_counts_df, warehouse_sql.RELATION_ROW_COUNTS, example_dir)
    assert (
        builds["silver_comments"],
        builds["upload_heatmap"],
        builds["content_mix"],
    ) == (1, 1, 2)
    second_attempt_df = Warehouse(spark, output).inventory().filter("attempt = 2")
    assert_rows(second_attempt_df.select("table_name"), [("content_mix",)])

    stored_files = files_in(output)
    jobs.refresh_warehouse(spark, example_dir, output, resume=True)
    assert files_in(output) == stored_files

    jobs.refresh_warehouse(
        spark, example_dir, output, datetime(2024, 1, 17), resume=True
    )
    assert builds["silver_comments"] == 2
    ages_df = (
        Warehouse(spark, output)
        .read("top_commented_videos")
        .select("days_since_published")
    )
    assert_rows(ages_df, [(10,), (4,)])


def test_layers_build_independently_from_published_upstream(
    spark, example_dir, empty_dir, output
):
    jobs.build_bronze_layer(spark, example_dir, output)
    assert not Warehouse(spark, output).has_layer("silver")
    bronze_files = files_in(f"{output}/dev/bronze")

    silver_checks_df = jobs.build_silver_layer(spark, empty_dir, output)
    assert_matches_sql(
        silver_checks_df, warehouse_sql.SILVER_CHECK_RESULTS, example_dir
    )
    gold_checks_df = jobs.build_gold_layer(spark, empty_dir, output)
    assert_matches_sql(gold_checks_df, warehouse_sql.GOLD_CHECK_RESULTS, example_dir)
    gold_files = files_in(f"{output}/dev/gold")

    assert (
        jobs.quality_report(spark, empty_dir, output, fail=True)
        .filter("passed")
        .count()
        == 60
    )
    assert (files_in(f"{output}/dev/bronze"), files_in(f"{output}/dev/gold")) == (
        bronze_files,
        gold_files,
    )


def test_snapshot_adds_version_when_video_becomes_private(
    spark, example_dir, make_input, output
):
    jobs.snapshot_warehouse(spark, example_dir, output)
    next_load = make_input(
        **EXAMPLE_TABLES | {"video_stats": EXAMPLE_TABLES["video_stats"][1:]}
    )
    next_day = datetime(2025, 1, 2)
    jobs.build_bronze_layer(spark, next_load, output, next_day)
    merge_summary_df = jobs.snapshot_warehouse(spark, next_load, output, next_day)
    assert_rows(merge_summary_df, [("videos", 6, 1, 1), ("playlists", 3, 0, 0)])


def test_daily_run_resumes_after_exhausting_retries(spark, small_dir, output, outage):
    builds = outage(bronze_comments=2, silver_comments=3)
    with pytest.raises(OSError, match="outage"):
        daily_run(spark, small_dir, output)
    assert builds["bronze_comments"] == builds["silver_comments"] == 3
    assert builds["content_mix"] == 0

    completed_dirs = [
        f"{output}/dev/{name}" for name in ("exports", "raw", "video_history", "bronze")
    ]
    files_before_resume = list(map(files_in, completed_dirs))
    assert_matches_sql(daily_run(spark, small_dir, output), DAILY_SUMMARY, small_dir)
    assert list(map(files_in, completed_dirs)) == files_before_resume

    stored_files = files_in(output)
    assert_matches_sql(daily_run(spark, small_dir, output), DAILY_SUMMARY, small_dir)
    assert files_in(output) == stored_files


def test_next_daily_run_overwrites_layers_and_appends_to_logs(
    spark, small_dir, odd_dir, output
):
    daily_run(spark, small_dir, output)
    assert_matches_sql(
        daily_run(spark, odd_dir, output, datetime(2025, 1, 3)), DAILY_SUMMARY, odd_dir
    )
    crawl_log_df = Warehouse(spark, output).store.table("crawl_metadata").read()
    runs_df = (
        crawl_log_df.select("last_crawl_at")
        .filter("year(last_crawl_at) = 2025")
        .distinct()
    )
    assert_rows(runs_df, [(datetime(2025, 1, 2),), (datetime(2025, 1, 3),)])


def test_catalog_table_exposes_only_current_mart_version(
    spark, example_dir, make_input, output
):
    subset_dir = make_input(
        **EXAMPLE_TABLES | {"playlist_items": EXAMPLE_TABLES["playlist_items"][:1]}
    )
    for data_dir, n_videos in ((example_dir, 5), (subset_dir, 1)):
        jobs.refresh_warehouse(spark, data_dir, output, database="marts")
        assert_rows(
            spark.sql("SELECT sum(videos_count) FROM marts.content_mix"), [(n_videos,)]
        )
    assert spark.catalog.getTable("marts.content_mix").tableType == "EXTERNAL"


# Synthetic comments covering duplicates, null IDs, invalid timestamps and counts, and null text.
EDGE_CASE_COMMENTS = [
    *[comment("m1", text="love it", likes=3, at="2024-02-01T10:00:00Z")] * 2,
    comment("m1", text="bad", replies=2, at="2024-02-01T11:00:00Z"),
    comment("m2", "NEUTRAL", author_name="NEUTRAL", at="2024-02-01T12:00:00Z"),
    comment(
        None, None, author_name=None, likes="n/a", replies="", at="2024-02-02T00:00:00Z"
    ),
    comment("m3", text="hate", likes=7, at="oops"),
    comment("m4", text=None, at="2024-02-03T00:00:00Z"),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_COMMENTS, []], ids=["odd", "empty"])
def test_sentiment_and_timeline_share_one_comments_scan(spark, make_input, rows):
    data_dir = make_input(video_comments=rows)
    published = {"silver_comments": Dataset(spark, data_dir).comments}
    context = Upstream(spark, Run.of(spark, data_dir, LOAD_TIME), published.get)
    input_files = []
    for name in ("comment_sentiment", "comment_timeline"):
        mart_df = RELATIONS[name].build(context)
        assert_matches_sql(mart_df, warehouse_sql.DEFINITIONS[name], data_dir)
        input_files.append(set(mart_df.inputFiles()))
    assert input_files[0] == input_files[1]
    assert input_files[0].isdisjoint(published["silver_comments"].inputFiles())
