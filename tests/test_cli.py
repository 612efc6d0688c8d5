"""Tests for the CLI, run in-process with the test Spark session."""

import json

import pytest

from reelmart.cli import build_parser, discover_jobs, main
from reelmart.sources.tables import Store

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_has_a_subcommand():
    usage = build_parser().format_help()
    assert {
        "daily_run",
        "content_mix",
        "stream_comment_bursts",
    } <= discover_jobs().keys()
    assert all(name.replace("_", "-") in usage for name in discover_jobs())


def test_run_time_is_required(example_dir):
    with pytest.raises(SystemExit):
        main(["refresh-warehouse", "--input", example_dir])


def test_report_is_written_to_table_named_after_job(spark, example_dir, output):
    path_args = ["--input", example_dir, "--output", output]
    assert main(["top-viewed-videos", *path_args, "--limit", "1"]) == 0
    [top_video] = Store(spark, output).table("top_viewed_videos").read().collect()
    assert top_video.video_id == "v4"


def test_refresh_sql_quality_report_and_superseded_commands(
    example_dir, output, tmp_path, capsys
):
    output_args = ["--output", output, "--target", "prod"]
    run_args = ["--input", example_dir, "--run-time", "2025-01-01", *output_args]
    assert main(["refresh-warehouse", *run_args, "--strict"]) == 0
    assert (
        main(["sql", "SELECT max(video_title) FROM prod_silver_videos", *output_args])
        == 0
    )
    assert "Title of v4" in capsys.readouterr().out
    assert main(["quality-report", *run_args, "--fail"]) == 0

    checks_path = tmp_path / "checks.json"
    checks_path.write_text(
        json.dumps([{"table": "silver_videos", "kind": "unique", "column": "video_id"}])
    )
    assert (
        main(["quality-report", *run_args, "--fail", "--checks", str(checks_path)]) == 1
    )
    assert "unique on silver_videos.video_id" in capsys.readouterr().err

    assert main(["superseded", "--output", output]) == 0
    assert capsys.readouterr().out.split() == [
        f"{output}/prod/quality/report/table_version=1"
    ]
