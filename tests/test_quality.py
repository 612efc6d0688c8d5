"""Test that each type of data quality check detects violations in synthetic invalid rows."""

from collections import Counter

import pytest

from reelmart.plans import layers
from reelmart.quality.casts import StrictCastError
from reelmart.quality.report import FailedChecksError, raise_on_failures, run_checks
from reelmart.quality.suite import LAYER_CHECKS, SUITE, Check
from reelmart.sources.tables import Store
from tests.comparison import assert_rows
from tests.inputs import create_dataframe


def test_suite_has_expected_check_counts():
    assert [len(checks) for checks in LAYER_CHECKS.values()] == [14, 12, 34]
    assert len({(check.table, check.kind, check.column) for check in SUITE}) == 60
    assert Counter(check.kind for check in SUITE) == {
        "not_null": 31,
        "unique": 11,
        "relationships": 7,
        "accepted_values": 6,
        "accepted_range": 3,
        "unique_combination": 2,
    }


def test_counts_failures_for_each_check_type(spark):
    child_rows = [("a", 1), ("a", 10), ("a", 11), ("x", 0), ("x", None), ("x", None)]
    child_rows += [(None, 5), (None, 6)]
    tables = {
        "child": create_dataframe(spark, "key string, size long", child_rows),
        "parent": create_dataframe(
            spark, "id string", [("a",), ("a",), ("b",), (None,)]
        ),
        "empty": create_dataframe(spark, "key string", []),
    }
    expected_failures = {
        Check("child", "not_null", "key"): 2,
        Check("child", "unique", "key"): 2,
        Check("child", "unique", "size"): 0,
        Check("child", "unique_combination", "key,size"): 1,
        Check("child", "relationships", "key", parent="parent", parent_column="id"): 3,
        Check("child", "accepted_values", "key", values=("a", "X")): 1,
        Check("child", "accepted_range", "size", low=1, high=10): 2,
        Check("empty", "not_null", "key"): 0,
    }
    report_df = run_checks(tables.get, list(expected_failures))
    assert_rows(
        report_df,
        [
            (check.table, check.kind, check.column, tables[check.table].count(), count)
            for check, count in expected_failures.items()
        ],
    )
    with pytest.raises(FailedChecksError, match="6 checks failed"):
        raise_on_failures(report_df)
    raise_on_failures(report_df.filter("table_name = 'empty'"))


@pytest.mark.parametrize(
    "kind", ["positive", "relationships", "accepted_values", "accepted_range"]
)
def test_rejects_unknown_or_incomplete_check(kind):
    with pytest.raises(ValueError):
        Check("child", kind, "key")


@pytest.mark.parametrize(
    "job, table",
    [
        (layers.bronze_channels, "channels"),
        (layers.bronze_playlist_items, "playlist_items"),
        (layers.silver_playlists, "playlists"),
    ],
)
def test_strict_mode_reports_cast_errors(
    spark, odd_dir, example_dir, output, job, table
):
    job(spark, example_dir, strict=True)
    with pytest.raises(StrictCastError):
        job(spark, odd_dir, output, strict=True)
    errors_df = Store(spark, output).table(f"quality/{table}/strict_cast_errors").read()
    assert_rows(errors_df.select("table_name").distinct(), [(table,)])


def test_aliases_of_same_relation_share_one_scan(spark, make_input, capsys):
    data_dir = make_input(
        channels=[{"channel_id": name} for name in ("c1", "c1", None)]
    )
    channels_df = spark.read.parquet(f"{data_dir}/channels.parquet")
    checks = [
        Check("first", "unique", "channel_id"),
        Check("second", "not_null", "channel_id"),
        Check("second", "relationships", "channel_id", parent="first"),
    ]
    report_df = run_checks(lambda _: channels_df, checks)
    report_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert_rows(
        report_df.select("check_name", "n_rows", "failures"),
        [("unique", 3, 1), ("not_null", 3, 1), ("relationships", 3, 0)],
    )
