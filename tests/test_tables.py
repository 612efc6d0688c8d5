"""Test what table readers see after committed and uncommitted writes."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, length

from reelmart.operators.lineage import materialize, release
from reelmart.sources import tables
from reelmart.sources.files import FileSystem, shared_folder
from reelmart.sources.tables import MissingTableError, Store
from reelmart.sources.versions import list_superseded_versions
from tests.comparison import assert_rows
from tests.inputs import create_dataframe


@pytest.fixture
def table(spark, output):
    return Store(spark, output).table("scores")


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, "key string, score long", values)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_table_can_be_overwritten_from_its_own_data(table, rows):
    original_df = table.replace(rows(("a", 1)))
    table.replace(original_df.withColumn("score", col("score") + 1), run=2)
    assert_rows(table.read(), [("a", 2)])
    assert_rows(original_df, [("a", 1)])
    assert table.labels() == {"run": 2}


def test_failed_write_is_not_visible_to_readers(spark, table, rows):
    table.replace(rows(("a", 1)), run=1)
    failing_df = spark.range(4).selectExpr(
        "'b' key", "if(id = 3, raise_error('lost'), id) score"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, run=2)
    assert_rows(table.read(), [("a", 1)])
    assert table.labels() == {"run": 1}

    table.append(rows(("c", 3)))
    assert_rows(table.read(), [("a", 1), ("c", 3)])


def test_files_without_commit_marker_are_ignored(table, rows):
    table.replace(rows(("a", 1)))
    rows(("b", 2)).write.parquet(table.versions.folder(2))
    assert_rows(table.read(), [("a", 1)])


def test_append_rejects_schema_mismatch(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(ValueError, match="has columns"):
        table.append(rows(("a", 1)).drop("score"))


def test_upsert_keeps_latest_row_per_key(table, rows):
    first_batch = [("a", 5), ("b", 1), (None, 1)]
    for batch in (first_batch, [("a", 3), (None, 2)], [], [("a", None), ("c", 1)]):
        table.upsert(rows(*batch), ["key"])
    assert_rows(table.read(), [("a", None), ("b", 1), ("c", 1), (None, 2)])


def test_precedence_overrides_arrival_order_across_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FRAGMENTS", 2)
    for batch in (
        [("a", 5), ("b", 1)],
        [("a", 3), ("b", 2)],
        [("b", None)],
        [("a", 4), ("c", 0)],
    ):
        table.upsert(rows(*batch), ["key"], precedence=["score"])
    assert_rows(table.read(), [("a", 5), ("b", 2), ("c", 0)])
    assert len(table.versions.current()["live"]) <= 2


def test_only_affected_partitions_are_read_and_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FRAGMENTS", 2)
    partitioned_table = table.partitioned(length("key"))
    partitioned_table.upsert(rows(("a", 0), ("bb", 0)), ["key"])
    unaffected_files = table.read([2]).inputFiles()
    for score in range(1, 4):
        partitioned_table.upsert(rows(("a", score)), ["key"])
    assert_rows(table.read(), [("a", 3), ("bb", 0)])
    assert table.read([2]).inputFiles() == unaffected_files
    assert len(table.read([1]).inputFiles()) == 2
    assert table.read([3]).isEmpty()


def test_small_upserts_do_not_rewrite_large_base_version(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FRAGMENTS", 2)
    table.upsert(spark.range(50_000).selectExpr("string(id) key", "id score"), ["key"])
    for score in range(3):
        table.upsert(rows(("7", score)), ["key"])
    assert table.versions.current()["live"][0] == 1
    assert_rows(table.read().filter("key = '7'"), [("7", 2)])


def test_only_materialized_results_are_released(table, rows):
    published_df = table.replace(rows(("a", 1)))
    materialized_df = materialize(published_df)
    [file_uri] = materialized_df.inputFiles()
    release(materialized_df, published_df)
    assert not Path(urlparse(file_uri).path).exists()
    assert_rows(published_df, [("a", 1)])
    with pytest.raises(ValueError, match="not a scratch folder"):
        FileSystem(table.spark, table.path).remove_scratch(table.path)


def test_superseded_versions_are_listed_but_not_deleted(spark, table, rows, output):
    table.replace(rows(("a", 1)))
    table.replace(rows(("a", 2)))
    table.append(rows(("a", 3)))
    assert list_superseded_versions(spark, output) == [table.versions.folder(1)]
    assert Path(table.versions.folder(1)).is_dir()


def make_fake_cluster_session(conf: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        shared_folder(make_fake_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_cluster_session({}))
