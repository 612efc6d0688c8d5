"""Jobs that publish and validate the warehouse, in full or one layer at a time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from reelmart.defaults import LOAD_TIME
from reelmart.functions.dates import time_literal
from reelmart.history import snapshots
from reelmart.quality.report import raise_on_failures
from reelmart.quality.suite import LAYER_CHECKS, SUITE, Check
from reelmart.session import SKEW_SETTINGS, temporary_settings
from reelmart.sources.tables import Store
from reelmart.warehouse.catalog import Warehouse
from reelmart.warehouse.refresh import RefreshRun, check_published
from reelmart.warehouse.relations import (
    BRONZE,
    GOLD,
    LAYERS,
    NARROW_ITEMS,
    SILVER,
    WIDE_ITEMS,
    Run,
)


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = LOAD_TIME,
    target: str = "dev",
    items_table: str = NARROW_ITEMS,
    strict: bool = False,
    resume: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Rebuild and publish all nineteen relations and return their row counts.

    `items_table` may use either playlist item schema. With `strict`, a cast error fails the run
    before anything is published. With `resume`, an interrupted refresh of the same run is completed.
    With `database`, materialized relations are also registered in that session catalog database.
    """
    warehouse = Warehouse(spark, output, target)
    run = Run.of(spark, data_dir, run_time, items_table)
    RefreshRun(warehouse, run, resume=resume, strict=strict).publish()
    if database:
        warehouse.register_tables(database)
    return warehouse.inventory().drop("attempt")


def refresh_warehouse_wide(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = LOAD_TIME,
    target: str = "dev",
) -> DataFrame:
    """Refresh the warehouse from the ten-column playlist items."""
    return refresh_warehouse(spark, data_dir, output, run_time, target, WIDE_ITEMS)


def resume_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = LOAD_TIME,
    target: str = "dev",
    stop_after: str = SILVER,
) -> DataFrame:
    """Simulate recovery: stop after a layer, resume, and report which attempt built each relation.

    The two attempts share only their arguments and the state persisted by the first.
    """
    output_dir = Store(spark, output).path
    run = Run.of(spark, data_dir, run_time)
    RefreshRun(Warehouse(spark, output_dir, target), run, resume=True).publish(
        stop_after
    )
    warehouse = Warehouse(spark, output_dir, target)
    RefreshRun(warehouse, run, resume=True).publish()
    return warehouse.inventory().drop("kind")


def build_bronze_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = LOAD_TIME,
    target: str = "dev",
) -> DataFrame:
    """Publish the bronze layer and validate it along with the raw comments."""
    return _build_layer(
        Warehouse(spark, output, target), Run.of(spark, data_dir, run_time), BRONZE
    )


def build_silver_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = LOAD_TIME,
    target: str = "dev",
) -> DataFrame:
    """Publish and validate the silver layer, building bronze first if it is unpublished."""
    return _build_layer(
        Warehouse(spark, output, target), Run.of(spark, data_dir, run_time), SILVER
    )


def build_gold_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = LOAD_TIME,
    target: str = "dev",
) -> DataFrame:
    """Publish and validate the ten marts, building any unpublished upstream layers first."""
    return _build_layer(
        Warehouse(spark, output, target), Run.of(spark, data_dir, run_time), GOLD
    )


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = LOAD_TIME,
    target: str = "dev",
    checks: Sequence[Check] = SUITE,
    fail: bool = False,
) -> DataFrame:
    """Run the data quality checks on the published warehouse and write the report.

    Unpublished layers are built first. With `fail`, any failed check raises
    `FailedChecksError` after the report is written.
    """
    warehouse = Warehouse(spark, output, target)
    _publish_missing(warehouse, Run.of(spark, data_dir, run_time), LAYERS)
    report_df = check_published(warehouse, checks, "report")
    if fail:
        raise_on_failures(report_df)
    return report_df


def snapshot_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = LOAD_TIME,
    target: str = "dev",
) -> DataFrame:
    """Merge the published silver videos and playlists into the target's two SCD Type 2 snapshots.

    Videos are tracked by playlist listing, so one made private gets a version without statistics.
    Unpublished layers are built first. Returns each snapshot's version count and the number of
    versions opened and closed by this run.
    """
    warehouse = Warehouse(spark, output, target)
    run_ts = time_literal(run_time)
    _publish_missing(warehouse, Run.of(spark, data_dir, run_time), [BRONZE, SILVER])

    def merge_snapshot(name: str, spec: snapshots.SnapshotSpec) -> DataFrame:
        table = warehouse.store.within("snapshots").table(name)
        snapshots.merge_load(table, warehouse.read(f"silver_{name}"), spec, run_time)
        return table.read().select(
            lit(name).alias("snapshot"),
            count("*").alias("n_versions"),
            count_if(col("valid_from") == run_ts).alias("opened"),
            count_if(col("valid_to") == run_ts).alias("closed"),
        )

    with temporary_settings(spark, SKEW_SETTINGS):
        return merge_snapshot("videos", snapshots.VIDEOS).union(
            merge_snapshot("playlists", snapshots.PLAYLISTS)
        )


def _publish_missing(warehouse: Warehouse, run: Run, layers: Sequence[str]) -> None:
    RefreshRun(
        warehouse, run, [layer for layer in layers if not warehouse.has_layer(layer)]
    ).publish()


def _build_layer(warehouse: Warehouse, run: Run, layer: str) -> DataFrame:
    _publish_missing(warehouse, run, LAYERS[: LAYERS.index(layer)])
    RefreshRun(warehouse, run, [layer]).publish()
    return check_published(warehouse, LAYER_CHECKS[layer], layer).drop("passed")
