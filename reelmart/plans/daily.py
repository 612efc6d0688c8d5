"""The daily pipeline, from landed API pages to marts and data quality checks."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from reelmart.defaults import CRAWL_TIME
from reelmart.ingest.crawl import get_csv_export
from reelmart.operators.profiling import row_counts
from reelmart.plans.ingest import ingest_crawl
from reelmart.quality.suite import SUITE
from reelmart.session import run_concurrently
from reelmart.sources.schemas import RAW_TABLES
from reelmart.sources.tables import Store
from reelmart.sources.versions import Versions
from reelmart.warehouse.catalog import Warehouse
from reelmart.warehouse.refresh import RefreshRun, check_published
from reelmart.warehouse.relations import BRONZE, LAYERS, Run

log = logging.getLogger(__name__)

MAX_RETRIES = 2


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = CRAWL_TIME,
    target: str = "dev",
) -> DataFrame:
    """Ingest the landed crawl, load its exports, publish the three layers and run quality checks.

    A failed load or layer is retried twice before the run fails. A rerun with the same input and
    run time resumes at the first unfinished stage. Failed checks are recorded but do not fail the
    run. Returns the row count and failed check count of each published relation.
    """
    warehouse = Warehouse(spark, output, target)
    store = warehouse.store
    raw = warehouse.store.within("raw")
    checkpoint = _StageCheckpoint(store, Run.of(spark, data_dir, run_time))

    checkpoint.run(
        "ingest",
        partial(ingest_crawl, spark, data_dir, store.path, run_time),
        retries=0,
    )
    checkpoint.run("load", partial(load_exports, store, raw))
    warehouse_run = Run.of(spark, raw.path, run_time)
    refresh = RefreshRun(warehouse, warehouse_run, resume=BRONZE in checkpoint.finished)
    for layer in LAYERS:
        checkpoint.run(layer, partial(refresh.publish_layer, layer))
    checkpoint.run("checks", partial(check_published, warehouse, SUITE, "report"))

    raw_counts = row_counts({name: raw.table(name).read() for name in RAW_TABLES})
    published_counts = raw_counts.withColumn("layer", lit("raw")).unionByName(
        warehouse.inventory().select("table_name", "layer", "n_rows")
    )
    report = store.within("quality").table("report").read()
    failure_counts = report.groupBy("table_name").agg(
        count_if(~col("passed")).alias("failed_checks")
    )
    return (
        published_counts.join(failure_counts, "table_name", "left")
        .select("table_name", "layer", "n_rows", "failed_checks")
        .fillna({"failed_checks": 0})
    )


def load_exports(exports: Store, raw: Store) -> None:
    """Overwrite the five raw tables with a crawl's CSV exports."""
    jobs = [
        partial(raw.publish, name, get_csv_export(exports, name).read())
        for name in RAW_TABLES
    ]
    run_concurrently(raw.spark, jobs)


class _StageCheckpoint:
    """Persistent checkpoint of the completed stages of the latest daily run."""

    def __init__(self, store: Store, run: Run):
        self._journal = Versions(store.spark, store.path_of("daily_runs"))
        self._run = run.to_record()
        last_entry = self._journal.current()
        self.finished = (
            last_entry["finished"]
            if last_entry and last_entry["run"] == self._run
            else []
        )

    def run(
        self, name: str, stage_fn: Callable[[], object], retries: int = MAX_RETRIES
    ) -> None:
        if name in self.finished:
            return
        for retries_left in range(retries, -1, -1):
            try:
                stage_fn()
                break
            except Exception:
                if not retries_left:
                    raise
                log.exception("Stage %s failed; %d more attempts", name, retries_left)
        self.finished.append(name)
        self._journal.note({"run": self._run, "finished": self.finished})
