"""Shared source, checkpoint and execution logic for streaming tables."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelmart.session import runs_locally, temporary_settings
from reelmart.sources.files import FileSystem
from reelmart.sources.inputs import LayoutError, input_path, read_input
from reelmart.sources.schemas import SCHEMAS
from reelmart.sources.tables import Store
from reelmart.sources.versions import Versions

# Target number of micro-batches for processing a backlog, subject to the per-batch file limit.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
# When splitting a table, each batch gets one file per core unless files would fall below this size.
MIN_FILE_ROWS = 10_000

# State never expires, so store it on disk with RocksDB instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingTable(ABC):
    """A table updated from a streaming source, with its checkpoint stored alongside it."""

    name: str
    source: str

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.store = Store(spark, output).within(f"streams/{self.name}")
        self.table = self.store.table("table")

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that loads the source stream into the table."""

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query on any stream, passing keyword arguments to `trigger`."""
        writer = (
            self.writer(stream_df).trigger(**trigger)
            if trigger
            else self.writer(stream_df)
        )
        return writer.start(checkpointLocation=self.store.path_of("checkpoint"))

    def catch_up(self, data_dir: str) -> DataFrame:
        """Process all new source data in `data_dir`, then stop and return the table."""
        stream_df = read_input_stream(self.store, data_dir, self.source)
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()


class StreamingAggregateTable(StreamingTable):
    """A streaming aggregate upserted into a table by `key`. Batch replays are idempotent."""

    key: tuple[str, ...]

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Build the aggregation. Spark maintains its state and emits the rows a batch updates."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        update_writer = self.aggregate(stream_df).writeStream.outputMode("update")
        return update_writer.foreachBatch(
            lambda batch_df, _: self.table.upsert(batch_df, self.key)
        )

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        settings = dict(STATE_SETTINGS)
        if runs_locally(self.spark):
            # Use one partition per core: each commits state every batch, and local cores are fixed.
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(num_cores)
        with temporary_settings(self.spark, settings):
            return super().start(stream_df, **trigger)


def read_parquet_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory using an input table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def read_input_stream(store: Store, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of several micro-batches.

    A Parquet directory is streamed in place. Other inputs cannot grow by adding files, so they
    are split into files once and staged in the store, which allows the stream to resume.
    """
    spark = store.spark
    path = input_path(data_dir, name)
    df = read_input(spark, data_dir, name)
    if not FileSystem(spark, path).is_folder(path):
        path = _write_backlog(df, Versions(spark, store.path_of("backlog")))
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = min(
        math.ceil(len(df.inputFiles()) / BACKLOG_BATCHES), MAX_FILES_PER_BATCH
    )
    return read_parquet_stream(spark, path, name, max(files_per_batch, 1))


def _write_backlog(df: DataFrame, backlog: Versions) -> str:
    fingerprint = {"files": sorted(df.inputFiles()), "rows": df.count()}
    record = backlog.current()
    if record is None:
        version = backlog.next_number()
        batch_size = math.ceil(fingerprint["rows"] / BACKLOG_BATCHES)
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        rows_per_file = math.ceil(
            batch_size / max(min(num_cores, batch_size // MIN_FILE_ROWS), 1)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            backlog.folder(version)
        )
        record = backlog.finish(version, {"source": fingerprint})
    if record["source"] != fingerprint:
        raise LayoutError(
            "This stream began on other input. To add rows, stream from a folder"
        )
    return backlog.folder(record["live"][0])
