"""Versioned Parquet tables with atomic overwrite, append and upsert."""

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from reelmart.operators.joins import semi_join, anti_join
from reelmart.operators.merging import max_row_per_key
from reelmart.session import temporary_settings
from reelmart.sources.files import FileSystem, scratch_folder
from reelmart.sources.versions import VERSION_COLUMN, Versions

PARTITION_COLUMN = "table_partition"
# Once a partition has more fragments than this, its newest fragments are compacted.
MAX_FRAGMENTS = 16
NUM_KEY_BUCKETS = 16
# A task writes two partitions concurrently and falls back to sorting only if it reaches a third.
DIRECT_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# Maps each partition directory name ("" if unpartitioned) to the versions containing its rows.
Fragments = dict[str, list[int]]


class MissingTableError(LookupError):
    """Raised when no table has been published at a path."""


class Table:
    """A versioned Parquet table.

    Each write can include `labels`, small JSON values committed atomically with the data.
    Jobs use them to record which run or batch the table reflects.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Column | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self.rebalance = rebalance
        self.versions = Versions(spark, path)

    def partitioned(self, partitioning: Column, rebalance: bool = True) -> "Table":
        """Return a handle to this table that partitions writes by an integer expression.

        The expression must be constant for each key and have low cardinality, such as a month.
        Disabling `rebalance` avoids a shuffle, but each task writes a file to each partition.
        """
        return Table(self.spark, self.path, partitioning, rebalance)

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of `rows`."""
        return rows.select(collect_set(self.partitioning)).first()[0]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.current() is not None

    def labels(self) -> dict:
        """Return the labels of the latest commit, or an empty dict if there is none."""
        return (self.versions.current() or {}).get("labels", {})

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch ID or a later one has been committed."""
        return self.labels().get("batch_id", -1) >= batch_id

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot of all or selected partitions, isolated from later writes."""
        record = self.versions.current()
        if record is None:
            raise MissingTableError(f"No table has been published at {self.path}")
        fragments = record["fragments"]
        if partitions is not None:
            partition_dirs = {f"{PARTITION_COLUMN}={value}" for value in partitions}
            fragments = {
                name: fragments[name] for name in partition_dirs & fragments.keys()
            }
        return self._rows(record, fragments)

    def read_unmerged(self, partitions: Iterable[int]) -> DataFrame:
        """Read selected partitions of an existing table in one scan, without a shuffle.

        The result includes rows superseded by upserts until compaction removes them.
        """
        record = self.versions.current()
        partition_dirs = (f"{PARTITION_COLUMN}={value}" for value in partitions)
        fragments = {name: record["fragments"].get(name, []) for name in partition_dirs}
        return self._rows(record | {"key": None}, fragments)

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **labels
    ) -> DataFrame:
        """Overwrite the table and return the new snapshot."""
        record = self._write(rows, None, {"labels": labels}, partition_by)
        return self._rows(record, record["fragments"])

    def append(self, rows: DataFrame, **labels) -> None:
        """Append to the table, writing only the new rows."""
        self._compact(self._write(rows, self.versions.current(), {"labels": labels}))

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        **labels,
    ) -> None:
        """Upsert by key, writing only the incoming rows, which must have unique keys.

        With `precedence`, a row replaces the existing one only if it is greater in those columns.
        """
        metadata = {"labels": labels, "key": list(key), "precedence": list(precedence)}
        self._compact(self._write(rows, self.versions.current(), metadata))

    def _write(
        self,
        rows: DataFrame,
        parent: dict | None,
        metadata: dict,
        partition_by: Sequence[str] = (),
    ) -> dict:
        columns = [list(column) for column in rows.dtypes]
        if parent and parent["columns"] != columns:
            raise ValueError(
                f"{self.path} has columns {parent['columns']}, not {columns}"
            )
        base = parent or {
            "fragments": {},
            "columns": columns,
            "schema": rows.schema.jsonValue(),
            "partition_by": (
                list(partition_by) if self.partitioning is None else [PARTITION_COLUMN]
            ),
        }
        version = self.versions.next_number()
        fragments = dict(base["fragments"])
        for name in self._write_files(
            rows, self.versions.folder(version), base["partition_by"]
        ):
            fragments[name] = [*fragments.get(name, []), version]
        live_versions = sorted({version, *chain(*fragments.values())})
        return self.versions.finish(
            version, base | metadata | {"fragments": fragments, "live": live_versions}
        )

    def _write_files(
        self, rows: DataFrame, version_dir: str, partition_by: list[str]
    ) -> list[str]:
        if self.partitioning is None:
            rows.write.parquet(version_dir, partitionBy=partition_by)
            return [""]
        output_df = rows.withColumn(PARTITION_COLUMN, self.partitioning)
        if self.rebalance:
            output_df.hint("rebalance", PARTITION_COLUMN).write.parquet(
                version_dir, partitionBy=partition_by
            )
        else:
            with temporary_settings(self.spark, DIRECT_WRITE_SETTINGS):
                output_df.write.parquet(version_dir, partitionBy=partition_by)
        names = FileSystem(self.spark, version_dir).names_in(version_dir)
        return [name for name in names if name.startswith(PARTITION_COLUMN)]

    def _compact(self, record: dict) -> None:
        fragments = record["fragments"]
        fragmented = [
            name for name, numbers in fragments.items() if len(numbers) > MAX_FRAGMENTS
        ]
        if start_indices := {
            name: self._first_to_merge(name, fragments[name]) for name in fragmented
        }:
            retained = {
                name: fragments[name][:start] for name, start in start_indices.items()
            }
            to_compact = {
                name: fragments[name][start:] for name, start in start_indices.items()
            }
            self._write(
                self._rows(record, to_compact),
                record | {"fragments": fragments | retained},
                {},
            )

    def _first_to_merge(self, partition_dir: str, numbers: list[int]) -> int:
        """Return the index of the first fragment to compact, defaulting to the last two fragments.

        A fragment becomes eligible once newer fragments total half its size. This limits write
        amplification: small batches do not rewrite a large history, and rows are rarely rewritten.
        """
        fs = FileSystem(self.spark, self.path)
        sizes = [
            fs.bytes_in(f"{self.versions.folder(version)}/{partition_dir}")
            for version in numbers
        ]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
        )
        return next(eligible_indices, len(sizes) - 2)

    def _rows(self, record: dict, fragments: Fragments) -> DataFrame:
        schema = StructType.fromJson(record["schema"])

        def read_fragments(version_slice: slice) -> DataFrame:
            paths = [
                f"{self.versions.folder(version)}/{name}"
                for name, numbers in fragments.items()
                for version in numbers[version_slice]
            ]
            reader = self.spark.read.schema(
                StructType([*schema]).add(VERSION_COLUMN, "integer")
            )
            return reader.option("basePath", self.path).parquet(*paths)

        key = record.get("key")
        if not key or all(len(numbers) == 1 for numbers in fragments.values()):
            return read_fragments(slice(None)).select(schema.names)

        base_df = read_fragments(slice(1))
        changes_df = read_fragments(slice(1, None))
        candidates_df = changes_df
        if record["precedence"]:
            candidates_df = changes_df.unionByName(semi_join(base_df, changes_df, key))
        deduplicated_df = max_row_per_key(
            candidates_df, key, [*record["precedence"], VERSION_COLUMN]
        )
        return (
            anti_join(base_df, changes_df, key)
            .unionByName(deduplicated_df)
            .select(schema.names)
        )


class Store:
    """A directory of tables. Defaults to a temporary directory for the application's lifetime."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else scratch_folder(spark)

    def path_of(self, name: str) -> str:
        """Return the path of an entry in this store."""
        return f"{self.path}/{name}"

    def within(self, name: str) -> "Store":
        """Return a store rooted at a subdirectory."""
        return Store(self.spark, self.path_of(name))

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, self.path_of(name))

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the named table and return the new snapshot."""
        return self.table(name).replace(rows)


def hash_bucket(key: str) -> Column:
    """Return a hash partitioning expression for tables whose key has no time component."""
    return pmod(xxhash64(key), lit(NUM_KEY_BUCKETS))
