"""Materialization and caching of intermediate results to avoid recomputation."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation

from reelmart.session import temporary_settings
from reelmart.sources.files import FileSystem, scratch_folder

# Let adaptive query execution coalesce small partitions in cached plans.
CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, truncating its lineage.

    The result survives executor loss. It also has accurate size statistics, so Spark broadcasts
    it only if it really is small.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.parquet(path, partitionBy=list(partition_by))
    materialized = spark.read.schema(rows.schema).parquet(path)
    _FOLDERS[materialized] = path
    return materialized


def is_materialized(rows: DataFrame) -> bool:
    """Return whether this exact DataFrame came from `materialize` and has not been released."""
    return rows in _FOLDERS


def release(*dfs: DataFrame) -> None:
    """Delete the scratch folders of materialized DataFrames that will not be read again.

    DataFrames that were not returned directly by `materialize` are ignored.
    """
    for df in dfs:
        if folder := _FOLDERS.pop(df, None):
            FileSystem(df.sparkSession, folder).remove_scratch(folder)


def materialize_with_totals(
    rows: DataFrame, /, **totals: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    metrics = [total.alias(name) for name, total in totals.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context, for iterative work that must leave no files behind."""
    with temporary_settings(rows.sparkSession, CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
