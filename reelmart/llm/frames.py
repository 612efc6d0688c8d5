"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from reelmart.functions.columns import ColumnOrName
from reelmart.llm.words import SLICE_BYTES
from reelmart.operators.lineage import materialize
from reelmart.session import temporary_settings

# Shuffle files are not needed once a result is materialized, so clean them up to free disk space.
STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Each Arrow batch sent to Python has several copies in off-heap memory, which cannot spill.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
}


def store(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize an intermediate result to shared storage with low disk and memory usage."""
    with temporary_settings(df.sparkSession, STORE_SETTINGS):
        return materialize(df, partition_by)


def null_as_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), null_as_empty("text").alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` or its nested lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def uniform_hash(*keys: ColumnOrName) -> Column:
    """Hash the keys to a deterministic pseudo-random value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by key hash, so the result is deterministic across retries."""
    key_hash = uniform_hash(key)
    # Pre-filter so that the input to the final top-k does not grow with the table size.
    candidates = df.filter(key_hash < (2 * max_rows + 50) / max(df.count(), 1))
    return candidates.orderBy(key_hash, *df.columns).limit(max_rows)
