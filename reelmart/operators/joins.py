"""Skew-resistant joins that distribute a hot key across many tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelmart.session import shuffle_partitions

BLOCK_ROWS = 256


def lookup_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the `key` columns with null-safe equality, so that Spark can split a hot key.

    Adaptive query execution splits a skewed partition only if both sides are shuffled solely for
    that join, which is not the case when an aggregation on the same key precedes or follows it.
    A null-safe join always gets its own shuffles.
    """
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose join key has a null-safe match in `other`."""
    return lookup_join(rows, other.select(*key), key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose join key has no null-safe match in `other`."""
    return lookup_join(rows, other.select(*key), key, "left_anti")


def join_in_blocks(
    left: DataFrame, right: DataFrame, key: str, matches: str
) -> DataFrame:
    """Run a salted many-to-many join that splits each key's right-side rows into blocks.

    Spark detects skew by input size, so it would not split a key with few rows but high fan-out.
    Both sides need the column named by `matches`: the key's right-side row count, which may be
    null if those rows fit in one block.
    """
    n_blocks = ceil(coalesce(matches, lit(1)) / BLOCK_ROWS)
    replicated_left = left.withColumn("_block", explode(sequence(lit(0), n_blocks - 1)))
    salted_right = right.withColumn(
        "_block", pmod(xxhash64(*right.columns), n_blocks)
    ).drop(matches)
    # Stop Spark from broadcasting or coalescing these small inputs, which would undo the salting.
    partitioned_left = replicated_left.repartition(
        shuffle_partitions(left.sparkSession), key, "_block"
    )
    return partitioned_left.join(salted_right.hint("merge"), [key, "_block"]).drop(
        "_block"
    )
