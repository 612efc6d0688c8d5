"""Helpers for unions, deduplication by key and null-safe comparison."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Keep the maximum row per key, comparing `order` and then all other columns. Null is lowest.

    Partial aggregation lets every task reduce a key to one row before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key, *order)]
    max_rows = df.groupBy(*key).agg(F.max(struct(*order, *other_cols)).alias("_row"))
    return max_rows.select(
        [name if name in key else f"_row.{name}" for name in df.columns]
    )


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test two values or structs for null-safe inequality, like SQL's `IS DISTINCT FROM`."""
    return ~left.eqNullSafe(right)
