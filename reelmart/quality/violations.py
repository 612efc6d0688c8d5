"""Queries for the violations of each check type, used to trace failures to their source."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)


def find_failing_cells(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per cell that meets its column's failure condition, using a single scan.

    The result contains `column_name`, `row_id` (the row's first column) and `found_value`.
    """
    cells = [
        when(
            condition,
            struct(lit(name).alias("column_name"), col(name).alias("found_value")),
        )
        for name, condition in failure_conditions.items()
    ]
    return (
        df.filter(reduce(operator.or_, failure_conditions.values()))
        .select(col(df.columns[0]).alias("row_id"), inline(array(*cells)))
        .filter(col("column_name").isNotNull())
        .select("column_name", "row_id", "found_value")
    )


def is_out_of_range(value: Column, low: float | None, high: float | None) -> Column:
    """Check whether a value is outside an inclusive range. Nulls and missing bounds never match."""
    return (value < lit(low)) | (value > lit(high))


def serialize_columns(columns: Sequence[str]) -> Column:
    """Serialize columns to a JSON string for exact, null-safe row comparison."""
    return to_json(array(*[col(name).cast("string") for name in columns]))


def not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the column name and row ID of each null in the required columns."""
    return find_failing_cells(df, {name: isnull(name) for name in columns}).drop(
        "found_value"
    )


def accepted_range(
    df: DataFrame, *columns: str, low: float | None = None, high: float | None = None
) -> DataFrame:
    """Return each out-of-range value with its column name and row ID."""
    return find_failing_cells(
        df, {name: is_out_of_range(col(name), low, high) for name in columns}
    )


def unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null keys. `n_variants` is 1 if a key's rows are exact duplicates.

    Rows are compared by SHA-256 digest to avoid shuffling their text.
    """
    digest = unhex(sha2(serialize_columns(df.columns), 256))
    return (
        df.filter(col(column).isNotNull())
        .groupBy(col(column).alias("key_value"))
        .agg(count("*").alias("n_rows"), count_distinct(digest).alias("n_variants"))
        .filter(col("n_rows") > 1)
    )


def unique_combination(df: DataFrame, *columns: str) -> DataFrame:
    """Return duplicate composite keys, treating nulls as equal."""
    return (
        df.groupBy(*columns).agg(count("*").alias("n_rows")).filter(col("n_rows") > 1)
    )


def relationships(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str | None = None,
) -> DataFrame:
    """Return the foreign keys that have no matching parent row, with their row counts."""
    parent_keys_df = parent_df.select(
        col(parent_column or column).alias("key_value")
    ).distinct()
    return (
        child_df.groupBy(col(column).alias("key_value"))
        .agg(count("*").alias("n_rows"))
        .filter(isnotnull("key_value"))
        .join(parent_keys_df, "key_value", "left_anti")
    )


def accepted_values(df: DataFrame, **accepted_by_column: Sequence[str]) -> DataFrame:
    """Count rows per non-null value in the given string columns and flag the accepted values."""
    accepted_conditions = [
        (col("column_name") == column) & col("found_value").isin(*values)
        for column, values in accepted_by_column.items()
    ]
    return (
        df.unpivot([], list(accepted_by_column), "column_name", "found_value")
        .groupBy("column_name", "found_value")
        .agg(count("found_value").alias("n_rows"))
        .filter(col("n_rows") > 0)
        .withColumn("accepted", reduce(operator.or_, accepted_conditions))
    )
