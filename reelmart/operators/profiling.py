"""Lightweight data profiling reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    zeroifnull,
)

from reelmart.operators.merging import union_all


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name and row count, including 0 for empty tables."""
    return union_all(
        df.select(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def text_profile(df: DataFrame) -> DataFrame:
    """Count rows, nulls and code points for each column of an all-string DataFrame in one scan."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_nulls"),
            zeroifnull(F.sum(length(name))).alias("n_chars"),
        )
        for name in df.columns
    ]
    return df.select(array(*profiles).alias("profiles")).select(inline("profiles"))
