"""Row numbers, running totals and top-k.

A plain window sorts each group in a single task, or the whole table if it is unpartitioned. These
operators range-partition by the sort order instead, process each partition independently, and
then add an offset for the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from reelmart.functions.columns import ColumnOrName
from reelmart.operators.joins import lookup_join
from reelmart.operators.lineage import materialize

Order = Sequence[ColumnOrName]

RANKING = "ranking"


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies a limit of up to 1,000 in every task before the shuffle, so a large group costs
    no more than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def with_sort_position(summary: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Add a `sort_position` row number to a summary whose size does not grow with the data."""
    return summary.withColumn(
        "sort_position", F.row_number().over(Window.orderBy(*order)).cast("long")
    )


def number_rows(
    df: DataFrame, order: Order, output_col: str, restart_by: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers to a DataFrame of any size, with one shuffle.

    The `restart_by` columns must have low, fixed cardinality. For data-dependent groups, use
    `running_totals`.
    """
    # Range boundaries are sampled, so materialize before deriving anything from the partitioning.
    partitioned = materialize(
        df.repartitionByRange(*restart_by, *order)
        .sortWithinPartitions(*restart_by, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    segment_key = [*restart_by, "_range"]
    running_count = F.sum("_rows").over(
        Window.partitionBy(*restart_by).orderBy("_range")
    )
    offsets = (
        partitioned.groupBy(*segment_key)
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(*segment_key, (running_count - col("_last")).alias("_shift"))
    )
    # Safe to broadcast: one offset per shuffle partition and `restart_by` group at any data size.
    return partitioned.join(broadcast(offsets), segment_key).select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order: Order, amounts: Sequence[str]
) -> DataFrame:
    """Add an inclusive running total `<amount>_so_far` and a group total `<amount>_in_all`.

    Groups may have any size. Amounts must not be null; a constant 1 gives the row number.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    segment_key = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    segment_window = Window.partitionBy(*segment_key)
    running_window = segment_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )

    offset_cols, totals = {}, []
    for amount in amounts:
        for name, offset_window, local_window in (
            (f"{amount}_so_far", group_window.orderBy("_range"), running_window),
            (f"{amount}_in_all", group_window, segment_window),
        ):
            offset_cols[f"_{name}"] = F.sum(amount).over(offset_window) - col(amount)
            totals.append(
                (F.sum(amount).over(local_window) + zeroifnull(f"_{name}")).alias(name)
            )
    offsets = (
        partitioned.groupBy(*segment_key)
        .agg(*[F.sum(amount).alias(amount) for amount in amounts])
        .withColumns({**offset_cols, "_pieces": count("*").over(group_window)})
        .filter(col("_pieces") > 1)
        .select(*segment_key, *offset_cols)
    )
    # Only a partition's first and last groups can span partitions: at most two broadcast rows each.
    return lookup_join(partitioned, broadcast(offsets), segment_key, "left").select(
        *df.columns, *totals
    )


def stack_rankings(
    df: DataFrame, keep_cols: Sequence[str], measures: Sequence[str], nulls_first: bool
) -> tuple[DataFrame, list[Column]]:
    """Replicate each row's `keep_cols` once per measure, so one sort computes several rankings.

    Returns the stacked DataFrame, with the measure's index in the `ranking` column, and the sort
    expressions that order each ranking by its own measure, descending.
    """
    replicated = df.withColumn(RANKING, explode(lit(list(range(len(measures))))))
    sort_keys = {
        f"_by_{name}": when(col(RANKING) == index, col(name))
        for index, name in enumerate(measures)
    }
    descending = desc_nulls_first if nulls_first else desc_nulls_last
    stacked = replicated.withColumns(sort_keys).select(*keep_cols, RANKING, *sort_keys)
    return stacked, [descending(name) for name in sort_keys]


def value_for_ranking(index: int, column: str) -> Column:
    """Build an aggregate that extracts `column` from the stacked row for ranking `index`."""
    return F.max(when(col(RANKING) == index, col(column)))


def rank_by_each(
    df: DataFrame, key: str, measures: Mapping[str, str], nulls_first: bool = True
) -> DataFrame:
    """Add a descending global rank for each {output column: sort column} entry in `measures`.

    Ties are broken by ascending `key`, which must be unique and not null.
    """
    stacked, order = stack_rankings(df, [key], list(measures.values()), nulls_first)
    numbered = number_rows(stacked, [*order, key], "_rank", restart_by=[RANKING])
    ranks = numbered.groupBy(key).agg(
        *[
            value_for_ranking(index, "_rank").alias(name)
            for index, name in enumerate(measures)
        ]
    )
    return df.join(ranks, key)
