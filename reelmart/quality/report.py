"""Run data quality checks with a single scan per table and no joins between tables.

Each row emits small probe records: one for the row count, one per row-level check it fails,
and one with its key per cross-row check. All probes are counted by key in a single aggregation,
so partial aggregation reduces even a heavily skewed key to one row per task.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from reelmart.operators.merging import union_all
from reelmart.quality import suite
from reelmart.quality.suite import Check
from reelmart.quality.violations import is_out_of_range, serialize_columns

# The probe metric used as the failure count for each check type.
FAILURE_METRICS = {
    suite.NOT_NULL: "rows",
    suite.ACCEPTED_RANGE: "rows",
    suite.ACCEPTED_VALUES: "keys",
    suite.UNIQUE: "repeated_keys",
    suite.UNIQUE_COMBINATION: "repeated_keys",
    suite.RELATIONSHIPS: "orphan_rows",
}


class FailedChecksError(RuntimeError):
    """Raised when one or more data quality checks fail."""


def run_checks(
    read_table: Callable[[str], DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return each check's table row count and failure count. `read_table` loads a table by name."""
    if not checks:
        raise ValueError("There are no checks to run")
    tables = dict.fromkeys(check.table for check in checks)
    row_count_slots = {
        table: slot for slot, table in enumerate(tables, start=len(checks))
    }

    probes_by_table = defaultdict(
        list, {table: [_probe(slot)] for table, slot in row_count_slots.items()}
    )
    for slot, check in enumerate(checks):
        probes_by_table[check.table].append(_check_probe(slot, check))
        if check.kind == suite.RELATIONSHIPS:
            parent_key = col(check.parent_column or check.column)
            probes_by_table[check.parent].append(
                _probe(slot, parent_key, is_parent=True)
            )
    # A view that only aliases another relation shares that relation's scan.
    probes_by_df = defaultdict(list)
    for table, probes in probes_by_table.items():
        probes_by_df[read_table(table)] += probes
    metrics_df = _aggregate_probes(
        union_all(
            df.select(inline(array(*probes))) for df, probes in probes_by_df.items()
        )
    )

    check_metadata = pa.Table.from_pylist(
        [
            {
                "table_name": check.table,
                "check_name": check.kind,
                "column_name": check.column,
                "check_slot": slot,
                "slot": metric_slot,
                "tally": FAILURE_METRICS[check.kind] if metric_slot == slot else "rows",
            }
            for slot, check in enumerate(checks)
            for metric_slot in (slot, row_count_slots[check.table])
        ]
    )
    metric_value = zeroifnull(col("tallies")[col("tally")])
    is_failure_metric = col("slot") == col("check_slot")
    return (
        metrics_df.join(
            metrics_df.sparkSession.createDataFrame(check_metadata), "slot", "right"
        )
        .groupBy("check_slot", "table_name", "check_name", "column_name")
        .agg(
            F.sum(when(~is_failure_metric, metric_value)).alias("n_rows"),
            F.sum(when(is_failure_metric, metric_value)).alias("failures"),
        )
        .drop("check_slot")
    )


def raise_on_failures(report_df: DataFrame) -> None:
    """Raise `FailedChecksError` listing the report's failed checks, if there are any."""
    label = format_string("%s on %s.%s", "check_name", "table_name", "column_name")
    failed_checks = (
        report_df.filter(col("failures") > 0).select(collect_list(label)).first()[0]
    )
    if failed_checks:
        raise FailedChecksError(
            f"{len(failed_checks)} checks failed: {'; '.join(sorted(failed_checks))}"
        )


def _probe(slot: int, key: Column | None = None, is_parent: bool = False) -> Column:
    return struct(
        lit(slot).alias("slot"),
        lit(key).cast("string").alias("key"),
        lit(is_parent).alias("is_parent"),
    )


def _check_probe(slot: int, check: Check) -> Column:
    if check.kind == suite.UNIQUE_COMBINATION:
        return _probe(slot, serialize_columns(check.column.split(",")))
    value = col(check.column)
    if check.kind == suite.NOT_NULL:
        return when(value.isNull(), _probe(slot))
    if check.kind == suite.ACCEPTED_RANGE:
        return when(is_out_of_range(value, check.low, check.high), _probe(slot))
    if check.kind == suite.ACCEPTED_VALUES:
        return when(~value.isin(*check.values), _probe(slot, value))
    return when(value.isNotNull(), _probe(slot, value))


def _aggregate_probes(probes_df: DataFrame) -> DataFrame:
    key_counts_df = (
        probes_df.filter(col("slot").isNotNull())
        .groupBy("slot", "key")
        .agg(
            count_if(~col("is_parent")).alias("rows"),
            bool_or("is_parent").alias("known"),
        )
    )
    metrics = {
        "rows": F.sum("rows"),
        "keys": count("*"),
        "repeated_keys": count_if(col("rows") > 1),
        "orphan_rows": F.sum(when(~col("known"), col("rows"))),
    }
    metrics_map = map_from_arrays(lit(list(metrics)), array(*metrics.values()))
    return key_counts_df.groupBy("slot").agg(metrics_map.alias("tallies"))
