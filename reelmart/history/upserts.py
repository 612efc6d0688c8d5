"""Upserts of partial loads, tracking the action the latest merge took on each row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from reelmart.operators.merging import is_distinct_from
from reelmart.sources.tables import Table

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
UNTOUCHED = "untouched"


class UpsertTable:
    """A table with one row per key. Merges write only the incoming rows and never delete."""

    def __init__(self, table: Table, key: str):
        self.table = table
        self.key = key

    def start(self, rows: DataFrame) -> None:
        """Initialize the table with `rows` if it does not exist."""
        if not self.table.exists():
            audit_columns = {"merge_action": lit(UNTOUCHED), "merge_no": lit(0)}
            self.table.replace(rows.withColumns(audit_columns), merge_no=0)

    def merge(self, incoming: DataFrame) -> None:
        """Upsert rows by key, overwriting all columns even where the incoming value is null."""
        merge_no = self.table.labels()["merge_no"] + 1
        values = struct(*[name for name in incoming.columns if name != self.key])
        existing = self.table.read().select(self.key, values.alias("before"))
        action = (
            when(col("before").isNull(), INSERTED)
            .when(is_distinct_from(values, col("before")), UPDATED)
            .otherwise(UNCHANGED)
        )
        changes = incoming.join(existing, self.key, "left").select(
            *incoming.columns,
            action.alias("merge_action"),
            lit(merge_no).alias("merge_no")
        )
        self.table.upsert(changes, [self.key], merge_no=merge_no)

    def read(self) -> DataFrame:
        """Return the current rows with their `merge_action` from the latest merge."""
        in_last_merge = col("merge_no") == self.table.labels()["merge_no"]
        action = when(in_last_merge, col("merge_action")).otherwise(UNTOUCHED)
        return self.table.read().withColumn("merge_action", action).drop("merge_no")
