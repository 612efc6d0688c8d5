"""Strict cast validation: detect unparseable values that bronze would silently convert to null."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmart.functions.parsing import read_count, read_time
from reelmart.operators.merging import union_all
from reelmart.quality.violations import find_failing_cells
from reelmart.sources.tables import Store

STRICT_COLUMNS = {
    "channels": {
        "publishedat": read_time,
        "subscribercount": read_count,
        "viewcount": read_count,
        "videocount": read_count,
    },
    "playlists": {"published_at": read_time, "item_count": read_count},
    "playlist_items": {
        "videopublishedat": read_time,
        "position": read_count,
        "publishedat": read_time,
    },
}


class StrictCastError(ValueError):
    """Raised in strict mode when a non-empty value cannot be parsed."""


def find_cast_errors(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per unparseable value in the raw tables' strictly typed columns."""

    def find_table_errors(table: str) -> DataFrame:
        failure_conditions = {
            name: (col(name) != "") & parse(name).isNull()
            for name, parse in STRICT_COLUMNS[table].items()
        }
        return find_failing_cells(raw_tables[table], failure_conditions).select(
            lit(table).alias("table_name"),
            "column_name",
            "row_id",
            col("found_value").alias("raw_value"),
        )

    return union_all(
        find_table_errors(table) for table in raw_tables if table in STRICT_COLUMNS
    )


def report_cast_errors(
    raw_tables: Mapping[str, DataFrame], store: Store, strict: bool
) -> DataFrame:
    """Write the raw tables' cast errors, then raise in strict mode if there are any."""
    table = store.table("strict_cast_errors")
    errors_df = table.replace(find_cast_errors(raw_tables))
    if strict and (error := errors_df.first()):
        raise StrictCastError(
            f"{error.table_name}.{error.column_name} of {error.row_id} is unreadable: "
            f"{error.raw_value!r}. All such values are listed in {table.path}"
        )
    return errors_df
