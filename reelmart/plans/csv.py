"""Jobs that load and export CSV files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reelmart.functions.parsing import read_count, read_time
from reelmart.ingest.crawl import get_csv_export
from reelmart.operators.lineage import materialize
from reelmart.operators.merging import union_all
from reelmart.operators.profiling import text_profile
from reelmart.session import run_concurrently
from reelmart.sources import csv_files
from reelmart.sources.files import FileSystem
from reelmart.sources.inputs import input_path, read_input
from reelmart.sources.schemas import RAW_TABLES
from reelmart.sources.tables import Store

PLAYLIST_TYPES = {"published_at": read_time, "item_count": read_count}


def load_csv_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    wide_items: bool = False,
) -> DataFrame:
    """Overwrite the five raw tables from CSV files and return a profile of each column.

    The input directory holds either CSV files or a `csv_files` table of their contents. Records
    that do not match their header are quarantined in `rejected_records`. The output directory can
    be used as input to a refresh. `wide_items` adds the ten-column table `playlist_items_wide`.
    """
    store = Store(spark, output)
    table_names = csv_files.LOADABLE_TABLES if wide_items else RAW_TABLES
    records = materialize(_read_records(spark, data_dir, table_names), ["table_name"])
    tables = {name: csv_files.to_raw_table(records, name) for name in table_names}
    tables["rejected_records"] = csv_files.rejected_records(records)
    *loaded_tables, rejected_records = run_concurrently(
        spark, [partial(store.publish, name, df) for name, df in tables.items()]
    )

    profile = union_all(
        text_profile(df).withColumn("table_name", lit(name))
        for name, df in zip(table_names, loaded_tables)
    )
    rejected_counts = rejected_records.groupBy("table_name").agg(
        count("*").alias("n_rejected")
    )
    return (
        profile.join(rejected_counts, "table_name", "left")
        .select(
            "table_name", "column_name", "n_rows", "n_rejected", "n_nulls", "n_chars"
        )
        .fillna({"n_rejected": 0})
    )


def read_playlist_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read playlist CSVs of any schema into one typed table, quarantining malformed records."""
    records = materialize(_read_records(spark, data_dir, ["playlists"]))
    Store(spark, output).publish(
        "rejected_playlist_records", csv_files.rejected_records(records)
    )
    playlists = csv_files.to_raw_table(records, "playlists", "file_id")
    return playlists.withColumns(
        {name: parse(name) for name, parse in PLAYLIST_TYPES.items()}
    )


def export_clean_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "video_comments",
) -> DataFrame:
    """Clean a raw table's strings, overwrite its CSV export, and read the export back."""
    export = get_csv_export(Store(spark, output), table)
    export.overwrite(read_input(spark, data_dir, table))
    return export.read()


def _read_records(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> DataFrame:
    csv_table_path = input_path(data_dir, "csv_files")
    if FileSystem(spark, csv_table_path).exists(csv_table_path):
        return csv_files.parse_csv_texts(
            read_input(spark, data_dir, "csv_files"), tables
        )
    return csv_files.read_folder_records(spark, data_dir, tables)
