"""Load CSV files whose schemas vary from file to file.

Spark's CSV reader applies one header to all files and cannot distinguish missing fields from
empty ones. This module instead parses records and fields with regular expressions inside the JVM
and maps each file's columns using its own header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    create_map,
    get,
    length,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

from reelmart.functions.text import empty_as_null
from reelmart.operators.joins import lookup_join
from reelmart.operators.lineage import materialize
from reelmart.sources.csv_lines import join_lines
from reelmart.sources.schemas import RAW_TABLES, SCHEMAS
from reelmart.sources.tables import MissingTableError

# A field is an optional quoted part (quotes escaped by doubling) followed by unquoted text.
# Possessive quantifiers avoid backtracking and deep recursion on long fields.
FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({FIELD}(?:,{FIELD})*+)"
FIELD_PATTERN = rf"\G({FIELD}),"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# The raw tables, plus playlist items with the ten-column schema.
LOADABLE_TABLES = (*RAW_TABLES, "playlist_items_wide")


def read_folder_records(
    spark: SparkSession, directory: str, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Read records from all UTF-8 files matching `<table>.csv` or `<table>/*.csv` under a directory.

    The output matches that of `parse_csv_texts`, with each file's path as its `file_id`. Files of
    any size use the same code path, with parallelism determined by Spark's input splits.
    """
    path = col("_metadata.file_path")
    stem = regexp_extract(path, r"([^/]*)\.csv$", 1)
    parent_dir = regexp_extract(path, r"([^/]*)/[^/]*$", 1)
    table = when(stem.isin(*LOADABLE_TABLES), stem).otherwise(parent_dir)
    text_df = spark.read.text(
        directory, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    lines_df = text_df.filter(table.isin(*tables)).select(
        path.alias("file_id"),
        table.alias("table_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    if lines_df.isEmpty():
        raise MissingTableError(
            f"There are no CSV files for {', '.join(tables)} in {directory}"
        )
    file_keys = ["file_id", "table_name"]
    headers_df, records_df = join_lines(lines_df, file_keys)
    layouts_df = _with_layout(headers_df, col("record")).drop("record_no", "record")
    return _map_fields_to_columns(
        lookup_join(records_df, materialize(layouts_df), file_keys)
    )


def parse_csv_texts(
    files_df: DataFrame, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Parse the `csv_text` of the given tables' files into one row per record.

    `values` holds the fields in table schema order. If a record's field count differs from its
    header's, `values` is null and the raw text is kept in `rejected_record`.
    """
    text = ltrim("csv_text", lit(BYTE_ORDER_MARK))
    record_arrays_df = files_df.filter(col("table_name").isin(*tables)).withColumn(
        "records", regexp_extract_all(text, lit(RECORD_PATTERN))
    )
    # With a non-outer explode, Spark would add a filter that parses each text two more times.
    records_df = _with_layout(record_arrays_df, get("records", 0)).select(
        "*", posexplode_outer("records").alias("record_no", "record")
    )
    # Splitting text into records is cheap. Repartition to spread field parsing across tasks.
    return _map_fields_to_columns(records_df.repartition("file_id", "record_no"))


def to_raw_table(
    records_df: DataFrame, table: str, *passthrough_columns: str
) -> DataFrame:
    """Project a table's valid records to its raw schema. Missing columns and empty fields are null."""
    columns = [
        empty_as_null(col("values")[index]).alias(name)
        for index, name in enumerate(SCHEMAS[table].names)
    ]
    valid_df = records_df.filter(
        (col("table_name") == table) & col("rejected_record").isNull()
    )
    return valid_df.select(*passthrough_columns, *columns)


def rejected_records(records_df: DataFrame) -> DataFrame:
    """Return records whose field count differs from the header's, with file and record number."""
    return records_df.filter(col("rejected_record").isNotNull()).drop("values")


def _with_layout(files_df: DataFrame, header: Column) -> DataFrame:
    """Add the header's field count and the index of each schema column in the header."""
    columns_by_table = create_map(
        *[
            part
            for name in LOADABLE_TABLES
            for part in (lit(name), lit(SCHEMAS[name].names))
        ]
    )
    expected_columns = columns_by_table[col("table_name")]
    header_names = transform(_split_fields(header), lambda name: lower(_unquote(name)))
    field_indices = transform(
        expected_columns, lambda name: array_position("names", name).cast("int") - 1
    )
    return (
        files_df.withColumn("names", header_names)
        .withColumns({"places": field_indices, "header_fields": size("names")})
        .drop("names")
    )


def _map_fields_to_columns(records_df: DataFrame) -> DataFrame:
    field_count_matches = size("fields") == col("header_fields")
    values = transform(
        transform("places", lambda index: get("fields", index)), _unquote
    )
    return (
        records_df.filter(col("record_no") > 0)
        .withColumn("fields", _split_fields(col("record")))
        .select(
            "file_id",
            col("record_no").cast("long").alias("record_no"),
            when(field_count_matches, values).alias("values"),
            when(~field_count_matches, col("record")).alias("rejected_record"),
            "table_name",
        )
    )


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
