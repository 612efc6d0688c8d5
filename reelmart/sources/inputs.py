"""Read a job's input tables from a directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.files import FileSystem
from reelmart.sources.schemas import SCHEMAS
from reelmart.sources.tables import MissingTableError, Table


class LayoutError(ValueError):
    """Raised when an input table does not have the structure a job expects."""


def input_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def open_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` as is, falling back to a table published there by another job."""
    path = input_path(data_dir, name)
    if not FileSystem(spark, path).exists(path):
        table = Table(spark, f"{data_dir}/{name}")
        if not table.exists():
            raise MissingTableError(f"The input table {path} does not exist")
        return table.read()
    return spark.read.parquet(path)


def missing_columns(df: DataFrame, name: str) -> list[str]:
    """Return the input table's declared columns that are missing from `df`, ignoring case."""
    actual_columns = {column.lower() for column in df.columns}
    return [column for column in SCHEMAS[name].names if column not in actual_columns]


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Conform `df` to the input table's declared schema, dropping extra columns."""
    if missing := missing_columns(df, name):
        raise LayoutError(f"Table {name} lacks the columns {', '.join(missing)}")
    return df.to(SCHEMAS[name])


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and conform it to its declared schema."""
    return conform_to_schema(open_input(spark, data_dir, name), name)
