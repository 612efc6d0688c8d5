"""CSV exports produced by a crawl: UTF-8, a header row, all fields quoted, one line per record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from reelmart.functions.text import clean_text
from reelmart.sources.tables import MissingTableError
from reelmart.sources.versions import Versions

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # Defaults to NUL, which makes the reader drop NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Clean all string columns, leaving no line breaks."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns({name: clean_text(name) for name in string_columns})


class CsvExport:
    """A CSV export with atomic overwrites, so readers never see a mix of two writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = Versions(spark, path)

    def overwrite(self, df: DataFrame) -> None:
        """Clean string columns and overwrite the export. Empty input writes a header-only file."""
        version = self.versions.next_number()
        writer = clean_text_columns(df).write.options(**DIALECT)
        writer.csv(self.versions.folder(version), quoteAll=True)
        self.versions.finish(version, {"columns": df.columns})

    def folder(self) -> str:
        """Return the directory containing the current CSV files."""
        return self.versions.folder(self._record()["live"][0])

    def read(self) -> DataFrame:
        """Read the export as strings, with empty fields as null. Large files are split across tasks."""
        manifest = self._record()
        schema = StructType(
            [StructField(name, StringType()) for name in manifest["columns"]]
        )
        reader = self.spark.read.schema(schema).options(**DIALECT)
        return reader.csv(self.versions.folder(manifest["live"][0]), mode="FAILFAST")

    def _record(self) -> dict:
        manifest = self.versions.current()
        if manifest is None:
            raise MissingTableError(
                f"Nothing has been exported to {self.versions.path}"
            )
        return manifest
