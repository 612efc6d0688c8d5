"""Data quality jobs that report failing rows and values. An empty result means no violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmart.functions.sentiment import SENTIMENTS
from reelmart.functions.videos import DURATION_BUCKETS, VIDEO_TYPES
from reelmart.history.logs import SUCCESS
from reelmart.layers.video_marts import COUNTER_COLUMNS
from reelmart.operators.merging import union_all
from reelmart.plans.dataset import Dataset
from reelmart.quality import violations
from reelmart.quality.casts import STRICT_COLUMNS, report_cast_errors
from reelmart.quality.suite import MAX_COMMENT_LENGTH
from reelmart.sources.schemas import RAW_TABLES, SCHEMAS
from reelmart.sources.tables import Store

# Foreign keys between the raw tables, as (child table, key column, parent table).
RAW_FOREIGN_KEYS = (
    ("playlists", "channel_id", "channels"),
    ("playlist_items", "playlist_id", "playlists"),
    ("playlist_items_wide", "playlist_id", "playlists"),
    ("video_comments", "video_id", "playlist_items"),
)


def strict_cast_errors(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the timestamp and count cast errors in channels, playlists and playlist items."""
    dataset = Dataset(spark, data_dir)
    raw_tables = {name: dataset.raw(name) for name in STRICT_COLUMNS}
    return report_cast_errors(raw_tables, Store(spark, output), strict)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report comments, channels and videos with a null in a required column."""
    dataset = Dataset(spark, data_dir)
    null_violations = {
        "video_comments": violations.not_null(
            dataset.raw("video_comments"),
            "comment_id",
            "video_id",
            "comment_text",
            "author_name",
        ),
        "bronze_channels": violations.not_null(
            dataset.channels, "subscriber_count", "view_count", "video_count"
        ),
        "bronze_video_stats": violations.not_null(dataset.stats, *COUNTER_COLUMNS),
    }
    return union_all(
        _with_labels(df, table_name=table) for table, df in null_violations.items()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs in the raw tables, distinguishing exact duplicates from conflicts."""
    dataset = Dataset(spark, data_dir)
    id_columns = {
        table: SCHEMAS[table].names[0] for table in (*RAW_TABLES, "playlist_items_wide")
    }
    return union_all(
        _with_labels(
            violations.unique(dataset.raw(table), column),
            table_name=table,
            column_name=column,
        )
        for table, column in id_columns.items()
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys that reference a missing channel, playlist or video."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        _with_labels(
            violations.relationships(dataset.raw(child), column, dataset.raw(parent)),
            table_name=child,
            column_name=column,
            parent_table=parent,
        )
        for child, column, parent in RAW_FOREIGN_KEYS
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per value of each categorical column and flag values outside the accepted set."""
    dataset = Dataset(spark, data_dir)
    value_counts = {
        "silver_comments": violations.accepted_values(
            dataset.comments, sentiment=SENTIMENTS
        ),
        "silver_videos": violations.accepted_values(
            dataset.entries, video_type=VIDEO_TYPES, duration_bucket=DURATION_BUCKETS
        ),
        "crawl_metadata": violations.accepted_values(
            dataset.raw("crawl_metadata"), status=[SUCCESS]
        ),
    }
    return union_all(
        _with_labels(df, table_name=table) for table, df in value_counts.items()
    )


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-range comment lengths and negative video counters."""
    dataset = Dataset(spark, data_dir)
    range_violations = {
        "silver_comments": violations.accepted_range(
            dataset.comments, "comment_length", low=1, high=MAX_COMMENT_LENGTH
        ),
        "bronze_video_stats": violations.accepted_range(
            dataset.stats, *COUNTER_COLUMNS, low=0
        ),
    }
    return union_all(
        _with_labels(df, table_name=table) for table, df in range_violations.items()
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (playlist, video) and (playlist, position) composite keys."""
    items = Dataset(spark, data_dir).items
    return union_all(
        violations.unique_combination(items, "playlist_id", key_column).select(
            lit(f"playlist_id,{key_column}").alias("column_names"),
            "playlist_id",
            col(key_column).cast("string").alias("second_value"),
            "n_rows",
        )
        for key_column in ("video_id", "position_in_playlist")
    )


def _with_labels(rows: DataFrame, **labels: str) -> DataFrame:
    return rows.select(*[lit(value).alias(name) for name, value in labels.items()], "*")
