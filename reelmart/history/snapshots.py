"""Slowly changing dimension (SCD Type 2) history and change feeds.

Each version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). The current version
has a null `valid_to`.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from reelmart.functions.dates import date_of, time_literal
from reelmart.operators.joins import semi_join, anti_join
from reelmart.operators.lineage import materialize, release
from reelmart.operators.merging import is_distinct_from, max_row_per_key
from reelmart.session import shuffle_partitions
from reelmart.sources.tables import Table, hash_bucket

OPEN, CLOSED = 0, 1
# A key is hot if its row count exceeds this fraction of an average shuffle partition.
HOT_KEY_SHARE = 0.25


@dataclass(frozen=True)
class SnapshotSpec:
    """A snapshot's key and tracked columns. Conflicts resolve to the max row by tracked columns."""

    key: str
    tracked: tuple[str, ...]

    def states(self, df: DataFrame, time_column: str | None = None) -> DataFrame:
        """Deduplicate to one `state` struct of tracked values per key (or key and `valid_from`)."""
        time_keys = [col(time_column).alias("valid_from")] if time_column else []
        return df.groupBy(self.key, *time_keys).agg(
            F.max(struct(*self.tracked)).alias("state")
        )


VIDEOS = SnapshotSpec(
    "video_id",
    (
        "video_title",
        "video_desc",
        "video_published_at",
        "view_count",
        "like_count",
        "comment_count",
        "duration_seconds",
    ),
)
PLAYLISTS = SnapshotSpec(
    "playlist_id",
    (
        "playlist_title",
        "playlist_desc",
        "published_at",
        "channel_id",
        "item_count",
        "playlist_thumbnail_url",
    ),
)
COMMENTS = SnapshotSpec(
    "comment_id", ("like_count", "reply_count", "comment_text", "video_id")
)


def build_versions_from_loads(loads: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Build SCD2 versions in one pass, equivalent to merging the loads in `loaded_at` order.

    Rows are deduplicated first, so the window has at most one row per key and load.
    """
    key_window = Window.partitionBy(spec.key).orderBy("valid_from")
    return (
        spec.states(loads, "loaded_at")
        .withColumn(
            "changed", is_distinct_from(col("state"), lag("state").over(key_window))
        )
        .filter("changed")
        .select(
            spec.key,
            "state.*",
            "valid_from",
            lead("valid_from").over(key_window).alias("valid_to"),
        )
    )


def initialize_snapshot(
    table: Table, loads: DataFrame, spec: SnapshotSpec, single_load: bool = False
) -> None:
    """Initialize a snapshot table from one or more loads, identified by `loaded_at`.

    Repartitioning by key lets the deduplication and the window share one shuffle. This is skipped
    for a `single_load` or if there is a hot key, which needs map-side deduplication to avoid skew.
    """
    if not single_load and not _has_hot_key(loads, spec.key):
        loads = loads.repartition(spec.key)
    _partition_by_version_status(table).replace(build_versions_from_loads(loads, spec))


def merge_load(
    table: Table, load: DataFrame, spec: SnapshotSpec, run_time: datetime
) -> None:
    """Merge a full load, opening a version for each new or changed key. Absent keys are unchanged.

    Reads only open versions and writes only newly opened or closed ones. Merging the same load
    again adds no versions.
    """
    key, loaded_at = spec.key, time_literal(run_time)
    if not table.exists():
        initialize_snapshot(
            table, load.withColumn("loaded_at", loaded_at), spec, single_load=True
        )
        return

    current = table.read([OPEN]).select(
        key, struct(*spec.tracked).alias("before"), col("valid_from").alias("since")
    )
    valid_from = col("since")
    new_version = _version_struct(
        col("state"), loaded_at, lit(None).cast("timestamp_ntz")
    )
    closed_version = _version_struct(col("before"), valid_from, loaded_at)
    changes = (
        spec.states(load)
        .join(current, key, "left")
        .filter(
            valid_from.isNull()
            | ((valid_from < loaded_at) & is_distinct_from(col("state"), col("before")))
        )
        .select(key, inline(array(new_version, closed_version)))
        .filter(col("valid_from").isNotNull())
        .select(key, "state.*", "valid_from", "valid_to")
    )
    _partition_by_version_status(table).upsert(changes, [key, "valid_to"])


def read_snapshot(table: Table) -> DataFrame:
    """Read all versions built from loads. Closed ones are immutable and skip merge-on-read."""
    return table.read([OPEN]).unionByName(table.read_unmerged([CLOSED]))


def build_versions_from_updates(
    updates: DataFrame, spec: SnapshotSpec, time_column: str
) -> DataFrame:
    """Build one version per key and distinct update time, dropping rows with a null timestamp.

    A key can have an unbounded number of updates, so the window is partitioned by key and day.
    Each day's last version is then closed by the key's first version on a later day.
    """
    key = spec.key
    timestamped = updates.filter(col(time_column).isNotNull())
    versions = spec.states(timestamped, time_column).withColumn(
        "day", date_of("valid_from")
    )
    key_window = Window.partitionBy(key).orderBy("day")
    next_day_starts = (
        versions.groupBy(key, "day")
        .agg(F.min("valid_from").alias("first"))
        .select(key, "day", lead("first").over(key_window).alias("next"))
        .filter(col("next").isNotNull())
    )
    next_in_day = lead("valid_from").over(
        Window.partitionBy(key, "day").orderBy("valid_from")
    )
    return versions.join(next_day_starts, [key, "day"], "left").select(
        key, "state.*", "valid_from", coalesce(next_in_day, "next").alias("valid_to")
    )


def merge_updates(
    table: Table, updates: DataFrame, spec: SnapshotSpec, time_column: str
) -> None:
    """Merge timestamped updates, rebuilding the history only for keys with new records.

    Handles duplicate and out-of-order rows. Late-arriving updates are placed by their update time.
    """
    key = spec.key
    table = table.partitioned(hash_bucket(spec.key))
    if not table.exists():
        table.upsert(
            build_versions_from_updates(updates, spec, time_column), [key, "valid_from"]
        )
        return

    timestamped = updates.filter(col(time_column).isNotNull())
    incoming = spec.states(timestamped, time_column).select(
        key, "state.*", "valid_from"
    )
    existing = table.read(table.partitions_of(updates)).drop("valid_to")
    new_rows = materialize(anti_join(incoming, existing, incoming.columns))
    affected_rows = new_rows.unionByName(
        semi_join(existing, new_rows.select(key).distinct(), [key])
    )
    table.upsert(
        build_versions_from_updates(affected_rows, spec, "valid_from"),
        [key, "valid_from"],
    )
    release(new_rows)


def build_load_calendar(load_times: DataFrame) -> DataFrame:
    """Return a single-column DataFrame's distinct times as `loaded_at`, with `next_load_at`.

    The result has one row per load, regardless of load size.
    """
    next_load_at = lead("loaded_at").over(Window.orderBy("loaded_at"))
    return (
        load_times.toDF("loaded_at").distinct().withColumn("next_load_at", next_load_at)
    )


def build_change_feed(
    loads: DataFrame, load_times: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Derive insert, update and delete events by comparing consecutive full loads.

    `load_times` lists when each load ran, since empty loads do not appear in `loads`.
    """
    key = spec.key
    key_window = Window.partitionBy(key).orderBy("loaded_at")
    key_history = (
        max_row_per_key(
            loads.select(key, "loaded_at", *spec.tracked), [key, "loaded_at"]
        )
        .join(materialize(build_load_calendar(load_times)), "loaded_at")
        .withColumns(
            {
                "before": lag(struct("next_load_at", *spec.tracked)).over(key_window),
                "seen_next_at": lead("loaded_at").over(key_window),
            }
        )
    )
    changed_columns = concat_ws(
        ",",
        *[
            when(is_distinct_from(col(name), col("before")[name]), name)
            for name in spec.tracked
        ],
    )
    is_insert = is_distinct_from(col("before.next_load_at"), col("loaded_at"))
    is_deleted_in_next_load = is_distinct_from(col("next_load_at"), col("seen_next_at"))
    events = array(
        when(is_insert, _change_struct("loaded_at", "insert")).when(
            changed_columns != "",
            _change_struct("loaded_at", "update", changed_columns),
        ),
        when(is_deleted_in_next_load, _change_struct("next_load_at", "delete")),
    )
    return key_history.select(key, inline(events)).filter(
        col("change_type").isNotNull()
    )


def _has_hot_key(df: DataFrame, key: str) -> bool:
    threshold = HOT_KEY_SHARE * F.sum("count") / shuffle_partitions(df.sparkSession)
    return bool(df.groupBy(key).count().select(F.max("count") > threshold).first()[0])


def _partition_by_version_status(table: Table) -> Table:
    return table.partitioned(
        when(isnull("valid_to"), OPEN).otherwise(CLOSED), rebalance=False
    )


def _version_struct(state: Column, valid_from: Column, valid_to: Column) -> Column:
    return struct(
        state.alias("state"), valid_from.alias("valid_from"), valid_to.alias("valid_to")
    )


def _change_struct(
    time_column: str, change_type: str, changed_columns: Column | None = None
) -> Column:
    return struct(
        col(time_column).alias("changed_at"),
        lit(change_type).alias("change_type"),
        lit(changed_columns).cast("string").alias("changed_columns"),
    )
