"""Date arithmetic on naive UTC timestamps, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    datediff,
    dayofweek,
    floor,
    lit,
    month,
    trunc,
    year,
)

from reelmart.functions.columns import ColumnOrName, as_column

RUN_STAMP_FORMAT = "%Y%m%d_%H%M%S"


def utc_wall_time(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal in UTC."""
    return lit(utc_wall_time(dt).isoformat()).cast("timestamp_ntz")


def date_of(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def midnight_of(time: ColumnOrName) -> Column:
    """Truncate to midnight. Avoids `date_trunc`, which returns a time-zone-aware timestamp."""
    return date_of(time).cast("timestamp_ntz")


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(date_of(time), "month")


def month_number(time: ColumnOrName) -> Column:
    """Return the number of months since January 1970."""
    return 12 * (year(date_of(time)) - 1970) + month(date_of(time)) - 1


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(date_of(end), date_of(start)).cast("long")


def weekday_from_sunday(time: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_of(time)) - 1


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down.

    Avoids `timestamp_diff`, which is affected by DST transitions in the session time zone.
    """
    return floor((as_column(end) - as_column(start)).cast("decimal(18,6)")).cast("long")


def period_number(time: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `time`, counted from the Unix epoch."""
    return floor(
        seconds_between(time_literal(datetime(1970, 1, 1)), time) / period_seconds
    )


def run_stamp(run_time: datetime) -> str:
    """Format the run time as the suffix used in run-scoped ids."""
    return utc_wall_time(run_time).strftime(RUN_STAMP_FORMAT)


def run_scoped_id(run_time: datetime, *parts: ColumnOrName) -> Column:
    """Build a deterministic id that is stable across reruns, such as `v1_20250101_000000`."""
    return concat_ws("_", *parts, lit(run_stamp(run_time)))
