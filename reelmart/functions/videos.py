"""Video classification by type and duration."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, isnotnull, lit, when

from reelmart.functions.columns import ColumnOrName, as_column

# Video type labels.
LIVE = "Live"
SHORTS = "Shorts"
PRIVATE = "Private videos"
NORMAL = "Normal videos"
VIDEO_TYPES = (LIVE, SHORTS, PRIVATE, NORMAL)
SHORTS_THRESHOLD_SECONDS = 60

# Duration buckets in ascending order, mapped to their exclusive upper bounds in seconds.
BUCKET_LIMITS = {"0-1m": 60, "1-5m": 300, "5-15m": 900, "15-30m": 1800, "30-60m": 3600}
LAST_BUCKET = "60m+"
DURATION_BUCKETS = (*BUCKET_LIMITS, LAST_BUCKET)


def video_type(scheduled_start: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Classify a video by type. A null duration means no statistics, which implies private."""
    duration = as_column(seconds)
    return (
        when(isnotnull(scheduled_start), LIVE)
        .when(duration.isNull(), PRIVATE)
        .when(duration < SHORTS_THRESHOLD_SECONDS, SHORTS)
        .otherwise(NORMAL)
    )


def duration_bucket(seconds: ColumnOrName) -> Column:
    """Return the bucket label for a duration. Null durations fall into the last bucket."""
    duration = as_column(seconds)
    candidates = [
        when(duration < limit, label) for label, limit in BUCKET_LIMITS.items()
    ]
    return coalesce(*candidates, lit(LAST_BUCKET))


def bucket_sort_key(bucket: ColumnOrName) -> Column:
    """Return a key that sorts buckets by ascending duration rather than lexicographically."""
    return array_position(lit(list(DURATION_BUCKETS)), as_column(bucket))
