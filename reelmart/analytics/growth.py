"""Daily growth, trending rankings and view forecasts derived from the counter history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    lag,
    max_by,
    regr_slope,
    unix_date,
)

from reelmart.functions.dates import date_of, days_between
from reelmart.layers.video_marts import COUNTER_COLUMNS
from reelmart.operators.merging import max_row_per_key
from reelmart.operators.ranking import top_per_group

TRENDING_TOP_N = 20
FORECAST_DAYS = 7
MIN_FORECAST_POINTS = 3


def get_latest_daily_counters(history: DataFrame) -> DataFrame:
    """Return the latest counters per video and day, so downstream windows see one row for each."""
    snapshots = history.select(
        "video_id",
        date_of("snapshot_at").alias("snapshot_date"),
        "snapshot_at",
        *COUNTER_COLUMNS
    )
    return max_row_per_key(snapshots, ["video_id", "snapshot_date"]).drop("snapshot_at")


def compute_video_daily_growth(history: DataFrame) -> DataFrame:
    """Compute counter deltas since each video's previous snapshot date (null on the first date)."""

    def previous_value(name: str) -> Column:
        return lag(name).over(Window.partitionBy("video_id").orderBy("snapshot_date"))

    gains = {
        name.replace("_count", "_gain"): col(name) - previous_value(name)
        for name in COUNTER_COLUMNS
    }
    elapsed_days = days_between(previous_value("snapshot_date"), "snapshot_date")
    return (
        get_latest_daily_counters(history)
        .withColumns({"days_since_previous": elapsed_days, **gains})
        .withColumn("views_per_day", col("view_gain") / col("days_since_previous"))
    )


def rank_trending_videos(
    history: DataFrame, stats: DataFrame, limit: int = TRENDING_TOP_N
) -> DataFrame:
    """Rank each day's top videos by views gained per day, including the previous day's rank."""
    growing_videos = compute_video_daily_growth(history).filter(
        col("views_per_day") > 0
    )
    top_videos = top_per_group(
        growing_videos,
        ["snapshot_date"],
        [desc("views_per_day"), "video_id"],
        limit,
        "chart_rank",
    )
    previous_day_window = (
        Window.partitionBy("video_id")
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(-1, -1)
    )
    return (
        top_videos.withColumn(
            "previous_rank", F.max("chart_rank").over(previous_day_window)
        )
        .join(stats.select("video_id", "video_title"), "video_id", "left")
        .select(
            "snapshot_date",
            "chart_rank",
            "video_id",
            "video_title",
            "views_per_day",
            "previous_rank",
        )
    )


def forecast_views(history: DataFrame, days_ahead: int = FORECAST_DAYS) -> DataFrame:
    """Forecast each video's views by linear regression, floored at its latest view count."""
    epoch_day = unix_date("snapshot_date")
    last_views = max_by("view_count", "snapshot_date")
    predicted_views = avg("view_count") + regr_slope("view_count", epoch_day) * (
        F.max(epoch_day) + days_ahead - avg(epoch_day)
    )
    return (
        get_latest_daily_counters(history)
        .groupBy("video_id")
        .agg(
            count("*").alias("n_days"),
            F.max("snapshot_date").alias("last_date"),
            last_views.alias("last_views"),
            greatest(predicted_views, last_views.cast("double")).alias(
                "forecast_views"
            ),
        )
        .filter(col("n_days") >= MIN_FORECAST_POINTS)
    )
