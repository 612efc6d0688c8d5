"""Approximate aggregations that use bounded-size sketches to avoid shuffling every comment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from reelmart.functions.dates import date_of, month_of
from reelmart.layers.silver import filter_known_publish_time

# HyperLogLog sketches with 2^14 registers: at most 16 KB each, with a standard error of 0.8%.
REACH_PRECISION = 14
REACH_COLUMNS = {"commenters": "author_name", "videos": "video_id"}

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILE_METRICS = ("like_count", "reply_count", "comment_length", "engagement_score")
PERCENTILES = (50, 90, 99)

# With this many counters, the frequent-items sketch error is below 0.03% of the row count. A 0.15%
# threshold therefore keeps every key with at least 0.2% of the rows and none with under 0.1%.
HEAVY_HITTER_COUNTERS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.0015
HEAVY_HITTER_CANDIDATES = 1000
HEAVY_HITTER_DIMENSIONS = {"video": "video_id", "author": "author_channel_id"}


def build_daily_reach_sketches(comments: DataFrame) -> DataFrame:
    """Build daily comment counts and mergeable HyperLogLog sketches of commenters and videos."""

    def build_sketch(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), REACH_PRECISION
        )

    return (
        filter_known_publish_time(comments)
        .groupBy(date_of("published_at").alias("day"))
        .agg(
            count("*").alias("n_comments"),
            *[
                build_sketch(column).alias(name)
                for name, column in REACH_COLUMNS.items()
            ],
        )
    )


def estimate_audience_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct commenters and videos per day, month and overall from daily sketches."""

    def period_struct(grain: str, key: Column, start: Column) -> Column:
        return struct(lit(grain).alias("grain"), key.alias("key"), start.alias("start"))

    day, month = col("day"), month_of("day")
    periods = array(
        period_struct("day", day, day),
        period_struct("month", month, month),
        period_struct("all", lit(None).cast("date"), day),
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in REACH_COLUMNS
    ]
    return (
        sketches.select("*", inline(periods))
        .groupBy("grain", "key")
        .agg(
            F.min("start").alias("period_start"),
            F.sum("n_comments").alias("n_comments"),
            *estimates,
        )
        .drop("key")
    )


def estimate_engagement_quantiles(comments: DataFrame) -> DataFrame:
    """Estimate percentiles of likes, replies, comment length and engagement per sentiment."""
    quantiles = [pct / 100 for pct in PERCENTILES]
    summaries = [
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("n_values"),
            percentile_approx(
                col(metric).cast("double"), quantiles, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for metric in QUANTILE_METRICS
    ]
    return (
        comments.groupBy("sentiment")
        .agg(array(*summaries).alias("summaries"))
        .select("sentiment", inline("summaries"))
        .select("*", explode(map_from_arrays(lit(list(PERCENTILES)), "estimates")))
        .selectExpr(
            "sentiment", "metric", "key AS pct", "n_values", "value AS estimate"
        )
    )


def find_heavy_hitters(comments: DataFrame) -> DataFrame:
    """Find videos and authors with a large share of comments, in one pass with bounded memory."""
    keys_by_dimension = create_map(
        *[
            expr
            for name, column in HEAVY_HITTER_DIMENSIONS.items()
            for expr in (lit(name), col(column))
        ]
    )
    frequent_items = F.expr(
        f"approx_top_k(key_value, {HEAVY_HITTER_CANDIDATES}, {HEAVY_HITTER_COUNTERS})"
    )
    return (
        comments.select(explode(keys_by_dimension).alias("dimension", "key_value"))
        .filter(col("key_value") != "")
        .groupBy("dimension")
        .agg(frequent_items.alias("frequent"), count("*").alias("n_total"))
        .select(
            "dimension",
            inline("frequent").alias("key_value", "approx_comments"),
            "n_total",
        )
        .filter(col("approx_comments") >= HEAVY_HITTER_MIN_SHARE * col("n_total"))
    )
