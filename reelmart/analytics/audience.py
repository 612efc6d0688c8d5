"""Audience analytics: top commenters, audience overlap, retention and mention influence."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    months_between,
    regexp_extract_all,
    struct,
    when,
    zeroifnull,
)

from reelmart.analytics.lineups import Lineups
from reelmart.functions.dates import month_of
from reelmart.functions.text import HANDLE_PATTERN
from reelmart.layers.comment_marts import (
    AUTHOR_KEY,
    MIN_AUTHOR_COMMENTS,
    TOP_AUTHORS,
    author_sort_keys,
)
from reelmart.layers.silver import filter_known_author, filter_known_publish_time
from reelmart.operators.joins import lookup_join
from reelmart.operators.lineage import materialize
from reelmart.operators.pagerank import pagerank
from reelmart.operators.ranking import top_per_group
from reelmart.operators.similarity import find_similar_sets

INFLUENCE_ITERATIONS = 20
INFLUENCE_DAMPING = 0.85


def get_channel_top_commenters(
    channel_videos: DataFrame,
    comments: DataFrame,
    min_comments: int = MIN_AUTHOR_COMMENTS,
    limit: int = TOP_AUTHORS,
) -> DataFrame:
    """Return each channel's top authors by number of distinct comments on its videos.

    Comments on viral videos are aggregated once per lineup (see `Lineups`). An author with no
    other comments on a channel can reach its top N only by being in the lineup's top N, so the
    candidates are the lineup's top authors plus the authors on the channel's unpooled videos.
    Comments are pre-aggregated by video and author before the join to channels.
    """

    def aggregate_activity(
        df: DataFrame, group_keys: list[str], comment_id: Column
    ) -> DataFrame:
        return df.groupBy(*group_keys, *AUTHOR_KEY).agg(
            (count_distinct(comment_id) + zeroifnull(F.sum("own"))).alias(
                "total_comments"
            ),
            count_distinct("video_id").alias("videos_commented"),
            F.max("published_at").alias("last_comment_at"),
        )

    def add_pooled_count(name: str) -> Column:
        return (col(name) + zeroifnull(f"pool.{name}")).alias(name)

    lineups = Lineups(channel_videos, _aggregate_by_video_and_author(comments))
    comment_id = col("comment_id")
    pooled_activity = aggregate_activity(lineups.pooled_rows, ["lineup"], comment_id)
    top_pooled_authors = top_per_group(
        pooled_activity, ["lineup"], author_sort_keys(), limit, "place"
    )
    candidates = lineups.direct_rows([*AUTHOR_KEY, "comment_id"]).unionByName(
        lineups.channels.join(
            top_pooled_authors.select("lineup", *AUTHOR_KEY), "lineup"
        ),
        allowMissingColumns=True,
    )
    direct_activity = aggregate_activity(
        candidates, ["channel_id", "lineup"], when(~col("pooled_too"), comment_id)
    )
    pooled_lookup = pooled_activity.select(
        "lineup", *AUTHOR_KEY, struct(*pooled_activity.columns).alias("pool")
    )
    totals = lookup_join(
        direct_activity, pooled_lookup, ["lineup", *AUTHOR_KEY], "left"
    ).select(
        "channel_id",
        *AUTHOR_KEY,
        add_pooled_count("total_comments"),
        add_pooled_count("videos_commented"),
        greatest("last_comment_at", "pool.last_comment_at").alias("last_comment_at"),
    )
    eligible_authors = totals.filter(col("total_comments") >= min_comments)
    top_authors = top_per_group(
        eligible_authors, ["channel_id"], author_sort_keys(), limit, "author_rank"
    )
    return top_authors.select("channel_id", "author_rank", *totals.columns[1:])


def compute_channel_audience_overlap(
    channel_videos: DataFrame,
    comments: DataFrame,
    min_shared: int = 5,
    min_jaccard: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Return channel pairs that meet the shared-commenter and Jaccard similarity thresholds."""
    members, parts = build_audiences(channel_videos, comments)
    pairs = find_similar_sets(members, min_shared, min_jaccard, parts)
    return pairs.toDF(
        "channel_a",
        "channel_b",
        "audience_a",
        "audience_b",
        "shared_authors",
        "jaccard",
    )


def compute_audience_sizes(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Count `commenters` per channel from `build_audiences` output, omitting channels with none."""
    part_sizes = lookup_join(parts, members.groupBy("part").count(), ["part"])
    return part_sizes.groupBy("channel_id").agg(F.sum("count").alias("commenters"))


def build_audiences(
    channel_videos: DataFrame, comments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the (part, author) and (channel, part) mappings that define channel audiences.

    Each audience has two disjoint parts: the commenters on the channel's lineup, and the
    channel's remaining commenters.
    """
    author_col = "author_channel_id"
    lineups = Lineups(
        channel_videos,
        filter_known_author(comments).select("video_id", author_col).distinct(),
    )
    pooled_authors = lineups.pooled_rows.select("lineup", author_col).distinct()
    direct_only = lineups.direct_rows([author_col]).filter(~col("pooled_too"))
    direct_authors = direct_only.select("channel_id", author_col).distinct()

    def part_id(key_col: str) -> Column:
        return concat_ws(" ", lit(key_col), key_col).alias("part")

    members = pooled_authors.select(part_id("lineup"), author_col).union(
        direct_authors.select(part_id("channel_id"), author_col)
    )
    parts = lineups.channels.select("channel_id", part_id("lineup")).union(
        channel_videos.select("channel_id", part_id("channel_id")).distinct()
    )
    return members, parts


def compute_commenter_retention(comments: DataFrame) -> DataFrame:
    """Compute monthly retention for commenter cohorts, grouped by the month of first comment."""
    first_month = F.min("month").over(Window.partitionBy("author_channel_id"))
    cohort_activity = (
        filter_known_author(filter_known_publish_time(comments))
        .select("author_channel_id", month_of("published_at").alias("month"))
        .distinct()
        .withColumn("cohort_month", first_month)
        .withColumn("months_since", months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_authors"))
    )
    cohort_size = F.max("active_authors").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_authors") / cohort_size}
    )


def compute_mention_influence(comments: DataFrame) -> DataFrame:
    """Compute PageRank over the mention graph of authors whose name is a handle."""
    handle_comments = comments.filter(col("author_name").rlike(rf"^{HANDLE_PATTERN}\z"))
    nodes = handle_comments.select(lower("author_name").alias("node")).distinct()
    mentioned_handle = explode(
        regexp_extract_all("comment_text", lit(HANDLE_PATTERN), 0)
    )
    edges = (
        handle_comments.withColumn("mentioned", mentioned_handle)
        .select(lower("author_name").alias("src"), lower("mentioned").alias("dst"))
        .filter(col("src") != col("dst"))
        .distinct()
    )
    scores = pagerank(nodes, edges, INFLUENCE_ITERATIONS, INFLUENCE_DAMPING)
    return scores.toDF("handle", "mentioned_by", "mentions", "influence")


def _aggregate_by_video_and_author(comments: DataFrame) -> DataFrame:
    """Aggregate comment counts and the latest comment time by video and author.

    `own` counts the comments that appear on a single video. An id that appears on several videos
    must count only once in a channel that lists more than one of them, so these comments retain
    their `comment_id` and one row per video for later deduplication.
    """
    comment_key = [*AUTHOR_KEY, "comment_id"]
    latest_published_at = F.max("published_at").alias("published_at")
    deduplicated = materialize(
        comments.groupBy(*comment_key, "video_id").agg(latest_published_at)
    )
    multi_video_comments = (
        deduplicated.groupBy(comment_key)
        .agg(count("*").alias("videos"))
        .filter("videos > 1")
    )
    retained_id = when(isnotnull("videos"), col("comment_id"))
    return (
        lookup_join(deduplicated, multi_video_comments, comment_key, "left")
        .groupBy("video_id", *AUTHOR_KEY, retained_id.alias("comment_id"))
        .agg(
            count_if(isnull("videos") & isnotnull("comment_id")).alias("own"),
            latest_published_at,
        )
    )
