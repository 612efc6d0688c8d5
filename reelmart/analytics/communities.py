"""Community detection on channels, based on shared commenters.

A channel's audience is the set of commenters on all videos it lists, and the edge weight between
two channels is the size of their shared audience. That graph is quadratic in size, so initial
communities are detected on a sparse approximation. In it, a video's commenters are attributed to
its home channel, the first to list it. Every other channel listing the video gets an edge to the
home channel, with a weight inversely proportional to the number of such channels. The communities
are then refined using the full audiences.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    struct,
    zeroifnull,
)

from reelmart.analytics.audience import compute_audience_sizes, build_audiences
from reelmart.layers.silver import filter_known_author
from reelmart.operators.communities import (
    find_communities,
    build_covisitation_edges,
    refine_by_overlap,
)
from reelmart.operators.graphs import apply_labels
from reelmart.operators.joins import lookup_join
from reelmart.operators.lineage import materialize


def detect_audience_communities(
    playlist_items: DataFrame, comments: DataFrame
) -> DataFrame:
    """Assign each channel in `playlist_items` to a community.

    Returns one row per channel, with commenter counts for both the channel and its community.
    A community's id is its smallest channel id.
    """
    listings = materialize(
        playlist_items.filter(isnotnull("channel_id"))
        .groupBy("video_id", "channel_id")
        .agg(F.min("added_to_playlist_at").alias("added"))
    )
    home_channels = listings.groupBy("video_id").agg(
        F.min(struct(isnull("added"), "added", "channel_id"))["channel_id"].alias(
            "home"
        ),
        count("*").alias("channels"),
    )
    commenters = materialize(
        filter_known_author(comments).groupBy("video_id", "author_channel_id").count()
    )
    visits = materialize(
        lookup_join(commenters, home_channels, ["video_id"])
        .groupBy(col("author_channel_id").alias("visitor"), col("home").alias("place"))
        .agg(F.sum("count").alias("strength"))
    )
    edges = build_covisitation_edges(visits).unionByName(
        _build_shared_video_edges(listings, home_channels, commenters)
    )
    channels = listings.selectExpr(
        "channel_id AS node", "channel_id AS label"
    ).distinct()
    initial_labels = materialize(
        apply_labels(channels, "label", find_communities(edges))
    )
    members, parts = map(
        materialize, build_audiences(listings.drop("added"), commenters)
    )
    labels = refine_by_overlap(
        initial_labels, members.toDF("part", "member"), parts.toDF("node", "part")
    )
    return _summarize_communities(
        materialize(labels.toDF("channel_id", "label")), members, parts
    )


def _build_shared_video_edges(
    listings: DataFrame, home_channels: DataFrame, commenters: DataFrame
) -> DataFrame:
    audience_sizes = commenters.groupBy("video_id").agg(count("*").alias("audience"))
    shared_videos = home_channels.filter("channels > 1").join(
        audience_sizes, "video_id"
    )
    return (
        lookup_join(listings, shared_videos, ["video_id"])
        .filter("home != channel_id")
        .selectExpr(
            "home AS src", "channel_id AS dst", "audience / (channels - 1) AS weight"
        )
    )


def _summarize_communities(
    channel_labels: DataFrame, members: DataFrame, parts: DataFrame
) -> DataFrame:
    communities = channel_labels.groupBy("label").agg(
        F.min("channel_id").alias("community_id"),
        count("*").alias("community_channels"),
    )
    community_parts = (
        lookup_join(parts, channel_labels, ["channel_id"])
        .select("label", "part")
        .distinct()
    )
    reach = (
        lookup_join(members, community_parts, ["part"])
        .groupBy("label")
        .agg(count_distinct("author_channel_id").alias("community_commenters"))
    )
    return (
        lookup_join(channel_labels, communities.join(reach, "label", "left"), ["label"])
        .join(compute_audience_sizes(members, parts), "channel_id", "left")
        .select(
            "channel_id",
            "community_id",
            "community_channels",
            zeroifnull("commenters").alias("commenters"),
            zeroifnull("community_commenters").alias("community_commenters"),
        )
    )
