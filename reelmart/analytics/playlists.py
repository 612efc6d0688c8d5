"""Playlist similarity and connected components, based on shared videos."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from reelmart.operators.components import connected_components
from reelmart.operators.graphs import apply_labels
from reelmart.operators.joins import lookup_join
from reelmart.operators.lineage import materialize
from reelmart.operators.similarity import find_similar_sets


def compute_playlist_overlap(
    items: DataFrame, min_shared: int = 2, min_jaccard: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return playlist pairs that meet the shared-video and Jaccard similarity thresholds."""
    pairs = find_similar_sets(
        _get_distinct_playlist_videos(items), min_shared, min_jaccard
    )
    return pairs.toDF(
        "playlist_a", "playlist_b", "videos_a", "videos_b", "shared_videos", "jaccard"
    )


def find_playlist_families(items: DataFrame) -> DataFrame:
    """Assign each playlist to a family: its connected component in the shared-video graph.

    For each video, edges link its playlists only to the one with the smallest id, which yields the
    same components as linking all pairs. The video is counted once, under that playlist.
    """
    playlist_videos = _get_distinct_playlist_videos(items)
    min_playlist_ids = playlist_videos.groupBy("video_id").agg(
        F.min("playlist_id").alias("dst")
    )
    edges = materialize(
        lookup_join(playlist_videos, min_playlist_ids, ["video_id"])
        .groupBy(col("playlist_id").alias("src"), "dst")
        .agg(count_if(col("playlist_id") == col("dst")).alias("videos"))
    )
    playlists = (
        edges.groupBy(col("src").alias("playlist_id"))
        .agg(F.sum("videos").alias("videos"))
        .withColumn("component", col("playlist_id"))
    )
    playlist_components = materialize(
        apply_labels(playlists, "component", connected_components(edges))
    )
    families = playlist_components.groupBy("component").agg(
        F.min("playlist_id").alias("family_id"),
        count("*").alias("family_playlists"),
        F.sum("videos").alias("family_videos"),
    )
    return lookup_join(playlist_components, families, ["component"]).drop(
        "videos", "component"
    )


def _get_distinct_playlist_videos(items: DataFrame) -> DataFrame:
    return items.select("playlist_id", "video_id").distinct()
