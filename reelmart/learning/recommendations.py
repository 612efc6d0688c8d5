"""Video recommendations based on author-video comment interactions.

Videos are clustered into communities that share commenters. An author's score for a video is the
probability of reaching it by sampling a video from their history, then sampling a video from the
same community by popularity. This is blended with a small weight of global popularity. Scores
therefore follow popularity both within a community and among videos outside the author's
communities, so the exact top-k can be read from the top of a few popularity rankings (identified
by the `chart` column) without cross joining authors and videos.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    every,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.functions.metrics import safe_divide
from reelmart.layers.silver import filter_known_author
from reelmart.operators.communities import find_communities, build_covisitation_edges
from reelmart.operators.graphs import apply_labels
from reelmart.operators.joins import lookup_join, semi_join
from reelmart.operators.lineage import materialize, materialize_with_totals
from reelmart.operators.ranking import running_totals, top_per_group
from reelmart.session import shuffle_partitions

AUTHOR_COLUMN = "author_channel_id"
MIN_REGULAR_VIDEOS = 3
NUM_RECOMMENDATIONS = 10
POPULARITY_WEIGHT = 0.3
PLACES_PER_BLOCK = 1024
READERS_PER_COPY = 2**14


def split_holdout(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the (author, video) training pairs and one held-out video per regular commenter."""
    pairs = materialize(
        filter_known_author(comments)
        .groupBy(AUTHOR_COLUMN, "video_id")
        .agg(F.min("comment_id").alias("comment_id"))
    )
    first_video = F.min(struct("comment_id", "video_id"))["video_id"]
    holdout = materialize(
        pairs.groupBy(AUTHOR_COLUMN)
        .agg(first_video.alias("held_out_video_id"), count("*").alias("videos"))
        .filter(col("videos") >= MIN_REGULAR_VIDEOS)
        .drop("videos")
    )
    training = pairs.join(
        holdout.toDF(AUTHOR_COLUMN, "video_id"),
        [AUTHOR_COLUMN, "video_id"],
        "left_anti",
    )
    return materialize(training.drop("comment_id")), holdout


class Recommender:
    """Community-based recommender fitted to distinct (author, video) pairs."""

    def __init__(self, pairs: DataFrame):
        self.pairs = pairs
        visits = pairs.selectExpr(
            f"{AUTHOR_COLUMN} AS visitor", "video_id AS place", "1 AS strength"
        )
        communities = find_communities(build_covisitation_edges(visits))
        popularity = pairs.groupBy("video_id").agg(count("*").alias("authors"))
        self.videos, totals = materialize_with_totals(
            apply_labels(
                popularity.withColumn("chart", col("video_id")), "chart", communities
            ),
            pairs=F.sum("authors"),
        )
        ranked = running_totals(
            _explode_ranking_scopes(self.videos).withColumn("videos", lit(1)),
            ["chart"],
            [desc("authors"), "video_id"],
            ["videos", "authors"],
        )
        self.charts = materialize(
            ranked.select(
                "chart",
                col("videos_so_far").alias("place"),
                "video_id",
                safe_divide("authors", "authors_in_all").alias("chart_share"),
                safe_divide("authors", lit(totals["pairs"])).alias("overall_share"),
            )
        )

    def recommend(
        self, authors: DataFrame, length: int = NUM_RECOMMENDATIONS
    ) -> DataFrame:
        """Return the top `length` unseen videos per author, with their `score` and `rec_rank`."""
        history_sizes = self.pairs.groupBy(AUTHOR_COLUMN).agg(
            count("*").alias("known_in_all")
        )
        seen = lookup_join(
            self.pairs,
            semi_join(history_sizes, authors, [AUTHOR_COLUMN]),
            [AUTHOR_COLUMN],
        )
        interests = materialize(
            _explode_ranking_scopes(seen.join(self.videos, "video_id"))
            .groupBy(AUTHOR_COLUMN, "known_in_all", "chart")
            .agg(count("*").alias("known"))
        )
        # Over-fetch by the number of seen videos so enough candidates remain after excluding them.
        top_videos = _join_top_videos(interests, self.charts, col("known") + length)
        community_score = when(
            isnotnull("chart"), expr("known / known_in_all * chart_share")
        )
        score = (1 - POPULARITY_WEIGHT) * zeroifnull(community_score)
        score += POPULARITY_WEIGHT * col("overall_share")
        # Co-locate an author's candidates and seen videos in one shuffle, so only the top ones are
        # shuffled again. Long histories are salted by video ID to limit skew.
        salt = pmod(xxhash64("video_id"), ceil(col("known_in_all") / PLACES_PER_BLOCK))
        key_cols = [AUTHOR_COLUMN, salt.alias("part"), "video_id"]
        candidates = (
            top_videos.select(*key_cols, score.alias("score"))
            .unionByName(seen.select(*key_cols), allowMissingColumns=True)
            .repartition(
                shuffle_partitions(authors.sparkSession), AUTHOR_COLUMN, "part"
            )
            .groupBy(AUTHOR_COLUMN, "part", "video_id")
            .agg(
                F.max("score").alias("score"), every(isnotnull("score")).alias("is_new")
            )
            .filter("is_new")
        )
        sort_keys = [desc("score"), "video_id"]
        recommendations = top_per_group(
            candidates, [AUTHOR_COLUMN], sort_keys, length, "rec_rank"
        )
        return recommendations.select(AUTHOR_COLUMN, "rec_rank", "video_id", "score")

    def hit_rates(
        self,
        holdout: DataFrame,
        recommendations: DataFrame,
        length: int = NUM_RECOMMENDATIONS,
    ) -> DataFrame:
        """Return one row with the fraction of holdout authors whose held-out video was recommended.

        Also reports the hit rate of a baseline that recommends the most popular unseen videos.
        """
        ranks = self.charts.filter(isnull("chart")).select("video_id", "place")
        holdout_ranks = holdout.join(
            ranks.toDF("held_out_video_id", "wanted"), "held_out_video_id"
        )
        baseline_hits = (
            lookup_join(
                self.pairs.join(ranks, "video_id"), holdout_ranks, [AUTHOR_COLUMN]
            )
            .groupBy(AUTHOR_COLUMN, "wanted")
            .agg(count_if(col("place") < col("wanted")).alias("skipped"))
            .filter(col("wanted") - col("skipped") <= length)
        )
        model_hits = recommendations.filter(col("video_id") == col("held_out_video_id"))
        rates = [
            safe_divide(hits.select(count("*")).scalar(), "regulars").alias(name)
            for name, hits in (
                ("model_hit_rate", model_hits),
                ("popular_hit_rate", baseline_hits),
            )
        ]
        return holdout.select(count("*").alias("regulars")).select("regulars", *rates)


def _join_top_videos(
    interests: DataFrame, rankings: DataFrame, max_rank: Column
) -> DataFrame:
    """Join each row to its ranking's videos up to `max_rank`, with their popularity shares.

    Rows are joined to whole blocks of ranks and exploded only after the shuffle. Hot blocks are
    replicated for a salted join, which spreads their load across tasks.
    """
    block_key = ["chart", "first"]
    rank = col("place")
    block_start = col("first")
    entry = struct("place", "video_id", "chart_share", "overall_share")
    blocks = (
        rankings.withColumn("first", rank - (rank - 1) % PLACES_PER_BLOCK)
        .groupBy(block_key)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    block_starts = sequence(lit(1), max_rank, lit(PLACES_PER_BLOCK))
    lookups = interests.withColumn("first", explode(block_starts))
    num_replicas = ceil(count("*") / READERS_PER_COPY).alias("copies")
    hot_blocks = materialize(
        lookups.groupBy(block_key).agg(num_replicas).filter("copies > 1")
    )
    lookups, blocks = (
        lookup_join(df, hot_blocks, block_key, "left").fillna({"copies": 1})
        for df in (lookups, blocks)
    )
    salted = lookups.withColumn("copy", pmod(xxhash64(AUTHOR_COLUMN), col("copies")))
    replicated = blocks.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
    # A sort-merge join keeps rows for the same block adjacent, so they compress well downstream.
    joined = lookup_join(salted, replicated.hint("merge"), [*block_key, "copy"])
    top_entries = F.slice(
        "entries",
        1,
        least(max_rank - block_start + 1, lit(PLACES_PER_BLOCK)).cast("int"),
    )
    return joined.select(*interests.columns, inline(top_entries))


def _explode_ranking_scopes(videos: DataFrame) -> DataFrame:
    """Emit each row once for its community ranking and once for the global one (null `chart`)."""
    return videos.withColumn("chart", explode(array("chart", lit(None))))
