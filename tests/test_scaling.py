"""Test the query plan properties that let jobs scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from reelmart.layers import comment_marts, video_marts
from reelmart.learning import recommendations
from reelmart.operators import communities
from reelmart.operators.joins import join_in_blocks, lookup_join
from reelmart.operators.lineage import materialize_with_totals
from reelmart.operators.ranking import running_totals
from reelmart.plans import ingest, reports
from reelmart.plans.dataset import Dataset
from reelmart.session import temporary_settings

NUM_ROWS = 120_000


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffles_of(plan_of):
    """Return a helper that runs a query and lists row counts of shuffles containing a column."""

    def get_shuffle_row_counts(df: DataFrame, column: str) -> list[float]:
        df.collect()
        plan = plan_of(df)
        row_counts = dict(
            re.findall(r"ShuffleQueryStage \((\d+)\).*rowCount=([^,)]+)", plan)
        )
        stage_ids = re.findall(
            rf"\((\d+)\) ShuffleQueryStage\nOutput.*\b{column}#", plan
        )
        return [float(row_counts[stage_id]) for stage_id in stage_ids]

    return get_shuffle_row_counts


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which every other row has key 0."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id", "id % 2 * (id % 5000) AS key"
    )


def largest_task_share(df: DataFrame) -> float:
    # Hash every column so that column pruning cannot remove any step of the plan.
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash("*"))
    )
    row_counts = [row_count for _, row_count, _ in partition_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_comment_scoring_avoids_shuffle_at_any_scale(spark, samples, plan_of, scale):
    plan = plan_of(Dataset(spark, str(samples / scale)).comments)
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(comment_text)" in plan


def test_marts_prune_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(
        video_marts.build_duration_distribution(Dataset(spark, small_dir).videos)
    )
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "video_id:string",
        "video_id:string,duration_iso8601:string",
    }


def test_plans_avoid_cross_joins_and_python_udfs(spark, small_dir, plan_of):
    dataset = Dataset(spark, small_dir)
    for df in (
        video_marts.build_channel_overview(dataset.channels, dataset.videos),
        video_marts.build_video_rankings(dataset.videos),
        comment_marts.top_commented_videos(dataset.videos, dataset.comments),
        comment_marts.build_top_commenters(dataset.comments),
        reports.sentiment_term_hits(spark, small_dir),
        reports.playlist_overlap(spark, small_dir),
    ):
        assert not re.search("CartesianProduct|NestedLoop|Python|InPandas", plan_of(df))


def test_global_ranking_avoids_single_partition(spark, small_dir, plan_of):
    ranked_df = video_marts.build_video_rankings(Dataset(spark, small_dir).videos)
    assert "SinglePartition" not in plan_of(ranked_df)


def test_top_k_applies_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 20, Partial" in plan_of(
        ingest.top_viewed_videos(spark, small_dir)
    )


def test_running_totals_splits_skewed_group(skewed, many_partitions):
    assert largest_task_share(running_totals(skewed, ["key"], ["id"], ["id"])) < 0.35


def test_lookup_join_splits_hot_key_unlike_plain_join(spark, skewed, many_partitions):
    key_counts_df = skewed.groupBy("key").count()
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, small_thresholds):
        assert largest_task_share(skewed.join(key_counts_df, "key")) > 0.5
        assert largest_task_share(lookup_join(skewed, key_counts_df, ["key"])) < 0.15


def test_join_in_blocks_distributes_single_key_across_partitions(
    spark, many_partitions
):
    shared_exprs = ["id % 1 AS key", "20000 AS matches"]
    left_df = spark.range(10, numPartitions=1).selectExpr("id AS a", *shared_exprs)
    right_df = spark.range(20_000, numPartitions=1).selectExpr("id AS b", *shared_exprs)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        joined_df = join_in_blocks(left_df, right_df, "key", "matches")
        assert joined_df.distinct().count() == joined_df.count() == 200_000
        assert largest_task_share(joined_df) < 0.3


def test_community_iteration_shuffles_edges_once(
    spark, many_partitions, shuffles_of, monkeypatch
):
    cliques = [{f"{prefix}{i}" for i in range(16)} for prefix in "ab"]
    edges = [(a, b, 1.0) for clique in cliques for a in clique for b in clique if a < b]
    edges += [("a0", "b0", 1.0), ("a0", None, 1.0)]
    large_shuffle_counts = []

    def materialize_spy(df, **totals):
        if "modularity" in totals:
            large_shuffle_counts.append(
                sum(size > len(edges) for size in shuffles_of(df, "label"))
            )
        return materialize_with_totals(df, **totals)

    monkeypatch.setattr(communities, "materialize_with_totals", materialize_spy)
    monkeypatch.setattr(communities, "NEIGHBOURS_PER_PART", 6, raising=False)
    edges_df = spark.createDataFrame(edges, "src string, dst string, weight double")
    labels = communities.find_communities(edges_df).collect()
    members = {
        frozenset(node for node, other in labels if other == label)
        for _, label in labels
    }
    assert members == set(map(frozenset, [*cliques, {None}]))
    assert large_shuffle_counts[0] == max(large_shuffle_counts) == 1


def test_candidate_videos_are_shuffled_once(
    spark, many_partitions, shuffles_of, monkeypatch
):
    video_labels = [(f"v{i}", f"v{i % 4}") for i in range(80)]
    communities_df = spark.createDataFrame(video_labels, "node string, label string")
    monkeypatch.setattr(
        recommendations, "find_communities", lambda edges_df: communities_df
    )
    rows = [
        (f"a{i}", f"v{(i + offset) % 80}") for i in range(100) for offset in range(5)
    ]
    interactions_df = spark.createDataFrame(
        rows, "author_channel_id string, video_id string"
    )
    model = recommendations.Recommender(interactions_df)
    authors_df = interactions_df.select("author_channel_id").distinct()

    # Each author has over 50 candidates, drawn from four communities and the global ranking.
    recommendations_df = model.recommend(authors_df)
    shuffle_sizes = shuffles_of(recommendations_df, "author_channel_id")
    assert (
        sum(size > 100 * recommendations.NUM_RECOMMENDATIONS for size in shuffle_sizes)
        == 1
    )

    monkeypatch.setattr(recommendations, "PLACES_PER_BLOCK", 2)
    monkeypatch.setattr(recommendations, "READERS_PER_COPY", 16)
    assert sorted(model.recommend(authors_df).collect()) == sorted(
        recommendations_df.collect()
    )
    assert (
        len(recommendations_df.collect()) == 100 * recommendations.NUM_RECOMMENDATIONS
    )
