"""Tests for set similarity and graph algorithms against brute-force reference implementations."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from reelmart.analytics import audience, lineups
from reelmart.layers.silver import filter_known_author
from reelmart.operators import joins, pagerank, similarity
from reelmart.operators.communities import find_communities
from reelmart.operators.components import connected_components
from reelmart.operators.similarity import find_similar_sets
from reelmart.plans import reports, reports_sql
from reelmart.plans.dataset import Dataset
from tests.comparison import assert_matches_sql, assert_rows
from tests.inputs import comment, create_dataframe, item
from tests.louvain import louvain, modularity


@pytest.fixture
def everything_is_hot(monkeypatch):
    """Make small inputs trigger the skew handling for frequent set members and viral videos."""
    monkeypatch.setattr(similarity, "WIDESPREAD_ABOVE", 2)
    monkeypatch.setattr(joins, "BLOCK_ROWS", 3)
    monkeypatch.setattr(pagerank, "LINKS_PER_BLOCK", 1)
    monkeypatch.setattr(lineups, "MIN_ADDED_ROWS", 0)


def find_similar_pairs(
    sets: dict[str, set], min_shared: int, min_jaccard: Fraction
) -> list[tuple]:
    return [
        (a, b, len(sets[a]), len(sets[b]), n_shared, n_shared / n_union)
        for a, b in combinations(sorted(sets), 2)
        for n_shared, n_union in [(len(sets[a] & sets[b]), len(sets[a] | sets[b]))]
        if n_shared >= min_shared and Fraction(n_shared, n_union) >= min_jaccard
    ]


def generate_members(rng: Random, prefix: str) -> set[str]:
    return {f"{prefix}{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(1, 25))}


@pytest.mark.parametrize(
    "min_shared, min_jaccard", [(2, Fraction(1, 2)), (5, Fraction(1, 20))]
)
def test_similar_sets(spark, everything_is_hot, min_shared, min_jaccard):
    rng = Random(1)
    sets = {f"s{i}": generate_members(rng, "m") for i in range(120)}
    members = create_dataframe(
        spark, "set string, member string", [(s, m) for s in sets for m in sets[s]]
    )
    expected = find_similar_pairs(sets, min_shared, min_jaccard)
    assert len(expected) > 100
    assert_rows(find_similar_sets(members, min_shared, min_jaccard), expected)


def test_similar_sets_with_shared_subsets(spark, everything_is_hot):
    rng = Random(2)
    shared_parts = {f"common{i}": generate_members(rng, "m") for i in range(4)}
    members_by_part = dict(shared_parts)
    set_parts = []
    sets = {}
    for i in range(80):
        set_id = f"s{i}"
        shared_part = rng.choice([*shared_parts, "absent"])
        members_by_part[set_id] = generate_members(rng, "m") - shared_parts.get(
            shared_part, set()
        )
        sets[set_id] = members_by_part[set_id] | shared_parts.get(shared_part, set())
        set_parts += [(set_id, set_id), (set_id, shared_part)]
    members = [
        (part, member) for part in members_by_part for member in members_by_part[part]
    ]
    result = find_similar_sets(
        create_dataframe(spark, "part string, member string", members),
        4,
        Fraction(1, 3),
        create_dataframe(spark, "set string, part string", set_parts),
    )
    assert_rows(result, find_similar_pairs(sets, 4, Fraction(1, 3)))


def test_skew_handling_for_viral_videos_preserves_results(
    spark, odd_dir, everything_is_hot
):
    dataset = Dataset(spark, odd_dir)
    channel_lineups = lineups.Lineups(dataset.channel_videos, dataset.comments)
    assert channel_lineups.channels.select("lineup").distinct().count() > 2

    trend = reports.channel_sentiment_trend(spark, odd_dir)
    assert_matches_sql(trend, reports_sql.CHANNEL_SENTIMENT_TREND, odd_dir)
    overlap = reports.channel_audience_overlap(spark, odd_dir)
    assert_matches_sql(overlap, reports_sql.CHANNEL_AUDIENCE_OVERLAP, odd_dir)
    top3_sql = f"FROM ({reports_sql.CHANNEL_TOP_COMMENTERS}) WHERE author_rank <= 3"
    assert_matches_sql(
        reports.channel_top_commenters(spark, odd_dir, limit=3), top3_sql, odd_dir
    )


def test_connected_components_on_long_chain_star_and_pair(spark):
    chain = [(i, i + 1) for i in range(400)]
    star = [(1000, i) for i in range(1000, 1300)]
    edges = create_dataframe(
        spark, "src long, dst long", [*chain, *star, (2000, 2001), (2001, 2000)]
    )
    components = defaultdict(list)
    for node, label in sorted(connected_components(edges).collect()):
        components[label].append(node)
    assert list(components.values()) == [
        list(range(401)),
        list(range(1000, 1300)),
        [2000, 2001],
    ]


def test_mention_influence(spark, odd_dir, everything_is_hot):
    comments = Dataset(spark, odd_dir).comments.collect()
    handle_pattern = re.compile(r"@\w+", re.ASCII)
    author_comments = [
        (row.author_name.lower(), row.comment_text)
        for row in comments
        if handle_pattern.fullmatch(row.author_name or "")
    ]
    nodes = {author for author, _ in author_comments}
    edges = {
        (author, mentioned)
        for author, text in author_comments
        for mentioned in map(str.lower, handle_pattern.findall(text))
        if mentioned in nodes and mentioned != author
    }
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for src, dst in edges:
            next_scores[dst] += 0.85 * scores[src] / out_degree[src]
        scores = next_scores

    assert len(edges) > 30
    expected = [
        (node, in_degree[node], out_degree[node], scores[node]) for node in nodes
    ]
    assert_rows(reports.mention_influence(spark, odd_dir), expected)


def test_audience_communities_are_recovered_despite_viral_video_and_bot(
    spark, make_input
):
    rng = Random(3)
    ground_truth = {group: [f"{group}{i}" for i in range(6)] for group in "wxyz"}
    channels = [channel for members in ground_truth.values() for channel in members]
    interactions = [("bot", channel) for channel in channels]
    for group, members in ground_truth.items():
        for user in range(60):
            noise = [rng.choice(channels)] if user % 10 == 0 else []
            viral = ["viral"] if user % 4 == 0 else []
            interactions += [
                (f"{group}-{user}", video)
                for video in rng.sample(members, 3) + noise + viral
            ]
    data_dir = make_input(
        playlists=[
            {"playlist_id": ch, "channel_id": ch} for ch in [*channels, "quiet"]
        ],
        playlist_items=[item(ch, video) for ch in channels for video in (ch, "viral")]
        + [item("quiet", "unseen")],
        video_comments=[
            comment(f"m{n}", video, user)
            for n, (user, video) in enumerate(interactions)
        ],
    )
    result = reports.audience_communities(spark, data_dir)
    expected = [
        (ch, members[0], 6) for members in ground_truth.values() for ch in members
    ]
    assert_rows(
        result.select("channel_id", "community_id", "community_channels"),
        [*expected, ("quiet", "quiet", 1)],
    )


def test_communities_have_exact_commenter_counts_and_near_louvain_modularity(
    spark, samples
):
    dataset = Dataset(spark, str(samples / "sf0.1"))
    audiences = defaultdict(set)
    comments = dataset.channel_videos.join(
        filter_known_author(dataset.comments), "video_id"
    )
    for channel, author in (
        comments.select("channel_id", "author_channel_id").distinct().collect()
    ):
        audiences[channel].add(author)
    result = reports.audience_communities(spark, dataset.data_dir).collect()
    for row in result:
        peer_sets = [
            audiences[r.channel_id]
            for r in result
            if r.community_id == row.community_id
        ]
        assert row.commenters == len(audiences[row.channel_id])
        assert row.community_commenters == len(set().union(*peer_sets))

    author_sets = [audiences[row.channel_id] for row in result]
    weights = np.array(
        [[len(a & b) * (a is not b) for a in author_sets] for b in author_sets]
    )
    labels = np.array([row.community_id for row in result])
    assert modularity(weights, labels) > 0.9 * modularity(weights, louvain(weights))


def test_parallel_community_detection_is_close_to_sequential_louvain(spark):
    rng = np.random.default_rng(4)
    nodes = np.arange(600)
    edge_probability = np.where(nodes[:, None] % 6 == nodes % 6, 0.08, 0.006)
    adjacency = np.triu(rng.random(edge_probability.shape) < edge_probability, 1)
    rows = [(src, dst, 1.0) for src, dst in np.argwhere(adjacency).tolist()]
    edges = create_dataframe(spark, "src long, dst long, weight double", rows)
    result = dict(find_communities(edges).collect())
    weights = (adjacency | adjacency.T) * 1.0
    labels = np.array([result.get(n, n) for n in nodes])
    assert modularity(weights, labels) > 0.95 * modularity(weights, louvain(weights))


def test_few_bots_do_not_cause_channel_pair_explosion(spark, monkeypatch):
    joined = []
    original_join = similarity.join_in_blocks
    monkeypatch.setattr(
        similarity,
        "join_in_blocks",
        lambda *args: joined.append(original_join(*args)) or joined[-1],
    )
    channel_videos = spark.range(300).selectExpr(
        "string(id) AS channel_id", "string(id) AS video_id"
    )
    comments = spark.range(300 * 100).selectExpr(
        "string(id div 100) AS video_id",
        "if(id % 100 < 6, 'bot' || (id % 100), string(id)) AS author_channel_id",
    )
    assert audience.compute_channel_audience_overlap(channel_videos, comments).isEmpty()
    assert max(df.count() for df in joined) < 300


def test_many_viral_videos_are_pooled_and_balanced_across_tasks(spark, many_partitions):
    channel_videos = spark.range(400 * 50).selectExpr(
        "string(id div 50) AS channel_id", "string(id % 50) AS video_id"
    )
    df = spark.range(50 * 600).selectExpr("string(id % 50) AS video_id", "id")
    channel_lineups = lineups.Lineups(channel_videos, df)
    assert channel_lineups.direct_rows(["id"]).isEmpty()
    counts_by_file = channel_lineups.pooled_rows.groupBy("_metadata.file_name").count()
    rows_per_task = [count for _, count in counts_by_file.collect()]
    assert sum(rows_per_task) == df.count()
    assert max(rows_per_task) < 0.25 * sum(rows_per_task)
