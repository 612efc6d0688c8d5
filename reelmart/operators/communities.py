"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008)."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelmart.operators.graphs import (
    apply_labels,
    symmetrize_edges,
    relabel_edges,
    resolve_labels,
)
from reelmart.operators.joins import lookup_join
from reelmart.operators.lineage import (
    cached,
    materialize,
    materialize_with_totals,
    release,
)
from reelmart.operators.ranking import number_rows

# Convergence thresholds: the minimum modularity gain needed to run another iteration or level.
MIN_GAIN = 1e-3
MIN_REFINEMENT = 1e-4
# Nodes with more neighbours than this are split into parts that can run in separate tasks.
NEIGHBOURS_PER_PART = 4096
EDGES_PER_TASK = 2**19

# Maps node labels to rows whose `weight` sums to the edge weight from each `node` to each `label`.
EdgeWeightsFn = Callable[[DataFrame], DataFrame]
# Maps labelled nodes to one row per node and candidate `label`: its current community (`own`) and
# each adjacent one. Rows include the edge weight to that community (`pull`) and its `volume`.
CommunityWeightsFn = Callable[[DataFrame], DataFrame]


class _CommunityAssignment(NamedTuple):
    """Each node's `label` and `best` move, with estimated gains for moves to lower/higher labels."""

    nodes: DataFrame
    modularity: float
    downwards: float
    upwards: float


def build_covisitation_edges(visits: DataFrame) -> DataFrame:
    """Build weighted edges between places from one `strength` row per `visitor` and `place`.

    Each visitor's strongest place is linked to their other places. Unlike linking all pairs, this
    yields fewer edges than visits. Edge weight decreases with the number of places visited.
    """
    by_strength = struct("strength", xxhash64("visitor", "place"), "place")
    primary_places = (
        visits.groupBy("visitor")
        .agg(F.max(by_strength)["place"].alias("src"), F.count("*").alias("places"))
        .filter(col("places") > 1)
    )
    return (
        lookup_join(visits, primary_places, ["visitor"])
        .filter(col("place") != col("src"))
        .selectExpr("src", "place AS dst", "1 / sqrt(places - 1) AS weight")
    )


def find_communities(raw_edges: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Assign a community `label` to each `node` of an undirected graph (`src`, `dst`, `weight`).

    At each level, nodes move to the neighbouring community with the highest modularity gain until
    convergence. Communities then become the next level's nodes, until a level gains too little.

    Every iteration shuffles a row per edge, so node names are replaced with integer IDs, assigned
    in name order, to reduce shuffle size.
    """
    level_labels: list[DataFrame] = []
    node_index, edges = _index_nodes(raw_edges)
    while True:
        degrees = edges.groupBy(col("src").alias("node")).agg(
            F.sum("weight").alias("degree"),
            ceil(F.count("*") / NEIGHBOURS_PER_PART).cast("int").alias("parts"),
        )
        singletons = degrees.join(node_index, "node", "left").withColumn(
            "label", col("node")
        )
        with _adjacency_lists(edges, degrees) as adjacency:
            labels, gain = _move_nodes(
                singletons,
                partial(_community_weights_from_adjacency, adjacency),
                min_gain,
                "name",
            )
        level_labels.append(labels)
        if gain < min_gain:
            release(edges)
            return _remap_values(
                resolve_labels(level_labels),
                ["node", "label"],
                node_index.select("node", "name"),
            )
        coarsened_edges = _sum_edge_weights(relabel_edges(edges, labels))
        release(edges)
        edges = coarsened_edges


def refine_by_overlap(
    labels: DataFrame,
    members: DataFrame,
    parts: DataFrame,
    min_gain: float = MIN_REFINEMENT,
) -> DataFrame:
    """Refine community labels, using the number of members two nodes share as their edge weight.

    `parts` maps each `node` to every disjoint `part` of its set, and `members` maps each `part` to
    its `member` values. Nodes are counted per member and community, so node pairs are never built.
    Individual nodes move first, then whole communities merge. The merge is discarded if it leaves
    a single community, which happens when most members are shared by all nodes.
    """
    part_sizes = members.groupBy("part").agg(F.count("*").alias("size"))
    sizes = materialize(lookup_join(parts, part_sizes, ["part"]).drop("part"))

    def sum_weights(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key, "label").agg(F.sum("weight").alias("weight"))

    def compute_edge_weights(nodes: DataFrame) -> DataFrame:
        nodes = nodes.select("node", "label", lit(1.0).alias("weight"))
        node_counts = sum_weights(lookup_join(parts, nodes, ["node"]), "part")
        member_weights = sum_weights(
            lookup_join(members, node_counts, ["part"]), "member"
        )
        part_weights = sum_weights(
            lookup_join(members, member_weights, ["member"]), "part"
        )
        self_loop_correction = nodes.join(sizes, "node").select(
            "node", "label", -col("size")
        )
        return (
            lookup_join(parts, part_weights, ["part"])
            .drop("part")
            .union(self_loop_correction)
        )

    degrees = (
        compute_edge_weights(labels)
        .groupBy("node")
        .agg(F.sum("weight").alias("degree"))
    )
    nodes = labels.join(degrees, "node", "left").fillna({"degree": 0.0})
    refined, _ = _move_nodes(
        nodes, partial(_community_weights_from_edges, compute_edge_weights), min_gain
    )
    community_edges = apply_labels(
        compute_edge_weights(refined).toDF("src", "dst", "weight"), "src", refined
    )
    merged = find_communities(community_edges, min_gain)
    return resolve_labels(
        [refined, merged]
        if merged.select("label").distinct().count() > 1
        else [refined]
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def _index_nodes(raw_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an integer `node` ID for each `name`, and the edges between IDs. Null maps to 0."""
    raw_edges = materialize(raw_edges.select("src", "dst", "weight"))
    endpoints = raw_edges.select(explode(array("src", "dst")).alias("name"))
    node_index = materialize(
        number_rows(endpoints.filter(isnotnull("name")).distinct(), ["name"], "node")
    )
    indexed_edges = _remap_values(raw_edges, ["src", "dst"], node_index).fillna(
        0, ["src", "dst"]
    )
    edges = _sum_edge_weights(symmetrize_edges(indexed_edges))
    release(raw_edges)
    return node_index, edges


def _remap_values(rows: DataFrame, columns: list[str], pairs: DataFrame) -> DataFrame:
    """Remap `columns` using the (old, new) lookup table `pairs`. Unmatched values become null."""
    for column in columns:
        joined = lookup_join(rows, pairs.toDF(column, "_new"), [column], "left")
        rows = joined.withColumn(column, col("_new")).drop("_new")
    return rows


@contextmanager
def _adjacency_lists(edges: DataFrame, nodes: DataFrame) -> Iterator[DataFrame]:
    """Cache one row per (`dst`, `part`) with arrays of its neighbours' `node`, `parts`, `weight`.

    The cache is partitioned by that key, so joins within the context shuffle only the labels.
    """
    hubs = materialize(nodes.filter("parts > 1").select("node", "parts"))
    neighbours = edges.filter("src != dst AND least(src, dst) > 0")
    for endpoint, parts_col in (("src", "parts"), ("dst", "lists")):
        neighbours = lookup_join(
            neighbours, hubs.toDF(endpoint, parts_col), [endpoint], "left"
        ).fillna({parts_col: 1})
    entries = collect_list(struct(col("src").alias("node"), "parts", "weight"))
    adjacency = (
        neighbours.withColumn("part", pmod(F.hash("src"), col("lists")))
        .repartition(1 + edges.count() // EDGES_PER_TASK, "dst", "part")
        .groupBy("dst", "part")
        .agg(entries.alias("entries"))
        .select("dst", "part", "entries.node", "entries.parts", "entries.weight")
    )
    with cached(adjacency):
        # Populate the cache first; Spark does not use its partitioning until then.
        adjacency.count()
        yield adjacency
    release(hubs)


def _community_volumes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("label").agg(F.sum("degree").alias("volume"))


def _community_weights_from_adjacency(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute node-to-community weights, sending volumes with labels so edges are shuffled once."""
    senders = lookup_join(
        labels.select("node", "parts", "label"), _community_volumes(labels), ["label"]
    )
    exploded_part = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    messages = senders.select(
        col("node").alias("dst"), exploded_part, "label", "volume"
    )
    # Sort by label so that repeated label and volume values compress well in the shuffle.
    routed_messages = lists.join(
        messages.hint("merge"), ["dst", "part"]
    ).sortWithinPartitions("label")
    receivers = labels.withColumnRenamed("label", "own").select("*", exploded_part)
    return (
        routed_messages.select(
            inline(arrays_zip("node", "parts", "weight")), "label", "volume"
        )
        .unionByName(senders.withColumn("weight", lit(0.0)))
        .withColumn("part", pmod(F.hash("label"), col("parts")))
        .repartition("node", "part")
        .groupBy("node", "part", "label")
        .agg(F.sum("weight").alias("pull"), F.max("volume").alias("volume"))
        .join(receivers, ["node", "part"])
    )


def _community_weights_from_edges(ties: EdgeWeightsFn, labels: DataFrame) -> DataFrame:
    weights = (
        ties(labels)
        .unionByName(labels.select("node", "label", lit(0.0).alias("weight")))
        .groupBy("node", "label")
        .agg(F.sum("weight").alias("pull"))
    )
    nodes = labels.withColumnRenamed("label", "own")
    return lookup_join(
        lookup_join(weights, _community_volumes(labels), ["label"]), nodes, ["node"]
    )


def _move_nodes(
    nodes: DataFrame,
    weights_fn: CommunityWeightsFn,
    min_gain: float,
    sample_by: str = "node",
) -> tuple[DataFrame, float]:
    """Run local moving on nodes with a `degree`; return the converged labels and modularity gain.

    Simultaneous moves can cancel out, so an iteration that lowers modularity is discarded.
    After an iteration with too little gain, the fraction of nodes allowed to move is halved.
    """
    nodes, totals = materialize_with_totals(nodes, weight=F.sum("degree"))
    total_weight = totals["weight"] or 1.0
    current = _evaluate_assignment(nodes, weights_fn, total_weight)
    release(nodes)
    initial_modularity = current.modularity
    sample_divisor = 1
    for iteration in count():
        if (current.downwards + current.upwards) / sample_divisor < min_gain:
            return current.nodes, current.modularity - initial_modularity
        # Move only to lower or only to higher labels per iteration, or two nodes could swap forever.
        label, best = col("label"), col("best")
        is_allowed = (
            best < label if current.downwards >= current.upwards else best > label
        )
        is_sampled = pmod(xxhash64(lit(iteration), sample_by), lit(sample_divisor)) == 0
        moved = current.nodes.withColumn(
            "label", when(is_allowed & is_sampled, best).otherwise(label)
        )
        candidate = _evaluate_assignment(
            moved.select(nodes.columns), weights_fn, total_weight
        )
        if candidate.modularity < current.modularity + min_gain / 2:
            sample_divisor *= 2
        if candidate.modularity > current.modularity:
            current, candidate = candidate, current
        release(candidate.nodes)


def _evaluate_assignment(
    labels: DataFrame, weights_fn: CommunityWeightsFn, total_weight: float
) -> _CommunityAssignment:
    """Compute each node's best move and the modularity, excluding self terms that no move changes."""
    node_cols = [name for name in labels.columns if name != "label"]
    current_label = col("own")
    degree = col("degree")
    best = col("best")
    is_current = col("label") == current_label
    volume_without_node = col("volume") - when(is_current, degree).otherwise(0.0)
    score = F.round(col("pull") - degree * volume_without_node / total_weight, 9).alias(
        "fit"
    )
    scored = (
        weights_fn(labels)
        .groupBy(*node_cols, "own")
        .agg(
            F.max(struct(score, is_current, "label")).alias("best"),
            F.max(when(is_current, score)).alias("fit"),
        )
        .select(
            *node_cols,
            current_label.alias("label"),
            best["label"].alias("best"),
            (col("fit") / total_weight).alias("fit"),
            (2 * (best["fit"] - col("fit")) / total_weight).alias("promise"),
        )
    )
    materialized, totals = materialize_with_totals(
        scored,
        modularity=F.sum("fit"),
        downwards=F.sum(when(best < col("label"), col("promise"))),
        upwards=F.sum(when(best > col("label"), col("promise"))),
    )
    return _CommunityAssignment(
        materialized,
        **{name: round(total or 0.0, 12) for name, total in totals.items()},
    )
