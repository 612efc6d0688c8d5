"""PageRank (Brin and Page, 1998) implemented with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from reelmart.operators.joins import lookup_join
from reelmart.operators.lineage import (
    cached,
    materialize,
    materialize_with_totals,
    release,
)
from reelmart.session import shuffle_partitions

LINKS_PER_BLOCK = 4096
MIN_LINKS_PER_PARTITION = 50_000


def pagerank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute `in_links`, `out_links` and `score` per `node` from distinct (`src`, `dst`) links.

    Scores start uniform and always sum to 1: mass not propagated along a link is redistributed
    evenly. Each score is therefore a uniform base plus the node's inflow, so an iteration needs
    only the links and the previous inflow. Links to unknown nodes are ignored.
    """
    nodes, totals = materialize_with_totals(nodes, count=count("*"))
    n_nodes = max(totals["count"], 1)
    links = materialize(lookup_join(links, nodes.toDF("dst"), ["dst"]))
    out_degrees = links.groupBy(col("src").alias("node")).agg(
        count("*").alias("out_links")
    )
    in_degrees = links.groupBy(col("dst").alias("node")).agg(
        count("*").alias("in_links")
    )

    base_score = 1 / n_nodes
    inflow = nodes.limit(0).selectExpr("node", "1L AS blocks", "0D AS inflow")
    with cached(_partition_links(links, out_degrees)) as partitioned_links:
        for _ in range(iterations):
            next_inflow = _propagate_scores(
                partitioned_links, inflow, base_score, damping
            )
            next_inflow, totals = materialize_with_totals(
                next_inflow, passed=F.sum("inflow")
            )
            release(inflow)
            inflow = next_inflow
            base_score = (1 - (totals["passed"] or 0)) / n_nodes

    return (
        nodes.join(in_degrees, "node", "left")
        .join(out_degrees, "node", "left")
        .join(inflow, "node", "left")
        .fillna(0, ["in_links", "out_links", "inflow"])
        .select(
            "node", "in_links", "out_links", (base_score + col("inflow")).alias("score")
        )
    )


def _partition_links(links: DataFrame, out_degrees: DataFrame) -> DataFrame:
    """Partition the links once for all iterations, salting high-degree nodes into blocks."""
    degrees = out_degrees.withColumn("blocks", ceil(col("out_links") / LINKS_PER_BLOCK))
    sources = degrees.toDF("src", "out_links", "src_blocks")
    targets = degrees.selectExpr("node AS dst", "blocks AS dst_blocks")
    max_partitions = links.count() // MIN_LINKS_PER_PARTITION + 1
    n_partitions = min(max_partitions, shuffle_partitions(links.sparkSession))
    return (
        lookup_join(lookup_join(links, sources, ["src"]), targets, ["dst"], "left")
        .withColumn("block", pmod(xxhash64("dst"), col("src_blocks")))
        .drop("src_blocks")
        .repartition(n_partitions, "src", "block")
        .sortWithinPartitions("src", "block")
    )


def _propagate_scores(
    links: DataFrame, inflow: DataFrame, base_score: float, damping: float
) -> DataFrame:
    block = explode(sequence(lit(0), col("blocks") - 1))
    replicated_inflow = inflow.select(
        col("node").alias("src"), block.alias("block"), "inflow"
    )
    contribution = damping * (base_score + zeroifnull("inflow")) / col("out_links")
    return (
        links.join(replicated_inflow, ["src", "block"], "left")
        .groupBy(col("dst").alias("node"), col("dst_blocks").alias("blocks"))
        .agg(F.sum(contribution).alias("inflow"))
    )
