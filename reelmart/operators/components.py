"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct, xxhash64

from reelmart.operators.graphs import symmetrize_edges, relabel_edges, resolve_labels
from reelmart.operators.lineage import materialize, materialize_with_totals, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component `label` to every `node` in a (`src`, `dst`) edge list.

    Each iteration maps every node to the minimum of itself and its neighbours under a new random
    ordering. The graph shrinks by a constant factor regardless of topology, so even a long chain
    takes only O(log n) iterations, and a hub's neighbours are only ever aggregated.
    """
    label_mappings: list[DataFrame] = []
    edges, edge_count = _drop_self_loops(edges)
    while edge_count or not label_mappings:
        seed = len(label_mappings)
        representative = F.min(
            least(_random_sort_key("src", seed), _random_sort_key("dst", seed))
        )
        labels = (
            symmetrize_edges(edges)
            .groupBy("src")
            .agg(representative["node"])
            .toDF("node", "label")
        )
        label_mappings.append(materialize(labels))
        contracted, edge_count = _drop_self_loops(
            relabel_edges(edges, label_mappings[-1])
        )
        release(edges)
        edges = contracted
    return resolve_labels(label_mappings)


def _drop_self_loops(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected = edges.filter(col("src") != col("dst")).select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    materialized, totals = materialize_with_totals(
        undirected.distinct(), edges=count("*")
    )
    return materialized, totals["edges"]


def _random_sort_key(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("place"), col(node_col).alias("node")
    )
