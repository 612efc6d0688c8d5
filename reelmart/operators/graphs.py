"""Shared graph helpers. Edges have `src` and `dst` columns; labels have `node` and `label`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, struct

from reelmart.operators.joins import lookup_join


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(
        inline(array(struct("src", "dst"), reversed_edge)), *attribute_cols
    )


def apply_labels(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(
        df, labels.select("node", "label").toDF(column, "_label"), [column], "left"
    )
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    return apply_labels(apply_labels(edges, "src", labels), "dst", labels)


def resolve_labels(label_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose successive label mappings to get the final label of each original node.

    Mappings are joined starting from the last and smallest, so the largest is joined only once.
    """
    labels = label_mappings[-1].select("node", "label")
    for mapping in reversed(label_mappings[:-1]):
        labels = apply_labels(mapping.select("node", "label"), "label", labels)
    return labels
