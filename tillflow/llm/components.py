"""Connected components labelled by minimum node id, for graphs whose components are already nearly star-shaped."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def find_connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return (node, smallest), mapping each node to its component's minimum node. Minimum nodes get no row.

    ``edges`` must have columns (high, low) with high > low.

    In each iteration, a node takes its smallest neighbour as its parent, reconnects its other smaller neighbours to
    that parent, and shortcuts to its grandparent (based on Liu and Tarjan, 2019). The edge count never grows and path
    lengths halve. High-degree nodes are only aggregated or joined between materialised tables, where adaptive query
    execution splits skewed partitions.
    """
    while True:
        parents = materialize(
            edges.groupBy("high").agg(
                F.min("low").alias("parent"), F.max("low").alias("last")
            )
        )
        grandparents = parents.select(
            col("high").alias("parent"), col("parent").alias("grandparent")
        )
        shortcut_edges = parents.join(grandparents, "parent", "left").select(
            "high",
            coalesce("grandparent", "parent").alias("low"),
            col("grandparent").isNotNull().alias("changed"),
        )
        non_parent_edges = edges.join(parents.filter("last > parent"), "high").filter(
            "low > parent"
        )
        edges = materialize(
            shortcut_edges.union(non_parent_edges.select("low", "parent", lit(True)))
        )
        if edges.filter("changed").isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("smallest"))
