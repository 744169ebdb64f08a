"""Graph algorithms implemented as iterative joins. Each pass is materialized to truncate lineage."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillflow.operators.lookup import lookup
from tillflow.session import get_shuffle_partitions
from tillflow.storage import cached, materialize

EDGES_PER_SHARD = 100_000
ITERATIONS_PER_CHECK = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the undirected ``edges`` (source, target), ignoring self-loops.

    Each component is labelled with one of its node IDs. Uses randomised contraction (Bögeholz, Brand and Todor,
    2020): each node takes the label with the lowest hash in its neighbourhood, and resulting self-loops are dropped.
    The graph shrinks by a constant factor per pass regardless of topology, so even long chains converge quickly.
    """
    label_mappings = []
    edges = materialize(_normalize_edges(edges))
    for seed in count():
        if edges.isEmpty():
            break
        mapping = materialize(_find_min_neighbours(edges, seed))
        label_mappings.append(mapping)
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "source", mapping), "target", mapping
                )
            )
        )
    if not label_mappings:
        return edges.toDF("node", "component")
    components = label_mappings.pop()
    for mapping in reversed(label_mappings):
        components = _relabel_nodes(mapping, "component", components)
    return materialize(components)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("source") != col("target"))
    endpoints = ("source", "target")
    return non_loop_edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = ("source", "target")
    hashed = (
        struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("name"))
        for name in endpoints
    )
    candidates = edges.select(
        explode(array(*endpoints)).alias("node"), least(*hashed).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(col("node").alias(column), col("component").alias("_name"))
    return (
        lookup(df, labels, [column])
        .withColumn(column, coalesce("_name", column))
        .select(*df.columns)
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank (node, score) for distinct ``nodes`` and distinct, directed ``edges`` (source, target, weight).

    Scores sum to 1 and each has a relative error of at most ``tolerance``. They are proportional to the
    solution of ``mass = 1 + damping * inflow(mass)``, which needs no special handling for dangling nodes.

    The convergence check guarantees this bound. Let ``unit`` be the mass after k iterations from zero. If k more
    iterations change no node's mass by more than e * unit, every node's relative error is at most e.
    """
    outgoing_stats = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outflow"),
        ceil(F.count("*") / EDGES_PER_SHARD).cast("int").alias("shards"),
    )
    nodes = materialize(nodes.join(outgoing_stats, "node", "left"))
    # Shard the edges of high-degree nodes. Edges are shuffled once up front; iterations shuffle only the masses.
    links = lookup(
        edges.withColumnRenamed("source", "node"), nodes, ["node"], "inner"
    ).select(
        "node",
        pmod(F.hash("target"), "shards").alias("shard"),
        "target",
        (damping * col("weight") / col("outflow")).alias("share"),
    )
    # Adaptive query execution does not coalesce the partitions of a cached table, so size them explicitly.
    num_partitions = min(
        get_shuffle_partitions(edges.sparkSession), 1 + edges.count() // EDGES_PER_SHARD
    )
    with cached(
        links.repartition(num_partitions, "node", "shard").sortWithinPartitions(
            "node", "shard"
        )
    ) as links:
        state = _run_power_iterations(
            nodes.withColumn("mass", lit(1.0)), links, ITERATIONS_PER_CHECK - 1
        )
        state = materialize(
            state.withColumn("unit", col("mass")).withColumn("previous", lit(0.0))
        )
        while True:
            stats = state.agg(
                F.max(F.abs(col("mass") - col("previous")) / col("unit")).alias(
                    "error"
                ),
                F.sum("mass").alias("total"),
                avg(
                    col("mass")
                    * when(col("outflow").isNull(), 1).otherwise(1 - damping)
                ).alias("leak"),
            ).first()
            # Use a tighter threshold because normalizing by the total can double the error.
            if stats.error is None or stats.error <= tolerance / (2 + tolerance):
                return state.select(
                    "node", (col("mass") / lit(stats.total)).alias("score")
                )
            # At convergence, the mean leak per iteration is 1. Rescaling to match removes the slowest-decaying error.
            rescaled = state.withColumn("mass", col("mass") / stats.leak)
            state = materialize(
                _run_power_iterations(
                    rescaled.withColumn("previous", col("mass")),
                    links,
                    ITERATIONS_PER_CHECK,
                )
            )


def _run_power_iterations(
    state: DataFrame, links: DataFrame, num_iterations: int
) -> DataFrame:
    """Return ``state`` with its mass updated by ``num_iterations`` power iterations and other columns unchanged."""
    restart = state.withColumn("mass", lit(1.0))
    passthrough_aggs = [
        F.max(name).alias(name)
        for name in state.columns
        if name not in ("node", "mass")
    ]
    shard_col = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    contribution_cols = [
        col("target").alias("node"),
        (col("mass") * col("share")).alias("mass"),
    ]
    for _ in range(num_iterations):
        inflow = links.join(
            state.select("node", "mass", shard_col).hint("merge"), ["node", "shard"]
        ).select(*contribution_cols)
        contributions = restart.unionByName(inflow, allowMissingColumns=True)
        state = contributions.groupBy("node").agg(
            F.sum("mass").alias("mass"), *passthrough_aggs
        )
    return state
