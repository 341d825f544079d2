"""Connected components and PageRank, implemented with iterative joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tillhouse.operators.joins import skew_join
from tillhouse.runtime import materialize

# Longer plans are slow to optimize, and slow to recompute when an executor is lost.
_ITERATIONS_PER_PLAN = 5


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node reachable through the undirected edges ``(a, b)``.

    Roots and isolated nodes are omitted. This is the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and each
    iteration roughly halves path lengths. Adjacency lists are never collected in a single task.
    """
    edges = materialize(
        input_edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return skew_join(edges, min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = skew_join(edges, _min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the ``score`` of each distinct ``node`` over a fixed number of iterations; scores sum to 1.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. Nodes distribute their score in
    proportion to edge weight, and dangling nodes distribute theirs uniformly over all nodes.

    Uniformly distributed score is held in a virtual pool node (null id) until the end. This avoids a
    global aggregate per iteration, so several iterations form one plan and share one shuffle of the edges.
    """
    nodes = materialize(nodes.select("node"))
    uniform_share = lit(1 / max(nodes.count(), 1))
    transitions = _build_transitions(nodes, edges, damping, uniform_share)
    scores = nodes.withColumn("score", uniform_share)
    for iteration in range(1, iterations + 1):
        scores = _propagate_scores(scores, transitions)
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
    self_loops = nodes.select(
        col("node").alias("source"),
        col("node").alias("target"),
        lit(1.0).alias("share"),
    )
    return _propagate_scores(
        scores, self_loops.unionByName(_pool_transitions(self_loops, uniform_share))
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, uniform_share: Column
) -> DataFrame:
    """Compute the transition probability (``share``) from ``source`` to ``target``, including the pool node."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_transitions = skew_join(edges, out_weights, "source").select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    teleport = when(col("outgoing").isNull(), 1.0).otherwise(1.0 - damping)
    to_pool = (
        nodes.toDF("source")
        .join(out_weights, "source", "left")
        .select("source", teleport.alias("share"))
    )
    node_transitions = materialize(
        edge_transitions.unionByName(to_pool, allowMissingColumns=True)
    )
    return node_transitions.unionByName(
        materialize(_pool_transitions(node_transitions, uniform_share))
    )


def _pool_transitions(transitions: DataFrame, uniform_share: Column) -> DataFrame:
    """Compute the pool node's transitions as the average over all nodes, since they share its score equally."""
    pool_id = lit(None).cast(transitions.schema["source"].dataType)
    return (
        transitions.groupBy("target")
        .agg((F.sum("share") * uniform_share).alias("share"))
        .withColumn("source", pool_id)
    )


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one iteration. Like ``skew_join``, the null-safe join reshuffles both sides, so hot keys can be split."""
    joined = transitions.join(scores, col("source").eqNullSafe(col("node")))
    return joined.groupBy(col("target").alias("node")).agg(
        F.sum(col("score") * col("share")).alias("score")
    )
