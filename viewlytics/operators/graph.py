"""Connected components and PageRank, implemented as iterative joins and aggregations.

The loops write reliable checkpoints, so query plans stay short and losing an executor only requires
recomputing a few iterations.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from viewlytics.scratch import (
    broadcast_limit,
    checkpoint,
    checkpoint_with_metrics,
    lookup_side,
    weight,
)
from viewlytics.session import get_shuffle_partitions

# Number of Arrow batches per in-memory union-find: half a million edges by default.
ARROW_BATCHES_AT_ONCE = 50
EDGES_PER_TASK = 500_000
STEPS_PER_CHECKPOINT = 8


def group_by_shared_link(node_links: DataFrame) -> DataFrame:
    """Find the components of nodes connected by shared links, such as devices or spelling patterns.

    ``node_links`` has ``node`` and ``link`` and is read several times; null links create no edges.
    Returns ``node`` and ``component`` for every node. Each node is connected to the smallest node
    sharing its link, so a link needs only one edge per node, however many nodes share it.
    """
    linked = node_links.filter(col("link").isNotNull())
    hubs = (
        linked.groupBy("link")
        .agg(F.min("node").alias("a"), F.max("node").alias("largest"))
        .filter(col("a") < col("largest"))
        .drop("largest")
    )
    edges = linked.join(lookup_side(hubs), "link").select("a", col("node").alias("b"))
    labelled = (
        node_links.select("node")
        .distinct()
        .join(connected_components(edges), "node", "left")
    )
    return checkpoint(labelled.withColumn("component", coalesce("component", "node")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges in the ``long`` columns ``a`` and ``b``.

    Returns ``node`` and ``component``, a representative node, for every node that has a neighbour.
    Each iteration contracts every node into the first node, in a pseudo-random order, that is
    reachable within one bounded batch of edges. That removes at least a constant fraction of the
    nodes on average, so even a long chain takes only logarithmically many iterations, each on less
    data (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        # Full batches contract the most, so use fewer partitions as the graph shrinks.
        batched = edges.coalesce(math.ceil(edge_count / EDGES_PER_TASK))
        representatives = lookup_side(
            _find_representatives(batched, step=len(contractions))
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            relabelled = edges.join(
                representatives.toDF(endpoint, "leader"), endpoint
            ).drop(endpoint)
            edges = relabelled.withColumnRenamed("leader", endpoint)
        edges, edge_count = _deduplicate_edges(edges)

    # Unwind the contractions in reverse to map every node to its final representative.
    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for representatives in reversed(contractions):
        parent_labels = labels.toDF("leader", "component")
        labels = representatives.join(parent_labels, "leader", "left").select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def union_find(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Run vectorized union-find on the nodes 0 to ``size - 1`` and return each node's root."""
    parent = np.arange(size)
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    return parent


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    deduplicated, metrics = checkpoint_with_metrics(
        normalized.distinct(), links=count("*")
    )
    return deduplicated, metrics["links"]


def _find_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` to its ``leader``, the lowest-ranked node reachable within any batch."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while group := list(islice(batches, ARROW_BATCHES_AT_ONCE)):
            table = pa.Table.from_batches(group)
            endpoints = np.concatenate([table["a"], table["b"]])
            ranks = np.concatenate([table["rank_a"], table["rank_b"]])
            # Reindex the nodes from 0 in rank order.
            nodes, first_index, inverse = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            rank_order = np.argsort(ranks[first_index])
            a, b = np.split(np.argsort(rank_order)[inverse], 2)
            nodes = nodes[rank_order]
            representatives = nodes[union_find(a, b, len(nodes))]
            yield pa.record_batch({"node": nodes, "leader": representatives})

    def hash_rank(node_col: str) -> Column:
        return xxhash64(lit(step), node_col)

    return (
        edges.withColumns({"rank_a": hash_rank("a"), "rank_b": hash_rank("b")})
        .mapInArrow(contract_batches, "node long, leader long")
        .groupBy("node")
        .agg(min_by("leader", hash_rank("leader")).alias("leader"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute weighted PageRank, returning each ``node`` and its normalized ``score``.

    ``nodes`` has the column ``node``; ``edges`` has ``source``, ``target`` and ``weight``. With
    probability ``damping`` the random walk follows an edge, chosen by weight; otherwise, and always
    at a dangling node, it teleports to a random node.

    Any score vector is exact for some non-uniform teleport distribution. Iteration stops when those
    implied teleport probabilities differ by at most a relative ``tolerance``, which also bounds the
    relative error of every score. Edges are never reshuffled between iterations: the scores are
    broadcast if they are small enough and shuffled otherwise.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    spark, teleport = nodes.sparkSession, 1 - damping
    initial_scores = nodes.select("node", lit(1.0).alias("score"))
    scores, size_metrics = checkpoint_with_metrics(
        initial_scores, size=weight("node", "score")
    )
    links = _transition_probabilities(nodes, edges, damping)
    join_hint = "broadcast"
    if size_metrics["size"] > broadcast_limit(spark):
        links = links.repartition(get_shuffle_partitions(spark), "source")
        join_hint = "shuffle_hash"
    links.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while True:
            for _ in range(STEPS_PER_CHECKPOINT):
                scores = _page_rank_step(links, scores, teleport, join_hint)
            implied_teleport = col("previous") - col("score") + teleport
            scores, metrics = checkpoint_with_metrics(
                scores,
                least=F.min(implied_teleport),
                most=F.max(implied_teleport),
                mean=avg(implied_teleport),
                total=F.sum("previous"),
            )
            if metrics["total"] is None or metrics["most"] <= metrics["least"] * (
                1 + tolerance
            ):
                return scores.select(
                    "node", (col("previous") / metrics["total"]).alias("score")
                )
            teleport = metrics["mean"]
    finally:
        links.unpersist()


def _transition_probabilities(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return damped edge probabilities, plus null-probability self-loops to retain every node."""
    totals = lookup_side(edges.groupBy("source").agg(F.sum("weight").alias("total")))
    probability = damping * col("weight") / col("total")
    transitions = edges.join(totals, "source").select(
        "source", "target", probability.alias("chance")
    )
    self_loops = nodes.select(col("node").alias("source"), col("node").alias("target"))
    return checkpoint(transitions.unionByName(self_loops, allowMissingColumns=True))


def _page_rank_step(
    links: DataFrame, scores: DataFrame, teleport: float, join_hint: str
) -> DataFrame:
    source_scores = scores.select(col("node").alias("source"), "score").hint(join_hint)
    inflow = coalesce(F.sum(col("score") * col("chance")), lit(0.0))
    previous_score = F.max(when(col("chance").isNull(), col("score")))
    return (
        links.join(source_scores, "source")
        .groupBy(col("target").alias("node"))
        .agg((inflow + teleport).alias("score"), previous_score.alias("previous"))
    )
