"""Cluster similar items from arbitrarily large candidate buckets.

Candidate pairs are never materialized as rows. Each task compares the members of a size-limited
tile in memory and emits only a spanning forest of the edges it finds.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from viewlytics.llm.arrays import run_bounds
from viewlytics.operators.graph import connected_components, union_find
from viewlytics.scratch import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    lookup_side,
    weight,
)

MAX_BLOCK_LOAD = 512

# Takes a batch of tile members and the tile offsets (each start, plus the final end). Yields
# pairs of index arrays that identify similar members.
EdgeFinder = Callable[
    [pa.RecordBatch, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]


def cluster_buckets(
    members: DataFrame,
    find_edges: EdgeFinder,
    block_load: int = MAX_BLOCK_LOAD,
    prune_candidates: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return ``node`` and ``component`` for each node with a match in any of its buckets.

    ``members`` is read several times. It has one row per ``bucket`` and ``node`` (both long), a
    ``load`` of at least 1 giving the row's relative size, and the columns ``find_edges`` needs.

    A skewed bucket, whose load exceeds ``block_load``, is first hash-partitioned into blocks that
    are searched independently. This takes linear time and, as each bucket is split differently,
    connects most of a large group of near-duplicates. Members outside the bucket's largest cluster
    are then compared with all other members, two blocks per tile. The result is equivalent to an
    all-pairs comparison. ``prune_candidates`` may exclude members that provably have no edges
    from this second pass.
    """
    block_counts = members.groupBy("bucket").agg(
        ceil(F.sum("load") / block_load).alias("blocks")
    )
    skewed_buckets, metrics = checkpoint_with_metrics(
        block_counts.filter(col("blocks") > 1), size=weight("bucket", "blocks")
    )
    if not metrics["size"]:
        return connected_components(
            _find_spanning_edges(members, col("bucket"), find_edges)
        )

    joined = members.join(
        broadcast_if_small(skewed_buckets, metrics["size"]), "bucket", "left"
    )
    block = xxhash64("bucket", _assign_block(col("blocks")))
    clusters = connected_components(_find_spanning_edges(joined, block, find_edges))
    labelled = checkpoint(
        joined.filter(col("blocks").isNotNull())
        .drop("blocks")
        .join(clusters, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    extra_edges = _find_spanning_edges(
        _build_unresolved_tiles(prune_candidates(labelled), block_load),
        tile,
        find_edges,
    )
    return connected_components(extra_edges.union(clusters.toDF("a", "b")))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node", "bucket"), num_blocks)


def _build_unresolved_tiles(labelled: DataFrame, block_load: int) -> DataFrame:
    """Assign each member a ``block`` and emit one row per ``partner`` block to compare it with.

    A bucket's first blocks hold the members outside its largest cluster. The remaining blocks
    do not need to be compared with each other.
    """
    cluster_loads = labelled.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    layouts = (
        cluster_loads.groupBy("bucket")
        .agg(
            max_by("component", struct("load", "component")).alias("largest"),
            ceil((F.sum("load") - F.max("load")) / block_load).alias("outer_blocks"),
            ceil(F.max("load") / block_load).alias("inner_blocks"),
        )
        .filter(col("outer_blocks") > 0)
    )
    is_outer = col("component") != col("largest")
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    block = when(is_outer, _assign_block(n_outer)).otherwise(
        n_outer + _assign_block(n_inner)
    )
    partners = sequence(
        lit(0), when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    return (
        labelled.join(lookup_side(layouts), "bucket")
        .select(
            *labelled.columns, block.alias("block"), explode(partners).alias("partner")
        )
        .filter(col("block") != col("partner"))
    )


def _find_spanning_edges(
    members: DataFrame, tile: Column, find_edges: EdgeFinder
) -> DataFrame:
    """Return the edges (``a``, ``b``) of a spanning forest over each tile's similar members."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            indices = roots = np.arange(len(batch))
            for left, right in find_edges(batch, run_bounds(batch["tile"].to_numpy())):
                if (roots[left] != roots[right]).any():
                    roots = union_find(roots[left], roots[right], len(roots))[roots]
            nodes = batch["node"].to_numpy()
            is_child = roots != indices
            yield pa.record_batch({"a": nodes[roots[is_child]], "b": nodes[is_child]})

    tiled = members.withColumn("tile", tile).drop("bucket", "load")
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(emit_edges, "a long, b long")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``tile`` so that no tile spans two batches."""
    pending = None
    for batch in batches:
        if pending is not None:
            last_tile_start = run_bounds(pending["tile"].to_numpy())[-2]
            if last_tile_start:
                yield pending[:last_tile_start]
            batch = pa.concat_batches([pending[last_tile_start:], batch])
        pending = batch
    if pending is not None:
        yield pending
