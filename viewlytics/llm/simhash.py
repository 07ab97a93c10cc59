"""SimHash near-duplicate detection, with candidate pairs pruned by the pigeonring principle.

Split two 64-bit fingerprints into ``m`` segments arranged in a ring. If their Hamming distance is
at most ``d``, there is a starting segment from which every chain of ``n`` consecutive segments has
at most ``n * d / m`` differing bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded
similarity search", 2018). At least ``m - d`` segments, including that one, match exactly.

Fingerprints are therefore bucketed by every combination of ``m - d`` segments. Pairs in a bucket
get the full Hamming check only if they pass the chain filter starting at one of those segments.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, xxhash64

from viewlytics.llm.batches import map_texts
from viewlytics.llm.buckets import MAX_BLOCK_LOAD, cluster_buckets
from viewlytics.llm.rows import deduplicate_by_group, row_key
from viewlytics.llm.words import NON_SPACES, Words
from viewlytics.llm.xxh64 import xxh64_spans
from viewlytics.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    lookup_side,
    materialize,
)

BITS = 64
HASH_SEED = 42
# With more segments per bucket key, row replication would cost more than the pruning saves.
_MAX_KEY_SEGMENTS = 4
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(text_column: str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of each text as a long.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text_column
    )


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every row, including duplicate rows.

    Rows are connected if their :func:`simhash` values differ in at most ``max_distance`` bits; the
    search has no false negatives. ``component_id`` is the smallest id in the row's connected
    component, including its own, and is null only if all of those ids are null. Null and empty
    texts are matched like any other text.
    """
    members = _assign_components(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return members.select(
        col("row.id").alias(id_column),
        "fingerprint",
        col("keep_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`find_near_duplicates` component."""
    members = _assign_components(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return deduplicate_by_group(docs, row_key(id_column, text_column), members)


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int,
    block_load: int = MAX_BLOCK_LOAD,
) -> DataFrame:
    """Return ``fingerprint`` and ``component`` for distinct fingerprints with a near duplicate.

    ``num_segments`` and ``block_load`` only affect how the work is partitioned.
    """
    ring = SegmentRing(max_distance, num_segments)
    key_masks = array(*(lit(mask).cast("long") for mask in ring.key_masks()))
    members = fingerprints.select(
        "fingerprint", posexplode(key_masks).alias("table", "mask")
    ).select(
        xxhash64("table", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
        col("fingerprint").alias("node"),
        lit(1).alias("load"),
        "table",
    )
    return cluster_buckets(members, ring.links, block_load).toDF(
        "fingerprint", "component"
    )


def choose_segment_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the smallest segment count that keeps buckets small under random key collisions."""
    for key_segments in range(1, _MAX_KEY_SEGMENTS):
        key_bits = key_segments * (BITS // (max_distance + key_segments))
        if num_fingerprints / 2**key_bits <= MAX_BLOCK_LOAD / 2:
            return max_distance + key_segments
    return min(BITS, max_distance + _MAX_KEY_SEGMENTS)


class SegmentRing:
    """Segment masks, hash table keys and chain thresholds for pigeonring filtering."""

    def __init__(self, max_distance: int, num_segments: int):
        if not 0 <= max_distance < num_segments <= BITS:
            raise ValueError(
                "the distance must be less than the segments, which are 64 at most"
            )
        self.max_distance = max_distance
        bounds = [2 ** (BITS * n // num_segments) for n in range(num_segments + 1)]
        self.masks = np.array(
            [high - low for low, high in zip(bounds, bounds[1:])], np.uint64
        )
        self.tables = np.array(
            list(combinations(range(num_segments), num_segments - max_distance))
        )
        # chains[n][s] masks n + 1 segments starting at s; budgets[n] is their maximum distance.
        self.chains = np.bitwise_or.accumulate(
            [np.roll(self.masks, -n) for n in range(num_segments)]
        )
        self.budgets = [
            (n + 1) * max_distance // num_segments for n in range(num_segments)
        ]

    def key_masks(self) -> list[int]:
        """Return the bitmask of each table's bucket key as a signed long."""
        return (
            np.bitwise_or.reduce(self.masks[self.tables], axis=1)
            .view(np.int64)
            .tolist()
        )

    def viable(self, diff_bits: np.ndarray, start_segments: np.ndarray) -> np.ndarray:
        """Return indices of pairs within the threshold of each chain shorter than the full ring."""
        candidates = np.arange(len(diff_bits))
        for chain, threshold in zip(self.chains[1:-1], self.budgets[1:-1]):
            distances = np.bitwise_count(
                diff_bits[candidates] & chain[start_segments[candidates]]
            )
            candidates = candidates[distances <= threshold]
        return candidates

    def links(
        self, tiles: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield near-duplicate index pairs in each tile, comparing rows at increasing offsets."""
        fingerprints = tiles["node"].to_numpy().view(np.uint64)
        equal_segments = self.tables[tiles["table"].to_numpy()].T
        tile_ends = np.repeat(bounds[1:], np.diff(bounds))
        left = np.arange(len(fingerprints))
        for offset in range(1, np.diff(bounds).max()):
            left = left[left + offset < tile_ends[left]]
            diff_bits = fingerprints[left] ^ fingerprints[left + offset]
            for start_segments in equal_segments:
                candidates = self.viable(diff_bits, start_segments[left])
                matches = left[
                    candidates[
                        np.bitwise_count(diff_bits[candidates]) <= self.max_distance
                    ]
                ]
                yield matches, matches + offset


def _assign_components(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return ``row``, ``fingerprint``, ``group`` and ``keep_id`` for every input row."""
    fingerprinted = materialize(
        docs.select(
            row_key(id_column, text_column).alias("row"),
            simhash(text_column, shingle_words).alias("fingerprint"),
        )
    )
    distinct, metrics = checkpoint_with_metrics(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("row.id").alias("id"), count("*").alias("rows")
        ),
        count=count("*"),
    )
    num_segments = choose_segment_count(metrics["count"], max_distance)
    duplicates = checkpoint(
        distinct.join(
            cluster_fingerprints(distinct, max_distance, num_segments),
            "fingerprint",
            "left",
        )
        .filter(col("component").isNotNull() | (col("rows") > 1))
        .select(
            "fingerprint", "id", coalesce("component", "fingerprint").alias("group")
        )
    )
    min_ids = duplicates.groupBy("group").agg(F.min("id").alias("keep_id"))
    labels = duplicates.drop("id").join(lookup_side(min_ids), "group")
    return fingerprinted.join(lookup_side(labels), "fingerprint", "left").select(
        "row",
        "fingerprint",
        coalesce("group", "fingerprint").alias("group"),
        coalesce("keep_id", "row.id").alias("keep_id"),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts, NON_SPACES)
    rows, starts, ends = words.shingles(shingle_words)
    offsets = words.offsets[starts]
    hashes = xxh64_spans(
        words.text, offsets, words.offsets[ends] - offsets - 1, HASH_SEED
    )

    # A per-text histogram of each hash byte gives the counts for eight bits in one pass.
    bin_offsets = rows * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(rows, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
