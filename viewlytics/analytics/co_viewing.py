"""Exact title co-occurrence counts across all accounts.

The cost scales with the number of observed pairs, not the catalogue size. Watch lists are
partitioned by title, and each task streams through their entries and emits only the pairs that can
reach the top N. Very popular titles are salted across shards to avoid skew.

The few heaviest users, such as a guest account that has watched the whole catalogue, would produce
a Cartesian product of titles. Instead, each is encoded as one bit in a per-title bitmask. Their
contribution to a pair is the number of bits set in both masks, and pairs that occur only among
these users are found per mask.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from viewlytics.functions.numbers import total
from viewlytics.operators.dedup import top_n_per_key
from viewlytics.operators.numbering import assign_ids
from viewlytics.operators.views import has_account
from viewlytics.scratch import (
    broadcast_if_small,
    checkpoint_with_metrics,
    lookup_side,
    materialize,
    weight,
)
from viewlytics.session import get_shuffle_partitions

# Longer watch lists are split into chunks of about this many titles, or encoded in the bitmasks.
LONGEST_LIST = 256
# Maximum number of accounts encoded in the bitmasks, which bounds the number of distinct masks.
MASK_BITS = 12


@dataclass(frozen=True)
class WatchLists:
    """Distinct user-title pairs, with zero-based title IDs.

    ``titles`` holds each ``title`` ID, its name (``event_type``) and its number of ``users``, and
    is prepared as the lookup side of a join. ``seen`` holds the same columns for each ``user_id``
    that watched the title.
    """

    titles: DataFrame
    title_count: int
    seen: DataFrame
    seen_count: int


def build_watch_lists(
    events: DataFrame, order: Sequence[Column], least_users: int = 1
) -> WatchLists:
    """Build watch lists, assigning title IDs by ``order`` over ``event_type`` and ``users``."""
    eligible_events = events.filter(has_account() & col("event_type").isNotNull())
    user_titles = materialize(
        eligible_events.select("user_id", "event_type").distinct()
    )
    audience_sizes = user_titles.groupBy("event_type").agg(count("*").alias("users"))
    sorted_titles = audience_sizes.filter(col("users") >= least_users).orderBy(*order)
    indexed_titles = assign_ids(sorted_titles, "title", first=0)
    checkpointed, metrics = checkpoint_with_metrics(
        indexed_titles,
        titles=count("*"),
        seen=total(col("users")),
        size=weight(*indexed_titles.columns),
    )
    titles = broadcast_if_small(checkpointed, metrics["size"])
    return WatchLists(
        titles,
        metrics["titles"],
        user_titles.join(titles, "event_type"),
        metrics["seen"],
    )


def co_viewed_titles(
    events: DataFrame, n: int = 5, min_shared_users: int = 2
) -> DataFrame:
    """Return the top ``n`` co-viewed titles for each title, breaking ties by title.

    Returns ``event_type``, ``pair_rank``, ``other_title`` and ``shared_users``, the number of
    accounts that watched both. Pairs with fewer than ``min_shared_users`` such accounts have
    insufficient support and are excluded.
    """
    watch_lists = build_watch_lists(
        events, [asc("event_type")], least_users=min_shared_users
    )
    title_names = watch_lists.titles.select("title", "event_type")
    return (
        top_co_occurrences(watch_lists, n, min_shared_users)
        .join(title_names, "title")
        .join(title_names.toDF("other", "other_title"), "other")
        .select("event_type", "pair_rank", "other_title", "shared_users")
    )


def top_co_occurrences(
    watch_lists: WatchLists, n: int, min_shared_users: int = 2
) -> DataFrame:
    """Return the top ``n`` ``other`` titles by ``shared_users`` for each ``title``.

    ``pair_rank`` holds the rank, with ties resolved to the smaller title ID.
    """
    min_shared_users = max(min_shared_users, 1)
    list_sizes = watch_lists.seen.groupBy("user_id").agg(count("*").alias("titles"))
    long_lists, metrics = checkpoint_with_metrics(
        list_sizes.filter(col("titles") > LONGEST_LIST),
        count=count("*"),
        size=weight(*list_sizes.columns),
    )
    heavy_users = [
        user
        for user, _ in long_lists.orderBy(desc("titles"), "user_id").take(MASK_BITS)
    ]

    # Salt a title across shards if its rows alone would exceed half of an average partition.
    num_partitions = get_shuffle_partitions(watch_lists.seen.sparkSession)
    num_shards = ceil(
        col("users") * 2 * num_partitions / max(watch_lists.seen_count, 1)
    )
    shard = when(num_shards > 1, pmod(xxhash64("user_id"), num_shards))
    salted = watch_lists.seen.filter(~col("user_id").isin(heavy_users)).withColumn(
        "shard", shard
    )
    if metrics["count"] > len(heavy_users):
        with_sizes = salted.join(
            broadcast_if_small(long_lists, metrics["size"]), "user_id", "left"
        )
        is_long = col("titles").isNotNull()
        expanded = _expand_full_lists(with_sizes.filter(~is_long)).union(
            _expand_chunked_lists(with_sizes.filter(is_long))
        )
    else:
        expanded = _expand_full_lists(salted)

    count_pairs = partial(
        _count_co_occurrences, n=n, least=min_shared_users, unseen=len(heavy_users)
    )
    partial_counts = (
        expanded.repartition(num_partitions, "title", "shard")
        .sortWithinPartitions("title")
        .mapInArrow(count_pairs, "title long, other long, shared_users long")
    )
    if heavy_users:
        bit_index = (
            array_position(lit(heavy_users).cast("array<long>"), col("user_id")) - 1
        )
        heavy_user_titles = watch_lists.seen.filter(col("user_id").isin(heavy_users))
        masks = lookup_side(
            heavy_user_titles.groupBy("title").agg(
                F.sum(2**bit_index).cast("long").alias("mask")
            )
        )
        partial_counts = partial_counts.union(
            _top_candidates_by_mask(masks, n, min_shared_users)
        )
    pairs = partial_counts.groupBy("title", "other").agg(
        F.sum("shared_users").alias("shared_users")
    )
    if heavy_users:
        mask_overlap = coalesce(
            bit_count(col("mask").bitwiseAND(col("other_mask"))), lit(0)
        )
        pairs = (
            pairs.join(masks, "title", "left")
            .join(masks.toDF("other", "other_mask"), "other", "left")
            .select(
                "title",
                "other",
                (col("shared_users") + mask_overlap).alias("shared_users"),
            )
        )
    frequent_pairs = pairs.filter(col("shared_users") >= min_shared_users)
    return top_n_per_key(
        frequent_pairs, ["title"], [desc("shared_users"), asc("other")], n, "pair_rank"
    )


def _collect_entries() -> Column:
    entry = struct(col("title").cast("int").alias("title"), "shard")
    return collect_list(entry).alias("entries")


def _expand_full_lists(seen: DataFrame) -> DataFrame:
    """Emit each ``title`` and ``shard`` of an account with its full watch list as ``others``."""
    watch_lists = seen.groupBy("user_id").agg(_collect_entries())
    return watch_lists.select(inline("entries"), col("entries.title").alias("others"))


def _expand_chunked_lists(seen: DataFrame) -> DataFrame:
    """Expand long watch lists in chunks, using a separate join key for each pair of chunks."""
    num_chunks = ceil(col("titles") / LONGEST_LIST)
    chunks = (
        seen.groupBy(
            "user_id", "titles", pmod(xxhash64("title"), num_chunks).alias("part")
        )
        .agg(_collect_entries())
        .select("user_id", "part", "entries", explode(sequence(lit(0), num_chunks - 1)))
    )
    left = chunks.toDF("user_id", "part", "entries", "other_part")
    right = chunks.toDF("user_id", "other_part", "other_entries", "part")
    return left.join(right.hint("merge"), ["user_id", "part", "other_part"]).select(
        inline("entries"), col("other_entries.title").alias("others")
    )


def _count_co_occurrences(
    batches: Iterator[pa.RecordBatch], n: int, least: int, unseen: int
) -> Iterator[pa.RecordBatch]:
    """Count pairs in title-sorted batches, carrying over only the last title's counts.

    Each pair key packs the title ID, a sharded flag bit and the other title ID into one integer.
    """
    pair_keys = counts = np.empty(0, np.int64)
    for batch in batches:
        is_sharded = batch["shard"].is_valid().to_numpy(zero_copy_only=False)
        key_prefixes = (
            batch["title"].to_numpy().astype(np.int64) << 1 | is_sharded
        ) << 31
        others = batch["others"]
        batch_keys = (
            np.repeat(key_prefixes, others.value_lengths().to_numpy())
            | others.flatten().to_numpy()
        )
        new_keys, new_counts = np.unique(batch_keys, return_counts=True)
        pair_keys, inverse_indices = np.unique(
            np.concatenate([pair_keys, new_keys]), return_inverse=True
        )
        counts = np.bincount(
            inverse_indices, np.concatenate([counts, new_counts])
        ).astype(np.int64)
        num_complete = np.searchsorted(pair_keys, key_prefixes[-1])
        yield _select_top_n_candidates(
            pair_keys[:num_complete], counts[:num_complete], n, least, unseen
        )
        pair_keys = pair_keys[num_complete:]
        counts = counts[num_complete:]
    yield _select_top_n_candidates(pair_keys, counts, n, least, unseen)


def _select_top_n_candidates(
    pair_keys: np.ndarray, counts: np.ndarray, n: int, least: int, unseen: int
) -> pa.RecordBatch:
    """Select pairs that can reach a title's top ``n`` once ``unseen`` more accounts are counted."""
    order = np.lexsort((-counts, pair_keys >> 32))
    order = order[pair_keys[order] >> 32 != pair_keys[order] % 2**31]
    pair_keys = pair_keys[order]
    counts = counts[order]
    titles = pair_keys >> 32
    is_sharded = pair_keys >> 31 & 1 == 1
    start = np.searchsorted(titles, titles)
    end = np.searchsorted(titles, titles, "right")
    in_top_n = np.arange(len(pair_keys)) < start + n
    can_reach_top_n = (unseen > 0) & (
        counts + unseen >= counts[np.minimum(start + n, end) - 1]
    )
    is_candidate = is_sharded | (
        (in_top_n | can_reach_top_n) & (counts + unseen >= least)
    )
    return pa.record_batch(
        {
            "title": titles[is_candidate],
            "other": pair_keys[is_candidate] % 2**31,
            "shared_users": counts[is_candidate],
        }
    )


def _top_candidates_by_mask(masks: DataFrame, n: int, least: int) -> DataFrame:
    """Return the top ``other`` candidates for each ``title``, counting only the heaviest users.

    Among titles with the same mask, only the lowest IDs can rank at the top. At most ``n + 1``
    titles for each of the ``2 ** MASK_BITS`` masks are therefore collected to the driver and
    ranked, regardless of catalogue size.
    """
    candidates = (
        top_n_per_key(masks, ["mask"], [asc("title")], n + 1, "nth")
        .toArrow()
        .sort_by("title")
    )
    titles = candidates["title"].to_numpy()
    title_masks = candidates["mask"].to_numpy()
    top_titles_by_mask = {}
    for mask in np.unique(title_masks).tolist():
        overlap_counts = np.bitwise_count(title_masks & mask).astype(np.int8)
        top_indices = np.argsort(-overlap_counts, kind="stable")[: n + 1]
        top_titles_by_mask[mask] = titles[
            top_indices[overlap_counts[top_indices] >= least]
        ]
    table = pa.table(
        {"mask": list(top_titles_by_mask), "others": list(top_titles_by_mask.values())}
    )
    mask_lookup = masks.sparkSession.createDataFrame(table)
    return (
        masks.join(broadcast(mask_lookup), "mask")
        .select("title", explode("others").alias("other"), lit(0).alias("shared_users"))
        .filter(col("title") != col("other"))
    )
