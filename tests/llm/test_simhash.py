"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.helpers import (
    column,
    corpus,
    random_words,
    records,
    reference_connected_components,
)
from viewlytics.llm import queries, simhash
from viewlytics.session import temporary_settings


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        int(2 * (hashes >> bit & 1).sum() > len(hashes)) << bit for bit in range(64)
    )


def reference_components(fingerprints, max_distance=4):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def flip_bits(value, num_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def signed(values):
    return np.array(list(values), np.uint64).view(np.int64)


def test_simhash_near_dedup_matches_brute_force(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    fingerprints = {row["doc_id"]: fingerprint(row["text"]) for row in docs}
    components = reference_components(fingerprints)
    actual = [
        tuple(row.values())
        for row in records(queries.simhash_near_dedup(spark, sample_dir))
    ]
    assert actual == [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in components.items()
    )


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 1), (3, 4), (4, 5), (4, 6), (4, 8), (7, 9)]
)
def test_every_pair_within_hamming_distance_matches_in_some_table(distance, segments):
    ring = simhash.SegmentRing(distance, segments)
    rng = random.Random(0)
    xor_diffs = signed(
        flip_bits(0, rng.choice([distance, distance + 1]), rng) for _ in range(4000)
    )
    matched_indices = set()
    for table, mask in enumerate(ring.key_masks()):
        candidates = np.flatnonzero(xor_diffs & mask == 0)
        nodes = np.column_stack([xor_diffs[candidates], 0 * candidates]).ravel()
        batch = pa.record_batch({"node": nodes, "table": np.full(len(nodes), table)})
        for left, _ in ring.links(batch, np.arange(0, len(nodes) + 1, 2)):
            matched_indices.update(candidates[left // 2])
    assert matched_indices == set(
        np.flatnonzero(np.bitwise_count(xor_diffs.view(np.uint64)) <= distance)
    )


def test_chain_filter_prunes_nearly_all_random_collisions():
    ring = simhash.SegmentRing(4, 5)
    xor_diffs = (
        np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
        & ~ring.masks[0]
    )
    assert len(ring.viable(xor_diffs, np.zeros(len(xor_diffs), int))) <= 1


def test_skewed_buckets_preserve_connected_components(spark):
    rng = random.Random(1)
    dense_cluster = {
        flip_bits(2**64 - 1, rng.choice([1, 2, 3, 4, 5, 6]), rng) for _ in range(400)
    }
    values = signed(dense_cluster | {rng.getrandbits(64) for _ in range(100)}).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values})).coalesce(
        2
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        labels = dict(
            simhash.cluster_fingerprints(fingerprints_df, 4, 5, block_load=12).collect()
        )
    expected = reference_components({value: value for value in values})
    assert reference_connected_components(values, labels.items()) == expected


def test_handles_edge_case_rows(spark, no_broadcasts):
    long_text = " ".join(random_words(200_000, 0))
    texts = [
        None,
        "",
        " \n",
        "Two Words",
        "two\twords",
        "two words",
        long_text,
        long_text + " more",
        "É",
    ]
    docs_df = corpus(spark, texts, [0, 1, 2, 3, 3, 5, 6, 7, None])
    actual = records(simhash.find_near_duplicates(docs_df))
    assert [row["fingerprint"] % 2**64 for row in actual] == list(
        map(fingerprint, texts)
    )
    assert [row["component_id"] for row in actual] == [0, 0, 0, 3, 3, 3, 6, 6, None]
    assert column(simhash.drop_near_duplicates(docs_df), "doc_id") == [0, 3, 6, None]


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(corpus(spark, [])).count() == 0


def test_segment_count_grows_with_corpus_size():
    assert [
        simhash.choose_segment_count(10**power, 4) for power in (5, 8, 10, 12)
    ] == [5, 6, 7, 8]
