"""Benchmark decontamination using word-level Wu-Manber multi-pattern search.

A cursor hashes the block of words ending at its position. The shift table gives the distance it
can advance without skipping the end of a benchmark window. When the shift is zero, the block hash
selects a bucket of candidate windows, which are filtered by prefix hash and verified byte by byte
(Wu and Manber, "A fast algorithm for multi-pattern searching", 1994). The search is vectorized
across thousands of cursors, each scanning its own segment of a batch.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from viewlytics.functions.numbers import total
from viewlytics.llm.arrays import expand_ranges, merge_overlaps
from viewlytics.llm.batches import list_array, map_texts, struct_array, sanitize_text
from viewlytics.llm.rows import (
    unique_column_name,
    join_row_attributes,
    with_struct_fields,
)
from viewlytics.llm.words import LETTERS_AND_DIGITS, Words
from viewlytics.scratch import broadcast_limit, materialize

BLOCK_WORDS = 3
SEGMENT_WORDS = 128
# Index size per byte of benchmark text in the worst case, where every word is a single letter.
INDEX_BYTES_PER_BYTE = 20
_HITS_TYPE = "n_words long, hit_spans array<struct<start:long, end:long>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    *,
    window_words: int = 13,
    min_hit_share: float = 0.05,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``n_hit``, ``item_ids`` and ``contaminated`` columns.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. ``hit_spans`` holds the zero-based,
    end-exclusive word ranges covered by matching windows, and ``n_hit`` counts the covered words.
    ``item_ids`` holds the distinct ids of the matched items, sorted as strings; a null id becomes
    an empty string. A row is contaminated if it has a hit and hits cover at least
    ``min_hit_share`` of its words. Null and empty texts have no words in either input. Duplicate
    rows get identical results.

    The benchmark is broadcast, so the search never shuffles the documents. A benchmark that
    exceeds the broadcast limit is split into partitions, with one document scan per partition.
    """
    hits_df, hits_column = _add_hits_column(docs, benchmark, text_column, window_words)
    return with_struct_fields(
        hits_df, _build_contamination_result(col(hits_column), min_hit_share)
    ).drop(hits_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    *,
    window_words: int = 13,
    min_hit_share: float = 0.05,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving the input schema."""
    hits_df, hits_column = _add_hits_column(docs, benchmark, text_column, window_words)
    return hits_df.filter(
        ~_build_contamination_result(col(hits_column), min_hit_share)["contaminated"]
    ).drop(hits_column)


class WindowTable:
    """Shift table and hash buckets for all benchmark windows of a given width."""

    def __init__(
        self,
        item_words: Words,
        item_indices: np.ndarray,
        starts: np.ndarray,
        width: int,
    ):
        self.width = width
        self.block = min(BLOCK_WORDS, (width + 1) // 2)
        self.slot_bits = max(16, (8 * len(starts)).bit_length())
        max_shift = min(width - self.block + 1, 255)
        self.shifts = np.full(2**self.slot_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(item_words, starts + width - shift)] = shift

        # Deduplicate windows so each is compared once, then map it to every item containing it.
        hashes = item_words.phrase_hashes(starts, starts + width)
        _, first_indices, window_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        keys = self._bucket_keys(item_words, starts[first_indices])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.offsets = item_words.offsets[starts[first_indices[order]]].astype(
            np.uint32
        )
        postings = np.unique(np.argsort(order)[window_indices] << 32 | item_indices)
        self.items = (postings & 0xFFFFFFFF).astype(np.int32)
        self.first_items = np.searchsorted(
            postings >> 32, np.arange(len(keys) + 1)
        ).astype(np.int32)

    def search(self, words: Words, item_text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the window index of every match."""
        starts = self._stops(words) - self.width
        starts = starts[words.rows_of(starts) == words.rows_of(starts + self.width - 1)]
        keys = self._bucket_keys(words, starts)
        low = np.searchsorted(self.keys, keys)
        high = np.searchsorted(self.keys, keys, "right")
        candidate_indices, window_indices = expand_ranges(low, high - low)
        starts = starts[candidate_indices]
        candidates = zip(starts.tolist(), self.offsets[window_indices].tolist())
        comparisons = (
            item_text.startswith(words.phrase(s, s + self.width), offset)
            for s, offset in candidates
        )
        is_match = np.fromiter(comparisons, bool, len(starts))
        return starts[is_match], window_indices[is_match]

    def items_in(self, rows: np.ndarray, window_indices: np.ndarray) -> np.ndarray:
        """Return packed ``row << 32 | item`` pairs for the items containing each matched window."""
        matches = np.unique(rows << 32 | window_indices)
        rows = matches >> 32
        window_indices = matches & 0xFFFFFFFF
        low = self.first_items[window_indices]
        high = self.first_items[window_indices + 1]
        match_indices, posting_indices = expand_ranges(low, high - low)
        return rows[match_indices] << 32 | self.items[posting_indices]

    def _stops(self, words: Words) -> np.ndarray:
        """Return candidate window end positions (exclusive), where the shift is zero."""
        cursors = np.arange(self.width, len(words) + 1, SEGMENT_WORDS)
        segment_ends = np.minimum(cursors + SEGMENT_WORDS, len(words) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < segment_ends
            cursors = cursors[is_active]
            segment_ends = segment_ends[is_active]
        return np.concatenate(candidate_ends)

    def _slots(self, words: Words, ends: np.ndarray) -> np.ndarray:
        return words.phrase_hashes(ends - self.block, ends) >> (64 - self.slot_bits)

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Pack each window's last-block slot (high bits) and first-block hash into one key."""
        suffix = self._slots(words, starts + self.width) << (64 - self.slot_bits)
        return (
            suffix | words.phrase_hashes(starts, starts + self.block) >> self.slot_bits
        )


class BenchmarkIndex:
    """Benchmark search index, split by window width so short items do not slow down long ones."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        item_words = Words(texts, LETTERS_AND_DIGITS)
        self.item_ids = item_ids
        self.text = item_words.text.tobytes()
        item_indices, starts, ends = item_words.shingles(window_words)
        widths = ends - starts
        self.tables = [
            WindowTable(
                item_words,
                item_indices[widths == width],
                starts[widths == width],
                width,
            )
            for width in np.unique(widths).tolist()
        ]

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return ``n_words``, ``hit_spans`` and ``item_ids`` for each text."""
        words = Words(texts, LETTERS_AND_DIGITS)
        matches = [(np.empty(0, np.int64),) * 3]
        for table in self.tables:
            starts, window_indices = table.search(words, self.text)
            row_items = table.items_in(words.rows_of(starts), window_indices)
            matches.append((starts, starts + table.width, row_items))
        starts, ends, row_items = map(np.concatenate, zip(*matches))
        starts, ends = merge_overlaps(starts, ends)
        rows = words.rows_of(starts)
        row_items = np.unique(row_items)
        row_starts = words.first_words[rows]
        spans = struct_array(start=starts - row_starts, end=ends - row_starts)
        return struct_array(
            n_words=words.counts,
            hit_spans=list_array(spans, rows, len(texts)),
            item_ids=list_array(
                self.item_ids.take(row_items & 0xFFFFFFFF), row_items >> 32, len(texts)
            ),
        )


def _add_hits_column(
    docs: DataFrame, benchmark: DataFrame, text_column: str, window_words: int
) -> tuple[DataFrame, str]:
    """Add a column of benchmark hits to ``docs`` and return the DataFrame and the column name."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark.select(
        sanitize_text("item_id").alias("id"), sanitize_text("text").alias("text")
    )
    total_bytes = items_df.select(
        total(octet_length("id") + octet_length("text"))
    ).first()[0]
    max_index_bytes = max(broadcast_limit(docs.sparkSession), 2**16)
    num_partitions = max(
        1, math.ceil(total_bytes * INDEX_BYTES_PER_BYTE / max_index_bytes)
    )

    def search_partition(partition_id: int) -> Column:
        partition_df = items_df.filter(
            pmod(xxhash64("id", "text"), lit(num_partitions)) == partition_id
        )
        items_table = (
            partition_df.distinct() if num_partitions > 1 else partition_df
        ).toArrow()
        index = BenchmarkIndex(
            *(c.combine_chunks() for c in items_table.columns), window_words
        )
        return map_texts(index.scan, _HITS_TYPE, text_column)

    hits_column = unique_column_name(docs, "_hits")
    if num_partitions == 1:
        return docs.withColumn(hits_column, search_partition(0)), hits_column

    digest = unhex(sha2(sanitize_text(text_column), 256))
    prior_hits_df = None
    for partition_id in range(1, num_partitions):
        hits_df = docs.select(
            digest.alias("digest"), search_partition(partition_id).alias("hits")
        )
        hits_df = hits_df.select("digest", "hits.hit_spans", "hits.item_ids")
        hits_df = (
            materialize(hits_df).filter(size("item_ids") > 0).dropDuplicates(["digest"])
        )
        prior_hits_df = (
            hits_df if prior_hits_df is None else prior_hits_df.union(hits_df)
        )
    array_fields = ("hit_spans", "item_ids")
    prior_hits_df = prior_hits_df.groupBy("digest").agg(
        *(flatten(collect_list(c)).alias(c) for c in array_fields)
    )
    prior_column = unique_column_name(docs, "_earlier")
    joined_df = join_row_attributes(
        docs.withColumn(hits_column, search_partition(0)),
        digest,
        prior_hits_df,
        prior_column,
    )
    combined = [
        concat(joined_df[hits_column][c], coalesce(joined_df[prior_column][c], array()))
        for c in array_fields
    ]
    hits = struct(
        joined_df[hits_column]["n_words"].alias("n_words"),
        _merge_spans(combined[0]).alias("hit_spans"),
        combined[1].alias("item_ids"),
    )
    return joined_df.withColumn(hits_column, hits).drop(prior_column), hits_column


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = last_span.withField(
            "end", greatest(last_span["end"], span["end"])
        )
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        return when(span["start"] < last_span["end"], merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), F.slice(spans, 1, 0), merge_span)


def _build_contamination_result(hits: Column, min_hit_share: float) -> Column:
    threshold = Fraction(min_hit_share).limit_denominator()
    spans = hits["hit_spans"]
    n_words = hits["n_words"]
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    meets_threshold = n_hit * threshold.denominator >= n_words * threshold.numerator
    return struct(
        n_words.alias("n_words"),
        spans.alias("hit_spans"),
        n_hit.alias("n_hit"),
        sort_array(array_distinct(hits["item_ids"])).alias("item_ids"),
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
    )
