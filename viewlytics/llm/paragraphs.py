"""Vectorized passage deduplication: text fingerprinting, paragraph comparison and span removal."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from viewlytics.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    run_bounds,
    find_true_runs,
)
from viewlytics.llm.batches import list_array, struct_array
from viewlytics.llm.minhash import Banding
from viewlytics.llm.words import NON_SPACES, Words

SIGNATURE_HASHES = 64
# Maximum number of paragraph-by-shingle matrix cells that a task fills at a time.
MATRIX_CELLS = 2**22
_LINE_BREAK = ord("\n")

_SPAN_FIELDS = "start:int, length:int, node:long"
OUTLINE_TYPE = (
    f"paragraphs array<struct<{_SPAN_FIELDS}, buckets:array<long>>>, "
    f"stretches array<struct<{_SPAN_FIELDS}, anchor:long>>"
)
SHINGLE_HASHES_TYPE = "array<array<long>>"
REMOVAL_RESULT_TYPE = "text string, removed_spans array<struct<start:long, end:long>>"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for detecting duplicate passages.

    Attributes:
        min_words: minimum word count of a duplicate passage, which may span several paragraphs.
        shingle_words: number of words per shingle when comparing paragraphs.
        min_similarity: minimum Jaccard similarity of shingle sets for two paragraphs to match.
        recall: probability that two paragraphs at exactly ``min_similarity`` share an LSH bucket.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    recall: float = 0.999

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("a shingle must have between one word and min_words")

    @property
    def banding(self) -> Banding:
        return Banding.tuned(self.min_similarity, self.recall, SIGNATURE_HASHES)

    def outline(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``paragraphs`` with band keys and its anchored segments (``stretches``).

        Both include ``start`` and ``length`` in words, and a hash of those words as ``node``.
        """
        words = Words(texts, NON_SPACES)

        def build_span_lists(
            starts: np.ndarray,
            ends: np.ndarray,
            nodes: np.ndarray,
            **extra_fields: pa.Array,
        ) -> pa.ListArray:
            rows = words.rows_of(starts)
            fields = struct_array(
                start=(starts - words.first_words[rows]).astype(np.int32),
                length=(ends - starts).astype(np.int32),
                node=nodes.view(np.int64),
                **extra_fields,
            )
            return list_array(fields, rows, len(texts))

        starts, ends, is_merged = self._paragraphs(words)
        # Salt the hashes of merged lines so they don't match the individual lines they contain.
        salts = is_merged.astype(np.uint64)
        nodes = words.phrase_hashes(starts, ends) ^ salts
        paragraphs = build_span_lists(
            starts, ends, nodes, buckets=self._buckets(words, starts, ends, salts)
        )
        starts, ends, anchors = self._stretches(words)
        anchors = pa.array(anchors.view(np.int64))
        segments = build_span_lists(
            starts, ends, words.phrase_hashes(starts, ends), anchor=anchors
        )
        return struct_array(paragraphs=paragraphs, stretches=segments)

    def links(
        self, tiles: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield paragraph pairs in each tile whose exact Jaccard similarity meets the threshold."""
        shingles = tiles["shingles"].flatten().to_numpy()
        sizes = tiles["shingles"].value_lengths().to_numpy()
        offsets = lengths_to_offsets(sizes)
        pairs, buffered_count = [], 0
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            set_sizes = sizes[low:high]
            intersections = _pairwise_intersection_sizes(
                shingles[offsets[low] : offsets[high]], set_sizes
            )
            is_similar = (
                intersections / (set_sizes[:, None] + set_sizes - intersections)
                >= self.min_similarity
            )
            pairs.append(low + np.argwhere(np.triu(is_similar, 1)))
            buffered_count += len(pairs[-1])
            if buffered_count >= len(tiles) or high == len(tiles):
                yield tuple(np.concatenate(pairs).T)
                pairs, buffered_count = [], 0

    def _paragraphs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(starts, ends, is_merged)`` for all lines and merged groups of short lines."""
        breaks = np.searchsorted(
            words.origins, np.flatnonzero(words.source == _LINE_BREAK)
        )
        bounds = np.union1d([0], breaks)
        starts, ends = bounds[:-1], bounds[1:]
        is_long = ends - starts >= self.min_words
        group_bounds = np.unique(
            np.concatenate([words.first_words, starts[is_long], ends[is_long]])
        )
        should_merge = (np.diff(group_bounds) >= self.min_words) & ~np.isin(
            group_bounds[:-1], starts[is_long]
        )
        starts = np.append(starts, group_bounds[:-1][should_merge])
        ends = np.append(ends, group_bounds[1:][should_merge])
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order], order >= len(is_long)

    def _buckets(
        self, words: Words, starts: np.ndarray, ends: np.ndarray, salts: np.ndarray
    ) -> pa.ListArray:
        """Return band keys per paragraph. Paragraphs shorter than a shingle match by node only."""
        eligible = np.flatnonzero(ends - starts >= self.shingle_words)
        counts = (ends - starts)[eligible] - self.shingle_words + 1
        shingles = words.window_hashes(self.shingle_words)[
            expand_ranges(starts[eligible], counts)[1]
        ]
        keys = (
            self.banding.keys(shingles, lengths_to_offsets(counts)[:-1])
            ^ salts[eligible, None]
        )
        return list_array(
            keys.ravel().view(np.int64), eligible.repeat(keys.shape[1]), len(starts)
        )

    def _stretches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group consecutive runs of ``min_words`` words into segments that share an anchor.

        A run's anchor is the MinHash of its phrases. Identical runs have the same anchor regardless
        of position, and adjacent runs usually share one.
        """
        phrase_words = max(1, self.min_words // 3)
        phrase_hashes = words.window_hashes(phrase_words)
        rows, starts = words.windows(self.min_words)
        anchors = _sliding_minimum(phrase_hashes, self.min_words - phrase_words + 1)[
            starts
        ]
        bounds = run_bounds(anchors + rows.astype(np.uint64))
        return (
            starts[bounds[:-1]],
            starts[bounds[1:] - 1] + self.min_words,
            anchors[bounds[:-1]],
        )


def gather_evidence(texts: pa.Array, requests: pa.ListArray) -> pa.ListArray:
    """Return the ``width``-word shingle hashes for each requested span (``start``, ``length``)."""
    words = Words(texts, NON_SPACES)
    rows = np.repeat(np.arange(len(texts)), requests.value_lengths().to_numpy())
    starts, lengths, widths = (
        requests.flatten().field(name).to_numpy()
        for name in ("start", "length", "width")
    )
    request_ids, positions = expand_ranges(
        words.first_words[rows] + starts, lengths - widths + 1
    )
    hashes = words.phrase_hashes(positions, positions + widths[request_ids]).view(
        np.int64
    )
    return list_array(list_array(hashes, request_ids, len(rows)), rows, len(texts))


def cut_words(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove word ``spans`` from each text. Spans must be sorted, disjoint and non-adjacent.

    Whitespace is kept on one side of each removed span, preferring a side with a line break. None
    is kept when the span is at the start or end of the text.
    """
    words = Words(texts, NON_SPACES)
    rows = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    flat_spans = spans.flatten()
    starts, ends = (
        words.first_words[rows] + flat_spans.field(f).to_numpy()
        for f in ("start", "end")
    )
    keep_mask = np.ones(len(words.source), bool)
    for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
        is_prefix = start == words.first_words[row]
        is_suffix = end == words.first_words[row + 1]
        low = (
            words.source_offsets[row]
            if is_prefix
            else words.byte_spans(start - 1, start)[1]
        )
        high = words.source_offsets[row + 1] if is_suffix else words.origins[end]
        if not (is_prefix or is_suffix):
            first, last = words.byte_spans(start, end)
            low, high = (
                (first, high) if _LINE_BREAK in words.source[low:first] else (low, last)
            )
        keep_mask[low:high] = False
    keep_mask[words.source_offsets[1:] - 1] = False

    run_starts, run_ends = find_true_runs(keep_mask)
    offsets = lengths_to_offsets(run_ends - run_starts)[
        np.searchsorted(run_starts, words.source_offsets)
    ]
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(words.source[keep_mask]),
    ]
    first, last = words.character_spans(starts, ends)
    return struct_array(
        text=pa.Array.from_buffers(pa.string(), len(texts), buffers),
        removed_spans=list_array(struct_array(start=first, end=last), rows, len(texts)),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of concatenated sets. The diagonal is unused."""
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_repeated = counts > 1
    is_shared = is_repeated[shingle_ids]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = (np.cumsum(is_repeated) - 1)[shingle_ids[is_shared]]
    column_count = int(is_repeated.sum())
    intersections = np.zeros((len(sizes), len(sizes)))
    chunk_width = max(1, MATRIX_CELLS // len(sizes))
    for chunk_start in range(0, column_count, chunk_width):
        incidence = np.zeros(
            (len(sizes), min(chunk_width, column_count - chunk_start)), np.float32
        )
        in_chunk = (chunk_start <= columns) & (columns < chunk_start + chunk_width)
        incidence[set_ids[in_chunk], columns[in_chunk] - chunk_start] = 1
        intersections += incidence @ incidence.T
    return intersections
