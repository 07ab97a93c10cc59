"""License notice detection using MinHash LSH for candidates and exact containment to verify them.

Templates are grouped by size. For each group, a text is split into sliding windows with 50%
overlap, wide enough that a notice always fits entirely within one. A window that meets the
containment threshold has a known lower bound on its Jaccard similarity to the template, and the
group's LSH bands are tuned to that bound. Shingles that appear in no template are excluded from a
window's signature, which can only increase the similarity.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    lit,
    sort_array,
    try_element_at,
)

from viewlytics.llm.arrays import (
    HashIndex,
    expand_ranges,
    lengths_to_offsets,
    run_bounds,
)
from viewlytics.llm.batches import list_array, map_texts, struct_array
from viewlytics.llm.license_templates import (
    CATEGORIES,
    LicenseTemplate,
    standard_templates,
)
from viewlytics.llm.minhash import Banding
from viewlytics.llm.words import LETTERS_AND_DIGITS, Words

# Templates are sent to every task. The full texts of all well-known licenses fit in this limit.
MAX_TEMPLATE_BYTES = 8 * 2**20
# A notice still fits in one window if inserted words grow it to this multiple of its template.
WINDOW_SCALE_FACTOR = 1.5
SIGNATURE_HASHES = 128
_MATCHES_TYPE = "array<struct<license:string, category:string, containment:double, start:long, end:long>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    text_column: str = "text",
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Scan each full text and add ``matches``, sorted ``licenses`` and the ``strictest`` category.

    Each match has ``license``, ``category``, ``containment``, and ``start`` and ``end`` offsets in
    code points. A match requires one window to contain at least ``min_containment`` of a template's
    distinct shingles; any such window is retrieved with probability at least ``recall``. Matching
    ignores ASCII case, whitespace and ASCII punctuation. Templates shorter than a shingle must
    match in full, and templates with no words are ignored.

    When matches overlap, the highest-scoring one is kept, with ties broken by template order. Null
    and empty texts have no matches and a null ``strictest``. Duplicate rows get the same result.
    """
    templates = standard_templates() if templates is None else list(templates)
    scanner = LicenseScanner(templates, shingle_words, min_containment, recall)
    scanned_df = docs.withColumn(
        "matches", map_texts(scanner.scan, _MATCHES_TYPE, text_column)
    )
    matched_categories = array_intersect(lit(list(CATEGORIES)), col("matches.category"))
    return scanned_df.withColumns(
        {
            "licenses": sort_array(array_distinct("matches.license")),
            "strictest": try_element_at(matched_categories, lit(-1)),
        }
    )


class Match(NamedTuple):
    """A verified template match and its word span."""

    start: int
    end: int
    template: int
    shared: int
    containment: float


class TemplateSizeGroup:
    """Templates of similar length that share a window size and LSH banding."""

    def __init__(
        self,
        words: Words,
        template_ids: list[int],
        width: int,
        min_containment: float,
        recall: float,
    ):
        self.numbers = template_ids
        self.width = width
        self.min_containment = min_containment
        shingle_counts = words.counts[template_ids] - width + 1
        _, starts = expand_ranges(words.first_words[template_ids], shingle_counts)
        self.shingle_sets = [
            frozenset(words.phrase(start, start + width) for start in template_starts)
            for template_starts in np.split(
                starts, lengths_to_offsets(shingle_counts)[1:-1]
            )
        ]
        hashes = words.phrase_hashes(starts, starts + width)
        self.vocabulary = HashIndex(hashes)
        self.stride = math.ceil(WINDOW_SCALE_FACTOR * shingle_counts.max())

        min_set_size = min(map(len, self.shingle_sets))
        self.fewest_shared = max(1, math.floor(min_containment * min_set_size))
        max_union = (
            min(2 * self.stride, len(self.vocabulary))
            + min_set_size
            - self.fewest_shared
        )
        self.least_similarity = self.fewest_shared / max_union
        self.banding = Banding.tuned(self.least_similarity, recall, SIGNATURE_HASHES)
        keys = self.banding.keys(
            hashes, lengths_to_offsets(shingle_counts)[:-1]
        ).ravel()
        order = np.argsort(keys)
        self.keys, self.key_owners = keys[order], order // self.banding.bands

    def matches(
        self, words: Words, rows: np.ndarray, starts: np.ndarray, hashes: np.ndarray
    ) -> Iterator[Match]:
        """Yield the matches in a batch, given each shingle's row, first word index and hash."""
        in_vocab, _ = self.vocabulary.find(hashes)
        stride_indices = (
            starts[in_vocab] - words.first_words[rows[in_vocab]]
        ) // self.stride
        stride_ids = rows[in_vocab] << 32 | stride_indices
        window_ids = np.concatenate([stride_ids + 1, stride_ids])
        members = np.tile(in_vocab, 2)
        order = np.argsort(window_ids, kind="stable")
        sizes = np.diff(run_bounds(window_ids[order]))
        has_min_shingles = sizes >= self.fewest_shared
        if not has_min_shingles.any():
            return
        members = members[order][np.repeat(has_min_shingles, sizes)]
        bounds = lengths_to_offsets(sizes[has_min_shingles])

        for window, candidates in self._retrieve(hashes[members], bounds[:-1]).items():
            positions = starts[members[bounds[window] : bounds[window + 1]]].tolist()
            shingles = [
                words.phrase(position, position + self.width) for position in positions
            ]
            for candidate in candidates:
                yield from self._confirm(candidate, positions, shingles)

    def _retrieve(self, hashes: np.ndarray, starts: np.ndarray) -> dict[int, set[int]]:
        """Map each window with an LSH collision to the templates that share a band key with it."""
        keys = self.banding.keys(hashes, starts).ravel()
        low = np.searchsorted(self.keys, keys)
        high = np.searchsorted(self.keys, keys, "right")
        probes, hits = expand_ranges(low, high - low)
        candidates = defaultdict(set)
        for pair in np.unique(
            probes // self.banding.bands << 32 | self.key_owners[hits]
        ).tolist():
            candidates[pair >> 32].add(pair & 0xFFFFFFFF)
        return candidates

    def _confirm(
        self, candidate: int, positions: list[int], shingles: list[bytes]
    ) -> Iterator[Match]:
        """Yield a template's verified matches in a window, trimmed to exclude adjacent notices."""
        template_shingles = self.shingle_sets[candidate]
        pending = [
            [hit for hit in zip(positions, shingles) if hit[1] in template_shingles]
        ]
        while pending:
            hits = pending.pop()
            shared_count = len({shingle for _, shingle in hits})
            containment = shared_count / len(template_shingles)
            if hits and containment >= self.min_containment:
                first, last = _densest_cover(hits, shared_count)
                start = hits[first][0]
                end = hits[last][0] + self.width
                yield Match(
                    start, end, self.numbers[candidate], shared_count, containment
                )
                pending += [hits[:first], hits[last + 1 :]]


class LicenseScanner:
    """Matches texts against license templates grouped by size."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        shingle_words: int,
        min_containment: float,
        recall: float,
    ):
        if unknown := {template.category for template in templates} - set(CATEGORIES):
            raise ValueError(f"a category must be one of {CATEGORIES}, not {unknown}")
        texts = pa.array([template.text or "" for template in templates], pa.string())
        if texts.nbytes > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"scan for at most {MAX_TEMPLATE_BYTES} bytes of templates at a time"
            )
        self.licenses = pa.array(
            [template.license for template in templates], pa.string()
        )
        self.categories = pa.array(
            [template.category for template in templates], pa.string()
        )
        words = Words(texts, LETTERS_AND_DIGITS)
        ids_by_size = defaultdict(list)
        for template_id, word_count in enumerate(words.counts.tolist()):
            if width := min(word_count, shingle_words):
                ids_by_size[width, (word_count - width + 1).bit_length()].append(
                    template_id
                )
        self.shelves = defaultdict(list)
        for (width, _), template_ids in ids_by_size.items():
            self.shelves[width].append(
                TemplateSizeGroup(words, template_ids, width, min_containment, recall)
            )

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """Return the matches for each text, ordered by position."""
        words = Words(texts, LETTERS_AND_DIGITS)
        all_matches = []
        for width, size_groups in self.shelves.items():
            rows, starts = words.windows(width)
            hashes = words.window_hashes(width)[starts]
            for size_group in size_groups:
                all_matches += size_group.matches(words, rows, starts, hashes)

        selected = _remove_overlaps(all_matches, len(words))
        first, end, template_ids = (
            np.array([match[:3] for match in selected], np.int64).reshape(-1, 3).T
        )
        rows = words.rows_of(first)
        starts, ends = words.character_spans(first, end)
        matches = struct_array(
            license=self.licenses.take(template_ids),
            category=self.categories.take(template_ids),
            containment=np.array([match.containment for match in selected], np.float64),
            start=starts,
            end=ends,
        )
        return list_array(matches, rows, len(texts))


def _densest_cover(
    hits: list[tuple[int, bytes]], distinct_count: int
) -> tuple[int, int]:
    """Return the inclusive hit range covering all ``distinct_count`` shingles with fewest gaps."""
    last_seen, first, covers = {}, 0, []
    for last, (position, shingle) in enumerate(hits):
        last_seen[shingle] = last
        while last_seen[hits[first][1]] > first:
            first += 1
        if len(last_seen) == distinct_count:
            gaps = (position - hits[first][0]) - (last - first)
            covers.append((gaps, first, last))
    return min(covers)[1:]


def _remove_overlaps(matches: list[Match], word_count: int) -> list[Match]:
    def sort_key(match: Match) -> tuple:
        return (
            -match.shared * match.containment,
            match.template,
            match.end - match.start,
            match,
        )

    covered, selected = np.zeros(word_count, bool), []
    for match in sorted(set(matches), key=sort_key):
        if not covered[match.start : match.end].any():
            covered[match.start : match.end] = True
            selected.append(match)
    return sorted(selected)
