"""Tokenise a batch of texts into words, stored as flat arrays."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewlytics.llm.arrays import (
    expand_ranges,
    hash_spans,
    mix64,
    lengths_to_offsets,
    find_true_runs,
)
from viewlytics.llm.batches import text_bytes

SPACE = ord(" ")
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases ASCII and maps ``separators`` to spaces."""
    return bytes.maketrans(separators.encode(), b" " * len(separators)).lower()


# Translation tables that define word characters. Non-ASCII characters are always part of a word.
NON_SPACES = _build_translation_table(string.whitespace)
LETTERS_AND_DIGITS = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)


class Words:
    """The words in a batch of texts, ASCII-lowercased and indexed from 0 across the batch.

    Attributes:
        source: original bytes of the texts, each followed by a newline.
        source_offsets: start offset of each text in ``source``.
        origins: start offset of each word in ``source``.
        text: bytes of all words, each followed by one space.
        offsets: start offset of each word in ``text``, followed by the length of ``text``.
        first_words: index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self.source, self.source_offsets = text_bytes(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        normalized = np.frombuffer(
            self.source.tobytes().translate(translation_table), np.uint8
        )
        keep_mask = normalized != SPACE
        self.origins, ends = find_true_runs(keep_mask)
        keep_mask[ends] = True
        self.text = normalized[keep_mask]
        self.lengths = ends - self.origins
        self.offsets = lengths_to_offsets(self.lengths + 1)
        self.first_words = np.searchsorted(self.origins, self.source_offsets)

    def __len__(self) -> int:
        return len(self.origins)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_words)

    def rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each given word."""
        return np.searchsorted(self.first_words, word_indices, "right") - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and start index of each sliding window of ``width`` words in a text."""
        return expand_ranges(
            self.first_words[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start and end of each shingle of ``width`` words.

        A shorter text with at least one word forms a single shingle.
        """
        widths = np.minimum(self.counts, width)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        rows, starts = expand_ranges(self.first_words[:-1], counts)
        return rows, starts, starts + widths[rows]

    def phrase(self, start: int, end: int) -> bytes:
        """Return the words in ``[start, end)``, each followed by a space."""
        return self.text[self.offsets[start] : self.offsets[end]].tobytes()

    def byte_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the start and end byte offsets of word ranges in ``source``, as a 2 x N array."""
        return np.array(
            [self.origins[starts], self.origins[ends - 1] + self.lengths[ends - 1]]
        )

    def character_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the code point spans of word ranges within their texts, as a 2 x N array."""
        spans = self.byte_spans(starts, ends)
        text_starts = self.source_offsets[self.rows_of(starts)]
        continuations = np.flatnonzero(self.source & 0xC0 == 0x80)
        extra_bytes = np.searchsorted(continuations, spans) - np.searchsorted(
            continuations, text_starts
        )
        return spans - text_starts - extra_bytes

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.text, self.offsets[:-1], self.lengths)

    def phrase_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit rolling hash of each word range ``[start, end)`` in O(1) per range."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    def window_hashes(self, width: int) -> np.ndarray:
        """Compute the phrase hash of every ``width``-word window, even across text boundaries."""
        prefix_sums, inverse_powers = self._polynomial
        window_sums = prefix_sums[width:] - prefix_sums[:-width]
        return mix64(window_sums * inverse_powers[: len(window_sums)])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.full(len(self), _BASE, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.full(len(self), _INVERSE_BASE, np.uint64).cumprod()
