"""Tokenisation and word shape features, such as ``Xx``, ``999-9999`` and ``x.x``."""

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from viewlytics.llm.arrays import (
    HashIndex,
    hash_spans,
    mix64,
    lengths_to_offsets,
    find_true_runs,
)
from viewlytics.llm.batches import code_points, text_bytes

# The only words used as lexical features. Each line is a group of words that introduce, or join
# the parts of, the same type of value.
CUE_WORDS = (
    "mr mrs ms dr prof",
    "name named signed regards sincerely",
    "phone tel telephone mobile fax call",
    "token secret password passwd api_key apikey key bearer",
    "ssn security passport",
    "iban account",
    "born dob birth birthday",
    "street avenue road lane drive boulevard",
    "commit checksum sha256 md5 revision",
    "order invoice isbn serial version page",
    "at",
    "dot",
    "com org net edu",
)
# Number of neighbouring tokens on each side included in a token's features.
CONTEXT_RADIUS = 2

_UPPER, _LOWER, _DIGIT = b"Xx9"
# Punctuation that is part of a token when followed by a letter or digit.
_JOINERS = b".-_@+/"


def _classify_character(character: str) -> int:
    if character.isspace():
        return ord("\n" if character == "\n" else " ")
    if character.isdigit():
        return _DIGIT
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    return ord(character if character.isascii() else "*")


# Code points beyond the lookup table are clipped to its last entry, the symbol class.
_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(code)) for code in range(2**16)], np.uint8
)
_CLASS_BITS = np.zeros(256, np.uint16)
_CLASS_BITS[[_UPPER, _LOWER, _DIGIT, *_JOINERS]] = 1 << np.arange(3 + len(_JOINERS))
_LENGTH_BUCKET_BOUNDS = (1, 2, 3, 4, 5, 7, 11, 15, 20, 31)
_LENGTH_BUCKETS = np.searchsorted(_LENGTH_BUCKET_BOUNDS, np.arange(33)).astype(
    np.uint64
)


def _build_cue_table() -> tuple[HashIndex, np.ndarray]:
    group_ids = np.array(
        [i + 1 for i, group in enumerate(CUE_WORDS) for _ in group.split()], np.uint64
    )
    data = np.frombuffer(" ".join(CUE_WORDS).encode(), np.uint8)
    starts, ends = find_true_runs(data != ord(" "))
    hashes = hash_spans(data, starts, ends - starts)
    return HashIndex(hashes), group_ids[np.argsort(hashes)]


_CUES, _CUE_LINES = _build_cue_table()


class Tokens:
    """A batch of texts tokenised into runs of letters, digits and joining punctuation.

    Attributes:
        rows: index of the text containing each token.
        starts, ends: each token's offsets within its text, in code points.
    """

    def __init__(self, texts: pa.Array):
        chars = code_points(
            text_bytes(pc.binary_join_element_wise(texts, "", "\n\n"))[0]
        )
        classes = _CHARACTER_CLASSES.take(chars, mode="clip")
        in_token = (classes == _LOWER) | (classes == _UPPER) | (classes == _DIGIT)
        joiner_candidates = np.flatnonzero(~in_token[:-1] & in_token[1:])
        in_token[joiner_candidates] = _CLASS_BITS[classes[joiner_candidates]] > 0
        starts, ends = find_true_runs(in_token)

        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
        self.rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
        )
        self.starts, self.ends = (
            starts - text_offsets[self.rows],
            ends - text_offsets[self.rows],
        )
        # Zero-pad the traits around each text so that context windows never reach another text.
        self._slots = np.arange(len(starts)) + CONTEXT_RADIUS * (self.rows + 1)
        self._traits = np.zeros(
            (4, len(starts) + CONTEXT_RADIUS * (len(texts) + 1)), np.uint64
        )
        for trait, values in zip(
            self._traits, _traits(chars, classes, in_token, starts, ends)
        ):
            trait[self._slots] = values

    def __len__(self) -> int:
        return len(self.rows)

    def features(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the feature hashes of the given tokens, one column per token."""
        slots = self._slots[token_indices]
        shape, coarse_shape, cue, delimiters = (
            {
                offset: trait[slots + offset]
                for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
            }
            for trait in self._traits
        )
        templates = [
            (),
            *((shape[offset],) for offset in (-1, 0, 1)),
            *((coarse_shape[offset],) for offset in (-2, -1, 0, 1, 2)),
            *((cue[offset], coarse_shape[0]) for offset in (-2, -1, 0, 1, 2)),
            *((cue[offset], coarse_shape[0] >> 8) for offset in (-2, -1)),
            (cue[-1], cue[1]),
            (cue[0], cue[2]),
            (cue[-2], cue[0]),
            (cue[-1], shape[-1], delimiters[-1]),
            (delimiters[0], coarse_shape[0]),
            (cue[0], shape[0]),
            (cue[1], shape[0]),
            (shape[-1], delimiters[-1], shape[0]),
            (shape[0], delimiters[0], shape[1]),
        ]
        hashes = np.empty((len(templates), len(slots)), np.uint64)
        for template_id, parts in enumerate(templates):
            hashes[template_id] = (template_id + 1) << 56
            for part in parts:
                hashes[template_id] = mix64(hashes[template_id] + part)
        return hashes

    def contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one representative token per distinct context, and each token's context id."""
        token_hashes = np.zeros(self._traits.shape[1], np.uint64)
        for trait in self._traits:
            token_hashes = mix64(token_hashes + trait)
        window_hashes = np.zeros(len(self), np.uint64)
        for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1):
            window_hashes = (
                window_hashes * 0x9E3779B97F4A7C15 + token_hashes[self._slots + offset]
            )
        context_ids, unique_hashes = pd.factorize(window_hashes)
        representatives = np.empty(len(unique_hashes), np.intp)
        representatives[context_ids] = np.arange(len(self))
        return representatives, context_ids


def _traits(
    chars: np.ndarray,
    classes: np.ndarray,
    in_token: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each token's shape hash, coarse shape, cue word group and surrounding delimiters."""
    # A shape has one symbol per run of same-case letters and one for each remaining character.
    in_shape = in_token & ((classes != np.roll(classes, 1)) | (classes == _DIGIT))
    symbol_positions = np.flatnonzero(in_shape)
    shape_starts = np.flatnonzero(~in_token[symbol_positions - 1])
    shape_lengths = np.diff(shape_starts, append=len(symbol_positions))
    shapes = hash_spans(classes[symbol_positions], shape_starts, shape_lengths)

    class_masks = np.bitwise_or.reduceat(
        _CLASS_BITS[classes[symbol_positions]], shape_starts
    ).astype(np.uint64)
    length_buckets = _LENGTH_BUCKETS.take(ends - starts, mode="clip")
    has_digit = class_masks & _CLASS_BITS[_DIGIT] > 0
    coarse_shapes = class_masks << 8 | length_buckets * has_digit

    lowercased = np.frombuffer(
        np.minimum(chars, 128).astype(np.uint8).tobytes().lower(), np.uint8
    )
    cues = np.zeros(len(starts), np.uint64)
    token_indices, cue_indices = _CUES.find(
        hash_spans(lowercased, starts, ends - starts)
    )
    cues[token_indices] = _CUE_LINES[cue_indices]

    prev_classes = classes[starts - 1]
    is_quoted = (prev_classes == ord('"')) | (prev_classes == ord("'"))
    return shapes, coarse_shapes, cues, classes[ends].astype(np.uint64) << 1 | is_quoted
