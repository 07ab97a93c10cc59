"""Tests for the array helpers against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from viewlytics.llm.arrays import mix64
from viewlytics.llm.batches import slice_by_size
from viewlytics.llm.minhash import Banding
from viewlytics.llm.words import LETTERS_AND_DIGITS, NON_SPACES, Words
from viewlytics.llm.xxh64 import xxh64_spans

TEXTS = st.lists(st.text("aAbÉ1 \t\n\x00. 😀", max_size=40), min_size=1, max_size=6)


@pytest.mark.parametrize(
    ("made_of", "word"),
    [(NON_SPACES, r"[^ \t-\r]+"), (LETTERS_AND_DIGITS, r"[A-Za-z0-9\x80-\U0010FFFF]+")],
    ids=["non-spaces", "letters-and-digits"],
)
@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_words_and_spans_match_regex(made_of, word, texts):
    words = Words(pa.array(["skipped", *texts])[1:], made_of)
    indices = np.arange(len(words))
    phrases = [words.phrase(i, i + 1) for i in indices]
    actual = zip(
        words.rows_of(indices), *words.character_spans(indices, indices + 1), phrases
    )
    assert list(actual) == [
        (row, *match.span(), match[0].encode().lower() + b" ")
        for row, text in enumerate(texts)
        for match in re.finditer(word, text)
    ]


@settings(deadline=None, database=None)
@given(texts=TEXTS, width=st.integers(1, 3))
def test_phrase_hashes_match_iff_phrases_are_equal(texts, width):
    words = Words(pa.array(texts * 2), NON_SPACES)
    _, starts = words.windows(width)
    hashes = words.phrase_hashes(starts, starts + width)
    phrases = [words.phrase(start, start + width) for start in starts]
    assert len(set(zip(hashes, phrases))) == len(set(hashes)) == len(set(phrases))
    assert (words.window_hashes(width)[starts] == hashes).all()


@pytest.mark.parametrize("count", [0, 50, 60_000])
def test_xxh64_matches_xxhash_library(count):
    rng = np.random.default_rng(0)
    data = rng.integers(256, size=2000, dtype=np.uint8)
    starts = rng.integers(1700, size=count)
    lengths = rng.integers(300, size=count)
    expected = [
        xxhash.xxh64_intdigest(data[s : s + n], 42) for s, n in zip(starts, lengths)
    ]
    assert xxh64_spans(data, starts, lengths, 42).tolist() == expected


def test_slices_cover_all_rows_and_isolate_oversized_row():
    bounds = [
        (part.start, part.stop)
        for part in slice_by_size(np.array([4, 6, 0, 1, 99, 3]), 10)
    ]
    assert bounds == [(0, 3), (3, 4), (4, 5), (5, 6)]


@pytest.mark.parametrize(("shared", "recall"), [(80, 0.999), (20, 0.99)])
def test_tuned_banding_meets_target_recall(shared, recall):
    banding = Banding.tuned(shared / 100, recall, 64)
    num_pairs = 4000
    num_unique = (100 - shared) // 2
    hashes = mix64(np.arange(1, 100 * num_pairs + 1, dtype=np.uint64)).reshape(
        num_pairs, 100
    )
    starts = np.arange(num_pairs) * (100 - num_unique)
    left, right = (
        banding.keys(s.ravel(), starts)
        for s in (hashes[:, num_unique:], hashes[:, :-num_unique])
    )
    assert banding.collision_chance(shared / 100) >= recall
    assert 1 - (left == right).any(axis=1).mean() <= 2.5 * (1 - recall)
    assert not (left[1:] == right[:-1]).any()
