"""Vectorised XXH64 over many short spans of one buffer, following the public specification."""

import numpy as np
import xxhash

from viewlytics.llm.arrays import sliding_uints, run_bounds

# The five prime constants from the specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5

# Equal-length spans are hashed as a batch. For small batches or long spans, one xxhash call per
# span is faster.
_MIN_VECTORIZED_SPANS = 100
_MAX_VECTORIZED_LENGTH = 254


def xxh64_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Compute the unsigned XXH64 hash of each span in the byte array ``data``."""
    lanes = sliding_uints(data, 8)
    length_buckets = np.minimum(lengths, _MAX_VECTORIZED_LENGTH + 1).astype(np.uint8)
    order = np.argsort(length_buckets, kind="stable")
    hashes = np.empty(len(starts), np.uint64)
    for spans in np.split(order, run_bounds(length_buckets[order])[1:-1]):
        if (
            len(spans) >= _MIN_VECTORIZED_SPANS
            and length_buckets[spans[0]] <= _MAX_VECTORIZED_LENGTH
        ):
            hashes[spans] = _hash_fixed_length(
                lanes, starts[spans], int(lengths[spans[0]]), seed
            )
        else:
            ranges = zip(
                starts[spans].tolist(), (starts[spans] + lengths[spans]).tolist()
            )
            digests = (
                xxhash.xxh64_intdigest(data[start:end], seed) for start, end in ranges
            )
            hashes[spans] = np.fromiter(digests, np.uint64, len(spans))
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _round(state: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(state + lane * _P2, 31) * _P1


def _hash_fixed_length(
    lanes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    if length >= 32:
        states = [(seed + delta) % 2**64 for delta in (_P1 + _P2, _P2, 0, -_P1)]
        for stripe in range(0, length - 31, 32):
            states = [
                _round(s, lanes[starts + (stripe + 8 * i)])
                for i, s in enumerate(states)
            ]
        hashes = sum(
            _rotate_left(state, bits) for state, bits in zip(states, (1, 7, 12, 18))
        )
        for state in states:
            hashes = (hashes ^ _round(0, state)) * _P1 + _P4
    else:
        hashes = np.full(len(starts), (seed + _P5) % 2**64, np.uint64)
    hashes += length

    for offset in range(length - length % 32, length - 7, 8):
        hashes = (
            _rotate_left(hashes ^ _round(0, lanes[starts + offset]), 27) * _P1 + _P4
        )
    tail = lanes[starts + (length - length % 8)]
    if length % 8 >= 4:
        hashes = _rotate_left(hashes ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
        tail >>= 32
    for byte in range(length % 4):
        hashes = _rotate_left(hashes ^ (tail >> 8 * byte & 0xFF) * _P5, 11) * _P1

    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    return hashes ^ hashes >> 32
