"""NumPy helpers for ragged arrays and hashing."""

import numpy as np

# Entry n is the mask that keeps the first n bytes of a little-endian 64-bit integer.
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges, in order, into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals and return them sorted. Adjacent intervals are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def sliding_uints(data: np.ndarray, width: int) -> np.ndarray:
    """Read a ``width``-byte unsigned integer at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data) + 1, f"<u{width}", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    words = sliding_uints(data, 8)
    hashes = mix64(
        words[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        range_ids, word_idx = expand_ranges(np.ones_like(counts), counts)
        spans = long_spans[range_ids]
        offsets = 8 * word_idx
        masks = _BYTE_PREFIX_MASKS[np.minimum(lengths[spans] - offsets, 8)]
        mixed = mix64(
            mix64(words[starts[spans] + offsets] & masks) + word_idx.astype(np.uint64)
        )
        hashes[long_spans] += np.add.reduceat(mixed, lengths_to_offsets(counts)[:-1])
    return hashes


class HashIndex:
    """A sorted set of 64-bit hashes with a prefix filter for fast negative lookups."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._shift = 64 - max(12, (16 * len(self.hashes)).bit_length())
        self._taken = np.zeros(2 ** (64 - self._shift), bool)
        self._taken[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``hashes`` and return the positions of matches in the input and in the index."""
        candidates = np.flatnonzero(self._taken[(hashes >> self._shift).view(np.int64)])
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self) - 1
        )
        is_match = self.hashes[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]
