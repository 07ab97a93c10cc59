"""MinHash locality-sensitive hashing (LSH), tuned to a similarity threshold and target recall."""

import math
from dataclasses import dataclass

import numpy as np

from viewlytics.llm.arrays import mix64


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets collide if all ``rows`` MinHashes match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, hash_budget: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at the given ``similarity``.

        Uses more than ``hash_budget`` hash functions only if single-row bands require it.
        """
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must lie in (0, 1] and recall in (0, 1)")
        for rows in range(hash_budget, 0, -1):
            band_match_prob = min(max(similarity**rows, 1e-12), recall)
            bands = math.ceil(math.log1p(-recall) / math.log1p(-band_match_prob))
            if bands * rows <= hash_budget:
                break
        return cls(bands, rows)

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band key."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a 64-bit key per set and band. ``hashes`` must be concatenated non-empty sets."""
        high_bits = (hashes >> 32).astype(np.uint32)
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        factors = seeds.astype(np.uint32) | 1
        minhashes = np.array(
            [np.minimum.reduceat(high_bits * factor, starts) for factor in factors]
        )
        keys = seeds[: self.bands, None]
        for row in minhashes.reshape(self.rows, self.bands, len(starts)):
            keys = mix64(keys + row)
        return np.ascontiguousarray(keys.T)
