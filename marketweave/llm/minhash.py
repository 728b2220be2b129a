"""Word shingling and circulant MinHash signatures (Li and Li, 2022).

Classic MinHash needs one permutation per signature coordinate. Circulant MinHash needs only two:
the first removes any structure in the input sets, and the second is reused for every coordinate,
circularly shifted by one more position each time. All hash values for a shingle are therefore a
contiguous slice of a single lookup table.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marketweave.llm.hashing import combine_hashes, mix64, word_hashes

NUM_HASHES = 192
UNIVERSE_BITS = 22

# Maximum LSH false negative rate for a pair exactly at the threshold. It falls as similarity rises.
MISS_PROBABILITY = 1e-6

_BLOCK_SHINGLES = 512


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    hashes, offsets = word_hashes(texts)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    shingles = combine_hashes(
        [padded[shift : shift + len(hashes)] for shift in range(width)]
    )
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            ordered = np.sort(shingles[start : end - width + 1])
            sets.append(ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])])
        else:
            sets.append(
                combine_hashes(hashes[start:end, None]) if end > start else hashes[:0]
            )
    return sets


def rows_per_band(similarity: float, coordinates: int) -> int:
    """Return the largest LSH band size that satisfies ``MISS_PROBABILITY`` at this similarity."""
    for band_size in range(coordinates, 0, -1):
        if (1 - similarity**band_size) ** (
            coordinates // band_size
        ) <= MISS_PROBABILITY:
            return band_size
    raise ValueError(
        f"{coordinates} coordinates are too few for a similarity of {similarity}"
    )


class CirculantMinHash:
    """Computes circulant MinHash signatures from two seeded permutations."""

    def __init__(
        self, coordinates: int = NUM_HASHES, seed: int = 0, bits: int = UNIVERSE_BITS
    ):
        rng = np.random.default_rng(seed)
        self._bits = bits
        self.first = rng.permutation(np.arange(1 << bits, dtype=np.uint32))
        wrapped = np.pad(rng.permutation(self.first), (0, coordinates - 1), mode="wrap")
        self.second = wrapped[: len(self.first)]
        self._shifts = sliding_window_view(wrapped, coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return a non-empty set's signature: coordinate ``k`` is ``min(second[first[x] + k])``."""
        indices = self.first[shingles >> (64 - self._bits)]
        block_starts = range(0, len(indices), _BLOCK_SHINGLES)
        minima = [
            self._shifts[indices[i : i + _BLOCK_SHINGLES]].min(axis=0)
            for i in block_starts
        ]
        return np.minimum.reduce(minima)


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Return one LSH key per band of each signature, hashing the band's values and position."""
    num_bands = signatures.shape[1] // band_size
    indexed = signatures[:, : num_bands * band_size] + (
        np.arange(num_bands * band_size, dtype=np.uint64) << 32
    )
    return mix64(indexed).reshape(len(signatures), num_bands, band_size).sum(axis=2)
