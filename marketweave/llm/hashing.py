"""Vectorised 64-bit word hashing for batches of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from marketweave.llm.tasks import sizes_to_offsets, offsets_to_segment_ids

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective uint64 bit mixer with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(hash_arrays: Sequence[np.ndarray] | np.ndarray) -> np.ndarray:
    """Combine equal-length hash arrays element-wise; the result depends on their order."""
    combined = np.full(len(hash_arrays[0]), len(hash_arrays), np.uint64)
    for hashes in hash_arrays:
        combined = combined * GOLDEN_GAMMA + hashes
    return mix64(combined)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the offset at which each text's words begin.

    Texts are split on ASCII whitespace, and only A-Z is lowercased.
    """
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    is_space = is_white_space(np.frombuffer(data, np.uint8))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    text_offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )

    # Read each word in 8-byte chunks, and hash each chunk with its distance to the end of the word.
    chunk_offsets = sizes_to_offsets((ends - starts + 7) >> 3)
    word_ids = offsets_to_segment_ids(chunk_offsets)
    positions = (starts - 8 * chunk_offsets[:-1])[word_ids] + 8 * np.arange(
        len(word_ids)
    )
    bytes_left = ends[word_ids] - positions
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[positions]
    chunk_hashes = mix64(
        (chunks & _BYTE_MASKS[np.minimum(bytes_left, 8)])
        + bytes_left.view(np.uint64) * GOLDEN_GAMMA
    )
    return np.add.reduceat(chunk_hashes, chunk_offsets[:-1]), text_offsets
