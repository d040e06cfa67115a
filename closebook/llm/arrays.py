"""NumPy helpers for ragged arrays, stored as flat values split into segments by offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``2 ** bits`` buckets using its most significant bits."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to zero."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    is_nonempty = np.diff(offsets) > 0
    sums = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=-1, dtype=dtype)
    if is_nonempty.all():
        return sums
    padded = np.zeros((*values.shape[:-1], len(is_nonempty)), dtype)
    padded[..., is_nonempty] = sums
    return padded


def find_segment_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the contiguous segments in which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values, returning zero-based codes and the unique values they index."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def distinct_pairs(
    first: np.ndarray, second: np.ndarray, bits: int = 32
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of two arrays. ``second`` must fit in ``bits`` bits, and each pair in 63."""
    packed = np.sort(first.astype(np.int64) << bits | second)
    packed = packed[find_segment_offsets(packed)[:-1]]
    return packed >> bits, packed & (1 << bits) - 1


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
