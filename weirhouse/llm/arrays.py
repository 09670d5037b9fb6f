"""NumPy helpers for processing rows within a single task."""

from __future__ import annotations

import numpy as np

# The two multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit ``values`` bijectively, so that each output bit depends on every input bit."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * _HASH_MULTIPLIERS[0]
    bits = (bits ^ (bits >> 27)) * _HASH_MULTIPLIERS[1]
    return bits ^ (bits >> 31)


def hash_to_buckets(keys: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Hash 64-bit ``keys`` uniformly to bucket IDs in ``[0, num_buckets)``."""
    return (mix64(keys) >> 33).view(np.int64) * num_buckets >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sum_by_run(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the key of each run of equal ``keys`` and per-run sums of each ``values`` array."""
    starts = run_offsets(keys)[:-1]
    return [keys[starts], *(np.add.reduceat(column, starts) for column in values)]


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct ``keys`` and per-key sums of each ``values`` array."""
    order = np.argsort(keys)
    return sum_by_run(keys[order], *(column[order] for column in values))
