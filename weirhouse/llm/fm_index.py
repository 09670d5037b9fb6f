"""An FM-index over one shard of words, with batched phrase search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). Every step is
vectorized, so Python loops only over a phrase's words and a symbol's bits.
"""

from __future__ import annotations

import numpy as np

from weirhouse.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# Left-pads shorter phrases to a common length.
PADDING = -1


class BitVector:
    """A packed bit vector with constant-time rank (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._words[indices >> 6] >> (indices & 63).astype(np.uint64) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - 1
        return self._ones_before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per tree level.

    Each level's nodes are concatenated, as in a wavelet matrix. Branching starts at the least
    significant bit, so leaves are in symbol order and ranks include the count of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self._levels = []
        for level in range(depth):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(
        self, indices: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols, plus the equal symbols before each index.

        ``symbols`` defaults to the symbols stored at ``indices``.
        """
        for level, bits in enumerate(self._levels):
            ones = bits.rank(indices)
            is_right = bits[indices] if symbols is None else symbols >> level & 1
            indices = np.where(is_right, bits.zeros + ones, indices - ones)
        return indices


class FMIndex:
    """An FM-index over positive ``symbols`` that samples every ``sample_rate``-th text position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        depth = max(1, int(symbols.max()).bit_length())
        suffixes = suffix_array(symbols, depth)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(symbols)
        self._greatest = symbols.max()
        self._preceding = WaveletTree(symbols[suffixes - 1], depth)
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every match for the rows of ``phrases``."""
        is_valid = (phrases == PADDING) | (phrases > 0) & (phrases <= self._greatest)
        candidates = np.flatnonzero(is_valid.all(axis=1))
        ranges = np.repeat([[0], [self._size]], len(candidates), axis=1)
        for column in reversed(phrases.T):
            symbols = column[candidates]
            ranges = np.where(
                symbols == PADDING, ranges, self._preceding.rank(ranges, symbols)
            )
            has_match = ranges[0] < ranges[1]
            candidates = candidates[has_match]
            ranges = ranges[:, has_match]
        counts = ranges[1] - ranges[0]
        return np.repeat(candidates, counts), self._locate(
            concat_ranges(ranges[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to a sample."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] += self._samples[
                self._is_sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._preceding.rank(rows[~is_sampled])
            positions[pending] += 1
        return positions


def suffix_array(symbols: np.ndarray, bits_per_symbol: int) -> np.ndarray:
    """Build the suffix array of ``symbols`` by prefix doubling.

    ``symbols`` must end with a unique 0 sentinel. Each pass sorts only the suffixes still tied.
    """
    size = len(symbols)
    prefix_length = 63 // bits_per_symbol
    padded = np.append(symbols, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << bits_per_symbol | padded[shift : shift + size]
    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied][order]
        offsets = run_offsets(keys[order])
        run_lengths = np.diff(offsets)
        ranks[sorted_suffixes] = np.repeat(tied[offsets[:-1]], run_lengths)
        still_tied = np.repeat(run_lengths > 1, run_lengths)
        tied = tied[still_tied]
        sorted_suffixes = sorted_suffixes[still_tied]
        keys = ranks[sorted_suffixes] * size + ranks[sorted_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes
