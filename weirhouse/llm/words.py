"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirhouse.llm.arrays import lengths_to_offsets, mix64, concat_ranges, run_offsets

# Bytes of text a task processes at a time. Intermediate arrays use about 20x as much memory.
BLOCK_BYTES = 2 << 20

# Whitespace characters, as bytes and as the body of a regex character class.
_WHITE_SPACE = b" \t\n\v\f\r"
WHITE_SPACE_CLASS = r"\x20\x09-\x0D"

# Odd 64-bit constants: two rolling hash bases and a multiplier for a chunk's position in a word.
HASH_BASES = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD95
_HASH_STEP = np.uint64(0xC2B2AE3D27D4EB4F)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table that maps every separator to a space."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


# Tokenization rules. Case folding covers only A-Z, so results don't depend on the Unicode version.
SPLIT_WHITESPACE = _build_translation_table(_WHITE_SPACE, fold_case=False)
SPLIT_WHITESPACE_CASEFOLD = _build_translation_table(_WHITE_SPACE, fold_case=True)
SPLIT_ALPHANUMERIC_CASEFOLD = _build_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)


class WordBatch(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``starts``, ``ends`` and ``text_starts`` are offsets into ``data``, the translated text bytes.
    """

    data: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word n-gram in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def rolling_hashes(
        self,
        start_indices: np.ndarray,
        width: int | np.ndarray,
        base: int = HASH_BASES[0],
    ) -> np.ndarray:
        """Return the Rabin-Karp hash, modulo 2**64, of the ``width`` words at each start index.

        Each hash is the difference of two prefix sums, so the cost is independent of ``width``.
        """
        num_words = len(self.hashes)
        sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(self.hashes.view(np.uint64) * _powers(base, num_words), out=sums[1:])
        inverse_powers = _powers(pow(base, -1, 1 << 64), num_words)[start_indices]
        return (
            (sums[start_indices + width] - sums[start_indices]) * inverse_powers
        ).view(np.int64)


def split_words(texts: pa.Array, translation_table: bytes) -> WordBatch:
    """Tokenize ``texts`` into words. Null texts are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    text_starts = (
        lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) + 1
    )
    data = np.frombuffer(
        b" ".join([b"", *texts, b" " * 8]).translate(translation_table), np.uint8
    )
    in_word = data != ord(" ")
    transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = transitions[0::2] + 1
    ends = transitions[1::2] + 1
    bounds = np.searchsorted(starts, text_starts)
    return WordBatch(
        data, text_starts, bounds, starts, ends, _hash_words(data, starts, ends)
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``block_bytes`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // block_bytes)
        ):
            yield batch.slice(start, end - start)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _BYTE_PREFIX_MASKS.take(bytes_left, mode="clip")
        return mix64(chunks + bytes_left.view(np.uint64) * _HASH_STEP)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_words] - 1) >> 3
    offsets = np.repeat(starts[long_words], num_tail_chunks) + 8 * concat_ranges(
        1, num_tail_chunks
    )
    tail_hashes = hash_chunks(
        offsets, np.repeat(ends[long_words], num_tail_chunks) - offsets
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(num_tail_chunks)[:-1]
    )
    return hashes.view(np.int64)
