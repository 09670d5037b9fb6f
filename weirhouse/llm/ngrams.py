"""Encode documents as n-grams over a bounded vocabulary."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from weirhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sum_by_key,
)
from weirhouse.llm.frames import Batches, estimate_partition_count, staged
from weirhouse.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShardPartitioner, summed
from weirhouse.llm.words import (
    SPLIT_WHITESPACE,
    WordBatch,
    split_words,
    iter_text_blocks,
)

# Character classes by byte value. All other ASCII characters form a sixth class.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,:;!?'\"()-",
    bytes(range(128, 256)),
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 1
_CHAR_CLASS_BY_BYTE = np.array(
    [
        sum(n for n, chars in enumerate(_CHAR_CLASSES, 1) if b in chars)
        for b in range(256)
    ]
)

# Token ids start at 1 so that an n-gram's length can be derived from its key.
BOUNDARY, STUTTER, _FIRST_SHAPE = 1, 2, 3
FIRST_WORD_ID = _FIRST_SHAPE + _CHAR_CLASS_COUNT**3

_LONGEST_NATURAL_RUN = 3
_SHARD_BYTES = 32 << 20


@dataclass(frozen=True, eq=False)
class NgramEncoder:
    """Encodes texts as n-grams, each packed into an integer with its last token in the lowest bits.

    Case and punctuation are preserved because they are strong quality signals. ``words`` holds the
    vocabulary's hashes. An out-of-vocabulary word is encoded as its *shape*: the character classes
    of its first, second and last byte. Each text begins and ends with ``BOUNDARY``.

    A common word keeps a high probability however often it is repeated, so with ``stutters``, a
    word equal to the previous three is encoded as ``STUTTER``. With multiple ``folds``, each has
    its own id range so that one table can hold a model per fold.
    """

    words: np.ndarray
    order: int
    stutters: bool = True
    folds: int = 1

    def __post_init__(self) -> None:
        if self.order < 2 or self.id_count << self.bits * (self.order - 1) > 1 << 63:
            raise ValueError(
                "The order must be 2 or more, and an n-gram must fit in 63 bits."
            )

    @property
    def size(self) -> int:
        """Number of token ids per fold, including 0."""
        return FIRST_WORD_ID + len(self.words)

    @property
    def id_count(self) -> int:
        return self.size * self.folds

    @property
    def bits(self) -> int:
        """Bits per token, rounded up to whole bytes for better compression."""
        return -8 * (-(self.id_count - 1).bit_length() // 8)

    def mask(self, length: int) -> int:
        """Return the bitmask for an n-gram's last ``length`` tokens."""
        return (1 << min(self.bits * length, 63)) - 1

    def fold(self) -> Column:
        """Assign each row a fold by hashing its ``text``, so duplicates share a fold."""
        return pmod(xxhash64("text"), lit(self.folds))

    def read(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and n-gram for each word and each end-of-text boundary.

        ``block`` needs ``text`` and ``fold`` columns. N-grams are truncated at the start boundary.
        """
        words = split_words(block["text"], SPLIT_WHITESPACE)
        counts = words.counts
        offsets = lengths_to_offsets(counts + 2)
        tokens = np.full(offsets[-1], BOUNDARY)
        tokens[concat_ranges(offsets[:-1] + 1, counts)] = self._tokens(words)
        tokens += np.repeat(block["fold"].to_numpy() * self.size, counts + 2)
        positions = concat_ranges(offsets[:-1] + 1, counts + 1)
        n_preceding = concat_ranges(1, counts + 1)
        ngrams = tokens[positions]
        for lag in range(1, self.order):
            ngrams |= (
                tokens.take(positions - lag, mode="clip") * (n_preceding >= lag)
                << self.bits * lag
            )
        return np.repeat(np.arange(len(counts)), counts + 1), ngrams

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.words)

    def _tokens(self, words: WordBatch) -> np.ndarray:
        vocab_indices = self._places.get_indexer(words.hashes)
        tokens = np.where(
            vocab_indices < 0, get_shape_tokens(words), FIRST_WORD_ID + vocab_indices
        )
        if self.stutters:
            tokens[is_repeated_word(words)] = STUTTER
        return tokens


def get_shape_tokens(words: WordBatch) -> np.ndarray:
    """Return each word's shape token, the fallback for out-of-vocabulary words."""
    shapes = 0
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes * _CHAR_CLASS_COUNT + _CHAR_CLASS_BY_BYTE[words.data[positions]]
    return _FIRST_SHAPE + shapes


def is_repeated_word(words: WordBatch) -> np.ndarray:
    """Return a mask of the words that equal the previous three in the same text."""
    runs = run_offsets(words.hashes, np.repeat(words.bounds[:-1], words.counts))
    return concat_ranges(0, np.diff(runs)) >= _LONGEST_NATURAL_RUN


def word_counts(documents: DataFrame, min_count: int) -> DataFrame:
    """Return the ``word`` hash and ``count`` of each word occurring at least ``min_count`` times."""
    shards = ShardPartitioner(estimate_partition_count(documents, _SHARD_BYTES))
    shuffle_blocks = documents.select("text").mapInArrow(
        partial(_count_words_by_shard, shards), SHUFFLE_BLOCK_SCHEMA
    )
    return shards.reduce(
        shuffle_blocks, partial(_merge_word_counts, min_count), "word long, count long"
    )


def frequent_words(
    documents: DataFrame, vocabulary_size: int, min_count: int
) -> np.ndarray:
    """Return the most frequent words' hashes, reserving ids for special and shape tokens."""
    counts = word_counts(documents, min_count)
    top_words = counts.orderBy(desc("count"), "word").limit(
        max(0, vocabulary_size - FIRST_WORD_ID)
    )
    ranked = (
        staged(top_words)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return ranked["word"].to_numpy()


def _count_words_by_shard(shards: ShardPartitioner, batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        hashes = split_words(block["text"], SPLIT_WHITESPACE).hashes
        words, counts = sum_by_key(hashes, np.ones_like(hashes))
        yield shards.pack(shards.of(words), words, counts)


def _merge_word_counts(min_count: int, shuffle_blocks: Batches) -> Batches:
    words, counts = summed(shuffle_blocks, 2)
    yield pa.record_batch([words, counts], ["word", "count"]).filter(
        counts >= min_count
    )
