"""Tokenize documents with a sharded vocabulary that need not fit in a single process."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from weirhouse.llm.frames import Batches, staged
from weirhouse.llm.lookups import build_sharded_table, staged_blocks
from weirhouse.llm.ngrams import (
    BOUNDARY,
    FIRST_WORD_ID,
    STUTTER,
    is_repeated_word,
    get_shape_tokens,
    word_counts,
)
from weirhouse.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShardPartitioner, unpack_entries
from weirhouse.llm.words import SPLIT_WHITESPACE, split_words, iter_text_blocks
from weirhouse.operators.ranking import numbered

# Lookups are deduplicated per text block. Larger blocks have a lower share of distinct words.
_BLOCK_BYTES = 8 << 20


class Vocabulary(NamedTuple):
    """Lookup table from ``word`` hash to ``token``. All word and shape tokens are below ``size``."""

    words: DataFrame
    size: int


def build_full_vocabulary(documents: DataFrame, min_count: int) -> Vocabulary:
    """Assign token IDs to all words seen at least ``min_count`` times, most frequent first."""
    counts = staged(word_counts(documents, min_count))
    with numbered(
        counts, [desc("count"), col("word")], "token", FIRST_WORD_ID
    ) as words:
        return Vocabulary(
            staged(words.select("word", "token")), FIRST_WORD_ID + counts.count()
        )


@contextmanager
def tokenized(
    texts: DataFrame,
    vocabulary: Vocabulary,
    shards: ShardPartitioner,
    stage: Callable[[DataFrame], AbstractContextManager[DataFrame]] = staged_blocks,
) -> Iterator[DataFrame]:
    """Yield shuffle blocks with a ``(key, token)`` entry for each word and each end of ``text``.

    Each block holds whole texts in order. Blocks are materialized by ``stage`` and are valid only
    within the context. Out-of-vocabulary and repeated words are handled as in ``NgramEncoder``.
    """
    table = build_sharded_table(vocabulary.words, shards)
    schema = f"{SHUFFLE_BLOCK_SCHEMA}, words binary, shapes binary"
    with ExitStack() as stack:
        with staged_blocks(
            texts.mapInArrow(partial(_dictionary_encode_batches, shards), schema),
            shards,
        ) as blocks:
            matches = table.answers(blocks.select("block", "words"), _words)
            resolved = table.apply(
                blocks.drop("words"),
                matches,
                partial(_resolve_tokens, shards),
                SHUFFLE_BLOCK_SCHEMA,
            )
            tokens = stack.enter_context(stage(resolved))
        yield tokens


def _dictionary_encode_batches(shards: ShardPartitioner, batches: Batches) -> Batches:
    """Yield one row per block: its distinct words, their shapes and the dictionary-encoded texts."""
    return (
        _dictionary_encode_block(shards, block)
        for block in iter_text_blocks(batches, _BLOCK_BYTES)
    )


def _dictionary_encode_block(
    shards: ShardPartitioner, block: pa.RecordBatch
) -> pa.RecordBatch:
    features = zip(*map(_extract_word_features, iter_text_blocks([block])), strict=True)
    counts, hashes, word_shapes, is_repeated = map(np.concatenate, features)
    indices, distinct_hashes = pd.factorize(
        hashes, sort=True, size_hint=len(hashes) // 4
    )
    shapes = np.zeros(len(distinct_hashes), np.uint8)
    shapes[indices] = word_shapes
    codes = np.insert(
        np.where(is_repeated, STUTTER, FIRST_WORD_ID + indices),
        counts.cumsum(),
        BOUNDARY,
    )
    row = shards.keep(0, np.repeat(block["key"].to_numpy(), counts + 1), codes)
    row = row.append_column(
        "words", pa.array([distinct_hashes.astype("<i8").tobytes()])
    )
    return row.append_column("shapes", pa.array([shapes.tobytes()]))


def _extract_word_features(texts: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    words = split_words(texts["text"], SPLIT_WHITESPACE)
    return (
        words.counts,
        words.hashes,
        get_shape_tokens(words).astype(np.uint8),
        is_repeated_word(words),
    )


def _words(row: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(row["words"][0].as_py(), "<i8")


def _resolve_tokens(
    shards: ShardPartitioner,
    row: pa.RecordBatch,
    matched_indices: np.ndarray,
    matched_tokens: np.ndarray,
) -> pa.RecordBatch:
    tokens = np.append(
        np.arange(FIRST_WORD_ID), np.frombuffer(row["shapes"][0].as_py(), np.uint8)
    )
    tokens[FIRST_WORD_ID + matched_indices] = matched_tokens
    keys, codes = unpack_entries([row], 2)
    return shards.keep(0, keys, tokens[codes])
