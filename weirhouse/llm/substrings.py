"""Find substrings duplicated across documents so that only the first occurrence is kept.

Each fixed-size sliding window of words gets a Rabin-Karp hash. Spark groups the windows by hash,
finds the minimum document ID for each, and marks occurrences in all other documents as duplicates.
Duplicate windows are then merged into maximal spans.

Each block of documents is deduplicated map-side first, so even a passage shared by a third of the
corpus sends only one entry per block to its shard. One hash selects a window's shard and an
independent one identifies it within the shard, which keeps the false match probability near 1 in
10**13 per window at any corpus size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from weirhouse.llm.arrays import mix64, run_offsets
from weirhouse.llm.frames import (
    Batches,
    document_key,
    estimate_partition_count,
    staged,
    extend_schema,
)
from weirhouse.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShardPartitioner,
    join_by_shard,
    summed,
    unpack_entries,
)
from weirhouse.llm.spans import SPANS_SCHEMA, merge_word_spans
from weirhouse.llm.words import (
    HASH_BASES,
    SPLIT_WHITESPACE,
    split_words,
    iter_text_blocks,
)

_MAX_DOC_ID = np.iinfo(np.int64).max


def find_repeated_spans(
    documents: DataFrame, window: int = 50, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Add ``n_words`` and the ``spans`` covered by windows also found under a lower ``doc_id``.

    Words are split on whitespace and compared exactly. Repeats within a document, or across rows
    with the same ``doc_id``, do not count as duplicates. A null ``doc_id`` sorts last. A null text
    has no words, and a text shorter than ``window`` has no spans. All rows and other columns are
    preserved; existing ``n_words`` and ``spans`` columns are replaced.

    Each task processes the windows of about ``shard_bytes`` of text at a time.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    documents = documents.drop("n_words", "spans")
    shards = ShardPartitioner(estimate_partition_count(documents, shard_bytes))
    doc_shard = pmod(document_key(), lit(shards.count))
    texts = documents.select("doc_id", "text", doc_shard.alias("home"))
    windows = texts.mapInArrow(
        partial(_hash_windows, shards, window), SHUFFLE_BLOCK_SCHEMA
    )
    duplicates = shards.reduce(
        windows, partial(_emit_duplicate_windows, shards), SHUFFLE_BLOCK_SCHEMA
    )
    return join_by_shard(
        documents,
        doc_shard,
        staged(shards.route(duplicates)),
        partial(_mark_duplicate_spans, window),
        extend_schema(documents, f"n_words long, spans {SPANS_SCHEMA}"),
    )


def _get_doc_ids(block: pa.RecordBatch) -> np.ndarray:
    return block["doc_id"].cast(pa.int64()).fill_null(_MAX_DOC_ID).to_numpy()


def _is_duplicate_window(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag entries whose hash also occurs with a lower ID. Input must be sorted by hash."""
    offsets = run_offsets(hashes)
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, offsets[:-1]), np.diff(offsets)
    )


def _occurrence_keys(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Combine each window hash and document ID into a single 64-bit key."""
    return hashes ^ mix64(doc_ids).view(np.int64)


def _hash_windows(shards: ShardPartitioner, window: int, batches: Batches) -> Batches:
    """Emit ``(hash, doc_id, doc_shard, is_duplicate)``, routing known duplicates to ``doc_shard``."""
    for block in iter_text_blocks(batches):
        words = split_words(block["text"], SPLIT_WHITESPACE)
        text_indices, starts = words.windows(window)
        hashes = words.rolling_hashes(starts, window)
        doc_ids, doc_shards = (
            _get_doc_ids(block)[text_indices],
            block["home"].to_numpy()[text_indices],
        )
        order = np.argsort(hashes)
        is_duplicate_sorted = _is_duplicate_window(hashes[order], doc_ids[order])
        is_duplicate, should_emit = np.zeros((2, len(order)), bool)
        is_duplicate[order[is_duplicate_sorted]] = True
        for indices in order[is_duplicate_sorted], order[~is_duplicate_sorted]:
            should_emit[
                indices[
                    run_offsets(hashes[indices], doc_ids[indices], doc_shards[indices])[
                        :-1
                    ]
                ]
            ] = True
        target_shards = np.where(
            is_duplicate,
            doc_shards,
            shards.of(words.rolling_hashes(starts, window, HASH_BASES[1])),
        )
        yield shards.pack(
            *(
                column[should_emit]
                for column in (target_shards, hashes, doc_ids, doc_shards, is_duplicate)
            )
        )


def _emit_duplicate_windows(
    shards: ShardPartitioner, shuffle_blocks: Batches
) -> Batches:
    hashes, doc_ids, doc_shards, is_duplicate = unpack_entries(shuffle_blocks, 4)
    order = np.argsort(hashes)
    is_duplicate[order[_is_duplicate_window(hashes[order], doc_ids[order])]] = 1
    indices = np.flatnonzero(is_duplicate)
    yield shards.pack(
        doc_shards[indices], _occurrence_keys(hashes[indices], doc_ids[indices])
    )


def _mark_duplicate_spans(
    window: int, duplicates: list[pa.RecordBatch], batches: Batches
) -> Batches:
    duplicate_keys = pd.Index(summed(duplicates, 1)[0])
    for block in iter_text_blocks(batches):
        words = split_words(block["text"], SPLIT_WHITESPACE)
        text_indices, starts = words.windows(window)
        keys = _occurrence_keys(
            words.rolling_hashes(starts, window), _get_doc_ids(block)[text_indices]
        )
        spans = merge_word_spans(
            words, starts[duplicate_keys.get_indexer(keys) >= 0], window
        )
        yield block.append_column("n_words", pa.array(words.counts)).append_column(
            "spans", spans
        )
