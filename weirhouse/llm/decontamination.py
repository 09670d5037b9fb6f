"""Detect benchmark contamination: word spans in training documents that match benchmark items.

Each task splits its documents into shards, builds an FM-index over each shard's words, and searches
it for all benchmark n-grams. The corpus is never shuffled.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, pmod, struct, xxhash64

from weirhouse.llm.fm_index import PADDING, FMIndex
from weirhouse.llm.frames import (
    Batches,
    estimate_partition_count,
    staged,
    unnest_batches,
    extend_schema,
)
from weirhouse.llm.spans import SPANS_SCHEMA, merge_word_spans
from weirhouse.llm.words import (
    SPLIT_ALPHANUMERIC_CASEFOLD,
    BLOCK_BYTES,
    WordBatch,
    split_words,
    iter_text_blocks,
)

_RESULT_COLUMNS = "n_words", "spans", "item_ids"

# Symbol IDs: a word absent from the shard, the end-of-document marker, and the first word ID.
_ABSENT, _END, _FIRST_WORD = 0, 1, 2


class _PhraseIndex(NamedTuple):
    """Distinct n-grams as rows of indices into ``vocabulary``, and the items containing each."""

    vocabulary: np.ndarray
    windows: np.ndarray
    items: pd.DataFrame


def find_benchmark_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = BLOCK_BYTES,
    chunk_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``n_words``, the ``spans`` covered by benchmark n-grams, and the matching ``item_ids``.

    Words are runs of digits, ASCII letters and non-ASCII characters; matching ignores ASCII case.
    An n-gram is ``ngram_size`` consecutive words of an item, or the whole item if it is shorter.
    ``item_ids`` are distinct and sorted as strings; an item with a null ID produces spans but is
    not listed. A null text has no words. All rows, including duplicates, are returned with their
    other columns; existing columns with the output names are replaced.

    The benchmark is broadcast in chunks of about ``chunk_bytes``, with one corpus scan per chunk.
    """
    if ngram_size < 1:
        raise ValueError("A window needs at least one word.")
    documents = documents.drop(*_RESULT_COLUMNS)
    schema = extend_schema(
        documents, f"n_words long, spans {SPANS_SCHEMA}, item_ids array<string>"
    )
    defaults = (
        lit(0).cast("long"),
        array().cast(SPANS_SCHEMA),
        array().cast("array<string>"),
    )
    annotated = documents.withColumns(dict(zip(_RESULT_COLUMNS, defaults, strict=True)))
    items = benchmark.select(col("item_id").cast("string"), "text")
    num_chunks = estimate_partition_count(items, chunk_bytes)
    for chunk_id in range(num_chunks):
        chunk = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_chunks)) == chunk_id
        ).distinct()
        phrases = chunk.sparkSession.sparkContext.broadcast(
            tuple(_build_phrase_index(chunk.toArrow(), ngram_size))
        )
        nested_rows = (staged(annotated) if chunk_id else annotated).select(
            struct("*").alias("row")
        )
        annotated = nested_rows.mapInArrow(
            partial(_search_benchmark_part, phrases, shard_bytes), schema
        )
    return annotated


def _build_phrase_index(items: pa.Table, ngram_size: int) -> _PhraseIndex:
    words = split_words(items["text"], SPLIT_ALPHANUMERIC_CASEFOLD)
    word_ids, vocabulary = pd.factorize(words.hashes)
    item_indices, starts = words.windows(ngram_size)
    short_items = np.flatnonzero((words.counts > 0) & (words.counts < ngram_size))
    item_indices = np.concatenate([item_indices, short_items])
    starts = np.concatenate([starts, words.bounds[short_items + 1] - ngram_size])
    ngrams = np.full((len(starts), ngram_size), PADDING, np.int32)
    for column in range(ngram_size):
        in_bounds = starts + column >= words.bounds[item_indices]
        ngrams[in_bounds, column] = word_ids[starts[in_bounds] + column]
    ngrams, phrase_ids = np.unique(ngrams, axis=0, return_inverse=True)
    item_ids = np.array(items["item_id"].to_pylist(), object)[item_indices]
    phrase_items = pd.DataFrame({"phrase": phrase_ids.ravel(), "item_id": item_ids})
    return _PhraseIndex(vocabulary, ngrams, phrase_items.dropna().drop_duplicates())


def _find_occurrences(words: WordBatch, phrases: _PhraseIndex) -> pd.DataFrame:
    """Return the ``phrase``, ``text`` and ``first`` word indices of every match in a shard."""
    word_ids, vocabulary = pd.factorize(words.hashes)
    index = FMIndex(np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _END))
    vocab_indices = pd.Index(vocabulary).get_indexer(phrases.vocabulary)
    symbols = np.append(
        np.where(vocab_indices < 0, _ABSENT, vocab_indices + _FIRST_WORD), PADDING
    )
    phrase_ids, positions = index.find(symbols.astype(np.int32)[phrases.windows])
    text_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    return pd.DataFrame(
        {"phrase": phrase_ids, "text": text_indices, "first": positions - text_indices}
    )


def _search_benchmark_part(
    shared: Broadcast, shard_bytes: int, batches: Batches
) -> Batches:
    """Find matches for one benchmark chunk and merge them with those from previous chunks."""
    phrases = _PhraseIndex(*shared.value)
    lengths = (phrases.windows != PADDING).sum(axis=1)
    for shard in iter_text_blocks(unnest_batches(batches), shard_bytes):
        words = split_words(shard["text"], SPLIT_ALPHANUMERIC_CASEFOLD)
        matches = _find_occurrences(words, phrases)

        prev_spans = shard["spans"].flatten()
        text_offsets = np.repeat(words.bounds[:-1], shard["spans"].value_lengths())
        spans = merge_word_spans(
            words,
            np.append(
                matches["first"],
                text_offsets + prev_spans.field("first_word").to_numpy(),
            ),
            np.append(lengths[matches["phrase"]], prev_spans.field("n_words")),
        )

        item_ids = [set(ids) for ids in shard["item_ids"].to_pylist()]
        matched_items = (
            matches[["text", "phrase"]].drop_duplicates().merge(phrases.items)
        )
        for text_index, item_id in (
            matched_items[["text", "item_id"]].drop_duplicates().to_numpy()
        ):
            item_ids[text_index].add(item_id)
        item_ids = pa.array(map(sorted, item_ids), shard["item_ids"].type)
        other_columns = shard.columns[: -len(_RESULT_COLUMNS)]
        yield pa.record_batch(
            [*other_columns, words.counts, spans, item_ids], shard.schema.names
        )
