"""Document scoring with n-gram models that are sharded across tasks.

Under an interpolated model, the log probability of a text is a sum of one weight per n-gram, with
zero weight for unseen n-grams: each weight is a correction to the next lower order and already
includes its own backoff cost (Heafield et al., "Language Model Rest Costs and Space-Efficient
Storage", 2012). N-grams are sharded by their last two tokens, so that all orders for one position
are co-located (Brants et al., "Large Language Models in Machine Translation", 2007). Scoring is
then one join of positions to shards and one sum per document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence

from weirhouse.llm.arrays import lengths_to_offsets, sum_by_run, hash_to_buckets
from weirhouse.llm.frames import Batches, document_key, staged
from weirhouse.llm.ngrams import BOUNDARY, NgramEncoder
from weirhouse.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ColumnArrays,
    ShardPartitioner,
    join_by_shard,
    rebatch_entries,
    iter_entries,
    summed,
    unpack_entries,
)
from weirhouse.llm.words import iter_text_blocks
from weirhouse.operators.constants import create_local_dataframe

# Weights are fixed-point integers, so that their sum does not depend on summation order.
UNITS_PER_NAT = 1 << 12

_LOAD_SAMPLE_FRACTION = 0.01


class ShardedModel(NamedTuple):
    """One or more models over the same n-grams.

    ``token_weights`` has a row per model and a column per token id. ``table`` holds routed shuffle
    blocks of the higher-order n-grams, each followed by its weight in every model. A shard is
    replicated once per ``positions_per_task`` lookups, which should be many times its n-gram count.
    """

    reader: NgramEncoder
    token_weights: np.ndarray
    shards: ShardPartitioner
    table: DataFrame
    positions_per_task: int = 1 << 22


def get_ngram_shards(
    encoder: NgramEncoder, shards: ShardPartitioner, ngrams: np.ndarray
) -> np.ndarray:
    return shards.of(ngrams & encoder.mask(2))


def compute_cross_entropies(
    documents: DataFrame, model: ShardedModel, names: Sequence[str]
) -> DataFrame:
    """Compute ``n_words`` and each model's mean loss in nats per ``document_key``.

    ``names`` gives the loss column names. The mean covers the words and the end-of-text token, so
    it is defined even for a text without words.
    """
    encoder = model.reader
    texts = documents.select(
        document_key().alias("key"), "text", encoder.fold().alias("fold")
    )
    slice_bounds = _compute_slice_bounds(texts, model)
    slice_partitioner = ShardPartitioner(int(slice_bounds[-1]))
    build_requests = partial(
        _build_lookup_requests, encoder, model.shards, slice_bounds, slice_partitioner
    )
    partial_sums = join_by_shard(
        slice_partitioner.route(texts.mapInArrow(build_requests, SHUFFLE_BLOCK_SCHEMA)),
        col("shard"),
        replicate_to_slices(model.table, slice_bounds),
        partial(_lookup_ngram_weights, encoder, model.token_weights, slice_partitioner),
        SHUFFLE_BLOCK_SCHEMA,
    )
    schema = ", ".join(
        ["document_key long, n_words long", *(f"{name} double" for name in names)]
    )
    return staged(
        slice_partitioner.reduce(partial_sums, partial(mean_losses, names), schema)
    )


def _compute_slice_bounds(texts: DataFrame, model: ShardedModel) -> np.ndarray:
    """Allocate slices (tasks) to each shard by load, since frequent bigrams cause skew.

    The load is estimated from a sample. It only affects load balancing, not the scores.
    """
    sample = texts.sample(_LOAD_SAMPLE_FRACTION, seed=0)
    count_load = partial(_count_shard_load, model.reader, model.shards)
    loads = sample.mapInArrow(count_load, "shard long, n long")
    slice_counts = np.ones(model.shards.count, np.int64)
    for shard, load in loads.groupBy("shard").sum("n").collect():
        slice_counts[shard] += (
            int(load / _LOAD_SAMPLE_FRACTION) // model.positions_per_task
        )
    return lengths_to_offsets(slice_counts)


def replicate_to_slices(table: DataFrame, slice_bounds: np.ndarray) -> DataFrame:
    """Replicate each shuffle block in ``table`` to every slice of its shard."""
    bounds = slice_bounds.tolist()
    ranges = [(shard, bounds[shard], end - 1) for shard, end in enumerate(bounds[1:])]
    slices = create_local_dataframe(
        table.sparkSession, ranges, "shard int, first int, last int"
    )
    slice_id = explode(sequence("first", "last")).alias("shard")
    return table.join(slices, "shard").select(slice_id, "parcel")


def _count_shard_load(
    encoder: NgramEncoder, shards: ShardPartitioner, batches: Batches
) -> Batches:
    for text_block in iter_text_blocks(batches):
        shard_ids = get_ngram_shards(encoder, shards, encoder.read(text_block)[1])
        yield pa.record_batch(
            list(np.unique(shard_ids, return_counts=True)), ["shard", "n"]
        )


def _build_lookup_requests(
    encoder: NgramEncoder,
    shards: ShardPartitioner,
    slice_bounds: np.ndarray,
    slice_partitioner: ShardPartitioner,
    batches: Batches,
) -> Batches:
    slice_counts = np.diff(slice_bounds)
    for text_block in iter_text_blocks(batches):
        row_indices, ngrams = encoder.read(text_block)
        keys = text_block["key"].to_numpy()[row_indices]
        shard_ids = get_ngram_shards(encoder, shards, ngrams)
        yield slice_partitioner.pack(
            slice_bounds[shard_ids] + hash_to_buckets(keys, slice_counts[shard_ids]),
            keys,
            ngrams,
        )


def _lookup_ngram_weights(
    encoder: NgramEncoder,
    token_weights: np.ndarray,
    slice_partitioner: ShardPartitioner,
    table: list[pa.RecordBatch],
    requests: Batches,
) -> Batches:
    """Compute per-document partial sums of end tokens, positions and losses for one shard."""
    ngram_index, *weights = unpack_entries(table, 1 + len(token_weights))
    ngram_index, weights = pd.Index(ngram_index), np.pad(weights, [(0, 0), (0, 1)])

    def iter_partial_sums() -> Iterator[ColumnArrays]:
        for keys, ngrams in iter_entries(requests):
            tokens = ngrams & encoder.mask(1)
            total = token_weights[:, tokens]
            for order in range(2, encoder.order + 1):
                indices = ngram_index.get_indexer(ngrams & encoder.mask(order))
                total += weights[:, indices] * (ngrams > encoder.mask(order - 1))
            is_end = (tokens % encoder.size == BOUNDARY).astype(np.int64)
            yield sum_by_run(keys, is_end, np.ones_like(keys), *-total)

    return (
        slice_partitioner.pack(slice_partitioner.of(entries[0]), *entries)
        for entries in rebatch_entries(iter_partial_sums())
    )


def mean_losses(names: Sequence[str], blocks: Batches) -> Batches:
    """Aggregate the partial sums of end tokens, positions and losses into one row per document."""
    # Each duplicate row contributes its sums again; the end-token count gives the number of copies.
    keys, end_counts, position_counts, *losses = summed(blocks, 3 + len(names))
    means = [loss / position_counts / UNITS_PER_NAT for loss in losses]
    n_words = position_counts // end_counts - 1
    yield pa.record_batch([keys, n_words, *means], ["document_key", "n_words", *names])
