"""Join rows that each hold a block of keys to a sharded table that need not fit in one task.

A block requests each key once and receives at most one response for it. This avoids hot keys and
keeps the shuffle size per block independent of the shard count. Blocks already bucketed for the
table's shards are not shuffled; the responses are shuffled to them instead.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from weirhouse.llm.frames import (
    Batches,
    staged,
    staged_for_now,
    staged_in_buckets,
    get_shuffle_partitions,
    unnest_batches,
)
from weirhouse.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShardPartitioner,
    join_by_shard,
    rebatch_entries,
    iter_entries,
    unpack_entries,
)

# Responses are joined to blocks by bucket. This many keeps blocks per bucket, and memory use, low.
_BUCKETS_PER_SHARD = 32


class ShardedTable(NamedTuple):
    """Lookup table of unique integer keys with ``width`` values each, in routed shuffle blocks."""

    parcels: DataFrame
    shards: ShardPartitioner
    width: int

    def answers(
        self, blocks: DataFrame, get_keys: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        """Look up ``get_keys(row)`` in the table for each row from ``staged_blocks``."""
        requests = self.shards.route(
            blocks.mapInArrow(
                partial(_build_requests, self.shards, get_keys), SHUFFLE_BLOCK_SCHEMA
            )
        )
        buckets = _get_buckets(self.shards)
        serve_fn = partial(_serve_requests, buckets, self.width)
        return buckets.route(
            join_by_shard(
                requests, col("shard"), self.parcels, serve_fn, SHUFFLE_BLOCK_SCHEMA
            )
        )

    def apply(
        self,
        blocks: DataFrame,
        responses: DataFrame,
        func: Callable[..., pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Call ``func(row, positions, *values)`` per block, with the positions of matched keys."""
        blocks, bucket_col = _with_bucket(blocks, self.shards)
        shuffled = responses.withColumnRenamed("shard", bucket_col).repartition(
            get_shuffle_partitions(blocks), bucket_col
        )
        nested = blocks.select(bucket_col, struct("*").alias("row"))
        width = self.width

        def process_bucket(batches: Batches) -> Batches:
            return _apply_responses(func, width, batches)

        combined = shuffled.unionByName(nested, allowMissingColumns=True)
        return combined.groupBy(bucket_col).applyInArrow(process_bucket, schema)


def build_sharded_table(rows: DataFrame, shards: ShardPartitioner) -> ShardedTable:
    """Build a sharded lookup table from integer ``rows``, keyed by the first column."""
    shuffle_blocks = shards.route(
        rows.mapInArrow(partial(_partition_by_key, shards), SHUFFLE_BLOCK_SCHEMA)
    )
    return ShardedTable(shuffle_blocks, shards, len(rows.columns) - 1)


def staged_blocks(
    rows: DataFrame, shards: ShardPartitioner | None = None, *, lasting: bool = False
) -> AbstractContextManager[DataFrame]:
    """Add a ``block`` id to each row and stage the result, temporarily unless ``lasting`` is set.

    With ``shards``, blocks are bucketed so they join a table with that sharding without a shuffle.
    """
    blocks = rows.withColumn("block", xxhash64(monotonically_increasing_id()))
    stage_fn = staged
    if shards:
        blocks, bucket_col = _with_bucket(blocks, shards)
        stage_fn = partial(staged_in_buckets, by=bucket_col)
    return (
        nullcontext(stage_fn(blocks)) if lasting else staged_for_now(blocks, stage_fn)
    )


def _get_buckets(shards: ShardPartitioner) -> ShardPartitioner:
    return ShardPartitioner(
        shards.count * _BUCKETS_PER_SHARD, shards.fan_out * _BUCKETS_PER_SHARD
    )


def _with_bucket(blocks: DataFrame, shards: ShardPartitioner) -> tuple[DataFrame, str]:
    """Add the bucket column for ``shards`` if missing, and return ``blocks`` and the column name."""
    n_buckets = _get_buckets(shards).count
    bucket_col = f"home_of_{n_buckets}"
    if bucket_col not in blocks.columns:
        blocks = blocks.withColumn(
            bucket_col, pmod("block", lit(n_buckets)).cast("int")
        )
    return blocks, bucket_col


def _iter_rows(batches: Batches) -> Batches:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _partition_by_key(shards: ShardPartitioner, batches: Batches) -> Batches:
    chunks = ([column.to_numpy() for column in batch.columns] for batch in batches)
    return (
        shards.pack(shards.of(entries[0]), *entries)
        for entries in rebatch_entries(chunks)
    )


def _build_requests(
    shards: ShardPartitioner,
    get_keys: Callable[[pa.RecordBatch], np.ndarray],
    batches: Batches,
) -> Batches:
    for row in _iter_rows(batches):
        keys = get_keys(row)
        block_ids = np.full(len(keys), row["block"][0].as_py())
        yield shards.pack(shards.of(keys), block_ids, np.arange(len(keys)), keys)


def _serve_requests(
    buckets: ShardPartitioner,
    width: int,
    table: list[pa.RecordBatch],
    requests: Batches,
) -> Batches:
    table_keys, *values = unpack_entries(table, 1 + width)
    table_order = np.argsort(table_keys, kind="stable")
    table_keys = table_keys[table_order]
    for block_ids, positions, keys in iter_entries(requests):
        # Searching in key order reads the shard sequentially and needs no separate index.
        key_order = np.argsort(keys, kind="stable")
        indices = np.empty_like(key_order)
        indices[key_order] = np.searchsorted(table_keys, keys[key_order])
        hits = np.flatnonzero(indices < len(table_keys))
        hits = hits[table_keys[indices[hits]] == keys[hits]]
        block_ids, matched_rows = block_ids[hits], table_order[indices[hits]]
        matched_values = (column[matched_rows] for column in values)
        yield buckets.pack(
            block_ids % buckets.count, block_ids, positions[hits], *matched_values
        )


def _apply_responses(
    func: Callable[..., pa.RecordBatch], width: int, batches: Batches
) -> Batches:
    rows = list(_iter_rows(batches))
    block_ids, *response_cols = unpack_entries(
        (row for row in rows if row["row"].null_count), 2 + width
    )
    for row in unnest_batches(row for row in rows if row["parcel"].null_count):
        in_block = block_ids == row["block"][0].as_py()
        yield func(row, *(column[in_block] for column in response_cols))
