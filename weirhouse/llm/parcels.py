"""Efficient shuffling of one small entry per word of a corpus.

Stored as its own Spark row, an entry of two or three integers would cost several times the word it
describes. Instead, each task packs its entries for one *shard* of the keys into a compressed row,
a *shuffle block* (the ``parcel`` column), and Spark groups the blocks by shard. Callers choose the
number of shards from their input size, so that a shard's distinct keys always fit in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from weirhouse.llm.arrays import run_offsets, hash_to_buckets, sum_by_key
from weirhouse.llm.frames import Batches, map_groups, unnest_batches

SHUFFLE_BLOCK_SCHEMA = "shard int, parcel array<binary>"

# Equal-length columns of 64-bit integers.
ColumnArrays = list[np.ndarray]

_ENTRIES_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class ShardPartitioner:
    """Hash-partitions keys into ``count`` shards.

    Each batch is split at most ``fan_out`` ways; otherwise its shuffle blocks would shrink to
    single entries as the corpus grows. With more shards than that, blocks are first routed to a
    range of shards, where they are merged and split again. One shuffle handles up to 512 shards,
    and three handle over a hundred million.
    """

    count: int
    fan_out: int = 512

    def of(self, keys: np.ndarray) -> np.ndarray:
        return hash_to_buckets(keys, self.count)

    def pack(self, shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack ``columns`` into ``SHUFFLE_BLOCK_SCHEMA`` rows for the first routing stage."""
        return self._pack(self._strides()[0], shards, *columns)

    def keep(self, shard: int, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack entries that all belong to ``shard`` into one block that needs no routing."""
        return self._pack(1, np.full(len(columns[0]), shard), *columns)

    def route(self, blocks: DataFrame) -> DataFrame:
        """Repartition packed ``blocks`` until each contains only entries of its own shard."""
        for stride in self._strides()[1:]:
            blocks = map_groups(
                blocks, "shard", partial(self._repack, stride), SHUFFLE_BLOCK_SCHEMA
            )
        return blocks

    def deliver(self, df: DataFrame, *columns: str) -> DataFrame:
        """Pack each row's integer ``columns`` into shuffle blocks routed to its ``shard``."""

        def pack_batches(batches: Batches) -> Batches:
            chunks = (
                [column.to_numpy() for column in batch.columns] for batch in batches
            )
            return (self.pack(*entries) for entries in rebatch_entries(chunks))

        return self.route(
            df.select("shard", *columns).mapInArrow(pack_batches, SHUFFLE_BLOCK_SCHEMA)
        )

    def reduce(
        self, blocks: DataFrame, func: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        """Route ``blocks`` and apply ``func`` to the blocks of each shard."""
        return map_groups(
            self.route(blocks), "shard", lambda _, batches: func(batches), schema
        )

    def _strides(self) -> list[int]:
        """Return the number of shards that one block covers at each routing stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.count:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _repack(self, stride: int, _: int, blocks: Batches) -> Batches:
        return (
            self._pack(stride, *entries)
            for entries in rebatch_entries(_decode_shuffle_blocks(blocks, 0))
        )

    def _pack(
        self, stride: int, shards: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        buckets = (shards // stride % self.fan_out).astype(np.uint16)
        order = np.argsort(buckets, kind="stable")
        columns = [column[order] for column in (shards, *columns)]
        compressor = zstandard.ZstdCompressor(level=1)
        target_shards, blocks = [], []
        for start, end in pairwise(run_offsets(buckets[order])):
            block = [
                _compress_column(column[start:end], compressor) for column in columns
            ]
            first_shard = int(columns[0][start]) // stride * stride
            target_shards.append(
                first_shard
                + zlib.crc32(block[0]) % min(stride, self.count - first_shard)
            )
            blocks.append(block)
        arrays = pa.array(target_shards, pa.int32()), pa.array(
            blocks, pa.list_(pa.binary())
        )
        return pa.record_batch(list(arrays), ["shard", "parcel"])


def iter_entries(blocks: Iterable[pa.RecordBatch]) -> Iterator[ColumnArrays]:
    """Iterate over the entries of ``blocks`` in chunks of bounded size."""
    return rebatch_entries(_decode_shuffle_blocks(blocks, 1))


def unpack_entries(blocks: Iterable[pa.RecordBatch], num_columns: int) -> ColumnArrays:
    """Decode all entries of ``blocks`` into ``num_columns`` arrays."""
    return _concat_entries(
        [[np.empty(0, np.int64)] * num_columns, *_decode_shuffle_blocks(blocks, 1)]
    )


def summed(blocks: Iterable[pa.RecordBatch], num_columns: int) -> ColumnArrays:
    """Sum entries grouped by their first column, using memory proportional to the distinct keys."""
    buffered = [unpack_entries([], num_columns)]
    for entries in iter_entries(blocks):
        buffered.append(entries)
        if sum(len(chunk[0]) for chunk in buffered[1:]) > len(buffered[0][0]):
            buffered = [sum_by_key(*_concat_entries(buffered))]
    return sum_by_key(*_concat_entries(buffered))


def rebatch_entries(chunks: Iterable[ColumnArrays]) -> Iterator[ColumnArrays]:
    """Merge small chunks of entries to amortize the overhead of each NumPy call."""
    buffered, count = [], 0
    for entries in chunks:
        buffered.append(entries)
        count += len(entries[0])
        if count >= _ENTRIES_PER_CHUNK:
            yield _concat_entries(buffered)
            buffered, count = [], 0
    if buffered:
        yield _concat_entries(buffered)


def join_by_shard(
    df: DataFrame,
    shard: Column,
    table: DataFrame,
    func: Callable[[list[pa.RecordBatch], Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Call ``func(blocks, batches)`` for each ``shard`` of ``df``.

    The shard's routed blocks from ``table`` are buffered in memory (the build side), while its rows
    from ``df`` are streamed (the probe side).
    """

    def join_shard(_: int, batches: Batches) -> Batches:
        blocks = []
        for batch in batches:
            block_count = batch["row"].null_count
            blocks.append(batch.slice(0, block_count))
            if block_count < len(batch):
                yield from func(
                    blocks, unnest_batches(chain([batch.slice(block_count)], batches))
                )

    nested = df.select(shard.cast("int").alias("shard"), struct("*").alias("row"))
    combined = table.unionByName(nested, allowMissingColumns=True)
    return map_groups(combined, "shard", join_shard, schema, [col("parcel").isNull()])


def _concat_entries(chunks: Iterable[ColumnArrays]) -> ColumnArrays:
    return [np.concatenate(column) for column in zip(*chunks, strict=True)]


def _decode_shuffle_blocks(
    blocks: Iterable[pa.RecordBatch], first_column: int
) -> Iterator[ColumnArrays]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in blocks:
        for block in batch["parcel"]:
            yield [
                _decompress_column(data, decompressor)
                for data in block.as_py()[first_column:]
            ]


def _compress_column(column: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Run-length encode and compress a column, with a two-byte header of value and length widths."""
    offsets = run_offsets(column)
    values = _split_byte_planes(column[offsets[:-1]])
    lengths = _split_byte_planes(np.diff(offsets) - 1)
    return bytes([len(values), len(lengths)]) + compressor.compress(
        b"".join(values + lengths)
    )


def _decompress_column(
    data: bytes, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    planes = np.frombuffer(decompressor.decompress(data[2:]), np.uint8).reshape(
        sum(data[:2]), -1
    )
    values = _numbers(planes[: data[0]])
    lengths = planes[data[0] :]
    return np.repeat(values, _numbers(lengths) + 1) if lengths.any() else values


def _split_byte_planes(values: np.ndarray) -> list[np.ndarray]:
    """Split integers into byte planes, least significant first, for much better compression."""
    values = values.astype("<u8")
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return [values.view(np.uint8)[byte_index::8].copy() for byte_index in range(width)]


def _numbers(planes: np.ndarray) -> np.ndarray:
    values = np.zeros(planes.shape[1], "<i8")
    for byte_index, plane in enumerate(planes):
        values.view(np.uint8)[byte_index::8] = plane
    return values
