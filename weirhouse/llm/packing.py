"""Pack document chunks into training sequences using bounded-space best-fit bin packing.

Chunks are never truncated (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
Each goes into the open sequence with the tightest fit, and when too many are open the fullest is
closed (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First", 2001).
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from weirhouse.llm.frames import (
    Batches,
    map_groups,
    staged,
    unnest_batches,
    extend_schema,
)


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit ``n`` of a bitset is set if a bin has ``n`` free."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._free_spaces = 0
        self._by_free_space: dict[int, list[int]] = defaultdict(list)
        self._numbers = count()
        self.open_count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin and return the bin id and the item's offset."""
        if candidate_bits := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = next(self._numbers)
        if free_space > length:
            self._put(bin_id, free_space - length)
        if self.open_count > self._limit:
            self._take(_lowest_set_bit(self._free_spaces))
        return bin_id, self._capacity - free_space

    def _put(self, bin_id: int, free_space: int) -> None:
        self._by_free_space[free_space].append(bin_id)
        self._free_spaces |= 1 << free_space
        self.open_count += 1

    def _take(self, free_space: int) -> int:
        if len(self._by_free_space[free_space]) == 1:
            self._free_spaces ^= 1 << free_space
        self.open_count -= 1
        return self._by_free_space[free_space].pop()


def pack(
    chunks: DataFrame,
    capacity: int = 2048,
    open_bins: int = 1 << 14,
    lane_size: int = 1 << 15,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows of ``(doc_id, piece, length)``.

    Chunks are hash-partitioned into lanes of about ``lane_size`` rows. Each lane is streamed into
    its own bins, longest chunk first, and the result does not depend on input partitioning. Null
    and duplicate ids are packed normally, extra columns are preserved, and existing ``sequence_id``
    and ``offset`` columns are replaced. Raises ``ValueError`` if a ``length`` is null or outside
    1 to ``capacity``.
    """
    chunks = staged(chunks.drop("sequence_id", "offset"))
    is_invalid = ~coalesce(col("length").between(1, capacity), lit(False))
    total, n_invalid = chunks.agg(F.count("*"), count_if(is_invalid)).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length between 1 and {capacity}.")
    n_lanes = max(1, math.ceil(total / lane_size))
    lane = pmod(xxhash64("doc_id", "piece", "length"), lit(n_lanes))
    return map_groups(
        chunks.select(lane.alias("lane"), struct("*").alias("row")),
        "lane",
        partial(_pack_partition, capacity, open_bins, n_lanes),
        extend_schema(chunks, "sequence_id long, offset long"),
        [desc("row.length"), col("row.doc_id"), col("row.piece")],
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into training sequences with ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _pack_partition(
    capacity: int, open_bins: int, n_lanes: int, lane: int, batches: Batches
) -> Batches:
    bins = OpenBins(capacity, open_bins)
    for chunks in unnest_batches(batches):
        bin_ids, offsets = np.array(
            list(map(bins.place, chunks["length"].to_pylist()))
        ).T
        chunks = chunks.append_column("sequence_id", pa.array(bin_ids * n_lanes + lane))
        yield chunks.append_column("offset", pa.array(offsets))
