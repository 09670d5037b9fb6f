"""Tests for per-block key lookups and bounded-memory aggregation of pair counts."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.making import to_multiset, make_df, get_shuffle_write_bytes
from weirhouse.llm.cross_entropy import _merge_counts
from weirhouse.llm.lookups import build_sharded_table, staged_blocks
from weirhouse.llm.parcels import ShardPartitioner, unpack_entries


def test_lookup_returns_values_per_block_with_multi_stage_routing(spark):
    values = {key: key % 7 - 3 for key in [-(2**63), *range(-300, 300, 3)]}
    keys_per_block = [[0, *range(n, 400, 11)] for n in range(-400, 0, 4)] + [
        [],
        [2**63 - 1, -(2**63)],
    ]
    table = build_sharded_table(
        make_df(spark, "key long, value long", list(values.items())),
        ShardPartitioner(3, 2),
    )

    def build_result_batch(row, positions, matched_values):
        names = np.repeat(row["name"].to_numpy(), len(positions))
        return pa.record_batch(
            [names, positions, matched_values], ["name", "place", "value"]
        )

    with staged_blocks(
        make_df(spark, "name long, keys array<long>", list(enumerate(keys_per_block)))
    ) as blocks:
        lookup_results = table.answers(
            blocks, lambda row: row["keys"].flatten().to_numpy()
        )
        actual = to_multiset(
            table.apply(
                blocks,
                lookup_results,
                build_result_batch,
                "name long, place long, value long",
            )
        )
    key_positions = (
        (name, *entry)
        for name, keys in enumerate(keys_per_block)
        for entry in enumerate(keys)
    )
    assert actual == to_multiset(
        [(name, pos, values[key]) for name, pos, key in key_positions if key in values]
    )


@pytest.mark.parametrize(
    "count, tasks, stay", [(3, "8", True), (2, "8", False), (3, "5", False)]
)
def test_blocks_copartitioned_with_table_are_not_shuffled(
    spark, settings, count, tasks, stay
):
    # The synthetic payloads are random bytes, so shuffle compression cannot shrink them.
    rows = [(n % 30, np.random.default_rng(n).bytes(50_000)) for n in range(40)]
    lookup_df = make_df(spark, "key long, value long", [(n, -n) for n in range(20)])
    tables_before = spark.catalog.listTables()

    def sum_matches(row, _, matched_values):
        return pa.record_batch(
            [row["key"], [int(matched_values.sum())]], ["key", "value"]
        )

    with staged_blocks(
        make_df(spark, "key long, payload binary", rows), ShardPartitioner(3)
    ) as blocks:
        settings("spark.sql.shuffle.partitions", tasks)
        table = build_sharded_table(lookup_df, ShardPartitioner(count))
        bytes_before = get_shuffle_write_bytes(spark)
        lookup_results = table.answers(blocks, lambda row: row["key"].to_numpy())
        actual = to_multiset(
            table.apply(blocks, lookup_results, sum_matches, "key long, value long")
        )
    assert actual == to_multiset([(key, -key if key < 20 else 0) for key, _ in rows])
    assert (get_shuffle_write_bytes(spark) - bytes_before < 40 * 50_000 / 10) == stay
    assert spark.catalog.listTables() == tables_before


def test_merge_counts_aggregates_full_shard_in_bounded_memory():
    partitioner = ShardPartitioner(1)
    pairs = np.arange(1 << 21) // 64 << 32 | np.arange(1 << 21) % 64
    ones = np.ones(1 << 17, np.int64)
    blocks = [
        partitioner.keep(0, chunk, ones, 2 * ones) for chunk in np.split(pairs, 16)
    ] * 2
    tracemalloc.start()
    try:
        merged_blocks = list(_merge_counts(partitioner, 0, iter(blocks)))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    merged_pairs, target, background = unpack_entries(merged_blocks, 3)
    assert (
        np.array_equal(np.sort(merged_pairs), pairs)
        and (target == 2).all()
        and (background == 4).all()
    )
    assert peak_bytes < 220 << 20
    assert max(len(unpack_entries([block], 3)[0]) for block in merged_blocks) <= 1 << 20
