"""Tests for weighted shard assignment and minimal data movement on topology changes."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    make_documents,
)
from tests.making import to_multiset
from weirhouse.llm.sharding import (
    assign_shards,
    build_uniform_topology,
    add_shard,
    shard_for_key,
)

ROW_COUNT = 40_000
UNEVEN_TOPOLOGY = {
    "north": {"a": {0: 1, 1: 3}, "b": {2: 2, 3: 0}},
    "south": {"c": {4: 1}},
    "west": {"d": {5: 3}},
}


def get_move_fractions(spark, old_topology, new_topology):
    shard_cols = [
        shard_for_key(col("id"), topology) for topology in (old_topology, new_topology)
    ]
    shard_pairs = (
        spark.range(ROW_COUNT)
        .select(*shard_cols)
        .toDF("before", "after")
        .groupBy("before", "after")
    )
    return {
        (old, new): count / ROW_COUNT
        for old, new, count in shard_pairs.count().collect()
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    fractions = {
        old: fraction
        for (old, _), fraction in get_move_fractions(
            spark, UNEVEN_TOPOLOGY, UNEVEN_TOPOLOGY
        ).items()
    }
    assert fractions == pytest.approx(
        {0: 0.1, 1: 0.3, 2: 0.2, 4: 0.1, 5: 0.3}, abs=0.01
    )


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    topology = build_uniform_topology(8)
    for added_shard in (8, 9):
        fractions = get_move_fractions(spark, topology, add_shard(topology))
        moved = {
            (old, new): fraction
            for (old, new), fraction in fractions.items()
            if old != new
        }
        assert {new for _, new in moved} == {added_shard}
        assert sum(moved.values()) == pytest.approx(1 / (added_shard + 1), abs=0.01)
        topology = add_shard(topology)


def test_increasing_weight_moves_no_rows_between_unchanged_subtrees(spark):
    reweighted_topology = {
        **UNEVEN_TOPOLOGY,
        "north": {**UNEVEN_TOPOLOGY["north"], "b": {2: 6}},
    }
    for old, new in get_move_fractions(spark, UNEVEN_TOPOLOGY, reweighted_topology):
        assert old == new or new == 2 or (old in (4, 5) and new in (0, 1))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_slots_are_contiguous_and_independent_of_partitioning_and_key_skew(spark):
    skewed_df = spark.range(3000).select(
        when(col("id") % 3 > 0, col("id")).alias("doc_id")
    )
    assignments = to_multiset(assign_shards(skewed_df, build_uniform_topology(3)))
    assert assignments == to_multiset(
        assign_shards(skewed_df.repartition(5), build_uniform_topology(3))
    )
    for shard, size in Counter(shard for _, shard, _ in assignments.elements()).items():
        slots = [
            slot for _, row_shard, slot in assignments.elements() if row_shard == shard
        ]
        assert sorted(slots) == list(range(size))


def test_assigns_shards_to_all_edge_case_rows(spark):
    sharded_df = assign_shards(
        add_conflicting_columns(make_documents(spark, EDGE_CASE_DOCUMENTS), "slot"),
        build_uniform_topology(8),
    )
    assert to_multiset(sharded_df, "doc_id", "text", "lang") == to_multiset(
        EDGE_CASE_DOCUMENTS
    )
    assert len(to_multiset(sharded_df, "doc_id", "shard")) == len(
        {row[0] for row in EDGE_CASE_DOCUMENTS}
    )
    assert_extra_columns_preserved(sharded_df, "shard")


@pytest.mark.parametrize(
    "racks", [{}, {"a": {0: 0}}, {"a": {0: 1, 1: -1}}, {"a": {0: 1}, "b": {0: 1}}]
)
def test_rejects_invalid_topology(spark, racks):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), {"region": racks})
