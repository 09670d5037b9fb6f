"""Tests comparing the generic operators with brute-force results on multi-partition input."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    expr,
    lag,
    lead,
    lit,
    spark_partition_id,
)

from tests.making import MONDAY, to_multiset, make_df
from weirhouse.operators.comovement import compare_columns
from weirhouse.operators.components import connected_components
from weirhouse.operators.frequent import frequent_items
from weirhouse.operators.joins import lookup_join, salted_lookup_join, tiled_join
from weirhouse.operators.near_matches import find_one_edit_pairs
from weirhouse.operators.ranking import rank_descending
from weirhouse.operators.sequences import (
    KeyedSequences,
    lead_scan,
    max_before,
    lag_scan,
    sum_before,
)
from weirhouse.operators.sessions import build_event_spans, merge_spans

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def chance():
    return random.Random(7)


def largest_task_share(df):
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("slicing", ["blocks", "ranges"])
def test_sliced_scans_match_window_functions(spark, chance, slicing):
    positions = chance.sample(range(-500, 500), 400)
    rows = [
        (chance.choice("aaaaaabcde"), position, chance.randrange(4))
        for position in positions
    ]
    df = make_df(spark, "key string, place bigint, value int", rows)
    sequences = (
        KeyedSequences.by_blocks(df, ["key"], "place", block_bits=3)
        if slicing == "blocks"
        else KeyedSequences.by_ranges(df, "key", ["place"], block_bits=3)
    )
    value = col("value")
    window = Window.partitionBy("key").orderBy("place")
    has_changed = ~equal_null("value", "before")

    scanned = sequences.scan(before=lag_scan(value)).where(has_changed)
    scanned = scanned.scan(after=lead_scan(value), total=sum_before(value))
    expected_df = df.withColumn("before", lag(value).over(window)).where(has_changed)
    expected_df = expected_df.withColumns(
        {"after": lead(value).over(window), "total": F.sum(value).over(window) - value}
    )
    assert to_multiset(scanned.rows, *expected_df.columns) == to_multiset(expected_df)


def test_hot_key_with_identical_timestamps_is_split_into_bounded_slices(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "0 AS t", "id"
    )
    sliced_df = KeyedSequences.by_ranges(df, "key", ["t", "id"], block_bits=5).sliced
    assert max(to_multiset(sliced_df.drop("t", "id")).values()) <= 2**5


def test_max_before_skips_rows_at_the_same_position(spark, chance):
    rows = [(chance.randrange(60), chance.randrange(1000)) for _ in range(200)]
    df = make_df(spark, "place bigint, value int", rows).withColumn("key", lit("k"))
    scanned = KeyedSequences.by_blocks(df, ["key"], "place", 2).scan(
        top=max_before(col("value"))
    )
    expected = [(p, max((v for q, v in rows if q < p), default=None)) for p, _ in rows]
    assert to_multiset(scanned.rows, "place", "top") == to_multiset(expected)


def test_rank_is_one_plus_count_of_higher_scores(spark, chance):
    scores = [
        chance.randrange(-5, 5) * 50_000 + chance.randrange(3) for _ in range(300)
    ]
    ranked_df = rank_descending(
        make_df(spark, "score bigint", [(s,) for s in scores]), "score", "rank"
    )
    assert to_multiset(ranked_df) == to_multiset(
        [(s, 1 + sum(other > s for other in scores)) for s in scores]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END AS key"
    )
    df = spark.range(0, 4000, numPartitions=16).selectExpr(key_expr)
    lookup_df = make_df(
        spark, "key bigint, name string", [(2, "hot"), (None, "null"), (3, "cold")]
    )
    assert to_multiset(salted_lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        lookup_join(df, lookup_df, ["key"], how)
    )


@pytest.mark.parametrize("rows", [0, 120_000])
def test_frequent_items_survive_merging_many_sketches(spark, rows):
    item_expr = expr("CASE WHEN id < 3000 THEN -1 WHEN id % 50 = 0 THEN -2 ELSE id END")
    actual = frequent_items(
        spark.range(0, rows, numPartitions=600), [], item_expr, 0.01
    ).collect()
    expected = {-1: 3000, -2: 2340} if rows else {}
    assert {item: count for item, count, _ in actual} == pytest.approx(
        expected, abs=rows * 0.002
    )


def test_salting_distributes_duplicate_rows_across_tasks(spark, settings):
    settings("spark.sql.shuffle.partitions", "32")
    skewed_df = spark.range(0, 9000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(9000).selectExpr("id AS key")
    assert (
        largest_task_share(lookup_join(skewed_df, lookup_df, ["key"], "inner")) > 0.33
    )
    assert (
        largest_task_share(salted_lookup_join(skewed_df, lookup_df, ["key"], "inner"))
        < 0.1
    )


def test_tiled_join_distributes_many_to_many_hot_key_across_tasks(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "true")
    settings("spark.sql.shuffle.partitions", "32")
    left_df = spark.range(300).selectExpr("if(id < 150, 0, id) AS key", "id AS a")
    right_df = left_df.toDF("key", "b").where("b % 7 > 0")
    joined_df = tiled_join(left_df, right_df, ["key"], by="a")
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    assert largest_task_share(joined_df) < 0.25


def test_connected_components_of_long_chains_stars_and_cycles(spark, chance):
    nodes = [f"n{node_id}" for node_id in chance.sample(range(10_000), 1500)]
    chain = nodes[:700]
    star = nodes[700:1400]
    cycle = nodes[1400:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(cycle + cycle[:1]),
    ]
    chance.shuffle(edges)
    components_df = connected_components(
        make_df(spark, "a string, b string", edges + edges[:50])
    )
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert to_multiset(components_df) == to_multiset(expected)
    # A size estimate that grew with each iteration would stall the planner on longer chains.
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**9
    )


def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_finds_all_one_edit_pairs_without_crossing_groups(spark):
    words = [
        "".join(chars) for n in range(4) for chars in product("aé\U0001f600", repeat=n)
    ]
    words_df = make_df(
        spark, "day int, word string", [(1, word) for word in words] + [(2, "aa")]
    )
    actual = (
        find_one_edit_pairs(words_df, ["day"], "word")
        .select("text_a", "text_b")
        .collect()
    )
    expected = [pair for pair in combinations(words, 2) if edit_distance(*pair) == 1]
    assert Counter(map(frozenset, actual)) == Counter(map(frozenset, expected))


def test_long_repeated_character_strings_are_compared_in_full(spark):
    words_df = make_df(
        spark, "word string", [("x" * length,) for length in (3000, 3001, 3003)]
    )
    assert find_one_edit_pairs(words_df, [], "word").collect() == [
        ("x" * 3000, "x" * 3001)
    ]


def test_sessionization_is_independent_of_batching(spark, chance):
    gap = timedelta(minutes=30)
    timestamps = [
        MONDAY + timedelta(minutes=10 * chance.randrange(400)) for _ in range(150)
    ]
    sessions = []
    for ts in sorted(timestamps):
        if not sessions or ts - sessions[-1][-1] > gap:
            sessions.append([])
        sessions[-1].append(ts)

    def build_spans(batch):
        events_df = make_df(
            spark, "key string, at timestamp", [("k", ts) for ts in batch]
        )
        return build_event_spans(events_df, ["key"], "at", gap)

    initial_sessions_df = merge_spans(build_spans(timestamps[:70]), ["key"], gap)
    actual = (
        merge_spans(
            initial_sessions_df.union(build_spans(timestamps[70:])), ["key"], gap
        )
        .toArrow()
        .to_pylist()
    )
    expected = [("k", session[0], session[-1], len(session)) for session in sessions]
    assert to_multiset([row.values() for row in actual]) == to_multiset(expected)


@pytest.mark.parametrize("base", [0, 2**31 - 10])
def test_correlations_are_exact_for_small_and_large_values(spark, chance, base):
    values = [
        [chance.choice([None, *range(base, base + 9)]) for _ in "ab"]
        for _ in range(300)
    ]
    df = make_df(
        spark, "a int, b int, same int", [(*pair, base) for pair in values]
    ).repartition(5)
    pair_stats = {
        (row.column_a, row.column_b): row for row in compare_columns(df).collect()
    }
    non_null_pairs = np.array([pair for pair in values if None not in pair]) - base
    assert pair_stats["a", "b"].both == len(non_null_pairs)
    assert pair_stats["a", "b"].either == len(values) - values.count([None, None])
    assert pair_stats["a", "b"].correlation == pytest.approx(
        np.corrcoef(non_null_pairs.T)[0, 1]
    )
    assert pair_stats["a", "same"].correlation is None
