"""Tests for word splitting, hashing and routing entries to shards."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from tests.making import to_multiset
from weirhouse.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShardPartitioner,
    summed,
    unpack_entries,
)
from weirhouse.llm.sieve import bloom_semi_join
from weirhouse.llm.words import SPLIT_WHITESPACE, split_words, iter_text_blocks

TEXTS = st.lists(st.none() | st.text("ab\x00é😀 \n\x0b\xa0", max_size=60))
NUMBERS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 2)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3))
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    words = split_words(pa.array(texts, pa.string()), SPLIT_WHITESPACE)
    expected = list(map(words_of, texts))
    assert words.counts.tolist() == list(map(len, expected))
    windows = [
        tuple(doc_words[n : n + width])
        for doc_words in expected
        for n in range(len(doc_words) - width + 1)
    ]
    hashes = words.rolling_hashes(words.windows(width)[1], width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_blocks_preserve_text_boundaries_and_order():
    texts = ["a" * 4, None, "b" * 30, "", "c" * 4, "d" * 4]
    blocks = [
        b["text"].to_pylist()
        for b in iter_text_blocks([pa.record_batch({"text": texts})], 10)
    ]
    assert blocks == [texts[:3], texts[3:]]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(NUMBERS, st.integers(-5, 5))))
def test_entries_round_trip_through_shuffle_blocks(entries):
    keys, values = np.array(entries, np.int64).reshape(-1, 2).T.copy()
    partitioner = ShardPartitioner(3)
    blocks = [partitioner.pack(partitioner.of(keys), keys, values)]
    assert Counter(zip(*unpack_entries(blocks, 2))) == Counter(entries)
    assert dict(zip(*summed(blocks, 2))) == {
        key: values[keys == key].sum() for key in keys
    }


def test_multi_stage_routing_sends_entries_to_correct_shard(spark):
    partitioner = ShardPartitioner(11, fan_out=3)
    blocks = [
        partitioner.pack(partitioner.of(keys), keys)
        for keys in np.arange(4000).reshape(8, -1)
    ]
    assert max(map(len, blocks)) <= 3
    blocks_df = spark.createDataFrame(
        pa.Table.from_batches(blocks), SHUFFLE_BLOCK_SCHEMA
    )
    routed = partitioner.route(blocks_df).toArrow()
    for shard in range(partitioner.count):
        (keys,) = unpack_entries(
            routed.filter(routed["shard"].to_numpy() == shard).to_batches(), 1
        )
        assert (
            sorted(keys)
            == np.flatnonzero(partitioner.of(np.arange(4000)) == shard).tolist()
        )


@pytest.mark.parametrize("most_bits", [1, 1 << 20], ids=["saturated", "roomy"])
def test_bloom_semi_join_keeps_only_matching_rows(spark, monkeypatch, most_bits):
    monkeypatch.setattr("weirhouse.llm.sieve._MOST_BITS", most_bits)
    keys_df = spark.range(-70, 7000, 7).selectExpr("int(id) AS id")
    assert to_multiset(bloom_semi_join(spark.range(5000), keys_df)) == to_multiset(
        [(n,) for n in range(0, 5000, 7)]
    )
