"""Bloom filter semi joins that select documents by key without shuffling the whole corpus."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from weirhouse.llm.frames import Batches, staged, unnest_batches

_BITS_PER_KEY = 32
_MOST_BITS = 1 << 28


def bloom_semi_join(
    df: DataFrame, keys: DataFrame, *, keys_first: bool = True
) -> DataFrame:
    """Semi join ``df`` with ``keys`` on all columns of ``keys``.

    A broadcast Bloom filter of at most 32 MB drops most non-matching rows before the exact join.
    Its false-positive rate rises beyond roughly ten million keys.

    With ``keys_first``, a pass over the key columns finds the false positives, and a second filter
    lets most other rows skip the join. Disable it if the result is shuffled anyway.
    """
    keys, bit_index, bitset = _hash_keys_to_bits(df, keys)
    broadcast_bitset = df.sparkSession.sparkContext.broadcast(bitset)

    def prefilter(input_df: DataFrame) -> DataFrame:
        nested = input_df.select(struct("*").alias("row"), bit_index)
        return nested.mapInArrow(
            partial(_filter_by_bitset, broadcast_bitset), input_df.schema
        )

    if not keys_first:
        return prefilter(df).join(keys, keys.columns, "semi")
    false_positives = prefilter(df.select(keys.columns)).join(
        keys, keys.columns, "anti"
    )
    _, needs_exact_check = _build_bloom_predicate(df, false_positives)
    verified = prefilter(df.where(needs_exact_check)).join(keys, keys.columns, "semi")
    return verified.unionByName(prefilter(df.where(~needs_exact_check)))


def native_bloom_semi_join(df: DataFrame, keys: DataFrame, digest: Column) -> DataFrame:
    """Semi join like ``bloom_semi_join``, then drop the key columns and deduplicate by ``digest``.

    ``digest`` must uniquely identify the values of the non-key columns. Only keys and digests are
    used to find the rows that need an exact check: false positives and duplicates. A second Bloom
    filter selects those rows, and only they are shuffled, once, by digest. No Python worker is
    needed, and each task holds both filters.
    """
    keys, may_match = _build_bloom_predicate(df, keys)
    key_columns = keys.columns
    candidates = df.where(may_match).withColumn("_digest", digest)
    # Materialize the digests first, or Spark joins the full rows and computes them afterwards.
    digests = staged(candidates.select(*key_columns, "_digest"))
    # A 64-bit hash is enough to find duplicates: a collision only adds rows to the exact check.
    hashes = digests.select(*key_columns, xxhash64("_digest").alias("_hash"))
    duplicate_hashes = staged(hashes.groupBy("_hash").count().where("count > 1"))
    duplicates = hashes.join(duplicate_hashes, "_hash", "semi")
    false_positives = digests.select(key_columns).join(keys, key_columns, "anti")
    _, needs_exact_check = _build_bloom_predicate(
        df, false_positives.union(duplicates.select(key_columns))
    )

    matched_digests = (
        digests.where(needs_exact_check)
        .join(keys, key_columns, "semi")
        .select("_digest")
        .distinct()
    )
    deduplicated = (
        candidates.where(needs_exact_check)
        .drop(*key_columns)
        .dropDuplicates(["_digest"])
    )
    verified = deduplicated.join(matched_digests, "_digest", "semi").drop("_digest")
    return verified.unionByName(
        candidates.where(~needs_exact_check).drop(*key_columns, "_digest")
    )


def _build_bloom_predicate(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return ``keys`` cast to the column types of ``df``, and a Bloom filter predicate for them."""
    keys, bit_index, bitset = _hash_keys_to_bits(df, keys)
    words = staged(
        df.sparkSession.createDataFrame(pa.table({"words": [bitset]}))
    ).scalar()
    word = get(words, shiftright(bit_index, 6).cast("int"))
    return keys, getbit(word, (bit_index % 64).cast("int")) == 1


def _hash_keys_to_bits(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, Column, np.ndarray]:
    """Return ``keys`` cast to the types of ``df``, the bit index expression and the bitset."""
    keys = staged(keys.to(df.select(keys.columns).schema.toNullable()))
    bitset = np.zeros(min(_BITS_PER_KEY * keys.count(), _MOST_BITS) // 64 + 1, np.int64)
    bit_index = pmod(xxhash64(*keys.columns), lit(64 * len(bitset))).alias("bit")
    by_word = keys.select(bit_index).groupBy(shiftright("bit", 6))
    word_indices, words = (
        by_word.agg(expr("bit_or(shiftleft(1L, int(bit % 64)))")).toArrow().columns
    )
    bitset[word_indices.to_numpy()] = words.to_numpy()
    return keys, bit_index, bitset


def _filter_by_bitset(bitset: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        bit_indices = batch["bit"].to_numpy()
        yield from unnest_batches(
            [
                batch.filter(
                    bitset.value[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
                )
            ]
        )
