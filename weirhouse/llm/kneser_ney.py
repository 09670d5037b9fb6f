"""Estimate an interpolated modified Kneser-Ney model by joining count tables.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    least,
    lit,
    log,
    log1p,
    rint,
    shiftright,
    zeroifnull,
)

from weirhouse.llm.arrays import sum_by_key
from weirhouse.llm.frames import Batches, staged
from weirhouse.llm.ngrams import NgramEncoder, frequent_words
from weirhouse.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShardPartitioner,
    rebatch_entries,
)
from weirhouse.llm.sharded_model import UNITS_PER_NAT, ShardedModel, get_ngram_shards
from weirhouse.llm.words import iter_text_blocks
from weirhouse.operators.joins import union_all

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = 0.5, 1.0, 1.5


def fit_kneser_ney(
    documents: DataFrame,
    order: int = 3,
    vocabulary_size: int = 1 << 14,
    least_word_count: int = 5,
    grams_per_shard: int = 1 << 17,
) -> ShardedModel:
    """Fit a model on the ``text`` column of ``documents``. With no text, the model is uniform.

    Only the vocabulary and one weight per token are collected to the driver. ``STUTTER`` tokens are
    disabled in training, so excessive word repetition is treated as unseen during scoring.
    """
    encoder = NgramEncoder(
        frequent_words(documents, vocabulary_size, least_word_count), order
    )
    texts = documents.select("text", lit(0).alias("fold"))
    raw_counts = texts.mapInArrow(
        partial(_count, replace(encoder, stutters=False)), "gram long, n long"
    )
    probs = staged(
        _apply_discounts(staged(_adjusted_counts(raw_counts, encoder)), encoder)
    )
    weights = staged(_compute_weights(probs, encoder))

    token_weights = np.zeros((1, encoder.size), np.int64)
    unigrams = weights.where(col("gram") <= encoder.mask(1)).toArrow()
    token_weights[0, unigrams["gram"].to_numpy()] = unigrams["weight"].to_numpy()
    # The empty n-gram (key 0) is every unigram's context and backs off to the uniform distribution.
    token_weights += token_weights[0, 0] - round(
        math.log(encoder.size - 1) * UNITS_PER_NAT
    )

    higher_order = weights.where(col("gram") > encoder.mask(1))
    shards = ShardPartitioner(max(1, math.ceil(higher_order.count() / grams_per_shard)))
    table = shards.route(
        higher_order.mapInArrow(partial(_pack, encoder, shards), SHUFFLE_BLOCK_SCHEMA)
    )
    return ShardedModel(encoder, token_weights, shards, table)


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _DEFAULT_DISCOUNTS
    base_discount = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(c - (c + 1) * base_discount * n[c + 1] / n[c] for c in (1, 2, 3))
    return estimates if min(estimates) > 0 else _DEFAULT_DISCOUNTS


def _ngram_length(encoder: NgramEncoder) -> Column:
    return sum(
        (col("gram") > encoder.mask(length)).cast("int")
        for length in range(encoder.order)
    )


def _ngram_suffix(encoder: NgramEncoder, length: int) -> Column:
    return col("gram").bitwiseAND(encoder.mask(length))


def _adjusted_counts(raw_counts: DataFrame, encoder: NgramEncoder) -> DataFrame:
    """Return raw counts for n-grams that cannot be extended and continuation counts for the rest."""
    raw_counts = staged(raw_counts.groupBy("gram").agg(F.sum("n").alias("n")))
    continuation_counts = [
        raw_counts.where(_ngram_length(encoder) > length)
        .select(_ngram_suffix(encoder, length + 1).alias("gram"))
        .distinct()
        .groupBy(_ngram_suffix(encoder, length).alias("gram"))
        .agg(F.count("*").alias("n"))
        for length in range(1, encoder.order)
    ]
    return union_all(raw_counts, *continuation_counts)


def _apply_discounts(counts: DataFrame, encoder: NgramEncoder) -> DataFrame:
    """Compute discounted probabilities (``own``) and context backoff weights (``leaves``)."""
    counts_of_counts = (
        counts.where(col("n") <= 4)
        .groupBy(_ngram_length(encoder), "n")
        .count()
        .collect()
    )
    discounts = [
        lit(
            list(
                estimate_discounts(
                    {n: freq for order, n, freq in counts_of_counts if order == length}
                )
            )
        )
        for length in range(1, encoder.order + 1)
    ]
    discount = array(*discounts)[_ngram_length(encoder) - 1][
        least("n", lit(3)).cast("int") - 1
    ]
    # Skew is bounded: even a frequent context has at most one row per vocabulary token.
    context_window = Window.partitionBy(shiftright("gram", encoder.bits))
    total = F.sum("n").over(context_window)
    prob = (col("n") - discount) / total
    backoff = F.sum(discount).over(context_window) / total
    return counts.select("gram", prob.alias("own"), backoff.alias("leaves"))


def _compute_weights(probs: DataFrame, encoder: NgramEncoder) -> DataFrame:
    """Compute each n-gram's log gain over backing off, plus its log backoff weight as a context."""
    uniform = lit(1 / (encoder.size - 1))
    level = probs.where(_ngram_length(encoder) == 1).withColumn("lower", uniform)
    backoff_prob = col("leaves") * col("lower")
    levels = [level]
    for length in range(2, encoder.order + 1):
        lower_order = level.select(
            col("gram").alias("end"), (col("own") + backoff_prob).alias("lower")
        )
        ngrams = probs.where(_ngram_length(encoder) == length)
        level = ngrams.withColumn("end", _ngram_suffix(encoder, length - 1)).join(
            lower_order, "end"
        )
        levels.append(level)
    gains = union_all(*levels).select(
        "gram", log1p(col("own") / backoff_prob).alias("gain")
    )
    contexts = probs.select(shiftright("gram", encoder.bits).alias("gram"), "leaves")
    nats = zeroifnull(F.max("gain")) + zeroifnull(log(F.max("leaves")))
    weight = rint(nats * UNITS_PER_NAT).cast("long").alias("weight")
    return union_all(gains, contexts).groupBy("gram").agg(weight)


def _count(encoder: NgramEncoder, batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        _, ngrams = encoder.read(block)
        yield pa.record_batch(sum_by_key(ngrams, np.ones_like(ngrams)), ["gram", "n"])


def _pack(encoder: NgramEncoder, shards: ShardPartitioner, batches: Batches) -> Batches:
    for ngrams, weights in rebatch_entries(
        [column.to_numpy() for column in b.columns] for b in batches
    ):
        yield shards.pack(get_ngram_shards(encoder, shards, ngrams), ngrams, weights)
