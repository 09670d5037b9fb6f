"""Score documents by the cross-entropy difference between target and background language models.

See Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). The two models
are matched: both are bigram models with Witten-Bell smoothing over the target's vocabulary. They
count every bigram of every document, with no pruning.

A model underestimates the loss on its own training data. To avoid this leakage, texts are split
into two folds by hash, and each fold is scored by the models trained on the other.

The vocabulary and per-token counts are Spark tables, and the bigrams are sharded by hash, so all
three scale with the input. As in ``sharded_model``, a loss is a plain sum of weights. Each block of
texts looks up the weights of its distinct tokens and bigrams, and sums them locally.
"""

from __future__ import annotations

from contextlib import nullcontext
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    log,
    pmod,
    rint,
    xxhash64,
    zeroifnull,
)

from weirhouse.llm.arrays import run_offsets, sum_by_run, sum_by_key
from weirhouse.llm.frames import (
    Batches,
    join_on_document_key,
    document_key,
    map_groups,
    estimate_partition_count,
    staged,
)
from weirhouse.llm.lookups import ShardedTable, build_sharded_table, staged_blocks
from weirhouse.llm.ngrams import BOUNDARY
from weirhouse.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShardPartitioner,
    iter_entries,
    summed,
    unpack_entries,
)
from weirhouse.llm.sharded_model import UNITS_PER_NAT
from weirhouse.llm.vocabulary import Vocabulary, tokenized, build_full_vocabulary
from weirhouse.operators.joins import union_all

# A bigram is packed into one integer, with its second token in the low bits.
_TOKEN_BITS = 32
_TOKEN_MASK = (1 << _TOKEN_BITS) - 1

# A shard's bigrams are aggregated, stored and weighted in chunks of about this size.
_PAIRS_PER_PART = 1 << 20

_MARGINAL_COLUMNS = (
    "target_count",
    "background_count",
    "target_followers",
    "background_followers",
)
_MARGINAL_SCHEMA = ", ".join(f"{name} long" for name in ("token", *_MARGINAL_COLUMNS))
_LOSS_COLUMNS = "target_loss", "background_loss"


class FoldModels(NamedTuple):
    """The target and background models trained on one fold.

    ``margins`` holds each observed token's count and number of distinct followers. A token's
    unigram probability is its count plus 1, divided by the model's entry in ``denominators``.
    ``table`` holds shuffle blocks partitioned by shard, with both models' log-probability gains:
    for bigrams relative to backoff, and for tokens relative to an unseen token. Token IDs are never
    0, so token and bigram keys cannot collide.
    """

    margins: DataFrame
    denominators: np.ndarray
    shards: ShardPartitioner
    table: DataFrame


class MatchedModels(NamedTuple):
    """The shared vocabulary and the models used to score each fold.

    ``background_tokens`` holds each fold's ``background`` texts, as tokenized during fitting.
    """

    vocabulary: Vocabulary
    for_fold: list[FoldModels]
    shard_bytes: int
    background: DataFrame
    background_tokens: list[DataFrame]


def text_fold() -> Column:
    """Return the fold (0 or 1) of a row's ``text``. Duplicate texts get the same fold."""
    return pmod(xxhash64("text"), lit(2))


def fit_matched_models(
    target: DataFrame,
    background: DataFrame,
    *,
    min_word_count: int = 5,
    shard_bytes: int = 48 << 20,
) -> MatchedModels:
    """Fit models on every ``text`` in ``target`` and ``background``, scanning both a few times.

    Each word that occurs at least ``min_word_count`` times in the target gets its own token. A
    model with no training text is uniform over all tokens. Each shard counts the bigrams of about
    ``shard_bytes`` of text.
    """
    vocabulary = build_full_vocabulary(target, min_word_count)
    if vocabulary.size > 1 << _TOKEN_BITS - 1:
        raise ValueError(f"A pair of {vocabulary.size} tokens does not fit in 63 bits.")
    key = document_key() if "doc_id" in background.columns else lit(0)
    folds = list(
        zip(_split_folds(target, lit(0)), _split_folds(background, key), strict=True)
    )
    shards = ShardPartitioner(
        max(estimate_partition_count(union_all(*texts), shard_bytes) for texts in folds)
    )
    persist_blocks = partial(staged_blocks, shards=shards, lasting=True)
    fold_models, fold_tokens = [], []
    for target_fold, background_fold in folds:
        with (
            tokenized(
                background_fold, vocabulary, shards, persist_blocks
            ) as background_tokens,
            tokenized(target_fold, vocabulary, shards) as target_tokens,
        ):
            fold_models.append(
                _fit_fold(target_tokens, background_tokens, vocabulary, shards)
            )
            fold_tokens.append(background_tokens)
    return MatchedModels(
        vocabulary, fold_models[::-1], shard_bytes, background, fold_tokens
    )


def score_against_target(documents: DataFrame, models: MatchedModels) -> DataFrame:
    """Add ``n_words``, ``target_loss``, ``background_loss`` and the loss difference, ``score``.

    Losses are in nats per token, and a lower score means more similar to the target. A null or
    empty text is scored on its end token only. All rows, including duplicates, are returned with
    their other columns; existing columns with the output names are replaced.

    If ``documents`` is the same DataFrame object as the background, its tokens are reused.
    """
    losses = []
    for fold, texts in enumerate(_split_folds(documents, document_key())):
        fold_models = models.for_fold[fold]
        if documents is models.background:
            tokens_context = nullcontext(models.background_tokens[fold])
        else:
            shards = ShardPartitioner(
                estimate_partition_count(texts, models.shard_bytes)
            )
            stage = partial(staged_blocks, shards=fold_models.shards)
            tokens_context = tokenized(texts, models.vocabulary, shards, stage)
        with tokens_context as tokens:
            losses.append(staged(_compute_losses(tokens, fold_models)))
    score = col("target_loss") - col("background_loss")
    return join_on_document_key(
        documents, union_all(*losses).withColumn("score", score)
    )


def _split_folds(documents: DataFrame, key: Column) -> list[DataFrame]:
    """Return one DataFrame of ``key`` and ``text`` per fold."""
    texts = documents.select(key.alias("key"), "text")
    return [texts.where(text_fold() == fold) for fold in (0, 1)]


def _fit_fold(
    target: DataFrame,
    background: DataFrame,
    vocabulary: Vocabulary,
    shards: ShardPartitioner,
) -> FoldModels:
    """Fit both models on one fold's ``tokenized`` texts."""
    partial_counts = union_all(
        target.mapInArrow(partial(_count, shards, True), SHUFFLE_BLOCK_SCHEMA),
        background.mapInArrow(partial(_count, shards, False), SHUFFLE_BLOCK_SCHEMA),
    )
    merged_counts = map_groups(
        shards.route(partial_counts),
        "shard",
        partial(_merge_counts, shards),
        SHUFFLE_BLOCK_SCHEMA,
    )
    with staged_blocks(merged_counts, shards) as counts:
        marginals = staged(_compute_marginals(counts, shards))
        token_totals = marginals.agg(
            *(zeroifnull(F.sum(name)) for name in _MARGINAL_COLUMNS[:2])
        ).first()
        denominators = np.array(token_totals) + vocabulary.size - 1
        marginal_table = build_sharded_table(marginals, shards)
        lookup_results = marginal_table.answers(counts, _get_bigram_tokens)
        bigram_gains = marginal_table.apply(
            counts,
            lookup_results,
            partial(_compute_bigram_gains, shards, denominators),
            SHUFFLE_BLOCK_SCHEMA,
        )
        token_gains = build_sharded_table(
            _compute_token_gains(marginals), shards
        ).parcels
        table = staged(bigram_gains.union(token_gains))
    return FoldModels(marginals, denominators, shards, table)


def _compute_marginals(counts: DataFrame, shards: ShardPartitioner) -> DataFrame:
    """Count each token's occurrences and distinct followers (minimum 1) for both models."""
    partial_sums = counts.mapInArrow(
        partial(_sum_by_context, shards), SHUFFLE_BLOCK_SCHEMA
    )
    marginals = shards.reduce(partial_sums, _merge_marginals, _MARGINAL_SCHEMA)
    return marginals.withColumns(
        {name: greatest(name, lit(1)) for name in _MARGINAL_COLUMNS[2:]}
    )


def _compute_token_gains(marginals: DataFrame) -> DataFrame:
    """Compute each token's log-probability gain over an unseen one, with its backoff weight."""

    def compute_gain(model: str) -> Column:
        count = col(f"{model}_count")
        followers = col(f"{model}_followers")
        cost = log((count + followers) / (count + 1) / followers)
        return rint(-cost * UNITS_PER_NAT).cast("long").alias(model)

    return marginals.select("token", compute_gain("target"), compute_gain("background"))


def _compute_losses(tokens: DataFrame, models: FoldModels) -> DataFrame:
    """Compute losses per ``document_key``: the unseen-token loss minus token and bigram gains."""
    table = ShardedTable(models.table, models.shards, len(_LOSS_COLUMNS))
    schema = ", ".join(
        [
            "document_key long, n_words long",
            *(f"{name} double" for name in _LOSS_COLUMNS),
        ]
    )
    score_block = partial(_score_block, np.log(models.denominators))
    losses = table.apply(
        tokens, table.answers(tokens, _get_lookup_keys), score_block, schema
    )
    return losses.dropDuplicates(["document_key"])


def _to_fixed_point(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats * UNITS_PER_NAT).astype(np.int64)


def _encode_bigrams(tokens: np.ndarray) -> np.ndarray:
    """Pack each token with its predecessor into a bigram key.

    ``tokens`` must hold complete texts, because each end boundary also serves as a start boundary.
    """
    return np.roll(tokens, 1) << _TOKEN_BITS | tokens


def _count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and their counts."""
    keys = np.sort(keys)
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets)


def _dense_ranks(tokens: np.ndarray) -> np.ndarray:
    """Return each token's index among the sorted distinct tokens."""
    return pd.factorize(tokens, sort=True, size_hint=len(tokens) // 8)[0]


def _count(shards: ShardPartitioner, is_target: bool, blocks: Batches) -> Batches:
    for _, tokens in iter_entries(blocks):
        bigrams, counts = _count_unique(_encode_bigrams(tokens))
        yield shards.pack(
            shards.of(bigrams), bigrams, counts * is_target, counts * (not is_target)
        )


def _merge_counts(shards: ShardPartitioner, shard: int, blocks: Batches) -> Batches:
    entries = list(iter_entries(blocks))
    num_chunks = sum(len(bigrams) for bigrams, *_ in entries) // _PAIRS_PER_PART + 1
    chunk_ids = [
        (bigrams >> _TOKEN_BITS).astype(np.int32) % num_chunks
        for bigrams, *_ in entries
    ]
    for chunk_id in range(num_chunks):
        indices = [np.flatnonzero(ids == chunk_id) for ids in chunk_ids]
        columns = (
            list(map(np.take, column, indices)) for column in zip(*entries, strict=True)
        )
        yield shards.keep(shard, *sum_by_key(*map(np.concatenate, columns)))


def _sum_by_context(shards: ShardPartitioner, blocks: Batches) -> Batches:
    # Every token has a successor, because one boundary token marks both start and end.
    for bigrams, *counts in iter_entries(blocks):
        marginals = sum_by_run(bigrams >> _TOKEN_BITS, *counts, *np.sign(counts))
        yield shards.pack(shards.of(marginals[0]), *marginals)


def _merge_marginals(blocks: Batches) -> Batches:
    yield pa.record_batch(
        summed(blocks, 1 + len(_MARGINAL_COLUMNS)), ["token", *_MARGINAL_COLUMNS]
    )


def _split_bigrams(bigrams: np.ndarray) -> np.ndarray:
    """Unpack ``bigrams`` into all first tokens followed by all second tokens."""
    return np.append(bigrams >> _TOKEN_BITS, bigrams & _TOKEN_MASK)


def _get_bigram_tokens(row: pa.RecordBatch) -> np.ndarray:
    return np.sort(pd.unique(_split_bigrams(unpack_entries([row], 3)[0])))


def _compute_bigram_gains(
    shards: ShardPartitioner,
    denominators: np.ndarray,
    row: pa.RecordBatch,
    key_indices: np.ndarray,
    *marginals: np.ndarray,
) -> pa.RecordBatch:
    bigrams, *counts = unpack_entries([row], 3)
    # Every token of a counted bigram has marginals, so no lookup key is missing.
    first_indices, second_indices = np.argsort(key_indices)[
        _dense_ranks(_split_bigrams(bigrams))
    ].reshape(2, -1)
    gains = []
    for model, model_counts in enumerate(counts):
        unigram_probs = (marginals[model] + 1) / denominators[model]
        followers = marginals[2 + model]
        gains.append(
            _to_fixed_point(
                np.log1p(
                    model_counts
                    / (followers[first_indices] * unigram_probs[second_indices])
                )
            )
        )
    return shards.keep(row["shard"][0].as_py(), bigrams, *gains)


def _get_lookup_keys(row: pa.RecordBatch) -> np.ndarray:
    _, tokens = unpack_entries([row], 2)
    return np.append(
        np.sort(pd.unique(tokens)), _count_unique(_encode_bigrams(tokens))[0]
    )


def _score_block(
    unseen_losses: np.ndarray,
    row: pa.RecordBatch,
    key_indices: np.ndarray,
    *matched_gains: np.ndarray,
) -> pa.RecordBatch:
    """Compute the mean losses of each text in a block from the looked-up gains."""
    keys, tokens = unpack_entries([row], 2)
    ends = np.flatnonzero(tokens == BOUNDARY)
    lengths = np.diff(ends, prepend=-1)
    token_indices = _dense_ranks(tokens)
    bigram_indices = (
        np.unique(_encode_bigrams(tokens), return_inverse=True)[1]
        + token_indices.max()
        + 1
    )
    losses = []
    for unseen_loss, model_gains in zip(unseen_losses, matched_gains, strict=True):
        gains = np.zeros(bigram_indices.max() + 1, np.int64)
        gains[key_indices] = model_gains
        total_gains = np.add.reduceat(
            gains[token_indices] + gains[bigram_indices], ends - lengths + 1
        )
        losses.append(unseen_loss - total_gains / lengths / UNITS_PER_NAT)
    names = ["document_key", "n_words", *_LOSS_COLUMNS]
    return pa.record_batch([keys[ends], lengths - 1, *losses], names)
