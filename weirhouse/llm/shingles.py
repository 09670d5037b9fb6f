"""Build word shingle sets from documents and filter candidates for a set similarity join.

Neither filter has false negatives. The overlap filter drops a set only if too many of its shingles
occur in no other set. The prefix filter assigns the remaining sets to *cells* (candidate buckets)
so that any two similar sets share at least one.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from weirhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sum_by_key,
)
from weirhouse.llm.frames import Batches, document_key, estimate_partition_count, staged
from weirhouse.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShardPartitioner,
    summed,
    unpack_entries,
)
from weirhouse.llm.sieve import bloom_semi_join
from weirhouse.llm.words import SPLIT_WHITESPACE_CASEFOLD, split_words, iter_text_blocks
from weirhouse.operators.joins import salted_lookup_join

# set_id is a 128-bit hash of the set. The inverted index uses its first 64 bits, set_key.
_SET_METADATA_SCHEMA = (
    "document_key long, doc_id long, set_id binary, set_key long, n_shingles long"
)

_MULTIPLE_SETS_KEY = 0


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum Jaccard similarity (``threshold``) for two texts to be similar.

    Words are split on whitespace and ASCII case is ignored. A text with fewer than
    ``shingle_words`` words forms a single shingle. A text with no words has no shingles and never
    matches. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def compute_set_metadata(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``document_key``, ``doc_id``, ``set_id``, ``set_key`` and ``n_shingles``."""
    return _with_document_key(documents).mapInArrow(
        partial(_compute_metadata_batches, similarity, False), _SET_METADATA_SCHEMA
    )


def find_candidate_sets(
    documents: DataFrame,
    set_metadata: DataFrame,
    similarity: SimilarityConfig,
    shard_bytes: int,
) -> DataFrame:
    """Return the distinct sets with enough shared ``shingles`` to possibly reach the threshold."""
    shards = ShardPartitioner(estimate_partition_count(documents, shard_bytes))
    texts = _with_document_key(documents)
    postings = texts.mapInArrow(
        partial(_emit_shingle_postings, similarity, shards), SHUFFLE_BLOCK_SCHEMA
    )
    partial_counts = shards.reduce(
        postings, partial(_count_unshared, shards), SHUFFLE_BLOCK_SCHEMA
    )
    unshared_counts = shards.reduce(
        partial_counts, _merge_unshared_counts, "set_key long, unshared long"
    )

    size, (numerator, denominator) = col("n_shingles"), similarity.ratio
    candidate_keys = (
        set_metadata.where(size > 0)
        .groupBy("set_key", "set_id", size)
        .agg(F.min("document_key").alias("document_key"))
        .join(unshared_counts, "set_key", "left")
        .where((size - zeroifnull("unshared")) * denominator >= size * numerator)
        .select("document_key")
    )
    candidates = bloom_semi_join(
        texts, candidate_keys, keys_first=False
    ).dropDuplicates(["document_key"])
    schema = f"{_SET_METADATA_SCHEMA}, shingles array<long>"
    return staged(
        candidates.mapInArrow(
            partial(_compute_metadata_batches, similarity, True), schema
        )
    )


def assign_candidate_cells(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Apply prefix filtering and return ``(cell, set_key, set_id, n_shingles, n_shared)`` rows.

    With shingles sorted by ascending frequency, two similar sets must share a shingle in their
    prefixes. The cell ID is the minimum set key in that shingle's posting list. Near-duplicates
    get the same ID from most of their shingles, so each set is assigned to only a few cells.
    """
    postings = sets.select("set_key", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n"), F.min("set_key").alias("cell")
    )
    shared_postings = salted_lookup_join(
        postings, staged(shingle_stats.where(col("n") > 1)), ["shingle"], "inner"
    )
    rarest_first = sort_array(collect_list(struct("n", "shingle", "cell")))["cell"]
    cells_by_set = shared_postings.groupBy("set_key").agg(rarest_first.alias("cells"))

    numerator, denominator = similarity.ratio
    min_overlap = expr(
        f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator}"
    )
    prefix = F.slice(
        "cells", 1, greatest(F.size("cells") - min_overlap + 1, lit(0)).cast("int")
    )
    set_columns = "set_key", "set_id", "n_shingles"
    return cells_by_set.join(sets.select(*set_columns), "set_key").select(
        explode(array_distinct(prefix)).alias("cell"),
        *set_columns,
        F.size("cells").alias("n_shared"),
    )


def _with_document_key(documents: DataFrame) -> DataFrame:
    key = document_key().alias("document_key")
    return documents.select(key, col("doc_id").cast("long"), "text")


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return each text's sorted distinct shingles, the per-text offsets and the set IDs."""
    words = split_words(texts, SPLIT_WHITESPACE_CASEFOLD)
    widths = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - widths + 1
    shingles = words.rolling_hashes(
        concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = run_offsets(shingles, np.repeat(offsets[:-1], counts))[:-1]
    shingles, offsets = shingles[distinct_indices], np.searchsorted(
        distinct_indices, offsets
    )
    set_ids = [
        xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
    ]
    return shingles, offsets, set_ids


def _to_set_keys(set_ids: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(set_ids), np.int64)[::2].copy()


def _compute_metadata_batches(
    similarity: SimilarityConfig, with_shingles: bool, batches: Batches
) -> Batches:
    for block in iter_text_blocks(batches):
        shingles, offsets, set_ids = _build_shingle_sets(
            block["text"], similarity.shingle_words
        )
        columns = {name: block[name] for name in ("document_key", "doc_id")}
        columns |= {
            "set_id": set_ids,
            "set_key": _to_set_keys(set_ids),
            "n_shingles": np.diff(offsets),
        }
        if with_shingles:
            columns["shingles"] = pa.ListArray.from_arrays(offsets, shingles)
        yield pa.record_batch(columns)


def _find_single_owner_shingles(
    shingles: np.ndarray, set_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct shingle, ascending, and whether it occurs in only one set."""
    order = np.argsort(shingles)
    starts = run_offsets(shingles[order])[:-1]
    set_keys = set_keys[order]
    is_selected, has_single_owner = np.zeros((2, len(order)), bool)
    is_selected[order[starts]] = True
    has_single_owner[order[starts]] = np.minimum.reduceat(
        set_keys, starts
    ) == np.maximum.reduceat(set_keys, starts)
    return np.flatnonzero(is_selected), has_single_owner[is_selected]


def _emit_shingle_postings(
    similarity: SimilarityConfig, shards: ShardPartitioner, batches: Batches
) -> Batches:
    for block in iter_text_blocks(batches):
        shingles, offsets, set_ids = _build_shingle_sets(
            block["text"], similarity.shingle_words
        )
        set_keys = np.repeat(_to_set_keys(set_ids), np.diff(offsets))
        indices, has_single_owner = _find_single_owner_shingles(shingles, set_keys)
        # 32 bits are enough within a shard: a collision only adds a false-positive candidate.
        truncated_hashes = shingles[indices].view(np.uint64) >> 32
        yield shards.pack(
            shards.of(shingles[indices]),
            truncated_hashes,
            set_keys[indices],
            has_single_owner,
        )


def _count_unshared(shards: ShardPartitioner, shuffle_blocks: Batches) -> Batches:
    shingles, set_keys, single_owner_in_block = unpack_entries(shuffle_blocks, 3)
    set_keys[single_owner_in_block == 0] = _MULTIPLE_SETS_KEY
    indices, has_single_owner = _find_single_owner_shingles(shingles, set_keys)
    set_keys, counts = sum_by_key(set_keys[indices], has_single_owner.astype(np.int64))
    has_unshared = (set_keys != _MULTIPLE_SETS_KEY) & (counts > 0)
    yield shards.pack(
        shards.of(set_keys[has_unshared]), set_keys[has_unshared], counts[has_unshared]
    )


def _merge_unshared_counts(shuffle_blocks: Batches) -> Batches:
    yield pa.record_batch(summed(shuffle_blocks, 2), ["set_key", "unshared"])
