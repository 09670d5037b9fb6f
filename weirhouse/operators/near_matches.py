"""Fuzzy matching of strings at edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    xxhash64,
)


def find_one_edit_pairs(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Return each group's distinct pairs at edit distance 1, with ``text_a < text_b``.

    Uses symmetric delete blocking: each string is keyed by itself and by every variant with one
    code point deleted. Strings one edit apart always share a blocking key. Each block contains only
    strings within one edit of its key, so the work per string does not grow with the group size.
    """
    text = col(text_col)
    pos = col("_cut")
    one = lit(1)
    # Deleting past the end keeps the original. Deletions in a run of one character are equivalent.
    keyed = (
        df.withColumn("_cut", explode(sequence(one, length(text) + 1)))
        .where((pos == 1) | (substr(text, pos, one) != substr(text, pos - 1, one)))
        .select(xxhash64(*keys, overlay(text, lit(""), pos, one)), *keys, text)
    )
    join_keys = ["_key", *keys]
    return (
        keyed.toDF(*join_keys, "text_a")
        .join(keyed.toDF(*join_keys, "text_b"), join_keys)
        .where(
            (col("text_a") < col("text_b")) & (levenshtein("text_a", "text_b", 1) == 1)
        )
        .drop("_key")
        .distinct()
    )
