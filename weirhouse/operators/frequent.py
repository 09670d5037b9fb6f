"""Approximate heavy-hitter detection that avoids counting every distinct value."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    spark_partition_id,
)

# A sketch with _COUNTERS_PER_ITEM / support counters has a frequency error below support / 5.
_COUNTERS_PER_ITEM = 20

# Sketches are merged in two stages so that no task receives one from every input partition.
_SKETCHES_PER_TASK = 512


def frequent_items(
    df: DataFrame, keys: Sequence[str], item: Column, support: float
) -> DataFrame:
    """Return frequent ``item`` values per group, with an estimated ``count`` and group ``total``.

    Nulls are ignored. Items with a relative frequency of at least ``support`` are always returned
    and those below ``support / 2`` never are, so each group has at most ``2 / support`` rows.
    """
    max_items = math.ceil(2 / support)
    num_counters = math.ceil(_COUNTERS_PER_ITEM / support)
    merge_bucket = floor(spark_partition_id() / _SKETCHES_PER_TASK)
    partial_sketch = expr(f"approx_top_k_accumulate(item, {num_counters})").alias(
        "sketch"
    )
    merged_sketch = expr(f"approx_top_k_combine(sketch, {num_counters})").alias(
        "sketch"
    )
    sketches = (
        df.select(*keys, item.alias("item"), merge_bucket.alias("_task"))
        .where(col("item").isNotNull())
        .groupBy(*keys, "_task")
        .agg(partial_sketch, count("*").alias("total"))
        # Without a grouping key, a task with no input would emit an empty sketch and fail the job.
        .groupBy(*keys, lit("all"))
        .agg(merged_sketch, F.sum("total").alias("total"))
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {max_items})"))
    items = sketches.select(*keys, top_k, "total")
    return items.where(col("count") >= 0.75 * support * col("total"))
