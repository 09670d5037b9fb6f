"""Bounded-size data sketches that can be persisted and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)
