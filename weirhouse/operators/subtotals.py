"""Cube aggregations with an exact distinct count in every cell."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, col, explode, lit, sequence, when


def cube_with_distinct_members(
    df: DataFrame,
    dimensions: Sequence[str],
    member_col: str,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Compute additive ``counts`` and a distinct count for each grouping set of ``dimensions``.

    ``members`` is the number of distinct non-null values of ``member_col``. ``rolled_up`` is a
    bitmask of the dimensions excluded from the grouping set, as in ``grouping_id``.

    ``cube`` with a distinct count shuffles every member once per grouping set. This function first
    aggregates each member to its dimension combinations, which are few regardless of its row count.
    It then repartitions by member, so grouping sets are expanded and re-aggregated without another
    shuffle. For high-cardinality dimensions, such as cities, use ``cube`` directly.
    """
    totals = [F.sum(name).alias(name) for name in counts]
    grouping_ids = sequence(lit(0), lit(2 ** len(dimensions) - 1))
    masked_dimensions = {
        name: when(bit_get("rolled_up", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    return (
        df.groupBy(member_col, *dimensions)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .repartition(member_col)
        .withColumn("rolled_up", explode(grouping_ids))
        .withColumns(masked_dimensions)
        .groupBy(member_col, "rolled_up", *dimensions)
        .agg(*totals)
        .groupBy("rolled_up", *dimensions)
        .agg(*totals, F.count(member_col).alias("members"))
    )
