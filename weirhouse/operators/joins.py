"""Helpers for joining and combining DataFrames on nullable or skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from weirhouse.functions.nested import quoted
from weirhouse.operators.frequent import frequent_items

# A key is hot if it has about 0.1% of the rows or more, so there are at most 2,000 hot keys.
_HOT_KEY_FRACTION = 0.001
_MIN_HOT_KEY_ROWS = 500


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with at most one row per key, using null-safe equality.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Spark broadcasts ``lookup`` if
    its estimated size is small enough, and shuffles both sides otherwise.
    """
    aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup_join``, salting hot keys to handle skew in ``df``.

    Hot keys are detected eagerly with a sketch, so ``df`` is read twice. Their rows are spread
    across all tasks, and only the matching ``lookup`` rows are replicated. The salt comes from the
    source partition ID, so it distributes even exact duplicates and is stable across task retries.

    When chaining lookups, pass the original input as ``skew_of`` so that the sketch does not
    recompute earlier joins.
    """
    hot_hashes = _collect_hot_key_hashes(df if skew_of is None else skew_of, keys)
    if not hot_hashes:
        return lookup_join(df, lookup, keys, how)
    num_salts = _get_shuffle_partitions(df)
    is_hot = expr(
        f"xxhash64({', '.join(map(quoted, keys))}) IN ({', '.join(map(str, hot_hashes))})"
    )
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    replicated = lookup.withColumn("_salt", all_salts).withColumn(
        "_salt", explode_outer("_salt")
    )
    return lookup_join(
        df.withColumn("_salt", salt), replicated, [*keys, "_salt"], how
    ).drop("_salt")


def _collect_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Collect hot key hashes once, as the sketch is nondeterministic and both sides must agree."""
    frequent = frequent_items(df, [], xxhash64(*keys), _HOT_KEY_FRACTION)
    return [
        row.item for row in frequent.where(col("count") >= _MIN_HOT_KEY_ROWS).collect()
    ]


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Run a salted many-to-many inner join.

    A key with many rows on both sides has a small shuffle size but a large join output, so Spark
    cannot detect the skew. Left rows are salted on the ``by`` column, and right rows are replicated
    only for the salts that occur with their key. ``left`` is read twice.
    """
    salted_left = left.withColumn("_tile", deterministic_salt(left, by))
    replicated_right = (
        salted_left.select(*keys, "_tile").distinct().join(right, list(keys))
    )
    # An explicit partition count prevents AQE from coalescing the small input partitions.
    repartitioned = salted_left.repartition(
        _get_shuffle_partitions(left), *keys, "_tile"
    )
    return repartitioned.join(replicated_right, [*keys, "_tile"]).drop("_tile")


def deterministic_salt(df: DataFrame, column: str) -> Column:
    """Return a deterministic salt: the hash of ``column`` modulo the shuffle partition count."""
    return pmod(xxhash64(column), lit(_get_shuffle_partitions(df)))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def merge_counts_by_key(key: str, *count_dfs: DataFrame) -> DataFrame:
    """Merge DataFrames of counts on ``key``, filling missing counts with 0.

    Columns with the same name are summed. Uses one shuffle instead of a chain of outer joins.
    """
    unioned = union_all(*count_dfs)
    totals = [
        zeroifnull(F.sum(name)).alias(name) for name in unioned.columns if name != key
    ]
    return unioned.groupBy(key).agg(*totals)
