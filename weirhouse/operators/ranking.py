"""Deduplication, top-N selection and ranking for groups of any size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from weirhouse.operators.joins import salted_lookup_join
from weirhouse.operators.sequences import KeyedSequences, sum_before
from weirhouse.session import cached, written_for_now

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_POSITION_BITS = 33


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order``, using partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("_last")
    return rows.groupBy(*keys).agg(latest_row).select(*keys, "_last.*")


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``output_col``.

    For limits up to 1,000, Spark applies the group limit in each task before the shuffle, so a
    large group is never sent in full to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(output_col, row_number).where(col(output_col) <= limit)


def rank_descending(rows: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with each row's descending rank by the integer ``score_col``.

    Equivalent to a global ``rank()``, without a single-partition sort. Reads ``rows`` more than
    once, so checkpoint it if it is expensive to compute.
    """
    sequence_cols = {"_all": lit(0), "_negated": -col(score_col)}
    counts = rows.groupBy(score_col).count().withColumns(sequence_cols)
    cumulative = KeyedSequences.by_ranges(counts, "_all", ["_negated"]).scan(
        ahead=sum_before(col("count"))
    )
    ranks = cumulative.rows.select(score_col, (col("ahead") + 1).alias(output_col))
    return salted_lookup_join(rows, ranks, [score_col])


@contextmanager
def numbered(
    rows: DataFrame, order: Sequence[Column], id_col: str, first: int = 1
) -> Iterator[DataFrame]:
    """Yield ``rows`` with consecutive row numbers in ``id_col``, starting at ``first``.

    Equivalent to a global ``row_number()``; ``order`` must have no ties. The sort is distributed,
    and only partition sizes are collected. Temporary data is removed when the context exits.
    """
    sorted_df = rows.orderBy(*order).withColumn(id_col, monotonically_increasing_id())
    partition = shiftright(id_col, _POSITION_BITS).cast("int")
    row_index = col(id_col) % (1 << _POSITION_BITS)
    # The sort samples its input to choose range boundaries. Writing the result keeps them stable.
    with cached(rows), written_for_now(sorted_df) as materialized:
        sizes = dict(materialized.groupBy(partition).count().collect())
        ordered_sizes = (sizes.get(i, 0) for i in range(max(sizes, default=0)))
        offsets = expr(
            f"array({', '.join(map(str, accumulate(ordered_sizes, initial=first)))})"
        )
        yield materialized.withColumn(id_col, offsets[partition] + row_index)
