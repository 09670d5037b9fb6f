"""Single-pass pairwise correlation and overlap counts for integer columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide
from pyspark.sql.pandas.types import from_arrow_schema

from weirhouse.session import register_module_by_value

register_module_by_value(__name__)

# Per column pair: two row counts, then sums of values, squares and products where neither is null.
_SUM_COLUMNS = ("both", "either", "a", "b", "aa", "bb", "ab")
_PAIR_SUMS_SCHEMA = pa.schema(
    {
        "column_a": pa.string(),
        "column_b": pa.string(),
        **dict.fromkeys(_SUM_COLUMNS, pa.decimal128(38)),
    }
)
_MAX_EXACT_DOUBLE_INT = 2**53


def compare_columns(df: DataFrame) -> DataFrame:
    """Return one row per column pair, where ``column_a`` precedes ``column_b`` in the schema.

    ``both`` and ``either`` count the rows where both or at least one of the columns is non-null.
    ``correlation`` is the Pearson correlation over rows where both are non-null; it is null if
    either column is constant over those rows.

    Each task aggregates its rows into a few matrix products instead of exploding them into pairs.
    The sums are exact, so the result does not depend on partitioning.
    """
    compute_sums = partial(_compute_pair_sums, df.columns)
    zero_sums = df.sparkSession.createDataFrame(pa.Table.from_batches(compute_sums([])))
    sums = (
        df.mapInArrow(compute_sums, from_arrow_schema(_PAIR_SUMS_SCHEMA))
        .unionByName(zero_sums)
        .groupBy("column_a", "column_b")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )

    def scaled_cov(x: str, y: str) -> Column:
        return (col("both") * col(x + y) - col(x) * col(y)).cast("double")

    corr = try_divide(
        scaled_cov("a", "b"), sqrt(scaled_cov("a", "a") * scaled_cov("b", "b"))
    )
    return sums.select(
        "column_a",
        "column_b",
        col("both").cast("long"),
        col("either").cast("long"),
        corr.alias("correlation"),
    )


def _compute_pair_sums(
    names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    zeros = np.zeros((4, len(names), len(names)), dtype=object)
    count, total, squares, products = sum(map(_compute_moment_matrices, batches), zeros)
    pairs = []
    for a, b in combinations(range(len(names)), 2):
        sums = {
            "both": count[a, b],
            "either": count[a, a] + count[b, b] - count[a, b],
            "a": total[a, b],
            "b": total[b, a],
            "aa": squares[a, b],
            "bb": squares[b, a],
            "ab": products[a, b],
        }
        decimal_sums = {name: Decimal(value) for name, value in sums.items()}
        pairs.append({"column_a": names[a], "column_b": names[b], **decimal_sums})
    yield pa.RecordBatch.from_pylist(pairs, _PAIR_SUMS_SCHEMA)


def _compute_moment_matrices(batch: pa.RecordBatch) -> np.ndarray:
    """Compute the count, sum, sum-of-squares and cross-product matrices.

    Uses doubles when the results are exactly representable, and Python integers otherwise.
    """
    values = np.stack([column.fill_null(0).to_numpy() for column in batch.columns])
    not_null = np.stack(
        [np.asarray(column.is_valid(), dtype=np.int8) for column in batch.columns]
    )
    max_abs = max(int(values.max(initial=1)), -int(values.min(initial=0)))
    fits_double = max_abs**2 * len(batch) < _MAX_EXACT_DOUBLE_INT
    values, not_null = (
        x.astype(np.float64 if fits_double else object) for x in (values, not_null)
    )
    products = np.stack(
        [
            not_null @ not_null.T,
            values @ not_null.T,
            values**2 @ not_null.T,
            values @ values.T,
        ]
    )
    return products.astype(np.int64).astype(object) if fits_double else products
