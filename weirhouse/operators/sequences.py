"""Skew-resistant window scans that distribute large keys across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, which becomes a straggler when
one user or topic partition holds a third of the data. This module splits each key's rows into
ordered *slices*. A scan runs within each slice, then across one summary row per slice, and merges
the two results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from weirhouse.session import cached, checkpoint

_RANGE, _SLICE = "_range", "_slice"

# A slice has up to 2**14 rows, so a key with a billion rows has about 60,000 summary rows.
_BLOCK_BITS = 14


class WindowScan(NamedTuple):
    """A window function that can be evaluated per slice and merged across slices.

    ``over`` applies the function to a window of either rows or slice summaries. ``summarise``
    aggregates a slice, given the value and the sort key. ``merge`` combines the result from a row's
    own slice with the result from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def lag_scan(value: Column) -> WindowScan:
    """Build a scan that returns the previous row's ``value``, or null for the first row.

    Wrap nullable values in a struct.
    """
    return WindowScan(value, lambda v, window: lag(v).over(window), max_by, coalesce)


def lead_scan(value: Column) -> WindowScan:
    """Build a scan that returns the next row's ``value``, or null for the last row.

    Wrap nullable values in a struct.
    """
    return WindowScan(value, lambda v, window: lead(v).over(window), min_by, coalesce)


def sum_before(value: Column) -> WindowScan:
    """Build a scan that sums ``value`` over all preceding rows, returning 0 for the first row."""
    return WindowScan(
        value,
        lambda v, window: F.sum(v).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda v, _: F.sum(v),
        lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def max_before(value: Column) -> WindowScan:
    """Build a scan that returns the maximum ``value`` among rows at a strictly lower position.

    Requires a single numeric order column.
    """
    return WindowScan(
        value,
        lambda v, window: F.max(v).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        lambda v, _: F.max(v),
        greatest,
    )


@dataclass(frozen=True)
class KeyedSequences:
    """Rows that form one ordered sequence per key. Keys and order columns must not be null."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def by_blocks(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        position_col: str,
        block_bits: int = _BLOCK_BITS,
    ) -> KeyedSequences:
        """Slice by fixed-size blocks of a mostly consecutive column, such as an offset."""
        sliced = df.withColumn(_SLICE, shiftright(position_col, block_bits))
        return cls(sliced, tuple(keys), (position_col,))

    @classmethod
    def by_ranges(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        block_bits: int = _BLOCK_BITS,
    ) -> KeyedSequences:
        """Slice by row position in a distributed sort.

        Slices stay balanced even with bursty or tied timestamps. ``order`` must uniquely identify
        each row within a key.
        """
        slice_cols = {
            _RANGE: spark_partition_id(),
            _SLICE: shiftright(monotonically_increasing_id(), block_bits),
        }
        # The sort samples its input to choose range boundaries. The checkpoint keeps them stable.
        with cached(df):
            sorted_df = checkpoint(df.orderBy(key, *order).withColumns(slice_cols))
        # Only a partition's last key can continue into the next; all others already fit one task.
        last_keys = sorted(sorted_df.groupBy(_RANGE).agg(F.max(key)).collect())
        is_boundary_key = col(key).isin(
            list({last_key for _, last_key in last_keys[:-1]})
        )
        sliced = sorted_df.withColumn(_SLICE, when(is_boundary_key, col(_SLICE))).drop(
            _RANGE
        )
        return cls(sliced, (key,), tuple(order))

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including any columns added by scans."""
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> KeyedSequences:
        """Filter rows by ``condition``. Subsequent scans see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **scans: WindowScan) -> KeyedSequences:
        """Add one column per scan."""
        slice_keys = [*self.keys, _SLICE]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        sort_key = struct(*self.order)

        local_cols = {}
        summaries = []
        carry_cols = {}
        merged_cols = {}
        for name, scan in scans.items():
            carry_name = f"_carried_{name}"
            local_cols[name] = scan.over(scan.value, slice_window)
            summaries.append(scan.summarise(scan.value, sort_key).alias(carry_name))
            carry_cols[carry_name] = scan.over(col(carry_name), summary_window)
            merged_cols[name] = scan.merge(col(name), col(carry_name))

        carry_df = (
            self.sliced.where(col(_SLICE).isNotNull())
            .groupBy(*slice_keys)
            .agg(*summaries)
            .withColumns(carry_cols)
        )
        scanned = self.sliced.withColumns(local_cols).join(carry_df, slice_keys, "left")
        return replace(self, sliced=scanned.withColumns(merged_cols).drop(*carry_cols))
