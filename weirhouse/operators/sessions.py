"""Sessionization of events by key and inactivity gap.

A *span* is a row of ``session_start``, ``session_end`` and ``message_count``. Merging spans is
associative and commutative, so late-arriving events can be merged in at any time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from weirhouse.functions.times import to_micros, micros_between, slot_number


def build_event_spans(
    events: DataFrame, keys: Sequence[str], ts_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into one span per key and tumbling window of length ``gap``.

    Events in a span always belong to the same session. Tasks partially aggregate before the
    shuffle, so even a hot key yields at most one span per window.
    """
    return (
        events.groupBy(*keys, slot_number(col(ts_col), gap).alias("_slot"))
        .agg(
            F.min(ts_col).alias("session_start"),
            F.max(ts_col).alias("session_end"),
            count("*").alias("message_count"),
        )
        .drop("_slot")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens", micros_between(prev_end, col("session_start")) > to_micros(gap)
        )
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("message_count").alias("message_count"),
        )
        .drop("_session")
    )
