"""Hourly country counts with an allowed lateness and a separate table for late messages.

Each topic partition has an event-time *clock*: the highest event time reached by two consecutive
messages. A single bad timestamp therefore cannot advance it, nor can duplicates of that message or
future timestamps. A message is late if its own partition's clock is past the end of its hourly
window by at least the allowed lateness, so the result is independent of other partitions and of
micro-batch boundaries. A window closes once every partition seen so far has reached that cutoff.

Spark's watermarks drop late data. Here every message is either counted or stored as late, and the
only state is one row per partition.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.times import floor_to, to_micros
from weirhouse.operators.joins import union_all
from weirhouse.operators.messages import message_day, parse_selected_fields
from weirhouse.operators.ranking import latest
from weirhouse.operators.sequences import KeyedSequences, max_before, lag_scan
from weirhouse.schemas import LOG_POSITION_COLUMNS, STORED_USER_SCHEMA
from weirhouse.session import written_for_now
from weirhouse.sources.datasets import split_into_streams, open_user_log
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse
from weirhouse.streaming.sinks import (
    TOPIC_FEED,
    for_each_batch,
    merge,
    get_checkpoint_path,
)

ALLOWED_LATENESS = timedelta(hours=2)

_HOUR = timedelta(hours=1)
_GROUP_KEYS = ("msg_date", "hour_start", "country")
_TOPIC_PARTITION_KEYS = ("topic", "msg_partition")


def start_hourly_counts(
    messages: DataFrame,
    counts: Table,
    late: Table,
    clocks: Table,
    *,
    wait: timedelta = ALLOWED_LATENESS,
    feed: str = TOPIC_FEED,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate on-time messages into ``counts`` and append late messages unchanged to ``late``.

    A micro-batch rewrites only date partitions with open windows, regardless of the stream's age.
    ``clocks`` stores each topic partition's last message and clock, so a backlog can be processed
    in chunks, each with its own ``feed``.
    """
    counts.create(_count_by_hour(messages).schema, partition_by=["msg_date"])
    late.create(messages.schema)
    clocks.create(
        messages.selectExpr(*LOG_POSITION_COLUMNS, "msg_ts", "msg_ts AS clock").schema
    )

    def process_batch(batch: DataFrame, change_id: str) -> None:
        with written_for_now(_with_max_event_time(batch, clocks.read())) as clock_rows:
            is_late = _is_window_closed(
                floor_to(col("msg_ts"), _HOUR), col("clock"), wait
            )
            late_rows = clock_rows.where(is_late).select("message_id")
            with written_for_now(late_rows) as late_ids:
                late.append(
                    batch.join(late_ids, "message_id", "semi").hint("rebalance"),
                    change_id,
                )
                on_time_counts = _count_by_hour(
                    batch.join(late_ids, "message_id", "anti")
                )
                merge(counts, on_time_counts, _GROUP_KEYS, _sum_counts, change_id)
            # Update the clocks last, so a retry either sees the same clocks or is a no-op.
            clocks.rewrite(
                lambda _: latest(clock_rows, _TOPIC_PARTITION_KEYS, ["msg_offset"]),
                change_id,
            )

    return for_each_batch(
        messages, get_checkpoint_path(counts, feed), process_batch, every=every
    )


def build_hourly_report(
    counts: Table, late: Table, clocks: Table, wait: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return on-time and late message counts per hour and country, with a ``closed`` flag."""
    late_counts = _count_by_hour(late.read()).withColumnRenamed(
        "message_count", "late_messages"
    )
    totals = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("message_count", "late_messages")
    ]
    (min_clock,) = clocks.read().select(F.min(struct(unix_micros("clock")))).first()
    clock = timestamp_micros(lit(min_clock and min_clock[0]).cast("long"))
    return (
        union_all(counts.read(), late_counts)
        .groupBy("hour_start", "country")
        .agg(*totals)
        .withColumn("closed", _is_window_closed(col("hour_start"), clock, wait))
    )


def _with_max_event_time(batch: DataFrame, stored_clocks: DataFrame) -> DataFrame:
    """Union ``stored_clocks`` with the batch and compute each partition's running ``clock``."""
    rows = union_all(
        stored_clocks, batch.select("message_id", *LOG_POSITION_COLUMNS, "msg_ts")
    )
    event_ts = col("msg_ts")
    previous_ts = col("sent_before")
    candidate_ts = least(event_ts, previous_ts)
    is_valid = (event_ts != previous_ts) & (candidate_ts <= current_timestamp())
    confirmed_ts = greatest("clock", when(is_valid, candidate_ts))
    sequences = KeyedSequences.by_blocks(rows, _TOPIC_PARTITION_KEYS, "msg_offset")
    scanned = (
        sequences.scan(sent_before=lag_scan(event_ts))
        .scan(reached=max_before(confirmed_ts))
        .rows
    )
    return scanned.withColumn("clock", greatest(confirmed_ts, "reached")).select(
        rows.columns
    )


def _count_by_hour(messages: DataFrame) -> DataFrame:
    hour_start = floor_to(col("msg_ts"), _HOUR).alias("hour_start")
    columns = message_day(), hour_start, lit(1).alias("message_count")
    return _sum_counts(
        parse_selected_fields(
            messages, STORED_USER_SCHEMA, ["address.country"], *columns
        )
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP_KEYS).agg(
        F.sum("message_count").alias("message_count")
    )


def _is_window_closed(hour_start: Column, clock: Column, wait: timedelta) -> Column:
    is_past_cutoff = unix_micros(clock) - unix_micros(hour_start) >= to_micros(
        wait + _HOUR
    )
    return coalesce(is_past_cutoff, lit(False))


def stream_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user topics in arrival order and return hourly on-time and late message counts."""
    warehouse = Warehouse.scratch(spark)
    tables = (
        warehouse.marts.table("fct_hourly_country_count"),
        warehouse.raw.table("late_messages"),
        warehouse.raw.table("partition_clocks"),
    )
    for feed, messages in split_into_streams(open_user_log(spark, data_dir)).items():
        start_hourly_counts(messages, *tables, feed=feed).awaitTermination()
    return build_hourly_report(*tables)
