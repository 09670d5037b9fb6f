"""Sessionization by message key, to detect users or producers that flood a topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirhouse.operators.messages import key_text, message_day
from weirhouse.operators.sessions import build_event_spans, merge_spans
from weirhouse.sources.datasets import open_user_log
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse
from weirhouse.streaming.sinks import (
    COMPACT_EVERY,
    append_and_compact,
    for_each_batch,
    get_checkpoint_path,
)

SESSION_GAP = timedelta(minutes=30)

_SESSION_KEYS = ("msg_date", "msg_key")


def start_key_sessions(
    messages: DataFrame,
    table: Table,
    *,
    gap: timedelta = SESSION_GAP,
    compact_every: int = COMPACT_EVERY,
    every: str | None = None,
) -> StreamingQuery:
    """Stream each key's activity spans into ``table``; ``read_sessions`` merges them.

    Spark's session windows require a watermark and drop late data. Here, arbitrarily late messages
    can extend or merge sessions, and each micro-batch only appends its own spans.
    """
    keyed_events = messages.select(
        message_day(), key_text().alias("msg_key"), "msg_ts"
    ).dropna()

    def build_spans(events: DataFrame) -> DataFrame:
        return build_event_spans(events, _SESSION_KEYS, "msg_ts", gap)

    def compact_spans(spans: DataFrame) -> DataFrame:
        return merge_spans(spans, _SESSION_KEYS, gap)

    def process_batch(batch: DataFrame, change_id: str) -> None:
        append_and_compact(
            table, build_spans(batch), compact_spans, change_id, compact_every
        )

    table.create(build_spans(keyed_events).schema, partition_by=["msg_date"])
    return for_each_batch(
        keyed_events, get_checkpoint_path(table), process_batch, every=every
    )


def read_sessions(table: Table, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return all sessions, including open ones. ``gap`` must match the stream's session gap."""
    return merge_spans(table.read(), ["msg_key"], gap)


def stream_key_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user topics, sessionize them by key and return the sessions."""
    table = Warehouse.scratch(spark).marts.table("key_sessions")
    start_key_sessions(
        open_user_log(spark, data_dir).subscribe(), table
    ).awaitTermination()
    return read_sessions(table)
