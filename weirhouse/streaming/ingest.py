"""Streaming ingestion into append-only raw tables, with one row per message even if parsing fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weirhouse.functions.nested import flatten_structs
from weirhouse.operators.messages import (
    key_text,
    message_day,
    parse_messages,
    value_text,
)
from weirhouse.schemas import (
    CHART_TOPIC,
    SOURCE_USER_SCHEMA,
    STORED_USER_SCHEMA,
    USER_TOPIC,
)
from weirhouse.sources.datasets import open_chart_log, open_user_log
from weirhouse.sources.feeds import parse_raw_chart_rows, normalize_chart_columns
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse
from weirhouse.streaming.sinks import append_stream


def start_user_ingest(
    messages: DataFrame, table: Table, *, shared: bool = False, every: str | None = None
) -> StreamingQuery:
    """Append user messages parsed with the stored schema, dropping the key, offset and timestamp."""
    return append_stream(
        parse_messages(messages, STORED_USER_SCHEMA), table, shared=shared, every=every
    )


def start_full_user_ingest(
    messages: DataFrame, table: Table, *, every: str | None = None
) -> StreamingQuery:
    """Append user messages with the coordinates, subscription and metadata the stored schema omits."""
    rows = parse_messages(messages, SOURCE_USER_SCHEMA, "message_id", "topic", "msg_ts")
    return append_stream(rows, table, every=every)


def start_daily_user_ingest(
    messages: DataFrame, table: Table, *, every: str | None = None
) -> StreamingQuery:
    """Append user messages partitioned by ``msg_date`` to allow per-day backfills and compaction."""
    rows = parse_messages(messages, STORED_USER_SCHEMA, message_day())
    return append_stream(
        rows, table, partition_by=["msg_date"], shared=True, every=every
    )


def start_chart_ingest(
    messages: DataFrame,
    table: Table,
    *,
    peak_as_text: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Append chart messages, including the message key."""
    return append_stream(
        parse_raw_chart_rows(messages, peak_as_text=peak_as_text), table, every=every
    )


def start_feed_ingest(
    messages: DataFrame, table: Table, schema: StructType, *, every: str | None = None
) -> StreamingQuery:
    """Append messages parsed with the given ``schema``, including the message key."""
    rows = parse_messages(
        messages, schema, key_text().alias("msg_key"), non_finite=True
    )
    return append_stream(rows, table, every=every)


def start_archive(
    messages: DataFrame, table: Table, *, shared: bool = False, every: str | None = None
) -> StreamingQuery:
    """Archive every message as raw bytes and decoded text, partitioned by topic and date.

    The archive retains all message columns, so it can replace a topic whose retention has expired.
    User erasure is only supported for ``shared`` archives.
    """
    rows = messages.select(
        "*",
        message_day(),
        key_text().alias("key_text"),
        value_text().alias("value_text"),
        octet_length("msg_value").alias("value_bytes"),
    )
    partition_columns = "topic", "msg_date"
    return append_stream(
        rows, table, partition_by=partition_columns, shared=shared, every=every
    )


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the user topic and return the flattened raw table."""
    table = Warehouse.scratch(spark).topic_table(USER_TOPIC)
    start_user_ingest(
        open_user_log(spark, data_dir).subscribe(USER_TOPIC), table
    ).awaitTermination()
    return flatten_structs(table.read())


def ingest_users_full_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all user topics with the full source schema and return the flattened table."""
    table = Warehouse.scratch(spark).raw.table("users_full")
    start_full_user_ingest(
        open_user_log(spark, data_dir).subscribe(), table
    ).awaitTermination()
    return flatten_structs(table.read())


def ingest_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the chart topic and return the raw table."""
    table = Warehouse.scratch(spark).topic_table(CHART_TOPIC)
    start_chart_ingest(
        open_chart_log(spark, data_dir).subscribe(CHART_TOPIC), table
    ).awaitTermination()
    return normalize_chart_columns(table.read())


def archive_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the user topics and return the decoded messages from the archive."""
    table = Warehouse.scratch(spark).raw.table("message_archive")
    start_archive(open_user_log(spark, data_dir).subscribe(), table).awaitTermination()
    # Spark reads empty-string partition values back as null, so restore empty topic names.
    archive = table.read().fillna({"topic": ""})
    columns = "message_id", "topic", "msg_date", "key_text", "value_text", "value_bytes"
    return archive.select(*columns)
