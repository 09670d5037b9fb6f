"""Idempotent ingestion that deduplicates producer retries and topic replays.

Messages are deduplicated against the target table, so there is no state store to grow or expire.
Duplicates share a timestamp, so each batch is only checked against the date partitions it touches.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.times import day_end
from weirhouse.operators.messages import key_text, message_day, parse_messages, send_id
from weirhouse.schemas import LOG_POSITION_COLUMNS, STORED_USER_SCHEMA
from weirhouse.sources.datasets import open_user_log
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse
from weirhouse.streaming.sinks import (
    for_each_batch,
    build_partition_filter,
    get_checkpoint_path,
)

_DATE_COLUMN = "msg_date"


def start_retry_free_ingest(
    messages: DataFrame, table: Table, *, every: str | None = None
) -> StreamingQuery:
    """Append messages deduplicated by ``send_id``, however late or far apart duplicates arrive."""

    def parse_rows(df: DataFrame) -> DataFrame:
        metadata_columns = (
            "send_id",
            "topic",
            "msg_ts",
            key_text().alias("msg_key"),
            message_day(),
        )
        return parse_messages(df, STORED_USER_SCHEMA, *metadata_columns)

    def append_new_messages(batch: DataFrame, change_id: str) -> None:
        deduplicated = batch.select("*", send_id()).dropDuplicates(["send_id"])
        new_messages = deduplicated.join(
            _read_matching_partitions(batch, table), "send_id", "left_anti"
        )
        table.append(
            parse_rows(new_messages).hint("rebalance", _DATE_COLUMN), change_id
        )

    table.create(
        parse_rows(messages.select("*", send_id())).schema, partition_by=[_DATE_COLUMN]
    )
    return for_each_batch(
        messages, get_checkpoint_path(table), append_new_messages, every=every
    )


def start_replayable_ingest(
    messages: DataFrame, table: Table, load_number: int = 1, *, every: str | None = None
) -> StreamingQuery:
    """Append messages with their topic, partition and offset, skipping offsets already stored.

    Each ``load_number`` has its own checkpoint. If a checkpoint is lost, restart with the next
    number to replay the topics from the earliest offset and append only the missing messages.
    """

    def parse_rows(df: DataFrame) -> DataFrame:
        load_column = lit(load_number).alias("load_number")
        return parse_messages(
            df, STORED_USER_SCHEMA, *LOG_POSITION_COLUMNS, load_column, message_day()
        )

    def append_new_messages(batch: DataFrame, change_id: str) -> None:
        new_messages = batch.join(
            _read_matching_partitions(batch, table),
            list(LOG_POSITION_COLUMNS),
            "left_anti",
        )
        table.append(
            parse_rows(new_messages).hint("rebalance", _DATE_COLUMN), change_id
        )

    table.create(parse_rows(messages).schema, partition_by=[_DATE_COLUMN])
    checkpoint_path = get_checkpoint_path(table, f"load-{load_number}")
    return for_each_batch(messages, checkpoint_path, append_new_messages, every=every)


def _read_matching_partitions(batch: DataFrame, table: Table) -> DataFrame:
    return table.read().where(
        build_partition_filter(batch.select(message_day()), _DATE_COLUMN)
    )


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the user topics, dropping producer retries, and return the deduplicated rows."""
    table = Warehouse.scratch(spark).raw.table("user_sends")
    start_retry_free_ingest(
        open_user_log(spark, data_dir).subscribe(), table
    ).awaitTermination()
    return table.read().select(
        "topic", "msg_ts", "msg_key", "id", "uid", "address.country"
    )


def replay_after_lost_position(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 3, 16)
) -> DataFrame:
    """Load user topics through ``cutoff_date``, fully replay from a new checkpoint, and return the table."""
    table = Warehouse.scratch(spark).raw.table("users_by_position")
    messages = open_user_log(spark, data_dir).subscribe()
    initial_messages = messages.where(col("msg_ts") < day_end(cutoff_date))
    start_replayable_ingest(initial_messages, table, load_number=1).awaitTermination()
    start_replayable_ingest(messages, table, load_number=2).awaitTermination()
    return table.read().select(
        *LOG_POSITION_COLUMNS, "load_number", "uid", "address.country"
    )
