"""Publish tables to topics, one JSON message per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from weirhouse.functions.nested import flatten_structs
from weirhouse.functions.payloads import json_field_count
from weirhouse.operators.messages import (
    encode,
    key_text,
    parse_messages,
    parse_selected_fields,
    value_text,
)
from weirhouse.schemas import (
    CHART_TOPIC,
    SOURCE_USER_SCHEMA,
    USER_TOPIC,
    chart_entry_schema,
)
from weirhouse.sources.datasets import read_table, create_scratch_broker
from weirhouse.sources.feeds import chart_messages, normalize_chart_columns
from weirhouse.sources.topics import Broker


def publish_rows(
    df: DataFrame, broker: Broker, topic: str, key: str | None = None
) -> None:
    """Publish rows of any schema. Rows with the same ``key`` value share a topic partition."""
    broker.publish(topic, encode(df, key))


def publish_entries(
    entries: DataFrame, broker: Broker, topic: str = CHART_TOPIC, key: str | None = None
) -> None:
    """Publish fetched chart entries using their wire-format field names."""
    broker.publish(topic, chart_messages(entries, key))


def _wire_format_columns() -> tuple[Column, Column]:
    return json_field_count(value_text()).alias("field_count"), value_text().alias(
        "msg_json"
    )


def publish_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``user_records`` and read each message back as raw JSON and flattened fields."""
    broker = create_scratch_broker(spark)
    publish_rows(read_table(spark, data_dir, "user_records"), broker, USER_TOPIC)
    return flatten_structs(
        parse_messages(
            broker.read(USER_TOPIC),
            SOURCE_USER_SCHEMA,
            *_wire_format_columns(),
            non_finite=True,
        )
    )


def publish_users_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``user_records`` keyed by uid and return each message with its key and partition."""
    broker = create_scratch_broker(spark)
    publish_rows(
        read_table(spark, data_dir, "user_records"), broker, USER_TOPIC, key="uid"
    )
    paths = "id", "uid", "email", "address.country"
    metadata_cols = key_text().alias("msg_key"), "msg_partition"
    return parse_selected_fields(
        broker.read(USER_TOPIC), SOURCE_USER_SCHEMA, paths, *metadata_cols
    )


def publish_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``chart_rows`` and read each message back as raw JSON and parsed fields."""
    broker = create_scratch_broker(spark)
    publish_entries(read_table(spark, data_dir, "chart_rows"), broker)
    schema = chart_entry_schema(peak_as_text=True)
    return normalize_chart_columns(
        parse_messages(
            broker.read(CHART_TOPIC), schema, "topic", *_wire_format_columns()
        )
    )
