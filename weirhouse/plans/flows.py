"""End-to-end pipeline entry points for scheduled runs. Each run appends to existing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirhouse.operators.joins import merge_counts_by_key
from weirhouse.plans.collect import load_recorded_calls, run_collection
from weirhouse.plans.marts import Marts
from weirhouse.plans.publish import publish_entries, publish_rows
from weirhouse.schemas import CHART_TOPIC, USER_TOPIC
from weirhouse.sources.datasets import read_table, create_scratch_broker
from weirhouse.sources.feeds import normalize_chart_columns
from weirhouse.sources.services import Service
from weirhouse.sources.tables import Table
from weirhouse.sources.topics import Broker
from weirhouse.sources.warehouse import Warehouse
from weirhouse.streaming.ingest import (
    start_chart_ingest,
    start_feed_ingest,
    start_user_ingest,
)


def run_user_flow(
    requests: DataFrame,
    service: Service,
    broker: Broker,
    warehouse: Warehouse,
    topic: str = USER_TOPIC,
) -> Marts:
    """Collect users, publish them, ingest the topic's backlog and refresh the marts."""
    run_collection(requests, service, broker, warehouse, topic)
    raw_table = warehouse.topic_table(topic)
    start_user_ingest(broker.subscribe(topic), raw_table).awaitTermination()
    return Marts(warehouse).refresh(raw_table.read())


def run_chart_flow(
    entries: DataFrame, broker: Broker, warehouse: Warehouse, topic: str = CHART_TOPIC
) -> Table:
    """Publish chart entries keyed by chart name and ingest them with peak positions as strings."""
    publish_entries(entries, broker, topic, key="chart_name")
    raw_table = warehouse.topic_table(topic)
    start_chart_ingest(
        broker.subscribe(topic), raw_table, peak_as_text=True
    ).awaitTermination()
    return raw_table


def run_feed(
    df: DataFrame,
    broker: Broker,
    topic: str,
    table: Table,
    *,
    key: str | None = None,
    schema: StructType | None = None,
) -> Table:
    """Publish a DataFrame and ingest it using ``schema``, which defaults to ``df.schema``."""
    publish_rows(df, broker, topic, key)
    start_feed_ingest(
        broker.subscribe(topic), table, schema or df.schema
    ).awaitTermination()
    return table


def user_flow_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user flow on the recorded API calls and return both marts' counts per country."""
    requests, service = load_recorded_calls(spark, data_dir)
    marts = run_user_flow(
        requests, service, create_scratch_broker(spark), Warehouse.scratch(spark)
    )
    return merge_counts_by_key(
        "country", marts.country_fact.read(), marts.dimension_counts()
    )


def chart_flow_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chart flow on ``chart_rows`` and return the raw table."""
    entries = read_table(spark, data_dir, "chart_rows")
    raw_table = run_chart_flow(
        entries, create_scratch_broker(spark), Warehouse.scratch(spark)
    )
    return normalize_chart_columns(raw_table.read())


def event_topic_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``events`` keyed by user, ingest the topic, and return the raw table."""
    events = read_table(spark, data_dir, "events")
    table = Warehouse.scratch(spark).topic_table("events")
    return run_feed(
        events, create_scratch_broker(spark), "events", table, key="user_id"
    ).read()
