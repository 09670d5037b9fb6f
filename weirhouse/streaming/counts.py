"""Fact tables maintained by streaming aggregations.

These queries do not use watermarks, because every message must be counted however late it arrives.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, unix_micros, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weirhouse.functions.payloads import is_json_object
from weirhouse.functions.times import COLLECTION_INTERVAL, floor_to, utc_day
from weirhouse.operators.joins import merge_counts_by_key
from weirhouse.operators.messages import parse_selected_fields, value_text
from weirhouse.schemas import ACTIVE, STORED_USER_SCHEMA, TIME_ORDER_COLUMNS, USER_TOPIC
from weirhouse.sources.datasets import open_user_log
from weirhouse.sources.feeds import parse_user_events
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse
from weirhouse.streaming.retractions import retractions
from weirhouse.streaming.sinks import (
    COMPACT_EVERY,
    STATE_PARTITIONS_KEY,
    for_each_batch,
    merge,
    get_checkpoint_path,
)

# Each task emits one partial aggregate per country, so the state stays small at any input volume.
_SMALL_STATE_CONF = {STATE_PARTITIONS_KEY: "4"}

_WINDOW_KEYS = ("window_date", "topic", "window_start")
_USER_COUNTS_SCHEMA = "country string, user_count bigint, active_users bigint"


def start_country_counts(
    messages: DataFrame, table: Table, *, every: str | None = None
) -> StreamingQuery:
    """Maintain message counts per country, equivalent to ingesting and rebuilding the fact table."""
    countries = parse_selected_fields(messages, STORED_USER_SCHEMA, ["address.country"])
    counts = countries.groupBy("country").agg(count("*").alias("count_by_country"))
    return for_each_batch(
        counts,
        get_checkpoint_path(table.create(counts.schema)),
        lambda totals, _: table.overwrite(totals),
        mode="complete",
        state_settings=_SMALL_STATE_CONF,
        every=every,
    )


def start_throughput(
    messages: DataFrame,
    table: Table,
    *,
    window: timedelta = COLLECTION_INTERVAL,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of messages, unparseable messages and bytes per topic and event-time window.

    The table is the only state. Each micro-batch merges its totals into the affected date partitions.
    """
    window_start = floor_to(col("msg_ts"), window)
    measures = {
        "message_count": lit(1),
        "unreadable": (~is_json_object(value_text())).cast("int"),
        "value_bytes": zeroifnull(octet_length("msg_value")),
    }
    rows = messages.withColumns(
        {"window_date": utc_day(window_start), "window_start": window_start, **measures}
    )

    def sum_by_window(df: DataFrame) -> DataFrame:
        return df.groupBy(*_WINDOW_KEYS).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    def merge_batch(batch: DataFrame, change_id: str) -> None:
        merge(table, sum_by_window(batch), _WINDOW_KEYS, sum_by_window, change_id)

    table.create(sum_by_window(rows).schema, partition_by=_WINDOW_KEYS[:1])
    return for_each_batch(
        rows.select(*_WINDOW_KEYS, *measures),
        get_checkpoint_path(table),
        merge_batch,
        every=every,
    )


def start_current_country_counts(
    messages: DataFrame,
    table: Table,
    *,
    compact_every: int = COMPACT_EVERY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain total and active user counts per country, based on each user's latest state.

    User state is stored in a table under the checkpoint directory. Each micro-batch scans it for
    the users in that batch and appends their new state; superseded rows are compacted away every
    ``compact_every`` batches. A state change emits a delta of -1 for the old count and +1 for the
    new one, and the summed deltas are added to the stored counts.
    """
    events = parse_user_events(
        messages, ["address.country", "subscription.status"], *TIME_ORDER_COLUMNS
    )
    states = events.select(
        "uid",
        unix_micros("msg_ts").alias("sent_at"),
        "message_id",
        "deleted",
        "country",
        col("status").eqNullSafe(ACTIVE).alias("active"),
    )
    checkpoint_path = get_checkpoint_path(
        table.create(StructType.fromDDL(_USER_COUNTS_SCHEMA))
    )
    state_table = table.companion("states", checkpoint_path).create(states.schema)

    @contextmanager
    def compute_deltas(batch: DataFrame, change_id: str) -> Iterator[DataFrame]:
        order_by = "sent_at", "message_id"
        with retractions(
            batch, "uid", order_by, state_table, change_id, compact_every
        ) as deltas:
            yield deltas.where(~col("deleted")).selectExpr(
                "country", "step AS user_count", "step * int(active) AS active_users"
            )

    def apply_deltas(deltas: DataFrame, change_id: str) -> None:
        table.rewrite(
            lambda existing: merge_counts_by_key("country", existing, deltas).where(
                "user_count > 0"
            ),
            change_id,
        )

    return for_each_batch(
        states, checkpoint_path, apply_deltas, through=compute_deltas, every=every
    )


def stream_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user topic into the country fact table and return its rows."""
    table = Warehouse.scratch(spark).marts.table("fct_country_count_live")
    start_country_counts(
        open_user_log(spark, data_dir).subscribe(USER_TOPIC), table
    ).awaitTermination()
    return table.read()


def stream_window_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user topics and return their throughput per ten-minute window."""
    table = Warehouse.scratch(spark).marts.table("fct_throughput")
    start_throughput(
        open_user_log(spark, data_dir).subscribe(), table
    ).awaitTermination()
    return table.read().drop("window_date")


def stream_current_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user topics and return user counts by current country."""
    table = Warehouse.scratch(spark).marts.table("fct_current_users")
    start_current_country_counts(
        open_user_log(spark, data_dir).subscribe(), table
    ).awaitTermination()
    return table.read()
