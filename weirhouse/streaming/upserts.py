"""Streaming upserts that keep the latest message per key by send time, regardless of arrival order.

Tables are merge-on-read: each batch is deduplicated and appended, readers select the latest row per
key, and compaction drops superseded rows every ``compact_every`` batches. This keeps small batches
cheap regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirhouse.operators.messages import key_text, message_day, parse_selected_fields
from weirhouse.operators.ranking import latest
from weirhouse.plans.dimensions import drop_deleted_users
from weirhouse.schemas import DIMENSION_PATHS, TIME_ORDER_COLUMNS, chart_entry_schema
from weirhouse.sources.datasets import open_chart_log, split_into_streams, open_user_log
from weirhouse.sources.feeds import parse_user_events, normalize_chart_columns
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse
from weirhouse.streaming.sinks import (
    COMPACT_EVERY,
    TOPIC_FEED,
    append_and_compact,
    for_each_batch,
    get_checkpoint_path,
)

_CHART_ENTRY_KEYS = ("chart_date", "chart_key", "artist_and_title")


def start_user_upsert(
    messages: DataFrame,
    table: Table,
    *,
    compact_every: int = COMPACT_EVERY,
    feed: str = TOPIC_FEED,
    every: str | None = None,
) -> StreamingQuery:
    """Stream user updates and deletes into a dimension table, read by ``read_current_users``.

    A delete writes a tombstone containing only the uid and time, so an older update cannot restore
    the user. The user's earlier rows are removed by the next compaction.
    """
    events_df = parse_user_events(messages, DIMENSION_PATHS, *TIME_ORDER_COLUMNS)
    upsert = partial(_upsert, table.create(events_df.schema), ["uid"], compact_every)
    return for_each_batch(
        events_df, get_checkpoint_path(table, feed), upsert, every=every
    )


def read_current_users(table: Table) -> DataFrame:
    """Return the latest row per user written by ``start_user_upsert``, excluding deleted users."""
    return drop_deleted_users(latest(table.read(), ["uid"], TIME_ORDER_COLUMNS))


def start_chart_upsert(
    messages: DataFrame,
    table: Table,
    *,
    compact_every: int = COMPACT_EVERY,
    feed: str = TOPIC_FEED,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert chart entries into a table read by ``read_current_entries``. Other days are unchanged."""
    fields = "Artist and Title", "Pos", "Pts", "TPts"
    metadata_columns = (
        key_text().alias("chart_key"),
        message_day().alias("chart_date"),
        *TIME_ORDER_COLUMNS,
    )
    entries_df = normalize_chart_columns(
        parse_selected_fields(messages, chart_entry_schema(), fields, *metadata_columns)
    )
    valid_df = entries_df.dropna(subset="artist_and_title")
    upsert = partial(
        _upsert,
        table.create(valid_df.schema, _CHART_ENTRY_KEYS[:1]),
        _CHART_ENTRY_KEYS,
        compact_every,
    )
    return for_each_batch(
        valid_df, get_checkpoint_path(table, feed), upsert, every=every
    )


def read_current_entries(table: Table) -> DataFrame:
    """Return the latest entry per chart, day and song written by ``start_chart_upsert``."""
    return latest(table.read(), _CHART_ENTRY_KEYS, TIME_ORDER_COLUMNS)


def _upsert(
    table: Table,
    keys: Sequence[str],
    compact_every: int,
    batch_df: DataFrame,
    change_id: str,
) -> None:
    deduplicate = partial(latest, keys=keys, order=TIME_ORDER_COLUMNS)
    append_and_compact(
        table, deduplicate(batch_df), deduplicate, change_id, compact_every
    )


def dim_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user topics into a dimension table and return the current users."""
    table = Warehouse.scratch(spark).marts.table("dim_users_latest")
    for feed, messages in split_into_streams(open_user_log(spark, data_dir)).items():
        start_user_upsert(messages, table, feed=feed).awaitTermination()
    return read_current_users(table)


def chart_entries_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the chart topics into a table and return the current entries."""
    table = Warehouse.scratch(spark).marts.table("chart_entries")
    for feed, messages in split_into_streams(open_chart_log(spark, data_dir)).items():
        start_chart_upsert(messages, table, feed=feed).awaitTermination()
    return read_current_entries(table).select(
        "chart_key",
        "chart_date",
        "artist_and_title",
        "message_id",
        "pos",
        "pts",
        "total_pts",
    )
