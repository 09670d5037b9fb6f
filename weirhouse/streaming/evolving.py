"""Ingestion with schema evolution: new producer fields become columns instead of being dropped.

Every undeclared leaf field gets a string column, so a later type change causes no data loss.
``consent.origin.form`` becomes ``extra__consent__origin__form``, and arrays are stored as JSON.
Column names are derived from the field path, which is also stored in the column comment, so a
restart only needs the table schema.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    desc,
    exists,
    lit,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weirhouse.functions.nested import (
    field_types,
    flatten_structs,
    leaf_types,
    plain_name,
)
from weirhouse.functions.payloads import has_object_at_path
from weirhouse.operators.messages import (
    parse_messages,
    record_columns,
    value_text,
    with_parsed_record,
    with_json_text_fields,
)
from weirhouse.operators.shapes import fields_by_shape
from weirhouse.schemas import STORED_USER_SCHEMA
from weirhouse.sources.datasets import split_into_streams, open_user_log
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse
from weirhouse.streaming.sinks import TOPIC_FEED, for_each_batch, get_checkpoint_path

EXTRA_PREFIX = "extra__"

_MESSAGE_METADATA_COLUMNS = ("message_id", "topic", "msg_ts")


class TooManyFieldsError(RuntimeError):
    """Raised when a batch would exceed a table's limit on extra columns."""


def start_evolving_ingest(
    messages: DataFrame,
    table: Table,
    schema: StructType = STORED_USER_SCHEMA,
    *,
    max_extra_columns: int = 5000,
    feed: str = TOPIC_FEED,
    every: str | None = None,
) -> StreamingQuery:
    """Append messages parsed with ``schema``, adding a column for each undeclared field.

    Fields are never dropped. If a producer sends so many distinct fields that the table would
    exceed ``max_extra_columns``, the stream fails before making any changes. Filter out that
    producer's messages or raise the limit to resume from the same batch.
    """
    table.create(parse_messages(messages, schema, *_MESSAGE_METADATA_COLUMNS).schema)

    def evolve_and_append(batch: DataFrame, change_id: str) -> None:
        paths = _evolve_schema(
            table, find_undeclared_fields(batch, schema), max_extra_columns
        )
        table.append(_to_wide_rows(batch, schema, paths), change_id)

    return for_each_batch(
        messages, get_checkpoint_path(table, feed), evolve_and_append, every=every
    )


def _evolve_schema(
    table: Table, leaf_paths: DataFrame, limit: int
) -> dict[str, list[str] | None]:
    """Add missing columns for ``leaf_paths`` and return the field path of every extra column.

    A path is None only if the table format dropped the column comment and it is not in ``leaf_paths``.
    """
    extra_fields = (
        field for field in table.read().schema if field.name.startswith(EXTRA_PREFIX)
    )
    existing = {
        field.name: json.loads(field.metadata.get("comment", "null"))
        for field in extra_fields
    }
    incoming = {extra_column(names): names for (names,) in leaf_paths.take(limit + 1)}
    paths = existing | incoming
    if len(paths) > limit:
        raise TooManyFieldsError(
            f"{table.name} would need more than {limit} extra columns."
        )
    if new_columns := {
        column: json.dumps(incoming[column])
        for column in incoming
        if column not in existing
    }:
        table.add_text_columns(new_columns)
    return paths


def _to_wide_rows(
    batch: DataFrame, schema: StructType, paths: Mapping[str, list[str] | None]
) -> DataFrame:
    """Parse the batch into the evolved schema, extracting the extra columns from ``paths``."""
    payload = when(col("record").isNotNull(), value_text())

    def build_extra_column(column: str) -> Column:
        if paths[column] is None:
            return lit(None).cast("string").alias(column)
        # Null out objects, since their members get their own columns. Distinguishing an object
        # from a string requires another parse, so only check values that start with "{".
        text = col(column)
        non_object_text = when(~has_object_at_path(payload, paths[column]), text)
        leaf_value = when(text.startswith("{"), non_object_text).otherwise(text)
        return leaf_value.alias(column, metadata={"comment": json.dumps(paths[column])})

    known_paths = {
        column: names for column, names in paths.items() if names is not None
    }
    rows = with_json_text_fields(
        with_parsed_record(batch, schema), payload, known_paths
    )
    return rows.select(
        *_MESSAGE_METADATA_COLUMNS,
        *record_columns(schema),
        *map(build_extra_column, paths),
    )


def find_undeclared_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return the paths (``names``) of leaf fields not covered by ``schema``, most frequent first."""
    names = col("names")
    field_paths = lit([path.split(".") for path, _ in field_types(schema)])
    leaf_paths = lit([path.split(".") for path in leaf_types(schema)])
    is_under_declared_leaf = exists(
        leaf_paths, lambda leaf: F.slice(names, 1, size(leaf)) == leaf
    )
    return (
        fields_by_shape(messages, count("*").alias("messages"))
        .where(~col("json_type").isin("object", "null"))
        .where(~array_contains(field_paths, names) & ~is_under_declared_leaf)
        .groupBy(names)
        .agg(F.sum("messages").alias("messages"))
        .orderBy(desc("messages"), names)
        .select(names)
    )


def extra_column(names: Sequence[str]) -> str:
    """Return the column name for the undeclared field with path segments ``names``."""
    return EXTRA_PREFIX + "__".join(map(plain_name, names))


def ingest_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the user topics with schema evolution and return the flattened table."""
    table = Warehouse.scratch(spark).raw.table("users_evolving")
    for feed, messages in split_into_streams(open_user_log(spark, data_dir)).items():
        start_evolving_ingest(messages, table, feed=feed).awaitTermination()
    return flatten_structs(table.read())
