"""Validation of user messages at ingestion, and reprocessing of messages with type mismatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    octet_length,
    reverse,
    size,
    split,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.nested import prune_schema
from weirhouse.functions.payloads import is_json
from weirhouse.operators.joins import union_all
from weirhouse.operators.messages import (
    has_mistyped_field,
    record_columns,
    record_field,
    value_text,
    with_mistyped_fields,
    with_parsed_record,
)
from weirhouse.schemas import MESSAGE_SCHEMA, STORED_USER_SCHEMA
from weirhouse.session import cached, run_concurrently
from weirhouse.sources.datasets import open_user_log
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse
from weirhouse.streaming.sinks import for_each_batch, get_checkpoint_path

_REPAIRABLE_SCHEMA = prune_schema(STORED_USER_SCHEMA, "id", "date_of_birth")

_ACCEPTED_COLUMNS = ("message_id", *STORED_USER_SCHEMA.names)
_QUARANTINE_COLUMNS = (
    *MESSAGE_SCHEMA.names,
    "reason",
    "uid",
    *_REPAIRABLE_SCHEMA.names,
)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages with the stored user schema and add a rejection ``reason``, null if valid.

    The first matching reason is used: ``no_value``, ``not_json``, ``not_object``, ``mistyped``
    or ``missing_key``. Undeclared fields never fail validation.
    """
    parse_error = when(is_json(value_text()), "not_object").otherwise("not_json")
    reason = (
        when(zeroifnull(octet_length("msg_value")) == 0, "no_value")
        .when(col("record").isNull(), parse_error)
        .when(has_mistyped_field(), "mistyped")
        .when(record_field("id").isNull() | record_field("uid").isNull(), "missing_key")
    )
    return with_parsed_record(messages, STORED_USER_SCHEMA).select(
        *MESSAGE_SCHEMA.names,
        reason.alias("reason"),
        *record_columns(STORED_USER_SCHEMA),
    )


def repair_messages(messages: DataFrame) -> DataFrame:
    """Return the messages with a mistyped id or birth date, reparsed leniently.

    The output schema matches ``validate_messages``. An id may be a string of up to nine digits, and
    a date may be ``dd/mm/yyyy``. ``reason`` stays ``mistyped`` unless both fields end up valid.
    """
    candidates = with_mistyped_fields(
        with_parsed_record(messages, _REPAIRABLE_SCHEMA), _REPAIRABLE_SCHEMA
    )
    parsed = with_parsed_record(
        candidates.where(has_mistyped_field()).drop("record"), STORED_USER_SCHEMA
    )

    def extract_if_matches(field: str, pattern: str) -> Column:
        raw_value = try_element_at("mistyped", lit(field))
        return when(raw_value.rlike(rf"\A{pattern}\z"), raw_value)

    day_first_date = extract_if_matches("date_of_birth", "[0-9]{2}/[0-9]{2}/[0-9]{4}")
    repairs = {
        "id": extract_if_matches("id", "[0-9]{1,9}").cast("int"),
        "date_of_birth": array_join(reverse(split(day_first_date, "/")), "-").try_cast(
            "date"
        ),
    }
    repair_count = sum(repair.isNotNull().cast("int") for repair in repairs.values())
    fields = {name: coalesce(name, repair) for name, repair in repairs.items()}
    return (
        parsed.select(
            *MESSAGE_SCHEMA.names, "mistyped", *record_columns(STORED_USER_SCHEMA)
        )
        .withColumns(
            {**fields, "reason": when(repair_count < size("mistyped"), "mistyped")}
        )
        .drop("mistyped")
    )


def start_validating_ingest(
    messages: DataFrame, accepted: Table, quarantine: Table, *, every: str | None = None
) -> StreamingQuery:
    """Append valid messages to ``accepted`` and invalid ones, with raw payloads, to ``quarantine``."""
    return _start_routing(validate_messages(messages), accepted, quarantine, every)


def start_reprocessing(
    messages: DataFrame, repaired: Table, quarantine: Table, *, every: str | None = None
) -> StreamingQuery:
    """Append the mistyped messages that can be fixed to ``repaired``; quarantine those that cannot."""
    return _start_routing(repair_messages(messages), repaired, quarantine, every)


def _start_routing(
    validated: DataFrame, accepted: Table, quarantine: Table, every: str | None
) -> StreamingQuery:
    is_rejected = col("reason").isNotNull()
    accepted.create(validated.select(*_ACCEPTED_COLUMNS).schema)
    quarantine.create(validated.select(*_QUARANTINE_COLUMNS).schema)

    def route_batch(batch: DataFrame, change_id: str) -> None:
        with cached(batch):
            run_concurrently(
                validated.sparkSession,
                lambda: accepted.append(batch.where(~is_rejected), change_id),
                lambda: quarantine.append(batch.where(is_rejected), change_id),
            )

    # Keep raw payloads only for rejected messages; keeping all would double the cached batch size.
    pruned = validated.withColumn("msg_value", when(is_rejected, col("msg_value")))
    return for_each_batch(
        pruned, get_checkpoint_path(quarantine), route_batch, every=every
    )


def ingest_users_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and ingest the user topics; return each message's destination and rejection reason."""
    raw = Warehouse.scratch(spark).raw
    accepted = raw.table("valid_users")
    quarantine = raw.table("quarantine")
    messages = open_user_log(spark, data_dir).subscribe()
    start_validating_ingest(messages, accepted, quarantine).awaitTermination()
    return union_all(
        accepted.read().withColumn("destination", lit("raw")),
        quarantine.read().withColumn("destination", lit("quarantine")),
    ).select("message_id", "destination", "reason", "uid")


def reprocess_mistyped_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess mistyped messages from the user topics and return them with a ``repaired`` flag."""
    raw = Warehouse.scratch(spark).raw
    repaired = raw.table("valid_users")
    quarantine = raw.table("beyond_repair")
    messages = open_user_log(spark, data_dir).subscribe()
    start_reprocessing(messages, repaired, quarantine).awaitTermination()
    return union_all(
        repaired.read().withColumn("repaired", lit(True)),
        quarantine.read().withColumn("repaired", lit(False)),
    ).select("message_id", "uid", "id", "date_of_birth", "repaired")
