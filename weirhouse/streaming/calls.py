"""Streaming join of API requests and their responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.times import (
    COLLECTION_INTERVAL,
    floor_div,
    to_micros,
    micros_between,
    utc_day,
)
from weirhouse.operators.joins import salted_lookup_join, union_all
from weirhouse.session import cached
from weirhouse.sources.datasets import stream_table
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse
from weirhouse.streaming.sinks import (
    COMPACT_EVERY,
    append_and_compact,
    for_each_batch,
    build_partition_filter,
    get_checkpoint_path,
)

EVENTS_TABLE = "call_events"
MATCHES_TABLE = "call_matches"

_DATE_COLUMN = "request_date"
_REQUEST_COLUMNS = ("request_id", "collector", "requested_at")
_RESPONSE_COLUMNS = ("request_id", "response_id", "http_status", "finished_at")


def build_call_events(
    requests: DataFrame, responses: DataFrame, timeout: timedelta
) -> DataFrame:
    """Union requests and responses, with one row for each ``request_date`` they could match on.

    A response within ``timeout`` after midnight UTC is also assigned to the previous day.
    """
    finished_at = col("finished_at")
    earliest_request_ts = timestamp_micros(
        unix_micros(finished_at) - to_micros(timeout)
    )
    candidate_dates = sequence(utc_day(earliest_request_ts), utc_day(finished_at))
    return union_all(
        requests.select(
            *_REQUEST_COLUMNS, utc_day(col("requested_at")).alias(_DATE_COLUMN)
        ),
        responses.select(
            *_RESPONSE_COLUMNS, explode(candidate_dates).alias(_DATE_COLUMN)
        ),
    )


def match_calls(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Left join requests to responses within ``timeout``, with nulls for unmatched requests."""
    requests = events.where(col("requested_at").isNotNull()).select(
        *_REQUEST_COLUMNS, _DATE_COLUMN
    )
    responses = events.where(col("response_id").isNotNull()).select(*_RESPONSE_COLUMNS)
    wait_micros = micros_between(col("requested_at"), col("finished_at"))
    within_timeout = wait_micros.between(0, to_micros(timeout))
    matches = (
        salted_lookup_join(responses, requests, ["request_id"], "inner")
        .where(within_timeout)
        .distinct()
    )
    unmatched = requests.join(
        matches.select("request_id").distinct(), "request_id", "left_anti"
    )
    wait_ms = floor_div(wait_micros, 1000).alias("wait_ms")
    return union_all(matches, unmatched).select(
        "request_id", "response_id", "collector", "http_status", wait_ms, _DATE_COLUMN
    )


def start_call_matching(
    requests: DataFrame,
    responses: DataFrame,
    events_table: Table,
    matches_table: Table,
    *,
    timeout: timedelta = COLLECTION_INTERVAL,
    compact_every: int = COMPACT_EVERY,
    every: str | None = None,
) -> StreamingQuery:
    """Join requests and responses in any arrival order; ``read_current_matches`` reads the result.

    Both sides are stored in ``events_table``, without their bodies. A stream-stream outer join
    would delay the latest requests and drop late responses. Here, unmatched requests are emitted
    immediately. Each micro-batch looks up only the other side of the join for its own request IDs
    and appends the results. Superseded rows are removed every ``compact_every`` batches.
    """
    events = build_call_events(requests, responses, timeout)
    events_table.create(events.schema, partition_by=[_DATE_COLUMN])
    matches_table.create(
        match_calls(events_table.read(), timeout).schema, partition_by=[_DATE_COLUMN]
    )

    def process_batch(batch: DataFrame, change_id: str) -> None:
        with cached(batch):
            events_table.append(batch.hint("rebalance", _DATE_COLUMN), change_id)
            candidates = union_all(
                batch, _find_matching_events(events_table.read(), batch)
            ).distinct()
            with cached(candidates):
                matches = match_calls(candidates, timeout)
                append_and_compact(
                    matches_table, matches, _reconcile_matches, change_id, compact_every
                )

    return for_each_batch(
        events, get_checkpoint_path(matches_table), process_batch, every=every
    )


def read_current_matches(matches_table: Table) -> DataFrame:
    """Return one row per match, plus one with a null response for each unmatched request."""
    return _reconcile_matches(matches_table.read()).drop(_DATE_COLUMN)


def _reconcile_matches(appended: DataFrame) -> DataFrame:
    deduplicated = appended.distinct()
    is_match = col("response_id").isNotNull()
    matched_ids = deduplicated.where(is_match).select("request_id").distinct()
    unmatched = deduplicated.where(~is_match).join(
        matched_ids, "request_id", "left_anti"
    )
    return union_all(deduplicated.where(is_match), unmatched)


def _find_matching_events(events: DataFrame, batch: DataFrame) -> DataFrame:
    """Return stored responses to the batch's requests, and stored requests for its responses."""
    request_id = col("request_id")
    is_call = col("requested_at").isNotNull()
    min_id, max_id = batch.agg(F.min(request_id), F.max(request_id)).first()
    pruned = events.where(
        build_partition_filter(batch, _DATE_COLUMN) & request_id.between(min_id, max_id)
    )
    join_keys = batch.select(request_id, (~is_call).alias("is_call")).distinct()
    candidates = pruned.withColumn("is_call", is_call)
    return salted_lookup_join(
        candidates, join_keys, join_keys.columns, "left_semi"
    ).drop("is_call")


def stream_request_response_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded requests and responses, and return the matches and unmatched requests."""
    warehouse = Warehouse.scratch(spark)
    matches_table = warehouse.marts.table(MATCHES_TABLE)
    start_call_matching(
        stream_table(spark, data_dir, "api_requests"),
        stream_table(spark, data_dir, "api_responses"),
        warehouse.raw.table(EVENTS_TABLE),
        matches_table,
    ).awaitTermination()
    return read_current_matches(matches_table)
