"""Call an API, log the outcome of each request, and publish the returned records."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    current_timestamp,
    explode,
    from_json,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from weirhouse.functions.payloads import (
    is_json,
    json_field_count,
    json_record_count,
    json_records,
    json_type,
)
from weirhouse.operators.joins import deterministic_salt
from weirhouse.operators.messages import key_text, parse_selected_fields
from weirhouse.schemas import SOURCE_USER_SCHEMA, USER_TOPIC
from weirhouse.session import checkpoint
from weirhouse.sources.datasets import read_table, create_scratch_broker
from weirhouse.sources.services import RecordedService, Service
from weirhouse.sources.topics import Broker
from weirhouse.sources.warehouse import Warehouse

OUTCOMES_TABLE = "fetch_outcomes"

# Response columns to retain. The first two define the sort order of a request's responses.
_RESPONSE_COLUMNS = ("attempt", "response_id", "http_status", "failure", "record_count")


def has_ok_status() -> Column:
    """Return whether the HTTP status is below 400, or null if the status is missing."""
    return col("http_status") < 400


def is_successful() -> Column:
    """Return whether a response has a status below 400 and a valid JSON body. Never null."""
    return when(has_ok_status(), is_json(col("body"))).otherwise(False)


def call_outcomes(
    requests: DataFrame, responses: DataFrame, keep: Sequence[str] = ("url",)
) -> DataFrame:
    """Classify each request by its first successful response, or its last if none succeeded.

    ``outcome`` is ``no_response``, ``no_answer``, ``http_error``, ``bad_json``, ``empty`` or
    ``ok``. ``attempts`` counts responses up to and including the selected one. ``keep`` lists
    additional ``requests`` columns to return. Response bodies are never shuffled.
    """
    record_count = col("record_count")
    outcome = (
        when(col("attempts").isNull(), "no_response")
        .when(col("http_status").isNull(), "no_answer")
        .when(~has_ok_status(), "http_error")
        .when(record_count.isNull(), "bad_json")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    return requests.join(
        _select_final_responses(responses), "request_id", "left"
    ).select(
        "request_id",
        *keep,
        zeroifnull("attempts").alias("attempts"),
        "http_status",
        outcome.alias("outcome"),
        zeroifnull(record_count).alias("record_count"),
        "response_id",
        "failure",
    )


def _select_final_responses(responses: DataFrame) -> DataFrame:
    """Return one response per request, with ``attempts`` and, if successful, ``record_count``."""
    record_count = when(has_ok_status(), json_record_count(col("body")))
    summaries = checkpoint(
        responses.withColumn("record_count", record_count)
        .select("request_id", *_RESPONSE_COLUMNS)
        .distinct()
    ).withColumn("salt", deterministic_salt(responses, "response_id"))
    response = struct(*_RESPONSE_COLUMNS)
    first_success = F.min(when(col("record_count").isNotNull(), response))
    # Salt the join to avoid skew, replicating each final response only to its request's salts.
    final_responses = summaries.groupBy("request_id").agg(
        coalesce(first_success, F.max(response)).alias("deciding"),
        collect_set("salt").alias("salt"),
    )
    return (
        summaries.join(
            final_responses.withColumn("salt", explode("salt")), ["request_id", "salt"]
        )
        .groupBy("request_id", "deciding")
        .agg(count_if(response <= col("deciding")).cast("int").alias("attempts"))
        .select("request_id", "attempts", "deciding.*")
    )


def deduplicate_bodies(responses: DataFrame) -> DataFrame:
    """Return ``response_id`` and ``body``, deduplicated by ``response_id``."""
    return responses.select("response_id", "body").dropDuplicates(["response_id"])


def split_records(bodies: DataFrame) -> DataFrame:
    """Explode valid JSON ``bodies`` into one row per record, in order, with no schema applied."""
    records = posexplode(json_records(col("body"))).alias("record_index", "record_json")
    return bodies.select("response_id", records)


def record_outcomes(
    requests: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append this run's outcomes to the outcomes table and return the stored rows."""
    run_id = uuid.uuid4().hex
    outcomes = call_outcomes(requests, responses).withColumns(
        {"run_id": lit(run_id), "recorded_at": current_timestamp()}
    )
    table = warehouse.raw.table(OUTCOMES_TABLE).create(outcomes.schema)
    table.append(outcomes, run_id)
    return table.read().where(col("run_id") == run_id).drop("run_id", "recorded_at")


def run_collection(
    requests: DataFrame,
    service: Service,
    broker: Broker,
    warehouse: Warehouse,
    topic: str = USER_TOPIC,
) -> DataFrame:
    """Fetch every request, publish each record as an unkeyed message, and return the outcomes.

    Failed requests are logged without failing the job; a failed write does fail it.
    """
    responses = service.fetch(requests)
    outcomes = record_outcomes(requests, responses, warehouse)
    ok_response_ids = outcomes.where(col("outcome") == "ok").select("response_id")
    # Deduplicate first so the join reuses that shuffle and bodies are shuffled only once.
    bodies = deduplicate_bodies(responses.where(has_ok_status()))
    messages = split_records(
        bodies.join(ok_response_ids, "response_id", "left_semi")
    ).select(
        lit(None).cast("binary").alias("msg_key"),
        col("record_json").cast("binary").alias("msg_value"),
    )
    broker.publish(topic, messages)
    return outcomes


def load_recorded_calls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Service]:
    """Return a dataset's requests and a service that replays their recorded responses."""
    requests = read_table(spark, data_dir, "api_requests").select(
        "request_id", "url", "headers"
    )
    return requests, RecordedService(read_table(spark, data_dir, "api_responses"))


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the outcome of each recorded request."""
    requests, service = load_recorded_calls(spark, data_dir)
    outcomes = record_outcomes(
        requests, service.fetch(requests), Warehouse.scratch(spark)
    )
    return outcomes.drop("response_id", "failure")


def split_response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record from successful responses with its JSON type, field count and uid."""
    record = col("record_json")
    successful = read_table(spark, data_dir, "api_responses").where(is_successful())
    return split_records(deduplicate_bodies(successful)).select(
        "response_id",
        "record_index",
        json_type(record).alias("record_kind"),
        json_field_count(record).alias("field_count"),
        from_json(record, "uid string")["uid"].alias("uid"),
        record,
    )


def collect_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records from the recorded API calls and read the messages back."""
    broker = create_scratch_broker(spark)
    run_collection(
        *load_recorded_calls(spark, data_dir), broker, Warehouse.scratch(spark)
    )
    paths = "id", "uid", "last_name", "address.country", "subscription.plan"
    return parse_selected_fields(
        broker.read(USER_TOPIC),
        SOURCE_USER_SCHEMA,
        paths,
        "topic",
        key_text().alias("msg_key"),
    )
