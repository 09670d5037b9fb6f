"""API reliability metrics for collectors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    try_parse_url,
    when,
    zeroifnull,
)

from weirhouse.functions.times import (
    COLLECTION_INTERVAL,
    slot_number,
    slot_start,
    utc_day,
)
from weirhouse.operators.joins import salted_lookup_join
from weirhouse.plans.collect import call_outcomes, has_ok_status, is_successful
from weirhouse.sources.datasets import read_table

# Inclusive bounds on the number of records a single user API call can request.
COUNT_RANGE = (1, 100_000)

_COLLECTOR_DAY_KEYS = ["collector", "request_date"]


def daily_health(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute request counts by outcome and exact p95 latency per collector and day."""
    calls = requests.select(
        "request_id", "collector", utc_day(col("requested_at")).alias("request_date")
    )
    outcomes = responses.groupBy("request_id").agg(
        bool_or(is_successful()).alias("succeeded"),
        (F.min("response_id") < F.max("response_id")).alias("retried"),
    )
    counts = (
        calls.join(outcomes, "request_id", "left")
        .groupBy(*_COLLECTOR_DAY_KEYS)
        .agg(
            count("*").alias("requests"),
            count_if("succeeded").alias("succeeded"),
            count_if("retried").alias("retried"),
            count_if(col("retried").isNull()).alias("unanswered"),
        )
    )
    timings = (
        responses.select("request_id", "response_id", "elapsed_ms").dropna().distinct()
    )
    latency = _compute_p95_latency(
        salted_lookup_join(timings, calls, ["request_id"], "inner")
    )
    return counts.join(latency, _COLLECTOR_DAY_KEYS, "left")


def _compute_p95_latency(timings: DataFrame) -> DataFrame:
    """Compute nearest-rank p95 latency from a histogram with one row per distinct millisecond."""
    window = Window.partitionBy(*_COLLECTOR_DAY_KEYS)
    reaches_p95 = (
        F.sum("count").over(window.orderBy("elapsed_ms")) * 100
        >= F.sum("count").over(window) * 95
    )
    return (
        timings.groupBy(*_COLLECTOR_DAY_KEYS, "elapsed_ms")
        .count()
        .withColumn("reached", reaches_p95)
        .where("reached")
        .groupBy(*_COLLECTOR_DAY_KEYS)
        .agg(F.min("elapsed_ms").alias("p95_ms"))
    )


def find_missed_slots(
    requests: DataFrame, responses: DataFrame, interval: timedelta = COLLECTION_INTERVAL
) -> DataFrame:
    """Find ranges of consecutive slots in which a collector got no response with status below 400.

    A collector is expected to run in every slot from its first request to its last. Gaps are
    derived from the successful slots around them, so empty slots are never materialized.
    """
    outcomes = responses.groupBy("request_id").agg(
        bool_or(has_ok_status()).alias("served")
    )
    slots = (
        requests.join(outcomes, "request_id", "left")
        .groupBy("collector", slot_number(col("requested_at"), interval).alias("slot"))
        .agg((count_if("served") > 0).alias("served"), count("*").alias("requests"))
    )
    slot_window = Window.partitionBy("collector").orderBy("slot")
    # Each row also covers the empty slots that follow it. A successful slot starts a new group.
    gaps = (
        slots.withColumns(
            {
                "run": count_if("served").over(slot_window),
                "until": coalesce(lead("slot").over(slot_window), col("slot") + 1),
            }
        )
        .groupBy("collector", "run")
        .agg(
            F.min(col("slot") + col("served").cast("int")).alias("since"),
            F.max("until").alias("until"),
            F.sum(when(col("served"), 0).otherwise(col("requests"))).alias(
                "failed_requests"
            ),
        )
    )
    return gaps.where(col("since") < col("until")).select(
        "collector",
        slot_start(col("since"), interval).alias("gap_start"),
        slot_start(col("until"), interval).alias("gap_end"),
        (col("until") - col("since")).alias("missed_slots"),
        "failed_requests",
    )


def compute_record_shortfalls(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare records requested via ``?count=`` with records delivered, per collector.

    Calls with a count the API rejects are ``invalid_calls`` and add nothing to the requested total.
    ``short_calls`` are valid calls that returned fewer records than requested, or none.
    """
    count_param = try_parse_url("url", lit("QUERY"), lit("count"))
    parsed_count = when(count_param.rlike(r"\A[0-9]+\z"), count_param.try_cast("int"))
    requested = col("asked")
    delivered = col("record_count")
    requests_with_count = requests.where(count_param.isNotNull()).withColumn(
        "asked", when(parsed_count.between(*COUNT_RANGE), parsed_count)
    )
    return (
        call_outcomes(requests_with_count, responses, keep=["collector", "asked"])
        .groupBy("collector")
        .agg(
            count("*").alias("calls"),
            count_if(requested.isNull()).alias("invalid_calls"),
            count_if(delivered < requested).alias("short_calls"),
            zeroifnull(F.sum(requested)).alias("records_asked"),
            F.sum(delivered).alias("records_delivered"),
        )
    )


def _read_api_calls(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "api_requests"), read_table(
        spark, data_dir, "api_responses"
    )


def collector_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily collector health metrics from the API call logs."""
    return daily_health(*_read_api_calls(spark, data_dir))


def collector_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested versus delivered records per collector from the API call logs."""
    return compute_record_shortfalls(*_read_api_calls(spark, data_dir))


def missed_collection_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed ten-minute collection slots from the API call logs."""
    return find_missed_slots(*_read_api_calls(spark, data_dir))
