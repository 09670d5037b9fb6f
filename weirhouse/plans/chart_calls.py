"""Ingest song charts from the API into the chart topic, with one request per chart and date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    url_encode,
)

from weirhouse.operators.constants import create_local_dataframe
from weirhouse.plans.collect import run_collection
from weirhouse.schemas import CHART_TOPIC
from weirhouse.session import checkpoint
from weirhouse.sources.services import HEADERS_SCHEMA, HttpService, Service
from weirhouse.sources.topics import Broker
from weirhouse.sources.warehouse import Warehouse


def build_chart_days(
    spark: SparkSession, charts: Sequence[str], start: date, end: date
) -> DataFrame:
    """Return a ``(chart_name, chart_date)`` row for each chart and date in the inclusive range."""
    if end < start:
        raise ValueError("The last day must not lie before the first.")
    names = create_local_dataframe(
        spark, [(name,) for name in charts], "chart_name string"
    )
    return names.withColumn("chart_date", explode(sequence(lit(start), lit(end))))


def build_chart_requests(
    chart_days: DataFrame, url: str, headers: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Build one request per distinct ``(chart_name, chart_date)``, keeping both columns.

    In ``url``, ``{chart}`` is replaced by the percent-encoded name and ``{day}`` by the ISO date.
    """
    encoded_name = F.replace(url_encode("chart_name"), lit("+"), lit("%20"))
    url_with_date = F.replace(lit(url), lit("{day}"), col("chart_date").cast("string"))
    headers_col = array(*(struct(*map(lit, header)) for header in headers)).cast(
        HEADERS_SCHEMA
    )
    request_cols = {
        "request_id": monotonically_increasing_id(),
        "url": F.replace(url_with_date, lit("{chart}"), encoded_name),
        "headers": headers_col,
    }
    deduped = chart_days.select("chart_name", "chart_date").distinct()
    return checkpoint(
        deduped.sortWithinPartitions(*deduped.columns).withColumns(request_cols)
    )


def collect_charts(
    requests: DataFrame,
    broker: Broker,
    warehouse: Warehouse,
    topic: str = CHART_TOPIC,
    *,
    retries: int = HttpService.attempts - 1,
    retry_wait_seconds: float = HttpService.retry_wait_seconds,
    service: Service = HttpService(),
) -> DataFrame:
    """Send the requests, publish each entry unchanged with a null key, and return the outcomes.

    A live ``service`` retries a failed request up to ``retries`` times; a recorded service already
    includes its retries. Requests that still fail are recorded and do not block the others. Write
    failures raise an exception.
    """
    if retries < 0 or retry_wait_seconds < 0:
        raise ValueError("Neither the retries nor their delay may be negative.")
    if isinstance(service, HttpService):
        service = replace(
            service, attempts=retries + 1, retry_wait_seconds=retry_wait_seconds
        )
    return run_collection(requests, service, broker, warehouse, topic)
