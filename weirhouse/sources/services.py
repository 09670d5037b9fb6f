"""API clients that fetch responses for a DataFrame of requests, over HTTP or from recorded data."""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from weirhouse.operators.constants import create_local_dataframe
from weirhouse.session import checkpoint, register_module_by_value

register_module_by_value(__name__)

TIMEOUT_SECONDS = 10
HEADERS_SCHEMA = "array<struct<header_name string, header_value string>>"

_READ_BYTES = 1 << 16
_REQUEST_SCHEMA = f"request_id bigint, url string, headers {HEADERS_SCHEMA}"
_ATTEMPT_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "attempt": pa.int32(),
        "finished_at": pa.timestamp("us", "UTC"),
        "elapsed_ms": pa.int32(),
        "http_status": pa.int32(),
        "failure": pa.string(),
        "body": pa.string(),
    }
)

# Takes a URL, headers and a timeout in seconds; returns (status, body) or raises.
Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]


def build_requests(
    spark: SparkSession, urls: Sequence[str], headers: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Build a requests DataFrame from a small list of URLs, with IDs starting at 1."""
    rows = [
        (request_id, url, list(headers)) for request_id, url in enumerate(urls, start=1)
    ]
    return create_local_dataframe(spark, rows, _REQUEST_SCHEMA)


class Service(Protocol):
    """Fetches responses for request rows with ``request_id``, ``url`` and ``headers`` columns."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return one row per attempt. Re-evaluating the result does not resend any request.

        The columns are ``response_id``, ``request_id``, ``attempt``, ``finished_at``,
        ``elapsed_ms``, ``http_status``, ``failure`` and ``body``. Callers deduplicate the rows
        and ignore responses to requests that they did not make.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses, keyed by ``request_id``."""

    responses: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        # Callers join responses to requests after reducing the bodies, to avoid shuffling them.
        return self.responses


def http_get(
    url: str, headers: Mapping[str, str], time_limit: float
) -> tuple[int, str]:
    """GET ``url``, timing out on a stalled or incomplete response after ``time_limit`` seconds."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError("Only http and https URLs are fetched.")
    deadline = time.monotonic() + time_limit
    request = urllib.request.Request(url, headers=dict(headers))
    try:
        response = urllib.request.urlopen(request, timeout=time_limit)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        body = bytearray()
        while chunk := response.read1(_READ_BYTES):
            if time.monotonic() > deadline:
                raise TimeoutError(f"No complete answer within {time_limit} seconds.")
            body += chunk
        return response.status, body.decode("utf-8-sig", errors="replace")


@dataclass(frozen=True)
class HttpService:
    """Sends requests from the executors in ``tasks`` parallel tasks (default: one per core).

    A request that gets no response, a 5xx or a 429 is tried up to ``attempts`` times. Failures are
    recorded as rows and never fail the job. A retried Spark task resends its requests.
    """

    time_limit: float = TIMEOUT_SECONDS
    attempts: int = 2
    retry_wait_seconds: float = 5
    tasks: int | None = None
    transport: Transport = http_get

    def fetch(self, requests: DataFrame) -> DataFrame:
        num_partitions = (
            self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        )
        caller = _HttpCaller(
            self.transport, self.time_limit, self.attempts, self.retry_wait_seconds
        )
        responses = (
            requests.select("request_id", "url", "headers")
            .repartition(num_partitions, "request_id")
            .mapInArrow(caller.call_all, from_arrow_schema(_ATTEMPT_SCHEMA))
        )
        return checkpoint(
            responses.select(monotonically_increasing_id().alias("response_id"), "*")
        )


@dataclass(frozen=True)
class _HttpCaller:
    """Executor-side request and retry logic for ``HttpService``."""

    transport: Transport
    time_limit: float
    attempts: int
    retry_wait_seconds: float

    def call_all(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Yield one batch per request, so a task holds only that request's responses in memory.
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(self._call(request)), _ATTEMPT_SCHEMA
                )

    def _call(self, request: dict) -> Iterator[dict]:
        headers = {
            header["header_name"]: header["header_value"]
            for header in request["headers"] or ()
            if header and header["header_name"] and header["header_value"] is not None
        }
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                time.sleep(self.retry_wait_seconds)
            status = body = failure = None
            start_time = time.monotonic()
            try:
                status, body = self.transport(request["url"], headers, self.time_limit)
            except (OSError, ValueError, http.client.HTTPException) as error:
                failure = f"{type(error).__name__}: {error}"
            yield {
                "request_id": request["request_id"],
                "attempt": attempt,
                "finished_at": time.time_ns() // 1000,
                "elapsed_ms": int((time.monotonic() - start_time) * 1000),
                "http_status": status,
                "failure": failure,
                "body": body,
            }
            if status is not None and status < 500 and status != 429:
                return
