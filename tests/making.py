"""Helpers for building small test inputs. All people, secrets and malformed messages are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse.schemas import MESSAGE_SCHEMA, USER_TOPIC
from weirhouse.sources.paths import SharedPath
from weirhouse.sources.topics import FileBroker

MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)
MINUTES_PER_DAY = 24 * 60


def make_df(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted fields default to null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(rows: DataFrame | list, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def user(uid: str | None, country: str | None = None, **fields) -> dict:
    return {"id": 1000, "uid": uid, "address": {"country": country}, **fields}


def message(
    value, minute: float = 0, key: str | None = None, topic: str = USER_TOPIC
) -> dict:
    """Build a message sent ``minute`` minutes after ``MONDAY``, JSON-encoding values other than bytes or None."""
    is_raw = value is None or isinstance(value, bytes)
    return {
        "topic": topic,
        "msg_ts": MONDAY + timedelta(minutes=minute),
        "msg_key": None if key is None else key.encode(),
        "msg_value": value if is_raw else json.dumps(value).encode(),
    }


def _assign_offsets(messages, start_offset: int = 0) -> list[dict]:
    return [
        {"message_id": offset, "msg_partition": 0, "msg_offset": offset, **msg}
        for offset, msg in enumerate(messages, start_offset)
    ]


def make_topic_log(spark: SparkSession, *messages: dict) -> DataFrame:
    return make_df(spark, MESSAGE_SCHEMA, _assign_offsets(messages))


class FakeTopic:
    """A file-backed topic that tests can append to between streaming runs."""

    def __init__(self, broker: FileBroker) -> None:
        self._broker = broker
        self._sent = 0

    def send(self, *messages: dict) -> DataFrame:
        """Append ``messages`` and return a streaming DataFrame of all messages sent so far."""
        log_dir = Path(self._broker.path)
        log_dir.mkdir(exist_ok=True)
        if messages:
            table = pa.Table.from_pylist(
                _assign_offsets(messages, self._sent), to_arrow_schema(MESSAGE_SCHEMA)
            )
            pq.write_table(table, log_dir / ".writing")
            (log_dir / ".writing").rename(log_dir / f"{self._sent}.parquet")
            self._sent += len(messages)
        return self._broker.subscribe()


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, making each task fail mid-batch on its first attempt."""

    def fail_first_attempt(batches):
        for batch in batches:
            midpoint = len(batch) // 2
            yield batch[:midpoint]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")
            yield batch[midpoint:]

    nested_df = df.selectExpr("struct(*) AS row")
    return nested_df.mapInArrow(fail_first_attempt, nested_df.schema).select("row.*")


def to_local_path(path: SharedPath) -> Path:
    return Path(urlparse(str(path)).path)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by the local session's tasks."""
    executor_sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    return (
        executor_sources.head()
        .metricRegistry()
        .counter("shuffleBytesWritten")
        .getCount()
    )


@contextmanager
def stopped_after(target_class: type, method_name: str) -> Iterator[None]:
    """Patch ``method_name`` to raise after it completes, and expect the block to fail with that error."""
    original_method = getattr(target_class, method_name)

    def call_then_raise(*args, **kwargs):
        original_method(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with mock.patch.object(target_class, method_name, call_then_raise), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
