"""Message brokers backed by Kafka or Parquet files. Both return ``MESSAGE_SCHEMA`` rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from weirhouse.schemas import MESSAGE_SCHEMA
from weirhouse.sources.paths import SharedPath

# Producer settings: wait for all replicas, retry three times, compress with gzip.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.compression.type": "gzip",
}

_KAFKA_PARTITION_BITS = 16
_SEGMENT_PREFIX = "from-"


class Broker(Protocol):
    """Message broker interface. Reads default to all topics when none are specified."""

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Append ``(msg_key, msg_value)`` rows to a topic, raising on failure."""

    def read(self, *topics: str) -> DataFrame:
        """Read the currently available messages as a batch."""

    def subscribe(self, *topics: str) -> DataFrame:
        """Read messages as a stream, starting from the earliest offset."""


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by Spark's Kafka connector, which must be on the classpath.

    Delivery is at-least-once: a retried task resends its rows. ``options`` are passed through to
    the connector, for example ``maxOffsetsPerTrigger`` or security settings. ``topics`` lists the
    default topics to read when none are specified.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    topics: Sequence[str] = ()

    def publish(self, topic: str, messages: DataFrame) -> None:
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        options = self._options({"topic": topic, **PRODUCER_OPTIONS})
        records.write.save(format="kafka", mode="append", **options)

    def read(self, *topics: str) -> DataFrame:
        return self._load(self.spark.read, topics)

    def subscribe(self, *topics: str) -> DataFrame:
        return self._load(self.spark.readStream, topics)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, topics: Sequence[str]
    ) -> DataFrame:
        topics = sorted(topics or self.topics)
        if not topics:
            raise ValueError("Name the Kafka topics to read.")
        options = self._options(
            {"startingOffsets": "earliest", "subscribe": ",".join(topics)}
        )
        return normalize_kafka_records(reader.load(format="kafka", **options), topics)

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def normalize_kafka_records(records: DataFrame, topics: list[str]) -> DataFrame:
    """Map the Kafka connector's columns to ``MESSAGE_SCHEMA``.

    ``message_id`` encodes the offset, topic and partition, so it is unique across ``topics`` and
    increases monotonically within a partition.
    """
    high_bits = (
        col("offset") * len(topics) + array_position(lit(topics), col("topic")) - 1
    )
    message_id = shiftleft(high_bits, _KAFKA_PARTITION_BITS) + col("partition")
    columns = message_id, "topic", "partition", "offset", "timestamp", "key", "value"
    return records.select(*columns).toDF(*MESSAGE_SCHEMA.names)


@dataclass(frozen=True)
class FileBroker:
    """A Parquet-backed message log, for reading broker exports or running without a broker.

    Concurrent publishers are not supported. Tasks assign message IDs independently, so published
    offsets are monotonically increasing but not consecutive.
    """

    spark: SparkSession
    path: str
    partitions: int = 8
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, topic: str, messages: DataFrame) -> None:
        first_id = self._next_id()
        with_ids = messages.withColumn(
            "message_id", monotonically_increasing_id() + first_id
        )
        partition_key = when(col("msg_key").isNull(), col("message_id")).otherwise(
            xxhash64("msg_key")
        )
        with_ids.select(
            "message_id",
            lit(topic).alias("topic"),
            pmod(partition_key, lit(self.partitions))
            .cast("int")
            .alias("msg_partition"),
            col("message_id").alias("msg_offset"),
            current_timestamp().alias("msg_ts"),
            "msg_key",
            "msg_value",
        ).write.mode("append").parquet(self._segment(first_id))

    def read(self, *topics: str) -> DataFrame:
        df = self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        return _filter_by_topics(df, topics)

    def subscribe(self, *topics: str) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(**self.options)
        return _filter_by_topics(
            reader.parquet(self.path, recursiveFileLookup=True), topics
        )

    def _segment(self, first_id: int) -> str:
        return f"{self.path}/{_SEGMENT_PREFIX}{first_id:019d}"

    def _next_id(self) -> int:
        """Return the next message ID. Segments are named by first ID, so only the last is read."""
        log_path = SharedPath(self.spark, self.path)
        if not log_path.exists():
            return 0
        segments = [
            name for name in log_path.names() if name.startswith(_SEGMENT_PREFIX)
        ]
        first_id = int(segments[-1].removeprefix(_SEGMENT_PREFIX)) if segments else 0
        latest_segment = (
            FileBroker(self.spark, self._segment(first_id)) if segments else self
        )
        last_id = latest_segment.read().agg(F.max("message_id")).first()[0]
        return first_id if last_id is None else last_id + 1


def _filter_by_topics(df: DataFrame, topics: Sequence[str]) -> DataFrame:
    return df.where(col("topic").isin(*topics)) if topics else df
