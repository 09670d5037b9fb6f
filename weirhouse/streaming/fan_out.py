"""Fan-out ingestion of many topics into per-topic raw tables, with one stream per flow.

Each micro-batch is parsed once and written once, partitioned by topic. Each topic's files are then
moved into its table, so an additional topic costs a few renames and no extra Spark job.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    element_at,
    lit,
    split,
)
from pyspark.sql.streaming import StreamingQuery

from weirhouse.operators.constants import create_local_dataframe
from weirhouse.operators.joins import union_all
from weirhouse.operators.messages import parse_messages
from weirhouse.schemas import STORED_USER_SCHEMA
from weirhouse.session import cached
from weirhouse.sources.datasets import open_chart_log, open_user_log
from weirhouse.sources.feeds import parse_raw_chart_rows
from weirhouse.sources.paths import SharedPath
from weirhouse.sources.tables import FILE_FORMATS, Table, stage_and_commit
from weirhouse.sources.topics import Broker
from weirhouse.sources.warehouse import Warehouse
from weirhouse.streaming.sinks import (
    for_each_batch,
    get_checkpoint_path,
    run_streams_concurrently,
)


class Flow(NamedTuple):
    """A parser that returns raw rows with their ``topic``, and the column identifying each entity."""

    rows: Callable[[DataFrame], DataFrame]
    name_column: str


FLOWS = {
    "user": Flow(
        lambda messages: parse_messages(messages, STORED_USER_SCHEMA, "topic"), "uid"
    ),
    "chart": Flow(
        lambda messages: parse_raw_chart_rows(messages, "topic"), "artist_and_title"
    ),
}


class Subscription(NamedTuple):
    """A set of topics on a broker and the flow they belong to."""

    flow: str
    broker: Broker
    topics: Sequence[str]


def ingest_topics(
    subscriptions: Sequence[Subscription],
    warehouse: Warehouse,
    *,
    every: str | None = None,
) -> list[dict[str, Table]]:
    """Run the streams concurrently to completion and return each subscription's tables by topic.

    Tables are named after their topics, prefixed with the flow if two flows share a topic name.
    Topics first ingested together share a checkpoint and must be resumed together. Topics added
    later get a separate stream, which reads them from the earliest offset.
    """
    topic_counts = Counter(
        topic for subscription in subscriptions for topic in subscription.topics
    )
    all_tables, start_fns = [], []
    for flow, broker, topics in subscriptions:
        tables = {
            t: warehouse.topic_table(t if topic_counts[t] == 1 else f"{flow}/{t}")
            for t in topics
        }
        all_tables.append(tables)
        for name, stream_tables in _group_tables_by_stream(flow, tables).items():
            rows = FLOWS[flow].rows(broker.subscribe(*stream_tables))
            start_fns.append(
                partial(
                    _start_fan_out_stream,
                    rows,
                    stream_tables,
                    warehouse.raw.table(name).work_folder,
                    every,
                )
            )
    run_streams_concurrently(start_fns)
    return all_tables


def _group_tables_by_stream(
    flow: str, tables: Mapping[str, Table]
) -> dict[str, dict[str, Table]]:
    """Group tables by stream name, recording the name in a per-table marker file on first start."""

    def build_stream_name(topics: Sequence[str]) -> str:
        digest = hashlib.sha256(json.dumps(sorted(topics)).encode()).hexdigest()
        return f"{flow}_topics_{digest[:16]}"

    markers = {topic: table.work_folder / "stream" for topic, table in tables.items()}
    topics_by_stream = defaultdict(list)
    for topic, marker in markers.items():
        if get_checkpoint_path(tables[topic]).exists():
            raise ValueError(
                f"{tables[topic].name} is fed by a stream of its own already."
            )
        topics_by_stream[marker.read_text() if marker.exists() else ""].append(topic)
    new_topics = topics_by_stream.pop("", [])
    for name, topics in topics_by_stream.items():
        # The first run may have been interrupted before writing all of its marker files.
        if name == build_stream_name(topics + new_topics):
            topics += new_topics
            new_topics = []
        elif name != build_stream_name(topics):
            raise ValueError(
                f"Name all topics that were first ingested along with {topics[0]}."
            )
    if new_topics:
        topics_by_stream[build_stream_name(new_topics)] = new_topics
    for name, topics in topics_by_stream.items():
        for marker in map(markers.get, topics):
            if not (marker.exists() and marker.read_text()):
                marker.write_text(name)
    return {
        name: {topic: tables[topic] for topic in topics}
        for name, topics in topics_by_stream.items()
    }


def _start_fan_out_stream(
    rows: DataFrame,
    tables: Mapping[str, Table],
    work_dir: SharedPath,
    every: str | None,
) -> StreamingQuery:
    schema = rows.drop("topic").schema
    layouts = {topic: table.create(schema).layout() for topic, table in tables.items()}
    for topic, table in tables.items():
        table.require_shared(layouts[topic])
    formats = {layout.table_format for layout in layouts.values()}

    def move_staged_files(staging_dir: SharedPath, resumed: bool) -> None:
        for partition_dir in staging_dir.names():
            topic = bytes.fromhex(partition_dir.removeprefix("topic=x")).decode()
            tables[topic].adopt_files(
                layouts[topic], staging_dir / partition_dir, resumed
            )

    def write_single_pass(batch: DataFrame, change_id: str) -> None:
        # Hex-encode and prefix the topic so its directory name preserves case and is never empty.
        encoded = batch.withColumn("topic", concat(lit("x"), F.hex("topic")))
        writer = encoded.write.format(*formats).partitionBy("topic")
        stage_and_commit(work_dir, change_id, writer, move_staged_files)

    def write_per_topic(batch: DataFrame, change_id: str) -> None:
        with cached(batch):
            for (topic,) in batch.select("topic").distinct().collect():
                tables[topic].append(batch.where(col("topic") == topic), change_id)

    # Moving files only works for unpartitioned tables that all use the same plain file format.
    is_single_file_format = len(formats) == 1 and formats.issubset(FILE_FORMATS)
    is_partitioned = any(layout.partition_by for layout in layouts.values())
    write_batch = (
        write_single_pass
        if is_single_file_format and not is_partitioned
        else write_per_topic
    )
    return for_each_batch(rows, work_dir / "position", write_batch, every=every)


def _read_subjects(
    spark: SparkSession, flow: str, tables: Mapping[str, Table]
) -> DataFrame:
    """Read the ``flow``, ``topic`` and ``name`` of every row in the Parquet tables in one scan."""
    table_dirs = {topic: table.layout().folder for topic, table in tables.items()}
    lookup_rows = [
        (flow, topic, table_dir.name) for topic, table_dir in table_dirs.items()
    ]
    column = FLOWS[flow].name_column
    rows = spark.read.schema(f"{column} string").parquet(*map(str, table_dirs.values()))
    dir_name = element_at(split(col("_metadata.file_path"), "/"), -2).alias("home")
    entities = rows.select(dir_name, col(column).alias("name"))
    topic_lookup = create_local_dataframe(
        spark, lookup_rows, "flow string, topic string, home string"
    )
    return entities.join(topic_lookup, "home")


def _list_topics(broker: Broker) -> list[str]:
    return [topic for (topic,) in broker.read().select("topic").distinct().collect()]


def ingest_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all user and chart topics and return row and entity counts for each raw table."""
    brokers = {
        "user": open_user_log(spark, data_dir),
        "chart": open_chart_log(spark, data_dir),
    }
    subscriptions = [
        Subscription(flow, broker, _list_topics(broker))
        for flow, broker in brokers.items()
    ]
    tables = ingest_topics(subscriptions, Warehouse.scratch(spark))
    return (
        union_all(*map(partial(_read_subjects, spark), brokers, tables))
        .groupBy("flow", "topic")
        .agg(
            count("*").alias("stored_rows"),
            count("name").alias("named_rows"),
            count_distinct("name").alias("distinct_names"),
        )
    )
