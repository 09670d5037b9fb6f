"""Readers for exported datasets, which store each table or message log as ``<name>.parquet``.

Every job and report has a ``(spark, data_dir)`` entry point that runs it on a dataset folder. Those
that write tables use their own scratch warehouse.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from weirhouse.operators.joins import union_all
from weirhouse.session import new_scratch_path
from weirhouse.sources.topics import FileBroker


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, name))


def stream_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or growing folder as a stream, using its current schema."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    return reader.parquet(path, recursiveFileLookup=True)


def open_user_log(spark: SparkSession, data_dir: str) -> FileBroker:
    """Open the exported user topics."""
    return FileBroker(spark, table_path(data_dir, "user_messages"))


def open_chart_log(spark: SparkSession, data_dir: str) -> FileBroker:
    """Open the exported chart topics."""
    return FileBroker(spark, table_path(data_dir, "chart_messages"))


def read_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages, adding a ``flow`` column set to ``user`` or ``chart``."""
    return union_all(
        open_user_log(spark, data_dir).read().withColumn("flow", lit("user")),
        open_chart_log(spark, data_dir).read().withColumn("flow", lit("chart")),
    )


def create_scratch_broker(spark: SparkSession) -> FileBroker:
    """Create an empty broker in the shared folder."""
    return FileBroker(spark, new_scratch_path(spark, "topics"))


def split_into_streams(
    broker: FileBroker, *topics: str, batches: int = 3
) -> dict[str, DataFrame]:
    """Split an export by arrival order into streams keyed by feed name, one per job run.

    No data is copied. Each stream filters the export in place and skips row groups outside its
    ``message_id`` range.
    """
    message_id = col("message_id")
    id_range = broker.read(*topics).agg(
        zeroifnull(F.min(message_id)), zeroifnull(F.max(message_id))
    )
    min_id, max_id = id_range.first()
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // batches for i in range(batches + 1)
    ]
    return {
        f"period-{i}": broker.subscribe(*topics).where(
            message_id.between(start, next_start - 1)
        )
        for i, (start, next_start) in enumerate(pairwise(boundaries))
    }
