"""Topic delivery metrics: duplicate, missing and late messages, message sizes and hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    percentile_approx,
    zeroifnull,
)

from weirhouse.functions.times import (
    COLLECTION_INTERVAL,
    floor_div,
    to_micros,
    micros_between,
)
from weirhouse.operators.frequent import frequent_items
from weirhouse.operators.joins import salted_lookup_join
from weirhouse.operators.messages import key_text, send_id
from weirhouse.operators.sequences import (
    KeyedSequences,
    max_before,
    lag_scan,
    sum_before,
)
from weirhouse.session import checkpoint
from weirhouse.sources.datasets import read_all_messages, open_user_log

_PARTITION_KEYS = ("topic", "msg_partition")
_SIZE_PERCENTILES = (50, 90, 99)


def partition_summary(
    messages: DataFrame, group_cols: Sequence[str] = ("topic",)
) -> DataFrame:
    """Summarize each partition's volume, offset range, share of its topic and staleness.

    ``idle_seconds`` is how far the partition's latest message lags behind the topic's latest.
    """
    topic_window = Window.partitionBy(*group_cols)
    idle_micros = micros_between(
        col("newest_ts"), F.max("newest_ts").over(topic_window)
    )
    return (
        messages.groupBy(*group_cols, "msg_partition")
        .agg(
            count("*").alias("message_count"),
            count("msg_key").alias("keyed_messages"),
            zeroifnull(F.sum(octet_length("msg_value"))).alias("value_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.max("msg_ts").alias("newest_ts"),
        )
        .withColumn(
            "topic_share",
            col("message_count") / F.sum("message_count").over(topic_window),
        )
        .withColumn("idle_seconds", floor_div(idle_micros, 1_000_000))
    )


def find_duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Return each duplicate delivery with its copy number and the original's ``message_id``."""
    deliveries = checkpoint(messages.select("message_id", "topic", send_id()))
    duplicated_sends = (
        deliveries.groupBy("send_id")
        .agg(F.min("message_id").alias("first_message_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    duplicates = (
        salted_lookup_join(deliveries, duplicated_sends, ["send_id"], "inner")
        .where(col("message_id") > col("first_message_id"))
        .withColumn("send_id", F.hex("send_id"))
    )
    numbered = KeyedSequences.by_ranges(duplicates, "send_id", ["message_id"]).scan(
        earlier_repeats=sum_before(lit(1))
    )
    copy_number = (col("earlier_repeats") + 2).cast("int").alias("copy_number")
    return numbered.rows.select("message_id", "topic", copy_number, "first_message_id")


def find_offset_gaps(
    messages: DataFrame, partition_cols: Sequence[str] = _PARTITION_KEYS
) -> DataFrame:
    """Find missing offset ranges between each partition's minimum and maximum offset."""
    offset = col("msg_offset")
    sequences = KeyedSequences.by_blocks(
        messages.select(*partition_cols, offset), partition_cols, "msg_offset"
    )
    return (
        sequences.scan(before=lag_scan(offset))
        .rows.select(
            *partition_cols,
            (col("before") + 1).alias("gap_start"),
            (offset - 1).alias("gap_end"),
            (offset - col("before") - 1).alias("missing_offsets"),
        )
        .where(col("missing_offsets") > 0)
    )


def late_messages(
    messages: DataFrame, tolerance: timedelta = COLLECTION_INTERVAL
) -> DataFrame:
    """Find messages more than ``tolerance`` behind their partition's running maximum timestamp."""
    arrivals = messages.select("message_id", *_PARTITION_KEYS, "msg_offset", "msg_ts")
    with_max_ts = KeyedSequences.by_blocks(
        arrivals, _PARTITION_KEYS, "msg_offset"
    ).scan(newest_before=max_before(col("msg_ts")))
    delay_micros = micros_between(col("msg_ts"), col("newest_before"))
    return with_max_ts.rows.where(delay_micros > to_micros(tolerance)).select(
        "message_id",
        "topic",
        "msg_ts",
        "newest_before",
        floor_div(delay_micros, 1_000_000).alias("late_seconds"),
    )


def size_quantiles(
    messages: DataFrame, group_cols: Sequence[str] = ("topic",)
) -> DataFrame:
    """Estimate percentiles of message value size, with a relative rank error of at most 0.0001."""
    size = octet_length("msg_value")
    estimates = percentile_approx(size, [p / 100 for p in _SIZE_PERCENTILES], 10_000)
    return (
        messages.where(col("msg_value").isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("message_count"),
            F.max(size).alias("max_bytes"),
            *(
                estimates[i].alias(f"p{p}_bytes")
                for i, p in enumerate(_SIZE_PERCENTILES)
            ),
        )
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find keys that account for at least ``min_share`` of a topic's keyed messages.

    Keys that meet the threshold are always returned; keys below half of it never are. Uses one
    fixed-size sketch per topic to avoid storing or shuffling counts for the many infrequent keys.
    """
    return frequent_items(messages, ["topic"], key_text(), min_share).selectExpr(
        "topic",
        "item AS msg_key",
        "total AS keyed_messages",
        "count AS approx_messages",
    )


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and freshness for the user and chart topics."""
    return partition_summary(read_all_messages(spark, data_dir), ("flow", "topic"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates caused by producer retries in the user topics."""
    return find_duplicate_deliveries(open_user_log(spark, data_dir).read())


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets in the user and chart topics."""
    return find_offset_gaps(
        read_all_messages(spark, data_dir), ("flow", *_PARTITION_KEYS)
    )


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user messages that arrived more than one collection interval late."""
    return late_messages(open_user_log(spark, data_dir).read())


def approx_message_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate message size percentiles for each user and chart topic."""
    return size_quantiles(read_all_messages(spark, data_dir), ("flow", "topic"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hot keys that can cause partition skew in the user topics."""
    return find_hot_keys(open_user_log(spark, data_dir).read())
