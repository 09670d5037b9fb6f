"""Incremental refresh of the marts using only new messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from weirhouse.operators.joins import merge_counts_by_key
from weirhouse.operators.messages import parse_selected_fields
from weirhouse.plans.marts import Marts, count_rows_per_country
from weirhouse.schemas import DIMENSION_PATHS, STORED_USER_SCHEMA, USER_TOPIC
from weirhouse.session import cached, run_concurrently
from weirhouse.sources.datasets import split_into_streams, read_table, open_user_log
from weirhouse.sources.warehouse import Warehouse
from weirhouse.streaming.sinks import TOPIC_FEED, for_each_batch, get_checkpoint_path


def apply_increment(marts: Marts, increment: DataFrame, increment_id: str) -> None:
    """Append dimension rows and update the fact counts without reading existing dimension rows.

    Each mart records the increment IDs it has applied, so retries are idempotent: they complete
    whichever write is missing without double counting.
    """
    new_counts = increment.groupBy("country").agg(count("*").alias("count_by_country"))

    def merge_new_counts(existing_counts: DataFrame) -> DataFrame:
        return merge_counts_by_key("country", existing_counts, new_counts)

    with cached(increment):
        run_concurrently(
            marts.dimension.spark,
            lambda: marts.dimension.append(increment, increment_id),
            lambda: marts.country_fact.rewrite(merge_new_counts, increment_id),
        )


def start_incremental_refresh(
    messages: DataFrame,
    marts: Marts,
    *,
    feed: str = TOPIC_FEED,
    every: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to the marts, which must not already include these messages."""
    return for_each_batch(
        parse_selected_fields(messages, STORED_USER_SCHEMA, DIMENSION_PATHS),
        get_checkpoint_path(marts.dimension, feed),
        lambda batch, change_id: apply_increment(marts, batch, change_id),
        every=every,
    )


def refresh_marts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from ``raw_users``, stream the user topic into them, and reconcile the counts."""
    users = read_table(spark, data_dir, "raw_users")
    marts = Marts(Warehouse.scratch(spark)).build_from(users)
    for feed, messages in split_into_streams(
        open_user_log(spark, data_dir), USER_TOPIC
    ).items():
        start_incremental_refresh(messages, marts, feed=feed).awaitTermination()
    counts = merge_counts_by_key(
        "country",
        count_rows_per_country(users, "count_before"),
        marts.country_fact.read(),
        marts.dimension_counts().drop("dim_uids"),
    )
    count_added = (col("count_by_country") - col("count_before")).alias("count_added")
    return counts.select(
        "country", "count_before", count_added, "count_by_country", "dim_rows"
    )
