"""Active user and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from weirhouse.functions.sketches import distinct_sketch
from weirhouse.functions.times import week_start
from weirhouse.operators.messages import message_day
from weirhouse.sources.datasets import open_user_log
from weirhouse.sources.feeds import parse_user_updates
from weirhouse.sources.warehouse import Warehouse


def cohort_retention(messages: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by their first active week.

    Messages are deduplicated by user and week first, limiting each user to one row per week.
    """
    user_weeks = parse_user_updates(
        messages, [], week_start(message_day()).alias("week")
    ).distinct()
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    # Every user in a cohort is active in its first week, so the maximum count is the cohort size.
    cohort_size = F.max("user_count").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("uid"))
        )
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("user_count"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("seen_share", col("user_count") / col("cohort_size"))
    )


def daily_summaries(messages: DataFrame) -> DataFrame:
    """Return the update count and an HLL sketch of distinct users per topic and day."""
    return (
        parse_user_updates(messages, [], "topic", message_day())
        .groupBy("topic", "msg_date")
        .agg(
            count("*").alias("message_count"),
            distinct_sketch(col("uid")).alias("users"),
        )
    )


def rolling_users(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users per day and over a trailing ``days``-day window from daily sketches."""
    rolling_window = (
        Window.partitionBy("topic")
        .orderBy(unix_date("msg_date"))
        .rangeBetween(1 - days, 0)
    )
    return summaries.select(
        "topic",
        "msg_date",
        "message_count",
        hll_sketch_estimate("users").alias("users_1d"),
        hll_sketch_estimate(hll_union_agg("users").over(rolling_window)).alias(
            f"users_{days}d"
        ),
    )


def weekly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention from the user topics."""
    return cohort_retention(open_user_log(spark, data_dir).read())


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily summaries of the user topics and estimate daily and weekly active users."""
    table = Warehouse.scratch(spark).marts.table("daily_user_sketches")
    return rolling_users(
        table.replace(daily_summaries(open_user_log(spark, data_dir).read())).read()
    )
