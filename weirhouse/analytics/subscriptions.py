"""Subscription reports: subscriber counts by plan, daily snapshots and plan transitions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    lead,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from weirhouse.functions.times import to_micros, micros_between, utc_day
from weirhouse.operators.messages import message_day
from weirhouse.operators.ranking import latest
from weirhouse.operators.sequences import lag_scan
from weirhouse.operators.subtotals import cube_with_distinct_members
from weirhouse.plans.dimensions import detect_state_changes
from weirhouse.schemas import ACTIVE, STATUSES, TIME_ORDER_COLUMNS
from weirhouse.sources.datasets import read_table, open_user_log
from weirhouse.sources.feeds import parse_user_events, parse_user_updates
from weirhouse.sources.warehouse import Warehouse

SUBSCRIPTION_DIMENSIONS = ("plan", "term", "payment_method")


def subscriber_cube(users: DataFrame) -> DataFrame:
    """Compute row count, distinct users and active share over a plan, term and payment method cube.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: plan (4), term (2), payment method (1).
    """
    measures = {
        "row_count": count("*"),
        "active": count_if(col("status") == ACTIVE),
        "with_status": count_if(col("status").isin(*STATUSES)),
    }
    subscribers = users.select("uid", "subscription.*")
    return cube_with_distinct_members(
        subscribers, SUBSCRIPTION_DIMENSIONS, "uid", measures
    ).select(
        "rolled_up",
        *SUBSCRIPTION_DIMENSIONS,
        "row_count",
        col("members").alias("distinct_users"),
        try_divide("active", "with_status").alias("active_share"),
    )


def plan_moves(messages: DataFrame) -> DataFrame:
    """Count transitions and distinct users per plan pair, with mean hours on the previous plan."""
    updates = parse_user_updates(
        messages, ["subscription.plan"], *TIME_ORDER_COLUMNS
    ).dropna(subset="plan")
    plan_changes = detect_state_changes(updates, ["plan"]).scan(
        stayed_since=lag_scan(col("msg_ts"))
    )
    duration_micros = micros_between(col("stayed_since"), col("msg_ts"))
    return (
        plan_changes.rows.where(col("stayed_since").isNotNull())
        .groupBy(col("before.plan").alias("from_plan"), col("plan").alias("to_plan"))
        .agg(
            count("*").alias("moves"),
            count_distinct("uid").alias("user_count"),
            (avg(duration_micros) / to_micros(timedelta(hours=1))).alias(
                "mean_stay_hours"
            ),
        )
    )


def daily_subscribers(messages: DataFrame) -> DataFrame:
    """Return end-of-day total and active subscriber counts per plan for each day of the log.

    Each user state emits a +1 delta on the day it starts and a -1 on the day it is superseded.
    Running totals of these deltas give the snapshots, avoiding a cross join of users and dates.
    """
    field_paths = "subscription.plan", "subscription.status"
    events = parse_user_events(
        messages, field_paths, *TIME_ORDER_COLUMNS, message_day()
    )
    next_state_date = lead("msg_date").over(
        Window.partitionBy("uid").orderBy("msg_date")
    )
    daily_states = latest(events, ["uid", "msg_date"], TIME_ORDER_COLUMNS).withColumn(
        "replaced_on", next_state_date
    )
    daily_deltas = (
        daily_states.where(~col("deleted"))
        .selectExpr(
            "plan", "status", "stack(2, msg_date, 1, replaced_on, -1) AS (day, step)"
        )
        .dropna(subset="day")
        .groupBy("plan", "day")
        .agg(
            F.sum("step").alias("step"),
            F.sum(when(col("status") == ACTIVE, col("step"))).alias("active_step"),
        )
    )
    plan_window = Window.partitionBy("plan").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "subscribers": F.sum("step").over(plan_window),
            "active_subscribers": zeroifnull(F.sum("active_step").over(plan_window)),
            "until": date_sub(lead("day").over(plan_window), 1),
        }
    )
    last_day = messages.agg(utc_day(F.max("msg_ts"))).scalar()
    snapshot_date = explode(sequence("day", coalesce("until", last_day))).alias(
        "snapshot_date"
    )
    return running_totals.where(col("subscribers") > 0).select(
        snapshot_date, "plan", "subscribers", "active_subscribers"
    )


def subscription_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``user_records`` by plan, term and payment method, with subtotals."""
    return subscriber_cube(read_table(spark, data_dir, "user_records"))


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the plan transitions in the user topics."""
    return plan_moves(open_user_log(spark, data_dir).read())


def daily_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily subscriber snapshots built from the user topics."""
    table = Warehouse.scratch(spark).marts.table("fct_daily_subscribers")
    return table.replace(
        daily_subscribers(open_user_log(spark, data_dir).read())
    ).read()
