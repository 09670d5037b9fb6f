"""User dimension variants: deduplication, batch upserts and change history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    inline,
    isnull,
    lit,
    struct,
)

from weirhouse.functions.nested import leaf_name
from weirhouse.functions.times import day_end
from weirhouse.operators.joins import salted_lookup_join
from weirhouse.operators.ranking import latest
from weirhouse.operators.sequences import (
    KeyedSequences,
    lead_scan,
    lag_scan,
    sum_before,
)
from weirhouse.plans.marts import USER_DIMENSION_TABLE, build_user_dimension
from weirhouse.schemas import DIMENSION_COLUMNS, DIMENSION_PATHS, TIME_ORDER_COLUMNS
from weirhouse.sources.datasets import read_table, open_user_log
from weirhouse.sources.feeds import parse_user_events, parse_user_updates
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse

HISTORY_PATHS = ("employment.title", "address.city", "address.country")
CHANGE_FEED_PATHS = (
    "email",
    "phone_number",
    "employment.title",
    "address.country",
    "subscription.plan",
    "subscription.status",
)


def select_best_versions(users: DataFrame) -> DataFrame:
    """Deduplicate users that have no timestamp or ordering to one whole dimension row per uid.

    Versions are ranked by fewest nulls, then highest frequency, then column values left to right
    (ascending, nulls last). ``source_rows`` and ``versions`` count the total and distinct rows.
    """
    users_with_uid = build_user_dimension(users).where(col("uid").isNotNull())
    versions = users_with_uid.groupBy(*DIMENSION_COLUMNS).count()
    null_count = F.expr(
        " + ".join(f"int({name} IS NULL)" for name in DIMENSION_COLUMNS)
    )
    tie_breakers = [
        expr for name in DIMENSION_COLUMNS for expr in (isnull(name), col(name))
    ]
    best_versions = versions.groupBy("uid").agg(
        F.min(struct(null_count, -col("count"), *tie_breakers)).alias("best"),
        F.sum("count").alias("source_rows"),
        count("*").alias("versions"),
    )
    return best_versions.select(
        *(f"best.{name}" for name in DIMENSION_COLUMNS), "source_rows", "versions"
    )


def store_mergeable_dimension(users: DataFrame, dimension: Table) -> Table:
    """Write the user dimension with the ``origin`` column that ``merge_users`` maintains."""
    return dimension.replace(
        build_user_dimension(users).withColumn("origin", lit("kept"))
    )


def merge_users(dimension: Table, users: DataFrame) -> None:
    """Upsert ``users``, replacing the existing rows of each uid with its distinct incoming rows.

    If the table has an ``origin`` column, it is set to ``kept``, ``updated`` or ``inserted``.
    """
    batch = build_user_dimension(users).where(col("uid").isNotNull())

    def upsert_batch(target: DataFrame) -> DataFrame:
        unchanged = salted_lookup_join(
            target, batch.select("uid").distinct(), ["uid"], "left_anti"
        )
        existing_uids = (
            target.select("uid").distinct().withColumn("origin", lit("updated"))
        )
        upserts = (
            salted_lookup_join(batch, existing_uids, ["uid"])
            .fillna({"origin": "inserted"})
            .distinct()
        )
        return unchanged.withColumn("origin", lit("kept")).unionByName(upserts)

    dimension.rewrite(upsert_batch)


def users_as_of(messages: DataFrame, day: date) -> DataFrame:
    """Return a snapshot of the dimension as of the end of a UTC day, including late messages."""
    before_cutoff = messages.where(col("msg_ts") < day_end(day))
    events = parse_user_events(before_cutoff, DIMENSION_PATHS, *TIME_ORDER_COLUMNS)
    return drop_deleted_users(latest(events, ["uid"], TIME_ORDER_COLUMNS))


def drop_deleted_users(latest_events: DataFrame) -> DataFrame:
    """Convert the latest user events to dimension rows, excluding deleted users."""
    active_users = latest_events.where(~col("deleted"))
    return active_users.select(
        *DIMENSION_COLUMNS, col("msg_ts").alias("updated_at"), "message_id"
    )


def detect_state_changes(updates: DataFrame, columns: Sequence[str]) -> KeyedSequences:
    """Return each user's first update and every later update that changes any of ``columns``.

    ``before`` is a struct of the previous update's values, or null for the first update.
    """
    state = struct(*columns)
    ordered_updates = KeyedSequences.by_ranges(updates, "uid", TIME_ORDER_COLUMNS)
    return ordered_updates.scan(before=lag_scan(state)).where(
        ~state.eqNullSafe(col("before"))
    )


def user_history(
    messages: DataFrame, paths: Sequence[str] = HISTORY_PATHS
) -> DataFrame:
    """Build an SCD Type 2 history of the fields at ``paths``, one row per user version."""
    columns = [leaf_name(path) for path in paths]
    versions = detect_state_changes(
        parse_user_updates(messages, paths, *TIME_ORDER_COLUMNS), columns
    ).scan(earlier=sum_before(lit(1)), valid_to=lead_scan(col("msg_ts")))
    return versions.rows.select(
        "uid",
        (col("earlier") + 1).cast("int").alias("version_no"),
        *columns,
        col("msg_ts").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def change_feed(
    messages: DataFrame, paths: Sequence[str] = CHANGE_FEED_PATHS
) -> DataFrame:
    """Return one row per user update and changed field, with old and new values as strings."""
    columns = [leaf_name(path) for path in paths]
    changes = detect_state_changes(
        parse_user_updates(messages, paths, *TIME_ORDER_COLUMNS), columns
    ).rows
    fields = [
        struct(
            lit(path).alias("field_path"),
            col(f"before.{column}").cast("string").alias("old_value"),
            col(column).cast("string").alias("new_value"),
        )
        for path, column in zip(paths, columns)
    ]
    return (
        changes.where(col("before").isNotNull())
        .select(
            "message_id",
            "uid",
            col("msg_ts").alias("changed_at"),
            inline(array(fields)),
        )
        .where(~equal_null("old_value", "new_value"))
        .select(
            "message_id", "field_path", "uid", "changed_at", "old_value", "new_value"
        )
    )


def dedup_raw_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top-ranked dimension row for each user in ``raw_users``."""
    table = Warehouse.scratch(spark).marts.table("dim_users_unique")
    return table.replace(
        select_best_versions(read_table(spark, data_dir, "raw_users"))
    ).read()


def dim_users_merge_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ``user_records`` into the dimension built from ``raw_users`` and return the result."""
    dimension = Warehouse.scratch(spark).marts.table(USER_DIMENSION_TABLE)
    store_mergeable_dimension(read_table(spark, data_dir, "raw_users"), dimension)
    merge_users(dimension, read_table(spark, data_dir, "user_records"))
    return dimension.read()


def dim_users_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 16)
) -> DataFrame:
    """Write and return a user snapshot built from the user topics as of the end of ``day``."""
    table = Warehouse.scratch(spark).marts.table(f"dim_users_{day:%Y%m%d}")
    return table.replace(users_as_of(open_user_log(spark, data_dir).read(), day)).read()


def dim_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's job title and location history."""
    table = Warehouse.scratch(spark).marts.table("dim_users_history")
    return table.replace(user_history(open_user_log(spark, data_dir).read())).read()


def user_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the change feed for the user topics."""
    table = Warehouse.scratch(spark).marts.table("user_field_changes")
    return table.replace(change_feed(open_user_log(spark, data_dir).read())).read()
