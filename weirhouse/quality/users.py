"""Data quality checks that validate stored users against the source's data contract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    equal_null,
    explode,
    greatest,
    lit,
    struct,
    to_json,
    when,
)

from weirhouse.functions import text
from weirhouse.functions.payloads import digest
from weirhouse.functions.times import REPORT_DAY
from weirhouse.operators.joins import salted_lookup_join, union_all
from weirhouse.plans.marts import build_user_dimension
from weirhouse.schemas import DIMENSION_COLUMNS, GENDERS, ID_RANGE
from weirhouse.session import written
from weirhouse.sources.datasets import read_table
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse

FAILURES_TABLE = "dim_users_failures"

_UUID4_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
)


def _failure_conditions(on: date) -> dict[str, Column]:
    """Return the failure condition for each dimension test. A null result counts as a pass."""
    return {
        "id_not_null": col("id").isNull(),
        "uid_not_null": col("uid").isNull(),
        "country_not_null": col("country").isNull(),
        "uid_unique": col("_uid_rows") > 1,
        "uid_format": ~col("uid").rlike(_UUID4_PATTERN),
        "id_range": ~col("id").between(*ID_RANGE),
        "gender_values": ~col("gender").isin(*GENDERS),
        "birth_not_future": col("date_of_birth") > lit(on),
    }


def check_dimension(
    dimension: DataFrame, failures_table: Table, on: date = REPORT_DAY
) -> DataFrame:
    """Run all tests in one pass, store failing rows by test name, and count failures per test."""
    conditions = _failure_conditions(on)
    uid_counts = (
        dimension.dropna(subset="uid").groupBy("uid").agg(count("*").alias("_uid_rows"))
    )
    failed_tests = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    failures_table.replace(
        salted_lookup_join(
            dimension, written(uid_counts.where(conditions["uid_unique"])), ["uid"]
        )
        .select(explode(failed_tests).alias("test_name"), *dimension.columns)
        .dropna(subset="test_name")
    )
    counts = [count_if(col("test_name") == name).alias(name) for name in conditions]
    totals = (
        failures_table.read()
        .agg(*counts)
        .unpivot([], None, "test_name", "failing_rows")
    )
    return totals.withColumn("passed", col("failing_rows") == 0)


def find_id_collisions(users: DataFrame) -> DataFrame:
    """Find numeric ids shared by multiple users. These collisions make ``id`` unusable as a key."""
    return (
        users.select("id", "uid")
        .dropna()
        .groupBy("id", "uid")
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_uids"),
            F.min("uid").alias("first_uid"),
        )
        .where(col("distinct_uids") > 1)
    )


def reconcile(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Compare each user's distinct stored and source dimension rows, shuffling only row hashes.

    ``verdict`` is ``only_stored``, ``only_source``, ``same`` or ``different``.
    """
    row_hash = digest(to_json(struct(*DIMENSION_COLUMNS))).alias("version")
    hashed_dfs = (
        build_user_dimension(users).select(
            "uid", row_hash, lit(is_stored).alias("is_stored")
        )
        for users, is_stored in ((stored, True), (source, False))
    )
    version_counts = (
        union_all(*hashed_dfs)
        .where(col("uid").isNotNull())
        .groupBy("uid", "version")
        .agg(
            bool_or("is_stored").alias("stored"),
            bool_or(~col("is_stored")).alias("source"),
        )
        .groupBy("uid")
        .agg(
            count_if("stored").alias("stored_versions"),
            count_if("source").alias("source_versions"),
            count_if(col("stored") & col("source")).alias("shared_versions"),
        )
    )
    match_status = (
        when(col("source_versions") == 0, "only_stored")
        .when(col("stored_versions") == 0, "only_source")
        .when(
            col("shared_versions") == greatest("stored_versions", "source_versions"),
            "same",
        )
        .otherwise("different")
    )
    return version_counts.withColumn("verdict", match_status)


def find_username_email_mismatches(
    users: DataFrame, domain: str = text.EMAIL_DOMAIN
) -> DataFrame:
    """Find rows whose username or email differs from the one derived from first and last name."""
    derived = text.username(col("first_name"), col("last_name"))
    df = users.select("uid", "username", "email", derived.alias("derived_username"))
    return df.withColumn(
        "derived_email", text.email(col("derived_username"), domain)
    ).where(
        ~equal_null("username", "derived_username")
        | ~equal_null("email", "derived_email")
    )


def mart_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality tests on the user dimension built from ``raw_users``."""
    failures_table = Warehouse.scratch(spark).marts.table(FAILURES_TABLE)
    return check_dimension(
        build_user_dimension(read_table(spark, data_dir, "raw_users")), failures_table
    )


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids shared by multiple users in ``raw_users``."""
    return find_id_collisions(read_table(spark, data_dir, "raw_users"))


def user_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ``raw_users`` against the latest extract, ``user_records``."""
    stored, source = (
        read_table(spark, data_dir, name) for name in ("raw_users", "user_records")
    )
    return reconcile(stored, source)


def derive_username_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows in ``user_records`` whose username or email differs from the derived value."""
    return find_username_email_mismatches(read_table(spark, data_dir, "user_records"))
