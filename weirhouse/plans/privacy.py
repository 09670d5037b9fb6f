"""PII protection: a masked staging table and user erasure requests."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    explode,
    length,
    lit,
    sha2,
    substring,
    when,
)
from pyspark.sql.types import StructType

from weirhouse.functions.nested import leaf_name, leaf_types
from weirhouse.functions.text import digits_only
from weirhouse.operators.constants import create_local_dataframe
from weirhouse.operators.joins import salted_lookup_join, merge_counts_by_key, union_all
from weirhouse.operators.messages import key_text, message_day, parse_selected_fields
from weirhouse.plans.marts import Marts, count_rows_per_country
from weirhouse.plans.star import UserStar
from weirhouse.quality.users import FAILURES_TABLE
from weirhouse.schemas import LOG_POSITION_COLUMNS, STORED_USER_SCHEMA, USER_TOPIC
from weirhouse.session import cached, checkpoint, written_for_now
from weirhouse.sources.datasets import read_table, open_user_log
from weirhouse.sources.feeds import get_deleted_uids
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse
from weirhouse.streaming.ingest import start_archive

MASKED_STAGING_TABLE = "stg_masked"
CLEAR_TEXT_FIELDS = ("password", "social_insurance_number", "cc_number")

# Below this length, the last four digits would reveal most of the card number.
_MIN_CARD_LENGTH = 8


class PrivacyError(RuntimeError):
    """Raised when a table contains PII that should have been masked or erased."""


def mask_pii(users: DataFrame, secret: str) -> DataFrame:
    """Drop the password, keep the card's last four digits, and tokenize the insurance number.

    Tokens are deterministic for a given ``secret``, so analysts can still use them as join keys.
    """
    if not secret:
        raise ValueError("The secret must not be empty.")
    # Pass the secret as a scalar subquery; a literal would appear in query plans and event logs.
    salt = create_local_dataframe(
        users.sparkSession, [(f"{secret}:",)], "salt string"
    ).scalar()
    card_digits = digits_only(col("credit_card.cc_number"))
    return users.withColumns(
        {
            "insurance_token": sha2(concat(salt, col("social_insurance_number")), 256),
            "card_last4": when(
                length(card_digits) >= _MIN_CARD_LENGTH, substring(card_digits, -4, 4)
            ),
        }
    ).drop("password", "social_insurance_number", "credit_card")


def build_masked_staging(users: DataFrame, warehouse: Warehouse, secret: str) -> Table:
    """Overwrite the analyst-facing staging table, validating its schema before and after."""
    masked_df = mask_pii(users, secret)
    _require_no_clear_text(masked_df.schema)
    table = warehouse.staging.table(MASKED_STAGING_TABLE).replace(masked_df)
    _require_no_clear_text(table.read().schema)
    return table


def _require_no_clear_text(schema: StructType) -> None:
    pii_paths = [
        path
        for path in leaf_types(schema)
        if leaf_name(path).lower() in CLEAR_TEXT_FIELDS
    ]
    if pii_paths:
        raise PrivacyError(f"Clear-text fields remain: {', '.join(pii_paths)}.")


def erase(raw_table: Table, uids: DataFrame, marts: Marts) -> DataFrame:
    """Delete rows matching the ``uid`` column of ``uids`` from the raw and downstream tables.

    The downstream tables are staging, both marts and, if they exist, masked staging, the star
    schema and the data quality failures table. Returns ``rows_erased`` and ``users_erased`` per
    country; a rerun returns no rows. In partitioned tables, only affected partitions are rewritten.
    Let the table's streaming query finish its batch and stop before calling this. Topics and other
    tables are not modified; see ``erase_messages``.
    """
    optional_tables = marts.warehouse.staging.table(
        MASKED_STAGING_TABLE
    ), marts.warehouse.marts.table(FAILURES_TABLE)
    derived_tables = [table for table in optional_tables if table.exists()]
    with _materialize_distinct_uids(uids) as uids_to_erase:
        raw_table.finish_rewrite()
        erased_counts = checkpoint(
            _filter_by_uids(
                uids_to_erase, raw_table.read().select("uid", "address.country")
            )
            .groupBy("country")
            .agg(
                count("*").alias("rows_erased"),
                count_distinct("uid").alias("users_erased"),
            )
        )
        for table in (
            derived_tables if erased_counts.isEmpty() else [raw_table, *derived_tables]
        ):
            table.delete_matching(uids_to_erase)
        marts.refresh(raw_table.read())

        tables_to_check = [raw_table, marts.staging, marts.dimension, *derived_tables]
        star = UserStar(marts.warehouse)
        if star.users.table.exists():
            star.erase(uids_to_erase)
            tables_to_check.append(star.users.table)
        remaining_uids = union_all(
            *(
                t.read().select("uid", lit(t.name).alias("layer"))
                for t in tables_to_check
            )
        )
        violations = (
            _filter_by_uids(uids_to_erase, remaining_uids)
            .select("layer")
            .distinct()
            .collect()
        )
    if violations:
        raise PrivacyError(
            f"Erased users remain in {', '.join(row.layer for row in violations)}."
        )
    return erased_counts


def erase_messages(message_table: Table, uids: DataFrame) -> None:
    """Delete the given users' messages from an archive, quarantine or late-message table.

    Messages match on either their key or their ``uid`` field, so malformed messages with a matching
    key are deleted too. Tombstones are retained: they contain only the uid and are needed to replay
    the table.
    """
    messages = message_table.read().where(col("msg_value").isNotNull())
    parsed = parse_selected_fields(
        messages,
        STORED_USER_SCHEMA,
        ["uid"],
        *LOG_POSITION_COLUMNS,
        key_text().alias("key"),
    )
    uid = explode(array_distinct(array("key", "uid"))).alias("uid")
    message_uids = parsed.select(*LOG_POSITION_COLUMNS, uid).dropna(subset="uid")
    with cached(message_uids), _materialize_distinct_uids(uids) as uids_to_erase:
        matched_positions = (
            _filter_by_uids(uids_to_erase, message_uids)
            .select(*LOG_POSITION_COLUMNS)
            .distinct()
        )
        with written_for_now(matched_positions) as positions:
            message_table.delete_matching(positions)


def _materialize_distinct_uids(uids: DataFrame) -> AbstractContextManager[DataFrame]:
    return written_for_now(uids.select("uid").dropna().distinct())


def _filter_by_uids(uids: DataFrame, df: DataFrame) -> DataFrame:
    return salted_lookup_join(df, uids, ["uid"], "left_semi")


def masked_staging(
    spark: SparkSession, data_dir: str, secret: str = "demo"
) -> DataFrame:
    """Write masked ``raw_users`` and return the identifying columns and both masked columns."""
    users = read_table(spark, data_dir, "raw_users")
    masked_df = build_masked_staging(users, Warehouse.scratch(spark), secret).read()
    return masked_df.select(
        "id", "uid", "email", "address.country", "insurance_token", "card_last4"
    )


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase tombstoned users from a copy of ``raw_users`` and return audit counts per country."""
    users = read_table(spark, data_dir, "raw_users")
    warehouse = Warehouse.scratch(spark)
    marts = Marts(warehouse)
    raw_table = warehouse.topic_table(USER_TOPIC).replace(users)
    erased_counts = erase(
        raw_table, get_deleted_uids(open_user_log(spark, data_dir).read()), marts
    )
    initial_counts = count_rows_per_country(users, "rows_before")
    return merge_counts_by_key(
        "country", initial_counts, erased_counts, marts.country_fact.read()
    )


def erase_archived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the user topics, erase tombstoned users' messages, and count the rest per day."""
    log = open_user_log(spark, data_dir)
    archive = Warehouse.scratch(spark).raw.table("message_archive")
    start_archive(log.subscribe(), archive, shared=True).awaitTermination()
    erase_messages(archive, get_deleted_uids(log.read()))
    return merge_counts_by_key(
        "msg_date",
        log.read().groupBy(message_day()).agg(count("*").alias("messages_sent")),
        archive.read().groupBy("msg_date").agg(count("*").alias("messages_kept")),
    )
