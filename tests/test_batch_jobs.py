"""Marts, privacy and upkeep. The secrets and card numbers are made up for the tests."""

from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, sha2, struct, when

from tests.making import (
    MINUTES_PER_DAY,
    to_multiset,
    make_df,
    to_local_path,
    make_topic_log,
    message,
    stopped_after,
    user,
)
from weirhouse.plans import maintenance, privacy
from weirhouse.plans.dimensions import merge_users
from weirhouse.plans.marts import Marts
from weirhouse.quality.users import FAILURES_TABLE, check_dimension
from weirhouse.schemas import DIMENSION_COLUMNS, STORED_USER_SCHEMA
from weirhouse.sources.tables import Table
from weirhouse.streaming.ingest import (
    start_archive,
    start_daily_user_ingest,
    start_user_ingest,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def users(spark, *records):
    return make_df(spark, STORED_USER_SCHEMA, list(records))


def list_parquet_files(table):
    return set(to_local_path(table.layout().folder).rglob("*.parquet"))


def test_refresh_overwrites_marts_from_single_snapshot(spark, warehouse):
    raw = warehouse.raw.table("users").replace(
        users(spark, user("a", "X"), user("a", "X"), {})
    )
    marts = Marts(warehouse).refresh(raw.read())
    raw.append(users(spark, user("b", "")))
    assert marts.staging.read().count() == 3
    for _ in range(2):
        marts.refresh(raw.read())
        assert dict(marts.country_fact.read().collect()) == {"X": 2, None: 1, "": 1}
    assert marts.staging.read().schema == STORED_USER_SCHEMA
    assert tuple(marts.dimension.read().columns) == DIMENSION_COLUMNS


def test_no_mart_is_built_if_staging_fails(spark, warehouse):
    marts = Marts(warehouse)
    failing_col = raise_error(lit("on purpose")).cast("string")
    with pytest.raises(Exception, match="on purpose"):
        marts.refresh(users(spark, user("a")).withColumn("password", failing_col))
    assert not marts.dimension.exists() and not marts.country_fact.exists()


def test_staging_view_reflects_streaming_appends(spark, warehouse, feed):
    raw = warehouse.raw.table("users").create(STORED_USER_SCHEMA)
    marts = Marts(warehouse)
    view = marts.define_staging_view(raw)
    for expected_count in (1, 2):
        start_user_ingest(feed.send(message(user("a"))), raw).awaitTermination()
        assert spark.table(view).count() == expected_count
    assert marts.refresh(raw.read()).dimension.read().count() == 2
    assert spark.catalog.getTable(view).tableType == "VIEW"


def test_merge_users_is_idempotent(spark, warehouse):
    dimension = Marts(warehouse).build_dimension(
        users(spark, user("a"), user("b"), {}, {})
    )
    batch_df = users(
        spark,
        user("a", "X"),
        user("a", "X"),
        user("a", "Y"),
        user("c"),
        user(None, "Z"),
    )
    for _ in range(2):
        merge_users(dimension, batch_df)
        assert to_multiset(dimension.read(), "uid", "country") == to_multiset(
            [
                ("a", "X"),
                ("a", "Y"),
                ("b", None),
                ("c", None),
                (None, None),
                (None, None),
            ]
        )


def test_invalid_rows_are_stored_once_per_failed_check(spark, warehouse):
    valid_user = user("00000000-0000-4000-8000-000000000000", "X")
    dimension = Marts(warehouse).build_dimension(
        users(spark, valid_user, user("bad", "X", id=5))
    )
    failures = warehouse.marts.table("failures")
    assert to_multiset(check_dimension(dimension.read(), failures), "passed") == {
        (True,): 6,
        (False,): 2,
    }
    assert to_multiset(failures.read(), "test_name", "id") == to_multiset(
        [("uid_format", 5), ("id_range", 5)]
    )


def test_masking_secret_does_not_leak_into_query_plan_or_files(spark, warehouse):
    secret = "made-up-secret"
    users_df = users(spark, user("a", social_insurance_number="000000001"))
    assert (
        secret
        not in privacy.mask_pii(users_df, secret)._jdf.queryExecution().toString()
    )
    table = privacy.build_masked_staging(users_df, warehouse, secret)
    assert not any(
        secret.encode() in file.read_bytes() for file in list_parquet_files(table)
    )
    assert to_multiset(table.read(), "insurance_token") != to_multiset(
        privacy.mask_pii(users_df, "x"), "insurance_token"
    )


def test_masking_rejects_unexpected_plaintext_field(spark, warehouse):
    users_df = users(spark, user("a")).withColumn("backup", struct("password"))
    with pytest.raises(privacy.PrivacyError, match="backup.password"):
        privacy.build_masked_staging(users_df, warehouse, "made-up-secret")
    assert not warehouse.staging.table(privacy.MASKED_STAGING_TABLE).exists()


@pytest.mark.parametrize("start", [start_user_ingest, start_daily_user_ingest])
def test_erasure_purges_users_from_all_files_and_stream_resumes(
    spark, warehouse, feed, start
):
    raw = warehouse.raw.table("users")
    marts = Marts(warehouse)
    messages = [message(user("gone", "X"), minute) for minute in (0, MINUTES_PER_DAY)]
    start(
        feed.send(*messages, message(user("kept")), message(b"{")), raw
    ).awaitTermination()
    marts.refresh(raw.read())
    privacy.build_masked_staging(raw.read(), warehouse, "made up")
    check_dimension(marts.dimension.read(), warehouse.marts.table(FAILURES_TABLE))
    erasure_requests_df = make_df(
        spark, "uid string", [("gone",), ("gone",), ("unknown",), (None,)]
    )

    assert to_multiset(privacy.erase(raw, erasure_requests_df, marts)) == to_multiset(
        [("X", 2, 1)]
    )
    parquet_paths = map(
        str, to_local_path(warehouse.raw.folder).parent.rglob("*.parquet")
    )
    on_disk_df = spark.read.schema("uid string").parquet(*parquet_paths)
    assert set(to_multiset(on_disk_df)) == {("kept",), (None,)}
    assert privacy.erase(raw, erasure_requests_df, marts).isEmpty()

    start(feed.send(message(user("new"))), raw).awaitTermination()
    assert to_multiset(raw.read(), "uid") == to_multiset([("kept",), (None,), ("new",)])


def test_erase_messages_matches_key_or_uid_and_keeps_tombstones(spark, warehouse, feed):
    archive = warehouse.raw.table("archive")
    messages_df = feed.send(
        message(user("gone"), key="someone else"),
        message(b'{"cut', MINUTES_PER_DAY, key="gone"),
        message(None, key="gone"),
        message(user("kept")),
    )
    start_archive(messages_df, archive, shared=True).awaitTermination()
    for _ in range(2):
        privacy.erase_messages(
            archive, make_df(spark, "uid string", [("gone",), (None,)])
        )
        assert to_multiset(archive.read(), "msg_offset") == to_multiset([(2,), (3,)])

    restored = warehouse.raw.table("restored")
    start_user_ingest(archive.stream(), restored).awaitTermination()
    assert to_multiset(restored.read(), "uid") == to_multiset([(None,), ("kept",)])


def test_erasure_fails_if_user_remains_in_any_layer(spark, warehouse):
    raw = warehouse.raw.table("users").replace(users(spark, user("gone")))
    marts = Marts(warehouse).refresh(raw.read())
    with mock.patch.object(Marts, "build_dimension"):
        with pytest.raises(privacy.PrivacyError, match="dim_users"):
            privacy.erase(raw, make_df(spark, "uid string", [("gone",)]), marts)


def test_backfill_overwrites_only_partitions_in_date_range(spark, warehouse):
    record = {"address": {"coordinates": {"lat": 21.0}, "coordinate": {"lat": 1.0}}}
    log_df = make_topic_log(
        spark,
        message(record, MINUTES_PER_DAY - 1),
        message(record, MINUTES_PER_DAY),
        message(b"{", MINUTES_PER_DAY),
    )
    table = warehouse.raw.table("users").replace(
        maintenance.users_by_day(log_df), [maintenance.DAY_COLUMN]
    )
    monday_files = {
        file for file in list_parquet_files(table) if str(MONDAY) in str(file)
    }
    for _ in range(2):
        maintenance.backfill(table, log_df, TUESDAY, TUESDAY)
        assert to_multiset(
            table.read(), "msg_date", "address.coordinate.lat"
        ) == to_multiset([(MONDAY, 1.0), (TUESDAY, 21.0), (TUESDAY, None)])
    assert monday_files and monday_files <= list_parquet_files(table)


def test_backfill_rejects_row_loss_and_unpartitioned_tables(spark, warehouse):
    log_df = make_topic_log(
        spark, message({}, 0), message({}, 1), message({}, MINUTES_PER_DAY)
    )
    users_df = maintenance.users_by_day(log_df)
    partitioned = warehouse.raw.table("divided").replace(
        users_df, [maintenance.DAY_COLUMN]
    )
    unpartitioned = warehouse.raw.table("whole").replace(users_df)
    with pytest.raises(maintenance.RowLossError, match=str(MONDAY)):
        maintenance.backfill(
            partitioned, log_df.where("msg_offset > 0"), MONDAY, TUESDAY
        )
    with pytest.raises(ValueError, match="not divided"):
        maintenance.backfill(unpartitioned, log_df, MONDAY, MONDAY)
    assert partitioned.read().count() == unpartitioned.read().count() == 3


def test_unpartitioned_streaming_table_can_be_compacted_between_runs(warehouse, feed):
    raw = warehouse.raw.table("users")
    for uid in "abc":
        start_user_ingest(feed.send(message(user(uid))), raw).awaitTermination()
    assert (maintenance.compact(raw), len(list_parquet_files(raw))) == ([""], 1)
    start_user_ingest(feed.send(message(user("d"))), raw).awaitTermination()
    assert to_multiset(raw.read(), "uid") == to_multiset(list("abcd"))


@pytest.fixture
def fragmented(spark, warehouse):
    day = when(col("id") % 100 == 0, lit(MONDAY)).otherwise(lit(TUESDAY))
    df = spark.range(0, 20_000, numPartitions=12).select(
        sha2(col("id").cast("string"), 256).alias("text"),
        day.alias(maintenance.DAY_COLUMN),
    )
    return warehouse.raw.table("fragmented").replace(df, [maintenance.DAY_COLUMN])


def test_compaction_writes_files_near_target_size_per_partition(fragmented):
    rows_before = to_multiset(fragmented.read())
    target_bytes = 500_000
    assert maintenance.compact(fragmented, target_bytes) == [str(MONDAY), str(TUESDAY)]
    inventory_df = maintenance.file_inventory(fragmented)
    assert to_multiset(inventory_df, "msg_date", "files") == to_multiset(
        [(MONDAY, 1), (TUESDAY, 3)]
    )
    assert (
        max(file.stat().st_size for file in list_parquet_files(fragmented))
        <= target_bytes
    )
    assert to_multiset(fragmented.read()) == rows_before
    assert maintenance.compact(fragmented, target_bytes) == []


def test_compaction_leaves_files_unchanged_on_row_count_mismatch(fragmented):
    files_before = list_parquet_files(fragmented)
    miscounted_df = maintenance.file_inventory(fragmented).withColumn(
        "rows", col("rows") + 1
    )
    with mock.patch.object(maintenance, "file_inventory", return_value=miscounted_df):
        with pytest.raises(maintenance.RowLossError):
            maintenance.compact(fragmented)
    assert list_parquet_files(fragmented) == files_before


def test_interrupted_compaction_leaves_table_readable(fragmented):
    with stopped_after(Table, "_overwrite"):
        maintenance.compact(fragmented)
    assert fragmented.read().count() == 20_000
    maintenance.compact(fragmented)
    assert (fragmented.read().count(), len(list_parquet_files(fragmented))) == (
        20_000,
        2,
    )
