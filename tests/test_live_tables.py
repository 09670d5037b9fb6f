"""Tests for streaming tables under late messages, restarts and interruptions."""

import re
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import struct, unix_micros, unix_seconds
from pyspark.sql.types import StructType

from tests.making import (
    MINUTES_PER_DAY,
    MONDAY,
    to_multiset,
    make_df,
    to_local_path,
    message,
    get_physical_plan,
    stopped_after,
    user,
)
from weirhouse.plans.marts import Marts
from weirhouse.schemas import STORED_USER_SCHEMA
from weirhouse.sources.datasets import split_into_streams, open_user_log
from weirhouse.sources.rewrites import batch_change_id
from weirhouse.sources.tables import Table
from weirhouse.streaming import counts
from weirhouse.streaming.bursts import start_key_sessions, read_sessions
from weirhouse.streaming.calls import read_current_matches, start_call_matching
from weirhouse.streaming.cutoff import build_hourly_report, start_hourly_counts
from weirhouse.streaming.increments import start_incremental_refresh
from weirhouse.streaming.known_users import start_known_user_lookup
from weirhouse.streaming.retractions import retractions
from weirhouse.streaming.sinks import for_each_batch, get_checkpoint_path
from weirhouse.streaming.upserts import (
    read_current_entries,
    read_current_users,
    start_chart_upsert,
    start_user_upsert,
)

HOUR_MICROS = 3600 * 10**6


def minutes_since_monday(column):
    return ((unix_seconds(column) - MONDAY.timestamp()) / 60).cast("int")


def test_user_upsert_keeps_latest_message_regardless_of_arrival_order(warehouse, feed):
    table = warehouse.marts.table("users")

    def run_batch(*messages):
        start_user_upsert(
            feed.send(*messages), table, compact_every=4
        ).awaitTermination()
        return dict(read_current_users(table).select("uid", "country").collect())

    assert run_batch(message(user("a", "X"), 5), message(user("b", "X"), 5)) == {
        "a": "X",
        "b": "X",
    }
    assert run_batch(message(user("a", "old"), 4), message(None, 6, "b")) == {"a": "X"}
    assert run_batch(message(user("a", None), 5), message(user("b", "old"), 5)) == {
        "a": None
    }
    with stopped_after(Table, "_overwrite"):
        run_batch(message(user("b", "back"), 7))
    assert run_batch() == {"a": None, "b": "back"}
    assert table.read().count() == 2


@pytest.mark.parametrize(
    "start", [start_user_upsert, start_chart_upsert, start_key_sessions]
)
def test_small_batch_appends_without_rewriting_large_table(warehouse, feed, start):
    def make_message(index):
        return message(
            user(str(index), **{"Artist and Title": str(index)}), key=str(index)
        )

    table = warehouse.marts.table("large")
    start(feed.send(*map(make_message, range(1000))), table).awaitTermination()
    initial_files = set(table.read().inputFiles())
    with stopped_after(Table, "append"):
        start(
            feed.send(make_message(1), make_message(1), make_message(1000)), table
        ).awaitTermination()
    start(feed.send(), table).awaitTermination()
    assert initial_files < set(table.read().inputFiles())
    assert table.read().count() == 1002


def test_chart_correction_leaves_other_date_partitions_untouched(warehouse, feed):
    table = warehouse.marts.table("entries")

    def make_entry(pos, minute):
        return message({"Artist and Title": "A - x", "Pos": pos}, minute)

    start_chart_upsert(
        feed.send(make_entry(1, 0), make_entry(2, MINUTES_PER_DAY + 5)), table
    ).awaitTermination()
    (first_day_file,) = to_local_path(table.layout().folder).glob(
        "chart_date=2025-03-03/*.parquet"
    )
    start_chart_upsert(
        feed.send(make_entry("?", MINUTES_PER_DAY + 9), make_entry(4, MINUTES_PER_DAY)),
        table,
    ).awaitTermination()
    assert to_multiset(read_current_entries(table), "pos") == to_multiset(
        [(1,), (None,)]
    )
    start_chart_upsert(
        feed.send(message(b"{")), table, compact_every=3
    ).awaitTermination()
    assert to_multiset(table.read(), "pos") == to_multiset([(1,), (None,)])
    assert first_day_file.exists()


def test_country_counts_survive_restart_and_restore_session_config(
    spark, warehouse, feed
):
    table = warehouse.marts.table("counts")
    with stopped_after(Table, "overwrite"):
        counts.start_country_counts(
            feed.send(message(user("a", "X"))), table
        ).awaitTermination()
    resumed_stream = feed.send(message(user("a", "X")), message(None))
    counts.start_country_counts(resumed_stream, table).awaitTermination()
    assert dict(table.read().collect()) == {"X": 2, None: 1}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_message_updates_its_event_time_window(warehouse, feed):
    table = warehouse.marts.table("throughput")
    initial_stream = feed.send(
        message(b"{}", 9.99), message(b"{}", 99 * MINUTES_PER_DAY)
    )
    counts.start_throughput(initial_stream, table).awaitTermination()
    (last_day_file,) = to_local_path(table.layout().folder).glob(
        "window_date=2025-06-10/*.parquet"
    )
    with stopped_after(Table, "rewrite"):
        counts.start_throughput(feed.send(message(b"[1]", 0)), table).awaitTermination()
    counts.start_throughput(feed.send(), table).awaitTermination()
    assert last_day_file.exists()
    totals = to_multiset(
        table.read(),
        minutes_since_monday("window_start"),
        "message_count",
        "unreadable",
        "value_bytes",
    )
    assert totals == to_multiset([(0, 2, 1, 5), (99 * MINUTES_PER_DAY, 1, 0, 2)])


def test_moved_or_deleted_users_are_retracted_from_previous_country(warehouse, feed):
    table = warehouse.marts.table("users")

    def run_batch(*messages):
        counts.start_current_country_counts(
            feed.send(*messages), table
        ).awaitTermination()
        return to_multiset(table.read())

    active_user = user("a", "X", subscription={"status": "Active"})
    assert run_batch(
        message(active_user, 1), message(user("b", "X"), 1)
    ) == to_multiset([("X", 2, 1)])
    with stopped_after(Table, "rewrite"):
        run_batch(message(user("a", "Y"), 2), message(None, 2, "b"))
    assert run_batch() == to_multiset([("Y", 1, 0)])
    assert run_batch(
        message(user("b", "late"), 0), message(None, 3, "a")
    ) == to_multiset([])


def test_batch_emits_deltas_only_for_changed_users(warehouse, feed):
    table = warehouse.marts.table("users")
    initial_stream = feed.send(*(message(user(str(index))) for index in range(200)))
    counts.start_current_country_counts(initial_stream, table).awaitTermination()
    update_stream = feed.send(message(user("1", "Y"), 1), message(user("2"), 1))
    deltas = []

    def capture_deltas(df, checkpoint_path, _, **options):
        return for_each_batch(
            df,
            checkpoint_path,
            lambda batch_df, _: deltas.extend(batch_df.collect()),
            **options,
        )

    with mock.patch.object(counts, "for_each_batch", capture_deltas):
        counts.start_current_country_counts(update_stream, table).awaitTermination()
    assert to_multiset(deltas) == to_multiset([(None, -1, 0), ("Y", 1, 0)])


def test_users_are_counted_without_python_udfs(warehouse, feed):
    table = warehouse.marts.table("users")
    query = counts.start_current_country_counts(
        feed.send(message(user("a", "X"))), table
    )
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "FileScan" in plan and not re.search("Python|Pandas|Arrow", plan)
    assert to_multiset(table.read()) == to_multiset([("X", 1, 0)])


@pytest.mark.parametrize("last_step", ["_overwrite", "adopt_files", "append"])
def test_counts_and_user_states_stay_consistent_after_restart(
    warehouse, feed, last_step
):
    table = warehouse.marts.table("users")

    def run_batch(*messages):
        stream = feed.send(*messages)
        counts.start_current_country_counts(
            stream, table, compact_every=2
        ).awaitTermination()
        return to_multiset(table.read())

    run_batch(
        message(user("a", "X"), 1),
        message(user("b", None), 1),
        message(user(None, "X"), 1),
    )
    with stopped_after(Table, last_step):
        run_batch(message(user("a", "Y"), 2), message(None, 2, "c"), message(None, 2))
    assert run_batch() == to_multiset([("Y", 1, 0), (None, 1, 0)])
    assert table.companion("states", get_checkpoint_path(table)).read().count() == 3
    next_batch = message(user("a", ""), 3), message(user("c", "late"), 1)
    assert run_batch(*next_batch) == to_multiset([("", 1, 0), (None, 1, 0)])


def test_retractions_handle_null_keys_ties_duplicates_and_empty_batches(
    spark, warehouse
):
    schema = StructType.fromDDL("key string, sent long, value string")
    state_table = warehouse.marts.table("states").create(schema)
    batches = [
        (
            [(None, 1, None), ("a", 1, "M"), ("a", 1, "M"), ("a", 0, "Z")],
            [(None, 1), ("M", 1)],
        ),
        ([], []),
        ([(None, 2, None), ("a", 1, "Z")], []),
        ([(None, 1, "late"), ("a", 1, "A")], []),
        ([(None, 3, ""), ("a", 2, None)], [(None, -1), ("", 1), ("M", -1), (None, 1)]),
    ]
    for batch_id, (rows, expected) in enumerate(batches):
        states_df = make_df(spark, schema, rows)
        change_id = batch_change_id("query", batch_id)
        with retractions(
            states_df, "key", ["sent"], state_table, change_id
        ) as deltas_df:
            assert to_multiset(deltas_df) == to_multiset(expected)
            plan = get_physical_plan(deltas_df)
    assert re.search("BroadcastHashJoin .* LeftSemi", plan)
    assert not re.search("Python|Pandas|InArrow", plan)
    assert state_table.read().count() == 5


def test_late_message_merges_sessions_across_midnight(warehouse, feed):
    table = warehouse.marts.table("sessions")

    def run_batch(*minutes):
        stream = feed.send(
            *(message(b"", MINUTES_PER_DAY + minute, "k") for minute in minutes)
        )
        start_key_sessions(stream, table, compact_every=2).awaitTermination()
        bounds = (
            minutes_since_monday(column) - MINUTES_PER_DAY
            for column in ("session_start", "session_end")
        )
        return to_multiset(read_sessions(table), *bounds, "message_count")

    assert run_batch(-40, 20, 51) == to_multiset(
        [(-40, -40, 1), (20, 20, 1), (51, 51, 1)]
    )
    with stopped_after(Table, "rewrite"):
        run_batch(-10, -10)
    assert run_batch() == to_multiset([(-40, 20, 4), (51, 51, 1)])


def test_incremental_refresh_counts_rows_exactly_once_after_restart(
    spark, warehouse, feed
):
    marts = Marts(warehouse).build_from(
        make_df(spark, STORED_USER_SCHEMA, [user("a", "X"), {}])
    )
    with stopped_after(Table, "_overwrite"):
        start_incremental_refresh(feed.send(message(b"{")), marts).awaitTermination()
    start_incremental_refresh(
        feed.send(message(user("b", "Y"))), marts
    ).awaitTermination()
    assert dict(marts.country_fact.read().collect()) == {"X": 1, "Y": 1, None: 2}
    assert to_multiset(marts.dimension.read(), "country") == {
        ("X",): 1,
        ("Y",): 1,
        (None,): 2,
    }


def test_known_user_lookup_ignores_earlier_batches(spark, warehouse, feed):
    table = warehouse.marts.table("verdicts")
    known_users_df = make_df(
        spark, STORED_USER_SCHEMA, [user("a"), user("a", "X"), user("a", "X")]
    )
    for batch in ([user("a"), user("b")], [user("a", "Y"), user("b")], [user(None)]):
        start_known_user_lookup(
            feed.send(*map(message, batch)), known_users_df, table
        ).awaitTermination()
    assert to_multiset(
        table.read(), "message_id", "stored_rows", "verdict"
    ) == to_multiset(
        [(0, 3, "known"), (1, 0, "new_user"), (2, 3, "new_country"), (3, 0, "new_user")]
    )


def test_requests_and_responses_match_regardless_of_arrival_order(spark, warehouse):
    def to_timestamp(minutes):
        return MONDAY + timedelta(minutes=minutes)

    seen, matches, requests, responses = map(
        warehouse.raw.table, ["seen", "matches", "q", "r"]
    )
    request_schema = "request_id long, requested_at timestamp, collector string"
    response_schema = (
        "response_id long, request_id long, finished_at timestamp, http_status int"
    )

    def run_batch(request_rows, response_rows):
        for table, schema, rows in (
            (requests, request_schema, request_rows),
            (responses, response_schema, response_rows),
        ):
            df = make_df(spark, schema, rows)
            table.create(df.schema).append(df)
        streams = requests.stream(), responses.stream()
        start_call_matching(*streams, seen, matches, compact_every=4).awaitTermination()
        return to_multiset(
            read_current_matches(matches), "request_id", "response_id", "wait_ms"
        )

    early_response = (20, 2, to_timestamp(MINUTES_PER_DAY))
    assert run_batch([(1, to_timestamp(-1))], [early_response]) == to_multiset(
        [(1, None, None)]
    )
    assert run_batch(
        [(2, to_timestamp(MINUTES_PER_DAY))],
        [(10, 1, to_timestamp(9)), (11, 1, to_timestamp(9.01)), early_response],
    ) == to_multiset([(1, 10, 600_000), (2, 20, 0)])
    stored_count = matches.read().count()
    assert run_batch([], [(21, 2, to_timestamp(MINUTES_PER_DAY + 1))]) == to_multiset(
        [(1, 10, 600_000), (2, 20, 0), (2, 21, 60_000)]
    )
    assert matches.read().count() == stored_count + 1

    compacted = to_multiset(
        [(1, 10, 600_000), (2, 20, 0), (2, 21, 60_000), (3, None, None)]
    )
    assert run_batch([(3, to_timestamp(MINUTES_PER_DAY))], []) == compacted
    assert (
        to_multiset(matches.read(), "request_id", "response_id", "wait_ms") == compacted
    )


def test_closed_windows_are_immutable_and_late_messages_are_retained(warehouse, feed):
    tables = _, late_table, _ = list(
        map(warehouse.raw.table, ["hourly", "late", "clocks"])
    )

    def run_batch(*minutes):
        stream = feed.send(*(message(user("u", "X"), minute) for minute in minutes))
        start_hourly_counts(stream, *tables).awaitTermination()
        report_df = build_hourly_report(*tables)
        return to_multiset(
            report_df,
            minutes_since_monday("hour_start"),
            "message_count",
            "late_messages",
            "closed",
        )

    assert run_batch(0, 60, 180, 181) == to_multiset(
        [(0, 1, 0, True), (60, 1, 0, False), (180, 2, 0, False)]
    )
    with stopped_after(Table, "rewrite"):
        run_batch(59, 61, 240, 241)
    assert run_batch() == to_multiset(
        [(0, 1, 1, True), (60, 2, 0, True), (180, 2, 0, False), (240, 2, 0, False)]
    )
    assert to_multiset(late_table.read(), minutes_since_monday("msg_ts")) == {(59,): 1}


def test_outlier_timestamps_do_not_mark_other_messages_late(warehouse, feed):
    tables = _, late_table, _ = list(
        map(warehouse.raw.table, ["hourly", "late", "clocks"])
    )
    month = 30 * MINUTES_PER_DAY
    century = 36_500 * MINUTES_PER_DAY
    for minutes in ([300, 301, month], [month, 302, century, century + 1, 303, 304, 0]):
        stream = feed.send(*(message(user("u"), minute) for minute in minutes))
        start_hourly_counts(stream, *tables).awaitTermination()
    assert to_multiset(late_table.read(), minutes_since_monday("msg_ts")) == {(0,): 1}


def test_only_messages_behind_their_partition_watermark_are_late(
    spark, warehouse, datasets
):
    tables = _, late_table, _ = list(
        map(warehouse.raw.table, ["hourly", "late", "clocks"])
    )
    log = open_user_log(spark, str(datasets / "sf0.01"))
    for name, stream in split_into_streams(log, batches=2).items():
        start_hourly_counts(stream, *tables, feed=name).awaitTermination()

    expected, watermarks, previous_ts = [], {}, {}
    partition_col = struct("topic", "msg_partition")
    event_ts_col = unix_micros("msg_ts")
    ordered_df = (
        log.read()
        .orderBy("msg_offset")
        .select("message_id", partition_col, event_ts_col)
    )
    for message_id, partition, event_ts in ordered_df.collect():
        if watermarks.get(partition, 0) // HOUR_MICROS - event_ts // HOUR_MICROS >= 3:
            expected.append((message_id,))
        if previous_ts.get(partition, event_ts) != event_ts:
            watermarks[partition] = max(
                watermarks.get(partition, 0), min(event_ts, previous_ts[partition])
            )
        previous_ts[partition] = event_ts
    assert to_multiset(late_table.read(), "message_id") == to_multiset(expected)
    assert len(expected) > 20
