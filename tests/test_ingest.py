"""Tests for exactly-once streaming ingestion across restarts, crashes and lost checkpoints."""

import json
from contextlib import suppress
from unittest import mock

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from tests.making import (
    MINUTES_PER_DAY,
    to_multiset,
    make_df,
    to_local_path,
    message,
    stopped_after,
    user,
)
from weirhouse.schemas import SOURCE_USER_SCHEMA, STORED_USER_SCHEMA
from weirhouse.sources.datasets import open_user_log
from weirhouse.sources.tables import Table
from weirhouse.streaming import fan_out, ingest
from weirhouse.streaming.dumps import start_dump_load, write_dump
from weirhouse.streaming.evolving import (
    TooManyFieldsError,
    extra_column,
    ingest_evolving_schema,
    start_evolving_ingest,
)
from weirhouse.streaming.fan_out import Subscription, ingest_topics
from weirhouse.streaming.quarantine import start_reprocessing, start_validating_ingest
from weirhouse.streaming.repeats import start_replayable_ingest, start_retry_free_ingest
from weirhouse.streaming.sinks import append_stream, get_checkpoint_path


def uids(table):
    return sorted((uid for (uid,) in table.read().select("uid").collect()), key=str)


def users(*user_ids):
    return [message(user(uid)) for uid in user_ids]


@pytest.mark.parametrize(
    "start",
    [ingest.start_user_ingest, ingest.start_daily_user_ingest, start_replayable_ingest],
)
def test_restart_appends_only_new_messages(warehouse, feed, start):
    table = warehouse.raw.table("users")
    start(feed.send(*users("a", "a"), message(b"{")), table).awaitTermination()
    start(feed.send(*users("b")), table).awaitTermination()
    start(feed.send(), table).awaitTermination()
    assert uids(table) == [None, "a", "a", "b"]


@pytest.mark.parametrize("shared", [False, True])
def test_batch_is_not_duplicated_when_checkpoint_commit_is_missing(
    warehouse, feed, shared
):
    table = warehouse.raw.table("users")
    ingest.start_user_ingest(
        feed.send(*users("a")), table, shared=shared
    ).awaitTermination()
    for commit_file in to_local_path(get_checkpoint_path(table) / "commits").iterdir():
        commit_file.unlink()
    ingest.start_user_ingest(
        feed.send(*users("b")), table, shared=shared
    ).awaitTermination()
    assert uids(table) == ["a", "b"]
    assert table.read().schema == STORED_USER_SCHEMA


def test_stream_with_trigger_interval_runs_until_stopped(warehouse, feed):
    table = warehouse.raw.table("users")
    query = ingest.start_user_ingest(feed.send(), table, every="0 seconds")
    try:
        for uid in "ab":
            feed.send(*users(uid))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert uids(table) == ["a", "b"]


def test_stream_preserves_existing_rows(spark, warehouse, feed):
    table = warehouse.raw.table("users").replace(
        make_df(spark, STORED_USER_SCHEMA, [user("old")])
    )
    ingest.start_user_ingest(feed.send(*users("new")), table).awaitTermination()
    assert uids(table) == ["new", "old"]


def test_batch_append_to_unshared_streaming_table_is_rejected(spark, warehouse, feed):
    table = warehouse.raw.table("users")
    ingest.start_user_ingest(feed.send(*users("a")), table).awaitTermination()
    with pytest.raises(ValueError, match="shared=True"):
        table.append(make_df(spark, STORED_USER_SCHEMA, [user("b")]))


def test_new_checkpoint_cannot_silently_skip_batches(warehouse, feed):
    table = warehouse.raw.table("messages")
    messages_df = feed.send(*users("a"))
    append_stream(messages_df, table).awaitTermination()
    with pytest.raises(ValueError, match="shared=True"):
        append_stream(messages_df, table, feed="after-a-loss")


def test_fifty_topics_share_two_streams_and_resume_after_crash(broker, warehouse, feed):
    topics = ["dev", "Dev", "", "a/b=é", *map(str, range(45))]
    subscriptions = [
        Subscription("user", broker, topics),
        Subscription("chart", broker, ["daily"]),
    ]
    messages = [
        message({"uid": topic, "Pos+": "="}, topic=topic)
        for topic in [*topics, "daily"]
    ]
    feed.send(*messages)
    with stopped_after(Table, "adopt_files"):
        ingest_topics(subscriptions, warehouse)
    feed.send(*messages)
    with mock.patch.object(
        fan_out, "for_each_batch", wraps=fan_out.for_each_batch
    ) as start_spy:
        user_tables, chart_tables = ingest_topics(subscriptions, warehouse)
    assert start_spy.call_count == 2
    assert all(uids(user_tables[topic]) == [topic] * 2 for topic in topics)
    assert to_multiset(chart_tables["daily"].read(), "Pos", "Pos+") == {(None, "="): 2}


def test_added_topic_starts_at_earliest_offset_and_omitted_topic_raises(
    broker, warehouse, feed
):
    def run_ingest(*topics):
        (tables,) = ingest_topics([Subscription("user", broker, topics)], warehouse)
        return list(map(uids, tables.values()))

    feed.send(*(message(user(topic), topic=topic) for topic in "abc"))
    assert run_ingest("a", "b") == [["a"], ["b"]]
    assert run_ingest("a", "b", "c") == [["a"], ["b"], ["c"]]
    with pytest.raises(ValueError, match="Name all topics"):
        run_ingest("a", "c")


@pytest.mark.parametrize(
    "column", ["msg_value", "not_a_message"], ids=["running", "starting"]
)
def test_failing_topic_stops_all_streams(spark, broker, warehouse, feed, column):
    failing_df = feed.send(*users("a")).select(
        "topic", raise_error("on purpose").alias(column)
    )
    failing_broker = mock.Mock(**{"subscribe.return_value": failing_df})
    subscriptions = [
        Subscription("user", b, [t]) for b, t in ((broker, "a"), (failing_broker, "b"))
    ]
    with pytest.raises((StreamingQueryException, AnalysisException)):
        ingest_topics(subscriptions, warehouse, every="1 second")
    assert not spark.streams.active


def test_archive_stores_raw_bytes_partitioned_by_topic_and_date(warehouse, feed):
    table = warehouse.raw.table("archive")
    ingest.start_archive(
        feed.send(message(b"\xff", MINUTES_PER_DAY, topic="t")), table
    ).awaitTermination()
    ingest.start_archive(
        feed.send(message(b"", 0, topic="t")), table
    ).awaitTermination()
    assert to_multiset(
        table.read(), "msg_offset", "msg_value", "value_text"
    ) == to_multiset([(0, b"\xff", None), (1, b"", "")])
    date_partitions = (table.layout().folder / "topic=t").names()
    assert date_partitions == ["msg_date=2025-03-03", "msg_date=2025-03-04"]


def test_dumps_and_topic_can_load_into_same_table(spark, warehouse, feed, tmp_path):
    table = warehouse.raw.table("users")
    dump_dir = str(tmp_path / "dump")
    ingest.start_user_ingest(
        feed.send(*users("sent")), table, shared=True
    ).awaitTermination()
    for user_ids in (["a\nb", "c"], ["d"]):
        write_dump(
            make_df(spark, SOURCE_USER_SCHEMA, list(map(user, user_ids))).coalesce(1),
            dump_dir,
            1,
        )
        for _ in range(2):
            start_dump_load(dump_dir, table).awaitTermination()
    assert uids(table) == ["a\nb", "c", "d", "sent"]
    assert len(list((tmp_path / "dump").glob("*.json.gz"))) == 3


def test_each_message_is_routed_to_one_table_and_repaired_records_are_reingested(
    warehouse, feed
):
    valid, quarantine, dead_letter = map(
        warehouse.raw.table, ["valid", "quarantine", "hopeless"]
    )
    messages_df = feed.send(
        message(user("good")),
        message(b"\xff"),
        message(user("mended", id="0042", date_of_birth="29/02/2000")),
        message(user("half", id="7", date_of_birth="30/02/2000")),
    )
    with stopped_after(Table, "append"):
        start_validating_ingest(messages_df, valid, quarantine).awaitTermination()
    for _ in range(2):
        start_validating_ingest(messages_df, valid, quarantine).awaitTermination()
        start_reprocessing(quarantine.stream(), valid, dead_letter).awaitTermination()
    assert to_multiset(valid.read(), "uid", "id") == to_multiset(
        [("good", 1000), ("mended", 42)]
    )
    assert to_multiset(quarantine.read(), "reason") == {
        ("not_json",): 1,
        ("mistyped",): 2,
    }
    assert (1, b"\xff") in to_multiset(quarantine.read(), "msg_offset", "msg_value")
    assert uids(dead_letter) == ["half"]


def test_retries_are_deduplicated_across_batches_and_crashes(warehouse, feed):
    table = warehouse.raw.table("sends")
    original = message(user("a"))
    tombstone = message(None)
    empty = message(b"")
    with stopped_after(Table, "append"):
        start_retry_free_ingest(
            feed.send(original, original, tombstone), table
        ).awaitTermination()
    start_retry_free_ingest(
        feed.send(message(user("a"), 90 * MINUTES_PER_DAY)), table
    ).awaitTermination()
    start_retry_free_ingest(
        feed.send(original, tombstone, empty), table
    ).awaitTermination()
    assert uids(table) == [None, None, "a", "a"]


def test_large_date_partition_is_written_by_multiple_tasks(warehouse, feed, settings):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    table = warehouse.raw.table("users")
    for file_index in range(8):
        messages_df = feed.send(*users(*(f"{file_index}-{i}" for i in range(500))))
    start_replayable_ingest(messages_df, table).awaitTermination()
    assert table.layout().folder.names() == ["msg_date=2025-03-03"]
    assert len(table.read().inputFiles()) > 1


def test_replay_appends_only_missing_offsets(warehouse, feed):
    table = warehouse.raw.table("users")
    messages_df = feed.send(*users("a", "b", "b"))
    start_replayable_ingest(
        messages_df.where("msg_offset = 1"), table, 1
    ).awaitTermination()
    for load_number in (2, 3):
        start_replayable_ingest(messages_df, table, load_number).awaitTermination()
    assert to_multiset(table.read(), "msg_offset", "load_number") == to_multiset(
        [(0, 2), (1, 1), (2, 2)]
    )


def test_schema_evolution_handles_new_fields_and_type_changes(warehouse, feed):
    table, single_batch_table = map(warehouse.raw.table, ["users", "in_one_batch"])
    start_evolving_ingest(feed.send(*users("a")), table).awaitTermination()
    initial_columns = table.read().columns
    with stopped_after(Table, "add_text_columns"):
        second_user = user("b", employment={"years": 3}, ID="{}", tags=["x"])
        start_evolving_ingest(feed.send(message(second_user)), table).awaitTermination()
    third_user = user(
        "c", employment={"years": "n/a"}, tags={"A": True, "a": False}, email={"x": 1}
    )
    start_evolving_ingest(
        feed.send(message(third_user), message(b'{"ID": 1')), table
    ).awaitTermination()
    start_evolving_ingest(feed.send(), single_batch_table).awaitTermination()

    field_paths = (
        ["employment", "years"],
        ["ID"],
        ["tags"],
        ["tags", "A"],
        ["tags", "a"],
    )
    added_columns = list(map(extra_column, field_paths))
    for df in (table.read(), single_batch_table.read()):
        assert sorted(df.columns) == sorted(initial_columns + added_columns)
        assert to_multiset(df, "uid", *added_columns) == to_multiset(
            [
                ("a", None, None, None, None, None),
                ("b", "3", "{}", '["x"]', None, None),
                ("c", "n/a", None, None, "true", "false"),
                (None,) * 6,
            ]
        )


def test_many_unknown_fields_do_not_corrupt_existing_or_later_columns(warehouse, feed):
    table = warehouse.raw.table("users")
    wide_record = user("flood", **{f"invented{i}": i for i in range(501)})
    duplicate_key_json = b'{"uid": "d", "tier": "iron", "x": 1, "x": 2}'
    gold_user = user("a", tier="gold")
    silver_user = user("b", tier="silver")
    french_user = user("c", locale="fr")
    for batch in (
        [gold_user],
        [wide_record, silver_user],
        [french_user, duplicate_key_json],
    ):
        start_evolving_ingest(feed.send(*map(message, batch)), table).awaitTermination()
        table.spark.sql(f"DROP TABLE {table.name}")
    assert to_multiset(
        table.read(), "uid", "extra__tier", "extra__locale", "extra__invented500"
    ) == to_multiset(
        [
            ("a", "gold", None, None),
            ("flood", None, None, "500"),
            ("b", "silver", None, None),
            ("c", None, "fr", None),
            ("d", "iron", None, None),
        ]
    )


def test_exceeding_column_limit_fails_stream_and_leaves_table_unchanged(
    warehouse, feed
):
    table = warehouse.raw.table("users")
    messages_df = feed.send(message({"x": 1, "y": 2}))
    with pytest.raises(StreamingQueryException, match=TooManyFieldsError.__name__):
        start_evolving_ingest(
            messages_df, table, max_extra_columns=1
        ).awaitTermination()
    assert table.read().isEmpty() and "extra__x" not in table.read().columns
    start_evolving_ingest(messages_df, table, max_extra_columns=2).awaitTermination()
    assert to_multiset(table.read(), "extra__x", "extra__y") == {("1", "2"): 1}


def undeclared_values(record, schema, parent_path=()):
    for name, value in record.items():
        data_type = schema[name].dataType if name in schema.names else None
        if isinstance(value, dict) and (
            data_type is None or isinstance(data_type, StructType)
        ):
            yield from undeclared_values(
                value, data_type or StructType(), (*parent_path, name)
            )
        elif data_type is None and value is not None:
            yield extra_column([*parent_path, name]), value


def test_schema_evolution_captures_all_undeclared_values(spark, awkward):
    ingested_rows = ingest_evolving_schema(spark, awkward).collect()
    rows_by_id = {row.message_id: row.asDict() for row in ingested_rows}
    messages = open_user_log(spark, awkward).read().collect()
    assert len(ingested_rows) == len(messages)
    for msg in messages:
        record = None
        with suppress(TypeError, ValueError):
            record = json.loads(msg.msg_value)
        expected = (
            dict(undeclared_values(record, STORED_USER_SCHEMA))
            if isinstance(record, dict)
            else {}
        )
        row = rows_by_id[msg.message_id]
        assert {
            c for c in row if c.startswith("extra__") and row[c] is not None
        } == set(expected)
        for column, value in expected.items():
            assert value == (
                row[column] if isinstance(value, str) else json.loads(row[column])
            )
