"""Tests for topics, HTTP services and the user generator. No test opens a network connection."""

import io
import json
import re
import urllib.error
import uuid
from collections import Counter
from datetime import date
from itertools import count
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from tests.making import MONDAY, to_multiset, make_df, message, user
from weirhouse import schemas
from weirhouse.functions.nested import flatten_structs
from weirhouse.operators.messages import parse_messages, value_text
from weirhouse.plans.collect import run_collection
from weirhouse.plans.publish import publish_rows, publish_users_keyed
from weirhouse.session import get_shared_folder
from weirhouse.sources.datasets import split_into_streams, read_table
from weirhouse.sources.services import HttpService, http_get, build_requests
from weirhouse.sources.synthetic import generate_users, synthetic_users
from weirhouse.sources.topics import FileBroker, KafkaBroker


def test_key_partitioning_is_stable_and_offsets_increase_across_publishes(
    spark, broker
):
    for run in range(3):
        df = spark.range(0 if run == 1 else 800).withColumn("run", lit(run))
        publish_rows(df, broker, "t", key="id")
    messages = parse_messages(
        broker.read("t"), df.schema, "msg_partition", "msg_offset"
    ).collect()
    assert len({(m.id, m.msg_partition) for m in messages}) == 800
    partition_sizes = Counter(m.msg_partition for m in messages)
    assert sorted(partition_sizes) == list(range(8)) and max(
        partition_sizes.values()
    ) < 1.5 * min(partition_sizes.values())
    assert len({m.msg_offset for m in messages}) == 1600
    assert [m.run for m in sorted(messages, key=lambda m: m.msg_offset)] == [
        0
    ] * 800 + [2] * 800
    assert broker.read("another").isEmpty()


def test_keyed_users_round_trip(spark, any_data):
    messages_df = publish_users_keyed(spark, any_data)
    records_df = read_table(spark, any_data, "user_records")
    assert to_multiset(messages_df.drop("msg_partition")) == to_multiset(
        records_df, "uid", "id", "uid", "email", "address.country"
    )
    keyed_df = messages_df.dropna(subset="msg_key")
    assert len(to_multiset(keyed_df, "msg_key", "msg_partition")) == len(
        to_multiset(keyed_df, "msg_key")
    )


def test_failed_publish_raises(spark, tmp_path):
    (tmp_path / "file").write_text("")
    with pytest.raises(Exception, match="Mkdirs|not a directory"):
        publish_rows(
            spark.range(1), FileBroker(spark, str(tmp_path / "file" / "topics")), "t"
        )


def test_kafka_writer_is_configured_for_durable_writes(spark):
    with mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        publish_rows(
            spark.range(1), KafkaBroker(spark, "broker.example:9092"), "t", key="id"
        )
    assert mock_save.call_args.kwargs == {
        "format": "kafka",
        "mode": "append",
        "topic": "t",
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.compression.type": "gzip",
    }
    assert mock_save.call_args.args[0]._df.first().asDict() == {
        "key": b"0",
        "value": b'{"id":0}',
    }


@pytest.mark.parametrize(
    "reader, read",
    [(DataFrameReader, KafkaBroker.read), (DataStreamReader, KafkaBroker.subscribe)],
)
def test_kafka_reads_from_earliest_offset_into_message_schema(spark, reader, read):
    schema = "key binary, value binary, topic string, partition int, offset long"
    partition_offsets = [
        ("a", 0, 1),
        ("a", 1, 0),
        ("a", 1, 1),
        ("b", 1, 0),
        ("b", 1, 1),
    ]
    records_df = make_df(
        spark,
        schema,
        [(None, b"{}", *partition_offset) for partition_offset in partition_offsets],
    )
    kafka = KafkaBroker(spark, "broker.example:9092", {"minPartitions": "5"})
    with mock.patch.object(reader, "load") as mock_load:
        mock_load.return_value = records_df.withColumn("timestamp", lit(MONDAY))
        messages_df = read(kafka, "a", "b")
    assert mock_load.call_args.kwargs == {
        "format": "kafka",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "kafka.bootstrap.servers": "broker.example:9092",
        "minPartitions": "5",
    }
    assert messages_df.dtypes == make_df(spark, schemas.MESSAGE_SCHEMA, []).dtypes
    assert len(to_multiset(messages_df, "message_id")) == len(partition_offsets)


@pytest.mark.parametrize("files", [1, 6])
def test_export_streams_all_rows_in_multiple_batches(broker, feed, tmp_path, files):
    for _ in range(files):
        feed.send(*[message(user("u"))] * (30 // files))
    batch_sizes = []
    for name, stream in split_into_streams(broker).items():
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        checkpoint_path = str(tmp_path / name)
        writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_path
        ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 30


def test_shared_folder_must_be_configured_on_a_cluster():
    spark = mock.Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
    spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(spark) == "hdfs:///shared"


def test_collection_retries_and_records_failures_without_duplicate_requests(
    spark, broker, warehouse, tmp_path
):
    call_log = tmp_path / "calls"

    def fake_transport(url, headers, timeout):
        with call_log.open("a") as file:
            file.write(f"{url}\n")
        if url == "silent":
            raise TimeoutError("too slow")
        if url == "flaky" and call_log.read_text().count(url) == 1:
            return 503, "{}"
        responses = {
            "missing": (404, "[1]"),
            "cut": (200, '[{"a"'),
            "empty": (200, " { } "),
        }
        return responses.get(url, (200, json.dumps([headers, timeout, url])))

    urls = ["good", "flaky", "silent", "missing", "cut", "empty"]
    requests_df = build_requests(
        spark, urls, [("Accept", "text/json"), ("Unset", None)]
    )
    service = HttpService(transport=fake_transport, retry_wait_seconds=0)
    outcomes_df = run_collection(requests_df, service, broker, warehouse)

    assert {row.url: (row.outcome, row.attempts) for row in outcomes_df.collect()} == {
        "good": ("ok", 1),
        "flaky": ("ok", 2),
        "silent": ("no_answer", 2),
        "missing": ("http_error", 1),
        "cut": ("bad_json", 1),
        "empty": ("empty", 1),
    }
    assert to_multiset(outcomes_df.dropna(subset="failure"), "failure") == {
        ("TimeoutError: too slow",): 1
    }
    assert Counter(call_log.read_text().split()) == Counter([*urls, "flaky", "silent"])
    payloads = [value for (value,) in broker.read().select(value_text()).collect()]
    assert Counter(payloads) == {
        '{"Accept": "text/json"}': 2,
        "10": 2,
        '"good"': 1,
        '"flaky"': 1,
    }


class FakeResponse(io.BytesIO):
    status = 200


@mock.patch("urllib.request.urlopen")
def test_http_get_sends_headers_and_returns_any_status(urlopen):
    url = "http://api.example/users"
    urlopen.side_effect = [
        FakeResponse("é".encode()),
        urllib.error.HTTPError(url, 429, "busy", {}, io.BytesIO(b"wait")),
    ]
    assert http_get(url, {"Accept": "x"}, 10) == (200, "é")
    assert urlopen.call_args.args[0].headers == {"Accept": "x"}
    assert urlopen.call_args.kwargs == {"timeout": 10}
    assert http_get(url, {}, 10) == (429, "wait")


@mock.patch("urllib.request.urlopen", return_value=FakeResponse(bytes(10**6)))
def test_http_get_times_out_on_slow_responses_and_rejects_non_http_schemes(_):
    with mock.patch("time.monotonic", side_effect=count(step=4)), pytest.raises(
        TimeoutError
    ):
        http_get("http://api.example/users", {}, 10)
    with pytest.raises(ValueError):
        http_get("file:///made/up", {}, 10)


def test_generated_users_depend_only_on_seed(spark):
    single_partition_rows, multi_partition_rows = (
        generate_users(spark, 200, partitions=n).collect() for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    reseeded_rows = generate_users(spark, 200, seed=2).collect()
    assert not {row.uid for row in single_partition_rows} & {
        row.uid for row in reseeded_rows
    }
    with pytest.raises(ValueError):
        generate_users(spark, 0)


def test_generated_users_round_trip_through_topic(spark, broker):
    users_df = generate_users(spark, 50).drop("row_no")
    publish_rows(users_df, broker, "t")
    parsed_df = parse_messages(broker.read("t"), schemas.SOURCE_USER_SCHEMA)
    assert (parsed_df.dtypes, to_multiset(parsed_df)) == (
        users_df.dtypes,
        to_multiset(users_df),
    )


def test_generated_users_have_realistic_format_and_distribution(spark, datasets):
    data_dir = str(datasets / "sf0.1")
    users = synthetic_users(spark, data_dir).collect()
    real_users_df = flatten_structs(read_table(spark, data_dir, "user_records"))
    assert sorted(u.row_no for u in users) == list(range(real_users_df.count()))
    assert len({u.uid for u in users}) == len(users)
    for u in users:
        assert None not in u and "" not in u
        assert u.uid == str(uuid.UUID(u.uid, version=4))
        assert u.email == f"{u.username}@example.com"
        assert u.username == f"{u.first_name}.{u.last_name.lower()}"
        assert re.fullmatch(r"\d{9} \d{5}", f"{u.social_insurance_number} {u.zip_code}")
        assert 1000 <= u.id <= 9999 and 20 <= u.lat <= 50 and -130 <= u.lng <= -70
        assert date(1909, 3, 31) < u.date_of_birth <= date(2025, 3, 31)
        assert u.title == u.title.title() and u.cc_number.isdigit()

    cell_counts = Counter(
        (u.gender, u.plan, u.status, u.term, u.lat < 35, u.id < 5500) for u in users
    )
    expected = len(users) / 144
    chi_square = sum(
        (observed - expected) ** 2 / expected for observed in cell_counts.values()
    )
    assert len(cell_counts) == 144 and chi_square < 200
