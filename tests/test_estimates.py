"""Tests that compare approximate aggregations with exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import octet_length

from tests.making import make_df, user
from weirhouse.analytics.activity import approx_rolling_users
from weirhouse.analytics.geography import approx_users_by_country, estimated_users
from weirhouse.operators.messages import message_day
from weirhouse.quality.deliveries import approx_message_size_quantiles, find_hot_keys
from weirhouse.schemas import STORED_USER_SCHEMA
from weirhouse.sources.datasets import read_all_messages, read_table, open_user_log
from weirhouse.sources.feeds import parse_user_updates


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def group_rows(df):
    groups = defaultdict(list)
    for *key, value in df.collect():
        groups[tuple(key)].append(value)
    return groups


def test_approx_users_by_country_is_within_tolerance(spark, any_data):
    exact = group_rows(
        read_table(spark, any_data, "raw_users").select("address.country", "uid")
    )
    estimates = {
        row[:1]: row[1:] for row in approx_users_by_country(spark, any_data).collect()
    }
    assert estimates == {
        k: (len(v), approx_count(len(set(v) - {None}))) for k, v in exact.items()
    }


def test_distinct_user_count_includes_empty_uid_and_excludes_null(spark):
    users_df = make_df(
        spark, STORED_USER_SCHEMA, [user("", "X"), user("", "X"), user(None, "Y")]
    )
    assert sorted(estimated_users(users_df).collect()) == [("X", 2, 1), ("Y", 1, 0)]


def test_daily_and_weekly_active_users_are_within_tolerance(spark, any_data):
    exact = group_rows(
        parse_user_updates(
            open_user_log(spark, any_data).read(), [], "topic", message_day()
        )
    )
    estimates = {
        row[:2]: row[2:] for row in approx_rolling_users(spark, any_data).collect()
    }
    assert estimates.keys() == exact.keys()
    for (topic, day), uids in exact.items():
        weekly_uids = {
            uid
            for lag in range(7)
            for uid in exact.get((topic, day - timedelta(lag)), [])
        }
        assert estimates[topic, day] == (
            len(uids),
            approx_count(len(set(uids))),
            approx_count(len(weekly_uids)),
        )


def test_message_size_quantiles_are_within_rank_tolerance(spark, any_data):
    messages_df = read_all_messages(spark, any_data)
    exact = group_rows(
        messages_df.select("flow", "topic", octet_length("msg_value")).dropna()
    )
    estimates = approx_message_size_quantiles(spark, any_data).collect()
    assert len(estimates) == len(exact)
    for flow, topic, count, max_size, *quantiles in estimates:
        sizes = sorted(exact[flow, topic])
        assert (count, max_size) == (len(sizes), sizes[-1])
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            rank = probability * count
            tolerance = 0.002 * count + 1
            assert (
                size
                in sizes[math.ceil(rank - tolerance) - 1 : math.floor(rank + tolerance)]
            )


def test_finds_hot_keys_in_high_cardinality_topic(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 = 1 THEN '' WHEN id % 480 = 2 THEN 'edge'"
        " WHEN id % 1110 = 5 THEN 'light' WHEN id % 100 <> 7 THEN string(id) END"
    )
    messages_df = spark.range(600_000).selectExpr(
        "'t' AS topic", f"binary({key_expr}) AS msg_key"
    )
    exact = Counter(
        spark.range(600_000).selectExpr(key_expr).dropna().toArrow()[0].to_pylist()
    )
    hot_keys = find_hot_keys(messages_df).collect()
    assert {row.msg_key for row in hot_keys} == {"hot", "", "edge"}
    for row in hot_keys:
        assert row.keyed_messages == exact.total()
        assert abs(row.approx_messages - exact[row.msg_key]) <= 0.001 * exact.total()


def test_finds_hot_keys_per_topic(spark):
    topic_expr = "IF(id < 2000, 'small', 'large') AS topic"
    key_expr = (
        "CASE WHEN id < 40 THEN 'a' WHEN id % 3 = 0 THEN 'both' ELSE string(id) END"
    )
    hot_keys_df = find_hot_keys(
        spark.range(200_000).selectExpr(topic_expr, f"binary({key_expr}) AS msg_key")
    )
    assert {
        (row.topic, row.msg_key, row.keyed_messages) for row in hot_keys_df.collect()
    } == {
        ("small", "a", 2000),
        ("small", "both", 2000),
        ("large", "both", 198_000),
    }
