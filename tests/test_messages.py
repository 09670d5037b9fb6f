"""Reading and writing messages. The broken and mistyped values are made up for the tests."""

from datetime import date

from pyspark.sql.functions import col

from tests.making import to_multiset, make_df, make_topic_log, message, user
from weirhouse.functions.nested import flatten_structs
from weirhouse.operators.messages import (
    encode,
    parse_messages,
    with_mistyped_fields,
    with_parsed_record,
)
from weirhouse.schemas import SOURCE_USER_SCHEMA, STORED_USER_SCHEMA
from weirhouse.sources.feeds import parse_raw_chart_rows, parse_user_events


def parse_non_null_fields(spark, schema, *payloads):
    rows = flatten_structs(
        parse_messages(make_topic_log(spark, *map(message, payloads)), schema)
    ).collect()
    return [{k: v for k, v in row.asDict().items() if v is not None} for row in rows]


def test_malformed_message_parses_to_one_all_null_row(spark):
    payloads = [
        None,
        b"",
        b"{oops",
        b"null",
        b'[{"id": 1}]',
        b'{"uid": "\xff"}',
        b"{'id': 1}",
    ]
    partially_valid = [
        b'{"id": 1, "address": {"city": tru}}',
        b'{"id": 1, "uid": "\\u12", "x": 2}',
    ]
    assert (
        parse_non_null_fields(spark, STORED_USER_SCHEMA, *payloads, *partially_valid)
        == [{}] * 9
    )


def test_mistyped_value_does_not_affect_other_fields(spark):
    mistyped_fields = [
        *({"id": value} for value in ("7", 7.0, 2**31, [{"uid": "inner"}], "")),
        *(
            {"date_of_birth": value}
            for value in ("02/01/1990", "1990-02-30", "12345", 19900101)
        ),
        *(
            {"address": value}
            for value in ("text", [], {"coordinate": {"lat": "Infinity"}})
        ),
        {"ID": 7},
    ]
    records = [{**fields, "uid": "u"} for fields in mistyped_fields]
    assert parse_non_null_fields(spark, STORED_USER_SCHEMA, *records) == [
        {"uid": "u"}
    ] * len(mistyped_fields)


def test_string_fields_accept_any_value_and_keep_leading_zeros(spark):
    address = {"zip_code": 501, "city": "01"}
    record = {"uid": True, "date_of_birth": "1990-01-02", "address": address}
    assert parse_non_null_fields(spark, STORED_USER_SCHEMA, record) == [
        {
            "uid": "true",
            "date_of_birth": date(1990, 1, 2),
            "zip_code": "501",
            "city": "01",
        }
    ]


def test_only_source_schema_keeps_coordinates_and_subscription(spark):
    record = {"address": {"coordinates": {"lat": 21}}, "subscription": {"plan": "Gold"}}
    assert parse_non_null_fields(spark, STORED_USER_SCHEMA, record) == [{}]
    assert parse_non_null_fields(spark, SOURCE_USER_SCHEMA, record) == [
        {"lat": 21.0, "plan": "Gold"}
    ]


def test_mistyped_field_paths_map_to_raw_values(spark):
    record = {
        "id": "7",
        "employment": "none",
        "address": {"coordinate": {"lat": "n", "lng": 1}},
    }
    log_df = make_topic_log(spark, message(record), message(user("u")), message(b"{"))
    rows = with_mistyped_fields(
        with_parsed_record(log_df, STORED_USER_SCHEMA), STORED_USER_SCHEMA
    ).collect()
    expected_mistyped = {"id": "7", "employment": "none", "address.coordinate.lat": "n"}
    assert [row.mistyped for row in rows] == [expected_mistyped, None, None]


def test_string_peaks_are_parsed_only_with_peak_as_text(spark):
    log_df = make_topic_log(
        spark, *(message({"Peak": peak}) for peak in (3, "3", "1(x5)", -2, None))
    )

    def parse_peaks(**options):
        return [row.Peak for row in parse_raw_chart_rows(log_df, **options).collect()]

    assert parse_peaks() == ["3", None, None, "", None]
    assert parse_peaks(peak_as_text=True) == ["3", "3", "1", "", None]
    assert parse_raw_chart_rows(log_df).columns[:4] == [
        "key",
        "Pos",
        "Pos+",
        "artist_and_title",
    ]


def test_only_keyed_null_value_is_a_tombstone(spark):
    messages = (
        message(None, key="a"),
        message(b"", key="b"),
        message(None),
        message(user("c"), key="x"),
    )
    events_df = parse_user_events(make_topic_log(spark, *messages), [])
    assert to_multiset(events_df, "uid", "deleted") == to_multiset(
        [("a", True), ("c", False)]
    )


def test_rows_of_any_schema_round_trip(spark):
    df = spark.sql(
        "SELECT timestamp '2025-11-02 01:30:00.000001' AS t, array(1.50, NULL) AS `a+ b`,"
        " map('k', date '1500-01-01') AS m, x'00ff' AS bytes, named_struct('x', int(NULL)) AS s"
    )
    assert parse_messages(encode(df), df.schema).collect() == df.collect()


def test_encode_preserves_null_fields_and_empty_keys(spark):
    messages_df = encode(make_df(spark, "k string", [("",), (None,)]), key="k")
    decoded_df = messages_df.select(
        *(col(name).cast("string") for name in messages_df.columns)
    )
    assert to_multiset(decoded_df) == to_multiset(
        [("", '{"k":""}'), (None, '{"k":null}')]
    )
