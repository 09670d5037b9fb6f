import json
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.making import make_df
from weirhouse.functions import payloads, text, times
from weirhouse.functions.nested import leaf_types, prune_schema, plain_name
from weirhouse.functions.unicode import composed
from weirhouse.schemas import SOURCE_USER_SCHEMA, STORED_USER_SCHEMA

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_fn(col("x"))).collect()]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_to_values(spark, column_fn, cases, data_type))) == cases
    )


def test_title_case_matches_python(spark):
    titles = [
        "b2b cargo/kite keeper's aide",
        "ÉCOLE\tinspector (IT)",
        "",
        " ",
        "ΟΣ ΟΔΟΣ",
        "ⅷ",
    ]
    expected = {title: title.title() for title in titles}
    assert_maps(spark, text.title_case, {**expected, "ⅷ": "ⅷ", "ßA": "ßa", None: None})


def test_case_conversion_is_locale_independent(spark):
    assert_maps(spark, text.lower, {"IRIS": "iris", "ÉÏ": "éï", None: None})
    assert_maps(spark, text.upper, {"iris": "IRIS"})


def test_leading_digits(spark):
    cases = {
        "1(x5)": "1",
        "007": "007",
        " 7": "",
        "-2": "",
        "x\n3": "",
        "٣": "",
        None: None,
    }
    assert_maps(spark, text.leading_digits, cases)


def test_composed_normalizes_to_nfc(spark):
    assert_maps(spark, composed, {"e\u0301": "é", "": "", None: None})
    assert_maps(spark, composed, {None: None})


def test_age_counts_completed_years(spark):
    cases = {date(2000, 2, 28): 25, date(2000, 2, 29): 24, date(2025, 2, 28): 0}
    cases |= {date(2025, 3, 1): None, None: None}
    assert_maps(
        spark,
        lambda birth_date: times.age(birth_date, date(2025, 2, 28)),
        cases,
        "date",
    )


def test_utc_day_handles_timestamps_before_and_after_epoch(spark):
    timestamps = [datetime(2025, 3, 9), datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    cases = {ts.replace(tzinfo=timezone.utc): ts.date() for ts in timestamps}
    assert_maps(spark, times.utc_day, cases, "timestamp")


def test_is_json_accepts_only_standard_json(spark):
    # The malformed payloads are synthetic test data.
    valid = ["{}", " [1] ", "null", "7", '"x"']
    malformed = [
        None,
        "",
        " ",
        "{",
        "[1,",
        "{'a': 1}",
        "tru",
        "NaN",
        '"a\nb"',
        "1,2",
        '{"a": 01}',
    ]
    assert_maps(
        spark,
        payloads.is_json,
        {payload: payload in valid for payload in valid + malformed},
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(JSON_VALUES | st.lists(JSON_VALUES), min_size=10))
def test_json_records_preserves_values_and_types(spark, bodies):
    def get_expected_records(body):
        return (
            body
            if isinstance(body, list)
            else [body] if isinstance(body, dict) and body else []
        )

    json_bodies = [json.dumps(body) for body in bodies]
    actual = apply_to_values(spark, payloads.json_records, json_bodies)
    assert json.dumps(
        [list(map(json.loads, records or [])) for records in actual]
    ) == json.dumps(list(map(get_expected_records, bodies)))
    assert apply_to_values(spark, payloads.json_record_count, json_bodies) == [
        len(get_expected_records(b)) for b in bodies
    ]


def test_json_records_preserves_raw_text(spark):
    deeply_nested = "[" * 990 + "]" * 990
    records = [
        "1e999",
        '{"n": 12345678901234567.89}',
        '"x"',
        '{"a":1,"a":2}',
        r'"],\"\\"',
        deeply_nested,
    ]
    large_records = [
        '{"a":[{},"' + "\\n" * 100_000 + '"' + ",{}" * 100_000 + "]}",
        "null",
    ]
    bodies = [
        " [" + " ,\n".join(elements) + "] " for elements in (records, large_records)
    ]
    assert apply_to_values(spark, payloads.json_records, bodies) == [
        records,
        large_records,
    ]
    malformed = [None, "", "[{}", "[{},]", "[{'a':1}]"]
    assert apply_to_values(spark, payloads.json_record_count, bodies + malformed) == [
        6,
        2,
        *[None] * 5,
    ]


def test_digest_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [
        (None, ""),
        ("", None),
        ("", ""),
        (None, None),
        ("a", "b"),
        ("ab", ""),
        ("1:a", ""),
    ]
    df = make_df(spark, "a string, b string", pairs)
    assert df.select(payloads.digest(col("a"), col("b"))).distinct().count() == len(
        pairs
    )


def test_sanitized_names_are_unique_ignoring_case():
    names = [
        plain_name(name) for name in ("a_b", "a-b", "a.b", "A_b", "", "_", "é" * 300)
    ]
    assert names[0] == "a_b"
    assert len(set(names)) == len(names)
    assert all(
        name.isidentifier() and name.islower() and len(name) < 128 for name in names
    )


@pytest.mark.parametrize(
    "schema, leaves", [(STORED_USER_SCHEMA, 22), (SOURCE_USER_SCHEMA, 26)]
)
def test_prune_schema_keeps_only_requested_paths(schema, leaves):
    assert len(leaf_types(schema)) == leaves
    assert list(leaf_types(prune_schema(schema, "address.city", "id"))) == [
        "id",
        "address.city",
    ]
