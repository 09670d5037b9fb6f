"""Collecting charts. The API, its answers and its token are made up for the tests."""

import json
from datetime import date
from unittest import mock

import pytest

from tests.making import to_multiset
from weirhouse.plans.chart_calls import (
    build_chart_days,
    build_chart_requests,
    collect_charts,
)
from weirhouse.sources.services import HttpService
from weirhouse.sources.topics import FileBroker

URL = "http://api.example/{chart}/{day}"
FIRST, LAST = date(2025, 3, 9), date(2025, 3, 10)
ENTRY = {"Pos": 1, "Artist and Title": ' Zoë - "},{" ', "Peak": "1(x5)", "US": None}


@pytest.fixture
def service():
    body = json.dumps([ENTRY, ENTRY])
    return HttpService(
        tasks=2, transport=lambda url, *_: (200 if "/up/" in url else 503, body)
    )


def test_builds_one_request_per_chart_and_day(spark):
    chart_days_df = build_chart_days(spark, ["a b/+{day}", "A", "A"], FIRST, LAST)
    requests = build_chart_requests(
        chart_days_df, URL, [("Token", "made up")]
    ).collect()
    assert len({request.request_id for request in requests}) == len(requests) == 4
    assert all(request.headers == [("Token", "made up")] for request in requests)
    encoded_names = "a%20b%2F%2B%7Bday%7D", "A"
    expected_urls = {
        URL.format(chart=name, day=day)
        for name in encoded_names
        for day in (FIRST, LAST)
    }
    assert {request.url for request in requests} == expected_urls


def test_retries_and_records_failed_requests_and_publishes_successful_responses(
    spark, broker, warehouse, service
):
    requests_df = build_chart_requests(
        build_chart_days(spark, ["up", "down"], FIRST, LAST), URL
    )
    outcomes_df = collect_charts(
        requests_df, broker, warehouse, retries=2, retry_wait_seconds=0, service=service
    )
    assert to_multiset(outcomes_df, "outcome", "attempts") == {
        ("ok", 1): 2,
        ("http_error", 3): 2,
    }
    messages = broker.read("daily").collect()
    assert [(msg.msg_key, json.loads(msg.msg_value)) for msg in messages] == [
        (None, ENTRY)
    ] * 4


def test_publish_error_fails_job(spark, broker, warehouse, service):
    requests_df = build_chart_requests(
        build_chart_days(spark, ["up"], FIRST, FIRST), URL
    )
    with mock.patch.object(FileBroker, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        collect_charts(requests_df, broker, warehouse, service=service)


def test_rejects_invalid_arguments(spark, broker, warehouse):
    with pytest.raises(ValueError, match="last day"):
        build_chart_days(spark, ["up"], LAST, FIRST)
    with pytest.raises(ValueError, match="negative"):
        collect_charts(spark.range(0), broker, warehouse, retries=-1)
