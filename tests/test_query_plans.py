"""Tests for physical plan properties that affect performance on large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.making import get_physical_plan
from weirhouse.analytics.charts import chart_weekly_ranking
from weirhouse.analytics.people import top_titles_by_country
from weirhouse.functions.times import within_days
from weirhouse.operators.messages import encode, parse_messages, parse_selected_fields
from weirhouse.plans.collect import split_records
from weirhouse.plans.marts import count_rows_per_country, build_user_dimension
from weirhouse.quality.deliveries import (
    approx_hot_keys,
    late_message_report,
    offset_gap_audit,
)
from weirhouse.schemas import STORED_USER_SCHEMA
from weirhouse.sources.datasets import open_chart_log, read_table, open_user_log
from weirhouse.sources.feeds import parse_raw_chart_rows, parse_user_updates
from weirhouse.sources.synthetic import generate_users


@pytest.fixture
def data_dir(datasets, settings):
    settings("spark.sql.maxMetadataStringLength", "10000")
    settings("spark.sql.debug.maxToStringFields", "1000")
    return str(datasets / "sf0.001")


def test_country_fact_prunes_nested_columns_and_preaggregates_before_single_shuffle(
    spark, data_dir
):
    plan = get_physical_plan(
        count_rows_per_country(read_table(spark, data_dir, "raw_users"))
    )
    assert "ReadSchema: struct<address:struct<country:string>>" in plan
    assert "partial_count" in plan and plan.count("Exchange") == 1


def test_main_pipeline_has_no_shuffles_or_python_udfs(spark, data_dir):
    pipeline_dfs = [
        encode(generate_users(spark, 10)),
        parse_messages(open_user_log(spark, data_dir).read(), STORED_USER_SCHEMA),
        parse_raw_chart_rows(open_chart_log(spark, data_dir).read()),
        build_user_dimension(read_table(spark, data_dir, "raw_users")),
    ]
    for df in pipeline_dfs:
        assert not re.search("Exchange|Python|Arrow", get_physical_plan(df))


def test_filter_on_parsed_field_does_not_reparse_json(spark, data_dir):
    plan = get_physical_plan(
        parse_user_updates(open_user_log(spark, data_dir).read(), ["address.country"])
    )
    assert plan.count("from_json(StructField(uid") == 1
    assert "avatar" not in plan


@pytest.mark.parametrize("path", ["uid", "address.country"])
def test_count_by_single_field_parses_json_once(spark, data_dir, path):
    parsed_df = parse_selected_fields(
        open_user_log(spark, data_dir).read(), STORED_USER_SCHEMA, [path]
    )
    plan = get_physical_plan(parsed_df.groupBy(*parsed_df.columns).count())
    assert plan.count(f"from_json(StructField({path.partition('.')[0]}") == 1


def test_splitting_array_body_does_not_reparse_json(spark, data_dir):
    plan = get_physical_plan(
        split_records(read_table(spark, data_dir, "api_responses"))
    )
    assert not re.search("from_json|json_array_length|Python", plan)


def test_topic_and_date_filters_are_pushed_down(spark, data_dir):
    day = date(2025, 3, 10)
    messages_df = (
        open_user_log(spark, data_dir)
        .read("t")
        .where(within_days(col("msg_ts"), day, day))
    )
    pushed_filters = get_physical_plan(messages_df).partition("PushedFilters")[2]
    assert all(
        f in pushed_filters
        for f in ("EqualTo(topic,t)", "OrEqual(msg_ts", "LessThan(msg_ts")
    )


@pytest.mark.parametrize(
    "report", [approx_hot_keys, late_message_report, offset_gap_audit]
)
def test_log_audits_prune_payload_column(spark, data_dir, report):
    assert "msg_value" not in get_physical_plan(report(spark, data_dir))


@pytest.mark.parametrize("report", [top_titles_by_country, chart_weekly_ranking])
def test_top_n_reports_apply_group_limit_before_shuffle(spark, data_dir, report):
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(report(spark, data_dir))
    )
