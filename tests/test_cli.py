"""CLI tests. Each command gets a fresh catalog prefix, so earlier tables are not registered."""

import uuid
from dataclasses import make_dataclass
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from weirhouse import cli
from weirhouse.session import DELTA_SETTINGS


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args):
        path_args = (
            "--warehouse",
            tmp_path / "warehouse",
            "--topic-folder",
            tmp_path / "topics",
        )
        cli.main(
            [
                str(arg)
                for arg in (*path_args, "--prefix", f"p{uuid.uuid4().hex}_", *args)
            ]
        )

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table_path: spark.read.parquet(
        str(tmp_path / "warehouse" / table_path)
    )


def make_fake_http_service(transport):
    """Return an HttpService subclass that uses a fake transport instead of the network."""
    field = "transport", "Transport", transport
    return make_dataclass("Answering", [field], bases=(cli.HttpService,), frozen=True)


def test_generated_users_are_loaded_into_marts(run, stored, tmp_path, monkeypatch):
    run("generate", "--count", 30)
    run("generate", "--count", 20, "--seed", 2, "--dump", tmp_path / "dump")
    run("load-dump", tmp_path / "dump")
    run("ingest-topics", "--user", "dev_api_data")
    run("refresh-marts")
    run("test-marts")
    assert stored("raw_marts/dim_users").count() == 50

    run("generate", "--count", 5, "--topic", "more")
    run("update-marts", "--topic", "more")
    assert stored("raw_marts/fct_country_count").groupBy().sum().first()[0] == 55
    with pytest.raises(SystemExit, match="tests failed"):
        run("test-marts")

    monkeypatch.setenv(cli.SECRET_ENV_VAR, "made up for the test")
    run("mask")
    run("stream", "archive")
    run("erase", "--messages", "dev_api_data_archive")
    assert stored("raw/dev_api_data_archive").count() == 30
    assert (
        stored("raw_staging/stg_masked").count()
        == stored("raw_marts/dim_users").count()
        == 50
    )


def test_flows_append_on_each_run(spark, run, stored, datasets):
    requests_path, responses_path, chart_path = (
        datasets / "sf0.001" / f"{name}.parquet"
        for name in ("api_requests", "api_responses", "chart_rows")
    )
    for _ in range(2):
        run("user-flow", "--requests", requests_path, "--recording", responses_path)
        run("chart-flow", chart_path)
    record_count = stored("raw/fetch_outcomes").groupBy().sum("record_count").first()[0]
    assert stored("raw_marts/dim_users").count() == record_count > 0
    assert (
        stored("raw/daily").count() == 2 * spark.read.parquet(str(chart_path)).count()
    )


def test_collect_applies_timeout_and_retry_options(run, stored, monkeypatch):
    def fake_transport(url, _, timeout):
        return (
            (200, f'[{{"Pos": {timeout:.0f}}}]') if url.endswith("chart") else (503, "")
        )

    monkeypatch.setattr(cli, "HttpService", make_fake_http_service(fake_transport))
    url_args = "--url", "http://api.example/chart", "--url", "http://api.example/down"
    run(
        "collect",
        *url_args,
        "--topic",
        "daily",
        "--time-limit",
        7,
        "--attempts",
        3,
        "--retry-wait",
        0,
    )
    run("stream", "chart")
    assert stored("raw/daily").select("Pos").collect() == [(7,)]
    outcomes_df = stored("raw/fetch_outcomes").select("outcome", "attempts")
    assert dict(outcomes_df.collect()) == {"ok": 1, "http_error": 3}


def test_collect_charts_fetches_date_range(run, stored, monkeypatch):
    def fake_transport(url, *_):
        return (200, f'[{{"Pos": {url[-1]}}}]') if "/pop/" in url else (503, "")

    monkeypatch.setattr(cli, "HttpService", make_fake_http_service(fake_transport))
    request_args = (
        "http://api.example/{chart}/{day}",
        "2025-03-03",
        "2025-03-04",
        "pop",
        "down",
    )
    run(
        "collect-charts",
        *request_args,
        "--retries",
        2,
        "--retry-wait",
        0,
        "--callers",
        2,
    )
    run("stream", "chart")
    assert sorted(stored("raw/daily").select("Pos").collect()) == [(3,), (4,)]
    outcomes_df = stored("raw/fetch_outcomes").select("outcome", "attempts")
    assert dict(outcomes_df.collect()) == {"ok": 1, "http_error": 3}


def test_star_schema_load_is_idempotent_per_load_number(spark, run, stored, datasets):
    records_path = datasets / "sf0.001" / "user_records.parquet"
    for load_number in (1, 1, 2):
        run("load-star", records_path, load_number)
    users_df = spark.read.parquet(str(records_path))
    assert stored("raw_marts/fct_user_loads").count() == 2 * users_df.count()
    uids_df = users_df.select("uid").dropna().distinct()
    assert stored("raw_marts/dim_user_keys").count() == uids_df.count()


def test_delta_and_metastore_options_configure_spark_session():
    argv = ["--format", "delta", "--metastore", "thrift://catalog.example:9083", "list"]
    with mock.patch.object(
        SparkSession.Builder, "getOrCreate", lambda builder: builder._options
    ):
        spark_conf = cli.Run(cli.build_parser().parse_args(argv)).spark
    assert DELTA_SETTINGS.items() <= spark_conf.items()
    assert spark_conf["spark.sql.catalogImplementation"] == "hive"
    assert spark_conf["spark.hadoop.hive.metastore.uris"] == argv[3]


def test_date_partitioned_table_can_be_backfilled_and_compacted(run, stored):
    for seed in (1, 2):
        run("generate", "--count", 10, "--seed", seed)
        run("stream", "users-by-day")
    run("backfill", "2000-01-01", "2999-12-31")
    run("compact", "--table", "dev_api_data_by_day")
    users_df = stored("raw/dev_api_data_by_day")
    assert users_df.where("address.coordinate IS NOT NULL").count() == 20
    assert len(users_df.inputFiles()) == users_df.select("msg_date").distinct().count()


@pytest.mark.parametrize("job", cli.STREAMS)
def test_every_stream_starts_and_resumes(run, tmp_path, job):
    for seed in (1, 2):
        run("generate", "--count", 2, "--seed", seed, "--key", "uid", "--topic", "t")
        run("stream", job, "--topic", "t")
    assert list(tmp_path.glob("warehouse/*/_work/t*/positions/*/commits/1"))


def test_jobs_with_additional_inputs(spark, run, stored, datasets):
    def get_table_path(name):
        return datasets / "sf0.001" / f"{name}.parquet"

    users_df = spark.read.parquet(str(get_table_path("user_records")))
    run("publish", get_table_path("user_records"), "--topic", "people", "--key", "uid")
    run("ingest-feed", "people", "uid string, address struct<country string>")
    assert stored("raw/people").where("msg_key <=> uid").count() == users_df.count()

    run("mark-users", "--topic", "people", "--table", "people")
    assert stored("raw_marts/people_verdicts").select("verdict").distinct().first() == (
        "known",
    )

    for load_number in (1, 2):
        run("replay", "--topic", "people", "--load-number", load_number)
    assert stored("raw/people_by_position").count() == users_df.count()

    run("refresh-marts", "--table", "people_by_position", "--staging-view")
    run("merge-users", get_table_path("user_records"))
    merged_df = stored("raw_marts/dim_users").dropna(subset="uid")
    assert merged_df.count() == merged_df.distinct().count() > 0

    run("match-calls", get_table_path("api_requests"), get_table_path("api_responses"))
    request_count = spark.read.parquet(str(get_table_path("api_requests"))).count()
    assert (
        stored("raw_marts/call_matches").select("request_id").distinct().count()
        == request_count
    )


def test_report_is_listed_and_written_to_output_path(
    spark, run, datasets, tmp_path, capsys
):
    run("list")
    assert "geo_rollup" in capsys.readouterr().out
    run("run", "geo_rollup", datasets / "sf0.001", "--output", tmp_path / "report")
    assert (
        spark.read.parquet(str(tmp_path / "report"))
        .where("geo_level = 'total'")
        .count()
        == 1
    )


@pytest.mark.parametrize(
    "words, missing",
    [
        (["refresh-marts"], "--warehouse"),
        (["generate"], "--kafka"),
        (["collect"], "--url"),
    ],
)
def test_error_message_names_missing_option(spark, words, missing):
    with pytest.raises(SystemExit, match=missing):
        cli.main(words)
