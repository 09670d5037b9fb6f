"""CLI entry points for schedulers and operators. A failed job exits with its error."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weirhouse import catalogue
from weirhouse.functions.nested import plain_name
from weirhouse.plans import (
    chart_calls,
    collect,
    dimensions,
    flows,
    maintenance,
    privacy,
    publish,
)
from weirhouse.plans.marts import Marts
from weirhouse.plans.star import UserStar
from weirhouse.quality.users import FAILURES_TABLE, check_dimension
from weirhouse.schemas import CHART_TOPIC, USER_TOPIC
from weirhouse.session import build_session
from weirhouse.sources.datasets import stream_files
from weirhouse.sources.feeds import get_deleted_uids
from weirhouse.sources.services import (
    HttpService,
    RecordedService,
    Service,
    build_requests,
)
from weirhouse.sources.synthetic import generate_users
from weirhouse.sources.tables import Table
from weirhouse.sources.topics import Broker, FileBroker, KafkaBroker
from weirhouse.sources.warehouse import TABLE_FORMATS, Warehouse
from weirhouse.streaming import (
    bursts,
    calls,
    counts,
    cutoff,
    dumps,
    evolving,
    fan_out,
    increments,
    ingest,
    known_users,
    quarantine,
    repeats,
    upserts,
)

SECRET_ENV_VAR = "WEIRHOUSE_MASK_SECRET"

Option = Callable[[argparse.ArgumentParser], object]


class StreamSpec(NamedTuple):
    """A single-topic streaming job. Its tables are named ``<topic><suffix>`` in their layer."""

    start: Callable[..., StreamingQuery]
    tables: Sequence[tuple[str, str]]
    topic: str = USER_TOPIC


STREAMS = {
    "users": StreamSpec(ingest.start_user_ingest, [("raw", "")]),
    "users-shared": StreamSpec(
        partial(ingest.start_user_ingest, shared=True), [("raw", "")]
    ),
    "users-by-day": StreamSpec(ingest.start_daily_user_ingest, [("raw", "_by_day")]),
    "users-full": StreamSpec(ingest.start_full_user_ingest, [("raw", "_full")]),
    "users-evolving": StreamSpec(
        evolving.start_evolving_ingest, [("raw", "_evolving")]
    ),
    "users-without-retries": StreamSpec(
        repeats.start_retry_free_ingest, [("raw", "_sends")]
    ),
    "users-validated": StreamSpec(
        quarantine.start_validating_ingest, [("raw", "_valid"), ("raw", "_quarantine")]
    ),
    "users-repaired": StreamSpec(
        quarantine.start_reprocessing, [("raw", "_repaired"), ("raw", "_beyond_repair")]
    ),
    "archive": StreamSpec(
        partial(ingest.start_archive, shared=True), [("raw", "_archive")]
    ),
    "latest-users": StreamSpec(upserts.start_user_upsert, [("marts", "_latest_users")]),
    "country-counts": StreamSpec(
        counts.start_country_counts, [("marts", "_country_counts")]
    ),
    "current-users": StreamSpec(
        counts.start_current_country_counts, [("marts", "_current_users")]
    ),
    "throughput": StreamSpec(counts.start_throughput, [("marts", "_throughput")]),
    "sessions": StreamSpec(bursts.start_key_sessions, [("marts", "_sessions")]),
    "hourly-counts": StreamSpec(
        cutoff.start_hourly_counts,
        [("marts", "_hourly"), ("raw", "_late"), ("raw", "_clocks")],
    ),
    "chart": StreamSpec(ingest.start_chart_ingest, [("raw", "")], CHART_TOPIC),
    "chart-entries": StreamSpec(
        upserts.start_chart_upsert, [("marts", "_entries")], CHART_TOPIC
    ),
}


class Run:
    """Parsed arguments and lazily initialised resources for a command."""

    def __init__(self, args: argparse.Namespace) -> None:
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        args = self.args
        app_name = f"weirhouse {args.command}"
        return build_session(
            app_name, delta=args.format == "delta", metastore=args.metastore
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        args = self.args
        if not args.warehouse:
            raise SystemExit(f"{args.command} needs --warehouse.")
        return Warehouse(
            self.spark, args.warehouse, prefix=args.prefix, table_format=args.format
        )

    @cached_property
    def broker(self) -> Broker:
        args = self.args
        options = dict(self.args.broker_option)
        if args.kafka:
            return KafkaBroker(self.spark, args.kafka, options)
        if args.topic_folder:
            return FileBroker(self.spark, args.topic_folder, options=options)
        raise SystemExit(f"{args.command} needs --kafka or --topic-folder.")

    @property
    def raw_table(self) -> Table:
        return self.warehouse.raw.table(self.args.table)

    @property
    def rows(self) -> DataFrame:
        return self.spark.read.parquet(self.args.rows)

    def calls(self) -> tuple[DataFrame, Service]:
        """Return the API requests and the service that executes them."""
        args = self.args
        read_parquet = self.spark.read.parquet
        if bool(args.url) == bool(args.requests):
            raise SystemExit(f"{args.command} needs either --url or --requests.")
        requests = (
            build_requests(self.spark, args.url, args.header)
            if args.url
            else read_parquet(args.requests)
        )
        if args.recording:
            return requests, RecordedService(read_parquet(args.recording))
        return requests, HttpService(
            args.time_limit, args.attempts, args.retry_wait, args.callers
        )


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _option(*names: str, **kwargs: object) -> Option:
    return lambda parser: parser.add_argument(*names, **kwargs)


def _name_value_option(name: str, help_text: str) -> Option:
    return _option(
        name,
        action="append",
        default=[],
        type=_name_and_value,
        metavar="NAME=VALUE",
        help=help_text,
    )


_USER_TOPIC = _option("--topic", default=USER_TOPIC)
_CHART_TOPIC = _option("--topic", default=CHART_TOPIC)
_RAW_TABLE = _option("--table", default=USER_TOPIC, help="the raw table")
_DAILY_TABLE = _option(
    "--table", default=f"{USER_TOPIC}_by_day", help="a raw table divided by day"
)
_ROWS_ARGUMENT = _option("rows", help="a Parquet file or folder")
_KEY_OPTION = _option("--key", help="the column that gives the message key")
_INTERVAL_OPTION = _option(
    "--every", help="run until stopped at this interval, such as '30 seconds'"
)
_HTTP_OPTIONS = (
    _name_value_option("--header", "sent to each URL that the command names"),
    _option(
        "--time-limit",
        type=float,
        default=HttpService.time_limit,
        help="seconds per call",
    ),
    _option(
        "--retry-wait",
        type=float,
        default=HttpService.retry_wait_seconds,
        help="in seconds",
    ),
    _option(
        "--callers", type=int, help="calls under way at once; by default one per core"
    ),
)
_API_CALL_OPTIONS = (
    _option("--url", action="append", help="a URL to call; may be repeated"),
    _option("--requests", help="Parquet rows of request_id, url and headers"),
    _option(
        "--recording", help="Parquet responses to use instead of calling the service"
    ),
    _option(
        "--attempts", type=int, default=HttpService.attempts, help="tries per request"
    ),
    *_HTTP_OPTIONS,
)
_DATE_RANGE_ARGUMENTS = _option("first_day", type=date.fromisoformat), _option(
    "last_day", type=date.fromisoformat
)

_COMMANDS: dict[str, tuple[Callable[[Run], None], Sequence[Option]]] = {}


def _command(name: str, *options: Option) -> Callable:
    def register(handler: Callable[[Run], None]) -> Callable[[Run], None]:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_command(
    "generate",
    _option("--count", type=int, default=1000),
    _option("--seed", type=int, default=1),
    _option(
        "--dump", help="write JSON-lines files to this folder instead of publishing"
    ),
    _USER_TOPIC,
    _KEY_OPTION,
)
def _generate(run: Run) -> None:
    """Generate synthetic users and publish them or write them to JSON Lines files."""
    users = generate_users(run.spark, run.args.count, run.args.seed).drop("row_no")
    if run.args.dump:
        dumps.write_dump(users, run.args.dump)
    else:
        publish.publish_rows(users, run.broker, run.args.topic, run.args.key)


@_command("collect", *_API_CALL_OPTIONS, _USER_TOPIC)
def _collect(run: Run) -> None:
    """Fetch records from an API and publish them to a topic."""
    outcomes = collect.run_collection(
        *run.calls(), run.broker, run.warehouse, run.args.topic
    )
    outcomes.groupBy("outcome").count().show()


@_command(
    "collect-charts",
    _option("url", help="with {chart} and {day} where the name and the date go"),
    *_DATE_RANGE_ARGUMENTS,
    _option("charts", nargs="+", metavar="CHART"),
    _option(
        "--retries",
        type=int,
        default=HttpService.attempts - 1,
        help="after a failed call",
    ),
    *_HTTP_OPTIONS,
    _CHART_TOPIC,
)
def _collect_charts(run: Run) -> None:
    """Fetch entries from the chart API for each chart and date, and publish them."""
    args = run.args
    chart_days = chart_calls.build_chart_days(
        run.spark, args.charts, args.first_day, args.last_day
    )
    outcomes = chart_calls.collect_charts(
        chart_calls.build_chart_requests(chart_days, args.url, args.header),
        run.broker,
        run.warehouse,
        args.topic,
        retries=args.retries,
        retry_wait_seconds=args.retry_wait,
        service=HttpService(args.time_limit, tasks=args.callers),
    )
    outcomes.groupBy("outcome").count().show()


@_command("publish", _ROWS_ARGUMENT, _USER_TOPIC, _KEY_OPTION)
def _publish(run: Run) -> None:
    """Publish rows of any schema as JSON messages."""
    publish.publish_rows(run.rows, run.broker, run.args.topic, run.args.key)


@_command("publish-chart", _ROWS_ARGUMENT, _CHART_TOPIC, _KEY_OPTION)
def _publish_chart(run: Run) -> None:
    """Publish chart entries using their wire-format field names."""
    publish.publish_entries(run.rows, run.broker, run.args.topic, run.args.key)


@_command(
    "stream", _option("job", choices=STREAMS), _option("--topic"), _INTERVAL_OPTION
)
def _stream(run: Run) -> None:
    """Run a streaming job on a topic until the backlog is processed or the job is stopped."""
    job = STREAMS[run.args.job]
    topic = run.args.topic or job.topic
    tables = [
        getattr(run.warehouse, layer).table(plain_name(topic) + suffix)
        for layer, suffix in job.tables
    ]
    job.start(
        run.broker.subscribe(topic), *tables, every=run.args.every
    ).awaitTermination()


@_command(
    "ingest-topics",
    *(
        _option(f"--{flow}", nargs="*", default=[], metavar="TOPIC")
        for flow in fan_out.FLOWS
    ),
    _INTERVAL_OPTION,
)
def _ingest_topics(run: Run) -> None:
    """Ingest multiple user and chart topics concurrently."""
    subscriptions = [
        fan_out.Subscription(flow, run.broker, getattr(run.args, flow))
        for flow in fan_out.FLOWS
    ]
    fan_out.ingest_topics(subscriptions, run.warehouse, every=run.args.every)


@_command(
    "ingest-feed",
    _option("topic"),
    _option("schema", help="as DDL: 'id int, at date'"),
    _INTERVAL_OPTION,
)
def _ingest_feed(run: Run) -> None:
    """Ingest a topic using the given DDL schema."""
    args = run.args
    messages = run.broker.subscribe(args.topic)
    table = run.warehouse.topic_table(args.topic)
    schema = StructType.fromDDL(args.schema)
    ingest.start_feed_ingest(
        messages, table, schema, every=args.every
    ).awaitTermination()


@_command("mark-users", _RAW_TABLE, _USER_TOPIC, _INTERVAL_OPTION)
def _mark_users(run: Run) -> None:
    """Classify a topic's users as new, known or moved by looking them up in a raw table."""
    args = run.args
    table = run.warehouse.marts.table(plain_name(args.topic) + "_verdicts")
    messages = run.broker.subscribe(args.topic)
    users = run.raw_table.read()
    known_users.start_known_user_lookup(
        messages, users, table, every=args.every
    ).awaitTermination()


@_command("match-calls", _option("requests"), _option("responses"), _INTERVAL_OPTION)
def _match_calls(run: Run) -> None:
    """Match API requests and responses streamed from two Parquet directories."""
    streams = (
        stream_files(run.spark, path)
        for path in (run.args.requests, run.args.responses)
    )
    tables = run.warehouse.raw.table(calls.EVENTS_TABLE), run.warehouse.marts.table(
        calls.MATCHES_TABLE
    )
    calls.start_call_matching(
        *streams, *tables, every=run.args.every
    ).awaitTermination()


@_command(
    "replay",
    _option("--load-number", type=int, default=1),
    _USER_TOPIC,
    _INTERVAL_OPTION,
)
def _replay(run: Run) -> None:
    """Ingest users with their topic offsets. Increase the load number if the checkpoint is lost."""
    args = run.args
    table = run.warehouse.raw.table(plain_name(args.topic) + "_by_position")
    messages = run.broker.subscribe(args.topic)
    query = repeats.start_replayable_ingest(
        messages, table, args.load_number, every=args.every
    )
    query.awaitTermination()


@_command("load-dump", _option("folder"), _RAW_TABLE, _INTERVAL_OPTION)
def _load_dump(run: Run) -> None:
    """Incrementally load new JSON Lines user files from a directory."""
    dumps.start_dump_load(
        run.args.folder, run.raw_table, every=run.args.every
    ).awaitTermination()


@_command("refresh-marts", _RAW_TABLE, _option("--staging-view", action="store_true"))
def _refresh_marts(run: Run) -> None:
    """Rebuild staging, the user dimension and the country fact table."""
    marts = Marts(run.warehouse)
    if run.args.staging_view:
        marts.define_staging_view(run.raw_table)
    marts.refresh(run.raw_table.read())


@_command("update-marts", _USER_TOPIC, _INTERVAL_OPTION)
def _update_marts(run: Run) -> None:
    """Incrementally update marts from a topic whose messages they do not already include."""
    messages = run.broker.subscribe(run.args.topic)
    marts = Marts(run.warehouse)
    increments.start_incremental_refresh(
        messages, marts, every=run.args.every
    ).awaitTermination()


@_command("merge-users", _ROWS_ARGUMENT)
def _merge_users(run: Run) -> None:
    """Upsert a batch of user records into the user dimension."""
    dimensions.merge_users(Marts(run.warehouse).dimension, run.rows)


@_command("load-star", _ROWS_ARGUMENT, _option("load_number", type=int))
def _load_star(run: Run) -> None:
    """Load a batch of user records into the star schema. Loads are idempotent."""
    UserStar(run.warehouse).load(run.rows, run.args.load_number)


@_command("test-marts")
def _test_marts(run: Run) -> None:
    """Run data quality checks on the user dimension, save failing rows and fail if any exist."""
    failures = run.warehouse.marts.table(FAILURES_TABLE)
    check_dimension(
        Marts(run.warehouse).dimension.read(), failures, on=date.today()
    ).show()
    if not failures.read().isEmpty():
        raise SystemExit(f"Some tests failed; their rows are in {failures.name}.")


@_command("user-flow", *_API_CALL_OPTIONS, _USER_TOPIC)
def _user_flow(run: Run) -> None:
    """Fetch users, ingest them and refresh the marts."""
    flows.run_user_flow(*run.calls(), run.broker, run.warehouse, run.args.topic)


@_command("chart-flow", _ROWS_ARGUMENT, _CHART_TOPIC)
def _chart_flow(run: Run) -> None:
    """Publish and ingest chart entries, preserving peak values encoded as strings."""
    flows.run_chart_flow(run.rows, run.broker, run.warehouse, run.args.topic)


@_command("mask", _RAW_TABLE)
def _mask(run: Run) -> None:
    """Rebuild the masked staging table with the secret in WEIRHOUSE_MASK_SECRET."""
    secret = os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise SystemExit(f"mask needs the environment variable {SECRET_ENV_VAR}.")
    privacy.build_masked_staging(run.raw_table.read(), run.warehouse, secret)


@_command(
    "erase",
    _RAW_TABLE,
    _USER_TOPIC,
    _option(
        "--messages",
        nargs="*",
        default=[],
        metavar="TABLE",
        help="archives or quarantines",
    ),
)
def _erase(run: Run) -> None:
    """Erase the users in a topic's delete events from the raw table, staging and marts."""
    uids = get_deleted_uids(run.broker.read(run.args.topic))
    privacy.erase(run.raw_table, uids, Marts(run.warehouse))
    for name in run.args.messages:
        privacy.erase_messages(run.warehouse.raw.table(name), uids)


@_command("backfill", *_DATE_RANGE_ARGUMENTS, _DAILY_TABLE, _USER_TOPIC)
def _backfill(run: Run) -> None:
    """Backfill a range of daily partitions from the topic, including coordinates."""
    messages = run.broker.read(run.args.topic)
    maintenance.backfill(run.raw_table, messages, run.args.first_day, run.args.last_day)


@_command(
    "compact",
    _RAW_TABLE,
    _option("--target-bytes", type=int, default=maintenance.TARGET_FILE_BYTES),
)
def _compact(run: Run) -> None:
    """Compact a raw table's small files into fewer, larger files."""
    maintenance.compact(run.raw_table, run.args.target_bytes)


@_command("list")
def _list(run: Run) -> None:
    """List the jobs and reports available to the run command."""
    for theme, functions in catalogue.BY_THEME.items():
        print(theme)
        for function in functions:
            print(f"  {function.__name__:32}{inspect.getdoc(function)}")


@_command(
    "run",
    _option("name", choices=catalogue.BY_NAME, metavar="NAME"),
    _option("data_dir"),
    _option(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    ),
)
def _run(run: Run) -> None:
    """Run a job or report on a dataset directory."""
    result = catalogue.BY_NAME[run.args.name](run.spark, run.args.data_dir)
    if run.args.output:
        result.write.parquet(run.args.output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="weirhouse", description=__doc__, allow_abbrev=False
    )
    parser.add_argument(
        "--warehouse", help="the root folder of tables and stream positions"
    )
    parser.add_argument(
        "--prefix", default="", help="goes before the names of the namespaces"
    )
    parser.add_argument("--format", choices=TABLE_FORMATS, default="parquet")
    parser.add_argument(
        "--metastore", metavar="URI", help="a Hive metastore for the catalog"
    )
    broker_group = parser.add_mutually_exclusive_group()
    broker_group.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    broker_group.add_argument(
        "--topic-folder", help="keep topics in this folder instead"
    )
    _name_value_option("--broker-option", "passed to Spark's source or sink")(parser)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.action(Run(args))
