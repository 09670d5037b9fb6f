"""Tests that job output is unchanged when every input task fails once midway and is retried."""

import pytest

from tests.making import to_multiset, inject_task_failures
from weirhouse.analytics.identity import linked_accounts
from weirhouse.plans.dimensions import user_history
from weirhouse.plans.marts import Marts, build_user_dimension
from weirhouse.plans.publish import publish_rows
from weirhouse.sources.datasets import read_table, open_user_log
from weirhouse.streaming.counts import start_country_counts
from weirhouse.streaming.ingest import start_user_ingest
from weirhouse.streaming.repeats import start_retry_free_ingest
from weirhouse.streaming.upserts import start_user_upsert


@pytest.fixture
def data_dir(datasets):
    return str(datasets / "sf0.001")


@pytest.mark.parametrize(
    "start",
    [
        start_user_ingest,
        start_retry_free_ingest,
        start_user_upsert,
        start_country_counts,
    ],
)
def test_streaming_jobs_tolerate_task_failures(spark, data_dir, warehouse, start):
    stream = open_user_log(spark, data_dir).subscribe()
    baseline_table, retried_table = map(warehouse.raw.table, ["calm", "troubled"])
    start(stream, baseline_table).awaitTermination()
    start(inject_task_failures(stream), retried_table).awaitTermination()
    assert to_multiset(retried_table.read()) == to_multiset(baseline_table.read()) != {}


def test_batch_jobs_tolerate_task_failures(spark, data_dir, warehouse, broker):
    users_df = read_table(spark, data_dir, "raw_users")
    log_df = open_user_log(spark, data_dir).read()
    publish_rows(inject_task_failures(users_df), broker, "t")
    assert (
        broker.read().count()
        == len(to_multiset(broker.read(), "message_id"))
        == users_df.count()
    )
    marts = Marts(warehouse).refresh(inject_task_failures(users_df))
    assert to_multiset(marts.dimension.read()) == to_multiset(
        build_user_dimension(users_df)
    )
    assert to_multiset(user_history(inject_task_failures(log_df))) == to_multiset(
        user_history(log_df)
    )
    assert to_multiset(linked_accounts(inject_task_failures(users_df))) == to_multiset(
        linked_accounts(users_df)
    )
