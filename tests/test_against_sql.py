"""Compare every dataset query with its reference SQL on typical, edge-case and empty data."""

import pyarrow.parquet as pq
import pytest

from tests.awkward import write_dataset
from tests.comparing import assert_matches_sql, assert_same_table
from weirhouse.catalogue import BY_NAME
from weirhouse.expected import expected_sql

QUERIES_WITH_SQL = [name for name, query in BY_NAME.items() if expected_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in BY_NAME if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), size=0)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_data(spark, datasets, name):
    assert_matches_sql(BY_NAME[name], spark, str(datasets / "sf0.01"))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward, name):
    assert_matches_sql(BY_NAME[name], spark, awkward)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_data(spark, empty, name):
    assert_matches_sql(BY_NAME[name], spark, empty)


@pytest.fixture(scope="module")
def in_many_files(awkward, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many-files")
    for name in "user_messages.parquet", "chart_messages.parquet", "raw_users.parquet":
        table = pq.read_table(f"{awkward}/{name}")
        (data_dir / name).mkdir()
        for file_index in range(5):
            pq.write_table(
                table[file_index::5], data_dir / name / f"{file_index}.parquet"
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["dim_users_upsert", "chart_entries_upsert", "refresh_marts_incremental"]
)
def test_batched_jobs_match_sql_on_multi_file_input(spark, in_many_files, name):
    assert_matches_sql(BY_NAME[name], spark, in_many_files)


def test_schema_evolution_is_consistent_for_single_and_multi_file_input(
    spark, awkward, in_many_files
):
    ingest = BY_NAME["ingest_evolving_schema"]
    assert_same_table(
        ingest(spark, in_many_files).toArrow(), ingest(spark, awkward).toArrow()
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_for_empty_input(spark, empty, name):
    assert not BY_NAME[name](spark, empty).collect()
