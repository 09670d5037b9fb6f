"""Tests that table writes preserve data across retries and interruptions."""

from itertools import count
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tests.making import to_multiset, make_df, to_local_path, stopped_after
from weirhouse.sources.paths import SharedPath
from weirhouse.sources.rewrites import batch_change_id
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse

COLUMNS = "n int, part string"
ROWS = [(1, "a"), (2, "a"), (3, "b/'c'"), (4, None)]

parametrize_partitioning = pytest.mark.parametrize(
    "partition_by", [[], ["part"]], ids=["whole", "divided"]
)


def create_sample_table(spark, warehouse, partition_by=()):
    return warehouse.raw.table("t").replace(make_df(spark, COLUMNS, ROWS), partition_by)


def doubled(rows):
    return rows.withColumn("n", col("n") * 2)


def test_warehouse_uses_default_layer_names(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.topic_table("dev_api_data").name == "`raw`.`dev_api_data`"
    assert (warehouse.staging.name, warehouse.marts.name) == (
        "raw_staging",
        "raw_marts",
    )
    with pytest.raises(LookupError):
        warehouse.raw.table("absent").read()
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), table_format="csv")


@parametrize_partitioning
@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_new_catalog_discovers_existing_tables(
    spark, tmp_path, table_format, partition_by
):
    def make_warehouse(catalog):
        prefix = f"{catalog}_{table_format}_{len(partition_by)}_"
        return Warehouse(
            spark, str(tmp_path / "it's a"), prefix=prefix, table_format=table_format
        )

    create_sample_table(spark, make_warehouse("old"), partition_by)
    table = make_warehouse("new").raw.table("t")
    table.append(make_df(spark, COLUMNS, [(5, "z")]))
    table.rewrite(doubled)
    assert to_multiset(table.read()) == to_multiset(
        [(2 * n, part) for n, part in [*ROWS, (5, "z")]]
    )


@parametrize_partitioning
def test_interrupted_append_is_applied_exactly_once(spark, warehouse, partition_by):
    df = make_df(spark, COLUMNS, ROWS).repartition(3)
    table = warehouse.raw.table("t").create(df.schema, partition_by)

    def move_one_then_fail(staging_dir, target_dir):
        file = next(staging_dir.data_files())
        (staging_dir / file).move_to(target_dir / file)
        raise OSError

    with (
        mock.patch.object(SharedPath, "move_data_into", move_one_then_fail),
        pytest.raises(OSError),
    ):
        table.append(df, "first")
    for _ in range(2):
        table.append(df, "first")
        assert to_multiset(table.read()) == to_multiset(ROWS)
    table.append(df, "second")
    assert to_multiset(table.read()) == to_multiset(ROWS * 2)


def test_retried_append_does_not_undo_later_rewrite(spark, warehouse):
    df = make_df(spark, COLUMNS, ROWS)
    table = warehouse.raw.table("t").create(df.schema)
    table.append(df, "first")
    table.rewrite(lambda existing_df: existing_df.where("n = 1"))
    table.append(df, "first")
    assert to_multiset(table.read()) == to_multiset(ROWS[:1])


@parametrize_partitioning
def test_interrupted_rewrite_is_applied_exactly_once(spark, warehouse, partition_by):
    table = create_sample_table(spark, warehouse, partition_by)
    with stopped_after(Table, "_overwrite"):
        table.rewrite(doubled, "first")
    for _ in range(2):
        assert to_multiset(table.read()) == to_multiset(
            [(2 * n, part) for n, part in ROWS]
        )
        table.rewrite(doubled, "first")


@parametrize_partitioning
def test_rewrite_interrupted_after_deleting_old_files_loses_no_rows(
    spark, warehouse, partition_by
):
    table = create_sample_table(spark, warehouse, partition_by)

    def truncate_then_interrupt(*_):
        insert_clause = (
            "PARTITION (part = 'a') SELECT 0" if partition_by else "SELECT 0, ''"
        )
        spark.sql(f"INSERT OVERWRITE {table.name} {insert_clause} WHERE false")
        raise KeyboardInterrupt

    with (
        mock.patch.object(Table, "_overwrite", truncate_then_interrupt),
        pytest.raises(KeyboardInterrupt),
    ):
        table.rewrite(lambda rows: doubled(rows.where("part = 'a'")))
    expected = [(2, "a"), (4, "a"), *(ROWS[2:] if partition_by else [])]
    assert to_multiset(table.read()) == to_multiset(expected)
    table.append(make_df(spark, COLUMNS, [(9, "a")]))
    assert to_multiset(spark.table(table.name)) == to_multiset([*expected, (9, "a")])


def test_rewrite_rejected_by_audit_leaves_table_unchanged(spark, warehouse):
    table = create_sample_table(spark, warehouse)
    with pytest.raises(ValueError):
        table.rewrite(doubled, audit=mock.Mock(side_effect=ValueError))
    assert to_multiset(table.read()) == to_multiset(ROWS)
    table.rewrite(doubled)
    assert not list(to_local_path(table.work_folder).rglob("*.parquet"))


@parametrize_partitioning
def test_replace_preserves_table_on_failure_and_allows_schema_change(
    spark, warehouse, partition_by
):
    table = create_sample_table(spark, warehouse, ["part"])
    df = spark.range(2).selectExpr("id", "'new' AS part")
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            df.where("isnull(assert_true(id = 0, 'on purpose'))"), partition_by
        )
    assert to_multiset(table.read()) == to_multiset(ROWS)
    assert to_multiset(
        table.replace(df, partition_by).read(), "id", "part"
    ) == to_multiset(df)
    assert not list(to_local_path(table.work_folder).rglob("*.parquet"))


@parametrize_partitioning
@pytest.mark.parametrize("good_renames", [0, 2])
def test_read_after_failed_swap_returns_all_new_rows(
    spark, warehouse, partition_by, good_renames
):
    table = create_sample_table(spark, warehouse, partition_by)
    df = spark.range(40, numPartitions=4).selectExpr("id", "string(id % 2) AS part")
    rename_counter = count()
    original_move_to = SharedPath.move_to

    def failing_move_to(source, target):
        if next(rename_counter) >= good_renames:
            raise OSError
        original_move_to(source, target)

    with (
        mock.patch.object(SharedPath, "move_to", failing_move_to),
        pytest.raises(OSError),
    ):
        table.replace(df, partition_by)
    assert to_multiset(table.read()) == to_multiset(df)
    spark.sql(f"DROP TABLE {table.name}")
    assert to_multiset(table.read()) == to_multiset(df)
    table.append(df)
    assert to_multiset(spark.table(table.name)) == to_multiset(df.union(df))


def test_batch_appends_keep_one_commit_marker_and_register_only_written_partitions(
    spark, warehouse
):
    df = make_df(spark, COLUMNS, [*ROWS, (5, "é =%25+")])
    table = warehouse.raw.table("t").create(df.schema, ["part"])
    with mock.patch.object(
        type(spark.catalog), "recoverPartitions"
    ) as mock_recover_partitions:
        for batch_id in (0, 1, 1, 2):
            table.append(df, batch_change_id("query", batch_id))
    assert to_multiset(table.read()) == to_multiset(df.collect() * 3)
    assert not mock_recover_partitions.called
    assert not (table.work_folder / "appends").names()
    assert (table.work_folder / "appended").names() == ["query"]


def test_delta_append_sets_idempotent_write_options(spark, warehouse):
    table = create_sample_table(spark, warehouse)
    delta_layout = table.layout()._replace(table_format="delta")
    with (
        mock.patch.object(Table, "layout", return_value=delta_layout),
        mock.patch.object(DataFrameWriter, "options") as mock_options,
    ):
        table.append(make_df(spark, COLUMNS, ROWS), "first")
    assert (
        mock_options.mock_calls
        == (
            mock.call(txnAppId="first", txnVersion=0)
            .mode("append")
            .save(str(delta_layout.folder))
        ).call_list()
    )


def test_replace_discards_interrupted_rewrite(spark, warehouse):
    table = create_sample_table(spark, warehouse)
    with stopped_after(Table, "_overwrite"):
        table.rewrite(doubled)
    assert to_multiset(create_sample_table(spark, warehouse).read()) == to_multiset(
        ROWS
    )


def test_delete_matching_rewrites_only_affected_partitions(spark, warehouse):
    table = create_sample_table(spark, warehouse, ["part"])
    table.append(make_df(spark, COLUMNS, [(5, "z")]))
    unaffected_files = set(
        to_local_path(table.layout().folder).glob("part=z/*.parquet")
    )
    table.delete_matching(make_df(spark, "n int", [(1,), (3,), (4,), (7,)]))
    assert to_multiset(table.read()) == to_multiset([(2, "a"), (5, "z")])
    assert unaffected_files and all(file.exists() for file in unaffected_files)
