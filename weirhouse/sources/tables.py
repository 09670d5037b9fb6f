"""Catalog tables with retry-safe write operations.

Plain Parquet and ORC have no transactions, so a change that is not idempotent, or that reads from
its target table, is written to a staging folder first and published from there. An interrupted job
finds the staged change on its next run and completes it.

Concurrent appends are supported. A rewrite requires exclusive access to the table.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from weirhouse.functions.nested import quoted
from weirhouse.operators.joins import lookup_join, salted_lookup_join, union_all
from weirhouse.session import checkpoint
from weirhouse.sources.paths import TempFolder, SharedPath
from weirhouse.sources.rewrites import AppliedChanges, RewriteLog, StagedRewrite

FILE_FORMATS = ("parquet", "orc")

_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
}

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

log = logging.getLogger(__name__)


def _sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(values: Mapping[str, object]) -> str:
    return f"PARTITION ({', '.join(f'{quoted(n)} = {_sql_literal(v)}' for n, v in values.items())})"


def _parse_partition_values(file_path: str) -> dict[str, str | None]:
    """Parse Hive-style partition values from a data file's relative path."""
    pairs = (map(unquote, folder.split("=")) for folder in file_path.split("/")[:-1])
    return {
        name: None if value == _HIVE_DEFAULT_PARTITION else value
        for name, value in pairs
    }


def _get_applied_appends(work_folder: SharedPath) -> AppliedChanges:
    return AppliedChanges(work_folder / "appended")


def stage_and_commit(
    work_folder: SharedPath,
    change_id: str,
    writer: DataFrameWriter,
    commit: Callable[[SharedPath, bool], None],
) -> None:
    """Stage files, then call ``commit(folder, resumed)`` to move them to their destination.

    A retry reuses fully staged output and commits the remaining files with ``resumed`` set to True.
    """
    applied = _get_applied_appends(work_folder)
    if change_id in applied:
        return
    staging_path = work_folder / "appends" / change_id
    temp_folder = (
        None
        if staging_path.exists()
        else TempFolder(work_folder / "appends", change_id)
    )
    resumed = (staging_path / "_WRITTEN").exists()
    if not resumed:
        writer.option("partitionOverwriteMode", "STATIC").mode("overwrite").save(
            str(staging_path)
        )
        (staging_path / "_WRITTEN").write_text("")
    commit(staging_path, resumed)
    applied.add(change_id)
    if temp_folder:
        temp_folder.remove()


def _parse_table_description(description: DataFrame) -> dict[str, dict[str, str]]:
    """Parse ``DESCRIBE EXTENDED`` output by section. Rows before the first heading are columns."""
    heading, sections = "columns", defaultdict(dict)
    for name, value, _ in description.collect():
        if name.startswith("# ") and not value:
            heading = name
        elif name and name != "# col_name":
            sections[heading][name] = value
    return sections


class TableLayout(NamedTuple):
    """A table's location, format, partitioning and columns, as recorded in the catalog."""

    folder: SharedPath
    table_format: str
    partition_by: list[str]
    columns: list[str]

    def has_sink_log(self) -> bool:
        """Check for a streaming file sink metadata log. Readers ignore files not listed in it."""
        return (self.folder / "_spark_metadata").exists()

    def fitted(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df``, in schema order."""
        return df.selectExpr(*map(quoted, self.columns))

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            self.fitted(df)
            .write.format(self.table_format)
            .partitionBy(self.partition_by)
        )


class Namespace:
    """A catalog database whose tables share a root folder. It is created on first use."""

    def __init__(
        self, spark: SparkSession, name: str, folder: SharedPath, table_format: str
    ):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.table_format = table_format

    def create(self) -> None:
        location = _sql_literal(self.folder)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {location}"
        )

    def table(self, name: str) -> Table:
        return Table(self, name)

    def define_view(self, name: str, query: str) -> str:
        """Create or replace a permanent view and return its qualified name."""
        self.create()
        view_name = quoted(self.name, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
        return view_name


class Table:
    """A table in a namespace. ``work_folder`` holds its stream checkpoints and staged changes."""

    def __init__(self, namespace: Namespace, name: str) -> None:
        self.spark = namespace.spark
        self.name = quoted(namespace.name, name)
        self.work_folder = namespace.folder / "_work" / name
        self._namespace = namespace
        self._home = namespace.folder / name
        self._rewrites = RewriteLog(self.work_folder / "rewrites")

    def companion(self, suffix: str, folder: SharedPath) -> Table:
        """Return the table ``<name>_<suffix>``, stored under ``folder``. This table must exist."""
        namespace = self._namespace
        companion_namespace = Namespace(
            self.spark, namespace.name, folder, namespace.table_format
        )
        return companion_namespace.table(f"{self._home.name}_{suffix}")

    def exists(self) -> bool:
        """Return whether the table exists, re-registering it if only its files remain."""
        if self.spark.catalog.tableExists(self.name):
            return True
        if rewrite := self._rewrites.unfinished():
            self._register(self._staged_rows(rewrite).schema, rewrite.partition_by)
            if rewrite.new_columns:
                return True
        elif any(self._home.data_files()):
            self._namespace.create()
            self.spark.catalog.createTable(
                self.name,
                str(self._home),
                self._namespace.table_format,
                mergeSchema="true",
            )
        else:
            return False
        self._refresh(self.layout())
        return True

    def create(self, schema: StructType, partition_by: Sequence[str] = ()) -> Table:
        """Create the namespace and an empty table if they do not exist."""
        if not self.exists():
            self._register(schema, partition_by)
        elif partition_by:
            self.require_divided_by(partition_by)
        return self

    def layout(self) -> TableLayout:
        """Fetch the table's storage layout from the catalog."""
        self._require_exists()
        sections = _parse_table_description(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name}")
        )
        details = sections["# Detailed Table Information"]
        return TableLayout(
            SharedPath(self.spark, details["Location"]),
            details["Provider"].lower(),
            list(sections["# Partition Information"]),
            list(sections["columns"]),
        )

    def read(self) -> DataFrame:
        """Read the current rows, treating any interrupted rewrite as if it had completed."""
        self._require_exists()
        self.spark.catalog.refreshTable(self.name)
        existing_df = self.spark.table(self.name)
        rewrite = self._rewrites.unfinished()
        if rewrite is None:
            return existing_df
        staged_df = self._staged_rows(rewrite)
        if rewrite.new_columns or not rewrite.partition_by:
            return staged_df
        partitions = staged_df.select(*rewrite.partition_by).distinct()
        return lookup_join(
            existing_df, partitions, rewrite.partition_by, "left_anti"
        ).unionByName(staged_df)

    def stream(self) -> DataFrame:
        """Read the table as a stream. The table must be append-only."""
        self._require_exists()
        return self.spark.readStream.table(self.name)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Table:
        """Replace the table's data and schema with ``df``, which must not depend on the table.

        If the job is interrupted, ``read`` returns either all the old rows or all the new ones.
        """
        self.finish_rewrite()
        table_format = self._namespace.table_format
        if table_format not in FILE_FORMATS or not any(self._home.data_files()):
            self._build(df, partition_by)
            return self
        with self._rewriting(uuid.uuid4().hex, partition_by, df.schema) as staging_path:
            df.write.save(staging_path, table_format, "append", list(partition_by))
        return self

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        ``df`` must not depend on this table; use ``rewrite`` if it does.
        """
        self.finish_rewrite()
        self._overwrite(df, self.layout())

    def append(self, df: DataFrame, change_id: str | None = None) -> None:
        """Append ``df`` to the table. Idempotent for a given ``change_id``."""
        change_id = change_id or uuid.uuid4().hex
        self.finish_rewrite()
        layout = self.layout()
        if layout.table_format in FILE_FORMATS:
            self.require_shared(layout)
            commit = partial(self.adopt_files, layout)
            stage_and_commit(self.work_folder, change_id, layout.writer(df), commit)
        else:
            # Delta deduplicates retried writes through its own transaction log.
            writer = layout.writer(df).options(txnAppId=change_id, txnVersion=0)
            writer.mode("append").save(str(layout.folder))
            self._refresh(layout)
            _get_applied_appends(self.work_folder).add(change_id)

    def has_appended(self, change_id: str) -> bool:
        """Return whether the append identified by ``change_id`` has been committed."""
        return change_id in _get_applied_appends(self.work_folder)

    def adopt_files(
        self, layout: TableLayout, folder: SharedPath, resumed: bool
    ) -> None:
        """Move the data files in ``folder`` into the table and register their partitions."""
        files = folder.move_data_into(layout.folder)
        if resumed:
            self._refresh(layout)
            return
        if layout.partition_by and files:
            partitions = " ".join(
                {_partition_clause(_parse_partition_values(file)) for file in files}
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")
        self.spark.catalog.refreshTable(self.name)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """``overwrite`` the table with ``transform(self.read())``, at most once per ``change_id``.

        Uses write-audit-publish: the new rows are fully staged, and ``audit`` may reject them by
        raising, before any existing file is modified.
        """
        change_id = change_id or uuid.uuid4().hex
        self.finish_rewrite()
        if change_id in self._rewrites.done:
            return
        layout = self.layout()
        if layout.partition_by:
            self.require_shared(layout)
        df = layout.fitted(transform(self.read()))
        with self._rewriting(change_id, layout.partition_by) as staging_path:
            df.write.mode("append").parquet(staging_path)
            if audit is not None:
                audit(self.spark.read.schema(df.schema).parquet(staging_path))

    def finish_rewrite(self) -> None:
        """Publish any rewrite that a previous run staged but did not complete."""
        if rewrite := self._rewrites.unfinished():
            self._publish(rewrite)
            log.warning(
                "Finished a stopped rewrite; %s is no longer needed.", rewrite.folder
            )

    def delete_matching(self, keys: DataFrame) -> None:
        """Delete rows that match ``keys`` on all of its columns. ``keys`` must be distinct.

        Partitions with no matching rows are not rewritten.
        """
        partition_by = self.layout().partition_by
        if not partition_by:
            self.rewrite(
                lambda df: salted_lookup_join(df, keys, keys.columns, "left_anti")
            )
            return

        flagged_df = salted_lookup_join(
            self.read(), keys.withColumn("_match", lit(1)), keys.columns
        )
        match_ratio = (count("_match") / count("*")).alias("_share")
        affected_partitions = checkpoint(
            flagged_df.groupBy(*partition_by).agg(match_ratio).where("_share > 0")
        )

        def drop_matching_rows(df: DataFrame) -> DataFrame:
            affected_df = lookup_join(
                df, affected_partitions, partition_by, "left_semi"
            )
            remaining_df = salted_lookup_join(
                affected_df, keys, keys.columns, "left_anti"
            )
            return remaining_df.hint("rebalance", *partition_by)

        self.rewrite(drop_matching_rows)
        # Dynamic partition overwrite skips partitions with no remaining rows, so truncate those.
        for partition in (
            affected_partitions.where("_share = 1").drop("_share").collect()
        ):
            self._empty_partition(partition.asDict())

    def add_text_columns(self, comments: Mapping[str, str]) -> None:
        """Add string columns from a name-to-comment mapping. They are null for existing rows."""
        columns = (
            f"{quoted(n)} STRING COMMENT {_sql_literal(c)}" for n, c in comments.items()
        )
        self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(columns)})")

    def require_divided_by(self, columns: Sequence[str]) -> None:
        """Raise unless partitioned by ``columns``, to avoid overwriting unrelated rows."""
        if self.layout().partition_by != list(columns):
            raise ValueError(f"{self.name} is not divided by {', '.join(columns)}.")

    def require_shared(self, layout: TableLayout) -> None:
        """Raise if a file sink metadata log would hide added or replaced files from readers."""
        if layout.has_sink_log():
            raise ValueError(
                f"{self.name} belongs to the stream that created it, and readers would not see"
                " other writes. Ingest with shared=True into tables that several jobs change."
            )

    def _require_exists(self) -> None:
        if not self.exists():
            raise LookupError(f"Table {self.name} does not exist.")

    def _register(self, schema: StructType, partition_by: Sequence[str]) -> None:
        self._namespace.create()
        self._home.make_folder()
        partition_columns = ", ".join(map(quoted, partition_by))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()})"
            f" USING {self._namespace.table_format} LOCATION {_sql_literal(self._home)}"
            + (f" PARTITIONED BY ({partition_columns})" if partition_columns else "")
        )

    def _build(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        self._namespace.create()
        (
            df.write.format(self._namespace.table_format)
            .mode("overwrite")
            .options(
                path=str(self._home),
                overwriteSchema="true",
                partitionOverwriteMode="STATIC",
            )
            .partitionBy(list(partition_by))
            .saveAsTable(self.name)
        )

    def _overwrite(self, df: DataFrame, layout: TableLayout) -> None:
        writer = layout.writer(df).mode("overwrite")
        if layout.partition_by:
            self.require_shared(layout)
            writer = writer.option("partitionOverwriteMode", "DYNAMIC")
        writer.save(str(layout.folder))
        self._refresh(layout)

    @contextmanager
    def _rewriting(
        self,
        change_id: str,
        partition_by: Sequence[str],
        new_schema: StructType | None = None,
    ) -> Iterator[str]:
        """Yield a staging path and publish it on exit, keeping the files until that succeeds."""
        staging_folder = self._rewrites.new_staging_folder()
        try:
            yield str(staging_folder.path)
        except Exception:
            staging_folder.remove()
            raise
        schema_ddl = new_schema.toNullable().toDDL() if new_schema else None
        rewrite = StagedRewrite(
            change_id, staging_folder.path, list(partition_by), schema_ddl
        )
        self._rewrites.begin(rewrite)
        self._publish(rewrite)
        staging_folder.remove()

    def _publish(self, rewrite: StagedRewrite) -> None:
        if rewrite.new_columns:
            if not rewrite.cleared_mark.exists():
                self._build(self._staged_rows(rewrite).limit(0), rewrite.partition_by)
                rewrite.cleared_mark.write_text("")
            self.adopt_files(self.layout(), rewrite.folder, resumed=True)
        else:
            layout = self.layout()
            reader = self._copier.read.schema(self.spark.table(self.name).schema)
            self._overwrite(reader.parquet(str(rewrite.folder)), layout)
        self._rewrites.done.add(rewrite.change_id)

    def _staged_rows(self, rewrite: StagedRewrite) -> DataFrame:
        if not rewrite.new_columns:
            return self.spark.read.parquet(str(rewrite.folder))
        reader = self.spark.read.format(self._namespace.table_format).schema(
            rewrite.new_columns
        )
        target_paths = [self._home] if rewrite.cleared_mark.exists() else []
        return union_all(
            *(reader.load(str(folder)) for folder in (rewrite.folder, *target_paths))
        )

    @cached_property
    def _copier(self) -> SparkSession:
        """A session that runs one task per file, preserving staged file sizes and row order."""
        session = self.spark.newSession()
        for key, value in _ONE_TASK_PER_FILE.items():
            session.conf.set(key, value)
        return session

    def _empty_partition(self, values: Mapping[str, object]) -> None:
        nulls = ", ".join(
            "NULL" for column in self.layout().columns if column not in values
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {_partition_clause(values)} SELECT {nulls} WHERE false"
        )

    def _refresh(self, layout: TableLayout) -> None:
        if layout.partition_by and layout.table_format in FILE_FORMATS:
            self.spark.catalog.recoverPartitions(self.name)
        else:
            self.spark.catalog.refreshTable(self.name)
