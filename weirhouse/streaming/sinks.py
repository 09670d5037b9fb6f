"""Helpers for starting streaming queries and writing their micro-batches to tables exactly once.

Every job takes ``every``: a trigger interval such as ``"30 seconds"`` to run until stopped, or
``None`` to process all available data and stop. Jobs return the started query, whose
``awaitTermination`` raises any stream or write error.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, regexp_extract
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirhouse.session import cached
from weirhouse.sources.paths import SharedPath
from weirhouse.sources.rewrites import batch_change_id, parse_batch_number
from weirhouse.sources.tables import FILE_FORMATS, TableLayout, Table

TOPIC_FEED = "topic"
COMPACT_EVERY = 50

STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Spark includes the same UUID in the name of every file produced by a single write.
_WRITE_ID_PATTERN = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"

_settings_lock = threading.Lock()


def get_checkpoint_path(table: Table, feed: str = TOPIC_FEED) -> SharedPath:
    """Return the checkpoint location for the stream that writes ``feed`` to ``table``."""
    return table.work_folder / "positions" / feed


def append_stream(
    rows: DataFrame,
    table: Table,
    *,
    partition_by: Sequence[str] = (),
    shared: bool = False,
    feed: str = TOPIC_FEED,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream to ``table``, creating the table if it does not exist.

    Uses Spark's built-in sink where possible. For plain file formats, that sink hides files it did
    not write, so ``foreachBatch`` is used instead if the table is ``shared`` with other jobs or has
    been populated or rewritten by another writer.
    """
    layout = table.create(rows.schema, partition_by).layout()
    checkpoint_path = get_checkpoint_path(table, feed)
    if layout.table_format in FILE_FORMATS and (
        shared or not _can_use_file_sink(layout, checkpoint_path)
    ):
        table.require_shared(layout)
        return for_each_batch(rows, checkpoint_path, table.append, every=every)
    writer = _build_stream_writer(rows, checkpoint_path, every).format(
        layout.table_format
    )
    return writer.toTable(table.name, partitionBy=layout.partition_by or None)


def _can_use_file_sink(layout: TableLayout, position: SharedPath) -> bool:
    if position.exists():
        return layout.has_sink_log()
    return not layout.has_sink_log() and not any(layout.folder.data_files())


def for_each_batch(
    rows: DataFrame,
    position: SharedPath,
    write_batch: Callable[[DataFrame, str], None],
    *,
    mode: str = "append",
    state_settings: Mapping[str, str] | None = None,
    through: (
        Callable[[DataFrame, str], AbstractContextManager[DataFrame]] | None
    ) = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, change_id)`` for each micro-batch.

    A retried batch keeps its change ID. ``position`` is the checkpoint location, and
    ``state_settings`` are fixed when the stream first starts. If ``through`` is given,
    ``write_batch`` runs inside the ``through(batch_df, change_id)`` context manager and receives
    the DataFrame it yields.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset if the checkpoint is lost, so the change ID also includes the query ID.
        query_id = json.loads((position / "metadata").read_text())["id"]
        change_id = batch_change_id(query_id, batch_id)
        with (
            through(batch_df, change_id) if through else nullcontext(batch_df)
        ) as changes_df:
            write_batch(changes_df, change_id)

    writer = (
        _build_stream_writer(rows, position, every)
        .outputMode(mode)
        .foreachBatch(process_batch)
    )
    with _temporary_conf(rows.sparkSession, state_settings or {}):
        return writer.start()


def append_and_compact(
    table: Table,
    changes_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    change_id: str,
    compact_every: int,
) -> None:
    """Append a batch's already reduced ``changes_df`` and periodically compact the table.

    Appending avoids write amplification, but readers must apply ``combine`` to the stored rows
    (merge-on-read). Every ``compact_every`` batches, the result of ``combine`` replaces the stored
    rows in partitions that contain files from more than one write.
    """
    partition_by = table.layout().partition_by
    table.append(
        changes_df.hint("rebalance", *partition_by) if partition_by else changes_df,
        change_id,
    )
    if (parse_batch_number(change_id) + 1) % compact_every:
        return

    def compact(existing_df: DataFrame) -> DataFrame:
        if not partition_by:
            return combine(existing_df)
        write_id = regexp_extract("_metadata.file_name", _WRITE_ID_PATTERN, 0)
        write_counts_df = existing_df.groupBy(*partition_by).agg(
            count_distinct(write_id).alias("writes")
        )
        uncompacted_df = existing_df.where(
            build_partition_filter(write_counts_df.where("writes > 1"), *partition_by)
        )
        return combine(uncompacted_df).hint("rebalance", *partition_by)

    table.rewrite(compact, change_id)


def merge(
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    change_id: str,
) -> None:
    """Merge a batch into ``table``, rewriting only the affected partitions.

    ``keys`` starts with the table's partition column. ``changes_df`` has the table's columns and is
    already reduced, so it has no hot keys. ``combine`` reduces existing and changed rows by
    ``keys``. A single range shuffle co-locates rows for it, splits large partitions across tasks
    and limits the number of output files.
    """
    with cached(changes_df):
        partition_filter = build_partition_filter(changes_df, keys[0])

        def merge_changes(existing_df: DataFrame) -> DataFrame:
            return combine(
                existing_df.where(partition_filter)
                .unionByName(changes_df)
                .repartitionByRange(*keys)
            )

        table.rewrite(merge_changes, change_id)


def build_partition_filter(rows: DataFrame, partition_column: str) -> Column:
    """Build a predicate that prunes a table to the partitions (days or buckets) in ``rows``."""
    return col(partition_column).isin(
        [value for (value,) in rows.select(partition_column).distinct().collect()]
    )


def run_streams_concurrently(
    query_factories: Iterable[Callable[[], StreamingQuery]],
) -> None:
    """Start several streams and wait for all to finish. If one fails, stop the others and raise."""
    with ExitStack() as cleanup:
        active_queries = []
        for start_query in query_factories:
            active_queries.append(start_query())
            cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def _build_stream_writer(
    rows: DataFrame, position: SharedPath, every: str | None
) -> DataStreamWriter:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return rows.writeStream.trigger(**trigger).option(
        "checkpointLocation", str(position)
    )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config while a query starts. The query keeps its own copy."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
