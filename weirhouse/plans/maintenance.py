"""Raw table maintenance: backfill daily partitions from the topic and compact small files."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from weirhouse.functions.times import within_days
from weirhouse.operators.joins import merge_counts_by_key
from weirhouse.operators.messages import message_day, parse_messages
from weirhouse.schemas import SOURCE_USER_SCHEMA, STORED_USER_SCHEMA
from weirhouse.sources.datasets import open_user_log
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse

DAY_COLUMN = "msg_date"
TARGET_FILE_BYTES = 128 * 1024 * 1024

_ADDRESS_WITH_BOTH_COORDINATE_FIELDS = StructType(
    [
        *STORED_USER_SCHEMA["address"].dataType,
        SOURCE_USER_SCHEMA["address"].dataType["coordinates"],
    ]
)
_USER_WITH_BOTH_COORDINATE_FIELDS = StructType(
    [
        (
            StructField("address", _ADDRESS_WITH_BOTH_COORDINATE_FIELDS)
            if field.name == "address"
            else field
        )
        for field in STORED_USER_SCHEMA
    ]
)


class RowLossError(RuntimeError):
    """Raised when a rewrite would lose rows. The existing data is left unchanged."""


def users_by_day(messages: DataFrame) -> DataFrame:
    """Parse each message with the stored user schema and add its UTC date."""
    return parse_messages(messages, STORED_USER_SCHEMA, message_day())


def users_with_coordinates_by_day(messages: DataFrame) -> DataFrame:
    """Parse like ``users_by_day``, mapping the source field ``coordinates`` to ``coordinate``."""
    coordinate = coalesce("address.coordinates", "address.coordinate")
    address = (
        col("address").withField("coordinate", coordinate).dropFields("coordinates")
    )
    return parse_messages(
        messages, _USER_WITH_BOTH_COORDINATE_FIELDS, message_day()
    ).withColumn("address", address)


def backfill(
    table: Table, messages: DataFrame, first_day: date, last_day: date
) -> None:
    """Backfill a date range from the topic, restoring coordinates dropped by the initial ingest.

    Partitions outside the range are not read or written. Nothing is overwritten if, for any day,
    the topic retains fewer messages than the table has rows.
    """
    if last_day < first_day:
        raise ValueError(
            f"The range ends on {last_day}, before it starts on {first_day}."
        )
    table.require_divided_by([DAY_COLUMN])
    in_range = messages.where(within_days(col("msg_ts"), first_day, last_day))
    counts = merge_counts_by_key(
        DAY_COLUMN,
        in_range.select(message_day(), lit(1).alias("sent")),
        table.read()
        .where(col(DAY_COLUMN).between(first_day, last_day))
        .selectExpr(DAY_COLUMN, "1 AS stored"),
    )
    incomplete_days = sorted(
        str(day)
        for (day,) in counts.where("sent < stored").select(DAY_COLUMN).collect()
    )
    if incomplete_days:
        raise RowLossError(f"The topic lacks messages of {', '.join(incomplete_days)}.")
    table.overwrite(users_with_coordinates_by_day(in_range))


def file_inventory(table: Table) -> DataFrame:
    """Return ``files``, ``bytes`` and ``rows`` per partition without reading any data columns."""
    partition_cols = table.layout().partition_by
    files = (
        table.read()
        .groupBy(*partition_cols, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return files.groupBy(*partition_cols).agg(
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact partitions that have more files than their size requires, and return their names.

    An unpartitioned table is treated as one partition named ``""``. Large partitions are written
    with one task per output file. Row counts are validated before any files are replaced, and an
    interrupted run leaves the table intact.
    """
    table.finish_rewrite()
    partition_key = concat_ws("/", *table.layout().partition_by)
    inventory = file_inventory(table).select(partition_key, "files", "bytes", "rows")
    row_counts, file_ranges, total_files = {}, [], 0
    for name, file_count, size_bytes, row_count in inventory.where(
        col("files") > 1
    ).collect():
        target_file_count = math.ceil(size_bytes / target_bytes)
        if file_count > target_file_count:
            row_counts[name] = row_count
            file_ranges += [lit(name), lit([total_files, target_file_count])]
            total_files += target_file_count
    if not row_counts:
        return []

    def repartition_by_file(df: DataFrame) -> DataFrame:
        file_range = create_map(*file_ranges)[partition_key]
        # Assign files by hashed scan position so duplicate rows do not cause skew.
        position_hash = xxhash64(monotonically_increasing_id())
        file_index = (file_range[0] + pmod(position_hash, file_range[1])).cast("int")
        assigned_df = df.where(partition_key.isin(list(row_counts))).withColumn(
            "_file_no", file_index
        )
        return assigned_df.repartitionById(total_files, "_file_no")

    def validate_row_counts(compacted_df: DataFrame) -> None:
        if dict(compacted_df.groupBy(partition_key).count().collect()) != row_counts:
            raise RowLossError(
                f"The row counts of {table.name} changed in the rewrite."
            )

    table.rewrite(repartition_by_file, audit=validate_row_counts)
    return sorted(row_counts)


def backfill_raw_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 10),
    last_day: date = date(2025, 3, 16),
) -> DataFrame:
    """Write the user topics by day, backfill a range, and count rows with coordinates per day."""
    messages = open_user_log(spark, data_dir).read()
    table = Warehouse.scratch(spark).raw.table("users_by_day")
    table.replace(users_by_day(messages), partition_by=[DAY_COLUMN])
    backfill(table, messages, first_day, last_day)
    lat = when(col("address.coordinate.lng").isNotNull(), col("address.coordinate.lat"))
    return (
        table.read()
        .groupBy(DAY_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count(lat).alias("rows_with_point"),
            F.max(lat).alias("max_lat"),
        )
    )
