"""Compressed JSON Lines dumps of user records, for loads that bypass the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.nested import plain_name
from weirhouse.functions.payloads import LOSSLESS_JSON
from weirhouse.operators.messages import parse_messages
from weirhouse.schemas import STORED_USER_SCHEMA
from weirhouse.sources.paths import SharedPath
from weirhouse.sources.tables import Table
from weirhouse.streaming.sinks import append_stream

# Gzip is not splittable, so cap the file size to limit how much a single task has to read.
RECORDS_PER_FILE = 250_000


def write_dump(
    records: DataFrame, dump_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Append ``records`` to ``dump_dir`` as gzipped JSON Lines files."""
    options = {
        **LOSSLESS_JSON,
        "compression": "gzip",
        "maxRecordsPerFile": records_per_file,
    }
    records.write.options(**options).mode("append").json(dump_dir)


def start_dump_load(
    dump_dir: str, table: Table, *, every: str | None = None
) -> StreamingQuery:
    """Incrementally load new files from ``dump_dir`` using the stored user schema.

    Each line is parsed like a message value; blank lines are skipped. Each directory has its own
    checkpoint, so several directories and a shared topic ingest can write to the same table.
    """
    lines = table.spark.readStream.text(dump_dir).where(trim("value") != "")
    rows = parse_messages(
        lines.select(col("value").cast("binary").alias("msg_value")), STORED_USER_SCHEMA
    )
    feed = plain_name(str(SharedPath(table.spark, dump_dir)))
    return append_stream(rows, table, shared=True, feed=feed, every=every)
