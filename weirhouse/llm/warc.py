"""Write pages to WARC archives and read them back, reassembling segmented records.

Spark handles the file I/O, so any file system it supports works and task retries do not duplicate
output. Files are streamed one record at a time.
"""

from __future__ import annotations

import gzip
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    md5,
    sequence,
    sha1,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from weirhouse.llm.frames import Batches, staged, extend_schema
from weirhouse.llm.warc_records import (
    RECORD_MARKER,
    extract_http_payload,
    build_page_records,
    parse_records,
)
from weirhouse.operators.joins import salted_lookup_join
from weirhouse.sources.paths import SharedPath

# Maps column names to WARC header fields.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_NUMERIC_FIELDS = "page_id", "segment", "total_length"
_PAGE_COLUMNS = "record_id", "record_type", "page_id", "url", "refers_to"

_BATCH_BYTES = 4 << 20
_GZIP_MEMBER_BYTES = 1 << 23
_MAX_CONCURRENT_RENAMES = 32


def write_archives(
    pages: DataFrame,
    output_dir: str,
    segment_bytes: int = 16 << 10,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 50_000,
) -> None:
    """Write ``(page_id, url, html)`` rows as ``.warc.gz`` files to a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    ``page_id`` becomes the response and the others become revisit records. Null IDs sort lowest. A
    response larger than ``segment_bytes`` is split into continuation records, which may extend
    into the next file.

    Null ``html`` is written as an empty payload, and a null ID or URL is omitted from the record.
    Rows that match in all three columns produce identical records. Other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", sha1("payload"))
    pages = pages.withColumn(
        "record_id", md5(to_json(struct("page_id", "url", "digest")))
    )
    original_id = F.max(struct("page_id", "record_id"))["record_id"].alias("original")
    duplicate_digests = (
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original_id, count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    is_revisit = col("original") != col("record_id")
    records = salted_lookup_join(
        pages, staged(duplicate_digests), ["digest"]
    ).withColumns(
        {
            "refers_to": when(is_revisit, col("original")),
            "payload": when(is_revisit, None).otherwise(col("payload")),
        }
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = records.mapInArrow(partial(_encode, date, segment_bytes), "member binary")
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    _rename_to_warc_gz(SharedPath(pages.sparkSession, output_dir))


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc.gz`` files in ``input_dir`` into one row per response or revisit.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (for
    revisits) and the full ``payload`` (for responses). If segments are missing or have the wrong
    total length, or the framing or digest is invalid, the payload is null and ``error`` gives the
    reason. A malformed archive raises an exception.
    """
    fragments = spark.read.text(
        input_dir, lineSep=RECORD_MARKER.decode(), pathGlobFilter="*.warc.gz"
    )
    record_schema = (
        ", ".join(f"{name} string" for name in _HEADER_FIELDS) + ", block binary"
    )
    records = (
        fragments.select(col("value").cast("binary"))
        .mapInArrow(_parse_record_batches, record_schema)
        .withColumns({name: col(name).try_cast("long") for name in _NUMERIC_FIELDS})
    )
    is_unsegmented = col("segment").isNull() & (col("record_type") != "continuation")
    reassembled = _reassemble_segments(staged(records.where(~is_unsegmented)))
    blocks = records.where(is_unsegmented).unionByName(
        reassembled, allowMissingColumns=True
    )
    schema = extend_schema(
        blocks.select(*_PAGE_COLUMNS), "payload binary, error string"
    )
    return blocks.select(*_PAGE_COLUMNS, "block", "digest", "error").mapInArrow(
        _decode_payloads, schema
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate each revisit's ``columns`` and ``original_page_id`` from the referenced response.

    The values are null if the response is not in ``records``. The input is scanned more than once.
    """
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    originals = responses.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_page_id"),
        *columns,
    )
    originals = originals.dropna(subset="refers_to").dropDuplicates(["refers_to"])
    revisits = salted_lookup_join(
        records.where(is_revisit).drop(*columns), originals, ["refers_to"]
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Append continuations to each first segment in order and validate the total length."""
    is_continuation = col("record_type") == "continuation"
    continuations = (
        segments.where(is_continuation)
        .groupBy(col("origin_id").alias("record_id"), "segment")
        .agg(F.max("block").alias("block"), F.max("total_length").alias("total"))
        .groupBy("record_id")
        .agg(
            sort_array(collect_list(struct("segment", "block"))).alias("rest"),
            F.max("total").alias("total"),
        )
    )
    joined = segments.where(~is_continuation).join(continuations, "record_id", "full")
    joined = joined.withColumn(
        "block", concat("block", _concat_blocks(col("rest.block")))
    )
    is_contiguous = col("rest.segment") == sequence(
        lit(2).cast("long"), size("rest") + 1
    )
    is_complete = (col("segment") == 1) & is_contiguous & col("total").isNotNull()
    error = when(~coalesce(is_complete, lit(False)), "missing segment").when(
        length("block") != col("total"), "wrong total length"
    )
    return joined.withColumns({"error": error, "record_type": lit("response")})


def _concat_blocks(blocks: Column) -> Column:
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    return array_join(blocks.cast("array<string>"), "").cast("binary")


def _encode(date: str, segment_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        pages = batch.to_pylist()
        members = [
            _to_gzip_member(r)
            for page in pages
            for r in build_page_records(page, date, segment_bytes)
        ]
        yield pa.record_batch([pa.array(members, pa.binary())], ["member"])


def _to_gzip_member(record: bytes) -> bytes:
    """Gzip a single record and drop the last byte.

    That byte is the most significant byte of the gzip size field, which is 0 below 16 MiB. Spark's
    text writer restores it as the line separator, so the file is exactly the concatenated members.
    """
    chunks = (
        record[offset : offset + _GZIP_MEMBER_BYTES]
        for offset in range(0, len(record), _GZIP_MEMBER_BYTES)
    )
    return b"".join(gzip.compress(chunk, compresslevel=3, mtime=0) for chunk in chunks)[
        :-1
    ]


def _rename_to_warc_gz(output_dir: SharedPath) -> None:
    def rename(name: str) -> None:
        (output_dir / name).move_to(output_dir / f"{name.removesuffix('.txt')}.warc.gz")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, output_dir.names()))


def _parse_record_batches(batches: Batches) -> Batches:
    schema = pa.schema(
        [*((name, pa.string()) for name in _HEADER_FIELDS), ("block", pa.binary())]
    )
    fragments = (value.as_py() for batch in batches for value in batch["value"])
    rows, buffered_bytes = [], 0
    for headers, block in parse_records(fragments):
        if headers.get("warc-type") in ("response", "revisit", "continuation"):
            rows.append(
                {
                    "block": block,
                    **{name: headers.get(f) for name, f in _HEADER_FIELDS.items()},
                }
            )
            buffered_bytes += len(block) + sum(map(len, headers.values()))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _decode_payloads(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        payloads, errors = zip(
            *map(_try_extract_payload, batch.to_pylist()), strict=True
        )
        pages = batch.select(_PAGE_COLUMNS).append_column(
            "payload", pa.array(payloads, pa.binary())
        )
        yield pages.append_column("error", pa.array(errors, pa.string()))


def _try_extract_payload(record: dict) -> tuple[bytes | None, str | None]:
    if record["error"] or record["record_type"] == "revisit":
        return None, record["error"]
    try:
        return extract_http_payload(record["block"], record["digest"]), None
    except ValueError as error:
        return None, str(error)
