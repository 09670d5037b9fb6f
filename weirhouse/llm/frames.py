"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    octet_length,
    pmod,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from weirhouse.llm.arrays import run_offsets
from weirhouse.session import create_temp_folder, new_scratch_path, written
from weirhouse.sources.paths import SharedPath

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Concurrent output writers let a task skip sorting its rows by bucket.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB, unless the session already sets a limit.

    Spark's default suits narrow rows. With whole documents it uses more memory for no benefit.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def staged(rows: DataFrame, folder: SharedPath | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files.

    Later steps survive executor loss, and a job only needs disk space for its largest step.
    """
    with _override_conf(rows.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return written(rows, folder)


def staged_in_buckets(
    rows: DataFrame, folder: SharedPath | None = None, *, by: str
) -> DataFrame:
    """Stage ``rows`` with one bucket per shuffle partition, so grouping on ``by`` avoids a shuffle.

    Spark only supports bucketing for tables, so the files are registered in the catalog until the
    DataFrame has been resolved.
    """
    spark = rows.sparkSession
    table_name = f"weirhouse_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(get_shuffle_partitions(rows), by)
    try:
        with _override_conf(
            spark, {_SHUFFLE_CLEANUP_CONF: "true", **_CONCURRENT_WRITER_SETTINGS}
        ):
            writer.saveAsTable(
                table_name,
                "parquet",
                path=str(folder or new_scratch_path(spark, "rows")),
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def staged_for_now(
    rows: DataFrame, stage: Callable[[DataFrame, SharedPath], DataFrame] = staged
) -> Iterator[DataFrame]:
    """Stage ``rows`` in a temporary folder that is removed when the context exits."""
    folder = create_temp_folder(rows.sparkSession)
    try:
        yield stage(rows, folder.path / "rows")
    finally:
        folder.remove()


@contextmanager
def _override_conf(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def document_key() -> Column:
    """Return a 64-bit document key, hashing the text too in case IDs are null or duplicated."""
    return xxhash64("doc_id", col("text").isNull(), "text")


def join_on_document_key(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Inner join ``documents`` with ``results`` on ``document_key``.

    Columns from ``results`` replace document columns of the same name.
    """
    # Precompute the join key so that the text is not shuffled unless it is selected downstream.
    join_key = f"key_{uuid.uuid4().hex}"
    results = results.withColumnRenamed("document_key", join_key)
    keyed_documents = documents.drop(*results.columns).withColumn(
        join_key, document_key()
    )
    return keyed_documents.join(results, join_key).drop(join_key)


def estimate_partition_count(rows: DataFrame, target_bytes: int) -> int:
    """Return the number of partitions needed to hold about ``target_bytes`` of ``text`` each."""
    total_bytes = rows.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    return max(1, math.ceil(total_bytes / target_bytes))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a named column's expression into a lambda and recompute it per element.
    """
    return transform(array(value), lambda x: func(x))[0]


def extend_schema(rows: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``rows``, made nullable, with the fields in ``columns_ddl`` appended."""
    return StructType([*rows.schema.toNullable(), *StructType.fromDDL(columns_ddl)])


def unnest_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Unnest the ``row`` struct, which wraps the caller's columns to allow arbitrary names."""
    return (pa.RecordBatch.from_struct_array(batch["row"]) for batch in batches)


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[int, Batches], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Group by integer ``key`` and stream each group, in ``order``, through ``func(key, batches)``.

    Spark sorts and spills as needed, so a group need not fit in memory. Keys are spread over all
    shuffle partitions by modulo, because these groups cost far more to process than their size
    suggests.
    """

    def split_by_key(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in pairwise(run_offsets(batch[key].to_numpy())):
                yield batch.slice(start, end - start)

    def process_partition(batches: Batches) -> Batches:
        for key_value, group in groupby(
            split_by_key(batches), lambda run: run[key][0].as_py()
        ):
            yield from func(key_value, group)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = rows.repartitionById(
        num_partitions, pmod(key, lit(num_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions(key, *order).mapInArrow(
        process_partition, schema
    )
