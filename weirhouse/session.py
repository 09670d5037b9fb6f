"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from weirhouse.sources.paths import TempFolder, SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Session configuration required by the Delta Lake connector.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}

T = TypeVar("T")


def build_session(
    app_name: str = "weirhouse", *, delta: bool = False, metastore: str | None = None
) -> SparkSession:
    """Get or create a session. Master, connectors and resources are set via ``spark-submit``.

    ``delta`` enables the Delta Lake connector. Pass a Hive ``metastore`` URI to share tables and
    views with other sessions.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map=DELTA_SETTINGS if delta else {}
    )
    if metastore:
        builder = builder.config(
            "spark.hadoop.hive.metastore.uris", metastore
        ).enableHiveSupport()
    return builder.getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weirhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/weirhouse/{prefix}-{uuid.uuid4().hex}"
    )


def create_temp_folder(spark: SparkSession) -> TempFolder:
    """Create a temporary folder under the shared folder. The caller may remove it when done."""
    return TempFolder(SharedPath(spark, get_shared_folder(spark)) / "weirhouse")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame, folder: SharedPath | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet. Unlike ``checkpoint``, this gives Spark accurate size stats.

    Use it in loops and for a join side that is usually small: Spark can then broadcast it when it
    fits, avoiding a shuffle of the other side.
    """
    path = str(folder or new_scratch_path(df.sparkSession, "rows"))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written_for_now(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` with ``written`` and delete the files when the context exits."""
    folder = create_temp_folder(df.sparkSession)
    try:
        yield written(df, folder.path / "rows")
    finally:
        folder.remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the module installed.

    Those functions must not call into other modules of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
