"""The warehouse's raw, staging and marts layers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from weirhouse.functions.nested import plain_name
from weirhouse.session import new_scratch_path
from weirhouse.sources.paths import SharedPath
from weirhouse.sources.tables import FILE_FORMATS, Namespace, Table

TABLE_FORMATS = (*FILE_FORMATS, "delta")


class Warehouse:
    """The namespaces ``raw``, ``raw_staging`` and ``raw_marts`` under one root folder.

    Stream checkpoints are stored under the same root, so they share their target tables' lifecycle.
    ``prefix`` is prepended to the namespace names so that warehouses can share a catalog. The
    ``delta`` format requires the Delta Lake connector in the session.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        prefix: str = "",
        table_format: str = "parquet",
    ) -> None:
        if table_format not in TABLE_FORMATS:
            raise ValueError(
                f"table_format must be one of {TABLE_FORMATS}, not {table_format!r}."
            )
        self.spark = spark
        root_path = SharedPath(spark, root)
        self.raw, self.staging, self.marts = (
            Namespace(spark, prefix + layer, root_path / layer, table_format)
            for layer in ("raw", "raw_staging", "raw_marts")
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, isolated from other runs."""
        prefix = f"run_{uuid.uuid4().hex[:12]}_"
        return cls(spark, new_scratch_path(spark, "warehouse"), prefix=prefix)

    def topic_table(self, topic: str) -> Table:
        """Return the raw table named after ``topic``."""
        return self.raw.table(plain_name(topic))
