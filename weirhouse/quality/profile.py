"""Exact profiling statistics for every leaf column of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    octet_length,
    posexplode,
    sha2,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from weirhouse.functions.nested import leaf_types, quoted
from weirhouse.operators.constants import create_local_dataframe
from weirhouse.sources.datasets import read_table

# Length of a SHA-256 hex digest. Values of at least this many bytes are hashed before the shuffle.
_DIGEST_LENGTH = 64


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null count, distinct count, top value count and max string length per leaf column.

    All columns are profiled in a single scan, with partial aggregation before the shuffle.
    """
    leaves = leaf_types(df.schema)
    value = col("value")
    string_values = array(
        *(_cast_to_string(path, dtype) for path, dtype in leaves.items())
    )
    value_or_hash = when(
        octet_length(value) >= _DIGEST_LENGTH, sha2(value, 256)
    ).otherwise(value)
    value_counts = (
        df.select(posexplode(string_values).alias("leaf_no", "value"))
        .groupBy("leaf_no", value_or_hash.alias("value"))
        .agg(count("*").alias("rows"), F.max(length(value)).alias("length"))
    )
    stats = value_counts.groupBy("leaf_no").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(value.isNull(), col("rows"))).alias("null_count"),
        count(value).alias("distinct_count"),
        F.max(when(value.isNotNull(), col("rows"))).alias("top_count"),
        F.max("length").alias("length"),
    )
    paths = create_local_dataframe(
        df.sparkSession, enumerate(leaves), "leaf_no int, field_path string"
    )
    is_string = col("field_path").isin(
        [p for p, dtype in leaves.items() if dtype == StringType()]
    )
    count_columns = "row_count", "null_count", "distinct_count", "top_count"
    return paths.join(stats, "leaf_no", "left").select(
        "field_path",
        *(zeroifnull(name).alias(name) for name in count_columns),
        when(is_string, col("length")).alias("max_length"),
    )


def _cast_to_string(path: str, dtype: DataType) -> Column:
    leaf = col(quoted(*path.split(".")))
    # Adding zero normalizes -0.0 to 0.0, so both count as the same value.
    return (leaf + 0.0 if isinstance(dtype, (DoubleType, FloatType)) else leaf).cast(
        "string"
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of ``raw_users``."""
    return profile_columns(read_table(spark, data_dir, "raw_users"))
