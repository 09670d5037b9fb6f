"""Geographic reports on users. All transformations take nested user records."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    grouping_id,
    hll_sketch_estimate,
    inline,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from weirhouse.functions.sketches import distinct_sketch
from weirhouse.functions.text import lower, normalize_whitespace
from weirhouse.functions.unicode import composed
from weirhouse.operators.joins import union_all
from weirhouse.schemas import LAT_RANGE, LNG_RANGE
from weirhouse.sources.datasets import read_table

_PLACE_COLUMNS = ("country", "state", "city")


def counts_by_place(users: DataFrame) -> DataFrame:
    """Count rows and exact distinct users per city, state and country, with a grand total.

    ``geo_level`` distinguishes subtotal rows from null locations in the source data.
    """
    geo_level = lit([*reversed(_PLACE_COLUMNS), "total"])[bit_count(grouping_id())]
    rollup_df = (
        users.select("uid", "address.*")
        .rollup(*_PLACE_COLUMNS)
        .agg(
            geo_level.alias("geo_level"),
            count("*").alias("row_count"),
            count_distinct("uid").alias("distinct_users"),
        )
    )
    # A rollup over empty input returns no rows, so add a zero grand total in that case.
    empty_total = users.agg(
        lit("total").alias("geo_level"),
        count("*").alias("row_count"),
        lit(0).alias("distinct_users"),
    ).where(col("row_count") == 0)
    columns = "geo_level", *_PLACE_COLUMNS, "row_count", "distinct_users"
    return union_all(rollup_df, empty_total).select(*columns)


def counts_by_normalized_country(users: DataFrame) -> DataFrame:
    """Count rows per country after normalizing case, whitespace and Unicode form.

    Rows are pre-aggregated by spelling, so only distinct spellings are normalized.
    """
    spelling = col("country")
    country_key = nullif(normalize_whitespace(lower(composed(spelling))), lit(""))
    frequency_sort_key = when(spelling.isNotNull(), struct(-col("count"), spelling))
    return (
        users.groupBy("address.country")
        .count()
        .withColumn("country_key", country_key)
        .groupBy("country_key")
        .agg(
            min_by(spelling, frequency_sort_key).alias("usual_spelling"),
            count(spelling).alias("spellings"),
            F.sum("count").alias("row_count"),
        )
    )


def estimated_users(users: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users per country, shuffling HLL sketches instead of uids."""
    return users.groupBy("address.country").agg(
        count("*").alias("row_count"),
        hll_sketch_estimate(distinct_sketch(col("uid"))).alias("approx_users"),
    )


def valid_points(users: DataFrame) -> DataFrame:
    """Return ``uid``, ``lat`` and ``lng`` for rows in the service area with a non-null uid."""
    return users.select(
        "uid", "address.coordinates.lat", "address.coordinates.lng"
    ).where(
        col("uid").isNotNull()
        & col("lat").between(*LAT_RANGE)
        & col("lng").between(*LNG_RANGE)
    )


def grid_density(users: DataFrame) -> DataFrame:
    """Count distinct users in each non-empty one-degree grid cell and in its 3x3 neighborhood."""
    user_cells = valid_points(users).select(
        "uid",
        floor("lat").cast("int").alias("lat"),
        floor("lng").cast("int").alias("lng"),
    )
    neighborhood_cells = [
        struct(
            (col("lat") + lat_offset).alias("cell_lat"),
            (col("lng") + lng_offset).alias("cell_lng"),
            lit(lat_offset == lng_offset == 0).alias("lives_here"),
        )
        for lat_offset, lng_offset in product((-1, 0, 1), repeat=2)
    ]
    # Distinct cells per user are bounded by the grid size, so repartitioning by uid is safe.
    # The 9x fan-out is then aggregated within each task and never shuffled.
    return (
        user_cells.distinct()
        .repartition("uid")
        .select("uid", inline(array(neighborhood_cells)))
        .groupBy("uid", "cell_lat", "cell_lng")
        .agg(bool_or("lives_here").alias("lives_here"))
        .groupBy("cell_lat", "cell_lng")
        .agg(
            count_if("lives_here").alias("user_count"), count("*").alias("nearby_users")
        )
        .where(col("user_count") > 0)
    )


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``raw_users`` by location, with subtotals."""
    return counts_by_place(read_table(spark, data_dir, "raw_users"))


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``raw_users`` rows by normalized country name."""
    return counts_by_normalized_country(read_table(spark, data_dir, "raw_users"))


def approx_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per country in ``raw_users``."""
    return estimated_users(read_table(spark, data_dir, "raw_users"))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user density on a one-degree grid from ``user_records``."""
    return grid_density(read_table(spark, data_dir, "user_records"))
