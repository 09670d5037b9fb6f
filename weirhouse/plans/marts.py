"""Staging and the two marts: the flattened user dimension and row counts per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from weirhouse.functions.nested import flatten_structs
from weirhouse.operators.joins import merge_counts_by_key
from weirhouse.schemas import DIMENSION_PATHS
from weirhouse.session import run_concurrently
from weirhouse.sources.datasets import read_table
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse

STAGING_TABLE = "stg_raw"
USER_DIMENSION_TABLE = "dim_users"
COUNTRY_FACT_TABLE = "fct_country_count"


def build_user_dimension(users: DataFrame) -> DataFrame:
    """Flatten nested user rows without filtering or deduplicating. ``id`` is not a unique key."""
    return users.select(*DIMENSION_PATHS)


def count_rows_per_country(
    users: DataFrame, count_col: str = "count_by_country"
) -> DataFrame:
    """Count nested user rows, not distinct users, per country. Nulls form their own group."""
    return users.groupBy("address.country").agg(count("*").alias(count_col))


class Marts:
    """The staging table and the marts of a warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.staging = warehouse.staging.table(STAGING_TABLE)
        self.dimension = warehouse.marts.table(USER_DIMENSION_TABLE)
        self.country_fact = warehouse.marts.table(COUNTRY_FACT_TABLE)

    def refresh(self, raw_df: DataFrame) -> Marts:
        """Snapshot ``raw_df`` to staging, then rebuild both marts from the same snapshot.

        If staging is a view, it is read directly instead of being replaced.
        """
        catalog = self.warehouse.spark.catalog
        name = self.staging.name
        if not (
            catalog.tableExists(name) and catalog.getTable(name).tableType == "VIEW"
        ):
            self.staging.replace(raw_df)
        return self.build_from(self.staging.read())

    def build_from(self, staging_df: DataFrame) -> Marts:
        """Rebuild both marts concurrently from the staging data."""
        run_concurrently(
            self.warehouse.spark,
            lambda: self.build_dimension(staging_df),
            lambda: self.build_country_fact(staging_df),
        )
        return self

    def build_dimension(self, staging_df: DataFrame) -> Table:
        """Run a full refresh of the user dimension."""
        return self.dimension.replace(build_user_dimension(staging_df))

    def build_country_fact(self, staging_df: DataFrame) -> Table:
        """Run a full refresh of the country fact table."""
        return self.country_fact.replace(count_rows_per_country(staging_df))

    def define_staging_view(self, raw_table: Table) -> str:
        """Define staging as a non-materialized view over ``raw_table`` and return its name."""
        if not raw_table.exists():
            raise LookupError(f"Table {raw_table.name} does not exist.")
        return self.warehouse.staging.define_view(
            STAGING_TABLE, f"SELECT * FROM {raw_table.name}"
        )

    def dimension_counts(self) -> DataFrame:
        """Count dimension rows and distinct users per country to reconcile with the fact table."""
        return (
            self.dimension.read()
            .groupBy("country")
            .agg(count("*").alias("dim_rows"), count_distinct("uid").alias("dim_uids"))
        )


def staging_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``raw_users`` to staging unchanged and return the flattened table."""
    staging = Marts(Warehouse.scratch(spark)).staging
    return flatten_structs(
        staging.replace(read_table(spark, data_dir, "raw_users")).read()
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user dimension built from ``raw_users``."""
    marts = Marts(Warehouse.scratch(spark))
    return marts.build_dimension(read_table(spark, data_dir, "raw_users")).read()


def fct_country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the country fact table built from ``raw_users``."""
    marts = Marts(Warehouse.scratch(spark))
    return marts.build_country_fact(read_table(spark, data_dir, "raw_users")).read()


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh staging and both marts from ``raw_users`` and return their counts per country."""
    marts = Marts(Warehouse.scratch(spark)).refresh(
        read_table(spark, data_dir, "raw_users")
    )
    return merge_counts_by_key(
        "country",
        marts.country_fact.read(),
        count_rows_per_country(marts.staging.read(), "staging_rows"),
        marts.dimension_counts(),
    )
