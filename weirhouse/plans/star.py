"""User star schema: a fact table with one row per loaded record, and two dimensions.

The source ``id`` is not unique across users, so each dimension assigns integer surrogate keys.
Keys depend only on the loaded data, not on its row order or partitioning, and never change.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    raise_error,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from weirhouse.operators.joins import (
    lookup_join,
    salted_lookup_join,
    merge_counts_by_key,
    union_all,
)
from weirhouse.operators.ranking import numbered
from weirhouse.session import run_concurrently, written_for_now
from weirhouse.sources.datasets import read_table
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse

USER_KEYS_TABLE = "dim_user_keys"
PLACES_TABLE = "dim_places"
FACT_TABLE = "fct_user_loads"

# Surrogate key for fact rows with no user or no place.
UNKNOWN_MEMBER_KEY = 0

_FACT_SCHEMA = "id int, user_key bigint, place_key bigint, load_number int"


class ReferentialIntegrityError(RuntimeError):
    """Raised when fact and dimension keys are inconsistent, or a load would make them so."""


@dataclass(frozen=True)
class Dimension:
    """A dimension table mapping each natural key (the string ``columns``) to a surrogate ``key``.

    Matching is exact and null-safe, but an all-null natural key does not create a member.
    """

    table: Table
    key: str
    columns: tuple[str, ...]

    def add_members(self, df: DataFrame, change_id: str) -> None:
        """Insert new members with sequential keys, in ascending natural key order (nulls last)."""
        columns_ddl = ", ".join(f"{name} string" for name in self.columns)
        existing = self.table.create(
            StructType.fromDDL(f"{self.key} bigint, {columns_ddl}")
        ).read()
        if self.table.has_appended(change_id):
            return
        max_key = existing.agg(zeroifnull(F.max(self.key))).first()[0]
        natural_keys = df.select(*self.columns).where(self._names_member()).distinct()
        new_members = lookup_join(natural_keys, existing, self.columns, "left_anti")
        sort_order = [asc_nulls_last(name) for name in self.columns]
        with numbered(new_members, sort_order, self.key, first=max_key + 1) as members:
            self.table.append(members, change_id)

    def keyed(self, df: DataFrame, skew_of: DataFrame) -> DataFrame:
        """Replace natural keys with surrogate keys. Evaluation fails if a member is missing."""
        members = self.table.read().where(self._names_member())
        lookup_error = raise_error(
            lit(f"{self.table.name} lacks a member of this load.")
        )
        key = when(self._names_member(), coalesce(self.key, lookup_error)).otherwise(
            UNKNOWN_MEMBER_KEY
        )
        joined_df = salted_lookup_join(df, members, self.columns, skew_of=skew_of)
        return joined_df.withColumn(self.key, key).drop(*self.columns)

    def broken_keys(self, fact_df: DataFrame) -> DataFrame:
        """Return each foreign ``key`` in ``fact_df`` whose ``members`` count is not exactly one."""
        key = col(self.key).alias("key")
        fact_keys = fact_df.select(key, lit(1).alias("uses")).where(
            ~col("key").eqNullSafe(UNKNOWN_MEMBER_KEY)
        )
        dim_keys = self.table.read().select(key, lit(1).alias("members"))
        violations = merge_counts_by_key("key", fact_keys, dim_keys).where(
            "uses > 0 AND members != 1"
        )
        return violations.select(
            lit(self.table.name).alias("dimension"), "key", "members"
        )

    def _names_member(self) -> Column:
        return coalesce(*self.columns).isNotNull()


class UserStar:
    """The fact table and both dimensions in the marts layer. Loads must not run concurrently."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.users = Dimension(
            warehouse.marts.table(USER_KEYS_TABLE), "user_key", ("uid",)
        )
        place_cols = "country", "state", "city"
        self.places = Dimension(
            warehouse.marts.table(PLACES_TABLE), "place_key", place_cols
        )
        self.fact = warehouse.marts.table(FACT_TABLE)
        self._dimensions = self.users, self.places

    def load(self, users: DataFrame, load_number: int) -> UserStar:
        """Insert new members from nested ``users``, append one fact per row, and validate keys.

        Duplicate and all-null rows are loaded too. Loads are idempotent per ``load_number``. An
        interrupted load must be retried with the same rows before the next load can run.
        """
        change_id = f"load-{load_number}"
        self.fact.create(StructType.fromDDL(_FACT_SCHEMA), ["load_number"])
        if not self.fact.has_appended(change_id):
            place_paths = (f"address.{name}" for name in self.places.columns)
            # Materialize the input so every step reads the same rows even if the source changes.
            with written_for_now(users.select("id", "uid", *place_paths)) as snapshot:
                self._begin(change_id)
                self._add(
                    snapshot.withColumn("load_number", lit(load_number)), change_id
                )
        self.check()
        return self

    def check(self) -> None:
        """Raise unless each foreign key except ``UNKNOWN_MEMBER_KEY`` has exactly one member."""
        fact_df = self.fact.read()
        if violation := union_all(
            *(dim.broken_keys(fact_df) for dim in self._dimensions)
        ).first():
            raise ReferentialIntegrityError(
                f"Key {violation.key} has {violation.members} members in {violation.dimension}."
            )

    def read(self) -> DataFrame:
        """Return all facts with dimension attributes, which are null for ``UNKNOWN_MEMBER_KEY``."""
        joined_df = fact_df = self.fact.read().select(
            "load_number", "id", self.users.key, self.places.key
        )
        for dimension in self._dimensions:
            joined_df = salted_lookup_join(
                joined_df, dimension.table.read(), [dimension.key], skew_of=fact_df
            )
        return joined_df

    def erase(self, uids: DataFrame) -> None:
        """Delete the given users' fact rows and set their uids to null in the dimension.

        ``uids`` must hold distinct ``uid`` values. Surrogate keys are retained to prevent reuse.
        """
        dim_table, key = self.users.table, self.users.key
        keys = lookup_join(dim_table.read(), uids, ["uid"], "left_semi").select(key)
        if keys.isEmpty():
            return
        if self.fact.exists():
            self.fact.delete_matching(keys)
        erasure_flags = uids.withColumn("erased", lit(True))
        uid = when(col("erased").isNull(), col("uid")).alias("uid")
        dim_table.rewrite(
            lambda df: salted_lookup_join(df, erasure_flags, ["uid"]).select(key, uid)
        )

    def _begin(self, change_id: str) -> None:
        """Register the load. Raise if another is incomplete, as it may have uncommitted keys."""
        marker_dir = self.fact.work_folder / "loads"
        marker_dir.make_folder()
        for other_id in marker_dir.names():
            if other_id != change_id and not self.fact.has_appended(other_id):
                raise ReferentialIntegrityError(
                    f"{other_id} stopped half-way. Repeat it before any other load."
                )
        (marker_dir / change_id).make_folder()

    def _add(self, df: DataFrame, change_id: str) -> None:
        """Load the dimensions before the fact table so readers never see orphaned fact rows."""
        dimension_loads = (
            partial(dim.add_members, df, change_id) for dim in self._dimensions
        )
        run_concurrently(self.fact.spark, *dimension_loads)
        fact_df = df
        for dimension in self._dimensions:
            fact_df = dimension.keyed(fact_df, skew_of=df)
        self.fact.append(fact_df, change_id)


def user_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``raw_users``, then ``user_records``, into a star schema and return the joined facts."""
    star = UserStar(Warehouse.scratch(spark))
    for load_number, table_name in enumerate(("raw_users", "user_records"), start=1):
        star.load(read_table(spark, data_dir, table_name), load_number)
    return star.read()
