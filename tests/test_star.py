"""Tests for star schema surrogate keys, load retries, referential integrity and user erasure."""

import pytest
from pyspark.sql.functions import desc

from tests.making import (
    to_multiset,
    make_df,
    to_local_path,
    stopped_after,
    inject_task_failures,
    user,
)
from weirhouse.operators.ranking import numbered
from weirhouse.plans import privacy
from weirhouse.plans.marts import Marts
from weirhouse.plans.star import Dimension, ReferentialIntegrityError, UserStar
from weirhouse.schemas import STORED_USER_SCHEMA

KEYS = "load_number", "uid", "user_key", "country", "place_key"


@pytest.fixture
def users(spark):
    return lambda *records: make_df(spark, STORED_USER_SCHEMA, list(records))


@pytest.fixture
def star(warehouse):
    return UserStar(warehouse)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_row_numbers_are_gapless_across_partitions_and_task_failures(spark):
    df = inject_task_failures(spark.range(0, 2000, numPartitions=3))
    with numbered(df, [desc("id")], "number", first=2**40) as numbered_df:
        assert to_multiset(numbered_df) == to_multiset(
            [(1999 - n, 2**40 + n) for n in range(2000)]
        )


def test_surrogate_keys_are_stable_and_loads_are_idempotent(star, users):
    star.load(users(user("m", "Y"), user("Z", ""), user("m", "Y"), {}), 1)
    for _ in range(2):
        star.load(users(user("m", "X"), user("a"), user(None, "Y")), 2)
    first_load_rows = [(1, "m", 2, "Y", 2)] * 2 + [
        (1, "Z", 1, "", 1),
        (1, None, 0, None, 0),
    ]
    second_load_rows = [(2, "m", 2, "X", 3), (2, "a", 3, None, 0), (2, None, 0, "Y", 2)]
    assert to_multiset(star.read(), *KEYS) == to_multiset(
        first_load_rows + second_load_rows
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_load_preserves_all_rows_with_skewed_user_and_place_keys(star, users):
    star.load(
        users(*[user("probe", "X")] * 900, *[{}] * 600, user("a", "Y")).repartition(4),
        1,
    )
    assert to_multiset(star.read(), "user_key", "place_key") == {
        (2, 1): 900,
        (0, 0): 600,
        (1, 2): 1,
    }


def test_interrupted_load_must_be_retried_with_same_rows_before_next_load(star, users):
    with stopped_after(Dimension, "add_members"):
        star.load(users(user("b", "X")), 1)
    with pytest.raises(ReferentialIntegrityError, match="load-1 stopped"):
        star.load(users(user("a")), 2)
    with pytest.raises(Exception, match="lacks a member"):
        star.load(users(user("c")), 1)
    star.load(users(user("b", "X")), 1).load(users(user("a")), 2)
    assert to_multiset(star.read(), *KEYS) == to_multiset(
        [(1, "b", 1, "X", 1), (2, "a", 2, None, 0)]
    )


def test_integrity_check_detects_duplicate_and_missing_dimension_members(star, users):
    places_table = star.load(users(user("a", "X")), 1).places.table
    places_table.append(places_table.read())
    with pytest.raises(
        ReferentialIntegrityError, match="Key 1 has 2 members in .*dim_places"
    ):
        star.check()
    places_table.rewrite(lambda stored_df: stored_df.limit(0))
    with pytest.raises(ReferentialIntegrityError, match="Key 1 has 0 members"):
        star.check()


def test_erased_user_is_purged_from_all_files_and_key_is_not_reused(
    spark, warehouse, star, users
):
    raw_table = warehouse.raw.table("users").replace(
        users(user("a"), user("gone", "X"), {})
    )
    star.load(raw_table.read(), 1)
    privacy.erase(
        raw_table, make_df(spark, "uid string", [("gone",)]), Marts(warehouse)
    )
    parquet_paths = map(
        str, to_local_path(warehouse.raw.folder).parent.rglob("*.parquet")
    )
    assert set(
        to_multiset(spark.read.schema("uid string").parquet(*parquet_paths))
    ) == {("a",), (None,)}

    star.load(users(user("new"), {}), 2)
    assert to_multiset(star.read(), "uid", "user_key") == {
        ("a", 1): 1,
        ("new", 3): 1,
        (None, 0): 2,
    }
