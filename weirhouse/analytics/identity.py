"""Identity resolution for user accounts. All transformations take nested user records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    length,
    lit,
    posexplode,
    trim,
)

from weirhouse.functions.text import digits_only, lower
from weirhouse.operators.components import connected_components
from weirhouse.operators.joins import salted_lookup_join, tiled_join
from weirhouse.operators.near_matches import find_one_edit_pairs
from weirhouse.session import checkpoint
from weirhouse.sources.datasets import read_table

LINKING_PATHS = ("phone_number", "credit_card.cc_number", "social_insurance_number")

# Shorter or all-zero identifiers are treated as placeholders and excluded from matching.
_MIN_IDENTIFIER_DIGITS = 9


def similar_accounts(users: DataFrame) -> DataFrame:
    """Find uid pairs with the same birth date and a name edit distance of at most one.

    Distinct names are matched first and then joined back to their uids, so common birth dates
    and heavily duplicated rows do not inflate the number of intermediate pairs.
    """
    full_name = lower(concat(trim("first_name"), lit(" "), trim("last_name"))).alias(
        "name"
    )
    valid_users = users.dropna(
        subset=["uid", "first_name", "last_name", "date_of_birth"]
    )
    accounts = checkpoint(
        valid_users.select("date_of_birth", full_name, "uid").distinct()
    )
    name_counts = accounts.groupBy("date_of_birth", "name").count()

    exact_matches = name_counts.where(col("count") > 1).selectExpr(
        "date_of_birth", "name AS text_a", "name AS text_b", "0 AS name_distance"
    )
    fuzzy_matches = find_one_edit_pairs(
        name_counts, ["date_of_birth"], "name"
    ).withColumn("name_distance", lit(1))
    accounts_a, accounts_b = (
        accounts.toDF("date_of_birth", f"text_{side}", side) for side in "ab"
    )
    matches_with_uid_a = checkpoint(
        exact_matches.unionByName(fuzzy_matches).join(
            accounts_a, ["date_of_birth", "text_a"]
        )
    )
    return (
        tiled_join(matches_with_uid_a, accounts_b, ["date_of_birth", "text_b"], by="a")
        .where(col("a") != col("b"))
        .groupBy(least("a", "b").alias("uid_a"), greatest("a", "b").alias("uid_b"))
        .agg(F.min("name_distance").alias("name_distance"))
    )


def linked_accounts(users: DataFrame) -> DataFrame:
    """Cluster accounts by shared identifiers and return each uid's cluster ID and size.

    The cluster ID is the minimum uid in the cluster. Accounts sharing an identifier are linked to
    their minimum uid rather than pairwise, so the edge count is linear in the number of accounts.
    """
    valid_users = users.where(col("uid").isNotNull())
    identifiers = array(*(digits_only(col(path)) for path in LINKING_PATHS))
    user_identifiers = valid_users.select(
        "uid", posexplode(identifiers).alias("field", "number")
    ).where((length("number") >= _MIN_IDENTIFIER_DIGITS) & col("number").rlike("[1-9]"))
    shared_identifiers = (
        user_identifiers.groupBy("field", "number")
        .agg(F.min("uid").alias("least"), F.max("uid").alias("greatest"))
        .where(col("least") != col("greatest"))
    )
    edges = salted_lookup_join(
        user_identifiers, shared_identifiers, ["field", "number"], "inner"
    ).select("uid", "least")
    members = connected_components(edges).toDF("uid", "cluster_uid")

    cluster_sizes = members.groupBy("cluster_uid").agg(
        (count("*") + 1).alias("cluster_size")
    )
    roots = cluster_sizes.withColumn("uid", col("cluster_uid"))
    cluster_assignments = salted_lookup_join(
        members, cluster_sizes, ["cluster_uid"]
    ).unionByName(roots)
    return (
        valid_users.select("uid")
        .distinct()
        .join(cluster_assignments, "uid", "left")
        .select(
            "uid",
            coalesce("cluster_uid", "uid").alias("cluster_uid"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate accounts in ``raw_users``."""
    return similar_accounts(read_table(spark, data_dir, "raw_users"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts in ``raw_users`` by shared phone, card or social insurance numbers."""
    return linked_accounts(read_table(spark, data_dir, "raw_users"))
