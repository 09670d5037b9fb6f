"""Classification of incoming user messages by lookup against existing users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, explode, grouping, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weirhouse.operators.joins import lookup_join, salted_lookup_join
from weirhouse.session import cached, written
from weirhouse.sources.datasets import read_table, open_user_log
from weirhouse.sources.feeds import parse_user_updates
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse
from weirhouse.streaming.sinks import for_each_batch, get_checkpoint_path

_LOOKUP_KEYS = ("uid", "country")
_VERDICT_SCHEMA = (
    "message_id bigint, uid string, country string, stored_rows bigint, verdict string"
)


def count_user_locations(users: DataFrame) -> DataFrame:
    """Count nested user rows per uid and country (``place``), with uid subtotals flagged ``anywhere``."""
    locations = users.where(col("uid").isNotNull()).selectExpr(
        "uid", "address.country AS place"
    )
    return locations.groupingSets([["uid", "place"], ["uid"]], "uid", "place").agg(
        grouping("place").cast("boolean").alias("anywhere"), count("*").alias("count")
    )


def classify_user_locations(
    user_countries: DataFrame, location_counts: DataFrame
) -> DataFrame:
    """Classify distinct (uid, country) pairs of existing users as ``known`` or ``new_country``.

    Each pair is exploded into two join keys, one for the country and one for the uid subtotal, so
    a single scan of the ``count_user_locations`` output resolves both.
    """
    lookup_rows = user_countries.withColumn(
        "anywhere", explode(lit([True, False]))
    ).withColumn("place", when(~col("anywhere"), col("country")))
    classification = when(bool_and("anywhere"), "new_country").otherwise("known")
    return (
        lookup_join(lookup_rows, location_counts, ["uid", "place", "anywhere"], "inner")
        .groupBy(*_LOOKUP_KEYS)
        .agg(F.max("count").alias("stored_rows"), classification.alias("verdict"))
    )


def start_known_user_lookup(
    messages: DataFrame, users: DataFrame, table: Table, *, every: str | None = None
) -> StreamingQuery:
    """Append each update with its classification. ``users`` is aggregated once, at stream start."""
    location_counts = written(count_user_locations(users))
    table.create(StructType.fromDDL(_VERDICT_SCHEMA))

    def classify_and_append(batch: DataFrame, change_id: str) -> None:
        with cached(batch), cached(
            batch.select(*_LOOKUP_KEYS).distinct()
        ) as batch_keys:
            # Materializing the cache gives Spark accurate size statistics for the keys. If they
            # are small enough to broadcast, the existing users are scanned without a shuffle.
            if batch_keys.count():
                classified = salted_lookup_join(
                    batch,
                    classify_user_locations(batch_keys, location_counts),
                    _LOOKUP_KEYS,
                )
                table.append(
                    classified.fillna({"stored_rows": 0, "verdict": "new_user"}),
                    change_id,
                )

    updates = parse_user_updates(messages, ["address.country"], "message_id")
    return for_each_batch(
        updates, get_checkpoint_path(table), classify_and_append, every=every
    )


def stream_known_user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user topics and return the messages classified against ``raw_users``."""
    table = Warehouse.scratch(spark).marts.table("user_verdicts")
    messages = open_user_log(spark, data_dir).subscribe()
    users = read_table(spark, data_dir, "raw_users")
    start_known_user_lookup(messages, users, table).awaitTermination()
    return table.read()
