"""Convert a stream of full-state records into a changelog of retractions and additions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from weirhouse.operators.joins import lookup_join
from weirhouse.operators.ranking import latest
from weirhouse.session import cached
from weirhouse.sources.tables import Table
from weirhouse.streaming.sinks import COMPACT_EVERY, append_and_compact


@contextmanager
def retractions(
    batch_df: DataFrame,
    key: str,
    order: Sequence[str],
    state_table: Table,
    change_id: str,
    compact_every: int = COMPACT_EVERY,
) -> Iterator[DataFrame]:
    """Yield the old values (``step`` -1) and new values (``step`` +1) of each changed key.

    ``batch_df`` is one micro-batch, and ``state_table`` holds the state from earlier batches. The
    latest row has the greatest ``order``, regardless of arrival order; ties keep the stored row.
    The values are all columns other than ``key`` and ``order``. Each task emits only the latest row
    per key, so hot keys do not cause skew.

    State is updated after the ``with`` block, so a batch that fails inside it yields the same
    changelog on retry.
    """
    deduplicate = partial(latest, keys=[key], order=order)
    order_struct = struct(*order)
    value_struct = struct(*batch_df.drop(key, *order).columns)
    with cached(deduplicate(batch_df)) as incoming_df:
        # Materialize the cache so Spark knows the batch's actual size. If it is small, Spark
        # broadcasts the keys and scans the state table without shuffling it.
        incoming_df.count()
        existing_df = deduplicate(
            lookup_join(state_table.read(), incoming_df.select(key), [key], "left_semi")
        )
        previous_df = existing_df.select(
            key, order_struct.alias("_old_position"), value_struct.alias("_old")
        )
        old_values = col("_old")
        is_newer = old_values.isNull() | (order_struct > col("_old_position"))
        with cached(
            lookup_join(incoming_df, previous_df, [key]).where(is_newer)
        ) as updates_df:
            changed_df = updates_df.where(
                ~old_values.eqNullSafe(value_struct)
            ).withColumn("_new", value_struct)
            changelog_df = changed_df.selectExpr(
                "stack(2, _old, -1L, _new, 1L) AS (state, step)"
            )
            yield changelog_df.where("state IS NOT NULL").select("state.*", "step")
            append_and_compact(
                state_table,
                updates_df.select(batch_df.columns),
                deduplicate,
                change_id,
                compact_every,
            )
