"""Parsing and encoding of user and chart topic messages, for both batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from weirhouse.functions.nested import quoted
from weirhouse.functions.text import leading_digits
from weirhouse.operators.messages import (
    encode,
    key_text,
    parse_messages,
    parse_selected_fields,
)
from weirhouse.schemas import CHART_FIELDS, SOURCE_USER_SCHEMA, chart_entry_schema


def parse_user_updates(
    messages: DataFrame, paths: Sequence[str], *keep: str | Column
) -> DataFrame:
    """Parse ``uid`` and the fields at ``paths``, dropping malformed messages and null uids.

    Each update is a full snapshot of the user, so any field it omits becomes null.
    """
    return parse_selected_fields(
        messages, SOURCE_USER_SCHEMA, _ensure_uid_path(paths), *keep
    ).where(col("uid").isNotNull())


def parse_user_events(
    messages: DataFrame, paths: Sequence[str], *keep: str | Column
) -> DataFrame:
    """Parse user updates and deletes, distinguished by the ``deleted`` column.

    A delete is a tombstone: a message with a null value and the uid as its key.
    """
    is_tombstone = col("msg_value").isNull()
    tombstone_cols = is_tombstone.alias("deleted"), when(
        is_tombstone, key_text()
    ).alias("_deleted_uid")
    return (
        parse_selected_fields(
            messages,
            SOURCE_USER_SCHEMA,
            _ensure_uid_path(paths),
            *keep,
            *tombstone_cols,
        )
        .withColumn("uid", coalesce("uid", "_deleted_uid"))
        .drop("_deleted_uid")
        .where(col("uid").isNotNull())
    )


def get_deleted_uids(messages: DataFrame) -> DataFrame:
    """Return the distinct uids that have at least one tombstone."""
    tombstones = messages.where(col("msg_value").isNull())
    return tombstones.select(key_text().alias("uid")).dropna().distinct()


def _ensure_uid_path(paths: Sequence[str]) -> Sequence[str]:
    return paths if "uid" in paths else ["uid", *paths]


def chart_messages(entries: DataFrame, key: str | None = None) -> DataFrame:
    """Encode fetched chart entries as messages, using their wire field names."""
    fields = (col(field.column).alias(field.wire_name) for field in CHART_FIELDS)
    return encode(entries, key, struct(*fields))


def parse_raw_chart_rows(
    messages: DataFrame, *keep: str, peak_as_text: bool = False
) -> DataFrame:
    """Parse each message into a raw chart table row, with the ``keep`` columns first.

    Rows contain the message key and the chart fields, which use their wire names except for
    ``artist_and_title``. ``Peak`` is reduced to its leading digits.
    """
    parsed = parse_messages(
        messages,
        chart_entry_schema(peak_as_text=peak_as_text),
        *keep,
        key_text().alias("key"),
    )
    renamed = parsed.withColumnsRenamed({"Artist and Title": "artist_and_title"})
    return renamed.withColumns({"Peak": leading_digits(col("Peak"))})


def normalize_chart_columns(df: DataFrame) -> DataFrame:
    """Map wire names to SQL identifiers that need no quoting, e.g. ``Pos+`` to ``pos_change``."""
    rename_map = {
        "key": "chart_key",
        **{field.wire_name: field.column for field in CHART_FIELDS},
    }
    return df.selectExpr(
        *(
            f"{quoted(name)} AS {quoted(rename_map.get(name, name))}"
            for name in df.columns
        )
    )
