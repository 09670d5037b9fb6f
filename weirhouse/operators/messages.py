"""JSON message serialization and parsing for any declared schema.

A message is *parseable* if its value is a single well-formed JSON object encoded as UTF-8. Field
names are case-sensitive and undeclared fields are ignored. A *mistyped* value becomes null without
affecting other fields. An unparseable message still produces one row, with every field null.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    lit,
    map_filter,
    map_from_arrays,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from weirhouse.functions.nested import field_types, prune_schema, plain_name, quoted
from weirhouse.functions.payloads import (
    CORRUPT_RECORD_FIELD,
    STRICT_JSON,
    digest,
    evaluate_once,
    is_json_object,
    to_json_bytes,
    parse_json_permissive,
    decode_utf8,
)
from weirhouse.functions.times import utc_day


def key_text() -> Column:
    """Decode the message key as UTF-8, returning null if it is missing or invalid."""
    return decode_utf8(col("msg_key"))


def value_text() -> Column:
    """Decode the message value as UTF-8, returning null if it is missing or invalid."""
    return decode_utf8(col("msg_value"))


def message_day() -> Column:
    """Return the UTC date of the message timestamp as ``msg_date``."""
    return utc_day(col("msg_ts")).alias("msg_date")


def send_id() -> Column:
    """Hash the topic, timestamp, key and value into an ID for deduplicating producer retries."""
    sent_at = unix_micros("msg_ts").cast("string")
    return digest(col("topic"), sent_at, col("msg_key"), col("msg_value")).alias(
        "send_id"
    )


def encode(
    df: DataFrame, key: str | None = None, value: Column | None = None
) -> DataFrame:
    """Serialize each row to ``(msg_key, msg_value)``.

    The message key is the ``key`` column cast to a string. The message value is the ``value``
    struct as JSON, defaulting to the whole row.
    """
    key_column = lit(None) if key is None else col(key).cast("string")
    record = struct("*") if value is None else value
    return df.select(
        key_column.cast("binary").alias("msg_key"),
        to_json_bytes(record).alias("msg_value"),
    )


def with_parsed_record(
    messages: DataFrame, schema: StructType, *, non_finite: bool = False
) -> DataFrame:
    """Add a ``record`` column with the parsed value, or null if the message is unparseable.

    Each value is parsed once. Spark returns partial results for some malformed JSON, so the few
    values flagged as corrupt are also checked for well-formedness.
    """
    parsed = col("_attempt")
    parseable = parsed[CORRUPT_RECORD_FIELD].isNull() | is_json_object(
        parsed[CORRUPT_RECORD_FIELD]
    )
    return (
        messages.withColumn(
            "_attempt",
            parse_json_permissive(value_text(), schema, non_finite=non_finite),
        )
        .withColumn("record", evaluate_once(when(parseable, parsed)))
        .drop("_attempt")
    )


def record_field(path: str) -> Column:
    """Return the field at a dotted path in the ``record`` added by ``with_parsed_record``."""
    return col(quoted("record", *path.split(".")))


def has_mistyped_field() -> Column:
    """Return whether ``with_parsed_record`` nulled a mistyped value in ``record``."""
    return record_field(CORRUPT_RECORD_FIELD).isNotNull()


def record_columns(schema: StructType) -> list[str]:
    """Return quoted paths to the declared top-level fields of the parsed ``record`` column."""
    return [quoted("record", name) for name in schema.names]


def parse_messages(
    messages: DataFrame,
    schema: StructType,
    *keep_cols: str | Column,
    non_finite: bool = False,
) -> DataFrame:
    """Parse each message into a row of ``keep_cols`` and the top-level fields of ``schema``."""
    parsed = with_parsed_record(messages, schema, non_finite=non_finite)
    return parsed.select(*keep_cols, "record.*").drop(CORRUPT_RECORD_FIELD)


def parse_selected_fields(
    messages: DataFrame,
    schema: StructType,
    paths: Sequence[str],
    *keep_cols: str | Column,
) -> DataFrame:
    """Like ``parse_messages``, but parse only ``paths``, naming each column by its last segment."""
    return with_parsed_record(messages, prune_schema(schema, *paths)).select(
        *keep_cols, *map(record_field, paths)
    )


def with_mistyped_fields(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Add ``mistyped``, a map from the path of each mistyped field to its raw text.

    Expects the output of ``with_parsed_record``. The map is null for valid and unparseable
    messages, which are not parsed again.
    """
    typed_paths = [
        path for path, data_type in field_types(schema) if data_type != StringType()
    ]
    raw_cols = {f"_sent_{i}": path.split(".") for i, path in enumerate(typed_paths)}
    texts = [
        when(record_field(path).isNull(), col(c))
        for path, c in zip(typed_paths, raw_cols)
    ]
    mistyped = map_filter(
        map_from_arrays(lit(typed_paths), array(texts)),
        lambda _, text: text.isNotNull(),
    )
    return (
        with_json_text_fields(parsed, record_field(CORRUPT_RECORD_FIELD), raw_cols)
        .withColumn("mistyped", evaluate_once(when(has_mistyped_field(), mistyped)))
        .drop(*raw_cols)
    )


def with_json_text_fields(
    df: DataFrame, json: Column, paths: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract each entry of ``paths`` from ``json`` into a string column.

    A path is a list of field names, which may contain any characters. One path may be a prefix of
    another, so the JSON is parsed separately for each path depth.
    """
    structs, columns = {}, {}
    for depth in sorted(set(map(len, paths.values()))):
        group = {
            column: names for column, names in paths.items() if len(names) == depth
        }
        struct_col = f"_texts_{depth}"
        # Spark resolves names case-insensitively, so rename the fields before referencing them.
        raw_schema, safe_schema = (
            _build_string_schema(list(group.values()), fn) for fn in (str, plain_name)
        )
        structs[struct_col] = from_json(json, raw_schema, STRICT_JSON).cast(safe_schema)
        for column, names in group.items():
            columns[column] = col(quoted(struct_col, *map(plain_name, names)))
    return df.withColumns(structs).withColumns(columns).drop(*structs)


def _build_string_schema(
    paths: Sequence[Sequence[str]], rename: Callable[[str], str]
) -> DataType:
    if not paths[0]:
        return StringType()
    subpaths = defaultdict(list)
    for name, *rest in paths:
        subpaths[name].append(rest)
    return StructType(
        [
            StructField(rename(k), _build_string_schema(v, rename))
            for k, v in subpaths.items()
        ]
    )
