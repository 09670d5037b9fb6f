"""Parsing and serialisation of UTF-8 JSON message payloads and API bodies."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    arrays_overlap,
    btrim,
    coalesce,
    concat,
    create_map,
    explode_outer,
    from_json,
    instr,
    json_array_length,
    json_object_keys,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_validate_utf8,
    unhex,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

# Extra field on a parsed struct, populated when the input is malformed or violates the schema.
CORRUPT_RECORD_FIELD = "_parse_fault"

# Spark's reader is lenient by default. These options enforce standard JSON and ISO dates.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}

# Spark's writer drops null fields and truncates timestamps to milliseconds by default.
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_JSON_WHITE_SPACE = " \t\r\n"
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Regex for one well-formed JSON value. Java regexes cannot recurse, so nesting is unrolled to a
# fixed depth; deeper values match only their opening bracket. The pattern never backtracks.
_PATTERN_DEPTH = 16
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_OPENING = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|'
_BRACKETED = _OPENING * _PATTERN_DEPTH + "(?!)" + r")*+[\]}]" * _PATTERN_DEPTH
_VALUE = rf'[^\s,"\[\]{{}}]++|{_STRING}|{_BRACKETED}|[\[{{]'
_TOKEN = rf'[^,"\[\]{{}}]++|{_STRING}|.'


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``expr`` in a projection so downstream filters do not re-evaluate it.

    Catalyst inlines a projected expression into every filter it pushes down, but it does not push
    those filters through a generator, even one that yields exactly one row. An outer generator is
    used because Catalyst infers an additional filter from non-outer generators.
    """
    return explode_outer(array(expr))


def decode_utf8(data: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(data.cast("string"))


def to_json_bytes(record: Column) -> Column:
    """Serialise a struct to UTF-8 JSON, preserving nulls and microsecond precision."""
    return to_json(record, LOSSLESS_JSON).cast("binary")


def parse_json_permissive(
    text: Column, schema: StructType, *, non_finite: bool = False
) -> Column:
    """Parse ``text`` using ``schema`` extended with ``CORRUPT_RECORD_FIELD``.

    ``non_finite`` allows ``"NaN"`` and ``"Infinity"`` for doubles, as written by ``to_json_bytes``.
    """
    options = {**STRICT_JSON, "allowNonNumericNumbers": str(non_finite).lower()}
    return from_json(
        text,
        StructType([*schema, StructField(CORRUPT_RECORD_FIELD, StringType())]),
        options,
    )


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is a single well-formed JSON object. Never returns null."""
    valid_result = struct(lit(None).cast("string").alias(CORRUPT_RECORD_FIELD))
    return parse_json_permissive(text, StructType()).eqNullSafe(valid_result)


def is_json(text: Column) -> Column:
    """Check whether ``text`` is a well-formed JSON value of any type. Never returns null."""
    return is_json_object(_wrap_in_object(text))


def has_object_at_path(text: Column, field_path: Sequence[str]) -> Column:
    """Check whether the JSON object ``text`` has a nested object at ``field_path``."""
    schema = StructType()
    for name in reversed(field_path):
        schema = StructType([StructField(name, schema)])
    return reduce(getitem, field_path, from_json(text, schema, STRICT_JSON)).isNotNull()


def json_type(text: Column) -> Column:
    """Return the type of well-formed JSON: object, array, string, number, boolean or null."""
    first_char = substring(btrim(text, lit(_JSON_WHITE_SPACE)), 1, 1)
    types = create_map(
        *(lit(x) for pair in _TYPE_BY_FIRST_CHARACTER.items() for x in pair)
    )
    return when(
        text.isNotNull(), coalesce(try_element_at(types, first_char), lit("number"))
    )


def json_field_count(text: Column) -> Column:
    """Count the top-level fields of a JSON object, returning null for any other input."""
    return array_size(json_object_keys(text))


def json_record_count(body: Column) -> Column:
    """Count the records ``json_records`` extracts from ``body``, or return null if it is malformed.

    In the common case, an array of objects, a single parse both validates and counts.
    """
    parsed = parse_json_permissive(
        _wrap_in_object(body), StructType.fromDDL("value array<struct<>>")
    )
    object_counts = transform(
        array(parsed),
        lambda x: when(x[CORRUPT_RECORD_FIELD].isNull(), array_size(x["value"])),
    )
    single_object_count = (json_field_count(body) > 0).cast("int")
    fallback_count = coalesce(json_array_length(body), single_object_count, lit(0))
    return coalesce(object_counts[0], when(is_json(body), fallback_count))


def json_records(body: Column) -> Column:
    """Extract the records from a well-formed body as an array of JSON strings.

    An array yields its elements and a non-empty object yields itself. Other bodies return null.
    Elements are extracted as substrings, not parsed, so numbers and keys are preserved verbatim.
    """
    single_record = when(json_field_count(body) > 0, array(body))
    return when(json_type(body) == "array", _split_json_array(body)).otherwise(
        single_record
    )


def _split_json_array(json_array: Column) -> Column:
    contents = substring(
        json_array, instr(json_array, "[") + 1, octet_length(json_array)
    )

    def apply_depth_fallback(matches: Column) -> Column:
        exceeds_max_depth = arrays_overlap(matches, lit(["[", "{"]))
        return when(exceeds_max_depth, _split_by_bracket_depth(contents)).otherwise(
            matches
        )

    return transform(
        array(regexp_extract_all(contents, lit(_VALUE), 0)), apply_depth_fallback
    )[0]


def _split_by_bracket_depth(contents: Column) -> Column:
    """Split array elements by tracking bracket depth per token. Slow, but handles any depth."""

    def build_state(depth: Column, current: Column, elements: Column) -> Column:
        return struct(
            depth.alias("depth"), current.alias("current"), elements.alias("done")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"]
        current = acc["current"]
        elements = acc["done"]
        appended = array_append(elements, btrim(current, lit(_JSON_WHITE_SPACE)))
        depth_delta = token.isin("[", "{").cast("int") - token.isin("]", "}").cast(
            "int"
        )
        on_delimiter = when(
            (depth == 0) & token.isin(",", "]"), build_state(depth, lit(""), appended)
        )
        return on_delimiter.otherwise(
            build_state(depth + depth_delta, concat(current, token), elements)
        )

    initial_state = build_state(lit(0), lit(""), array().cast("array<string>"))
    return aggregate(
        regexp_extract_all(contents, lit(_TOKEN), 0), initial_state, consume_token
    )["done"]


def _wrap_in_object(text: Column) -> Column:
    return concat(lit('{"value":'), text, lit("}"))


def digest(*values: Column) -> Column:
    """Compute a 32-byte SHA-256 hash of string or binary columns, distinguishing null from empty.

    The hash is much cheaper to shuffle and store than the full payloads.
    """
    parts = []
    for value in values:
        length = coalesce(octet_length(value), lit(-1)).cast("string")
        parts.append(concat(length, lit(":")).cast("binary"))
        parts.append(coalesce(value.cast("binary"), lit(b"")))
    return unhex(sha2(concat(*parts), 256))
