"""Schema inference for messages without a declared schema.

A message's *shape* is the schema Spark infers for it, such as ``OBJECT<id: BIGINT>``. Feeds have
few distinct shapes, so messages are grouped by shape in the JVM, and only the distinct shapes are
parsed into fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline, schema_of_variant, try_parse_json, udf

from weirhouse.operators.messages import value_text
from weirhouse.session import register_module_by_value

register_module_by_value(__name__)

_FIELD_OR_BRACKET = re.compile(r"(?:`((?:[^`]|``)*)`|(\w+)): ([A-Z]+)|([<>])")

# All other inferred types are numeric.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def fields_by_shape(messages: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per shape and field of the parseable messages, with per-shape ``aggregates``.

    ``names`` is the field's path, traversing nested objects to any depth but not arrays.
    ``json_type`` is its type. ``first_of_path`` is false if an earlier field in the shape has the
    same dotted path and type, as in ``{"a.b": 1, "a": {"b": 2}}``.
    """
    shapes = messages.groupBy(
        schema_of_variant(try_parse_json(value_text())).alias("_shape")
    )
    field_type = (
        "struct<names: array<string>, json_type: string, first_of_path: boolean>"
    )
    parse_fields_udf = udf(_parse_shape_fields, f"array<{field_type}>", useArrow=True)
    return (
        shapes.agg(*aggregates)
        .select("*", inline(parse_fields_udf("_shape")))
        .drop("_shape")
    )


def _parse_shape_fields(shape: str | None) -> list[tuple[list[str], str, bool]]:
    if shape is None or not shape.startswith("OBJECT"):
        return []
    fields, seen = [], set()
    # Track the path of each open bracket and the next path to push. Paths are None inside arrays.
    path_stack, next_path = [], []
    for quoted_name, name, spark_type, bracket in _FIELD_OR_BRACKET.findall(shape):
        if bracket == "<":
            path_stack.append(next_path)
        elif bracket == ">":
            path_stack.pop()
        elif path_stack[-1] is not None:
            path = [*path_stack[-1], name or quoted_name.replace("``", "`")]
            json_type = _JSON_TYPES.get(spark_type, "number")
            fields.append((path, json_type, (".".join(path), json_type) not in seen))
            seen.add((".".join(path), json_type))
            next_path = path if spark_type == "OBJECT" else None
    return fields
