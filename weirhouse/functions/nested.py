"""Helpers for traversing nested schemas and for quoting and sanitising identifiers."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

_MAX_NAME_LENGTH = 100


def quoted(*names: str) -> str:
    """Build a backtick-quoted path from names that may contain spaces, dots or symbols."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def plain_name(text: str) -> str:
    """Sanitise a string for use as a table or column name.

    If sanitising changes the string, a hash of the original is appended so that ``a-b``,
    ``a.b`` and ``A_b`` do not collide in case-insensitive catalogs.
    """
    name = (
        re.sub("[^a-z0-9]+", "_", text.lower()).strip("_")[:_MAX_NAME_LENGTH]
        or "unnamed"
    )
    if name == text:
        return name
    return f"{name}__{hashlib.sha256(text.encode()).hexdigest()[:10]}"


def leaf_name(path: str) -> str:
    """Return the last segment of a dotted path."""
    return path.rpartition(".")[2]


def field_types(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    """Yield the dotted path and type of every field, with each struct before its children."""
    for field in schema:
        yield prefix + field.name, field.dataType
        if isinstance(field.dataType, StructType):
            yield from field_types(field.dataType, f"{prefix}{field.name}.")


def leaf_types(schema: StructType) -> dict[str, DataType]:
    """Map the dotted path of every non-struct field to its data type."""
    return {
        path: dtype
        for path, dtype in field_types(schema)
        if not isinstance(dtype, StructType)
    }


def prune_schema(schema: StructType, *paths: str) -> StructType:
    """Prune ``schema`` to the given dotted ``paths``, preserving nesting."""
    fields = []
    for field in schema:
        prefix = field.name + "."
        child_paths = [
            path.removeprefix(prefix) for path in paths if path.startswith(prefix)
        ]
        if field.name in paths:
            fields.append(field)
        elif child_paths:
            fields.append(
                StructField(field.name, prune_schema(field.dataType, *child_paths))
            )
    return StructType(fields)


def flatten_structs(df: DataFrame) -> DataFrame:
    """One column per leaf, named by the leaf alone: ``address.country`` becomes ``country``."""
    return df.selectExpr(*(quoted(*path.split(".")) for path in leaf_types(df.schema)))
