"""Small corpora. All prose, junk and pages here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.making import make_df
from weirhouse.sources.datasets import read_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

_SYLLABLES = {
    "en": "th er on an re he in ed".split(),
    "de": "sch ä ung ei ü be zu ß".split(),
}

# Names of intermediate columns that operators use internally.
_INTERNAL_COLUMNS = (
    *"row shard parcel home lane draw origin key fold count words rest padded windows".split(),
    *"document_key set_id root loss trusted digest payload others _salt _slice _range".split(),
)


def make_prose(seed: int, length: int, lang: str = "en") -> str:
    """Generate text in a synthetic language with Zipf-distributed word frequencies."""
    syllables = _SYLLABLES[lang]
    vocabulary = [
        "".join(word) for size in (1, 2, 3) for word in product(syllables, repeat=size)
    ]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=length))


def make_unique_words(start: int, count: int) -> str:
    """Generate a text of ``count`` distinct words."""
    return " ".join(f"w{index}" for index in range(start, start + count))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_DOCUMENTS = [
    (900, None, "en"),
    (901, "", None),
    (902, " \t\n\x0b\x0c\r", "en"),
    (903, "one", "xx"),
    (904, "İI ıi É é\xa0x \x00 😀\x1c\u2028 a\x00", "en"),
    (905, make_prose(905, 120), "en"),
    (905, make_prose(905, 120), "en"),
    (905, make_prose(906, 70), None),
    (None, make_prose(905, 120), "en"),
    (None, make_prose(907, 60), "de"),
    (None, None, None),
    (-(2**63), "\n".join([make_prose(908, 20)] * 4), "en"),
    (2**62, "x" * 70_000 + " " + make_unique_words(10**6, 6000), "en"),
]


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    return make_df(spark, "doc_id long, text string, lang string", rows)


def load_labelled_documents(
    spark: SparkSession, datasets: Path
) -> tuple[DataFrame, DataFrame]:
    """Load the documents and labels tables from the standard sf0.01 dataset."""
    data_dir = str(datasets / "sf0.01")
    return read_table(spark, data_dir, "documents"), read_table(
        spark, data_dir, "labels"
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with internal columns and ``names``, each set to its own name."""
    return df.withColumns(
        {name: lit(name) for name in (*_INTERNAL_COLUMNS, "a.b", *names)}
    )


def assert_extra_columns_preserved(result_df: DataFrame, *overwritten: str) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert all(
        row[name] == name
        for name in (*_INTERNAL_COLUMNS, "a.b")
        if name not in overwritten
    )


def write_tables(output_dir: Path, tables: Mapping[str, list]) -> str:
    """Write a Parquet dataset and return its directory. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
