"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Stage boundaries are safe restart points, so ``run``
checkpoints each result as Parquet in the shared directory.

Any column may be null, and a table may be empty. The first stage drops texts without words and the
second drops duplicate rows; later stages pass rows through unless they find something to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32, struct

from weirhouse.functions.nested import quoted
from weirhouse.llm.decontamination import find_benchmark_spans
from weirhouse.llm.frames import staged, use_small_batches
from weirhouse.llm.jaccard import drop_near_duplicates
from weirhouse.llm.packing import pack
from weirhouse.llm.quality_classifier import classify_quality
from weirhouse.llm.spans import remove_document_spans
from weirhouse.llm.substrings import find_repeated_spans
from weirhouse.llm.tokens import tokenize_documents, get_tokenizer_path
from weirhouse.sources.datasets import read_table


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a language model trained on trusted documents."""
    classified_df = classify_quality(
        _nest_extra_columns(docs), read_table(spark, sf_dir, "labels")
    )
    return _unnest_extra_columns(classified_df.where("kept"), docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    return _unnest_extra_columns(drop_near_duplicates(_nest_extra_columns(docs)), docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50+ words found in an earlier document, dropping documents left empty."""
    return _update_char_counts(
        _unnest_extra_columns(
            remove_document_spans(find_repeated_spans(_nest_extra_columns(docs))), docs
        )
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans matching a word 10-gram of a benchmark item, dropping documents left empty."""
    annotated_df = find_benchmark_spans(
        _nest_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _update_char_counts(
        _unnest_extra_columns(remove_document_spans(annotated_df), docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk: its token ``ids`` and position in a 2,048-token sequence."""
    chunks_df = tokenize_documents(_nest_extra_columns(docs), get_tokenizer_path())
    return pack(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", keep_fluent),
    ("near_duplicates", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a dataset directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest the non-text columns in a struct to avoid collisions with columns that operators add."""
    use_small_batches(docs.sparkSession)
    extra_columns = struct(*(quoted(name) for name in docs.columns if name != "text"))
    return docs.select("doc_id", "lang", "text", extra_columns.alias("others"))


def _unnest_extra_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select("text", "others.*").select(*map(quoted, docs.columns))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))
