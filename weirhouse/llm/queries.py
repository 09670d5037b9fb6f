"""Queries that run the corpus operators on a dataset directory and return compact reports.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha1,
    sha2,
    size,
    trim,
)

from weirhouse.llm.cross_entropy import fit_matched_models, score_against_target
from weirhouse.llm.decontamination import find_benchmark_spans
from weirhouse.llm.frames import staged, use_small_batches
from weirhouse.llm.html_text import extract_main_text
from weirhouse.llm.jaccard import near_duplicate_groups
from weirhouse.llm.packing import pack
from weirhouse.llm.quality_classifier import classify_quality
from weirhouse.llm.quality_rules import apply_quality_rules, build_language_references
from weirhouse.llm.sharding import (
    assign_shards,
    build_uniform_topology,
    add_shard,
    shard_for_key,
)
from weirhouse.llm.shingles import SimilarityConfig
from weirhouse.llm.sieve import bloom_semi_join
from weirhouse.llm.spans import count_span_words, strip_spans
from weirhouse.llm.substrings import find_repeated_spans
from weirhouse.llm.tokens import tokenize_documents, get_tokenizer_path
from weirhouse.llm.trusted import get_trusted_ids, get_trusted_texts
from weirhouse.llm.warc import read_archives, resolve_revisits, write_archives
from weirhouse.llm.words import WHITE_SPACE_CLASS
from weirhouse.session import new_scratch_path
from weirhouse.sources.datasets import read_table


def _read_documents(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    use_small_batches(spark)
    return read_table(spark, data_dir, table)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight equal shards, and report its shard with a ninth added."""
    topology = build_uniform_topology(8)
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(metadata, topology)
    return sharded.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), add_shard(topology))
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and its ``kept`` flag."""
    documents = _read_documents(spark, data_dir).select("doc_id", "lang", "text")
    classified = classify_quality(documents, read_table(spark, data_dir, "labels"))
    return classified.select(
        "doc_id", "lang", "n_words", "perplexity", "perplexity_limit", "kept"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = tokenize_documents(_read_documents(spark, data_dir), get_tokenizer_path())
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between trusted and whole-corpus models."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    trusted_ids = get_trusted_ids(read_table(spark, data_dir, "labels"))
    target = staged(bloom_semi_join(documents, trusted_ids).select("text"))
    return score_against_target(documents, fit_matched_models(target, documents)).drop(
        "text"
    )


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, distances to its language reference, and flags."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    trusted_texts = get_trusted_texts(
        documents, get_trusted_ids(read_table(spark, data_dir, "labels"))
    )
    return apply_quality_rules(
        documents, build_language_references(trusted_texts)
    ).drop("lang", "text")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 0.9 Jaccard similarity of 3-word shingles."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(3, 0.9)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as 50-word repeats and hash the remaining text."""
    with_spans = find_repeated_spans(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    deduplicated_text = coalesce(strip_spans(col("text"), col("spans")), lit(""))
    # Skip single spaces: they are already normalized, and matching them would dominate the runtime.
    whitespace_pattern = f"[{WHITE_SPACE_CLASS}]{{2,}}|[\\x09-\\x0D]"
    return with_spans.select(
        "doc_id",
        "n_words",
        count_span_words().alias("n_removed"),
        sha2(
            trim(regexp_replace(deduplicated_text, whitespace_pattern, " ")), 256
        ).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(_read_documents(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files to shared scratch storage and summarize the records read back."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(_read_documents(spark, data_dir, "pages"), archive_dir)
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = staged(
        read_archives(spark, archive_dir)
        .withColumns(payload_columns)
        .drop("payload", "url")
    )
    return resolve_revisits(records, *payload_columns).select(
        "page_id",
        *payload_columns,
        "record_type",
        col("original_page_id").alias("refers_to"),
        "error",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarize the matched items."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    return find_benchmark_spans(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        count_span_words().alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )
