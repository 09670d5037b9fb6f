"""Select trusted documents to use as training and reference data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    sha2,
    xxhash64,
    zeroifnull,
)

from weirhouse.llm.frames import staged
from weirhouse.llm.sieve import native_bloom_semi_join
from weirhouse.operators.joins import lookup_join, deterministic_salt
from weirhouse.operators.ranking import top_per_group


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the distinct ``doc_id`` values with a good label and no bad or toxic labels."""
    is_trusted = (F.min("quality") == 1) & (zeroifnull(F.max("toxic")) == 0)
    trust_flags = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(is_trusted.alias("trusted"))
    )
    return trust_flags.where("trusted").select("doc_id")


def get_trusted_texts(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return the distinct ``(lang, text)`` rows for all ``trusted_ids``."""
    texts = documents.select("doc_id", "lang", "text").dropna(subset="text")
    return staged(
        native_bloom_semi_join(
            texts, trusted_ids, concat_ws(":", sha2("text", 256), "lang")
        )
    )


def sample_trusted_texts(
    documents: DataFrame,
    trusted_ids: DataFrame,
    per_language: int = 500,
    most: int = 50_000,
) -> DataFrame:
    """Return the distinct ``(lang, text)`` rows for a deterministic sample of ``trusted_ids``.

    IDs are sampled by hash, up to ``per_language`` for each language and ``most`` in total. Half of
    the IDs are held out, so there is always trusted text that a model has not seen.
    """
    sample_hash = xxhash64("doc_id")
    eligible = documents.select("doc_id", "lang").join(
        trusted_ids.where(sample_hash % 2 == 0), "doc_id"
    )
    candidates = _prefilter_sample(eligible.distinct(), sample_hash, per_language)
    ranked = top_per_group(candidates, ["lang"], [sample_hash], per_language, "place")
    sampled_ids = ranked.orderBy("place", sample_hash).limit(most).select("doc_id")
    sample = documents.select("doc_id", "lang", "text").join(
        broadcast(sampled_ids), "doc_id", "semi"
    )
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    texts = sample.dropna(subset="text").select("lang", "text")
    return staged(texts.distinct().repartition(num_partitions, "text"))


def _prefilter_sample(
    eligible: DataFrame, sample_hash: Column, sample_size: int
) -> DataFrame:
    """Keep about ``2 * sample_size`` rows per language with the lowest 64-bit ``sample_hash``.

    This bounds the input of each language's ranking task regardless of corpus size. If a language
    has at least ``sample_size`` rows, the probability of keeping fewer is below 1 in 10**20.
    """
    salted = eligible.withColumn("salt", deterministic_salt(eligible, "doc_id"))
    lang_counts = salted.groupBy("lang").agg(
        count("*").alias("n"), collect_set("salt").alias("salt")
    )
    with_counts = lookup_join(
        salted,
        lang_counts.withColumn("salt", explode("salt")),
        ["lang", "salt"],
        "inner",
    )
    expected_rank = (sample_hash / 2.0**64 + 0.5) * col("n")
    return with_counts.where(expected_rank <= 2 * sample_size + 50).drop("salt", "n")
