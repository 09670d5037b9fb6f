"""Quality filtering by perplexity under a language model trained on trusted text.

See Wenzek et al., "CCNet: Extracting High Quality Monolingual Datasets from Web Crawl Data" (2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, exp, lit, log, struct, xxhash64

from weirhouse.llm.frames import join_on_document_key, document_key, staged
from weirhouse.llm.kneser_ney import fit_kneser_ney
from weirhouse.llm.sharded_model import ShardedModel, compute_cross_entropies
from weirhouse.llm.trusted import get_trusted_ids, sample_trusted_texts
from weirhouse.operators.joins import salted_lookup_join

# Quantiles are computed from a histogram of all losses; each bin spans 0.4 percent of perplexity.
_STEPS_PER_NAT = 256


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    model: ShardedModel | None = None,
    training_documents_per_language: int = 500,
    corpus_quantile: float = 0.25,
    trusted_quantile: float = 0.9,
    tolerance: float = 3.0,
    margin_nats: float = 10.0,
    min_trusted_texts: int = 20,
) -> DataFrame:
    """Add ``n_words``, ``perplexity``, the language's ``perplexity_limit``, and the ``kept`` flag.

    Unless a ``model`` is given, a Kneser-Ney model is fitted to a bounded sample of the documents
    marked good in ``labels``. The threshold is ``tolerance`` times a quantile over all trusted
    texts of the ``lang``, so unlabelled low-quality text cannot shift it. With fewer than
    ``min_trusted_texts``, a quantile over all texts of the language is used instead if it is
    greater. Exact duplicates count once in both. The tolerance avoids rejecting a fixed fraction of
    a clean corpus. Each text may exceed the threshold by ``margin_nats`` of total loss, so that a
    very short text is not rejected for a single rare word.

    A null ``lang`` is treated as a separate language, and texts without words are rejected. If
    there is no trusted text, all other texts are kept. All input rows and columns are preserved,
    including duplicate rows; existing columns with the output names are overwritten.
    """
    trusted_ids = get_trusted_ids(labels)
    if model is None:
        model = fit_kneser_ney(
            sample_trusted_texts(
                documents, trusted_ids, training_documents_per_language
            )
        )
    losses = compute_cross_entropies(documents, model, ["loss"])
    keys = document_key().alias("document_key"), xxhash64("text").alias("text_key")
    metadata = documents.select(*keys, "doc_id", "lang").distinct()
    labelled = metadata.join(
        trusted_ids.withColumn("trusted", lit(1)), "doc_id", "left"
    )
    grouped_by_text = labelled.join(losses, "document_key").groupBy("lang", "text_key")
    deduplicated = grouped_by_text.agg(
        F.max("loss").alias("loss"), F.max("trusted").alias("trusted")
    )
    thresholds = _compute_loss_thresholds(
        deduplicated, corpus_quantile, trusted_quantile, min_trusted_texts
    )
    thresholds = thresholds.select(
        "lang", (tolerance * exp("loss")).alias("perplexity_limit")
    )

    perplexities = losses.select(
        "document_key", "n_words", exp("loss").alias("perplexity")
    )
    nested = documents.drop("perplexity_limit", "kept").select(
        struct("*").alias("row"), "lang"
    )
    with_thresholds = salted_lookup_join(nested, staged(thresholds), ["lang"]).select(
        "row.*", "perplexity_limit"
    )
    excess_nats = log(col("perplexity") / col("perplexity_limit")) * (
        col("n_words") + 1
    )
    passes_filter = (excess_nats <= margin_nats) & (col("n_words") > 0)
    return join_on_document_key(with_thresholds, perplexities).withColumn(
        "kept", passes_filter
    )


def _compute_loss_thresholds(
    losses: DataFrame,
    corpus_quantile: float,
    trusted_quantile: float,
    min_trusted_texts: int,
) -> DataFrame:
    """Return the trusted quantile of ``loss`` for each language.

    With too few trusted texts, use the greater of the trusted and corpus quantiles.
    """
    histogram = losses.groupBy(
        "lang", ceil(col("loss") * _STEPS_PER_NAT).alias("step")
    ).agg(count("*").alias("all"), count("trusted").alias("trusted"))
    window = Window.partitionBy("lang")

    def reaches_quantile(count_col: str, quantile: float) -> Column:
        return F.sum(count_col).over(window.orderBy("step")) >= quantile * F.sum(
            count_col
        ).over(window)

    has_enough_trusted = F.sum("trusted").over(window) >= max(1, min_trusted_texts)
    in_tail = (
        has_enough_trusted | reaches_quantile("all", corpus_quantile)
    ) & reaches_quantile("trusted", trusted_quantile)
    tail_bins = histogram.withColumn("beyond", in_tail).where("beyond")
    return tail_bins.groupBy("lang").agg((F.min("step") / _STEPS_PER_NAT).alias("loss"))
