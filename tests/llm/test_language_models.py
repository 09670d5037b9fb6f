"""Test sharded language models against reference models, and the quality filters built on them."""

import math
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, collect_list

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SCHEMAS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    make_documents,
    load_labelled_documents,
    make_unique_words,
    make_prose,
    words_of,
)
from tests.making import to_multiset, make_df
from weirhouse.llm.cross_entropy import (
    fit_matched_models,
    score_against_target,
    text_fold,
)
from weirhouse.llm.frames import join_on_document_key
from weirhouse.llm.kneser_ney import estimate_discounts, fit_kneser_ney
from weirhouse.llm.ngrams import BOUNDARY, STUTTER, NgramEncoder
from weirhouse.llm.quality_classifier import classify_quality
from weirhouse.llm.queries import cross_entropy_scores
from weirhouse.llm.sharded_model import compute_cross_entropies
from weirhouse.llm.trusted import get_trusted_ids, sample_trusted_texts
from weirhouse.llm.vocabulary import tokenized
from weirhouse.llm.words import SPLIT_WHITESPACE, split_words
from weirhouse.sources.datasets import read_table

CLEAN = [
    (n, make_prose(n, 150, lang), lang)
    for n, lang in enumerate(["en", "en", "de"] * 20)
]
JUNK = [
    (100, make_prose(100, 90).upper().replace(" ", "!! "), "en"),
    (101, make_prose(101, 90, "de").replace(" ", " | "), "de"),
    (102, "th " * 90, "en"),
]


def get_tokens(text, word_hashes, mark_repeats=True):
    encoder = NgramEncoder(word_hashes, 2, mark_repeats)
    _, ngrams = encoder.read(
        pa.record_batch({"text": pa.array([text], pa.string()), "fold": [0]})
    )
    return [BOUNDARY, *(ngrams & encoder.mask(1)).tolist()]


def get_ngrams(tokens, order):
    return [
        tuple(tokens[max(0, end - order) : end]) for end in range(2, len(tokens) + 1)
    ]


def mean_loss(probability, ngrams):
    return sum(
        -math.log(probability(ngram)) * n for ngram, n in Counter(ngrams).items()
    ) / len(ngrams)


def quantile(values, q):
    return sorted(values)[math.ceil(q * len(values)) - 1]


def reference_kneser_ney(ngrams, order, vocab_size):
    counts = Counter(ngrams)
    for length in range(order, 1, -1):
        counts.update([ngram[1:] for ngram in counts if len(ngram) == length])
    discounts_by_order = {}
    counts_by_context = defaultdict(list)
    for length in range(1, order + 1):
        discounts_by_order[length] = [
            0,
            *estimate_discounts(
                Counter(n for g, n in counts.items() if len(g) == length)
            ),
        ]
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / vocab_size
        if not (successor_counts := counts_by_context[ngram[:-1]]):
            return lower_order_prob
        discounts = discounts_by_order[len(ngram)]
        backoff_mass = sum(discounts[min(count, 3)] for count in successor_counts)
        return (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + backoff_mass * lower_order_prob
        ) / sum(successor_counts)

    return probability


def reference_witten_bell(bigrams, vocab_size):
    bigram_counts = Counter(bigrams)
    unigram_counts = Counter(token for _, token in bigrams)
    context_counts = Counter(context for context, _ in bigrams)
    distinct_successors = Counter(context for context, _ in bigram_counts)

    def probability(bigram):
        unigram_prob = (unigram_counts[bigram[1]] + 1) / (len(bigrams) + vocab_size)
        if not context_counts[bigram[0]]:
            return unigram_prob
        return (
            bigram_counts[bigram] + distinct_successors[bigram[0]] * unigram_prob
        ) / (context_counts[bigram[0]] + distinct_successors[bigram[0]])

    return probability


@pytest.fixture(scope="module")
def model(spark):
    return fit_kneser_ney(
        make_documents(spark, CLEAN), least_word_count=2, grams_per_shard=2000
    )


def test_encodes_unknown_words_by_shape_and_long_repeats_as_stutter_tokens():
    word_hashes = split_words(pa.array(["a b"]), SPLIT_WHITESPACE).hashes
    _, a, b, lower, other_lower, upper, *repeat_tokens = get_tokens(
        "a b cat dog CAT a a a a a", word_hashes
    )
    assert lower == other_lower and len({a, b, lower, upper}) == 4
    assert repeat_tokens == [a, a, a, STUTTER, STUTTER, BOUNDARY]


def test_discounts_use_counts_of_counts_or_fall_back_to_defaults():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        estimate_discounts({1: 5})
        == estimate_discounts({1: 100, 2: 1, 3: 50, 4: 1})
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sharded_kneser_ney_matches_reference_losses(spark, model):
    word_hashes = model.reader.words
    vocab_size = model.reader.size
    train_ngrams = [
        g
        for _, text, _ in CLEAN
        for g in get_ngrams(get_tokens(text, word_hashes, False), 3)
    ]
    probability = reference_kneser_ney(train_ngrams, 3, vocab_size - 1)
    assert sum(
        probability((*train_ngrams[5][:2], token)) for token in range(1, vocab_size)
    ) == pytest.approx(1)
    assert model.shards.count > 1

    corpus_df = make_documents(spark, CLEAN[:3] + JUNK + EDGE_CASE_DOCUMENTS)
    result_rows = join_on_document_key(
        corpus_df, compute_cross_entropies(corpus_df, model, ["loss"])
    ).collect()
    assert len(result_rows) == corpus_df.count()
    for row in result_rows:
        expected = mean_loss(
            probability, get_ngrams(get_tokens(row.text, word_hashes), 3)
        )
        assert row.n_words == len(words_of(row.text))
        assert row.loss == pytest.approx(expected, abs=1e-3)


def test_splitting_skewed_shard_preserves_scores(spark, model):
    corpus_df = make_documents(
        spark, [(n, make_prose(n, 5) + " th er" * 20, "en") for n in range(1000)]
    )
    unsplit_scores = to_multiset(compute_cross_entropies(corpus_df, model, ["loss"]))
    assert (
        to_multiset(
            compute_cross_entropies(
                corpus_df, model._replace(positions_per_task=2000), ["loss"]
            )
        )
        == unsplit_scores
    )


def test_classifier_uses_per_language_thresholds_and_handles_edge_cases(spark, model):
    unseen = [
        (200 + n, make_prose(200 + n, 150, lang), lang)
        for n, lang in enumerate(["en", "de"] * 8)
    ]
    unseen.append((300, "th on UNHEARD!", "en"))
    rows = CLEAN + unseen + JUNK + EDGE_CASE_DOCUMENTS
    trusted_ids = {row[0] for row in CLEAN[:10] + unseen[:10]}
    labels_df = make_df(
        spark, SCHEMAS["labels"], [(doc_id, 1, 0) for doc_id in trusted_ids]
    )
    corpus_df = add_conflicting_columns(
        make_documents(spark, rows), "kept", "perplexity"
    )
    result_df = classify_quality(corpus_df, labels_df, model)
    result_rows = result_df.collect()
    assert to_multiset(
        [(row.doc_id, row.text, row.lang) for row in result_rows]
    ) == to_multiset(rows)
    for row in result_rows:
        same_lang_rows = [other for other in result_rows if other.lang == row.lang]
        perplexities = [other.perplexity for other in same_lang_rows]
        trusted_perplexities = [
            other.perplexity for other in same_lang_rows if other.doc_id in trusted_ids
        ] or [0]
        baseline = max(
            quantile(perplexities, 0.25), quantile(trusted_perplexities, 0.9)
        )
        assert row.perplexity_limit == pytest.approx(3 * baseline, rel=0.005)
    accepted_ids = {row.doc_id for row in result_rows if row.kept}
    assert accepted_ids >= {row[0] for row in CLEAN + unseen} and not accepted_ids & {
        100,
        101,
        102,
        900,
        901,
        902,
    }
    assert_extra_columns_preserved(result_df)


def test_classifies_held_out_documents_accurately(spark, datasets):
    corpus_df, labels_df = load_labelled_documents(spark, datasets)
    is_held_out = col("doc_id") % 3 == 0
    classified_df = classify_quality(corpus_df, labels_df.where(~is_held_out))
    classified_df = classified_df.join(labels_df.where(is_held_out), "doc_id")
    acceptance_rates = dict(
        classified_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert acceptance_rates[1] >= 0.97 and acceptance_rates[0] <= 0.1


def test_trusted_sample_is_capped_balanced_and_excludes_conflicting_labels(spark):
    ambiguous_labels = [
        (0, 0, 0),
        (1, 1, 1),
        (2, None, None),
        (None, 1, 0),
        (99, None, 0),
    ]
    labels_df = make_df(
        spark, SCHEMAS["labels"], [(n, 1, None) for n in range(60)] + ambiguous_labels
    )
    trusted_df = get_trusted_ids(labels_df)
    assert to_multiset(trusted_df) == to_multiset([(n,) for n in range(2, 60)])
    sample_df = sample_trusted_texts(
        make_documents(spark, CLEAN * 2), trusted_df, per_language=5, most=6
    )
    assert to_multiset(sample_df, "lang") == {("en",): 3, ("de",): 3}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_scores_match_out_of_fold_reference_models(spark):
    rows = CLEAN + JUNK + EDGE_CASE_DOCUMENTS
    corpus_df = add_conflicting_columns(make_documents(spark, rows), "score")
    models = fit_matched_models(
        make_documents(spark, CLEAN[:30]), corpus_df, shard_bytes=50_000
    )
    counts = Counter(word for _, text, _ in CLEAN[:30] for word in words_of(text))
    word_hashes = split_words(
        pa.array([word for word in counts if counts[word] >= 5]), SPLIT_WHITESPACE
    ).hashes
    vocab_size = NgramEncoder(word_hashes, 2).size
    assert (
        models.vocabulary.size == vocab_size
        and max(fold_model.shards.count for fold_model in models.for_fold) > 1
    )
    fold_by_text = dict(corpus_df.select("text", text_fold()).collect())
    bigrams = {
        text: get_ngrams(get_tokens(text, word_hashes), 2) for text in fold_by_text
    }
    reference_models = {
        fold: [
            reference_witten_bell(
                [
                    bigram
                    for _, t, _ in source
                    if fold_by_text[t] != fold
                    for bigram in bigrams[t]
                ],
                vocab_size - 1,
            )
            for source in (CLEAN[:30], rows)
        ]
        for fold in (0, 1)
    }
    result_df = score_against_target(corpus_df, models)
    result_rows = result_df.collect()
    assert to_multiset(
        [(row.doc_id, row.text, row.lang) for row in result_rows]
    ) == to_multiset(rows)
    for row in result_rows:
        target_loss, background_loss = (
            mean_loss(probability, bigrams[row.text])
            for probability in reference_models[fold_by_text[row.text]]
        )
        actual = row.target_loss, row.background_loss, row.score
        assert actual == pytest.approx(
            (target_loss, background_loss, target_loss - background_loss), abs=1e-3
        )
    assert_extra_columns_preserved(result_df)


def test_scoring_background_corpus_reuses_tokens_from_fit(spark):
    rows = CLEAN[:20] + CLEAN[:2] + JUNK + EDGE_CASE_DOCUMENTS
    corpus_df = make_documents(spark, rows)
    models = fit_matched_models(
        make_documents(spark, CLEAN[10:30]).select("text"), corpus_df
    )
    with mock.patch(
        "weirhouse.llm.cross_entropy.tokenized", wraps=tokenized
    ) as tokenize_spy:
        scored_df = score_against_target(corpus_df, models)
        assert not tokenize_spy.called
        assert to_multiset(scored_df) == to_multiset(
            score_against_target(make_documents(spark, rows), models)
        )
        assert tokenize_spy.called
    assert to_multiset(scored_df, "doc_id", "text", "lang") == to_multiset(rows)


def test_large_vocabulary_distinguishes_rare_from_unknown_words(spark):
    common = make_unique_words(0, 70_000)
    rare = make_unique_words(70_000, 50)
    unknown = make_unique_words(80_000, 50)
    texts = [common] * 13 + [rare] * 12
    target_df = make_documents(
        spark, [(n, text + " " * n, "en") for n, text in enumerate(texts)]
    )
    eval_df = make_documents(spark, [(0, rare, "en"), (1, unknown, "en")])
    scored_df = score_against_target(eval_df, fit_matched_models(target_df, target_df))
    losses = dict(scored_df.select("text", "target_loss").collect())
    assert losses[rare] < 1 and losses[unknown] > 10


def test_low_quality_text_scores_worse_than_high_quality_text(spark, datasets):
    data_dir = str(datasets / "sf0.01")
    scored_df = cross_entropy_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    scores = dict(scored_df.groupBy("quality").agg(collect_list("score")).collect())
    assert np.quantile(scores[1], 0.98) < np.quantile(scores[0], 0.02)
