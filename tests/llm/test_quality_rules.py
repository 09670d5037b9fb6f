"""Tests for histogram distances (against a reference implementation) and minimum-length checks."""

import math
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    make_documents,
    load_labelled_documents,
    make_unique_words,
    make_prose,
    words_of,
)
from tests.making import to_multiset, get_physical_plan, get_shuffle_write_bytes
from weirhouse.llm.quality_rules import apply_quality_rules, build_language_references
from weirhouse.llm.trusted import get_trusted_ids, sample_trusted_texts

TRUSTED = [
    (doc_id, make_prose(doc_id, 400, lang or "de") + " Ä 1, #", lang)
    for doc_id, lang in enumerate(["en", None] * 3)
]
PUNCTUATION = r""".,:;!?'"()\p{Pd}\p{Pi}\p{Pf}"""
CHAR_CLASSES = (
    r"\x20\x09-\x0D",
    r"\p{Ll}\p{Lo}\p{M}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    PUNCTUATION,
)


def count_char_classes(text):
    counts = [
        len(regex.findall(f"[{char_class}]", text)) for char_class in CHAR_CLASSES
    ]
    return [*counts, len(text) - sum(counts)]


def word_counts(text, common_words):
    words = words_of(text)
    counts = list(map(words.count, common_words))
    return [*counts, len(words) - sum(counts)]


def jensen_shannon_distance(counts, reference_counts):
    def entropy(probabilities):
        return -sum(prob * math.log2(prob) for prob in probabilities if prob)

    p, q = (
        [n / sum(histogram) for n in histogram]
        for histogram in (counts, reference_counts)
    )
    return math.sqrt(
        entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2
    )


@pytest.fixture(scope="module")
def references(spark):
    low_resource_rows = [(9, "two words", "de"), (10, None, "de")]
    return build_language_references(make_documents(spark, TRUSTED + low_resource_rows))


def test_distances_use_reference_for_document_language(spark, references):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "É — «ǅ» ٣ 😀 " * 30, "en"),
        (2, make_prose(2, 200, "de"), "en"),
    ]
    result_df = apply_quality_rules(
        add_conflicting_columns(make_documents(spark, rows), "kept", "n_words"),
        references,
    )
    result_rows = result_df.collect()
    assert to_multiset(
        [(row.doc_id, row.text, row.lang) for row in result_rows]
    ) == to_multiset(rows)
    for row in result_rows:
        text = row.text or ""
        ref_texts = [ref_text for _, ref_text, lang in TRUSTED if lang == row.lang]
        counts = Counter(words_of(" ".join(ref_texts)))
        common_words = sorted(counts, key=lambda word: (-counts[word], word))[:16]
        char_distance = word_distance = None
        if ref_texts and len(text) >= 200:
            char_distance = jensen_shannon_distance(
                count_char_classes(text), count_char_classes("".join(ref_texts))
            )
        if ref_texts and len(words_of(text)) >= 50:
            word_distance = jensen_shannon_distance(
                word_counts(text, common_words),
                word_counts(" ".join(ref_texts), common_words),
            )
        assert (row.character_distance, row.word_distance) == pytest.approx(
            (char_distance, word_distance)
        )
    assert_extra_columns_preserved(result_df)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_common_words_are_exact_for_near_uniform_frequencies(spark):
    uniform_text = (
        make_unique_words(0, 30_000)
        + " "
        + make_unique_words(20_000, 10)
        + (" " + "y" * 41) * 9
    )
    rows = [
        (1, uniform_text, "flat"),
        (1, uniform_text, None),
        (2, "b a b", "few"),
        *EDGE_CASE_DOCUMENTS,
    ]
    reference_rows = build_language_references(
        make_documents(spark, rows), min_reference_words=1
    ).collect()
    assert {row.lang for row in reference_rows} == {lang for _, _, lang in rows}
    for row in reference_rows:
        counts = Counter(
            w for _, text, lang in rows if lang == row.lang for w in words_of(text)
        )
        common_words = sorted(
            (w for w in counts if len(w) <= 40), key=lambda w: (-counts[w], w)
        )[:16]
        assert row.common_words == common_words
        assert row.word_counts[:-1] == [counts[word] for word in common_words]


def test_finding_common_words_does_not_shuffle_rare_words(spark):
    rows = [
        (
            n,
            make_unique_words(1000 * n, 1000) + f" {make_unique_words(0, 16)}" * 9,
            "en",
        )
        for n in range(1, 900)
    ]
    trusted_df = make_documents(spark, rows).coalesce(2)
    bytes_before = get_shuffle_write_bytes(spark)
    references_df = build_language_references(trusted_df)
    assert (
        get_shuffle_write_bytes(spark) - bytes_before
        < sum(len(text) for _, text, _ in rows) / 10
    )
    assert references_df.first().common_words == sorted(
        words_of(make_unique_words(0, 16))
    )


def test_each_rule_rejects_independently(spark, references):
    cases = {
        make_prose(20, 50): (False, True),
        make_prose(20, 49): (True, False),
        make_prose(21, 60) + " " + make_prose(21, 60): (True, False),
        make_prose(22, 300).upper(): (False, False),
        make_prose(23, 300, "de"): (False, False),
        make_prose(24, 300) + " " + "#" * 2000: (False, False),
    }
    rows = [(0, text, "en") for text in cases] + [
        (0, make_unique_words(0, 90), "no reference")
    ]
    result_rows = apply_quality_rules(make_documents(spark, rows), references).collect()
    actual = {row.text: (row.base_failed, row.kept) for row in result_rows}
    assert actual == cases | {make_unique_words(0, 90): (False, True)}


def test_thresholds_are_calibrated_per_language_on_trusted_texts(spark):
    # Synthetic junk: prose with a pipe character after every second word.
    def make_junk_text(seed):
        return regex.sub(r"(\S+ \S+) ", r"\1 | ", make_prose(seed, 400))

    trusted_rows = [(n, make_prose(n, 400), "plain") for n in range(120)]
    trusted_rows += [
        (n, make_prose(n, 400) if n % 10 else make_junk_text(n), "mixed")
        for n in range(120)
    ]
    rows = [
        (1, make_prose(200, 400), "plain"),
        (2, make_junk_text(201), "plain"),
        (3, make_junk_text(201), "mixed"),
    ]
    references_df = build_language_references(make_documents(spark, trusted_rows))
    result_df = apply_quality_rules(make_documents(spark, rows), references_df)
    assert to_multiset(result_df, "doc_id", "kept") == to_multiset(
        [(1, True), (2, False), (3, True)]
    )


def test_classifies_held_out_documents_without_python_udfs_or_shuffle(spark, datasets):
    corpus_df, labels_df = load_labelled_documents(spark, datasets)
    is_held_out = col("doc_id") % 3 == 0
    references_df = build_language_references(
        sample_trusted_texts(corpus_df, get_trusted_ids(labels_df.where(~is_held_out)))
    )
    result_df = apply_quality_rules(corpus_df, references_df)
    assert not regex.search("Python|Arrow|Exchange hash", get_physical_plan(result_df))
    result_df = result_df.where("n_words >= 50").join(
        labels_df.where(is_held_out), "doc_id"
    )
    pass_rates = dict(
        result_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.15
