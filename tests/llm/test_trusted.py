"""Tests for trusted training text selection, with sampling checked against a full sort."""

import random

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import make_documents
from tests.making import to_multiset, make_df, get_shuffle_write_bytes
from weirhouse.llm.sieve import bloom_semi_join
from weirhouse.llm.trusted import sample_trusted_texts, get_trusted_texts
from weirhouse.session import written


@pytest.mark.usefixtures("as_on_a_cluster")
def test_samples_lowest_hashes_per_language_regardless_of_size(spark):
    languages = ["en"] * 3000 + [None] * 400 + ["de"] * 8
    corpus_df = make_documents(
        spark, [(n, str(n), lang) for n, lang in enumerate(languages)]
    )
    sorted_rows = sorted(corpus_df.select(xxhash64("doc_id"), "lang", "text").collect())
    eligible = [(lang, text) for id_hash, lang, text in sorted_rows if id_hash % 2 == 0]
    expected_samples = (
        [row for row in eligible if row[0] == lang][:10] for lang in set(languages)
    )
    sample_df = sample_trusted_texts(
        corpus_df, corpus_df.select("doc_id"), per_language=10
    )
    assert to_multiset(sample_df) == to_multiset(
        [row for rows in expected_samples for row in rows]
    )


def count_text_shuffles(node):
    children = node.children()
    child_shuffles = sum(
        count_text_shuffles(children.apply(n)) for n in range(children.size())
    )
    if node.nodeName() != "Exchange":
        return child_shuffles
    string_columns = {
        f.name() for f in node.schema().fields() if f.dataType().typeName() == "string"
    }
    return child_shuffles + bool(string_columns - {"_digest"})


@pytest.mark.usefixtures("as_on_a_cluster")
def test_trusted_texts_are_exact_and_shuffled_once(spark, settings, monkeypatch):
    settings("spark.sql.adaptive.enabled", "false")
    shuffle_counts = []

    def write_spy(df, directory):
        shuffle_counts.append(
            count_text_shuffles(df._jdf.queryExecution().executedPlan())
        )
        return written(df, directory)

    monkeypatch.setattr("weirhouse.llm.frames.written", write_spy)
    rows = [(n, str(n % 1500), "en") for n in range(3000)]
    rows += [
        (0, "0", None),
        (0, "0", ""),
        (0, "0", "en"),
        (0, None, "en"),
        (None, "none", "en"),
    ]
    ids = {*range(0, 3000, 100), *range(1501, 3000, 100)}
    trusted_ids_df = make_df(spark, "doc_id long", [(n,) for n in ids])
    texts_df = get_trusted_texts(make_documents(spark, rows), trusted_ids_df)
    expected = {(lang, text) for n, text, lang in rows if n in ids and text is not None}
    assert to_multiset(texts_df) == to_multiset(list(expected))
    assert sum(shuffle_counts) == 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_unique_trusted_texts_are_not_shuffled(spark):
    # The synthetic texts are random hex digits, so shuffle compression cannot shrink them much.
    rows = [(n, random.Random(n).randbytes(2000).hex(), "en") for n in range(2000)]
    rows += [
        (2000, rows[0][1], "en"),
        (2001, rows[2][1], "en"),
        (2002, rows[1][1], None),
        rows[4],
    ]
    rows += [(6, "", "en"), (8, None, "en"), (None, "no id", "en")]
    ids = range(0, 2004, 2)
    corpus_df = make_documents(spark, rows)
    trusted_ids_df = make_df(spark, "doc_id long", [(n,) for n in ids])
    bytes_before = get_shuffle_write_bytes(spark)
    texts_df = get_trusted_texts(corpus_df, trusted_ids_df)
    expected = {(lang, text) for n, text, lang in rows if n in ids and text is not None}
    assert (
        get_shuffle_write_bytes(spark) - bytes_before
        < sum(len(text) for _, text in expected) / 5
    )
    assert to_multiset(texts_df) == to_multiset(list(expected))
    assert not get_trusted_texts(corpus_df, trusted_ids_df.limit(0)).collect()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_bloom_semi_join_limits_shuffle_and_preserves_duplicates(spark):
    # The synthetic texts are random hex digits, so shuffle compression cannot shrink them much.
    rows = [(n, random.Random(n).randbytes(2000).hex(), "en") for n in range(2000)]
    rows += [rows[0], rows[1], (2, None, None), (4, "", "en"), (None, "no id", "en")]
    ids = range(0, 2000, 2)
    keys_df = make_df(spark, "doc_id long", [(n,) for n in (*ids, 0, None)])
    bytes_before = get_shuffle_write_bytes(spark)
    assert to_multiset(
        bloom_semi_join(make_documents(spark, rows), keys_df)
    ) == to_multiset([row for row in rows if row[0] in ids])
    assert get_shuffle_write_bytes(spark) - bytes_before < len(ids) * 4000 / 5
