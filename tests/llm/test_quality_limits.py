"""Copies do not move a language's perplexity limit. All prose and junk is made up for the tests."""

from tests.llm.corpus import SCHEMAS, make_documents, make_prose
from tests.making import make_df
from weirhouse.llm.kneser_ney import fit_kneser_ney
from weirhouse.llm.quality_classifier import classify_quality

JUNK = make_prose(100, 90).upper().replace(" ", "!! ")


def test_rejects_junk_when_its_duplicates_dominate_a_language(spark):
    clean_texts = [make_prose(n, 150) for n in range(40)]
    junk_by_lang = {
        "exact copies": [JUNK] * 200,
        "near copies": [f"{JUNK} {n}" for n in range(200)],
        "no labels": [JUNK] * 200,
    }
    texts = [
        (text, lang)
        for lang, junk_texts in junk_by_lang.items()
        for text in clean_texts + junk_texts
    ]
    rows = [(n, text, lang) for n, (text, lang) in enumerate(texts)]
    positive_labels = [
        (n, 1, 0)
        for n, text, lang in rows
        if text in clean_texts and lang != "no labels"
    ]
    model = fit_kneser_ney(make_documents(spark, rows[:20]), least_word_count=2)
    classified_df = classify_quality(
        make_documents(spark, rows),
        make_df(spark, SCHEMAS["labels"], positive_labels),
        model,
    )
    accepted = {(row.text, row.lang) for row in classified_df.where("kept").collect()}
    assert {lang for text, lang in accepted if text not in clean_texts} == set()
    assert accepted >= {rows[n][1:] for n, _, _ in positive_labels} | {
        (text, "no labels") for text in clean_texts[:20]
    }
