"""Tests that each pipeline stage removes only the content it targets."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    add_conflicting_columns,
    make_prose,
    words_of,
    write_tables,
)
from tests.making import inject_task_failures
from weirhouse.llm.tokens import get_tokenizer_path
from weirhouse.session import written
from weirhouse.sources.datasets import read_table

PASSAGE = make_prose(500, 70)
ITEM = make_prose(501, 25)

TEXTS = {
    **{doc_id: make_prose(doc_id, 200) for doc_id in range(40)},
    40: make_prose(40, 100).upper().replace(" ", "### "),
    41: None,
    42: "",
    43: make_prose(3, 200),
    44: make_prose(4, 195),
    45: f"{make_prose(45, 100)} thth {PASSAGE} erer",
    46: f"{make_prose(46, 100)} onon\n{PASSAGE} anan",
    47: f"{make_prose(47, 100)} {ITEM} {make_prose(48, 50)}",
    48: make_prose(49, 3000),
    None: make_prose(50, 100),
}


def test_each_stage_produces_expected_output_despite_task_failures(spark, tmp_path):
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in TEXTS.items()
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(30)]
    tables = {"documents": rows + rows[:2], "labels": labels, "benchmark": [(1, ITEM)]}
    data_dir = write_tables(tmp_path, tables)
    docs_df = add_conflicting_columns(
        read_table(spark, data_dir, "documents"), "kept", "spans", "n_words"
    )
    expected = {doc_id: words_of(text) for doc_id, text in TEXTS.items()}
    changes_per_stage = [
        dict.fromkeys([40, 41, 42]),
        dict.fromkeys([43, 44]),
        {46: words_of(TEXTS[46].replace(PASSAGE, ""))},
        {47: words_of(TEXTS[47].replace(ITEM, ""))},
    ]
    for (name, stage), changes in zip(
        corpus_pipeline.STAGES[:-1], changes_per_stage, strict=True
    ):
        input_df = (
            inject_task_failures(docs_df.coalesce(1))
            if name == "substring_dedup"
            else docs_df
        )
        docs_df = written(stage(spark, input_df, data_dir))
        expected = {
            doc_id: words for doc_id, words in (expected | changes).items() if words
        }
        output_rows = docs_df.collect()
        assert {row.doc_id: words_of(row.text) for row in output_rows} == expected
        assert all(row.n_chars == len(row.text) for row in output_rows)
        assert docs_df.dtypes == input_df.dtypes
    assert len(output_rows) == len(expected)
    assert_extra_columns_preserved(docs_df)

    chunks = (
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
        .orderBy("piece")
        .collect()
    )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    for row in output_rows:
        ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == row.doc_id), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(row.text, add_special_tokens=False).ids,
            0,
        ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write_tables(tmp_path, {})).collect()
