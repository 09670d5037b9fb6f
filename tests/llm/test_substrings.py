"""Compare substring deduplication with a brute-force index of all word windows."""

import math
import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    make_documents,
    words_of,
)
from tests.making import to_multiset
from weirhouse.llm.spans import remove_document_spans
from weirhouse.llm.substrings import find_repeated_spans


def get_word_windows(text, width):
    words = words_of(text)
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def rank(doc_id):
    return math.inf if doc_id is None else doc_id


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("width", [1, 4])
def test_spans_cover_exactly_the_windows_seen_in_earlier_documents(spark, width):
    rng = random.Random(width)
    fragments = ["a ", "b\n", "é  ", "A\t", "c "]
    texts = ["".join(rng.choices(fragments, k=i % 30)) for i in range(90)]
    rows = [(rng.randrange(80), text, "") for text in texts] + EDGE_CASE_DOCUMENTS
    min_rank_by_window = {}
    for doc_id, text, _ in sorted(rows, key=lambda row: -rank(row[0])):
        min_rank_by_window |= dict.fromkeys(get_word_windows(text, width), rank(doc_id))

    result_df = find_repeated_spans(
        add_conflicting_columns(make_documents(spark, rows), "spans"), width, 10_000
    )
    result_rows = result_df.collect()
    assert to_multiset(
        [(row.doc_id, row.text, row.lang) for row in result_rows]
    ) == to_multiset(rows)
    for row in result_rows:
        windows, words = enumerate(get_word_windows(row.text, width)), words_of(
            row.text
        )
        duplicate_starts = [
            start
            for start, window in windows
            if min_rank_by_window[window] < rank(row.doc_id)
        ]
        duplicate_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        assert row.n_words == len(words)
        assert [
            s.first_word + n for s in row.spans for n in range(s.n_words)
        ] == sorted(duplicate_positions)
        for span in row.spans:
            assert span.first_word - 1 not in duplicate_positions
            span_text = row.text.encode()[span.start_byte : span.end_byte].decode()
            assert words_of(span_text) == words[span.first_word :][: span.n_words]
    assert_extra_columns_preserved(result_df)


def test_span_removal_preserves_layout_and_drops_only_emptied_documents(spark):
    rows = [
        (1, "é b c é b c"),
        (2, "x\né b\tc\n\ny é b c"),
        (3, " é b c "),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = remove_document_spans(
        find_repeated_spans(make_documents(spark, rows), window=3)
    )
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [rows[0], (2, "x\n\n\ny "), *rows[3:]]
    )
