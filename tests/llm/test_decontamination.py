"""Test the FM-index and benchmark span search against a brute-force scan."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SCHEMAS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    make_documents,
    ascii_lowercase,
)
from tests.making import to_multiset, make_df, get_physical_plan
from weirhouse.llm.decontamination import find_benchmark_spans
from weirhouse.llm.fm_index import PADDING, FMIndex, suffix_array

SYMBOLS = st.lists(st.integers(1, 3), max_size=200)


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text))


@settings(deadline=None, database=None)
@given(SYMBOLS, st.integers(1, 4), st.sampled_from([2, 31]))
def test_suffix_array_matches_naive_sort(symbols, repeats, bits):
    symbols = [*symbols * repeats, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols), bits).tolist() == expected


@settings(deadline=None, database=None)
@given(
    SYMBOLS,
    st.lists(st.lists(st.integers(0, 5), min_size=1, max_size=3)),
    st.integers(1, 9),
)
def test_fm_index_finds_all_occurrences(symbols, phrases, sample_rate):
    padded = np.array(
        [[PADDING] * (3 - len(phrase)) + phrase for phrase in phrases], int
    ).reshape(-1, 3)
    matches = FMIndex(np.array(symbols), sample_rate).find(padded)
    assert sorted(zip(*matches)) == [
        (phrase_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("part_bytes", [40, 10_000], ids=["several parts", "one part"])
def test_spans_and_item_ids_match_brute_force_scan(spark, part_bytes):
    rng = random.Random(5)
    fragments = ["a ", "B,", "b-", "é\n", "É_", "7. "]
    rows = [
        (n, "".join(rng.choices(fragments, k=n)), "") for n in range(60)
    ] + EDGE_CASE_DOCUMENTS
    items = [(n, "".join(rng.choices(fragments, k=n % 5 + 2))) for n in range(6, 14)]
    items += [items[0], (1, None), (2, "..."), (None, "ONE"), (3, items[1][1])]
    benchmark_df = add_conflicting_columns(make_df(spark, SCHEMAS["benchmark"], items))
    corpus_df = add_conflicting_columns(make_documents(spark, rows), "item_ids")
    result_df = find_benchmark_spans(corpus_df, benchmark_df, 4, 200, part_bytes)
    assert "Exchange" not in get_physical_plan(result_df)

    result_rows = result_df.collect()
    assert to_multiset(
        [(row.doc_id, row.text, row.lang) for row in result_rows]
    ) == to_multiset(rows)
    for row in result_rows:
        words, matched_positions, matched_item_ids = split_words(row.text), set(), set()
        for item_id, text in items:
            item_words = split_words(text)
            for window in (
                item_words[start : start + 4]
                for start in range(max(len(item_words) - 3, bool(item_words)))
            ):
                for start in (
                    n for n in range(len(words)) if words[n : n + len(window)] == window
                ):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        assert row.n_words == len(words)
        assert [
            s.first_word + n for s in row.spans for n in range(s.n_words)
        ] == sorted(matched_positions)
        assert row.item_ids == sorted(map(str, matched_item_ids - {None}))
    assert_extra_columns_preserved(result_df)


def test_empty_benchmark_produces_no_spans(spark):
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], [])
    result_df = find_benchmark_spans(
        make_documents(spark, [(1, "a b"), (2, None)]), benchmark_df
    )
    result_rows = result_df.select("n_words", "spans", "item_ids").collect()
    assert sorted(result_rows) == [(0, [], []), (2, [], [])]
