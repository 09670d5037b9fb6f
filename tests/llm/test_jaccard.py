"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    make_documents,
    ascii_lowercase,
    make_unique_words,
    make_prose,
    words_of,
)
from tests.making import to_multiset
from weirhouse.llm.divide_skip import InvertedIndex
from weirhouse.llm.jaccard import (
    TaskSizes,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from weirhouse.llm.shingles import SimilarityConfig

SETS = st.sets(st.integers(0, 14), min_size=1)
TINY_TASKS = TaskSizes(shard_bytes=30_000, sets_per_tile=4)


def make_near_duplicates():
    """Build many variants of one text, a transitive chain, and a pair with similarity exactly 0.9."""
    rng = random.Random(1)
    texts = [
        make_unique_words(0, 12),
        make_unique_words(0, 11),
        "A b",
        "a  B",
        "a b c",
        "b a",
    ]
    texts += [make_unique_words(100 + offset, 40) for offset in range(0, 30, 2)]
    for _ in range(60):
        words = make_prose(7, 110).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice("xyz")
        texts.append(" ".join(words[rng.randrange(6) :]))
    texts += [" ".join(rng.choices("pq", k=rng.randrange(1, 14))) for _ in range(40)]
    rng.shuffle(texts)
    return [
        (doc_id, text, "en") for doc_id, text in enumerate(texts)
    ] + EDGE_CASE_DOCUMENTS


def get_shingles(text, width):
    words = words_of(ascii_lowercase(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets, threshold):
    pairs = ((a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] & sets[b])
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(SETS, st.integers(1, 12)), min_size=1), SETS)
def test_search_finds_all_sets_meeting_min_overlap(entries, query):
    index = InvertedIndex([np.array(sorted(elements)) for elements, _ in entries])
    matches = index.search(
        np.array(sorted(query)), np.array([min_overlap for _, min_overlap in entries])
    )
    overlaps = [
        (set_id, len(elements & query)) for set_id, (elements, _) in enumerate(entries)
    ]
    assert list(matches) == [
        (set_id, n) for set_id, n in overlaps if n >= entries[set_id][1]
    ]


@pytest.mark.parametrize(
    "width, threshold, sizes", [(3, 0.9, TINY_TASKS), (5, 0.8, TaskSizes())]
)
def test_groups_match_connected_components(spark, width, threshold, sizes):
    rows = make_near_duplicates()
    shingle_sets = [get_shingles(text, width) for _, text, _ in rows]
    groups = list(range(len(rows)))
    for a, b in brute_force_similar_pairs(shingle_sets, threshold):
        groups = [groups[a] if group == groups[b] else group for group in groups]
    expected = []
    for row, shingles, group in zip(rows, shingle_sets, groups):
        member_ids = {
            other_row[0]
            for other_row, other_group in zip(rows, groups)
            if other_group == group
        } - {None}
        expected.append((row[0], len(shingles), min(member_ids, default=None)))
    corpus_df = add_conflicting_columns(make_documents(spark, rows), "component_id")
    result_df = near_duplicate_groups(
        corpus_df, SimilarityConfig(width, threshold), sizes
    )
    assert to_multiset(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == to_multiset(expected)


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = [
        (doc_id, text, lang)
        for doc_id, (_, text, lang) in enumerate(make_near_duplicates())
    ]
    pairs_df, members_df = similar_pairs(
        make_documents(spark, rows), SimilarityConfig(3, 0.85), TINY_TASKS
    )
    set_id_by_doc = {doc_id: bytes(set_id) for doc_id, set_id in members_df.collect()}
    similarities = brute_force_similar_pairs(
        [get_shingles(text, 3) for _, text, _ in rows], 0.85
    )
    expected = {
        (*sorted(map(set_id_by_doc.get, pair)), float(similarity))
        for pair, similarity in similarities.items()
        if similarity < 1
    }
    assert to_multiset(
        [(bytes(a), bytes(b), similarity) for a, b, similarity in pairs_df.collect()]
    ) == to_multiset(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (3, make_prose(1, 200) + " more", "en"),
        (4, make_prose(1, 200), "en"),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(make_documents(spark, rows))
    )
    expected_dropped = {(None, make_prose(905, 120), "en"), rows[-1]}
    assert to_multiset(deduplicated_df, "doc_id", "text", "lang") == to_multiset(
        list(set(rows) - expected_dropped)
    )
    assert_extra_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("width, threshold", [(0, 0.5), (3, 0), (3, 1.1)])
def test_rejects_invalid_similarity_config(width, threshold):
    with pytest.raises(ValueError):
        SimilarityConfig(width, threshold)
