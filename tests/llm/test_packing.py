"""Tests that chunking and sequence packing preserve the tokenizer's output exactly."""

import math
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    make_documents,
    make_unique_words,
    make_prose,
)
from tests.making import to_multiset, make_df
from weirhouse.llm.packing import OpenBins, pack, build_sequences
from weirhouse.llm.queries import packed_documents
from weirhouse.llm.tokens import CachingEncoder, tokenize_documents, get_tokenizer_path

FRAGMENTS = [
    *"aZ1. \n\t\x0b\xa0\u0301\u2028Σİ😀\x00",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def ids_of(token_bytes):
    return np.frombuffer(token_bytes, "<u4").tolist()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_ways(request):
    tokenizer_json = get_tokenizer_path(request.param).read_text(encoding="utf-8")
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_caching_encoder_matches_reference_tokenizer(both_ways, texts):
    encoder, tokenizer = both_ways
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert list(map(ids_of, encoder([text.encode() for text in texts]))) == expected


def test_frequent_word_is_encoded_once_when_rare_words_fill_cache(monkeypatch):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    tokenizer_spy = Mock(wraps=tokenizer)
    monkeypatch.setattr(
        "weirhouse.llm.tokens.Tokenizer", Mock(from_str=lambda _: tokenizer_spy)
    )
    monkeypatch.setattr("weirhouse.llm.tokens._CACHE_BYTES", 150_000)
    encoder = CachingEncoder("")
    for start in range(0, 7000, 700):
        text = f" common {make_unique_words(start, 700)} common\n"
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert list(map(ids_of, encoder([b"", text.encode()]))) == [[], expected]
    assert (
        sum(
            call.args[0].count("common")
            for call in tokenizer_spy.mock_calls
            if call.args
        )
        == 1
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(both_ways):
    encoder, tokenizer = both_ways
    # Synthetic text containing invalid UTF-8.
    text = b"caf\xc3 \xff\xfe one\x85two \xa0"
    expected = tokenizer.encode(
        text.decode(errors="replace"), add_special_tokens=False
    ).ids
    assert ids_of(encoder([text])[0]) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bin_selection_and_eviction_match_brute_force_best_fit(lengths, max_open_bins):
    bins, free_space, used_space = OpenBins(12, max_open_bins), [], defaultdict(int)
    for length in lengths:
        best_fit = min((space for space in free_space if space >= length), default=12)
        bin_id, offset = bins.place(length)
        assert offset == used_space[bin_id] == 12 - best_fit
        used_space[bin_id] += length
        if best_fit < 12:
            free_space.remove(best_fit)
        free_space = sorted(
            space for space in [*free_space, best_fit - length] if space
        )[-max_open_bins:]
        assert bins.open_count == len(free_space)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_documents_round_trip_through_packed_sequences(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *((n, make_prose(n, n), "en") for n in range(60))]
    chunks_df = tokenize_documents(
        add_conflicting_columns(make_documents(spark, rows), "ids"),
        get_tokenizer_path(),
        64,
    )
    packed_df = pack(
        add_conflicting_columns(chunks_df, "offset"), 64, open_bins=4, lane_size=200
    )
    sequences = {
        row.sequence_id: ids_of(row.ids) for row in build_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    ]
    tokenizer, expected = Tokenizer.from_file(str(get_tokenizer_path())), []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    assert to_multiset(actual) == to_multiset(expected)
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(
        len(chunk) - 3 for chunk in expected
    )
    assert_extra_columns_preserved(packed_df)


def test_sequence_count_is_near_optimal(spark, datasets):
    packed_chunks = packed_documents(spark, str(datasets / "sf0.01")).collect()
    min_sequences = math.ceil(sum(chunk.length for chunk in packed_chunks) / 2048)
    assert len({chunk.sequence_id for chunk in packed_chunks}) <= 1.005 * min_sequences


def test_pack_rejects_invalid_chunk_lengths(spark):
    rows = [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)]
    chunks_df = make_df(spark, "doc_id long, piece int, length long", rows)
    with pytest.raises(ValueError, match="3 pieces"):
        pack(chunks_df, 8)
