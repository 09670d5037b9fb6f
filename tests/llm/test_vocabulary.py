"""Tests that tokenizing against a vocabulary table needs only a few Spark rows per block."""

import pyarrow as pa

from tests.llm.corpus import make_unique_words
from tests.making import make_df, get_physical_plan
from weirhouse.llm.ngrams import FIRST_WORD_ID, NgramEncoder
from weirhouse.llm.parcels import ShardPartitioner, unpack_entries
from weirhouse.llm.vocabulary import Vocabulary, tokenized
from weirhouse.llm.words import SPLIT_WHITESPACE, split_words
from weirhouse.session import written


def test_vocabulary_lookup_avoids_explode_and_join(spark, monkeypatch):
    plans = []

    def write_spy(df, directory):
        plans.append(get_physical_plan(df))
        return written(df, directory)

    monkeypatch.setattr("weirhouse.llm.frames.written", write_spy)
    encoder = NgramEncoder(
        split_words(pa.array([make_unique_words(0, 500)]), SPLIT_WHITESPACE).hashes, 2
    )
    vocab_rows = [
        (word, token)
        for token, word in enumerate(encoder.words.tolist(), FIRST_WORD_ID)
    ]
    vocabulary = Vocabulary(
        make_df(spark, "word long, token long", vocab_rows), encoder.size
    )
    text = make_unique_words(250, 500) + " w1" * 5
    texts_df = make_df(spark, "key long, text string", [(7, text)])
    with tokenized(texts_df, vocabulary, ShardPartitioner(3)) as blocks:
        _, tokens = unpack_entries(blocks.toArrow().to_batches(), 2)
    _, ngrams = encoder.read(pa.record_batch({"text": [text], "fold": [0]}))
    assert tokens.tolist() == (ngrams & encoder.mask(1)).tolist()
    assert plans and not any("Generate" in plan or "Join" in plan for plan in plans)
