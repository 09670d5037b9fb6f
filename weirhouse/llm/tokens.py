"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

from __future__ import annotations

import os
import struct
from collections.abc import Collection, Sequence
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from weirhouse.llm.frames import Batches
from weirhouse.llm.words import iter_text_blocks

ID_BYTES = 4
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_CACHE_BYTES = 128 << 20
_BYTES_PER_CACHED_WORD = 110
_BLOCK_BYTES = 256 << 10
_WORDS_PER_CALL = 512

# In per-word mode the tokenizer never sees a whole block, and larger blocks need fewer lookups.
_WORD_BLOCK_BYTES = 4 << 20

_BINARY_TYPE = pa.large_binary()

# A tokenizer is whitespace-insensitive if this text gets the same IDs whole and word by word.
_PROBE_TEXT = b" It's  two\twords,\n\nor 12 more. "


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> Path:
    """Return the path of ``name`` under the ``TOKENIZER_DIR`` environment variable's directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: Path | str,
    piece_length: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and return rows of ``PIECES_SCHEMA``.

    Only documents longer than ``piece_length`` are split. ``start`` is the piece's token offset in
    the document, and ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text
    yields only ``eos_id``. Every row is encoded, even if its ``doc_id`` is null or duplicated, and
    other columns are ignored. ``tokenizer_path`` is a ``tokenizers`` library file; its contents
    are broadcast, so executors do not need access to it.
    """
    sc = documents.sparkSession.sparkContext
    shared = sc.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        partial(_tokenize_and_split, shared, piece_length, eos_id), PIECES_SCHEMA
    )


class CachingEncoder:
    """Tokenizer wrapper that caches IDs per word if the tokenizer is whitespace-insensitive."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._encode([_PROBE_TEXT]) == [
            b"".join(self._encode(_PROBE_TEXT.split()))
        ]
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        self.block_bytes = _WORD_BLOCK_BYTES if self._by_word else _BLOCK_BYTES

    def __call__(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token IDs of each UTF-8 text."""
        if not self._by_word:
            return self._encode(texts)
        if self._known_bytes > _CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._known_bytes = _estimate_cache_bytes(self._known, self._known.values())
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, _BINARY_TYPE).view(pa.large_string())
        )
        words = word_lists.flatten().view(_BINARY_TYPE).dictionary_encode()
        ids = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False)).take(
            words.indices
        )
        ids_by_text = pa.ListArray.from_arrays(word_lists.offsets, ids)
        return pc.binary_join(ids_by_text, pa.scalar(b"", _BINARY_TYPE)).to_pylist()

    def _ids_of(self, words: np.ndarray) -> pa.Array:
        """Return the packed token IDs of distinct ``words``, encoding and caching any misses."""
        ids = np.fromiter(map(self._known.get, words), object, len(words))
        cache_misses = np.flatnonzero(np.equal(ids, None))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            new_words = words[indices].tolist()
            new_ids = self._encode_words(new_words)
            ids[indices] = np.array(new_ids, object)
            self._known.update(zip(new_words, new_ids, strict=True))
            self._known_bytes += _estimate_cache_bytes(new_words, new_ids)
        return pa.array(ids, _BINARY_TYPE)

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Like ``_encode``, but encode all the words as a single pretokenized sequence."""
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        packed = np.array(encoding.ids, "<u4").tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)) * ID_BYTES
        )
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]

    def _encode(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]


def _estimate_cache_bytes(words: Collection[bytes], ids: Collection[bytes]) -> int:
    return (
        sum(map(len, words)) + sum(map(len, ids)) + _BYTES_PER_CACHED_WORD * len(words)
    )


def _tokenize_and_split(
    shared: Broadcast, piece_length: int, eos_id: int, batches: Batches
) -> Batches:
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
    state = shared.value
    if "encoder" not in state:
        state["encoder"] = CachingEncoder(state["definition"])
    eos_bytes = struct.pack("<I", eos_id)
    for block in iter_text_blocks(batches, state["encoder"].block_bytes):
        texts = block["text"].fill_null("").cast(pa.large_binary()).to_pylist()
        pieces = []
        for doc_id, ids in zip(
            block["doc_id"].to_pylist(), state["encoder"](texts), strict=True
        ):
            ids += eos_bytes
            for piece_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, piece_length)
            ):
                piece_bytes = ids[start * ID_BYTES : (start + piece_length) * ID_BYTES]
                pieces.append(
                    (
                        doc_id,
                        piece_index,
                        start,
                        len(piece_bytes) // ID_BYTES,
                        piece_bytes,
                    )
                )
        types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()
        columns = list(map(pa.array, zip(*pieces, strict=True), types))
        yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
