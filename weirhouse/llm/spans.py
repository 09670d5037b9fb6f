"""Merge word spans and remove them from texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    length,
    lit,
    size,
    substring,
    when,
    zip_with,
)

from weirhouse.llm.frames import let
from weirhouse.llm.words import WordBatch

# Offsets are zero-based within each text. Byte offsets are UTF-8, and ``end_byte`` is exclusive.
SPANS_SCHEMA = (
    "array<struct<first_word: long, n_words: long, start_byte: long, end_byte: long>>"
)


def merge_word_spans(
    words: WordBatch, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    """Merge overlapping or adjacent word ranges into maximal spans per text (``SPANS_SCHEMA``)."""
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    text_indices = text_indices[is_span_start]
    fields = {
        "first_word": starts - words.bounds[text_indices],
        "n_words": ends - starts,
        "start_byte": words.starts[starts] - words.text_starts[text_indices],
        "end_byte": words.ends[ends - 1] - words.text_starts[text_indices],
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(words.bounds))), spans
    )


def count_span_words(spans: Column | str = "spans") -> Column:
    """Return the total number of words in ``spans``."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span["n_words"]
    )


def strip_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``, preserving the surrounding separators."""

    def extract_gaps(text_bytes: Column) -> Column:
        starts = concat(array(lit(0)), spans["end_byte"].cast("array<int>"))
        ends = concat(spans["start_byte"].cast("array<int>"), array(length(text_bytes)))
        return zip_with(
            starts,
            ends,
            lambda a, b: substring(text_bytes, a + 1, b - a).cast("string"),
        )

    stripped_text = array_join(let(text.cast("binary"), extract_gaps), "")
    return when(size(spans) > 0, stripped_text).otherwise(text)


def remove_document_spans(documents: DataFrame) -> DataFrame:
    """Remove each document's ``spans`` from its ``text``, dropping documents they fully cover."""
    is_fully_covered = (size("spans") > 0) & (count_span_words() == col("n_words"))
    return documents.where(~is_fully_covered).withColumn(
        "text", strip_spans(col("text"), col("spans"))
    )
