"""Quality filtering by comparing character and common-word distributions to a language reference.

Every rule is a row-level Spark expression, so applying the rules to a corpus needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    log2,
    percentile,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from weirhouse.llm.frames import let, staged
from weirhouse.llm.words import WHITE_SPACE_CLASS
from weirhouse.operators.joins import lookup_join
from weirhouse.operators.ranking import top_per_group

_WORD_PATTERN = f"[^{WHITE_SPACE_CLASS}]+"
_SYMBOLS = "#*$%&|<>"

# Character classes: lowercase or uncased letters, then uppercase, digits and sentence punctuation.
# Whitespace and all remaining characters form two more classes.
_LOWERCASE_LETTERS = r"a-z\p{Ll}\p{Lo}\p{M}"
_RARE_CHAR_CLASSES = r"\p{Lu}\p{Lt}", r"\p{N}", r""".,:;!?'"()\p{Pd}\p{Pi}\p{Pf}"""
_CLASS_COUNT = len(_RARE_CHAR_CLASSES) + 3

# Distances are rounded up into bins, so that quantiles use little memory at any row count.
_DISTANCE_STEPS = 1024

_MAX_COMMON_WORD_LENGTH = 40
_TRIGRAM_FIELDS = "one", "two", "three"

# Per common word requested: the number of hash buckets, and of candidate buckets counted first.
# Both only affect performance, not results.
_BUCKETS_PER_WORD = 256
_CANDIDATE_BUCKETS_PER_WORD = 4


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    The base rules require ``min_words``, with at most ``max_repeat_percent`` of them in repeated
    trigrams. The character and word histograms are only checked for texts with at least
    ``min_characters`` and ``min_counted_words`` respectively. A histogram may diverge from the
    reference by its language's threshold, plus ``chance_margin`` times the divergence expected from
    sampling noise at that text length.

    Each threshold is ``tolerance`` times the ``trusted_quantile`` of the trusted texts'
    noise-adjusted distances. If fewer than ``min_trusted_texts`` are long enough to be checked, it
    falls back to ``max_character_distance`` or ``max_word_distance``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_characters: int = 200
    min_counted_words: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.25
    chance_margin: float = 2.0
    trusted_quantile: float = 0.99
    tolerance: float = 2.0
    min_trusted_texts: int = 100


def build_language_references(
    trusted_texts: DataFrame,
    num_common_words: int = 16,
    min_reference_words: int = 500,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute the ``common_words``, their counts and the character class counts per ``lang``.

    Languages with fewer than ``min_reference_words`` are omitted. ``character_limit`` and
    ``word_limit`` are derived from all of the language's trusted texts according to ``rules``, and
    are null if there are too few.
    """
    texts = _with_words(trusted_texts.select("lang", "text"))
    top_words = _top_words_per_language(texts, num_common_words)
    common_words = sort_array(collect_list(struct("rank", "word", "count"))).alias(
        "common"
    )
    class_counts = array(*(F.sum(col("classes")[i]) for i in range(_CLASS_COUNT)))
    totals = texts.withColumn("classes", _char_class_counts()).groupBy("lang")
    totals = totals.agg(
        class_counts.alias("class_counts"), F.sum(size("words")).alias("n_words")
    )
    references = lookup_join(
        totals, top_words.groupBy("lang").agg(common_words), ["lang"], "inner"
    )
    references = staged(
        references.where(col("n_words") >= min_reference_words).select(
            "lang",
            col("common.word").alias("common_words"),
            _append_remainder(col("common.count"), col("n_words")).alias("word_counts"),
            "class_counts",
        )
    )
    return staged(
        lookup_join(
            references,
            _compute_distance_thresholds(trusted_texts, references, rules),
            ["lang"],
        )
    )


def apply_quality_rules(
    documents: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add word statistics, two Jensen-Shannon distances, and ``base_failed`` and ``kept`` flags.

    Words are split on whitespace. ``word_chars`` counts their characters, ``n_symbols`` the
    characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in trigrams that occur more than once.

    ``character_distance`` and ``word_distance`` range from 0 to 1. They are null, and never cause a
    rejection, if the text is too short or its ``lang`` has no reference. A null text has no words,
    and a null ``lang`` is treated as a separate language. All input rows and columns are preserved,
    including duplicate rows; existing columns with the output names are overwritten.
    """
    metrics = {
        "n_words": size("words").cast("long"),
        "word_chars": col("word_chars").cast("long"),
        "n_symbols": _count_residual_chars(_SYMBOLS).cast("long"),
        "n_dup_lines": _count_duplicate_lines().cast("long"),
        "n_repeat_words": _count_repeated_words().cast("long"),
        **_distance_columns(rules),
    }
    df = documents.drop(*metrics, "base_failed", "kept")
    texts = lookup_join(
        df.select(struct("*").alias("row"), "lang", "text"), references, ["lang"]
    )
    with_trigrams = _with_words(texts).withColumn("windows", _sorted_trigrams())
    # A generator prevents a downstream filter on the flags from recomputing every metric.
    with_metrics = with_trigrams.select(
        "row",
        "character_limit",
        "word_limit",
        _evaluate_once(metrics | _expected_divergences()),
    )

    def exceeds_threshold(kind: str, default_threshold: float) -> Column:
        is_outlier = _noise_adjusted_distance(kind, rules) > coalesce(
            f"{kind}_limit", lit(default_threshold)
        )
        return coalesce(is_outlier, lit(False))

    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    passes_filter = ~(
        base_failed
        | exceeds_threshold("character", rules.max_character_distance)
        | exceeds_threshold("word", rules.max_word_distance)
    )
    return with_metrics.select(
        "row.*", *metrics, base_failed.alias("base_failed"), passes_filter.alias("kept")
    )


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two histograms of counts."""

    def normalize(histogram: Column) -> Column:
        return let(
            _array_sum(histogram),
            lambda total: transform(histogram, lambda n: n / total),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    observed = let(counts, normalize)
    expected = let(reference, normalize)
    terms = zip_with(observed, expected, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return sqrt(F.abs(_array_sum(terms)) / 2)


def _top_words_per_language(texts: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent short words per ``lang``, with exact ``count`` and ``rank``.

    Most words are rare, so counts are first aggregated by hash bucket. A bucket's total is an upper
    bound on the count of any word in it. The words in the largest buckets give a minimum count for
    the top ``k``, and the remaining buckets are pruned unless their total reaches it.
    """
    bucket = pmod(xxhash64("word"), lit(_BUCKETS_PER_WORD * max(1, k)))
    words = texts.select("lang", explode("words").alias("word")).withColumn(
        "bucket", bucket
    )
    words, keys = words.where(length("word") <= _MAX_COMMON_WORD_LENGTH), [
        "lang",
        "bucket",
    ]

    def select_top(counts: DataFrame, tiebreaker: str, n: int) -> DataFrame:
        return top_per_group(
            counts, ["lang"], [desc("count"), col(tiebreaker)], n, "rank"
        )

    def count_words(buckets: DataFrame) -> DataFrame:
        return (
            lookup_join(words, buckets, keys, "left_semi")
            .groupBy("lang", "word")
            .count()
        )

    bucket_counts = staged(words.groupBy(*keys).count())
    top_buckets = staged(
        select_top(bucket_counts, "bucket", _CANDIDATE_BUCKETS_PER_WORD * k).select(
            keys
        )
    )
    top_words = staged(select_top(count_words(top_buckets), "word", k))
    cutoffs = top_words.where(col("rank") == k).select(
        "lang", col("count").alias("bar")
    )
    eligible_buckets = (
        lookup_join(bucket_counts, cutoffs, ["lang"], "inner")
        .where("count >= bar")
        .select(keys)
    )
    remaining_buckets = staged(
        lookup_join(eligible_buckets, top_buckets, keys, "left_anti")
    )
    if remaining_buckets.isEmpty():
        return top_words
    return select_top(
        top_words.drop("rank").union(count_words(remaining_buckets)), "word", k
    )


def _compute_distance_thresholds(
    trusted_texts: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    texts = _with_words(
        lookup_join(trusted_texts.select("lang", "text"), references, ["lang"], "inner")
    )
    distances = texts.select(
        "lang", _evaluate_once(_distance_columns(rules) | _expected_divergences())
    )

    def compute_threshold(kind: str) -> Column:
        distance_bin = ceil(_noise_adjusted_distance(kind, rules) * _DISTANCE_STEPS)
        quantile = percentile(distance_bin, rules.trusted_quantile) / _DISTANCE_STEPS
        has_enough_trusted = F.count(distance_bin) >= rules.min_trusted_texts
        return when(has_enough_trusted, rules.tolerance * quantile).alias(
            f"{kind}_limit"
        )

    return distances.groupBy("lang").agg(
        compute_threshold("character"), compute_threshold("word")
    )


def _distance_columns(rules: QualityRules) -> dict[str, Column]:
    word_counts = _append_remainder(
        _count_word_occurrences(col("common_words")), size("words")
    )
    return {
        "character_distance": when(
            length("text") >= max(1, rules.min_characters),
            jensen_shannon(_char_class_counts(), col("class_counts")),
        ),
        "word_distance": when(
            size("words") >= max(1, rules.min_counted_words),
            jensen_shannon(word_counts, col("word_counts")),
        ),
    }


def _expected_divergences() -> dict[str, Column]:
    """Return the divergences expected from sampling noise, given the text's length."""
    scale = 8 * math.log(2)
    return {
        "character_chance": try_divide(lit(_CLASS_COUNT - 1), scale * length("text")),
        "word_chance": try_divide(size("word_counts") - 1, scale * size("words")),
    }


def _noise_adjusted_distance(kind: str, rules: QualityRules) -> Column:
    """Return the lowest threshold a text passes, or null if it has no distance of that ``kind``."""
    excess = col(f"{kind}_distance") ** 2 - rules.chance_margin * col(f"{kind}_chance")
    return when(excess <= 0, 0.0).otherwise(sqrt(excess))


def _evaluate_once(columns: dict[str, Column]) -> Column:
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _append_remainder(counts: Column, total: Column) -> Column:
    """Append a final bin to ``counts`` holding ``total`` minus their sum."""
    return let(
        counts.cast("array<double>"),
        lambda bins: array_append(bins, total - _array_sum(bins)),
    )


def _with_words(texts: DataFrame) -> DataFrame:
    """Add ``words``, their total length ``word_chars``, and the residual text ``rest``.

    The residual is the text without whitespace and lowercase letters. It is short, so counting the
    other character classes in it is cheap.
    """
    text = coalesce("text", lit(""))
    columns = {
        "text": text,
        "words": regexp_extract_all(text, lit(_WORD_PATTERN), 0),
        "rest": regexp_replace(text, f"[{WHITE_SPACE_CLASS}{_LOWERCASE_LETTERS}]+", ""),
    }
    return texts.withColumns(columns).withColumn(
        "word_chars", length(array_join("words", ""))
    )


def _count_residual_chars(char_class: str) -> Column:
    return length(regexp_replace("rest", f"[^{char_class}]+", ""))


def _char_class_counts() -> Column:
    rare_counts = _append_remainder(
        array(*map(_count_residual_chars, _RARE_CHAR_CLASSES)), length("rest")
    )
    common_counts = length("text") - col("word_chars"), col("word_chars") - length(
        "rest"
    )
    return concat(array(*common_counts).cast("array<double>"), rare_counts)


def _count_word_occurrences(vocabulary: Column) -> Column:
    def count_matches(matches: Column) -> Column:
        return transform(
            vocabulary, lambda word: size(matches) - size(array_remove(matches, word))
        )

    return let(
        F.filter("words", lambda word: array_contains(vocabulary, word)), count_matches
    )


def _count_duplicate_lines() -> Column:
    non_blank_lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _sorted_trigrams() -> Column:
    """Return all trigrams with their position (``place``), sorted so duplicates are adjacent."""
    count = greatest(size("words") - len(_TRIGRAM_FIELDS) + 1, lit(1))
    words = [
        F.slice("words", start, count).alias(name)
        for start, name in enumerate(_TRIGRAM_FIELDS, 1)
    ]
    return sort_array(arrays_zip(*words, sequence(lit(1), count).alias("place")))


def _count_repeated_words() -> Column:
    def get_repeated_positions(current: Column, following: Column) -> Column:
        is_duplicate = reduce(
            and_, (current[name] == following[name] for name in _TRIGRAM_FIELDS)
        )
        positions = [
            trigram["place"] + i
            for trigram in (current, following)
            for i in range(len(_TRIGRAM_FIELDS))
        ]
        return when(is_duplicate, array(*positions))

    repeated_positions = zip_with(
        "windows", F.slice("windows", 2, size("windows")), get_repeated_positions
    )
    return size(array_distinct(flatten(array_compact(repeated_positions))))
