"""Quality rules in built-in functions: plain counts, and how much a text resembles trusted ones.

Resemblance is the log-likelihood ratio of a text's hashed unigrams and bigrams under two
multinomials, one of a trusted target and one of the raw corpus (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023), divided by their number. It is held against a
fixed threshold and summed in integers, so no verdict depends on chance or on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from atlasmill.llm.expressions import let, int_array_literal, with_struct_fields
from atlasmill.operators.frames import union_all

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]+"

# A power of two, since windows are hashed by doubling.
WINDOW_WORDS = 8

MAX_BROADCAST_IDS = 2_000_000

# N-grams are made of runs of letters and digits, and of runs of other visible characters.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
_UNITS_PER_NAT = 10_000


@dataclass(frozen=True)
class Thresholds:
    """What a document must meet to be kept.

    ``min_log_ratio`` is in nats per n-gram. A text that is as likely under the target as under
    the corpus scores 0, so a corpus that is clean already loses nothing to a negative threshold.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.3


def select_trusted_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """All documents whose ``doc_id`` is among the trusted ones, for use as the target.

    The ids are counted first. Up to :data:`MAX_BROADCAST_IDS` of them are sent to the texts, and
    only beyond that are the texts shuffled.
    """
    ids = trusted.select("doc_id")
    are_few = ids.count() <= MAX_BROADCAST_IDS
    return docs.join(broadcast(ids) if are_few else ids, "doc_id", "left_semi")


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, buckets: int = 2**14, prior_count: float = 5.0
) -> list[int]:
    """The log ratio of each bucket, from the n-grams of all texts of both tables.

    Tasks count before the shuffle, so each sends at most one row per bucket and table. Both
    multinomials get the same extra mass in every bucket, that of ``prior_count`` n-grams of the
    target, which pulls thinly seen buckets to 0. Without n-grams on either side all ratios are 0.
    """
    sides = (
        rows.select("text", lit(n).alias("side"))
        for n, rows in enumerate((raw, target))
    )
    grams = explode(_ngram_buckets(col("text"), buckets)).alias("bucket")
    found = union_all(sides).select("side", grams).groupBy("side", "bucket").count()
    counts = in_raw, in_target = [0] * buckets, [0] * buckets
    for side, bucket, count in found.collect():
        counts[side][bucket] = count
    if not any(in_raw):
        return in_raw
    scale = sum(in_target) / sum(in_raw)
    return [
        round(
            _UNITS_PER_NAT * log((trusted + prior_count) / (seen * scale + prior_count))
        )
        for seen, trusted in zip(in_raw, in_target, strict=True)
    ]


def apply_rules(
    docs: DataFrame, log_ratios: Sequence[int], thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Judge every whole ``text``, without a shuffle. These columns are added:

    - ``n_words``, and ``word_chars``, the code points in them;
    - ``n_symbols``, the characters of :data:`SYMBOLS`;
    - ``n_dup_lines``, the lines with a word that equal an earlier line;
    - ``n_repeat_words``, the words in any window of eight that occurs more than once;
    - ``base_failed``: too few words, or too many of them repeated;
    - ``kept``: not ``base_failed``, and ``log_ratio`` at or above its threshold;
    - ``log_ratio``, in nats per n-gram.

    A null text counts as empty: its counts and ratio are 0, and it has too few words. Work grows
    as n log n with the length of a text. Repeated rows are judged alike, and an empty table gives
    an empty one. Other columns pass through, unless a result column replaces them.
    """
    text = coalesce("text", lit(""))

    def verdict(measures: Column) -> Column:
        n_words = measures["n_words"]
        ratio = measures["log_ratio"]
        failed = (n_words < thresholds.min_words) | (
            100 * measures["n_repeat_words"] > thresholds.max_repeat_percent * n_words
        )
        return (
            measures.dropFields("log_ratio")
            .withField("base_failed", failed)
            .withField("kept", ~failed & (ratio >= thresholds.min_log_ratio))
            .withField("log_ratio", ratio)
        )

    def measure(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": octet_length(text)
            - octet_length(regexp_replace(text, SYMBOL_PATTERN, "")),
            "n_dup_lines": let(
                F.filter(split(text, "\n"), _has_word), _count_duplicates
            ),
            "n_repeat_words": let(
                _window_hashes(words), _count_words_in_repeated_windows
            ),
        }
        named = (value.cast("bigint").alias(name) for name, value in counts.items())
        return struct(*named, _mean_log_ratio(text, log_ratios).alias("log_ratio"))

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return with_struct_fields(docs, let(let(words, measure), verdict))


def _ngram_buckets(text: Column, buckets: int) -> Column:
    """The bucket of each token, and of each token with the one before it or the text's start."""

    def of_hashes(hashes: Column) -> Column:
        def bigram(token: Column, place: Column) -> Column:
            return pmod(F.hash(get(hashes, place - 1), token), buckets)

        unigrams = transform(hashes, lambda token: pmod(token, buckets))
        return concat(unigrams, transform(hashes, bigram))

    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return let(transform(tokens, lambda token: F.hash(token)), of_hashes)


def _mean_log_ratio(text: Column, log_ratios: Sequence[int]) -> Column:
    table = int_array_literal(log_ratios)
    zero = lit(0).cast("bigint")

    def mean(grams: Column) -> Column:
        total = aggregate(grams, zero, lambda so_far, bucket: so_far + table[bucket])
        return total / greatest(size(grams), lit(1)) / _UNITS_PER_NAT

    return let(_ngram_buckets(text, len(log_ratios)), mean)


def _has_word(line: Column) -> Column:
    return line.rlike(WORD_PATTERN)


def _count_duplicates(values: Column) -> Column:
    """How many values equal an earlier one."""
    return size(values) - size(array_distinct(values))


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each window, made from the hashes of its two halves."""

    def doubled(half: int, hashes: Column) -> Column:
        count = greatest(size(hashes) - half, lit(0))
        halves = F.slice(hashes, 1, count), F.slice(hashes, half + 1, count)
        return zip_with(*halves, lambda first, second: xxhash64(first, second))

    def of_width(width: int) -> Column:
        if width == 1:
            return transform(words, lambda word: xxhash64(word))
        return let(of_width(width // 2), lambda hashes: doubled(width // 2, hashes))

    return of_width(WINDOW_WORDS)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Sorting brings equal windows together. Each then adds the words that the last one lacks."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before, after = (get(ordered, place + step)["window"] for step in (-1, 1))
            return (entry["window"] == before) | (entry["window"] == after)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def new_words(start: Column, place: Column) -> Column:
            return least(start - get(starts, place - 1), lit(WINDOW_WORDS))

        return aggregate(transform(starts, new_words), lit(0), lambda a, b: a + b)

    def with_start(window: Column, start: Column) -> Column:
        return struct(window.alias("window"), start.alias("start"))

    starts = let(sort_array(transform(windows, with_start)), repeated_starts)
    return when(_count_duplicates(windows) > 0, let(starts, covered)).otherwise(0)
