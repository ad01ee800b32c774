"""Importance resampling: select a subset of a corpus that matches a target distribution.

Based on Xie et al. (2023). Both corpora are represented as counts of hashed word n-grams. A
document's weight is the mean log ratio of the two distributions over its n-grams, read from a
single lookup array. Adding Gumbel noise and taking the top scores (the Gumbel top-k trick) then
samples without replacement according to the weights. Logarithms are stored as fixed-point integers
in thousandths, so sums are exact and results are deterministic.

Texts are scanned twice, to count n-grams and to compute weights, and are never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from echofall.llm.bisection import build_top_n_filter
from echofall.llm.expressions import (
    broadcast_if_small,
    bind_once,
    large_literal,
    lower_ascii,
    or_empty,
)
from echofall.operators.ordering import assign_global_row_numbers
from echofall.storage.scratch import materialize

# Matches a word in lowercased text: a run of digits, letters a-z and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UNITS_PER_NAT = 1000
_NOISE_HEX_DIGITS = 8
_MAX_ID_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for importance resampling.

    Features are word n-grams of length 1 to ``max_ngram``, hashed into ``buckets`` buckets. The
    sample size is ``percent`` of the documents with at least ``min_words`` words, rounded down.
    Changing ``seed`` produces a different sample.
    """

    max_ngram: int = 2
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_ngram < 1 or self.buckets < 1 or not 0 <= self.percent <= 100:
            raise ValueError(f"Cannot draw with {self}")


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(lower_ascii(or_empty(text)), lit(_WORD_PATTERN), 0)


def _hash_ngrams_to_buckets(words: Column, settings: ResamplingSettings) -> Column:
    """Return the hash bucket of every n-gram in ``words``, including duplicates."""

    def to_bucket(ngram: Column) -> Column:
        return (crc32(ngram) % settings.buckets).cast("int")

    def hash_ngrams(length: int) -> Column:
        start_words = F.slice(words, 1, greatest(size(words) - length + 1, lit(0)))
        return transform(
            start_words,
            lambda _, start: to_bucket(
                concat_ws(" ", F.slice(words, start + 1, length))
            ),
        )

    return concat(
        transform(words, to_bucket), *map(hash_ngrams, range(2, settings.max_ngram + 1))
    )


def _count_buckets(texts: DataFrame, settings: ResamplingSettings) -> Counter[int]:
    buckets = bind_once(
        _extract_words("text"), lambda words: _hash_ngrams_to_buckets(words, settings)
    )
    counts = texts.select(explode(buckets).alias("bucket")).groupBy("bucket").count()
    return Counter(dict(counts.collect()))


def compute_bucket_log_ratios(
    raw: DataFrame, target: DataFrame, settings: ResamplingSettings
) -> list[int]:
    """Return each bucket's log ratio of target to raw frequency, computed from ``text``.

    Duplicate rows are counted. Add-one smoothing is applied, so either DataFrame may be empty.
    """
    raw_counts = _count_buckets(raw, settings)
    target_counts = _count_buckets(target, settings)
    raw_total, target_total = (
        float(c.total() + settings.buckets) for c in (raw_counts, target_counts)
    )
    ratios = (
        (target_counts[bucket] + 1)
        * raw_total
        / ((raw_counts[bucket] + 1) * target_total)
        for bucket in range(settings.buckets)
    )
    return [math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]


def compute_importance_weight(
    text: Column | str, log_ratios: list[int], settings: ResamplingSettings
) -> Column:
    """Return a struct of ``n_words``, ``n_features`` and ``weight`` for a text.

    The weight is the mean log ratio rounded down, or 0 if the text has no features.
    """
    log_ratio_lookup = large_literal(log_ratios, "array<bigint>")

    def build_weight_struct(words: Column, buckets: Column) -> Column:
        zero = lit(0).cast("bigint")
        total = aggregate(
            buckets, zero, lambda acc, bucket: acc + log_ratio_lookup[bucket]
        )
        return struct(
            size(words).cast("bigint").alias("n_words"),
            size(buckets).cast("bigint").alias("n_features"),
            coalesce(floor(try_divide(total, size(buckets))), zero).alias("weight"),
        )

    def compute_weight(words: Column) -> Column:
        return bind_once(
            _hash_ngrams_to_buckets(words, settings),
            lambda buckets: build_weight_struct(words, buckets),
        )

    return bind_once(_extract_words(text), compute_weight)


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from only the seed and ``doc_id``, so task retries are deterministic."""
    digest = sha2(concat(lit(f"{seed}:"), or_empty(col("doc_id").cast("string"))), 256)
    hash_value = conv(substring(digest, 1, _NOISE_HEX_DIGITS), 16, 10).cast("bigint")
    uniform = (hash_value + 0.5) / 16.0**_NOISE_HEX_DIGITS
    return floor(-_UNITS_PER_NAT * log(-log(uniform)))


def compute_importance_scores(
    documents: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Weight each document's ``text`` by its similarity to the target corpus and sample by weight.

    Returns one row per input row: ``doc_id``, ``n_features``, ``weight``, ``score`` (weight plus
    noise), ``rank`` (1-based, by descending score; null if not sampled) and ``n_words``.

    Ties are broken by ascending id, nulls last. Duplicate rows are sampled and ranked individually.
    Null and empty texts have no features and weight 0. Texts are never truncated. An empty target
    is treated as a uniform distribution over the buckets, and empty input returns no rows.
    """
    weight_struct = compute_importance_weight(
        "text", compute_bucket_log_ratios(documents, target, settings), settings
    )
    scored = materialize(
        documents.select("doc_id", inline(array(weight_struct))).withColumn(
            "score", col("weight") + _gumbel_noise(settings.seed)
        ),
        "importance-scores",
    )
    is_eligible = col("n_words") >= settings.min_words
    eligible = scored.filter(is_eligible)
    sample_size = settings.percent * eligible.count() // 100
    tie_breaker = coalesce("doc_id", lit(_MAX_ID_SENTINEL))
    is_sampled = is_eligible & build_top_n_filter(
        eligible, col("score"), tie_breaker, sample_size
    )

    # The last sort key lets range partitioning split duplicate rows across partitions.
    sort_keys = [desc("score"), asc_nulls_last("doc_id"), "n_words", "repeat"]
    sampled = scored.filter(is_sampled).withColumn("repeat", col("_metadata.row_index"))
    ranked, _ = assign_global_row_numbers(sampled, sort_keys, "rank")
    return ranked.unionByName(
        scored.filter(~is_sampled), allowMissingColumns=True
    ).select(
        *("doc_id", "n_features", "weight", "score"),
        when(col("rank") <= sample_size, col("rank")).alias("rank"),
        "n_words",
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the documents sampled by ``compute_importance_scores``, with all their columns.

    If a row is sampled, all rows with the same id (including null) are returned.
    """
    scores = compute_importance_scores(documents, target, settings)
    sampled_ids = scores.filter(col("rank").isNotNull()).select("doc_id").distinct()
    join_condition = documents["doc_id"].eqNullSafe(sampled_ids["doc_id"])
    return documents.join(broadcast_if_small(sampled_ids), join_condition, "semi")
