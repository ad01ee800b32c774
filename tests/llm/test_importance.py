"""Tests for importance resampling against a full-sort reference. All text is synthetic."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from echofall.llm import queries
from echofall.llm.bisection import build_top_n_filter, find_nth_smallest
from echofall.llm.importance import (
    ResamplingSettings,
    compute_importance_scores,
    resample,
)
from tests.builders import read_table_rows
from tests.llm.rows import make_df, generate_text, with_clashing_columns

SETTINGS = ResamplingSettings(max_ngram=3, buckets=512, min_words=5, percent=30, seed=7)
LEGAL_SYLLABLES = "law court act sec tion"
TARGET_DOCS = [
    (doc_id, generate_text(doc_id, 200, LEGAL_SYLLABLES)) for doc_id in range(5)
] + [(5, None)]
EDGE_CASE_DOCS = [
    (100, None),
    (101, ""),
    (102, "Two WORDS"),
    (103, "É é_É, İ x9\ty\x00z K ß 😀😀 a-b"),
    (104, generate_text(1, 60_000)),
    (None, generate_text(2, 30, LEGAL_SYLLABLES)),
    (-(2**63), generate_text(3, 30, LEGAL_SYLLABLES)),
    *[(105, generate_text(4, 30, LEGAL_SYLLABLES))] * 3,
]


def reference_scores(documents, target, settings):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text):
        words = tokenize(text)
        return [
            zlib.crc32(b" ".join(words[start : start + length])) % settings.buckets
            for length in range(1, settings.max_ngram + 1)
            for start in range(len(words) - length + 1)
        ]

    raw_counts, target_counts = (
        Counter(b for _, t in rows for b in hash_ngrams(t))
        for rows in (documents, target)
    )
    raw_total = raw_counts.total() + settings.buckets
    target_total = target_counts.total() + settings.buckets
    log_ratio_by_bucket = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    rows = []
    for doc_id, text in documents:
        log_ratios = [log_ratio_by_bucket[bucket] for bucket in hash_ngrams(text)]
        weight = sum(log_ratios) // len(log_ratios) if log_ratios else 0
        key = f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
        uniform = (int(hashlib.sha256(key).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        rows.append([doc_id, len(log_ratios), weight, score, None, len(tokenize(text))])
    eligible = [row for row in rows if row[5] >= settings.min_words]
    eligible.sort(
        key=lambda row: (-row[3], math.inf if row[0] is None else row[0], row[5])
    )
    for rank, row in enumerate(eligible[: settings.percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def scores(spark, documents, target, settings):
    input_dfs = (
        with_clashing_columns(make_df(spark, rows)) for rows in (documents, target)
    )
    return Counter(
        map(tuple, compute_importance_scores(*input_dfs, settings).collect())
    )


@pytest.mark.parametrize("percent", [0, 30, 100])
def test_edge_case_rows_match_reference(spark, percent):
    documents = [
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in range(30)
    ] + EDGE_CASE_DOCS
    settings = replace(SETTINGS, percent=percent)
    assert scores(spark, documents, TARGET_DOCS, settings) == reference_scores(
        documents, TARGET_DOCS, settings
    )


def test_selects_exact_count_from_duplicate_rows(spark):
    documents = [(1, generate_text(0, 9))] * 10
    actual = scores(spark, documents, TARGET_DOCS, SETTINGS)
    assert actual == reference_scores(documents, TARGET_DOCS, SETTINGS)
    assert sorted(row[4] for row in actual if row[4]) == [1, 2, 3]


def test_empty_tables(spark):
    assert not scores(spark, [], TARGET_DOCS, SETTINGS)
    assert scores(spark, EDGE_CASE_DOCS[:4], [], SETTINGS) == reference_scores(
        EDGE_CASE_DOCS[:4], [], SETTINGS
    )


def test_resample_favors_target_domain_and_preserves_columns(spark):
    documents = [
        (
            n,
            (
                generate_text(n, 50, LEGAL_SYLLABLES)
                if n % 5 == 0
                else generate_text(n, 50)
            ),
        )
        for n in range(200)
    ]
    documents_df = with_clashing_columns(make_df(spark, documents))
    target_df = make_df(spark, [(0, generate_text(0, 50_000, LEGAL_SYLLABLES))])
    sampled_df = resample(documents_df, target_df, ResamplingSettings(max_ngram=1))
    assert sampled_df.columns == documents_df.columns
    ids = [row.doc_id for row in sampled_df.collect()]
    assert len(ids) == 20
    assert sum(doc_id % 5 == 0 for doc_id in ids) >= 12


@pytest.mark.parametrize("count", [1, 77, 300])
def test_top_n_filter_breaks_ties_by_id(spark, count):
    rng = random.Random(count)
    rows = [
        (rng.randrange(-(2**62), 2**62), rng.choice([-9, 0, 2**40])) for _ in range(300)
    ]
    df = make_df(spark, rows, "id bigint, score bigint")
    top_rows = df.filter(
        build_top_n_filter(df, col("score"), col("id"), count)
    ).collect()
    ranked_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert set(map(tuple, top_rows)) == set(ranked_rows[:count])


def test_find_nth_smallest_handles_duplicates(spark):
    df = make_df(spark, [(value,) for value in (5, -3, 5, 5, 8)], "value bigint")
    actual = [find_nth_smallest(df, col("value"), n) for n in (1, 2, 4, 5)]
    assert actual == [(-3, 0), (5, 1), (5, 1), (8, 4)]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="percent=101"):
        ResamplingSettings(percent=101)


def test_job_matches_reference(spark, sample_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    target = [(None, row["text"]) for row in read_table_rows(sample_dir, "benchmark")]
    result_df = queries.importance_resampling(spark, sample_dir)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    expected = reference_scores(documents, target, queries.RESAMPLING_SETTINGS)
    assert Counter(map(tuple, result_df.collect())) == expected
