"""Test histogram-based top-k selection against a full sort of the scores."""

import math
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from echofall.llm.top_k import quantize, top_k_search
from tests.llm.rows import make_df, with_clashing_columns

SCHEMA = "vec_id bigint, vector array<bigint>"
INVALID_VECTORS = [(None, [1, 1, 1]), (900, None), (901, [1, None, 1])]


def assert_matches_brute_force(spark, queries, candidates, k, skip_own_id, **options):
    inputs = (
        make_df(spark, rows + INVALID_VECTORS, SCHEMA) for rows in (queries, candidates)
    )
    actual = top_k_search(
        *map(with_clashing_columns, inputs), k, skip_own_id, **options
    )
    expected = Counter()
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if not (skip_own_id and vec_id == query_id)
        )
        expected.update(
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        )
    assert Counter(map(tuple, actual.collect())) == expected


def test_ties_and_hot_vector_across_blocks(spark):
    rng = random.Random(0)
    vectors = [[rng.randint(-3, 3) * 9 for _ in range(3)] for _ in range(200)] + [
        [27] * 3
    ] * 100
    rng.shuffle(vectors)
    edge_cases = [
        (-50, [0, 0, 0]),
        (400, []),
        (401, [40]),
        (402, [30] * 5),
        (402, [30] * 5),
    ]
    rows = [*enumerate(vectors), *edge_cases]
    assert_matches_brute_force(
        spark, rows[:20] + edge_cases, rows, 5, skip_own_id=True, block_size=16
    )


def test_scores_beyond_double_precision_with_fewer_than_k_candidates(spark):
    rows = [(0, [2**27 + 1, 1]), (1, [2**27 + 1, 2]), (2, [-(2**27), 3])]
    assert_matches_brute_force(spark, rows, rows, 5, skip_own_id=False)


def test_no_queries_or_no_candidates(spark):
    assert_matches_brute_force(spark, [], [], 5, skip_own_id=True)
    assert_matches_brute_force(spark, [(0, [1])], [(0, [1])], 5, skip_own_id=True)


def test_supports_large_magnitude_vectors_when_scores_do_not_overflow(spark):
    large_vectors = [
        (0, [2**40, 0]),
        (1, [0, 2**45]),
        (2, [2**23 - 1, 1]),
        (3, [-(2**23), -3]),
    ]
    rows = [*large_vectors, *((vec_id, [vec_id, -vec_id]) for vec_id in range(4, 9))]
    for k in (2, 9):
        assert_matches_brute_force(spark, rows, rows, k, skip_own_id=True)


def test_job_count_is_independent_of_query_count_without_broadcast(
    spark, with_conf, plan_of
):
    with_conf({"spark.sql.adaptive.enabled": False})
    rng = random.Random(1)
    df = make_df(
        spark, [(vec_id, rng.sample([-7, 0, 2, 9], 4)) for vec_id in range(64)], SCHEMA
    )
    job_counts, sc = [], spark.sparkContext
    for num_queries in (4, 64):
        sc.setLocalProperty("spark.jobGroup.id", f"search-{num_queries}")
        result = top_k_search(df.filter(df.vec_id < num_queries), df, 3, block_size=4)
        assert len(result.collect()) == 3 * num_queries
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"search-{num_queries}"))
        )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[0] == job_counts[1] > 0
    assert "Broadcast" not in plan_of(result)


def test_score_overflow_raises(spark):
    df = make_df(spark, [(0, [2**40])], SCHEMA)
    with pytest.raises(PythonException, match="smaller scale"):
        top_k_search(df, df, 1)


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [None], [math.nan], [0.0, -math.inf]]
    embeddings = make_df(
        spark, list(enumerate(vectors)), "vec_id bigint, embedding array<float>"
    )
    assert quantize(embeddings, 256).collect() == [(0, [128, -1]), (1, [])]
