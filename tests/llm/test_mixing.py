"""Tests for fair-queueing source mixing against hand-computed targets and a reference scheduler."""

import heapq
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, xxhash64

from echofall.llm import queries
from echofall.llm.mixing import MixSettings, plan_mix, assign_cyclic_weights
from echofall.llm.tables import read_corpus_table
from tests.llm.rows import make_df, with_clashing_columns

SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"
SETTINGS = MixSettings(budget_factor=1.5, max_epochs=2)

# In code point order, the sources have weights 3, 1, 2, 3 and 1 and share a 3,000-word budget. The
# empty source, "Z" and null are capped at two epochs; "a" and "b" split the remaining 2,600 words.
SOURCE_SIZES = {"Z": 100, "a": 800, "b": 1000, "é": 0, None: 100}
TARGET_SIZES = {"Z": 200, "a": 2600 / 3, "b": 5200 / 3, "é": 0, None: 200}
MAX_DOC_LENGTH = 15


@pytest.fixture(scope="module")
def documents(spark):
    source_texts = [
        (source, "word\t" * length)
        for source, size in SOURCE_SIZES.items()
        for length in (5, MAX_DOC_LENGTH) * (size // 20)
    ]
    source_texts += [("é", None), ("é", " \n"), ("a", None)]
    rows = [(doc_id, *source_text) for doc_id, source_text in enumerate(source_texts)]
    return with_clashing_columns(make_df(spark, rows, SCHEMA))


@pytest.fixture(scope="module")
def mix(documents):
    return plan_mix(documents, assign_cyclic_weights(documents, (3, 1, 2)), SETTINGS)


def test_each_source_is_within_one_document_of_target_size(documents, mix):
    report = mix.report().collect()
    assert len(report) == documents.count()
    sampled_sizes = Counter()
    for row in report:
        assert row.source_size == SOURCE_SIZES[row.source]
        assert row.target == pytest.approx(TARGET_SIZES[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) < MAX_DOC_LENGTH
        for source, target in TARGET_SIZES.items()
    )
    assert 3000 - MAX_DOC_LENGTH < sampled_sizes.total() <= 3000


def test_schedule_is_ordered_by_virtual_finish_time(mix):
    schedule = (
        mix.schedule.orderBy("mix_size", "finish_time", "size")
        .filter("size > 0")
        .collect()
    )
    assert [row.mix_size for row in schedule] == list(
        accumulate(row.size for row in schedule)
    )
    cumulative_sizes, virtual_time = Counter(), 0
    for row in schedule:
        cumulative_sizes[row.source] += row.size
        assert (
            virtual_time
            <= row.finish_time
            == pytest.approx(cumulative_sizes[row.source] / TARGET_SIZES[row.source])
        )
        virtual_time = row.finish_time


def test_take_returns_scheduled_rows(documents, mix):
    sampled_rows = mix.take(documents).collect()
    assert set(sampled_rows) <= set(documents.collect())
    assert Counter(r.doc_id for r in sampled_rows) == Counter(
        r.doc_id for r in mix.schedule.collect()
    )


def test_schedule_is_independent_of_partitioning(spark, documents, mix, with_conf):
    with_conf({"spark.sql.shuffle.partitions": 3})
    weights_df = make_df(
        spark, list(zip(SOURCE_SIZES, (3, 1, 2, 3, 1))), WEIGHTS_SCHEMA
    )
    repartitioned_mix = plan_mix(documents.repartition(2), weights_df, SETTINGS)
    assert set(repartitioned_mix.schedule.collect()) == set(mix.schedule.collect())


def test_samples_duplicates_together_and_excludes_unweighted_sources(spark):
    rows = [(1, "a", "x y")] * 2 + [
        (None, "a", "x " * 99_996),
        (2, "b", "x"),
        (3, "c", "x"),
    ]
    weights_df = make_df(spark, [("a", 1), ("b", None), ("unused", 5)], WEIGHTS_SCHEMA)
    report_df = plan_mix(make_df(spark, rows, SCHEMA), weights_df).report()
    assert Counter(report_df.select("doc_id", "target", "copies").collect()) == {
        (1, 100_000, 1): 2,
        (None, 100_000, 1): 1,
        (2, 0, 0): 1,
        (3, 0, 0): 1,
    }


def test_empty_table(spark):
    documents = make_df(spark, [], SCHEMA)
    assert (
        plan_mix(documents, assign_cyclic_weights(documents, [1])).report().collect()
        == []
    )


def test_job_matches_priority_queue_reference(spark, sample_dir):
    report = {
        row.doc_id: row for row in queries.source_mix(spark, sample_dir).collect()
    }
    documents = read_corpus_table(spark, sample_dir, "documents")
    queues = {}
    for row in documents.sort(
        xxhash64("doc_id", lit(queries.MIX_SETTINGS.seed))
    ).collect():
        size = len((row.text or "").encode().split())
        queues.setdefault(row.source, []).append((row.doc_id, size))

    def iter_candidates(source):
        cumulative_size = 0
        target = report[queues[source][0][0]].target
        for doc_id, size in queues[source] * 2:
            if cumulative_size < target:
                cumulative_size += size
                yield cumulative_size / target, source, doc_id, size

    sampled_sizes = Counter()
    budget = 1.5 * sum(size for queue in queues.values() for _, size in queue)
    for _, _, doc_id, size in heapq.merge(*map(iter_candidates, queues)):
        if (budget := budget - size) >= 0:
            sampled_sizes[doc_id] += size
    assert (
        Counter({doc_id: row.taken for doc_id, row in report.items()}) == sampled_sizes
    )
