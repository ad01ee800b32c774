"""Tests for Lyndon arrays and runs against brute-force references. All text is synthetic."""

import hashlib
import re
from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from echofall.llm import queries
from echofall.llm.lyndon import lyndon_array, find_maximal_runs
from echofall.llm.periodic_runs import (
    RunSettings,
    collapse_periodic_runs,
    periodic_runs,
)
from echofall.llm.tables import read_corpus_table
from tests.builders import read_table_rows
from tests.llm.rows import make_df, generate_text, with_clashing_columns

# Recursive repetition produces overlapping and nested runs.
PERIODIC_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 3), max_size=4),
    lambda children: st.builds(
        lambda a, b, n: (a + b) * n, children, children, st.integers(1, 4)
    ),
    max_leaves=6,
)


def reference_runs(symbols, min_length, min_repeats):
    """Find maximal runs by trying every period, keeping the smallest period for each span."""
    symbols = np.unique(symbols, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(symbols) // min_repeats + 1):
        matches = symbols[period:] == symbols[:-period]
        edges = np.flatnonzero(np.diff(matches, prepend=False, append=False)).reshape(
            -1, 2
        )
        lengths = edges[:, 1] - edges[:, 0] + period
        is_long = lengths >= max(min_length, min_repeats * period)
        for start, length in zip(edges[is_long, 0].tolist(), lengths[is_long].tolist()):
            periods.setdefault((start, length), period)
    runs = [(start, length, period) for (start, length), period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_collapse(words, runs):
    dropped_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def reference_digests(doc_id, words):
    runs = reference_runs(words, 24, 3)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    texts = "".join("{},{},{}\n".format(*run) for run in runs), reference_collapse(
        words, runs
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
    )


def assert_is_lyndon_array(symbols):
    ends = range(1, len(symbols) + 1)
    expected = [
        next(end for end in ends[start:] if symbols[end:] < symbols[start:]) - start
        for start in range(len(symbols))
    ]
    lengths, groups = lyndon_array(symbols)
    assert lengths == expected
    words = [
        tuple(symbols[start : start + length]) for start, length in enumerate(lengths)
    ]
    assert len(set(words)) == len(set(groups)) == len(set(zip(words, groups)))


def test_all_short_sequences_match_reference():
    for symbols in (*product(range(2), repeat=11), *product(range(3), repeat=7)):
        assert_is_lyndon_array(symbols)
        assert find_maximal_runs(np.array(symbols), 2, 2) == reference_runs(
            symbols, 2, 2
        )


@settings(deadline=None, max_examples=300)
@given(PERIODIC_SEQUENCES, st.integers(1, 12), st.integers(2, 4))
def test_nested_runs_match_reference(symbols, min_length, min_repeats):
    assert_is_lyndon_array(symbols[:300])
    expected = reference_runs(symbols, min_length, min_repeats)
    assert (
        find_maximal_runs(np.array(symbols, int), min_length, min_repeats) == expected
    )


def test_finds_all_runs_in_fibonacci_word():
    previous, current = [0], [0, 1]
    while len(current) < 2000:
        previous, current = current, current + previous
    expected = reference_runs(current, 24, 3)
    assert len(expected) > 100
    assert find_maximal_runs(np.array(current), 24, 3) == expected


def collect_runs(spark, documents, run_settings=RunSettings()):
    rows = periodic_runs(
        with_clashing_columns(make_df(spark, documents)), run_settings
    ).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.runs)), row.collapsed) for row in rows
    )


def test_runs_match_hand_computed_cases(spark):
    nine_words = "a b c d e f g h i "
    cases = {
        "go " * 23: ((), " ".join(["go"] * 23)),
        "x\t" + "go\n" * 24 + " y": (((1, 24, 1),), "x go y"),
        "go " * 12 + "Go " * 12: ((), " ".join(["go"] * 12 + ["Go"] * 12)),
        nine_words * 3: (((0, 27, 9),), nine_words.strip()),
        (nine_words * 3)[:-2]: ((), (nine_words * 3)[:-3]),
        ("é " * 24 + "z ")
        * 3: (((0, 24, 1), (0, 75, 25), (25, 24, 1), (50, 24, 1)), "é z"),
    }
    expected = Counter(
        (doc_id, *outcome) for doc_id, outcome in enumerate(cases.values())
    )
    assert collect_runs(spark, list(enumerate(cases))) == expected


@pytest.mark.parametrize("bounds", [(24, 3), (4, 2), (1, 5)])
def test_edge_case_rows_match_reference(spark, bounds):
    documents = [
        *(
            (index, generate_text(index, 400, "a b")[: 40 * index] * 4)
            for index in range(20)
        ),
        *[(20, None), (21, ""), (22, " \n "), (None, "la " * 30), (23, "la " * 15)] * 2,
        (24, "la " * 40),
    ]
    expected = Counter()
    for doc_id, text in documents:
        runs = reference_runs(split_words(text), *bounds)
        expected[doc_id, tuple(runs), reference_collapse(split_words(text), runs)] += 1
    assert collect_runs(spark, documents, RunSettings(*bounds)) == expected


def test_scans_very_long_text_without_truncation(spark):
    phrase = " ".join(map(str, range(50_000)))
    text = "a " * 100_000 + "b " + "a " * 100_000 + f"{phrase} " * 3
    runs = ((0, 100_000, 1), (100_001, 100_000, 1), (200_001, 150_000, 50_000))
    assert collect_runs(spark, [(1, text)]) == {(1, runs, f"a b a {phrase}"): 1}


def test_empty_table_and_null_text(spark):
    assert not collect_runs(spark, [])
    assert collect_runs(spark, [(1, None)]) == {(1, (), ""): 1}


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        RunSettings(min_repeats=1)


def test_digests_match_reference_for_sample_and_tied_runs(spark, sample_dir):
    tie_cases = [
        (-1, "a b " * 24 + "c " * 24),
        (-2, "a b " * 24 + "c " * 25),
        (-3, None),
    ]
    sample_df = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    actual = queries.compute_run_digests(
        sample_df.union(make_df(spark, tie_cases))
    ).collect()
    documents = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        reference_digests(doc_id, split_words(text))
        for doc_id, text in documents + tie_cases
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_collapse_modifies_only_texts_with_periodic_runs(spark):
    unchanged_rows = [(1, " two\n\tlines "), (2, None), (3, ""), (4, "no " * 23)]
    periodic_rows = [(None, "so\n" + "on and " * 12 + "off")] * 2
    df = with_clashing_columns(make_df(spark, unchanged_rows + periodic_rows))
    collapsed_df = collapse_periodic_runs(df)
    assert collapsed_df.columns == df.columns
    actual = Counter(map(tuple, collapsed_df.select("doc_id", "text").collect()))
    assert actual == Counter(unchanged_rows + [(None, "so on and off")] * 2)
    assert collapse_periodic_runs(make_df(spark, [])).isEmpty()
