"""Test SimHash grouping and the Gray-order index against brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, spark_partition_id

from echofall.llm.gray_index import find_near_pairs
from echofall.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.rows import make_df, generate_text, with_clashing_columns

BASE_TEXTS = [generate_text(seed, 150) for seed in range(4)]
ROWS = [
    *(
        (doc_id, f"{BASE_TEXTS[doc_id % 4]} {generate_text(doc_id, 4)}")
        for doc_id in range(100, 300)
    ),
    *((doc_id, BASE_TEXTS[0].upper()) for doc_id in range(300, 400)),
    *enumerate(
        [
            None,
            "",
            " \t\n",
            "one",
            "Two\x0bwords",
            "É a\xa0b c d",
            generate_text(9, 60_000),
        ]
    ),
    (50, "a repeated row of words"),
    (50, "a repeated row of words"),
    (50, "the same id with another text"),
    (None, "ONE"),
    (None, "nobody else says this"),
]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    digests = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(digest >> bit & 1 for digest in digests) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(digests)
    )


def expected_groups(max_distance):
    groups = []
    for member in ((doc_id, reference_simhash(text)) for doc_id, text in ROWS):
        matches = [
            g
            for g in groups
            if any((member[1] ^ f).bit_count() <= max_distance for _, f in g)
        ]
        groups = [
            *(group for group in groups if group not in matches),
            sum(matches, [member]),
        ]
    return [
        (min((i for i, _ in group if i is not None), default=None), group)
        for group in groups
    ]


@pytest.mark.parametrize(
    ("max_distance", "page_size", "blocks"),
    [(3, 10_000, None), (3, 7, None), (4, 30, None), (3, 7, 6)],
)
def test_groups_are_independent_of_page_size_and_banding(
    spark, max_distance, page_size, blocks
):
    documents = with_clashing_columns(make_df(spark, ROWS))
    settings = SimHashSettings(max_distance=max_distance, blocks=blocks)
    actual = group_near_duplicates(documents, settings, page_size)
    groups = expected_groups(max_distance)
    assert (
        max(len({fingerprint for _, fingerprint in group}) for _, group in groups) > 10
    )
    assert Counter(
        (i, f % 2**64, component_id) for i, f, component_id in actual.collect()
    ) == Counter(
        (*member, component_id) for component_id, group in groups for member in group
    )


def test_deduplication_keeps_one_original_row_per_group(spark):
    documents = with_clashing_columns(make_df(spark, ROWS))
    deduplicated = drop_near_duplicates(documents).collect()
    assert set(deduplicated) <= set(documents.collect())
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        i for i, _ in expected_groups(3)
    )


@pytest.mark.parametrize("equal_bits", [0, 0xFFFF << 48])
def test_find_near_pairs_matches_brute_force(equal_bits):
    rng = np.random.default_rng(0)
    codes = rng.choice(rng.integers(2**64, size=3, dtype=np.uint64), 900)
    for _ in range(4):
        codes ^= np.uint64(1) << rng.choice(
            np.arange(0, 64, 4, dtype=np.uint64), len(codes)
        )
    differences = codes[:, None] ^ codes
    is_near = (np.bitwise_count(differences) <= 3) & (differences & equal_bits == 0)

    def find_sorted_pairs(left, right):
        return sorted(
            np.hstack(list(find_near_pairs(left, right, 3, equal_bits))).T.tolist()
        )

    assert find_sorted_pairs(codes, None) == np.argwhere(np.triu(is_near, 1)).tolist()
    assert (
        find_sorted_pairs(codes[:33], codes[33:])
        == np.argwhere(is_near[:33, 33:]).tolist()
    )


def test_empty_table(spark):
    assert group_near_duplicates(make_df(spark, [])).collect() == []


def test_large_duplicate_group_does_not_skew_partitions(spark, with_conf):
    with_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    duplicates = (
        spark.range(0, 1600, 1, 16).toDF("doc_id").withColumn("text", lit("a b c"))
    )
    groups = (
        group_near_duplicates(duplicates)
        .select("component_id", spark_partition_id())
        .collect()
    )
    assert Counter(component_id for component_id, _ in groups) == {0: 1600}
    assert max(Counter(partition_id for _, partition_id in groups).values()) < 800


def test_deduplication_shuffles_text_once(spark, with_conf, capsys):
    with_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    drop_near_duplicates(make_df(spark, [(1, "a b c"), (2, "d e f")])).explain()
    assert capsys.readouterr().out.partition("Coalesce")[0].count("Exchange") == 1
