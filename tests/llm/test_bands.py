"""Tests for LSH banding: Hamming distance preservation, recall and scaling with corpus size."""

import random

import pytest
from pyspark.sql.functions import col

from echofall.llm.bands import LshBands
from tests.llm.rows import make_df


@pytest.mark.parametrize(
    ("blocks", "distance"), [(1, 0), (4, 3), (5, 3), (6, 3), (7, 5)]
)
def test_fingerprints_within_max_distance_share_a_band(spark, blocks, distance):
    bands = LshBands(blocks, distance)
    rng = random.Random(0)
    pairs = []
    for _ in range(500):
        first = rng.getrandbits(64)
        second = first ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        pairs.append((first - 2**63, second - 2**63))
    df = make_df(spark, pairs, "first bigint, second bigint")
    for first, second in df.select(
        [bands.codes(col(name)) for name in df.columns]
    ).collect():
        differences = [(a ^ b) % 2**64 for a, b in zip(first, second)]
        assert {difference.bit_count() for difference in differences} == {distance}
        assert any(difference & bands.mask == 0 for difference in differences)


@pytest.mark.parametrize(
    ("fingerprints", "blocks"), [(0, 4), (10**7, 4), (10**9, 5), (10**11, 6)]
)
def test_mean_bucket_size_fits_page_at_any_corpus_size(fingerprints, blocks):
    bands = LshBands.fitting(fingerprints, max_distance=3, page_size=10_000)
    assert bands.blocks == blocks
    assert fingerprints / 2**bands.bits < 1000


def test_large_max_distance_uses_minimum_block_count():
    assert LshBands.fitting(10**11, max_distance=12, page_size=10_000).blocks == 13


def test_rejects_too_few_blocks():
    with pytest.raises(ValueError, match="blocks"):
        LshBands(blocks=3, max_distance=3)
