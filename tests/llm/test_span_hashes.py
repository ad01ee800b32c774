"""Test span hashing against the xxhash library."""

import numpy as np
import pytest
import xxhash

from echofall.llm.span_hashes import hash_spans


@pytest.mark.parametrize("seed", [0, 42, -1, 2**64 - 1])
def test_all_span_hashes_match_xxhash(seed):
    content = np.random.default_rng(0).integers(256, size=300, dtype=np.uint8)
    starts, ends = np.triu_indices(len(content) + 1)
    expected = [
        xxhash.xxh64_intdigest(content[a:b].tobytes(), seed)
        for a, b in zip(starts, ends)
    ]
    assert hash_spans(content, starts, ends, seed).tolist() == expected


def test_no_spans():
    empty_offsets = np.zeros(0, np.int64)
    assert hash_spans(np.zeros(0, np.uint8), empty_offsets, empty_offsets, 42).size == 0
