"""Test shard routing against a Counter by simulating each shuffle hop without Spark."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from echofall.llm.blobs import pack_integers, unpack_integers
from echofall.llm.tallies import ShardRouter


class NumericKeys:
    def hashes(self, keys):
        return keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def pack(self, keys, order, sizes):
        return pack_integers([keys[order]], sizes)

    def merge(self, blobs):
        return np.unique(unpack_integers(blobs, 1)[0], return_inverse=True)


def group_by_column(tables, column):
    rows = pa.concat_tables(tables).combine_chunks()
    values = rows[column].to_numpy()
    return {value: rows.filter(values == value) for value in np.unique(values).tolist()}


def simulate_shuffle(route, blocks):
    """Return the per-shard aggregates and each hop's messages grouped by receiver."""
    sent = [
        route.ask(sender, keys, np.ones((1, len(keys)), int)) for sender, keys in blocks
    ]
    hops = [group_by_column(sent, "receiver")]
    for hop in range(1, len(route.spans)):
        aggregates = {
            receiver: route.tally(messages) for receiver, messages in hops[-1].items()
        }
        sent = [
            route.ask(sender, agg.keys, agg.sums, hop)
            for sender, agg in aggregates.items()
        ]
        hops.append(group_by_column(sent, "receiver"))
    return list(map(route.tally, hops[-1].values())), hops


def make_random_blocks(num_blocks):
    """Generate blocks of random keys, each of which includes key 0."""
    rng = np.random.default_rng(num_blocks)
    return [
        (n, np.unique([0, *rng.integers(50 * num_blocks, size=300)]))
        for n in range(num_blocks)
    ]


@pytest.mark.parametrize(
    ("shards", "fan_out"), [(1, 2), (7, 8), (9, 8), (50, 4), (33, 2)]
)
def test_each_key_is_aggregated_in_one_shard(shards, fan_out):
    blocks = make_random_blocks(20)
    aggregates, hops = simulate_shuffle(
        ShardRouter(NumericKeys(), 1, shards, fan_out), blocks
    )
    actual = [pair for agg in aggregates for pair in zip(agg.keys, agg.sums[0])]
    assert sorted(actual) == sorted(
        Counter(key for _, keys in blocks for key in keys).items()
    )
    assert set(hops[-1]) == set(range(shards))


def test_message_count_scales_near_linearly_with_blocks_and_shards():
    message_totals = []
    for size in (128, 256):
        _, hops = simulate_shuffle(
            ShardRouter(NumericKeys(), 1, size, fan_out=4), make_random_blocks(size)
        )
        received_counts = [len(messages) for hop in hops for messages in hop.values()]
        assert max(received_counts) <= 4
        message_totals.append(sum(received_counts))
    assert message_totals[1] < 2.5 * message_totals[0]


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan-out"):
        ShardRouter(NumericKeys(), 1, 5, fan_out=1)
