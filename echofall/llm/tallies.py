"""Aggregate key counts across blocks and return per-key results to each block.

Keys are hash-partitioned into shards and sent in compressed messages of many keys each. If every
block wrote to every shard, the message count would grow quadratically with the corpus and each
message would hold only a key or two. Messages are therefore routed in hops: each hop is a
``groupBy`` that narrows the shard range by a bounded fan-out and sums the counts of equal keys.
Responses follow the same route in reverse. Each block or shard sends at most ``fan_out`` messages
per hop, and the number of hops is logarithmic in the number of shards.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from echofall.llm.blobs import pack_integers, unpack_integers

# At this fan-out, a block with several hundred thousand distinct keys still sends thousands of
# keys per message.
FAN_OUT = 256

REQUEST_SCHEMA = (
    "sender bigint, receiver bigint, size bigint, keys binary, counts binary"
)
RESPONSE_SCHEMA = "sender bigint, receiver bigint, answer binary"


class KeyCodec(Protocol):
    """Hashing and serialization for arrays of one key type."""

    def hashes(self, keys: Any) -> np.ndarray:
        """Return an unsigned 64-bit hash of each key."""

    def pack(self, keys: Any, order: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Serialize the keys in the given order, as one blob per entry of ``sizes``."""

    def merge(self, blobs: pa.ChunkedArray) -> tuple[Any, np.ndarray]:
        """Return the distinct keys in the blobs, and each original key's index into them."""


@dataclass(frozen=True)
class ShardCounts:
    """One receiver's requests, with their distinct ``keys`` and one row of sums per counter."""

    questions: pa.Table
    keys: Any
    places: np.ndarray
    sums: np.ndarray

    def answer(self, values: np.ndarray) -> pa.Table:
        """Build each sender's response from ``values``, which has one column per distinct key."""
        blobs = pack_integers(values[:, self.places], self.questions["size"].to_numpy())
        return self.questions.select(["sender", "receiver"]).append_column(
            "answer", blobs
        )


@dataclass(frozen=True)
class ShardRouter:
    """Routes keys to ``shards`` shards, with ``width`` counts and ``width`` response values per key.

    Sender ids should be random, because senders are spread over receivers by id modulo the span.
    """

    key_format: KeyCodec
    width: int
    shards: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError(
                f"A fan-out of {self.fan_out} never reaches a second shard"
            )

    @property
    def spans(self) -> list[int]:
        """The number of shards, and of receivers, per shard range at each hop. The last is 1."""
        num_hops = next(
            num_hops for num_hops in count(1) if self.fan_out**num_hops >= self.shards
        )
        base = next(base for base in count(1) if base**num_hops >= self.shards)
        return [base**hops_left for hops_left in reversed(range(num_hops))]

    def _ranges(self, keys: Any, hop: int) -> np.ndarray:
        shard_ids = (self.key_format.hashes(keys) >> 32) * np.uint64(self.shards) >> 32
        return (shard_ids // self.spans[hop]).astype(np.min_scalar_type(self.shards))

    def ask(self, sender: int, keys: Any, counts: np.ndarray, hop: int = 0) -> pa.Table:
        """Build a sender's requests. ``keys`` must be distinct and non-empty."""
        range_ids = self._ranges(keys, hop)
        span = self.spans[hop]
        order = np.argsort(range_ids, kind="stable")
        target_ranges, sizes = np.unique(range_ids, return_counts=True)
        return pa.table(
            {
                "sender": np.full(len(sizes), sender),
                "receiver": target_ranges.astype(np.int64) * span + sender % span,
                "size": sizes,
                "keys": self.key_format.pack(keys, order, sizes),
                "counts": pack_integers(counts[:, order], sizes),
            }
        )

    def tally(self, requests: pa.Table) -> ShardCounts:
        """Sum a receiver's requests by key. The result is independent of arrival order."""
        requests = requests.sort_by("sender")
        keys, key_indices = self.key_format.merge(requests["keys"])
        sums = [
            np.bincount(key_indices, row)
            for row in unpack_integers(requests["counts"], self.width)
        ]
        return ShardCounts(requests, keys, key_indices, np.array(sums, np.int64))

    def read_by_hash(self, responses: pa.Table) -> np.ndarray:
        """Decode the response values for a sender whose keys were sorted by hash."""
        return unpack_integers(responses.sort_by("receiver")["answer"], self.width)

    def read(self, keys: Any, responses: pa.Table, hop: int = 0) -> np.ndarray:
        """Decode a sender's response values, in the order of the requested ``keys``."""
        received = self.read_by_hash(responses)
        values = np.empty(received.shape, np.int64)
        values[:, np.argsort(self._ranges(keys, hop), kind="stable")] = received
        return values

    def round_trip(
        self,
        requests: DataFrame,
        handler: Callable[[DataFrame], DataFrame],
        hop: int = 1,
    ) -> DataFrame:
        """Route ``requests`` to the shards and return the responses for their senders.

        ``handler`` takes the requests at the final hop, where each ``receiver`` is a shard, and
        returns ``RESPONSE_SCHEMA`` rows built by ``ShardCounts.answer``.
        """
        if hop == len(self.spans):
            return handler(requests)

        def forward_requests(incoming: pa.Table) -> pa.Table:
            shard_counts = self.tally(incoming)
            return self.ask(
                incoming["receiver"][0].as_py(),
                shard_counts.keys,
                shard_counts.sums,
                hop,
            )

        def relay_responses(incoming: pa.Table, responses: pa.Table) -> pa.Table:
            shard_counts = self.tally(incoming)
            return shard_counts.answer(self.read(shard_counts.keys, responses, hop))

        # The request and response paths reuse the same shuffle.
        by_receiver = requests.repartition("receiver").groupBy("receiver")
        responses = self.round_trip(
            by_receiver.applyInArrow(forward_requests, REQUEST_SCHEMA), handler, hop + 1
        )
        return by_receiver.cogroup(responses.groupBy("sender")).applyInArrow(
            relay_responses, RESPONSE_SCHEMA
        )
