"""Apply a vocabulary's BPE merges, in rank order, to the bytes of each word.

A merge can apply to a word only if the merged token's bytes occur in it. That is typically true of
about a dozen of the many thousand merges, so each word stores those candidate ranks and the rest
are skipped. A very long word would have thousands of candidates, so it is first split at positions
that no token spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    from_json,
    lit,
    octet_length,
    replace,
    substring,
    transform,
)

from echofall.llm.expressions import large_literal
from echofall.llm.text_arrays import (
    to_list_array,
    byte_lengths,
    get_concatenated_bytes,
    slices,
    sorted_distinct,
)

WORD_TYPE = "struct<bytes: array<tinyint>, ranks: array<int>>"

_WORD_BYTES_PER_SEARCH = 64 << 10
_LONG_WORD_BYTES = 1 << 10


class WordPacker:
    """Converts words to ``WORD_TYPE`` structs within a task, using a trie of the tokens."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        # A token's node id is its rank; prefixes that are not tokens are numbered after the tokens.
        nodes = {piece: rank for rank, piece in enumerate(pieces)}
        for piece in pieces:
            for end in range(2, len(piece)):
                nodes.setdefault(piece[:end], len(nodes))
        self._token_count = len(pieces)
        self._node_of_byte = np.array([nodes[bytes([byte])] for byte in range(256)])
        self._edges = pd.Index(
            [nodes.get(prefix[:-1], -1) << 8 | prefix[-1] for prefix in nodes]
        )

    def _occurrences(
        self, content: np.ndarray, has_next: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the last-byte positions and ranks of token matches within words.

        Yields once per token length, starting at length 2.
        """
        positions = np.flatnonzero(has_next)
        nodes = self._node_of_byte[content[positions]]
        while len(positions):
            positions += 1
            nodes = self._edges.get_indexer(nodes << 8 | content[positions])
            is_token = (nodes >= 0) & (nodes < self._token_count)
            yield positions[is_token], nodes[is_token]
            can_extend = (nodes >= 0) & has_next[positions]
            positions = positions[can_extend]
            nodes = nodes[can_extend]

    def _free_gaps(self, word: np.ndarray) -> np.ndarray:
        """Return a word's safe split offsets: character boundaries that no token or merge spans."""
        can_split = word & 0xC0 != 0x80
        has_next = np.arange(len(word)) < len(word) - 1
        for num_boundaries, (ends, _) in enumerate(
            self._occurrences(word, has_next), 1
        ):
            for shift in range(num_boundaries):
                can_split[ends - shift] = False
            if not can_split[1:].any():
                break
        return np.flatnonzero(can_split[1:]) + 1

    def cut_long_words(self, texts: pa.ListArray) -> pa.ListArray:
        """Split each text's long words into chunks that produce the same tokens."""
        bounds = np.append(0, np.cumsum(byte_lengths(texts.values)))
        long_indices = np.flatnonzero(np.diff(bounds) > _LONG_WORD_BYTES)
        if not len(long_indices):
            return texts
        content = get_concatenated_bytes(texts.values)
        splits = [
            bounds[i] + self._free_gaps(content[bounds[i] : bounds[i + 1]])
            for i in long_indices
        ]
        offsets = np.sort(np.concatenate([bounds, *splits])).astype(np.int32)
        buffers = pa.py_buffer(offsets), pa.py_buffer(content)
        chunks = pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
        return to_list_array(
            chunks, np.diff(np.searchsorted(offsets, bounds[texts.offsets]))
        )

    def _pack(self, words: pa.Array) -> pa.StructArray:
        content = get_concatenated_bytes(words)
        lengths = byte_lengths(words)
        word_ids = np.append(np.repeat(np.arange(len(words)), lengths), -1)
        matches = self._occurrences(content, word_ids[:-1] == word_ids[1:])
        keys = [
            np.zeros(0, np.int64),
            *(word_ids[ends] << 32 | ranks for ends, ranks in matches),
        ]
        keys = sorted_distinct(np.concatenate(keys))
        counts = np.bincount(keys >> 32, minlength=len(words))
        ranks = to_list_array(keys.astype(np.int32), counts)
        fields = [to_list_array(content.view(np.int8), lengths), ranks]
        return pa.StructArray.from_arrays(fields, ["bytes", "ranks"])

    def pack(self, words: pa.Array) -> pa.StructArray:
        """Return each word's bytes and the ascending ranks of the merged tokens it contains."""
        parts = slices(words, _WORD_BYTES_PER_SEARCH) or [slice(None)]
        return pa.concat_arrays([self._pack(words[part]) for part in parts])


def _find_merge_pair(piece: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Find the two tokens that merge into ``piece`` by replaying the lower-ranked merges.

    A single-byte piece is returned as a one-element list.
    """
    parts = [bytes([byte]) for byte in piece]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, len(ranks)) for left, right in pairwise(parts)
        ]
        min_idx = pair_ranks.index(min(pair_ranks))
        if pair_ranks[min_idx] > ranks[piece]:
            raise ValueError(
                f"The token {piece!r} is not a merge of two earlier tokens"
            )
        parts[min_idx : min_idx + 2] = [parts[min_idx] + parts[min_idx + 1]]
    return parts


def apply_bpe_merges(words: Column | str, pieces: Sequence[bytes]) -> Column:
    """Tokenize each word in an array of ``WORD_TYPE``, given the token bytes indexed by rank.

    Tokens are serialized as strings like ``" 71, 68,"``. A single ``replace`` applies a merge to all
    occurrences from left to right, so even a word of a million identical letters takes few steps.
    """
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    serialized = {piece: f" {rank}," for piece, rank in ranks.items()}
    pairs = [
        "".join(map(serialized.get, _find_merge_pair(piece, ranks))) for piece in pieces
    ]
    # Store the merge table as two arrays indexed by rank, because Spark map lookups are linear.
    pair_by_rank = large_literal(pairs, "array<string>")
    token_by_rank = large_literal(
        [serialized[piece] for piece in pieces], "array<string>"
    )
    token_by_byte = large_literal(
        [serialized[bytes([byte])] for byte in range(256)], "array<string>"
    )

    def apply_merge(tokens: Column, rank: Column) -> Column:
        return replace(tokens, pair_by_rank[rank], token_by_rank[rank])

    def tokenize_word(word: Column) -> Column:
        byte_tokens = transform(
            word["bytes"], lambda byte: token_by_byte[byte.bitwiseAND(255)]
        )
        return aggregate(word["ranks"], array_join(byte_tokens, ""), apply_merge)

    return transform(words, tokenize_word)


def token_ids(tokens: Column) -> Column:
    """Parse token ids from ``apply_bpe_merges`` output, for one word or several concatenated."""
    without_last_comma = substring(tokens.cast("binary"), 1, octet_length(tokens) - 1)
    json_array = concat(lit("["), without_last_comma.cast("string"), lit("]"))
    return from_json(json_array, "array<int>")
