"""Task-local helpers for Arrow string arrays: slicing, byte access, tokenization and hashing."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use tens of times the memory of the input text, and are fastest when they
# fit in the CPU cache.
BYTES_PER_SLICE = 2 << 20


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def get_concatenated_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def slices(texts: pa.Array, size: int = BYTES_PER_SLICE) -> list[slice]:
    """Split the rows into contiguous slices, each under ``size`` bytes excluding its last text."""
    lengths = byte_lengths(texts)
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def explode_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split the texts on ASCII whitespace and return each word's row index and the words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = token_lists.flatten()
    is_word = byte_lengths(words) > 0
    return np.repeat(np.arange(len(texts)), token_lists.value_lengths())[
        is_word
    ], words.filter(is_word)


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and dictionary index of each word in order, and the dictionary."""
    row_indices, words = explode_words(texts)
    encoded = words.dictionary_encode()
    return row_indices, encoded.indices.to_numpy(), encoded.dictionary


def hashes(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    values = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort non-negative values in place and return the distinct ones.

    This is many times faster than ``np.unique``, which hashes the values.
    """
    values.sort()
    return values[np.diff(values, prepend=-1) > 0]


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
