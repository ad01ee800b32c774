"""Serialize integer or word sequences to compressed blobs that Spark moves as opaque values."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from echofall.llm.text_arrays import to_list_array

_INT64_DTYPE = np.dtype("<i8")
_SIZE_HEADER_BYTES = 8


def _compress(content: bytes) -> bytes:
    return len(content).to_bytes(_SIZE_HEADER_BYTES) + pa.compress(
        content, "zstd", asbytes=True
    )


def _decompress(blob: bytes) -> bytes:
    size = int.from_bytes(blob[:_SIZE_HEADER_BYTES])
    return pa.decompress(blob[_SIZE_HEADER_BYTES:], size, "zstd", asbytes=True)


def pack_integers(
    columns: Sequence[np.ndarray], sizes: Sequence[int], as_steps: bool = False
) -> pa.Array:
    """Split integer columns into chunks of ``sizes`` rows and compress each chunk into a blob.

    Bytes of equal significance are stored together (byte shuffling) because they compress better.
    ``as_steps`` delta-encodes the first column, which gives small values if it is sorted ascending
    within each blob.
    """
    rows = np.stack(columns, axis=1, dtype=_INT64_DTYPE)
    blobs = []
    for chunk in np.split(rows, np.cumsum(sizes)[:-1]):
        if as_steps:
            chunk[1:, 0] = np.diff(chunk[:, 0])
        blobs.append(_compress(chunk.view(np.uint8).T.tobytes()))
    return pa.array(blobs, pa.binary())


def unpack_integers(
    blobs: pa.Array, num_columns: int, as_steps: bool = False
) -> np.ndarray:
    """Decode blobs from ``pack_integers`` into concatenated columns, skipping null blobs."""
    chunks = [np.empty((0, num_columns), _INT64_DTYPE)]
    for blob in blobs.drop_null().to_pylist():
        planes = np.frombuffer(_decompress(blob), np.uint8).reshape(
            num_columns * _INT64_DTYPE.itemsize, -1
        )
        chunk = planes.T.copy().view(_INT64_DTYPE)
        if as_steps:
            chunk[:, 0] = np.cumsum(chunk[:, 0])
        chunks.append(chunk)
    return np.concatenate(chunks).T


def pack_words(words: pa.Array, sizes: Sequence[int]) -> pa.Array:
    """Compress words into one blob per entry of ``sizes``. Words must have no ASCII whitespace."""
    chunks = pc.binary_join(to_list_array(words, sizes), pa.scalar(" ", words.type))
    return pa.array(
        map(_compress, chunks.cast(pa.large_binary()).to_pylist()), pa.binary()
    )


def unpack_words(blobs: pa.Array) -> pa.ListArray:
    """Decode each blob into a list of words, or null if it contains none."""
    chunks = [_decompress(blob) or None for blob in blobs.to_pylist()]
    return pc.ascii_split_whitespace(pa.array(chunks, pa.large_string()))
