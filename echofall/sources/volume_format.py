"""Parse the binary format of a raw volume file. These helpers run inside Spark tasks.

A file consists of an XML header, an end marker and tagged binary blobs. One blob holds a sweep of
raw codes in ray order. Its shape and dtype are not declared, so they are inferred from the values.
A decompressed blob may far exceed task memory, so it is always read in chunks.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple
from xml.parsers import expat

import numpy as np

from echofall.functions.reflectivity import CODES_PER_DBZ

# The format's markers and tags.
HEADER_END = b"<!-- END XML -->"
ROOT_TAG = re.compile(r"<volume[\s/>]")
BLOB_TAG = re.compile(
    rb'<BLOB\s+blobid="(\d+)"\s+size="(\d+)"\s+compression="([^"]*)"[^>]*>'
)
BLOB_END = b"\n</BLOB>"
QT_LENGTH_BYTES = 4

# Candidate sweep blob ids, gate counts and code dtypes, each in order of preference.
DATA_BLOB_IDS = (1, 0)
STANDARD_GATE_COUNTS = (500, 250)
CODE_TYPES = ("uint8", "int8", "uint16", "int16")

RAYS_PER_SWEEP = 360
MIN_GATES_PER_RAY = 11

# Exclusive bounds on a plausible sweep's reflectivity span (max minus min), in dBZ.
PLAUSIBLE_SPAN_DBZ = (1.0, 100.0)

# Large enough for any standard sweep shape to fit in a blob's first chunk.
_CHUNK_BYTES = 1 << 20

_MAX_BIGINT = 2**63 - 1


class UnusableFileError(ValueError):
    """Raised when no sweep can be read from a file. The message is the quarantine reason."""


class Blob(NamedTuple):
    compression: str
    declared_size: int
    payload: bytes


class BlobData(NamedTuple):
    """A valid blob's size, checksum and first chunk, plus the ``source`` to read the rest from."""

    size: int
    crc32: int
    head: bytes
    source: bytes
    is_compressed: bool


class Sweep(NamedTuple):
    """Blob data and its ray layout. In a ``structured`` (standard) shape, code 0 is valid data."""

    data: BlobData
    code_type: np.dtype
    num_gates: int
    structured: bool

    def slices(self) -> Iterator[np.ndarray]:
        """Yield raw codes as (ray, gate) arrays, splitting large sweeps into chunks of rays."""
        ray_bytes = self.num_gates * self.code_type.itemsize
        chunks = [self.data.head[: RAYS_PER_SWEEP * ray_bytes]]
        if RAYS_PER_SWEEP * ray_bytes > len(self.data.head):
            chunk_size = max(_CHUNK_BYTES // ray_bytes, 1) * ray_bytes
            chunks = _iter_chunks(self.data.source, self.data.is_compressed, chunk_size)
        for chunk in chunks:
            if rays := len(chunk) // ray_bytes:
                yield np.frombuffer(
                    chunk, self.code_type, rays * self.num_gates
                ).reshape(rays, -1)


def parse_root_attributes(content: bytes) -> dict[str, str] | None:
    """Return the attributes of the header's first ``<volume>`` tag; None if absent or malformed."""
    header = content[: max(content.find(HEADER_END), 0)].decode("utf-8", "ignore")
    root = ROOT_TAG.search(header)
    if root is None:
        return None
    element_attrs = []
    parser = expat.ParserCreate()
    parser.StartElementHandler = lambda _name, attributes: element_attrs.append(
        attributes
    )
    # The handler fires as soon as the root's start tag is parsed, so later errors can be ignored.
    with suppress(expat.ExpatError):
        parser.Parse(header[root.start() :], True)
    return element_attrs[0] if element_attrs else None


def _parse_bigint(digits: bytes) -> int:
    significant = digits.lstrip(b"0") or b"0"
    return _MAX_BIGINT if len(significant) > 19 else min(int(significant), _MAX_BIGINT)


def find_blobs(content: bytes) -> dict[int, Blob]:
    """Return the blobs after the header, keyed by id. For duplicate ids, keep the last blob.

    The declared size is trusted whenever that many bytes remain, because a payload may itself
    contain bytes that look like a tag.
    """
    body = content.partition(HEADER_END)[2]
    blobs, end = {}, 0
    while tag := BLOB_TAG.search(body, end):
        start = tag.end() + body.startswith(b"\n", tag.end())
        size = _parse_bigint(tag[2])
        end = start + size
        if end > len(body):
            end_tag_offset = body.find(BLOB_END, start)
            end = end_tag_offset if end_tag_offset >= 0 else len(body)
        blobs[_parse_bigint(tag[1])] = Blob(
            tag[3].decode("utf-8", "ignore"), size, body[start:end]
        )
    return blobs


def data_blob_id(blobs: dict[int, Blob]) -> int | None:
    """Return the id of the blob that holds the sweep, or None if there is none."""
    return next((blob_id for blob_id in DATA_BLOB_IDS if blob_id in blobs), None)


def _iter_chunks(source: bytes, is_compressed: bool, size: int) -> Iterator[bytes]:
    """Yield ``size``-byte chunks (the last may be shorter); raise ``zlib.error`` if corrupt."""
    if not is_compressed:
        yield from (
            source[start : start + size] for start in range(0, len(source), size)
        )
        return
    decompressor = zlib.decompressobj()
    while not decompressor.eof:
        chunk = decompressor.decompress(source, size)
        if len(chunk) < size and not decompressor.eof:
            raise zlib.error("the stream is cut off")
        source = decompressor.unconsumed_tail
        yield chunk


def _inspect_blob_data(source: bytes, is_compressed: bool) -> BlobData:
    size, crc32, head = 0, 0, b""
    for chunk in _iter_chunks(source, is_compressed, _CHUNK_BYTES):
        size = size + len(chunk)
        crc32 = zlib.crc32(chunk, crc32)
        head = head or chunk
    return BlobData(size, crc32, head, source, is_compressed)


def unpack_blob(blob: Blob) -> BlobData | None:
    """Return a blob's data, or None if corrupt. ``qt`` is zlib, usually with a length prefix."""
    if blob.compression != "qt":
        return _inspect_blob_data(blob.payload, is_compressed=False)
    for stream in (blob.payload[QT_LENGTH_BYTES:], blob.payload):
        with suppress(zlib.error):
            return _inspect_blob_data(stream, is_compressed=True)
    return None


def _is_plausible(standard: Sweep) -> bool:
    (codes,) = standard.slices()
    span_dbz = (int(codes.max()) - int(codes.min())) / CODES_PER_DBZ[8 * codes.itemsize]
    return PLAUSIBLE_SPAN_DBZ[0] < span_dbz < PLAUSIBLE_SPAN_DBZ[1]


def read_sweep(content: bytes) -> Sweep:
    """Read the file's sweep using the first plausible standard layout.

    Falls back to 8-bit codes with the gate count derived from the data size.
    """
    blobs = find_blobs(content)
    blob_id = data_blob_id(blobs)
    if blob_id is None:
        raise UnusableFileError(
            "no_data_blob" if HEADER_END in content else "no_marker"
        )
    data = unpack_blob(blobs[blob_id])
    if data is None:
        raise UnusableFileError("corrupt_blob")
    bytes_per_ray = data.size // RAYS_PER_SWEEP
    if bytes_per_ray < MIN_GATES_PER_RAY:
        raise UnusableFileError("too_short")

    code_types = [np.dtype(name).newbyteorder("<") for name in CODE_TYPES]
    candidates = (
        Sweep(data, code_type, num_gates, structured=True)
        for num_gates in STANDARD_GATE_COUNTS
        for code_type in code_types
        if num_gates * code_type.itemsize <= bytes_per_ray
    )
    fallback = Sweep(data, np.dtype("uint8"), bytes_per_ray, structured=False)
    return next(filter(_is_plausible, candidates), fallback)
