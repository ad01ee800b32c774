"""Write web pages as WARC files (ISO 28500) and scan for records, even in corrupt files.

Files are streamed, so neither a file nor a record has to fit in memory to be scanned.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_string, lit, regexp_replace, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from echofall.llm.expressions import or_empty
from echofall.sinks.named_files import write_named_files

RECORDS_PER_FILE = 20_000

# Header of a "resource" record, which stores a page without its HTTP request and response headers.
_HEADER_TEMPLATE = (
    "WARC/1.1\r\n"
    "WARC-Type: resource\r\n"
    "WARC-Record-ID: <urn:page:%s>\r\n"
    "WARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\n"
    "WARC-Block-Digest: sha256:%s\r\n"
    "Content-Type: text/html; charset=utf-8\r\n"
    "Content-Length: %s\r\n"
    "\r\n"
)
_BLANK_LINE = b"\r\n\r\n"
_WARC_START = b"WARC/1."
_GZIP_START = b"\x1f\x8b\x08"

_FILE_PART_SCHEMA = pa.schema(
    {"name": pa.string(), "content": pa.binary(), "is_last": pa.bool_()}
)
_CHUNK_BYTES = 8 << 10
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def _build_record(captured_at: datetime) -> Column:
    body = or_empty("html").cast("binary")
    uri = regexp_replace(or_empty("url"), r"[\r\n]", "")
    date = lit(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"))
    header = format_string(
        _HEADER_TEMPLATE, "page_id", date, uri, sha2(body, 256), F.length(body)
    )
    return concat(header.cast("binary"), body, lit(_BLANK_LINE))


def _pack_files(
    batches: Iterator[pa.RecordBatch], records_per_file: int, compression: int
) -> Iterator[pa.RecordBatch]:
    """Compress a partition's records into parts of its own files, for ``write_named_files``."""
    partition_id = TaskContext.get().partitionId()
    record_count = 0
    for batch in batches:
        parts = []
        for record in batch["record"]:
            file_index, record_index = divmod(record_count, records_per_file)
            name = (
                None
                if record_index
                else f"pages-{partition_id:05d}-{file_index:04d}.warc.gz"
            )
            content = gzip.compress(record.as_py(), compression, mtime=0)
            record_count = record_count + 1
            is_last = record_count % records_per_file == 0
            parts.append({"name": name, "content": content, "is_last": is_last})
        yield pa.RecordBatch.from_pylist(parts, _FILE_PART_SCHEMA)
    if record_count % records_per_file:
        yield pa.RecordBatch.from_pylist(
            [{"content": b"", "is_last": True}], _FILE_PART_SCHEMA
        )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    records_per_file: int = RECORDS_PER_FILE,
    compression: int = 1,
) -> int:
    """Write ``page_id``, ``url`` and ``html`` rows as ``.warc.gz`` files; return the file count.

    Each task writes its own partition, so there is no shuffle. Each record is a separate gzip
    member, and the same pages in the same order produce identical bytes. A null URL or page is
    written as empty, line breaks are stripped from URLs, and duplicate rows are kept. Pages are
    never truncated, and empty input produces no files. ``captured_at`` is in UTC.
    """
    pack = partial(
        _pack_files, records_per_file=records_per_file, compression=compression
    )
    records = pages.select(_build_record(captured_at).alias("record"))
    return write_named_files(
        records.mapInArrow(pack, from_arrow_schema(_FILE_PART_SCHEMA)), folder
    )


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"(?i)\r\n" + name + rb":[ \t]*([^\r\n]*)", header)
    return match[1].decode(errors="replace") if match else None


def _parse_content_length(header: bytes) -> int | None:
    length = _get_header_field(header, b"Content-Length") or ""
    return int(length) if re.fullmatch(r"[0-9]{1,18} *", length) else None


def _verify_block_digest(header: bytes, chunks: Iterator[bytes]) -> bool | None:
    """Check the block against the header's hex or base32 digest; return None if unverifiable."""
    algorithm, _, expected = (
        (_get_header_field(header, b"WARC-Block-Digest") or "").lower().partition(":")
    )
    algorithm = algorithm.replace("-", "")
    remaining = _parse_content_length(header)
    if algorithm not in _DIGEST_ALGORITHMS or remaining is None:
        return None
    digest = hashlib.new(algorithm)
    for chunk in chunks:
        digest.update(chunk[:remaining])
        remaining = max(remaining - len(chunk), 0)
    base32_digest = base64.b32encode(digest.digest()).decode().lower().rstrip("=")
    return expected.rstrip("= ") in (digest.hexdigest(), base32_digest)


def _read_compressed_record(
    stream: BinaryIO, offset: int
) -> tuple[int, bytes, bool | None] | None:
    """Read the gzipped record at ``offset``.

    Return its end offset, header and digest check result, or None if there is no valid record.
    """
    stream.seek(offset)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    buffer = b""

    def decompress_chunks() -> Iterator[bytes]:
        while not decompressor.eof and (chunk := stream.read(_CHUNK_BYTES)):
            yield decompressor.decompress(chunk)

    try:
        for chunk in decompress_chunks():
            buffer += chunk
            if _BLANK_LINE in buffer or not _WARC_START.startswith(
                buffer[: len(_WARC_START)]
            ):
                break
        header, _, block_prefix = buffer.partition(_BLANK_LINE)
        is_verified = _verify_block_digest(
            header, chain([block_prefix], decompress_chunks())
        )
        deque(decompress_chunks(), maxlen=0)
    except zlib.error:
        return None
    if not decompressor.eof or not header.startswith(_WARC_START):
        return None
    return stream.tell() - len(decompressor.unused_data), header, is_verified


def _read_plain_record(
    stream: BinaryIO, offset: int
) -> tuple[int, bytes, bool | None] | None:
    """Like ``_read_compressed_record``, for an uncompressed record with a correct Content-Length."""
    file_size = stream.seek(0, io.SEEK_END)
    stream.seek(offset)
    if stream.read(len(_WARC_START)) != _WARC_START:
        return None
    header_end = next(
        _find_marker_offsets(stream, _BLANK_LINE, offset, file_size), offset
    )
    header = b"".join(_read_chunks(stream, offset, header_end))
    block_start = header_end + len(_BLANK_LINE)
    length = _parse_content_length(header)
    if length is None or (end := block_start + length + len(_BLANK_LINE)) > file_size:
        return None
    if b"".join(_read_chunks(stream, block_start + length, end)) != _BLANK_LINE:
        return None
    return (
        end,
        header,
        _verify_block_digest(header, _read_chunks(stream, block_start, end)),
    )


def _read_chunks(stream: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    stream.seek(start)
    for offset in range(start, end, _CHUNK_BYTES):
        yield stream.read(min(_CHUNK_BYTES, end - offset))


def _find_marker_offsets(
    stream: BinaryIO, marker: bytes, start: int, end: int
) -> Iterator[int]:
    for offset in range(start, end, _CHUNK_BYTES):
        stream.seek(offset)
        for match in re.finditer(
            re.escape(marker), stream.read(_CHUNK_BYTES + len(marker) - 1)
        ):
            yield offset + match.start()


def _hash_byte_range(stream: BinaryIO, start: int, end: int) -> bytes:
    digest = hashlib.sha256()
    for chunk in _read_chunks(stream, start, end):
        digest.update(chunk)
    return digest.digest()


def scan_records(stream: BinaryIO, is_compressed: bool) -> Iterator[dict]:
    """Split a file into records and the unreadable byte ranges between them, covering every byte.

    Each entry has its ``offset``, ``length``, the ``digest`` of its stored bytes, ``is_readable``,
    and the ``record_id`` and ``target_uri`` from its header. ``is_verified`` indicates whether the
    block matches the digest in the header, and is None if the header has no usable digest.
    """
    read_record: Callable = (
        _read_compressed_record if is_compressed else _read_plain_record
    )
    marker = _GZIP_START if is_compressed else _WARC_START
    offset, file_size = 0, stream.seek(0, io.SEEK_END)
    while offset < file_size:
        if record := read_record(stream, offset):
            end, header, is_verified = record
        else:
            candidate_offsets = _find_marker_offsets(
                stream, marker, offset + 1, file_size
            )
            end = next(
                (start for start in candidate_offsets if read_record(stream, start)),
                file_size,
            )
            header, is_verified = b"", None
        yield {
            "offset": offset,
            "length": end - offset,
            "digest": _hash_byte_range(stream, offset, end),
            "is_readable": record is not None,
            "is_verified": is_verified,
            "record_id": _get_header_field(header, b"WARC-Record-ID"),
            "target_uri": _get_header_field(header, b"WARC-Target-URI"),
        }
        offset = end
