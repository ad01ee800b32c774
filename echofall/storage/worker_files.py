"""File access from Python workers, where Spark's Hadoop FileSystem API is unavailable."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

NOT_FOUND, UNREADABLE = "not_found", "unreadable"

# A Spark row must be smaller than 2 GiB.
MAX_FILE_BYTES = 2**31 - 2**20

_BYTES_PER_BATCH = 16 << 20
_READ_RESULT_SCHEMA = pa.schema(
    {"content": pa.binary(), "read_failure": pa.string(), "error": pa.string()}
)


def open_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path with a scheme to a PyArrow file system and the path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def split_root(path: str) -> tuple[str, str]:
    """Split a path into its root (scheme and authority, empty if absent) and the remainder."""
    return re.fullmatch(
        r"([a-z][\w+.-]*:(?=/)(?://[^/]*)?|)(.*)", path, re.DOTALL
    ).groups()


class FileSystemCache:
    """Cache for ``open_file_system`` that reuses one connection per bucket or server."""

    def __init__(self) -> None:
        self._opened: dict[str, tuple[fs.FileSystem, str]] = {}

    def resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        root, rest = split_root(path)
        if root not in self._opened:
            self._opened[root] = open_file_system(f"{root}/")
        file_system, base_path = self._opened[root]
        return file_system, base_path.rstrip("/") + rest


def _read_file(file_system: fs.FileSystem, path: str) -> dict:
    try:
        with file_system.open_input_file(path) as file:
            if file.size() > MAX_FILE_BYTES:
                raise OSError(
                    f"{path} has {file.size()} bytes, more than a row can hold"
                )
            return {"content": file.read()}
    except OSError as error:
        failure = NOT_FOUND if isinstance(error, FileNotFoundError) else UNREADABLE
        return {"content": b"", "read_failure": failure, "error": str(error)}


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()
    for batch in batches:
        results, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            results.append(_read_file(*fs_cache.resolve(path)))
            buffered_bytes += len(results[-1]["content"])
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                input_slice = batch[end - len(results) : end]
                columns = (
                    input_slice.columns
                    + pa.RecordBatch.from_pylist(results, _READ_RESULT_SCHEMA).columns
                )
                yield pa.record_batch(
                    columns, input_slice.schema.names + _READ_RESULT_SCHEMA.names
                )
                results, buffered_bytes = [], 0


def with_file_content(files: DataFrame) -> DataFrame:
    """Add a ``content`` column by reading each row's ``path`` in the task that processes the row.

    A read error does not fail the task. Instead, ``content`` is empty, ``read_failure`` is
    ``not_found`` or ``unreadable``, and ``error`` holds the error message.
    """
    return files.mapInArrow(
        _read_files,
        StructType([*files.schema, *from_arrow_schema(_READ_RESULT_SCHEMA)]),
    )
