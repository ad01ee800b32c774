"""Write files with custom names directly from the executors.

Spark's built-in sinks name files after tasks and cannot write raw bytes. Here each task writes to a
hidden temporary file and renames it on completion, so failed or retried tasks never expose partial
files.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    element_at,
    lit,
    regexp_replace,
    split,
    substr,
    url_decode,
    url_encode,
)

from echofall.functions.arrow import split_batches_by_marker
from echofall.functions.times import format_compact_time
from echofall.sources.file_listing import SITE_FOLDER_PREFIX
from echofall.storage import files
from echofall.storage.scratch import is_local
from echofall.storage.worker_files import open_file_system

log = logging.getLogger(__name__)


def site_relative_path(*name_parts: Column) -> Column:
    """Build a file path under the site's folder, URL-encoding the site id to make it path-safe."""
    return concat(lit(SITE_FOLDER_PREFIX), url_encode("site_id"), lit("/"), *name_parts)


def volume_file_name(ending: str) -> Column:
    """Build a volume's relative file path, e.g. ``site_id=north/20220304T050000.json``."""
    return site_relative_path(format_compact_time("volume_time"), lit(ending))


def parse_volume_key_from_path(path_col: str) -> list[Column]:
    """Extract ``site_id`` and ``volume_time`` from paths built by ``volume_file_name``."""
    folder, name = (element_at(split(path_col, "/"), index) for index in (-2, -1))
    site = url_decode(substr(folder, lit(len(SITE_FOLDER_PREFIX) + 1)))
    time = regexp_replace(name, r"(.+)(..)(..)T(..)(..)(.+)\.\w+", "$1-$2-$3 $4:$5:$6")
    return [site.alias("site_id"), time.cast("timestamp_ntz").alias("volume_time")]


def _concat_contents(contents: pa.Array) -> pa.Buffer:
    list_array = pa.ListArray.from_arrays([0, len(contents)], contents)
    return pc.binary_join(list_array, pa.scalar(b"", contents.type))[0].as_buffer()


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, compression: str | None = None
) -> Iterator[pa.RecordBatch]:
    file_system, root = open_file_system(folder)
    sizes = []
    for name, chunks in split_batches_by_marker(batches, "name"):
        parent = posixpath.dirname(f"{root}/{name}")
        temp_path = f"{parent}/.{uuid.uuid4().hex}"
        file_system.create_dir(parent)
        with file_system.open_output_stream(temp_path, compression) as stream:
            for chunk in chunks:
                stream.write(_concat_contents(chunk["content"]))
            sizes.append(stream.tell())
        # When a task fails or is killed, its input ends without an error, so check for truncation.
        if not chunk["is_last"][-1].as_py():
            raise EOFError(f"The content of {name} was cut off")
        file_system.move(temp_path, f"{root}/{name}")
    yield pa.record_batch([pa.array(sizes, pa.int64())], ["size_bytes"])


def write_named_files(
    chunks: DataFrame, folder: str, compression: str | None = None
) -> int:
    """Write ``name`` and ``content`` rows as files under ``folder`` and return the file count.

    Rows with a null name are appended to the previous row's file, through the row marked
    ``is_last``, so a large file need not fit in a single value. The folder overwrites any previous
    output. ``_written.json`` is written once all files are complete and records their total size
    before ``compression``.
    """
    chunks = chunks.select("name", col("content").cast("binary"), "is_last")
    return write_encoded_files(chunks, iter, folder, compression)


def write_encoded_files(
    df: DataFrame,
    encode: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    folder: str,
    compression: str | None = None,
) -> int:
    """Convert rows to file chunks with ``encode`` and write them as ``write_named_files`` does.

    The same worker writes each chunk as soon as it is encoded, so files never accumulate in memory.
    """
    spark = df.sparkSession
    if files.qualify_path(spark, folder).startswith("file:") and not is_local(spark):
        log.warning(
            "%s must be a mount that all executors share, or its files scatter", folder
        )
    with files.replacing(spark, folder) as target:
        root = files.qualify_path(spark, target)

        def encode_and_write(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _write_partition(encode(batches), root, compression)

        totals = (
            df.mapInArrow(encode_and_write, "size_bytes bigint")
            .agg(count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
            .first()
        )
        files.write_json(spark, f"{target}/_written.json", totals.asDict())
    return totals["files"]
