"""Write rain maps as PNG files with a shared palette, and read per-class statistics from them."""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from echofall.functions.arrow import map_values
from echofall.operators.rendering import PIXEL_CLASSES
from echofall.session import clone_session
from echofall.sinks.named_files import (
    volume_file_name,
    parse_volume_key_from_path,
    write_encoded_files,
)
from echofall.storage import files
from echofall.storage.scratch import materialize

# RGBA colour of each pixel class, from transparent through blue and green to red.
COLOURS = dict(
    zip(
        PIXEL_CLASSES,
        ["00000000", "d9d9d9ff", "6baed6ff", "31a354ff", "fd8d3cff", "cb181dff"],
    )
)

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# IHDR fields: 8-bit indexed colour, standard compression and filter methods, no interlacing.
_PIXEL_FORMAT = bytes([8, 3, 0, 0, 0])
# With so few colours, zlib's higher levels spend most of their time comparing identical runs.
_ZLIB_LEVEL = 3

# Images are only a few KB each. Spark's default file open cost would create a task per 32 files.
_SMALL_FILE_SCAN_CONF = {"spark.sql.files.openCostInBytes": 64 << 10}


def _encode_png(pixels: bytes) -> bytes:
    size = math.isqrt(len(pixels))
    palette = [bytes.fromhex(colour) for colour in COLOURS.values()]
    # Prefix each scanline with filter type 0 (no filtering).
    scanlines = np.pad(
        np.frombuffer(pixels, np.uint8).reshape(size, size), ((0, 0), (1, 0))
    )
    chunks = [
        b"IHDR" + struct.pack(">II", size, size) + _PIXEL_FORMAT,
        b"PLTE" + b"".join(colour[:3] for colour in palette),
        b"tRNS" + bytes(colour[3] for colour in palette),
        b"IDAT" + zlib.compress(scanlines.tobytes(), _ZLIB_LEVEL),
        b"IEND",
    ]
    return _PNG_SIGNATURE + b"".join(
        (len(chunk) - 4).to_bytes(4) + chunk + zlib.crc32(chunk).to_bytes(4)
        for chunk in chunks
    )


def _encode_images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = pa.array(
            (_encode_png(pixels.as_py()) for pixels in batch["pixels"]), pa.binary()
        )
        is_last = pa.repeat(True, len(batch))
        yield pa.record_batch(
            {"name": batch["name"], "content": contents, "is_last": is_last}
        )


def _compute_class_totals(pixels: np.ndarray) -> list[list[int]]:
    """Return per-class pixel counts and x and y coordinate sums, using run-length encoding."""
    is_run_start = np.ones(pixels.shape, bool)
    is_run_start[:, 1:] = pixels[:, 1:] != pixels[:, :-1]
    starts = np.flatnonzero(is_run_start)
    lengths, (y, x) = np.diff(starts, append=pixels.size), np.divmod(
        starts, pixels.shape[1]
    )
    run_totals = (lengths, lengths * (2 * x + lengths - 1) // 2, lengths * y)
    return [
        np.bincount(pixels[y, x], weights).astype(np.int64).tolist()
        for weights in run_totals
    ]


def _measure_classes(content: bytes) -> list[dict]:
    """Return the pixel count and centroid of each class in a PNG produced by ``_encode_png``."""
    chunks, offset = {}, len(_PNG_SIGNATURE)
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type], offset = (
            content[offset + 8 : offset + 8 + length],
            offset + 12 + length,
        )
    width, height = struct.unpack_from(">II", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, 1 + width
    )
    totals = _compute_class_totals(scanlines[:, 1:])
    return [
        {
            "category": name,
            "pixels": count,
            "mean_x": x_sum / count,
            "mean_y": y_sum / count,
        }
        for name, count, x_sum, y_sum in zip(PIXEL_CLASSES, *totals)
        if count
    ]


def write_images(images: DataFrame, folder: str) -> None:
    """Write one PNG per row from ``render_sweeps``, plus a ``legend.json`` file."""
    named_images = images.select(volume_file_name(".png").alias("name"), "pixels")
    write_encoded_files(named_images, _encode_images, folder)
    legend = {name: f"#{colour}" for name, colour in COLOURS.items()}
    files.write_json(images.sparkSession, f"{folder}/legend.json", legend)


def read_image_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the PNG files and return the pixel count and centroid per image and ``category``."""
    reader = clone_session(spark, _SMALL_FILE_SCAN_CONF).read
    images = reader.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.png"
    )
    stats_schema = "array<struct<category: string, pixels: bigint, mean_x: double, mean_y: double>>"
    stats = images.withColumn(
        "classes", map_values(_measure_classes, "content", stats_schema)
    )
    classes = stats.select(*parse_volume_key_from_path("path"), inline("classes"))
    return materialize(classes, "image-classes", spark)
