"""Streaming sources for the input tables, read from a landing directory or replayed from storage."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from echofall.operators.partitioning import estimate_size_bytes, estimate_task_count
from echofall.sources.tables import SCHEMAS, read_table, table_path
from echofall.storage import files
from echofall.storage.scratch import resolve_output_dir
from echofall.streaming.product import StreamingProduct

BYTES_PER_BATCH = 8 << 30
MIN_REPLAY_BATCHES = 3
_MIN_FILE_BYTES = 256 * 1024

# By default, Spark's file source ignores files more than a week older than the newest file.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using an input table's schema.

    Files are read regardless of age. Each micro-batch reads whole files up to ``bytes_per_batch``,
    and always at least one file.
    """
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, **_NO_FILE_AGE_LIMIT_OPTIONS
    )
    return reader.schema(SCHEMAS[table_name]).parquet(folder)


def _append_missing_rows(df: DataFrame, replay_dir: str) -> None:
    """Atomically append the rows missing from ``replay_dir`` as a new multi-file subdirectory."""
    spark = df.sparkSession
    max_files_per_batch = 1 + estimate_size_bytes(df) // (
        MIN_REPLAY_BATCHES * _MIN_FILE_BYTES
    )
    num_files = MIN_REPLAY_BATCHES * min(max_files_per_batch, estimate_task_count(df))
    rows_per_file = math.ceil(df.count() / num_files)
    existing_dirs = files.list_names(spark, replay_dir, "rows-")
    if existing_dirs:
        df = df.exceptAll(spark.read.schema(df.schema).parquet(f"{replay_dir}/rows-*"))
        if df.isEmpty():
            return
    staging_dir = f"{files.create_temp_dir(spark, replay_dir, '_draft')}/rows"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir)
    files.move(spark, staging_dir, f"{replay_dir}/rows-{len(existing_dirs)}")


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    folder: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Replay a stored table in several micro-batches to backfill a streaming product.

    A restart picks up the rows added since the last run. A directory is streamed in place and must
    only grow by adding files. A single file cannot be split into micro-batches, so its rows are
    copied into ``folder``.
    """
    path = stream_path = table_path(spark, data_dir, table_name)
    if not files.is_directory(spark, path):
        path = f"{folder}/_replay/{table_name}"
        stream_path = f"{path}/rows-*"
        _append_missing_rows(read_table(spark, data_dir, table_name), path)
    # File sizes vary slightly, so give each batch some headroom above an even split.
    target_bytes = math.ceil(
        files.get_total_bytes(spark, path) / (MIN_REPLAY_BATCHES - 0.5)
    )
    return read_table_stream(
        spark, stream_path, table_name, min(max(target_bytes, 1), bytes_per_batch)
    )


def replay_rays(
    product: StreamingProduct,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    """Replay the stored ray feed through a product, and return its final result."""
    folder = f"{resolve_output_dir(spark, output_dir)}/{product.table.name}"
    return product.catch_up(replay_table(spark, data_dir, "ray_feed", folder), folder)
