"""Restore stored deliveries to the raw file layout that ``sources.volume_folder`` reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from echofall.functions.scan_times import name_time
from echofall.functions.times import format_compact_time
from echofall.sinks.named_files import site_relative_path, write_named_files
from echofall.sources.volume_folder import NAMES_TABLE, STAND_IN_NAME


def write_volume_folder(deliveries: DataFrame, folder: str) -> int:
    """Write one file per delivery, prefixed with its arrival time and id; return the file count.

    An invalid file name may be too long for a path or be skipped by Spark's file listing. It is
    replaced with a placeholder and stored in full in the folder's file name lookup table.
    """
    has_invalid_name = name_time("file_name").isNull()
    path = site_relative_path(
        concat_ws(
            "_",
            format_compact_time("received_at"),
            col("file_id").cast("string"),
            when(has_invalid_name, STAND_IN_NAME).otherwise(col("file_name")),
        )
    )
    chunks = deliveries.select(
        path.alias("name"), "content", lit(True).alias("is_last")
    )
    file_count = write_named_files(chunks, folder)
    invalid_names = deliveries.filter(has_invalid_name).select("file_id", "file_name")
    invalid_names.write.parquet(f"{folder}/{NAMES_TABLE}")
    return file_count
