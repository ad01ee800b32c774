"""Jobs that inspect raw volume files without converting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from echofall.columns import SWEEP_KEY
from echofall.functions.reflectivity import code_to_dbz
from echofall.operators import decoding, deliveries
from echofall.sinks.parquet import write_table
from echofall.sources.tables import read_table
from echofall.storage.scratch import resolve_output_dir


def _read_volume_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "volume_files")


def volume_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deliveries with the time and moment from their file names, identifying redeliveries."""
    return deliveries.delivery_history(_read_volume_files(spark, data_dir))


def scan_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each scan's three files have arrived, and the reflectivity file's latency."""
    return deliveries.scan_arrivals(_read_volume_files(spark, data_dir))


def volume_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the version, type, owner and scan time from each header, including corrupt files."""
    return decoding.with_header(
        _read_volume_files(spark, data_dir).filter(decoding.has_header())
    ).select("file_id", "version", "volume_type", "owner", "sweep_time", "time_source")


def blob_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate, decompress and checksum each file's blobs, and flag the one containing the sweep."""
    return decoding.list_blobs(_read_volume_files(spark, data_dir))


def decode_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the sweep shape, raw code data type and dBZ range of each decodable file."""
    layouts = decoding.with_layout(
        _read_volume_files(spark, data_dir).select("file_id", "content")
    )
    return layouts.filter(col("failure").isNull()).drop(
        "content", "failure", "num_rays"
    )


def decode_rays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack each decodable file into one row per ray, with its raw codes and maximum dBZ."""
    rays = decoding.unpack_rays(
        _read_volume_files(spark, data_dir).select("file_id", "content")
    )
    return rays.select(
        "file_id", "ray_idx", "codes", code_to_dbz(array_max("codes")).alias("max_dbz")
    )


def volume_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Put every delivery that cannot be converted into ``quarantine.parquet``, with the reason."""
    rejected_files = deliveries.rejected(
        deliveries.inspect_deliveries(_read_volume_files(spark, data_dir))
    )
    quarantine = write_table(
        rejected_files, f"{resolve_output_dir(spark, output_dir)}/quarantine.parquet"
    )
    return quarantine.select("file_id", *deliveries.FILE_KEY, "reason")


def sweep_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each scan's latest usable deliveries into a volume of numbered, timestamped sweeps."""
    latest_files = deliveries.newest_usable(
        deliveries.inspect_deliveries(_read_volume_files(spark, data_dir))
    )
    return deliveries.number_sweeps(latest_files).select(
        *SWEEP_KEY, "file_id", "file_name", "moment", "sweep_time"
    )
