"""Incremental gate table load for new, late and duplicate files. Each run commits in one swap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from echofall.columns import DBZ
from echofall.operators.deliveries import (
    FILE_KEY,
    inspect_deliveries,
    newest_usable,
    number_sweeps,
    rejected,
    with_scan_name,
)
from echofall.operators.geolocation import BEAM_SITE_COLUMNS, decode_gates
from echofall.operators.partitioning import split_by_arrival, estimate_tasks_for_sweeps
from echofall.operators.sites import with_site_settings
from echofall.sinks.parquet import GATE_FILE_OPTIONS
from echofall.sources.tables import SCHEMAS, read_table
from echofall.storage.partitions import (
    DATE_SITE_PARTITIONING,
    PartitionedTable,
    partition_by_month,
)
from echofall.storage.scratch import materialize, resolve_output_dir
from echofall.storage.swap import Swap, swapping

# Sweeps are keyed by file name because sweep numbers change as more of a scan's files arrive.
GATES = PartitionedTable(
    "gates",
    """site_id string, file_name string, file_id bigint, volume_time timestamp_ntz, moment string,
    sweep_time timestamp_ntz, elevation double, ray_idx int, gate_idx int, azimuth double,
    range_km double, height_km double, reflectivity_dbz double, latitude double,
    longitude double""",
    DATE_SITE_PARTITIONING,
    GATE_FILE_OPTIONS,
)
PROCESSED_DELIVERIES = PartitionedTable(
    "deliveries",
    """file_id bigint, site_id string, file_name string, received_at timestamp_ntz,
    volume_time timestamp_ntz, reason string""",
    partition_by_month("volume_time"),
)
QUARANTINED_FILES = PartitionedTable(
    "quarantine",
    f"{SCHEMAS['volume_files']}, reason string",
    partition_by_month("received_at"),
)


def _upsert_sweeps(
    swap: Swap, incoming: DataFrame, processed: DataFrame, sites: DataFrame | None
) -> None:
    """Decode and upsert incoming deliveries that are the latest valid version of their file."""
    existing = processed.filter(col("reason").isNull()).join(incoming, FILE_KEY, "semi")
    latest = newest_usable(existing.unionByName(incoming.select(*processed.columns)))
    upserts = incoming.join(latest, "file_id", "semi")
    stale_partitions = GATES.partitions_of(upserts.join(existing, FILE_KEY, "semi"))
    unchanged = GATES.read(swap.spark, swap.folder, stale_partitions).join(
        upserts, FILE_KEY, "anti"
    )
    GATES.replace(swap, stale_partitions, unchanged, arranged=True)

    # Sort files by the table's partition columns so the decoded gates reach the writer pre-sorted.
    sort_keys = [
        *map(expr, GATES.partition_by.values()),
        "site_id",
        "moment",
        "file_name",
    ]
    sweep_files = (
        with_site_settings(upserts, sites, BEAM_SITE_COLUMNS)
        .repartitionByRange(estimate_tasks_for_sweeps(incoming), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    GATES.append(swap, decode_gates(sweep_files), arranged=True)


def upsert_deliveries(
    deliveries: DataFrame, sites: DataFrame | None, folder: str
) -> None:
    """Upsert unprocessed deliveries into the gate store, replacing whole sweeps.

    New sweeps are appended. Replacing a sweep rewrites only its date and site-bucket partition.
    """
    spark = deliveries.sparkSession
    with swapping(spark, folder) as swap:
        month_partitions = PROCESSED_DELIVERIES.partitions_of(
            with_scan_name(deliveries)
        )
        processed = PROCESSED_DELIVERIES.read(spark, folder, month_partitions)
        unprocessed = deliveries.join(processed, "file_id", "anti")
        incoming = materialize(inspect_deliveries(unprocessed), "inspected")
        if not incoming.isEmpty():
            PROCESSED_DELIVERIES.append(swap, incoming)
            QUARANTINED_FILES.append(swap, rejected(incoming))
            _upsert_sweeps(swap, incoming, processed, sites)


def read_current_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored gates and add each file's current ``sweep_number``."""
    sweep_numbers = number_sweeps(
        newest_usable(PROCESSED_DELIVERIES.read(spark, folder))
    )
    return GATES.read(spark, folder).join(
        sweep_numbers.select("file_id", "sweep_number"), "file_id"
    )


def gate_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Upsert deliveries into the gate table in batches and return one summary row per sweep."""
    folder = f"{resolve_output_dir(spark, output_dir)}/gate_store"
    sites = read_table(spark, data_dir, "radar_sites")
    for batch in split_by_arrival(read_table(spark, data_dir, "volume_files"), runs):
        upsert_deliveries(batch, sites, folder)
    return (
        GATES.read(spark, folder)
        .groupBy(*FILE_KEY, "file_id")
        .agg(
            count("*").alias("gates"),
            count(DBZ).alias("valid_gates"),
            avg(DBZ).alias("mean_dbz"),
            F.max("latitude").alias("max_latitude"),
        )
    )
