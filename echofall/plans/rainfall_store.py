"""A persisted rainfall table whose volumes can be reprocessed with new settings.

Each update is committed in a single swap.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, to_date

from echofall.columns import CATEGORY, DBZ, VOLUME_KEY
from echofall.operators import export_requests
from echofall.operators.statistics import rate_summary_aggregates
from echofall.operators.surface import RAINFALL_SCHEMA, rain_points, with_altitude
from echofall.plans.inputs import Archive
from echofall.plans.rainfall import settings_columns
from echofall.sources.selection import TableSource
from echofall.storage.partitions import (
    DATE_SITE_PARTITIONING,
    PartitionedTable,
    partition_by_month,
)
from echofall.storage.scratch import materialize, resolve_output_dir
from echofall.storage.swap import swapping

RAINFALL = PartitionedTable("rainfall", RAINFALL_SCHEMA, DATE_SITE_PARTITIONING)
VOLUME_SETTINGS = PartitionedTable(
    "volume_settings",
    """site_id string, volume_time timestamp_ntz, zr_relation string, min_reflectivity double,
    max_reflectivity double, request_id bigint, requested_at timestamp_ntz""",
    partition_by_month("volume_time"),
)


def _collect_volume_dates(volumes: DataFrame) -> list[date]:
    return [
        day for (day,) in volumes.select(to_date("volume_time")).distinct().collect()
    ]


def add_new_volumes(archive: Archive, folder: str) -> None:
    """Append the points and settings of archive volumes that are not yet in the store."""
    null_request_columns = {
        "request_id": lit(None).cast("bigint"),
        "requested_at": lit(None).cast("timestamp_ntz"),
    }
    with swapping(archive.spark, folder) as swap:
        existing_volumes = VOLUME_SETTINGS.read(archive.spark, folder)
        new_volumes = materialize(
            archive.chosen.join(existing_volumes, VOLUME_KEY, "anti"), "new-volumes"
        )
        if days := _collect_volume_dates(new_volumes):
            points = rain_points(
                archive.on_days(days).gates, new_volumes, archive.settings
            )
            RAINFALL.append(swap, with_altitude(archive.at_site(points)))
            settings = settings_columns(archive.settings) | null_request_columns
            VOLUME_SETTINGS.append(swap, new_volumes.withColumns(settings))


def _find_pending_reruns(requests: DataFrame, settings: DataFrame) -> DataFrame:
    """Return each stored volume's latest request, unless it or a newer one was already applied."""
    request_order = struct("requested_at", "request_id")
    requests = export_requests.effective_requests(requests)
    latest_requests = (
        requests.groupBy(*VOLUME_KEY)
        .agg(
            max_by(struct(*requests.drop(*VOLUME_KEY).columns), request_order).alias(
                "latest"
            )
        )
        .select(*VOLUME_KEY, "latest.*")
    )
    applied_requests = settings.select(*VOLUME_KEY, request_order.alias("applied"))
    return (
        latest_requests.join(applied_requests, VOLUME_KEY)
        .filter(request_order > col("applied"))
        .drop("applied")
    )


def apply_reruns(requests: DataFrame, archive: Archive, folder: str) -> None:
    """Replace all stored points of each volume whose latest request is newer than its settings."""
    with swapping(archive.spark, folder) as swap:
        pending_reruns = _find_pending_reruns(
            requests, VOLUME_SETTINGS.read(archive.spark, folder)
        )
        reruns = materialize(pending_reruns, "reruns")
        if days := _collect_volume_dates(reruns):
            archive = archive.on_days(days)
            echoes = export_requests.select_requested_echoes(
                archive.gates, archive.chosen, archive.table("radar_sites"), reruns
            )
            points = export_requests.apply_row_settings(echoes.join(reruns, VOLUME_KEY))
            RAINFALL.upsert(swap, points, VOLUME_KEY, outdated=reruns)
            VOLUME_SETTINGS.upsert(swap, reruns, VOLUME_KEY)


def rainfall_reprocess(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Reprocess only the requested volumes of the stored rainfall table with new settings.

    New archive volumes are appended first. Returns statistics for the updated table by volume and
    intensity class, with the ID of the request whose settings were applied.
    """
    folder = f"{resolve_output_dir(spark, output_dir)}/rainfall_store"
    archive = Archive(spark, data_dir)
    add_new_volumes(archive, folder)
    apply_reruns(archive.table("rain_requests"), archive, folder)

    class_stats = (
        RAINFALL.read(spark, folder)
        .groupBy(*VOLUME_KEY, CATEGORY)
        .agg(*rate_summary_aggregates(), F.min(DBZ).alias("min_dbz"))
    )
    return class_stats.join(VOLUME_SETTINGS.read(spark, folder), VOLUME_KEY).select(
        *VOLUME_KEY,
        CATEGORY,
        "request_id",
        col("zr_relation").alias("relation_used"),
        "points",
        "mean_rate",
        "min_dbz",
    )
