"""Streaming ingestion of raw volume files into rainfall points.

The three outputs are append-only, so they are plain Parquet tables partitioned by batch ID. A batch
replayed after a restart overwrites its own partitions, which gives exactly-once output per file.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    radians,
    tan,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from echofall.columns import DBZ, RATE, REFLECTIVITY_MOMENT
from echofall.functions.reflectivity import HEAVY_RATE, is_in_dbz_range
from echofall.operators.deliveries import FILE_KEY, inspect_deliveries, rejected
from echofall.operators.geolocation import decode_gates
from echofall.operators.partitioning import estimate_task_count
from echofall.operators.sites import with_site_settings
from echofall.operators.surface import (
    RAINFALL_COLUMNS,
    with_altitude,
    with_rain_rate_and_class,
)
from echofall.settings import OPERATIONAL_RAIN, RainSettings
from echofall.sinks.parquet import write_run_metadata, write_table
from echofall.sources.selection import TableSource
from echofall.sources.tables import read_sites, read_table
from echofall.sources.volume_folder import watch_volume_folder
from echofall.storage.files import exists
from echofall.storage.scratch import materialized, resolve_output_dir
from echofall.storage.worker_files import with_file_content
from echofall.streaming.product import (
    EVENT_TIME,
    deduplicate_stream,
    start_foreach_batch,
    with_event_time,
)
from echofall.streaming.replay import replay_table

_OUTPUT_TABLES = ("points", "quarantine", "outcomes")


def extract_rainfall_points(
    files: DataFrame, sites: DataFrame | None, settings: RainSettings
) -> DataFrame:
    """Extract rainfall points from validated reflectivity files, tagged with their ``file_id``.

    The sweep number is omitted because it depends on files that may not have arrived yet. Files
    are decoded in their current partitions, without a shuffle.
    """
    sweep_files = with_site_settings(files, sites).withColumns(
        {
            "elevation_angle": col("elevation"),
            "beam_slope": tan(radians("elevation")),
            "timestamp": col("sweep_time"),
        }
    )
    gates = decode_gates(sweep_files)
    points = with_altitude(
        with_rain_rate_and_class(gates.filter(is_in_dbz_range(DBZ, settings)), settings)
    )
    return points.select(
        "file_id", *(name for name in RAINFALL_COLUMNS if name != "sweep_number")
    )


def _ingest_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    sites: DataFrame | None,
    folder: str,
    settings: RainSettings,
) -> None:
    outcome = coalesce(
        "reason",
        when(col("moment") == REFLECTIVITY_MOMENT, "ok").otherwise("not_reflectivity"),
    )
    is_from_table = "content" in batch.columns
    deliveries = batch if is_from_table else with_file_content(batch)
    classified = inspect_deliveries(deliveries).withColumn("outcome", outcome)
    with materialized(spark, classified, "inspected") as inspected:
        if inspected.isEmpty() and not exists(
            spark, f"{folder}/points/batch={batch_id}"
        ):
            return
        valid_files = inspected.filter(col("outcome") == "ok")
        # Listed paths are already distributed across tasks, but table input may be one row group.
        if is_from_table:
            valid_files = valid_files.repartition(
                estimate_task_count(valid_files), "file_id"
            )
        outputs = {
            "points": extract_rainfall_points(valid_files, sites, settings),
            "quarantine": rejected(inspected),
            "outcomes": inspected.select(
                "file_id", *FILE_KEY, "received_at", "outcome"
            ),
        }
        for name, df in outputs.items():
            write_table(df, f"{folder}/{name}/batch={batch_id}")


def start_ingest(
    deliveries: DataFrame,
    sites: DataFrame | None,
    folder: str,
    settings: RainSettings = OPERATIONAL_RAIN,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume ingesting a stream of deliveries with a ``content`` or ``path`` column."""
    spark = deliveries.sparkSession
    for name in _OUTPUT_TABLES:
        write_run_metadata(spark, f"{folder}/{name}", **vars(settings))
    batch_handler = partial(
        _ingest_batch, spark, sites=sites, folder=folder, settings=settings
    )
    return start_foreach_batch(deliveries, batch_handler, folder, interval)


def build_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ingested delivery's outcome and summary statistics for its written points."""
    outcomes = spark.read.schema("file_id bigint, outcome string").parquet(
        f"{folder}/outcomes"
    )
    points_reader = spark.read.schema(f"file_id bigint, latitude double, {RATE} double")
    point_stats = (
        points_reader.parquet(f"{folder}/points")
        .groupBy("file_id")
        .agg(
            count("*").alias("points"),
            count_if(col(RATE) >= HEAVY_RATE).alias("heavy_points"),
            avg(RATE).alias("mean_rate"),
            F.max("latitude").alias("max_latitude"),
        )
    )
    report = outcomes.drop("batch").join(point_stats, "file_id", "left")
    return report.fillna(0, ["points", "heavy_points"])


def watch_folder(
    spark: SparkSession,
    input_dir: TableSource,
    output_dir: str,
    sites_path: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
    interval: str | None = None,
    horizon: str | None = None,
    recent_days: int = 0,
) -> DataFrame:
    """Ingest new raw files from a directory, polling continuously if ``interval`` is set.

    Each batch lists the directory once, deduplicates against streaming state and opens only new
    files. A rewritten file counts as a new delivery, so move files in only once they are complete.
    If ``horizon`` is set, files that much older than the latest are ignored and evicted from state.

    ``recent_days`` limits the listing to that many of each radar's latest date directories, plus
    all files outside date directories. After longer downtime, run once without it to backfill.
    """
    folder = f"{output_dir}/ingest"
    sites = read_sites(spark, sites_path)
    listing = watch_volume_folder(spark, input_dir, recent_days)
    file_events = with_event_time(listing, "received_at", horizon)
    new_files = deduplicate_stream(file_events, ["file_id"]).drop(EVENT_TIME)
    start_ingest(new_files, sites, folder, settings, interval).awaitTermination()
    return build_ingest_report(spark, folder)


def stream_volume_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Convert incoming volume files to rainfall points exactly once, quarantining invalid files."""
    folder = f"{resolve_output_dir(spark, output_dir)}/ingest"
    deliveries = replay_table(spark, data_dir, "volume_files", folder)
    sites = read_table(spark, data_dir, "radar_sites")
    start_ingest(deliveries, sites, folder, settings).awaitTermination()
    return build_ingest_report(spark, folder)
