"""End-to-end rainfall runs: a full run with all outputs, and runs over selected scans."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, to_date, zeroifnull

from echofall.columns import CATEGORY, RATE, VOLUME_KEY
from echofall.operators.sites import with_site_settings_and_defaults
from echofall.operators.surface import RAINFALL_SCHEMA
from echofall.plans.inputs import Archive
from echofall.plans.rainfall import (
    SWEEP_SELECTION_RULE,
    rainfall_table,
    settings_columns,
    write_products,
)
from echofall.settings import OPERATIONAL_RAIN, RainSettings
from echofall.sinks.parquet import write_table
from echofall.sources.selection import Selection, TableSource, as_selection
from echofall.storage.scratch import resolve_output_dir

log = logging.getLogger(__name__)


def _build_volume_settings(archive: Archive) -> DataFrame:
    volumes = archive.sweeps.select(*VOLUME_KEY).distinct()
    volumes = volumes.withColumns(settings_columns(archive.settings))
    column_renames = {
        "lat": "radar_latitude",
        "lon": "radar_longitude",
        "alt": "radar_altitude",
    }
    return (
        with_site_settings_and_defaults(volumes, archive.table("radar_sites"))
        .withColumnsRenamed(column_renames)
        .withColumn("sweep_selection", lit(SWEEP_SELECTION_RULE))
    )


def rainfall_full_run(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Write all rainfall products and per-volume settings, and return a reconciliation report.

    In addition to the outputs of ``rainfall_products``, ``volume_settings.parquet`` records each
    volume's reflectivity range, Z-R relation, sweep selection rule and radar settings. Its
    ``defaults_used`` column lists the settings that were missing from the site table.

    The result has one row per volume, including volumes with no points. It is read back from the
    written files, so ``csv_rows`` and ``summary_points`` equal the report's ``total_points`` only
    if the output is complete.
    """
    archive = Archive(spark, data_dir, settings)
    folder = resolve_output_dir(spark, output_dir)
    products = write_products(archive, folder)
    volume_settings = write_table(
        _build_volume_settings(archive), f"{folder}/volume_settings.parquet"
    )

    report = products.report.select(
        *VOLUME_KEY,
        "status",
        "selected_sweep",
        "elevation_angle",
        "total_points",
        "median_rate",
    )
    csv_stats = products.csv.groupBy(*VOLUME_KEY).agg(
        count("*").alias("csv_rows"), F.max("altitude").alias("csv_max_altitude")
    )
    summary_counts = products.summary.groupBy(*VOLUME_KEY).agg(
        F.sum(f"{RATE}_count").alias("summed")
    )
    dominant_class = products.distribution.filter(col("place") == 1)
    return (
        report.join(csv_stats, VOLUME_KEY, "left")
        .join(summary_counts, VOLUME_KEY, "left")
        .join(dominant_class, VOLUME_KEY, "left")
        .select(
            *report.columns,
            zeroifnull("csv_rows").alias("csv_rows"),
            zeroifnull("summed").alias("summary_points"),
            "csv_max_altitude",
            col(CATEGORY).alias("main_category"),
            col("percent").alias("main_percent"),
        )
        .join(volume_settings.drop("sweep_selection"), VOLUME_KEY)
    )


def _build_example_selections(archive: Archive) -> dict[str, Selection]:
    """Build selections for the latest scan and for the day and the radar with the most volumes.

    Returns an empty dict if the archive has no reflectivity sweeps.
    """
    volumes = archive.chosen.select(*VOLUME_KEY)
    base_selection = as_selection(archive.data_dir)
    latest_volume = volumes.orderBy(desc("volume_time"), "site_id").first()
    if latest_volume is None:
        return {}

    def find_most_frequent(key: Column) -> list:
        counts = volumes.groupBy(key.alias("key")).count()
        return [counts.orderBy(desc("count"), "key").first()["key"]]

    site_id, volume_time = latest_volume
    return {
        "scan": replace(
            base_selection, sites=[site_id], start=volume_time, end=volume_time
        ),
        "day": replace(base_selection, days=find_most_frequent(to_date("volume_time"))),
        "radar": replace(base_selection, sites=find_most_frequent(col("site_id"))),
    }


def selected_rainfall(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Run the rainfall job for the latest scan and for the day and the radar with the most volumes.

    Only volumes with a reflectivity sweep are counted, and ties are broken by ascending site ID or
    date. Each run reads only its own volumes and writes to its own subfolder: ``scan``, ``day`` or
    ``radar``. The result is the union of all runs' points, with that name in the ``selection``
    column. To process other volumes, pass a ``Selection`` to ``rainfall_table``.
    """
    folder = resolve_output_dir(spark, output_dir)
    run_results = [
        rainfall_table(spark, selection, f"{folder}/{name}", settings).select(
            lit(name).alias("selection"), "*"
        )
        for name, selection in _build_example_selections(
            Archive(spark, data_dir)
        ).items()
    ]
    if not run_results:
        log.warning("No volume with a reflectivity sweep matches %s", data_dir)
        return spark.createDataFrame([], f"selection string, {RAINFALL_SCHEMA}")
    return reduce(DataFrame.unionByName, run_results)
