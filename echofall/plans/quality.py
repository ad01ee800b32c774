"""Quality control jobs: detect and correct artefacts, and cross-calibrate radars."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from echofall.columns import VOLUME_KEY
from echofall.operators import calibration, echoes
from echofall.operators.cleaning import RadarFaults, clean_mosaic, ray_stretches
from echofall.operators.gap_filling import fill_holes
from echofall.operators.statistics import rate_summary_aggregates
from echofall.operators.surface import RAINFALL_COLUMNS, with_rain_rate_and_class
from echofall.plans.inputs import Archive
from echofall.settings import OPERATIONAL_RAIN, RainSettings
from echofall.sinks.parquet import write_by_date, write_run_metadata, write_table
from echofall.sources.selection import TableSource
from echofall.storage.scratch import materialize, resolve_output_dir


def convective_stratiform_rain(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Apply the convective or stratiform Z-R relation to each point based on echo structure."""
    return echoes.with_rate_by_rain_type(Archive(spark, data_dir).points())


def clutter_map(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Detect gates with persistent strong echoes from clutter such as hills and buildings."""
    archive = Archive(spark, data_dir)
    return echoes.build_clutter_map(archive.gates, archive.chosen)


def despeckled_rainfall(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Remove clutter and speckle from the rainfall points, and report what was removed.

    In ``despeckled.parquet``, the ``verdict=kept`` partition holds the cleaned points, while
    ``verdict=clutter`` and ``verdict=speck`` hold the removed ones. The site table is not read, so
    the points have no altitude.
    """
    archive = Archive(spark, data_dir, settings)
    points = echoes.with_echo_qc_status(archive.points(), clutter_map(spark, data_dir))
    points = with_rain_rate_and_class(points, settings)
    columns = [name for name in RAINFALL_COLUMNS if name in points.columns]
    path = f"{resolve_output_dir(spark, output_dir)}/despeckled.parquet"
    stored_points = write_by_date(points.select(*columns, "verdict"), path, "verdict")
    return stored_points.groupBy(*VOLUME_KEY, "verdict").agg(*rate_summary_aggregates())


def interference_rays(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Detect entire rays contaminated by radio or solar interference."""
    archive = Archive(spark, data_dir)
    return echoes.detect_interference_rays(archive.gates, archive.sweeps)


def blocked_sectors(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Detect likely beam blockage: bearings with far less rain than the radar's other bearings."""
    archive = Archive(spark, data_dir)
    return echoes.compute_rain_by_bearing(archive.gates, archive.chosen, settings)


def gap_fill(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Fill gaps in storm cores left by the upper reflectivity limit, from the edges inwards."""
    archive = Archive(spark, data_dir)
    return fill_holes(archive.gates, archive.chosen, settings)


def radar_overlap_bias(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compare neighbouring radars where their coverage overlaps to detect calibration bias."""
    archive = Archive(spark, data_dir)
    return calibration.compute_overlap_differences(archive.gates, archive.chosen)


def network_calibration(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Solve for the per-radar reflectivity offsets that best fit the pairwise differences."""
    return calibration.solve_offsets(radar_overlap_bias(spark, data_dir))


def quality_controlled_map(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Detect clutter, interference, blockage and calibration offsets, and publish a cleaned mosaic.

    Each fault type is detected independently on the uncorrected gates. The applied faults are
    written to ``faults/`` next to ``clean_map.parquet``. The gates are scanned three times: for
    clutter, for interference, and for the aggregates used by all remaining steps.
    """
    archive = Archive(spark, data_dir, settings).in_bounded_tasks()
    folder = resolve_output_dir(spark, output_dir)

    def write_faults(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{folder}/faults/{name}.parquet")

    clutter = write_faults(
        "clutter_gates", clutter_map(archive.spark, data_dir).filter("is_clutter")
    )
    ray_segments = ray_stretches(archive.gates, archive.chosen, clutter, settings)
    ray_segments = materialize(ray_segments, "ray-stretches")
    faults = RadarFaults(
        write_faults("interference_rays", interference_rays(archive.spark, data_dir)),
        write_faults(
            "blocked_bearings", echoes.compare_bearings(ray_segments).filter("blocked")
        ),
        write_faults(
            "offsets",
            calibration.solve_offsets(calibration.compare_sites(ray_segments)),
        ),
    )
    path = f"{folder}/clean_map.parquet"
    stored_mosaic = write_table(clean_mosaic(ray_segments, faults, settings), path)
    write_run_metadata(spark, path, **asdict(settings))
    return spark.read.schema(stored_mosaic.schema).parquet(path)
