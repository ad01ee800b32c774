"""Spatial and temporal rainfall jobs: grids, mosaics, depths, events, catchments and overlays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echofall.operators import accumulation
from echofall.operators.catchments import aggregate_catchment_rainfall
from echofall.operators.contours import build_class_outlines
from echofall.operators.geolocation import has_gates
from echofall.operators.rendering import render_sweeps
from echofall.operators.resampling import build_tile_pyramid
from echofall.operators.surface import to_rain_points, filter_to_sweeps
from echofall.plans.inputs import Archive
from echofall.settings import OPERATIONAL_RAIN, RainSettings
from echofall.sinks.images import read_image_classes, write_images
from echofall.sinks.outlines import write_outlines
from echofall.sources.selection import TableSource
from echofall.storage.scratch import materialize, resolve_output_dir


def rain_grid(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Resample each volume's surface rain from the radar's polar grid to quarter-degree cells."""
    return Archive(spark, data_dir, settings).grid()


def network_mosaic(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Merge overlapping radars into one rainfall mosaic per ten-minute interval."""
    return Archive(spark, data_dir, settings).mosaic()


def hourly_accumulation(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Integrate rain rates over irregular scan intervals into hourly rain depth per radar gate."""
    archive = Archive(spark, data_dir)
    return accumulation.compute_hourly_depths(archive.gates, archive.chosen, settings)


def daily_rain_map(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Compute daily and month-to-date rain depth for each mosaic cell."""
    return accumulation.compute_daily_depths(
        Archive(spark, data_dir, settings).mosaic()
    )


def peak_rain_depths(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Compute each cell's annual maximum depths over 10- to 180-minute windows for flood design."""
    return accumulation.compute_yearly_peak_depths(
        Archive(spark, data_dir, settings).mosaic()
    )


def rain_events(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Sessionize each cell's rainfall into events with duration, depth, peak and preceding gap."""
    return accumulation.split_into_events(Archive(spark, data_dir, settings).mosaic())


def catchment_rainfall(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Compute hourly mean and peak rainfall per river catchment from all radars that cover it."""
    archive = Archive(spark, data_dir)
    catchments = archive.table("catchments")
    return aggregate_catchment_rainfall(
        archive.gates, archive.chosen, settings, catchments
    )


def map_tile_pyramid(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
    min_zoom: int = 4,
    max_zoom: int = 10,
) -> DataFrame:
    """Aggregate hourly rainfall into web map tiles at multiple zoom levels for interactive maps."""
    archive = Archive(spark, data_dir)
    return build_tile_pyramid(
        archive.gates, archive.chosen, settings, min_zoom, max_zoom
    )


def rain_contours(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Export the intensity classes of each ten-minute mosaic as GeoJSON polygons for overlays."""
    outlines = build_class_outlines(Archive(spark, data_dir, settings).mosaic())
    return write_outlines(outlines, f"{resolve_output_dir(spark, output_dir)}/contours")


def rain_map_images(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
    size: int = 256,
) -> DataFrame:
    """Render each scan's rainfall as a radar-centred PNG map, coloured by intensity class.

    Each image is ``size`` pixels wide and spans the radar's range. Returns the pixel count and mean
    pixel position per image and class, read back from the written files.
    """
    if size < 1:
        raise ValueError(f"An image cannot be {size} pixels wide")
    archive = Archive(spark, data_dir)
    folder = f"{resolve_output_dir(spark, output_dir)}/images"
    sweeps = materialize(
        filter_to_sweeps(archive.sweeps, archive.chosen).filter(has_gates()), "drawn"
    )
    points = filter_to_sweeps(to_rain_points(archive.gates, settings), sweeps)
    write_images(render_sweeps(sweeps, points, size), folder)
    return read_image_classes(spark, folder)
