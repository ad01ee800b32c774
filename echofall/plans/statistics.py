"""Statistics, rankings and samples of the archive's rainfall data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echofall.operators import sketches, statistics
from echofall.plans.inputs import Archive
from echofall.settings import DEFAULT_RAIN, OPERATIONAL_RAIN, RainSettings
from echofall.sinks.parquet import write_table
from echofall.sources.selection import TableSource
from echofall.storage.scratch import resolve_output_dir


def intensity_distribution(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Count each volume's points by intensity class, with percentages, most frequent first."""
    archive = Archive(spark, data_dir)
    return statistics.compute_class_distribution(
        archive.gates, archive.chosen, settings
    )


def heaviest_points(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` points by rain rate for each radar and day."""
    return statistics.select_daily_heaviest_points(
        Archive(spark, data_dir, settings).points(), count
    )


def rainfall_ranking(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Rank all points in the archive by descending rain rate, with their exceedance fraction."""
    return statistics.rank_points(Archive(spark, data_dir, settings).points())


def rain_statistics_rollup(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Roll up exact statistics, including the median, at site-month, site and network level."""
    archive = Archive(spark, data_dir)
    return statistics.compute_statistics_by_level(
        archive.gates, archive.chosen, settings
    )


def zr_relation_comparison(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compare each site's rain rates and intensity classes across the four Z-R relations."""
    archive = Archive(spark, data_dir)
    return statistics.compare_zr_relations(archive.gates, archive.chosen, DEFAULT_RAIN)


def rain_area_and_flux(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Compute the rain area and water flux per volume and intensity class."""
    archive = Archive(spark, data_dir)
    return statistics.compute_class_area_and_flux(
        archive.gates, archive.chosen, settings
    )


def diurnal_cycle(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Build each radar's rainfall climatology by local solar hour."""
    archive = Archive(spark, data_dir)
    sites = archive.table("radar_sites")
    return statistics.aggregate_rain_by_solar_hour(
        archive.gates, archive.chosen, settings, sites
    )


def approx_rain_quantiles(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Approximate the median and tail quantiles of rain rate per radar and for the network."""
    return sketches.compute_rate_quantiles(Archive(spark, data_dir, settings).points())


def approx_wet_cells(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Estimate distinct counts of fine grid cells with rain by day, month and overall.

    The estimates come from daily sketches, which are stored as ``wet_cell_sketches.parquet``.
    """
    archive = Archive(spark, data_dir)
    daily_sketches = sketches.build_daily_wet_cell_sketches(
        archive.gates, archive.chosen, settings
    )
    path = f"{resolve_output_dir(spark, output_dir)}/wet_cell_sketches.parquet"
    return sketches.estimate_wet_cells_by_period(write_table(daily_sketches, path))


def approx_heavy_rain_hotspots(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
    min_share: float = 0.002,
) -> DataFrame:
    """Find the grid cells with the most heavy rain points in the archive."""
    archive = Archive(spark, data_dir)
    return sketches.find_heavy_rain_hotspots(
        archive.gates, archive.chosen, settings, min_share
    )


def plot_sample(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
    size: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Draw a reproducible sample, stratified by site and class to represent rare heavy rain."""
    return sketches.stratified_sample(
        Archive(spark, data_dir, settings).points(), size, seed
    )
