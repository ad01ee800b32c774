"""Storm detection, tracking and nowcasting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echofall.columns import VELOCITY_MOMENT
from echofall.operators import motion, storms
from echofall.operators.forecast_skill import score_forecasts
from echofall.operators.wind import fit_winds
from echofall.plans.inputs import Archive
from echofall.settings import OPERATIONAL_RAIN, RainSettings
from echofall.sources.selection import TableSource
from echofall.sources.tables import read_table
from echofall.storage.scratch import materialize


def storm_cells(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Detect storm cells as connected components of heavy rain in each volume."""
    points = Archive(spark, data_dir, settings).points()
    return storms.summarize_storm_cells(storms.label_storm_cells(points))


def storm_tracks(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Track storm cells across scans, including splits and merges, and summarize each track."""
    archive = Archive(spark, data_dir, settings)
    return storms.track_storms(
        storms.label_storm_cells(archive.points()), archive.chosen
    )


def storm_motion(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Estimate the displacement of each radar's rain field over the previous 30 minutes."""
    return motion.estimate_motion(
        materialize(Archive(spark, data_dir, settings).grid(), "grid")
    )


def advection_nowcast(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Advect the rain field 30 minutes ahead and return the forecast with the observed values."""
    return motion.advect(materialize(Archive(spark, data_dir, settings).grid(), "grid"))


def nowcast_skill(
    spark: SparkSession,
    data_dir: TableSource,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Score the advection forecast against a persistence baseline, per radar and rain class."""
    grid = materialize(Archive(spark, data_dir, settings).grid(), "grid")
    return score_forecasts(motion.forecast_cases(grid), ["persistence", "advection"])


def doppler_wind(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Estimate wind direction and relative speed from each velocity sweep."""
    gates = read_table(spark, data_dir, "gates", VELOCITY_MOMENT)
    return fit_winds(gates, read_table(spark, data_dir, "sweeps"))
