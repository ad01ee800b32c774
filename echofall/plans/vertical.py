"""Products derived from all elevations of a volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from echofall.operators import vertical
from echofall.operators.height_profiles import (
    correct_for_height,
    compute_height_profiles,
)
from echofall.plans.inputs import Archive
from echofall.settings import DEFAULT_RAIN, OPERATIONAL_RAIN, RainSettings
from echofall.sinks.parquet import write_table
from echofall.sources.selection import TableSource
from echofall.storage.scratch import resolve_output_dir


def _load_volume_echoes(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    archive = Archive(spark, data_dir)
    return vertical.select_volume_echoes(archive.gates, archive.sweeps, DEFAULT_RAIN)


def column_products(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compute maximum reflectivity, echo top and vertically integrated liquid above each gate."""
    return vertical.summarize_vertical_columns(_load_volume_echoes(spark, data_dir))


def constant_height_slice(
    spark: SparkSession, data_dir: TableSource, levels_km: Sequence[int] = (2, 4, 6)
) -> DataFrame:
    """Interpolate reflectivity between sweeps to constant heights above the radar (CAPPI)."""
    return vertical.interpolate_to_levels(
        _load_volume_echoes(spark, data_dir), levels_km
    )


def vertical_profile(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compute each radar's reflectivity distribution by height, which reveals the melting layer."""
    archive = Archive(spark, data_dir)
    return vertical.compute_frequency_by_height(
        archive.gates, archive.sweeps, DEFAULT_RAIN
    )


def profile_corrected_rainfall(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: RainSettings = OPERATIONAL_RAIN,
) -> DataFrame:
    """Correct rainfall measured aloft to ground level using each radar's daily vertical profile.

    The measured profiles are stored as ``height_profiles.parquet``.
    """
    archive = Archive(spark, data_dir, settings)
    path = f"{resolve_output_dir(spark, output_dir)}/height_profiles.parquet"
    profiles = write_table(
        compute_height_profiles(archive.points(), _load_volume_echoes(spark, data_dir)),
        path,
    )
    return correct_for_height(
        archive.points(), archive.chosen, profiles, settings.relation
    )
