"""Batch jobs over the stored feed of ray messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echofall.operators.geolocation import locate_ray_gates
from echofall.operators.rays import (
    correct_attenuation,
    gate_reflectivity,
    stack_on_shared_axes,
)
from echofall.sources.selection import TableSource
from echofall.sources.tables import read_table


def ray_reflectivity(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Convert raw codes to one row per gate with dBZ, linear Z and Marshall-Palmer rain rate."""
    return gate_reflectivity(read_table(spark, data_dir, "ray_feed"))


def gate_geolocation(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compute the azimuth, range, beam height and geographic coordinates of every gate."""
    sites = read_table(spark, data_dir, "radar_sites")
    return locate_ray_gates(read_table(spark, data_dir, "ray_feed"), sites)


def stack_sweeps(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Stack each volume's sweeps on shared axes, padding them to a common shape."""
    return stack_on_shared_axes(read_table(spark, data_dir, "ray_feed"))


def attenuation_correction(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Apply gate-by-gate rain attenuation correction along each ray, outwards from the radar."""
    sites = read_table(spark, data_dir, "radar_sites")
    return correct_attenuation(read_table(spark, data_dir, "ray_feed"), sites)
