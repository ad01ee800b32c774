"""Shared job inputs: reads and common transformations of the gridded archive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from echofall.columns import REFLECTIVITY_MOMENT
from echofall.operators.partitioning import create_gate_scan_session
from echofall.operators.resampling import grid_volumes, build_mosaic
from echofall.operators.sites import with_site_settings
from echofall.operators.surface import (
    estimate_rainfall,
    select_lowest_sweeps,
    rain_points,
)
from echofall.settings import OPERATIONAL_RAIN, RainSettings
from echofall.sources.selection import TableSource, as_selection
from echofall.sources.tables import read_table, table_path
from echofall.storage.catalog import TableDefinition


@dataclass(frozen=True)
class Archive:
    """Lazy access to the tables in a data directory, using one set of rain settings."""

    spark: SparkSession
    data_dir: TableSource
    settings: RainSettings = OPERATIONAL_RAIN

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def on_days(self, days: Sequence[date]) -> Archive:
        """Return a copy of the archive filtered to one or more of its dates."""
        return replace(self, data_dir=replace(as_selection(self.data_dir), days=days))

    def in_bounded_tasks(self) -> Archive:
        """Return a copy that uses a separate session with scan tasks sized by gate count."""
        return replace(self, spark=create_gate_scan_session(self.gates))

    @cached_property
    def is_published(self) -> bool:
        """Whether gates are date-partitioned and bucketed, so joins to sweeps need no shuffle."""
        path = table_path(self.spark, as_selection(self.data_dir).folder, "gates")
        return TableDefinition.of(self.spark, path) is not None

    @cached_property
    def gates(self) -> DataFrame:
        """The gates that may contain reflectivity; partitions for other moments are pruned."""
        return read_table(self.spark, self.data_dir, "gates", REFLECTIVITY_MOMENT)

    @cached_property
    def sweeps(self) -> DataFrame:
        return self.table("sweeps")

    @cached_property
    def chosen(self) -> DataFrame:
        """Each volume's lowest reflectivity sweep."""
        return select_lowest_sweeps(self.sweeps)

    def at_site(self, df: DataFrame) -> DataFrame:
        """Add the radar site's position, altitude and range to each row."""
        return with_site_settings(df, self.table("radar_sites"))

    def points(self) -> DataFrame:
        """Return the lowest sweeps' gates with an echo within the reflectivity band."""
        return rain_points(self.gates, self.chosen, self.settings)

    def rainfall(self) -> DataFrame:
        """Return the rain points with the rainfall table's schema."""
        return estimate_rainfall(
            self.gates, self.sweeps, self.table("radar_sites"), self.settings
        )

    def grid(self) -> DataFrame:
        """Aggregate the lowest sweeps' gates, including dry ones, by volume and grid cell."""
        return grid_volumes(self.gates, self.chosen, self.settings)

    def mosaic(self) -> DataFrame:
        """Merge all radars into one mosaic per ten-minute interval."""
        return build_mosaic(self.grid())
