"""Cross-calibrate radars using their overlapping observations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    inline,
    stddev_samp,
    struct,
    when,
)

from echofall.columns import CELL_KEY, DBZ, SWEEP_KEY, VOLUME_KEY
from echofall.functions.geometry import to_grid_cell
from echofall.functions.reflectivity import is_in_dbz_range
from echofall.operators.components import connected_components
from echofall.operators.surface import to_rain_points, aggregate_by_sweep
from echofall.settings import RainSettings
from echofall.storage.scratch import materialize

# Moderate echoes only: weaker ones depend on a radar's sensitivity, stronger ones on hail.
CALIBRATION_RAIN_SETTINGS = RainSettings(min_reflectivity=15.0, max_reflectivity=45.0)
MIN_SAMPLES = 10


def compute_overlap_differences(
    gates: DataFrame, selected_sweeps: DataFrame
) -> DataFrame:
    """Compute mean dBZ differences per site pair, over cells both observed at the same time.

    Gates are pre-aggregated to one value per site, time and cell. The self-join fan-out is then
    bounded by the few radars in range of a cell, regardless of archive size.
    """
    cell_means = aggregate_by_sweep(
        to_rain_points(gates, CALIBRATION_RAIN_SETTINGS),
        selected_sweeps,
        [*SWEEP_KEY, *to_grid_cell()],
        avg(DBZ).alias("dbz"),
    )
    return _compute_pairwise_differences(cell_means.drop("sweep_number"))


def echo_sum_aggregates() -> list[Column]:
    """Return the partial aggregates over geolocated gates that ``compare_sites`` combines."""
    in_range_dbz = when(is_in_dbz_range(DBZ, CALIBRATION_RAIN_SETTINGS), col(DBZ))
    return [count(in_range_dbz).alias("echoes"), F.sum(in_range_dbz).alias("dbz_sum")]


def compare_sites(partial_sums: DataFrame) -> DataFrame:
    """Compute the same statistics as ``compute_overlap_differences`` from partial aggregates.

    ``partial_sums`` holds ``echo_sum_aggregates`` over parts of each volume's cells.
    """
    mean_dbz = (F.sum("dbz_sum") / F.sum("echoes")).alias("dbz")
    return _compute_pairwise_differences(
        partial_sums.where(col("echoes") > 0)
        .groupBy(*VOLUME_KEY, *CELL_KEY)
        .agg(mean_dbz)
    )


def _compute_pairwise_differences(cell_means: DataFrame) -> DataFrame:
    left, right = (
        cell_means.withColumnsRenamed({"site_id": f"site_{side}", "dbz": f"dbz_{side}"})
        for side in "ab"
    )
    difference = col("dbz_a") - col("dbz_b")
    return (
        left.join(right.hint("merge"), ["volume_time", *CELL_KEY])
        .where(col("site_a") < col("site_b"))
        .groupBy("site_a", "site_b")
        .agg(
            count("*").alias("samples"),
            avg(difference).alias("mean_difference"),
            stddev_samp(difference).alias("stddev_difference"),
        )
        .where(col("samples") >= MIN_SAMPLES)
    )


def _solve_group(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve the normal equations for one connected component, with one equation per radar."""
    sites = pd.Index(equations["site_id"])
    # Adding 1 to every entry makes the matrix nonsingular and the solution sum to zero.
    matrix = np.ones((len(sites), len(sites)))
    for row, (neighbours, samples) in enumerate(
        zip(equations["partners"], equations["samples"])
    ):
        matrix[row, sites.get_indexer(neighbours)] -= samples
        matrix[row, row] += samples.sum()
    return equations[["site_id", "group_site"]].assign(
        group_size=len(sites),
        links=equations["partners"].map(len),
        offset_db=np.linalg.solve(matrix, equations["excess"].to_numpy()),
    )


def solve_offsets(differences: DataFrame) -> DataFrame:
    """Estimate one offset per radar by least squares over all overlaps.

    Offsets sum to zero within each connected component; a positive offset means the radar reads
    high. Each linear system has one row per radar, so it scales with the network, not the archive.
    """
    differences = materialize(differences, "overlaps")
    components = connected_components(
        differences.select(
            *(struct(col(f"site_{side}").alias("site_id")).alias(side) for side in "ab")
        )
    ).select("node.site_id", col("component.site_id").alias("group_site"))

    directed_edges = [
        struct(
            col(site_col).alias("site_id"),
            col(neighbour_col).alias("partner"),
            (sign * col("mean_difference")).alias("difference"),
        )
        for site_col, neighbour_col, sign in (
            ("site_a", "site_b", 1),
            ("site_b", "site_a", -1),
        )
    ]
    equations = (
        differences.select(inline(array(*directed_edges)), "samples")
        .groupBy("site_id")
        .agg(
            collect_list(struct("partner", "samples")).alias("links"),
            F.sum(col("samples") * col("difference")).alias("excess"),
        )
        .select(
            "site_id", col("links.partner").alias("partners"), "links.samples", "excess"
        )
    )
    return (
        equations.join(components, "site_id")
        .groupBy("group_site")
        .applyInPandas(
            _solve_group,
            "site_id string, group_site string, group_size bigint, links bigint, offset_db double",
        )
    )
