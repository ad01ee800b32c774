"""Apply quality control results to the network's rainfall mosaic."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when, zeroifnull

from echofall.columns import CELL_KEY, RAY_KEY, VOLUME_KEY
from echofall.functions.geometry import to_grid_cell
from echofall.functions.reflectivity import linear_z
from echofall.operators.calibration import echo_sum_aggregates
from echofall.operators.echoes import SITE_GATE_KEY, rain_sum_aggregates
from echofall.operators.resampling import select_latest_per_slot
from echofall.operators.surface import to_surface_gates, aggregate_by_sweep
from echofall.settings import ZR_RELATIONS, RainSettings

_QC_STATUSES = ("kept", "clutter", "interference", "blocked")


class RadarFaults(NamedTuple):
    """Interference rays per sweep, plus blocked bearings and a calibration offset per site."""

    interference_rays: DataFrame
    blocked_bearings: DataFrame
    offsets: DataFrame


def _flag_matching_rows(
    df: DataFrame, lookup_df: DataFrame, key: list[str], flag_col: str
) -> DataFrame:
    return df.join(lookup_df.select(*key, lit(True).alias(flag_col)), key, "left")


def ray_stretches(
    gates: DataFrame,
    selected_sweeps: DataFrame,
    clutter_gates: DataFrame,
    settings: RainSettings,
) -> DataFrame:
    """Aggregate gates into ray segments, grouped by ray, grid cell and ``clutter`` flag.

    Blockage, calibration and the cleaned mosaic are all derived from these sums. Only the clutter
    map is joined at gate level, and its size is bounded by the radar network.
    """
    surface_gates = _flag_matching_rows(
        to_surface_gates(gates, settings), clutter_gates, SITE_GATE_KEY, "clutter"
    )
    group_key = [*RAY_KEY, "clutter", *to_grid_cell()]
    return aggregate_by_sweep(
        surface_gates,
        selected_sweeps,
        group_key,
        *rain_sum_aggregates(),
        *echo_sum_aggregates(),
    )


def _with_qc_status(segments: DataFrame, faults: RadarFaults) -> DataFrame:
    segments = _flag_matching_rows(
        segments, faults.interference_rays, RAY_KEY, "interference"
    )
    segments = _flag_matching_rows(
        segments, faults.blocked_bearings, ["site_id", "ray_idx"], "blocked"
    )
    default_status, *reject_reasons = _QC_STATUSES
    status = coalesce(
        *(when(col(reason), reason) for reason in reject_reasons), lit(default_status)
    )
    return segments.withColumn("verdict", status)


def clean_mosaic(
    segments: DataFrame, faults: RadarFaults, settings: RainSettings
) -> DataFrame:
    """Compute gate counts by QC status, and raw and cleaned rates, per slot and cell.

    ``segments`` is the output of ``ray_stretches``. A gate is rejected as clutter, interference or
    blocked, in that order of precedence. Rejected gates count as missing rather than dry, so a cell
    with no remaining gates has a null ``clean_rate``. The dBZ range filter applies to the stored
    reflectivity, so a site's offset scales all its rates by the same factor.
    """

    def sum_for_status(status: str, value_col: str) -> Column:
        return F.sum(when(col("verdict") == status, col(value_col)).otherwise(0))

    gate_counts = {
        f"{status}_gates": sum_for_status(status, "gates") for status in _QC_STATUSES
    }
    grid = (
        _with_qc_status(segments, faults)
        .groupBy(*VOLUME_KEY, *CELL_KEY)
        .agg(
            *(count.alias(name) for name, count in gate_counts.items()),
            F.sum("gates").alias("gates"),
            F.sum("rate_sum").alias("raw_sum"),
            sum_for_status("kept", "rate_sum").alias("kept_sum"),
        )
    )
    _, exponent = ZR_RELATIONS[settings.relation]
    correction_factor = linear_z(-zeroifnull("offset_db") / exponent)
    return (
        select_latest_per_slot(grid)
        .join(faults.offsets.select("site_id", "offset_db"), "site_id", "left")
        .groupBy("slot_start", *CELL_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in gate_counts),
            (F.sum("raw_sum") / F.sum("gates")).alias("raw_rate"),
            try_divide(
                F.sum(correction_factor * grid["kept_sum"]), F.sum("kept_gates")
            ).alias("clean_rate"),
        )
    )
