"""Per-ray rain statistics for the streaming products, computed without exploding rays into gates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_size,
    col,
    lit,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from echofall.columns import RAY_KEY
from echofall.functions.reflectivity import (
    WET_RATE,
    code_to_dbz,
    is_in_dbz_range,
    rain_rate,
)
from echofall.operators.surface import filter_reflectivity
from echofall.settings import DEFAULT_RAIN

# A stream cannot wait until a volume's lowest sweep is known, so any ray at or below this
# elevation is used as a proxy for it.
MAX_LOW_ELEVATION = 1.0

TOTALS_SCHEMA = "points bigint, wet_points bigint, mean_rate double, max_rate double"


def filter_low_elevation_rays(rays: DataFrame) -> DataFrame:
    """Return reflectivity rays whose elevation is null or at most ``MAX_LOW_ELEVATION``."""
    elevation = col("elevation")
    return filter_reflectivity(rays).filter(
        elevation.isNull() | (elevation <= MAX_LOW_ELEVATION)
    )


def banded_rate(dbz: Column) -> Column:
    """Return a gate's rain rate using the default settings, or null outside their dBZ range."""
    return when(
        is_in_dbz_range(dbz, DEFAULT_RAIN), rain_rate(dbz, DEFAULT_RAIN.relation)
    )


def gate_rain_rates() -> Column:
    """Convert each of a ray's codes to dBZ and apply ``banded_rate``."""
    return transform(transform("codes", lambda code: code_to_dbz(code)), banded_rate)


def tally(rays: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return each ray's key, ``extra_cols`` and rain statistics computed from its codes."""
    wet_rates = F.filter("rates", lambda rate: rate >= WET_RATE)
    return rays.withColumn("rates", array_compact(gate_rain_rates())).select(
        *RAY_KEY,
        *extra_cols,
        zeroifnull(array_size("rates")).alias("points"),
        zeroifnull(array_size(wet_rates)).alias("wet_points"),
        aggregate("rates", lit(0.0), lambda acc, rate: acc + rate).alias("rate_sum"),
        array_max("rates").alias("max_rate"),
    )


def rain_total_aggregates() -> list[Column]:
    """Return expressions that aggregate per-ray statistics into the ``TOTALS_SCHEMA`` columns."""
    return [
        F.sum("points").alias("points"),
        F.sum("wet_points").alias("wet_points"),
        try_divide(F.sum("rate_sum"), F.sum("points")).alias("mean_rate"),
        F.max("max_rate").alias("max_rate"),
    ]
