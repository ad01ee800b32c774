"""Estimate the wind over a radar from radial velocities (velocity-azimuth display, VAD).

In a uniform wind, radial velocity is a sinusoid of azimuth (Browning and Wexler, 1968). Gates are
pre-aggregated map-side to one row per bearing, and the sinusoid is fitted to those rows, weighted
by gate count. This is equivalent to fitting the individual gates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    cos,
    count,
    degrees,
    first,
    hypot,
    lit,
    radians,
    sin,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from echofall.columns import DBZ, SWEEP_KEY, VELOCITY_MOMENT
from echofall.functions.numeric import is_finite
from echofall.operators.surface import aggregate_by_sweep

# The fit is poorly constrained with fewer bearings, or with echoes on only one side of the radar.
MIN_BEARINGS = 12
MIN_QUADRANTS = 3

# Wind direction is undefined below this strength.
CALM_WIND_THRESHOLD = 1e-6


def _aggregate_by_bearing(gates: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Compute the gate count, mean velocity and variance per velocity sweep and azimuth."""
    azimuth = col("azimuth")
    has_valid_range = is_finite("range_km") & (col("range_km") > 0)
    return aggregate_by_sweep(
        gates.filter(
            is_finite(DBZ) & has_valid_range & (azimuth >= 0) & (azimuth < 360)
        ),
        sweeps.filter(col("moment") == VELOCITY_MOMENT),
        [*SWEEP_KEY, "azimuth"],
        count("*").alias("gates"),
        avg(DBZ).alias("velocity"),
        var_pop(DBZ).alias("variance"),
    )


def _weighted_sweep_mean(value: Column) -> Column:
    window = Window.partitionBy(*SWEEP_KEY)
    return F.sum(col("gates") * value).over(window) / F.sum("gates").over(window)


def _with_wind_fit(bearings: DataFrame) -> DataFrame:
    """Add per-sweep ``east``, ``north`` and ``baseline``, and a per-bearing ``residual``.

    Terms are mean-centred first to avoid precision loss with a large baseline and a weak wind.
    """
    sine = sin(radians("azimuth"))
    cosine = cos(radians("azimuth"))
    terms = {"x": sine, "y": cosine, "v": col("velocity")}
    centred = bearings.withColumns(
        {name: term - _weighted_sweep_mean(term) for name, term in terms.items()}
    )
    x, y, v = map(col, terms)
    xx, xy, yy, xv, yv = map(_weighted_sweep_mean, (x * x, x * y, y * y, x * v, y * v))
    determinant = xx * yy - xy * xy
    fitted = centred.withColumns(
        {
            "east": try_divide(xv * yy - yv * xy, determinant),
            "north": try_divide(yv * xx - xv * xy, determinant),
        }
    )
    east, north = col("east"), col("north")
    return fitted.withColumns(
        {
            "baseline": _weighted_sweep_mean(
                col("velocity") - east * sine - north * cosine
            ),
            "residual": v - east * x - north * y,
        }
    )


def fit_winds(gates: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Fit ``baseline + east * sin + north * cos`` to each velocity sweep by least squares.

    Velocities keep their stored scale, increase with motion away from the radar and are not
    dealiased, so ``strength`` is comparable across sweeps but is not a physical speed.
    ``from_direction`` is the direction the wind blows from, clockwise from north, and is null in
    calm conditions. Gates at zero range or with non-finite values are excluded, as are sweeps with
    too few bearings or quadrants.
    """
    squared_error = col("gates") * (col("variance") + col("residual") ** 2)
    quadrant_bit = call_function("shiftleft", lit(1), (col("azimuth") / 90).cast("int"))
    strength = hypot("east", "north")
    from_direction = (degrees(atan2("east", "north")) + 180) % 360
    return (
        _with_wind_fit(_aggregate_by_bearing(gates, sweeps))
        .groupBy(*SWEEP_KEY)
        .agg(
            count("*").alias("bearings"),
            bit_count(bit_or(quadrant_bit)).alias("quadrants"),
            F.sum("gates").alias("gates"),
            *(first(name).alias(name) for name in ("baseline", "east", "north")),
            F.sum(squared_error).alias("squares"),
        )
        .filter((col("bearings") >= MIN_BEARINGS) & (col("quadrants") >= MIN_QUADRANTS))
        .select(
            *SWEEP_KEY,
            *("gates", "baseline", "east", "north"),
            strength.alias("strength"),
            when(strength >= CALM_WIND_THRESHOLD, from_direction).alias(
                "from_direction"
            ),
            sqrt(col("squares") / col("gates")).alias("rmse"),
        )
    )
