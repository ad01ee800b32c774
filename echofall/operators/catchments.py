"""Rainfall per river catchment, using a point-in-polygon join implemented as an equi-join.

A ray cast east from a point can only cross edges at the point's latitude. Each polygon is therefore
bucketed into thin latitude strips, and a gate is tested only against the few edges in its strip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from echofall.columns import RATE
from echofall.functions.numeric import is_finite
from echofall.functions.reflectivity import WET_RATE
from echofall.functions.times import floor_time
from echofall.operators.surface import to_surface_gates, aggregate_by_sweep
from echofall.settings import RainSettings
from echofall.storage.scratch import materialize

STRIPS_PER_DEGREE = 32
BLOCKS_PER_DEGREE = 1


def _bucket_index(degrees: Column, buckets_per_degree: int, limit: float) -> Column:
    # Clamp out-of-range values to the outermost bucket; the index stays small and the test exact.
    return floor(least(greatest(degrees, lit(-limit)), lit(limit)) * buckets_per_degree)


def _latitude_strip(latitude: Column) -> Column:
    return _bucket_index(latitude, STRIPS_PER_DEGREE, 90.0)


def _longitude_block(longitude: Column) -> Column:
    return _bucket_index(longitude, BLOCKS_PER_DEGREE, 360.0)


def build_edge_index(catchments: DataFrame) -> DataFrame:
    """Index edges by catchment and ``strip``, replicated for each longitude ``block`` spanned."""
    vertices = F.filter(
        "outline", lambda vertex: is_finite(vertex["lon"]) & is_finite(vertex["lat"])
    )
    next_vertex = get("corners", (col("corner") + 1) % size("corners"))
    endpoints = [
        struct(vertex["lat"].alias("lat"), vertex["lon"].alias("lon"))
        for vertex in (col("at"), next_vertex)
    ]
    south, north = col("south"), col("north")
    edge = struct(
        south["lat"].alias("from_lat"),
        north["lat"].alias("to_lat"),
        south["lon"].alias("from_lon"),
        ((north["lon"] - south["lon"]) / (north["lat"] - south["lat"])).alias("slope"),
    )
    return (
        catchments.select("catchment_id", vertices.alias("corners"))
        .filter(size("corners") >= 3)
        .select("*", posexplode("corners").alias("corner", "at"))
        .select(
            "catchment_id",
            least(*endpoints).alias("south"),
            greatest(*endpoints).alias("north"),
        )
        .filter(south["lat"] < north["lat"])
        .withColumn(
            "strip",
            explode(
                sequence(_latitude_strip(south["lat"]), _latitude_strip(north["lat"]))
            ),
        )
        .groupBy("catchment_id", "strip")
        .agg(
            collect_list(edge).alias("edges"),
            F.min(least(south["lon"], north["lon"])).alias("west"),
            F.max(greatest(south["lon"], north["lon"])).alias("east"),
        )
        .withColumn(
            "block",
            explode(
                sequence(_longitude_block(col("west")), _longitude_block(col("east")))
            ),
        )
    )


def _is_inside_polygon(latitude: Column, longitude: Column) -> Column:
    """Test whether a point is inside the polygon by the even-odd rule on the strip's ``edges``."""

    def toggle_on_crossing(is_inside: Column, edge: Column) -> Column:
        spans_latitude = (edge["from_lat"] <= latitude) & (latitude < edge["to_lat"])
        is_east_of_point = (
            longitude < edge["from_lon"] + (latitude - edge["from_lat"]) * edge["slope"]
        )
        return is_inside != (spans_latitude & is_east_of_point)

    return aggregate("edges", lit(False), toggle_on_crossing)


def aggregate_catchment_rainfall(
    gates: DataFrame,
    selected_sweeps: DataFrame,
    settings: RainSettings,
    catchments: DataFrame,
) -> DataFrame:
    """Compute hourly rainfall statistics per catchment from the surface gates of all radars."""
    edge_index = materialize(build_edge_index(catchments), "catchment-edges")
    latitude = col("latitude")
    longitude = col("longitude")

    # Null the rate of gates outside the polygon. As a filter, the exact test would be pushed into
    # the join condition and prevent code generation for the join.
    candidate_gates = (
        to_surface_gates(gates, settings)
        .withColumns(
            {"strip": _latitude_strip(latitude), "block": _longitude_block(longitude)}
        )
        .join(edge_index, ["strip", "block"])
        .filter(longitude.between(col("west"), col("east")))
        .withColumn(RATE, when(_is_inside_polygon(latitude, longitude), col(RATE)))
        .withColumn("hour_start", floor_time("volume_time", 60))
    )
    sweep_stats = aggregate_by_sweep(
        candidate_gates,
        selected_sweeps,
        ["catchment_id", "hour_start", "site_id"],
        count(RATE).alias("gates"),
        count_if(col(RATE) >= WET_RATE).alias("wet_gates"),
        F.sum(RATE).alias("rate_sum"),
        F.max(RATE).alias("max_rate"),
    )
    hourly_stats = sweep_stats.groupBy("catchment_id", "hour_start").agg(
        count_distinct(when(col("gates") > 0, col("site_id"))).alias("sites"),
        F.sum("gates").alias("gates"),
        F.sum("wet_gates").alias("wet_gates"),
        (F.sum("rate_sum") / F.sum("gates")).alias("mean_rate"),
        F.max("max_rate").alias("max_rate"),
    )
    return hourly_stats.filter(col("gates") > 0)
