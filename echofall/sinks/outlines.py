"""Write rain area outlines as GeoJSON, one feature collection per ten-minute map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    inline,
    lit,
    size,
    struct,
    to_date,
    to_json,
)

from echofall.columns import CATEGORY, CELL_KEY
from echofall.functions.times import format_compact_time, format_iso_seconds
from echofall.sinks.documents import build_collection_lines, read_documents
from echofall.sinks.named_files import write_named_files

_SCHEMA = """slot_start timestamp_ntz, features array<struct<
    geometry: struct<type: string, coordinates: array<array<array<double>>>>,
    properties: struct<
        rainfall_intensity_category: string, cell_y: int, cell_x: int, cells: int,
        max_rate: double>>>"""


def write_outlines(outlines: DataFrame, folder: str) -> DataFrame:
    """Write the polygons and read them back, with ``geometry`` as a GeoJSON string."""
    slot_date = to_date("slot_start").cast("string")
    geometry = struct(lit("Polygon").alias("type"), col("rings").alias("coordinates"))
    lines = build_collection_lines(
        outlines,
        key=["slot_start"],
        order=CELL_KEY,
        name=format_string(
            "%s/%s.geojson", slot_date, format_compact_time("slot_start")
        ),
        head=struct(
            lit("FeatureCollection").alias("type"),
            format_iso_seconds("slot_start").alias("slot_start"),
        ),
        array_name="features",
        item=struct(
            lit("Feature").alias("type"),
            geometry.alias("geometry"),
            struct(CATEGORY, *CELL_KEY, "cells", "max_rate").alias("properties"),
        ),
    )
    write_named_files(lines, folder)
    return (
        read_documents(outlines.sparkSession, folder, _SCHEMA)
        .select("slot_start", inline("features"))
        .select(
            "slot_start",
            "properties.*",
            (size("geometry.coordinates") - 1).alias("holes"),
            to_json("geometry").alias("geometry"),
        )
    )
