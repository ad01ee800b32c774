"""Read and write rainfall JSON documents (``records``, ``geojson``, ``summary``), one per file.

Writers never assemble a document in memory. Points are sorted and serialized to one JSON line each.
The document header is prepended to the first line, the closing brackets are appended to the last,
and the lines are streamed to the file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    regexp_replace,
    row_number,
    struct,
    to_json,
    when,
)

from echofall.columns import CATEGORY, DBZ, RATE, SWEEP_KEY, VOLUME_KEY
from echofall.functions.numeric import round_half_even
from echofall.functions.reflectivity import INTENSITY_CLASSES
from echofall.functions.times import format_iso_seconds
from echofall.operators.statistics import heaviest_first_order
from echofall.operators.surface import RAINFALL_COLUMNS, RAINFALL_SCHEMA
from echofall.settings import DEFAULT_FORMAT, JSON_FORMATS
from echofall.sinks.csv_files import EXPORT_DECIMALS
from echofall.sinks.named_files import volume_file_name, write_named_files
from echofall.sinks.parquet import current_run_timestamp

SAMPLE_POINTS = 10
ELEVATION_DECIMALS = 2

_TITLE = "Weather radar rainfall (lowest elevation)"

# Point columns used to build the document metadata.
METADATA_COLUMNS = [
    *SWEEP_KEY,
    *(
        "lat",
        "lon",
        "elevation_angle",
        "zr_relation",
        "min_reflectivity",
        "max_reflectivity",
    ),
]
METADATA_SCHEMA = """metadata struct<
    title: string, description: string, request_id: bigint, site_id: string,
    volume_time: timestamp_ntz, radar_location: struct<latitude: double, longitude: double>,
    elevation_angle: double, sweep_number: int, zr_relation: string, min_reflectivity: double,
    max_reflectivity: double, total_points: bigint, created: string>"""
_RECORD_TYPE = f"struct<{RAINFALL_SCHEMA}>"
_FEATURE_PROPERTIES = {
    DBZ: "double",
    RATE: "double",
    "intensity_category": "string",
    "elevation_angle": "double",
    "sweep_number": "int",
    "timestamp": "string",
}


def feature_type(*extra_properties: str) -> str:
    """Return the DDL type of a GeoJSON point feature, including any extra properties."""
    base_properties = (
        f"{name}: {data_type}" for name, data_type in _FEATURE_PROPERTIES.items()
    )
    return f"""struct<
        type: string, geometry: struct<type: string, coordinates: array<double>>,
        properties: struct<{", ".join([*base_properties, *extra_properties])}>>"""


DOCUMENT_SCHEMAS = {
    "records": f"{METADATA_SCHEMA}, data array<{_RECORD_TYPE}>",
    "geojson": f"type string, {METADATA_SCHEMA}, features array<{feature_type()}>",
    "summary": f"""{METADATA_SCHEMA},
        statistics struct<
            reflectivity: struct<min_dbz: double, max_dbz: double, mean_dbz: double>,
            rainfall: struct<min_mm_hr: double, max_mm_hr: double, mean_mm_hr: double>>,
        intensity_distribution map<string, bigint>,
        sample_data array<{_RECORD_TYPE}>""",
}


@dataclass(frozen=True)
class DocumentLayout:
    """The grouping key, file name builder and extra metadata columns of a document."""

    key: Sequence[str] = tuple(SWEEP_KEY)
    file_name: Callable[[str], Column] = volume_file_name
    extra_metadata: Sequence[str] = ()


PER_VOLUME_LAYOUT = DocumentLayout()


def build_collection_lines(
    items: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    name: Column,
    head: Column,
    array_name: str,
    item: Column,
) -> DataFrame:
    """Build the lines of one JSON document per ``key``, as input for ``write_named_files``.

    Each document contains the fields of the ``head`` struct plus an array of ``item`` sorted by
    ``order``. ``head`` may reference the ``total`` column, which holds the document's item count.
    """
    ordered_window = Window.partitionBy(*key).orderBy(*order)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = col("line") == 1
    is_last = col("line") == col("total")
    header_json = regexp_replace(to_json(head), r"\}\z", f',"{array_name}":[\n')
    content = concat(
        when(is_first, header_json).otherwise(""),
        to_json(item),
        when(is_last, "\n]}\n").otherwise(",\n"),
    )
    return (
        items.withColumns(
            {
                "line": row_number().over(ordered_window),
                "total": F.count("*").over(unbounded_window),
            }
        )
        .sortWithinPartitions(*key, *order)
        .select(when(is_first, name), content, is_last)
        .toDF("name", "content", "is_last")
    )


def _field_column(name: str, rounded: Sequence[str] = ()) -> Column:
    if name in ("volume_time", "timestamp"):
        return col(name).cast("string").alias(name)
    if name in rounded:
        return round_half_even(name, EXPORT_DECIMALS[name]).alias(name)
    return col(name)


def metadata(
    layout: DocumentLayout = PER_VOLUME_LAYOUT, total: str = "total"
) -> Column:
    """Build the document metadata struct. ``total`` names the column holding the point count."""
    description = format_string(
        "Surface rain rates from the lowest sweep, by the %s Z-R relation",
        "zr_relation",
    )
    location = struct(col("lat").alias("latitude"), col("lon").alias("longitude"))
    return struct(
        lit(_TITLE).alias("title"),
        description.alias("description"),
        *layout.extra_metadata,
        *map(_field_column, VOLUME_KEY),
        location.alias("radar_location"),
        "elevation_angle",
        "sweep_number",
        "zr_relation",
        "min_reflectivity",
        "max_reflectivity",
        col(total).alias("total_points"),
        lit(current_run_timestamp()).alias("created"),
    ).alias("metadata")


def record(*extra_fields: str) -> Column:
    """Build a point's record struct, with coordinates, reflectivity and rain rate rounded."""
    rounded_columns = ("latitude", "longitude", DBZ, RATE)
    return struct(
        *(
            _field_column(column, rounded_columns)
            for column in (*RAINFALL_COLUMNS, *extra_fields)
        )
    )


def feature(*extra_properties: str) -> Column:
    """Build a point's GeoJSON feature struct."""
    geometry = struct(
        lit("Point").alias("type"), array("longitude", "latitude").alias("coordinates")
    )
    properties = struct(
        *(_field_column(column, rounded=[column]) for column in (DBZ, RATE)),
        col(CATEGORY).alias("intensity_category"),
        round_half_even("elevation_angle", ELEVATION_DECIMALS).alias("elevation_angle"),
        "sweep_number",
        format_iso_seconds("timestamp").alias("timestamp"),
        *map(_field_column, extra_properties),
    )
    return struct(
        lit("Feature").alias("type"),
        geometry.alias("geometry"),
        properties.alias("properties"),
    )


def _build_records_lines(
    points: DataFrame, layout: DocumentLayout, name: Column
) -> DataFrame:
    header = struct(metadata(layout))
    return build_collection_lines(
        points, layout.key, heaviest_first_order(), name, header, "data", record()
    )


def _build_geojson_lines(
    points: DataFrame, layout: DocumentLayout, name: Column
) -> DataFrame:
    header = struct(lit("FeatureCollection").alias("type"), metadata(layout))
    return build_collection_lines(
        points, layout.key, heaviest_first_order(), name, header, "features", feature()
    )


def _summary(points: DataFrame, layout: DocumentLayout, name: Column) -> DataFrame:
    """Build the lines of ``summary`` documents: statistics and the top ten points by rain rate.

    Each task computes partial aggregates and its local top ten before any shuffle.
    """

    def build_stats_struct(column: str, unit: str) -> Column:
        aggregates = {"min": F.min(column), "max": F.max(column), "mean": avg(column)}
        return struct(
            *(expr.alias(f"{stat}_{unit}") for stat, expr in aggregates.items())
        )

    class_counts = [
        count_if(col(CATEGORY) == category) for category in INTENSITY_CLASSES
    ]
    statistics = points.groupBy(*layout.key).agg(
        F.count("*").alias("points"),
        build_stats_struct(DBZ, "dbz").alias("reflectivity"),
        build_stats_struct(RATE, "mm_hr").alias("rainfall"),
        array(*class_counts).alias("counts"),
    )
    rank = row_number().over(
        Window.partitionBy(*layout.key).orderBy(*heaviest_first_order())
    )
    top_points = points.withColumn("place", rank).filter(col("place") <= SAMPLE_POINTS)
    sample = top_points.join(statistics, [*layout.key])

    counts_by_class = map_from_arrays(lit(list(INTENSITY_CLASSES)), "counts")
    header = struct(
        metadata(layout, total="points"),
        struct("reflectivity", "rainfall").alias("statistics"),
        map_filter(counts_by_class, lambda _, count: count > 0).alias(
            "intensity_distribution"
        ),
    )
    unrounded_record = struct(*map(_field_column, RAINFALL_COLUMNS))
    return build_collection_lines(
        sample,
        layout.key,
        heaviest_first_order(),
        name,
        header,
        "sample_data",
        unrounded_record,
    )


_LINE_BUILDERS = {
    "records": _build_records_lines,
    "geojson": _build_geojson_lines,
    "summary": _summary,
}


def resolve_format(format_type: str) -> str:
    """Return ``format_type`` if it is supported, otherwise fall back to ``records``."""
    return format_type if format_type in JSON_FORMATS else DEFAULT_FORMAT


def write_documents(
    points: DataFrame,
    folder: str,
    format_type: str = DEFAULT_FORMAT,
    layout: DocumentLayout = PER_VOLUME_LAYOUT,
) -> int:
    """Write one document per group of points and return the number of documents written.

    In addition to the rainfall table columns, ``points`` must include the site's ``lat`` and
    ``lon`` and the ``zr_relation``, ``min_reflectivity`` and ``max_reflectivity`` settings used.
    """
    format_type = resolve_format(format_type)
    file_name = layout.file_name(".geojson" if format_type == "geojson" else ".json")
    return write_named_files(
        _LINE_BUILDERS[format_type](points, layout, file_name), folder
    )


def read_documents(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Recursively read a folder as one row per document, failing on malformed JSON."""
    options = {"multiLine": True, "recursiveFileLookup": True, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).json(folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``records`` documents as one row per record, with its position and document total."""
    return (
        read_documents(spark, folder, DOCUMENT_SCHEMAS["records"])
        .select("metadata.total_points", posexplode("data").alias("position", "record"))
        .select("record.*", (col("position") + 1).alias("record_no"), "total_points")
    )


def _radar_location_columns() -> list[Column]:
    return [
        col(f"metadata.radar_location.{axis}").alias(f"radar_{axis}")
        for axis in ("latitude", "longitude")
    ]


def flatten_features(features: DataFrame) -> DataFrame:
    """Flatten geometry and metadata, keeping each feature's volume key, number and properties."""
    return features.select(
        *VOLUME_KEY,
        "feature_no",
        col("geometry.coordinates")[0].alias("longitude"),
        col("geometry.coordinates")[1].alias("latitude"),
        *_FEATURE_PROPERTIES,
        "metadata.total_points",
        *_radar_location_columns(),
    )


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``geojson`` documents as one row per feature, with its number and the radar location."""
    return flatten_features(
        read_documents(spark, folder, DOCUMENT_SCHEMAS["geojson"])
        .select("metadata", posexplode("features").alias("position", "feature"))
        .select(
            *("metadata", "metadata.site_id", "metadata.volume_time"),
            *("feature.geometry", "feature.properties.*"),
            (col("position") + 1).alias("feature_no"),
        )
    )


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``summary`` document as one flattened row."""
    class_counts = [
        coalesce(col("intensity_distribution")[category], lit(0)).alias(
            category.lower().replace(" ", "_")
        )
        for category in INTENSITY_CLASSES
    ]
    return read_documents(spark, folder, DOCUMENT_SCHEMAS["summary"]).select(
        "metadata.site_id",
        "metadata.volume_time",
        "metadata.total_points",
        *_radar_location_columns(),
        "metadata.elevation_angle",
        "metadata.sweep_number",
        "statistics.reflectivity.*",
        "statistics.rainfall.*",
        *class_counts,
        col(f"sample_data.{RATE}").alias("sample_rates"),
    )
