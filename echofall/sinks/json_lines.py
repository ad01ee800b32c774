"""Rainfall points as JSON Lines: one record or GeoJSON feature per line, plus a metadata table.

Unlike JSON documents, these files are splittable, so large volumes can be read in parallel. Each
line carries its volume key and its position within the volume, ordered by descending rain rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, count, inline, row_number, to_date
from pyspark.sql.types import StructType

from echofall.columns import SWEEP_KEY, VOLUME_KEY
from echofall.operators.statistics import heaviest_first_order
from echofall.operators.surface import RAINFALL_COLUMNS, RAINFALL_SCHEMA
from echofall.sinks import documents
from echofall.storage import files

_POSITION_COLUMNS = {"records": "record_no", "geojson": "feature_no"}


def write_lines(points: DataFrame, folder: str, format_type: str) -> None:
    """Write ``records`` or ``geojson`` lines to ``points/``, partitioned by date.

    Takes the same points as ``write_documents`` and writes the same per-volume metadata, to
    ``metadata/``.
    """
    if format_type not in _POSITION_COLUMNS:
        raise ValueError(
            f"Only records and geojson can be written as lines, not {format_type}"
        )
    rank_col = _POSITION_COLUMNS[format_type]
    rank_window = Window.partitionBy(*SWEEP_KEY).orderBy(*heaviest_first_order())
    is_record = format_type == "records"
    item = (
        documents.record(rank_col)
        if is_record
        else documents.feature(*VOLUME_KEY, rank_col)
    )
    lines = (
        points.withColumn(rank_col, row_number().over(rank_window))
        .withColumn("volume_date", to_date("volume_time"))
        .sortWithinPartitions("volume_date", *SWEEP_KEY, rank_col)
        .select(inline(array(item)), "volume_date")
    )
    metadata = points.groupBy(*documents.METADATA_COLUMNS).agg(
        count("*").alias("total")
    )
    with files.replacing(points.sparkSession, folder) as target:
        lines.write.partitionBy("volume_date").json(f"{target}/points")
        metadata.select(documents.metadata()).write.json(f"{target}/metadata")


def _read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(StructType.fromDDL(schema)).json(path, mode="FAILFAST")


def _with_metadata(lines: DataFrame, folder: str) -> DataFrame:
    metadata = _read_json_lines(
        lines.sparkSession, f"{folder}/metadata", documents.METADATA_SCHEMA
    )
    volume_metadata = metadata.select(
        "metadata.site_id", "metadata.volume_time", "metadata"
    )
    return lines.join(volume_metadata, VOLUME_KEY)


def read_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read record lines. The result matches ``read_records`` on the equivalent documents."""
    lines = _read_json_lines(
        spark, f"{folder}/points", f"{RAINFALL_SCHEMA}, record_no int"
    )
    enriched = _with_metadata(lines, folder)
    return enriched.select(*RAINFALL_COLUMNS, "record_no", "metadata.total_points")


def read_feature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read GeoJSON lines. The result matches ``read_features`` on the equivalent documents."""
    extra_fields = ["site_id: string", "volume_time: timestamp_ntz", "feature_no: int"]
    lines = _read_json_lines(
        spark, f"{folder}/points", documents.feature_type(*extra_fields)
    )
    return documents.flatten_features(
        _with_metadata(lines.select("geometry", "properties.*"), folder)
    )
