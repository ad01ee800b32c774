"""The radar network's input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from echofall.sources.selection import TableSource, as_selection
from echofall.storage import files
from echofall.storage.catalog import TableDefinition

SCHEMAS = {
    "radar_sites": "site_id string, lat double, lon double, alt double, max_range_km double",
    "volume_files": """
        file_id bigint, site_id string, file_name string, received_at timestamp_ntz,
        content binary""",
    "ray_feed": """
        site_id string, volume_time timestamp_ntz, sweep_number int, ray_idx int, moment string,
        elevation double, num_rays int, num_gates int, code_bits int, zero_is_missing boolean,
        codes array<int>, ray_time timestamp_ntz, received_at timestamp_ntz""",
    "sweeps": """
        site_id string, volume_time timestamp_ntz, sweep_number int, moment string,
        elevation double, sweep_time timestamp_ntz, num_rays int, num_gates int""",
    "gates": """
        site_id string, volume_time timestamp_ntz, sweep_number int, ray_idx int, gate_idx int,
        azimuth double, range_km double, height_km double, reflectivity_dbz double,
        latitude double, longitude double""",
    "rain_requests": """
        request_id bigint, site_id string, volume_time timestamp_ntz, min_reflectivity double,
        max_reflectivity double, zr_relation string, format_type string,
        requested_at timestamp_ntz""",
    "gauges": "gauge_id bigint, site_id string, lat double, lon double",
    "gauge_readings": """
        reading_id bigint, gauge_id bigint, period_start timestamp_ntz, rain_mm double,
        received_at timestamp_ntz""",
    "catchments": """
        catchment_id bigint, catchment_name string,
        outline array<struct<lon: double, lat: double>>""",
    "echo_labels": """
        label_id bigint, site_id string, volume_time timestamp_ntz, sweep_number int, ray_idx int,
        gate_idx int, is_clutter boolean""",
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's path, ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return files.require_path(spark, f"{data_dir}/{name}.parquet", f"table {name}")


def read_table(
    spark: SparkSession, data_dir: TableSource, name: str, moment: str | None = None
) -> DataFrame:
    """Read a table with its declared schema.

    Pass ``moment`` to filter tables that have that column, such as a gate table partitioned by
    moment. Published gate tables retain their bucketing.
    """
    selection = as_selection(data_dir)
    schema = StructType.fromDDL(SCHEMAS[name])
    path = table_path(spark, selection.folder, name)
    table_def = TableDefinition.of(spark, path) if name == "gates" else None
    df = (
        table_def.read(spark, path)
        if table_def
        else spark.read.schema(schema).parquet(path)
    )
    if moment and "moment" in df.columns:
        df = df.filter(df["moment"] == moment)
    return selection.apply(df).select(*schema.names)


def read_sites(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read a radar sites table. Return None if ``path`` is None, so all sites use fallbacks."""
    if path is None:
        return None
    return spark.read.schema(SCHEMAS["radar_sites"]).parquet(
        files.require_path(spark, path, "sites")
    )
