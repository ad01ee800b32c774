"""Parquet sinks for result tables and the self-describing gate table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_date
from pyspark.sql.types import StructType

from echofall.columns import DBZ, RATE
from echofall.sinks.totals import Totals
from echofall.sources.tables import SCHEMAS
from echofall.storage import files

_DATASET_ATTRIBUTES = {"title": "Weather radar data", "source": "Doppler weather radar"}

# Long names and units in the style of the CF conventions, stored as column metadata.
COLUMN_ATTRIBUTES = {
    "azimuth": {"long_name": "Bearing, clockwise from north", "units": "degrees"},
    "range_km": {"long_name": "Distance along the beam", "units": "km"},
    "elevation": {"long_name": "Antenna elevation", "units": "degrees"},
    "height_km": {"long_name": "Height of the beam above the radar", "units": "km"},
    DBZ: {"long_name": "Radar reflectivity factor", "units": "dBZ"},
    "latitude": {
        "long_name": "Latitude",
        "units": "degrees_north",
        "standard_name": "latitude",
    },
    "longitude": {
        "long_name": "Longitude",
        "units": "degrees_east",
        "standard_name": "longitude",
    },
    "altitude": {
        "long_name": "Altitude of a straight beam above sea level",
        "units": "m",
    },
    RATE: {
        "long_name": "Rain rate",
        "units": "mm h-1",
        "standard_name": "rainfall_rate",
    },
}

GATE_PARTITIONS = ["volume_date", "moment"]
GATE_TABLE_SCHEMA = f"""{SCHEMAS["gates"]},
    elevation double, sweep_time timestamp_ntz, volume_date date, moment string"""

# Gate coordinates repeat across a radar's scans. Their cardinality is too high for dictionary
# encoding, but zstd compresses the repeats if a page is large enough to hold several sweeps.
GATE_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size": str(4 << 20),
    "parquet.page.row.count.limit": str(1 << 19),
    "parquet.enable.dictionary#latitude": "false",
    "parquet.enable.dictionary#longitude": "false",
    "parquet.enable.dictionary#altitude": "false",
}


def dataset_attributes(institution: str = "") -> dict[str, str]:
    """Return the title and source attributes for converted data, plus the institution if given."""
    return _DATASET_ATTRIBUTES | ({"institution": institution} if institution else {})


def current_run_timestamp() -> str:
    """Return the current UTC time in ISO 8601 format, for run metadata only."""
    return datetime.now(timezone.utc).isoformat(timespec="seconds")


def write_run_metadata(spark: SparkSession, folder: str, **metadata: Any) -> None:
    """Write ``_run.json`` to record how the output in ``folder`` was produced."""
    files.write_json(
        spark, f"{folder}/_run.json", {**metadata, "created": current_run_timestamp()}
    )


def described(name: str) -> Column:
    """Return the column with its long name and units attached as metadata, if defined."""
    return col(name).alias(name, metadata=COLUMN_ATTRIBUTES.get(name))


def _overwrite_parquet(
    rows: DataFrame, path: str, partitions: Sequence[str] = (), **options: str
) -> None:
    with files.replacing(rows.sparkSession, path) as target:
        rows.write.options(**options).partitionBy(*partitions).parquet(target)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a result table, overwriting any previous output, and read it back."""
    _overwrite_parquet(rows.select(*map(described, rows.columns)), path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_by_date(
    rows: DataFrame,
    path: str,
    *outer_partitions: str,
    totals: Totals | None = None,
    arranged: bool = False,
) -> DataFrame:
    """Write a table like ``write_table``, partitioned by the date of ``volume_time``.

    Rebalancing produces one file for a day with little data and splits larger days as needed. Set
    ``arranged`` to skip it when the rows are already partitioned to match the desired file layout.
    """
    partitions = [*outer_partitions, "volume_date"]
    volume_date = to_date("volume_time").alias("volume_date")
    dated_df = rows.select(*map(described, rows.columns), volume_date)
    output_df = dated_df if arranged else dated_df.hint("rebalance", *partitions)
    _overwrite_parquet(
        totals.over(output_df) if totals else output_df,
        path,
        partitions,
        **GATE_FILE_OPTIONS,
    )
    return (
        rows.sparkSession.read.schema(dated_df.schema)
        .parquet(path)
        .select(*rows.columns)
    )


def to_gate_table_rows(
    gates: DataFrame, *extra_cols: str, attributes: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the gate table's columns and attach their metadata.

    ``gates`` must include the date and sweep columns. The dataset ``attributes`` are stored in the
    reflectivity column's metadata so that every file contains them.
    """
    rows = gates.select(
        *map(described, StructType.fromDDL(GATE_TABLE_SCHEMA).names), *extra_cols
    )
    return (
        rows.withMetadata(DBZ, {**COLUMN_ATTRIBUTES[DBZ], **attributes})
        if attributes
        else rows
    )


def write_gate_table(
    gates: DataFrame, path: str, attributes: Mapping[str, str] | None = None
) -> None:
    """Overwrite the gate table. Expects ``gates`` to be already grouped by date and moment."""
    rows = to_gate_table_rows(gates, attributes=attributes)
    _overwrite_parquet(rows, path, GATE_PARTITIONS, **GATE_FILE_OPTIONS)


def read_gate_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a gate table. Filters on ``volume_date`` and ``moment`` enable partition pruning."""
    gates = spark.read.schema(GATE_TABLE_SCHEMA).parquet(
        files.require_path(spark, path, "gate table")
    )
    # Spark reads an empty-string partition value back as null.
    return to_gate_table_rows(gates.fillna({"moment": ""}))
