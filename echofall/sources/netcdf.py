"""Read folders of NetCDF volumes written by ``sinks.netcdf`` or in a compatible layout.

A file must contain ``time``, plus ``reflectivity``, ``latitude`` and ``longitude`` indexed by
azimuth and range, for one or more sweeps. Everything else is optional. Whole-file compression is
supported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, first, posexplode, struct

from echofall.columns import DBZ, REFLECTIVITY_MOMENT, SWEEP_KEY, VOLUME_KEY
from echofall.functions.arrow import map_values
from echofall.session import clone_session
from echofall.sources.netcdf_format import Dataset, Variable, decode
from echofall.storage import files
from echofall.storage.scratch import materialize

# Mappings from NetCDF grid variables and site attributes to column names.
GRID_VARIABLES = {
    "reflectivity": DBZ,
    "latitude": "latitude",
    "longitude": "longitude",
    "height": "height_km",
}
SITE_ATTRIBUTES = {
    "radar_latitude": "lat",
    "radar_longitude": "lon",
    "radar_altitude": "alt",
    "max_range_km": "max_range_km",
}

# File extension for each compression codec.
FILE_EXTENSIONS = {"none": ".nc", "gzip": ".nc.gz", "zstd": ".nc.zst"}

# Limit Arrow batches to a few MB so that a single task can process many files.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
}

_FILE_METADATA_SCHEMA = """struct<
    failure: string, site_id: string, volume_time: timestamp_ntz,
    lat: double, lon: double, alt: double, max_range_km: double, num_rays: int, num_gates: int,
    gates: bigint, valid_gates: bigint, min_dbz: double, max_dbz: double,
    sweeps: array<struct<moment: string, elevation: double, sweep_time: timestamp_ntz>>>"""


class NetcdfVolumes(NamedTuple):
    """Archive tables read from a folder of NetCDF files, plus the files that were skipped.

    ``sites`` has one row per volume, since each file records its own radar position.
    """

    gates: DataFrame
    sweeps: DataFrame
    sites: DataFrame
    unreadable: DataFrame
    superseded: DataFrame


def _decode_cf_variable(variable: Variable) -> np.ndarray:
    """Decode a variable's stored values using the CF conventions, with NaN for missing values."""
    _, values, attributes = variable
    fill_values = [attributes.get(name, []) for name in ("_FillValue", "missing_value")]
    is_missing = np.isin(values, np.hstack(fill_values))
    if attributes.get("_Unsigned") == "true":
        values = values.view(values.dtype.str.replace("i", "u"))
    scale = attributes.get("scale_factor", 1)
    offset = attributes.get("add_offset", 0)
    return np.where(is_missing, np.nan, values.astype(float) * scale + offset)


def _read_grids(dataset: Dataset) -> dict[str, np.ndarray]:
    """Return the gate table's measurement columns as arrays indexed by sweep, ray and gate."""
    grids = {
        column: _decode_cf_variable(dataset.variables[name])
        for name, column in GRID_VARIABLES.items()
        if name != "height" or name in dataset.variables
    }
    grids.setdefault("height_km", np.nan)
    grids["azimuth"] = _decode_cf_variable(dataset.variables["azimuth"])[None, :, None]
    grids["range_km"] = _decode_cf_variable(dataset.variables["range"])
    return dict(zip(grids, np.broadcast_arrays(*grids.values())))


def _read_sweep_metadata(dataset: Dataset, count: int) -> list[dict]:
    variables = dataset.variables
    unit, _, origin = variables["time"].attributes["units"].partition(" since ")
    elapsed = pd.to_timedelta(variables["time"].values.astype(float).ravel(), unit)
    epoch = pd.to_datetime(origin, utc=True).tz_localize(None)
    sweeps = {
        "sweep_time": (epoch + elapsed).to_pydatetime(),
        "moment": REFLECTIVITY_MOMENT,
    }
    if "elevation" in variables:
        sweeps["elevation"] = _decode_cf_variable(variables["elevation"])
    if "moment" in variables:
        sweeps["moment"] = [
            b"".join(chars).decode() for chars in variables["moment"].values
        ]
    columns = [np.broadcast_to(values, count).tolist() for values in sweeps.values()]
    return [dict(zip(sweeps, sweep)) for sweep in zip(*columns)]


def _decompress_content(file: dict) -> bytes:
    for compression, extension in FILE_EXTENSIONS.items():
        if compression != "none" and file["path"].endswith(extension):
            return pa.input_stream(pa.py_buffer(file["content"]), compression).read()
    return file["content"]


def _parse_file(file: dict) -> tuple[dict, dict[str, np.ndarray]]:
    """Return a file's metadata and grids, or a ``failure`` entry and no grids if parsing fails."""
    try:
        dataset = decode(_decompress_content(file))
        grids = _read_grids(dataset)
        attrs = dataset.attributes
        num_sweeps, num_rays, num_gates = grids["azimuth"].shape
        sweeps = _read_sweep_metadata(dataset, num_sweeps)
        volume_time = attrs.get("volume_time") or min(
            sweep["sweep_time"] for sweep in sweeps
        )
        dbz = grids[DBZ][[sweep["moment"] == REFLECTIVITY_MOMENT for sweep in sweeps]]
        dbz = dbz[~np.isnan(dbz)]
        metadata = {
            "site_id": str(attrs.get("site_id", file["path"].split("/")[-2])),
            "volume_time": pd.Timestamp(volume_time),
            **{
                column: float(attrs.get(name, "nan"))
                for name, column in SITE_ATTRIBUTES.items()
            },
            "num_rays": num_rays,
            "num_gates": num_gates,
            "gates": np.isfinite(grids["latitude"]).sum(),
            "valid_gates": dbz.size,
            "min_dbz": float(dbz.min()) if dbz.size else None,
            "max_dbz": float(dbz.max()) if dbz.size else None,
            "sweeps": sweeps,
        }
        return metadata, grids
    except (ValueError, LookupError, TypeError, OverflowError, OSError) as error:
        return {"failure": repr(error)}, {}


def _describe(file: dict) -> dict:
    return _parse_file(file)[0]


def _scan_netcdf_files(spark: SparkSession, folder: str) -> DataFrame:
    folder = files.require_path(spark, folder, "NetCDF volumes")
    pattern = "*{" + ",".join(FILE_EXTENSIONS.values()) + "}"
    return spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )


def describe_netcdf_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's volume, site, sweeps, shape and reflectivity range, or its ``failure``.

    The result is materialized eagerly, so the files are read only once.
    """
    metadata_col = map_values(
        _describe, struct("path", "content"), _FILE_METADATA_SCHEMA
    )
    file_metadata = (
        _scan_netcdf_files(clone_session(spark, _SMALL_BATCH_CONF), folder)
        .withColumn("volume", metadata_col)
        .select(
            "path", "modificationTime", col("length").alias("size_bytes"), "volume.*"
        )
    )
    return materialize(file_metadata, "netcdf-volumes", spark)


def _unpack_gates(
    batches: Iterator[pa.RecordBatch], moment: str | None
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_struct_array()):
        volume, grids = _parse_file(file.as_py())
        if "failure" in volume:
            continue
        rays, gates = np.indices(
            (volume["num_rays"], volume["num_gates"]), np.int32
        ).reshape(2, -1)
        for sweep_number, sweep in enumerate(volume["sweeps"]):
            if moment and sweep["moment"] != moment:
                continue
            key = (
                volume["site_id"],
                volume["volume_time"],
                pa.scalar(sweep_number, pa.int32()),
            )
            yield pa.record_batch(
                {
                    **{
                        name: pa.repeat(value, rays.size)
                        for name, value in zip(SWEEP_KEY, key)
                    },
                    "ray_idx": rays,
                    "gate_idx": gates,
                    **{
                        name: pa.array(
                            grid[sweep_number].astype(float).ravel(), from_pandas=True
                        )
                        for name, grid in grids.items()
                    },
                }
            )


def read_netcdf_volumes(
    spark: SparkSession, folder: str, moment: str | None = None
) -> NetcdfVolumes:
    """Read one file per volume. A missing site id defaults to the file's parent folder name.

    Files are deduplicated by site and time, keeping the most recently modified and breaking ties by
    descending path. Pass ``moment`` to return only the gates for that moment.
    """
    file_metadata = describe_netcdf_volumes(spark, folder)
    dedup_window = Window.partitionBy(*VOLUME_KEY).orderBy(
        desc("modificationTime"), desc("path")
    )
    readable_files = file_metadata.where(col("failure").isNull()).withColumn(
        "kept_path", first("path").over(dedup_window)
    )
    latest_files = readable_files.where(col("path") == col("kept_path"))
    superseded = readable_files.where(col("path") != col("kept_path"))
    superseded = materialize(
        superseded.select("path", *VOLUME_KEY, "kept_path"), "superseded"
    )

    measurement_cols = [*GRID_VARIABLES.values(), "azimuth", "range_km"]
    gate_schema = (
        "site_id string, volume_time timestamp_ntz, sweep_number int, ray_idx int, gate_idx int, "
        + ", ".join(f"{name} double" for name in measurement_cols)
    )
    contents = (
        _scan_netcdf_files(spark, folder)
        .select("path", "content")
        .join(superseded, "path", "anti")
    )
    sweeps = latest_files.select(
        "*", posexplode("sweeps").alias("sweep_number", "sweep")
    )
    return NetcdfVolumes(
        gates=contents.mapInArrow(partial(_unpack_gates, moment=moment), gate_schema),
        sweeps=materialize(
            sweeps.select(*SWEEP_KEY, "sweep.*", "num_rays", "num_gates"), "sweeps"
        ),
        sites=materialize(
            latest_files.select(*VOLUME_KEY, *SITE_ATTRIBUTES.values()), "sites"
        ),
        unreadable=file_metadata.where(col("failure").isNotNull()).select(
            "path", "failure"
        ),
        superseded=superseded,
    )
