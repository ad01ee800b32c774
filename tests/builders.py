"""Builders for small synthetic test tables and raw volume files."""

from __future__ import annotations

import zlib
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from echofall.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
NOON = datetime(2023, 6, 1, 12)

XML_END_MARKER = b"<!-- END XML -->"
HEADER = b'<volume version="1.2" datetime="2024-05-06T07:08:09" type="vol" owner="us"></volume>\n'


def time_at(minutes: float, start: datetime = NOON) -> datetime:
    return start + timedelta(minutes=minutes)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write input tables to ``folder`` as Parquet and return its path for use as ``data_dir``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def sweep(**overrides) -> dict:
    defaults = dict(
        site_id="a", volume_time=NOON, sweep_number=0, moment="dBZ", elevation=0.5
    )
    return {**defaults, "num_rays": 8, "num_gates": 8, **overrides}


def make_gate(ray_idx: int, gate_idx: int, dbz: float | None, **overrides) -> dict:
    return {
        **dict(
            site_id="a",
            volume_time=NOON,
            sweep_number=0,
            ray_idx=ray_idx,
            gate_idx=gate_idx,
        ),
        **dict(
            azimuth=45.0 * ray_idx, range_km=10.0 * gate_idx, height_km=0.1 * gate_idx
        ),
        **dict(
            reflectivity_dbz=dbz,
            latitude=20 + gate_idx / 50,
            longitude=80 + ray_idx / 50,
        ),
        **overrides,
    }


def make_ray(ray_idx: int, codes: list | None, minute: float = 0, **overrides) -> dict:
    return {
        **sweep(num_rays=4, num_gates=3),
        **dict(ray_idx=ray_idx, code_bits=8, zero_is_missing=True, codes=codes),
        **dict(ray_time=time_at(minute), received_at=time_at(minute + 1)),
        **overrides,
    }


def make_gauge_message(
    reading_id: int, rain_mm: float | None, minute: float, **overrides
) -> dict:
    defaults = dict(
        reading_id=reading_id, gauge_id=1, period_start=NOON, rain_mm=rain_mm
    )
    return {**defaults, "received_at": time_at(minute), **overrides}


def codes(
    num_gates: int, low: int = 0, high: int = 180, dtype: str = "u1", seed: int = 0
) -> bytes:
    """Encode a 360-ray sweep of random codes that always includes both ``low`` and ``high``."""
    values = np.random.default_rng(seed).integers(low, high + 1, 360 * num_gates)
    values[:2] = low, high
    return values.astype(f"<{dtype}").tobytes()


def qt_compress(data: bytes) -> bytes:
    return len(data).to_bytes(4, "big") + zlib.compress(data)


def make_blob(
    payload: bytes, blob_id: int = 1, compression: str = "none", size: int | None = None
) -> bytes:
    size = len(payload) if size is None else size
    tag = f'<BLOB blobid="{blob_id}" size="{size}" compression="{compression}">'
    return b"\n" + tag.encode() + b"\n" + payload + b"\n</BLOB>"


def make_volume_file(*blobs: bytes, header: bytes = HEADER) -> bytes:
    return header + XML_END_MARKER + b"".join(blobs)


def make_valid_file(
    num_gates: int = 11, seed: int = 0, header: bytes = HEADER
) -> bytes:
    return make_volume_file(
        make_blob(qt_compress(codes(num_gates, seed=seed)), compression="qt"),
        header=header,
    )


def make_delivery(
    file_id: int, content: bytes, name: str = "2024050607000000dBZ.vol", **overrides
) -> dict:
    defaults = dict(
        file_id=file_id, site_id="a", file_name=name, received_at=time_at(file_id)
    )
    return {**defaults, "content": content, **overrides}
