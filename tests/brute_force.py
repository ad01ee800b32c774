"""Reference implementation of raw file decoding and geolocation, without Spark, NumPy or echofall."""

from __future__ import annotations

import math
import re
import struct
import zlib
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cache, cached_property
from xml.etree import ElementTree

from tests.builders import XML_END_MARKER, read_table_rows

_TYPE_CODES = {"uint8": "B", "int8": "b", "uint16": "H", "int16": "h"}


def try_decompress(payload: bytes) -> bytes | None:
    for offset in (4, 0):
        decompressor = zlib.decompressobj()
        try:
            data = decompressor.decompress(payload[offset:])
        except zlib.error:
            continue
        if decompressor.eof:
            return data
    return None


def compute_rain_rate_and_class(dbz: float) -> tuple[float, str]:
    """Return the rain rate and its intensity class using the tropical Z-R relation."""
    rate = (10 ** (dbz / 10) / 300) ** (1 / 1.4) if dbz > 0 else 0.0
    class_idx = sum(rate >= threshold for threshold in (0.1, 2.5, 10, 50))
    return rate, ["No Rain", "Light", "Moderate", "Heavy", "Very Heavy"][class_idx]


@dataclass
class File:
    file_id: int
    site_id: str
    file_name: str
    received_at: datetime
    content: bytes
    site: dict

    @cached_property
    def volume_time(self) -> datetime | None:
        if not re.fullmatch(r"[0-9]{16}(V|W|dBZ)\.vol", self.file_name):
            return None
        digits = self.file_name
        try:
            return datetime(
                int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))
            )
        except ValueError:
            return None

    @property
    def moment(self) -> str:
        return self.file_name[16:-4]

    @cached_property
    def attributes(self) -> dict:
        text = self.content.split(XML_END_MARKER)[0].decode(errors="ignore")
        start = re.search(r"<volume\b", text)
        tag = start and re.match(
            r"""((?:[^>"']|"[^"]*"|'[^']*')*?)/?>""", text[start.start() :]
        )
        try:
            return ElementTree.fromstring(f"{tag[1]}/>" if tag else "").attrib
        except ElementTree.ParseError:
            return {"version": "5.34.27", "type": "vol"}

    @cached_property
    def time_and_source(self) -> tuple[datetime | None, str]:
        text = self.attributes.get("datetime", "")
        pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
        try:
            header_time = datetime.fromisoformat(
                text if re.fullmatch(pattern, text) else ""
            )
        except ValueError:
            return self.volume_time, "name" if self.volume_time else "none"
        utc_time = (
            header_time.astimezone(timezone.utc) if header_time.tzinfo else header_time
        )
        return utc_time.replace(tzinfo=None), "header"

    @cached_property
    def blobs(self) -> dict[int, dict]:
        blobs_by_id = {}
        remaining = self.content.partition(XML_END_MARKER)[2]
        pattern = rb'<BLOB blobid="(\d+)" size="(\d+)" compression="([^"]*)"[^>]*>\n?'
        while tag := re.search(pattern, remaining):
            remaining = remaining[tag.end() :]
            size = int(tag[2])
            payload = (
                remaining[:size]
                if size <= len(remaining)
                else remaining.split(b"\n</BLOB>")[0]
            )
            remaining = remaining[len(payload) :]
            blobs_by_id[int(tag[1])] = {
                "compression": tag[3].decode(),
                "declared_size": size,
                "stored_bytes": len(payload),
                "data": try_decompress(payload) if tag[3] == b"qt" else payload,
            }
        return blobs_by_id

    @property
    def data_blob_id(self) -> int:
        return 1 if 1 in self.blobs else 0

    @cached_property
    def failure(self) -> str | None:
        if XML_END_MARKER not in self.content:
            return "no_marker"
        if self.data_blob_id not in self.blobs:
            return "no_data_blob"
        data = self.blobs[self.data_blob_id]["data"]
        return (
            "corrupt_blob"
            if data is None
            else "too_short" if len(data) < 3960 else None
        )

    @property
    def reason(self) -> str | None:
        return self.failure if self.volume_time else "bad_name"

    @cached_property
    def sweep(self) -> dict:
        data = self.blobs[self.data_blob_id]["data"]
        for num_gates in (500, 250):
            for dtype, format_char in _TYPE_CODES.items():
                layout = struct.Struct(f"<{360 * num_gates}{format_char}")
                if layout.size > len(data):
                    continue
                codes = layout.unpack_from(data)
                offset, scale = (0, 100) if "16" in dtype else (64, 2)
                if scale < max(codes) - min(codes) < 100 * scale:
                    dbz = [(code - offset) / scale for code in codes]
                    return dict(
                        method="structured",
                        type=dtype,
                        gates=num_gates,
                        codes=codes,
                        dbz=dbz,
                    )
        codes = data[: len(data) - len(data) % 360]
        dbz = [(code - 64) / 2 if code else None for code in codes]
        return dict(
            method="fallback",
            type="uint8",
            gates=len(codes) // 360,
            codes=codes,
            dbz=dbz,
        )

    @cached_property
    def gates(self) -> list[dict]:
        num_gates = self.sweep["gates"]
        elevation = math.radians(0.5)
        lat = math.radians(self.site["lat"])
        rows = []
        for flat_idx, dbz in enumerate(self.sweep["dbz"]):
            ray, gate = divmod(flat_idx, num_gates)
            slant_range = gate * self.site["max_range_km"] / (num_gates - 1)
            arc = slant_range * math.cos(elevation) / 6371
            bearing = math.radians(ray)
            gate_lat = math.asin(
                math.sin(lat) * math.cos(arc)
                + math.cos(lat) * math.sin(arc) * math.cos(bearing)
            )
            delta_lon = math.atan2(
                math.sin(bearing) * math.sin(arc) * math.cos(lat),
                math.cos(arc) - math.sin(lat) * math.sin(gate_lat),
            )
            rows.append(
                {
                    **dict(
                        ray_idx=ray,
                        gate_idx=gate,
                        azimuth=float(ray),
                        range_km=slant_range,
                    ),
                    "height_km": slant_range * math.sin(elevation)
                    + slant_range**2 / (2 * 6371),
                    "reflectivity_dbz": dbz,
                    "latitude": math.degrees(gate_lat),
                    "longitude": self.site["lon"] + math.degrees(delta_lon),
                }
            )
        return rows

    @cached_property
    def points(self) -> list[dict]:
        rows = []
        for gate in self.gates:
            dbz = gate["reflectivity_dbz"]
            if dbz is not None and 0 <= dbz <= 60:
                distance_deg = math.dist(
                    (gate["latitude"], gate["longitude"]),
                    (self.site["lat"], self.site["lon"]),
                )
                altitude = self.site["alt"] + 111_000 * distance_deg * math.tan(
                    math.radians(0.5)
                )
                rate, category = compute_rain_rate_and_class(dbz)
                rows.append(
                    {**gate, "altitude": altitude, "rate": rate, "category": category}
                )
        return rows


@cache
def delivered_files(data_dir: str) -> list[File]:
    """Load every ``volume_files`` row in ``data_dir`` along with its site's settings."""
    default_settings = dict(lat=22.5697, lon=88.3697, alt=30.0, max_range_km=250.0)
    settings_by_site = {
        site["site_id"]: {
            name: site[name]
            for name in default_settings
            if site[name] is not None and math.isfinite(site[name])
        }
        for site in read_table_rows(data_dir, "radar_sites")
    }
    return [
        File(
            **row, site={**default_settings, **settings_by_site.get(row["site_id"], {})}
        )
        for row in read_table_rows(data_dir, "volume_files")
    ]


def group_files_by_volume(data_dir: str) -> dict[tuple[str, datetime], list[File]]:
    """Group the latest valid delivery of each file by volume, ordered by sweep number."""
    deliveries = sorted(
        delivered_files(data_dir), key=lambda file: (file.received_at, file.file_id)
    )
    latest_files = {
        (file.site_id, file.file_name): file for file in deliveries if not file.reason
    }
    files_by_volume = {}
    for _, file in sorted(latest_files.items()):
        files_by_volume.setdefault((file.site_id, file.volume_time), []).append(file)
    return files_by_volume
