"""Synthetic test data for a small radar network, covering the edge cases the tables allow.

Site IDs include characters that are unsafe in paths and CSV, and some sites are near the date line
or the pole. Scans span a year boundary and a DST gap. Raw files are deliberately corrupted.
"""

from __future__ import annotations

import math
import random
import zlib
from datetime import datetime
from itertools import product

from tests.builders import (
    HEADER,
    INF,
    XML_END_MARKER,
    NAN,
    time_at,
    make_blob,
    codes,
    qt_compress,
    make_valid_file,
    make_volume_file,
)

SITE_LOCATIONS = {
    "alpha": (10.0, 20.0),
    "Alpha": (10.1, 20.1),
    ' quo"te, ü/..': (9.9, 19.9),
    "": (-17.0, 179.9),
    "_polar": (89.6, -0.1),
    "unlisted": (22.5697, 88.3697),
}
SCAN_PERIOD_STARTS = (datetime(2022, 12, 31, 23, 20), datetime(2023, 3, 12, 1, 50))
SCAN_MINUTES = (0, 10, 20, 30, 33.125, 40, 50, 70)


def _maybe_edge_case(rng: random.Random, default, *edge_cases, chance: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _generate_sites() -> list[dict]:
    rows = [
        dict(site_id=site, lat=lat, lon=lon, alt=12.5, max_range_km=60.0)
        for site, (lat, lon) in SITE_LOCATIONS.items()
        if site != "unlisted"
    ]
    rows[1].update(alt=NAN, max_range_km=None)
    rows[2].update(alt=None, max_range_km=INF)
    return [
        *rows,
        dict(site_id="silent", lat=None, lon=NAN, alt=None, max_range_km=None),
    ]


def _generate_volume_keys() -> list[tuple[str, datetime]]:
    return [
        (site, time_at(minute, start))
        for site, start, minute in product(
            SITE_LOCATIONS, SCAN_PERIOD_STARTS, SCAN_MINUTES
        )
    ]


def _generate_sweep_gates(rng: random.Random, sweep: dict) -> list[dict]:
    lat, lon = SITE_LOCATIONS[sweep["site_id"]]
    rays = range(
        _maybe_edge_case(rng, 0, -1), sweep["num_rays"] + _maybe_edge_case(rng, 0, 1)
    )
    mean_dbz = rng.choice([5, 25, 30, 42, 58])
    spike_ray = _maybe_edge_case(rng, None, 0, 3, 7, chance=0.3)
    rows = []
    for ray, gate in product(
        rays, range(sweep["num_gates"] + _maybe_edge_case(rng, 0, -1, 1))
    ):
        bearing = 2 * math.pi * ray / max(sweep["num_rays"], 1)
        dbz = round(2 * rng.gauss(mean_dbz + 30 * (ray == spike_ray), 9)) / 2
        dbz = 50.0 if (ray, gate) == (2, 1) else dbz
        height = gate * (sweep["sweep_number"] + 1) / 2
        rows.append(
            {
                **sweep,
                **dict(ray_idx=ray, gate_idx=gate, azimuth=math.degrees(bearing)),
                "range_km": _maybe_edge_case(
                    rng, 7.0 * gate, NAN, INF, -1.0, 150.0, 151.0, chance=0.03
                ),
                "height_km": _maybe_edge_case(rng, height, None, NAN, 2.0, -0.2),
                "reflectivity_dbz": _maybe_edge_case(
                    rng, dbz, None, NAN, INF, -INF, 0.0, 60.0, -10.0
                ),
                "latitude": _maybe_edge_case(
                    rng, lat + 0.06 * gate * math.cos(bearing), None, NAN, chance=0.02
                ),
                "longitude": _maybe_edge_case(
                    rng,
                    lon + 0.06 * gate * math.sin(bearing) + 1e-4 * ray * gate,
                    INF,
                    chance=0.01,
                ),
            }
        )
    return rows


def _generate_sweeps_and_gates(rng: random.Random) -> tuple[list[dict], list[dict]]:
    sweeps, gates = [], []
    for (site, volume_time), sweep_number in product(_generate_volume_keys(), range(3)):
        sweep = {
            **dict(
                site_id=site,
                volume_time=volume_time,
                sweep_number=sweep_number,
                num_gates=6,
            ),
            "moment": _maybe_edge_case(rng, "dBZ", "V", "W", "dbz", "", chance=0.25),
            "elevation": _maybe_edge_case(
                rng, rng.choice([0.5, 1.0, 1.125]), None, NAN, -INF, -0.25
            ),
            "sweep_time": _maybe_edge_case(
                rng, time_at(0.0125 * sweep_number, volume_time), None
            ),
            "num_rays": _maybe_edge_case(rng, 8, 0, 1, 2, 3),
        }
        if rng.random() > 0.04:
            sweeps.append(sweep)
        if rng.random() > 0.04:
            gates += _generate_sweep_gates(rng, sweep)
    return sweeps, gates


def _with_copies(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_ray_feed(rng: random.Random) -> list[dict]:
    rows = []
    for (site, volume_time), sweep_number in product(_generate_volume_keys(), range(2)):
        num_rays = rng.choice([4, 6, 8])
        num_gates = _maybe_edge_case(rng, rng.choice([5, 7, 9]), 0, 1)
        moment = _maybe_edge_case(rng, "dBZ", "V")
        for ray in range(
            -_maybe_edge_case(rng, 0, 1),
            num_rays + _maybe_edge_case(rng, 0, -2, 1, chance=0.3),
        ):
            bits = rng.choice([8, 16])
            min_code, max_code = (40, 200) if bits == 8 else (-1500, 6500)
            if rng.random() < 0.1:
                min_code = max_code * 4 // 5
            length = max(num_gates + _maybe_edge_case(rng, 0, -2, 2), 0)
            values = [
                _maybe_edge_case(rng, rng.randint(min_code, max_code), 0, None)
                for _ in range(length)
            ]
            ray_time = time_at(rng.choice([0, 0.25, 5, 9.999]), volume_time)
            rows.append(
                {
                    **dict(
                        site_id=site,
                        volume_time=volume_time,
                        sweep_number=sweep_number,
                        ray_idx=ray,
                    ),
                    **dict(
                        moment=moment,
                        num_gates=num_gates,
                        code_bits=bits,
                        ray_time=ray_time,
                    ),
                    "num_rays": _maybe_edge_case(
                        rng, num_rays, 0, 2 * num_rays, chance=0.05
                    ),
                    "elevation": _maybe_edge_case(
                        rng, 1.0 - sweep_number / 2, None, NAN, -INF, 2.0
                    ),
                    "zero_is_missing": rng.random() < 0.5,
                    "codes": _maybe_edge_case(rng, values, None, [], chance=0.05),
                    "received_at": time_at(
                        _maybe_edge_case(rng, 1, -5, 10, 10.5, 30, 31, 9e4), ray_time
                    ),
                }
            )
    return _with_copies(rng, rows)


def _generate_gauges(rng: random.Random) -> list[dict]:
    rows = []
    for (site, (lat, lon)), spread in product(
        SITE_LOCATIONS.items(), (0, 0.1, 0.2, 0.2, 0.25, 0.3, 3)
    ):
        gauge_lon = (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
        rows.append(
            dict(
                site_id=site,
                lat=min(lat + rng.uniform(-spread, spread), 90),
                lon=gauge_lon,
            )
        )
    rows += [
        {**rows[1], **overrides}
        for overrides in ({}, {"site_id": None}, {"lat": None}, {"lon": NAN})
    ]
    return [{**row, "gauge_id": gauge_id} for gauge_id, row in enumerate(rows)]


def _generate_readings(rng: random.Random, gauge_count: int) -> list[dict]:
    rows = []
    for gauge_id, start, minute in product(
        range(gauge_count + 1), SCAN_PERIOD_STARTS, range(0, 70, 10)
    ):
        period_start = time_at(minute + _maybe_edge_case(rng, 0, 3.125, 5), start)
        for _ in range(_maybe_edge_case(rng, 1, 0, 2, 3, chance=0.3)):
            rain_mm = _maybe_edge_case(
                rng, rng.randint(0, 40) / 10, None, NAN, INF, -999.0, 0.0, chance=0.2
            )
            received_at = time_at(rng.choice([11, 11, 50, 2e5]), period_start)
            reading = dict(
                gauge_id=gauge_id, period_start=period_start, rain_mm=rain_mm
            )
            rows.append({**reading, "received_at": received_at})
    return _with_copies(rng, [{**row, "reading_id": i} for i, row in enumerate(rows)])


def _generate_requests(rng: random.Random) -> list[dict]:
    volumes = [
        *_generate_volume_keys(),
        (None, SCAN_PERIOD_STARTS[0]),
        ("alpha", None),
        ("ALPHA", SCAN_PERIOD_STARTS[0]),
    ]
    requested_volumes = (
        rng.choices(volumes, k=110) + volumes[-4:] * 3 + [volumes[1]] * 60
    )
    relations = [None, "", "Tropical", "tropical", "convective", "stratiform"]
    rows = [
        {
            **dict(request_id=request_id, site_id=site, volume_time=volume_time),
            "min_reflectivity": rng.choice([None, 0.0, -INF, 30.0, 70.0, NAN]),
            "max_reflectivity": rng.choice([None, None, 60.0, INF, 20.0, NAN]),
            "zr_relation": rng.choice(relations),
            "format_type": rng.choice(
                [None, "geojson", "summary", "records", "GeoJSON"]
            ),
            "requested_at": time_at(rng.randint(0, 3)),
        }
        for request_id, (site, volume_time) in enumerate(requested_volumes)
    ]
    return _with_copies(rng, rows)


def _generate_catchments() -> list[dict]:
    square = [(19.83, 9.83), (20.17, 9.83), (20.17, 10.17), (19.83, 10.17)]
    concave = [(19.71, 9.71), (20.41, 9.77), (20.03, 9.97), (20.01, 10.43)]
    outlines = [
        square,
        [*reversed(square), square[-1]],
        [(19.71, 9.73), (20.33, 10.29), (20.31, 9.71), (19.73, 10.33)],
        [*concave[:1], (NAN, 3.0), None, (5.0, None), *concave[1:]],
        [(179.93, -17.51), (180.41, -17.07), (179.97, -16.53)],
        [(-1e4, 89.57), (1e4, 89.63), (3.0, 1e3)],
        [(0.0, 0.0), (1.0, 1.0), (1.0, 0.0)],
        square[:2],
        [],
    ]
    rings = [
        [vertex and dict(lon=vertex[0], lat=vertex[1]) for vertex in ring]
        for ring in outlines
    ]
    return [dict(catchment_id=i, outline=ring) for i, ring in enumerate([*rings, None])]


def _generate_labels(rng: random.Random, gates: list[dict]) -> list[dict]:
    return [
        dict(
            gate,
            label_id=label_id,
            is_clutter=_maybe_edge_case(rng, gate["ray_idx"] == 2, None, True),
        )
        for label_id, gate in enumerate(rng.choices(gates, k=4000))
    ]


def _generate_file_contents() -> list[bytes]:
    payload = codes(11)
    headers = [
        b"\x00\xff junk <?xml version='1.0'?><volume type='azi' datetime='2024-02-29T23:59:59Z'>",
        b'<volumes><volume owner=" A &amp; B &#233; \xe9\x9b\xa8\xff"'
        b' datetime="2024-01-01T00:10:00.25+09:30"/>',
        b'<volume owner="a > b" datetime="2023-03-12T02:30:00.123456789-00:45"><broken',
        b'<volume version="1" version="2" datetime="2024-01-01T00:00:00">',
        b'<volume owner="R & D"><volume owner="second">',
        b'<volume owner="never closed',
        b'<volume Version="9" datetime="2023-02-29T00:00:00">',
        b'<volume datetime="2024-01-01T00:00:60">',
        b'<volume datetime=" 2024-01-01T00:00:00">',
        b'<scan datetime="2024-01-01T00:00:00"/>',
        b"<!-- " + b"long " * 30_000 + b"-->" + HEADER,
    ]
    bodies = [
        [
            make_blob(
                b" \n\t" + b"\n</BLOB>" + make_blob(b"decoy") + XML_END_MARKER + payload
            )
        ],
        [make_blob(zlib.compress(payload), compression="qt")],
        [make_blob(qt_compress(payload) + b"spare", compression="qt")],
        [
            make_blob(qt_compress(payload), compression="qt", size=10**7),
            make_blob(b"after", 2),
        ],
        [make_blob(payload, size=10**7)[:-8]],
        [make_blob(payload, size=3959)],
        [make_blob(payload, 0)],
        [make_blob(payload, 0), make_blob(qt_compress(payload)[:-9], compression="qt")],
        [make_blob(b"broken", 0, "qt"), make_blob(b"first"), make_blob(codes(12))],
        [make_blob(payload, 2)],
        [
            make_blob(payload).replace(
                b'blobid="1" size="3960"', b'size="3960" blobid="1"'
            )
        ],
        [make_blob(payload).replace(b'">\n', b'" extra="1">', 1)],
        [make_blob(bytes(4000))],
        [make_blob(qt_compress(codes(250, -2000, 6000, "i2")), compression="qt")],
        [],
    ]
    valid_files = [
        make_valid_file(11 + i % 3, i, header) for i, header in enumerate(headers)
    ]
    return [
        *valid_files,
        *(make_volume_file(*blobs) for blobs in bodies),
        b"",
        HEADER + make_blob(payload),
    ]


def _generate_deliveries(rng: random.Random) -> list[dict]:
    scans = ("20221231235959", "20230312023000", "20240229000000")
    names = [
        f"{scan}{suffix}.vol"
        for scan in scans
        for suffix in ("00V", "00W", "00dBZ", "01dBZ")
    ]
    invalid_names = [
        *("", "_x", "../up", "a b+c%41:*.vol", "ü" * 10, "2023022900000000V.vol"),
        *("2024010124000000V.vol", "2024010100006000V.vol", "0000010100000000V.vol"),
        *(
            "2024010100000000DBZ.vol",
            "2024010100000000V.vol\n",
            "２024010100000000V.vol",
        ),
    ]
    files = [(rng.choice(names), content) for content in _generate_file_contents()]
    files += [
        *files[:12],
        *((name, make_valid_file()) for name in invalid_names),
        ("empty", b""),
    ]
    sites = ["alpha", ' quo"te, ü/..', "", "unlisted"]
    return [
        {
            **dict(file_id=i - 3, file_name=name, content=content),
            "site_id": sites[len(content) % len(sites)],
            "received_at": time_at(
                rng.choice([-0.0125, 0, 0, 40, 5e5]), SCAN_PERIOD_STARTS[1]
            ),
        }
        for i, (name, content) in enumerate(files)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    sweeps, gates = _generate_sweeps_and_gates(rng)
    gauges = _generate_gauges(rng)
    return {
        "radar_sites": _generate_sites(),
        "sweeps": sweeps,
        "gates": gates,
        "ray_feed": _generate_ray_feed(rng),
        "gauges": gauges,
        "gauge_readings": _generate_readings(rng, len(gauges)),
        "rain_requests": _generate_requests(rng),
        "catchments": _generate_catchments(),
        "echo_labels": _generate_labels(rng, gates),
        "volume_files": _generate_deliveries(rng),
    }
