"""Tests for beam height correction on synthetic gates with hand-computed expected values."""

import pytest

from echofall.plans.vertical import profile_corrected_rainfall
from tests.builders import NAN, time_at, make_gate, sweep, write_tables


def test_correction_uses_highest_measured_layer_at_or_below_each_point(spark, tmp_path):
    # Layers above ten 20 dBZ points: a melting layer, one with too few samples, and weak snow.
    upper_sweeps = {1: (2.2, 27.0, 10), 2: (3.2, 5.0, 9), 3: (4.2, 2.0, 10)}
    gates = [make_gate(ray, 0, 20.0, height_km=0.5) for ray in range(10)]
    for number, (height, dbz, num_rays) in upper_sweeps.items():
        gates += [
            make_gate(ray, 0, dbz, sweep_number=number, height_km=height)
            for ray in range(num_rays)
        ]
    heights = [1.9, 2.0, 3.9, 9.0, NAN]
    gates += [
        make_gate(ray, 1, 30.0, height_km=height) for ray, height in enumerate(heights)
    ]
    gates.append(make_gate(5, 1, 30.0, height_km=9.0, volume_time=time_at(24 * 60)))
    sweeps = [sweep(sweep_number=number, elevation=number + 0.5) for number in range(4)]
    sweeps.append(sweep(volume_time=time_at(24 * 60)))
    data_dir = write_tables(tmp_path / "in", gates=gates, sweeps=sweeps)

    result = profile_corrected_rainfall(spark, data_dir, str(tmp_path))
    far_points = result.filter("gate_idx = 1").sort("ray_idx").collect()
    assert [row.profile_layer for row in far_points] == [None, 4, 4, 8, None, None]
    assert [row.pairs for row in far_points] == [0, 10, 10, 10, 0, 0]
    factors = [10 ** (decibels / 14) for decibels in (0, -7, -7, 10, 0, 0)]
    assert [row.corrected_rate / row.raw_rate for row in far_points] == pytest.approx(
        factors
    )
    profiles = spark.read.parquet(f"{tmp_path}/height_profiles.parquet").sort("layer")
    assert profiles.select("layer", "pairs", "correction").collect() == [
        (4, 10, -7),
        (8, 10, 10),
    ]
