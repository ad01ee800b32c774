"""Test the Doppler wind fit against synthetic gates with known winds and a direct least-squares fit."""

import math

import numpy as np
import pandas as pd
import pytest

from echofall.columns import DBZ, SWEEP_KEY
from echofall.plans.storms import doppler_wind
from tests.builders import INF, NAN, collect_dicts, make_gate, sweep, write_tables


def make_wind_gates(sweep_number, azimuths, east, north):
    """Build two gates per azimuth, offset by -1 and +1 from the wind's radial velocity sinusoid."""
    velocities = (
        1000
        + east * np.sin(np.radians(azimuths))
        + north * np.cos(np.radians(azimuths))
    )
    return [
        make_gate(
            ray_idx,
            2 + noise,
            velocity + noise,
            azimuth=float(azimuth),
            sweep_number=sweep_number,
        )
        for ray_idx, (azimuth, velocity) in enumerate(zip(azimuths, velocities))
        for noise in (-1, 1)
    ]


def test_recovers_known_winds_given_sufficient_azimuth_coverage(spark, tmp_path):
    all_azimuths = range(0, 360, 30)
    invalid_gates = [
        make_gate(1, 0, 5.0),
        make_gate(1, 5, NAN),
        make_gate(1, 6, INF),
        make_gate(8, 7, 5.0),
    ]
    gates = [
        *make_wind_gates(0, range(0, 240, 20), 3, -4),
        *invalid_gates,
        *make_wind_gates(1, all_azimuths, 0, 0),
        *make_wind_gates(2, all_azimuths[1:], 3, 4),
        *make_wind_gates(3, range(0, 180, 10), 3, 4),
        *make_wind_gates(4, all_azimuths, 3, 4),
    ]
    sweeps = [sweep(sweep_number=i, moment=moment) for i, moment in enumerate("VVVVW")]
    winds_df = doppler_wind(spark, write_tables(tmp_path, gates=gates, sweeps=sweeps))
    wind_fit, calm_fit = (
        tuple(row)[3:] for row in winds_df.orderBy("sweep_number").collect()
    )
    assert wind_fit == pytest.approx(
        (24, 1000, 3, -4, 5, 360 - math.degrees(math.atan(3 / 4)), 1)
    )
    assert calm_fit == pytest.approx((24, 1000, 0, 0, 0, None, 1))


def test_fit_on_azimuth_aggregates_matches_gate_level_fit(spark, sample_dir):
    sweeps_pdf = pd.read_parquet(f"{sample_dir}/sweeps.parquet").query("moment == 'V'")
    gates_pdf = pd.read_parquet(f"{sample_dir}/gates.parquet").merge(
        sweeps_pdf, on=SWEEP_KEY
    )
    gates_pdf = gates_pdf[np.isfinite(gates_pdf[DBZ])].query(
        "0 < range_km < inf and 0 <= azimuth < 360"
    )
    expected = {}
    for key, group in gates_pdf.groupby(SWEEP_KEY):
        if group["azimuth"].nunique() >= 12 and (group["azimuth"] // 90).nunique() >= 3:
            angles = np.radians(group["azimuth"])
            design_matrix = np.column_stack(
                [np.ones(len(group)), np.sin(angles), np.cos(angles)]
            )
            coefficients, (sum_squared_residuals,), *_ = np.linalg.lstsq(
                design_matrix, group[DBZ]
            )
            expected[key] = pytest.approx(
                [
                    len(group),
                    *coefficients,
                    math.sqrt(sum_squared_residuals / len(group)),
                ]
            )
    fit_columns = ("gates", "baseline", "east", "north", "rmse")
    actual = {
        tuple(row[column] for column in SWEEP_KEY): [
            row[column] for column in fit_columns
        ]
        for row in collect_dicts(doppler_wind(spark, sample_dir))
    }
    assert expected and actual == expected
