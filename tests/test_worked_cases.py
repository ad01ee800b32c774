"""Test jobs on small synthetic inputs with hand-calculated expected results."""

import math

import pytest
from pytest import approx

from echofall.jobs import JOBS
from tests.builders import (
    NAN,
    time_at,
    collect_dicts,
    make_gate,
    make_gauge_message,
    make_ray,
    sweep,
    write_tables,
)

# A gauge directly below gate 0 of ray 0.
GAUGE = dict(gauge_id=1, site_id="a", lat=20.0, lon=80.0)


def rain_rate_to_dbz(rate, a=300, b=1.4):
    """Convert a rain rate in mm/h to dBZ, using the tropical Z-R relation by default."""
    return 10 * math.log10(a * rate**b)


def make_scans(dbz_by_minute):
    """Build one volume per given minute offset, each with a single gate above the gauge."""
    return {
        "sweeps": [sweep(volume_time=time_at(minute)) for minute in dbz_by_minute],
        "gates": [
            make_gate(0, 0, dbz, volume_time=time_at(minute))
            for minute, dbz in dbz_by_minute.items()
        ],
    }


def make_readings(depths_mm, gauge_id=1):
    """Build gauge readings at ten-minute intervals starting at noon."""
    return [
        make_gauge_message(
            10_000 * gauge_id + i,
            mm,
            10 * i + 11,
            period_start=time_at(10 * i),
            gauge_id=gauge_id,
        )
        for i, mm in enumerate(depths_mm)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given tables and collects selected columns as sorted tuples."""

    def run_job(job_name, columns, **tables):
        result_df = JOBS[job_name](
            spark, write_tables(tmp_path, **{"radar_sites": [], **tables})
        )
        return sorted(
            tuple(row.values())
            for row in collect_dicts(result_df.select(*columns.split()))
        )

    return run_job


def test_gauge_health_detects_faults_and_recovery(run):
    # The radar estimates 1 mm in each of 300 periods, except for four periods with hail.
    dbz_by_minute = {
        10 * i: 65.0 if 100 <= i < 104 else rain_rate_to_dbz(6) for i in range(300)
    }
    depths_by_gauge = {
        1: [1.0] * 300,
        2: [1.0] * 150 + [0.0] * 150,
        3: [0.0] * 150 + [1.0] * 150,
        4: [99.0] + [1.0] * 299,
        5: [1.0] * 296 + [99.0] * 4,
        6: [1.0] * 100 + [40.0] * 4 + [1.0] * 196,
    }
    assert run(
        "gauge_health",
        "gauge_id verdict spikes stuck_since",
        gauges=[{**GAUGE, "gauge_id": gauge_id} for gauge_id in depths_by_gauge],
        gauge_readings=[
            row
            for gauge_id, depths in depths_by_gauge.items()
            for row in make_readings(depths, gauge_id)
        ],
        **make_scans(dbz_by_minute),
    ) == [
        (1, "sound", 0, None),
        (2, "stuck", 0, time_at(1500)),
        (3, "sound", 0, None),
        (4, "sound", 1, None),
        (5, "erratic", 4, None),
        (6, "sound", 0, None),
    ]


def test_recovers_and_applies_known_zr_relation(run):
    depths_mm = [0.2, 0.5, 1.0, 2.0, 4.0]
    dbz_by_minute = {
        10 * i: rain_rate_to_dbz(6 * mm, a=250, b=1.2) for i, mm in enumerate(depths_mm)
    }
    tables = dict(
        gauges=[GAUGE],
        gauge_readings=make_readings(depths_mm),
        **make_scans(dbz_by_minute),
    )
    assert run("fit_zr_relation", "pairs a b rmse_db", **tables) == [
        (5, approx(250), approx(1.2), approx(0, abs=1e-6))
    ]
    assert run(
        "fitted_relation_rainfall", "relation rainfall_rate_mm_hr", **tables
    ) == [("fitted", approx(rate)) for rate in (1.2, 3, 6, 12, 24)]


def test_accumulation_forward_fills_each_scan_for_up_to_15_minutes(run):
    # Before 13:00: 15 min at 4 mm/h and 5 min at 12 mm/h. After: 5 min at 12 mm/h and 15 min at 8 mm/h.
    dbz_by_minute = {
        0: rain_rate_to_dbz(4),
        55: rain_rate_to_dbz(12),
        65: rain_rate_to_dbz(8),
    }
    assert run(
        "hourly_accumulation",
        "hour_start depth_mm covered_minutes",
        **make_scans(dbz_by_minute),
    ) == [
        (time_at(0), approx(2), approx(20)),
        (time_at(60), approx(3), approx(20)),
    ]


def test_catchment_mean_includes_wet_and_dry_gates(run):
    triangle = [dict(lon=80, lat=20), dict(lon=82, lat=20), dict(lon=80, lat=22)]
    points = [
        (80.5, 20.5, rain_rate_to_dbz(9)),
        (81.2, 20.2, None),
        (80.2, 21.2, 70.0),
        (81.5, 21.5, 50.0),
    ]
    assert run(
        "catchment_rainfall",
        "gates wet_gates mean_rate max_rate",
        catchments=[dict(catchment_id=1, outline=triangle)],
        sweeps=[sweep()],
        gates=[
            make_gate(0, i, dbz, longitude=lon, latitude=lat)
            for i, (lon, lat, dbz) in enumerate(points)
        ],
    ) == [(3, 1, approx(3), approx(9))]


def test_finds_nearest_gate_across_antimeridian(run):
    points = [
        (179.95, rain_rate_to_dbz(1)),
        (180.02, rain_rate_to_dbz(2)),
        (180.3, rain_rate_to_dbz(3)),
    ]
    assert run(
        "point_rainfall",
        "gauge_id gate_idx rainfall_rate_mm_hr",
        gauges=[
            dict(gauge_id=1, lat=0.0, lon=-179.99),
            dict(gauge_id=2, lat=0.1, lon=179.95),
        ],
        sweeps=[sweep()],
        gates=[
            make_gate(0, i, dbz, longitude=lon, latitude=0.0)
            for i, (lon, dbz) in enumerate(points)
        ],
    ) == [(1, 1, approx(2))]


def test_storm_motion_detects_shift_one_cell_north_and_two_west(run):
    gates = [
        make_gate(
            0,
            i,
            45.0,
            volume_time=time_at(minute),
            latitude=lat + dy / 4,
            longitude=lon + dx / 4,
        )
        for minute, lat, lon in ((0, 20.1, 80.1), (30, 20.35, 79.6))
        for i, (dy, dx) in enumerate([(0, 0), (0, 1), (1, 0)])
    ]
    sweeps = [sweep(), sweep(volume_time=time_at(30))]
    actual = run(
        "storm_motion",
        "volume_time shift_y shift_x overlap",
        sweeps=sweeps,
        gates=gates,
    )
    assert actual == [(time_at(30), 1, -2, 3)]


def test_corrects_attenuation_in_gates_downrange_of_rain(run):
    # Gates are 1 km apart. Two-way attenuation at 50 dBZ is 2 * 0.000167 * 10^3.5 = 1.0562 dB.
    ((corrected_dbz, loss_db),) = run(
        "attenuation_correction",
        "corrected_dbz total_loss_db",
        radar_sites=[dict(site_id="a", max_range_km=2.0)],
        ray_feed=[make_ray(0, [164, 0, 64])],
    )
    assert (corrected_dbz, loss_db) == ([50, None, loss_db], approx(1.0562, abs=1e-4))


def test_column_products_from_three_echoes(run):
    # VIL: the 2 km layer at Z = 10^3.5 gives 0.00344 * 100 * 2 kg/m^2; 1 km at mean Z = 1586.14 adds 0.2319.
    profile = [(1.0, 35.0), (3.0, 35.0), (4.0, 10.0)]
    assert run(
        "column_products",
        "echoes max_dbz max_height_km echo_top_km vil_kg_m2",
        sweeps=[sweep(sweep_number=i, elevation=i + 1.0) for i in range(3)],
        gates=[
            make_gate(0, 1, dbz, sweep_number=i, height_km=height)
            for i, (height, dbz) in enumerate(profile)
        ],
    ) == [(3, 35, 1, 3, approx(0.9199, abs=1e-4))]


def make_scans_from_rates(rate_by_minute):
    """Build the same tables as ``make_scans`` from rain rates in mm/h."""
    return make_scans(
        {
            minute: rain_rate_to_dbz(rate) if rate else None
            for minute, rate in rate_by_minute.items()
        }
    )


def test_stack_sweeps_aligns_different_shapes_on_shared_axes(run):
    # The range axis is 0, 1/2 and 1; code 84 is 10 dBZ.
    rays = [
        make_ray(2, [84, 86, 88]),
        make_ray(0, [90, 92, 94], sweep_number=1, num_rays=2, num_gates=2),
    ]
    assert run("stack_sweeps", "sweep_number azimuth reflectivity", ray_feed=rays) == [
        (0, 0, [None, None, None]),
        (0, 180, [10, 11, 12]),
        (1, 0, [13, None, 14]),
        (1, 180, [None, None, None]),
    ]


def test_month_to_date_depth_resets_each_month(run):
    tables = make_scans_from_rates({-1440: 6, 0: 12, 10: 0, 20: 18, 1440: 24})
    assert run(
        "daily_rain_map", "depth_mm slots wet_slots month_to_date_mm", **tables
    ) == [
        (approx(1), 1, 1, approx(1)),
        (approx(4), 1, 1, approx(9)),
        (approx(5), 3, 2, approx(5)),
    ]


def test_peak_depths_and_rain_events_from_four_showers(run):
    # The showers produce 3, 2, 4 and 1 mm of rain.
    tables = make_scans_from_rates({0: 18, 20: 12, 50: 24, 90: 6})
    peaks = run("peak_rain_depths", "duration_minutes max_depth_mm", **tables)
    assert peaks == [
        (10, approx(4)),
        (30, approx(5)),
        (60, approx(9)),
        (180, approx(10)),
    ]
    columns = "event_start event_end depth_mm peak_rate minutes_since_previous"
    assert run("rain_events", columns, **tables) == [
        (time_at(0), time_at(60), approx(9), approx(24), None),
        (time_at(90), time_at(100), approx(1), approx(6), 30),
    ]


def test_constant_height_slice_interpolates_between_echoes(run):
    profile = [(1.0, 20.0), (5.0, 30.0)]
    assert run(
        "constant_height_slice",
        "level_km z_linear",
        sweeps=[sweep(sweep_number=i) for i in range(2)],
        gates=[
            make_gate(0, 1, dbz, sweep_number=i, height_km=height)
            for i, (height, dbz) in enumerate(profile)
        ],
    ) == [(2, approx(325)), (4, approx(775))]


def test_despeckle_flags_speckle_and_clutter_but_keeps_rain_across_azimuth_wraparound(
    run,
):
    tables = make_scans({10 * i: 40.0 for i in range(5)})
    tables["gates"] += [
        make_gate(*position, 20.0) for position in ((7, 4), (0, 4), (0, 5), (3, 3))
    ]
    actual = run("despeckled_rainfall", "volume_time verdict points", **tables)
    assert actual[:3] == [
        (time_at(0), "clutter", 1),
        (time_at(0), "kept", 3),
        (time_at(0), "speck", 1),
    ]


def test_gauge_reading_joins_scans_within_its_ten_minute_period(run):
    assert run(
        "radar_gauge_pairs",
        "volumes gauge_mm radar_mm mean_dbz",
        gauges=[GAUGE],
        gauge_readings=make_readings([2.5]),
        **make_scans_from_rates({-1: 60, 0: 24, 9: 0, 10: 60}),
    ) == [(2, 2.5, approx(2), approx(rain_rate_to_dbz(24)))]


def test_verification_scores_for_hit_miss_and_false_alarm(run):
    # The radar estimates 3, 0 and 3 mm; the gauge measures 2, 1 and 0 mm.
    assert run(
        "gauge_verification",
        "bias mae_mm rmse_mm correlation hits misses false_alarms",
        gauges=[GAUGE],
        gauge_readings=make_readings([2.0, 1.0, 0.0]),
        **make_scans_from_rates({0: 18, 10: 0, 20: 18}),
    ) == [
        (
            approx(2),
            approx(5 / 3),
            approx((11 / 3) ** 0.5),
            approx(0, abs=1e-9),
            1,
            1,
            1,
        )
    ]


def test_bias_adjustment_requires_at_least_five_pairs(run):
    actual = run(
        "bias_adjusted_rainfall",
        "pairs factor adjusted_rate adjusted_category",
        gauges=[GAUGE],
        gauge_readings=make_readings([2.0] * 6),
        **make_scans_from_rates({10 * i: 6 for i in range(6)}),
    )
    assert actual[4:] == [
        (4, 1, approx(6), "Moderate"),
        (5, approx(2), approx(12), "Heavy"),
    ]


def test_gauge_correction_reduces_rates_within_two_cells(run):
    # The gauge measures 6 mm/h where the radar estimates 10 mm/h.
    rates = enumerate([10, 3, 9, 9])
    assert run(
        "gauge_corrected_map",
        "cell_x gauges corrected_rate",
        gauges=[GAUGE],
        gauge_readings=make_readings([1.0]),
        sweeps=[sweep()],
        gates=[
            make_gate(0, i, rain_rate_to_dbz(rate), latitude=20.0, longitude=80 + i / 4)
            for i, rate in rates
        ],
    ) == [(320, 1, approx(6)), (321, 1, 0), (322, 1, approx(5)), (323, 0, approx(9))]


def test_nowcast_extrapolates_eastward_motion(run):
    cells = [(0, 0, 9), (30, 1, 8), (30, 2, 0.05), (60, 2, 7)]
    actual = run(
        "advection_nowcast",
        "valid_time cell_x forecast_rate persistence_rate observed_rate",
        sweeps=[sweep(volume_time=time_at(minute)) for minute in (0, 30, 60)],
        gates=[
            make_gate(
                0,
                dx,
                rain_rate_to_dbz(rate),
                volume_time=time_at(minute),
                longitude=80 + dx / 4,
            )
            for minute, dx, rate in cells
        ],
    )
    assert actual == [
        (time_at(30), 320, approx(9), approx(9), None),
        (time_at(60), 322, approx(8), approx(0.05), approx(7)),
        (time_at(90), 323, approx(7), None, None),
    ]


def test_full_run_reports_wet_and_empty_volumes(run):
    assert run(
        "rainfall_full_run",
        "total_points csv_rows median_rate main_category main_percent radar_altitude defaults_used",
        radar_sites=[dict(site_id="a", lat=20.0, lon=80.0, alt=NAN, max_range_km=99.0)],
        sweeps=[sweep(), sweep(volume_time=time_at(10))],
        gates=[
            make_gate(0, i, rain_rate_to_dbz(rate))
            for i, rate in enumerate([1, 3, 5, 9])
        ],
    ) == [
        (0, 0, None, None, None, 30, ["alt"]),
        (4, 4, approx(4), "Moderate", 75, 30, ["alt"]),
    ]


def test_selects_latest_scan_busiest_day_and_busiest_radar(run):
    volumes = [
        ("a", time_at(0)),
        ("b", time_at(0)),
        ("b", time_at(-1440)),
        ("c", time_at(720)),
    ]
    volume_keys = [
        dict(site_id=site_id, volume_time=volume_time)
        for site_id, volume_time in volumes
    ]
    assert run(
        "selected_rainfall",
        "selection site_id volume_time",
        sweeps=[sweep(**key) for key in volume_keys],
        gates=[make_gate(0, 0, 30.0, **key) for key in volume_keys],
    ) == [
        *[("day", "a", time_at(0)), ("day", "b", time_at(0))],
        *[
            ("radar", "b", time_at(-1440)),
            ("radar", "b", time_at(0)),
            ("scan", "c", time_at(720)),
        ],
    ]
