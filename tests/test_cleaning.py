"""Test the quality-controlled map against a per-gate reference implementation."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from echofall.columns import CELL_KEY, DBZ, RAY_KEY
from echofall.operators.cleaning import RadarFaults, clean_mosaic, ray_stretches
from echofall.operators.echoes import SITE_GATE_KEY
from echofall.plans.quality import (
    blocked_sectors,
    network_calibration,
    quality_controlled_map,
)
from echofall.settings import OPERATIONAL_RAIN
from tests.builders import make_df, make_gate, sweep
from tests.comparison import assert_rows_match, assert_same_rows, run_named_query


def reference_clean_gates(data_dir, offsets):
    def run_query(name):
        return run_named_query(name, data_dir).to_pandas()

    gates = run_query("surface_gates")
    gates["slot_start"] = gates["volume_time"].dt.floor("10min")
    latest = gates.groupby(["site_id", "slot_start"])["volume_time"].transform("max")
    gates = gates[gates["volume_time"] == latest].copy()
    gates[CELL_KEY] = np.floor(4 * gates[["latitude", "longitude"]]).astype(int)

    def has_match(faults, join_key):
        return gates.set_index(join_key).index.isin(faults.set_index(join_key).index)

    fault_masks = {
        "clutter": has_match(
            run_query("clutter_map").query("is_clutter"), SITE_GATE_KEY
        ),
        "interference": has_match(run_query("interference_rays"), RAY_KEY),
        "blocked": has_match(
            run_query("blocked_sectors").query("blocked"), ["site_id", "ray_idx"]
        ),
    }
    statuses = np.select(list(fault_masks.values()), list(fault_masks), "kept")
    counts = {
        f"{status}_gates": statuses == status for status in ("kept", *fault_masks)
    }
    dbz = gates[DBZ].where(gates["rate"] > 0) - gates["site_id"].map(offsets).fillna(0)
    clean_rate = (
        ((10 ** (dbz / 10) / 300) ** (1 / 1.4)).fillna(0).where(statuses == "kept")
    )
    cells = (
        gates.assign(raw_rate=gates["rate"], clean_rate=clean_rate, **counts)
        .groupby(["slot_start", *CELL_KEY], as_index=False)
        .agg({**dict.fromkeys(counts, "sum"), "raw_rate": "mean", "clean_rate": "mean"})
    )
    return cells.replace({np.nan: None}).to_dict("records")


def test_all_fault_tables_are_applied_and_written(spark, data_dir, tmp_path):
    cleaned = quality_controlled_map(spark, data_dir, str(tmp_path))
    offsets = spark.read.parquet(f"{tmp_path}/faults/offsets.parquet")
    assert_same_rows(offsets, network_calibration(spark, data_dir))
    blocked = spark.read.parquet(f"{tmp_path}/faults/blocked_bearings.parquet")
    assert_same_rows(blocked, blocked_sectors(spark, data_dir).where("blocked"))
    offsets_by_site = dict(offsets.select("site_id", "offset_db").collect())
    expected = reference_clean_gates(data_dir, offsets_by_site)
    assert any(cell["clutter_gates"] or cell["blocked_gates"] for cell in expected)
    assert_rows_match(cleaned, expected)


def test_first_fault_takes_precedence_and_reflectivity_bounds_ignore_offset(spark):
    faulty = [
        make_gate(0, 0, 50.0),
        make_gate(0, 1, 50.0),
        make_gate(1, 0, 50.0),
        make_gate(1, 20, 50.0),
    ]
    gates = make_df(
        spark,
        "gates",
        [*faulty, make_gate(2, 0, 1.0), make_gate(2, 1, 61.0), make_gate(2, 2, None)],
    )
    faults = RadarFaults(
        interference_rays=make_df(spark, "gates", faulty[:1]),
        blocked_bearings=make_df(spark, "gates", faulty[1:3]),
        offsets=spark.sql("SELECT 'a' AS site_id, 3d AS offset_db"),
    )
    sweeps = make_df(spark, "sweeps", [sweep()])
    clutter = make_df(spark, "gates", faulty[:1])
    segments = ray_stretches(gates, sweeps, clutter, OPERATIONAL_RAIN)
    cleaned = clean_mosaic(segments, faults, OPERATIONAL_RAIN)
    near_cell, far_cell = (
        (*row[3:7], row["clean_rate"]) for row in sorted(cleaned.collect())
    )
    assert near_cell == pytest.approx((3, 1, 1, 1, (10**-0.2 / 300) ** (1 / 1.4) / 3))
    assert far_cell == (0, 0, 0, 1, None)


def test_only_three_writes_scan_gates_table(spark, awkward_dir, monkeypatch):
    original_write = DataFrameWriter.parquet
    paths_from_gates = []

    def spy_write(writer, path, *args):
        if any("/gates.parquet" in name for name in writer._df.inputFiles()):
            paths_from_gates.append(path)
        original_write(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    quality_controlled_map(spark, awkward_dir)
    assert len(paths_from_gates) == 3
