"""Test that stored tables stay correct after out-of-order, repeated and interrupted runs on synthetic data."""

from statistics import fmean

import duckdb
import pytest
from pyspark.sql.functions import col, count

from echofall.plans import gate_store, gauge_store, rainfall_store
from echofall.plans.inputs import Archive
from echofall.sources.tables import read_table
from echofall.storage import files
from echofall.storage.partitions import PartitionedTable
from tests.brute_force import delivered_files, group_files_by_volume
from tests.builders import (
    NOON,
    time_at,
    make_delivery,
    make_df,
    make_gate,
    make_gauge_message,
    make_valid_file,
    sweep,
    write_tables,
)
from tests.comparison import assert_rows_match, assert_same_rows, run_named_query
from tests.stops import stopped_at_rename

NUMBERS_TABLE = PartitionedTable("numbers", "id bigint", {"tens": "id div 10"})
TOTAL_TABLE = PartitionedTable("total", "id bigint")


def read_stored_rows(folder, table, *columns):
    """Read the table's Parquet files with DuckDB, as an external reader would, and sort the rows."""
    paths = [str(path) for path in (folder / table.root).rglob("*.parquet")]
    return sorted(
        duckdb.sql(f"SELECT {', '.join(columns)} FROM read_parquet({paths})").fetchall()
    )


def test_file_listing_preserves_special_characters(spark, tmp_path):
    assert files.list_names(spark, str(tmp_path)) == []
    names = ["a, b", "line\nbreak", "50%25", "#1", "why?", "back\\slash", " padded "]
    for name in names:
        (tmp_path / name).mkdir()
    assert files.list_names(spark, str(tmp_path)) == sorted(names)
    missing_names = [f"absent-{i}" for i in range(20)]
    assert files.find_existing_paths(
        spark, str(tmp_path), [*names[1:], *missing_names]
    ) == set(names[1:])


def test_gate_table_upsert_matches_reference(spark, data_dir, tmp_path):
    expected = []
    for file in (
        file
        for volume_files in group_files_by_volume(data_dir).values()
        for file in volume_files
    ):
        valid_dbz = [dbz for dbz in file.sweep["dbz"] if dbz is not None]
        row = dict(vars(file), gates=len(file.gates), valid_gates=len(valid_dbz))
        row["mean_dbz"] = fmean(valid_dbz) if valid_dbz else None
        expected.append(
            {**row, "max_latitude": max(gate["latitude"] for gate in file.gates)}
        )
    assert_rows_match(
        gate_store.gate_table_upsert(spark, data_dir, str(tmp_path)), expected
    )
    quarantined = read_stored_rows(
        tmp_path / "gate_store", gate_store.QUARANTINED_FILES, "file_id", "reason"
    )
    assert quarantined == sorted(
        (file.file_id, file.reason) for file in delivered_files(data_dir) if file.reason
    )


def test_upsert_replaces_sweep_only_with_newer_valid_delivery(spark, tmp_path):
    def upsert(*deliveries):
        deliveries_df = make_df(spark, "volume_files", list(deliveries))
        gate_store.upsert_deliveries(deliveries_df, None, str(tmp_path))

    def read_sweeps():
        gates_df = gate_store.read_current_gates(spark, str(tmp_path))
        counts_df = gates_df.groupBy("sweep_number", "file_id").agg(count("*") / 360)
        return sorted(map(tuple, counts_df.collect()))

    upsert(make_delivery(2, make_valid_file(14)))
    upsert(make_delivery(1, make_valid_file(13)), make_delivery(9, b"broken"))
    assert read_sweeps() == [(0, 2, 14)]

    newer = [
        make_delivery(3, make_valid_file(11)),
        make_delivery(4, make_valid_file(12), "2024050607000000V.vol"),
    ]
    with stopped_at_rename(0):
        upsert(*newer)
    assert read_sweeps() == [(0, 2, 14)]
    with stopped_at_rename(3):
        upsert(*newer)
    upsert(*newer)
    assert read_sweeps() == [(0, 4, 12), (1, 3, 11)]
    assert spark.read.parquet(f"{tmp_path}/gates.parquet").count() == 360 * (12 + 11)

    paths_before = set(tmp_path.rglob("*"))
    upsert(*newer, make_delivery(9, b"broken"))
    assert set(tmp_path.rglob("*")) == paths_before


def test_gauge_merge_is_independent_of_batch_boundaries(spark, awkward_dir, tmp_path):
    messages_df = read_table(spark, awkward_dir, "gauge_readings")
    gauges_df = read_table(spark, awkward_dir, "gauges")
    for remainders in ((2,), (0, 2), (1,), (0, 1, 2)):
        batch_df = messages_df.filter((col("reading_id") % 3).isin(*remainders))
        gauge_store.merge_gauge_messages(batch_df, gauges_df, str(tmp_path))
    readings_df = spark.read.parquet(f"{tmp_path}/readings.parquet").drop("day")
    assert_same_rows(readings_df, run_named_query("gauge_readings_merge", awkward_dir))


def test_gauge_merge_inserts_deletes_and_corrects_readings(spark, tmp_path):
    gauges_df = make_df(spark, "gauges", [{"gauge_id": 1}])

    def merge_and_collect(*messages):
        messages_df = make_df(spark, "gauge_readings", list(messages))
        gauge_store.merge_gauge_messages(messages_df, gauges_df, str(tmp_path))
        readings_df = gauge_store.READINGS.read(spark, str(tmp_path))
        return readings_df.select("reading_id", "rain_mm", "versions").collect()

    assert merge_and_collect(
        make_gauge_message(1, 0.4, 10), make_gauge_message(2, 1.0, 10, gauge_id=99)
    ) == [(1, 0.4, 1)]
    for rename_count in (0, 2):
        with stopped_at_rename(rename_count):
            merge_and_collect(make_gauge_message(3, -999.0, 20))
    assert (
        merge_and_collect(
            make_gauge_message(3, -999.0, 20), make_gauge_message(3, -999.0, 20)
        )
        == []
    )
    assert merge_and_collect(
        make_gauge_message(3, -999.0, 20), make_gauge_message(4, 0.6, 30)
    ) == [(4, 0.6, 3)]
    quarantined = read_stored_rows(
        tmp_path, gauge_store.QUARANTINED_MESSAGES, "reading_id", "reason"
    )
    assert quarantined == [(2, "unknown_gauge"), (3, "bad_value")]


def test_reruns_overwrite_whole_volumes_regardless_of_order(spark, tmp_path):
    gates = [
        make_gate(0, i, dbz, site_id=site)
        for site in "ab"
        for i, dbz in enumerate([-5.0, 30.0])
    ]
    data_dir = write_tables(
        tmp_path / "in",
        gates=gates,
        sweeps=[sweep(), sweep(site_id="b")],
        radar_sites=[],
    )
    archive = Archive(spark, data_dir)
    store_dir = tmp_path / "store"

    def rerun(request_id, min_dbz):
        request = dict(
            request_id=request_id,
            site_id="a",
            volume_time=NOON,
            min_reflectivity=min_dbz,
        )
        requests_df = make_df(
            spark, "rain_requests", [{**request, "requested_at": time_at(request_id)}]
        )
        rainfall_store.apply_reruns(requests_df, archive, str(store_dir))

    def read_points():
        return read_stored_rows(
            store_dir, rainfall_store.RAINFALL, "site_id", "reflectivity_dbz"
        )

    rainfall_store.add_new_volumes(archive, str(store_dir))
    with stopped_at_rename(0):
        rerun(2, min_dbz=-10.0)
    assert read_points() == [("a", 30.0), ("b", 30.0)]
    with stopped_at_rename(2):
        rerun(2, min_dbz=-10.0)
    rerun(2, min_dbz=-10.0)
    rerun(1, min_dbz=50.0)
    assert read_points() == [("a", -5.0), ("a", 30.0), ("b", 30.0)]
    rerun(3, min_dbz=50.0)
    assert read_points() == [("b", 30.0)]
    columns = "site_id", "zr_relation", "min_reflectivity"
    settings = read_stored_rows(store_dir, rainfall_store.VOLUME_SETTINGS, *columns)
    assert settings == [("a", "marshall_palmer", 50.0), ("b", "tropical", 0.0)]


def test_replacing_sweep_does_not_rewrite_other_site_buckets(spark, tmp_path):
    def upsert_and_get_paths(*deliveries):
        deliveries_df = make_df(spark, "volume_files", list(deliveries))
        gate_store.upsert_deliveries(deliveries_df, None, str(tmp_path))
        gates_df = spark.read.parquet(f"{tmp_path}/gates.parquet")
        return dict(
            gates_df.select("site_id", "_metadata.file_path").distinct().collect()
        )

    before = upsert_and_get_paths(
        *(
            make_delivery(i, make_valid_file(), site_id=site)
            for i, site in enumerate("ab")
        )
    )
    after = upsert_and_get_paths(make_delivery(5, make_valid_file(12)))
    assert after["a"] != before["a"] and after["b"] == before["b"]


def test_incremental_run_stores_new_volumes_and_applies_requests(spark, tmp_path):
    def reprocess(volume_times, requests):
        data_dir = write_tables(
            tmp_path / "in",
            gates=[
                make_gate(0, 0, 30.0, volume_time=volume_time)
                for volume_time in volume_times
            ],
            sweeps=[sweep(volume_time=volume_time) for volume_time in volume_times],
            rain_requests=requests,
            radar_sites=[],
        )
        result_df = rainfall_store.rainfall_reprocess(
            spark, data_dir, f"{tmp_path}/out"
        )
        return [
            (row.request_id, row.points)
            for row in result_df.sort("volume_time").collect()
        ]

    assert reprocess([NOON], []) == [(None, 1)]
    request = dict(
        request_id=7, site_id="a", volume_time=time_at(10), requested_at=time_at(20)
    )
    assert reprocess([NOON, time_at(10), time_at(3000)], [request]) == [
        (None, 1),
        (7, 1),
        (None, 1),
    ]
