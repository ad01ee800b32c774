"""Test the export jobs by reading their output files without Spark."""

import csv
import json
from datetime import date, datetime
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    col,
    lit,
    raise_error,
    repeat,
    spark_partition_id,
    when,
)

from echofall import RainSettings
from echofall.plans import rainfall
from echofall.sinks.named_files import write_named_files
from echofall.sinks.parquet import write_table
from tests.builders import time_at, collect_dicts, make_gate, sweep, write_tables
from tests.comparison import assert_same_rows, run_named_query


def read_csv_volumes(folder):
    """Read all CSV part files and group consecutive rows by volume."""
    groups = []
    for path in folder.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows = csv.DictReader(csv_file)
            groups += [
                list(group)
                for _, group in groupby(rows, itemgetter("site_id", "volume_time"))
            ]
    return groups


def load_documents(folder):
    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    paths = folder.glob("site_id=*/*json")
    return [
        json.loads(path.read_bytes(), parse_constant=reject_constant) for path in paths
    ]


def write_single_volume(folder):
    gates = [
        make_gate(0, 1, 25.3),
        make_gate(1, 1, 60.0, latitude=20.1234565),
        make_gate(2, 1, -5.0),
    ]
    sweeps = [
        sweep(elevation=0.125, sweep_time=datetime(2023, 6, 1, 12, 0, 7, 900_000))
    ]
    return write_tables(folder, gates=gates, sweeps=sweeps, radar_sites=[])


def test_csv_is_grouped_by_volume_and_sorted_by_descending_rate(
    spark, data_dir, tmp_path
):
    rainfall.rainfall_csv_export(spark, data_dir, str(tmp_path))
    result = rainfall.rainfall_csv_export(spark, data_dir, str(tmp_path))
    groups = read_csv_volumes(tmp_path / "radar_rainfall_tropical_lowest_elevation.csv")

    assert len(groups) == result.select("site_id", "volume_time").distinct().count()
    assert sum(map(len, groups)) == run_named_query("rainfall_table", data_dir).num_rows
    for group in groups:
        assert list(group[0]) == result.columns
        rates = [float(row["rainfall_rate_mm_hr"]) for row in group]
        assert rates == sorted(rates, reverse=True)


def test_summary_csv_lists_classes_alphabetically(spark, awkward_dir, tmp_path):
    settings = RainSettings(relation="convective")
    result = rainfall.category_summary_export(
        spark, awkward_dir, str(tmp_path), settings
    )
    groups = read_csv_volumes(
        tmp_path / "radar_rainfall_convective_lowest_elevation_summary.csv"
    )
    assert len(groups) == result.select("site_id", "volume_time").distinct().count()
    for group in groups:
        classes = [row["rainfall_intensity_category"] for row in group]
        assert classes == sorted(classes)


def test_table_and_report_record_effective_settings(spark, tmp_path):
    data_dir = write_single_volume(tmp_path / "in")
    settings = RainSettings(-10, 30, "no such relation")
    table = rainfall.rainfall_table(spark, data_dir, str(tmp_path), settings)
    assert sorted(round(row.rainfall_rate_mm_hr, 7) for row in table.collect()) == [
        0,
        1.3902927,
    ]

    run_metadata = json.loads((tmp_path / "rainfall.parquet" / "_run.json").read_text())
    assert (run_metadata["relation"], run_metadata["max_reflectivity"]) == (
        "marshall_palmer",
        30,
    )
    rainfall.rainfall_run_report(spark, data_dir, str(tmp_path), settings)
    (report,) = spark.read.parquet(f"{tmp_path}/run_report.parquet").collect()
    assert (report.zr_relation, report.min_reflectivity) == ("marshall_palmer", -10)


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    path = f"{tmp_path}/numbers.parquet"
    write_table(spark.range(3), path)
    failing_expr = when(col("id") < 4, col("id")).otherwise(raise_error(lit("lost")))
    with pytest.raises(SparkRuntimeException, match="lost"):
        write_table(spark.range(5).withColumn("id", failing_expr), path)
    assert write_table(spark.read.parquet(path).filter("id > 0"), path).count() == 2


def test_failed_task_leaves_no_visible_partial_file(spark, tmp_path):
    line_idx = col("id")
    parts = spark.range(0, 60_000, numPartitions=1).select(
        when(line_idx == 0, "whole.txt").when(line_idx == 5, "half.txt").alias("name"),
        when(line_idx < 50_000, repeat(lit("x"), 100)).otherwise(
            raise_error(lit("lost"))
        ),
        line_idx.isin(4, 59_999),
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        write_named_files(parts.toDF("name", "content", "is_last"), f"{tmp_path}/out")
    assert {path.name for path in tmp_path.glob("out/[!.]*")} <= {"whole.txt"}


def test_rerun_removes_stale_document_for_empty_volume(spark, tmp_path):
    data_dir = write_single_volume(tmp_path / "in")
    assert rainfall.geojson_export(spark, data_dir, str(tmp_path)).count() == 2
    assert (
        rainfall.geojson_export(
            spark, data_dir, str(tmp_path), RainSettings(1, 2)
        ).count()
        == 0
    )


def test_records_document(spark, tmp_path):
    rainfall.export_json(
        spark,
        write_single_volume(tmp_path / "in"),
        str(tmp_path),
        format_type="unknown",
    )
    (document,) = load_documents(tmp_path / "records")
    assert list(document) == ["metadata", "data"]
    assert document["metadata"]["volume_time"] == "2023-06-01 12:00:00"
    assert document["metadata"]["total_points"] == 2
    assert [record["rainfall_rate_mm_hr"] for record in document["data"]] == [
        328.354,
        1.091,
    ]
    assert document["data"][0]["timestamp"] == "2023-06-01 12:00:07.9"


def test_geojson_document(spark, tmp_path):
    rainfall.geojson_export(spark, write_single_volume(tmp_path / "in"), str(tmp_path))
    document = json.loads(
        (tmp_path / "geojson/site_id=a/20230601T120000.geojson").read_text()
    )
    assert document["type"] == "FeatureCollection"
    assert "tropical" in document["metadata"]["description"]
    assert document["metadata"]["radar_location"] == {
        "latitude": 22.5697,
        "longitude": 88.3697,
    }
    assert document["features"][0] == {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [80.02, 20.1234565]},
        "properties": {
            "reflectivity_dbz": 60.0,
            "rainfall_rate_mm_hr": 328.354,
            "intensity_category": "Very Heavy",
            "elevation_angle": 0.12,
            "sweep_number": 0,
            "timestamp": "2023-06-01T12:00:07",
        },
    }


def test_summary_document(spark, tmp_path):
    rainfall.summary_json_export(
        spark, write_single_volume(tmp_path / "in"), str(tmp_path)
    )
    (document,) = load_documents(tmp_path / "summary")
    assert list(document) == [
        "metadata",
        "statistics",
        "intensity_distribution",
        "sample_data",
    ]
    assert document["intensity_distribution"] == {"Light": 1, "Very Heavy": 1}
    assert document["statistics"]["reflectivity"] == dict(
        min_dbz=25.3, max_dbz=60, mean_dbz=42.65
    )


def test_document_spanning_arrow_batches_is_complete(spark, tmp_path):
    gates = [
        make_gate(ray, gate_idx, gate_idx / 2)
        for ray in range(360)
        for gate_idx in range(70)
    ]
    data_dir = write_tables(
        tmp_path / "in", gates=gates, sweeps=[sweep()], radar_sites=[]
    )
    rainfall.records_json_export(spark, data_dir, str(tmp_path))
    (document,) = load_documents(tmp_path / "records")
    assert len(document["data"]) == document["metadata"]["total_points"] == len(gates)


def test_writes_one_document_per_successful_request(spark, awkward_dir, tmp_path):
    outcomes = collect_dicts(
        rainfall.requested_exports(spark, awkward_dir, str(tmp_path))
    )
    successful = {row["request_id"]: row for row in outcomes if row["status"] == "ok"}
    requests = run_named_query("effective_requests", awkward_dir).to_pylist()
    requests_by_id = {request["request_id"]: request for request in requests}
    assert {row["status"] for row in outcomes} == {"ok", "not_found", "no_valid_data"}

    array_keys = dict(records="data", geojson="features", summary="sample_data")
    for format_type, array_key in array_keys.items():
        for document in load_documents(tmp_path / "requests" / format_type):
            metadata = document["metadata"]
            outcome, request = (
                successful.pop(metadata["request_id"]),
                requests_by_id[metadata["request_id"]],
            )
            assert outcome["format_used"] == format_type
            assert metadata["zr_relation"] == outcome["relation_used"]
            assert float(metadata["min_reflectivity"]) == request["low"]
            assert float(metadata["max_reflectivity"]) == request["high"]
            total = outcome["total_points"]
            assert metadata["total_points"] == total
            assert len(document[array_key]) == (
                min(total, 10) if format_type == "summary" else total
            )
    assert not successful


def test_rerun_with_different_relation_replaces_previous_csvs(spark, tmp_path):
    tables = dict(gates=[make_gate(0, 0, 30.0)], sweeps=[sweep()], radar_sites=[])
    data_dir = write_tables(tmp_path / "in", **tables)
    output = tmp_path / "out"
    for relation in ("tropical", "stratiform"):
        rainfall.rainfall_products(
            spark, data_dir, str(output), RainSettings(relation=relation)
        )
    assert sorted(path.name for path in output.glob("*.csv")) == [
        "radar_rainfall_stratiform_lowest_elevation.csv",
        "radar_rainfall_stratiform_lowest_elevation_summary.csv",
    ]
    assert len(list(output.glob("_replaced/*/radar_rainfall_tropical_*.csv"))) == 2


def test_run_metadata_includes_table_totals(spark, tmp_path):
    gates = [
        make_gate(0, gate_idx, dbz)
        for gate_idx, dbz in enumerate([0.0, 40.0, 61.0, None])
    ]
    data_dir = write_tables(
        tmp_path / "in", gates=gates, sweeps=[sweep()], radar_sites=[]
    )
    rainfall.rainfall_table(spark, data_dir, str(tmp_path))
    totals = json.loads((tmp_path / "rainfall.parquet" / "_run.json").read_text())[
        "totals"
    ]
    assert totals["points"] == 2
    assert (totals["min_reflectivity_dbz"], totals["max_reflectivity_dbz"]) == (0, 40)
    assert (totals["min_latitude"], totals["max_latitude"]) == (20, 20.02)
    assert totals["mean_rainfall_rate_mm_hr"] == pytest.approx(
        (10_000 / 300) ** (1 / 1.4) / 2
    )


@pytest.mark.parametrize("job", [rainfall.records_json_export, rainfall.geojson_export])
def test_json_lines_export_matches_document_contents(
    spark, awkward_dir, empty_dir, job
):
    assert_same_rows(
        job(spark, awkward_dir, lines=True), run_named_query(job.__name__, awkward_dir)
    )
    assert job(spark, empty_dir, lines=True).count() == 0


def test_json_lines_for_full_size_volume_are_splittable(spark, tmp_path):
    gates = [
        make_gate(ray, gate_idx, (ray + gate_idx) % 120 / 2)
        for ray in range(360)
        for gate_idx in range(500)
    ]
    data_dir = write_tables(
        tmp_path / "in", gates=gates, sweeps=[sweep()], radar_sites=[]
    )
    lines = rainfall.geojson_export(spark, data_dir, f"{tmp_path}/out", lines=True)
    assert lines.select(spark_partition_id()).distinct().count() > 1
    assert_same_rows(lines, rainfall.geojson_export(spark, data_dir))

    (path,) = tmp_path.glob("out/geojson/points/*/*.json")
    first_feature = json.loads(path.read_text().partition("\n")[0])
    assert (first_feature["type"], first_feature["properties"]["feature_no"]) == (
        "Feature",
        1,
    )
    assert first_feature["properties"]["reflectivity_dbz"] == 59.5
