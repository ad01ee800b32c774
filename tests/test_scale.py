"""Tests for query plan properties that matter at cluster scale but don't show in small results."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from echofall.jobs import JOBS
from echofall.operators import export_requests
from echofall.operators.ordering import assign_global_row_numbers
from echofall.plans.inputs import Archive
from echofall.plans.rainfall import export_json
from echofall.sinks import documents
from echofall.sources.tables import read_table
from echofall.storage.scratch import get_shared_dir
from tests.awkward_network import generate_edge_case_tables
from tests.builders import NOON, make_df, make_gate, sweep, write_tables
from tests.comparison import assert_same_rows, run_named_query

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="module")
def many_sweeps_dir(spark, tmp_path_factory):
    """Write the edge case tables, with sweeps padded to be far larger than gauges and catchments."""
    tables = generate_edge_case_tables()
    rng = random.Random(1)
    tables["sweeps"] += [sweep(site_id=rng.randbytes(40).hex()) for _ in range(20_000)]
    return write_tables(tmp_path_factory.mktemp("many-sweeps"), **tables)


def test_rainfall_prunes_columns_and_does_not_shuffle_gates(spark, sample_dir, plan_of):
    plan = plan_of(Archive(spark, sample_dir).rainfall())
    above_scan, gate_scan = re.match(r"(.*?)(FileScan[^\n]*)", plan, re.DOTALL).groups()
    assert "gates.parquet" in gate_scan and "Exchange" not in above_scan
    assert "LessThanOrEqual(reflectivity_dbz,60.0)" in gate_scan
    assert "height_km" not in gate_scan and "azimuth" not in gate_scan


@pytest.mark.parametrize(
    "name",
    [
        "intensity_distribution",
        "rain_area_and_flux",
        "diurnal_cycle",
        "network_mosaic",
        "map_tile_pyramid",
        "blocked_sectors",
        "radar_overlap_bias",
        "catchment_rainfall",
        "point_rainfall",
        "zr_relation_comparison",
        "vertical_profile",
        "approx_heavy_rain_hotspots",
    ],
)
def test_summaries_never_shuffle_gates(
    spark, many_sweeps_dir, plan_of, with_conf, name
):
    def get_pre_shuffle_plan(df):
        return plan_of(df).partition("gates.parquet")[0].rpartition("Exchange")[2]

    plan = get_pre_shuffle_plan(JOBS[name](spark, many_sweeps_dir))
    assert "partial_" in plan and "LeftSemi" in plan

    with_conf({"spark.sql.autoBroadcastJoinThreshold": "200k"})
    low_threshold_df = JOBS[name](spark, many_sweeps_dir)
    plan = get_pre_shuffle_plan(low_threshold_df)
    assert "partial_" in plan and "LeftSemi" not in plan
    assert_same_rows(low_threshold_df, run_named_query(name, many_sweeps_dir))


@pytest.mark.parametrize(
    "name", ["network_mosaic", "radar_overlap_bias", "vertical_profile"]
)
def test_ignores_outlier_gate_in_unselected_sweep(spark, tmp_path, with_conf, name):
    tables = generate_edge_case_tables()
    fill_value = 9.96921e36
    expected = run_named_query(name, write_tables(tmp_path / "tame", **tables))
    tables["sweeps"].append(sweep(site_id="wild", moment="V"))
    tables["gates"].append(
        make_gate(0, 0, 30.0, site_id="wild", latitude=fill_value, height_km=1e30)
    )
    data_dir = write_tables(tmp_path / "wild", **tables)
    assert_same_rows(JOBS[name](spark, data_dir), expected)
    with_conf(LARGE_SCALE_CONF)
    assert_same_rows(JOBS[name](spark, data_dir), expected)


def test_summary_export_limits_and_aggregates_before_shuffle(
    spark, sample_dir, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        documents, "write_named_files", lambda df, _: plans.append(plan_of(df))
    )
    export_json(spark, sample_dir, format_type="summary")
    assert (
        re.search(r"WindowGroupLimit .* Partial", plans[0])
        and "partial_avg" in plans[0]
    )


@pytest.mark.parametrize("name", ["convective_stratiform_rain", "interference_rays"])
def test_no_shuffle_after_sort_merge_join(spark, sample_dir, plan_of, with_conf, name):
    with_conf(LARGE_SCALE_CONF)
    above_join, join_node, _ = plan_of(JOBS[name](spark, sample_dir)).partition(
        "SortMergeJoin"
    )
    assert join_node and "Exchange" not in above_join


@pytest.mark.parametrize("name", ["heaviest_points", "plot_sample", "sweep_numbering"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(JOBS[name](spark, sample_dir))
    )


def test_files_are_decoded_once_and_only_if_needed(spark, sample_dir, plan_of):
    assert plan_of(JOBS["decode_sweeps"](spark, sample_dir)).count("EvalPython") == 1
    assert "content" not in plan_of(JOBS["scan_completeness"](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "rainfall_ranking",
        "rain_statistics_rollup",
        "volume_catalog",
        "storm_tracks",
        "geojson_export",
        "summary_json_export",
        "requested_exports",
    ],
)
def test_results_match_with_many_partitions_and_no_broadcasts(
    spark, awkward_dir, with_conf, name
):
    with_conf(LARGE_SCALE_CONF)
    assert_same_rows(JOBS[name](spark, awkward_dir), run_named_query(name, awkward_dir))


def test_row_numbers_are_global_across_range_partitions(spark, with_conf):
    with_conf(LARGE_SCALE_CONF)
    numbered, total = assign_global_row_numbers(
        spark.range(5000), [desc("id")], "place"
    )
    assert len(numbered.inputFiles()) > 1
    assert total == numbered.filter(col("place") == 5000 - col("id")).count() == 5000


def test_requests_skewed_to_one_volume_are_sharded_across_tasks(spark, tmp_path):
    archive = Archive(
        spark, write_tables(tmp_path, gates=[make_gate(0, 0, 30.0)], sweeps=[sweep()])
    )
    request_rows = [
        dict(request_id=i, site_id="a", volume_time=NOON) for i in range(2000)
    ]
    requests = export_requests.effective_requests(
        make_df(spark, "rain_requests", request_rows)
    )
    echoes = export_requests.select_requested_echoes(
        archive.gates, archive.chosen, None, requests
    )
    points = export_requests.build_request_points(
        echoes, export_requests.assign_request_shards(requests)
    )
    partition_sizes = [
        count for _, count in points.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 500


def test_shared_dir_must_be_configured_on_a_cluster():
    def make_fake_session(conf):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert (
        get_shared_dir(make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session({}))
