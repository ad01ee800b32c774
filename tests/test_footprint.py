"""Tests for the disk, memory and task usage of jobs, to the extent small inputs can show it."""

import gzip
import json
from threading import Barrier

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import arrow_udf

from echofall.models import nowcast
from echofall.operators import partitioning
from echofall.plans import gate_store, quality
from echofall.plans.learning import learned_nowcast
from echofall.plans.rainfall import rainfall_from_netcdf
from echofall.sinks import images
from echofall.sources import netcdf
from echofall.sources.tables import read_table
from echofall.storage import files
from echofall.storage.partitions import PartitionedTable
from echofall.streaming import feed_health, windows
from tests.builders import (
    time_at,
    make_delivery,
    make_df,
    make_ray,
    make_valid_file,
    write_tables,
)

NUM_SCANS = 12
HOURLY_TABLE = PartitionedTable("hourly", "id bigint", {"hour": "id"})


@pytest.fixture(scope="module")
def scans_dir(tmp_path_factory):
    """Write one day of raw files for a single radar."""
    names = (f"20240506{hour:02}000000dBZ.vol" for hour in range(NUM_SCANS))
    scans = [
        make_delivery(n, make_valid_file(seed=n), name) for n, name in enumerate(names)
    ]
    return write_tables(
        tmp_path_factory.mktemp("scans"), volume_files=scans, radar_sites=[]
    )


@pytest.fixture
def dated_writes(plan_of, monkeypatch):
    """Capture the plan above the gates scan for each date-partitioned write of gates or points."""
    plans = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer, *columns):
        if "volume_date" in columns and "gate_idx" in writer._df.columns:
            plans.append(plan_of(writer._df).partition("gates.parquet")[0])
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    return plans


@pytest.fixture
def tasks_at(monkeypatch):
    """Return a function that aborts a job at a step and gets its input's shuffle partition count."""
    monkeypatch.setattr(partitioning, "GATES_PER_TASK", 5_000)

    def abort_job(df, *_):
        raise InterruptedError(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def get_shuffle_partitions(module, step, job, *args):
        monkeypatch.setattr(module, step, abort_job)
        with pytest.raises(InterruptedError) as exc_info:
            job(*args)
        return int(str(exc_info.value))

    return get_shuffle_partitions


def shuffles_only_bundles(plan):
    after_explode, explode_node, before_explode = plan.partition("Generate inline")
    return (
        bool(explode_node)
        and "Exchange" not in after_explode
        and "MapInArrow" in before_explode
    )


def make_hourly_feed(spark, folder, delay):
    """Write a single-file feed with one ray per hour. Return its directory and the hour count."""
    minutes = range(0, 60 * 5 * spark.sparkContext.defaultParallelism, 60)
    rays = [
        make_ray(0, [150], m, volume_time=time_at(m), received_at=time_at(m + delay))
        for m in minutes
    ]
    write_tables(folder / "ray_feed.parquet", ray_feed=rays)
    return str(folder), len(rays)


def count_write_tasks(table_dir):
    return len({path.name.split("-")[1] for path in table_dir.glob("hour=*/*.parquet")})


def total_file_bytes(folder, pattern):
    return sum(path.stat().st_size for path in folder.rglob(pattern))


def read_csv_points(folder, suffix, opener=open):
    lines = []
    for path in folder.glob(f"*elevation.csv/*{suffix}"):
        with opener(path, "rt") as part_file:
            lines += list(part_file)[1:]
    return sorted(lines)


def test_task_count_scales_with_gates_beyond_default_shuffle_partitions(spark):
    sweeps = spark.range(100_000).selectExpr("360 AS num_rays", "500 AS num_gates")
    num_tasks = partitioning.estimate_tasks_for_sweeps(sweeps)
    assert num_tasks * partitioning.GATES_PER_TASK == 100_000 * 360 * 500


def test_netcdf_udf_receives_small_batches(spark, tmp_path, with_conf, monkeypatch):
    def get_batch_size(values: pa.Array) -> pa.Array:
        return pa.array([{"files": len(values)}] * len(values))

    batch_size_udf = arrow_udf(get_batch_size, "struct<files: bigint>")
    monkeypatch.setattr(
        netcdf, "map_values", lambda _, column, __: batch_size_udf(column)
    )
    with_conf({"spark.sql.files.openCostInBytes": 0})
    for i in range(num_files := 4 * spark.sparkContext.defaultParallelism):
        (tmp_path / f"{i}.nc").write_bytes(bytes(1_100_000))
    batch_sizes = [
        row.files
        for row in netcdf.describe_netcdf_volumes(spark, str(tmp_path)).collect()
    ]
    assert len(batch_sizes) == num_files and max(batch_sizes) <= 2


def test_quality_controlled_map_task_count_scales_with_gates(
    spark, sample_dir, tasks_at
):
    original_conf = spark.conf.getAll
    gates = read_table(spark, sample_dir, "gates")
    num_tasks = tasks_at(
        quality, "ray_stretches", quality.quality_controlled_map, spark, sample_dir
    )
    assert num_tasks >= gates.count() / 5_000 > 8
    scanned_gates = read_table(
        partitioning.create_gate_scan_session(gates), sample_dir, "gates"
    )
    assert scanned_gates.rdd.getNumPartitions() > gates.rdd.getNumPartitions()
    assert spark.conf.getAll == original_conf


def test_feed_health_writes_hourly_partitions_in_parallel(spark, tmp_path):
    feed_dir, num_hours = make_hourly_feed(spark, tmp_path / "in", delay=1)
    assert (
        feed_health.stream_feed_health(spark, feed_dir, str(tmp_path)).count()
        == num_hours
    )
    table_dir = tmp_path / "feed_health" / "feed_health.parquet"
    assert (
        len(list(table_dir.glob("hour=*/*.parquet"))) == num_hours
        and count_write_tasks(table_dir) > 2
    )


@pytest.mark.parametrize("table, delay", [("rain_windows", 1), ("late_rays", 45)])
def test_rain_windows_write_hourly_partitions_in_parallel(
    spark, tmp_path, table, delay
):
    feed_dir, _ = make_hourly_feed(spark, tmp_path / "in", delay)
    windows.stream_rain_windows(spark, feed_dir, str(tmp_path))
    assert count_write_tasks(tmp_path / table / f"{table}.parquet") > 2


def test_rain_windows_and_late_rays_are_written_concurrently(
    spark, tmp_path, monkeypatch
):
    write_barrier = Barrier(2, timeout=120)
    original_replace = PartitionedTable.replace

    def replace_after_barrier(*args):
        write_barrier.wait()
        original_replace(*args)

    monkeypatch.setattr(PartitionedTable, "replace", replace_after_barrier)
    rays = [make_ray(0, [150]), make_ray(1, [150], received_at=time_at(45))]
    write_tables(tmp_path / "ray_feed.parquet", ray_feed=rays)
    assert (
        windows.stream_rain_windows(spark, str(tmp_path), f"{tmp_path}/out").count()
        == 3
    )
    assert windows.LATE_RAYS.read(spark, f"{tmp_path}/out/late_rays").count() == 1


def test_partition_listing_tasks_are_capped_at_default_parallelism(spark, tmp_path):
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    for hour in range(40 * sc.defaultParallelism):
        (tmp_path / HOURLY_TABLE.root / f"hour={hour}").mkdir(parents=True)
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        HOURLY_TABLE.read(spark, str(tmp_path)).count()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    (listing_stage_id,) = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup(str(tmp_path)))
    ).stageIds
    assert tracker.getStageInfo(listing_stage_id).numTasks == sc.defaultParallelism
    assert spark.conf.getAll == original_conf


def test_gate_store_sorts_files_by_partition_before_decoding(
    spark, tmp_path, monkeypatch
):
    def abort_job(files_df):
        partition_values = files_df.selectExpr(*gate_store.GATES.partition_by.values())
        raise InterruptedError(partition_values.collect())

    monkeypatch.setattr(gate_store, "decode_gates", abort_job)
    scans = [
        make_delivery(
            n, make_valid_file(), f"20240506{n:02}000000dBZ.vol", site_id="ab"[n % 2]
        )
        for n in range(NUM_SCANS)
    ]
    with pytest.raises(InterruptedError) as exc_info:
        gate_store.upsert_deliveries(
            make_df(spark, "volume_files", scans), None, str(tmp_path)
        )
    (partition_values,) = exc_info.value.args
    assert len(set(partition_values)) == 2 and partition_values == sorted(
        partition_values
    )


def test_small_images_are_packed_into_few_partitions(spark, tmp_path):
    pixels = np.random.default_rng(0).integers(0, 3, (16, 16), np.uint8)
    cores = spark.sparkContext.defaultParallelism
    (site_dir := tmp_path / "site_id=a").mkdir()
    for minute in range(100 * cores):
        (site_dir / f"{time_at(minute):%Y%m%dT%H%M%S}.png").write_bytes(
            images._encode_png(pixels.tobytes())
        )
    classes = images.read_image_classes(spark, str(tmp_path))
    assert (
        classes.rdd.getNumPartitions() <= cores + 1
        and len(classes.inputFiles()) <= cores + 1
    )

    actual = classes.groupBy("category", "pixels", "mean_x", "mean_y").count().collect()
    coords_by_class = {
        images.PIXEL_CLASSES[value]: np.nonzero(pixels == value) for value in range(3)
    }
    expected = {
        (name, x.size, x.mean(), y.mean(), 100 * cores)
        for name, (y, x) in coords_by_class.items()
    }
    assert set(map(tuple, actual)) == expected


def test_learned_nowcast_task_count_scales_with_gates(spark, sample_dir, tasks_at):
    num_tasks = tasks_at(nowcast, "forecast_cases", learned_nowcast, spark, sample_dir)
    assert num_tasks >= read_table(spark, sample_dir, "gates").count() / 5_000 > 8
