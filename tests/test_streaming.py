"""Test that streaming results are independent of arrival order, batch boundaries and restarts.

The rays, messages and files built here are synthetic.
"""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from echofall.sources.tables import read_table
from echofall.storage.partitions import PartitionedTable
from echofall.streaming import (
    alerts,
    feed_health,
    gauge_check,
    ingest,
    picture,
    volumes,
    windows,
)
from echofall.streaming.replay import replay_table, read_table_stream
from tests.brute_force import delivered_files
from tests.builders import (
    make_arrow_table,
    time_at,
    collect_dicts,
    make_df,
    make_gauge_message,
    make_ray,
    make_valid_file,
    read_table_rows,
    write_tables,
)
from tests.comparison import assert_rows_match, assert_same_rows, run_named_query
from tests.stops import stopped_at_rename

RAY_PRODUCTS = {
    "stream_volume_rainfall": volumes.VOLUME_RAINFALL,
    "stream_sweep_assembly": volumes.SWEEP_ASSEMBLY,
    "stream_rain_windows": windows.RAIN_WINDOWS,
    "stream_heavy_rain_alerts": alerts.HEAVY_RAIN_ALERTS,
    "stream_latest_picture": picture.LATEST_PICTURE,
    "stream_feed_health": feed_health.FEED_HEALTH,
}
HEAVY_RAIN_CODES = [180, 180, 180]


@pytest.fixture(autouse=True)
def few_state_stores(with_conf):
    """Limit shuffle partitions, since every micro-batch opens and commits a state store for each."""
    with_conf({"spark.sql.shuffle.partitions": 3})


class FileStreamSource:
    """A simulated collector's landing directory, streamed one file per micro-batch."""

    def __init__(self, spark, parent_dir, table):
        self.table = table
        self.folder = parent_dir / f"{table}.parquet"
        self.sent = 0
        self.folder.mkdir()
        self.stream = read_table_stream(
            spark, str(self.folder), table, bytes_per_batch=1
        )

    def send(self, *rows):
        self.sent += 1
        pq.write_table(
            make_arrow_table(self.table, list(rows)),
            self.folder / f"{self.sent}.parquet",
        )

    def send_shuffled(self, data_dir, batches):
        rows = read_table_rows(data_dir, self.table)
        random.Random(3).shuffle(rows)
        for batch_idx in range(batches):
            self.send(*rows[batch_idx::batches])


def run_with_interruptions(product, stream_df, folder):
    """Interrupt the first batch mid-swap and the second after its write, then run to completion."""
    with stopped_at_rename(1):
        product.catch_up(stream_df, folder)
    with stopped_at_rename(2, "/_swap"):
        product.catch_up(stream_df, folder)
    columns = product.catch_up(stream_df, folder).columns
    return stream_df.sparkSession.read.parquet(f"{folder}/{product.table.root}").select(
        *columns
    )


def count_committed_batches(folder):
    return len(list(folder.glob("_checkpoint/commits/[0-9]*")))


def count_state_rows(query):
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


@pytest.mark.parametrize("name", RAY_PRODUCTS)
def test_out_of_order_rays_with_restarts(spark, awkward_dir, tmp_path, name):
    ray_source = FileStreamSource(spark, tmp_path, "ray_feed")
    ray_source.send_shuffled(awkward_dir, batches=4)
    result_df = run_with_interruptions(
        RAY_PRODUCTS[name], ray_source.stream, f"{tmp_path}/out"
    )
    assert_same_rows(result_df, run_named_query(name, awkward_dir))


def test_out_of_order_rays_and_messages_with_restarts(spark, awkward_dir, tmp_path):
    ray_source = FileStreamSource(spark, tmp_path, "ray_feed")
    gauge_source = FileStreamSource(spark, tmp_path, "gauge_readings")
    ray_source.send_shuffled(awkward_dir, batches=4)
    gauge_source.send_shuffled(awkward_dir, batches=3)
    gauges_df, sites_df = (
        read_table(spark, awkward_dir, name) for name in ("gauges", "radar_sites")
    )
    product = gauge_check.build_gauge_check_product(
        gauge_source.stream, gauges_df, sites_df
    )
    result_df = run_with_interruptions(product, ray_source.stream, f"{tmp_path}/out")
    assert_same_rows(result_df, run_named_query("stream_gauge_check", awkward_dir))


@pytest.mark.parametrize("name", [*RAY_PRODUCTS, "stream_gauge_check"])
def test_horizon_bounds_state_size_and_preserves_old_results(spark, tmp_path, name):
    ray_source = FileStreamSource(spark, tmp_path, "ray_feed")
    gauge_source = FileStreamSource(spark, tmp_path, "gauge_readings")
    north_gauge_df = make_df(
        spark, "gauges", [dict(gauge_id=1, site_id="a", lat=23.0, lon=88.3697)]
    )
    product = RAY_PRODUCTS.get(name) or gauge_check.build_gauge_check_product(
        gauge_source.stream, north_gauge_df, None
    )

    def run_batch_and_count_rows(minute):
        ray_source.send(
            make_ray(0, HEAVY_RAIN_CODES, minute, volume_time=time_at(minute))
        )
        gauge_source.send(
            make_gauge_message(minute, 1.0, minute, period_start=time_at(minute))
        )
        state_count = count_state_rows(
            product.start(ray_source.stream, f"{tmp_path}/out", horizon="1 day")
        )
        return state_count, product.read(spark, f"{tmp_path}/out").count()

    state_count, result_count = run_batch_and_count_rows(0)
    assert state_count > 0 and result_count > 0
    assert run_batch_and_count_rows(5000) == (
        state_count,
        result_count * (1 if name == "stream_latest_picture" else 2),
    )


def test_product_uses_rocksdb_state_store_and_preserves_session_conf(spark, tmp_path):
    ray_source = FileStreamSource(spark, tmp_path, "ray_feed")
    original_conf = spark.conf.getAll
    ray_source.send(
        make_ray(0, HEAVY_RAIN_CODES),
        make_ray(1, HEAVY_RAIN_CODES),
        make_ray(1, HEAVY_RAIN_CODES),
    )
    query = volumes.SWEEP_ASSEMBLY.start(ray_source.stream, f"{tmp_path}/out")
    assert count_state_rows(query) == 1
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf


def test_replay_uses_multiple_batches_and_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        picture.stream_latest_picture(spark, awkward_dir, str(tmp_path))
        assert count_committed_batches(tmp_path / "latest_picture") == 3


def test_late_ray_merges_alerts_across_month_boundary(spark, tmp_path):
    ray_source = FileStreamSource(spark, tmp_path, "ray_feed")
    midnight = -12 * 60

    def run_and_collect_alerts():
        result_df = alerts.HEAVY_RAIN_ALERTS.catch_up(
            ray_source.stream, f"{tmp_path}/out"
        )
        return sorted(
            (row["alert_start"], row["alert_end"], row["rays"])
            for row in collect_dicts(result_df)
        )

    start_time = time_at(midnight - 15)
    end_time = time_at(midnight + 15)
    ray_source.send(
        make_ray(0, HEAVY_RAIN_CODES, midnight - 15),
        make_ray(1, HEAVY_RAIN_CODES, midnight + 15),
    )
    assert run_and_collect_alerts() == [
        (start_time, start_time, 1),
        (end_time, end_time, 1),
    ]
    ray_source.send(
        make_ray(2, HEAVY_RAIN_CODES, midnight),
        make_ray(1, HEAVY_RAIN_CODES, midnight + 15),
    )
    assert run_and_collect_alerts() == [(start_time, end_time, 3)]


def test_lower_elevation_sweep_replaces_volume_summary(spark, tmp_path):
    ray_source = FileStreamSource(spark, tmp_path, "ray_feed")

    def run_and_collect_summary():
        (row,) = volumes.VOLUME_RAINFALL.catch_up(
            ray_source.stream, f"{tmp_path}/out"
        ).collect()
        return row.sweep_number, row.points

    ray_source.send(make_ray(0, HEAVY_RAIN_CODES, elevation=1.5))
    assert run_and_collect_summary() == (0, 3)
    ray_source.send(make_ray(0, None, sweep_number=1))
    assert run_and_collect_summary() == (1, 0)


def test_late_rays_are_deduplicated_and_routed_to_late_table(spark, tmp_path):
    ray_source = FileStreamSource(spark, tmp_path, "ray_feed")
    late_ray = make_ray(1, HEAVY_RAIN_CODES, received_at=time_at(30.01))
    ray_source.send(
        make_ray(0, HEAVY_RAIN_CODES, received_at=time_at(30)), late_ray, late_ray
    )
    ray_source.send(late_ray)
    result_df = windows.stream_rain_windows(spark, str(tmp_path), f"{tmp_path}/out")
    assert [row.points for row in result_df.collect()] == [3, 3, 3]
    assert_rows_match(
        windows.LATE_RAYS.read(spark, f"{tmp_path}/out/late_rays"), [late_ray]
    )


@pytest.mark.parametrize("table", ["rain_windows", "late_rays"])
def test_failure_in_either_sink_stops_both_streams_without_data_loss(
    spark, tmp_path, table
):
    ray_source = FileStreamSource(spark, tmp_path, "ray_feed")
    late_ray = make_ray(1, HEAVY_RAIN_CODES, received_at=time_at(45))
    ray_source.send(make_ray(0, HEAVY_RAIN_CODES), late_ray)
    with stopped_at_rename(0, f"/new/{table}.parquet"):
        windows.stream_rain_windows(spark, str(tmp_path), f"{tmp_path}/out")
    assert not spark.streams.active
    result_df = windows.stream_rain_windows(spark, str(tmp_path), f"{tmp_path}/out")
    assert [row.points for row in result_df.collect()] == [3, 3, 3]
    assert_rows_match(
        windows.LATE_RAYS.read(spark, f"{tmp_path}/out/late_rays"), [late_ray]
    )


def test_ingest_recovers_from_mid_batch_failure(spark, data_dir, tmp_path, monkeypatch):
    original_write_table = ingest.write_table

    def fail_on_second_batch(df, path):
        if path.endswith("outcomes/batch=1"):
            raise InterruptedError
        return original_write_table(df, path)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "write_table", fail_on_second_batch)
        ingest.stream_volume_ingest(spark, data_dir, str(tmp_path))

    expected = []
    for file in delivered_files(data_dir):
        outcome = file.reason or ("ok" if file.moment == "dBZ" else "not_reflectivity")
        points = file.points if outcome == "ok" else []
        expected.append(
            {
                **dict(file_id=file.file_id, outcome=outcome, points=len(points)),
                "heavy_points": sum(point["rate"] >= 10 for point in points),
                "mean_rate": (
                    fmean(point["rate"] for point in points) if points else None
                ),
                "max_latitude": max(
                    (point["latitude"] for point in points), default=None
                ),
            }
        )
    assert_rows_match(
        ingest.stream_volume_ingest(spark, data_dir, str(tmp_path)), expected
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/ingest/quarantine")
    assert quarantined_df.count() == sum(
        bool(file.reason) for file in delivered_files(data_dir)
    )


def test_watch_folder_ingests_each_file_once(spark, tmp_path):
    site_dir = tmp_path / "in" / "north"
    site_dir.mkdir(parents=True)

    def ingest_and_collect_outcomes():
        report_df = ingest.watch_folder(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return sorted(row.outcome for row in report_df.collect())

    (site_dir / "2024050607000000dBZ.vol").write_bytes(make_valid_file())
    assert ingest_and_collect_outcomes() == ["ok"]
    (site_dir / "2024050607000000V.vol").write_bytes(make_valid_file())
    (site_dir / "notes.txt").write_bytes(b"not a volume")
    assert ingest_and_collect_outcomes() == ["bad_name", "not_reflectivity", "ok"]


def test_watch_folder_detects_old_and_empty_files(spark, tmp_path):
    site_dir = tmp_path / "in" / "north"
    site_dir.mkdir(parents=True)

    def write_and_ingest(minute, content, mtime):
        path = site_dir / f"2024050607{minute}0000dBZ.vol"
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))
        report_df = ingest.watch_folder(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return sorted(row.outcome for row in report_df.collect())

    assert write_and_ingest(10, make_valid_file(), mtime=1e9) == ["ok"]
    assert write_and_ingest(20, b"", mtime=1e9) == ["no_marker", "ok"]
    assert write_and_ingest(30, make_valid_file(), mtime=1e9 - 864_000) == [
        "no_marker",
        "ok",
        "ok",
    ]


def test_watch_folder_with_trigger_interval_ingests_files_on_arrival(spark, tmp_path):
    (tmp_path / "in" / "north").mkdir(parents=True)
    folders = str(tmp_path / "in"), str(tmp_path / "out")

    def deliver_and_wait(file_number):
        (tmp_path / "upload").write_bytes(make_valid_file())
        (tmp_path / "upload").rename(
            tmp_path / "in" / "north" / f"202405060{file_number}000000dBZ.vol"
        )
        deadline = time.monotonic() + 120
        while len(list(tmp_path.glob("out/ingest/outcomes/*/_SUCCESS"))) < file_number:
            assert time.monotonic() < deadline and not watch_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        watch_future = pool.submit(
            ingest.watch_folder, spark, *folders, interval="1 second"
        )
        try:
            deliver_and_wait(1)
            deliver_and_wait(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    report_df = ingest.build_ingest_report(spark, f"{tmp_path}/out/ingest")
    assert [row.outcome for row in report_df.collect()] == ["ok", "ok"]


def test_replay_resumes_with_appended_rows(spark, tmp_path):
    for ray_count in (1, 2):
        data_dir = write_tables(
            tmp_path / "in",
            ray_feed=[make_ray(i, HEAVY_RAIN_CODES) for i in range(ray_count)],
        )
        assert (
            picture.stream_latest_picture(spark, data_dir, f"{tmp_path}/out").count()
            == ray_count
        )


def test_replay_reads_directory_in_place_with_bounded_batch_size(spark, tmp_path):
    ray_source = FileStreamSource(spark, tmp_path, "ray_feed")
    output_dir = tmp_path / "out"
    for ray_idx in range(5):
        ray_source.send(make_ray(ray_idx, HEAVY_RAIN_CODES))
    stream_df = replay_table(
        spark, str(tmp_path), "ray_feed", str(output_dir), bytes_per_batch=100
    )
    assert picture.LATEST_PICTURE.catch_up(stream_df, str(output_dir)).count() == 5
    assert count_committed_batches(output_dir) == 5
    assert not (output_dir / "_replay").exists()


@pytest.mark.parametrize(
    "name",
    ["stream_volume_rainfall", "stream_rain_windows", "stream_heavy_rain_alerts"],
)
def test_batch_reads_only_affected_partitions(spark, tmp_path, monkeypatch, name):
    ray_source = FileStreamSource(spark, tmp_path, "ray_feed")
    original_read = PartitionedTable.read
    partitions_read = set()

    def read_and_record_partitions(*args):
        df = original_read(*args)
        partitions_read.update(path.split("/")[-2] for path in df.inputFiles())
        return df

    ray_source.send(
        *(
            make_ray(0, HEAVY_RAIN_CODES, minute, volume_time=time_at(minute))
            for minute in (-3000, -300, 30)
        )
    )
    RAY_PRODUCTS[name].catch_up(ray_source.stream, f"{tmp_path}/out")
    ray_source.send(make_ray(1, HEAVY_RAIN_CODES, 30, volume_time=time_at(30)))
    monkeypatch.setattr(PartitionedTable, "read", read_and_record_partitions)
    RAY_PRODUCTS[name].start(ray_source.stream, f"{tmp_path}/out").awaitTermination()
    alert_partitions = (
        {"day=2023-06-01"} if name == "stream_heavy_rain_alerts" else set()
    )
    assert partitions_read == {"hour=2023-06-01T12", *alert_partitions}


def test_duplicate_and_late_rays_update_feed_health_window(spark, tmp_path):
    ray_source = FileStreamSource(spark, tmp_path, "ray_feed")
    on_time_ray = make_ray(0, None)
    ray_source.send(on_time_ray)
    ray_source.send(make_ray(3, None, minute=300))
    ray_source.send(
        on_time_ray,
        make_ray(1, [], -9, received_at=time_at(1)),
        make_ray(2, [], -10, received_at=time_at(9)),
    )
    health_df = feed_health.FEED_HEALTH.catch_up(ray_source.stream, f"{tmp_path}/out")
    assert sorted(map(tuple, health_df.collect())) == [
        ("a", time_at(0), 3, 1, 1, 600.0, 1140.0),
        ("a", time_at(300), 1, 0, 0, 60.0, 60.0),
    ]
