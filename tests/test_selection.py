"""Tests for site, day and scan filters and the combined rainfall job, using synthetic gates."""

import json
import re
from datetime import timedelta, timezone

import pytest
from pyspark.sql.functions import col, to_date, when

from echofall.cli import main
from echofall.plans import rainfall
from echofall.plans.inputs import Archive
from echofall.sources.selection import Selection
from tests.builders import (
    NOON,
    time_at,
    collect_dicts,
    make_df,
    make_gate,
    sweep,
    write_tables,
)
from tests.comparison import assert_rows_match, assert_same_rows, run_named_query

TIMES = [NOON, time_at(10), time_at(24 * 60)]
NOON_IN_ATHENS = time_at(180).replace(tzinfo=timezone(timedelta(hours=3)))


@pytest.fixture(scope="module")
def split_dir(spark, tmp_path_factory):
    """Write an archive with gates partitioned by date and moment, like the conversion output."""
    keys = [
        dict(site_id=site, volume_time=time, sweep_number=number)
        for site in "ab"
        for time in TIMES
        for number in (0, 1)
    ]
    sweeps = [sweep(moment=("V", "dBZ")[key["sweep_number"]], **key) for key in keys]
    data_dir = write_tables(
        tmp_path_factory.mktemp("split"), sweeps=sweeps, radar_sites=[]
    )
    partition_cols = {
        "volume_date": to_date("volume_time"),
        "moment": when(col("sweep_number") == 0, "V").otherwise("dBZ"),
    }
    gates = make_df(
        spark, "gates", [make_gate(0, 0, 30.0, **key) for key in keys]
    ).withColumns(partition_cols)
    gates.write.partitionBy(*partition_cols).parquet(f"{data_dir}/gates.parquet")
    return data_dir


@pytest.mark.parametrize(
    ("conditions", "sites", "times"),
    [
        (dict(sites=["b"]), "b", TIMES),
        (dict(days=[NOON.date()]), "ab", TIMES[:2]),
        (dict(start=time_at(10)), "ab", TIMES[1:]),
        (dict(sites=["a"], start=NOON, end=NOON_IN_ATHENS), "a", TIMES[:1]),
    ],
)
def test_selection_matches_filtered_full_run(
    spark, split_dir, conditions, sites, times
):
    all_rows = collect_dicts(Archive(spark, split_dir).rainfall())
    site_rows = [row for row in all_rows if row["site_id"] in sites]
    expected = [row for row in site_rows if row["volume_time"] in times]
    assert len(expected) == len(sites) * len(times)
    assert_rows_match(
        Archive(spark, Selection(split_dir, **conditions)).rainfall(), expected
    )


def test_prunes_partitions_by_date_and_moment(spark, split_dir, capsys):
    Archive(spark, Selection(split_dir, days=[NOON.date()])).rainfall().explain(
        "formatted"
    )
    (filters,) = re.findall(r"PartitionFilters: .*", capsys.readouterr().out)
    assert re.search(r"moment#\d+ = dBZ", filters)
    assert re.search(r"volume_date#\d+ = 2023-06-01", filters)


def test_cli_selects_single_scan(spark, split_dir, tmp_path):
    scan_args = ["--site", "b", "--day", "2023-06-01", "--start", "2023-06-01T12:10"]
    assert (
        main(
            [
                "rainfall_table",
                "--data",
                split_dir,
                "--output",
                str(tmp_path),
                *scan_args,
            ]
        )
        == 0
    )
    (point,) = collect_dicts(spark.read.parquet(f"{tmp_path}/rainfall.parquet"))
    assert (point["site_id"], point["volume_time"]) == ("b", time_at(10))
    assert collect_dicts(spark.read.parquet(f"{tmp_path}/rainfall_sites.parquet")) == [
        dict(site_id="b", lat=22.5697, lon=88.3697, alt=30, max_range_km=250)
    ]


def test_all_rainfall_products_in_one_run(spark, awkward_dir, tmp_path):
    report = rainfall.rainfall_products(spark, awkward_dir, str(tmp_path))
    assert_same_rows(report, run_named_query("rainfall_run_report", awkward_dir))
    distribution = spark.read.parquet(f"{tmp_path}/intensity_distribution.parquet")
    assert_same_rows(
        distribution, run_named_query("intensity_distribution", awkward_dir)
    )
    export_prefix = f"{tmp_path}/radar_rainfall_tropical_lowest_elevation"
    for suffix, name in {
        "": "rainfall_table",
        "_summary": "category_summary_export",
    }.items():
        df = spark.read.csv(
            f"{export_prefix}{suffix}.csv", header=True, multiLine=True, escape='"'
        )
        assert df.count() == run_named_query(name, awkward_dir).num_rows


def test_selection_with_no_matches_is_logged_and_recorded_in_run_metadata(
    spark, split_dir, tmp_path, caplog
):
    selection = Selection(split_dir, sites=["A"], start=NOON)
    assert rainfall.rainfall_table(spark, selection, str(tmp_path)).count() == 0
    assert "No volume matches" in caplog.text
    run_metadata = json.loads((tmp_path / "rainfall.parquet" / "_run.json").read_text())
    assert run_metadata["selection"] == {"sites": ["A"], "start": "2023-06-01T12:00:00"}
