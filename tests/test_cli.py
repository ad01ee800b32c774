"""Test the CLI end to end, from a directory of synthetic raw files to the rainfall table."""

import json

import pytest

from echofall.cli import build_parser, main
from echofall.jobs import JOBS
from tests.builders import make_valid_file


def test_raw_files_to_rainfall_in_two_commands(spark, tmp_path):
    (tmp_path / "raw" / "coast").mkdir(parents=True)
    (tmp_path / "raw" / "coast" / "2024050607000000dBZ.vol").write_bytes(
        make_valid_file()
    )
    raw_dir, grid_dir, rain_dir = (
        str(tmp_path / name) for name in ("raw", "grid", "rain")
    )

    site_args = ["--lat", "50", "--alt", "9"]
    assert (
        main(["convert_folder", "--input", raw_dir, "--output", grid_dir, *site_args])
        == 0
    )
    options = ["--relation", "stratiform", "--min-reflectivity", "20"]
    assert (
        main(["rainfall_table", "--data", grid_dir, "--output", rain_dir, *options])
        == 0
    )

    points = spark.read.parquet(f"{rain_dir}/rainfall.parquet").toPandas()
    assert points["reflectivity_dbz"].min() == 20
    assert points["altitude"].min() == pytest.approx(9)
    assert points["latitude"].between(47, 53).all()
    run_metadata = json.loads(
        (tmp_path / "rain/rainfall.parquet/_run.json").read_text()
    )
    assert run_metadata["relation"] == "stratiform"


def test_job_without_custom_sink_writes_parquet(spark, awkward_dir, tmp_path):
    assert main(["lowest_sweep", "--data", awkward_dir, "--output", str(tmp_path)]) == 0
    assert spark.read.parquet(f"{tmp_path}/lowest_sweep.parquet").count() > 0


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        main(
            ["convert_folder", "--input", f"{tmp_path}/none", "--output", str(tmp_path)]
        )
        == 1
    )
    assert "does not exist" in capsys.readouterr().err


def test_every_job_has_a_subcommand():
    parser = build_parser()
    assert [parser.parse_args([name, "--data", "tables"]).job for name in JOBS] == list(
        JOBS
    )
