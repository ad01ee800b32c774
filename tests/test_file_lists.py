"""Test converting a list of raw files to named CSV files. The files and institution are fictitious."""

import csv
import json
import os

import pytest

from echofall.cli import main
from echofall.plans.rainfall import rainfall_products
from tests.builders import make_valid_file

SCAN = "2024050607000000"
LATER = "2024050607100000"


def write_file_list(folder, *lines, **contents):
    (folder / "coast").mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / "coast" / f"{name}.vol").write_bytes(content)
    (folder / "list.txt").write_text("\n".join(lines))
    return str(folder / "list.txt")


def read_csv_rows(*paths):
    return [
        row for path in paths for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_rerun_overwrites_csv_with_custom_name(spark, tmp_path):
    list_path = write_file_list(
        tmp_path, f"{tmp_path}/coast/{SCAN}dBZ.vol", **{f"{SCAN}dBZ": make_valid_file()}
    )
    command = ["deliver_file_list", "--list", list_path, "--output", f"{tmp_path}/out"]
    for min_dbz in ("0", "50"):
        assert (
            main([*command, "--csv-name", "rain.csv", "--min-reflectivity", min_dbz])
            == 0
        )
    site_dir = tmp_path / "out" / "csv" / "site_id=coast"
    assert sorted(path.name for path in site_dir.iterdir()) == [
        "rain.csv",
        "rain_summary.csv",
    ]
    assert (
        min(
            float(row["reflectivity_dbz"])
            for row in read_csv_rows(site_dir / "rain.csv")
        )
        == 50
    )
