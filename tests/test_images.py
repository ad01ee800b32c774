"""Tests for rain map images, rendered from synthetic gates and read with Java's PNG reader."""

import json

from echofall.plans.maps import rain_map_images
from tests.builders import make_gate, sweep, write_tables

# A reflectivity for each intensity class, keyed by its symbol in the expected grid below.
DBZ_BY_SYMBOL = {"L": 20.0, "M": 35.0, "H": 45.0, "V": 55.0}
CLASS_BY_SYMBOL = {
    ".": "None",
    "L": "Light",
    "M": "Moderate",
    "H": "Heavy",
    "V": "Very Heavy",
}


def test_north_is_up_and_diagonal_ties_resolve_clockwise(spark, tmp_path):
    gates = [make_gate(ray, 1, dbz) for ray, dbz in enumerate(DBZ_BY_SYMBOL.values())]
    out_of_bounds = [
        make_gate(4, 1, 55.0),
        make_gate(0, 2, 55.0),
        make_gate(0, -1, 55.0),
        make_gate(-1, 0, 55.0),
    ]
    sweeps = [sweep(num_rays=4, num_gates=2), sweep(site_id="flat", num_gates=1)]
    data_dir = write_tables(tmp_path / "in", gates=gates + out_of_bounds, sweeps=sweeps)
    result = rain_map_images(spark, data_dir, str(tmp_path), size=6)
    expected_grid = [
        ".LLLL.",
        "VLLLMM",
        "VV..MM",
        "VV..MM",
        "VVHHHM",
        ".HHHH.",
    ]

    (path,) = tmp_path.glob("images/*/*.png")
    assert path.parts[-2:] == ("site_id=a", "20230601T120000.png")
    legend = json.loads((tmp_path / "images" / "legend.json").read_text())
    assert len(set(legend.values())) == 6 and legend["None"].endswith("00")
    image = spark._jvm.javax.imageio.ImageIO.read(spark._jvm.java.io.File(str(path)))
    for y, line in enumerate(expected_grid):
        for x, symbol in enumerate(line):
            alpha, *rgb = image.getRGB(x, y).to_bytes(4, signed=True)
            assert f"#{bytes([*rgb, alpha]).hex()}" == legend[CLASS_BY_SYMBOL[symbol]]

    class_stats = {
        row.category: (row.pixels, row.mean_x, row.mean_y) for row in result.collect()
    }
    assert (class_stats["None"], class_stats["Light"]) == (
        (8, 2.5, 2.5),
        (7, 16 / 7, 3 / 7),
    )
