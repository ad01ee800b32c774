"""Test connected components, storm cells, gap filling, contours and calibration on edge-case shapes."""

import json
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from echofall import OPERATIONAL_RAIN
from echofall.operators.calibration import solve_offsets
from echofall.operators.components import connected_components
from echofall.operators.contours import build_class_outlines
from echofall.operators.gap_filling import fill_holes
from echofall.operators.storms import summarize_storm_cells, label_storm_cells
from echofall.plans.inputs import Archive
from echofall.plans.maps import rain_contours
from echofall.plans.quality import gap_fill, network_calibration
from echofall.plans.storms import storm_cells, storm_tracks
from tests.builders import time_at, collect_dicts, make_gate, sweep, write_tables
from tests.comparison import assert_rows_match, assert_same_rows, run_named_query


def reference_connected_components(edges):
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return groups


def test_connected_components_across_many_chunks(spark, with_conf):
    rng = random.Random(5)
    chain = rng.sample(range(1000), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2999, leaf) for leaf in range(2000, 2200)),
        *((rng.randrange(5000, 5300), rng.randrange(5000, 5300)) for _ in range(150)),
    ]
    schema = "a struct<n: int>, b struct<n: int>"
    edges_df = spark.createDataFrame([((a,), (b,)) for a, b in edges], schema)
    with_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    actual = connected_components(edges_df, chunk_size=100).select(
        "node.n", "component.n"
    )
    expected = [
        (node, min(group))
        for group in reference_connected_components(edges)
        for node in group
    ]
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_storm_cells_are_independent_of_tile_size(spark, data_dir):
    labelled = label_storm_cells(Archive(spark, data_dir).points(), tile_size=3)
    assert_same_rows(
        summarize_storm_cells(labelled), run_named_query("storm_cells", data_dir)
    )


def test_winding_chain_across_azimuth_wraparound_is_one_cell(spark, tmp_path):
    rays = [*range(60, 120), *range(40)]
    chain = [
        make_gate(ray, gate_idx, 45.0)
        for step, ray in enumerate(rays)
        for gate_idx in (range(30), [29], range(30), [0])[step % 4]
    ]
    data_dir = write_tables(tmp_path, gates=chain, sweeps=[sweep(num_rays=120)])
    (cell,) = storm_cells(spark, data_dir).collect()
    assert (cell.first_ray, cell.first_gate, cell.points) == (0, 0, len(chain))


def test_multi_day_storm_is_one_track(spark, tmp_path):
    times = [time_at(15 * step) for step in range(400)]
    gates = [
        make_gate((step + ray_offset) % 8, 3, 45.0, volume_time=time)
        for step, time in enumerate(times)
        for ray_offset in (0, 1)
    ]
    sweeps = [sweep(volume_time=time) for time in times]
    data_dir = write_tables(tmp_path, gates=gates, sweeps=sweeps)
    (track,) = storm_tracks(spark, data_dir).collect()
    assert (track.start_time, track.end_time, track.cells) == (times[0], times[-1], 400)


@pytest.mark.parametrize("holes_per_task", [0, 5])
def test_join_based_and_in_task_hole_filling_match_reference(
    spark, awkward_dir, holes_per_task
):
    archive = Archive(spark, awkward_dir)
    filled = fill_holes(archive.gates, archive.chosen, OPERATIONAL_RAIN, holes_per_task)
    assert_same_rows(filled, run_named_query("gap_fill", awkward_dir))


def test_gap_fill_fills_deep_hole_and_leaves_isolated_hole_null(spark, tmp_path):
    deep_hole = [make_gate(7, gate_idx, 61.0) for gate_idx in range(1, 301)]
    gates = [make_gate(0, 0, 60.0), *deep_hole, make_gate(4, 0, 70.0)]
    filled = gap_fill(spark, write_tables(tmp_path, gates=gates, sweeps=[sweep()]))
    expected = [
        dict(gate_idx=n, fill_round=n, filled_rate=328.35373524) for n in range(1, 301)
    ]
    expected.append(dict(gate_idx=0, fill_round=None, filled_rate=None))
    assert_rows_match(filled.select("gate_idx", "fill_round", "filled_rate"), expected)


def reference_least_squares_offsets(differences):
    rows = []
    for group in reference_connected_components(
        (edge["site_a"], edge["site_b"]) for edge in differences
    ):
        sites, edges = sorted(group), [
            edge for edge in differences if edge["site_a"] in group
        ]
        incidence = np.array(
            [
                [(s == edge["site_a"]) - (s == edge["site_b"]) for s in sites]
                for edge in edges
            ]
        )
        weights = np.sqrt([edge["samples"] for edge in edges])
        targets = weights * [edge["mean_difference"] for edge in edges]
        offsets = np.linalg.lstsq(incidence * weights[:, None], targets, rcond=1e-10)[0]
        rows += [
            dict(
                site_id=site,
                group_site=sites[0],
                group_size=len(sites),
                links=n,
                offset_db=db,
            )
            for site, n, db in zip(sites, abs(incidence).sum(axis=0), offsets)
        ]
    return rows


def test_calibration_matches_least_squares_solution(spark, data_dir):
    differences = run_named_query("radar_overlap_bias", data_dir).to_pylist()
    assert_rows_match(
        network_calibration(spark, data_dir),
        reference_least_squares_offsets(differences),
    )


def test_calibration_recovers_offsets_along_a_chain_of_radars(spark):
    edges = [(f"s{n:03}", f"s{n + 1:03}", 10 + n, -1.0) for n in range(100)]
    schema = "site_a string, site_b string, samples bigint, mean_difference double"
    offsets = (
        solve_offsets(spark.createDataFrame(edges, schema)).sort("site_id").toPandas()
    )
    np.testing.assert_allclose(offsets["offset_db"], np.arange(-50, 51), atol=1e-8)


def find_cells_in_polygon(rings):
    """Return the grid cells whose centres lie inside the polygon, using the even-odd rule."""
    inside = set()
    west = round(4 * min(x for x, _ in rings[0]))
    for ring in rings:
        for (x, start), (_, end) in zip(ring, ring[1:]):
            rows = range(*sorted((round(4 * start), round(4 * end))))
            inside ^= {
                (row, column) for row in rows for column in range(west, round(4 * x))
            }
    return inside


def assert_valid_polygon(rings):
    for ring_idx, ring in enumerate(rings):
        assert ring[0] == ring[-1]
        assert len(set(map(tuple, ring))) == len(ring) - 1
        is_anticlockwise = (
            sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) > 0
        )
        assert is_anticlockwise == (ring_idx == 0)


def test_contours_cover_exactly_the_wet_cells_of_their_class(spark, data_dir, tmp_path):
    covered_cells = []
    for area in collect_dicts(rain_contours(spark, data_dir, str(tmp_path))):
        rings = json.loads(area["geometry"])["coordinates"]
        assert_valid_polygon(rings)
        cells = find_cells_in_polygon(rings)
        assert (area["cells"], (area["cell_y"], area["cell_x"])) == (
            len(cells),
            min(cells),
        )
        slot, category = area["slot_start"], area["rainfall_intensity_category"]
        covered_cells += [(slot, *cell, category) for cell in cells]

    classes = ["Light", "Moderate", "Heavy", "Very Heavy"]
    wet_cells = [
        (
            c["slot_start"],
            c["cell_y"],
            c["cell_x"],
            classes[np.digitize(c["rate"], [2.5, 10, 50])],
        )
        for c in run_named_query("network_mosaic", data_dir).to_pylist()
        if c["rate"] >= 0.1
    ]
    assert sorted(covered_cells) == sorted(wet_cells)
    documents = [json.loads(path.read_text()) for path in tmp_path.rglob("*.geojson")]
    assert len(documents) == len({slot for slot, *_ in wet_cells})


def test_outlines_of_irregular_field_with_touching_holes(spark):
    rng = random.Random(2)
    cells = {
        (y, x) for y in range(-15, 15) for x in range(705, 735) if rng.random() < 0.7
    }
    mosaic = spark.createDataFrame(sorted(cells), "cell_y int, cell_x int").withColumns(
        {"slot_start": lit("2023-06-01").cast("timestamp_ntz"), "rate": lit(1.0)}
    )
    polygons = [area.rings for area in build_class_outlines(mosaic).collect()]
    for rings in polygons:
        assert_valid_polygon(rings)
    assert max(map(len, polygons)) > 3
    assert sorted(
        cell for rings in polygons for cell in find_cells_in_polygon(rings)
    ) == sorted(cells)
    edges = [
        ((y, x), dst)
        for y, x in cells
        for dst in {(y, x), (y + 1, x), (y, x + 1)} & cells
    ]
    assert len(polygons) == len(reference_connected_components(edges))


def test_rain_band_spanning_all_longitudes_is_one_polygon(spark):
    mosaic = spark.range(-720, 720).selectExpr(
        "TIMESTAMP_NTZ '2023-06-01' AS slot_start",
        "explode(array(-1, 0)) AS cell_y",
        "int(id) AS cell_x",
        "3D AS rate",
    )
    (area,) = build_class_outlines(mosaic).collect()
    assert (area.cell_y, area.cell_x, area.cells) == (-1, -720, 2880)
    assert area.rings == [
        [[180, -0.25], [180, 0.25], [-180, 0.25], [-180, -0.25], [180, -0.25]]
    ]
