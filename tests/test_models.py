"""Tests for ML models: performance on held-out data, test set leakage and fallbacks."""

import json
from datetime import timedelta

import numpy as np
import pytest

from echofall.columns import GATE_KEY
from echofall.models.regimes import cluster_into_regimes
from echofall.operators.motion import GRID_KEY
from echofall.plans.learning import clutter_classifier, learned_nowcast, rain_regimes
from tests.builders import time_at, make_gate, sweep, read_table_rows, write_tables
from tests.comparison import assert_rows_match, assert_same_rows, run_named_query


def test_clutter_classifier_has_high_auc_on_held_out_points(
    spark, sample_dir, tmp_path
):
    scored = clutter_classifier(spark, sample_dir, str(tmp_path)).toArrow().to_pandas()
    assert scored["clutter_score"].between(0, 1).all()

    test_set = scored[scored["is_test"]].dropna()
    ranks = test_set["clutter_score"].rank()[test_set["label"].astype(bool)]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(test_set) - len(ranks))
    assert auc >= 0.9
    run_metadata = json.loads(
        (tmp_path / "clutter_classifier" / "_run.json").read_text()
    )
    assert run_metadata["test_auc"] == pytest.approx(auc, abs=0.01)
    assert (tmp_path / "clutter_classifier" / "model").is_dir()


def test_clutter_classifier_uses_latest_label_without_test_leakage(
    spark, awkward_dir, tmp_path
):
    tables = {
        name: read_table_rows(awkward_dir, name)
        for name in ("gates", "sweeps", "echo_labels")
    }
    latest_labels = {
        tuple(label[name] for name in GATE_KEY): label["is_clutter"]
        for label in sorted(tables["echo_labels"], key=lambda label: label["label_id"])
        if label["is_clutter"] is not None
    }
    expected = [
        {
            **point,
            "label": latest_labels.get(tuple(point[name] for name in GATE_KEY)),
            "is_test": point["volume_time"].minute >= 40,
        }
        for point in run_named_query("rain_points", awkward_dir).to_pylist()
    ]
    scored = clutter_classifier(spark, awkward_dir)
    assert_rows_match(scored.drop("clutter_score"), expected)

    for label in tables["echo_labels"]:
        if label["volume_time"].minute >= 40:
            label["is_clutter"] = not label["is_clutter"]
    relabelled = clutter_classifier(spark, write_tables(tmp_path, **tables))
    assert_same_rows(relabelled.drop("label"), scored.drop("label"))


def test_clutter_scores_default_to_half_with_single_class(spark, tmp_path):
    gates = [make_gate(0, gate_idx, 30.0) for gate_idx in range(3)]
    labels = [{**gates[0], "label_id": 1, "is_clutter": True}]
    data_dir = write_tables(tmp_path, gates=gates, sweeps=[sweep()], echo_labels=labels)
    assert [
        row.clutter_score for row in clutter_classifier(spark, data_dir).collect()
    ] == [0.5] * 3


def test_nowcast_beats_persistence_on_later_scans(spark, sample_dir, tmp_path):
    cases = learned_nowcast(spark, sample_dir, str(tmp_path)).toArrow().to_pandas()
    assert cases["probability"].between(0, 1).all()

    test_set = cases[cases["is_test"]]
    model_error = ((test_set["probability"] - test_set["wet_later"]) ** 2).mean()
    persistence_error = (test_set["wet_now"] != test_set["wet_later"]).mean()
    assert model_error <= 0.85 * persistence_error
    run_metadata = json.loads((tmp_path / "nowcast" / "_run.json").read_text())
    assert run_metadata["model_error"] == pytest.approx(model_error)
    assert run_metadata["persistence_error"] == pytest.approx(persistence_error)


def test_nowcast_cases_and_train_test_split(spark, awkward_dir):
    is_wet = {
        tuple(cell[name] for name in GRID_KEY): cell["mean_rate"] >= 2.5
        for cell in run_named_query("rain_grid", awkward_dir).to_pylist()
    }
    cases = [
        dict(
            site_id=site,
            volume_time=time,
            cell_y=y,
            cell_x=x,
            wet_now=wet_now,
            wet_later=is_wet[target_key],
        )
        for (site, time, y, x), wet_now in is_wet.items()
        if (target_key := (site, time + timedelta(minutes=20), y, x)) in is_wet
    ]
    times = sorted({case["volume_time"] for case in cases})
    for case in cases:
        case["is_test"] = 10 * (times.index(case["volume_time"]) + 1) > 7 * len(times)
    assert_rows_match(learned_nowcast(spark, awkward_dir).drop("probability"), cases)


def write_two_cell_scans(folder, first_dbz, second_dbz):
    times = [time_at(20 * step) for step in range(6)]
    gates = [make_gate(0, 0, first_dbz, volume_time=time) for time in times]
    gates += [make_gate(0, 99, second_dbz, volume_time=time) for time in times]
    return write_tables(
        folder, gates=gates, sweeps=[sweep(volume_time=time) for time in times]
    )


def test_nowcast_falls_back_to_persistence_with_single_class(spark, tmp_path):
    cases = learned_nowcast(spark, write_two_cell_scans(tmp_path, 40.0, 50.0)).collect()
    assert [case.probability for case in cases] == [1.0] * 10


def test_nowcast_handles_constant_outcomes_per_cell(spark, tmp_path):
    cases = learned_nowcast(spark, write_two_cell_scans(tmp_path, 40.0, None)).collect()
    assert [case.probability > 0.5 for case in cases] == [
        case.wet_later for case in cases
    ]


def assert_valid_regimes(result, expected_count):
    volumes = result.collect()
    shares, assigned_centroids = (
        np.array([volume[name] for volume in volumes]) for name in ("shares", "centre")
    )
    regime_ids = np.array([volume.regime for volume in volumes])
    assert set(regime_ids) == set(range(expected_count))

    centroids = np.array(
        [shares[regime_ids == i].mean(axis=0) for i in range(expected_count)]
    )
    np.testing.assert_allclose(assigned_centroids, centroids[regime_ids], atol=1e-12)
    assert (np.diff(centroids[:, 0]) <= 0).all()
    assert len(set(zip(map(tuple, shares), regime_ids))) == len(set(map(tuple, shares)))
    min_distances = np.linalg.norm(shares[:, None] - centroids, axis=2).min(axis=1)
    assert (
        np.linalg.norm(shares - assigned_centroids, axis=1) <= min_distances + 0.01
    ).all()
    assert ((shares - assigned_centroids) ** 2).sum() <= 0.6 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum() + 1e-20


def test_regimes(spark, data_dir):
    result = rain_regimes(spark, data_dir)
    assert_valid_regimes(result, 4)
    classes = ("no_rain", "light", "moderate", "heavy", "very_heavy")
    expected = [
        {
            **volume,
            "shares": [volume[name] / volume["total_points"] for name in classes],
        }
        for volume in run_named_query("summary_json_export", data_dir).to_pylist()
    ]
    assert_rows_match(result.drop("regime", "centre"), expected)


@pytest.mark.parametrize("mixes", [1, 3, 5])
def test_regimes_handle_skewed_input_with_few_distinct_vectors(spark, mixes):
    dry_shares = [0.1] * 500 + [0.1 + step / 1000 for step in range(mixes)]
    rows = [
        ("a", time_at(n), [dry, 1 - dry, 0.0, 0.0, 0.0])
        for n, dry in enumerate(dry_shares)
    ]
    schema = "site_id string, volume_time timestamp_ntz, shares array<double>"
    shares = spark.createDataFrame(rows, schema)
    assert_valid_regimes(cluster_into_regimes(shares, count=4, seed=1), min(mixes, 4))
