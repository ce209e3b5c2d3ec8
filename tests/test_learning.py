"""Tests for model output against brute-force NumPy references and on held-out runs."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from sojourn import PlantTables
from sojourn.definitions import load_sql_definition
from sojourn.learning import limits, neighbours, queries, redundancy
from sojourn.learning import profiles as clustering
from sojourn.learning.early_warning import predict_overheat_risk
from sojourn.learning.limits import compute_control_limits, find_idle_load_threshold
from sojourn.learning.linear_models import (
    SCORED_SIGNALS,
    impute_signal,
    score_run_anomalies,
)
from sojourn.learning.profiles import cluster_profiles
from sojourn.rules import STANDARD_CATEGORIES
from tests.builders import at, make_frame_row, table
from tests.support import assert_matches_sql, assert_rows, connect, collect_rows

PROFILE_SCHEMA = "run_id bigint, profile array<double>"
SAMPLE_SCHEMA = "code string, tag_id string, ts timestamp_ntz, num_value double"


def compute_expected_profiles(folder):
    summaries = pd.read_parquet(f"{folder}/stored_summaries.parquet")
    summaries["category"] = summaries["rule_id"].str.split("-").str[0]
    standard_summaries = summaries[summaries["category"].isin(STANDARD_CATEGORIES)]
    durations = standard_summaries.pivot_table(
        "duration_s", "run_id", "category", aggfunc="sum", fill_value=0
    )
    return durations.div(durations.sum(axis=1), axis=0)


def assert_neighbours(result, profiles, stretch):
    points = profiles.to_numpy()
    index_by_run_id = {run_id: index for index, run_id in enumerate(profiles.index)}
    k = min(5, len(points) - 1)
    actual = sorted(collect_rows(result))
    assert [row[:2] for row in actual] == list(
        product(sorted(index_by_run_id), range(1, k + 1))
    )
    for offset in range(0, len(actual), max(k, 1)):
        run_ids, _, neighbour_ids, distances = zip(*actual[offset : offset + k])
        exact_distances = np.linalg.norm(
            points - points[index_by_run_id[run_ids[0]]], axis=1
        )
        assert len({run_ids[0], *neighbour_ids}) == k + 1
        assert list(distances) == sorted(distances)
        assert np.allclose(
            distances,
            exact_distances[[index_by_run_id[run_id] for run_id in neighbour_ids]],
            rtol=0,
            atol=1e-12,
        )
        assert (distances <= np.sort(exact_distances)[1 : k + 1] * stretch + 1e-7).all()


@pytest.mark.parametrize("folder", ["awkward_plant", "larger_plant"])
def test_similar_runs_are_within_approximation_factor(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_neighbours(
        queries.similar_runs(spark, folder),
        compute_expected_profiles(folder),
        stretch=1.2,
    )


@pytest.mark.parametrize("size", [0, 1, 4, 600])
def test_neighbour_search_is_exact_with_small_cells_and_duplicate_profiles(
    spark, monkeypatch, size
):
    monkeypatch.setattr(neighbours, "CELL_RUNS", 8)
    monkeypatch.setattr(neighbours, "SEEKERS_PER_TASK", 30)
    points = np.random.default_rng(1).dirichlet([0.3] * 4, size).round(2)
    points[: size // 3] = [1, 0, 0, 0]
    result = neighbours.find_nearest_runs(
        table(spark, PROFILE_SCHEMA, enumerate(points.tolist()))
    )
    assert_neighbours(result, pd.DataFrame(points), stretch=1)


def assert_clusters(result, profiles):
    actual = sorted(collect_rows(result))
    run_ids, labels, distances = map(np.array, zip(*actual))
    assert run_ids.tolist() == profiles.index.tolist()
    assert set(labels) == set(range(5))

    points = profiles.to_numpy()
    centroid_distances = np.linalg.norm(
        points[:, None] - profiles.groupby(labels).mean().to_numpy(), axis=2
    )
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels], abs=1e-9
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (distances**2).sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("folder", ["awkward_plant", "given_plant", "larger_plant"])
def test_clusters_converge_and_explain_profile_variance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_clusters(
        queries.cluster_run_profiles(spark, folder), compute_expected_profiles(folder)
    )


def test_quality_holds_for_tens_of_thousands_of_distinct_profiles(spark):
    points = np.random.default_rng(5).dirichlet([0.4] * 4 + [0.1] * 7, 21_000)
    profiles = table(spark, PROFILE_SCHEMA, enumerate(points.tolist()))
    assert_clusters(cluster_profiles(profiles), pd.DataFrame(points))
    assert_neighbours(
        neighbours.find_nearest_runs(profiles, stretch=1.2),
        pd.DataFrame(points),
        stretch=1.2,
    )


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    distant_centroids = np.tile(
        [[0.5, 0.5], [9.0, 9.0], [-9.0, -9.0]], (clustering.NUM_RESTARTS, 1, 1)
    )
    monkeypatch.setattr(
        clustering, "_starting_centres", lambda points, groups: distant_centroids
    )
    rows = [
        (run_id, [fraction, 1 - fraction])
        for run_id, fraction in enumerate([0.0, 0.0, 0.5, 1.0])
    ]
    _, labels, distances = zip(
        *sorted(
            collect_rows(cluster_profiles(table(spark, PROFILE_SCHEMA, rows), groups=3))
        )
    )
    assert set(labels) == {0, 1, 2} and not any(distances)


def test_clusters_do_not_depend_on_row_order_or_partitioning(spark):
    rows = list(enumerate(np.random.default_rng(2).dirichlet([1] * 3, 300).tolist()))
    expected = collect_rows(cluster_profiles(table(spark, PROFILE_SCHEMA, rows)))
    assert_rows(
        cluster_profiles(table(spark, PROFILE_SCHEMA, rows[::-1]).repartition(3)),
        expected,
    )


def test_few_distinct_profiles_each_get_a_cluster(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 0.5])]
    _, labels, distances = zip(
        *sorted(collect_rows(cluster_profiles(table(spark, PROFILE_SCHEMA, rows))))
    )
    assert labels in [(0, 0, 1), (1, 1, 0)]
    assert distances == (0, 0, 0)
    assert_rows(cluster_profiles(table(spark, PROFILE_SCHEMA, [])), [])


@pytest.mark.parametrize("values_per_task", [limits.VALUES_PER_TASK, 0])
def test_sigma_clipping_stops_after_ten_passes_and_handles_extreme_outliers(
    spark, monkeypatch, values_per_task
):
    monkeypatch.setattr(limits, "VALUES_PER_TASK", values_per_task)
    series = {
        "single": [5.0],
        "constant": [0.1] * 7,
        "spiked": [70.0, 72.0] * 20 + [1e30],
        "ladder": [0.0] * 100 + [10.0**power for power in range(12)],
    }
    samples = table(
        spark,
        SAMPLE_SCHEMA,
        [("1", tag, at(0), value) for tag in series for value in series[tag]],
    )
    inliers = np.array(series["ladder"][:102])
    assert_rows(
        compute_control_limits(samples).drop("code"),
        [
            ("single", 0, 1, 0, 5.0, 5.0, 5.0),
            ("constant", 0, 7, 0, 0.1, 0.1, 0.1),
            ("spiked", 1, 40, 1, 71.0, 68.0, 74.0),
            (
                "ladder",
                10,
                102,
                10,
                inliers.mean(),
                inliers.mean() - 3 * inliers.std(),
                inliers.mean() + 3 * inliers.std(),
            ),
        ],
    )


def test_idle_load_threshold_breaks_ties_by_lowest_split(spark):
    currents = {"tied": [0.1, 0.2, 0.3], "constant": [4.0, 4.0, math.nan, None]}
    rows = [
        make_frame_row(0, code=code, current_amp=amp)
        for code in currents
        for amp in currents[code]
    ]
    assert_rows(
        find_idle_load_threshold(table(spark, "signal_frames", rows)),
        [("tied", 1, 2, 0.1, 0.25, 0.175)],
    )


@pytest.mark.parametrize("windows_per_block", [redundancy.WINDOWS_PER_BLOCK, 5, 1])
def test_correlated_sensors_are_grouped_transitively_across_tiles_and_blocks(
    spark, monkeypatch, windows_per_block
):
    monkeypatch.setattr(redundancy, "WINDOWS_PER_BLOCK", windows_per_block)
    monkeypatch.setattr(redundancy, "SENSORS_PER_TILE", 3)
    angles = np.arange(12) / 12 * 2 * np.pi
    phase_steps = np.random.default_rng(3).permutation(14)
    series = {
        f"chain{tag:02d}": np.sin(angles + 0.25 * step)
        for tag, step in enumerate(phase_steps)
    }
    series |= {"flat": [0.1] * 12, "flat too": [0.1] * 12, "short": np.sin(angles[:9])}
    rows = [
        ("1", tag, at(300 * window), value)
        for tag in series
        for window, value in enumerate(series[tag])
    ]
    expected = [
        ("1", tag, "chain00", 14) if "chain" in tag else ("1", tag, tag, 1)
        for tag in series
    ]
    assert_rows(
        redundancy.group_correlated_sensors(table(spark, SAMPLE_SCHEMA, rows)), expected
    )


def test_anomaly_scores_match_numpy(spark, plant):
    frames = pd.read_parquet(f"{plant}/signal_frames.parquet").dropna(
        subset=list(SCORED_SIGNALS)
    )
    frames = frames[(frames[["temp1", "temp2", "dp_level"]] != 0).all(axis=1)]
    centred = (
        frames[list(SCORED_SIGNALS)].to_numpy()
        - frames[list(SCORED_SIGNALS)].mean().to_numpy()
    )
    scores = pd.Series(
        (centred @ np.linalg.inv(np.cov(centred.T, bias=True)) * centred).sum(axis=1)
    )
    expected = [
        (
            run_id,
            len(run_scores),
            run_scores.mean(),
            run_scores.max(),
            int((run_scores > 15).sum()),
        )
        for run_id, run_scores in scores.groupby(frames["run_id"].to_numpy())
    ]
    assert_rows(queries.run_anomaly_scores(spark, plant), expected)


@pytest.mark.parametrize("current_of", [lambda temp: 0.1, lambda temp: 0.3 * temp + 1])
def test_collinear_signals_give_null_estimates_and_scores(spark, current_of):
    noise = np.random.default_rng(4).uniform(50, 90, (20, 4))
    rows = [
        make_frame_row(
            second,
            temp1=temp1,
            current_amp=current_of(temp1),
            temp2=temp2,
            cw_cv=cw_cv,
            dp_level=dp_level,
        )
        for second, (temp1, temp2, cw_cv, dp_level) in enumerate(noise)
    ]
    frames = table(spark, "signal_frames", [*rows, make_frame_row(99, temp2=0.0)])
    assert_rows(impute_signal(frames), [(1, at(99), None)])
    assert_rows(score_run_anomalies(frames), [(1, 20, None, None, None)])


def test_models_handle_empty_training_set(spark):
    frames = table(spark, "signal_frames", [make_frame_row(0, temp2=None)])
    assert_rows(impute_signal(frames), [(1, at(0), None)])
    assert_rows(score_run_anomalies(frames), [])
    assert_rows(predict_overheat_risk(frames), [(1, at(0), True, False, 0.0)])


def test_early_warning_labels_and_split(spark, awkward_plant):
    predictions = queries.overheat_early_warning(spark, awkward_plant)
    assert assert_matches_sql(
        predictions.drop("risk"),
        load_sql_definition("overheat_outcomes"),
        connect(awkward_plant),
    )


def test_early_warning_meets_minimum_auc_on_held_out_minutes(spark, larger_plant):
    held_out = (
        queries.overheat_early_warning(spark, larger_plant)
        .where("held_out")
        .toArrow()
        .to_pandas()
    )
    num_positives = held_out["overheats"].sum()
    positive_ranks = held_out["risk"].rank()[held_out["overheats"]]
    assert held_out["risk"].between(0, 1).all()
    assert (positive_ranks.mean() - (num_positives + 1) / 2) / (
        len(held_out) - num_positives
    ) >= 0.75


def test_early_warning_trains_on_single_temperature_sensor(spark):
    absent_signals = ["temp2", "cw_cv", "current_amp"]
    rows = [
        make_frame_row(60 * minute, run_id, absent=absent_signals, temp1=70 + minute)
        for run_id, minute in product(range(4), range(25))
    ]
    predictions = (
        predict_overheat_risk(table(spark, "signal_frames", rows))
        .where("held_out")
        .select("risk", "overheats")
    )
    assert [overheats for _, overheats in sorted(collect_rows(predictions))] == [
        False
    ] * 16 + [True] * 5


def test_early_warning_has_no_lookahead_leakage(spark, awkward_plant):
    frames = PlantTables(spark, awkward_plant).frames
    risks = sorted(
        collect_rows(
            predict_overheat_risk(frames)
            .where("held_out")
            .select("run_id", "ts", "risk")
        )
    )
    run_id, cutoff, _ = risks[len(risks) // 2]
    truncated_predictions = predict_overheat_risk(
        frames.where(f"run_id != {run_id} OR ts <= TIMESTAMP_NTZ '{cutoff}'")
    )
    assert_rows(
        truncated_predictions.where(f"run_id = {run_id}").select(
            "run_id", "ts", "risk"
        ),
        [row for row in risks if row[0] == run_id and row[1] <= cutoff],
    )
