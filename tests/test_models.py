"""Tests that evaluate the models on held-out data and check for data leakage."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from kerbflow.plans.models.dwell import DwellModel, dwell_time_prediction
from kerbflow.plans.models.forecasts import (
    hourly_demand_forecast,
    space_occupancy_forecast,
)
from kerbflow.plans.models.next_lots import next_lot_prediction
from kerbflow.plans.models.segments import (
    build_arrival_profiles,
    assign_segments,
    vehicle_usage_segments,
)
from kerbflow.plans.models.vehicle_types import vehicle_type_inference
from kerbflow.plans.sensors.faults import sensor_fault_scores
from kerbflow.schemas import TABLE_SCHEMAS, VEHICLE_TYPES
from tests.awkward import generate_edge_case_tables
from tests.helpers import at, frame, query, sensor_reading_json, rows, write_tables

pytestmark = pytest.mark.usefixtures("side_by_side")

TRAINING_END = datetime(2025, 3, 17)
FORECAST_START = datetime(2025, 3, 24)


def table(data_dir, name: str) -> list[tuple]:
    return query(data_dir, f"SELECT * FROM {name}")


def test_demand_forecast_beats_seasonal_naive_and_mean_baselines(spark, sample_dir):
    counts = Counter(
        query(
            sample_dir,
            "SELECT parking_lot_id, date_trunc('hour', logged_at) FROM lot_entries",
        )
    )
    month_start = FORECAST_START - timedelta(weeks=4)
    month_counts = Counter(
        lot for lot, hour in counts.elements() if month_start <= hour < FORECAST_START
    )
    results = rows(hourly_demand_forecast(spark, str(sample_dir)))
    assert len(results) == 168 * len(
        {lot for lot, hour in counts if hour < FORECAST_START}
    )
    assert all(
        actual == counts[lot, hour] and forecast >= 0
        for lot, hour, forecast, actual in results
    )

    predictions = [
        (forecast, counts[lot, hour - timedelta(weeks=1)], month_counts[lot] / 672)
        for lot, hour, forecast, _ in results
    ]
    model_rmse, seasonal_naive_rmse, mean_baseline_rmse = np.sqrt(
        np.mean((np.array(predictions) - [[row[3]] for row in results]) ** 2, axis=0)
    )
    assert model_rmse <= 0.8 * seasonal_naive_rmse and model_rmse < mean_baseline_rmse


def test_dwell_model_beats_median_baseline_and_scores_unseen_ids_after_reload(
    spark, sample_dir, tmp_path
):
    stays = query(
        sample_dir,
        "SELECT entry_id, dwell_seconds, entered_at, left_at FROM closed_stays",
    )
    predictions_df = dwell_time_prediction(spark, str(sample_dir), str(tmp_path))
    results = rows(predictions_df, "entry_id", "actual_seconds", "predicted_seconds")
    assert [row[:2] for row in results] == sorted(
        stay[:2] for stay in stays if stay[2] >= TRAINING_END
    )
    actual, predicted = np.log1p(np.array([row[1:] for row in results])).T
    median = math.log1p(
        np.median([stay[1] for stay in stays if stay[3] < TRAINING_END])
    )
    assert np.abs(predicted - actual).mean() <= 0.55 * np.abs(median - actual).mean()

    unseen_df = frame(
        spark,
        [(-1, -1, at())],
        "vehicle_id long, parking_lot_id long, entered_at timestamp",
    )
    scored_df = DwellModel(spark, str(tmp_path / "dwell_model")).predict(
        unseen_df, frame(spark, [], TABLE_SCHEMAS["vehicles"])
    )
    assert 600 < scored_df.first().predicted_seconds < 86_400


def test_type_inference_beats_majority_class_baseline(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.1")
    labels = {
        id: vehicle_type
        for id, vehicle_type in query(data_dir, "SELECT id, vehicle_type FROM vehicles")
        if vehicle_type in VEHICLE_TYPES
    }
    entry_counts = query(
        data_dir,
        "SELECT vehicle_id, count(*) FILTER (activity_type = 'in') FROM gate_log GROUP BY 1",
    )
    results = rows(vehicle_type_inference(spark, str(data_dir)))
    held_out = [
        (id, count, labels.get(id))
        for id, count in entry_counts
        if id is not None and (id not in labels or id % 5 == 0)
    ]
    assert [row[:3] for row in results] == sorted(held_out)
    assert {row[3] for row in results} <= set(VEHICLE_TYPES)
    eval_pairs = [
        (actual, predicted)
        for _, count, actual, predicted in results
        if actual and count >= 5
    ]
    majority_count = max(Counter(actual for actual, _ in eval_pairs).values())
    assert sum(
        actual == predicted for actual, predicted in eval_pairs
    ) >= majority_count + 0.2 * len(eval_pairs)


def test_next_lot_prediction_beats_top_three_popularity_baseline(spark, sample_dir):
    entries_sql = "SELECT vehicle_id, parking_lot_id, logged_at FROM vehicle_entries ORDER BY logged_at, id"
    entries = query(sample_dir, entries_sql)
    training_entries = [entry for entry in entries if entry[2] < TRAINING_END]
    predictions = {}
    for vehicle, rank, lot in rows(next_lot_prediction(spark, str(sample_dir))):
        predictions.setdefault(vehicle, {})[rank] = lot
    assert set(predictions) == {vehicle for vehicle, _, _ in training_entries}
    assert all(
        list(lots) == [1, 2, 3] and len(set(lots.values())) == 3
        for lots in predictions.values()
    )

    targets = {
        vehicle: lot
        for vehicle, lot, time in reversed(entries)
        if time >= TRAINING_END and vehicle in predictions
    }
    busiest_lots = dict(Counter(lot for _, lot, _ in training_entries).most_common(3))
    hit_rate_gain = np.mean(
        [
            (lot in predictions[vehicle].values()) - (lot in busiest_lots)
            for vehicle, lot in targets.items()
        ]
    )
    assert hit_rate_gain >= 0.4


@pytest.mark.parametrize(
    "job, cutoff, columns",
    [
        (
            hourly_demand_forecast,
            FORECAST_START,
            ["parking_lot_id", "hour_start", "forecast"],
        ),
        (
            space_occupancy_forecast,
            FORECAST_START,
            ["parking_space_id", "forecast_at", "probability"],
        ),
        (next_lot_prediction, TRAINING_END, []),
    ],
)
def test_rows_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, cutoff, columns
):
    tables = generate_edge_case_tables()
    future_logs = [
        (10_000 + n, "in", n % 40, cutoff + n % 2 * timedelta(hours=1), n % 5)
        for n in range(200)
    ]
    tables["activity_logs"] += future_logs
    tables["sensor_messages"] += [
        (10**6 + n, at(), None, sensor_reading_json(f"s{n}", "in", cutoff))
        for n in range(1, 13)
    ]
    before = rows(job(spark, str(awkward_dir)), *columns)
    assert (
        before
        and rows(job(spark, str(write_tables(tmp_path, **tables))), *columns) == before
    )


def test_held_out_labels_do_not_leak_into_type_inference(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    tables["vehicles"] = [
        (id, plate, "truck" if id % 5 == 0 else vehicle_type, *rest)
        for id, plate, vehicle_type, *rest in tables["vehicles"]
    ]
    data_dirs = awkward_dir, write_tables(tmp_path, **tables)
    before, after = (
        rows(
            vehicle_type_inference(spark, str(data_dir)), "vehicle_id", "predicted_type"
        )
        for data_dir in data_dirs
    )
    assert before and before == after


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_converge_and_are_no_worse_than_argmax_baseline(
    request, spark, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    results = rows(vehicle_usage_segments(spark, str(data_dir), str(tmp_path)))
    bucket_counts = Counter(
        query(data_dir, "SELECT vehicle_id, hour(logged_at) // 4 FROM vehicle_entries")
    )
    profiles = np.array(
        [
            [bucket_counts[vehicle, bucket] / entry_count for bucket in range(6)]
            for vehicle, entry_count, _ in results
        ]
    )
    np.testing.assert_allclose(profiles.sum(axis=1), 1)

    def compute_centroid_distances(segments):
        labels = sorted(set(segments))
        centroids = np.array(
            [profiles[segments == label].mean(axis=0) for label in labels]
        )
        squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[
            np.arange(len(profiles)), np.searchsorted(labels, segments)
        ], squared_distances.min(axis=1)

    assigned_distances, nearest_distances = compute_centroid_distances(
        np.array([row[2] for row in results])
    )
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.99
    assert (
        assigned_distances.sum()
        <= compute_centroid_distances(profiles.argmax(axis=1))[0].sum() + 1e-9
    )

    logs_df = frame(
        spark, table(data_dir, "activity_logs"), TABLE_SCHEMAS["activity_logs"]
    )
    assert (
        rows(
            assign_segments(
                build_arrival_profiles(logs_df),
                spark.read.parquet(str(tmp_path / "segment_centres")),
            )
        )
        == results
    )


def test_injected_sensor_faults_are_classified(splitting, tmp_path):
    sensor_ids = [
        "good",
        "good2",
        "good3",
        "seldom_used",
        "stuck",
        "flapping",
        "clock",
        "silent",
    ]
    messages, logs = [], []
    for day in range(20):
        for sensor_id in sensor_ids[:-1]:
            entered_at, left_at = at(days=day, hours=8), at(days=day, hours=17)
            states = [("in", entered_at), ("out", left_at)]
            if sensor_id == "seldom_used" and day % 9:
                states = [("out", left_at)]
            elif sensor_id == "stuck" and day >= 6:
                states = [("in", entered_at)]
            elif sensor_id == "flapping":
                states += [
                    (("in", "out")[n % 2], left_at + timedelta(seconds=5 * n + 5))
                    for n in range(6)
                ]
            clock_lag = timedelta(minutes=9 if sensor_id == "clock" else 0)
            messages += [
                (
                    time + timedelta(seconds=1),
                    sensor_reading_json(sensor_id, state, time - clock_lag),
                )
                for state, time in states
            ]
            logs.append((len(logs), "in", len(logs), entered_at, 1))
    # The last two messages are deliberately malformed.
    messages += [(at(), "ping"), (at(), None)]
    data_dir = write_tables(
        tmp_path,
        sensors=[
            (sensor_id, space, True, None) for space, sensor_id in enumerate(sensor_ids)
        ],
        parking_spaces=[
            (space, 1, None, None, None) for space in range(len(sensor_ids))
        ],
        sensor_messages=[
            (seq, arrived_at, None, value)
            for seq, (arrived_at, value) in enumerate(messages)
        ],
        activity_logs=logs,
    )
    scores = rows(
        sensor_fault_scores(splitting, str(data_dir)),
        "sensor_id",
        "likely_fault",
        "clock_offset_seconds",
    )
    results_by_sensor = {sensor_id: rest for sensor_id, *rest in scores}
    assert {
        sensor_id: fault for sensor_id, (fault, _) in results_by_sensor.items()
    } == {
        sensor_id: sensor_id if sensor_id in ("stuck", "flapping", "clock") else None
        for sensor_id in sensor_ids
    }
    assert results_by_sensor["clock"][1] == pytest.approx(-540)


def test_fault_scores_cover_every_sensor(splitting, awkward_dir):
    scores = rows(
        sensor_fault_scores(splitting, str(awkward_dir)), "sensor_id", "fault_score"
    )
    assert [sensor_id for sensor_id, _ in scores] == sorted(
        sensor_id for sensor_id, *_ in table(awkward_dir, "sensors")
    )
    assert all(0 <= score <= 1 for _, score in scores)


def test_both_forecasts_use_full_twenty_week_history(spark, tmp_path):
    def run_forecasts(name: str, busy_weeks: range) -> tuple[float, float]:
        mondays = {
            week: FORECAST_START - timedelta(weeks=week) for week in range(1, 21)
        }
        visits = [(week, 0) for week in mondays] + [(week, 1) for week in busy_weeks]
        states = [(week, "in" if week in busy_weeks else "out") for week in mondays]
        data_dir = write_tables(
            tmp_path / name,
            activity_logs=[
                (id, "in", vehicle, mondays[week], 1)
                for id, (week, vehicle) in enumerate(visits)
            ],
            sensors=[("a", 7, True, None)],
            sensor_messages=[
                (
                    week,
                    mondays[week],
                    None,
                    sensor_reading_json("a", state, mondays[week]),
                )
                for week, state in states
            ],
        )
        demand_df = hourly_demand_forecast(spark, str(data_dir))
        occupancy_df = space_occupancy_forecast(spark, str(data_dir))
        return (
            rows(demand_df, "hour_start", "forecast")[0][1],
            rows(occupancy_df, "forecast_at", "probability")[-1][1],
        )

    baseline = run_forecasts("quiet", range(0))
    with_early_peak = run_forecasts("once_busy", range(17, 21))
    assert (
        with_early_peak[0] > baseline[0] + 0.1
        and with_early_peak[1] > baseline[1] + 0.1
    )


def test_visited_lot_gets_peer_score_regardless_of_peer_rank(spark, tmp_path):
    visits = [(peer, lot) for peer in range(2, 12) for lot in (1, 1, 1, *range(10, 16))]
    visits += [(peer, 30) for peer in range(2, 11)] + [
        (99, lot) for lot in (1,) * 9 + (20,) * 6 + (30,) * 5
    ]
    data_dir = write_tables(
        tmp_path,
        activity_logs=[
            (id, "in", vehicle, at(), lot) for id, (vehicle, lot) in enumerate(visits)
        ],
    )
    predictions = rows(
        next_lot_prediction(spark, str(data_dir)).where("vehicle_id = 99")
    )
    assert predictions == [(99, 1, 1), (99, 2, 30), (99, 3, 20)]


def test_demand_forecast_counts_empty_weeks_as_zero_and_ignores_outlier_dates(
    spark, tmp_path
):
    weeks_ago = {
        1: [20] * 10,
        2: [*range(1, 21)] * 10,
        3: [*range(1, 5)] * 10,
        4: [*range(1, 5)] * 10 + [54, 2800],
    }
    entries = [
        (lot, FORECAST_START - timedelta(weeks=week))
        for lot, weeks in weeks_ago.items()
        for week in weeks
    ]
    data_dir = write_tables(
        tmp_path,
        activity_logs=[
            (id, "in", 2, time, lot) for id, (lot, time) in enumerate(entries)
        ],
    )
    weekly_totals = dict(
        rows(
            hourly_demand_forecast(spark, str(data_dir))
            .groupBy("parking_lot_id")
            .sum("forecast")
        )
    )
    assert weekly_totals == pytest.approx({1: 0.5, 2: 10, 3: 10, 4: 10}, rel=0.1)
    assert weekly_totals[4] == pytest.approx(weekly_totals[3], abs=0.01)


def test_occupancy_forecast_forward_fills_readings_across_long_gaps(spark, tmp_path):
    states = [
        ("in", FORECAST_START - timedelta(weeks=1000)),
        ("out", FORECAST_START - timedelta(weeks=100)),
    ]
    messages = [
        (seq, time, None, sensor_reading_json("a", state, time))
        for seq, (state, time) in enumerate(states)
    ]
    data_dir = write_tables(
        tmp_path, sensors=[("a", 7, True, None)], sensor_messages=messages
    )
    forecasts = rows(
        space_occupancy_forecast(spark, str(data_dir)), "forecast_at", "probability"
    )
    assert forecasts[-1][1] == pytest.approx(0.9, abs=0.001)
