"""Tests for model accuracy on held-out data and for the absence of target leakage."""

import json
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from straphanger.models import bus_delay, missing_loads, peak_load, station_clusters
from straphanger.plans import forecasts
from straphanger.plans import sql_terms as sql
from tests.awkward import write_table
from tests.builders import at, bus_trip, collect_column, table, trip
from tests.compare import assert_same_rows, run_sql, read_table_rows

FIRST_SCORED_DATE = date(2024, 3, 18)
IS_SCORED = f"service_date >= DATE '{FIRST_SCORED_DATE}'"


def mean_absolute_error(pdf, prediction_col, label_col):
    return (pdf[prediction_col] - pdf[label_col]).abs().mean()


def write_modified_copy(data_dir, output_dir, table_name, mutate):
    """Copy a trips table, applying ``mutate(row, position, entry)`` to every stop entry."""
    trips = read_table_rows(data_dir, table_name)
    for row in trips:
        for position, entry in enumerate(row["stops"], 1):
            mutate(row, position, entry)
    write_table(output_dir, table_name, trips)
    return str(output_dir)


def fill_later_trips(row, position, entry):
    if row["service_date"] >= FIRST_SCORED_DATE:
        entry["load"] = 500


def test_peak_forecast_beats_baseline_without_target_leakage(spark, data_dir, tmp_path):
    forecast = forecasts.peak_load_forecast(spark, data_dir)
    pdf = forecast.toPandas()
    baseline_error = mean_absolute_error(pdf, "baseline_peak", "actual_peak")
    assert (
        mean_absolute_error(pdf, "predicted_peak", "actual_peak")
        <= 0.8 * baseline_error
    )

    modified_dir = write_modified_copy(
        data_dir, tmp_path, "stored_trips", fill_later_trips
    )
    rerun_forecast = forecasts.peak_load_forecast(spark, modified_dir)
    assert_same_rows(rerun_forecast.drop("actual_peak"), forecast.drop("actual_peak"))


def test_peak_forecast_covers_all_trips_in_scoring_period(spark, awkward_dir):
    query = f"""SELECT trip_no, peak_load, coalesce(
            avg(peak_load) FILTER (NOT {IS_SCORED}) OVER (PARTITION BY mode, line),
            avg(peak_load) FILTER (NOT {IS_SCORED}) OVER ())
        FROM {sql.TRIPS} QUALIFY {IS_SCORED}"""
    forecast = forecasts.peak_load_forecast(spark, awkward_dir)
    assert_same_rows(forecast.drop("predicted_peak"), run_sql(query, awkward_dir)[1])
    assert all(0 <= peak < 1000 for peak in collect_column(forecast, "predicted_peak"))


def test_crowding_classifier_meets_auc_threshold_without_target_leakage(
    spark, data_dir, tmp_path
):
    forecast = forecasts.bus_crowding_classifier(spark, data_dir)
    query = f"""SELECT trip_no, 4 * peak_load > 3 * capacity FROM {sql.BUS_TRIPS}
        WHERE capacity > 0 AND {IS_SCORED}"""
    assert_same_rows(forecast.drop("probability"), run_sql(query, data_dir)[1])

    pdf = forecast.toPandas()
    assert pdf.probability.between(0, 1).all()
    probabilities = pdf.probability.to_numpy()
    margins = np.subtract.outer(probabilities[pdf.crowded], probabilities[~pdf.crowded])
    assert (np.sign(margins).mean() + 1) / 2 >= 0.75

    modified_dir = write_modified_copy(
        data_dir, tmp_path, "stored_bus_trips", fill_later_trips
    )
    rerun_forecast = forecasts.bus_crowding_classifier(spark, modified_dir)
    assert_same_rows(rerun_forecast.drop("crowded"), forecast.drop("crowded"))


def test_delay_forecast_beats_midway_delay_baseline(spark, data_dir):
    forecast = forecasts.bus_delay_forecast(spark, data_dir)
    query = f"""SELECT trip_no, delays[len(delays) // 2], delays[-1] FROM (
        SELECT trip_no, list(delay ORDER BY position) AS delays
        FROM (SELECT *, {sql.DELAY} AS delay FROM {sql.BUS_ENTRIES})
        WHERE delay IS NOT NULL AND {IS_SCORED} GROUP BY trip_no HAVING count(*) >= 4)"""
    assert_same_rows(forecast.drop("predicted_delay"), run_sql(query, data_dir)[1])
    pdf = forecast.toPandas()
    midway_error = mean_absolute_error(pdf, "midway_delay", "final_delay")
    assert mean_absolute_error(pdf, "predicted_delay", "final_delay") < midway_error


def test_delay_forecast_ignores_second_half_of_trip(spark, awkward_dir, tmp_path):
    forecasts.bus_delay_forecast(spark, awkward_dir, output_dir=str(tmp_path))
    on_time_trip = bus_trip([0] * 6, route="unseen")
    delayed_trip = bus_trip([0] * 3 + [100] * 3, route="unseen")
    for entry in delayed_trip["stops"][3:]:
        entry["actual_time"] = "09:00:00"
    trips = table(spark, "stored_bus_trips", [on_time_trip, delayed_trip])
    first, second = collect_column(
        bus_delay.forecast_bus_delay(trips, str(tmp_path)), "predicted_delay"
    )
    assert np.isfinite(first) and first == second


def test_imputed_loads_beat_line_mean_without_target_leakage(spark, data_dir, tmp_path):
    query = f"""SELECT trip_no, position, load, avg(load) FILTER ((trip_no + position) % 20 > 0)
            OVER (PARTITION BY mode, line)
        FROM {sql.ENTRIES} QUALIFY load IS NULL OR (trip_no + position) % 20 = 0"""
    _, expected = run_sql(query, data_dir)
    estimates = forecasts.impute_missing_loads(spark, data_dir)
    assert_same_rows(estimates.drop("estimated_load"), [row[:3] for row in expected])
    line_mean_error = np.mean(
        [abs(load - mean) for *_, load, mean in expected if load is not None]
    )
    assert (
        mean_absolute_error(estimates.toPandas(), "estimated_load", "actual_load")
        <= line_mean_error / 2
    )

    def overwrite_holdout_load(row, position, entry):
        if (row["trip_no"] + position) % 20 == 0:
            entry["load"] = 500

    modified_dir = write_modified_copy(
        data_dir, tmp_path, "stored_trips", overwrite_holdout_load
    )
    rerun_estimates = forecasts.impute_missing_loads(spark, modified_dir)
    assert_same_rows(rerun_estimates.drop("actual_load"), estimates.drop("actual_load"))


def test_models_default_to_zero_without_training_data(spark, tmp_path):
    trips = table(spark, "stored_trips", [trip("AB", [None, None])])
    estimates = missing_loads.impute_with_holdout(trips, str(tmp_path))
    assert collect_column(estimates, "estimated_load") == [0.0, 0.0]
    assert collect_column(
        peak_load.with_baseline_peak(trips, trips.limit(0)), "baseline_peak"
    ) == [0.0]


@pytest.mark.parametrize(("load", "probability"), [(0, 0.0), (100, 1.0)])
def test_classifier_trained_on_single_class_predicts_that_class(
    spark, tmp_path, load, probability
):
    buses = table(spark, "stored_bus_trips", [bus_trip([load])] * 600)
    peak_load.train_bus_crowding(buses, str(tmp_path))
    forecast = peak_load.forecast_bus_crowding(buses, str(tmp_path))
    assert set(collect_column(forecast, "probability")) == {probability}


@pytest.mark.parametrize("count", [1, 12])
def test_small_training_set_fits_full_model_on_all_examples(spark, tmp_path, count):
    rows = [trip("A", [20 + 200 * (i % 2)], line=f"T{i % 2}") for i in range(count)]
    trips = table(spark, "stored_trips", rows)
    peak_load.train_peak_load(trips, str(tmp_path))
    params = json.loads((tmp_path / "parameters.json").read_text())
    assert params["examples"] == count and len(params["weights"]) == 4
    predicted = collect_column(
        peak_load.forecast_peak_load(trips, str(tmp_path)), "predicted_peak"
    )
    assert predicted == pytest.approx(
        sorted(row["stops"][0]["load"] for row in rows), abs=15
    )


def test_delay_model_learns_systematic_delay_and_ignores_outlier(spark, tmp_path):
    rows = [bus_trip([0] * 4) for _ in range(40)]
    for i, row in enumerate(rows):
        row["stops"][-1]["actual_time"] = f"08:13:{i:02}" if i else "14:00:00"
    trips = table(spark, "stored_bus_trips", rows)
    bus_delay.train_bus_delay(trips, str(tmp_path))
    predicted = collect_column(
        bus_delay.forecast_bus_delay(trips, str(tmp_path)), "predicted_delay"
    )
    assert predicted == pytest.approx([620] * 40, abs=10)


def test_scoring_requires_trained_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no trained model"):
        peak_load.forecast_peak_load(table(spark, "stored_trips", []), str(tmp_path))


def test_stations_are_assigned_to_nearest_centroid(spark, data_dir, tmp_path):
    loads = defaultdict(lambda: np.zeros(24))
    call_counts = Counter()
    for entry in (
        stop
        for row in read_table_rows(data_dir, "stored_trips")
        for stop in row["stops"]
    ):
        if None not in (entry["stop"], entry["call_time"], entry["load"]):
            loads[entry["stop"]][entry["call_time"].hour] += entry["load"]
            call_counts[entry["stop"]] += 1

    pdf = forecasts.station_demand_clusters(
        spark, data_dir, output_dir=str(tmp_path)
    ).toPandas()
    assert set(pdf.station) == {
        name for name in loads if call_counts[name] >= 20 and loads[name].any()
    }
    profiles = np.array([loads[name] / loads[name].sum() for name in pdf.station])
    assert (profiles.argmax(axis=1) == pdf.busiest_hour).all()

    centroids = np.array(
        [profiles[pdf.cluster == cluster].mean(axis=0) for cluster in range(6)]
    )
    stored_profiles = spark.read.parquet(str(tmp_path / "cluster_profiles"))
    assert np.allclose(
        collect_column(stored_profiles, "mean_profile", "cluster"), centroids
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(distances[pdf.index, pdf.cluster], pdf.distance)
    assert (distances.argmin(axis=1) == pdf.cluster).mean() >= 0.95
    assert (pdf.distance**2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("hours", [[], [7, 7], [7] * 200 + [8, 9, 10, 11, 12]])
def test_cluster_count_matches_distinct_profile_count(spark, hours):
    rows = [
        trip([f"station {i}"], times=[at(f"{hour:02}:00")])
        for i, hour in enumerate(hours)
    ]
    profiles = station_clusters.build_demand_profiles(
        table(spark, "stored_trips", rows), min_calls=1
    )
    stations = station_clusters.cluster_stations(profiles).stations
    assert set(collect_column(stations, "cluster")) == set(range(len(set(hours))))
