"""Test sketches against exact counts, models on held-out trips, and hotspot detection on irregular shapes."""

import bisect
import math
import random
from collections import Counter
from datetime import datetime
from statistics import fmean

import numpy as np
import pytest

from kerbline.analytics import harsh, models, sketches
from kerbline.queries import audits, driving
from kerbline.queries.period import TRAINING_CUTOFF
from kerbline.queries.trips import clean_trips
from kerbline.runtime import materialize
from kerbline.sources.tables import read_tables
from tests.brute import expected_rows, rules
from tests.brute.basics import distinct, group_rows
from tests.brute.trips import group_by_cell, hotspots_of, join_trips
from tests.support import assert_same_rows, collect_rows

TRAINING_FILTER = f"pull_out < TIMESTAMP_NTZ '{TRAINING_CUTOFF}'"


@pytest.fixture(params=["odd", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def history(spark, data_root):
    """Return the raw readings, cleaned readings and trips of a dataset large enough for model training."""
    readings_df, trips_df = read_tables(
        spark, str(data_root / "sf0.1"), "trip_readings", "trips"
    )
    return (
        readings_df,
        materialize(clean_trips(spark, str(data_root / "sf0.1"))),
        trips_df,
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    moving_readings = [
        {**row, "hour": row["ts"].hour}
        for row in join_trips(tables, tables.trip_readings)
        if row["speed"] > 0
    ]
    groups = group_rows(moving_readings, "route", "hour", order=["speed"])
    actual = collect_rows(driving.approx_speed_quantiles(spark, tables.folder))
    assert len(actual) == len(groups)
    for row in actual:
        speeds = [
            reading["speed"] for reading in groups[row["route"], row["hour_of_day"]]
        ]
        assert row["readings"] == len(speeds)
        for percentile in (50, 85, 99):
            ranks = range(
                bisect.bisect_left(speeds, row[f"p{percentile}"]) + 1,
                bisect.bisect(speeds, row[f"p{percentile}"]) + 1,
            )
            assert any(
                abs(rank - percentile / 100 * len(speeds)) <= 0.005 * len(speeds) + 1
                for rank in ranks
            )


def test_cell_traffic_is_exact_for_small_cells(spark, tables):
    expected = [
        {"cell_lat": lat, "cell_lon": lon, "readings": len(rows)}
        | {
            "trip_estimate": distinct(rows, "trip_id"),
            "operator_estimate": distinct(rows, "operator_id"),
        }
        for (lat, lon), rows in group_by_cell(
            join_trips(tables, tables.trip_readings)
        ).items()
    ]
    assert_same_rows(driving.approx_cell_traffic(spark, tables.folder), expected)


def test_high_cardinality_cell_estimates_are_accurate_and_ignore_duplicates(spark):
    trips_df = spark.range(90_000).selectExpr(
        "id AS trip_id", "id div 3 AS operator_id"
    )
    readings_df = trips_df.selectExpr("trip_id", "41.3D AS lat", "-52.6D AS lon")
    baseline, with_duplicates = (
        sketches.estimate_cell_traffic(df, trips_df).first()
        for df in (readings_df, readings_df.union(readings_df).repartition(7))
    )
    assert baseline[3:] == pytest.approx((90_000, 30_000), rel=0.05)
    assert with_duplicates[3:] == baseline[3:]


def assert_finds_frequent_items(actual, exact_counts):
    total = exact_counts.total()
    estimates = {row["status"]: row["count_estimate"] for row in actual}
    assert {row["total_rows"] for row in actual} == {total}
    assert {
        status for status, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for status, estimate in estimates.items():
        assert exact_counts[status] >= 0.004 * total
        assert abs(estimate - exact_counts[status]) <= 0.001 * total


def test_finds_frequent_statuses(spark, tables):
    exact_counts = Counter(
        row["status"]
        for row in expected_rows("parse_log_lines", tables)
        if row["status"]
    )
    assert_finds_frequent_items(
        collect_rows(audits.approx_frequent_statuses(spark, tables.folder)),
        exact_counts,
    )


def test_finds_frequent_statuses_when_cardinality_exceeds_sketch_capacity(spark):
    status_expr = """CASE WHEN id % 200 = 1 THEN 'just in' WHEN id % 256 = 2 THEN 'just out'
                     WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END"""
    records_df = spark.range(400_000).selectExpr(f"{status_expr} AS status")
    assert_finds_frequent_items(
        collect_rows(sketches.find_frequent_statuses(records_df)),
        Counter(records_df.toArrow()["status"].to_pylist()),
    )


def test_finds_long_and_branching_hotspots(spark):
    rng = random.Random(5)
    zigzag = {(n % 2 - 50, -n) for n in range(5000)}
    scattered = {(rng.randrange(25), rng.randrange(25)) for _ in range(300)}
    cells = [(lat, lon, 10, 1, 1) for lat, lon in zigzag | scattered] + [
        (999, 999, 10**7, 0, 0)
    ]
    schema = "cell_lat long, cell_lon long, readings long, acceleration_events long, braking_events long"
    cells_df = spark.createDataFrame(cells, schema)
    assert_same_rows(harsh.find_hotspots(cells_df), hotspots_of(collect_rows(cells_df)))


def assert_compact_ordered_clusters(operators):
    points = np.array(
        [[row[name] for name in models.STYLE_FEATURES] for row in operators]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["style_group"] - 1 for row in operators])
    assert set(labels) == {0, 1, 2}
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(3)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert squared_distances.min(axis=1).sum() <= 0.7 * (points**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_driving_style_clusters_and_features(spark, tables):
    result_df = driving.driving_style_groups(spark, tables.folder)
    cleaned_rows = join_trips(tables, expected_rows("clean_trips", tables))
    expected = [
        {
            "operator_id": operator_id,
            "mean_speed": fmean(row["speed"] for row in rows),
            "mean_abs_acceleration": fmean(abs(row["acceleration"]) for row in rows),
            "events_per_1000": 1000 * fmean(map(rules.starts_event, rows)),
        }
        for operator_id, rows in group_rows(cleaned_rows, "operator_id").items()
        if len(rows) >= 100
    ]
    assert_same_rows(result_df.drop("style_group"), expected)
    assert_compact_ordered_clusters(collect_rows(result_df))


def test_driving_style_clusters_are_independent_of_partitioning(history):
    _, cleaned_df, trips_df = history
    assignments = collect_rows(models.cluster_driving_styles(cleaned_df, trips_df))
    assert_compact_ordered_clusters(assignments)
    assert_same_rows(
        models.cluster_driving_styles(cleaned_df.repartition(7), trips_df), assignments
    )


@pytest.mark.parametrize("operators", [0, 1, 2])
def test_cluster_count_is_capped_by_operator_count(history, operators):
    _, cleaned_df, trips_df = history
    subset_df = trips_df.selectExpr("trip_id", "trip_id % 3 AS operator_id").where(
        f"operator_id < {operators}"
    )
    cluster_ids = sorted(
        row.style_group
        for row in models.cluster_driving_styles(cleaned_df, subset_df).collect()
    )
    assert cluster_ids == list(range(1, operators + 1))


def test_event_model_beats_fleet_rate_baseline_on_held_out_trips(history):
    _, cleaned_df, trips_df = history
    predictions = collect_rows(
        models.predict_harsh_events(cleaned_df, trips_df, TRAINING_CUTOFF)
    )
    train_df = cleaned_df.join(trips_df.where(TRAINING_FILTER), "trip_id")
    fleet_rate = train_df.selectExpr("avg(int(map_grouping_unique != 'None'))").first()[
        0
    ]

    def poisson_deviance(predict):
        pairs = ((row["events"], predict(row)) for row in predictions)
        return 2 * sum(
            (y_true and y_true * math.log(y_true / y_pred)) - (y_true - y_pred)
            for y_true, y_pred in pairs
        )

    assert poisson_deviance(lambda row: row["expected_events"]) < poisson_deviance(
        lambda row: fleet_rate * row["readings"]
    )


def test_speed_model_beats_fleet_mean_baseline_without_data_leakage(history):
    readings_df, _, trips_df = history
    predictions_df = models.predict_trip_speed(readings_df, trips_df, TRAINING_CUTOFF)
    train_df = (
        readings_df.where("speed > 0")
        .join(trips_df.where(TRAINING_FILTER), "trip_id")
        .groupBy("trip_id")
        .avg("speed")
    )
    fleet_mean = fmean(row[1] for row in train_df.collect())
    rmse_exprs = (
        f"sqrt(avg(pow(mean_speed - {prediction}, 2)))"
        for prediction in ("expected_speed", fleet_mean)
    )
    model_rmse, baseline_rmse = predictions_df.selectExpr(*rmse_exprs).first()
    assert model_rmse <= 0.85 * baseline_rmse

    perturbed_df = readings_df.join(trips_df, "trip_id").selectExpr(
        "trip_id", f"if({TRAINING_FILTER}, speed, speed * 3) AS speed"
    )
    assert_same_rows(
        models.predict_trip_speed(perturbed_df, trips_df, TRAINING_CUTOFF).drop(
            "mean_speed"
        ),
        predictions_df.drop("mean_speed"),
    )


def test_models_predict_without_training_data(history):
    readings_df, cleaned_df, trips_df = history
    events = collect_rows(
        models.predict_harsh_events(cleaned_df, trips_df, datetime(2000, 1, 1))
    )
    speeds = collect_rows(
        models.predict_trip_speed(readings_df, trips_df, datetime(2000, 1, 1))
    )
    assert events and all(0 < row["expected_events"] < math.inf for row in events)
    assert speeds and all(0 <= row["expected_speed"] < math.inf for row in speeds)
