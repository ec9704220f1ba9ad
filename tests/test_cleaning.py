"""Tests for the cleaning rules, using hand-computed cases and exhaustively generated short sequences."""

from datetime import datetime, timedelta
from itertools import product

import pytest

from kerbline.operators.anomalies import Cleaner
from kerbline.operators.cleaning import (
    READING_COLUMNS,
    apply_trip_steps,
    clean_trips,
    clean_until_stable,
)
from kerbline.operators.kinematics import HarshLimits
from kerbline.sources.tables import SCHEMAS
from tests.brute import expected_rows, rules
from tests.brute.basics import Tables
from tests.brute.logs import changed
from tests.support import assert_same_rows, make_df, collect_rows

CLEANER = Cleaner()


def make_trip(trip_id, speeds, lat_offsets=None, lon_offsets=None):
    zero_offsets = [0] * len(speeds)
    return [
        dict(
            zip(
                READING_COLUMNS,
                [
                    trip_id,
                    datetime(2024, 4, 1) + timedelta(seconds=n),
                    41.0 + lat,
                    5.0 + lon,
                    0.0,
                    1.0 * speed,
                ],
            )
        )
        for n, (speed, lat, lon) in enumerate(
            zip(speeds, lat_offsets or zero_offsets, lon_offsets or zero_offsets)
        )
    ]


def apply_rule(spark, rule, trips):
    return apply_trip_steps(
        make_df(
            spark, [row for rows in trips for row in rows], SCHEMAS["trip_readings"]
        ),
        rule,
    )


def get_removed_positions(spark, rule, *cases):
    """Return the indices of the readings that ``rule`` removes from each case."""
    trips = [make_trip(trip_id, *case) for trip_id, case in enumerate(cases)]
    retained_keys = {
        (row["trip_id"], row["ts"])
        for row in collect_rows(apply_rule(spark, rule, trips))
    }
    return [
        [
            n
            for n, row in enumerate(rows)
            if (row["trip_id"], row["ts"]) not in retained_keys
        ]
        for rows in trips
    ]


def test_drops_short_zero_speed_runs(spark):
    cases = [5, 5, 0, 0, 5], [5, 0, 5], [5, 5, 0, 0, 0, 5], [5, 5, 0], [5, -1, 0, 5]
    assert get_removed_positions(spark, CLEANER.drop_short_zeros, *zip(cases)) == [
        [2, 3],
        [],
        [],
        [],
        [],
    ]


def test_drop_spikes_pairs_speed_jumps_from_third_reading(spark):
    cases = (
        [10, 10, 10, 20, 20, 10],
        [10, 10, 10, 20, 20, 20, 20, 10],
        [10, 20, 10],
        [10, 10, 13, 10, 13, 10, 13],
    )
    assert get_removed_positions(spark, CLEANER.drop_spikes, *zip(cases)) == [
        [3, 4],
        [],
        [],
        [2, 4],
    ]


def test_drops_frozen_fixes_only_in_runs_of_two(spark):
    cases = [
        ([9] * len(fixes), fixes)
        for fixes in ([0, 1, 1, 2], [0, 1, 1], [0, 1, 1, 1, 2], [0, 0, 1])
    ]
    assert get_removed_positions(spark, CLEANER.drop_frozen_fixes, *cases) == [
        [2],
        [],
        [],
        [1],
    ]


def test_drops_false_zero_speeds(spark):
    large_move = [5, 0, 0, 5], [0, 0.001, 0.001, 0.001]
    small_move = [5, 0, 0, 5], [0, 0.0001, 0.0001, 0.0001]
    carried_to_next_run = [5, 0, 5, 0, 0, 5, 0, 5], [0] + [0.0001] * 7
    parked = [5, 0, 0], [0, 0.001, 0.002]
    cases = large_move, small_move, carried_to_next_run, parked
    assert get_removed_positions(spark, CLEANER.drop_false_zeros, *cases) == [
        [1, 2],
        [2],
        [3, 4],
        [],
    ]


def test_drop_false_zeros_matches_brute_force_on_all_short_trips(spark):
    step_options = [
        (5, 0, 0),
        (0, 0, 0),
        (0, 0.00001, 0),
        (0, 0, 0.00001),
        (0, 0.001, 0),
    ]
    trips = []
    for trip_id, steps in enumerate(product(step_options, repeat=6)):
        speeds, lat_deltas, lon_deltas = zip(*steps)
        trips.append(
            make_trip(
                trip_id,
                speeds,
                *(
                    [sum(deltas[: n + 1]) for n in range(6)]
                    for deltas in (lat_deltas, lon_deltas)
                )
            )
        )
    assert_same_rows(
        apply_rule(spark, CLEANER.drop_false_zeros, trips),
        [row for rows in trips for row in rules.false_zeros(rows)],
    )


def test_drop_spikes_matches_brute_force_on_all_short_trips(spark):
    trips = [
        make_trip(trip_id, speeds)
        for trip_id, speeds in enumerate(product([10, 13], repeat=11))
    ]
    assert_same_rows(
        apply_rule(spark, CLEANER.drop_spikes, trips),
        [row for rows in trips for row in rules.spikes(rows)],
    )


@pytest.mark.parametrize(
    ("braking_g", "labels"), [(0.4, {"None"}), (0.2, {"None", "Harsh Braking"})]
)
def test_harsh_braking_threshold_is_configurable(spark, braking_g, labels):
    braking_df = make_df(
        spark,
        make_trip(1, [30, 30, 30, 24], [0, 0.00012, 0.00024, 0.000336]),
        SCHEMAS["trip_readings"],
    )
    cleaned_df = clean_trips(
        braking_df, Cleaner(harsh=HarshLimits(braking_g=braking_g))
    )
    assert {row["map_grouping"] for row in collect_rows(cleaned_df)} == labels


def test_steep_speed_ramp_needs_multiple_passes_to_converge(spark):
    speeds = [10, *range(10, 210, 4)]
    rows = make_trip(1, speeds, [n * 1e-5 for n in range(len(speeds))]) + make_trip(
        2, [5, 5, 5], [0, 1e-5, 2e-5]
    )
    expected = expected_rows(
        "clean_until_stable", changed(Tables("unused"), trip_readings=rows)
    )
    assert {row["extra_runs"] for row in expected} == {0, 5}
    assert_same_rows(
        clean_until_stable(make_df(spark, rows, SCHEMAS["trip_readings"])), expected
    )
