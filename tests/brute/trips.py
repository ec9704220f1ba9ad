"""Reference implementations of the queries on ``trip_readings`` and ``trips``."""

import math
from datetime import timedelta
from fractions import Fraction
from functools import cache
from itertools import pairwise, product

from tests.brute import rules
from tests.brute.basics import (
    distinct,
    group_rows,
    select_columns,
    report_columns,
    seconds_between,
    speed_cap,
)

READING_COLUMNS = "trip_id ts lat lon heading speed"
FLAG_COLUMNS = " ".join(
    f"{name} {name}_unique"
    for name in ("harsh_acceleration", "harsh_braking", "map_grouping")
)


@cache
def _raw_readings_by_trip(t):
    return group_rows(t.trip_readings, "trip_id", order=["ts"])


@cache
def _measured_readings_by_trip(t):
    return {
        trip_id: rules.measure(trip)
        for trip_id, trip in _raw_readings_by_trip(t).items()
    }


@cache
def _cleaned_readings_by_trip(t):
    return {
        trip_id: rules.clean(trip) for trip_id, trip in _raw_readings_by_trip(t).items()
    }


@cache
def _trips_by_id(t):
    return {trip["trip_id"]: trip for trip in t.trips}


def _rows(t, columns, rule=list):
    return [
        select_columns(row, columns)
        for trip in _measured_readings_by_trip(t).values()
        for row in rule(trip)
    ]


def _event_counts(rows):
    return {
        "acceleration_events": sum(row["harsh_acceleration_unique"] for row in rows),
        "braking_events": sum(row["harsh_braking_unique"] for row in rows),
    }


def _event_rates(rows):
    rate = 1000 * sum(map(rules.starts_event, rows)) / len(rows)
    return {"readings": len(rows), **_event_counts(rows), "events_per_1000": rate}


def _consecutive_pairs(trip):
    return [
        (a, b, seconds_between(a["ts"], b["ts"]))
        for a, b in pairwise(trip)
        if seconds_between(a["ts"], b["ts"]) <= 10
    ]


def group_by_cell(rows):
    rows_with_fix = (row for row in rows if row["lat"] or row["lon"])
    return group_rows(
        (
            {
                **row,
                "cell": (math.floor(row["lat"] * 1000), math.floor(row["lon"] * 1000)),
            }
            for row in rows_with_fix
        ),
        "cell",
    )


def join_trips(t, rows):
    """Inner join the rows to ``trips`` on ``trip_id``."""
    return [
        {**row, **_trips_by_id(t)[row["trip_id"]]}
        for row in rows
        if row["trip_id"] in _trips_by_id(t)
    ]


def trip_acceleration(t):
    return _rows(t, "trip_id ts speed acceleration g_force g_force_g")


def gps_speeds(t):
    return _rows(
        t,
        "trip_id ts haversine vincenty gps_speed gps_acceleration gps_g_force gps_g_force_g",
    )


def harsh_flags(t):
    return _rows(t, f"trip_id ts {FLAG_COLUMNS}")


def stream_harsh_alerts(t):
    event_starts = (
        row
        for trip in _measured_readings_by_trip(t).values()
        for row in trip
        if rules.starts_event(row)
    )
    return [
        {
            **select_columns(row, "trip_id ts lat lon speed g_force_g"),
            "kind": row["map_grouping_unique"],
        }
        for row in event_starts
    ]


def drop_false_zero_speeds(t):
    return _rows(t, READING_COLUMNS, rules.false_zeros)


def drop_short_zero_runs(t):
    return _rows(t, READING_COLUMNS, rules.short_zeros)


def drop_speed_spikes(t):
    return _rows(t, READING_COLUMNS, rules.spikes)


def drop_harsh_spikes(t):
    return _rows(t, READING_COLUMNS, lambda trip: rules.spikes(trip, rules.is_harsh))


def drop_frozen_fixes(t):
    return _rows(t, READING_COLUMNS, rules.frozen_fixes)


def drop_gps_jumps(t):
    return _rows(t, READING_COLUMNS, rules.gps_jumps)


def clean_trips(t):
    return [row for trip in _cleaned_readings_by_trip(t).values() for row in trip]


def clean_until_stable(t):
    for trip in _cleaned_readings_by_trip(t).values():
        extra_runs = 0
        while len(
            filtered := rules.gps_jumps(rules.frozen_fixes(rules.spikes(trip)))
        ) < len(trip):
            trip = rules.measure(filtered)
            extra_runs = extra_runs + 1
        for row in trip:
            yield {
                **select_columns(
                    row, f"{READING_COLUMNS} harsh_acceleration harsh_braking"
                ),
                "extra_runs": extra_runs,
            }


def cleaning_funnel(t):
    for trip_id, trip in _measured_readings_by_trip(t).items():
        counts = {
            "trip_id": trip_id,
            "raw_rows": len(trip),
            "events_before": sum(map(rules.starts_event, trip)),
        }
        for name, rule in rules.REMOVAL_RULES.items():
            count_before, trip = len(trip), rule(trip)
            counts[name] = count_before - len(trip)
        yield {
            **counts,
            "kept_rows": len(trip),
            "events_after": sum(map(rules.starts_event, rules.measure(trip))),
        }


def cap_speeds_by_class(t):
    for row in join_trips(t, t.trip_readings):
        if row["speed"] <= (cap := speed_cap(row["bus_id"])):
            yield {
                **select_columns(row, "trip_id ts bus_id speed"),
                "vehicle_class": "express" if cap == 60 else "local",
            }


def depot_hour_features(t):
    for row in t.trip_readings:
        depot_code = _trips_by_id(t).get(row["trip_id"], {}).get("uts_depot")
        yield {
            **select_columns(row, "trip_id ts"),
            **report_columns(t, depot_code, row["ts"]),
        }


def harsh_events(t):
    for trip_id, trip in _cleaned_readings_by_trip(t).items():
        for kind, indices in rules.blocks(trip, lambda row: row["map_grouping"]):
            if kind != "None":
                rows = [trip[i] for i in indices]
                yield {
                    **select_columns(rows[0], "trip_id lat lon speed"),
                    **{
                        name: _trips_by_id(t).get(trip_id, {}).get(name)
                        for name in ("bus_id", "operator_id", "route")
                    },
                    "kind": kind,
                    "start_ts": rows[0]["ts"],
                    "end_ts": rows[-1]["ts"],
                    "row_count": len(rows),
                    "peak_g": max((row["g_force_g"] for row in rows), key=abs),
                }


def harsh_event_context(t):
    for trip_id, trip in _cleaned_readings_by_trip(t).items():
        cleaned_timestamps = {row["ts"] for row in trip}
        raw_by_ts = {row["ts"]: row for row in _raw_readings_by_trip(t)[trip_id]}
        for event, offset in product(filter(rules.starts_event, trip), range(-5, 6)):
            if row := raw_by_ts.get(event["ts"] + timedelta(seconds=offset)):
                context = {
                    "event_ts": event["ts"],
                    "kind": event["map_grouping_unique"],
                    "offset_seconds": offset,
                }
                yield {
                    **select_columns(row, "trip_id ts lat lon speed"),
                    **context,
                    "survived": row["ts"] in cleaned_timestamps,
                }


def operator_scorecard(t):
    logged_trips = [
        trip for trip in t.trips if trip["trip_id"] in _cleaned_readings_by_trip(t)
    ]
    logged_trips = [
        {
            **trip,
            "week": trip["pull_out"].date() - timedelta(trip["pull_out"].weekday()),
        }
        for trip in logged_trips
    ]
    scores, rates = {}, {}
    for key, trips in group_rows(logged_trips, "operator_id", "week").items():
        cleaned = [_cleaned_readings_by_trip(t)[trip["trip_id"]] for trip in trips]
        event_counts = _event_counts([row for trip in cleaned for row in trip])
        logged_seconds = sum(
            duration for trip in cleaned for _, _, duration in _consecutive_pairs(trip)
        )
        scores[key] = {
            "trip_count": len(trips),
            "logged_seconds": logged_seconds,
            **event_counts,
        }
        if logged_seconds:
            rates[key] = Fraction(3600 * sum(event_counts.values()), logged_seconds)
    for (operator, week), score in scores.items():
        rate, previous_rate = rates.get((operator, week)), rates.get(
            (operator, week - timedelta(7))
        )
        week_rates = [
            other_rate
            for (_, other_week), other_rate in rates.items()
            if other_week == week
        ]
        yield {
            "operator_id": operator,
            "week_start": week,
            **score,
            "events_per_hour": None if rate is None else float(rate),
            "week_rank": (
                None
                if rate is None
                else 1 + sum(other_rate > rate for other_rate in week_rates)
            ),
            "previous_rate": None if previous_rate is None else float(previous_rate),
        }


def harsh_events_by_hour(t):
    rows = []
    for row in clean_trips(t):
        columns = report_columns(
            t, _trips_by_id(t).get(row["trip_id"], {}).get("uts_depot"), row["ts"]
        )
        rows.append(
            {
                **row,
                "division": columns["division"] or "Unknown",
                "hour": row["ts"].hour,
            }
        )
    for (division, hour), group in group_rows(rows, "division", "hour").items():
        yield {
            "division": division,
            "hour_of_day": hour,
            "trip_count": distinct(group, "trip_id"),
            **_event_rates(group),
        }


def harsh_event_map(t):
    for (lat, lon), rows in group_by_cell(clean_trips(t)).items():
        event_trips = distinct(filter(rules.starts_event, rows), "trip_id")
        yield {
            "cell_lat": lat,
            "cell_lon": lon,
            "event_trips": event_trips,
            **_event_rates(rows),
        }


def hotspots_of(cells):
    event_counts = {
        (cell["cell_lat"], cell["cell_lon"]): cell["acceleration_events"]
        + cell["braking_events"]
        for cell in cells
    }
    overall_rate = Fraction(
        sum(event_counts.values()), sum(cell["readings"] for cell in cells) or 1
    )
    hot_cells = {
        key
        for cell, (key, n) in zip(cells, event_counts.items())
        if n >= 2 and Fraction(n, cell["readings"]) >= 2 * overall_rate
    }
    while hot_cells:
        anchor = min(hot_cells)
        component = [anchor]
        hot_cells.remove(anchor)
        for lat, lon in component:
            neighbours = hot_cells & set(
                product(range(lat - 1, lat + 2), range(lon - 1, lon + 2))
            )
            hot_cells -= neighbours
            component += neighbours
        totals = {
            "hotspot_cells": len(component),
            "hotspot_events": sum(map(event_counts.get, component)),
        }
        for lat, lon in component:
            location = {
                "cell_lat": lat,
                "cell_lon": lon,
                "anchor_lat": anchor[0],
                "anchor_lon": anchor[1],
            }
            yield {**location, "events": event_counts[lat, lon], **totals}


def harsh_hotspots(t):
    return hotspots_of(list(harsh_event_map(t)))


def harsh_threshold_sweep(t):
    kinds = (("Harsh Acceleration", rules.MIN_SPEED, 1), ("Harsh Braking", 0, -1))
    for (kind, min_speed, sign), percent in product(kinds, range(20, 55, 5)):
        wheel_rows = [
            row
            for row in clean_trips(t)
            if row["speed"] > min_speed and sign * row["g_force_g"] > percent / 100
        ]
        confirmed_rows = [
            row
            for row in wheel_rows
            if row["gps_speed"] > min_speed
            and sign * row["gps_g_force_g"] > percent / 100
        ]
        counts = {
            "wheel_rows": len(wheel_rows),
            "confirmed_rows": len(confirmed_rows),
            "confirmed_trips": distinct(confirmed_rows, "trip_id"),
        }
        yield {"kind": kind, "threshold_percent": percent, **counts}


def trip_summaries(t):
    for trip in t.trips:
        rows = _raw_readings_by_trip(t).get(trip["trip_id"], [])
        yield {
            **select_columns(trip, "trip_id bus_id operator_id"),
            "readings": len(rows),
            "first_ts": rows[0]["ts"] if rows else None,
            "last_ts": rows[-1]["ts"] if rows else None,
            "logged_seconds": sum(
                duration for _, _, duration in _consecutive_pairs(rows)
            ),
            "standing_seconds": sum(
                duration
                for a, b, duration in _consecutive_pairs(rows)
                if a["speed"] == b["speed"] == 0
            ),
            "miles": math.fsum(
                (a["speed"] + b["speed"]) / 2 * duration / 3600
                for a, b, duration in _consecutive_pairs(rows)
            ),
            "max_speed": max((row["speed"] for row in rows), default=None),
        }


def speeding_episodes(t):
    for trip in t.trips:
        cap, episodes = speed_cap(trip["bus_id"]), [[]]
        for row in _raw_readings_by_trip(t).get(trip["trip_id"], []):
            if row["speed"] <= cap or (
                episodes[-1] and seconds_between(episodes[-1][-1]["ts"], row["ts"]) > 10
            ):
                episodes.append([])
            if row["speed"] > cap:
                episodes[-1].append(row)
        for rows in filter(None, episodes):
            span = {
                "start_ts": rows[0]["ts"],
                "end_ts": rows[-1]["ts"],
                "readings": len(rows),
            }
            max_speed = max(row["speed"] for row in rows)
            yield {
                **select_columns(trip, "trip_id bus_id operator_id"),
                **span,
                "speed_cap": cap,
                "max_speed": max_speed,
            }


def speed_sensor_calibration(t):
    one_second_readings = (
        b
        for trip in _measured_readings_by_trip(t).values()
        for _, b, duration in _consecutive_pairs(trip)
        if duration == 1
    )
    moving = (row for row in one_second_readings if row["speed"] > rules.MIN_SPEED)
    inliers = (
        row
        for row in moving
        if row["speed"] <= 1.75 * row["gps_speed"]
        and row["gps_speed"] <= 1.75 * row["speed"]
    )
    for bus_id, rows in group_rows(join_trips(t, inliers), "bus_id").items():
        if len(rows) >= 10:
            gain = sum(row["speed"] * row["gps_speed"] for row in rows) / sum(
                row["gps_speed"] ** 2 for row in rows
            )
            squared_error = sum(
                (row["speed"] - gain * row["gps_speed"]) ** 2 for row in rows
            )
            yield {
                "bus_id": bus_id,
                "readings": len(rows),
                "gain": gain,
                "rmse": math.sqrt(squared_error / len(rows)),
            }
