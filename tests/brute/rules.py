"""Metrics and cleaning rules for a single trip, represented as a time-ordered list of readings."""

import math
from functools import lru_cache
from itertools import groupby

from tests.brute.basics import seconds_between

MIN_SPEED = 10 / 1.60934


def great_circle_metres(lat1, lon1, lat2, lon2):
    """Compute the great-circle distance from the chord length, independently of the haversine formula."""

    def to_unit_vector(lat, lon):
        lat = math.radians(lat)
        lon = math.radians(lon - lon1)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371008.8
        * math.asin(
            min(
                1, math.dist(to_unit_vector(lat1, lon1), to_unit_vector(lat2, lon2)) / 2
            )
        )
    )


@lru_cache(maxsize=100_000)
def ellipsoid_metres(lat1, lon1, lat2, lon2):
    """Compute the WGS 84 distance with Vincenty's iterative formula, even for very short distances."""
    a, f = 6378137.0, 1 / 298.257223563
    b = a * (1 - f)
    u1, u2 = (math.atan((1 - f) * math.tan(math.radians(lat))) for lat in (lat1, lat2))
    sin1 = math.sin(u1)
    cos1 = math.cos(u1)
    sin2 = math.sin(u2)
    cos2 = math.cos(u2)
    lam = delta_lon = math.radians(lon2 - lon1)
    for _ in range(200):
        sin_s = math.hypot(
            cos2 * math.sin(lam), cos1 * sin2 - sin1 * cos2 * math.cos(lam)
        )
        if sin_s == 0:
            return 0.0
        cos_s = sin1 * sin2 + cos1 * cos2 * math.cos(lam)
        sigma = math.atan2(sin_s, cos_s)
        sin_a = cos1 * cos2 * math.sin(lam) / sin_s
        cos2_a = 1 - sin_a**2
        cos_2sm = cos_s - 2 * sin1 * sin2 / cos2_a if cos2_a else 0.0
        c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
        prev_lam = lam
        lam = delta_lon + (1 - c) * f * sin_a * (
            sigma + c * sin_s * (cos_2sm + c * cos_s * (2 * cos_2sm**2 - 1))
        )
        if abs(lam - prev_lam) < 1e-15:
            break
    u_sq = cos2_a * (a**2 - b**2) / b**2
    coeff_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    coeff_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    inner = cos_s * (2 * cos_2sm**2 - 1) - coeff_b / 6 * cos_2sm * (
        4 * sin_s**2 - 3
    ) * (4 * cos_2sm**2 - 3)
    return b * coeff_a * (sigma - coeff_b * sin_s * (cos_2sm + coeff_b / 4 * inner))


def harsh_event_label(accelerating, braking):
    return (
        "Harsh Acceleration" if accelerating else "Harsh Braking" if braking else "None"
    )


def measure(trip):
    measured = []
    for reading in trip:
        row = dict(reading)
        prev = (
            measured[-1]
            if measured
            else {**row, "gps_speed": 0, "harsh_acceleration": 0, "harsh_braking": 0}
        )
        elapsed_seconds = seconds_between(prev["ts"], row["ts"]) or 1
        coords = prev["lat"], prev["lon"], row["lat"], row["lon"]
        row["haversine"] = (
            great_circle_metres(*coords) / 1609.344 / (elapsed_seconds / 3600)
        )
        row["vincenty"] = (
            ellipsoid_metres(*coords) / 1609.344 / (elapsed_seconds / 3600)
        )
        row["gps_speed"] = (row["haversine"] + row["vincenty"]) / 2
        for prefix in ("", "gps_"):
            acceleration = round(
                (row[f"{prefix}speed"] - prev[f"{prefix}speed"]) / elapsed_seconds, 9
            )
            row[f"{prefix}acceleration"] = acceleration
            row[f"{prefix}g_force"] = round(acceleration * 1609.34 / 3600, 9)
            row[f"{prefix}g_force_g"] = round(acceleration * 1609.34 / 3600 / 9.81, 9)
        lower_speed = min(row["speed"], row["gps_speed"])
        g_forces = (row["g_force_g"], row["gps_g_force_g"])
        row["harsh_acceleration"] = lower_speed > MIN_SPEED and min(g_forces) > 0.3
        row["harsh_braking"] = lower_speed > 0 and max(g_forces) < -0.4
        for flag in ("harsh_acceleration", "harsh_braking"):
            row[f"{flag}_unique"] = row[flag] and not prev[flag]
        row["map_grouping"] = harsh_event_label(
            row["harsh_acceleration"], row["harsh_braking"]
        )
        row["map_grouping_unique"] = harsh_event_label(
            row["harsh_acceleration_unique"], row["harsh_braking_unique"]
        )
        measured.append(row)
    return measured


def is_harsh(row):
    return row["map_grouping"] != "None"


def starts_event(row):
    return row["map_grouping_unique"] != "None"


def blocks(trip, key):
    """Return ``(value, indices)`` for each run of consecutive rows with the same ``key`` value."""
    return [
        (value, list(indices))
        for value, indices in groupby(range(len(trip)), lambda i: key(trip[i]))
    ]


def drop_positions(trip, indices):
    indices = set(indices)
    return [row for i, row in enumerate(trip) if i not in indices]


def false_zeros(trip):
    removed, drop_next_run = [], False
    for run in (
        indices
        for is_zero, indices in blocks(trip, lambda row: row["speed"] <= 0)
        if is_zero
    ):
        starts = [run[0]] if drop_next_run else []
        for i in filter(None, run):
            delta_lat, delta_lon = (
                abs(trip[i][name] - trip[i - 1][name]) for name in ("lat", "lon")
            )
            if max(delta_lat, delta_lon) > 0.0002:
                starts.append(i)
            elif delta_lat > 0 or (delta_lon > 0 and i > run[0]):
                starts.append(i + 1)
        drop_next_run = bool(starts) and starts[0] > run[-1]
        if starts and run[-1] + 1 < len(trip):
            removed += range(starts[0], run[-1] + 1)
    return drop_positions(trip, removed)


def short_zeros(trip):
    removed = []
    for is_zero, run in blocks(trip, lambda row: row["speed"] == 0):
        prev_index, next_index = run[0] - 1, run[-1] + 1
        if is_zero and len(run) <= 2 and prev_index >= 1 and next_index < len(trip):
            if trip[prev_index]["speed"] > 0 and trip[next_index]["speed"] > 0:
                removed += run
    return drop_positions(trip, removed)


def spikes(trip, may_open=lambda row: True):
    removed, spike_start = [], None
    for jump_index in (
        i
        for i in range(2, len(trip))
        if abs(trip[i]["speed"] - trip[i - 1]["speed"]) >= 3
    ):
        if spike_start is not None and jump_index - spike_start <= 3:
            removed += range(spike_start, jump_index)
            spike_start = None
        else:
            spike_start = jump_index if may_open(trip[jump_index]) else None
    return drop_positions(trip, removed)


def frozen_fixes(trip):
    fix_runs = blocks(trip, lambda row: (row["lat"], row["lon"], row["heading"]))
    return drop_positions(
        trip, (indices[1] for _, indices in fix_runs[:-1] if len(indices) == 2)
    )


def gps_jumps(trip):
    def is_implausible(i):
        gps_speed = trip[i]["gps_speed"]
        exceeds_threshold = [
            abs(neighbour["gps_speed"] - gps_speed) > 20
            for neighbour in trip[i - 1 : i + 2 : 2]
        ]
        return trip[i]["speed"] * 1.75 < gps_speed or exceeds_threshold == [True, True]

    return drop_positions(
        trip,
        (i for i in range(1, len(trip)) if is_harsh(trip[i]) and is_implausible(i)),
    )


REMOVAL_RULES = {
    "false_zeros": false_zeros,
    "short_zeros": short_zeros,
    "spikes_1": lambda trip: spikes(measure(trip), is_harsh),
    "frozen_1": frozen_fixes,
    "jumps_1": gps_jumps,
    "spikes_2": lambda trip: spikes(measure(trip)),
    "frozen_2": frozen_fixes,
    "jumps_2": gps_jumps,
}


def clean(trip):
    for rule in REMOVAL_RULES.values():
        trip = rule(trip)
    return measure(trip)
