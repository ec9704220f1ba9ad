"""Reports on harsh driving events by operator, time and location.

``cleaned`` is always the output of :func:`kerbline.operators.cleaning.clean_trips`. Reports that need ordered
per-trip processing take raw readings instead and append their step to the cleaning pass to avoid a shuffle.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.analytics.trips import LOGGED_STEP_SECONDS, with_previous_reading
from kerbline.functions.columns import with_columns, summarize, with_group_aggregates
from kerbline.functions.geo import with_map_cells
from kerbline.operators.anomalies import Cleaner
from kerbline.operators.cleaning import clean_and_apply_steps
from kerbline.operators.components import find_connected_components
from kerbline.operators.features import with_depot
from kerbline.operators.kinematics import (
    HARSH_ACCELERATION,
    HARSH_BRAKING,
    IS_HARSH,
    STARTS_EVENT,
    HarshLimits,
)
from kerbline.operators.ordered import Sequence, apply_ordered_steps
from kerbline.runtime import materialize

CONTEXT_SECONDS = 5
SWEEP_PERCENTS = (20, 25, 30, 35, 40, 45, 50)

_EVENT_COUNTS = {
    "acceleration_events": "count_if(harsh_acceleration_unique)",
    "braking_events": "count_if(harsh_braking_unique)",
}
_EVENT_SUMS = {name: f"sum({name})" for name in _EVENT_COUNTS}
_TOTAL_EVENTS = "(acceleration_events + braking_events)"
_EVENTS_PER_1000 = f"1000 * {_TOTAL_EVENTS} / readings"


def harsh_events(
    readings: DataFrame, trips: DataFrame, cleaner: Cleaner = Cleaner()
) -> DataFrame:
    """Return one row per run of consecutive harsh readings of the same kind, with its start location and peak g-force."""

    def assign_event_start(rows: DataFrame, trip: Sequence) -> DataFrame:
        rows = trip.earlier(
            rows.where(IS_HARSH), "_last_start", "max", f"if({STARTS_EVENT}, ts, NULL)"
        )
        return with_columns(
            rows, start_ts=f"if({STARTS_EVENT}, ts, _last_start)", kind="map_grouping"
        )

    events = summarize(
        clean_and_apply_steps(readings, cleaner, assign_event_start),
        ["trip_id", "start_ts", "kind"],
        end_ts="max(ts)",
        row_count="count(*)",
        peak_g="max_by(g_force_g, abs(g_force_g))",
        **{name: f"min_by({name}, ts)" for name in ("lat", "lon", "speed")},
    )
    events = events.selectExpr(
        "trip_id",
        "start_ts",
        "end_ts",
        "kind",
        "row_count",
        "peak_g",
        "lat",
        "lon",
        "speed",
    )
    return events.join(
        trips.select("trip_id", "bus_id", "operator_id", "route"), "trip_id", "left"
    )


def get_event_context(readings: DataFrame, cleaner: Cleaner = Cleaner()) -> DataFrame:
    """Return the raw readings within ``CONTEXT_SECONDS`` of each event's start, flagging those retained by cleaning.

    Each event is exploded into eleven per-second join keys to avoid a range join.
    """

    def with_retained_timestamps(rows: DataFrame, trip: Sequence) -> DataFrame:
        offsets = range(-CONTEXT_SECONDS, CONTEXT_SECONDS + 1)
        ts_exprs = {
            f"_ts{index}": f"lead(ts, {offset})" for index, offset in enumerate(offsets)
        }
        return with_columns(
            trip.neighbours(rows, **ts_exprs).where(STARTS_EVENT),
            survivors=f"array({', '.join(ts_exprs)})",
        )

    events = clean_and_apply_steps(
        readings, cleaner, with_retained_timestamps
    ).selectExpr(
        "trip_id",
        "ts AS event_ts",
        "map_grouping_unique AS kind",
        "survivors",
        f"explode(sequence({-CONTEXT_SECONDS}, {CONTEXT_SECONDS})) AS offset_seconds",
    )
    join_keys = with_columns(events, ts="event_ts + offset_seconds * INTERVAL 1 SECOND")
    context = with_columns(
        join_keys.join(readings, ["trip_id", "ts"]),
        survived="array_contains(survivors, ts) IS TRUE",
    )
    return context.selectExpr(
        "trip_id",
        "event_ts",
        "ts",
        "kind",
        "offset_seconds",
        "lat",
        "lon",
        "speed",
        "survived",
    )


def operator_scorecard(
    readings: DataFrame, trips: DataFrame, cleaner: Cleaner = Cleaner()
) -> DataFrame:
    """Rank operators each week by harsh events per logged hour, highest first, and include the previous week's rate."""
    cleaned = clean_and_apply_steps(readings, cleaner, with_previous_reading)
    per_trip = summarize(
        cleaned,
        ["trip_id"],
        logged_seconds=f"sum({LOGGED_STEP_SECONDS})",
        **_EVENT_COUNTS,
    )
    trip_weeks = trips.selectExpr(
        "trip_id", "operator_id", "trunc(date(pull_out), 'week') AS week_start"
    )
    scores = summarize(
        per_trip.join(trip_weeks, "trip_id"),
        ["operator_id", "week_start"],
        trip_count="count(*)",
        logged_seconds="sum(logged_seconds)",
        **_EVENT_SUMS,
    )
    scores = materialize(
        with_columns(
            scores,
            events_per_hour=f"try_divide(3600 * {_TOTAL_EVENTS}, logged_seconds)",
        )
    )

    def count_higher_rate_operators(rates: DataFrame, week: Sequence) -> DataFrame:
        return week.earlier(rates, "worse", "sum", "operators")

    # Compute ranks over the distinct rates, splitting a week into blocks if it has too many for one task.
    rates = summarize(
        scores.dropna(), ["week_start", "events_per_hour"], operators="count(*)"
    )
    ranks = apply_ordered_steps(
        with_columns(rates, worst_first="-events_per_hour"),
        ["week_start"],
        ["worst_first"],
        count_higher_rate_operators,
    )
    ranks = ranks.selectExpr(
        "week_start", "events_per_hour", "coalesce(worse, 0) + 1 AS week_rank"
    )
    previous_week_window = (
        Window.partitionBy("operator_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return scores.join(ranks, ["week_start", "events_per_hour"], "left").select(
        *scores.columns,
        "week_rank",
        F.max("events_per_hour").over(previous_week_window).alias("previous_rate"),
    )


def aggregate_events_by_hour(
    cleaned: DataFrame, trips: DataFrame, depots: DataFrame
) -> DataFrame:
    """Count readings, trips and events per division and hour of day. Trips without a division count as ``Unknown``."""
    hourly = summarize(
        cleaned,
        ["trip_id", F.hour("ts").alias("hour_of_day")],
        readings="count(*)",
        **_EVENT_COUNTS,
    )
    enriched = with_depot(
        hourly.join(trips.select("trip_id", "uts_depot"), "trip_id", "left"), depots
    )
    totals = summarize(
        enriched.fillna("Unknown", ["division"]),
        ["division", "hour_of_day"],
        readings="sum(readings)",
        trip_count="count(*)",
        **_EVENT_SUMS,
    )
    return with_columns(totals, events_per_1000=_EVENTS_PER_1000)


def aggregate_events_by_cell(cleaned: DataFrame) -> DataFrame:
    """Compute event counts and events per 1,000 readings for each map cell that has readings."""
    cells = summarize(
        with_map_cells(cleaned),
        ["cell_lat", "cell_lon"],
        readings="count(*)",
        **_EVENT_COUNTS,
        event_trips=f"count(DISTINCT if({STARTS_EVENT}, trip_id, NULL))",
    )
    return with_columns(cells, events_per_1000=_EVENTS_PER_1000)


def find_hotspots(
    cells: DataFrame, min_events: int = 2, min_rate_factor: int = 2
) -> DataFrame:
    """Group high-event-rate cells from :func:`aggregate_events_by_cell` into hotspots by shared edges and corners.

    Each hotspot is identified by its anchor: the cell with the lowest latitude, with ties broken by lowest longitude.
    """
    cells = materialize(
        cells.selectExpr(
            "cell_lat", "cell_lon", "readings", f"{_TOTAL_EVENTS} AS events"
        )
    )
    total_events, total_readings = cells.selectExpr(
        "coalesce(sum(events), 0)", "coalesce(sum(readings), 0)"
    ).first()
    # Cross-multiply as decimals to compare the rates exactly and avoid overflow.
    is_hotspot = f"events >= {min_events} AND events * {total_readings}BD >= readings * {min_rate_factor * total_events}BD"
    hotspot_cells = with_columns(
        cells.where(is_hotspot), node="struct(cell_lat, cell_lon)"
    )

    lower_offsets = ((-1, -1), (-1, 0), (-1, 1), (0, -1))
    neighbours = (
        f"struct(cell_lat + {d_lat} AS cell_lat, cell_lon + {d_lon} AS cell_lon)"
        for d_lat, d_lon in lower_offsets
    )
    candidate_edges = hotspot_cells.selectExpr(
        "node AS high", f"explode(array({', '.join(neighbours)})) AS low"
    )
    components = find_connected_components(
        candidate_edges.join(
            hotspot_cells.selectExpr("node AS low"), "low", "left_semi"
        )
    )
    labelled_cells = hotspot_cells.join(components, "node", "left").selectExpr(
        "cell_lat",
        "cell_lon",
        "events",
        "coalesce(smallest.cell_lat, cell_lat) AS anchor_lat",
        "coalesce(smallest.cell_lon, cell_lon) AS anchor_lon",
    )
    anchor_cols = ["anchor_lat", "anchor_lon"]
    return with_group_aggregates(
        labelled_cells,
        anchor_cols,
        hotspot_cells="count(*)",
        hotspot_events="sum(events)",
    )


def sweep_thresholds(
    cleaned: DataFrame,
    percents: tuple[int, ...] = SWEEP_PERCENTS,
    limits: HarshLimits = HarshLimits(),
) -> DataFrame:
    """Count harsh readings at each g-force threshold, using the wheel sensor alone and with GPS confirmation.

    All thresholds are aggregated per trip in a single pass to avoid duplicating the readings for each threshold.
    """
    trip_aggs, total_aggs, stack_rows = {}, {}, []
    for percent in percents:
        trial_limits = replace(
            limits, acceleration_g=percent / 100, braking_g=percent / 100
        )
        for kind, predicate in (
            (HARSH_ACCELERATION, trial_limits.accelerating),
            (HARSH_BRAKING, trial_limits.braking),
        ):
            wheel_col, confirmed_col, trips_col = (
                f"{name}_{len(stack_rows)}" for name in ("wheel", "confirmed", "trips")
            )
            wheel_condition = predicate("speed", "g_force_g")
            trip_aggs[wheel_col] = f"count_if({wheel_condition})"
            trip_aggs[confirmed_col] = (
                f"count_if({wheel_condition} AND {predicate('gps_speed', 'gps_g_force_g')})"
            )
            total_aggs |= {
                name: f"coalesce(sum({name}), 0)" for name in (wheel_col, confirmed_col)
            }
            total_aggs[trips_col] = f"count_if({confirmed_col} > 0)"
            stack_rows.append(
                f"'{kind}', {percent}, {wheel_col}, {confirmed_col}, {trips_col}"
            )
    output_cols = "kind, threshold_percent, wheel_rows, confirmed_rows, confirmed_trips"
    totals = summarize(summarize(cleaned, ["trip_id"], **trip_aggs), [], **total_aggs)
    return totals.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({output_cols})"
    )
