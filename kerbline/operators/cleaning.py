"""Clean trips of any length using the rules in :mod:`kerbline.operators.anomalies`."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame

from kerbline.functions.clock import to_period_index, to_second_index
from kerbline.functions.columns import with_columns, summarize
from kerbline.operators.anomalies import Cleaner
from kerbline.operators.kinematics import (
    FLAG_COLUMNS,
    GPS_COLUMNS,
    STARTS_EVENT,
    WHEEL_COLUMNS,
)
from kerbline.operators.ordered import (
    Sequence,
    Step,
    get_block_rows,
    chain_steps,
    apply_ordered_steps,
    find_oversized_groups,
)
from kerbline.runtime import materialize_as_parquet, broadcast_if_small, materialize

READING_COLUMNS = ["trip_id", "ts", "lat", "lon", "heading", "speed"]
MEASURED_COLUMNS = READING_COLUMNS + WHEEL_COLUMNS + GPS_COLUMNS + FLAG_COLUMNS

# For trips that are known to fit into one task.
TRIP_SEQUENCE = Sequence(["trip_id"], ["ts"])


def apply_trip_steps(
    readings: DataFrame,
    *steps: Step,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply steps to each trip in timestamp order. Assumes at most one reading per trip per second."""
    return apply_ordered_steps(
        readings,
        ["trip_id"],
        ["ts"],
        *steps,
        position=to_second_index("ts"),
        prepare=prepare,
    )


def clean_trips(readings: DataFrame, cleaner: Cleaner = Cleaner()) -> DataFrame:
    """Return cleaned readings with recomputed kinematics. The first reading of each trip is always kept."""
    return clean_and_apply_steps(readings, cleaner).selectExpr(*MEASURED_COLUMNS)


def clean_and_apply_steps(
    readings: DataFrame, cleaner: Cleaner, *steps: Step
) -> DataFrame:
    """Clean the trips and apply additional steps to the remaining rows without another shuffle.

    These steps may look up to five rows before or after a harsh reading, and up to five rows before any other.
    """
    return (
        _clean_in_segments(readings, cleaner, *cleaner.steps(), *steps)
        .where("NOT is_lead_in")
        .drop("piece", "is_lead_in")
    )


def cleaning_funnel(readings: DataFrame, cleaner: Cleaner = Cleaner()) -> DataFrame:
    """For each trip, count the readings dropped by each filter and the harsh events before and after cleaning.

    The counts are carried as columns on the remaining rows, so cleaning runs only once.
    """

    def count_events(df: DataFrame, sequence: Sequence) -> DataFrame:
        return sequence.overall(
            cleaner.measure(df, sequence),
            "events_before",
            "sum",
            f"int({STARTS_EVENT})",
        )

    filters = {
        name: step for entry in cleaner.removals() for name, step in entry.items()
    }
    counted_steps = [
        chain_steps(_row_count_step(f"before_{name}"), step)
        for name, step in filters.items()
    ]
    row_count_exprs = [*(f"max(before_{name})" for name in filters), "count(*)"]
    aggregations = {
        **{
            name: f"{before} - {after}"
            for name, (before, after) in zip(filters, pairwise(row_count_exprs))
        },
        "kept_rows": "count_if(NOT is_lead_in)",
        "events_before": "max(events_before)",
        "events_after": f"count_if({STARTS_EVENT})",
    }
    cleaned = _clean_in_segments(
        readings, cleaner, count_events, *counted_steps, cleaner.measure
    )
    return summarize(
        summarize(cleaned, ["trip_id", "piece"], **aggregations),
        ["trip_id"],
        raw_rows=f"sum(kept_rows + {' + '.join(filters)})",
        **{name: f"sum({name})" for name in aggregations},
    )


def clean_until_stable(readings: DataFrame, cleaner: Cleaner = Cleaner()) -> DataFrame:
    """Clean, then repeat the second pass until convergence; ``extra_runs`` counts the repeats that dropped rows.

    Converged trips are excluded from later iterations, which process only the few trips that still change.
    """
    spike_step, gps_step = cleaner.second_run()
    counted_steps = chain_steps(_row_count_step("had"), spike_step), chain_steps(
        gps_step, _row_count_step("has")
    )
    # If a pass drops no rows, the flags it computed are still valid.
    columns = [*READING_COLUMNS, "harsh_acceleration", "harsh_braking"]

    pending = materialize(clean_trips(readings, cleaner).selectExpr(*READING_COLUMNS))
    converged_dfs = []
    while True:
        pass_result = materialize_as_parquet(
            _clean_in_segments(pending, cleaner, *counted_steps).selectExpr(
                *columns, "is_lead_in", "has < had AS lost"
            )
        )
        cleaned = pass_result.where("NOT is_lead_in").selectExpr(
            *columns, f"{len(converged_dfs)} AS extra_runs"
        )
        if pass_result.where("lost").isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs, cleaned)
        changed_trip_ids = materialize_as_parquet(
            pass_result.where("lost").select("trip_id").distinct()
        )
        converged_dfs.append(cleaned.join(changed_trip_ids, "trip_id", "left_anti"))
        pending = cleaned.join(changed_trip_ids, "trip_id", "left_semi").selectExpr(
            *READING_COLUMNS
        )


def _clean_in_segments(
    readings: DataFrame, cleaner: Cleaner, *steps: Step
) -> DataFrame:
    """Apply cleaning steps, splitting oversized trips into independent segments at intervals of calm driving.

    This costs one shuffle instead of one per step. Each segment (``piece``) starts with a copy of the preceding
    interval. These overlap rows are marked ``is_lead_in`` and are never harsh or dropped. A segment that is still
    too large because it has no calm interval is split per step, like any other oversized group.
    """
    oversized_trips = find_oversized_groups(readings, ["trip_id"])
    if oversized_trips is None:
        return with_columns(
            TRIP_SEQUENCE.run(readings, *steps), piece="0", is_lead_in="false"
        )

    period_sequence = Sequence(["trip_id", "_period"], ["ts"])
    bucketed = readings.withColumn(
        "_period", to_period_index("ts", get_block_rows(readings.sparkSession))
    )
    oversized_trip_rows = bucketed.join(
        broadcast_if_small(oversized_trips.drop("count")), "trip_id", "left_semi"
    )
    first_calm_intervals = summarize(
        cleaner.calm_stretches(oversized_trip_rows, period_sequence),
        period_sequence.keys,
        _from="min(calm_from)",
        _to="min(ts)",
    )
    boundaries = (
        oversized_trip_rows.select(*period_sequence.keys)
        .distinct()
        .join(first_calm_intervals, period_sequence.keys, "left")
    )
    boundaries = Sequence(["trip_id"], ["_period"]).earlier(
        boundaries, "_cuts_before", "sum", "int(_to IS NOT NULL)"
    )

    segment_offsets = "CASE WHEN ts > _to THEN array(1) WHEN ts >= _from THEN array(0, 1) ELSE array(0) END"
    bucketed = bucketed.join(
        broadcast_if_small(materialize(boundaries)), period_sequence.keys, "left"
    )
    segments = bucketed.selectExpr(
        "*", f"explode({segment_offsets}) AS _side"
    ).selectExpr(
        *readings.columns,
        "coalesce(_cuts_before, 0) + _side AS piece",
        "_side = 1 AND ts <= _to AS is_lead_in",
    )
    return apply_ordered_steps(
        segments, ["trip_id", "piece"], ["ts"], *steps, position=to_second_index("ts")
    )


def _row_count_step(output_column: str) -> Step:
    return lambda df, sequence: sequence.overall(df, output_column, "sum", "1")
