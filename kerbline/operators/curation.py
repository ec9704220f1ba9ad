"""Transform raw log lines into curated driving records using the current parser or its two legacy versions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import second_index_to_timestamp, to_nearest_second_index
from kerbline.functions.columns import with_columns, on_days, summarize
from kerbline.functions.names import extract_short_bus_digits
from kerbline.functions.text import parse_whole_number
from kerbline.functions.units import (
    EARLY_FEET_PER_SECOND_TO_MPH,
    round_to_nine_decimals,
)
from kerbline.layout import curated_columns
from kerbline.operators.anomalies import Cleaner
from kerbline.operators.attribution import LogTrips
from kerbline.operators.cleaning import TRIP_SEQUENCE
from kerbline.operators.features import (
    with_depot,
    with_report_columns,
    filter_by_speed_cap,
)
from kerbline.operators.ordered import Sequence, apply_ordered_steps
from kerbline.operators.parsing import (
    filter_framework_lines,
    log_dates,
    materialize_parsed_lines,
    with_completeness,
)
from kerbline.operators.seconds import deduplicate_per_second, fill_gaps_from_modules
from kerbline.operators.shifts import file_trips, prefix_matched_shifts
from kerbline.runtime import broadcast_if_small, run_concurrently, materialize

# Placeholder used in legacy output for the name and division of an unknown depot.
UNKNOWN_DEPOT_TEXT = "0.0"

# Either the yard rows or a function that loads them for a single-column DataFrame of dates.
YardRowsSource = DataFrame | Callable[[DataFrame], DataFrame]

_LEGACY_PARSER_COLUMNS = [
    "lat",
    "lon",
    "heading",
    "speed",
    "acceleration",
    "uts_depot",
    "depot",
    "division",
]


def find_trips(lines: DataFrame, yard_rows: DataFrame) -> LogTrips:
    """Find trips by matching each log to its bus's usable shifts on the dates in the log."""
    return LogTrips(file_trips(log_dates(lines), yard_rows))


def find_trips_for_dates(log_dates: DataFrame, yard_source: YardRowsSource) -> LogTrips:
    """Find trips from stored log dates, reading only the yard sheets for those dates."""
    dates = log_dates.select("log_date")
    return LogTrips(
        file_trips(
            log_dates,
            (
                yard_source(dates)
                if callable(yard_source)
                else on_days(yard_source, "service_date", dates)
            ),
        )
    )


def curate(
    lines: DataFrame, trips: LogTrips, depots: DataFrame, cleaner: Cleaner = Cleaner()
) -> DataFrame:
    """Return each trip's cleaned per-second records with ``file_name``, ``row_id`` and the curated columns.

    With the recommended settings the readings are shuffled twice, by log and by trip, whether or not the trips
    table is small enough to broadcast.
    """
    return build_trip_records(lines, trips, depots, cleaner).drop("trip_id")


def build_trip_records(
    lines: DataFrame, trips: LogTrips, depots: DataFrame, cleaner: Cleaner = Cleaner()
) -> DataFrame:
    """Return the same records as :func:`curate` plus ``trip_id``, still partitioned by that column."""
    return _build_curated_records(
        trips.attribute(deduplicate_per_second(lines)), trips, depots, cleaner
    )


def curate_strictly(
    lines: DataFrame,
    failed_files: DataFrame,
    yard_rows: DataFrame,
    depots: DataFrame,
    cleaner: Cleaner = Cleaner(),
) -> DataFrame:
    """Curate with the legacy rules to reproduce historical output.

    Failed logs are excluded, buses are identified by their last four digits, only each operator's last trip is
    kept, and unknown depots are written as ``UNKNOWN_DEPOT_TEXT``.
    """
    valid_lines = lines.join(
        broadcast_if_small(failed_files.select("file_name")), "file_name", "left_anti"
    )
    valid_lines = valid_lines.withColumn("bus", extract_short_bus_digits("file_name"))
    trips = find_trips(valid_lines, yard_rows)
    # Cleaning never empties a trip, so filter to the last trips first and skip cleaning the rest.
    attributed = materialize(trips.attribute(deduplicate_per_second(valid_lines)))
    last_trips = materialize(trips.last_per_operator(attributed).select("trip_id"))
    last_trip_readings = attributed.join(
        broadcast_if_small(last_trips), "trip_id", "left_semi"
    )
    return (
        _build_curated_records(last_trip_readings, trips, depots, cleaner)
        .drop("trip_id")
        .fillna(UNKNOWN_DEPOT_TEXT, ["depot", "division"])
    )


def _build_curated_records(
    attributed: DataFrame, trips: LogTrips, depots: DataFrame, cleaner: Cleaner
) -> DataFrame:
    cleaned = trips.describe(TRIP_SEQUENCE.run(attributed, *cleaner.steps()))
    records = with_columns(
        with_report_columns(cleaned, depots),
        operator_id=parse_whole_number("operator_no"),
    )
    return records.selectExpr("trip_id", "file_name", "row_id", *curated_columns())


def curate_framework_only(
    lines: DataFrame, yard_rows: DataFrame, depots: DataFrame
) -> DataFrame:
    """Curate with parser v1: framework lines in file order, times rounded to the nearest second, and a speed cap.

    Timestamps may repeat, so unlike in later versions the number of rows per trip is unbounded.
    """

    def filter_increasing_timestamps(df: DataFrame, sequence: Sequence) -> DataFrame:
        return sequence.neighbours(df, _ts="lag(ts)").where("ts > _ts").drop("_ts")

    def add_acceleration(df: DataFrame, sequence: Sequence) -> DataFrame:
        df = sequence.neighbours(df, _ts="lag(ts)", _speed="lag(speed)")
        return with_columns(
            df, acceleration="coalesce(try_divide(speed - _speed, bigint(ts - _ts)), 0)"
        )

    # Materialize for reuse: records are read for dates, ordinary logs, and logs whose bus ID prefixes many others.
    records = materialize_parsed_lines(filter_framework_lines(lines))
    trips = LogTrips(prefix_matched_shifts(records, yard_rows))
    # Use explode so each timestamp is rounded once. A plain expression would be inlined into every filter on it.
    records = records.withColumn(
        "ts",
        F.explode(
            F.array(second_index_to_timestamp(to_nearest_second_index("logged_at")))
        ),
    )
    readings = trips.complete_readings(with_completeness(records)).selectExpr(
        "trip_id",
        "line_no",
        "ts",
        "lat",
        "lon",
        "heading",
        f"speed * {EARLY_FEET_PER_SECOND_TO_MPH}D AS speed",
    )
    measured = apply_ordered_steps(
        materialize(readings),
        ["trip_id"],
        ["line_no"],
        filter_increasing_timestamps,
        add_acceleration,
        position=F.col("line_no"),
    )
    curated = with_depot(filter_by_speed_cap(trips.describe(measured)), depots)
    return curated.selectExpr(
        "file_name", "operator_no", "line_no", "ts", "bus_id", *_LEGACY_PARSER_COLUMNS
    )


def curate_module_fill(
    lines: DataFrame, trips: LogTrips, depots: DataFrame
) -> DataFrame:
    """Curate with parser v2: per-second readings gap-filled from modules, a speed cap, and acceleration per hour."""
    readings = trips.attribute(
        fill_gaps_from_modules(lines), to_mph=EARLY_FEET_PER_SECOND_TO_MPH
    )
    readings = TRIP_SEQUENCE.neighbours(readings, _ts="lag(ts)", _speed="lag(speed)")
    acceleration_per_hour = round_to_nine_decimals(
        "(speed - _speed) / (bigint(ts - _ts) / 3600)"
    )
    measured = with_columns(
        readings, acceleration=f"coalesce({acceleration_per_hour}, 0)"
    )
    curated = with_depot(filter_by_speed_cap(trips.describe(measured)), depots)
    return curated.selectExpr(
        "file_name", "row_id", "ts", "bus_id", "operator_no", *_LEGACY_PARSER_COLUMNS
    )


def compare_parser_versions(
    lines: DataFrame, yard_rows: DataFrame, depots: DataFrame
) -> DataFrame:
    """For each log, count the rows from each parser version and the seconds lost or gained since v2."""
    records = materialize_parsed_lines(lines)

    def count_v1_rows() -> DataFrame:
        v1_rows = curate_framework_only(records, yard_rows, depots)
        return materialize(summarize(v1_rows, ["file_name"], first_rows="count(*)"))

    def compare_v2_to_current() -> DataFrame:
        trips = find_trips(records, yard_rows)
        v2_rows = curate_module_fill(records, trips, depots).selectExpr(
            "file_name", "ts", "false AS is_current"
        )
        current_rows = curate(records, trips, depots).selectExpr(
            "file_name", "ts", "true AS is_current"
        )
        counts_per_second = summarize(
            v2_rows.unionByName(current_rows),
            ["file_name", "ts"],
            old="count_if(NOT is_current)",
            new="count_if(is_current)",
        )
        return summarize(
            counts_per_second,
            ["file_name"],
            second_rows="sum(old)",
            current_rows="sum(new)",
            seconds_in_both="count_if(old > 0 AND new > 0)",
            seconds_lost="count_if(new = 0)",
            seconds_gained="count_if(old = 0)",
        )

    v1_counts, comparison = run_concurrently(
        lines.sparkSession, count_v1_rows, compare_v2_to_current
    )
    line_counts = summarize(lines, ["file_name"], line_count="count(*)")
    return (
        line_counts.join(v1_counts, "file_name", "left")
        .join(comparison, "file_name", "left")
        .fillna(0)
    )
