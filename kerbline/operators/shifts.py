"""Build shifts from the yard's daily pull-out and pull-in sheets and match them to logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import combine_date_and_time
from kerbline.functions.columns import (
    with_columns,
    first_per_group,
    allow_skew_join,
    with_group_aggregates,
)
from kerbline.functions.text import parse_bus_number
from kerbline.operators.ordered import apply_ordered_steps, row_number_step
from kerbline.operators.parsing import filter_framework_lines, log_dates
from kerbline.runtime import materialize

SHIFT_COLUMNS = [
    "service_date",
    "bus_id",
    "operator_no",
    "route",
    "uts_depot",
    "pull_out",
    "pull_in",
]

# Sort key for sheet order, and filters on the yard's flags: '*' for an unusable badge, 'X' for an unscheduled pull-out.
SHEET_POSITION = "struct(service_date, row_id)"
_HAS_OPERATOR = "operator_no != '' AND NOT contains(operator_no, '*')"
_IS_SCHEDULED = "unscheduled_po IS DISTINCT FROM 'X'"


def _parse_yard_rows(yard_rows: DataFrame) -> DataFrame:
    return with_columns(
        yard_rows.where(_HAS_OPERATOR),
        bus_id=parse_bus_number("bus"),
        uts_depot="nullif(uts_depot, '')",
        pull_out=combine_date_and_time("service_date", "actual_po"),
        pull_in=combine_date_and_time("service_date", "actual_pi"),
        scheduled_out=combine_date_and_time("service_date", "scheduled_po"),
        scheduled_in=combine_date_and_time("service_date", "scheduled_pi"),
    )


def build_shift_windows(yard_rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the usable shifts: scheduled, with a bus, an operator, a route and both actual times.

    An end time earlier than the start time rolls over to the next day, so every shift is shorter than
    24 hours. ``extra_columns`` lists additional sheet columns to keep.
    """
    scheduled_shifts = _parse_yard_rows(
        yard_rows.where(f"{_IS_SCHEDULED} AND route != ''")
    )
    return with_columns(
        scheduled_shifts.dropna(subset=["bus_id", "pull_out", "pull_in"]),
        pull_in="if(pull_in < pull_out, pull_in + INTERVAL 1 DAY, pull_in)",
        scheduled_in="if(scheduled_in < scheduled_out, scheduled_in + INTERVAL 1 DAY, scheduled_in)",
    ).selectExpr(
        "row_id", *SHIFT_COLUMNS, "scheduled_out", "scheduled_in", *extra_columns
    )


def file_trips(log_dates: DataFrame, yard_rows: DataFrame) -> DataFrame:
    """Join each log's dates to usable shifts on bus and date, returning one trip per match."""
    log_days = log_dates.selectExpr("file_name", "bus_id", "log_date AS service_date")
    trips = log_days.join(build_shift_windows(yard_rows), ["bus_id", "service_date"])
    return trips.selectExpr("file_name", "row_id", *SHIFT_COLUMNS)


def with_first_position(trips: DataFrame, output_column: str, *keys: str) -> DataFrame:
    """Add ``output_column``, the earliest sheet position among trips with the same log and ``keys``."""
    return with_group_aggregates(
        trips, ["file_name", *keys], **{output_column: f"min({SHEET_POSITION})"}
    )


def number_trips(trips: DataFrame) -> DataFrame:
    """Add ``trip_no``, the publication order within a log: by operator, then route, each in order of first appearance."""

    def with_sort_keys(df: DataFrame) -> DataFrame:
        with_operator_position = with_first_position(
            df, "_operator_from", "operator_no"
        )
        return with_first_position(
            with_operator_position, "_route_from", "operator_no", "route"
        )

    sort_keys = ["_operator_from", "_route_from", "service_date", "row_id"]
    numbered = apply_ordered_steps(
        materialize(trips),
        ["file_name"],
        sort_keys,
        row_number_step("trip_no"),
        prepare=with_sort_keys,
    )
    return numbered.selectExpr(
        "file_name", "row_id", "int(trip_no) AS trip_no", *SHIFT_COLUMNS
    )


def prefix_matched_shifts(lines: DataFrame, yard_rows: DataFrame) -> DataFrame:
    """Match shifts by bus ID prefix, as the first parser version does: bus 481 also matches shifts of bus 4817.

    Only each operator's last shift is kept, with no midnight rollover. Each sheet row is exploded into its
    prefixes (at most nine) to allow an equi-join. Spark estimates the result to be no larger than the
    compressed sheets and would broadcast it, so a hint forces a sort-merge join.
    """
    log_days = log_dates(filter_framework_lines(lines)).selectExpr(
        "file_name", "bus_id", "log_date AS service_date"
    )
    sheets = _parse_yard_rows(yard_rows).withColumnRenamed("bus_id", "sheet_bus_id")
    prefixes = "transform(sequence(1, length(string(sheet_bus_id))), n -> bigint(left(string(sheet_bus_id), n)))"
    columns = [
        "operator_no",
        "row_id",
        "bus_id",
        "sheet_bus_id",
        "uts_depot",
        "pull_out",
        "pull_in",
    ]
    candidates = sheets.selectExpr("*", f"explode({prefixes}) AS bus_id").selectExpr(
        "service_date", *columns
    )
    latest_first = [F.desc("service_date"), F.desc("row_id"), F.desc("bus_id")]
    candidates = first_per_group(
        candidates, ["bus_id", "service_date", "operator_no"], latest_first
    )
    matches = log_days.join(candidates.hint("merge"), ["bus_id", "service_date"])
    return first_per_group(
        matches, ["file_name", "operator_no"], latest_first
    ).selectExpr("file_name", *columns)


def unmatched_log_dates(log_dates: DataFrame, yard_rows: DataFrame) -> DataFrame:
    """Return the dates in each log that have no usable shift, with the reason."""
    usable_bus_days = (
        build_shift_windows(yard_rows)
        .selectExpr("bus_id", "service_date AS log_date")
        .distinct()
    )
    listed_bus_days = yard_rows.select(
        parse_bus_number("bus").alias("bus_id"), F.col("service_date").alias("log_date")
    )
    sheet_dates = listed_bus_days.selectExpr(
        "log_date", "true AS _has_sheet"
    ).distinct()
    unmatched = (
        log_dates.join(
            allow_skew_join(usable_bus_days), ["bus_id", "log_date"], "left_anti"
        )
        .join(
            with_columns(
                allow_skew_join(listed_bus_days.distinct()), _is_listed="true"
            ),
            ["bus_id", "log_date"],
            "left",
        )
        .join(allow_skew_join(sheet_dates), "log_date", "left")
    )
    reason = "CASE WHEN _is_listed THEN 'no_usable_shift' WHEN _has_sheet THEN 'bus_not_listed' ELSE 'no_sheet' END"
    return unmatched.selectExpr(
        "file_name", "bus_id", "log_date", f"{reason} AS reason", "row_count"
    )
