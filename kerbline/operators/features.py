"""Columns that reports filter on: depot, division, hour and vehicle class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import start_of_hour
from kerbline.functions.columns import with_columns
from kerbline.functions.units import speed_cap, vehicle_class
from kerbline.layout import division_flags


def with_depot(rows: DataFrame, depots: DataFrame) -> DataFrame:
    """Look up ``depot`` and ``division`` by ``uts_depot``; both are null for an unknown code."""
    return rows.join(
        depots.selectExpr("code AS uts_depot", "depot", "division"), "uts_depot", "left"
    )


def with_report_columns(rows: DataFrame, depots: DataFrame) -> DataFrame:
    """Add the depot, its division, one flag per division and the hour of ``ts``."""
    division = F.col("division")
    flags = {flag: division.eqNullSafe(name) for flag, name in division_flags().items()}
    return with_columns(
        with_depot(rows, depots),
        **flags,
        datetime_hour=start_of_hour("ts"),
        hour_of_day="hour(ts)",
    )


def build_depot_hour_features(
    readings: DataFrame, trips: DataFrame, depots: DataFrame
) -> DataFrame:
    """Build the report columns for every reading, including those with no matching trip."""
    rows = with_report_columns(
        readings.join(trips.select("trip_id", "uts_depot"), "trip_id", "left"), depots
    )
    return rows.selectExpr(
        "trip_id",
        "ts",
        "uts_depot",
        "depot",
        "division",
        *division_flags(),
        "datetime_hour",
        "hour_of_day",
    )


def filter_by_speed_cap(rows: DataFrame) -> DataFrame:
    """Keep rows whose ``speed`` is within the cap for their ``bus_id``. Rows above it are dropped, not clipped."""
    return rows.where(F.col("speed") <= speed_cap())


def cap_speeds_by_class(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the readings of known trips that are within the speed cap, with their bus ID and vehicle class."""
    rows = filter_by_speed_cap(
        readings.join(trips.select("trip_id", "bus_id"), "trip_id")
    )
    return rows.select(
        "trip_id", "ts", "bus_id", vehicle_class().alias("vehicle_class"), "speed"
    )
