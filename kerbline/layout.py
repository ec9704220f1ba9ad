"""The published schema of curated records: table columns, CSV headers and types."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

DIVISIONS_SETTING = "spark.kerbline.divisions"
DEFAULT_DIVISIONS = "Harbor,Uplands,Old Town,Lakes North,Lakes South,Outer Isle"

# Partition column of the curated tables. It is not part of the published schema.
DAY_COLUMN = "log_date"


class Field(NamedTuple):
    """A published field: its table column name, CSV header and Spark type."""

    column: str
    header: str
    type: str


# The six fields missing from the legacy schema.
GPS_FIELDS = [
    Field("haversine", "Haversine", "double"),
    Field("vincenty", "Vincenty", "double"),
    Field("gps_speed", "GPS Speed", "double"),
    Field("gps_acceleration", "GPS_Acceleration", "double"),
    Field("gps_g_force", "GPS_G_Force", "double"),
    Field("gps_g_force_g", "GPS_G_Force_g", "double"),
]

# A temporary column that some runs left in their output files.
BACKUP_FIELD = Field("datetime_backup", "DateTime Backup", "string")


def division_flags() -> dict[str, str]:
    """Return a mapping from flag column name to division name."""
    divisions = (
        SparkSession.active().conf.get(DIVISIONS_SETTING, DEFAULT_DIVISIONS).split(",")
    )
    return {
        "division_" + division.lower().replace(" ", "_"): division
        for division in divisions
    }


def curated_fields() -> list[Field]:
    """Return the fields of the full schema in published order (34 for a fleet with six divisions)."""
    return [
        Field("lat", "Lat", "double"),
        Field("lon", "Long", "double"),
        Field("heading", "Heading", "double"),
        Field("ts", "DateTime", "timestamp_ntz"),
        Field("operator_id", "Operator", "bigint"),
        Field("route", "Route", "string"),
        Field("depot", "Depot", "string"),
        Field("division", "Division", "string"),
        Field("uts_depot", "UTSDepot", "string"),
        Field("bus_id", "Bus_ID", "bigint"),
        Field("speed", "Speed", "double"),
        Field("acceleration", "Acceleration", "double"),
        Field("g_force", "G_Force", "double"),
        Field("g_force_g", "G_Force_g", "double"),
        *GPS_FIELDS,
        Field("harsh_acceleration", "Harsh Acceleration", "boolean"),
        Field("harsh_acceleration_unique", "Harsh Acceleration Unique", "boolean"),
        Field("harsh_braking", "Harsh Braking", "boolean"),
        Field("harsh_braking_unique", "Harsh Braking Unique", "boolean"),
        *(Field(flag, flag, "boolean") for flag in division_flags()),
        Field("datetime_hour", "datetime_hour", "timestamp_ntz"),
        Field("hour_of_day", "Hour of the Day", "int"),
        Field("map_grouping", "map_grouping", "string"),
        Field("map_grouping_unique", "map_grouping_unique", "string"),
    ]


def legacy_fields() -> list[Field]:
    """Return the fields of the legacy schema, which predates the GPS speed columns."""
    return [field for field in curated_fields() if field not in GPS_FIELDS]


def curated_columns() -> list[str]:
    return [field.column for field in curated_fields()]


def get_fields_by_name(*columns: str) -> list[Field]:
    """Look up fields of the full schema by column name, in the order given."""
    fields_by_column = {field.column: field for field in curated_fields()}
    return [fields_by_column[column] for column in columns]


def early_fields() -> list[Field]:
    """Return the fields published by the two earlier parser versions."""
    return [
        *get_fields_by_name("lat", "lon", "heading", "ts"),
        Field("operator_no", "Operator", "string"),
        *get_fields_by_name(
            "depot", "division", "uts_depot", "speed", "acceleration", "bus_id"
        ),
    ]
