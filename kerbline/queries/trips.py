"""Queries that compute kinematics and clean trip readings, as individual rules and as a full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import cleaning, features, kinematics
from kerbline.operators.anomalies import Cleaner
from kerbline.operators.cleaning import READING_COLUMNS, apply_trip_steps
from kerbline.operators.ordered import Step, chain_steps
from kerbline.sources.tables import read_table, read_tables

_DEFAULT_CLEANER = Cleaner()


def _after(spark: SparkSession, data_dir: str, *steps: Step) -> DataFrame:
    return apply_trip_steps(
        read_table(spark, data_dir, "trip_readings"), chain_steps(*steps)
    )


def trip_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute acceleration and g-force from wheel speed."""
    return _after(spark, data_dir, kinematics.wheel_motion).select(
        "trip_id", "ts", "speed", *kinematics.WHEEL_COLUMNS
    )


def gps_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed, acceleration and g-force from consecutive GPS positions."""
    return _after(spark, data_dir, _DEFAULT_CLEANER.motion).select(
        "trip_id", "ts", *kinematics.GPS_COLUMNS
    )


def harsh_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag harsh acceleration and braking in the raw readings and mark the start of each event."""
    return _after(spark, data_dir, _DEFAULT_CLEANER.measure).select(
        "trip_id", "ts", *kinematics.FLAG_COLUMNS
    )


def drop_false_zero_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop zero-speed readings reported while the GPS position was still changing."""
    return _after(spark, data_dir, _DEFAULT_CLEANER.drop_false_zeros).select(
        *READING_COLUMNS
    )


def drop_short_zero_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sensor dropouts of one or two consecutive zero-speed readings."""
    return _after(spark, data_dir, _DEFAULT_CLEANER.drop_short_zeros).select(
        *READING_COLUMNS
    )


def drop_speed_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings in short speed spikes and dips."""
    return _after(spark, data_dir, _DEFAULT_CLEANER.drop_spikes).select(
        *READING_COLUMNS
    )


def drop_harsh_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings in speed spikes and dips that start at a harsh reading."""
    return _after(
        spark, data_dir, _DEFAULT_CLEANER.motion, _DEFAULT_CLEANER.drop_harsh_spikes
    ).select(*READING_COLUMNS)


def drop_frozen_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the second of two readings with identical GPS fixes."""
    return _after(spark, data_dir, _DEFAULT_CLEANER.drop_frozen_fixes).select(
        *READING_COLUMNS
    )


def drop_gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop harsh readings with an implausible GPS speed."""
    return _after(
        spark, data_dir, _DEFAULT_CLEANER.motion, _DEFAULT_CLEANER.drop_gps_jumps
    ).select(*READING_COLUMNS)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning pipeline and recompute kinematics and flags for the remaining readings."""
    return cleaning.clean_trips(read_table(spark, data_dir, "trip_readings"))


def clean_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat cleaning until no more readings are dropped and return the remaining readings."""
    return cleaning.clean_until_stable(read_table(spark, data_dir, "trip_readings"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readings dropped per trip and cleaning step."""
    return cleaning.cleaning_funnel(read_table(spark, data_dir, "trip_readings"))


def cap_speeds_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings within the speed cap for their bus class."""
    return features.cap_speeds_by_class(
        *read_tables(spark, data_dir, "trip_readings", "trips")
    )


def depot_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the depot, division and hour features for each reading."""
    return features.build_depot_hour_features(
        *read_tables(spark, data_dir, "trip_readings", "trips", "depots")
    )
