"""Queries on driving behaviour: harsh events, speeds, traffic and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import harsh, models, sketches, trips
from kerbline.queries.period import TRAINING_CUTOFF
from kerbline.queries.trips import clean_trips
from kerbline.sources.tables import read_table, read_tables

_INPUT_TABLES = ("trip_readings", "trips")


def harsh_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect harsh events in the cleaned readings and return their location, magnitude and operator."""
    return harsh.harsh_events(*read_tables(spark, data_dir, *_INPUT_TABLES))


def harsh_event_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings around each harsh event."""
    return harsh.get_event_context(read_table(spark, data_dir, "trip_readings"))


def operator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank operators within each week by harsh events per logged hour."""
    return harsh.operator_scorecard(*read_tables(spark, data_dir, *_INPUT_TABLES))


def harsh_events_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate harsh events by division and hour of day."""
    return harsh.aggregate_events_by_hour(
        clean_trips(spark, data_dir), *read_tables(spark, data_dir, "trips", "depots")
    )


def harsh_event_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate harsh events relative to driving exposure in each grid cell."""
    return harsh.aggregate_events_by_cell(clean_trips(spark, data_dir))


def harsh_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent grid cells with unusually many events, which may indicate a road problem."""
    return harsh.find_hotspots(harsh_event_map(spark, data_dir))


def harsh_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count harsh readings across g-force thresholds, with and without GPS confirmation."""
    return harsh.sweep_thresholds(clean_trips(spark, data_dir))


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trip's logged time, stationary time, distance and maximum speed."""
    return trips.summarize_trips(*read_tables(spark, data_dir, *_INPUT_TABLES))


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals in which a bus exceeded the speed cap for its class."""
    return trips.speeding_episodes(*read_tables(spark, data_dir, *_INPUT_TABLES))


def speed_sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bus's wheel speed sensor gain relative to GPS speed."""
    return trips.estimate_speed_sensor_gain(
        *read_tables(spark, data_dir, *_INPUT_TABLES)
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate moving speed quantiles per route and hour."""
    return sketches.estimate_speed_quantiles(
        *read_tables(spark, data_dir, *_INPUT_TABLES)
    )


def approx_cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip and operator counts per grid cell."""
    return sketches.estimate_cell_traffic(*read_tables(spark, data_dir, *_INPUT_TABLES))


def driving_style_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster operators into three driving styles for targeted coaching."""
    return models.cluster_driving_styles(
        clean_trips(spark, data_dir), read_table(spark, data_dir, "trips")
    )


def expected_harsh_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted harsh event counts per holdout trip, using a model trained on earlier trips."""
    return models.predict_harsh_events(
        clean_trips(spark, data_dir),
        read_table(spark, data_dir, "trips"),
        TRAINING_CUTOFF,
    )


def expected_trip_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout trip's mean moving speed and the prediction for its route and time of day."""
    return models.predict_trip_speed(
        *read_tables(spark, data_dir, *_INPUT_TABLES), TRAINING_CUTOFF
    )
