"""Reports on raw trip readings: exposure, speeding and sensor calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.columns import with_columns, summarize
from kerbline.functions.units import speed_cap
from kerbline.operators.anomalies import Cleaner
from kerbline.operators.cleaning import apply_trip_steps
from kerbline.operators.ordered import Sequence, chain_steps

# Longer intervals between consecutive readings are treated as logging gaps, not driving time.
MAX_STEP_SECONDS = 10
LOGGED_STEP_SECONDS = f"if(step_seconds <= {MAX_STEP_SECONDS}, step_seconds, 0)"


def with_previous_reading(rows: DataFrame, trip: Sequence) -> DataFrame:
    """Add ``previous_speed`` and ``step_seconds`` as a trip step. Both are null for a trip's first reading."""
    rows = trip.neighbours(rows, previous_ts="lag(ts)", previous_speed="lag(speed)")
    return with_columns(rows, step_seconds="bigint(ts - previous_ts)")


def summarize_trips(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute logged time, stationary time, distance and maximum speed per trip, including trips with no readings."""
    totals = summarize(
        apply_trip_steps(
            readings.select("trip_id", "ts", "speed"), with_previous_reading
        ),
        ["trip_id"],
        readings="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        logged_seconds=f"sum({LOGGED_STEP_SECONDS})",
        standing_seconds=f"sum(if(speed = 0 AND previous_speed = 0, {LOGGED_STEP_SECONDS}, 0))",
        miles=f"sum((speed + previous_speed) / 2 * {LOGGED_STEP_SECONDS} / 3600)",
        max_speed="max(speed)",
    )
    summaries = trips.select("trip_id", "bus_id", "operator_id").join(
        totals, "trip_id", "left"
    )
    return summaries.fillna(
        0, ["readings", "logged_seconds", "standing_seconds", "miles"]
    )


def speeding_episodes(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Find runs of consecutive readings above the speed cap for the bus's class. A logging gap ends an episode."""

    def assign_episode_start(rows: DataFrame, trip: Sequence) -> DataFrame:
        rows = with_previous_reading(rows, trip).where("speed > speed_cap")
        is_continuation = (
            f"(previous_speed > speed_cap AND step_seconds <= {MAX_STEP_SECONDS})"
        )
        rows = trip.earlier(
            rows, "_last_start", "max", f"if({is_continuation}, NULL, ts)"
        )
        return with_columns(rows, start_ts=f"if({is_continuation}, _last_start, ts)")

    trip_caps = trips.select(
        "trip_id", "bus_id", "operator_id", speed_cap().alias("speed_cap")
    )
    speeds = readings.select("trip_id", "ts", "speed")
    episodes = summarize(
        apply_trip_steps(
            speeds,
            assign_episode_start,
            prepare=lambda df: df.join(trip_caps, "trip_id"),
        ),
        [*trip_caps.columns, "start_ts"],
        end_ts="max(ts)",
        readings="count(*)",
        max_speed="max(speed)",
    )
    return episodes.selectExpr(
        "trip_id",
        "start_ts",
        "end_ts",
        "bus_id",
        "operator_id",
        "speed_cap",
        "readings",
        "max_speed",
    )


def estimate_speed_sensor_gain(
    readings: DataFrame,
    trips: DataFrame,
    min_readings: int = 10,
    cleaner: Cleaner = Cleaner(),
) -> DataFrame:
    """Fit the least-squares ``gain`` of wheel speed against GPS speed per bus. Above 1, the sensor reads high.

    Uses only one-second intervals where the bus is moving and the two speeds roughly agree.
    """
    max_ratio = f"{cleaner.gps_speed_factor}D"
    samples = apply_trip_steps(
        readings, chain_steps(with_previous_reading, cleaner.motion)
    ).where(
        f"""step_seconds = 1 AND speed > {cleaner.harsh.acceleration_min_speed}D
            AND speed <= {max_ratio} * gps_speed AND gps_speed <= {max_ratio} * speed"""
    )
    # Fit the speed difference to avoid catastrophic cancellation when computing a small residual from large sums.
    sum_terms = {
        "readings": "1",
        "gps_squares": "gps_speed * gps_speed",
        "products": "gps_speed * (speed - gps_speed)",
        "error_squares": "pow(speed - gps_speed, 2)",
    }
    per_trip = summarize(
        samples,
        ["trip_id"],
        **{name: f"sum({term})" for name, term in sum_terms.items()},
    )
    per_bus = summarize(
        per_trip.join(trips, "trip_id"),
        ["bus_id"],
        **{name: f"sum({name})" for name in sum_terms},
    )
    return per_bus.where(f"readings >= {min_readings}").selectExpr(
        "bus_id",
        "readings",
        "1 + products / gps_squares AS gain",
        "sqrt(greatest(error_squares - products * products / gps_squares, 0) / readings) AS rmse",
    )
