"""Assign readings to the trips during which they were logged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import DAY, to_period_index, explode_periods
from kerbline.functions.columns import with_columns, summarize
from kerbline.functions.units import FEET_PER_SECOND_TO_MPH, round_to_nine_decimals
from kerbline.operators.cleaning import READING_COLUMNS, TRIP_SEQUENCE
from kerbline.operators.shifts import SHEET_POSITION, with_first_position
from kerbline.runtime import (
    broadcast_if_small,
    run_concurrently,
    is_broadcastable,
    materialize,
    get_shuffle_partitions,
)

# A bus has only a few shifts a day. Far more in one log indicates a placeholder number shared by many buses.
TRIP_SKEW_THRESHOLD = 50
# Readings from skewed logs are salted into this many buckets, which hash evenly across tasks.
NUM_BUCKETS = 256


class LogTrips:
    """Trips within logs, each with ``file_name``, ``pull_out``, ``pull_in`` and ``uts_depot``.

    Trips are materialized once with a numeric surrogate key, ``trip_id``. Readings carry only that key through
    shuffles, sorts and windows, and the trip attributes are joined back at the end.
    """

    def __init__(self, trips: DataFrame):
        self.rows = materialize(
            trips.withColumn("trip_id", F.monotonically_increasing_id())
        )
        skewed_logs = (
            self.rows.groupBy("file_name")
            .count()
            .where(f"count > {TRIP_SKEW_THRESHOLD}")
        )
        can_broadcast, no_skew = run_concurrently(
            trips.sparkSession, lambda: is_broadcastable(self.rows), skewed_logs.isEmpty
        )
        self._hinted = F.broadcast if can_broadcast else lambda trips: trips
        self._crowded_logs = (
            None
            if no_skew
            else broadcast_if_small(materialize(skewed_logs.drop("count")))
        )

    def complete_readings(self, readings: DataFrame) -> DataFrame:
        """Join each ``is_complete`` reading to every trip in its log whose time range contains its ``ts``.

        The day is part of the join key, so a reading is compared only with that day's trips. Logs with many trips
        fan out in the join, so only their readings are salted across tasks, with trips replicated to every bucket.
        """
        windows = self.rows.where("uts_depot IS NOT NULL AND pull_out <= pull_in")
        windows = with_columns(
            windows, _day=explode_periods("pull_out", "pull_in", DAY)
        )
        complete = with_columns(
            readings.where("is_complete"), _day=to_period_index("ts", DAY)
        )
        windows = windows.select("file_name", "_day", "trip_id", "pull_out", "pull_in")
        key = ["file_name", "_day"]
        if self._crowded_logs is None:
            return _join_within_windows(complete, self._hinted(windows), key)

        def salt_skewed_rows(df: DataFrame, salt: Column | str) -> DataFrame:
            skewed = with_columns(
                df.join(self._crowded_logs, "file_name", "left_semi"), _lot=salt
            )
            return skewed.repartition(
                get_shuffle_partitions(df.sparkSession), *key, "_lot"
            )

        salted = salt_skewed_rows(
            complete, F.pmod(F.hash(*complete.columns), F.lit(NUM_BUCKETS))
        )
        skewed = _join_within_windows(
            salted,
            salt_skewed_rows(windows, f"explode(sequence(0, {NUM_BUCKETS - 1}))").hint(
                "merge"
            ),
            [*key, "_lot"],
        )
        non_skewed = complete.join(self._crowded_logs, "file_name", "left_anti")
        return _join_within_windows(non_skewed, self._hinted(windows), key).unionByName(
            skewed
        )

    def attribute(
        self, per_second: DataFrame, to_mph: float = FEET_PER_SECOND_TO_MPH
    ) -> DataFrame:
        """Return each trip's readings in miles per hour, dropping the first because it has no time delta.

        A shift is shorter than a day, so these trips have fewer than 86,400 readings and need no splitting.
        """
        df = with_columns(
            self.complete_readings(per_second),
            speed=round_to_nine_decimals(f"speed * {to_mph}D"),
        )
        df = TRIP_SEQUENCE.neighbours(
            df.selectExpr(*READING_COLUMNS), _before="lag(ts)"
        )
        return df.where("_before IS NOT NULL").drop("_before")

    def describe(self, df: DataFrame) -> DataFrame:
        """Join the trip attributes onto each row by ``trip_id``."""
        return df.join(self._hinted(self.rows), "trip_id")

    def last_per_operator(self, attributed: DataFrame) -> DataFrame:
        """Return the last published trip with readings per log and operator, and the number of trips it replaces."""
        positioned_trips = with_first_position(
            self.rows, "_route_from", "operator_no", "route"
        )
        return summarize(
            positioned_trips.join(attributed.select("trip_id").distinct(), "trip_id"),
            ["file_name", "operator_no"],
            trip_id=f"max_by(trip_id, struct(_route_from, {SHEET_POSITION}))",
            replaced_trips="count(*) - 1",
        )


def _join_within_windows(
    readings: DataFrame, windows: DataFrame, key: list[str]
) -> DataFrame:
    return (
        readings.join(windows, key)
        .where("pull_out <= ts AND ts <= pull_in")
        .drop(*key, "pull_out", "pull_in")
    )


def attribute_readings(per_second: DataFrame, trips: LogTrips) -> DataFrame:
    """Add the on-duty operator and route to each reading. Overlapping shifts produce one row per shift."""
    enriched = trips.describe(trips.attribute(per_second))
    return enriched.selectExpr(
        "file_name",
        "row_id",
        "ts",
        "bus_id",
        "operator_no",
        "route",
        "uts_depot",
        "lat",
        "lon",
        "heading",
        "speed",
    )
