"""Rules that distinguish sensor and GPS anomalies from real driving.

Each rule is a step for :mod:`kerbline.operators.ordered`, implemented with window functions only. Even
the two stateful rules need just one bit of state, so the whole cleaning pipeline runs in the JVM with
a single shuffle and a single sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbline.functions.columns import with_columns
from kerbline.functions.units import GRAVITY, MPH_TO_METRES_PER_SECOND
from kerbline.operators import kinematics
from kerbline.operators.kinematics import IS_HARSH, HarshLimits
from kerbline.operators.ordered import Sequence, Step, chain_steps

MAX_SPIKE_ROWS = 3
MIN_STABLE_STEPS = 8


@dataclass(frozen=True)
class Cleaner:
    """Cleaning rules and their thresholds. Speeds are in miles per hour."""

    clear_move_degrees: float = 0.0002
    spike_speed_change: float = 3.0
    gps_speed_factor: float = 1.75
    gps_speed_change: float = 20.0
    harsh: HarshLimits = HarshLimits()

    def drop_false_zeros(self, readings: DataFrame, trip: Sequence) -> DataFrame:
        """Drop zero-speed readings reported while the position was still changing.

        Within a run of zeros, dropping starts immediately at a clear move, or at the next zero after a
        slight move, even if that zero is in the next run. It continues to the end of the run. Trailing
        zeros in a trip are kept because the bus has parked.
        """
        df = self._with_moves(
            trip.overall(readings, "_last_moving", "max", "if(speed > 0, ts, NULL)"),
            trip,
        )
        # A move within a run sets the drop flag, and the end of the run clears it. A slight move on the
        # run's last row toggles it: the flag carries into the next run only if it was not already set.
        df = trip.latch(
            df,
            "_cutting",
            clear="if(_ends_run, NOT _slight_move, _clear_move OR _slight_move)",
            flip="_slight_move OR (_clear_move AND NOT _ends_run)",
        )
        return _drop_anomalies(
            df,
            "speed <= 0 AND (_cutting OR _clear_move) AND ts < _last_moving",
            readings,
        )

    def drop_short_zeros(self, readings: DataFrame, trip: Sequence) -> DataFrame:
        """Drop one or two zero speeds between moving readings, unless they directly follow the trip's first reading."""
        df = _with_neighbour_speeds(readings, trip, before=3, after=2)
        starts_dropout = "_before1 > 0 AND _before2 IS NOT NULL AND (_after1 > 0 OR (_after1 = 0 AND _after2 > 0))"
        ends_dropout = (
            "_before1 = 0 AND _before2 > 0 AND _before3 IS NOT NULL AND _after1 > 0"
        )
        return _drop_anomalies(
            df, f"speed = 0 AND (({starts_dropout}) OR ({ends_dropout}))", readings
        )

    def drop_spikes(
        self, readings: DataFrame, trip: Sequence, opens_if: str = "true"
    ) -> DataFrame:
        """Drop up to ``MAX_SPIKE_ROWS`` readings between two sudden speed changes.

        Jumps are paired starting from the trip's third reading: one that satisfies ``opens_if`` opens a spike,
        and the next closes it if it is within the row limit. A jump that closes a spike cannot open another.
        """
        df = _with_neighbour_speeds(
            readings, trip, before=MAX_SPIKE_ROWS + 2, after=MAX_SPIKE_ROWS
        )

        def is_jump(offset: int) -> str:
            change = (
                f"abs({_speed_column_name(offset)} - {_speed_column_name(offset - 1)})"
            )
            return f"({change} >= {self.spike_speed_change}D AND {_speed_column_name(offset - 2)} IS NOT NULL) IS TRUE"

        def distance_to_jump(direction: int) -> str:
            cases = (
                f"WHEN {is_jump(direction * distance)} THEN {distance}"
                for distance in range(1, MAX_SPIKE_ROWS + 1)
            )
            return f"CASE {' '.join(cases)} END"

        df = with_columns(
            df,
            _jump=is_jump(0),
            _since_jump=distance_to_jump(-1),
            _until_jump=distance_to_jump(1),
        )
        can_open = f"(_jump AND {opens_if})"
        resets_state = f"(_jump AND NOT (_since_jump IS NOT NULL AND {opens_if}))"
        df = trip.latch(df, "_was_open", clear=resets_state, flip=can_open)
        is_open = f"(_was_open AND NOT {resets_state}) != {can_open}"
        closes_within_limit = (
            f"if(_jump, 0, _since_jump) + _until_jump <= {MAX_SPIKE_ROWS}"
        )
        return _drop_anomalies(df, f"{is_open} AND {closes_within_limit}", readings)

    def drop_harsh_spikes(self, readings: DataFrame, trip: Sequence) -> DataFrame:
        """Drop only the spikes that start at a harsh reading. Requires the columns from :meth:`motion`."""
        return self.drop_spikes(readings, trip, opens_if=IS_HARSH)

    def drop_frozen_fixes(self, readings: DataFrame, trip: Sequence) -> DataFrame:
        """Drop the second of exactly two identical GPS fixes (a missed update). Three in a row count as a stop."""
        fix_columns = ("lat", "lon", "heading")
        offsets = {"two_before": -2, "before": -1, "after": 1}
        exprs = {
            f"_{col}_{suffix}": f"lead({col}, {offset})"
            for col in fix_columns
            for suffix, offset in offsets.items()
        }
        same_as = {
            suffix: "("
            + " AND ".join(f"{col} = _{col}_{suffix}" for col in fix_columns)
            + ")"
            for suffix in offsets
        }
        is_frozen = f"{same_as['before']} AND {same_as['two_before']} IS NOT TRUE AND NOT {same_as['after']}"
        return _drop_anomalies(trip.neighbours(readings, **exprs), is_frozen, readings)

    def drop_gps_jumps(self, readings: DataFrame, trip: Sequence) -> DataFrame:
        """Drop harsh readings with an implausible GPS speed. Requires the columns from :meth:`motion`."""
        df = trip.neighbours(
            readings, _before="lag(gps_speed)", _after="lead(gps_speed)"
        )
        exceeds_wheel_speed = f"speed * {self.gps_speed_factor}D < gps_speed"
        limit = f"{self.gps_speed_change}D"
        is_outlier = (
            f"abs(gps_speed - _before) > {limit} AND abs(gps_speed - _after) > {limit}"
        )
        return _drop_anomalies(
            df,
            f"{IS_HARSH} AND _before IS NOT NULL AND ({exceeds_wheel_speed} OR ({is_outlier}))",
            readings,
        )

    def motion(self, readings: DataFrame, trip: Sequence) -> DataFrame:
        """Add the kinematics and harsh flags that some rules require, using this cleaner's limits."""
        return kinematics.motion(readings, trip, self.harsh)

    def measure(self, readings: DataFrame, trip: Sequence) -> DataFrame:
        """Add all kinematics, flags and labels, using this cleaner's limits."""
        return kinematics.measure(readings, trip, self.harsh)

    def removals(self) -> list[dict[str, Step]]:
        """Return the named filters in order: zero speeds, then two passes that each recompute kinematics first.

        Filters are grouped as long as their combined window spans only a few rows. A group ends with a rule
        that is stateful or can drop an unbounded number of consecutive rows.
        """
        return [
            {"false_zeros": self.drop_false_zeros},
            {
                "short_zeros": self.drop_short_zeros,
                "spikes_1": chain_steps(self.motion, self.drop_harsh_spikes),
            },
            {"frozen_1": self.drop_frozen_fixes, "jumps_1": self.drop_gps_jumps},
            {"spikes_2": chain_steps(self.motion, self.drop_spikes)},
            {"frozen_2": self.drop_frozen_fixes, "jumps_2": self.drop_gps_jumps},
        ]

    def steps(self) -> list[Step]:
        """Return the full cleaning pipeline: all filters, followed by :meth:`measure`."""
        return [
            *(chain_steps(*group.values()) for group in self.removals()),
            self.measure,
        ]

    def second_run(self) -> list[Step]:
        """Return only the steps of the second pass, which can be repeated."""
        return [chain_steps(*group.values()) for group in self.removals()[-2:]]

    def calm_stretches(self, readings: DataFrame, trip: Sequence) -> DataFrame:
        """Return the readings that end a stable segment, which no rule looks across. ``calm_from`` is its start.

        For ``MIN_STABLE_STEPS`` steps the bus moves with a new fix each time, too steadily for a jump or a harsh
        flag, and no false-zero drop is pending. Each pass can drop only the segment's first reading, and any open
        spike expires within it. Later readings are therefore cleaned independently of those before the segment.
        """
        min_harsh_change = (
            min(self.harsh.acceleration_g, self.harsh.braking_g)
            * GRAVITY
            / MPH_TO_METRES_PER_SECOND
        )
        is_steady = f"abs(speed - _before) < {min(self.spike_speed_change, min_harsh_change / 2)}D"
        is_stable = f"least(speed, _before) > 0 AND {is_steady} AND (lat != _lat OR lon != _lon)"
        df = with_columns(self._with_moves(readings, trip), _calm=is_stable)
        lagged_flags = {
            f"_calm{offset}": f"lag(_calm, {offset})"
            for offset in range(1, MIN_STABLE_STEPS)
        }
        df = trip.neighbours(
            df, calm_from=f"lag(ts, {MIN_STABLE_STEPS})", **lagged_flags
        )
        zero_reading = "if(speed <= 0, struct(ts, _before IS NOT NULL AND NOT _slight_move AS ends_any_cut), NULL)"
        df = trip.earlier(df, "_last_zero", "max", zero_reading)
        ends_segment = " AND ".join(["_calm", *lagged_flags, "_last_zero.ends_any_cut"])
        return df.where(ends_segment).select(*readings.columns, "calm_from")

    def _with_moves(self, readings: DataFrame, trip: Sequence) -> DataFrame:
        """Flag zero-speed readings where the position moved clearly or slightly, and those that end a run of zeros."""
        df = trip.neighbours(
            readings,
            _before="lag(speed)",
            _after="lead(speed)",
            _lat="lag(lat)",
            _lon="lag(lon)",
        )
        exceeds_threshold = (
            f"greatest(abs(lat - _lat), abs(lon - _lon)) > {self.clear_move_degrees}D"
        )
        has_moved = "lat != _lat OR (lon != _lon AND _before <= 0)"
        return with_columns(
            df,
            _clear_move=f"speed <= 0 AND ({exceeds_threshold}) IS TRUE",
            _slight_move=f"speed <= 0 AND (({has_moved}) AND NOT {exceeds_threshold}) IS TRUE",
            _ends_run="speed <= 0 AND (_after > 0) IS TRUE",
        )


def _speed_column_name(offset: int) -> str:
    if offset == 0:
        return "speed"
    return f"_after{offset}" if offset > 0 else f"_before{-offset}"


def _with_neighbour_speeds(
    readings: DataFrame, trip: Sequence, before: int, after: int
) -> DataFrame:
    offsets = [offset for offset in range(-before, after + 1) if offset]
    return trip.neighbours(
        readings,
        **{_speed_column_name(offset): f"lead(speed, {offset})" for offset in offsets},
    )


def _drop_anomalies(df: DataFrame, condition: str, readings: DataFrame) -> DataFrame:
    """Drop the rows matching ``condition`` and select only the columns of ``readings``."""
    return df.where(f"({condition}) IS NOT TRUE").selectExpr(*readings.columns)
