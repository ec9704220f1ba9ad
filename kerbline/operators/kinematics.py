"""Compute acceleration, g-force, GPS speed and harsh-driving flags for each trip.

These functions are steps for :mod:`kerbline.operators.ordered`. They read ``ts``, ``lat``, ``lon`` and
``speed`` (miles per hour), and overwrite any output columns that already exist.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbline.functions.columns import with_columns
from kerbline.functions.geo import geodesic_metres, great_circle_metres
from kerbline.functions.units import (
    GRAVITY,
    KM_PER_MILE,
    METRES_PER_MILE,
    MPH_TO_METRES_PER_SECOND,
    round_to_nine_decimals,
)
from kerbline.operators.ordered import Sequence

HARSH_ACCELERATION = "Harsh Acceleration"
HARSH_BRAKING = "Harsh Braking"
NOT_HARSH = "None"

IS_HARSH = "(harsh_acceleration OR harsh_braking)"
STARTS_EVENT = "(harsh_acceleration_unique OR harsh_braking_unique)"

WHEEL_COLUMNS = ["acceleration", "g_force", "g_force_g"]
GPS_COLUMNS = [
    "haversine",
    "vincenty",
    "gps_speed",
    "gps_acceleration",
    "gps_g_force",
    "gps_g_force_g",
]
FLAG_COLUMNS = [
    "harsh_acceleration",
    "harsh_acceleration_unique",
    "harsh_braking",
    "harsh_braking_unique",
    "map_grouping",
    "map_grouping_unique",
]

# GPS speed needs one preceding reading, GPS acceleration two, and event start detection three.
MEASURE_LOOKBACK_ROWS = 3

_STEP_COLUMNS = ["_ts", "_speed", "_lat", "_lon", "_seconds", "_haversine", "_vincenty"]


@dataclass(frozen=True)
class HarshLimits:
    """Harsh-driving thresholds. Speeds are in miles per hour; both forces are positive values in g."""

    acceleration_g: float = 0.3
    acceleration_min_speed: float = 10 / KM_PER_MILE
    braking_g: float = 0.4
    braking_min_speed: float = 0.0

    def accelerating(self, speed: str, g: str) -> str:
        return f"({speed} > {self.acceleration_min_speed}D AND {g} > {self.acceleration_g}D)"

    def braking(self, speed: str, g: str) -> str:
        return f"({speed} > {self.braking_min_speed}D AND {g} < {-self.braking_g}D)"


def wheel_motion(rows: DataFrame, trip: Sequence) -> DataFrame:
    """Add ``WHEEL_COLUMNS``, derived from the change in wheel speed since the previous reading."""
    rows = trip.neighbours(rows, _ts="lag(ts)", _speed="lag(speed)")
    return with_columns(
        rows, **_acceleration_exprs("", "(speed - _speed) / bigint(ts - _ts)")
    ).drop("_ts", "_speed")


def motion(
    rows: DataFrame, trip: Sequence, limits: HarshLimits = HarshLimits()
) -> DataFrame:
    """Add ``WHEEL_COLUMNS``, ``GPS_COLUMNS``, ``harsh_acceleration`` and ``harsh_braking``.

    GPS speed is the mean of the great-circle and geodesic speeds. A reading is flagged as harsh only if
    both the wheel sensor and GPS values exceed the thresholds.
    """
    return _with_motion_columns(
        rows, trip, limits, _acceleration_exprs("", "(speed - _speed) / _seconds")
    )


def measure(
    rows: DataFrame, trip: Sequence, limits: HarshLimits = HarshLimits()
) -> DataFrame:
    """Add the columns of :func:`motion` and all ``FLAG_COLUMNS``. The ``*_unique`` flags mark the start of an event."""
    return _with_events(motion(rows, trip, limits), trip)


def confirm_by_gps(
    rows: DataFrame, trip: Sequence, limits: HarshLimits = HarshLimits()
) -> DataFrame:
    """Like :func:`measure`, but reuse the existing ``WHEEL_COLUMNS``. Null wheel values are never flagged as harsh."""
    rows = _with_motion_columns(
        rows, trip, limits, {name: name for name in WHEEL_COLUMNS}
    )
    return _with_events(
        rows.fillna(False, ["harsh_acceleration", "harsh_braking"]), trip
    )


def with_expected_values(
    rows: DataFrame, trip: Sequence, limits: HarshLimits = HarshLimits()
) -> DataFrame:
    """Add ``expected_<column>`` for each existing :func:`measure` column, recomputed from its direct inputs.

    The value is null if an input is null or a latitude is out of range. A trip's first reading needs no inputs.
    """
    lag_aliases = {
        "ts": "_ts",
        "speed": "_speed",
        "lat": "_lat",
        "lon": "_lon",
        "gps_speed": "_gps_speed",
    }
    lag_aliases |= {"harsh_acceleration": "_accelerated", "harsh_braking": "_braked"}
    rows = trip.neighbours(
        rows, **{alias: f"lag({name})" for name, alias in lag_aliases.items()}
    )

    metrics = {"gps_speed": "(haversine + vincenty) / 2"}
    for name, distance_fn in (
        ("haversine", great_circle_metres),
        ("vincenty", geodesic_metres),
    ):
        has_valid_coords = (
            "abs(lat) <= 90 AND abs(_lat) <= 90 AND lon - _lon IS NOT NULL"
        )
        metrics[name] = (
            f"if({has_valid_coords}, {_speed_mph_sql(distance_fn('_lat', '_lon', 'lat', 'lon'))}, NULL)"
        )
    for prefix in ("", "gps_"):
        metrics[f"{prefix}acceleration"] = (
            f"({prefix}speed - _{prefix}speed) / nullif(bigint(ts - _ts), 0)"
        )
        metrics[f"{prefix}g_force"] = (
            f"{prefix}acceleration * {MPH_TO_METRES_PER_SECOND}D"
        )
        metrics[f"{prefix}g_force_g"] = (
            f"{prefix}acceleration * {MPH_TO_METRES_PER_SECOND}D / {GRAVITY}D"
        )

    wheel = ("speed", "g_force_g")
    gps = ("gps_speed", "gps_g_force_g")
    has_inputs = " AND ".join(f"{name} IS NOT NULL" for name in wheel + gps)
    flags = {
        "harsh_acceleration": f"if({has_inputs}, {limits.accelerating(*wheel)} AND {limits.accelerating(*gps)}, NULL)",
        "harsh_braking": f"if({has_inputs}, {limits.braking(*wheel)} AND {limits.braking(*gps)}, NULL)",
        "harsh_acceleration_unique": "harsh_acceleration AND NOT _accelerated",
        "harsh_braking_unique": "harsh_braking AND NOT _braked",
    }

    def build_expected_exprs(
        exprs: dict[str, str], initial_value: str
    ) -> dict[str, str]:
        case_template = "CASE WHEN _ts IS NULL THEN {} WHEN _ts < ts THEN {} END"
        return {
            f"expected_{name}": case_template.format(initial_value, expr)
            for name, expr in exprs.items()
        }

    return with_columns(
        rows,
        **build_expected_exprs(metrics, "0D"),
        **build_expected_exprs(flags, "false"),
        expected_map_grouping=_harsh_label_sql("harsh_acceleration", "harsh_braking"),
        expected_map_grouping_unique=_harsh_label_sql(
            "harsh_acceleration_unique", "harsh_braking_unique"
        ),
    ).drop(*lag_aliases.values())


def _with_motion_columns(
    rows: DataFrame, trip: Sequence, limits: HarshLimits, wheel_exprs: dict[str, str]
) -> DataFrame:
    rows = trip.neighbours(
        rows, _ts="lag(ts)", _speed="lag(speed)", _lat="lag(lat)", _lon="lag(lon)"
    )
    rows = with_columns(
        rows,
        _seconds="bigint(ts - _ts)",
        haversine=_speed_mph_sql(great_circle_metres("_lat", "_lon", "lat", "lon")),
        vincenty=_speed_mph_sql(geodesic_metres("_lat", "_lon", "lat", "lon")),
    )
    rows = trip.neighbours(rows, _haversine="lag(haversine)", _vincenty="lag(vincenty)")
    gps_speed = "(haversine + vincenty) / 2"
    gps_exprs = _acceleration_exprs(
        "gps_", f"({gps_speed} - (_haversine + _vincenty) / 2) / _seconds"
    )
    wheel = ("speed", wheel_exprs["g_force_g"])
    gps = (gps_speed, gps_exprs["gps_g_force_g"])
    return with_columns(
        rows,
        **wheel_exprs,
        **gps_exprs,
        gps_speed=gps_speed,
        harsh_acceleration=f"{limits.accelerating(*wheel)} AND {limits.accelerating(*gps)}",
        harsh_braking=f"{limits.braking(*wheel)} AND {limits.braking(*gps)}",
    ).drop(*_STEP_COLUMNS)


def _with_events(rows: DataFrame, trip: Sequence) -> DataFrame:
    rows = trip.neighbours(
        rows, _accelerated="lag(harsh_acceleration)", _braked="lag(harsh_braking)"
    )
    starts_accelerating = "harsh_acceleration AND _accelerated IS NOT TRUE"
    starts_braking = "harsh_braking AND _braked IS NOT TRUE"
    return with_columns(
        rows,
        harsh_acceleration_unique=starts_accelerating,
        harsh_braking_unique=starts_braking,
        map_grouping=_harsh_label_sql("harsh_acceleration", "harsh_braking"),
        map_grouping_unique=_harsh_label_sql(starts_accelerating, starts_braking),
    ).drop("_accelerated", "_braked")


def _speed_mph_sql(metres: str) -> str:
    return f"coalesce({metres} / bigint(ts - _ts) * {3600 / METRES_PER_MILE}D, 0)"


def _acceleration_exprs(prefix: str, mph_per_second: str) -> dict[str, str]:
    """Build SQL expressions for acceleration in mph/s, m/s^2 and g. All are 0 for a trip's first reading."""
    acceleration = f"coalesce({round_to_nine_decimals(mph_per_second)}, 0)"
    acceleration_mps2 = f"{acceleration} * {MPH_TO_METRES_PER_SECOND}D"
    return {
        f"{prefix}acceleration": acceleration,
        f"{prefix}g_force": round_to_nine_decimals(acceleration_mps2),
        f"{prefix}g_force_g": round_to_nine_decimals(
            f"{acceleration_mps2} / {GRAVITY}D"
        ),
    }


def _harsh_label_sql(accelerating: str, braking: str) -> str:
    return f"if({accelerating}, '{HARSH_ACCELERATION}', if({braking}, '{HARSH_BRAKING}', '{NOT_HARSH}'))"
