"""Unit conversions and vehicle classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors for published records. Some are deliberately truncated so that new output matches legacy output.
FEET_PER_SECOND_TO_MPH = 3600 / 5280
EARLY_FEET_PER_SECOND_TO_MPH = 0.681818
METRES_PER_MILE = 1609.344
KM_PER_MILE = 1.60934
MPH_TO_METRES_PER_SECOND = 1609.34 / 3600
GRAVITY = 9.81

# The inclusive range of express bus numbers, and the maximum plausible speed of each class in miles per hour.
EXPRESS_BUSES = (1527, 2716)
EXPRESS_SPEED_CAP = 60
LOCAL_SPEED_CAP = 40


def round_to_nine_decimals(expr: str) -> str:
    """Return SQL that rounds a double to nine decimals, half to even, avoiding Spark's per-value BigDecimal."""
    return f"(rint(({expr}) * 1e9) / 1e9)"


def _is_express(bus_id_col: str) -> Column:
    return F.col(bus_id_col).between(*EXPRESS_BUSES)


def vehicle_class(bus_id_col: str = "bus_id") -> Column:
    """Classify a bus as ``express`` or ``local`` by its number."""
    return F.when(_is_express(bus_id_col), "express").otherwise("local")


def speed_cap(bus_id_col: str = "bus_id") -> Column:
    """Return the maximum plausible speed of the bus, in miles per hour."""
    return F.when(_is_express(bus_id_col), EXPRESS_SPEED_CAP).otherwise(LOCAL_SPEED_CAP)
