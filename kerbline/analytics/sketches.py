"""Approximate aggregations using mergeable sketches. Each task emits a fixed-size summary regardless of key skew."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import summarize
from kerbline.functions.geo import with_map_cells

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Distinct counts are exact up to 2**13 and have a standard error of 1.1% above that.
DISTINCT_SKETCH_BITS = 13
# The count error of a frequent-items sketch with m counters is at most FREQUENT_ITEMS_ERROR * total_rows / m.
FREQUENT_ITEMS_ERROR = 3.5


def estimate_speed_quantiles(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Estimate the median, 85th and 99th percentiles of moving speed per route and hour of day."""
    quantiles = summarize(
        readings.where("speed > 0").join(trips.select("trip_id", "route"), "trip_id"),
        ["route", F.hour("ts").alias("hour_of_day")],
        readings="count(*)",
        speeds=F.percentile_approx("speed", [0.5, 0.85, 0.99], QUANTILE_ACCURACY),
    )
    return quantiles.selectExpr(
        "* EXCEPT (speeds)", "speeds[0] AS p50", "speeds[1] AS p85", "speeds[2] AS p99"
    )


def estimate_cell_traffic(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the reading count and approximate distinct trip and operator counts for each map cell."""
    return summarize(
        with_map_cells(readings).join(
            trips.select("trip_id", "operator_id"), "trip_id"
        ),
        ["cell_lat", "cell_lon"],
        readings="count(*)",
        trip_estimate=F.theta_sketch_estimate(
            F.theta_sketch_agg("trip_id", DISTINCT_SKETCH_BITS)
        ),
        operator_estimate=F.theta_sketch_estimate(
            F.theta_sketch_agg("operator_id", DISTINCT_SKETCH_BITS)
        ),
    )


def find_frequent_statuses(
    records: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all statuses that account for at least ``min_share`` of the non-null statuses.

    The result may include false positives, but none with a share below ``min_share - tolerance``.
    """
    cutoff = min_share - tolerance / 2
    num_counters = math.ceil(FREQUENT_ITEMS_ERROR / (tolerance / 2))
    num_candidates = math.ceil(1 / (min_share - tolerance))
    sketch = records.dropna(subset="status").selectExpr(
        "count(*) AS total_rows",
        f"approx_top_k(status, {num_candidates}, {num_counters}) AS top",
    )
    candidates = sketch.selectExpr(
        "inline(top) AS (status, count_estimate)", "total_rows"
    )
    return candidates.where(f"count_estimate >= {cutoff}D * total_rows")
