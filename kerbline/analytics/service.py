"""Reports that reconcile depot shifts against each other and against the telemetry logs.

``shifts`` is always the output of :func:`kerbline.operators.shifts.build_shift_windows`. Time intervals are joined
on bus and hour, which spreads a skewed bus across hourly buckets and limits matches to shifts in the same bucket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    HOUR,
    MINUTE,
    to_period_index,
    explode_periods,
    to_second_index,
)
from kerbline.functions.columns import with_columns, summarize
from kerbline.functions.names import parse_log_bus_number, log_date
from kerbline.functions.units import FEET_PER_SECOND_TO_MPH
from kerbline.runtime import materialize


def _explode_by_hour(shifts: DataFrame) -> DataFrame:
    """Explode shifts into one row per hour. Hint a sort-merge join because Spark's size estimate ignores the extra rows."""
    return shifts.withColumn("hour", explode_periods("pull_out", "pull_in", HOUR)).hint(
        "merge"
    )


def overlapping_shifts(shifts: DataFrame) -> DataFrame:
    """Find pairs of shifts on the same bus that overlap (endpoints included) and therefore double-count readings.

    One shift of each pair starts within the other, so joining on its start hour finds the pair exactly once.
    """
    shift_struct = "struct(pull_out, row_id, pull_in, operator_no)"
    active = _explode_by_hour(shifts).selectExpr(
        "bus_id", "hour", f"{shift_struct} AS first"
    )
    starting = shifts.select(
        "bus_id",
        to_period_index("pull_out", HOUR).alias("hour"),
        F.expr(f"{shift_struct} AS second"),
    )
    pairs = active.join(starting, ["bus_id", "hour"]).where(
        "first < second AND second.pull_out <= first.pull_in"
    )
    return pairs.selectExpr(
        "least(first.row_id, second.row_id) AS row_id_a",
        "greatest(first.row_id, second.row_id) AS row_id_b",
        "bus_id",
        "second.pull_out AS overlap_start",
        "least(first.pull_in, second.pull_in) AS overlap_end",
        "bigint(least(first.pull_in, second.pull_in) - second.pull_out) AS overlap_seconds",
        "first.operator_no = second.operator_no AS same_operator",
    )


def off_shift_movement(per_second: DataFrame, shifts: DataFrame) -> DataFrame:
    """Count the seconds of movement outside any operator's shift, per bus and day.

    Shifts start and end on minute boundaries, so seconds 1-59 of a minute are either all on shift or all off shift.
    Before the join, readings are aggregated per log file and minute into one bitmask for second 0 and one for the rest.
    """
    # Clipping to the hour leaves fewer than 2,000 distinct intervals per bus and hour, regardless of the shift count.
    intervals = _explode_by_hour(shifts).select(
        F.col("bus_id").alias("shift_bus"),
        "hour",
        F.greatest(to_second_index("pull_out"), F.expr(f"hour * {HOUR}")).alias(
            "first_second"
        ),
        F.least(to_second_index("pull_in"), F.expr(f"(hour + 1) * {HOUR}")).alias(
            "last_second"
        ),
    )
    moving = per_second.where("bus_id IS NOT NULL AND speed > 0")
    masks = summarize(
        with_columns(
            moving, minute=to_period_index("ts", MINUTE), on_the_minute="second(ts) = 0"
        ),
        ["bus_id", "file_name", "minute", "on_the_minute"],
        mask="bit_or(shiftleft(1L, second(ts)))",
        first_ts="min(ts)",
        last_ts="max(ts)",
        speed="max(speed)",
    )
    masks = with_columns(
        masks, second=to_second_index("first_ts"), move_date="date(first_ts)"
    )
    is_on_shift = f"bus_id = shift_bus AND second div {HOUR} = hour AND second >= first_second AND second <= last_second"
    off_shift = masks.join(intervals.distinct(), F.expr(is_on_shift), "left_anti")
    # For each bus-day, the grouping sets produce one row per minute (across all log files) and one row per log file.
    day_keys = ["bus_id", "move_date"]
    agg_exprs = [
        "bit_or(mask) AS mask",
        "min(first_ts) AS first_ts",
        "max(last_ts) AS last_ts",
        "max(speed) AS speed",
    ]
    grouped = off_shift.groupingSets(
        [[*day_keys, "minute"], [*day_keys, "file_name"]],
        *day_keys,
        "minute",
        "file_name",
    )
    return summarize(
        grouped.agg(*map(F.expr, agg_exprs)),
        day_keys,
        moving_seconds="sum(if(minute IS NULL, 0, bit_count(mask)))",
        file_count="count(file_name)",
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        max_speed=f"max(speed) * {FEET_PER_SECOND_TO_MPH}D",
    )


def shift_log_coverage(records: DataFrame, shifts: DataFrame) -> DataFrame:
    """Compute each shift's logged seconds, log file count and longest logging gap.

    Before the join with shifts, records are aggregated into one bitmask of seconds per log file and minute.
    """
    minute = to_period_index("logged_at", MINUTE).alias("minute")
    masks = summarize(
        records,
        ["bus_id", "file_name", minute],
        mask="bit_or(shiftleft(1L, second(logged_at)))",
    )
    masks = materialize(masks)
    intervals = with_columns(
        shifts,
        first_minute=to_period_index("pull_out", MINUTE),
        last_minute=to_period_index("pull_in", MINUTE),
    )

    def clip_to_shifts(minute_masks: DataFrame) -> DataFrame:
        """Join masks to their shifts. Shifts start and end on minute boundaries, so the last minute keeps only second 0."""
        joined = with_columns(minute_masks, hour="minute div 60").join(
            _explode_by_hour(intervals), ["bus_id", "hour"]
        )
        on_shift = joined.where("minute >= first_minute AND minute <= last_minute")
        return with_columns(
            on_shift, mask="if(minute = last_minute, mask & 1, mask)"
        ).where("mask != 0")

    file_counts = summarize(
        clip_to_shifts(masks), ["row_id"], file_count="count(DISTINCT file_name)"
    )
    # A mask's highest set bit is its last logged second, and runs of zeros between set bits are logging gaps.
    trimmed_bits = "trim(TRAILING '0' FROM bin(mask))"
    per_minute = with_columns(
        clip_to_shifts(summarize(masks, ["bus_id", "minute"], mask="bit_or(mask)")),
        first_second=f"(minute - first_minute) * 60 + length(bin(mask)) - length({trimmed_bits})",
        last_second="(minute - first_minute) * 60 + length(bin(mask)) - 1",
        inner_silence=f"if(bit_count(mask) > 1, length(array_max(split({trimmed_bits}, '1'))) + 1, 0)",
    )
    previous_logged_second = F.lag("last_second", default=0).over(
        Window.partitionBy("row_id").orderBy("minute")
    )
    per_shift = summarize(
        per_minute.withColumn("heard_until", previous_logged_second),
        ["row_id"],
        logged_seconds="sum(bit_count(mask))",
        silence="max(greatest(inner_silence, first_second - heard_until))",
        last_second="max(last_second)",
    )
    coverage = (
        shifts.join(per_shift, "row_id", "left")
        .join(file_counts, "row_id", "left")
        .fillna(0)
    )
    return coverage.selectExpr(
        "row_id",
        "bus_id",
        "bigint(pull_in - pull_out) AS shift_seconds",
        "logged_seconds",
        "file_count",
        "greatest(silence, bigint(pull_in - pull_out) - last_second) AS longest_silence",
    )


def find_missing_uploads(shifts: DataFrame, *file_names: DataFrame) -> DataFrame:
    """Find bus-days that have shifts but no matching log in any of the single-column ``file_names`` DataFrames."""
    names = reduce(DataFrame.union, file_names).toDF("name")
    uploads = names.select(
        parse_log_bus_number("name").alias("bus_id"),
        log_date("name").alias("service_date"),
    )
    shift_days = shifts.selectExpr("bus_id", "service_date", "true AS is_shift")
    bus_days = summarize(
        shift_days.unionByName(with_columns(uploads, is_shift="false")),
        ["bus_id", "service_date"],
        shift_count="count_if(is_shift)",
        is_seen="bool_or(NOT is_shift)",
    )
    # Each bus now has one row per day, so the window partition size is bounded by the number of days.
    last_seen = "max(if(is_seen, service_date, NULL)) OVER (PARTITION BY bus_id ORDER BY service_date)"
    return (
        with_columns(bus_days, last_seen=last_seen).where("NOT is_seen").drop("is_seen")
    )


def compute_pull_out_punctuality(shifts: DataFrame) -> DataFrame:
    """Compute late counts and mean delays for pull-outs and pull-ins, per day and depot.

    Delays are in minutes, wrapped to within 12 hours of the scheduled time.
    """
    delay_expr = "pmod(bigint({} - {}) div 60 + 720, 1440) - 720".format
    return summarize(
        with_columns(
            shifts,
            out_delay=delay_expr("pull_out", "scheduled_out"),
            in_delay=delay_expr("pull_in", "scheduled_in"),
        ),
        ["service_date", "uts_depot"],
        shift_count="count(*)",
        late_outs="count_if(out_delay > 0)",
        late_ins="count_if(in_delay > 0)",
        mean_out_delay="avg(out_delay)",
        mean_in_delay="avg(in_delay)",
    )
