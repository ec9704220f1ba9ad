"""Queries on yard shifts and log-to-shift matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import service
from kerbline.operators import shifts
from kerbline.operators.parsing import log_dates, parse_record_times
from kerbline.operators.seconds import deduplicate_per_second
from kerbline.sources.tables import read_table, read_tables


def shift_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid shifts with their pull-out and pull-in timestamps."""
    return shifts.build_shift_windows(read_table(spark, data_dir, "yard_rows"))


def file_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate shifts for each log, numbered in publication order."""
    lines, yard_rows = read_tables(spark, data_dir, "log_lines", "yard_rows")
    return shifts.number_trips(shifts.file_trips(log_dates(lines), yard_rows))


def prefix_matched_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match shifts to each log using the first parser version's prefix rule."""
    return shifts.prefix_matched_shifts(
        *read_tables(spark, data_dir, "log_lines", "yard_rows")
    )


def unmatched_log_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log dates that have no valid shift, with the reason."""
    lines, yard_rows = read_tables(spark, data_dir, "log_lines", "yard_rows")
    return shifts.unmatched_log_dates(log_dates(lines), yard_rows)


def overlapping_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping shifts for the same bus."""
    return service.overlapping_shifts(shift_windows(spark, data_dir))


def off_shift_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bus movement with no operator on duty."""
    readings = deduplicate_per_second(read_table(spark, data_dir, "log_lines"))
    return service.off_shift_movement(readings, shift_windows(spark, data_dir))


def shift_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log coverage for each shift."""
    records = parse_record_times(read_table(spark, data_dir, "log_lines"))
    return service.shift_log_coverage(records, shift_windows(spark, data_dir))


def missing_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-service bus-days with no log in the upload share, extracted logs or exports."""
    archives, lines, exports = read_tables(
        spark, data_dir, "log_archives", "log_lines", "export_files"
    )
    file_name_dfs = (
        archives.select("archive_name"),
        lines.select("file_name").distinct(),
        exports.select("file_name"),
    )
    return service.find_missing_uploads(shift_windows(spark, data_dir), *file_name_dfs)


def pull_out_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and scheduled pull-out and pull-in times per day and depot."""
    return service.compute_pull_out_punctuality(shift_windows(spark, data_dir))
