"""Data quality queries on the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics.sketches import find_frequent_statuses
from kerbline.operators import audits
from kerbline.operators.parsing import parse_lines, find_skipped_lines
from kerbline.plans import audit
from kerbline.queries.period import MONTH_PREFIX
from kerbline.runtime import new_scratch_folder
from kerbline.sources.tables import read_table


def audit_line_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that do not have 16 fields, with non-printable characters made visible."""
    return audit.audit_line_width(
        read_table(spark, data_dir, "log_lines"), new_scratch_folder(spark, "audit")
    )


def audit_line_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that do not start with a date in the reporting month."""
    lines = read_table(spark, data_dir, "log_lines")
    return audit.audit_line_dates(
        lines, MONTH_PREFIX, new_scratch_folder(spark, "audit")
    )


def audit_marker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with an unexpected prompt marker."""
    return audit.audit_marker_lines(
        read_table(spark, data_dir, "log_lines"), new_scratch_folder(spark, "audit")
    )


def distinct_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines flagged by the three line audits, deduplicated and sorted."""
    lines = read_table(spark, data_dir, "log_lines")
    return audit.list_distinct_bad_lines(
        lines, MONTH_PREFIX, new_scratch_folder(spark, "audit")
    )


def failed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each log passes, produces warnings or fails under strict parsing."""
    return audit.report_failed_files(
        read_table(spark, data_dir, "log_lines"), new_scratch_folder(spark, "audit")
    )


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines skipped by the parser, with the reason and raw text."""
    return find_skipped_lines(read_table(spark, data_dir, "log_lines"))


def line_width_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per line skipped for having too many fields, with expected and actual field counts."""
    return audits.build_width_warnings(read_table(spark, data_dir, "log_lines"))


def character_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct characters in the logs."""
    return audits.build_character_inventory(read_table(spark, data_dir, "log_lines"))


def line_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid lines per log and failure reason."""
    return audits.count_line_faults(read_table(spark, data_dir, "log_lines"))


def audit_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bus each log is filed under with the vehicle ID reported by its onboard unit."""
    return audits.check_vehicle_ids(read_table(spark, data_dir, "log_lines"))


def split_fused_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from lines concatenated by a missing line break."""
    return audits.split_fused_lines(read_table(spark, data_dir, "log_lines"))


def resent_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each log that duplicate previously delivered records."""
    return audits.count_resent_lines(read_table(spark, data_dir, "log_lines"))


def approx_frequent_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which status messages occur in at least 0.5% of records."""
    return find_frequent_statuses(parse_lines(read_table(spark, data_dir, "log_lines")))
