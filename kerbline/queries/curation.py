"""Queries that transform raw logs into curated records, as individual steps and as end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import attribution, curation, seconds
from kerbline.plans import curate
from kerbline.queries.period import YARD_SHEET_CUTOFF
from kerbline.runtime import new_scratch_folder
from kerbline.sinks.store import Store
from kerbline.sources.tables import read_table, read_tables

_INPUT_TABLES = ("log_lines", "yard_rows", "depots")


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logs into typed records and quarantine unparseable lines."""
    return curate.parse_logs(
        read_table(spark, data_dir, "log_lines"),
        new_scratch_folder(spark, "quarantine"),
    )


def round_log_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round record timestamps to whole seconds using the rules of each of the three parser versions."""
    return seconds.round_seconds(read_table(spark, data_dir, "log_lines"))


def best_reading_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one record per log and second, preferring the lowest non-zero speed."""
    return seconds.deduplicate_per_second(
        read_table(spark, data_dir, "log_lines")
    ).drop("is_complete")


def module_fill_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per log and second from the main module, filling gaps from the other modules."""
    return seconds.fill_gaps_from_modules(
        read_table(spark, data_dir, "log_lines")
    ).drop("is_complete")


def attribute_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each complete per-second reading to the on-duty operator and route, with speed in mph."""
    lines, yard_rows = read_tables(spark, data_dir, "log_lines", "yard_rows")
    return attribution.attribute_readings(
        seconds.deduplicate_per_second(lines), curation.find_trips(lines, yard_rows)
    )


def curate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, producing cleaned per-second records with operator, kinematics, harsh flags and depot."""
    return curate.curate_logs(
        *read_tables(spark, data_dir, *_INPUT_TABLES),
        new_scratch_folder(spark, "curated"),
    )


def curate_logs_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with the legacy settings used for historical results."""
    return curate.curate_logs_strict(
        *read_tables(spark, data_dir, *_INPUT_TABLES),
        new_scratch_folder(spark, "curated"),
    )


def curate_logs_framework_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the logs using the first parser version."""
    return curate.curate_logs_framework_only(
        *read_tables(spark, data_dir, *_INPUT_TABLES),
        new_scratch_folder(spark, "curated"),
    )


def curate_logs_module_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the logs using the second parser version."""
    return curate.curate_logs_module_fill(
        *read_tables(spark, data_dir, *_INPUT_TABLES),
        new_scratch_folder(spark, "curated"),
    )


def compare_parser_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the output of the three parser versions for each log."""
    return curation.compare_parser_versions(
        *read_tables(spark, data_dir, *_INPUT_TABLES)
    )


def publish_operator_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one CSV file per log and operator and return the file metadata."""
    return curate.publish_operator_files(
        *read_tables(spark, data_dir, *_INPUT_TABLES),
        new_scratch_folder(spark, "published"),
    )


def backfill_late_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate with the on-time yard rows, then backfill the stored table using the late-arriving rows."""
    lines, yard_rows, depots = read_tables(spark, data_dir, *_INPUT_TABLES)
    is_late = f"published_at >= TIMESTAMP_NTZ '{YARD_SHEET_CUTOFF}'"
    store = Store(spark, new_scratch_folder(spark, "curated"))
    with store.commit():
        curate.curate_into(store, lines, yard_rows.where(f"NOT {is_late}"), depots)
    return curate.backfill_late_shifts(
        store, lines, yard_rows, yard_rows.where(is_late), depots
    )
