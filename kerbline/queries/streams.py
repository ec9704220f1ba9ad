"""Streaming queries that process all available data in the input tables and return the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.queries.period import MONTH_PREFIX
from kerbline.runtime import new_scratch_folder
from kerbline.sinks.store import Store
from kerbline.sources.tables import read_table, read_tables, stream_table
from kerbline.streaming import files, monitors
from kerbline.streaming.arrivals import Inbox, TableRows
from kerbline.streaming.table_logs import TableLogSource


def _create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_folder(spark, "stream"))


def _create_inbox_from_table(spark: SparkSession, data_dir: str, table: str) -> Inbox:
    inbox = Inbox(spark, new_scratch_folder(spark, "inbox"), table)
    inbox.deliver(read_table(spark, data_dir, table))
    return inbox


def stream_extract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract archives as they arrive and return the extraction status of each."""
    inbox = _create_inbox_from_table(spark, data_dir, "log_archives")
    return files.extract_arriving_archives(
        inbox, new_scratch_folder(spark, "unpacked"), _create_scratch_store(spark)
    )


def stream_curate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each log as it arrives and return the curated table."""
    yard_rows, depots = read_tables(spark, data_dir, "yard_rows", "depots")
    inbox = _create_inbox_from_table(spark, data_dir, "log_lines")
    return files.curate_arriving_logs(
        inbox, yard_rows, depots, _create_scratch_store(spark)
    )


def stream_publish_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, curate and publish each upload as it arrives, and return metadata for the final operator files."""
    yard_rows, depots = read_tables(spark, data_dir, "yard_rows", "depots")
    upload_source = TableRows(stream_table(spark, data_dir, "log_archives"))
    output_dir = new_scratch_folder(spark, "published")
    return files.publish_arriving_uploads(
        upload_source,
        lambda: yard_rows,
        depots,
        output_dir,
        _create_scratch_store(spark),
    )


def stream_logs_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate, publish and load from the log and yard row streams, and return the target table's main columns."""
    store = _create_scratch_store(spark)
    log_source = TableLogSource(store, "logs", data_dir)
    yard_source = TableRows(stream_table(spark, data_dir, "yard_rows"))
    depots = read_table(spark, data_dir, "depots")
    output_dir = new_scratch_folder(spark, "published")
    rows = files.load_arriving_logs(log_source, yard_source, depots, output_dir, store)
    driving_columns = [
        "lat",
        "lon",
        "heading",
        "speed",
        "gps_speed",
        "map_grouping",
        "map_grouping_unique",
    ]
    return rows.select(
        "file_name", "operator_no", "ts", "bus_id", "operator_id", *driving_columns
    )


def stream_load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files as they arrive and return the totals per folder."""
    return files.load_arriving_exports(
        stream_table(spark, data_dir, "export_files"), _create_scratch_store(spark)
    )


def stream_retry_late_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logs to yard rows regardless of arrival order and return the match status of each log date."""
    lines, yard_rows = (
        stream_table(spark, data_dir, table) for table in ("log_lines", "yard_rows")
    )
    return monitors.retry_late_sheets(lines, yard_rows, _create_scratch_store(spark))


def stream_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines per source bus and hour."""
    return monitors.track_line_quality(
        stream_table(spark, data_dir, "log_lines"),
        MONTH_PREFIX,
        _create_scratch_store(spark),
    )


def stream_harsh_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert at the start of each harsh event."""
    return monitors.raise_harsh_alerts(
        stream_table(spark, data_dir, "trip_readings"), _create_scratch_store(spark)
    )


def stream_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each bus's last known position and speed."""
    return monitors.track_last_positions(
        stream_table(spark, data_dir, "log_lines"), _create_scratch_store(spark)
    )


def stream_logging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each bus's records into periods of continuous logging."""
    return monitors.track_logging_sessions(
        stream_table(spark, data_dir, "log_lines"), _create_scratch_store(spark)
    )
