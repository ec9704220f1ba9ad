"""Queries on exported CSV files and their target tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.columns import summarize
from kerbline.operators.exports import (
    check_files,
    compare_shapes,
    summarize_comparison,
    diff_rows,
    reconcile_counts,
)
from kerbline.plans import exports, load
from kerbline.plans.publish import DRIVING_AGGREGATES
from kerbline.queries.period import FIRST_DAY, LAST_DAY
from kerbline.runtime import new_scratch_folder
from kerbline.sinks.store import Store
from kerbline.sinks.warehouse import CatalogTable
from kerbline.sources.tables import read_table, read_tables

# Special-purpose export folders, and the number of columns the candidate run is expected to add.
BASELINE = "Baseline"
CANDIDATE = "Candidate"
REDELIVERY = "Redelivery"
ADDED_COLUMN_COUNT = 15


def _read_export_runs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, "export_files").where(F.col("folder") == run)
        for run in (BASELINE, CANDIDATE)
    ]


def _create_scratch_table(folder: str) -> CatalogTable:
    return CatalogTable(
        f"kerbline_{uuid.uuid4().hex}", "curated", f"{folder}/warehouse"
    )


def _build_store_with_redelivery(
    spark: SparkSession, data_dir: str, apply: Callable[[Store, DataFrame], None]
) -> Store:
    files = read_table(spark, data_dir, "export_files")
    store = Store(spark, new_scratch_folder(spark, "loaded"))
    apply(store, files.where(F.col("folder") != REDELIVERY))
    apply(store, files.where(F.col("folder") == REDELIVERY))
    return store


def load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files that match the declared schema into a new table and return its contents."""
    output_dir = new_scratch_folder(spark, "loaded")
    table = _create_scratch_table(output_dir)
    load.load_exports(
        read_table(spark, data_dir, "export_files"), table, f"{output_dir}/rejected"
    )
    return table.read(spark)


def rejected_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return the files it would reject, with their row count and first validation error."""
    checked_files = check_files(read_table(spark, data_dir, "export_files"))
    return checked_files.dropna(subset="reason").select(
        "folder", "file_name", "row_count", "reason"
    )


def replace_redelivered_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports, keeping only the latest version of each file name, and return the rows."""
    rows = load.current_file_rows(
        _build_store_with_redelivery(spark, data_dir, load.replace_files)
    )
    return rows.select(
        "file_name",
        "row_no",
        "folder",
        "bus_id",
        "operator_id",
        "ts",
        "speed",
        "gps_speed",
        "versions",
    )


def upsert_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports and return the latest delivered row per bus, operator and second."""
    rows = _build_store_with_redelivery(spark, data_dir, load.merge_rows).read("rows")
    lineage_columns = ["folder", "file_name", "row_no"]
    return rows.select(
        *load.ROW_KEY,
        *lineage_columns,
        "route",
        "speed",
        "gps_speed",
        "map_grouping",
        "deliveries",
    )


def archives_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the upload share to a new table and summarize each loaded trip."""
    inputs = read_tables(
        spark, data_dir, "log_archives", "fleet_lists", "yard_rows", "depots"
    )
    output_dir = new_scratch_folder(spark, "loaded")
    table = _create_scratch_table(output_dir)
    load.archives_to_warehouse(
        *inputs, FIRST_DAY, LAST_DAY, f"{output_dir}/logs", table
    )
    return summarize(
        table.read(spark),
        ["file_name", "row_id", "bus_id", "operator_id", "route", "division"],
        row_count="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        **DRIVING_AGGREGATES,
    )


def combine_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the reporting period's curated folders into one export, allowing for different schemas."""
    files = read_table(spark, data_dir, "export_files")
    folder_substrings = ["Curated", f"{FIRST_DAY} - {LAST_DAY}"]
    return exports.combine_exports(
        files, folder_substrings, new_scratch_folder(spark, "combined")
    )


def reconcile_export_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts per file, per folder and overall."""
    return reconcile_counts(read_table(spark, data_dir, "export_files"))


def compare_export_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each candidate file matches the shape of its baseline file, plus the added columns."""
    return exports.compare_export_folders(
        *_read_export_runs(spark, data_dir),
        ADDED_COLUMN_COUNT,
        new_scratch_folder(spark, "compared"),
    )


def export_comparison_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize in one row whether the candidate run matches the baseline in file count, names and shapes."""
    return summarize_comparison(
        compare_shapes(*_read_export_runs(spark, data_dir), ADDED_COLUMN_COUNT)
    )


def diff_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-second rows that the candidate run added, removed or changed."""
    return diff_rows(*_read_export_runs(spark, data_dir))


def drop_backup_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite all files without their leftover backup column."""
    return exports.drop_backup_column(
        read_table(spark, data_dir, "export_files"),
        new_scratch_folder(spark, "rewritten"),
    )


def upgrade_legacy_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy files to the full schema, adding GPS columns and applying the current harsh event rule."""
    files = read_table(spark, data_dir, "export_files")
    return exports.upgrade_legacy_exports(files, new_scratch_folder(spark, "upgraded"))


def audit_export_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find kinematics, flag, depot or hour values in loadable files that are inconsistent with the file's own data."""
    files, depots = read_tables(spark, data_dir, "export_files", "depots")
    return exports.audit_export_values(
        files, depots, new_scratch_folder(spark, "findings")
    )


def audit_export_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the complete yard sheets attribute each loaded row to its recorded operator, another, or none."""
    files, yard_rows = read_tables(spark, data_dir, "export_files", "yard_rows")
    return exports.audit_export_attribution(
        files, yard_rows, new_scratch_folder(spark, "verdicts")
    )
