"""Queries on the log archives in the upload share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.archives import build_manifest
from kerbline.plans import ingest
from kerbline.queries.period import FIRST_DAY, LAST_DAY
from kerbline.runtime import new_scratch_folder
from kerbline.sources.tables import read_table, read_tables


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of the upload share with the bus, date, upload delay and size of each object."""
    return build_manifest(read_table(spark, data_dir, "log_archives"))


def select_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each upload in the reporting period to the folder of every depot that lists its bus."""
    archives, fleet_lists = read_tables(spark, data_dir, "log_archives", "fleet_lists")
    return ingest.select_archives(
        archives,
        fleet_lists,
        FIRST_DAY,
        LAST_DAY,
        new_scratch_folder(spark, "selected"),
    )


def set_aside_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split uploads by whether their name contains the last date of the reporting period."""
    archives = read_table(spark, data_dir, "log_archives")
    output_dir = new_scratch_folder(spark, "sorted")
    return ingest.set_aside_archives(
        archives, f"{LAST_DAY:%y%m%d}", f"{output_dir}/kept", f"{output_dir}/extra"
    )


def extract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all ZIP archives, overwriting earlier members with later ones, and return the file metadata."""
    return ingest.extract_archives(
        read_table(spark, data_dir, "log_archives"),
        new_scratch_folder(spark, "unpacked"),
    )


def extract_archives_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all ZIP archives without overwriting files and return each member's extraction status."""
    archives = read_table(spark, data_dir, "log_archives")
    return ingest.extract_archives_versioned(
        archives, new_scratch_folder(spark, "unpacked")
    )


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text lines from all ZIP archives, with line numbers."""
    return ingest.read_archive_lines(
        read_table(spark, data_dir, "log_archives"),
        new_scratch_folder(spark, "reports"),
    )
