"""Schemas and readers for the input tables, stored as ``<folder>/<name>.parquet`` (a file or a folder of files)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbline.layout import DAY_COLUMN, curated_fields
from kerbline.storage import Folder, literally

SCHEMAS = {
    "log_archives": "archive_name string, modified_at timestamp_ntz, body binary",
    "log_lines": "file_name string, line_no bigint, line string, bus string, arrived_at timestamp_ntz",
    "yard_rows": (
        "row_id bigint, service_date date, published_at timestamp_ntz, unscheduled_po string, scheduled_po string,"
        " actual_po string, scheduled_pi string, actual_pi string, bus string, operator_no string, route string,"
        " uts_depot string, po_depot string"
    ),
    "fleet_lists": "bus string, list_depot string",
    "depots": "code string, depot string, division string",
    "trips": (
        "trip_id bigint, bus_id bigint, operator_id bigint, route string, uts_depot string,"
        " pull_out timestamp_ntz, pull_in timestamp_ntz"
    ),
    "trip_readings": "trip_id bigint, ts timestamp_ntz, lat double, lon double, heading double, speed double",
    "export_files": "folder string, file_name string, written_at timestamp_ntz, body string",
}

# File name column of each table that stores one whole file per row.
_FILE_NAME_COLUMNS = {"log_archives": "archive_name", "export_files": "file_name"}

BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    return (
        repartition_small_scan(df, _FILE_NAME_COLUMNS[name])
        if name in _FILE_NAME_COLUMNS
        else df
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_curated_days(
    spark: SparkSession, folder: str, first_day: date, last_day: date
) -> DataFrame:
    """Read a curation run's records for an inclusive date range. Partitions outside the range are pruned."""
    columns_ddl = ", ".join(
        f"{field.column} {field.type}" for field in curated_fields()
    )
    reader = spark.read.schema(
        f"file_name string, row_id bigint, {columns_ddl}, {DAY_COLUMN} date"
    )
    records_df = reader.parquet(literally(Folder(folder).location))
    return records_df.where(
        f"{DAY_COLUMN} BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
    ).drop(DAY_COLUMN)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream. Micro-batches are sized to the cluster unless ``files_per_batch`` is given."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **_stream_options(spark, files_per_batch)
    )
    # Use a glob so the path can match either a single file or a folder.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores, since each row is a whole file and expensive to process.

    A scan with more partitions than cores is returned unchanged to avoid shuffling large inputs.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores, key)


def _stream_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int | str]:
    """Return file stream options that process a backlog in bounded micro-batches and accept files of any age."""
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit = {
            "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism
        }
    return {**rate_limit, "maxFileAge": "36500d"}
