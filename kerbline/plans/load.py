"""Jobs that load curated records into tables and update those tables incrementally."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import (
    with_columns,
    semi_join,
    on_days,
    allow_skew_join,
    summarize,
)
from kerbline.functions.names import log_date
from kerbline.layout import DAY_COLUMN
from kerbline.operators import curation
from kerbline.operators.archives import filter_fleet_uploads
from kerbline.operators.exports import (
    FILE_KEY,
    check_files,
    filter_valid_files,
    parse_typed_rows,
)
from kerbline.operators.ordered import get_max_group_rows
from kerbline.operators.parsing import find_skipped_lines
from kerbline.plans.ingest import unpack_latest
from kerbline.runtime import (
    materialize_as_parquet,
    broadcast_if_small,
    run_concurrently,
    is_broadcastable,
    materialize,
)
from kerbline.sinks.csv import new_reports_folder, write_csv
from kerbline.sinks.jdbc import JdbcTable
from kerbline.sinks.parquet import write_parquet
from kerbline.sinks.store import Store, day_zone
from kerbline.sinks.warehouse import CatalogTable
from kerbline.sources.files import FileListing
from kerbline.sources.folders import as_log_lines
from kerbline.storage import Folder

ROW_KEY = ["bus_id", "operator_id", "ts"]

_FILE_VERSION_KEY = [*FILE_KEY, "written_at"]
_log = logging.getLogger(__name__)


def has_long_files(validation_results: DataFrame) -> bool:
    """Return whether any ``wanted`` file has too many rows for a single task."""
    return not validation_results.where(
        f"wanted AND row_count > {get_max_group_rows(validation_results.sparkSession)}"
    ).isEmpty()


def parse_accepted_files(
    files: DataFrame, validation_results: DataFrame, **extra_columns: str
) -> DataFrame:
    """Parse the files marked ``wanted`` into typed rows, given the materialized ``validation_results`` for all ``files``.

    To avoid shuffling file contents, the excluded file names are broadcast. If there are too many, each file is
    revalidated instead. A shuffle is needed only if valid files are also excluded and the wanted names are too many
    to broadcast as well. ``extra_columns`` is passed to :func:`parse_typed_rows`.
    """
    excluded = validation_results.where("NOT wanted")
    selected = validation_results.where("wanted")
    can_broadcast, any_long_files = run_concurrently(
        files.sparkSession,
        lambda: is_broadcastable(excluded),
        lambda: has_long_files(validation_results),
    )
    if can_broadcast:
        files = files.join(
            F.broadcast(excluded.select(*FILE_KEY)), FILE_KEY, "left_anti"
        )
    elif excluded.where("reason IS NULL").isEmpty():
        files = filter_valid_files(files)
    else:
        files = files.join(
            broadcast_if_small(selected.select(*FILE_KEY)), FILE_KEY, "left_semi"
        )
    return parse_typed_rows(files, any_long_files, **extra_columns)


def parse_latest_files(files: DataFrame) -> DataFrame:
    """Parse the latest accepted file of each name into typed rows, matching :func:`replace_files` on an empty store."""
    validation_results = materialize(check_files(files))
    validation_results = with_columns(
        validation_results.join(
            _get_latest_files(validation_results), _FILE_VERSION_KEY, "left"
        ),
        wanted="versions IS NOT NULL",
    )
    return parse_accepted_files(files, materialize(validation_results))


def load_exports(
    files: DataFrame, table: CatalogTable | JdbcTable, rejected_folder: str
) -> int:
    """Append the rows of all files that match the declared schema, and return the number of rows loaded.

    Invalid files are rejected in full and listed with the reason as CSV in ``rejected_folder``.
    """
    validation_results = with_columns(
        materialize(check_files(files)), wanted="reason IS NULL"
    )
    is_new, _, row_count = run_concurrently(
        files.sparkSession,
        lambda: table.append(
            parse_accepted_files(files, validation_results).drop("written_at")
        ),
        lambda: write_csv(
            validation_results.dropna(subset="reason").select(*FILE_KEY, "reason"),
            rejected_folder,
        ),
        lambda: validation_results.where("wanted")
        .selectExpr("coalesce(sum(row_count), 0)")
        .first()[0],
    )
    return _log_rows_loaded(row_count if is_new else 0, table)


def _file_zone() -> Column:
    return day_zone(log_date("file_name"))


def register_files(store: Store, files: DataFrame) -> DataFrame:
    """Append validation results for new files to the store's ``files`` table.

    Returns the results for all input files, with new, valid files marked ``wanted``.
    """
    validation_results = with_columns(check_files(files), is_new="true")
    if store.has("files"):
        known_files = store.read("files", files.select(_file_zone())).selectExpr(
            *_FILE_VERSION_KEY, "true AS is_known"
        )
        validation_results = with_columns(
            validation_results.join(known_files, _FILE_VERSION_KEY, "left"),
            is_new="is_known IS NULL",
        ).drop("is_known")
    validation_results = materialize(validation_results)
    store.append(
        "files", validation_results.where("is_new").drop("is_new"), _file_zone()
    )
    return with_columns(validation_results, wanted="is_new AND reason IS NULL")


def _get_latest_files(validation_results: DataFrame) -> DataFrame:
    accepted = validation_results.where("reason IS NULL")
    latest_by_name = summarize(
        accepted,
        ["file_name"],
        newest="max(struct(written_at, folder))",
        versions="count(*)",
    )
    return latest_by_name.select("file_name", "newest.*", "versions")


def replace_files(store: Store, files: DataFrame) -> None:
    """Apply a delivery, replacing all ``rows`` of each file with those of its latest accepted version.

    The operation is idempotent, and deliveries may arrive out of order.
    """
    with store.commit():
        validation_results = register_files(store, files)
        validation_results = validation_results.join(
            _get_latest_files(
                store.read("files", validation_results.select(_file_zone()))
            ),
            _FILE_VERSION_KEY,
            "left",
        )
        validation_results = materialize(
            with_columns(validation_results, wanted="wanted AND versions IS NOT NULL")
        )
        store.replace(
            "rows",
            parse_accepted_files(files, validation_results),
            ["file_name"],
            validation_results.where("wanted"),
        )


def current_file_rows(store: Store) -> DataFrame:
    """Return the current rows stored by :func:`replace_files`, with each file's count of accepted ``versions``."""
    versions = _get_latest_files(store.read("files")).select("file_name", "versions")
    return store.read("rows").join(allow_skew_join(versions), "file_name")


def merge_rows(store: Store, files: DataFrame) -> None:
    """Upsert a delivery into ``rows``, which holds the latest row and a ``deliveries`` count for each ``ROW_KEY``.

    Only the delivered keys are written. The operation is idempotent, and deliveries may arrive out of
    order.
    """
    with store.commit():
        rows = with_columns(
            parse_accepted_files(files, register_files(store, files)), deliveries="1L"
        )
        if store.has("rows"):
            rows = materialize(rows)
            rows = rows.unionByName(
                store.lookup("rows", rows.select(*ROW_KEY), day_zone("ts"))
            )
        order_columns = ["written_at", *FILE_KEY, "row_no"]
        value_columns = [
            name
            for name in rows.columns
            if name not in (*ROW_KEY, *order_columns, "deliveries")
        ]
        latest_expr = f"max(struct({', '.join(order_columns + value_columns)}))"
        merged = summarize(
            rows, ROW_KEY, newest=latest_expr, deliveries="sum(deliveries)"
        )
        merged = merged.select(*ROW_KEY, "newest.*", "deliveries").selectExpr(
            *rows.columns
        )
        store.replace("rows", merged, ROW_KEY, zone=day_zone("ts"))


def archives_to_warehouse(
    archives: DataFrame,
    fleet_lists: DataFrame,
    yard_rows: DataFrame,
    depots: DataFrame,
    first_day: date,
    last_day: date,
    log_folder: str,
    table: CatalogTable,
) -> int:
    """Run the end-to-end pipeline: select uploads, extract them to ``log_folder``, curate the logs and load ``table``.

    Unreadable archives and skipped lines are reported next to the log folder. Returns the number of rows
    loaded. Rows already in the table are skipped, so a restart creates no duplicates. The table is
    partitioned by the date in the log file names, so this check reads only the partitions being loaded.
    """
    spark = archives.sparkSession
    reports_folder = new_reports_folder(log_folder)
    selected = filter_fleet_uploads(archives, fleet_lists, first_day, last_day)
    logs = unpack_latest(selected, log_folder, reports_folder).where(
        log_date("member_name").isNotNull()
    )
    logs = logs.selectExpr(
        "member_name AS name",
        "path",
        "timestamp(modified_at) AS modified",
        "size_bytes AS size",
    )
    lines = materialize_as_parquet(
        as_log_lines(FileListing(Folder(log_folder), logs)).drop("arrived_at")
    )

    def curate_new_rows() -> DataFrame:
        trips = curation.find_trips(lines, yard_rows)
        records = curation.curate(lines, trips, depots).withColumn(
            DAY_COLUMN, log_date("file_name")
        )
        table.create_for(records)
        existing_rows = on_days(
            table.read(spark), DAY_COLUMN, logs.select(log_date("name"))
        )
        if not existing_rows.isEmpty():
            already_loaded = semi_join(existing_rows, trips.rows, ["file_name"])
            records = records.join(
                already_loaded, ["file_name", "row_id", "ts"], "left_anti"
            ).selectExpr(*records.columns)
        return materialize(records)

    records, _ = run_concurrently(
        spark,
        curate_new_rows,
        lambda: write_parquet(
            find_skipped_lines(lines), f"{reports_folder}/quarantine"
        ),
    )
    table.append(records)
    return _log_rows_loaded(records.count(), table)


def _log_rows_loaded(rows_loaded: int, table: CatalogTable | JdbcTable) -> int:
    _log.info("loaded %d rows into %s.%s", rows_loaded, table.schema, table.table)
    return rows_loaded
