"""Publish one CSV file per log and operator, in a single run or incrementally, and load the published files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns, first_per_group
from kerbline.functions.names import export_name, extract_bus_digits, log_date
from kerbline.functions.text import parse_whole_number
from kerbline.layout import curated_fields
from kerbline.operators import curation
from kerbline.operators.anomalies import Cleaner
from kerbline.operators.archives import DELIVERY_ORDER, select_members, not_extracted
from kerbline.operators.attribution import LogTrips
from kerbline.operators.exports import check_files
from kerbline.operators.ordered import apply_ordered_steps, row_number_step
from kerbline.operators.parsing import screen_lines
from kerbline.plans.load import parse_accepted_files
from kerbline.runtime import broadcast_if_small, run_concurrently, materialize
from kerbline.sinks.csv import (
    OPERATOR_FILE_KEY,
    stage_csv_files,
    new_reports_folder,
    with_export_paths,
    write_csv,
)
from kerbline.sinks.files import publish_staged_files
from kerbline.sinks.store import Store, day_zone
from kerbline.sources.folders import add_file_bodies
from kerbline.sources.zips import contents_and_lines
from kerbline.storage import StagedFiles

# Per-trip driving metrics, as SQL aggregates over the trip's records.
DRIVING_AGGREGATES = {
    "max_speed": "max(speed)",
    "acceleration_events": "count_if(harsh_acceleration_unique)",
    "braking_events": "count_if(harsh_braking_unique)",
}


def publish_trips(
    records: DataFrame, trips: LogTrips, output_dir: str, store: Store | None = None
) -> DataFrame:
    """Write the last trip per log and operator to ``output_dir`` and return the file metadata.

    If ``store`` is given, call this inside a commit. The files are recorded in its ``published`` table, which
    prevents later batches from assigning the same paths to other files.
    """
    with StagedFiles(output_dir) as drafts:
        files = _draft_last_trips(records, trips, drafts)
        return _publish(drafts, files, store, _find_previously_published(store, files))


def publish_uploads(
    store: Store,
    archives: DataFrame,
    yard_rows: DataFrame,
    depots: DataFrame,
    output_dir: str,
    cleaner: Cleaner = Cleaner(),
) -> None:
    """Extract archives, curate each log independently, and publish its files to ``output_dir``.

    Call this inside a commit. A file is only overwritten by a later delivery of the same log, so batches may arrive
    out of order. Updates the store's ``published``, ``deliveries``, ``quarantine`` and ``not_extracted`` tables.
    """
    delivery_key = ["file_name", *DELIVERY_ORDER]
    contents, lines = contents_and_lines(archives)
    # Give each delivery a unique name so that redeliveries of a log are curated separately.
    logs = with_columns(
        select_members(contents),
        name="concat(upload_no, '/', member_no)",
        bus=extract_bus_digits("member_name"),
    )
    deliveries = materialize(
        with_columns(logs.dropna(subset="bus"), file_name="member_name").select(
            "name", "bus", *delivery_key
        )
    )
    delivery_lookup = broadcast_if_small(deliveries)
    lines = lines.selectExpr(
        "concat(upload_no, '/', member_no) AS name", "line_no", "line"
    ).join(delivery_lookup, "name")
    lines = lines.selectExpr("name AS file_name", "line_no", "line", "bus")
    log_dates, skipped_lines = screen_lines(lines)

    def add_delivery_columns(df: DataFrame) -> DataFrame:
        return (
            df.withColumnRenamed("file_name", "name")
            .join(delivery_lookup, "name")
            .drop("name", "bus")
        )

    def curate_and_publish() -> None:
        trips = curation.find_trips_for_dates(log_dates, yard_rows)
        records = curation.build_trip_records(lines, trips, depots, cleaner)
        with StagedFiles(output_dir) as drafts:
            files = add_delivery_columns(
                _draft_last_trips(records, trips, drafts, **DRIVING_AGGREGATES)
            )
            existing_files = _find_previously_published(store, files)
            _publish(
                drafts,
                _filter_latest_delivery(files, existing_files),
                store,
                existing_files,
            )

    run_concurrently(
        store.spark,
        curate_and_publish,
        lambda: store.replace(
            "deliveries",
            deliveries.select(*delivery_key),
            delivery_key,
            zone=day_zone(log_date("file_name")),
        ),
        lambda: store.replace(
            "quarantine",
            add_delivery_columns(skipped_lines),
            DELIVERY_ORDER,
            deliveries,
        ),
        lambda: store.replace(
            "not_extracted", not_extracted(contents), ["archive_name"], contents
        ),
    )


def read_published_uploads(store: Store) -> DataFrame:
    """Return the current files from :func:`publish_uploads`, each with the ``delivery_no`` of its source log."""
    deliveries = store.read("deliveries")
    numbered_deliveries = with_columns(
        apply_ordered_steps(
            deliveries, ["file_name"], DELIVERY_ORDER, row_number_step("number")
        ),
        delivery_no="int(number)",
    )
    metadata_columns = [
        "export_name",
        "row_id",
        "archive_name",
        "delivery_no",
        "row_count",
        "first_ts",
        "last_ts",
    ]
    return (
        store.read("published")
        .join(numbered_deliveries, deliveries.columns)
        .select(*OPERATOR_FILE_KEY, *metadata_columns, *DRIVING_AGGREGATES)
    )


def load_published(
    store: Store, published_files: DataFrame, output_dir: str, table: str
) -> None:
    """Read ``published_files`` from ``output_dir`` and replace their existing rows with the new typed rows.

    Call this inside a commit. A rejected file leaves no rows in ``table`` and is recorded in ``rejected`` with
    the reason.
    """
    # The loader keys files by (folder, file_name). Aliasing the log and operator to that key avoids a join.
    manifest = published_files.selectExpr(
        "file_name AS folder", "operator_no AS file_name", "path", "row_count"
    )
    files = add_file_bodies(manifest, output_dir)
    checked_files = with_columns(
        materialize(check_files(files)), wanted="reason IS NULL"
    )

    def replace_rows(table_name: str, df: DataFrame) -> None:
        df = df.selectExpr(
            "folder AS file_name",
            "file_name AS operator_no",
            "* EXCEPT (folder, file_name)",
        )
        store.replace(
            table_name,
            df.drop("written_at"),
            OPERATOR_FILE_KEY,
            published_files,
            day_zone(log_date("file_name")),
        )

    run_concurrently(
        store.spark,
        lambda: replace_rows(table, parse_accepted_files(files, checked_files)),
        lambda: replace_rows(
            "rejected", checked_files.where("NOT wanted").drop("wanted")
        ),
    )


def _draft_last_trips(
    records: DataFrame, trips: LogTrips, drafts: StagedFiles, **aggregates: str
) -> DataFrame:
    """Stage a CSV file for every trip and return the metadata of the last trip per log and operator.

    Each task writes the trips in its partition. The files to publish are then selected from the metadata alone.
    """
    staged_files = materialize(
        stage_csv_files(
            records, curated_fields(), "trip_id", "ts", drafts, **aggregates
        )
    )
    staged_files = staged_files.withColumnsRenamed(
        {"file": "trip_id", "first": "first_ts", "last": "last_ts"}
    )
    last_trips = trips.last_per_operator(staged_files).select(
        "trip_id", "replaced_trips"
    )
    return trips.describe(staged_files.join(last_trips, "trip_id")).drop("trip_id")


def _export_zone() -> Column:
    return day_zone(log_date("export_name"))


def _find_previously_published(
    store: Store | None, files: DataFrame
) -> DataFrame | None:
    """Look up files from earlier batches that share an export name with any of ``files``."""
    if store is None or not store.has("published"):
        return None
    export_names = materialize(
        files.select(export_name(*OPERATOR_FILE_KEY).alias("export_name"))
    )
    return materialize(store.lookup("published", export_names, _export_zone()))


def _filter_latest_delivery(
    files: DataFrame, existing_files: DataFrame | None
) -> DataFrame:
    """Drop files superseded by a later delivery in either ``files`` or ``existing_files``."""
    if existing_files is not None:
        files = files.unionByName(
            existing_files.select(*OPERATOR_FILE_KEY, *DELIVERY_ORDER),
            allowMissingColumns=True,
        )
    return first_per_group(
        files, OPERATOR_FILE_KEY, map(F.desc, [*DELIVERY_ORDER, "draft"])
    ).dropna(subset="draft")


def _publish(
    drafts: StagedFiles,
    files: DataFrame,
    store: Store | None,
    existing_files: DataFrame | None,
) -> DataFrame:
    """Publish staged files to their final paths.

    The loader does not support quoted values or non-numeric operator IDs. Files containing them are still written
    unchanged, and are listed in an ``unloadable`` report next to the output folder.
    """
    files = materialize(with_export_paths(files, existing_files))
    unloadable_files = files.where(
        files.has_quotes | parse_whole_number("operator_no").isNull()
    )
    _, all_loadable = run_concurrently(
        files.sparkSession,
        lambda: publish_staged_files(drafts, files),
        unloadable_files.isEmpty,
    )
    if not all_loadable:
        reason_expr = "if(has_quotes, 'a cell needs quotes', 'the operator is no number') AS reason"
        write_csv(
            unloadable_files.selectExpr("path", reason_expr),
            f"{new_reports_folder(drafts.parent.location)}/unloadable",
        )
    if store is not None:
        store.replace(
            "published", files.drop("draft"), OPERATOR_FILE_KEY, zone=_export_zone()
        )
    return files
