"""File-triggered jobs that extract, curate and load each file on arrival, and reprocess it when it is replaced.

See :func:`kerbline.streaming.runner.run_stream` for the ``every`` parameter that all jobs accept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import first_per_group, semi_join, summarize
from kerbline.functions.names import log_date, normalize_path
from kerbline.operators.anomalies import Cleaner
from kerbline.operators.archives import (
    DELIVERY_ORDER,
    summarize_archive_outcomes,
    get_latest_members,
    select_members,
)
from kerbline.operators.curation import YardRowsSource
from kerbline.operators.exports import FILE_KEY
from kerbline.plans.curate import curate_into, find_logs_for_bus_days, publish_and_load
from kerbline.plans.load import register_files, parse_accepted_files
from kerbline.plans.publish import publish_uploads, read_published_uploads
from kerbline.runtime import run_concurrently, materialize
from kerbline.sinks.files import publish_staged_files, with_member_paths
from kerbline.sinks.store import Store, day_zone
from kerbline.sources.tables import repartition_small_scan
from kerbline.sources.zips import archive_contents
from kerbline.storage import StagedFiles
from kerbline.streaming.arrivals import InputSource, Objects
from kerbline.streaming.runner import consume_sources, run_stream
from kerbline.streaming.sheets import StoredSheets

# State tables reserved for load_arriving_logs and its watched folders.
_INTERNAL_TABLES = {
    "logs",
    "sheets",
    "yard_rows",
    "log_dates",
    "logs_by_day",
    "waiting",
    "quarantine",
    "published",
    "rejected",
}


def extract_arriving_archives(
    source: Objects, output: str, store: Store, every: str | None = None
) -> DataFrame:
    """Extract archives into ``output`` as they arrive, and return the outcome of each.

    The store's ``members`` table records which delivery each file came from, so an older archive that arrives late
    never overwrites newer files. Only successfully extracted archives are cleared from the source.
    """
    # Names that could collide on a file or folder path share a prefix, so they fall in the same zone (partition).
    zone = day_zone(log_date(normalize_path("member_name")))

    def publish_members(contents: DataFrame, staged_files: StagedFiles) -> None:
        new_members = select_members(contents)
        existing = (
            store.read("members", new_members.select(zone))
            if store.has("members")
            else None
        )
        candidates = new_members.drop("draft")
        if existing is not None:
            candidates = candidates.unionByName(
                semi_join(existing, new_members, ["member_name"]).drop("path")
            )
        latest = with_member_paths(get_latest_members(candidates), written=existing)
        latest = store.replace("members", latest, ["member_name"], zone=zone)
        publish_staged_files(
            staged_files,
            latest.join(new_members.select(*DELIVERY_ORDER, "draft"), DELIVERY_ORDER),
        )

    def process_batch(notices: DataFrame) -> None:
        with StagedFiles(output) as staged_files:
            contents = materialize(
                archive_contents(source.fetch(notices), staged_files)
            )
            run_concurrently(
                store.spark,
                lambda: publish_members(contents, staged_files),
                lambda: store.replace(
                    "archives", summarize_archive_outcomes(contents), ["archive_name"]
                ),
            )

    def get_extracted_names() -> DataFrame:
        return (
            store.last_change("archives")
            .where("outcome = 'extracted'")
            .select("archive_name")
        )

    consume_sources([source], store, process_batch, get_extracted_names, every)
    return store.read("archives")


def curate_arriving_logs(
    logs: Objects,
    sheets: DataFrame | InputSource,
    depots: DataFrame,
    store: Store,
    cleaner: Cleaner = Cleaner(),
    publish_to: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the store's ``curated`` and ``quarantine`` tables as logs arrive, and return ``curated``.

    A trip never spans logs, so no state is carried between batches. A redelivered log replaces its own rows and its
    CSV files in ``publish_to``. A log that produced no trips is not cleared, since its sheet may still arrive.

    ``sheets`` is a DataFrame of yard rows or an input source. With a source, a new or changed sheet reprocesses the
    logs whose trips it affects, so logs are never cleared.
    """

    def curate(notices: DataFrame, yard_rows: YardRowsSource) -> None:
        file_names = notices.selectExpr("name AS file_name")
        curate_into(
            store,
            logs.fetch(notices),
            yard_rows,
            depots,
            cleaner,
            file_names,
            publish_to,
        )

    def get_curated_names() -> DataFrame:
        return store.last_change("curated").select("file_name")

    if isinstance(sheets, InputSource):
        _run_log_sheet_join(logs, sheets, store, curate, every)
    else:
        consume_sources(
            [logs],
            store,
            lambda df: curate(_keep_latest_logs(df), sheets),
            get_curated_names,
            every,
        )
    return store.read("curated")


def publish_arriving_uploads(
    uploads: InputSource,
    get_yard_rows: Callable[[], DataFrame],
    depots: DataFrame,
    output: str,
    store: Store,
    cleaner: Cleaner = Cleaner(),
    every: str | None = None,
) -> DataFrame:
    """Publish each arriving upload as operator CSV files in ``output``, and return a summary of the resulting files.

    A redelivered log is curated again and overwrites the files of the operators it has rows for. Each batch calls
    ``get_yard_rows``, so a long-running job picks up each day's sheet, and reads only the rows for the batch's
    dates. Uploads are never cleared.
    """

    def process_batch(batch_df: DataFrame) -> None:
        archives = (
            uploads.fetch(batch_df)
            if isinstance(uploads, Objects)
            else repartition_small_scan(batch_df, "archive_name")
        )
        publish_uploads(store, archives, get_yard_rows(), depots, output, cleaner)

    consume_sources([uploads], store, process_batch, every=every)
    return read_published_uploads(store)


def load_arriving_logs(
    logs: Objects,
    sheets: InputSource,
    depots: DataFrame,
    output: str,
    store: Store,
    table: str = "rows",
    cleaner: Cleaner = Cleaner(),
    every: str | None = None,
) -> DataFrame:
    """Curate, publish to ``output`` and load as logs and sheets arrive, and return the store's ``table``.

    Logs are never cleared, since a yard row applies to every matching log however late it arrives. Logs with no shift
    yet are listed in the store's ``waiting`` table. A republished file replaces only its own rows.
    """
    if table in _INTERNAL_TABLES or not table.isidentifier() or table.startswith("_"):
        raise ValueError(f"the loaded table cannot be named {table!r}")

    def load(notices: DataFrame, yard_rows: YardRowsSource) -> None:
        file_names = notices.selectExpr("name AS file_name")
        publish_and_load(
            store,
            logs.fetch(notices),
            yard_rows,
            depots,
            file_names,
            output,
            table,
            cleaner,
        )

    _run_log_sheet_join(logs, sheets, store, load, every)
    return store.read(table)


def _run_log_sheet_join(
    logs: Objects,
    sheets: InputSource,
    store: Store,
    curate: Callable[[DataFrame, YardRowsSource], None],
    every: str | None,
) -> None:
    """Join logs and sheets incrementally: each batch joins new data on either side to the other side's stored days.

    ``curate`` receives notifications for new logs and for existing logs whose shifts have changed.
    """
    stored_sheets = StoredSheets(store, sheets)

    def process_batch(pending_logs: DataFrame, new_sheets: DataFrame) -> None:
        changed_days = stored_sheets.update(new_sheets)
        is_initialized = store.has("logs_by_day")
        if is_initialized and changed_days is not None:
            pending_logs = pending_logs.union(
                logs.named(
                    materialize(
                        find_logs_for_bus_days(store, materialize(changed_days))
                    )
                )
            )
        pending_logs = _keep_latest_logs(pending_logs)
        if not (is_initialized and pending_logs.isEmpty()):
            curate(pending_logs, stored_sheets.on_days)

    consume_sources([logs, sheets], store, process_batch, every=every)


def _keep_latest_logs(notices: DataFrame) -> DataFrame:
    """Deduplicate logs by name, keeping the most recently modified."""
    return materialize(first_per_group(notices, ["name"], [F.desc("modified"), "path"]))


def load_arriving_exports(
    files: DataFrame | InputSource, store: Store, every: str | None = None
) -> DataFrame:
    """Load CSV files from a stream or input source into the store's ``rows`` table, and return totals per folder.

    A rewritten file replaces its own rows if it is accepted. The store's ``files`` table lists every version of every
    file, with the reason for any rejection.
    """

    def process_batch(batch_df: DataFrame) -> None:
        validated = register_files(store, batch_df)
        store.replace(
            "rows",
            parse_accepted_files(batch_df, validated).drop("written_at"),
            FILE_KEY,
            validated.where("wanted"),
        )

    if isinstance(files, InputSource):
        consume_sources(
            [files],
            store,
            lambda notices: process_batch(files.fetch(notices)),
            every=every,
        )
    else:
        run_stream(
            files,
            store,
            lambda df: process_batch(repartition_small_scan(df, "file_name")),
            every=every,
        )
    file_counts = summarize(
        store.read("files"),
        ["folder"],
        files_loaded="count_if(reason IS NULL)",
        files_rejected="count(reason)",
    )
    row_stats = summarize(
        store.read("rows"),
        ["folder"],
        rows_loaded="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
    )
    return file_counts.join(row_stats, "folder", "left").fillna(0, ["rows_loaded"])
