"""Jobs that turn raw logs and yard sheets into curated driving records."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame

from kerbline.functions.columns import with_columns, summarize
from kerbline.functions.names import log_date
from kerbline.layout import DAY_COLUMN, early_fields
from kerbline.operators import curation
from kerbline.operators.anomalies import Cleaner
from kerbline.operators.attribution import LogTrips
from kerbline.operators.audits import failed_file_report
from kerbline.operators.parsing import parse_lines, screen_lines, find_skipped_lines
from kerbline.operators.shifts import (
    file_trips,
    build_shift_windows,
    unmatched_log_dates,
)
from kerbline.plans.publish import load_published, publish_trips
from kerbline.runtime import broadcast_if_small, run_concurrently, materialize
from kerbline.sinks.csv import OPERATOR_FILE_KEY, write_csv, write_operator_folders
from kerbline.sinks.parquet import write_by_day, write_parquet
from kerbline.sinks.store import Store, day_zone
from kerbline.storage import require_new_folder

# Trip length is unbounded in the first parser version, so its CSV parts are split by line number.
LINES_PER_PART = 100_000


def parse_logs(lines: DataFrame, quarantine: str) -> DataFrame:
    """Parse logs into typed records, writing skipped lines and their reasons to the ``quarantine`` folder."""
    write_parquet(find_skipped_lines(lines), quarantine)
    return parse_lines(lines)


def curate_logs(
    lines: DataFrame,
    yard_rows: DataFrame,
    depots: DataFrame,
    output: str,
    cleaner: Cleaner = Cleaner(),
) -> DataFrame:
    """Run the main curation job, writing to the new folder ``output``, and return the curated table.

    * ``curated``: the cleaned per-second records of every trip (Parquet, partitioned by record date as ``log_date``);
    * ``quarantine``: the lines that could not be parsed, with the reason (Parquet);
    * ``unmatched_dates``: the dates within logs that have no usable shift (CSV).
    """
    output = require_new_folder(output)
    log_dates, skipped = screen_lines(lines)

    def write_curated() -> DataFrame:
        trips = LogTrips(file_trips(log_dates, yard_rows))
        return _write_curated(
            curation.curate(lines, trips, depots, cleaner),
            log_dates.select("log_date"),
            output,
        )

    return run_concurrently(
        lines.sparkSession,
        write_curated,
        lambda: write_parquet(skipped, f"{output}/quarantine"),
        lambda: write_csv(
            unmatched_log_dates(log_dates, yard_rows), f"{output}/unmatched_dates"
        ),
    )[0]


def curate_logs_strict(
    lines: DataFrame, yard_rows: DataFrame, depots: DataFrame, output: str
) -> DataFrame:
    """Curate into ``output/curated`` using the legacy strict rules, listing rejected logs in ``output/failed_files``."""
    output = require_new_folder(output)
    failed = materialize(failed_file_report(lines).where("outcome = 'failed'"))
    write_csv(
        failed.select("file_name", "reason", "error_line_no"), f"{output}/failed_files"
    )
    records = curation.curate_strictly(lines, failed, yard_rows, depots)
    return _write_curated(records, yard_rows.select("service_date"), output)


def curate_logs_framework_only(
    lines: DataFrame, yard_rows: DataFrame, depots: DataFrame, output: str
) -> DataFrame:
    """Run the first parser version: quarantine bad lines and write a CSV folder per log and operator to ``output/curated``."""
    output = require_new_folder(output)
    records = _materialize_with_quarantine(
        lines, output, lambda: curation.curate_framework_only(lines, yard_rows, depots)
    )
    parts = with_columns(records, part=f"line_no div {LINES_PER_PART}")
    write_operator_folders(
        parts, early_fields(), "part", "line_no", f"{output}/curated"
    )
    return records


def curate_logs_module_fill(
    lines: DataFrame, yard_rows: DataFrame, depots: DataFrame, output: str
) -> DataFrame:
    """Run the second parser version. The output layout matches the first, but with one CSV part per trip."""
    output = require_new_folder(output)
    records = _materialize_with_quarantine(
        lines,
        output,
        lambda: curation.curate_module_fill(
            lines, curation.find_trips(lines, yard_rows), depots
        ),
    )
    write_operator_folders(records, early_fields(), "row_id", "ts", f"{output}/curated")
    return records


def publish_operator_files(
    lines: DataFrame,
    yard_rows: DataFrame,
    depots: DataFrame,
    output: str,
    cleaner: Cleaner = Cleaner(),
) -> DataFrame:
    """Write each operator's last trip in each log to ``output`` as one CSV file, and return the file metadata.

    A rerun overwrites the same files.
    """
    trips = curation.find_trips(lines, yard_rows)
    files = publish_trips(
        curation.build_trip_records(lines, trips, depots, cleaner), trips, output
    )
    metadata_columns = [
        "export_name",
        "row_id",
        "route",
        "row_count",
        "first_ts",
        "last_ts",
        "replaced_trips",
    ]
    return files.select(*OPERATOR_FILE_KEY, *metadata_columns)


def curate_into(
    store: Store,
    lines: DataFrame,
    yard_rows: curation.YardRowsSource,
    depots: DataFrame,
    cleaner: Cleaner = Cleaner(),
    logs: DataFrame | None = None,
    publish_to: str | None = None,
) -> DataFrame:
    """Replace the stored data for these logs and return their new records. Must be called within a commit.

    Updates ``curated``, ``quarantine``, ``waiting`` (logs with no shift yet), and the ``log_dates`` and ``logs_by_day``
    indexes used to match late-arriving shifts to logs. Pass ``logs`` with every ``file_name`` if some logs have no lines.
    If ``publish_to`` is set, the logs' CSV files are written there as in :func:`publish_operator_files`.
    """
    key = ["file_name"]
    log_dates, skipped = screen_lines(lines)
    logs = logs or log_dates.select(*key).union(skipped.select(*key)).distinct()
    trips = curation.find_trips_for_dates(log_dates, yard_rows)
    records, _ = run_concurrently(
        store.spark,
        lambda: store.replace(
            "curated",
            curation.curate(lines, trips, depots, cleaner),
            key,
            logs,
            _log_zone(),
        ),
        lambda: _register_logs(store, logs, log_dates, skipped, trips),
    )
    if publish_to:
        trip_ids = broadcast_if_small(
            trips.rows.select("file_name", "row_id", "trip_id")
        )
        publish_trips(
            records.join(trip_ids, ["file_name", "row_id"]), trips, publish_to, store
        )
    return records


def publish_and_load(
    store: Store,
    lines: DataFrame,
    yard_rows: curation.YardRowsSource,
    depots: DataFrame,
    logs: DataFrame,
    output: str,
    table: str,
    cleaner: Cleaner = Cleaner(),
) -> None:
    """Like :func:`curate_into`, but write the records directly to CSV files in ``output`` and load those into ``table``."""
    log_dates, skipped = screen_lines(lines)
    trips = curation.find_trips_for_dates(log_dates, yard_rows)
    records = curation.build_trip_records(lines, trips, depots, cleaner)
    run_concurrently(
        store.spark,
        lambda: load_published(
            store, publish_trips(records, trips, output, store), output, table
        ),
        lambda: _register_logs(store, logs, log_dates, skipped, trips),
    )


def _register_logs(
    store: Store,
    logs: DataFrame,
    log_dates: DataFrame,
    skipped: DataFrame,
    trips: LogTrips,
) -> None:
    """Update the log tracking tables. Dates are indexed by both file name date and record date, which may differ."""
    key, file_date_zone = ["file_name"], _log_zone()
    days = log_dates.select(*key, "log_date")
    if store.has("log_dates"):
        days = days.union(
            store.lookup("log_dates", logs, file_date_zone).select(*days.columns)
        )
    run_concurrently(
        store.spark,
        lambda: store.replace("quarantine", skipped, key, logs),
        lambda: store.replace("log_dates", log_dates, key, logs, file_date_zone),
        lambda: store.replace(
            "logs_by_day", log_dates, days.columns, days, day_zone("log_date")
        ),
        lambda: store.replace(
            "waiting",
            log_dates.select(*key).subtract(trips.rows.select(*key)),
            key,
            logs,
        ),
    )


def find_logs_for_bus_days(store: Store, bus_days: DataFrame) -> DataFrame:
    """Return the stored logs with records for the given ``bus_id`` and ``log_date`` pairs, reading only those days."""
    return (
        store.lookup("logs_by_day", bus_days, day_zone("log_date"))
        .select("file_name")
        .distinct()
    )


def stored_days(store: Store, first_day: date, last_day: date) -> DataFrame:
    """Read the store's curated records from ``first_day`` to ``last_day``, inclusive.

    Records are stored by file name date, which may differ from the record date. The logs with lines in the range are
    looked up first, and only their file name dates are read. The lookup includes the previous day, as its timestamps
    may round up to midnight.
    """
    days = store.spark.sql(
        f"SELECT explode(sequence(DATE '{first_day}' - 1, DATE '{last_day}')) AS day"
    )
    logs = store.read("logs_by_day", days.select(day_zone("day")))
    records = store.read("curated", logs.select(_log_zone()))
    return records.where(f"date(ts) BETWEEN DATE '{first_day}' AND DATE '{last_day}'")


def _log_zone() -> Column:
    return day_zone(log_date("file_name"))


def backfill_late_shifts(
    store: Store,
    lines: DataFrame,
    yard_rows: DataFrame,
    late_rows: DataFrame,
    depots: DataFrame,
    cleaner: Cleaner = Cleaner(),
) -> DataFrame:
    """Reprocess only the stored logs that match ``late_rows``; ``yard_rows`` must include the late rows.

    Returns each log's trip and row counts before and after. The backfill is idempotent.
    """

    def count_trips_and_rows(suffix: str) -> DataFrame:
        counts = {
            f"trips_{suffix}": "count(DISTINCT row_id)",
            f"rows_{suffix}": "count(*)",
        }
        return summarize(store.read("curated"), ["file_name"], **counts)

    counts_before = count_trips_and_rows("before")
    affected_logs = materialize(
        find_logs_for_bus_days(
            store,
            build_shift_windows(late_rows).selectExpr(
                "bus_id", "service_date AS log_date"
            ),
        )
    )
    affected_lines = lines.join(
        broadcast_if_small(affected_logs), "file_name", "left_semi"
    )
    with store.commit():
        curate_into(store, affected_lines, yard_rows, depots, cleaner)
    changes = (
        count_trips_and_rows("after").join(counts_before, "file_name", "left").fillna(0)
    )
    return changes.select(
        "file_name", "trips_before", "trips_after", "rows_before", "rows_after"
    )


def _write_curated(records: DataFrame, days: DataFrame, output: str) -> DataFrame:
    return write_by_day(records, f"{output}/curated", days.distinct().count()).drop(
        DAY_COLUMN
    )


def _materialize_with_quarantine(
    lines: DataFrame, output: str, build_records: Callable[[], DataFrame]
) -> DataFrame:
    return run_concurrently(
        lines.sparkSession,
        lambda: materialize(build_records()),
        lambda: write_parquet(find_skipped_lines(lines), f"{output}/quarantine"),
    )[0]
