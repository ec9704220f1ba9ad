"""Command-line interface for running jobs on folders of plain files. ``python -m kerbline --help`` lists the commands.

Each command is a function below. Its positional parameters become positional arguments, its keyword-only
parameters become options, and its return value is printed.
"""

import argparse
import inspect
import os
from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.columns import with_columns
from kerbline.layout import BACKUP_FIELD
from kerbline.operators.audits import build_character_inventory
from kerbline.operators.exports import summarize_comparison
from kerbline.plans import audit, curate, exports, ingest, load
from kerbline.queries import all_queries
from kerbline.runtime import materialize_as_parquet
from kerbline.session import build_session
from kerbline.sinks.csv import new_reports_folder, write_csv
from kerbline.sinks.jdbc import JdbcTable
from kerbline.sinks.parquet import write_parquet
from kerbline.sinks.store import Store
from kerbline.sinks.warehouse import CatalogTable
from kerbline.sources import folders
from kerbline.sources.tables import read_curated_days, read_table, stream_table
from kerbline.streaming import files as arriving
from kerbline.streaming.arrivals import Objects, TableRows, WatchedFolder
from kerbline.streaming.table_logs import TableLogSource

PARSER_VERSIONS = {
    "current": curate.curate_logs,
    "strict": curate.curate_logs_strict,
    "module-fill": curate.curate_logs_module_fill,
    "framework-only": curate.curate_logs_framework_only,
}
# Database credentials come from the environment, so that they do not show in process lists.
JDBC_CREDENTIALS = {"user": "KERBLINE_JDBC_USER", "password": "KERBLINE_JDBC_PASSWORD"}

_COMMANDS: dict[str, Callable] = {}
_ARGUMENT_TYPES = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand named after it."""
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _load_curation_inputs(
    spark: SparkSession, logs: str, sheets: str, depots: str
) -> list[DataFrame]:
    """Load the curation inputs, materializing logs and sheets so that their many small files are decoded only once."""
    lines_df = materialize_as_parquet(folders.read_logs(spark, logs))
    yard_df = materialize_as_parquet(folders.read_sheets(spark, sheets))
    return [lines_df, yard_df, folders.read_depots(spark, depots)]


def _load_watched_inputs(
    store: Store, logs: str, sheets: str, depots: str
) -> tuple[Objects, Objects, DataFrame]:
    log_source = WatchedFolder(
        store,
        "logs",
        logs,
        lambda files_df: materialize_as_parquet(folders.as_log_lines(files_df)),
    )
    sheet_source = WatchedFolder(store, "sheets", sheets, folders.as_yard_rows)
    return log_source, sheet_source, folders.read_depots(store.spark, depots)


@command
def select_archives(
    spark: SparkSession,
    share: str,
    fleet_lists: str,
    first_day: date,
    last_day: date,
    output: str,
):
    """Copy the uploads of each depot's buses within a date range to one folder per depot."""
    archives_df = folders.read_share(spark, share)
    fleet_df = folders.read_fleet_lists(spark, fleet_lists)
    return f"{ingest.select_archives(archives_df, fleet_df, first_day, last_day, output).count()} files copied"


@command
def set_aside(spark: SparkSession, share: str, fragment: str, kept: str, extra: str):
    """Copy the uploads whose name contains a substring to one folder, and the rest to another."""
    ingest.set_aside_archives(folders.read_share(spark, share), fragment, kept, extra)


@command
def extract(
    spark: SparkSession, share: str, output: str, *, keep_versions: bool = False
):
    """Extract zip archives. A later member overwrites an earlier one with the same name, unless versions are kept."""
    job = (
        ingest.extract_archives_versioned if keep_versions else ingest.extract_archives
    )
    job(folders.read_share(spark, share), output)


@command
def archive_lines(spark: SparkSession, share: str, output: str):
    """Read zip archives directly into a Parquet table of numbered lines."""
    write_parquet(
        ingest.read_archive_lines(
            folders.read_share(spark, share), new_reports_folder(output)
        ),
        output,
    )


@command
def curate_logs(
    spark: SparkSession,
    logs: str,
    sheets: str,
    depots: str,
    output: str,
    *,
    version: Literal[*PARSER_VERSIONS] = "current",
):
    """Transform raw logs and yard sheets into curated driving records in a new folder."""
    return f"{PARSER_VERSIONS[version](*_load_curation_inputs(spark, logs, sheets, depots), output).count()} records"


@command
def days(
    spark: SparkSession, curated: str, first_day: date, last_day: date, output: str
):
    """Export a date range of a curated table as plain Parquet, reading only the matching partitions."""
    return f"{write_parquet(read_curated_days(spark, curated, first_day, last_day), output).count()} records"


@command
def publish(spark: SparkSession, logs: str, sheets: str, depots: str, output: str):
    """Curate logs into one CSV file per log and operator."""
    return f"{curate.publish_operator_files(*_load_curation_inputs(spark, logs, sheets, depots), output).count()} files"


@command
def backfill(
    spark: SparkSession,
    logs: str,
    sheets: str,
    depots: str,
    store: str,
    since: datetime,
):
    """Reprocess a store's logs that have shifts in yard sheets published since a given timestamp."""
    yard_df = materialize_as_parquet(folders.read_sheets(spark, sheets))
    late_yard_df = yard_df.where(f"published_at >= TIMESTAMP_NTZ '{since}'")
    lines_df = folders.read_logs(spark, logs)
    depots_df = folders.read_depots(spark, depots)
    curate.backfill_late_shifts(
        Store(spark, store), lines_df, yard_df, late_yard_df, depots_df
    )


@command
def audit_width(
    spark: SparkSession, logs: str, output: str, *, in_folders: list[str] = ()
):
    """List the log lines that do not have 16 fields."""
    audit.audit_line_width(folders.search_logs(spark, logs, in_folders), output)


@command
def audit_dates(
    spark: SparkSession,
    logs: str,
    date_prefix: str,
    output: str,
    *,
    in_folders: list[str] = (),
):
    """List the log lines that do not start with a date prefix such as 2024-04-."""
    audit.audit_line_dates(
        folders.search_logs(spark, logs, in_folders), date_prefix, output
    )


@command
def audit_markers(
    spark: SparkSession, logs: str, output: str, *, in_folders: list[str] = ()
):
    """List the stray prompt lines in logs."""
    audit.audit_marker_lines(folders.search_logs(spark, logs, in_folders), output)


@command
def bad_lines(
    spark: SparkSession,
    logs: str,
    date_prefix: str,
    output: str,
    *,
    in_folders: list[str] = (),
):
    """Write the distinct lines flagged by any audit, in sorted order."""
    audit.list_distinct_bad_lines(
        folders.search_logs(spark, logs, in_folders), date_prefix, output
    )


@command
def failed_files(
    spark: SparkSession, logs: str, output: str, *, in_folders: list[str] = ()
):
    """List the logs that fail strict parsing, and the warnings for the remaining logs."""
    audit.report_failed_files(folders.search_logs(spark, logs, in_folders), output)


@command
def characters(
    spark: SparkSession, logs: str, output: str, *, in_folders: list[str] = ()
):
    """List every character that occurs in logs."""
    write_csv(
        build_character_inventory(folders.search_logs(spark, logs, in_folders)), output
    )


@command
def combine(spark: SparkSession, root: str, output: str, fragments: list[str]):
    """Combine CSV files into one export, from the folders whose paths contain all the given substrings."""
    exports.combine_exports(
        folders.read_export_parts(spark, root, fragments), fragments, output
    )


@command
def compare(
    spark: SparkSession,
    baseline: str,
    candidate: str,
    output: str,
    *,
    added_columns: int = 0,
):
    """Check that a candidate run has the baseline's files and rows, plus a given number of added columns."""
    path_expr = "concat_ws('/', nullif(folder, '.'), file_name)"
    run_dfs = (
        with_columns(folders.read_export_parts(spark, run_path), file_name=path_expr)
        for run_path in (baseline, candidate)
    )
    summary = summarize_comparison(
        exports.compare_export_folders(*run_dfs, added_columns, output)
    ).first()
    return "\n".join(f"{name}: {value}" for name, value in summary.asDict().items())


@command
def audit_values(spark: SparkSession, folder: str, depots: str, output: str):
    """List the CSV cells whose kinematics, flags, depot or hour are inconsistent with the file's own values."""
    exports_df = folders.read_export_parts(spark, folder)
    depots_df = folders.read_depots(spark, depots)
    return (
        f"{exports.audit_export_values(exports_df, depots_df, output).count()} findings"
    )


@command
def audit_attribution(spark: SparkSession, folder: str, sheets: str, output: str):
    """Validate each row of the latest CSV files against the shifts in the yard sheets."""
    exports_df = folders.read_export_parts(spark, folder)
    yard_df = materialize_as_parquet(folders.read_sheets(spark, sheets))
    verdict_counts_df = (
        exports.audit_export_attribution(exports_df, yard_df, output)
        .groupBy("verdict")
        .count()
    )
    return "\n".join(
        f"{verdict}: {count}" for verdict, count in sorted(verdict_counts_df.collect())
    )


@command
def drop_column(
    spark: SparkSession, folder: str, output: str, *, header: str = BACKUP_FIELD.header
):
    """Rewrite CSV files without a leftover column."""
    exports.drop_backup_column(folders.read_exports(spark, folder), output, header)


@command
def upgrade(spark: SparkSession, folder: str, output: str):
    """Migrate CSV files from the legacy schema to the full one, with GPS columns and the current harsh-event rule."""
    exports.upgrade_legacy_exports(folders.read_export_parts(spark, folder), output)


@command
def load_exports(
    spark: SparkSession,
    schema: str,
    table: str,
    folder: str,
    *,
    jdbc_url: str = "",
    load_id: str = "",
):
    """Append curated CSV files to a catalog or JDBC table. JDBC loads are idempotent per load ID."""
    if load_id and not jdbc_url:
        raise ValueError("only a database keeps load ids")
    credentials = {
        option: os.environ[env_var]
        for option, env_var in JDBC_CREDENTIALS.items()
        if env_var in os.environ
    }
    jdbc_table = JdbcTable(jdbc_url, schema, table, credentials, load_id=load_id)
    target = jdbc_table if jdbc_url else CatalogTable(schema, table)
    rejected_path = f"{new_reports_folder(folder)}/rejected"
    loaded_count = load.load_exports(
        folders.read_export_parts(spark, folder), target, rejected_path
    )
    return f"{loaded_count} rows loaded; rejected files are listed in {rejected_path}"


@command
def deliver(
    spark: SparkSession,
    folder: str,
    store: str,
    *,
    replace: Literal["files", "rows"] = "files",
):
    """Upsert curated CSV files into a store, keeping the latest version of each file (by name) or of each row."""
    upsert = load.replace_files if replace == "files" else load.merge_rows
    upsert(Store(spark, store), folders.read_export_parts(spark, folder))


@command
def warehouse(
    spark: SparkSession,
    share: str,
    fleet_lists: str,
    sheets: str,
    depots: str,
    first_day: date,
    last_day: date,
    logs: str,
    schema: str,
    table: str,
):
    """Run the full pipeline: select uploads, extract them to a log folder, curate them and load a table."""
    upload_inputs = folders.read_share(spark, share), folders.read_fleet_lists(
        spark, fleet_lists
    )
    yard_inputs = folders.read_sheets(spark, sheets), folders.read_depots(spark, depots)
    loaded_count = load.archives_to_warehouse(
        *upload_inputs,
        *yard_inputs,
        first_day,
        last_day,
        logs,
        CatalogTable(schema, table),
    )
    return f"{loaded_count} rows loaded"


@command
def watch_archives(
    spark: SparkSession, share: str, output: str, store: str, *, every: str = ""
):
    """Extract the archives added or replaced since the last run, optionally at an interval."""
    table_store = Store(spark, store)
    upload_source = WatchedFolder(table_store, "uploads", share, folders.as_archives)
    arriving.extract_arriving_archives(upload_source, output, table_store, every)


@command
def watch_logs(
    spark: SparkSession,
    logs: str,
    sheets: str,
    depots: str,
    store: str,
    *,
    publish_to: str = "",
    every: str = "",
):
    """Curate logs when they or their sheets are added or replaced. Optionally publish CSVs and run at an interval."""
    table_store = Store(spark, store)
    inputs = _load_watched_inputs(table_store, logs, sheets, depots)
    arriving.curate_arriving_logs(
        *inputs, table_store, publish_to=publish_to, every=every
    )


@command
def watch_uploads(
    spark: SparkSession,
    share: str,
    sheets: str,
    depots: str,
    output: str,
    store: str,
    *,
    every: str = "",
):
    """Publish new or replaced uploads as operator CSV files, optionally at an interval."""
    table_store = Store(spark, store)
    depots_df = folders.read_depots(spark, depots)
    upload_source = WatchedFolder(table_store, "uploads", share, folders.as_archives)
    read_yard_rows = partial(folders.read_sheets, spark, sheets)
    arriving.publish_arriving_uploads(
        upload_source, read_yard_rows, depots_df, output, table_store, every=every
    )


@command
def watch_warehouse(
    spark: SparkSession,
    logs: str,
    sheets: str,
    depots: str,
    output: str,
    store: str,
    table: str,
    *,
    every: str = "",
):
    """Curate, publish and load logs when they or their sheets are added or replaced, optionally at an interval."""
    table_store = Store(spark, store)
    arriving.load_arriving_logs(
        *_load_watched_inputs(table_store, logs, sheets, depots),
        output,
        table_store,
        table,
        every=every,
    )


@command
def watch_tables(
    spark: SparkSession,
    inputs: str,
    output: str,
    store: str,
    table: str,
    *,
    every: str = "",
):
    """Like watch-warehouse, but for a folder of Parquet tables: append-only log_lines and yard_rows, plus depots."""
    table_store = Store(spark, store)
    log_source = TableLogSource(table_store, "logs", inputs)
    sheet_source = TableRows(stream_table(spark, inputs, "yard_rows"))
    arriving.load_arriving_logs(
        log_source,
        sheet_source,
        read_table(spark, inputs, "depots"),
        output,
        table_store,
        table,
        every=every,
    )


@command
def watch_exports(spark: SparkSession, folder: str, store: str, *, every: str = ""):
    """Load the CSV files added or replaced since the last run, optionally at an interval."""
    table_store = Store(spark, store)
    export_source = WatchedFolder(
        table_store, "exports", folder, folders.as_export_parts, recursive=True
    )
    arriving.load_arriving_exports(export_source, table_store, every)


@command
def snapshot(spark: SparkSession, store: str, table: str, output: str):
    """Write the current rows of a store's table as plain Parquet."""
    write_parquet(Store(spark, store).read(table), output)


@command
def stored_days(
    spark: SparkSession, store: str, first_day: date, last_day: date, output: str
):
    """Export a date range of the records curated by watch-logs as plain Parquet, without scanning the whole store."""
    return f"{write_parquet(curate.stored_days(Store(spark, store), first_day, last_day), output).count()} records"


@command
def compact(spark: SparkSession, store: str):
    """Compact the accumulated changes of a store's tables to speed up reads."""
    Store(spark, store).compact()


@command
def query(spark: SparkSession, name: Literal[*all_queries()], tables: str, output: str):
    """Run a predefined query on a folder of Parquet tables and write its result as Parquet."""
    write_parquet(all_queries()[name](spark, tables), output)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    if annotation is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(annotation) is Literal:
        kwargs = {"choices": get_args(annotation)}
    elif get_origin(annotation) is list:
        kwargs = {"nargs": "+"}
    else:
        kwargs = {"type": _ARGUMENT_TYPES.get(annotation, str)}
    if parameter.kind is parameter.KEYWORD_ONLY:
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"), default=parameter.default, **kwargs
        )
    else:
        parser.add_argument(parameter.name, **kwargs)


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="kerbline", description="City-bus telemetry on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    arguments = vars(parser.parse_args(argv))
    if message := _COMMANDS[arguments.pop("command")](build_session(), **arguments):
        print(message)
