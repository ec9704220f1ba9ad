"""Jobs that combine, compare, audit, repair and upgrade folders of exported CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns
from kerbline.functions.names import sanitize_file_name
from kerbline.layout import BACKUP_FIELD, curated_fields, legacy_fields
from kerbline.operators import exports
from kerbline.operators.export_audits import find_value_mismatches, with_attribution
from kerbline.operators.kinematics import HarshLimits
from kerbline.plans.load import has_long_files, parse_latest_files, parse_accepted_files
from kerbline.runtime import materialize_as_parquet, run_concurrently, materialize
from kerbline.sinks.csv import (
    stage_csv_files,
    format_header,
    new_reports_folder,
    write_csv,
)
from kerbline.sinks.files import publish_staged_files, write_files
from kerbline.sinks.parquet import write_parquet
from kerbline.sources.folders import add_file_bodies
from kerbline.storage import StagedFiles, Folder, literally


def combine_exports(files: DataFrame, substrings: list[str], output: str) -> DataFrame:
    """Combine the files from folders whose names contain all ``substrings`` into one CSV export in ``output``.

    The export is a folder of part files with the same header. It is read back to reconcile row counts, and
    the job fails if its count differs from the input total.
    """
    fields = [*curated_fields(), BACKUP_FIELD]
    files = exports.filter_by_folder(files, *substrings)
    observation = Observation()
    rows = exports.parse_text_rows(
        exports.observe_row_count(files, observation), fields
    )
    write_csv(
        rows.selectExpr(*(f"{field.column} AS `{field.header}`" for field in fields)),
        output,
    )

    expected_count = observation.get["row_count"]
    output_lines = files.sparkSession.read.text(
        literally(Folder(output).location), lineSep="\n"
    )
    written_count = output_lines.selectExpr(
        "count(*) - count(DISTINCT _metadata.file_path)"
    ).first()[0]
    if written_count != expected_count:
        raise RuntimeError(
            f"the export has {written_count} rows, but its files have {expected_count}"
        )
    return exports.parse_text_rows(files, fields)


def compare_export_folders(
    baseline: DataFrame, candidate: DataFrame, added_columns: int, output: str
) -> DataFrame:
    """Compare a run with a baseline, writing per-file results to ``output/files`` and totals to ``output/summary``."""
    comparison = materialize(exports.compare_shapes(baseline, candidate, added_columns))
    write_csv(comparison, f"{output}/files")
    write_csv(exports.summarize_comparison(comparison), f"{output}/summary")
    return comparison


def audit_export_values(
    files: DataFrame,
    depots: DataFrame,
    output: str,
    limits: HarshLimits = HarshLimits(),
) -> DataFrame:
    """Report derived values in valid files that are inconsistent with their inputs, in the new Parquet folder ``output``."""
    validation_results = with_columns(
        materialize(exports.check_files(files)), wanted="reason IS NULL"
    )
    rows = parse_accepted_files(files, validation_results, has_gps=exports.HAS_GPS)
    return write_parquet(
        find_value_mismatches(rows, depots, has_long_files(validation_results), limits),
        output,
    )


def audit_export_attribution(
    files: DataFrame, yard_rows: DataFrame, output: str
) -> DataFrame:
    """Check each row's operator in the latest files against the yard sheets, writing to the new Parquet folder ``output``."""
    report_columns = [
        "file_name",
        "row_no",
        "bus_id",
        "operator_id",
        "ts",
        "map_grouping_unique",
    ]
    audited = with_attribution(
        materialize_as_parquet(
            parse_latest_files(files).select(*report_columns, "route", "uts_depot")
        ),
        yard_rows,
    )
    return write_parquet(
        audited.select(*report_columns, "shift_count", "other_row_id", "verdict"),
        output,
    )


def drop_backup_column(
    files: DataFrame, output: str, header: str = BACKUP_FIELD.header
) -> DataFrame:
    """Write every file to ``output/<folder>/<name>`` without the column ``header``."""
    rewritten = exports.drop_column(files, header)
    write_files(rewritten.select(_relative_export_path().alias("path"), "body"), output)
    return rewritten


def upgrade_legacy_exports(
    files: DataFrame, output: str, limits: HarshLimits = HarshLimits()
) -> DataFrame:
    """Migrate every valid legacy file to the full layout at ``output/<folder>/<name>``, without its source log.

    The GPS columns are derived from the file's own positions and must now confirm harsh driving events. All rows are
    preserved in order. Skipped files are listed with the reason in a ``not_upgraded`` report next to ``output``.
    Returns the rows read back from the new files.
    """
    is_legacy = exports.has_layout(legacy_fields())
    fields = curated_fields()
    legacy_files = files.where(is_legacy)
    validation_results = with_columns(
        materialize(exports.check_files(legacy_files)), wanted="reason IS NULL"
    )
    upgraded = with_columns(
        validation_results.where("wanted"), path=_relative_export_path()
    )

    skip_reason = F.when(
        exports.has_layout(fields), "has the full layout already"
    ).otherwise("unknown layout")
    non_legacy_files = exports.select_first_parts(files.where(~is_legacy)).select(
        *exports.FILE_KEY, skip_reason.alias("reason")
    )
    not_upgraded = non_legacy_files.union(
        validation_results.where("NOT wanted").select(*non_legacy_files.columns)
    )
    header_only_files = upgraded.where("row_count = 0").select(
        "path", F.lit(format_header(fields) + "\n").alias("body")
    )

    def write_rows() -> None:
        rows = with_columns(
            parse_accepted_files(legacy_files, validation_results),
            path=_relative_export_path(),
        )
        rows = exports.with_gps_columns(
            rows, "path", limits, has_long_files(validation_results)
        )
        with StagedFiles(output) as staging:
            staged_files = materialize(
                stage_csv_files(rows, fields, "path", "row_no", staging, quoting=False)
            )
            publish_staged_files(
                staging, staged_files.withColumnRenamed("file", "path")
            )

    run_concurrently(
        files.sparkSession,
        write_rows,
        lambda: write_files(header_only_files, output),
        lambda: write_csv(not_upgraded, f"{new_reports_folder(output)}/not_upgraded"),
    )
    return exports.parse_typed_rows(add_file_bodies(upgraded, output)).drop(
        "written_at"
    )


def _relative_export_path() -> Column:
    folder = F.when(F.col("folder") != ".", sanitize_file_name("folder", nested=True))
    return F.concat_ws("/", folder, sanitize_file_name("file_name"))
