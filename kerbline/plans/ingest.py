"""Jobs that select, split and extract the archives that buses send to the upload share."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns
from kerbline.functions.names import sanitize_file_name, add_name_suffix
from kerbline.operators.archives import (
    get_latest_members,
    with_member_versions,
    select_members,
    not_extracted,
    select_uploads_by_depot,
)
from kerbline.runtime import run_concurrently, materialize
from kerbline.sinks.csv import new_reports_folder, write_csv
from kerbline.sinks.files import publish_staged_files, with_member_paths, write_files
from kerbline.sources.files import content_column
from kerbline.sources.zips import archive_contents, member_lines
from kerbline.storage import StagedFiles, require_new_folder


def select_archives(
    archives: DataFrame,
    fleet_lists: DataFrame,
    first_day: date,
    last_day: date,
    output: str,
) -> DataFrame:
    """Copy the uploads of each depot's buses from ``first_day`` through ``last_day`` to ``output/<depot>/``."""
    selected = select_uploads_by_depot(archives, fleet_lists, first_day, last_day)
    path = F.concat_ws(
        "/", sanitize_file_name("list_depot"), sanitize_file_name("archive_name")
    )
    copied = write_files(selected.withColumn("path", path), output)
    return copied.select(
        "archive_name", "list_depot", "bus_id", "log_date", "size_kb", "modified_at"
    )


def set_aside_archives(
    archives: DataFrame, substring: str, kept_folder: str, extra_folder: str
) -> DataFrame:
    """Copy archives whose name contains ``substring`` to ``kept_folder`` and the rest to ``extra_folder``."""
    files = archives.select(
        "archive_name",
        sanitize_file_name("archive_name").alias("path"),
        content_column(archives),
    )
    name_matches = F.col("archive_name").contains(substring)
    matched, unmatched = run_concurrently(
        archives.sparkSession,
        lambda: write_files(
            with_columns(files.where(name_matches), destination="'kept'"), kept_folder
        ),
        lambda: write_files(
            with_columns(files.where(~name_matches), destination="'extra'"),
            extra_folder,
        ),
    )
    return matched.unionByName(unmatched).select(
        "archive_name", "destination", "size_bytes"
    )


def inspect_archives(
    archives: DataFrame, reports_folder: str, drafts: StagedFiles | None = None
) -> DataFrame:
    """Validate archives and return their members, listing archives that yield none in ``reports_folder/not_extracted``."""
    contents = materialize(archive_contents(archives, drafts))
    write_csv(not_extracted(contents), f"{reports_folder}/not_extracted")
    return select_members(contents)


def unpack_latest(archives: DataFrame, output: str, reports_folder: str) -> DataFrame:
    """Extract the latest delivery of each member name to ``output``, and return those members.

    Each archive is opened once and its members are staged, so deduplication needs only their names.
    """
    with StagedFiles(output) as staging:
        members = inspect_archives(archives, reports_folder, staging)
        latest = materialize(with_member_paths(get_latest_members(members, "draft")))
        publish_staged_files(staging, latest)
    return latest


def extract_archives(archives: DataFrame, output: str) -> DataFrame:
    """Extract every readable zip into ``output``; a later member overwrites an earlier one of the same name."""
    extracted = unpack_latest(archives, output, new_reports_folder(output))
    return extracted.select(
        "member_name", "archive_name", "size_bytes", "sha256", "deliveries"
    )


def extract_archives_versioned(archives: DataFrame, output: str) -> DataFrame:
    """Extract archives into a new folder without overwriting any file.

    Duplicate logs are skipped. A log with the same name but different content becomes ``name~v1.txt`` and so on.
    """
    output = require_new_folder(output)
    # Also suffix a first version whose name already looks versioned, to avoid name collisions.
    needs_suffix = F.expr(r"version_no > 0 OR member_name RLIKE r'~v\d+(\.[^./]+)?\z'")
    versioned_name = add_name_suffix(
        "member_name", F.format_string("~v%d", "version_no")
    )
    name = F.when(needs_suffix, versioned_name).otherwise(F.col("member_name"))
    with StagedFiles(output) as staging:
        versions = materialize(
            with_member_versions(
                inspect_archives(archives, new_reports_folder(output), staging)
            )
        )
        publish_staged_files(
            staging,
            with_member_paths(
                versions.dropna(subset="version_no").withColumn("name", name), "name"
            ),
        )
    return versions.select(
        "archive_name",
        "member_no",
        "member_name",
        "size_bytes",
        "outcome",
        "version_no",
    )


def read_archive_lines(archives: DataFrame, reports_folder: str) -> DataFrame:
    """Read numbered text lines from all members of all readable zips, without extracting them to storage."""
    inspect_archives(archives, reports_folder)
    return member_lines(archives)
