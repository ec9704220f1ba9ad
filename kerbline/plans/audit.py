"""Jobs that report data quality issues in the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.operators import audits
from kerbline.runtime import run_concurrently, materialize
from kerbline.sinks.csv import write_csv
from kerbline.storage import Folder

# Maps column names to the CSV headers of an audit report.
FINDING_HEADERS = {
    "file_name": "File",
    "line_no": "Line Number",
    "line_content": "Line Content",
}


def _write_findings(findings: DataFrame, output: str) -> DataFrame:
    findings = materialize(findings)
    write_csv(
        findings.select(*FINDING_HEADERS).withColumnsRenamed(FINDING_HEADERS), output
    )
    return findings


def audit_line_width(lines: DataFrame, output: str) -> DataFrame:
    """Write the lines that do not have 16 fields to ``output`` as CSV."""
    return _write_findings(audits.find_wrong_width_lines(lines), output)


def audit_line_dates(lines: DataFrame, date_prefix: str, output: str) -> DataFrame:
    """Write the lines that do not start with a date matching ``date_prefix`` to ``output`` as CSV."""
    return _write_findings(audits.find_unknown_date_lines(lines, date_prefix), output)


def audit_marker_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write unexpected prompt marker lines to ``output`` as CSV."""
    return _write_findings(audits.marker_lines(lines), output)


def list_distinct_bad_lines(
    lines: DataFrame, date_prefix: str, output: str
) -> DataFrame:
    """Write the distinct bad lines to ``output`` as text, globally sorted when the files are read in name order."""
    bad_lines = audits.distinct_bad_lines(lines, date_prefix)
    bad_lines.select("line_content").orderBy("line_content").write.text(
        Folder(output).location
    )
    return bad_lines


def report_failed_files(lines: DataFrame, output: str) -> DataFrame:
    """Parse every log in strict mode and write ``output/failed_files`` and ``output/warnings`` as CSV."""

    def write_failed_files() -> DataFrame:
        report = materialize(audits.failed_file_report(lines))
        failed = report.where("outcome = 'failed'").select(
            "file_name", "reason", "error_line_no"
        )
        write_csv(failed, f"{output}/failed_files")
        return report

    warnings = audits.build_width_warnings(lines)
    report, _ = run_concurrently(
        lines.sparkSession,
        write_failed_files,
        lambda: write_csv(warnings, f"{output}/warnings"),
    )
    return report
