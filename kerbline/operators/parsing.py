"""Parse raw log lines into typed records.

A line has 16 fields delimited by ``|``: date, time, event, application, module, latitude, longitude,
heading, speed in feet per second, six unused fields and a status. Values are neither quoted nor trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import summarize
from kerbline.functions.text import (
    DATE_PATTERN,
    TIME_PATTERN,
    parse_bus_number,
    count_char,
    parse_decimal,
)
from kerbline.runtime import materialize_as_parquet, materialize

FIELD_COUNT = 16
FRAMEWORK_MODULE = "Framework"

# Zero-based field indexes of a reading's values.
TEXT_FIELDS = {"event": 2, "application": 3, "module": 4, "status": 15}
NUMBER_FIELDS = {"lat": 5, "lon": 6, "heading": 7, "speed": 8}
VALUE_COLUMNS = [
    "event",
    "application",
    "module",
    "lat",
    "lon",
    "heading",
    "speed",
    "status",
]

# SQL predicates and expressions over the ``line`` column.
IS_MARKER = "startswith(line, '>')"
IS_BLANK = r"line IN ('', '\r')"
IS_TOO_WIDE = (
    f"octet_length(substring_index(line, '|', {FIELD_COUNT})) < octet_length(line)"
)
LINE_TEXT = r"if(endswith(line, '\r'), string(left(binary(line), octet_length(line) - 1)), line)"
_LINE_DATE = "try_cast(left(line, 10) AS date)"
_TIMESTAMP_PATTERN = rf"\A{DATE_PATTERN}\|{TIME_PATTERN}\.\d\d\d(?:\||\r?\z)"
_HAS_TIMESTAMP = f"(line RLIKE r'{_TIMESTAMP_PATTERN}' AND {_LINE_DATE} IS NOT NULL)"

# Short lines are still records; their missing fields are null. Non-record lines have a skip reason and a null date.
IS_RECORD = f"({_HAS_TIMESTAMP} AND NOT {IS_TOO_WIDE})"
RECORD_DATE = f"if({IS_RECORD}, {_LINE_DATE}, NULL)"
SKIP_REASON = f"""CASE WHEN {IS_MARKER} THEN 'marker'
                       WHEN {IS_BLANK} THEN 'blank'
                       WHEN {IS_TOO_WIDE} THEN 'too_wide'
                       WHEN NOT {_HAS_TIMESTAMP} THEN 'bad_timestamp' END"""


def field_count(text: str = "line") -> Column:
    return count_char(text, "|") + 1


def with_values(lines: DataFrame) -> DataFrame:
    """Add ``VALUE_COLUMNS`` and ``field_count``. Empty, missing and malformed values become null."""
    # Use a generator so that each line is split only once. A plain column would be inlined into every filter on a value.
    split_lines = lines.selectExpr(
        "*", rf"explode(array(split({LINE_TEXT}, r'\|'))) AS _fields"
    )
    return split_lines.selectExpr(
        "* EXCEPT (_fields)",
        "size(_fields) AS field_count",
        *(
            f"nullif(get(_fields, {index}), '') AS {name}"
            for name, index in TEXT_FIELDS.items()
        ),
        *(
            f"{parse_decimal(f'get(_fields, {index})')} AS {name}"
            for name, index in NUMBER_FIELDS.items()
        ),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return one typed record per parseable line. Duplicates and implausible values are kept."""
    if _is_parsed(lines):
        return lines
    records = with_values(lines.where(_HAS_TIMESTAMP)).where(
        f"field_count <= {FIELD_COUNT}"
    )
    return _select_with_timestamps(records, *VALUE_COLUMNS)


def materialize_parsed_lines(lines: DataFrame) -> DataFrame:
    """Materialize the output of :func:`parse_lines` for jobs that scan the same lines multiple times.

    The result can replace the raw lines in :func:`parse_lines`, :func:`filter_framework_lines` and
    :func:`log_dates`, and therefore in every parser version.
    """
    return lines if _is_parsed(lines) else materialize_as_parquet(parse_lines(lines))


def _is_parsed(lines: DataFrame) -> bool:
    return "logged_at" in lines.columns and "line" not in lines.columns


def with_completeness(records: DataFrame) -> DataFrame:
    """Add ``is_complete``. Computing it before a shuffle lets Spark prune the text columns."""
    return records.selectExpr(
        "*",
        " AND ".join(f"{name} IS NOT NULL" for name in VALUE_COLUMNS)
        + " AS is_complete",
    )


def parse_record_times(lines: DataFrame) -> DataFrame:
    """Return the rows of :func:`parse_lines` without the value columns, which avoids splitting the lines."""
    return _select_with_timestamps(lines.where(IS_RECORD))


def _select_with_timestamps(records: DataFrame, *value_columns: str) -> DataFrame:
    return records.select(
        "file_name",
        "line_no",
        parse_bus_number("bus").alias("bus_id"),
        F.expr(f"{_LINE_DATE} AS log_date"),
        F.expr(
            "try_cast(concat(left(line, 10), ' ', substring(line, 12, 12)) AS timestamp_ntz) AS logged_at"
        ),
        *value_columns,
    )


def filter_framework_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines logged by the Framework module, without splitting them into fields."""
    if _is_parsed(lines):
        return lines.where(f"module = '{FRAMEWORK_MODULE}'")
    index = TEXT_FIELDS["module"]
    prefix, prefix_with_module = (
        f"substring_index({LINE_TEXT}, '|', {count})" for count in (index, index + 1)
    )
    return lines.where(
        f"{prefix_with_module} = concat({prefix}, '|{FRAMEWORK_MODULE}')"
    )


def find_skipped_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_lines` skips, each with its reason, for quarantine."""
    return lines.where(f"NOT {IS_RECORD}").selectExpr(
        "file_name", "line_no", f"{SKIP_REASON} AS reason", "line"
    )


def log_dates(lines: DataFrame) -> DataFrame:
    """Count records per ``file_name``, ``bus_id`` and ``log_date`` as ``row_count``."""
    if _is_parsed(lines):
        return summarize(
            lines, ["file_name", "bus_id", "log_date"], row_count="count(*)"
        )
    record_dates = lines.where(IS_RECORD).selectExpr(
        "file_name", "bus", f"{_LINE_DATE} AS log_date"
    )
    return _aggregate_by_bus_id(record_dates.groupBy(*record_dates.columns).count())


def screen_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the results of :func:`log_dates` and :func:`find_skipped_lines` from a single scan."""
    labelled = lines.selectExpr("*", f"explode(array({SKIP_REASON})) AS reason")
    counts = labelled.selectExpr(
        "file_name",
        "bus",
        f"{_LINE_DATE} AS log_date",
        "reason",
        "if(reason IS NULL, NULL, line_no) AS line_no",
        "if(reason IS NULL, NULL, line) AS line",
    )
    counts = materialize(counts.groupBy(*counts.columns).count())
    skipped = counts.where("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line"
    )
    return _aggregate_by_bus_id(counts.where("reason IS NULL")), skipped


def _aggregate_by_bus_id(counts: DataFrame) -> DataFrame:
    """Sum counts by file, bus ID and date. Parsing the bus number after counting runs once per log, not per line."""
    return summarize(
        counts,
        ["file_name", parse_bus_number("bus").alias("bus_id"), "log_date"],
        row_count="sum(count)",
    )
