"""Parse and build file names. A log name consists of a prefix, a seven-digit bus number and a ``yymmdd`` date."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.text import blank_to_null

LOG_PREFIX_SETTING = "spark.kerbline.logPrefix"
DEFAULT_LOG_PREFIX = "OnboardLog"
MAX_NAME_BYTES = 255
# The rest of the 4096-byte path limit is reserved for the output folder.
MAX_PATH_BYTES = 3072


def log_prefix() -> str:
    """Return the configured log file name prefix used by the fleet's onboard units."""
    return SparkSession.active().conf.get(LOG_PREFIX_SETTING, DEFAULT_LOG_PREFIX)


def _extract_digits(name: Column | str, group: int) -> Column:
    return blank_to_null(
        F.regexp_extract(
            name, rf"\A{re.escape(log_prefix())}(\d{{7}})(\d{{6}})(?!\d)", group
        )
    )


def log_date(name: Column | str) -> Column:
    """Parse the date from a log name; return null if the name or date is invalid."""
    return F.regexp_replace(
        _extract_digits(name, 2), r"(\d\d)(\d\d)(\d\d)", "20$1-$2-$3"
    ).try_cast("date")


def extract_bus_digits(name: Column | str) -> Column:
    """Extract the seven bus digits from a log name as a string; return null if the name is invalid."""
    return F.when(log_date(name).isNotNull(), _extract_digits(name, 1))


def parse_log_bus_number(name: Column | str) -> Column:
    """Parse the bus number from a log name; return null if the name is invalid."""
    return extract_bus_digits(name).cast("bigint")


def extract_short_bus_digits(name: Column | str) -> Column:
    """Extract the last four bus digits by position, to match legacy output; return null unless all are digits."""
    return blank_to_null(
        F.regexp_extract(name, rf"(?s)\A.{{{len(log_prefix()) + 3}}}(\d{{4}})", 1)
    )


def export_name(file_name: Column | str, operator_no: Column | str) -> Column:
    """Build the name of the CSV file that holds one operator's records from one log."""
    return F.concat(
        F.replace(file_name, F.lit(".txt")),
        F.lit("-"),
        operator_no,
        F.lit("-curated.csv"),
    )


def escape_file_name(name: Column | str) -> Column:
    """Build a safe file name from a sanitized prefix of ``name`` and a hash suffix that avoids collisions."""
    safe_prefix = F.left(F.regexp_replace(name, r"[^\w.-]|\A[._]", "-"), F.lit(100))
    return F.concat(safe_prefix, F.lit("~"), F.left(F.sha2(name, 256), F.lit(32)))


def normalize_path(path: Column | str) -> Column:
    """Remove ``./`` segments and repeated slashes from a relative path: ``./a//b`` becomes ``a/b``."""
    return F.regexp_replace(path, r"(?<![^/])\./|(?<=/)/", "")


def sanitize_file_name(name: Column | str, nested: bool = False) -> Column:
    """Return ``name`` (as a normalized relative path if ``nested``) when it is safe; otherwise escape it.

    Names come from uploads and sheets, so they must not allow path traversal outside the output folder.
    """
    path = normalize_path(name) if nested else F.concat(name)
    unsafe_pattern = r"(?:\A|/)\.{0,2}(?:/|\z)|\x00" + ("" if nested else "|/")
    has_long_segment = F.exists(
        F.split(path, "/"), lambda segment: F.octet_length(segment) > MAX_NAME_BYTES
    )
    is_unsafe = (
        F.regexp_like(path, F.lit(unsafe_pattern))
        | has_long_segment
        | (F.octet_length(path) > MAX_PATH_BYTES)
    )
    return F.when(is_unsafe, escape_file_name(name)).otherwise(path)


def add_name_suffix(name: Column | str, suffix: Column) -> Column:
    """Insert ``suffix`` before the file extension. The suffix must not contain regex replacement syntax."""
    return F.regexp_replace(
        name, r"(?s)\A(.*?)(\.[^./]+)?\z", F.concat(F.lit("$1"), suffix, F.lit("$2"))
    )
