"""Strict string parsing. Malformed input becomes null and never fails a job."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"[+-]?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Fast path for the common decimal format, which cannot overflow and so needs no finiteness check.
_PLAIN_DECIMAL_PATTERN = r"-?\d{1,30}+(?:\.\d++)?"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Characters that reports cannot display: the C0 and C1 controls, DEL, the no-break space and the soft hyphen.
UNPRINTABLE = r"\x00-\x1f\x7f-\xa0\xad"
NAMED_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def sql_string(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_array(values: Iterable[str]) -> str:
    """Return SQL for a literal array of strings."""
    return f"array({', '.join(map(sql_string, values))})"


def sql_map(mapping: dict[str, str]) -> str:
    """Return SQL for a literal map of strings."""
    return f"map_from_arrays({sql_array(mapping)}, {sql_array(mapping.values())})"


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def blank_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def is_decimal(text: str) -> str:
    """Return a SQL predicate for finite numbers. Rejects ``NaN``, ``Infinity``, ``1e999``, ``12,5`` and padding."""
    is_plain = rf"{text} RLIKE r'\A{_PLAIN_DECIMAL_PATTERN}\z'"
    is_finite = f"abs(try_cast({text} AS double)) < double('inf')"
    return rf"({is_plain} OR ({text} RLIKE r'\A{_DECIMAL_PATTERN}\z' AND {is_finite}))"


def parse_decimal(text: str) -> str:
    """Return SQL that casts a string to double, yielding null unless it satisfies :func:`is_decimal`."""
    return f"if({is_decimal(text)}, try_cast({text} AS double), NULL)"


def parse_whole_number(text: Column | str) -> Column:
    """Parse a string of 1 to 18 digits as a bigint; return null for anything else."""
    return F.regexp_extract(text, r"\A\d{1,18}\z", 0).try_cast("bigint")


def parse_bus_number(text: Column | str) -> Column:
    """Parse a hand-entered or spreadsheet bus number: up to nine digits, optionally space-padded or with ``.0``."""
    return F.regexp_extract(text, r"\A *(\d{1,9})(?:\.0)? *\z", 1).try_cast("bigint")


def count_char(text: Column | str, character: str) -> Column:
    """Count the occurrences of a single-byte character."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def escape_unprintable(text: Column | str) -> Column:
    r"""Escape unprintable characters as ``\t``, ``\n``, ``\r`` or ``\xNN``."""
    for character, escape in NAMED_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    tokens = F.regexp_extract_all(text, F.lit(f"[{UNPRINTABLE}]|[^{UNPRINTABLE}]++"), 0)

    def escape_token(token: Column) -> Column:
        return F.when(
            matches_fully(token, f"[{UNPRINTABLE}]"),
            F.format_string(r"\x%02x", F.ascii(token)),
        ).otherwise(token)

    return F.array_join(F.transform(tokens, escape_token), "")
