"""Input tables as lists of dicts, and parsing helpers shared by the reference implementations."""

import math
import re
from collections import defaultdict
from datetime import date, datetime
from functools import cache

import pyarrow.parquet as pq

DIVISIONS = [
    "Harbor",
    "Uplands",
    "Old Town",
    "Lakes North",
    "Lakes South",
    "Outer Isle",
]


class Tables:
    """Expose the Parquet tables in a folder as lazily loaded attributes."""

    def __init__(self, folder):
        self.folder = folder

    @cache
    def __getattr__(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()


def group_rows(rows, *keys, order=()):
    """Group rows by ``keys``, sorting each group by the ``order`` columns. A single key is not wrapped in a tuple."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: [row[name] for name in order]):
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def select_columns(row, columns):
    return {name: row[name] for name in columns.split()}


def distinct(rows, name):
    return len({row[name] for row in rows})


def parse_bus_number(text):
    match = re.fullmatch(r" *([0-9]{1,9})(\.0)? *", text or "")
    return int(match[1]) if match else None


def decimal(text):
    if re.fullmatch(
        r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text or ""
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def timestamp(text, fraction=""):
    """Parse ``yyyy-MM-dd HH:mm:ss`` followed by the regex ``fraction``, returning None if invalid."""
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d" + fraction, text, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def log_name(name):
    """Parse a log file name into ``(bus_id, log_date)``, returning None if invalid."""
    match = re.match(r"OnboardLog([0-9]+)", name)
    if not match or len(match[1]) != 13:
        return None
    try:
        return int(match[1][:7]), date.fromisoformat("20" + match[1][7:])
    except ValueError:
        return None


def seconds_between(start, end):
    return round((end - start).total_seconds())


def speed_cap(bus_id):
    return 60 if 1527 <= bus_id <= 2716 else 40


@cache
def depot_of(tables, code):
    unknown = {"depot": None, "division": None}
    return next(
        (
            select_columns(depot, "depot division")
            for depot in tables.depots
            if depot["code"] == code
        ),
        unknown,
    )


def report_columns(tables, code, ts):
    depot = depot_of(tables, code)
    flags = {
        "division_" + name.lower().replace(" ", "_"): depot["division"] == name
        for name in DIVISIONS
    }
    return {
        "uts_depot": code,
        **depot,
        **flags,
        "datetime_hour": ts.replace(minute=0, second=0),
        "hour_of_day": ts.hour,
    }
