"""Filter uploaded archives, and deduplicate or version zip members that share a name."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns, summarize, with_group_aggregates
from kerbline.functions.names import parse_log_bus_number, log_date
from kerbline.functions.text import parse_bus_number
from kerbline.operators.ordered import apply_ordered_steps, row_number_step
from kerbline.runtime import is_broadcastable, materialize

# Sort keys that put members in delivery order.
DELIVERY_ORDER = ["modified_at", "archive_name", "member_no"]

# The bus number in a log name has seven digits.
_BUS_NUMBER_LIMIT = 10**7


def _size_kb(archives: DataFrame) -> str:
    """Return a SQL expression for the size in KB, using ``size_bytes`` if present to avoid reading file contents."""
    return f"({'size_bytes' if 'size_bytes' in archives.columns else 'octet_length(body)'} + 1023L) div 1024"


def build_manifest(archives: DataFrame) -> DataFrame:
    """Return each archive's bus, log date, upload delay and size, and whether its bus id exceeds four digits."""
    df = with_columns(
        archives,
        bus_id=parse_log_bus_number("archive_name"),
        log_date=log_date("archive_name"),
    )
    return df.selectExpr(
        "archive_name",
        "bus_id",
        "bus_id % 10000 AS short_bus_id",
        "bus_id >= 10000 AS digits_lost",
        "log_date",
        "datediff(date(modified_at), log_date) AS delay_days",
        f"{_size_kb(archives)} AS size_kb",
    )


def select_uploads_by_depot(
    archives: DataFrame, fleet_lists: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the archives from :func:`filter_fleet_uploads`, with one row per ``list_depot`` that lists the bus."""
    bus_depots = materialize(
        fleet_lists.select(
            parse_bus_number("bus").alias("bus_id"), "list_depot"
        ).distinct()
    )
    if is_broadcastable(bus_depots):
        return _filter_uploads_by_date(archives, first_day, last_day).join(
            F.broadcast(bus_depots), "bus_id"
        )
    return filter_fleet_uploads(archives, fleet_lists, first_day, last_day).join(
        bus_depots, "bus_id"
    )


def filter_fleet_uploads(
    archives: DataFrame, fleet_lists: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Filter archives to the listed buses and the inclusive date range, based only on the archive name.

    Fleet membership is checked against a bitmap with one bit per possible bus number, at most 1.25 MB.
    """
    buses = fleet_lists.select(parse_bus_number("bus").alias("bus_id")).where(
        f"bus_id < {_BUS_NUMBER_LIMIT}"
    )
    masks = summarize(
        buses,
        [F.expr("bus_id div 8 AS byte")],
        bits="bit_or(shiftleft(1, int(bus_id % 8)))",
    ).toArrow()
    bitmap = (
        np.bincount(masks["byte"].to_numpy(), masks["bits"].to_numpy())
        .astype(np.uint8)
        .tobytes()
    )
    byte = F.conv(
        F.hex(F.substring(F.lit(bitmap), F.expr("int(bus_id div 8) + 1"), 1)), 16, 10
    ).try_cast("int")
    return _filter_uploads_by_date(archives, first_day, last_day).where(
        F.bit_get(byte, F.expr("int(bus_id % 8)")) == 1
    )


def _filter_uploads_by_date(
    archives: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    parsed_columns = {
        "bus_id": parse_log_bus_number("archive_name"),
        "log_date": log_date("archive_name"),
    }
    df = with_columns(archives, **parsed_columns, size_kb=_size_kb(archives))
    return df.where(f"log_date BETWEEN DATE '{first_day}' AND DATE '{last_day}'")


def select_members(contents: DataFrame) -> DataFrame:
    """Return the extracted members, each with a ``deliveries`` count of 1."""
    return contents.where("outcome = 'extracted'").selectExpr(
        "* EXCEPT (outcome, problem)", "1L AS deliveries"
    )


def not_extracted(contents: DataFrame) -> DataFrame:
    """Return the archives with no extracted members, along with the reason."""
    return contents.where("outcome != 'extracted'").select(
        "archive_name", "outcome", "problem"
    )


def summarize_archive_outcomes(contents: DataFrame) -> DataFrame:
    """Return one row per archive with its outcome, member count and total uncompressed size."""
    return summarize(
        contents,
        ["archive_name", "outcome"],
        member_count="int(count(member_no))",
        unpacked_bytes="coalesce(sum(size_bytes), 0)",
    )


def get_latest_members(members: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest delivery of each member name, with ``deliveries`` summed.

    The output can be passed back in as input. ``extra_columns`` lists additional columns to keep from that delivery.
    """
    latest = f"max(struct({', '.join([*DELIVERY_ORDER, 'size_bytes', 'sha256', 'first_line_sha256', *extra_columns])}))"
    aggregated = summarize(
        members, ["member_name"], latest=latest, deliveries="sum(deliveries)"
    )
    return aggregated.select("member_name", "latest.*", "deliveries")


def with_member_versions(members: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``version_no``. The first delivery of each member name is version 0.

    A later delivery with the same first line as version 0 is a duplicate of that log and is skipped.
    Any other delivery gets the next version number.
    """
    sort_keys = ", ".join(DELIVERY_ORDER)
    labelled = with_columns(
        with_group_aggregates(
            members,
            ["member_name"],
            _first=f"min(struct({sort_keys}, first_line_sha256))",
        ),
        outcome="""CASE WHEN archive_name = _first.archive_name AND member_no = _first.member_no THEN 'written'
                        WHEN first_line_sha256 = _first.first_line_sha256 THEN 'skipped'
                        ELSE 'versioned' END""",
    )
    labelled = materialize(labelled.drop("_first"))
    versioned = apply_ordered_steps(
        labelled.where("outcome != 'skipped'"),
        ["member_name"],
        DELIVERY_ORDER,
        row_number_step("version_no"),
    )
    versioned = with_columns(versioned, version_no="int(version_no - 1)")
    return versioned.unionByName(
        labelled.where("outcome = 'skipped'"), allowMissingColumns=True
    )
