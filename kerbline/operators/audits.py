"""Data-quality checks of raw log lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns, summarize
from kerbline.functions.text import parse_bus_number, escape_unprintable
from kerbline.operators.ordered import with_global_row_number
from kerbline.operators.parsing import (
    FIELD_COUNT,
    IS_BLANK,
    IS_MARKER,
    IS_RECORD,
    IS_TOO_WIDE,
    LINE_TEXT,
    SKIP_REASON,
    VALUE_COLUMNS,
    field_count,
    filter_framework_lines,
    parse_lines,
    with_values,
)
from kerbline.runtime import broadcast_if_small, materialize

DATE_LENGTH = 10
VEHICLE_ID_PREFIX = "VehicleId="

_IS_FUSED = f"{IS_TOO_WIDE} AND NOT {IS_MARKER}"
_RECORD_START = r"\d{4}-\d\d-\d\d\|\d\d:\d\d:\d\d\.\d{3}\|"
_CODE_POINT_BITS = 21


def has_wrong_width() -> Column:
    return field_count() != FIELD_COUNT


def has_unknown_date(date_prefix: str) -> Column:
    """Check length and prefix without parsing the date, so April 31 is accepted for the prefix ``2024-04-``."""
    return (F.length("line") < DATE_LENGTH) | ~F.col("line").startswith(date_prefix)


def is_bad(date_prefix: str) -> Column:
    """Return a predicate matching lines with a wrong field count, an unknown date or a console prompt."""
    return has_wrong_width() | has_unknown_date(date_prefix) | F.expr(IS_MARKER)


def _select_findings(lines: DataFrame, *extra_columns: Column) -> DataFrame:
    return lines.select(
        "file_name",
        "line_no",
        *extra_columns,
        escape_unprintable("line").alias("line_content"),
    )


def find_wrong_width_lines(lines: DataFrame) -> DataFrame:
    """Return lines with too few or too many fields, including blank lines and console prompts."""
    return _select_findings(
        lines.where(has_wrong_width()), field_count().alias("field_count")
    )


def find_unknown_date_lines(lines: DataFrame, date_prefix: str) -> DataFrame:
    """Return lines that do not start with a date matching the expected prefix."""
    return _select_findings(lines.where(has_unknown_date(date_prefix)))


def marker_lines(lines: DataFrame) -> DataFrame:
    """Return lines that start with the device's console prompt."""
    return _select_findings(lines.where(IS_MARKER))


def distinct_bad_lines(lines: DataFrame, date_prefix: str) -> DataFrame:
    """Return each distinct line matching :func:`is_bad`, with occurrence and file counts and its sort position."""
    distinct_lines = summarize(
        _select_findings(lines.where(is_bad(date_prefix))),
        ["line_content"],
        occurrences="count(*)",
        file_count="count(DISTINCT file_name)",
    )
    return with_global_row_number(distinct_lines, ["line_content"], "sort_no")


def build_character_inventory(lines: DataFrame) -> DataFrame:
    """Return occurrence and file counts for every code point in the logs.

    Each Arrow batch is pre-aggregated by file to avoid exploding to one row per character.
    """
    schema = "file_name string, code_point int, occurrences bigint"
    counts = lines.select("file_name", "line").mapInArrow(_count_characters, schema)
    return summarize(
        counts,
        ["code_point"],
        occurrences="sum(occurrences)",
        file_count="count(DISTINCT file_name)",
    )


def _count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = batch["file_name"].dictionary_encode()
        code_points = np.frombuffer(
            "".join(batch["line"].to_pylist()).encode("utf-32-le"), "<u4"
        )
        file_ids = np.repeat(
            files.indices.to_numpy().astype(np.int64),
            pc.utf8_length(batch["line"]).to_numpy(),
        )
        packed_keys, counts = np.unique(
            file_ids << _CODE_POINT_BITS | code_points, return_counts=True
        )
        key_file_ids, key_code_points = np.divmod(packed_keys, 1 << _CODE_POINT_BITS)
        yield pa.record_batch(
            {
                "file_name": files.dictionary.take(key_file_ids),
                "code_point": key_code_points.astype(np.int32),
                "occurrences": counts,
            }
        )


def count_line_faults(lines: DataFrame) -> DataFrame:
    """Count each log's lines by their first rejection reason, labelling valid readings as ``good``."""
    has_null_value = " OR ".join(f"{name} IS NULL" for name in VALUE_COLUMNS)
    reason_expr = f"if(field_count < {FIELD_COUNT}, 'too_short', if({has_null_value}, 'missing_value', 'good'))"
    labelled = with_columns(
        with_values(lines), reason=f"coalesce({SKIP_REASON}, {reason_expr})"
    )
    return summarize(
        labelled,
        ["file_name", "reason"],
        line_count="count(*)",
        first_line_no="min(line_no)",
    )


def failed_file_report(lines: DataFrame) -> DataFrame:
    """Report each log's outcome under strict parsing, where errors fail the whole file and extra fields only warn."""
    annotated = with_columns(
        lines,
        _fields=field_count(),
        _skipped=SKIP_REASON,
        _has_data=f"NOT ({IS_MARKER} OR {IS_BLANK})",
    )
    has_date_and_time = rf"{LINE_TEXT} RLIKE r'\A[^|]+\|[^|]'"
    file_stats = summarize(
        annotated,
        ["file_name"],
        first_data="min(if(_has_data, line_no, NULL))",
        first_misfit=f"min(if(_has_data AND _fields != {FIELD_COUNT}, line_no, NULL))",
        first_bad_time=f"min(if(_skipped <=> 'bad_timestamp' AND {has_date_and_time}, line_no, NULL))",
        wide_lines="count_if(_skipped = 'too_wide')",
    )
    file_stats = with_columns(
        file_stats,
        reason="""CASE WHEN first_data IS NULL THEN 'no_data'
                       WHEN first_misfit = first_data THEN 'layout'
                       WHEN first_bad_time IS NOT NULL THEN 'timestamp' END""",
    )
    return file_stats.selectExpr(
        "file_name",
        "CASE WHEN reason IS NOT NULL THEN 'failed' WHEN wide_lines > 0 THEN 'warned' ELSE 'ok' END AS outcome",
        "reason",
        "if(reason = 'layout', first_misfit, first_bad_time) AS error_line_no",
        "wide_lines",
    )


def build_width_warnings(lines: DataFrame) -> DataFrame:
    """Return one warning for each line skipped for having too many fields."""
    return lines.where(_IS_FUSED).select(
        "file_name",
        "line_no",
        F.lit(FIELD_COUNT).alias("expected_fields"),
        field_count().alias("seen_fields"),
    )


def check_vehicle_ids(lines: DataFrame) -> DataFrame:
    """Compare the bus ID each log is filed under with the first vehicle ID reported by the device."""
    expected_ids = summarize(
        lines.where(IS_RECORD), ["file_name", "bus"], line_no="min(line_no)"
    )
    expected_ids = summarize(
        expected_ids, ["file_name"], bus_id=parse_bus_number(F.min_by("bus", "line_no"))
    )
    id_records = parse_lines(
        filter_framework_lines(lines.where(f"contains(line, '{VEHICLE_ID_PREFIX}')"))
    )
    reported_ids = summarize(
        id_records.where(f"startswith(status, '{VEHICLE_ID_PREFIX}')"),
        ["file_name"],
        stated_bus_id=parse_bus_number(
            F.expr(f"substring(min_by(status, line_no), {len(VEHICLE_ID_PREFIX) + 1})")
        ),
    )
    return with_columns(
        expected_ids.join(reported_ids, "file_name", "left"),
        verdict="if(stated_bus_id IS NULL, 'not_stated', if(stated_bus_id = bus_id, 'agrees', 'differs'))",
    )


def split_fused_lines(lines: DataFrame) -> DataFrame:
    """Split lines with too many fields at record boundaries; fragments with the right field count are ``usable``."""
    fused_lines = lines.where(_IS_FUSED)
    # Match each fragment up to the next record start, since Spark's split cannot split on a lookahead alone.
    fragments = fused_lines.selectExpr(
        "file_name",
        "line_no",
        rf"posexplode(regexp_extract_all({LINE_TEXT}, r'(?s).+?(?={_RECORD_START}|\z)', 0)) AS (place, piece)",
    )
    return fragments.select(
        "file_name",
        "line_no",
        F.expr("place + 1 AS piece_no"),
        "piece",
        (field_count("piece") == FIELD_COUNT).alias("usable"),
    )


def count_resent_lines(lines: DataFrame) -> DataFrame:
    """Count each log's original records, duplicates within the log, and duplicates from other logs of the same bus.

    Duplicates are aggregated by content hash rather than joined pairwise, so this scales to any number of repeats.
    Only the few hashes that occur in multiple logs are joined back.
    """
    records = lines.where(IS_RECORD).selectExpr(
        "file_name",
        "arrived_at",
        f"unhex(sha2(concat(length(bus), ':', bus, {LINE_TEXT}), 256)) AS digest",
    )
    digests = summarize(
        records,
        ["digest"],
        origin="min(struct(arrived_at, file_name)).file_name",
        is_shared="min(file_name) != max(file_name)",
    )
    digest_counts = materialize(
        digests.groupBy(
            "origin", F.expr("if(is_shared, digest, NULL) AS digest")
        ).count()
    )
    original_counts = summarize(
        digest_counts, [F.col("origin").alias("file_name")], original_count="sum(count)"
    )
    shared_digests = broadcast_if_small(
        digest_counts.dropna(subset="digest").select("digest", "origin")
    )
    file_stats = summarize(
        records.join(shared_digests, "digest", "left"),
        ["file_name"],
        record_count="count(*)",
        resent_count="count_if(origin != file_name)",
        source_file="min(nullif(origin, file_name))",
    )
    return file_stats.join(original_counts, "file_name", "left").selectExpr(
        "file_name",
        "record_count",
        "coalesce(original_count, 0) AS original_count",
        "record_count - coalesce(original_count, 0) - resent_count AS repeated_count",
        "resent_count",
        "source_file",
    )
