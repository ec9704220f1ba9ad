"""Resample records with millisecond timestamps to one record per log and second.

Devices log about once a second but drift, so plain rounding produces duplicates for some seconds
and gaps for others. Each parser version uses its own rounding rule:

* ``ts_nearest`` rounds to the nearest second (round half to even);
* ``ts_lookahead`` truncates if the next record is in the same second, and otherwise rounds to the nearest;
* ``ts_gap`` also truncates if the next record is in the following second.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    second_index_to_timestamp,
    to_nearest_second_index,
    to_second_index,
)
from kerbline.functions.columns import with_columns, first_per_group, summarize
from kerbline.operators.ordered import Sequence, apply_ordered_steps
from kerbline.operators.parsing import (
    FRAMEWORK_MODULE,
    VALUE_COLUMNS,
    parse_lines,
    parse_record_times,
    with_completeness,
)


def _with_seconds(records: DataFrame, log: Sequence) -> DataFrame:
    """Add all three rounded timestamps.

    For ``ts_lookahead`` and ``ts_gap``, a log's first record is truncated, and its last is rounded only if
    truncating would collide with the previous record's second.
    """
    rows = with_columns(
        records,
        _cut=to_second_index("logged_at"),
        _near=to_nearest_second_index("logged_at"),
    )
    rows = log.neighbours(
        rows,
        _cut_before="lag(_cut)",
        _near_before="lag(_near)",
        _two_before="lag(_cut, 2)",
        _cut_after="lead(_cut)",
    )

    def second_index_expr(max_gap: int) -> str:
        def truncate_or_round(truncated: str, nearest: str, following: str) -> str:
            return f"if({following} >= {truncated} AND {following} <= {truncated} + {max_gap}, {truncated}, {nearest})"

        previous_second = f"if(_two_before IS NULL, _cut_before, {truncate_or_round('_cut_before', '_near_before', '_cut')})"
        return f"""CASE WHEN _cut_before IS NULL THEN _cut
                        WHEN _cut_after IS NOT NULL THEN {truncate_or_round("_cut", "_near", "_cut_after")}
                        WHEN {previous_second} = _cut THEN _near
                        ELSE _cut END"""

    second_exprs = {
        "ts_nearest": "_near",
        "ts_lookahead": second_index_expr(max_gap=0),
        "ts_gap": second_index_expr(max_gap=1),
    }
    return rows.select(
        *records.columns,
        *(
            second_index_to_timestamp(F.expr(expr)).alias(name)
            for name, expr in second_exprs.items()
        ),
    )


def _parse_with_seconds(
    lines: DataFrame, parse: Callable[[DataFrame], DataFrame], *partition_keys: str
) -> DataFrame:
    """Parse lines and add rounded timestamps, partitioning by log and ``partition_keys`` and ordering by line number."""
    return apply_ordered_steps(
        lines,
        ["file_name", *partition_keys],
        ["line_no"],
        _with_seconds,
        position=F.col("line_no"),
        prepare=parse,
    )


def round_seconds(lines: DataFrame) -> DataFrame:
    """Round each record's timestamp to a whole second under each of the three rules."""
    return _parse_with_seconds(
        lines,
        lambda df: parse_record_times(df).select("file_name", "line_no", "logged_at"),
    )


def deduplicate_per_second(lines: DataFrame) -> DataFrame:
    """Keep one record per log and ``ts_gap``, preferring the lowest non-zero speed.

    This avoids the false zeros and spikes that other modules report between the main module's lines.
    """
    records = _parse_with_seconds(lines, lambda df: with_completeness(parse_lines(df)))
    records = records.selectExpr(
        "file_name", "ts_gap AS ts", "line_no", "bus_id", *VALUE_COLUMNS, "is_complete"
    )
    zeros_last = F.expr(
        "CASE WHEN speed != 0 THEN 0 WHEN speed IS NULL THEN 1 ELSE 2 END"
    )
    return first_per_group(
        records, ["file_name", "ts"], [zeros_last, "speed", "line_no"]
    )


def fill_gaps_from_modules(lines: DataFrame) -> DataFrame:
    """Return one record per log and ``ts_lookahead``, filling the main module's gaps from the other modules.

    Each source contributes its first line per second. Both are selected in one aggregation to avoid a join.
    """
    is_main = f"module <=> '{FRAMEWORK_MODULE}'"
    records = _parse_with_seconds(
        lines, lambda df: with_columns(parse_lines(df), _main=is_main), "_main"
    )
    values = f"struct(line_no, {', '.join(VALUE_COLUMNS)})"
    first_by_source = summarize(
        records.withColumnRenamed("ts_lookahead", "ts"),
        ["file_name", "ts"],
        main=f"min(if(_main, {values}, NULL))",
        other=f"min(if(_main, NULL, {values}))",
    )
    filled = first_by_source.selectExpr(
        "file_name",
        "ts",
        "main.line_no AS framework_line_no",
        "other.line_no AS other_line_no",
        *(f"coalesce(main.{name}, other.{name}) AS {name}" for name in VALUE_COLUMNS),
    )
    return with_completeness(filled)
