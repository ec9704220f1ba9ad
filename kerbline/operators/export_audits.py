"""Export checks not covered by the loader: consistency of derived values and reconciliation with yard sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import MINUTE, to_period_index, start_of_hour
from kerbline.functions.columns import (
    with_columns,
    allow_skew_join,
    summarize,
    with_group_aggregates,
)
from kerbline.functions.text import sql_string, parse_whole_number
from kerbline.layout import division_flags
from kerbline.operators.curation import UNKNOWN_DEPOT_TEXT
from kerbline.operators.exports import FILE_KEY, apply_file_steps
from kerbline.operators.kinematics import (
    FLAG_COLUMNS,
    GPS_COLUMNS,
    WHEEL_COLUMNS,
    HarshLimits,
    with_expected_values,
)
from kerbline.operators.ordered import Sequence
from kerbline.operators.shifts import build_shift_windows
from kerbline.runtime import materialize_as_parquet

# Values match within the larger tolerance, since legacy runs rounded them and used slightly different constants.
ABSOLUTE_TOLERANCE = 0.01
RELATIVE_TOLERANCE = 0.005

# Each minute has two slots: its first second, where shifts start and end, and the remainder. Slots form a block
# hierarchy, with each block spanning _FAN_OUT blocks of the level below. No shift fills a block above the top level.
_FAN_OUT, _LEVELS = 16, 3

_FINDING_TYPE = (
    "struct<column_name: string, finding: string, stored: string, expected: string>"
)


def find_value_mismatches(
    df: DataFrame,
    depots: DataFrame,
    has_long_files: bool = False,
    limits: HarshLimits = HarshLimits(),
) -> DataFrame:
    """Return one row for each derived value that differs from the value recomputed from its stored inputs.

    ``df`` holds typed rows, with ``has_gps`` indicating whether their file has GPS columns. Each file is one trip, and
    the first row of each second is a reading. Its ``finding`` is ``missing`` or ``differs``; other rows are reported
    with a ``repeated`` ``ts``. Values are validated against their direct inputs, so an error is reported only for the
    incorrect value and those derived directly from it.
    """

    def flag_first_row_per_second(df: DataFrame, sequence: Sequence) -> DataFrame:
        return with_columns(
            sequence.neighbours(df, _before="lag(ts)"), _is_reading="NOT ts <=> _before"
        ).drop("_before")

    def add_expected_values(df: DataFrame, sequence: Sequence) -> DataFrame:
        return with_expected_values(df, sequence, limits)

    df = apply_file_steps(
        df,
        FILE_KEY,
        has_long_files,
        ([], flag_first_row_per_second),
        (["_is_reading"], add_expected_values),
    )
    depot_lookup = depots.selectExpr(
        "code AS uts_depot", "depot AS expected_depot", "division AS expected_division"
    )
    depot_exprs = {
        name: f"nullif({name}, '{UNKNOWN_DEPOT_TEXT}')"
        for name in ("depot", "division")
    }
    df = with_columns(
        with_columns(df.join(depot_lookup, "uts_depot", "left"), **depot_exprs),
        **{
            f"expected_{flag}": f"division <=> {sql_string(name)}"
            for flag, name in division_flags().items()
        },
        expected_datetime_hour=start_of_hour("ts"),
        expected_hour_of_day="hour(ts)",
    )

    def is_numeric_mismatch(name: str) -> str:
        tolerance = f"greatest({ABSOLUTE_TOLERANCE}D, {RELATIVE_TOLERANCE}D * abs(expected_{name}))"
        return f"expected_{name} IS NOT NULL AND (abs({name} - expected_{name}) <= {tolerance}) IS NOT TRUE"

    mismatch_conditions = {name: is_numeric_mismatch(name) for name in WHEEL_COLUMNS}
    mismatch_conditions |= {
        name: f"has_gps AND {is_numeric_mismatch(name)}" for name in GPS_COLUMNS
    }
    mismatch_conditions |= {
        name: f"expected_{name} IS NOT NULL AND NOT {name} <=> expected_{name}"
        for name in FLAG_COLUMNS
    }
    exact_match_columns = (
        *depot_exprs,
        *division_flags(),
        "datetime_hour",
        "hour_of_day",
    )
    mismatch_conditions |= {
        name: f"NOT {name} <=> expected_{name}" for name in exact_match_columns
    }
    finding_template = (
        "cast(('{0}', nvl2({0}, 'differs', 'missing'), {0}, expected_{0}) AS {1})"
    )
    mismatch_exprs = ", ".join(
        f"if({condition}, {finding_template.format(name, _FINDING_TYPE)}, NULL)"
        for name, condition in mismatch_conditions.items()
    )
    duplicate_expr = f"cast(('ts', 'repeated', ts, NULL) AS {_FINDING_TYPE})"
    findings_expr = f"if(_is_reading, array_compact(array({mismatch_exprs})), array({duplicate_expr}))"
    return df.selectExpr(*FILE_KEY, "row_no", f"inline({findings_expr})")


def with_attribution(df: DataFrame, yard_rows: DataFrame) -> DataFrame:
    """Validate each stored row against the shifts of its bus that contain its ``ts``.

    Adds ``shift_count``, ``other_row_id`` (the lowest row ID among other operators' shifts) and the first applicable
    ``verdict``: ``no_sheet`` for that day, ``no_shift``, ``other_operator`` (only other operators match), ``shared``
    (another operator also matches), ``details_differ`` (route or depot mismatch), or ``confirmed``.

    A placeholder bus number can have thousands of concurrent shifts, so rows are not joined to shifts directly. Shifts
    are split into aligned time blocks and pre-aggregated, and each row looks up its enclosing block at each level.
    """
    slot = 2 * to_period_index("ts", MINUTE) + F.expr("int(second(ts) > 0)")
    df = with_columns(
        df, slot=slot, details="struct(route, uts_depot)", service_date="date(ts)"
    )
    attribution_keys = ["bus_id", "slot", "operator_id", "details", "service_date"]
    attributions = materialize_as_parquet(df.select(*attribution_keys).distinct())

    block_keys = ["bus_id", "level", "block"]
    operator_keys = ["bus_id", "level", "block", "operator_id"]
    shifts = build_shift_windows(yard_rows).join(
        allow_skew_join(attributions.select("bus_id").distinct()), "bus_id", "left_semi"
    )
    detail_counts = materialize_as_parquet(
        summarize(
            _split_shifts_into_blocks(shifts),
            [*operator_keys, "details"],
            n_exact="count(*)",
            row_id="min(row_id)",
        )
    )
    block_counts = summarize(
        with_group_aggregates(
            detail_counts, block_keys, first="min(struct(row_id, operator_id))"
        ),
        [*block_keys, "first"],
        n_shifts="sum(n_exact)",
        first_other="min(if(operator_id <=> first.operator_id, NULL, row_id))",
    )

    block_exprs = ", ".join(f"slot DIV {_FAN_OUT**level}" for level in range(_LEVELS))
    block_matches = (
        attributions.selectExpr(
            "*", f"posexplode(array({block_exprs})) AS (level, block)"
        )
        .join(allow_skew_join(block_counts), block_keys, "left")
        .join(
            summarize(detail_counts, operator_keys, n_own="sum(n_exact)"),
            operator_keys,
            "left",
        )
        .join(detail_counts.drop("row_id"), [*operator_keys, "details"], "left")
    )
    match_counts = summarize(
        block_matches,
        attribution_keys,
        shift_count="coalesce(sum(n_shifts), 0)",
        other_row_id="min(if(first.operator_id = operator_id, first_other, first.row_id))",
        n_own="sum(n_own)",
        n_exact="sum(n_exact)",
    )
    sheet_dates = allow_skew_join(
        yard_rows.selectExpr("service_date", "true AS has_sheet").distinct()
    )
    verdict_expr = """CASE WHEN shift_count = 0 THEN if(has_sheet, 'no_shift', 'no_sheet')
                      WHEN n_own IS NULL THEN 'other_operator'
                      WHEN n_own < shift_count THEN 'shared'
                      WHEN n_exact IS NULL THEN 'details_differ'
                      ELSE 'confirmed' END"""
    verdicts = with_columns(
        match_counts.join(sheet_dates, "service_date", "left"), verdict=verdict_expr
    )
    verdicts = verdicts.select(
        *attribution_keys, "shift_count", "other_row_id", "verdict"
    )
    return df.join(allow_skew_join(verdicts), attribution_keys).drop(
        "slot", "details", "service_date"
    )


def _split_shifts_into_blocks(shifts: DataFrame) -> DataFrame:
    """Explode each shift into the fewest (``level``, ``block``) rows that exactly cover slots ``low`` to ``high``."""

    def is_within_shift(block_expr: str, block_size: int) -> str:
        return f"({block_expr} * {block_size} >= low AND ({block_expr} + 1) * {block_size} - 1 <= high)"

    def build_blocks_expr(level: int) -> str:
        block_size = _FAN_OUT**level
        first_block = f"low DIV {block_size}"
        last_block = f"high DIV {block_size}"
        candidate_blocks = f"array_union(sequence({first_block}, {first_block} + {_FAN_OUT}), sequence({last_block} - {_FAN_OUT}, {last_block}))"
        is_maximal = f"{is_within_shift('block', block_size)} AND NOT {is_within_shift(f'(block DIV {_FAN_OUT})', block_size * _FAN_OUT)}"
        return f"transform(filter({candidate_blocks}, block -> {is_maximal}), block -> ({level} AS level, block AS block))"

    shifts = with_columns(
        shifts,
        operator_id=parse_whole_number("operator_no"),
        details="struct(route, uts_depot)",
        low=2 * to_period_index("pull_out", MINUTE),
        high=2 * to_period_index("pull_in", MINUTE),
    )
    return shifts.selectExpr(
        "*", f"inline(concat({', '.join(map(build_blocks_expr, range(_LEVELS)))}))"
    )
