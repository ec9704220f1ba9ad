"""SQL builders for finding regex matches in ``text`` with their offsets, which Spark has no built-in function for."""

from __future__ import annotations

from kerbline.functions.text import sql_string
from kerbline.llm.frames import let


def find_matches(regex: str, **length_functions: str) -> str:
    """Build SQL for the leftmost non-overlapping matches, as structs of ``value`` and the requested end offsets.

    ``length_functions`` maps each offset field to the SQL function that measures it, such as ``length``. Splitting on
    the regex gives the gaps between matches, and an end offset is the cumulative length of the gaps and matches.
    """
    offset_fields = "".join(f", {name}s[i] AS {name}" for name in length_functions)
    result_sql = (
        f"transform(found, (value, i) -> struct(value AS value{offset_fields}))"
    )
    for name, length_function in length_functions.items():
        lengths_sql = f"transform(found, (value, i) -> {length_function}(gaps[i]) + {length_function}(value))"
        result_sql = let(f"{name}s", prefix_scan(lengths_sql, "{} + {}"), result_sql)
    matches_sql = f"regexp_extract_all(coalesce(text, ''), {sql_string(regex)}, 0)"
    result_sql = let("gaps", f"split(text, {sql_string(regex)})", result_sql)
    return let("found", matches_sql, f"if(size(found) = 0, array(), {result_sql})")


def prefix_scan(values: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan of non-negative ``values``, one per element of the SQL array ``found``.

    ``combine_template`` formats the SQL that combines two values. The scan uses recursive doubling (Hillis-Steele) to
    avoid quadratic time on texts with many matches.
    """
    combine_sql = combine_template.format(
        "total", "coalesce(get(sums, i - shiftleft(1, step)), 0)"
    )
    return f"""aggregate(
        sequence(0, int(log2(size(found)))),
        {values},
        (sums, step) -> transform(sums, (total, i) -> {combine_sql}))"""
