"""Parse, validate and compare exported CSV files, given as rows of ``folder``, ``file_name`` and ``body``.

Each file has its own header, and columns are resolved by name. Spark's CSV reader applies one
schema by position to all files, so the text is split here instead. These files do not use quoting.

A long file may arrive in multiple parts, one row per part. Each part's body starts with the file's header, and
``rows_before`` holds the number of data rows in the preceding parts. Results apply to the whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kerbline.functions.columns import (
    with_columns,
    first_per_group,
    semi_join,
    allow_skew_join,
    summarize,
)
from kerbline.functions.text import (
    DATE_PATTERN,
    TIME_PATTERN,
    is_decimal,
    sql_array,
    sql_map,
)
from kerbline.layout import (
    BACKUP_FIELD,
    GPS_FIELDS,
    Field,
    curated_fields,
    get_fields_by_name,
    legacy_fields,
)
from kerbline.operators.kinematics import GPS_COLUMNS, HarshLimits, confirm_by_gps
from kerbline.operators.ordered import (
    Sequence,
    Step,
    get_block_rows,
    apply_ordered_steps,
    get_max_group_rows,
)
from kerbline.runtime import materialize, get_shuffle_partitions

FILE_KEY = ["folder", "file_name"]
# A header expression for :func:`parse_typed_rows`: whether the file has the full layout.
HAS_GPS = f"array_contains(header, '{GPS_FIELDS[0].header}')"

# Lines end in LF or CRLF, and empty lines are ignored. The header is extracted without splitting the whole body.
_LINES = r"array_remove(split(replace(body, '\r\n', '\n'), '\n'), '')"
_FIRST_LINE = (
    r"get(regexp_extract_all(body, r'\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))++)'), 0)"
)
_HEADER = f"coalesce(split({_FIRST_LINE}, ','), array())"
_ROW_COUNT = f"greatest(size({_LINES}) - 1L, 0)"

# Cells matching these patterns are always valid for their type. Others, such as a leap day or a huge exponent,
# may still be valid.
_COMMON_DAY_PATTERN = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_COMMON_CELL_PATTERNS = {
    "double": r"(?:-?\d{1,30}+(?:\.\d++)?+(?:e-\d++)?+)?+",
    "bigint": r"\d{1,18}+",
    "int": r"\d{1,9}+",
    "boolean": "(?:False|True)",
    "timestamp_ntz": rf"[1-9]\d{{3}}-{_COMMON_DAY_PATTERN} {TIME_PATTERN}",
    "string": "[^,]*+",
}


def is_multipart(files: DataFrame) -> bool:
    """Return whether a file may span multiple rows."""
    return "rows_before" in files.columns


def select_first_parts(files: DataFrame) -> DataFrame:
    """Return the first part of each file, which is enough to identify it and read its header."""
    return files.where("rows_before = 0") if is_multipart(files) else files


def _row_offset_sql(files: DataFrame) -> str:
    return "rows_before" if is_multipart(files) else "0L"


def _split_into_sections(files: DataFrame, has_long_files: bool) -> DataFrame:
    """Split files into sections of ``lines``, each with its starting line ``offset`` and the file's ``header``.

    A regular file is a single section. Oversized files, if any, are found in a separate scan, split into
    multiple sections and repartitioned so that they can be parsed in parallel.
    """
    row_offset_expr = f"{_row_offset_sql(files)} AS rows_before"
    columns = [
        *FILE_KEY,
        "written_at",
        row_offset_expr,
        f"{_HEADER} AS header",
        f"{_LINES} AS lines",
    ]
    if not has_long_files:
        return files.selectExpr(*columns, "0 AS offset")
    block_rows = get_block_rows(files.sparkSession)
    is_long = f"{_ROW_COUNT} > {get_max_group_rows(files.sparkSession)}"
    slices = f"""transform(sequence(0, size(lines) - 1, {block_rows}),
                           offset -> named_struct('offset', offset, 'section', slice(lines, offset + 1, {block_rows})))"""
    sections = (
        files.where(is_long)
        .selectExpr(*columns)
        .selectExpr("* EXCEPT (lines)", f"inline({slices})")
    )
    regular_files = files.where(f"NOT {is_long}").selectExpr(*columns, "0 AS offset")
    num_partitions = get_shuffle_partitions(files.sparkSession)
    return regular_files.unionByName(
        sections.withColumnRenamed("section", "lines").repartition(
            num_partitions, *FILE_KEY, "offset"
        )
    )


def _extract_fields(
    files: DataFrame,
    fields: list[Field],
    has_long_files: bool = False,
    **header_exprs: str,
) -> DataFrame:
    """Return the data rows with one column per field. Empty and missing cells become null."""
    headers = sql_array(field.header for field in fields)
    index_exprs = {
        f"at_{field.column}": f"get(places, {index})"
        for index, field in enumerate(fields)
    }
    sections = _split_into_sections(files, has_long_files)
    sections = with_columns(
        sections,
        places=f"transform({headers}, name -> int(array_position(header, name)) - 1)",
    )
    sections = with_columns(sections, **header_exprs)
    file_columns = [*FILE_KEY, "written_at", *header_exprs]
    lines = with_columns(sections, **index_exprs).selectExpr(
        *file_columns,
        *index_exprs,
        "rows_before",
        "offset",
        "posexplode_outer(lines) AS (place, line)",
    )
    lines = with_columns(
        lines.where("offset + place > 0"), row_no="rows_before + offset + place"
    )

    def value_sql(field: Field) -> str:
        cell = f"get(cells, at_{field.column})"
        return (
            f"nullif({cell}, '')"
            if field.type == "string"
            else f"try_cast({cell} AS {field.type})"
        )

    # Use a generator so that each line is split only once, regardless of downstream filters on its cells.
    rows = lines.selectExpr("*", "explode(array(split(line, ','))) AS cells")
    value_exprs = (f"{value_sql(field)} AS {field.column}" for field in fields)
    return rows.selectExpr(*file_columns, "row_no", *value_exprs)


def parse_text_rows(files: DataFrame, fields: list[Field]) -> DataFrame:
    """Parse the data rows of files with any layout, keeping values as raw strings."""
    return _extract_fields(
        files, [field._replace(type="string") for field in fields]
    ).drop("written_at")


def parse_typed_rows(
    valid_files: DataFrame, has_long_files: bool = False, **header_exprs: str
) -> DataFrame:
    """Parse files accepted by :func:`check_files` into the curated columns, cast to their declared types.

    ``header_exprs`` defines additional columns as SQL expressions over ``header``, a file's array of column names.
    """
    return _extract_fields(
        valid_files, curated_fields(), has_long_files, **header_exprs
    )


def _type_check_sql(cell: str, dtype: str) -> str:
    if dtype == "string":
        return "true"
    if dtype == "boolean":
        return f"{cell} IN ('True', 'False')"
    if dtype == "double":
        return f"{cell} = '' OR {is_decimal(cell)}"
    pattern = f"{DATE_PATTERN} {TIME_PATTERN}" if dtype == "timestamp_ntz" else r"\d++"
    return rf"{cell} RLIKE r'\A{pattern}\z' AND try_cast({cell} AS {dtype}) IS NOT NULL"


def _row_error_sql(type_map: str) -> str:
    """Build SQL for the first error in a row's ``cells`` (null if valid), given a map of header names to types."""
    cases = " ".join(
        f"WHEN '{dtype}' THEN {_type_check_sql('cells[place]', dtype)}"
        for dtype in _COMMON_CELL_PATTERNS
    )
    invalid_columns = (
        f"filter(header, (name, place) -> NOT CASE {type_map}[name] {cases} END)"
    )
    first_error = f"get(transform({invalid_columns}, name -> concat(name, ' is no ', {type_map}[name])), 0)"
    return f"if(size(cells) = size(header), {first_error}, 'wrong number of cells')"


def check_files(files: DataFrame) -> DataFrame:
    """Validate each file, returning its ``row_count`` and rejection ``reason`` (null if valid).

    A file is valid if it has the full or legacy layout, in any column order, and every cell matches its type.
    """
    validated = with_columns(
        _with_validation(files), row_count="greatest(size(lines) - 1L, 0)"
    )
    version_key = [*FILE_KEY, "written_at"]
    if not is_multipart(files):
        return validated.select(*version_key, "row_count", "reason")
    first_reason = "min_by(reason, rows_before) FILTER (WHERE reason IS NOT NULL)"
    return summarize(
        validated, version_key, row_count="sum(row_count)", reason=first_reason
    )


def filter_valid_files(files: DataFrame) -> DataFrame:
    """Return the files that pass :func:`check_files`."""
    if is_multipart(files):
        return semi_join(files, check_files(files).where("reason IS NULL"), FILE_KEY)
    return _with_validation(files).where("reason IS NULL").select(*files.columns)


def _with_validation(files: DataFrame) -> DataFrame:
    """Add ``lines`` and ``reason`` to each file's row. Generators prevent Spark from evaluating them twice.

    A regex built from the file's header accepts nearly all rows. Only the rest are validated cell by cell.
    """
    layouts = (
        sql_array(sorted(field.header for field in fields))
        for fields in (curated_fields(), legacy_fields())
    )
    type_map = sql_map({field.header: field.type for field in curated_fields()})
    patterns = (
        f"transform(header, name -> {sql_map(_COMMON_CELL_PATTERNS)}[{type_map}[name]])"
    )
    files = files.selectExpr(
        "*", f"inline(array(struct({_HEADER} AS header, {_LINES} AS lines)))"
    )
    files = with_columns(
        files,
        ordinary=rf"explode(array(concat(r'\A', array_join({patterns}, ','), r'\z')))",
    )
    error_message = f"concat('row ', {_row_offset_sql(files)} + row_no, ': ', {_row_error_sql(type_map)})"
    row_error = f"transform(array(split(line, ',')), cells -> {error_message})[0]"
    errors = f"transform(lines, (line, row_no) -> if(row_no = 0 OR regexp_instr(line, ordinary) = 1, NULL, {row_error}))"
    reason = f"if(sort_array(header) IN ({', '.join(layouts)}), get(array_compact({errors}), 0), 'unknown layout')"
    return with_columns(files, reason=f"explode(array({reason}))")


def has_layout(fields: list[Field]) -> Column:
    """Check whether a file's header has exactly these fields, in any order. Data rows are not inspected."""
    return F.expr(
        f"sort_array({_HEADER}) = {sql_array(sorted(field.header for field in fields))}"
    )


def apply_file_steps(
    rows: DataFrame,
    file_keys: list[str],
    has_long_files: bool,
    *stages: tuple[list[str], Step],
) -> DataFrame:
    """Apply steps to typed rows in timestamp order, partitioned by ``file_keys`` plus each step's own keys.

    Regular files need one shuffle for all steps. Oversized files are distributed across multiple tasks.
    """
    order = ["ts", "row_no"]
    rows = rows if has_long_files else rows.repartition(*file_keys)
    for keys, step in stages:
        if has_long_files:
            rows = apply_ordered_steps(materialize(rows), file_keys + keys, order, step)
        else:
            rows = step(rows, Sequence(file_keys + keys, order))
    return rows


def with_gps_columns(
    rows: DataFrame,
    file_key: str,
    limits: HarshLimits = HarshLimits(),
    has_long_files: bool = False,
) -> DataFrame:
    """Backfill the GPS columns of typed legacy rows and recompute their harsh-driving flags.

    Each file, identified by the ``file_key`` column, is one trip. The first row with a position in each second counts
    as a reading. Other rows get null GPS values and are never flagged as harsh.
    """

    def mark_readings(rows: DataFrame, sequence: Sequence) -> DataFrame:
        rows = with_columns(
            sequence.neighbours(rows, _before="lag(ts)"),
            _is_reading="_has_position AND NOT ts <=> _before",
        )
        # Null out the timestamps of the other rows so that no rates of change are computed for them.
        return with_columns(rows, _written_ts="ts", ts="if(_is_reading, ts, NULL)")

    def compute_gps_metrics(rows: DataFrame, trip: Sequence) -> DataFrame:
        return confirm_by_gps(rows, trip, limits)

    rows = with_columns(rows, _has_position="lat IS NOT NULL AND lon IS NOT NULL")
    rows = apply_file_steps(
        rows,
        [file_key],
        has_long_files,
        (["_has_position"], mark_readings),
        (["_is_reading"], compute_gps_metrics),
    )
    finite_exprs = {
        name: f"if(_is_reading AND abs({name}) < double('inf'), {name}, NULL)"
        for name in GPS_COLUMNS
    }
    return with_columns(rows, ts="_written_ts", **finite_exprs).drop(
        "_has_position", "_before", "_is_reading", "_written_ts"
    )


def filter_by_folder(files: DataFrame, *substrings: str) -> DataFrame:
    """Return the files whose folder name contains all the given substrings."""
    for substring in substrings:
        files = files.where(F.col("folder").contains(substring))
    return files


def get_file_shapes(files: DataFrame) -> DataFrame:
    """Return the number of data rows and header columns in each file."""
    shapes = files.selectExpr(
        *FILE_KEY, f"{_ROW_COUNT} AS row_count", f"size({_HEADER}) AS column_count"
    )
    if not is_multipart(files):
        return shapes
    return summarize(
        shapes, FILE_KEY, row_count="sum(row_count)", column_count="max(column_count)"
    )


def observe_row_count(files: DataFrame, observation: Observation) -> DataFrame:
    """Attach ``observation`` so that an action on the result records the total data rows as ``row_count``."""
    return files.observe(
        observation, F.expr(f"coalesce(sum({_ROW_COUNT}), 0) AS row_count")
    )


def reconcile_counts(files: DataFrame) -> DataFrame:
    """Roll up file, row and column counts per file, per folder and overall. Empty input still yields a total row."""
    zero_counts = files.sparkSession.sql("SELECT 0L AS file_count, 0L AS row_count")
    counts = (
        with_columns(get_file_shapes(files), file_count="1L")
        .unionByName(zero_counts, allowMissingColumns=True)
        .rollup(*FILE_KEY)
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'file' WHEN 1 THEN 'folder' ELSE 'total' END AS grain"
            ),
            F.expr("sum(file_count) AS file_count"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("min(column_count) AS min_columns"),
            F.expr("max(column_count) AS max_columns"),
        )
    )
    return counts.where("file_count > 0 OR grain = 'total'").selectExpr(
        "grain", "* EXCEPT (grain)"
    )


def compare_shapes(
    baseline: DataFrame, candidate: DataFrame, added_columns: int
) -> DataFrame:
    """Check per file name that the candidate has the baseline's row count and exactly ``added_columns`` more columns."""

    def get_prefixed_shapes(files: DataFrame, side: str) -> DataFrame:
        return get_file_shapes(files).selectExpr(
            "file_name", f"row_count AS {side}_rows", f"column_count AS {side}_columns"
        )

    joined = get_prefixed_shapes(baseline, "baseline").join(
        get_prefixed_shapes(candidate, "candidate"), "file_name", "full"
    )
    return joined.selectExpr(
        "file_name",
        "baseline_rows",
        "candidate_rows",
        "baseline_columns",
        "candidate_columns",
        f"""CASE WHEN candidate_rows IS NULL THEN 'only_baseline'
                 WHEN baseline_rows IS NULL THEN 'only_candidate'
                 WHEN candidate_rows = baseline_rows
                  AND candidate_columns - baseline_columns = {added_columns} THEN 'same'
                 ELSE 'shape_differs' END AS verdict""",
    )


def summarize_comparison(comparison: DataFrame) -> DataFrame:
    """Return one row summarizing whether two runs have matching file counts, file names and shapes."""
    return comparison.selectExpr(
        "count(baseline_rows) AS baseline_files",
        "count(candidate_rows) AS candidate_files",
        "count(baseline_rows) = count(candidate_rows) AS file_counts_equal",
        "count_if(startswith(verdict, 'only_')) = 0 AS name_lists_equal",
        "count_if(verdict = 'shape_differs') AS differing_shapes",
    )


def diff_rows(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    """Return the rows that the candidate added, removed or changed, matched by timestamp, for files in both runs."""
    compared_columns = ["lat", "lon", "heading", "speed", "acceleration"]

    def get_deduplicated_rows(files: DataFrame, side: str) -> DataFrame:
        rows = parse_text_rows(
            files, get_fields_by_name("ts", *compared_columns)
        ).where("ts IS NOT NULL")
        rows = first_per_group(rows, ["file_name", "ts"], ["row_no"])
        return rows.selectExpr(
            "file_name", "ts", f"struct({', '.join(compared_columns)}) AS {side}"
        )

    joined = get_deduplicated_rows(baseline, "old").join(
        get_deduplicated_rows(candidate, "new"), ["file_name", "ts"], "full"
    )
    common_files = allow_skew_join(
        baseline.select("file_name").intersect(candidate.select("file_name"))
    )
    differences = joined.where("old IS DISTINCT FROM new").join(
        common_files, "file_name"
    )
    return differences.selectExpr(
        "file_name",
        "ts AS date_time",
        "CASE WHEN new IS NULL THEN 'removed' WHEN old IS NULL THEN 'added' ELSE 'changed' END AS difference",
        "old.speed AS baseline_speed",
        "new.speed AS candidate_speed",
    )


def drop_column(files: DataFrame, header: str = BACKUP_FIELD.header) -> DataFrame:
    """Drop the first column named ``header`` from each file. Other cells, and files without it, are unchanged."""
    if is_multipart(files):
        raise ValueError("only whole files can be rewritten with their text kept")
    files = with_columns(files, _lines=_LINES)
    files = with_columns(
        files, _place=F.array_position(F.expr("split(get(_lines, 0), ',')"), header) - 1
    )
    rewritten_line = r"concat(array_join(filter(split(line, ','), (cell, place) -> place != _place), ','), '\n')"
    return files.selectExpr(
        *FILE_KEY,
        "(_place >= 0) IS TRUE AS rewritten",
        f"if(_place >= 0, array_join(transform(_lines, line -> {rewritten_line}), ''), body) AS body",
    )
