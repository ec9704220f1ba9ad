"""Read folders of raw files into the schemas of the input tables in :mod:`kerbline.sources.tables`."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns, summarize
from kerbline.functions.names import extract_bus_digits
from kerbline.functions.text import sql_string
from kerbline.runtime import (
    materialize_as_parquet,
    broadcast_if_small,
    map_files,
    materialize,
)
from kerbline.sources.decoding import (
    CHUNK_SCHEMA,
    decode_to_lines,
    decode_to_text,
    iter_range_chunks,
    split_chunks_into_lines,
)
from kerbline.sources.files import PARENT_FOLDER_SQL, FileListing
from kerbline.sources.listing import list_files
from kerbline.sources.splits import partition_by_splittability, split_lines
from kerbline.sources.tables import SCHEMAS
from kerbline.storage import Folder, literally

# Logs and exports larger than this are read in splits by multiple tasks. Must be an even number.
SPLIT_BYTES = 32 * 1024 * 1024
# Large exports are returned in parts of this many lines (about 3 MB each).
PART_LINES = 10_000

# Maps column names to yard sheet headers. Some sheets pad a header with a space.
SHEET_HEADERS = {
    "unscheduled_po": "Unscheduled PO",
    "scheduled_po": "Scheduled PO",
    "actual_po": "Actual PO",
    "scheduled_pi": "Scheduled PI",
    "actual_pi": "Actual PI",
    "bus": "Bus",
    "operator_no": "Operator",
    "route": "Route",
    "uts_depot": "UTS Depot",
    "po_depot": "PO Depot",
}
ROWS_PER_SHEET = 10**9
# Approximate row size in the full layout, used to balance reads of written files across tasks.
EXPORT_ROW_BYTES = 300

_MODIFIED_AT_SQL = "cast(modified AS timestamp_ntz)"
_EXPORT_FILE_EXPRS = [
    f"if(path = name, '.', {PARENT_FOLDER_SQL}) AS folder",
    "name AS file_name",
    f"{_MODIFIED_AT_SQL} AS written_at",
]
_CONTENT_TEXT_SQL = "make_valid_utf8(string(content))"
# Line breaks delimit CSV records and commas delimit cells, except inside quotes.
_CSV_RECORDS_SQL = rf"""regexp_extract_all(ltrim('\uFEFF', {_CONTENT_TEXT_SQL}), r'(?:"[^"]*+"|[^\r\n])++', 0)"""
_CSV_CELLS_SQL = r"""transform(
    regexp_extract_all(concat(',', {}), r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*+)'),
    cell -> if(cell RLIKE r'(?s)\A".*"\z', replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell))"""


def as_archives(files: FileListing) -> DataFrame:
    """Convert a listing to the ``log_archives`` schema, with ``size_bytes`` and ``origin`` instead of ``body``.

    Tasks stream an object's bytes from its ``origin`` on demand, so there is no size limit.
    """
    return files.with_origin().selectExpr(
        "name AS archive_name",
        f"{_MODIFIED_AT_SQL} AS modified_at",
        "size AS size_bytes",
        "origin",
    )


def as_export_files(files: FileListing) -> DataFrame:
    """Read files into the ``export_files`` schema. ``folder`` is the parent path relative to the root, or ``.``."""
    return files.with_content().selectExpr(
        *_EXPORT_FILE_EXPRS, f"{_CONTENT_TEXT_SQL} AS body"
    )


def as_export_parts(files: FileListing, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Like :func:`as_export_files`, but for files of any size, in jobs that need the rows rather than the exact text.

    A large file is returned as multiple rows, each holding CSV text with the file's header. ``rows_before`` counts the
    data rows in preceding parts and is present only if at least one file is large. Decoding is the same as for logs.
    """
    decoded_df = decode_to_text(files.where(f"size <= {split_bytes}").with_content())
    small_files_df = decoded_df.selectExpr(
        *_EXPORT_FILE_EXPRS, r"concat(text, '\n') AS body"
    )
    large_files = files.where(f"size > {split_bytes}")
    if large_files.listing.isEmpty():
        return small_files_df
    return with_columns(small_files_df, rows_before="0L").unionByName(
        _read_parts_with_headers(large_files, split_bytes)
    )


def _read_parts_with_headers(files: FileListing, split_bytes: int) -> DataFrame:
    """Split large CSV files into parts that each start with the file's header.

    Empty lines are not data rows, so row offsets come from per-part line counts. The per-file window runs on this
    metadata only, so a file's full text is never shuffled to a single task.
    """
    lines_df = with_columns(
        _read_large_file_lines(files, split_bytes),
        part=f"(line_no - 1) DIV {PART_LINES}",
    )
    lines_df = lines_df.repartition(files.task_count(), "path", "part")
    non_empty_lines_sql = r"filter(sort_array(collect_list(struct(line_no, line))).line, line -> line NOT IN ('', '\r'))"
    parts_df = summarize(
        lines_df, ["name", "path", "modified", "part"], lines=non_empty_lines_sql
    )
    parts_df = with_columns(
        parts_df,
        n_lines="size(lines)",
        first_line="get(lines, 0)",
        text=r"array_join(lines, '\n')",
    )
    parts_df = materialize_as_parquet(parts_df.drop("lines"))

    offsets_df = with_columns(
        parts_df,
        lines_before="sum(n_lines) OVER (PARTITION BY path ORDER BY part) - n_lines",
        has_rows="sum(n_lines) OVER (PARTITION BY path) > 1",
        header="min_by(first_line, if(n_lines > 0, part, NULL)) OVER (PARTITION BY path)",
    )
    # Drop parts without data rows, but keep one as a placeholder if the whole file has none.
    offsets_df = offsets_df.where(
        "if(has_rows, n_lines > 0 AND lines_before + n_lines > 1, part = 0)"
    )
    offsets_df = materialize_as_parquet(
        offsets_df.select("path", "part", "lines_before", "header")
    )
    return parts_df.join(broadcast_if_small(offsets_df), ["path", "part"]).selectExpr(
        *_EXPORT_FILE_EXPRS,
        r"concat_ws('\n', if(lines_before = 0 AND n_lines > 0, NULL, header), text, '') AS body",
        "greatest(lines_before - 1, 0) AS rows_before",
    )


def add_file_bodies(written: DataFrame, folder: str) -> DataFrame:
    """Add each CSV file's ``body``, read from ``folder``. ``written`` must have ``path`` and ``row_count`` columns."""
    files = FileListing(
        Folder(folder), with_columns(written, size=f"row_count * {EXPORT_ROW_BYTES}")
    )
    return with_columns(
        files.opened_by_tasks(),
        body=_CONTENT_TEXT_SQL,
        written_at="cast(NULL AS timestamp_ntz)",
    ).drop("size", "content")


def as_log_lines(
    files: FileListing, split_bytes: int = SPLIT_BYTES, known_by: str = "name"
) -> DataFrame:
    """Read UTF-8 or UTF-16 logs of any size as numbered lines. ``known_by`` is the column used as ``file_name``."""

    def add_log_metadata(df: DataFrame, *content_cols: str) -> DataFrame:
        bus = F.coalesce(extract_bus_digits("name"), F.lit(""))
        df = with_columns(df, file_name=known_by, bus=bus, arrived_at=_MODIFIED_AT_SQL)
        return df.select("file_name", "bus", "arrived_at", *content_cols)

    lines_df = decode_to_lines(
        add_log_metadata(
            files.where(f"size <= {split_bytes}").with_content(), "content"
        )
    )
    large_logs = files.where(f"size > {split_bytes}")
    if not large_logs.listing.isEmpty():
        lines_df = lines_df.union(
            add_log_metadata(
                _read_large_file_lines(large_logs, split_bytes), "line_no", "line"
            )
        )
    return lines_df.select("file_name", "line_no", "line", "bus", "arrived_at")


def _read_large_file_lines(files: FileListing, split_bytes: int) -> DataFrame:
    """Read one or more large files as rows of ``name``, ``path``, ``modified``, ``line_no`` and ``line``."""
    splittable, unsplittable = partition_by_splittability(files)
    line_dfs = [] if splittable.listing.isEmpty() else [split_lines(splittable)]
    if not unsplittable.listing.isEmpty():
        line_dfs.append(
            split_chunks_into_lines(_read_unsplittable_lines(unsplittable, split_bytes))
        )
    return reduce(DataFrame.unionByName, line_dfs)


def _read_unsplittable_lines(files: FileListing, split_bytes: int) -> DataFrame:
    """Decode files that Spark cannot split, such as UTF-16, into text chunks by byte range.

    A first pass counts the lines in each split to compute the line offsets of later splits.
    """
    root, n_tasks = files.root, files.task_count()

    def iter_chunks(split: dict) -> Iterator[dict]:
        with root.open(split["path"]) as stream:
            yield from iter_range_chunks(
                stream, split["start"], split["start"] + split_bytes
            )

    def count_lines(split: dict) -> list[dict]:
        return [
            split
            | {
                "lines": sum(
                    chunk["piece"].count("\n") + 1 for chunk in iter_chunks(split)
                )
            }
        ]

    def decode_split(split: dict) -> Iterator[dict]:
        for chunk in iter_chunks(split):
            yield split | chunk | {
                "first_line_no": split["lines"] + chunk["first_line_no"]
            }

    splits_df = with_columns(
        files.listing, start=f"explode(sequence(0L, size, {split_bytes}L))", lines="0L"
    )
    is_last_split = f"start + {split_bytes} > size"
    line_counts_df = map_files(
        splits_df.where(f"NOT {is_last_split}").repartition(n_tasks),
        count_lines,
        splits_df.schema,
    )
    line_offset_sql = "sum(lines) OVER (PARTITION BY path ORDER BY start) - lines"
    splits_df = materialize(
        with_columns(
            line_counts_df.union(splits_df.where(is_last_split)), lines=line_offset_sql
        )
    )
    return map_files(
        splits_df.repartition(n_tasks),
        decode_split,
        f"name string, path string, modified timestamp, {CHUNK_SCHEMA}",
    )


def read_share(spark: SparkSession, folder: str) -> DataFrame:
    """List the objects on the upload share as archive rows."""
    return as_archives(list_files(spark, folder))


def read_exports(
    spark: SparkSession, folder: str, fragments: Sequence[str] = ()
) -> DataFrame:
    """Read exported CSV files recursively, optionally only from folders whose paths contain all ``fragments``."""
    return as_export_files(
        list_files(spark, folder, recursive=True, fragments=fragments)
    )


def read_export_parts(
    spark: SparkSession,
    folder: str,
    fragments: Sequence[str] = (),
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the same files as :func:`read_exports`, splitting large ones with :func:`as_export_parts`."""
    return as_export_parts(
        list_files(spark, folder, recursive=True, fragments=fragments), split_bytes
    )


def read_logs(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read numbered log lines from a folder, or from all folders matching a glob pattern.

    Logs are keyed by file name, which also identifies the bus. Raises ``ValueError`` on duplicate names across folders.
    """
    files = list_files(spark, folder)
    _require_unique_key(files.listing, "name", "two logs have the same name")
    return as_log_lines(files, split_bytes)


def _require_unique_key(listing_df: DataFrame, key: str, error_message: str) -> None:
    paths_df = summarize(
        listing_df.dropna(subset=key), [key], one="min(path)", other="max(path)"
    )
    if duplicate := paths_df.where("one < other").first():
        raise ValueError(f"{error_message}: {duplicate.one} and {duplicate.other}")


def search_logs(
    spark: SparkSession, root: str, fragments: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`read_logs`, but for audits: logs are keyed by path, so names may repeat across folders.

    If ``fragments`` is given, search ``root`` recursively and read the folders whose paths contain all of them.
    """
    return as_log_lines(
        list_files(spark, root, bool(fragments), fragments), known_by="path"
    )


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the yard sheets in a folder. Filtering on ``service_date`` prunes other sheets without opening them.

    Raises ``ValueError`` if two sheets have the same date.
    """
    files = list_files(spark, folder)
    require_one_sheet_per_day(files.listing)
    return as_yard_rows(files).drop("path")


def require_one_sheet_per_day(listing_df: DataFrame) -> None:
    """Reject multiple sheets for one day, since row ids would collide and a copy would double-count shifts."""
    _require_unique_key(
        with_columns(listing_df, day=sheet_day()),
        "day",
        "two sheets are named for the same day",
    )


def sheet_day() -> Column:
    """Extract the sheet date (``yyyy-MM-dd``) from a listed CSV file's name, or null if the file is not a sheet."""
    return F.expr(
        r"if(endswith(name, '.csv'), try_cast(regexp_extract(name, r'\d{4}-\d\d-\d\d', 0) AS date), NULL)"
    )


def as_yard_rows(files: FileListing) -> DataFrame:
    """Parse the yard sheets in a listing into rows with their source ``path``. Expects one sheet per day.

    Cells are mapped to columns using each sheet's own header. ``row_id`` is derived from the date and row number,
    so it is stable when other sheets are added.
    """
    sheets_df = with_columns(files.with_content(), service_date=sheet_day()).selectExpr(
        "path",
        "service_date",
        f"{_MODIFIED_AT_SQL} AS published_at",
        f"{_CSV_RECORDS_SQL} AS records",
    )
    dated_sheets_df = sheets_df.dropna(subset="service_date")
    with_header_df = with_columns(
        dated_sheets_df,
        header=f"transform({_CSV_CELLS_SQL.format('get(records, 0)')}, name -> trim(name))",
    )
    records_df = with_header_df.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (place, record)"
    )
    return with_columns(
        records_df.where("place > 0"), cells=_CSV_CELLS_SQL.format("record")
    ).selectExpr(
        f"unix_date(service_date) * {ROWS_PER_SHEET}L + place AS row_id",
        "service_date",
        "published_at",
        *(
            f"nullif(get(cells, int(array_position(header, {sql_string(header)})) - 1), '') AS {column}"
            for column, header in SHEET_HEADERS.items()
        ),
        "path",
    )


def read_fleet_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read each depot's fleet list from CSV files with a header and the bus in the first column.

    The depot is the first two-letter uppercase word in the file name, falling back to the name without its extension.
    """
    fleet_df = spark.read.schema("bus string").csv(
        literally(Folder(folder).location), header=True, pathGlobFilter="*.csv"
    )
    depot_code_sql = (
        r"nullif(regexp_extract(name, r'(?<![A-Za-z])[A-Z]{2}(?![A-Za-z])', 0), '')"
    )
    with_file_name_df = fleet_df.selectExpr(
        "bus", "url_decode(replace(_metadata.file_name, '+', '%2B')) AS name"
    )
    return with_file_name_df.selectExpr(
        "bus",
        rf"coalesce({depot_code_sql}, regexp_replace(name, r'\.csv\z', '')) AS list_depot",
    )


def read_depots(spark: SparkSession, path: str) -> DataFrame:
    """Read the depots from a CSV file with a header and the columns code, depot and division."""
    return spark.read.schema(SCHEMAS["depots"]).csv(
        literally(Folder(path).location), header=True
    )
