"""Deduplicate repeated line sequences, such as menus and footers, keeping only the first occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import allow_skew_join, summarize
from kerbline.llm.frames import let, temp_column_name, with_lookup
from kerbline.runtime import materialize_as_parquet

_LINES = r"split(text, '\n')"


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove duplicate line windows from ``text``, and add ``n_lines`` and ``n_removed_lines``.

    Lines are split on line feeds and compared exactly. A window is ``window_size`` consecutive non-blank lines and
    also spans the blank lines between them. Windows overlap and are computed on the original text. The first
    occurrence is kept, ordered by ``doc_id`` (nulls last), text hash and position, so duplicates within a document
    are removed too.

    All rows are returned, with empty text if every line was removed. Null and empty texts have no lines and are
    unchanged, and text length is unlimited. Rows with the same id and text count as one document and get the same
    result. Existing columns named like the counts are overwritten. Empty input produces empty output.
    """
    return _remove_repeated_windows(docs, window_size, "n_lines", "n_removed_lines")


def drop_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but omit the counts and drop rows left blank by deduplication."""
    n_lines_col = temp_column_name()
    n_removed_col = temp_column_name()
    deduplicated = _remove_repeated_windows(
        docs, window_size, n_lines_col, n_removed_col
    )
    return deduplicated.where(
        rf"{n_removed_col} = 0 OR btrim(text, ' \t\r\n') <> ''"
    ).drop(n_lines_col, n_removed_col)


def _remove_repeated_windows(
    docs: DataFrame, window_size: int, n_lines_col: str, n_removed_col: str
) -> DataFrame:
    windows = _hash_line_windows(docs, window_size)
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, version, first_line)"
    repeated_digests = summarize(
        windows, ["digest"], earliest=f"min({sort_key})", times="count(*)"
    ).where("times > 1")
    duplicate_windows = windows.join(allow_skew_join(repeated_digests), "digest").where(
        f"{sort_key} > earliest"
    )
    removed_indices = (
        "array_distinct(flatten(collect_list(sequence(first_line, last_line))))"
    )
    removals = materialize_as_parquet(
        summarize(duplicate_windows, ["doc_id", "version"], covered=removed_indices)
    )

    def build_result_sql(removal_col: str) -> str:
        retained_lines = f"transform(array_except(sequence(0, size(lines) - 1), {removal_col}.covered), line -> lines[line])"
        return rf"""struct(
            if({removal_col} IS NULL, text, array_join({let("lines", _LINES, retained_lines)}, '\n')) AS text,
            bigint(if(text <> '', octet_length(text) - octet_length(replace(text, '\n')) + 1, 0)) AS {n_lines_col},
            bigint(coalesce(array_size({removal_col}.covered), 0)) AS {n_removed_col})"""

    return with_lookup(
        docs,
        removals,
        build_result_sql,
        doc_id=F.col("doc_id"),
        version=F.xxhash64("text"),
    )


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Materialize one row per window: its document key, first and last line, and a 128-bit ``digest`` of its lines."""
    non_blank_indices = r"filter(sequence(0, size(lines) - 1), line -> btrim(lines[line], ' \t\r') <> '')"
    window_lines = ", ".join(
        f"lines[filled[start + {offset}]]" for offset in range(window_size)
    )
    windows_sql = f"""transform(slice(filled, {window_size}, size(filled)), (last_line, start) -> struct(
        struct(xxhash64(0, {window_lines}) AS high, xxhash64(1, {window_lines}) AS low) AS digest,
        filled[start] AS first_line,
        last_line AS last_line))"""
    windows_sql = let("lines", _LINES, let("filled", non_blank_indices, windows_sql))
    return materialize_as_parquet(
        docs.selectExpr("doc_id", "xxhash64(text) AS version", f"inline({windows_sql})")
    )
