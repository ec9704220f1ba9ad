"""CSV sinks for human-readable reports and for curated records in the published layout."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns, summarize
from kerbline.functions.names import export_name, sanitize_file_name, add_name_suffix
from kerbline.layout import Field
from kerbline.runtime import broadcast_if_small, materialize
from kerbline.sinks.files import stage_text_files, publish_staged_files
from kerbline.storage import StagedFiles, Folder

OPERATOR_FILE_KEY = ["file_name", "operator_no"]


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder of CSV files with a header, preserving whitespace in values."""
    writer = df.write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    writer.csv(Folder(folder).location)


def new_reports_folder(output: str) -> str:
    """Return a unique folder for one run's reports. It sits next to ``output``, which reruns must leave unchanged."""
    return f"{Folder(output).location}-reports/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def format_header(fields: list[Field]) -> str:
    return ",".join(field.header for field in fields)


def stage_csv_files(
    records: DataFrame,
    fields: list[Field],
    file: str,
    order: str,
    drafts: StagedFiles,
    quoting: bool = True,
    **aggregates: str,
) -> DataFrame:
    """Stage one CSV file per value of the ``file`` column, sorted by ``order``, using :func:`stage_text_files`.

    ``aggregates`` are SQL aggregate expressions to report per file. If ``quoting`` is false, strings are written verbatim.
    """
    line = F.concat_ws(",", *(_format_cell(field, quoting) for field in fields))
    records = with_columns(
        records,
        **{
            name: f"{expr} OVER (PARTITION BY {file})"
            for name, expr in aggregates.items()
        },
    )
    lines = records.select(
        F.col(file).alias("file"),
        F.col(order).alias("position"),
        line.alias("line"),
        *aggregates,
    )
    return stage_text_files(lines, drafts, format_header(fields))


def write_operator_folders(
    records: DataFrame, fields: list[Field], part_col: str, order: str, folder: str
) -> None:
    """Write materialized records to one folder per ``file_name`` and ``operator_no``, named by its export name.

    Each folder has one ``part-<number>.csv`` file, sorted by ``order``, per integer value of ``part_col``. Each part,
    such as a trip, is bounded in size, so an operator can have any number of records.
    """
    keys = [*OPERATOR_FILE_KEY, part_col]
    parts = materialize(
        records.select(*keys)
        .distinct()
        .withColumn("file", F.monotonically_increasing_id())
    )
    paths = with_columns(
        with_export_paths(parts),
        path=f"format_string('%s/part-%014d.csv', path, {part_col})",
    )
    with StagedFiles(folder) as staging:
        staged_files = stage_csv_files(
            records.join(broadcast_if_small(parts), keys),
            fields,
            "file",
            order,
            staging,
        )
        publish_staged_files(staging, materialize(staged_files).join(paths, "file"))


def with_export_paths(files: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Add ``export_name``, ``claim`` (the file's rank among those sharing that name) and ``path``.

    Logs such as ``a`` and ``a.txt`` have the same export name, so later paths get a suffix such as ``~2``. Files in
    ``existing``, which were assigned these columns previously, keep their paths.
    """
    files = with_columns(files, export_name=export_name(*OPERATOR_FILE_KEY))
    rank_sql = (
        "dense_rank() OVER (PARTITION BY {} ORDER BY file_name DESC, operator_no)"
    )
    if existing is None:
        files = with_columns(files, claim=rank_sql.format("export_name"))
    else:
        files = files.join(
            existing.select(*OPERATOR_FILE_KEY, "claim"), OPERATOR_FILE_KEY, "left"
        )
        files = files.join(
            summarize(existing, ["export_name"], _taken="max(claim)"),
            "export_name",
            "left",
        )
        next_rank_sql = f"coalesce(_taken, 0) + {rank_sql.format('export_name, claim')}"
        files = with_columns(files, claim=f"coalesce(claim, {next_rank_sql})").drop(
            "_taken"
        )
    suffix = F.expr("if(claim > 1, '~' || claim, '')")
    return files.withColumn(
        "path", sanitize_file_name(add_name_suffix("export_name", suffix))
    )


def _format_cell(field: Field, quoting: bool) -> Column:
    column = field.column
    quoted_sql = rf"""if({column} RLIKE r'[",\r\n]', concat('"', replace({column}, '"', '""'), '"'), {column})"""
    cell_sql = {
        "boolean": f"if({column}, 'True', 'False')",
        "double": f"replace(string({column}), 'E', 'e')",
        "string": quoted_sql if quoting else column,
    }.get(field.type, f"string({column})")
    return F.expr(f"coalesce({cell_sql}, '')")
