"""Write files with names derived from the data, which Spark's built-in writers do not support.

Executors write directly to shared storage. Writes are atomic and deterministic, so task retries and reruns
are idempotent. When a file's name depends on other files, the task that holds its content writes a staged
file, and only the names are shuffled.
"""

from __future__ import annotations

import shutil
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline.functions.columns import with_columns, summarize
from kerbline.functions.names import escape_file_name, sanitize_file_name
from kerbline.runtime import map_files, materialize
from kerbline.sources.files import ObjectOpener, content_column
from kerbline.storage import StagedFiles, Folder


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``body``, or stream the file at its ``origin``, to its ``path`` within ``folder``.

    Returns the rows without the content column, and with ``size_bytes`` as measured at the destination.
    """
    target = Folder(folder)
    opener = ObjectOpener()
    content_col = content_column(files)

    def write_file(file: dict) -> list[dict]:
        with opener(file) as src, target.create(file["path"]) as dst:
            shutil.copyfileobj(src, dst)
        return [{**file, "size_bytes": target.size(file["path"])}]

    schema = with_columns(files.drop(content_col), size_bytes="bigint(NULL)").schema
    return materialize(
        map_files(
            (
                with_columns(files, body="binary(body)")
                if content_col == "body"
                else files
            ),
            write_file,
            schema,
        )
    )


def stage_text_files(lines: DataFrame, drafts: StagedFiles, header: str) -> DataFrame:
    """Stage one text file per ``file``, containing the header followed by its ``line`` values in ``position`` order.

    Returns one row per ``file`` with its staged file (``draft``), ``row_count``, ``first`` and ``last`` position,
    ``has_quotes`` flag, and any extra columns from its last line. The caller must materialize the result. Lines are
    streamed to storage, and are not shuffled if already partitioned by file.
    """
    extra_cols = lines.drop("file", "position", "line").columns
    template_df = with_columns(
        lines,
        draft="''",
        row_count="0L",
        first="position",
        last="position",
        has_quotes="false",
    )
    schema = template_df.drop("position", "line").schema
    arrow_schema = to_arrow_schema(schema)

    def split_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | str, pa.RecordBatch]]:
        for batch in batches:
            file_runs = pc.run_end_encode(batch["file"])
            for file, (start, end) in zip(
                file_runs.values.to_pylist(),
                pairwise([0, *file_runs.run_ends.to_pylist()]),
            ):
                yield file, batch[start:end]

    def write_file(
        file: int | str, slices: Iterator[tuple[int | str, pa.RecordBatch]]
    ) -> dict:
        staged_file, stream = drafts.new()
        metadata = {
            "file": file,
            "draft": staged_file,
            "row_count": 0,
            "has_quotes": False,
        }
        with stream:
            stream.write(f"{header}\n".encode())
            for _, batch in slices:
                text = pc.binary_join(
                    pa.ListArray.from_arrays([0, len(batch)], batch["line"]), b""
                )[0].as_py()
                stream.write(text)
                metadata.setdefault("first", batch["position"][0].as_py())
                metadata["last"] = batch["position"][-1].as_py()
                metadata["row_count"] += len(batch)
                metadata["has_quotes"] |= b'"' in text
                metadata |= {name: batch[name][-1].as_py() for name in extra_cols}
        return metadata

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        metadata_rows = [
            write_file(file, slices)
            for file, slices in groupby(split_by_file(batches), itemgetter(0))
        ]
        yield pa.RecordBatch.from_pylist(metadata_rows, arrow_schema)

    sorted_lines = lines.repartition("file").sortWithinPartitions("file", "position")
    return with_columns(sorted_lines, line=r"binary(concat(line, '\n'))").mapInArrow(
        write_partition, schema
    )


def publish_staged_files(drafts: StagedFiles, files: DataFrame) -> None:
    """Publish each row's staged file (``draft``) to its ``path`` in the output folder. Paths must be unique."""

    def publish_file(file: dict) -> list[dict]:
        drafts.publish(file["draft"], file["path"])
        return []

    map_files(files.select("draft", "path"), publish_file, "path string").count()


def with_member_paths(
    members: DataFrame, name_col: str = "member_name", written: DataFrame | None = None
) -> DataFrame:
    """Add each archive member's extraction ``path``: its sanitized name, or an escaped name if that path collides.

    On a collision, a folder takes precedence over a file, and ``a`` over ``./a``. Previously ``written`` members
    keep their paths.
    """
    members = members.withColumn("path", sanitize_file_name(name_col, nested=True))
    files = members.selectExpr(
        "path", f"if({name_col} = path, 2, 3) AS precedence", f"{name_col} AS holder"
    )
    candidates = files.union(
        _explode_parent_folders(files).selectExpr("parent", "1", "NULL")
    )
    if written is not None:
        parent_conflicts = _explode_parent_folders(files).join(
            written.selectExpr("path AS parent"), "parent", "left_semi"
        )
        reserved = (
            _explode_parent_folders(written)
            .select("parent")
            .union(parent_conflicts.select("path"))
            .selectExpr("*", "1", "NULL")
        )
        candidates = candidates.union(reserved).union(
            written.selectExpr("path", "0", name_col)
        )
    resolved = members.join(
        summarize(
            candidates, ["path"], _holder="min(struct(precedence, holder)).holder"
        ),
        "path",
    )
    path = F.when(F.col("_holder") == F.col(name_col), F.col("path")).otherwise(
        escape_file_name(name_col)
    )
    return resolved.withColumn("path", path).drop("_holder")


def _explode_parent_folders(files: DataFrame) -> DataFrame:
    """Return one row per ``path`` and ancestor folder (``parent``)."""
    parents_sql = "transform(sequence(1, size(split(path, '/')) - 1), depth -> substring_index(path, '/', depth))"
    return files.where("contains(path, '/')").selectExpr(
        "path", f"explode({parents_sql}) AS parent"
    )
