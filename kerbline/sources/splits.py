"""Assign line numbers to large UTF-8 files in the JVM, with one task per split.

Spark's text source returns a split's lines in order, but without line numbers. The lines are therefore materialized
with their position in the task, and a per-split offset converts that position to the line number in the file.
"""

from __future__ import annotations

from codecs import BOM_UTF16_BE, BOM_UTF16_LE

from pyspark.sql import DataFrame

from kerbline.functions.columns import with_columns, summarize
from kerbline.runtime import (
    materialize_as_parquet,
    broadcast_if_small,
    map_files,
    materialize,
)
from kerbline.sources.files import SPARK_READABLE_FILTER, FileListing, max_scanned_files
from kerbline.storage import literally

# Extensions that make the text source decompress a file, regardless of its content.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)\z"


def partition_by_splittability(files: FileListing) -> tuple[FileListing, FileListing]:
    """Return the files that :func:`split_lines` can read and those it cannot. Reads only the first two bytes of each.

    If the file count exceeds the driver's listing limit, all files are treated as unsplittable.
    """
    root = files.root

    def check_bom(file: dict) -> list[dict]:
        with root.open(file["path"], buffer_bytes=2) as stream:
            return [
                file
                | {
                    "is_plain": file["is_plain"]
                    and stream.read(2) not in (BOM_UTF16_LE, BOM_UTF16_BE)
                }
            ]

    within_scan_limit = files.listing.count() <= max_scanned_files(
        files.listing.sparkSession
    )
    candidates_df = with_columns(
        files.listing,
        is_plain=f"{within_scan_limit} AND {SPARK_READABLE_FILTER} AND path NOT RLIKE r'{_COMPRESSED_FILE_PATTERN}'",
    )
    n_cores = candidates_df.sparkSession.sparkContext.defaultParallelism
    classified_df = materialize(
        map_files(
            candidates_df.repartition(n_cores, "path"), check_bom, candidates_df.schema
        )
    )
    splittable, unsplittable = (
        FileListing(root, classified_df.where(condition).drop("is_plain"))
        for condition in ("is_plain", "NOT is_plain")
    )
    return splittable, unsplittable


def split_lines(files: FileListing) -> DataFrame:
    """Read files as rows of ``name``, ``path``, ``modified``, ``line_no`` and ``line``, preserving carriage returns.

    The files are scanned only once. Split size depends on the number of executors, so a second scan could produce
    different split boundaries.
    """
    locations = [
        f"{files.root.location}/{path}"
        for path in files.listing.selectExpr("collect_set(path)").first()[0]
    ]
    text_df = files.listing.sparkSession.read.text(
        list(map(literally, locations)), lineSep="\n"
    )
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS start",
        "value AS line",
    )
    lines_df = materialize_as_parquet(
        with_columns(
            lines_df,
            place="monotonically_increasing_id()",
            line="make_valid_utf8(line)",
        )
    )

    splits_df = summarize(
        lines_df, ["uri", "start"], first_place="min(place)", n_lines="count(*)"
    )
    line_offset_sql = "sum(n_lines) OVER (PARTITION BY uri ORDER BY start) - n_lines"
    splits_df = with_columns(
        splits_df,
        shift=f"{line_offset_sql} + 1 - first_place",
        path=files.path_of("uri"),
    )
    splits_df = materialize_as_parquet(
        splits_df.join(files.listing.select("name", "path", "modified"), "path")
    )
    with_offsets_df = lines_df.join(broadcast_if_small(splits_df), ["uri", "start"])
    return with_offsets_df.selectExpr(
        "name", "path", "modified", "place + shift AS line_no", "line"
    )
