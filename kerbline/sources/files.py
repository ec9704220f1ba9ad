"""File listings and their contents. Uses Spark's file source where possible; otherwise tasks open files by path."""

from __future__ import annotations

import io
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns
from kerbline.runtime import map_files, materialize
from kerbline.storage import Folder, FileStat, literally

LISTING_SCHEMA = "name string, path string, modified timestamp, size bigint"
# The parent folder of a listed file; empty at the root.
PARENT_FOLDER_SQL = "left(path, length(path) - length(name) - 1)"

TASK_BYTES = 64 * 1024 * 1024
# Opening a file costs about as much as reading this many bytes.
FILE_OPEN_COST_BYTES = 64 * 1024

# The driver holds metadata for every file in a scan, and makes a separate request for each explicitly named file.
MAX_SCANNED_FILES_SETTING = "spark.kerbline.maxScannedFiles"
DEFAULT_MAX_SCANNED_FILES = 2_000_000
MAX_NAMED_FILES = 500

# Spark's file sources skip empty and hidden files, and Hadoop cannot open paths containing a colon.
_IGNORED_PATH_PATTERN = r"(^|/)[._][^/]*\z|_COPYING_|:"
SPARK_READABLE_FILTER = f"(size > 0 AND name = substring_index(path, '/', -1) AND path NOT RLIKE r'{_IGNORED_PATH_PATTERN}')"


@dataclass(frozen=True)
class FileListing:
    """A materialized listing in ``LISTING_SCHEMA``, with paths relative to ``root``.

    If ``condition`` is set, the listing contains every file in its folders that matches it, so Spark can scan the
    folders instead of individual files.
    """

    root: Folder
    listing: DataFrame
    condition: str | None = None

    def where(self, condition: str) -> FileListing:
        combined_condition = self.condition and f"({self.condition}) AND ({condition})"
        return FileListing(self.root, self.listing.where(condition), combined_condition)

    def refreshed(self) -> FileListing:
        """Return the listing with up-to-date metadata, dropping files that no longer exist."""
        root = self.root
        parallelism = self.listing.sparkSession.sparkContext.defaultParallelism
        paths = self.listing.select("path").repartition(parallelism, "path").distinct()
        existing = map_files(
            paths,
            lambda file: to_listing_rows(file["path"], root.stamp(file["path"])),
            LISTING_SCHEMA,
        )
        return FileListing(root, materialize(existing))

    def task_count(self) -> int:
        """Return the number of tasks to use for reading the files."""
        cost_bytes = self.listing.selectExpr(
            f"coalesce(sum(size + {FILE_OPEN_COST_BYTES}), 0)"
        ).first()[0]
        return max(
            cost_bytes // TASK_BYTES,
            self.listing.sparkSession.sparkContext.defaultParallelism,
        )

    def with_origin(self) -> DataFrame:
        """Repartition the listing and add the ``origin`` from which an :class:`ObjectOpener` streams each file."""
        origin = F.struct(F.lit(self.root.location).alias("root"), "path")
        return self.listing.repartition(self.task_count(), "path").withColumn(
            "origin", origin
        )

    def with_content(self) -> DataFrame:
        """Add each file's ``content`` to the listing. Spark applies filters on other columns before reading it."""
        max_files = max_scanned_files(self.listing.sparkSession)
        n_readable, n_nonempty = self.listing.selectExpr(
            f"count_if({SPARK_READABLE_FILTER})", "count_if(size > 0)"
        ).first()
        if not n_nonempty:
            return with_columns(self.listing, content="X''")
        if (
            not 0
            < n_readable
            <= (max_files if self.condition else min(max_files, MAX_NAMED_FILES))
        ):
            return self.opened_by_tasks()
        skipped = self.where(f"NOT {SPARK_READABLE_FILTER}")
        fallback_df = (
            skipped.opened_by_tasks()
            if n_nonempty > n_readable
            else with_columns(skipped.listing, content="X''")
        )
        return self.where(SPARK_READABLE_FILTER)._scanned().unionByName(fallback_df)

    def opened_by_tasks(self) -> DataFrame:
        """Like :meth:`with_content`, but keeps extra columns and handles any file count, as paths are not collected."""
        root = self.root

        def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for paths in batches:
                for path in paths.to_pylist():
                    yield pa.array([root.read(path)], pa.binary())

        repartitioned_df = self.listing.repartition(self.task_count(), "path")
        return repartitioned_df.withColumn(
            "content", F.arrow_udf(read_contents, "binary")("path")
        )

    def path_of(self, uri: str) -> str:
        """Build SQL that converts a scanned file's ``uri`` to a path relative to the root."""
        absolute_path_sql = (
            rf"regexp_replace({decode_uri_sql(uri)}, r'\A[^:]+:(//[^/]*)?', '')"
        )
        return f"substring({absolute_path_sql}, {len(self.root.path) + 2})"

    def _scanned(self) -> DataFrame:
        """Read via ``binaryFile``. Non-content columns come from scan metadata, so filters on them prune whole files."""
        scan_path_col = F.expr(PARENT_FOLDER_SQL if self.condition else "path")
        scan_paths = self.listing.select(F.collect_set(scan_path_col)).first()[0]
        reader = self.listing.sparkSession.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        scan = reader.load(
            [literally(f"{self.root.location}/{scan_path}") for scan_path in scan_paths]
        )
        path_sql = self.path_of("_metadata.file_path")
        files = scan.selectExpr(
            f"substring_index({path_sql}, '/', -1) AS name",
            f"{path_sql} AS path",
            "_metadata.file_modification_time AS modified",
            "_metadata.file_size AS size",
            "content",
        )
        return (
            files.where(scan_path_col.isin(scan_paths) & F.expr(self.condition))
            if self.condition
            else files
        )


def max_scanned_files(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_SCANNED_FILES_SETTING, str(DEFAULT_MAX_SCANNED_FILES))
    )


def decode_uri_sql(uri: str) -> str:
    """Build SQL that percent-decodes a URI from scan metadata, preserving literal plus signs."""
    return f"url_decode(replace({uri}, '+', '%2B'))"


def to_listing_rows(path: str, stat: FileStat | None) -> list[dict]:
    """Return a list with the file's ``LISTING_SCHEMA`` row, or an empty list if the file no longer exists."""
    if stat is None:
        return []
    return [
        {
            "name": posixpath.basename(path),
            "path": path,
            "modified": 1000 * stat.modified_ms,
            "size": stat.size,
        }
    ]


def content_column(objects: DataFrame) -> str:
    """Return the column an :class:`ObjectOpener` reads: ``body`` for table rows, or ``origin`` for listed files."""
    return "body" if "body" in objects.columns else "origin"


class ObjectOpener:
    """Opens an object as a seekable binary stream within a task, removing the content column from its row."""

    def __init__(self):
        self._roots: dict[str, Folder] = {}

    def __call__(self, row: dict) -> BinaryIO:
        if "body" in row:
            return io.BytesIO(row.pop("body"))
        root, path = row.pop("origin").values()
        return self._roots.setdefault(root, Folder(root)).open(path)
