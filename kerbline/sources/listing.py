"""List the files under a folder as rows that can be filtered and joined before any file is opened.

The tree is traversed breadth-first, with each level's folders distributed across tasks. Spark's built-in listing is
unsuitable: it skips empty files and names starting with ``_`` or ``.``, and uploads may have any name and size.
"""

from __future__ import annotations

import fnmatch
import math
import posixpath
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.names import log_prefix
from kerbline.functions.text import sql_string
from kerbline.runtime import map_files, materialize
from kerbline.sources.files import (
    LISTING_SCHEMA,
    FileListing,
    to_listing_rows,
    max_scanned_files,
)
from kerbline.storage import STAGED_FILE_PATTERN, Folder, FileStat

# On a mounted path, each file needs its own stat call. A task makes this many and defers the rest to other tasks.
LOOKUPS_PER_TASK = 10_000
TASKS_PER_CORE = 4

_WILDCARD = re.compile(r"[*?\[]")
# Folders that Spark's built-in listing skips.
_HIDDEN_FOLDER = re.compile(r"\..*|_[^=]*")


@dataclass(frozen=True)
class RecencyFilter:
    """Selects files written or moved in, individually or with their folder, at or after ``since`` (epoch seconds).

    ``first_day`` prunes by name: it skips logs named for an earlier day, and files and folders whose latest
    ``yyyy-MM-dd`` date in the name is earlier. ``moves_only`` assumes files are never modified in place, so the
    files in a mounted folder with no new entries are also skipped.
    """

    since: float
    first_day: date | None = None
    moves_only: bool = False
    prefix: str = field(default_factory=log_prefix)

    def is_past(self, name: str) -> bool:
        if self.first_day is None:
            return False
        if log_match := re.match(
            rf"{re.escape(self.prefix)}[0-9]{{7}}([0-9]{{6}})", name
        ):
            return log_match[1] < f"{self.first_day:%y%m%d}"
        return (
            max(re.findall("[0-9]{4}-[0-9]{2}-[0-9]{2}", name), default="never")
            < self.first_day.isoformat()
        )


def list_files(
    spark: SparkSession,
    location: str,
    recursive: bool = False,
    fragments: Sequence[str] = (),
    recent: RecencyFilter | None = None,
) -> FileListing:
    """List the files in a folder, or the files and folder contents matching a glob with ``*``, ``?`` or ``[]``.

    An existing name is treated literally. Raises ``FileNotFoundError`` if the location is missing or matches nothing.

    ``fragments`` keeps only files whose folder path, relative to the location, contains every fragment. ``recent``
    keeps only recent files. Both filters are applied during traversal, and staged files that a job is still writing
    are always excluded. Symlinks are followed unless they would create a cycle in a recursive traversal.
    """
    root, patterns = _split_root_and_patterns(location)
    walker = _DirectoryWalker(
        root, patterns, recursive, tuple(fragments), recent, LOOKUPS_PER_TASK
    )
    pending_df = spark.range(0, 1, 1, 1).selectExpr(
        "'folder' AS kind", "'' AS path", "false AS is_new"
    )
    level_dfs = []
    while pending_df is not None:
        level_dfs.append(
            materialize(
                map_files(
                    pending_df,
                    walker.visit,
                    f"{LISTING_SCHEMA}, kind string, is_new boolean",
                )
            )
        )
        pending_df = _distribute_pending_paths(level_dfs[-1])
    if (
        patterns
        and not recent
        and (len(level_dfs) < len(patterns) or level_dfs[len(patterns) - 1].isEmpty())
    ):
        raise FileNotFoundError(f"nothing matches {location}")
    entries_df = reduce(DataFrame.union, level_dfs)
    condition = (
        walker.condition()
        if walker.condition() and _is_within_scan_limit(entries_df)
        else None
    )
    return FileListing(
        root, entries_df.where("kind IS NULL").drop("kind", "is_new"), condition
    )


def _is_within_scan_limit(entries_df: DataFrame) -> bool:
    """Check whether the files' folders are small enough for Spark to scan.

    The driver lists them recursively, including files that were not selected.
    """
    n_files, n_unknown = entries_df.selectExpr(
        "count_if(kind IS NULL) + coalesce(sum(size) FILTER (WHERE kind = 'rest'), 0)",
        "count_if(kind = 'rest' AND size IS NULL)",
    ).first()
    return n_unknown == 0 and n_files <= max_scanned_files(entries_df.sparkSession)


def _split_root_and_patterns(location: str) -> tuple[Folder, list[str]]:
    """Split a location into the deepest folder that exists as a literal path and the remaining path segments."""
    segments = Folder(location).location.split("/")
    literal_depth = next(
        (depth for depth, segment in enumerate(segments) if _WILDCARD.search(segment)),
        len(segments) - 1,
    )
    candidates = (
        (Folder("/".join(segments[:depth]) + "/"), segments[depth:])
        for depth in range(len(segments), literal_depth - 1, -1)
    )
    root, patterns = next(
        ((root, patterns) for root, patterns in candidates if root.is_folder()),
        (None, None),
    )
    if root is None or (
        patterns and not _WILDCARD.search(patterns[0]) and not root.exists(patterns[0])
    ):
        raise FileNotFoundError(location)
    return root, patterns


def _distribute_pending_paths(level_df: DataFrame) -> DataFrame | None:
    """Repartition a level's unvisited folders and deferred file lookups, or return None if there are none."""
    n_folders, n_deferred = level_df.selectExpr(
        "count_if(kind = 'folder')", "count_if(kind = 'name')"
    ).first()
    max_tasks = TASKS_PER_CORE * level_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_folders + math.ceil(n_deferred / LOOKUPS_PER_TASK), max_tasks)
    pending_df = level_df.where("kind IN ('folder', 'name')").select(
        "kind", "path", "is_new"
    )
    return pending_df.repartition(n_tasks, "path") if n_tasks else None


@dataclass(frozen=True)
class _DirectoryWalker:
    root: Folder
    patterns: list[str]
    recursive: bool
    fragments: tuple[str, ...]
    recent: RecencyFilter | None
    max_lookups: int

    def visit(self, entry: dict) -> Iterator[dict]:
        """Yield the selected files at a path, plus rows with a ``kind`` for the paths still to be visited.

        In a row of kind ``rest``, ``size`` is the number of excluded files in the same folder, or null if a subfolder
        is not traversed. ``is_new`` marks paths that may be inside a recently moved folder, since moving a folder
        does not update the timestamps of its files.
        """
        if entry["kind"] == "name":
            yield from self._listed(
                entry["path"], self.root.stamp(entry["path"]), entry["is_new"]
            )
            return
        folder = entry["path"]
        n_lookups = 0
        n_excluded = 0
        has_files = False
        has_skipped_folders = False
        patterns = self.patterns[folder.count("/") + bool(folder) :]
        include_files = len(patterns) <= 1 and all(
            fragment in folder for fragment in self.fragments
        )
        include_files = include_files and (
            entry["is_new"] or not self._is_quiet(folder)
        )
        if not (include_files or patterns or self.recursive):
            return
        for name, is_folder, file_stat in self.root.scan(folder):
            is_match = (
                not patterns
                or name == patterns[0]
                or fnmatch.fnmatchcase(name, patterns[0])
            )
            is_selected = (
                is_match
                and not STAGED_FILE_PATTERN.fullmatch(name)
                and not (self.recent and self.recent.is_past(name))
            )
            path = posixpath.join(folder, name)
            if is_folder and self.recursive and self.root.leads_back(path):
                yield {"kind": "rest", "path": path}
            elif is_folder and is_selected and (patterns or self.recursive):
                yield {
                    "kind": "folder",
                    "path": path,
                    "is_new": entry["is_new"] or self._may_have_moved(path),
                }
            elif is_folder:
                has_skipped_folders |= not _HIDDEN_FOLDER.fullmatch(name)
            elif not (is_selected and include_files):
                n_excluded += 1
            else:
                n_lookups += file_stat is None
                if n_lookups > self.max_lookups:
                    yield {"kind": "name", "path": path, "is_new": entry["is_new"]}
                else:
                    yield from self._listed(
                        path, file_stat or self.root.stamp(path), entry["is_new"]
                    )
                has_files = True
        if has_files and (n_excluded or has_skipped_folders):
            yield {
                "kind": "rest",
                "path": folder,
                "size": None if has_skipped_folders else n_excluded,
            }

    def _is_quiet(self, folder: str) -> bool:
        moves_only = self.recent is not None and self.recent.moves_only
        return moves_only and self.root.has_changed(folder, self.recent.since) is False

    def _may_have_moved(self, folder: str) -> bool:
        """Check whether a folder may have been moved in recently.

        A move updates the timestamps of both the folder and its new parent. Adding files updates only the folder's own.
        """
        folder_and_parent = (folder, posixpath.dirname(folder))
        return self.recent is not None and all(
            self.root.has_changed(path, self.recent.since) for path in folder_and_parent
        )

    def _listed(
        self, path: str, file_stat: FileStat | None, is_new: bool
    ) -> list[dict]:
        is_old = (
            file_stat
            and self.recent
            and not is_new
            and file_stat.changed_ms < 1000 * self.recent.since
        )
        return [] if is_old else to_listing_rows(path, file_stat)

    def condition(self) -> str | None:
        """Return a SQL predicate that selects only the listed files from their folders, or None if there is none."""
        if self.recent or "[" in "".join(self.patterns[-1:]):
            return None
        if not self.patterns:
            return "true"
        like_pattern = (
            re.sub(r"[%_\\]", r"\\\g<0>", self.patterns[-1])
            .replace("*", "%")
            .replace("?", "_")
        )
        return f"size(split(path, '/')) > {len(self.patterns)} OR name LIKE {sql_string(like_pattern)}"
