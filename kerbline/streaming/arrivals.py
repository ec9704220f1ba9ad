"""Input sources for the file-triggered jobs: a table's files, an external folder, or the job's own inbox.

Folders and inboxes emit a notification for each object once it is complete. The stream reads one notification file per
micro-batch, and each batch then fetches the objects that its notifications refer to.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from time import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns, semi_join
from kerbline.functions.names import log_date
from kerbline.runtime import broadcast_if_small, materialize
from kerbline.sinks.store import Store, day_zone
from kerbline.sources.files import LISTING_SCHEMA, FileListing
from kerbline.sources.folders import sheet_day
from kerbline.sources.listing import RecencyFilter, list_files
from kerbline.sources.tables import SCHEMAS
from kerbline.storage import Folder, RunOwnedFolder

# A backlog is split into batches of roughly this many read tasks per core.
TASKS_PER_CORE = 8
# For each input table, the column that names the object a row belongs to.
OBJECT_NAMES = {"log_archives": "archive_name", "log_lines": "file_name"}


class InputSource(ABC):
    """Base class for input sources. Each micro-batch of the stream describes newly arrived input."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return a streaming DataFrame with one row per arrival."""

    def poll(self) -> bool:
        """Discover new input and add it to the stream. Returns False only if there is definitely nothing new."""
        return True

    def take(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows of a batch that need processing. Called within the batch's commit."""
        return batch_df

    def fetch(self, batch_df: DataFrame) -> DataFrame:
        """Return the content of the arrivals in a batch."""
        return batch_df


class TableRows(InputSource):
    """A stream of self-contained rows, such as archives or yard rows. No data is copied."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    def stream(self) -> DataFrame:
        return self._rows


class Objects(InputSource):
    """A source of objects that can be re-read. Notifications are ``LISTING_SCHEMA`` rows stored in ``notices``."""

    def __init__(self, spark: SparkSession, notices: str):
        self.spark = spark
        self.notices = Folder(notices)
        self.notices.write("_keep", b"")

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(LISTING_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(self.notices.location)

    @abstractmethod
    def named(self, names: DataFrame) -> DataFrame:
        """Return notifications for the objects in the single-column DataFrame ``names`` that still exist."""

    def clear(self, batch_df: DataFrame, names: DataFrame) -> None:
        """Acknowledge the batch's objects that are listed in the single-column DataFrame ``names``."""

    def _batch_count(self, num_tasks: int) -> int:
        return (
            num_tasks // (TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism)
            + 1
        )

    def _announce(self, notices: DataFrame, num_batches: int) -> None:
        notices.repartition(num_batches, "path").write.parquet(
            self.notices.location, mode="append"
        )


@dataclass(frozen=True)
class PollingConfig:
    """File discovery settings for a watched folder.

    An incremental poll only picks up files written or moved in since the last poll minus ``slack``, which allows for
    slow uploads and clock skew. With ``recent_days``, it skips logs and folders named for older dates without fetching
    their timestamps. With ``moves_only``, it also skips all files in a mounted folder that has no new entries, so an
    idle poll costs one call per folder. At each ``sweep`` interval, a full scan compares all files with those already
    ingested; this also finds files moved in on storage that does not track moves.
    """

    slack: timedelta = timedelta(minutes=15)
    sweep: timedelta = timedelta(days=1)
    recent_days: int | None = None
    moves_only: bool = False

    @classmethod
    def of(cls, spark: SparkSession) -> PollingConfig:
        """Build the config from the session's ``spark.kerbline.watch`` settings."""
        conf_keys = ("slackMinutes", "sweepMinutes", "recentDays", "movesOnly")
        slack, sweep, days, moves_only = (
            spark.conf.get(f"spark.kerbline.watch.{key}", None) for key in conf_keys
        )
        return cls(
            timedelta(minutes=float(slack)) if slack else cls.slack,
            timedelta(minutes=float(sweep)) if sweep else cls.sweep,
            int(days) if days else None,
            str(moves_only).lower() == "true",
        )

    def recent(self, now: float, polled: float, swept: float) -> RecencyFilter | None:
        """Return a poll's filter given the times of the last poll and full scan, or None if a full scan is due."""
        if not polled <= now < swept + self.sweep.total_seconds():
            return None
        first_day = (
            None
            if self.recent_days is None
            else date.fromtimestamp(polled) - timedelta(self.recent_days)
        )
        return RecencyFilter(
            polled - self.slack.total_seconds(), first_day, self.moves_only
        )


class WatchedFolder(Objects):
    """A landing folder that producers move files into. ``read`` parses them into rows. Files are never deleted.

    A file counts as new whenever its modification time or size changes. The store's ``table`` tracks ingested files,
    partitioned by the date in their names, and a poll reads only the partitions of the files that it lists.
    """

    def __init__(
        self,
        store: Store,
        table: str,
        folder: str,
        read: Callable[[FileListing], DataFrame],
        recursive: bool = False,
        polling: PollingConfig | None = None,
    ):
        super().__init__(store.spark, f"{store.folder.location}/_notices/{table}")
        self._store = store
        self._table = table
        self._read = read
        self._folder = folder
        self._recursive = recursive
        self._polling = polling or PollingConfig.of(store.spark)

    def poll(self) -> bool:
        """Emit notifications for new files. The poll time is saved last, so an interrupted poll is repeated."""
        state_path = f"_polls/{self._table}.json"
        now = time()
        state = (
            json.loads(self._store.folder.read(state_path))
            if self._store.folder.exists(state_path)
            else {}
        )
        recency_filter = (
            self._polling.recent(now, **state["times"])
            if state.get("folder") == self._folder
            else None
        )
        files = list_files(
            self.spark, self._folder, self._recursive, recent=recency_filter
        )
        self._root = files.root
        new_files = (
            files.listing
            if files.listing.isEmpty()
            else materialize(self._not_taken(files.listing))
        )
        if has_new_files := not new_files.isEmpty():
            self._announce(
                new_files,
                self._batch_count(FileListing(files.root, new_files).task_count()),
            )
        times = {
            "polled": now,
            "swept": state["times"]["swept"] if recency_filter else now,
        }
        self._store.folder.write(
            state_path, json.dumps({"folder": self._folder, "times": times}).encode()
        )
        return has_new_files

    def take(self, batch_df: DataFrame) -> DataFrame:
        """Record and return the batch's files that have not been ingested yet.

        After a restart, a notification may be a duplicate or refer to a file that has since changed or been deleted.
        """
        if self._store.has(self._table) and batch_df.isEmpty():
            return batch_df
        new_files = self._not_taken(
            FileListing(self._root, batch_df).refreshed().listing
        )
        return self._store.replace(
            self._table, new_files, ["path"], zone=_zone_from_file_name()
        )

    def named(self, names: DataFrame) -> DataFrame:
        ingested_files = self._store.lookup(
            self._table, names.toDF("name"), _zone_from_file_name()
        )
        return FileListing(self._root, ingested_files).refreshed().listing

    def fetch(self, notices: DataFrame) -> DataFrame:
        return self._read(FileListing(self._root, notices))

    def _not_taken(self, listing: DataFrame) -> DataFrame:
        if not self._store.has(self._table):
            return listing
        return listing.subtract(
            self._store.read(self._table, listing.select(_zone_from_file_name()))
        )


def _zone_from_file_name() -> Column:
    return day_zone(F.coalesce(log_date("name"), sheet_day()))


class Inbox(Objects):
    """A job-owned inbox for archives or logs supplied as rows of the input table ``table``.

    Spark writes the rows once, without a shuffle, as one bundle per batch. Clearing an object removes it from the
    pending list. A bundle written by the current run is deleted once none of its objects is pending; other bundles are
    left to the storage's retention policy.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str):
        self.folder = Folder(folder)
        super().__init__(spark, f"{self.folder.location}/notices")
        self.schema = SCHEMAS[table]
        self._name = OBJECT_NAMES[table]
        self._own = RunOwnedFolder(f"{self.folder.location}/objects")
        self._cleared = Folder(f"{self.folder.location}/cleared")
        self._cleared.write("_keep", b"")

    def deliver(self, rows: DataFrame) -> None:
        """Write the objects in ``rows`` to the inbox and emit their notifications."""
        prefix = f"{self._own.name}/{uuid.uuid4().hex}"
        num_bundles = self._batch_count(rows.rdd.getNumPartitions())
        location = f"{self._own.parent.location}/{prefix}"
        bundled = with_columns(
            rows, name=self._name, bundle=f"pmod(xxhash64({self._name}), {num_bundles})"
        )
        bundled = bundled.withColumn(
            "path", F.concat(F.lit(f"{prefix}/bundle="), "bundle")
        )
        writer = bundled.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(location, partitionBy="bundle")
        objects = (
            self.spark.read.schema(bundled.schema)
            .parquet(location)
            .select("name", "path")
            .distinct()
        )
        self._announce(
            with_columns(objects, modified=F.lit(datetime.now(UTC)), size="0L"),
            num_bundles,
        )

    def named(self, names: DataFrame) -> DataFrame:
        return semi_join(self.waiting(), names.toDF("name"), ["name"])

    def fetch(self, notices: DataFrame) -> DataFrame:
        bundle_paths = [
            f"{self._own.parent.location}/{path}" for path in _get_bundle_paths(notices)
        ]
        rows = self.spark.read.schema(
            f"{self.schema}, name string, path string"
        ).parquet(*bundle_paths)
        unrequested = materialize(
            rows.select("name", "path")
            .distinct()
            .subtract(notices.select("name", "path"))
        )
        return rows.join(
            broadcast_if_small(unrequested), unrequested.columns, "left_anti"
        ).drop("name", "path")

    def clear(self, batch_df: DataFrame, names: DataFrame) -> None:
        cleared = materialize(semi_join(batch_df, names.toDF("name"), ["name"]))
        cleared.write.parquet(self._cleared.location, mode="append")
        for path in _get_bundle_paths(
            cleared.select("path").subtract(batch_df.subtract(cleared).select("path"))
        ):
            run_folder, _, bundle_path = path.partition("/")
            if run_folder == self._own.name:
                self._own.remove_folder(bundle_path)

    def waiting(self) -> DataFrame:
        """Return notifications for all pending objects: those delivered but not yet cleared."""
        reader = self.spark.read.schema(LISTING_SCHEMA)
        return reader.parquet(self.notices.location).subtract(
            reader.parquet(self._cleared.location)
        )


def _get_bundle_paths(notices: DataFrame) -> list[str]:
    """Collect the distinct bundle paths in ``notices``. A batch typically has one."""
    return notices.selectExpr("collect_set(path)").first()[0]
