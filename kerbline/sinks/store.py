"""Merge-on-read Parquet tables, for clusters without a transactional table format.

Storage is append-only. Each change is a new folder of Parquet files, and each commit is a small JSON
manifest listing the folders of all tables, so a job that fails before committing has no visible effect.
Readers resolve each key to the latest change that replaced it.

Two mechanisms keep a batch from scanning the full history. Each commit first compacts every ``FOLD`` changes of the
same level into one, so a table has few folders and a row is rewritten at most ``MAX_LEVEL`` times. Rows can also have
a *zone*, a data-skipping key such as their day, which lets readers prune changes and files that hold only other zones.

Multiple jobs may write to a store sequentially. If two commits overlap, the second to publish fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.functions.columns import semi_join, allow_skew_join, summarize
from kerbline.storage import Folder

FOLD = 8
MAX_LEVEL = 3

_COMMITS_FOLDER = "_commits"


def day_zone(date_col: Column | str) -> Column:
    """Return the zone of a date or timestamp as days since the Unix epoch. Nulls map to zone 0."""
    return F.coalesce(F.unix_date(F.to_date(date_col)), F.lit(0))


class Store:
    """The tables in one folder, as of its latest commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(folder)
        commits = [
            entry.base_name
            for entry in self.folder.entries(_COMMITS_FOLDER)
            if entry.extension == "json"
        ]
        self._load(int(max(commits, default="0").removesuffix(".json")))

    @property
    def is_new(self) -> bool:
        """Whether the store has no commits yet."""
        return self._state["number"] == 0

    def has(self, table: str) -> bool:
        return table in self._state["tables"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch is already committed, and so must be skipped after a restart."""
        return batch_id <= self._state["last_batch"]

    def read(self, table: str, zones: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, optionally filtered to the zones in the single-column DataFrame ``zones``."""
        changes, predicate = self._changes(table), "true"
        if zones is not None:
            zone_ids = zones.toDF("zone").selectExpr("collect_set(zone)").first()[0]
            overlapping = [
                change
                for change in changes
                if any(change["least"] <= z <= change["most"] for z in zone_ids)
            ]
            changes, predicate = (
                overlapping or changes[-1:],
                f"_zone IN ({', '.join(map(str, zone_ids)) or 'NULL'})",
            )
        return self._current(table, changes, predicate).drop("_change", "_zone")

    def lookup(self, table: str, keys: DataFrame, zone: Column) -> DataFrame:
        """Return the current rows matching ``keys``. The table's ``zone`` must be derivable from the key columns."""
        rows = self.read(table, keys.select(zone))
        return semi_join(rows, keys, keys.columns).select(*rows.columns)

    def last_change(self, table: str) -> DataFrame:
        """Return the rows written by the table's most recent change."""
        return self._files(table, "rows", self._changes(table)[-1:]).drop(
            "_change", "_zone"
        )

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator[None]:
        """Atomically commit the changes made in this block. Reads inside the block see the uncommitted changes."""
        self._load(self._state["number"])
        base_version = self._state["number"]
        try:
            for table in self._state["tables"]:
                self._fold_recent(table)
            yield
            self._state["number"] += 1
            if batch_id is not None:
                self._state["last_batch"] = batch_id
            self._publish()
        except BaseException:
            self._load(base_version)
            raise

    def append(
        self, table: str, rows: DataFrame, zone: Column | None = None
    ) -> DataFrame:
        """Append rows and return them as stored. ``zone`` must be a non-null integer with low cardinality per batch."""
        self._state["tables"].setdefault(
            table, {"schema": rows.schema.jsonValue(), "key": None, "changes": []}
        )
        return self._add_change(table, rows, None, zone)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        key: list[str],
        keys: DataFrame | None = None,
        zone: Column | None = None,
    ) -> DataFrame:
        """Upsert rows, replacing all existing rows with the same ``key``, and return them as stored.

        ``zone`` must be derivable from ``key``. If some keys have no new rows, pass all keys to replace in ``keys``.
        """
        self._state["tables"].setdefault(
            table, {"schema": rows.schema.jsonValue(), "key": key, "changes": []}
        )
        return self._add_change(table, rows, keys and keys.select(*key), zone)

    def compact(self) -> None:
        """Compact each table into a single change. Superseded folders are left to the storage retention policy."""
        with self.commit():
            for table in self._state["tables"]:
                if len(self._changes(table)) > 1:
                    self._fold(table, len(self._changes(table)), MAX_LEVEL)

    def _load(self, number: int) -> None:
        """Load the state of the latest commit, searching forward from commit ``number``."""
        while self.folder.exists(_commit_path(number + 1)):
            number += 1
        empty_state = {"number": 0, "last_batch": -1, "tables": {}}
        self._state = (
            json.loads(self.folder.read(_commit_path(number)))
            if number
            else empty_state
        )

    def _publish(self) -> None:
        try:
            self.folder.write(
                _commit_path(self._state["number"]),
                json.dumps(self._state).encode(),
                replace=False,
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"another job has written to {self.folder.location}"
            ) from error

    def _changes(self, table: str) -> list[dict]:
        return self._state["tables"][table]["changes"]

    def _current(
        self, table: str, changes: list[dict], wanted: str = "true"
    ) -> DataFrame:
        rows = self._files(table, "rows", changes).where(wanted)
        key = self._state["tables"][table]["key"]
        if key and len(changes) > 1:
            latest = summarize(
                self._files(table, "keys", changes).where(wanted),
                key,
                _change="max(_change)",
            )
            rows = rows.join(
                allow_skew_join(latest), latest.columns, "left_semi"
            ).select(*rows.columns)
        return rows

    def _fold_recent(self, table: str) -> None:
        for level in range(MAX_LEVEL):
            if [change["level"] for change in self._changes(table)[-FOLD:]] == [
                level
            ] * FOLD:
                self._fold(table, FOLD, level + 1)

    def _fold(self, table: str, n_changes: int, level: int) -> None:
        """Compact the last ``n_changes`` changes into one, keeping their keys so that older rows stay superseded."""
        changes = self._changes(table)
        to_compact, keys = changes[-n_changes:], None
        rows = self._current(table, to_compact)
        if self._state["tables"][table]["key"]:
            keys = (
                self._files(table, "keys", to_compact)
                .select(*self._state["tables"][table]["key"], "_zone")
                .distinct()
            )
        if min(change["least"] for change in to_compact) < max(
            change["most"] for change in to_compact
        ):
            rows = _repartition_by_zone(rows)
            keys = keys and _repartition_by_zone(keys)
        del changes[-n_changes:]
        self._add_change(table, rows, keys, F.col("_zone"), level)

    def _add_change(
        self,
        table: str,
        rows: DataFrame,
        keys: DataFrame | None,
        zone: Column | None,
        level: int = 0,
    ) -> DataFrame:
        metadata_cols = {
            "_change": F.lit(len(self._changes(table))),
            "_zone": F.lit(0 if zone is None else zone).cast("long"),
        }

        def write_folder(df: DataFrame) -> str:
            path = f"{table}/{uuid.uuid4().hex}"
            df.withColumns(metadata_cols).write.parquet(
                f"{self.folder.location}/{path}"
            )
            return path

        change = {"rows": write_folder(rows), "level": level, "least": 0, "most": 0}
        change["keys"] = change["rows"] if keys is None else write_folder(keys)
        if zone is not None:
            zone_range = self._files(table, "keys", [change]).selectExpr(
                "min(_zone) AS least", "max(_zone) AS most"
            )
            change |= zone_range.fillna(0).first().asDict()
        self._changes(table).append(change)
        return self.last_change(table)

    def _files(self, table: str, kind: str, changes: list[dict]) -> DataFrame:
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        schema = schema.add("_change", "integer").add("_zone", "long")
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder.location}/{change[kind]}" for change in changes)
        )


def _commit_path(number: int) -> str:
    return f"{_COMMITS_FOLDER}/{number:012d}.json"


def _repartition_by_zone(rows: DataFrame) -> DataFrame:
    """Range-partition by zone so that each file covers few zones and large zones are split across files."""
    return rows.repartitionByRange(
        "_zone", F.xxhash64(*rows.columns)
    ).sortWithinPartitions("_zone")
