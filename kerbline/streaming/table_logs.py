"""Streaming source that reads logs in place from an append-only Parquet table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from kerbline.functions.columns import with_columns, summarize
from kerbline.functions.names import log_date
from kerbline.runtime import broadcast_if_small
from kerbline.sinks.store import Store, day_zone
from kerbline.sources.files import decode_uri_sql
from kerbline.sources.tables import SCHEMAS, stream_table
from kerbline.storage import literally
from kerbline.streaming.arrivals import Objects
from kerbline.streaming.runner import run_stream


class TableLogSource(Objects):
    """Log source backed by the externally written ``log_lines`` table in ``folder``.

    The table must be append-only: existing files must not be modified or deleted.

    A log can span any of the table's files, so each poll streams only the log names from new files into the ``parts``
    index. Each batch then reads complete logs, scanning only the files that contain them. The store's ``table`` tracks
    the logs already consumed; a log is reprocessed only if it has new lines.
    """

    def __init__(
        self, store: Store, table: str, folder: str, files_per_batch: int | None = None
    ):
        super().__init__(store.spark, f"{store.folder.location}/_notices/{table}")
        self._store, self._table = store, table
        self._index = Store(store.spark, f"{store.folder.location}/_indexes/{table}")
        self._names = stream_table(
            store.spark, folder, "log_lines", files_per_batch
        ).selectExpr(
            "file_name AS name",
            "_metadata.file_path AS path",
            "_metadata.file_modification_time AS modified",
        )

    def poll(self) -> bool:
        """Index new files and return whether any batch was processed.

        Notifications are published after the index is updated and may be duplicated after a restart.
        """
        batches = []

        def index_batch(names_df: DataFrame) -> None:
            parts_df = summarize(names_df, names_df.columns, size="count(*)")
            self._index.append(
                "parts",
                with_columns(parts_df, path=decode_uri_sql("path")),
                _zone_from_log_name(),
            )

        def publish_notifications(names_df: DataFrame) -> None:
            self._announce(self._index.last_change("parts"), 1)
            batches.append(names_df)

        run_stream(self._names, self._index, index_batch, then=publish_notifications)
        return bool(batches)

    def take(self, batch_df: DataFrame) -> DataFrame:
        if self._store.has(self._table) and batch_df.isEmpty():
            return batch_df
        logs_df = self.named(batch_df.select("name"))
        if self._store.has(self._table):
            logs_df = logs_df.subtract(
                self._store.read(self._table, batch_df.select(_zone_from_log_name()))
            )
        return self._store.replace(
            self._table, logs_df, ["name"], zone=_zone_from_log_name()
        )

    def named(self, names_df: DataFrame) -> DataFrame:
        """Return one notification per log, with its last file's metadata and its total line count as ``size``."""
        return summarize(
            self._parts(names_df),
            ["name"],
            path="max(path)",
            modified="max(modified)",
            size="sum(size)",
        )

    def fetch(self, notifications_df: DataFrame) -> DataFrame:
        paths = (
            self._parts(notifications_df.select("name"))
            .selectExpr("collect_set(path)")
            .first()[0]
        )
        lines_df = self.spark.read.schema(SCHEMAS["log_lines"]).parquet(
            *map(literally, paths)
        )
        return lines_df.join(
            broadcast_if_small(notifications_df.selectExpr("name AS file_name")),
            "file_name",
            "left_semi",
        )

    def _parts(self, names_df: DataFrame) -> DataFrame:
        return self._index.lookup("parts", names_df.toDF("name"), _zone_from_log_name())


def _zone_from_log_name() -> Column:
    return day_zone(log_date("name"))
