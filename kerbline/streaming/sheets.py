"""Yard sheets for streaming jobs. Each is parsed once on arrival and saved in the job's store, partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.columns import with_columns, summarize
from kerbline.operators.shifts import SHIFT_COLUMNS, build_shift_windows
from kerbline.runtime import materialize
from kerbline.sinks.store import Store, day_zone
from kerbline.sources.folders import require_one_sheet_per_day, sheet_day
from kerbline.streaming.arrivals import InputSource, TableRows

TABLE = "yard_rows"


class StoredSheets:
    """Stores yard rows that arrive individually, or as sheets that replace all rows of their previous version."""

    def __init__(self, store: Store, source: InputSource):
        self._store, self._arrivals = store, source

    def on_days(self, days: DataFrame) -> DataFrame:
        """Return the stored rows for the days in a single-column DataFrame. Other days' partitions are pruned."""
        return self._store.read(TABLE, days.toDF("day").select(day_zone("day")))

    def update(self, batch_df: DataFrame) -> DataFrame | None:
        """Upsert a batch within the current commit, and return each ``bus_id`` and ``log_date`` whose shifts changed.

        Returns None for an empty batch once the table exists. A second sheet for the same day raises ``ValueError``
        if the first still exists; otherwise it replaces the first.
        """
        table_exists = self._store.has(TABLE)
        if table_exists and batch_df.isEmpty():
            return None
        if isinstance(self._arrivals, TableRows):
            keys = batch_df.select("service_date", "row_id")
        else:
            keys = self._replaced_sheets(batch_df)
        zone = day_zone("service_date")
        before = self._store.lookup(TABLE, keys, zone) if table_exists else None
        after = self._store.replace(
            TABLE, self._arrivals.fetch(batch_df), keys.columns, keys, zone
        )
        deltas = (
            with_columns(after, gain="1").union(with_columns(before, gain="-1"))
            if table_exists
            else with_columns(after, gain="1")
        )
        shifts = summarize(
            build_shift_windows(deltas, "gain"),
            ["row_id", *SHIFT_COLUMNS],
            gain="sum(gain)",
        )
        return (
            shifts.where("gain != 0")
            .selectExpr("bus_id", "service_date AS log_date")
            .distinct()
        )

    def _replaced_sheets(self, notices: DataFrame) -> DataFrame:
        """Return ``service_date`` and ``path`` for the new sheets and any other stored sheets for the same days."""
        keys = notices.select(sheet_day().alias("service_date"), "path")
        if self._store.has(TABLE):
            other_keys = materialize(
                self.on_days(keys.select("service_date"))
                .select(*keys.columns)
                .subtract(keys)
            )
            if not other_keys.isEmpty():
                existing_sheets = self._arrivals.named(
                    other_keys.selectExpr("substring_index(path, '/', -1)")
                )
                notices = notices.unionByName(existing_sheets)
                keys = keys.union(other_keys)
        require_one_sheet_per_day(notices)
        return keys
