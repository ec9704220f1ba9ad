"""Watcher polls and batches scale with new data, not history. Tests corrupt old files to prove they are not read."""

from datetime import timedelta
from pathlib import Path
from time import sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbline.sinks.store import Store
from kerbline.sources import folders
from kerbline.sources.tables import SCHEMAS, read_table, stream_table
from kerbline.streaming import arrivals, files
from kerbline.streaming.arrivals import Inbox, PollingConfig, TableRows, WatchedFolder
from kerbline.streaming.runner import consume_sources
from tests.brute import expected_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_rows,
    settings,
    write_tree,
)
from tests.test_publishing import LOG, SHEET_HEADER, make_steady_drive_log
from tests.test_streaming import FailBeforeCommitStore, expect_injected_failure

SHORT_SLACK_POLLING = PollingConfig(slack=timedelta(milliseconds=20))
LATER_LOG = LOG.replace("0424", "0501")


@pytest.fixture(autouse=True)
def work_folder(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(
        write_tree(tmp_path, {"depots.csv": "code,depot,division\nAA,DEPOT A,Harbor\n"})
    )


def process_new_files(spark, polling=SHORT_SLACK_POLLING, store=Store):
    """Process new files in the ``share`` folder and return the name and size of each."""
    store, processed = store(spark, "store"), []
    source = WatchedFolder(
        store,
        "uploads",
        "share",
        lambda listed_files: listed_files.listing,
        polling=polling,
    )
    consume_sources(
        [source],
        store,
        lambda notifications_df: processed.extend(
            collect_rows(source.fetch(notifications_df))
        ),
    )
    return sorted((row["name"], row["size"]) for row in processed)


def stored_files(*tables):
    return [
        path for table in tables for path in Path("store", table).rglob("*.parquet")
    ]


def corrupt_files(paths):
    assert paths
    for path in paths:
        path.write_bytes(b"no table")


def test_poll_reads_stored_listing_only_for_dates_of_recent_files(spark):
    write_tree("share", {LOG: "x"})
    assert process_new_files(spark) == [(LOG, 1)]
    first_day_files = stored_files("uploads")
    write_tree("share", {LATER_LOG: "x"})
    assert process_new_files(spark) == [(LATER_LOG, 1)]
    corrupt_files(first_day_files)
    write_tree("share", {LATER_LOG: "replaced"})
    assert process_new_files(spark) == [(LATER_LOG, 8)]
    corrupt_files(stored_files("uploads"))
    assert process_new_files(spark) == []


def test_sweep_finds_file_with_stale_timestamps_without_reprocessing_others(
    spark, monkeypatch
):
    write_tree("share", {"a.zip": "x"})
    start = arrivals.time()
    for hours, new_files, expected in [
        (1, {}, ["a.zip"]),
        (2, {"b.zip": "x"}, []),
        (26, {}, ["b.zip"]),
    ]:
        monkeypatch.setattr(arrivals, "time", lambda now=start + 3600 * hours: now)
        write_tree("share", new_files)
        assert [
            name for name, _ in process_new_files(spark, PollingConfig())
        ] == expected


def test_recent_days_setting_defers_old_log_until_sweep(spark):
    write_tree("share", {LOG: "x"})
    with settings(spark, {"spark.kerbline.watch.recentDays": 7}):
        assert process_new_files(spark, None) == [(LOG, 1)]
        write_tree("share", {LOG: "replaced", "undated.zip": "x"})
        assert process_new_files(spark, None) == [("undated.zip", 1)]
        with settings(spark, {"spark.kerbline.watch.sweepMinutes": "0"}):
            assert process_new_files(spark, None) == [(LOG, 8)]


def test_moves_only_setting_detects_moves_but_not_in_place_writes(spark):
    write_tree("share", {"a.zip": "x"})
    with settings(
        spark,
        {
            "spark.kerbline.watch.movesOnly": True,
            "spark.kerbline.watch.slackMinutes": "0.0003",
        },
    ):
        sleep(0.1)
        assert process_new_files(spark, None) == [("a.zip", 1)]
        write_tree(".", {"share/a.zip": "in place", "a.zip": "moved"})
        assert process_new_files(spark, None) == []
        Path("a.zip").rename("share/a.zip")
        assert process_new_files(spark, None) == [("a.zip", 5)]


def test_restart_processes_current_version_of_pending_files_once(spark):
    write_tree("share", {"same.zip": "x", "changed.zip": "x", "gone.zip": "x"})
    with expect_injected_failure():
        process_new_files(spark, store=FailBeforeCommitStore)
    write_tree("share", {"changed.zip": "xyz"})
    Path("share/gone.zip").unlink()
    assert process_new_files(spark) == [("changed.zip", 3), ("same.zip", 1)]


def test_batch_reads_only_new_sheets_and_stored_data_for_its_dates(spark):
    opened_sheets = []

    def read_sheets(listed_files):
        opened_sheets.extend(row["name"] for row in collect_rows(listed_files.listing))
        return folders.as_yard_rows(listed_files)

    def run_watcher(new_files):
        write_tree(".", new_files)
        opened_sheets.clear()
        store = Store(spark, "store")
        log_source = WatchedFolder(
            store, "logs", "logs", folders.as_log_lines, polling=SHORT_SLACK_POLLING
        )
        sheet_source = WatchedFolder(
            store, "sheets", "sheets", read_sheets, polling=SHORT_SLACK_POLLING
        )
        curated_df = files.curate_arriving_logs(
            log_source, sheet_source, folders.read_depots(spark, "depots.csv"), store
        )
        return dict(curated_df.groupBy("operator_id").count().collect())

    sheet_template = SHEET_HEADER + "9:00,11:00,481,{},K1,AA\n"
    later_sheet = "sheets/2024-04-30.csv"
    assert run_watcher(
        {
            f"logs/{LOG}": make_steady_drive_log(10, 5),
            "sheets/2024-04-24.csv": sheet_template.format(1),
        }
    ) == {1: 4}
    first_day_files = stored_files(
        "logs", "sheets", "yard_rows", "log_dates", "logs_by_day"
    )
    # The later log's records are dated one day before the date in its file name.
    later_log = make_steady_drive_log(10, 7).replace("2024-04-24", "2024-04-30")
    assert run_watcher(
        {f"logs/{LATER_LOG}": later_log, later_sheet: sheet_template.format(2)}
    ) == {1: 4, 2: 6}
    corrupt_files(first_day_files)
    assert run_watcher({later_sheet: SHEET_HEADER}) == {1: 4}
    assert opened_sheets == ["2024-04-30.csv"]


def test_second_sheet_for_same_date_is_rejected_until_original_is_removed(spark):
    def run_watcher(new_files):
        write_tree(".", new_files)
        store = Store(spark, "store")
        log_source = WatchedFolder(store, "logs", "logs", folders.as_log_lines)
        sheet_source = WatchedFolder(store, "sheets", "sheets", folders.as_yard_rows)
        curated_df = files.curate_arriving_logs(
            log_source, sheet_source, folders.read_depots(spark, "depots.csv"), store
        )
        return dict(curated_df.groupBy("operator_id").count().collect())

    sheet_template = SHEET_HEADER + "9:00,11:00,481,{},K1,AA\n"
    assert run_watcher(
        {
            f"logs/{LOG}": make_steady_drive_log(10, 5),
            "sheets/2024-04-24.csv": sheet_template.format(1),
        }
    ) == {1: 4}
    with pytest.raises(
        StreamingQueryException, match="2024-04-24 corrected.csv and 2024-04-24.csv"
    ):
        run_watcher({"sheets/2024-04-24 corrected.csv": sheet_template.format(2)})
    with pytest.raises(ValueError, match="same day"):
        folders.read_sheets(spark, "sheets")
    Path("sheets/2024-04-24.csv").unlink()
    assert run_watcher({}) == {2: 4}


def test_curation_handles_yard_rows_arriving_incrementally_after_logs(spark, odd):
    Path("yard_rows.parquet").mkdir()
    for part in range(2):
        pq.write_table(
            make_arrow_table(odd.yard_rows[part::2], SCHEMAS["yard_rows"]),
            f"yard_rows.parquet/{part}.parquet",
        )
    log_source = Inbox(spark, "inbox", "log_lines")
    sheet_source = TableRows(stream_table(spark, str(Path.cwd()), "yard_rows", 1))
    log_source.deliver(read_table(spark, odd.folder, "log_lines"))
    curated_df = files.curate_arriving_logs(
        log_source,
        sheet_source,
        read_table(spark, odd.folder, "depots"),
        Store(spark, "store"),
    )
    assert_same_rows(curated_df, expected_rows("curate_logs", odd))
