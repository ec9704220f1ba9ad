"""Streaming jobs converge to the batch result regardless of arrival order, batch size and restarts."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbline.sinks.store import Store
from kerbline.sources.tables import SCHEMAS, read_tables, stream_table
from kerbline.streaming import files, monitors
from kerbline.streaming.arrivals import Inbox
from tests.brute import expected_rows, logs
from tests.brute.files import deliveries
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    read_tree,
    make_df,
    collect_rows,
    prefetch_results,
)

JOBS = {
    "stream_retry_late_sheets": (monitors.retry_late_sheets, "log_lines", "yard_rows"),
    "stream_harsh_alerts": (monitors.raise_harsh_alerts, "trip_readings"),
    "stream_logging_sessions": (monitors.track_logging_sessions, "log_lines"),
    "stream_load_exports": (files.load_arriving_exports, "export_files"),
    "stream_last_position": (monitors.track_last_positions, "log_lines"),
    "stream_line_quality": (
        lambda lines, store: monitors.track_line_quality(lines, "2024-04-", store),
        "log_lines",
    ),
}


class FailBeforeCommitStore(Store):
    @contextmanager
    def commit(self, batch_id=None):
        with super().commit(batch_id):
            yield
            raise OSError("stopped on purpose")


class FailAfterCommitStore(Store):
    @contextmanager
    def commit(self, batch_id=None):
        with super().commit(batch_id):
            yield
        raise OSError("stopped on purpose")


def expect_injected_failure():
    return pytest.raises(StreamingQueryException, match="stopped on purpose")


@pytest.fixture(scope="module")
def results(request, spark, odd, tmp_path_factory):
    def run_with_restarts(name):
        """Run the job on out-of-order rows in three micro-batches, restarting after each of two injected failures."""
        (job, *tables), folder = JOBS[name], tmp_path_factory.mktemp(name)
        for table in tables:
            (folder / f"{table}.parquet").mkdir()
            for part in range(3):
                pq.write_table(
                    make_arrow_table(getattr(odd, table)[part::3], SCHEMAS[table]),
                    folder / f"{table}.parquet/{part}.parquet",
                )

        def run_stream(store_class):
            return job(
                *(stream_table(spark, str(folder), table, 1) for table in tables),
                store_class(spark, f"{folder}/store"),
            )

        for failing_store_class in (FailAfterCommitStore, FailBeforeCommitStore):
            with expect_injected_failure():
                run_stream(failing_store_class)
        return collect_rows(run_stream(Store))

    yield from prefetch_results(request, run_with_restarts)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_brute_force_after_restarts(request, results, odd, name):
    assert_same_rows(results[request.node.nodeid].result(), expected_rows(name, odd))


def test_late_reading_retracts_alert_without_rewriting_distant_hours(spark, tmp_path):
    def make_reading(hour, second, speed, lat_offset):
        ts = datetime(2024, 4, 1, hour) + timedelta(seconds=second)
        return {
            "trip_id": 1,
            "ts": ts,
            "lat": 41 + lat_offset,
            "lon": 5.0,
            "heading": 0.0,
            "speed": speed,
        }

    # A two-second harsh braking event ends on each hour. The late reading shows that one ended a second earlier.
    braking = [(-3, 40.0, 0), (-2, 40.0, 0.00016), (0, 10.0, 0.00024)]
    batches = [
        make_reading(hour, *values) for hour in range(1, 21) for values in braking
    ], [make_reading(10, -1, 10.0, 0.0002)]
    (tmp_path / "trip_readings.parquet").mkdir()
    store = Store(spark, f"{tmp_path}/store")
    for part, batch in enumerate(batches):
        pq.write_table(
            make_arrow_table(batch, SCHEMAS["trip_readings"]),
            tmp_path / f"trip_readings.parquet/{part}.parquet",
        )
        alerts_df = monitors.raise_harsh_alerts(
            stream_table(spark, str(tmp_path), "trip_readings"), store
        )

    unchanged_times = [f"{hour:02}:00:00" for hour in range(1, 21) if hour != 10]
    assert sorted(f"{row['ts']:%X}" for row in collect_rows(alerts_df)) == sorted(
        [*unchanged_times, "09:59:59"]
    )
    assert {row["ts"].hour for row in collect_rows(store.last_change("alerts"))} == {
        9,
        11,
        12,
    }


def test_stream_without_input_returns_empty_table(spark, tmp_path):
    (tmp_path / "log_lines.parquet").mkdir()
    positions_df = monitors.track_last_positions(
        stream_table(spark, str(tmp_path), "log_lines"),
        Store(spark, f"{tmp_path}/store"),
    )
    assert positions_df.isEmpty()
    assert positions_df.columns[:2] == ["bus_id", "logged_at"]


def test_late_older_archives_do_not_overwrite_newer_files(spark, odd, tmp_path):
    inbox = Inbox(spark, f"{tmp_path}/inbox", "log_archives")
    archives = sorted(
        odd.log_archives,
        key=lambda archive: (archive["modified_at"], archive["archive_name"]),
    )

    def run_stream(store_class):
        return files.extract_arriving_archives(
            inbox, f"{tmp_path}/logs", store_class(spark, f"{tmp_path}/store")
        )

    inbox.deliver(make_df(spark, archives[2:], inbox.schema))
    with expect_injected_failure():
        run_stream(FailAfterCommitStore)
    assert inbox.waiting().count() == len(archives) - 2
    inbox.deliver(make_df(spark, archives[:2], inbox.schema))
    expected_outcomes = expected_rows("stream_extract_archives", odd)
    assert_same_rows(run_stream(Store), expected_outcomes)

    expected_members = expected_rows("extract_archives", odd)
    assert_same_rows(
        Store(spark, f"{tmp_path}/store").read("members").select(*expected_members[0]),
        expected_members,
    )
    assert sorted(read_tree(tmp_path / "logs").values()) == sorted(
        versions[-1]["content"] for versions in deliveries(archives).values()
    )
    unextracted_names = sorted(
        row["archive_name"]
        for row in expected_outcomes
        if row["outcome"] != "extracted"
    )
    assert sorted(row.name for row in inbox.waiting().collect()) == unextracted_names
    assert (
        sorted(
            row["archive_name"] for row in collect_rows(inbox.fetch(inbox.waiting()))
        )
        == unextracted_names
    )


def test_redelivered_log_replaces_only_its_own_rows(spark, odd, tmp_path):
    yard_df, depots_df = read_tables(spark, odd.folder, "yard_rows", "depots")
    redelivered_name = "OnboardLog0000481240424.txt"
    other_lines = [
        line for line in odd.log_lines if line["file_name"] != redelivered_name
    ]
    full_log = [line for line in odd.log_lines if line["file_name"] == redelivered_name]
    truncated_log = [line for line in full_log if line["line_no"] < 200]

    inbox = Inbox(spark, f"{tmp_path}/inbox", "log_lines")
    for batch, versions in enumerate(([full_log], [full_log, truncated_log])):
        batch_lines = [
            line
            for line in other_lines
            if crc32(line["file_name"].encode()) % 2 == batch
        ]
        for delivery in (batch_lines, *versions):
            inbox.deliver(make_df(spark, delivery, inbox.schema))
        curated_df = files.curate_arriving_logs(
            inbox, yard_df, depots_df, Store(spark, f"{tmp_path}/store")
        )

    expected = expected_rows(
        "curate_logs", logs.changed(odd, log_lines=other_lines + truncated_log)
    )
    assert_same_rows(curated_df, expected)
    unmatched_logs = {line["file_name"] for line in other_lines} - {
        row["file_name"] for row in expected
    }
    assert {row.name for row in inbox.waiting().collect()} == unmatched_logs


def test_inbox_clear_deletes_only_files_from_current_run(spark, odd, tmp_path):
    archives_df = make_df(spark, odd.log_archives, SCHEMAS["log_archives"])
    Inbox(spark, str(tmp_path), "log_archives").deliver(archives_df)
    previous_files = read_tree(tmp_path / "objects")
    reopened_inbox = Inbox(spark, str(tmp_path), "log_archives")
    reopened_inbox.deliver(archives_df)
    assert len(read_tree(tmp_path / "objects")) > len(previous_files)
    reopened_inbox.clear(
        spark.read.parquet(f"{tmp_path}/notices"), archives_df.select("archive_name")
    )
    assert reopened_inbox.waiting().isEmpty()
    assert read_tree(tmp_path / "objects") == previous_files
