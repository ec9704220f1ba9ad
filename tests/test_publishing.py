"""Tests for the output files and tracking tables of the automated pipelines and the legacy export upgrade."""

from datetime import datetime, timedelta

import pytest

from kerbline.cli import main
from kerbline.plans.exports import upgrade_legacy_exports
from kerbline.sinks.store import Store
from kerbline.sources import folders
from kerbline.streaming import files
from kerbline.streaming.arrivals import Inbox
from tests.brute.files import GPS_HEADERS, HEADER_TYPES
from tests.oddities import export_body, log_line, make_zip
from tests.support import read_csv_rows, read_tree, make_df, collect_rows, write_tree
from tests.test_streaming import FailBeforeCommitStore, expect_injected_failure

STEM = "OnboardLog0000481240424"
LOG = f"{STEM}.txt"
SHEET = "sheets/yard_2024-04-24.csv"
SHEET_HEADER = "Actual PO,Actual PI,Bus,Operator,Route,UTS Depot\n"
LEGACY_HEADERS = [name for name in HEADER_TYPES if name not in GPS_HEADERS]


def make_steady_drive_log(start_hour, seconds):
    """Return the log text for a bus driving at constant speed, starting on the given hour."""
    start = datetime(2024, 4, 24, start_hour)
    lines = (
        log_line(start + timedelta(seconds=n), lat=f"{41.3 + n * 0.00008:.5f}")
        for n in range(seconds)
    )
    return "".join(f"{line}\r\n" for line in lines)


def count_data_rows(folder):
    return {
        name.removeprefix(f"{STEM}-"): body.count(b"\n") - 1
        for name, body in read_tree(folder).items()
    }


def stored(spark, table, *columns):
    return sorted(
        tuple(row.values())
        for row in collect_rows(Store(spark, "store").read(table).select(*columns))
    )


@pytest.fixture(autouse=True)
def work_folder(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(
        write_tree(tmp_path, {"depots.csv": "code,depot,division\nAA,DEPOT A,Harbor\n"})
    )


def test_late_older_upload_adds_only_missing_files(spark):
    write_tree(
        ".", {SHEET: SHEET_HEADER + "9:00,11:00,481,1,K1,AA\n11:30,13:00,481,2,K1,AA\n"}
    )
    inbox = Inbox(spark, "inbox", "log_archives")
    depots_df = folders.read_depots(spark, "depots.csv")

    def deliver_uploads(day, bodies):
        modified_at = datetime(2024, 4, day)
        uploads = [
            {"archive_name": name, "modified_at": modified_at, "body": body}
            for name, body in bodies.items()
        ]
        inbox.deliver(make_df(spark, uploads, inbox.schema))

    def run_stream(store_class):
        sheets_df = folders.read_sheets(spark, "sheets")
        return files.publish_arriving_uploads(
            inbox, lambda: sheets_df, depots_df, "out", store_class(spark, "store")
        )

    deliver_uploads(26, {"a.zip": make_zip((LOG, make_steady_drive_log(10, 5)))})
    with expect_injected_failure():
        run_stream(FailBeforeCommitStore)
    older_zip = make_zip(
        (LOG, make_steady_drive_log(10, 9) + ">\n" + make_steady_drive_log(12, 7)),
        (STEM, make_steady_drive_log(10, 3)),
    )
    deliver_uploads(
        25, {"a.zip": older_zip, "cut.zip": older_zip[:50], "note.txt": b""}
    )
    published_df = run_stream(Store).select(
        "file_name", "operator_no", "delivery_no", "row_count"
    )

    assert sorted(map(tuple, published_df.collect())) == [
        (STEM, "1", 1, 2),
        (LOG, "1", 2, 4),
        (LOG, "2", 1, 6),
    ]
    assert count_data_rows("out") == {
        "1-curated.csv": 4,
        "1-curated~2.csv": 2,
        "2-curated.csv": 6,
    }
    assert stored(spark, "quarantine", "file_name", "line_no", "reason") == [
        (LOG, 10, "marker")
    ]
    assert stored(spark, "not_extracted", "outcome") == [("skipped",), ("unreadable",)]


def test_reupload_overwrites_published_file(spark):
    write_tree(".", {SHEET: SHEET_HEADER + "9:00,11:00,481,1,K1,AA\n"})
    for seconds in (9, 5):
        write_tree(
            "share", {f"{LOG}.zip": make_zip((LOG, make_steady_drive_log(10, seconds)))}
        )
        main("watch-uploads share sheets depots.csv out store".split())
        assert count_data_rows("out") == {"1-curated.csv": seconds - 1}
    assert stored(spark, "deliveries", "file_name") == [(LOG,), (LOG,)]


def test_upgraded_file_has_full_header():
    main(
        [
            "upgrade",
            write_tree("old", {"a.csv": export_body([1], LEGACY_HEADERS)}),
            "new",
        ]
    )
    assert [list(row) for row in read_csv_rows("new")] == [list(HEADER_TYPES)]


def test_log_is_pending_until_sheet_arrives_and_rejected_version_leaves_no_rows(spark):
    write_tree(
        ".",
        {f"logs/{LOG}": make_steady_drive_log(10, 5) + make_steady_drive_log(12, 7)},
    )

    def run_watcher(shifts):
        write_tree(".", {SHEET: SHEET_HEADER + shifts})
        main("watch-warehouse logs sheets depots.csv out store records".split())
        return dict(
            Store(spark, "store")
            .read("records")
            .groupBy("operator_no")
            .count()
            .collect()
        )

    assert run_watcher("") == {}
    assert stored(spark, "waiting", "file_name") == [(LOG,)]
    morning_shifts = "9:00,11:00,481,1,K1,AA\n9:00,11:00,481,2,K1,AA\n"
    assert run_watcher(morning_shifts) == {"1": 4, "2": 4}
    assert stored(spark, "waiting", "file_name") == []
    assert run_watcher(
        morning_shifts + '11:30,13:00,481,1,K1,AA\n11:30,13:00,481,2,"K1,K2",AA\n'
    ) == {"1": 6}
    assert stored(spark, "rejected", "operator_no", "reason") == [
        ("2", "row 1: wrong number of cells")
    ]
    assert count_data_rows("out") == {"1-curated.csv": 6, "2-curated.csv": 6}


def test_target_table_cannot_use_reserved_name():
    with pytest.raises(ValueError, match="cannot be named"):
        main("watch-warehouse logs sheets depots.csv out store waiting".split())


def test_upgrade_classifies_only_valid_readings_and_reports_skipped_files(spark):
    def make_csv_line(second, **overrides):
        return export_body([second], LEGACY_HEADERS, **overrides).splitlines(
            keepends=True
        )[1]

    braking_lines = [
        make_csv_line(2, Lat="41.00018", G_Force_g="-0.9", Route='"K1"'),
        make_csv_line(0, Lat="41"),
        make_csv_line(1, Lat=""),
        make_csv_line(1, Lat="41.00016"),
        make_csv_line(2, Lat="50", G_Force_g="-0.9"),
        make_csv_line(3, Lat="41.0009", G_Force_g=""),
        make_csv_line(4, Lat="1e308"),
        make_csv_line(5, Lat="-1e308"),
    ]
    bodies = {
        "week/a.csv": export_body([], LEGACY_HEADERS) + "".join(braking_lines),
        "empty.csv": export_body([], LEGACY_HEADERS[::-1]),
        "full.csv": export_body([1]),
        "other.csv": "x\n1\n",
        "unfit.csv": export_body([1], LEGACY_HEADERS, Speed="x"),
    }
    rows = collect_rows(
        upgrade_legacy_exports(
            folders.read_exports(spark, write_tree("old", bodies)), "new"
        ).sort("row_no")
    )

    assert [row["map_grouping_unique"] for row in rows[:6]] == [
        "Harsh Braking",
        *["None"] * 5,
    ]
    assert [row["row_no"] for row in rows[:6] if row["gps_speed"] is None] == [3, 5]
    assert rows[0]["route"] == '"K1"'
    assert count_data_rows("new") == {"week/a.csv": 8, "empty.csv": 0}
    assert read_tree("new")["empty.csv"].decode() == export_body([])
    assert b"NaN" not in read_tree("new")["week/a.csv"]
    assert {
        row["file_name"]: row["reason"]
        for row in read_csv_rows("new-reports", "*/not_upgraded/*.csv")
    } == {
        "full.csv": "has the full layout already",
        "other.csv": "unknown layout",
        "unfit.csv": "row 1: Speed is no double",
    }
