"""Tests for reading raw files from folders. The corrupt data is synthetic."""

import hashlib
import io
import random
import re
import zipfile
from datetime import date, datetime

import pytest

from kerbline import storage
from kerbline.operators.archives import summarize_archive_outcomes
from kerbline.operators.exports import filter_by_folder
from kerbline.operators.shifts import build_shift_windows
from kerbline.plans import ingest
from kerbline.sources import decoding, folders, zips
from kerbline.sources.files import MAX_SCANNED_FILES_SETTING
from kerbline.sources.tables import SCHEMAS
from kerbline.storage import Folder
from tests.brute import expected_rows
from tests.brute.files import decoded_lines
from tests.oddities import NOON, make_zip
from tests.support import (
    assert_same_rows,
    read_tree,
    make_df,
    get_executed_plan,
    collect_rows,
    settings,
    write_tree,
)

LOG = "OnboardLog0000481240424.txt"


def test_logs_are_numbered_and_decoded(spark, tmp_path):
    logs = {
        LOG: b"a\r\n\n>\xff\nlast",
        "two words+1%.txt": "é\n🚌\n".encode("utf-16"),
        "bom.txt": b"\xef\xbb\xbfx\n",
    }
    expected = [
        {"file_name": name, "bus": "0000481" if name == LOG else "", **line}
        for name, content in logs.items()
        for line in decoded_lines(content)
    ]
    write_tree(tmp_path / "Unpacked AA", logs)
    write_tree(tmp_path / "Other", {"ignored.txt": "x"})
    assert_same_rows(
        folders.read_logs(spark, f"{tmp_path}/Unpacked*").drop("arrived_at"), expected
    )


@pytest.mark.parametrize("split_bytes", [500, folders.SPLIT_BYTES])
def test_split_and_whole_file_log_reads_match_across_encodings(
    spark, tmp_path, split_bytes
):
    # In UTF-16, the line feed byte sequence also occurs across the boundaries of these characters.
    text = (
        "".join(f"line {n} ĀਊĀ 🚌\r\n" * (n % 3) + "\n" for n in range(300))
        + "x" * 2000
        + "\nend"
    )
    logs = {
        f"{codec} +.txt": f"﻿{text}".encode(codec)
        for codec in ("utf-8", "utf-16-le", "utf-16-be")
    }
    logs |= {"small.txt": b"x\ny", "_hidden.txt": b"x" * 499 + b"\n", "empty.txt": b""}
    lines = folders.read_logs(spark, write_tree(tmp_path, logs), split_bytes).drop(
        "arrived_at", "bus"
    )
    assert_same_rows(
        lines,
        [
            {"file_name": name, **line}
            for name in logs
            for line in decoded_lines(logs[name])
        ],
    )


@pytest.mark.parametrize(
    "content",
    [b"", b"\n", b"ab\n\n\ncdefgh\r\nij", b"abc\nd\n", "a\nbcdé\n\n".encode("utf-16")],
)
def test_text_chunks_end_at_line_boundaries(monkeypatch, content):
    monkeypatch.setattr(decoding, "PIECE_CHARACTERS", 3)
    chunks = decoding.iter_text_chunks(io.BytesIO(content))
    numbered_lines = (
        line
        for chunk in chunks
        for line in enumerate(chunk["piece"].split("\n"), chunk["first_line_no"])
    )
    assert [
        {"line_no": line_no, "line": line} for line_no, line in numbered_lines
    ] == decoded_lines(content)


def test_first_line_hash_handles_line_ending_at_chunk_boundary(spark):
    first_line = b"x" * (zips.CHUNK_BYTES - 1)
    archive = {
        "archive_name": "a.zip",
        "modified_at": NOON,
        "body": make_zip(("a", first_line + b"\r\nmore"), ("b", first_line)),
    }
    members = collect_rows(
        zips.archive_contents(make_df(spark, [archive], SCHEMAS["log_archives"]))
    )
    assert [member["first_line_sha256"] for member in members] == [
        hashlib.sha256(first_line).hexdigest()
    ] * 2


@pytest.mark.parametrize(("held_bytes", "openings"), [(6, 1), (5, 2)])
def test_small_members_are_decompressed_once_and_large_members_are_not_buffered(
    monkeypatch, held_bytes, openings
):
    archive = zipfile.ZipFile(io.BytesIO(make_zip(("a", "1\n2\n"), ("b", "3\n"))))
    opened_entries = []
    monkeypatch.setattr(zips, "HELD_BYTES", held_bytes)
    monkeypatch.setattr(
        archive,
        "open",
        lambda entry, original_open=archive.open: opened_entries.append(entry)
        or original_open(entry),
    )
    rows = zips._decode_members(archive, zips._list_members(archive))
    assert [row.get("piece") for row in rows] == [None, "1\n2", None, "3"]
    assert [entry.filename for entry in opened_entries] == ["a", "b"] * openings


def test_each_sheet_is_parsed_with_its_own_header(spark, tmp_path):
    sheets = {
        "yard_2024-04-24.csv": "\ufeffUnscheduled PO ,Actual PO,Actual PI,Bus,Operator,Route,UTS Depot,PO Depot \r\n"
        ',22:00,1:30,481,7,"K,""1""",AA,BB\r\n'
        "X,9:00,10:00,481,8,K1,AA,BB\r\n",
        "yard_2024-04-26.csv": "Note,Route,Operator,Bus,Actual PI,Actual PO\n"
        '"two\nlines",K2,9,482.0,10:00,9:00\n\ncut,K3',
        "yard_2024-04-27.csv": "\n",
        "undated.csv": "Bus\n1\n",
    }
    yard_rows = folders.read_sheets(spark, write_tree(tmp_path, sheets))
    assert yard_rows.dtypes == spark.createDataFrame([], SCHEMAS["yard_rows"]).dtypes
    assert [row["po_depot"] for row in collect_rows(yard_rows.orderBy("row_id"))] == [
        "BB",
        "BB",
        None,
        None,
    ]
    shifts = (
        build_shift_windows(yard_rows)
        .orderBy("row_id")
        .select("service_date", "bus_id", "route", "uts_depot", "pull_in")
    )
    assert list(map(tuple, shifts.collect())) == [
        (date(2024, 4, 24), 481, 'K,"1"', "AA", datetime(2024, 4, 25, 1, 30)),
        (date(2024, 4, 26), 482, "K2", None, datetime(2024, 4, 26, 10)),
    ]


def test_fleet_list_depot_is_parsed_from_file_name(spark, tmp_path):
    fleet_lists = {
        "Buses for AA Depot.csv": 'Vehicle,Model\n481,"Town, 40"\nTBD,x\n',
        "north.csv": "Number\n7\n",
    }
    fleet_df = folders.read_fleet_lists(spark, write_tree(tmp_path, fleet_lists))
    assert sorted(map(tuple, fleet_df.collect())) == [
        ("481", "AA"),
        ("7", "north"),
        ("TBD", "AA"),
    ]


def test_listing_includes_empty_files(spark, tmp_path):
    write_tree(
        tmp_path, {"Run 1/a b.csv": "x\n", "Run 1/empty.csv": "", "Run 2/a b.csv": "y"}
    )
    exports = folders.read_exports(spark, str(tmp_path)).drop("written_at")
    assert sorted(map(tuple, exports.collect())) == [
        ("Run 1", "a b.csv", "x\n"),
        ("Run 1", "empty.csv", ""),
        ("Run 2", "a b.csv", "y"),
    ]
    ingest.set_aside_archives(
        folders.read_share(spark, f"{tmp_path}/Run 1"),
        "",
        f"{tmp_path}/kept",
        f"{tmp_path}/no",
    )
    assert read_tree(tmp_path / "kept") == {"a b.csv": b"x\n", "empty.csv": b""}


def test_listing_includes_hidden_files_and_excludes_in_progress_writes(spark, tmp_path):
    names = ["a.zip", "_b.zip", ".c.zip", "d.zip._COPYING_"]
    write_tree(tmp_path, dict.fromkeys(names, "x"))
    with Folder(str(tmp_path)).create("e.zip"):
        share = collect_rows(folders.read_share(spark, str(tmp_path)))
    assert sorted(row["archive_name"] for row in share) == sorted(names)


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        folders.read_share(spark, f"{tmp_path}/nowhere")


def test_files_filtered_out_by_name_are_not_opened(spark, tmp_path):
    excluded_paths = [
        "share/OnboardLog0000481230101.zip",
        "share/OnboardLog0000545240424.zip",
    ]
    write_tree(
        tmp_path,
        {f"share/{LOG}.zip": "x", "Curated/a.csv": "y"}
        | dict.fromkeys(excluded_paths, "z"),
    )
    fleet = spark.createDataFrame([("481", "AA")], SCHEMAS["fleet_lists"])
    day = date(2024, 4, 24)
    share = folders.read_share(spark, f"{tmp_path}/share")
    exports = folders.read_exports(spark, str(tmp_path))
    for path in excluded_paths:
        (tmp_path / path).unlink()
    ingest.select_archives(share, fleet, day, day, f"{tmp_path}/selected")
    assert read_tree(tmp_path / "selected") == {f"AA/{LOG}.zip": b"x"}
    assert [row["body"] for row in collect_rows(filter_by_folder(exports, "Cur"))] == [
        "y"
    ]


def test_small_logs_are_numbered_without_python_udfs_or_shuffle(spark, tmp_path):
    logs = {
        LOG: b"a\nb\n",
        "wide.txt": "c\nd".encode("utf-16"),
        "empty.txt": b"",
        "diag/unit.cfg": b"no log",
    }
    lines = folders.read_logs(spark, write_tree(tmp_path, logs))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(lines))
    assert sorted((row["line_no"], row["line"]) for row in collect_rows(lines)) == [
        (1, "a"),
        (1, "c"),
        (2, "b"),
        (2, "d"),
    ]


def test_native_decoding_matches_python_on_invalid_bytes(spark):
    rng = random.Random(0)
    boms = [b"", b"\xef\xbb\xbf", b"\xff\xfe", b"\xfe\xff"]
    byte_choices = b"\0\0\n\na\x80\x90\xa0\xc2\xd8\xdc\xe0\xed\xf0\xf4\xfe\xff"
    files = [
        {"no": n, "content": boms[n % 4] + bytes(rng.choices(byte_choices, k=n % 13))}
        for n in range(5000)
    ]
    lines = decoding.decode_to_lines(make_df(spark, files, "no int, content binary"))
    assert_same_rows(
        lines,
        [
            {"no": file["no"], **line}
            for file in files
            for line in decoded_lines(file["content"])
        ],
    )


def test_binary_file_scan_matches_direct_reads_in_tasks(spark, tmp_path):
    names = [
        "a.csv",
        "_b.csv",
        "1:2.csv",
        "é %20+#?.csv",
        "{x}/[y].csv",
        "day=1/c.csv",
        "_old/d.csv",
        "day=1/.e/f.csv",
    ]
    folder = write_tree(tmp_path / "runs [old] 100%", {name: name for name in names})
    scanned_df = folders.read_exports(spark, folder)
    with settings(spark, {MAX_SCANNED_FILES_SETTING: 2}):
        direct_read_df = folders.read_exports(spark, folder)
    assert "binaryFile" in get_executed_plan(
        scanned_df
    ) and "binaryFile" not in get_executed_plan(direct_read_df)
    assert_same_rows(scanned_df, direct_read_df)
    assert sorted(row["body"] for row in collect_rows(scanned_df)) == sorted(names)


def test_archives_are_streamed_and_non_zip_files_are_not_opened(spark, odd, tmp_path):
    write_tree(tmp_path, {row["archive_name"]: row["body"] for row in odd.log_archives})
    share = folders.read_share(spark, str(tmp_path))
    for path in tmp_path.iterdir():
        if path.suffix != ".zip":
            path.unlink()
    contents = zips.archive_contents(share)
    lines = zips.member_lines(share)
    assert not re.search(
        "body|content|binary", get_executed_plan(contents) + get_executed_plan(lines)
    )
    assert_same_rows(
        summarize_archive_outcomes(contents),
        expected_rows("stream_extract_archives", odd),
    )
    assert_same_rows(lines, expected_rows("archive_lines", odd))


def test_multi_gigabyte_archive_is_read_without_loading_whole_file(spark, tmp_path):
    with (tmp_path / "sparse.zip").open("wb") as archive:
        archive.seek(3 * 2**30)
        archive.write(make_zip((LOG, "last\n")))
    assert [
        row["line"]
        for row in collect_rows(
            zips.member_lines(folders.read_share(spark, str(tmp_path)))
        )
    ] == ["last"]


def test_storage_error_is_not_treated_as_corrupt_archive():
    class FailingStream(io.BytesIO):
        def size(self):
            return 100

        def read_at(self, *_):
            raise OSError("timed out on purpose")

    with pytest.raises(storage.StorageError), zips._translate_zip_errors():
        zipfile.ZipFile(io.BufferedReader(storage._SeekableReader(FailingStream())))
