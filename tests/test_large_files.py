"""Tests that splitting large logs and archives across tasks preserves results. The corrupt data is synthetic."""

import random
import re
import struct

import pytest
from pyspark import TaskContext

from kerbline.operators.archives import summarize_archive_outcomes
from kerbline.plans import ingest
from kerbline.sources import folders, zips
from kerbline.sources.files import MAX_SCANNED_FILES_SETTING
from tests.brute import expected_rows
from tests.brute.files import decoded_lines
from tests.oddities import make_zip
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    read_tree,
    get_executed_plan,
    collect_rows,
    settings,
    write_tree,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 256,
    "spark.sql.files.openCostInBytes": 1,
}
NO_BROADCAST_CONF = {
    "spark.kerbline.maxBroadcastBytes": -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def expected_log_lines(logs):
    return [
        {"file_name": name, **line}
        for name, content in logs.items()
        for line in decoded_lines(content)
    ]


def make_logs(stem, count):
    return {
        f"{stem}{n}.txt": f"{stem}\n{random.Random(n).randbytes(150).hex()}\n".encode()
        for n in range(count)
    }


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST_CONF])
def test_large_utf8_logs_are_numbered_without_python_udfs(spark, tmp_path, joins):
    logs = {
        "damaged %20+[1].txt": bytes(
            random.Random(0).choices(
                b"\0\r\n\na\x80\x90\xa0\xc2\xe0\xed\xf0\xf4", k=1100
            )
        ),
        "marked.txt": "\ufeff".encode() + "\ufeff🚌\r\n".encode() * 70,
        "feeds at split ends.txt": (b"x" * 255 + b"\n") * 2 + b"\n" * 20,
        "one line.txt": b"y" * 800,
    }
    with settings(spark, SMALL_SPLITS_CONF | joins):
        lines = folders.read_logs(
            spark, write_tree(tmp_path / "logs {old}", logs), 100
        ).drop("arrived_at", "bus")
        assert not re.search("Python|Arrow", get_executed_plan(lines))
        assert_same_rows(lines, expected_log_lines(logs))


@pytest.mark.parametrize("most", [1, 100])
def test_large_logs_unsupported_by_spark_scan_fall_back_to_direct_reads(
    spark, tmp_path, most
):
    logs = dict.fromkeys(
        ["plain.txt", "not packed.gz", "1:2.txt", ".hidden"], b"line\n" * 30
    )
    logs["wide.txt"] = ("line\n" * 30).encode("utf-16")
    with settings(spark, {MAX_SCANNED_FILES_SETTING: most}):
        lines = folders.read_logs(spark, write_tree(tmp_path, logs), 100)
    assert_same_rows(lines.drop("arrived_at", "bus"), expected_log_lines(logs))


def test_reading_archives_in_byte_ranges_preserves_rows(spark, odd, tmp_path):
    bodies = {row["archive_name"]: row["body"] for row in odd.log_archives}
    share = folders.read_share(spark, write_tree(tmp_path, bodies))
    with settings(
        spark, {zips.RANGE_BYTES_SETTING: max(map(len, bodies.values())) // 3}
    ):
        assert_same_rows(
            summarize_archive_outcomes(zips.archive_contents(share)),
            expected_rows("stream_extract_archives", odd),
        )
        assert_same_rows(zips.member_lines(share), expected_rows("archive_lines", odd))


def test_large_archive_members_are_read_exactly_once_across_tasks(spark, tmp_path):
    def tag_with_partition_id(archive, members):
        return [
            member | {"outcome": "extracted", "task": TaskContext.get().partitionId()}
            for member, _ in members
        ]

    body = make_zip(*make_logs("log", 12).items())
    share = folders.read_share(spark, write_tree(tmp_path, {"week.zip": body}))
    with settings(spark, {zips.RANGE_BYTES_SETTING: len(body) // 4}):
        rows = collect_rows(
            zips._map_uploads(
                share, tag_with_partition_id, "outcome string, member_no int, task int"
            )
        )
    assert sorted(row["member_no"] for row in rows) == list(range(1, 13))
    assert len({row["task"] for row in rows}) >= 3


def test_error_in_one_byte_range_rejects_whole_archive(spark, tmp_path):
    def make_zip_with_corrupt_last_entry(stem, field_offset, value):
        body = bytearray(make_zip(*make_logs(stem, 8).items()))
        struct.pack_into("<I", body, body.rindex(b"PK\x01\x02") + field_offset, value)
        return bytes(body)

    valid_logs = make_logs("sound", 8)
    small_logs = {"small.txt": b"x\n"}
    bodies = {
        "sound.zip": make_zip(*valid_logs.items()),
        "small.zip": make_zip(*small_logs.items()),
        "checksum.zip": make_zip_with_corrupt_last_entry("checksum", 16, 0),
        "offset.zip": make_zip_with_corrupt_last_entry("offset", 42, 10**9),
        "cut.zip": make_zip(*make_logs("cut", 8).items())[:-30],
        "folders.zip": make_zip(*((f"folder {n}/", b"") for n in range(20))),
        "notes.txt": b"x" * 5000,
    }
    share = folders.read_share(spark, write_tree(tmp_path / "share", bodies))
    with settings(spark, {zips.RANGE_BYTES_SETTING: 1200}):
        ingest.extract_archives(share, f"{tmp_path}/logs")
        contents, lines = zips.contents_and_lines(share)

    assert read_tree(tmp_path / "logs") == valid_logs | small_logs
    reported = read_csv_rows(tmp_path / "logs-reports", "*/not_extracted/*.csv")
    assert sorted((row["archive_name"], row["outcome"]) for row in reported) == [
        ("checksum.zip", "unreadable"),
        ("cut.zip", "unreadable"),
        ("folders.zip", "empty"),
        ("notes.txt", "skipped"),
        ("offset.zip", "unreadable"),
    ]
    assert_same_rows(
        lines.selectExpr("member_name AS file_name", "line_no", "line"),
        expected_log_lines(valid_logs | small_logs),
    )
    upload_keys = {
        (row["upload_no"], row["archive_name"]) for row in collect_rows(contents)
    }
    assert len(upload_keys) == len(dict(upload_keys)) == len(bodies)
