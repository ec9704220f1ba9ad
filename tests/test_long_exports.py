"""Tests that reading export files in parts matches whole-file reads. The malformed rows are synthetic."""

import re

import pytest

from kerbline.layout import curated_fields
from kerbline.operators import exports
from kerbline.plans import exports as jobs
from kerbline.plans import load
from kerbline.queries.exports import ADDED_COLUMN_COUNT, BASELINE, CANDIDATE
from kerbline.queries.period import FIRST_DAY, LAST_DAY
from kerbline.sinks.warehouse import CatalogTable
from kerbline.sources import folders
from tests.brute import expected_rows
from tests.oddities import export_body
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    get_executed_plan,
    collect_rows,
    settings,
    write_tree,
)
from tests.test_large_files import NO_BROADCAST_CONF

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 4096,
    "spark.sql.files.openCostInBytes": 1,
}


def read_in_parts(spark, folder):
    with pytest.MonkeyPatch.context() as patch, settings(spark, SMALL_SPLITS_CONF):
        patch.setattr(folders, "PART_LINES", 2)
        return folders.read_export_parts(spark, folder, split_bytes=200)


@pytest.fixture(scope="module")
def parts(spark, odd, tmp_path_factory):
    bodies = {
        f"{row['folder']}/{row['file_name']}": row["body"] for row in odd.export_files
    }
    parts = read_in_parts(spark, write_tree(tmp_path_factory.mktemp("exports"), bodies))
    assert parts.where("rows_before > 0").count() > 5
    return parts


def test_combine_count_and_compare_on_parts_match_whole_file_results(
    parts, odd, tmp_path
):
    combined = jobs.combine_exports(
        parts, ["Curated", f"{FIRST_DAY} - {LAST_DAY}"], f"{tmp_path}/combined"
    )
    assert_same_rows(combined, expected_rows("combine_exports", odd))
    assert_same_rows(
        exports.reconcile_counts(parts), expected_rows("reconcile_export_counts", odd)
    )
    runs = [parts.where(parts.folder == run) for run in (BASELINE, CANDIDATE)]
    assert_same_rows(
        exports.compare_shapes(*runs, ADDED_COLUMN_COUNT),
        expected_rows("compare_export_folders", odd),
    )
    assert_same_rows(exports.diff_rows(*runs), expected_rows("diff_export_rows", odd))


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST_CONF])
def test_loading_parts_matches_whole_file_results(spark, parts, odd, tmp_path, joins):
    table = CatalogTable(f"parts_{len(joins)}", "records", f"{tmp_path}/warehouse")
    with settings(spark, joins):
        loaded_count = load.load_exports(parts, table, f"{tmp_path}/rejected")
    assert_same_rows(table.read(spark), expected_rows("load_exports", odd))
    assert loaded_count == len(expected_rows("load_exports", odd))
    assert len(read_csv_rows(tmp_path / "rejected")) == len(
        expected_rows("rejected_exports", odd)
    )


def test_upgrading_parts_matches_whole_file_results_and_reports_skipped_files_once(
    parts, odd, tmp_path
):
    upgraded = jobs.upgrade_legacy_exports(parts, f"{tmp_path}/new")
    assert_same_rows(upgraded, expected_rows("upgrade_legacy_exports", odd))
    skipped_files = [
        (row["folder"], row["file_name"])
        for row in read_csv_rows(tmp_path, "new-reports/*/not_upgraded/*.csv")
    ]
    assert skipped_files and len(skipped_files) == len(set(skipped_files))


def test_validation_rejects_file_on_first_error_in_any_part_without_python_udfs(
    spark, tmp_path
):
    header, *rows = export_body(range(9)).splitlines()
    malformed_body = "\n\r\n".join(
        ["", header, *rows[:5], "cut,short", *rows[5:], "again"]
    )
    parts = read_in_parts(
        spark,
        write_tree(
            tmp_path, {"faulty.csv": malformed_body, "sound.csv": export_body(range(9))}
        ),
    )
    validation_df = exports.check_files(parts).select(
        "file_name", "row_count", "reason"
    )
    assert not re.search("Python|Arrow", get_executed_plan(validation_df))
    assert sorted(map(tuple, validation_df.collect())) == [
        ("faulty.csv", 11, "row 6: wrong number of cells"),
        ("sound.csv", 9, None),
    ]
    assert {
        row["file_name"] for row in collect_rows(exports.filter_valid_files(parts))
    } == {"sound.csv"}


def test_rows_match_across_encodings_line_endings_and_split_sizes(spark, tmp_path):
    text = (
        "\ufeffRoute,Lat\r\n"
        + "".join(f"é 🚌 {n},{n}\r\n" + "\r\n" * (n % 4) for n in range(30))
        + "last,30\r"
    )
    bodies = {
        f"{codec}.csv": text.encode(codec)
        for codec in ("utf-8", "utf-16-le", "utf-16-be")
    }
    bodies["_hidden.csv"] = text
    folder = write_tree(tmp_path, bodies | {"blank.csv": "\n" * 300, "empty.csv": ""})
    expected = [
        {
            "file_name": name,
            "row_no": n + 1,
            "route": f"é 🚌 {n}" if n < 30 else "last",
            "lat": str(n),
        }
        for name in bodies
        for n in range(31)
    ]
    for files in (
        folders.read_export_parts(spark, folder),
        read_in_parts(spark, folder),
    ):
        assert_same_rows(
            exports.parse_text_rows(files, curated_fields()).select(*expected[0]),
            expected,
        )
        counts = {
            row["file_name"]: row["row_count"]
            for row in collect_rows(exports.get_file_shapes(files))
        }
        assert counts == dict.fromkeys(bodies, 31) | {"blank.csv": 0, "empty.csv": 0}


def test_drop_column_rejects_file_parts(parts):
    with pytest.raises(ValueError, match="whole files"):
        exports.drop_column(parts)
