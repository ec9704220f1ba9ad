"""Tests for the files and tables written by the batch jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from kerbline.operators.exports import reconcile_counts
from kerbline.operators.ordered import MAX_GROUP_ROWS_SETTING
from kerbline.plans import audit, curate, exports, ingest, load
from kerbline.sinks.parquet import write_by_day
from kerbline.sinks.store import Store
from kerbline.sinks.warehouse import CatalogTable
from kerbline.sources.tables import SCHEMAS, read_curated_days, read_table, read_tables
from tests.brute import expected_rows, files
from tests.brute.basics import group_rows, select_columns
from tests.oddities import NOON, WEEK, make_zip
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    read_tree,
    make_df,
    get_executed_plan,
    collect_rows,
    settings,
    write_tree,
)

PERIOD = date(2024, 4, 24), date(2024, 4, 30)
LOG = "OnboardLog0000481240424"


@pytest.fixture
def table(spark, odd):
    return lambda name: read_table(spark, odd.folder, name)


@pytest.fixture
def inputs(spark, odd):
    return read_tables(spark, odd.folder, "log_lines", "yard_rows", "depots")


def assert_quarantines_unparsed_lines(quarantine_df, odd):
    assert_same_rows(quarantine_df, expected_rows("quarantined_lines", odd))


def test_selected_archives_are_copied_per_depot(table, odd, tmp_path):
    ingest.select_archives(
        table("log_archives"), table("fleet_lists"), *PERIOD, str(tmp_path / "out")
    )
    written = read_tree(tmp_path)
    bodies = {archive["archive_name"]: archive["body"] for archive in odd.log_archives}
    selected = expected_rows("select_archives", odd)
    assert len(written) == len(selected)
    assert all(
        path.startswith("out/") and body == bodies[path.split("/")[2]]
        for path, body in written.items()
    )
    assert {
        f"out/AA/{row['archive_name']}" for row in selected if row["list_depot"] == "AA"
    } <= written.keys()
    ingest.select_archives(
        table("log_archives"), table("fleet_lists"), *PERIOD, str(tmp_path / "out")
    )
    assert read_tree(tmp_path) == written


def test_split_by_name_routes_every_file_to_its_destination(table, odd, tmp_path):
    ingest.set_aside_archives(
        table("log_archives"), "240430", f"{tmp_path}/kept", f"file://{tmp_path}/extra"
    )
    destinations = {
        row["archive_name"]: row["destination"]
        for row in expected_rows("set_aside_archives", odd)
    }
    assert read_tree(tmp_path) == {
        f"{destinations[row['archive_name']]}/{row['archive_name']}": row["body"]
        for row in odd.log_archives
    }


def test_extracts_latest_member_per_name(table, odd, tmp_path):
    ingest.extract_archives(table("log_archives"), str(tmp_path / "logs"))
    written = read_tree(tmp_path / "logs")
    latest = {
        name: members[-1]["content"]
        for name, members in files.deliveries(odd.log_archives).items()
    }
    assert sorted(written.values()) == sorted(latest.values())
    assert latest.keys() - written.keys() == {
        "../escape.txt",
        "/root.txt",
        "n" * 300,
        "diag",
    }
    assert all(written[name] == latest[name] for name in latest.keys() & written.keys())
    assert sorted(path.name for path in tmp_path.iterdir()) == ["logs", "logs-reports"]

    unextracted = [
        row
        for row in expected_rows("stream_extract_archives", odd)
        if row["outcome"] != "extracted"
    ]
    reported = read_csv_rows(tmp_path / "logs-reports", "*/not_extracted/*.csv")
    assert_same_rows(
        *(
            [select_columns(row, "archive_name outcome") for row in rows]
            for rows in (reported, unextracted)
        )
    )
    ingest.extract_archives(table("log_archives"), str(tmp_path / "logs"))
    assert read_tree(tmp_path / "logs") == written


def test_members_are_renamed_only_when_their_path_is_unavailable(spark, tmp_path):
    long_path = "/".join(["n" * 200] * 2)
    expected_paths = {
        "./a.txt": "a.txt",
        "b\\c.txt": "b\\c.txt",
        "d//./e.txt": "d/e.txt",
        "f": "f",
        long_path: long_path,
    }
    body = make_zip(*((name, name) for name in [*expected_paths, "./f"]))
    archive = {"archive_name": "a.zip", "modified_at": NOON, "body": body}
    ingest.extract_archives(
        make_df(spark, [archive], SCHEMAS["log_archives"]), str(tmp_path / "logs")
    )
    written = {
        content.decode(): path for path, content in read_tree(tmp_path / "logs").items()
    }
    assert "~" in written.pop("./f")
    assert written == expected_paths


def test_versioned_extraction_writes_one_file_per_version(table, tmp_path):
    versions = ingest.extract_archives_versioned(
        table("log_archives"), str(tmp_path / "logs")
    )
    written = read_tree(tmp_path / "logs")
    assert len(written) == versions.where("outcome != 'skipped'").count()
    contents = [
        written[f"{LOG}{suffix}.txt"] for suffix in ("", "~v1", "~v2", "~v3", "~v1~v0")
    ]
    assert contents == [
        b"first\r\nsecond",
        b"new\r\n",
        b"new\r\n",
        b"first\nsecond",
        b"a\rb",
    ]


def test_curate_logs_writes_records_quarantine_and_unmatched_dates(
    spark, inputs, odd, tmp_path
):
    curate.curate_logs(*inputs, str(tmp_path / "run"))
    stored_df = spark.read.parquet(f"{tmp_path}/run/curated")
    assert stored_df.columns == [
        "file_name",
        "row_id",
        *map(files.column_of, files.HEADER_TYPES),
        "log_date",
    ]
    records = expected_rows("curate_logs", odd)
    assert_same_rows(
        stored_df, [row | {"log_date": row["ts"].date()} for row in records]
    )
    # Add a corrupt file to another date partition to verify partition pruning.
    write_tree(
        tmp_path, {"run/curated/log_date=2023-01-01/damaged.parquet": "no table"}
    )
    single_day_df = read_curated_days(
        spark, f"{tmp_path}/run/curated", PERIOD[0], PERIOD[0]
    )
    assert "PartitionFilters: [isnotnull(log_date" in get_executed_plan(single_day_df)
    assert_same_rows(
        single_day_df, [row for row in records if row["ts"].date() == PERIOD[0]]
    )
    assert_quarantines_unparsed_lines(
        spark.read.parquet(f"{tmp_path}/run/quarantine"), odd
    )
    unmatched = expected_rows("unmatched_log_dates", odd)
    assert_same_rows(
        read_csv_rows(tmp_path / "run/unmatched_dates"),
        [{k: str(v or "") for k, v in row.items()} for row in unmatched],
    )
    with pytest.raises(FileExistsError):
        curate.curate_logs(*inputs, str(tmp_path / "run"))


@pytest.mark.parametrize(("n_days", "files_per_day"), [(3, 4), (20, 1)])
def test_write_by_day_repartitions_only_for_long_date_ranges(
    spark, tmp_path, n_days, files_per_day
):
    records = spark.range(0, 400, 1, 4).selectExpr(
        f"to_timestamp_ntz(date_from_unix_date(int(id % {n_days}))) AS ts"
    )
    assert write_by_day(records, f"{tmp_path}/[out]", n_days).count() == 400
    assert len(list(tmp_path.rglob("*.parquet"))) == n_days * files_per_day


@pytest.mark.parametrize(
    "version", ["curate_logs_framework_only", "curate_logs_module_fill"]
)
def test_legacy_jobs_write_one_csv_folder_per_log_and_operator(
    spark, inputs, odd, tmp_path, version
):
    getattr(curate, version)(*inputs, str(tmp_path / "run"))
    written = [read_csv_rows(folder) for folder in (tmp_path / "run/curated").iterdir()]
    expected = group_rows(
        expected_rows(version, odd), "file_name", "operator_no"
    ).values()
    assert sorted(
        sorted((row["Operator"], row["DateTime"]) for row in rows) for rows in written
    ) == sorted(
        sorted((row["operator_no"], str(row["ts"])) for row in rows)
        for rows in expected
    )
    assert_quarantines_unparsed_lines(
        spark.read.parquet(f"{tmp_path}/run/quarantine"), odd
    )


def test_legacy_job_output_is_independent_of_max_group_rows(spark, inputs, tmp_path):
    curate.curate_logs_module_fill(*inputs, str(tmp_path / "usual"))
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 100}):
        curate.curate_logs_module_fill(*inputs, str(tmp_path / "split"))
    written = read_tree(tmp_path / "usual/curated")
    assert max(body.count(b"\n") for body in written.values()) > 100
    assert read_tree(tmp_path / "split/curated") == written


def test_parse_logs_quarantines_unparsed_lines(spark, table, odd, tmp_path):
    curate.parse_logs(table("log_lines"), f"{tmp_path}/quarantine")
    assert_quarantines_unparsed_lines(spark.read.parquet(f"{tmp_path}/quarantine"), odd)


def test_publish_reports_unloadable_files(inputs, tmp_path):
    lines, yard_rows, depots = inputs
    yard_rows = yard_rows.withColumn(
        "route", F.expr("if(bus = '1527', 'K1,K2', route)")
    )
    curate.publish_operator_files(lines, yard_rows, depots, str(tmp_path / "out"))
    bodies = {name: body.decode() for name, body in read_tree(tmp_path / "out").items()}
    loaded = {
        name: files.loaded_rows({"folder": "", "file_name": "", "body": body})
        for name, body in bodies.items()
    }
    rejected = {name for name, rows in loaded.items() if rows is None}
    assert (
        any('"K1,K2"' in bodies[name] for name in rejected)
        and rejected != bodies.keys()
    )
    assert {
        row["path"]
        for row in read_csv_rows(tmp_path / "out-reports", "*/unloadable/*.csv")
    } == rejected


def test_published_files_round_trip_to_curated_rows(spark, sample, tmp_path):
    published = expected_rows("publish_operator_files", sample)
    (tmp_path / published[0]["export_name"]).write_text("left by an earlier run")
    curate.publish_operator_files(
        *read_tables(spark, sample.folder, "log_lines", "yard_rows", "depots"),
        str(tmp_path),
    )
    written = read_tree(tmp_path)
    records = group_rows(expected_rows("curate_logs", sample), "file_name", "row_id")
    assert sorted(written) == sorted(file["export_name"] for file in published)
    columns = " ".join(map(files.column_of, files.HEADER_TYPES))
    for file in published:
        body = written[file["export_name"]].decode()
        assert body.startswith(",".join(files.HEADER_TYPES) + "\n")
        loaded = files.loaded_rows({"folder": "", "file_name": "", "body": body})
        trip_rows = enumerate(records[file["file_name"], file["row_id"]], 1)
        assert_same_rows(
            [select_columns(row, f"row_no {columns}") for row in loaded],
            [{"row_no": n, **select_columns(row, columns)} for n, row in trip_rows],
        )


def test_backfill_updates_only_matched_logs_and_is_idempotent(
    spark, inputs, odd, tmp_path
):
    lines, yard_rows, depots = inputs
    store = Store(spark, str(tmp_path))
    with store.commit():
        curate.curate_into(
            store, lines, yard_rows.where("bus IS DISTINCT FROM '1527'"), depots
        )
    for _ in range(2):
        curate.backfill_late_shifts(
            store, lines, yard_rows, yard_rows.where("bus = '1527'"), depots
        )
        assert {
            row["file_name"][10:17]
            for row in collect_rows(store.last_change("log_dates"))
        } == {"0001527"}
        assert_same_rows(store.read("curated"), expected_rows("curate_logs", odd))
    assert_quarantines_unparsed_lines(store.read("quarantine"), odd)


def test_audit_findings_round_trip_through_csv(table, tmp_path):
    findings = collect_rows(
        audit.audit_line_dates(table("log_lines"), "2024-04-25", str(tmp_path / "out"))
    )
    assert not any(row["line_content"].startswith("2024-04-25") for row in findings)
    expected = [
        {
            "File": row["file_name"],
            "Line Number": str(row["line_no"]),
            "Line Content": row["line_content"],
        }
        for row in findings
    ]
    assert_same_rows(read_csv_rows(tmp_path / "out"), expected)


def test_distinct_bad_lines_are_written_in_order(table, odd, tmp_path):
    audit.list_distinct_bad_lines(table("log_lines"), "2024-04-", str(tmp_path / "out"))
    text = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("out/*.txt"))
    ).decode()
    assert text == "".join(
        row["line_content"] + "\n" for row in expected_rows("distinct_bad_lines", odd)
    )


def test_failed_files_and_warnings_are_reported(table, odd, tmp_path):
    audit.report_failed_files(table("log_lines"), str(tmp_path))
    failure_reasons = {
        log["file_name"]: log["reason"]
        for log in expected_rows("failed_file_report", odd)
        if log["reason"]
    }
    assert {
        row["file_name"]: row["reason"]
        for row in read_csv_rows(tmp_path / "failed_files")
    } == failure_reasons
    counts = sorted(
        (row["expected_fields"], row["seen_fields"])
        for row in read_csv_rows(tmp_path / "warnings")
    )
    assert counts == [("16", "17"), ("16", "17"), ("16", "19"), ("16", "46")]


def test_combined_export_contains_all_rows_with_unified_header(table, odd, tmp_path):
    exports.combine_exports(
        table("export_files"), ["Curated", WEEK], str(tmp_path / "out")
    )
    headers = [*files.HEADER_TYPES, "DateTime Backup"]
    expected = [
        {name: row[files.column_of(name)] or "" for name in headers}
        for row in expected_rows("combine_exports", odd)
    ]
    assert_same_rows(read_csv_rows(tmp_path / "out"), expected)


def test_empty_delivery_produces_zero_totals_and_empty_export(table, tmp_path):
    empty_df = table("export_files").where("folder = 'none'")
    counts = collect_rows(
        reconcile_counts(empty_df).select("grain", "file_count", "row_count")
    )
    assert counts == [{"grain": "total", "file_count": 0, "row_count": 0}]
    assert exports.combine_exports(empty_df, [], str(tmp_path / "out")).isEmpty()


def test_drop_backup_column_preserves_folder_and_file_names(table, odd, tmp_path):
    exports.drop_backup_column(table("export_files"), str(tmp_path))
    expected = expected_rows("drop_backup_column", odd)
    assert read_tree(tmp_path) == {
        f"{row['folder']}/{row['file_name']}": row["body"].encode() for row in expected
    }


def test_load_appends_rows_and_reports_rejected_files(spark, table, odd, tmp_path):
    target = CatalogTable("appended", "records", f"{tmp_path}/the warehouse")
    rows = expected_rows("load_exports", odd)
    for run in ("first", "second"):
        assert load.load_exports(
            table("export_files"), target, str(tmp_path / run)
        ) == len(rows)
    assert_same_rows(spark.table("appended.records"), rows * 2)
    rejected = read_csv_rows(tmp_path / "first")
    assert len(rejected) == sum(
        files.loaded_rows(file) is None for file in odd.export_files
    )
    reasons = {row["file_name"]: row["reason"] for row in rejected}
    assert reasons["twice.csv"] == "unknown layout"
    assert reasons["cut.csv"] == "row 2: wrong number of cells"
    assert reasons["misfit0.csv"] == "row 2: Speed is no double"


@pytest.mark.parametrize(
    ("apply", "read", "query"),
    [
        (load.replace_files, load.current_file_rows, "replace_redelivered_exports"),
        (load.merge_rows, lambda store: store.read("rows"), "upsert_export_rows"),
    ],
)
def test_handles_out_of_order_and_duplicate_deliveries(
    spark, table, odd, tmp_path, apply, read, query
):
    for delivery_filter in ("folder = 'Redelivery'", "true", "folder != 'Redelivery'"):
        apply(Store(spark, str(tmp_path)), table("export_files").where(delivery_filter))
    stored_df = read(Store(spark, str(tmp_path)))
    expected = expected_rows(query, odd)
    assert set(map(files.column_of, files.HEADER_TYPES)) <= set(stored_df.columns)
    assert_same_rows(stored_df.select(*expected[0]), expected)


def test_restarted_pipeline_loads_only_missing_rows(spark, odd, tmp_path):
    inputs = read_tables(
        spark, odd.folder, "log_archives", "fleet_lists", "yard_rows", "depots"
    )
    full_table, partial_table = (
        CatalogTable("chain", name, f"{tmp_path}/warehouse")
        for name in ("whole", "stopped")
    )
    total = load.archives_to_warehouse(*inputs, *PERIOD, f"{tmp_path}/logs", full_table)
    assert total == sum(
        trip["row_count"] for trip in expected_rows("archives_to_warehouse", odd)
    )
    assert sorted(read_tree(tmp_path / "logs")) == [
        f"{LOG}.txt",
        "OnboardLog0004817240424.txt",
    ]
    assert [
        row.line
        for row in spark.read.parquet(f"{tmp_path}/logs-reports/*/quarantine").collect()
    ] == ["\ufffd" * 2]

    preloaded_df = full_table.read(spark).where("second(ts) < 20")
    partial_table.append(preloaded_df)
    # Simulate a new session without a metastore: the table's files exist but its catalog entry does not.
    spark.sql(f"DROP TABLE {partial_table.name}")
    assert (
        load.archives_to_warehouse(*inputs, *PERIOD, f"{tmp_path}/logs", partial_table)
        == total - preloaded_df.count()
    )
    assert_same_rows(partial_table.read(spark), full_table.read(spark))

    # Add a corrupt file to another date partition to verify partition pruning.
    write_tree(
        tmp_path, {"warehouse/stopped/log_date=2023-01-01/damaged.parquet": "no table"}
    )
    spark.sql(f"DROP TABLE {partial_table.name}")
    assert (
        load.archives_to_warehouse(*inputs, *PERIOD, f"{tmp_path}/logs", partial_table)
        == 0
    )
