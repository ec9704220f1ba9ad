"""Physical plan checks for the queries and jobs that process the most data."""

import re
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter

from kerbline.operators import curation
from kerbline.operators.attribution import TRIP_SKEW_THRESHOLD
from kerbline.plans import curate, exports, ingest, load
from kerbline.queries import all_queries
from kerbline.runtime import BROADCAST_BYTES_SETTING
from kerbline.sinks.warehouse import CatalogTable
from kerbline.sources.tables import SCHEMAS, read_tables
from tests.brute import expected_rows
from tests.brute.logs import changed
from tests.support import assert_same_rows, make_df, settings

SLOW_OPERATORS = re.compile(
    "CartesianProduct|NestedLoop|EvalPython|MapIn|SinglePartition"
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "sorts"),
    [("clean_trips", 1), ("best_reading_per_second", 2), ("module_fill_readings", 2)],
)
def test_per_trip_and_per_log_queries_shuffle_once(spark, sample, plan_of, name, sorts):
    plan = plan_of(all_queries()[name](spark, sample.folder))
    assert (plan.count("Exchange "), plan.count("- Sort [")) == (1, sorts)
    assert not SLOW_OPERATORS.search(plan)


@pytest.mark.parametrize(
    "name",
    [
        "prefix_matched_shifts",
        "overlapping_shifts",
        "off_shift_movement",
        "shift_log_coverage",
    ],
)
def test_prefix_and_interval_matching_use_equi_joins(spark, sample, plan_of, name):
    assert not SLOW_OPERATORS.search(plan_of(all_queries()[name](spark, sample.folder)))


@pytest.mark.parametrize(("limit", "broadcasts"), [(2**25, 2), (100, 0)])
def test_trips_are_broadcast_only_within_size_limit(
    spark, sample, plan_of, limit, broadcasts
):
    lines_df, yard_df, depots_df = read_tables(
        spark, sample.folder, "log_lines", "yard_rows", "depots"
    )
    with settings(
        spark,
        {BROADCAST_BYTES_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        plan = plan_of(
            curation.curate(lines_df, curation.find_trips(lines_df, yard_df), depots_df)
        )
    assert plan.count("BroadcastExchange") == broadcasts
    assert plan.count("split(") == 1
    assert not re.search(r"Exchange hashpartitioning\([^)]*_day", plan)
    assert not SLOW_OPERATORS.search(plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample, plan_of):
    plan = plan_of(all_queries()["approx_speed_quantiles"](spark, sample.folder))
    assert "ReadSchema: struct<trip_id:bigint,ts:timestamp_ntz,speed:double>" in plan
    assert "GreaterThan(speed,0.0)" in plan


@pytest.fixture
def plans_run(spark, plan_of, monkeypatch):
    """Capture the plans of subsequent checkpoints, counts, collects and writes, with size-based broadcasts disabled."""
    captured_dfs, df_class = [], type(spark.range(0))

    def spy_on(cls, method, get_df):
        original = getattr(cls, method)

        def wrapper(self, *args, **kwargs):
            captured_dfs.append(get_df(self))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    for method in ("checkpoint", "count", "collect"):
        spy_on(df_class, method, lambda df: df.select("*"))
    for method in ("csv", "parquet", "insertInto"):
        spy_on(DataFrameWriter, method, lambda writer: writer._df.select("*"))
    with settings(
        spark, {BROADCAST_BYTES_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield lambda: [plan_of(df) for df in captured_dfs]


def shuffles_bodies(plan):
    """Return whether a scan of file bodies feeds a shuffle before the bodies are unpacked or exploded."""
    nodes = re.findall(
        r"- (?:Exchange|MapInArrow|Generate posexplode|FileScan).*", plan
    )
    return any(
        "- Exchange" in parent and "body" in child.partition("FileScan")[2]
        for parent, child in pairwise(nodes)
    )


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        ("extract", 1),
        ("versions", 1),
        ("lines", 2),
        ("warehouse", 1),
        ("load", 2),
        ("combine", 2),
    ],
)
def test_file_bodies_have_no_shuffles_or_extra_scans(
    spark, odd, plans_run, tmp_path, job, scans
):
    archives_df, files_df = (
        spark.read.parquet(f"{odd.folder}/{name}.parquet")
        for name in ("log_archives", "export_files")
    )
    output = str(tmp_path / "out")
    table = CatalogTable("plans", job, f"{tmp_path}/warehouse")
    lookup_dfs = read_tables(spark, odd.folder, "fleet_lists", "yard_rows", "depots")
    day = date(2024, 4, 24)
    jobs = {
        "extract": lambda: ingest.extract_archives(archives_df, output).count(),
        "versions": lambda: ingest.extract_archives_versioned(
            archives_df, output
        ).count(),
        "lines": lambda: ingest.read_archive_lines(archives_df, output).count(),
        "warehouse": lambda: load.archives_to_warehouse(
            archives_df, *lookup_dfs, day, day, output, table
        ),
        "load": lambda: load.load_exports(files_df, table, output),
        "combine": lambda: exports.combine_exports(
            files_df, ["Curated"], output
        ).count(),
    }
    assert jobs[job]() > 0
    plans = plans_run()
    assert len(re.findall(r"FileScan parquet \[[^]]*body#", "".join(plans))) == scans
    assert not any(map(shuffles_bodies, plans))


def test_publishing_shuffles_readings_by_log_and_trip_without_checkpointing(
    spark, odd, plans_run, tmp_path
):
    lines_df, yard_df, depots_df = read_tables(
        spark, odd.folder, "log_lines", "yard_rows", "depots"
    )
    curate.publish_operator_files(
        lines_df, yard_df, depots_df.hint("broadcast"), str(tmp_path / "out")
    )
    (plan,) = (plan for plan in plans_run() if "speed" in plan)
    # Each key appears twice because both joins also shuffle the trips side.
    assert (
        sorted(re.findall(r"- Exchange hashpartitioning\((\w+)", plan))
        == ["file_name"] * 2 + ["trip_id"] * 2
    )


def test_parser_v1_does_not_broadcast_prefixes(spark, odd, plans_run, tmp_path):
    tables = read_tables(spark, odd.folder, "log_lines", "yard_rows", "depots")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        curate.curate_logs_framework_only(*tables, str(tmp_path / "out"))
        (plan,) = (
            plan
            for plan in plans_run()
            if "Generate explode(transform(sequence(1" in plan
        )
    assert "BroadcastExchange" not in plan


def test_aqe_does_not_convert_small_prefix_join_to_broadcast(spark, odd, plan_of):
    matched_df = all_queries()["prefix_matched_shifts"](spark, odd.folder)
    assert matched_df.collect()
    plan = plan_of(matched_df)
    assert "isFinalPlan=true" in plan
    assert "BroadcastExchange" not in plan


@pytest.mark.parametrize(
    "name", ["overlapping_shifts", "off_shift_movement", "shift_log_coverage"]
)
def test_shift_hour_buckets_are_never_broadcast(spark, odd, plan_of, name):
    report_df = all_queries()[name](spark, odd.folder)
    assert report_df.collect()
    assert set(re.findall(r"- (\w+Join) .*\bhour#", plan_of(report_df))) == {
        "SortMergeJoin"
    }


@pytest.mark.parametrize(
    ("name", "scans"),
    [("compare_parser_versions", 1), ("curate_logs_framework_only", 2)],
)
def test_lines_are_parsed_once_with_skewed_bus_prefix(
    spark, odd, plans_run, tmp_path, name, scans
):
    """Where two scans are expected, the second produces the quarantine output."""
    suffixes = range(TRIP_SKEW_THRESHOLD + 1)
    extra_shifts = [
        odd.yard_rows[0]
        | {"row_id": 1000 + n, "bus": f"481{n}", "operator_no": f"3000{n}"}
        for n in suffixes
    ]
    tables = changed(odd, yard_rows=odd.yard_rows + extra_shifts)
    lines_df, depots_df = read_tables(spark, odd.folder, "log_lines", "depots")
    inputs = lines_df, make_df(spark, tables.yard_rows, SCHEMAS["yard_rows"]), depots_df
    jobs = {
        "compare_parser_versions": lambda: curation.compare_parser_versions(*inputs),
        "curate_logs_framework_only": lambda: curate.curate_logs_framework_only(
            *inputs, str(tmp_path / "out")
        ),
    }
    assert_same_rows(
        [row.asDict() for row in jobs[name]().collect()], expected_rows(name, tables)
    )
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*\bline#", "".join(plans_run())))
        == scans
    )
