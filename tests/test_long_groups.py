"""Results stay the same when groups are too large for one task and joins are too large to broadcast."""

import random
import re
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from kerbline.analytics.harsh import get_event_context
from kerbline.analytics.service import off_shift_movement
from kerbline.functions.columns import with_group_aggregates
from kerbline.operators.anomalies import MIN_STABLE_STEPS
from kerbline.operators.attribution import LogTrips
from kerbline.operators.cleaning import READING_COLUMNS, clean_trips, cleaning_funnel
from kerbline.operators.exports import check_files, parse_typed_rows, with_gps_columns
from kerbline.operators.ordered import (
    MAX_GROUP_ROWS_SETTING,
    TASK_ROWS_SETTING,
    chain_steps,
    apply_ordered_steps,
    with_global_row_number,
    row_number_step,
)
from kerbline.operators.seconds import deduplicate_per_second
from kerbline.operators.shifts import build_shift_windows
from kerbline.queries import all_queries
from kerbline.runtime import BROADCAST_BYTES_SETTING
from kerbline.sources.tables import SCHEMAS
from tests.brute import expected_rows
from tests.brute.basics import Tables, group_rows
from tests.brute.logs import changed
from tests.oddities import NOON, make_erratic_readings, export_body, log_line
from tests.support import (
    SHOWN_COLUMNS,
    assert_same_rows,
    make_df,
    collect_rows,
    prefetch_results,
)

# Each query is paired with a group size limit that its edge-case tables exceed. The smallest gives one-row blocks.
LIMITS = [
    ("clean_trips", 100),
    ("clean_until_stable", 1000),
    ("cleaning_funnel", 400),
    ("operator_scorecard", 400),
    ("drop_gps_jumps", 100),
    ("curate_logs", 100),
    ("curate_logs_framework_only", 100),
    ("harsh_events", 1000),
    ("harsh_event_context", 40),
    ("drop_false_zero_speeds", 2),
    ("drop_false_zero_speeds", 80),
    ("drop_speed_spikes", 24),
    ("drop_harsh_spikes", 600),
    ("round_log_seconds", 2),
    ("module_fill_readings", 200),
    ("speeding_episodes", 50),
    ("file_trips", 2),
    ("load_exports", 6),
    ("replace_redelivered_exports", 6),
    ("rejected_exports", 1),
    ("diff_export_rows", 2),
    ("upgrade_legacy_exports", 1),
    ("audit_export_values", 6),
    ("audit_export_attribution", 6),
    ("extract_archives_versioned", 2),
    ("stream_harsh_alerts", 100),
    ("stream_logging_sessions", 2),
    ("stream_retry_late_sheets", 2),
]


def session_with_group_limit(spark, max_group_rows):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, max_group_rows)
    return session


@pytest.fixture(scope="module")
def results(request, spark, odd):
    def run_query(name, limit):
        session = session_with_group_limit(spark, limit)
        session.conf.set(BROADCAST_BYTES_SETTING, -1)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        return collect_rows(
            all_queries()[name](session, odd.folder).drop(*SHOWN_COLUMNS)
        )

    yield from prefetch_results(request, run_query)


@pytest.mark.parametrize(("name", "limit"), LIMITS)
def test_query_with_split_groups_matches_brute_force(
    request, results, odd, name, limit
):
    assert_same_rows(results[request.node.nodeid].result(), expected_rows(name, odd))


@pytest.mark.parametrize("position", ["n", None])
def test_lag_lead_and_running_values_span_block_boundaries(spark, position):
    rng = random.Random(1)
    values_by_key = {
        "hot": sorted(rng.sample(range(3000), 700)),
        "plain": range(20),
        "single": [5],
    }
    rows = [
        {"key": key, "n": n, "clear": rng.random() < 0.02, "flip": rng.random() < 0.3}
        for key in values_by_key
        for n in values_by_key[key]
    ]

    def add_window_columns(df, sequence):
        df = sequence.neighbours(df, before="lag(n, 30)", after="lead(n, 30)")
        df = sequence.earlier(
            sequence.overall(df, "top", "max", "n"), "total", "sum", "n"
        )
        return sequence.latch(df, "bit", "clear", "flip")

    expected = []
    for key, group in group_rows(rows, "key").items():
        values = dict(enumerate(values_by_key[key]))
        bits = accumulate(
            group,
            lambda bit, row: (bit and not row["clear"]) != row["flip"],
            initial=False,
        )
        for i, (row, bit) in enumerate(zip(group, bits)):
            window_values = {
                "before": values.get(i - 30),
                "after": values.get(i + 30),
                "top": max(values.values()),
            }
            expected.append(
                {
                    **row,
                    **window_values,
                    "total": sum(values_by_key[key][:i]) if i else None,
                    "bit": bit,
                }
            )
    df = session_with_group_limit(spark, 200).createDataFrame(rows)
    assert_same_rows(
        apply_ordered_steps(
            df,
            ["key"],
            ["n"],
            add_window_columns,
            position=position and F.col(position),
        ),
        expected,
    )


def test_window_partitions_do_not_exceed_group_limit(spark):
    def add_window_size(df, sequence):
        return df.withColumn(
            "window_rows",
            F.expr(f"count(*) OVER (PARTITION BY {', '.join(sequence.keys)})"),
        )

    df = (
        session_with_group_limit(spark, 1000)
        .range(30_000)
        .selectExpr("if(id % 3 = 0, -1, id div 100) AS key", "id")
    )
    result_df = apply_ordered_steps(
        df, ["key"], ["id"], add_window_size, position=F.col("id")
    )
    row_count, max_window_rows = result_df.selectExpr(
        "count(*)", "max(window_rows)"
    ).first()
    assert row_count == 30_000
    assert max_window_rows <= 1000


def test_global_row_numbers_have_no_gaps(spark):
    texts_df = spark.range(200_000).selectExpr("sha2(string(id), 256) AS text")
    numbered_df = with_global_row_number(texts_df, ["text"], "place")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.toArrow().sort_by("text")["place"].to_pylist() == list(
        range(1, 200_001)
    )


def test_cleaning_long_trips_split_at_stable_segments_matches_brute_force(spark):
    rng, readings = random.Random(11), []
    for _ in range(900):
        start = readings[-1][0] if readings else datetime(2024, 4, 1)
        readings += make_erratic_readings(rng, start, rng.randint(5, 25))
        ts, lat, lon, heading, _ = readings[-1]
        speed = rng.choice([5.0, 20.0, 35.0])
        gps_lag = rng.choice([0, 1])
        for step in range(1, MIN_STABLE_STEPS + 2):
            readings.append(
                (
                    ts + timedelta(seconds=step),
                    lat + (step - gps_lag) * speed * 4e-6,
                    lon,
                    heading,
                    speed,
                )
            )
    trip_rows = [dict(zip(READING_COLUMNS, [1, *reading])) for reading in readings]
    tables = changed(Tables("unused"), trip_readings=trip_rows)
    df = make_df(
        session_with_group_limit(spark, 800), trip_rows, SCHEMAS["trip_readings"]
    )

    assert_same_rows(clean_trips(df), expected_rows("clean_trips", tables))
    assert_same_rows(cleaning_funnel(df), expected_rows("cleaning_funnel", tables))
    assert_same_rows(
        get_event_context(df), expected_rows("harsh_event_context", tables)
    )


def test_group_aggregates_use_aqe_skew_join_for_hot_key(spark, capsys):
    session = spark.newSession()
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "64k")
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = with_group_aggregates(df, ["key"], size="count(*)")
    assert max(joined_df.toArrow()["size"].to_pylist()) == 100_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_size_estimates_do_not_square_with_every_step(spark, capsys):
    """Squaring the size estimate at each step would stall query planning after about twenty steps."""

    def add_total(df, sequence):
        return (
            sequence.overall(df, "top", "max", "total")
            .withColumn("total", F.expr("top + 1"))
            .drop("top")
        )

    df = (
        session_with_group_limit(spark, 50)
        .range(100)
        .selectExpr("0 AS key", "id", "0 AS total")
    )
    result_df = apply_ordered_steps(
        df, ["key"], ["id"], chain_steps(*[add_total] * 6), position=F.col("id")
    )
    assert {row["total"] for row in collect_rows(result_df)} == {6}
    result_df.explain("cost")
    assert (
        max(
            map(
                int, re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", capsys.readouterr().out)
            ),
            default=0,
        )
        < 50
    )


@pytest.mark.parametrize("broadcast_bytes", [2**25, -1])
def test_join_fanout_for_many_overlapping_shifts_is_spread_across_tasks(
    spark, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, broadcast_bytes)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    interval_exprs = (
        f"TIMESTAMP_NTZ '{NOON}' AS pull_out",
        f"TIMESTAMP_NTZ '{NOON + timedelta(hours=1)}' AS pull_in",
    )
    file_name_expr = "if(id = 0, 'ordinary', 'crowded') AS file_name"
    trips = LogTrips(
        session.range(201).selectExpr(
            file_name_expr, "'AA' AS uts_depot", *interval_exprs
        )
    )
    lines = [
        {
            "file_name": name,
            "line_no": n + 1,
            "line": log_line(NOON + timedelta(seconds=n)),
            "bus": bus,
        }
        for name, bus in (("ordinary", "1"), ("crowded", "2"))
        for n in range(2000)
    ]
    joined_df = trips.complete_readings(
        deduplicate_per_second(make_df(session, lines, SCHEMAS["log_lines"]))
    )
    partitions_by_bus = group_rows(
        collect_rows(joined_df.groupBy("bus_id", F.spark_partition_id()).count()),
        "bus_id",
    )
    normal_counts, skewed_counts = (
        [row["count"] for row in partitions_by_bus[bus]]
        for bus in sorted(partitions_by_bus)
    )
    assert normal_counts == [2000]
    assert sum(skewed_counts) == 400_000 and skewed_counts == pytest.approx(
        [100_000] * 4, rel=0.3
    )


def test_large_export_preserves_row_numbers_across_chunks(spark):
    bodies = {
        "sound.csv": export_body(range(60)),
        "faulty.csv": export_body(range(55), Speed="x"),
    }
    files = [
        {"folder": "a", "file_name": name, "written_at": NOON, "body": body}
        for name, body in bodies.items()
    ]
    tables = changed(Tables("unused"), export_files=files)
    files_df = make_df(
        session_with_group_limit(spark, 40), files, SCHEMAS["export_files"]
    )
    parsed_df = parse_typed_rows(
        files_df.where("file_name = 'sound.csv'"), has_long_files=True
    )
    assert_same_rows(
        parsed_df.drop("written_at"), expected_rows("load_exports", tables)
    )
    assert_same_rows(
        check_files(files_df).dropna().drop("written_at"),
        expected_rows("rejected_exports", tables),
    )


def test_gps_columns_for_large_legacy_file_are_computed_by_multiple_tasks(spark):
    session = session_with_group_limit(spark, 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    file = {
        "folder": "a",
        "file_name": "a.csv",
        "written_at": NOON,
        "body": export_body(range(60)),
    }
    df = parse_typed_rows(make_df(session, [file], SCHEMAS["export_files"])).withColumn(
        "lat", F.expr("row_no / 1e4D")
    )
    result = with_gps_columns(df, "file_name", has_long_files=True).withColumn(
        "task", F.spark_partition_id()
    )
    result = collect_rows(result)
    assert len({row.pop("task") for row in result}) > 1
    assert_same_rows(result, with_gps_columns(df, "file_name"))


@pytest.mark.parametrize("row_count", [20_000, 80_000])
def test_rows_sorted_per_task_stay_bounded_as_input_grows(spark, row_count):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, 2000)
    df = session.range(row_count).selectExpr("id div 10 AS key", "id")
    numbered_df = apply_ordered_steps(
        df, ["key"], ["id"], row_number_step("place")
    ).withColumn("task", F.spark_partition_id())
    rows = collect_rows(numbered_df)
    assert len(rows) == row_count and all(
        row["place"] == row["id"] % 10 + 1 for row in rows
    )
    assert max(map(len, group_rows(rows, "task").values())) < 3000


def test_off_shift_movement_starts_one_second_after_pull_in(spark, odd):
    start = datetime(2024, 4, 24, 9, 58, 30)
    lines = [
        {
            "file_name": name,
            "line_no": n + 1,
            "line": log_line(start + timedelta(seconds=n), speed=n % 7),
            "bus": "481",
        }
        for name, seconds in (
            ("early", range(300)),
            ("late", range(265, 400)),
            ("on duty", range(90, 271)),
        )
        for n in seconds
    ]
    shift = odd.yard_rows[0] | {
        "service_date": start.date(),
        "actual_po": "10:00",
        "actual_pi": "10:03",
    }
    readings_df = deduplicate_per_second(make_df(spark, lines, SCHEMAS["log_lines"]))
    movements = collect_rows(
        off_shift_movement(
            readings_df,
            build_shift_windows(make_df(spark, [shift], SCHEMAS["yard_rows"])),
        )
    )
    assert [row["file_count"] for row in movements] == [2]
    tables = changed(Tables("unused"), log_lines=lines, yard_rows=[shift])
    assert_same_rows(movements, expected_rows("off_shift_movement", tables))
