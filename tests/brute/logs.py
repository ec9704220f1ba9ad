"""Reference implementations of the queries that parse and curate ``log_lines`` using the shifts in ``yard_rows``."""

import re
from collections import Counter
from datetime import datetime, time, timedelta
from functools import cache
from itertools import pairwise

from tests.brute import rules
from tests.brute.basics import (
    parse_bus_number,
    decimal,
    depot_of,
    distinct,
    group_rows,
    select_columns,
    report_columns,
    seconds_between,
    speed_cap,
    timestamp,
)

VALUE_COLUMNS = "event application module lat lon heading speed status"
SECOND = timedelta(seconds=1)


def changed(t, **tables):
    """Return a copy of ``t`` with the given tables replaced."""
    updated = type(t)(t.folder)
    vars(updated).update(vars(t), **tables)
    return updated


def split_fields(line):
    return line["line"].removesuffix("\r").split("|")


def logged_at(fields):
    return (
        timestamp(f"{fields[0]} {fields[1]}", r"\.\d{3}")
        if len(fields) > 1 and len(fields[0]) == 10
        else None
    )


def record_of(line):
    """Parse a log line into a typed record, returning None if invalid."""
    fields = split_fields(line)
    if len(fields) > 16 or not (ts := logged_at(fields)):
        return None
    fields = [field or None for field in fields] + [None] * (16 - len(fields))
    values = dict(
        zip(
            VALUE_COLUMNS.split(),
            [*fields[2:5], *map(decimal, fields[5:9]), fields[15]],
        )
    )
    metadata = {
        **select_columns(line, "file_name line_no"),
        "bus_id": parse_bus_number(line["bus"]),
    }
    return {**metadata, "log_date": ts.date(), "logged_at": ts, **values}


def is_complete(record):
    return None not in select_columns(record, VALUE_COLUMNS).values()


@cache
def parse_log_lines(t):
    return list(filter(None, map(record_of, t.log_lines)))


@cache
def records_by_log(t):
    return group_rows(parse_log_lines(t), "file_name", order=["line_no"])


def _cut(record):
    return record["logged_at"].replace(microsecond=0)


def _near(record):
    ts = record["logged_at"]
    rounds_up = ts.microsecond > 500_000 or (
        ts.microsecond == 500_000 and ts.second % 2 == 1
    )
    return _cut(record) + rounds_up * SECOND


def _round_to_seconds(records, max_truncation_gap):
    timestamps = [_cut(record) for record in records[:1]]
    for record, next_record in pairwise(records[1:]):
        should_truncate = (
            0 <= seconds_between(_cut(record), _cut(next_record)) <= max_truncation_gap
        )
        timestamps.append(_cut(record) if should_truncate else _near(record))
    if len(records) > 1:
        timestamps.append(
            _near(records[-1])
            if timestamps[-1] == _cut(records[-1])
            else _cut(records[-1])
        )
    return [{**record, "ts": ts} for record, ts in zip(records, timestamps)]


def round_log_seconds(t):
    for records in records_by_log(t).values():
        for lookahead_row, gap_row in zip(
            _round_to_seconds(records, 0), _round_to_seconds(records, 1)
        ):
            timestamps = {
                "ts_nearest": _near(gap_row),
                "ts_lookahead": lookahead_row["ts"],
                "ts_gap": gap_row["ts"],
            }
            yield {
                **select_columns(gap_row, "file_name line_no logged_at"),
                **timestamps,
            }


def best_reading_per_second(t):
    for records in records_by_log(t).values():
        for rows in group_rows(_round_to_seconds(records, 1), "ts").values():
            moving_rows = sorted(
                (row for row in rows if row["speed"]), key=lambda row: row["speed"]
            )
            null_speed_rows = [row for row in rows if row["speed"] is None]
            yield select_columns(
                (moving_rows or null_speed_rows or rows)[0],
                f"file_name ts line_no bus_id {VALUE_COLUMNS}",
            )


def module_fill_readings(t):
    for file_name, records in records_by_log(t).items():
        framework_by_ts = group_rows(
            _round_to_seconds(
                [row for row in records if row["module"] == "Framework"], 0
            ),
            "ts",
        )
        other_by_ts = group_rows(
            _round_to_seconds(
                [row for row in records if row["module"] != "Framework"], 0
            ),
            "ts",
        )
        for ts in {*framework_by_ts, *other_by_ts}:
            primary, fallback = (
                framework_by_ts.get(ts, [{}])[0],
                other_by_ts.get(ts, [{}])[0],
            )
            values = {
                name: fallback.get(name) if primary.get(name) is None else primary[name]
                for name in VALUE_COLUMNS.split()
            }
            sources = {
                "framework_line_no": primary.get("line_no"),
                "other_line_no": fallback.get("line_no"),
            }
            yield {"file_name": file_name, "ts": ts, **sources, **values}


def _parse_shift_time(row, column):
    match = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})", row[column] or "")
    if match and int(match[1]) < 24 and int(match[2]) < 60:
        return datetime.combine(row["service_date"], time(int(match[1]), int(match[2])))
    return None


def _parse_shift_window(row, start, end):
    start = _parse_shift_time(row, start)
    end = _parse_shift_time(row, end)
    return start, end + timedelta(1) if start and end and end < start else end


def _has_operator(row):
    return row["operator_no"] and "*" not in row["operator_no"]


@cache
def shift_windows(t):
    shifts = []
    for row in t.yard_rows:
        times = *_parse_shift_window(
            row, "actual_po", "actual_pi"
        ), *_parse_shift_window(row, "scheduled_po", "scheduled_pi")
        bus_id = parse_bus_number(row["bus"])
        if (
            row["unscheduled_po"] != "X"
            and _has_operator(row)
            and row["route"]
            and None not in (bus_id, *times[:2])
        ):
            shift_times = dict(
                zip(("pull_out", "pull_in", "scheduled_out", "scheduled_in"), times)
            )
            shift_fields = select_columns(row, "row_id service_date operator_no route")
            shifts.append(
                {
                    **shift_fields,
                    "bus_id": bus_id,
                    "uts_depot": row["uts_depot"] or None,
                    **shift_times,
                }
            )
    return shifts


@cache
def shifts_by_day(t):
    return group_rows(shift_windows(t), "bus_id", "service_date")


@cache
def file_trips(t):
    trips = []
    for file_name, records in records_by_log(t).items():
        shifts = [
            shift
            for join_key in group_rows(records, "bus_id", "log_date")
            for shift in shifts_by_day(t).get(join_key, [])
        ]
        operator_groups = group_rows(
            shifts, "operator_no", order=["service_date", "row_id"]
        ).values()
        ordered_shifts = (
            shift
            for group in operator_groups
            for route_shifts in group_rows(group, "route").values()
            for shift in route_shifts
        )
        for trip_no, shift in enumerate(ordered_shifts, 1):
            shift_fields = select_columns(
                shift,
                "row_id service_date bus_id operator_no route uts_depot pull_out pull_in",
            )
            trips.append({"file_name": file_name, "trip_no": trip_no, **shift_fields})
    return trips


def prefix_matched_shifts(t):
    assigned_rows = (
        {**row, "sheet_bus_id": parse_bus_number(row["bus"])}
        for row in t.yard_rows
        if _has_operator(row)
    )
    yard_rows_by_date = group_rows(
        (row for row in assigned_rows if row["sheet_bus_id"] is not None),
        "service_date",
    )
    for file_name, records in records_by_log(t).items():
        bus_days = {
            (row["bus_id"], row["log_date"])
            for row in records
            if row["module"] == "Framework"
        }
        matches = [
            {**row, "bus_id": bus_id}
            for bus_id, day in bus_days
            for row in yard_rows_by_date.get(day, [])
            if str(row["sheet_bus_id"]).startswith(str(bus_id))
        ]
        for *_, row in group_rows(
            matches, "operator_no", order=["service_date", "row_id", "bus_id"]
        ).values():
            shift_times = {
                "pull_out": _parse_shift_time(row, "actual_po"),
                "pull_in": _parse_shift_time(row, "actual_pi"),
            }
            shift_fields = select_columns(row, "operator_no row_id bus_id sheet_bus_id")
            yield {
                "file_name": file_name,
                **shift_fields,
                "uts_depot": row["uts_depot"] or None,
                **shift_times,
            }


def _readings_during_trip(trip, readings):
    if None in (trip["uts_depot"], trip["pull_out"], trip["pull_in"]):
        return []
    return [
        row
        for row in readings
        if trip["pull_out"] <= row["ts"] <= trip["pull_in"] and is_complete(row)
    ]


def _attribute_trip_readings(t, per_second_readings, to_mph):
    readings_by_file = group_rows(per_second_readings, "file_name", order=["ts"])
    for trip in file_trips(t):
        trip_fields = select_columns(
            trip, "file_name row_id bus_id operator_no route uts_depot"
        )
        rows = _readings_during_trip(trip, readings_by_file[trip["file_name"]])[1:]
        yield [
            {
                **trip_fields,
                **select_columns(row, "ts lat lon heading"),
                "speed": round(row["speed"] * to_mph, 9),
            }
            for row in rows
        ]


def attribute_readings(t):
    return [
        row
        for trip in _attribute_trip_readings(t, best_reading_per_second(t), 3600 / 5280)
        for row in trip
    ]


@cache
def curate_logs(t):
    records = []
    for trip in group_rows(attribute_readings(t), "file_name", "row_id").values():
        for row in rules.clean(trip):
            operator_no = row.pop("operator_no")
            operator_id = (
                int(operator_no) if re.fullmatch("[0-9]{1,18}", operator_no) else None
            )
            records.append(
                {
                    **row,
                    "operator_id": operator_id,
                    **report_columns(t, row["uts_depot"], row["ts"]),
                }
            )
    return records


def stream_curate_logs(t):
    return curate_logs(t)


def publish_operator_files(t):
    records_by_trip = group_rows(curate_logs(t), "file_name", "row_id")
    non_empty_trips = (
        trip
        for trip in file_trips(t)
        if (trip["file_name"], trip["row_id"]) in records_by_trip
    )
    for *replaced_trips, trip in group_rows(
        non_empty_trips, "file_name", "operator_no", order=["trip_no"]
    ).values():
        timestamps = [
            row["ts"] for row in records_by_trip[trip["file_name"], trip["row_id"]]
        ]
        yield {
            **select_columns(trip, "file_name operator_no row_id route"),
            "export_name": f"{trip['file_name'].replace('.txt', '')}-{trip['operator_no']}-curated.csv",
            "row_count": len(timestamps),
            "first_ts": min(timestamps),
            "last_ts": max(timestamps),
            "replaced_trips": len(replaced_trips),
        }


def stream_logs_to_warehouse(t):
    records_by_trip = group_rows(curate_logs(t), "file_name", "row_id")
    columns = "file_name ts bus_id operator_id lat lon heading speed gps_speed map_grouping map_grouping_unique"
    for file in publish_operator_files(t):
        rows = records_by_trip[file["file_name"], file["row_id"]]
        combined_text = "".join(
            filter(
                None, select_columns(rows[0], "route depot division uts_depot").values()
            )
        )
        if rows[0]["operator_id"] is not None and not re.search("[,\n]", combined_text):
            yield from (
                {**select_columns(row, columns), "operator_no": file["operator_no"]}
                for row in rows
            )


def failed_file_report(t):
    for file_name, lines in group_rows(
        t.log_lines, "file_name", order=["line_no"]
    ).items():
        data_lines = {
            line["line_no"]: split_fields(line)
            for line in lines
            if split_fields(line) != [""] and line["line"][0] != ">"
        }
        timestamped_lines = {
            line_no: fields
            for line_no, fields in data_lines.items()
            if 2 <= len(fields) <= 16 and all(fields[:2])
        }
        invalid_ts_lines = [
            line_no
            for line_no, fields in timestamped_lines.items()
            if not logged_at(fields)
        ]
        if not data_lines:
            reason, error_line_no = "no_data", None
        elif len(data_lines[min(data_lines)]) != 16:
            reason, error_line_no = "layout", min(data_lines)
        else:
            reason, error_line_no = (
                ("timestamp", invalid_ts_lines[0]) if invalid_ts_lines else (None, None)
            )
        wide_line_count = sum(len(fields) > 16 for fields in data_lines.values())
        outcome = "failed" if reason else "warned" if wide_line_count else "ok"
        yield {
            "file_name": file_name,
            "outcome": outcome,
            "reason": reason,
            "error_line_no": error_line_no,
            "wide_lines": wide_line_count,
        }


def curate_logs_strict(t):
    failed_files = {
        log["file_name"] for log in failed_file_report(t) if log["outcome"] == "failed"
    }
    lines = (
        {**line, "bus": line["file_name"][13:17]}
        for line in t.log_lines
        if line["file_name"] not in failed_files
    )
    t = changed(
        t, log_lines=[line for line in lines if re.fullmatch("[0-9]{4}", line["bus"])]
    )
    published_trips = group_rows(publish_operator_files(t), "file_name", "row_id")
    for row in curate_logs(t):
        if (row["file_name"], row["row_id"]) in published_trips:
            yield {
                **row,
                "depot": row["depot"] or "0.0",
                "division": row["division"] or "0.0",
            }


def _with_acceleration(t, trip_rows, acceleration):
    """Filter a legacy parser's rows to those within the speed cap, adding depot and acceleration columns."""
    for prev_row, row in zip([*trip_rows[:1], *trip_rows], trip_rows):
        if row["speed"] <= speed_cap(row["bus_id"]):
            elapsed_seconds = seconds_between(prev_row["ts"], row["ts"])
            row_acceleration = (
                acceleration(row["speed"] - prev_row["speed"], elapsed_seconds)
                if elapsed_seconds
                else 0.0
            )
            yield {
                **row,
                "acceleration": row_acceleration,
                **depot_of(t, row["uts_depot"]),
            }


def curate_logs_framework_only(t):
    for trip in prefix_matched_shifts(t):
        records = (
            row
            for row in records_by_log(t)[trip["file_name"]]
            if row["module"] == "Framework"
        )
        rows = _readings_during_trip(
            trip, ({**row, "ts": _near(row)} for row in records)
        )
        trip_fields = select_columns(trip, "file_name operator_no bus_id uts_depot")
        rows = [
            {
                **trip_fields,
                **select_columns(row, "line_no ts lat lon heading"),
                "speed": row["speed"] * 0.681818,
            }
            for prev_row, row in pairwise(rows)
            if row["ts"] > prev_row["ts"]
        ]
        yield from _with_acceleration(
            t, rows, lambda speed_delta, seconds: speed_delta / seconds
        )


def curate_logs_module_fill(t):
    for trip in _attribute_trip_readings(t, module_fill_readings(t), 0.681818):
        for row in _with_acceleration(
            t,
            trip,
            lambda speed_delta, seconds: round(speed_delta / (seconds / 3600), 9),
        ):
            yield {name: value for name, value in row.items() if name != "route"}


def compare_parser_versions(t):
    versions = [
        group_rows(curate(t), "file_name")
        for curate in (curate_logs_framework_only, curate_logs_module_fill, curate_logs)
    ]
    for file_name, line_count in Counter(
        line["file_name"] for line in t.log_lines
    ).items():
        first, second, current = (version.get(file_name, []) for version in versions)
        old = {row["ts"] for row in second}
        new = {row["ts"] for row in current}
        row_counts = {
            "first_rows": len(first),
            "second_rows": len(second),
            "current_rows": len(current),
        }
        overlap = {
            "seconds_in_both": len(old & new),
            "seconds_lost": len(old - new),
            "seconds_gained": len(new - old),
        }
        yield {
            "file_name": file_name,
            "line_count": line_count,
            **row_counts,
            **overlap,
        }


def backfill_late_shifts(t):
    on_time_rows = [
        row for row in t.yard_rows if row["published_at"] < datetime(2024, 4, 29)
    ]
    baseline_by_file = group_rows(
        curate_logs(changed(t, yard_rows=on_time_rows)), "file_name"
    )
    for file_name, rows_after in group_rows(curate_logs(t), "file_name").items():
        rows_before = baseline_by_file.get(file_name, [])
        trip_counts = {
            "trips_before": distinct(rows_before, "row_id"),
            "trips_after": distinct(rows_after, "row_id"),
        }
        yield {
            "file_name": file_name,
            **trip_counts,
            "rows_before": len(rows_before),
            "rows_after": len(rows_after),
        }
