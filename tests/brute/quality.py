"""Reference implementations of the queries that audit ``log_lines`` and reconcile them with ``yard_rows``."""

import re
from collections import Counter
from itertools import combinations, pairwise
from statistics import fmean

from tests.brute import logs
from tests.brute.basics import (
    parse_bus_number,
    distinct,
    group_rows,
    log_name,
    select_columns,
    seconds_between,
)

_ESCAPES = {code: f"\\x{code:02x}" for code in [*range(0x20), *range(0x7F, 0xA1), 0xAD]}
_ESCAPES |= {9: "\\t", 10: "\\n", 13: "\\r"}
_FAULT_CHECKS = {
    "wrong_width": lambda text: text.count("|") != 15,
    "unknown_date": lambda text: len(text) < 10 or not text.startswith("2024-04-"),
    "marker_lines": lambda text: text.startswith(">"),
}


def _is_malformed(text):
    return any(has_fault(text) for has_fault in _FAULT_CHECKS.values())


def _find_faulty_lines(t, has_fault):
    faulty_lines = (line for line in t.log_lines if has_fault(line["line"]))
    return [
        {
            **select_columns(line, "file_name line_no"),
            "line_content": line["line"].translate(_ESCAPES),
        }
        for line in faulty_lines
    ]


def audit_line_width(t):
    return [
        {**row, "field_count": row["line_content"].count("|") + 1}
        for row in _find_faulty_lines(t, _FAULT_CHECKS["wrong_width"])
    ]


def audit_line_dates(t):
    return _find_faulty_lines(t, _FAULT_CHECKS["unknown_date"])


def audit_marker_lines(t):
    return _find_faulty_lines(t, _FAULT_CHECKS["marker_lines"])


def distinct_bad_lines(t):
    for sort_no, (text, rows) in enumerate(
        sorted(
            group_rows(_find_faulty_lines(t, _is_malformed), "line_content").items()
        ),
        1,
    ):
        yield {
            "line_content": text,
            "occurrences": len(rows),
            "file_count": distinct(rows, "file_name"),
            "sort_no": sort_no,
        }


def stream_line_quality(t):
    lines = (
        {**line, "hour": line["arrived_at"].replace(minute=0, second=0, microsecond=0)}
        for line in t.log_lines
    )
    for (hour, bus), rows in group_rows(lines, "hour", "bus").items():
        counts = {
            name: sum(check(row["line"]) for row in rows)
            for name, check in {**_FAULT_CHECKS, "bad_lines": _is_malformed}.items()
        }
        yield {"arrival_hour": hour, "bus": bus, "line_count": len(rows), **counts}


def character_inventory(t):
    occurrences, file_counts = Counter(), Counter()
    for lines in group_rows(t.log_lines, "file_name").values():
        text = "".join(line["line"] for line in lines)
        occurrences.update(text)
        file_counts.update(set(text))
    return [
        {"code_point": ord(char), "occurrences": n, "file_count": file_counts[char]}
        for char, n in occurrences.items()
    ]


def _classify_line(line):
    fields = logs.split_fields(line)
    record = logs.record_of(line)
    faults = {
        "marker": line["line"].startswith(">"),
        "blank": fields == [""],
        "too_wide": len(fields) > 16,
        "bad_timestamp": not record,
        "too_short": len(fields) < 16,
        "missing_value": record and not logs.is_complete(record),
    }
    return next((name for name, applies in faults.items() if applies), "good")


def quarantined_lines(t):
    rejected_lines = (line for line in t.log_lines if not logs.record_of(line))
    return [
        {
            **select_columns(line, "file_name line_no line"),
            "reason": _classify_line(line),
        }
        for line in rejected_lines
    ]


def line_width_warnings(t):
    for line in quarantined_lines(t):
        if line["reason"] == "too_wide":
            yield {
                **select_columns(line, "file_name line_no"),
                "expected_fields": 16,
                "seen_fields": len(logs.split_fields(line)),
            }


def line_fault_counts(t):
    labelled = ({**line, "reason": _classify_line(line)} for line in t.log_lines)
    for rows in group_rows(labelled, "file_name", "reason", order=["line_no"]).values():
        yield {
            **select_columns(rows[0], "file_name reason"),
            "line_count": len(rows),
            "first_line_no": rows[0]["line_no"],
        }


def audit_vehicle_ids(t):
    for file_name, records in logs.records_by_log(t).items():
        statuses = (
            row["status"] or "" for row in records if row["module"] == "Framework"
        )
        stated_id = parse_bus_number(
            next(
                (text[10:] for text in statuses if text.startswith("VehicleId=")), None
            )
        )
        verdict = (
            "not_stated"
            if stated_id is None
            else "agrees" if stated_id == records[0]["bus_id"] else "differs"
        )
        yield {
            "file_name": file_name,
            "bus_id": records[0]["bus_id"],
            "stated_bus_id": stated_id,
            "verdict": verdict,
        }


def split_fused_lines(t):
    record_start = re.compile(r"\d{4}-\d\d-\d\d\|\d\d:\d\d:\d\d\.\d{3}\|", re.ASCII)
    for line in t.log_lines:
        text = line["line"].removesuffix("\r")
        if text.count("|") > 15 and not text.startswith(">"):
            boundaries = [
                0,
                *(
                    offset
                    for offset in range(1, len(text))
                    if record_start.match(text, offset)
                ),
                len(text),
            ]
            for piece_no, piece in enumerate(
                (text[a:b] for a, b in pairwise(boundaries)), 1
            ):
                yield {
                    **select_columns(line, "file_name line_no"),
                    "piece_no": piece_no,
                    "piece": piece,
                    "usable": piece.count("|") == 15,
                }


def resent_log_lines(t):
    lines = [
        {**line, "text": line["line"].removesuffix("\r")}
        for line in t.log_lines
        if logs.record_of(line)
    ]
    for original, *duplicates in group_rows(
        lines, "bus", "text", order=["arrived_at", "file_name", "line_no"]
    ).values():
        for line in duplicates:
            line["source"] = original["file_name"]
    for file_name, rows in group_rows(lines, "file_name").items():
        sources = Counter(row.get("source") for row in rows)
        same_file_stats = {
            "original_count": sources.pop(None, 0),
            "repeated_count": sources.pop(file_name, 0),
        }
        resent_stats = {
            "resent_count": sources.total(),
            "source_file": min(sources, default=None),
        }
        yield {
            "file_name": file_name,
            "record_count": len(rows),
            **same_file_stats,
            **resent_stats,
        }


def _records_by_bus(t):
    records = (row for row in logs.parse_log_lines(t) if row["bus_id"] is not None)
    return group_rows(records, "bus_id", order=["logged_at", "file_name", "line_no"])


def stream_last_position(t):
    for records in _records_by_bus(t).values():
        fixes = [
            row
            for row in records
            if None not in (row["lat"], row["lon"]) and (row["lat"] or row["lon"])
        ]
        if fixes:
            yield select_columns(
                fixes[-1], "bus_id logged_at file_name line_no lat lon heading speed"
            )


def stream_logging_sessions(t):
    sessions = []
    for bus_id, records in _records_by_bus(t).items():
        for prev_ts, ts in pairwise([None, *(row["logged_at"] for row in records)]):
            if prev_ts is None or (ts - prev_ts).total_seconds() > 300:
                sessions.append({"bus_id": bus_id, "start_ts": ts, "record_count": 0})
            sessions[-1].update(
                end_ts=ts, record_count=sessions[-1]["record_count"] + 1
            )
    return sessions


def unmatched_log_dates(t):
    buses_by_date = {
        day: {parse_bus_number(row["bus"]) for row in rows}
        for day, rows in group_rows(t.yard_rows, "service_date").items()
    }
    for (_, bus_id, day), rows in group_rows(
        logs.parse_log_lines(t), "file_name", "bus_id", "log_date"
    ).items():
        if (bus_id, day) not in logs.shifts_by_day(t):
            is_listed = bus_id is not None and bus_id in buses_by_date.get(day, ())
            reason = (
                "no_sheet"
                if day not in buses_by_date
                else "no_usable_shift" if is_listed else "bus_not_listed"
            )
            yield {
                **select_columns(rows[0], "file_name bus_id log_date"),
                "reason": reason,
                "row_count": len(rows),
            }


def stream_retry_late_sheets(t):
    arrival_times = {
        name: max(line["arrived_at"] for line in lines)
        for name, lines in group_rows(t.log_lines, "file_name").items()
    }
    published_at_by_row = {row["row_id"]: row["published_at"] for row in t.yard_rows}
    for file_name, bus_id, day in group_rows(
        logs.parse_log_lines(t), "file_name", "bus_id", "log_date"
    ):
        arrived_at = arrival_times[file_name]
        publish_times = [
            published_at_by_row[shift["row_id"]]
            for shift in logs.shifts_by_day(t).get((bus_id, day), [])
        ]
        late_count = sum(ts > arrived_at for ts in publish_times)
        yield {
            "file_name": file_name,
            "bus_id": bus_id,
            "log_date": day,
            "arrived_at": arrived_at,
            "shift_count": len(publish_times),
            "late_shifts": late_count,
            "outcome": (
                "retried" if late_count else "on_time" if publish_times else "waiting"
            ),
            "complete_at": max(arrived_at, *publish_times) if publish_times else None,
        }


def overlapping_shifts(t):
    for bus_id, shifts in group_rows(
        logs.shift_windows(t), "bus_id", order=["row_id"]
    ).items():
        for a, b in combinations(shifts, 2):
            start = max(a["pull_out"], b["pull_out"])
            end = min(a["pull_in"], b["pull_in"])
            if start <= end:
                overlap = {
                    "overlap_start": start,
                    "overlap_end": end,
                    "overlap_seconds": seconds_between(start, end),
                }
                pair = {
                    "row_id_a": a["row_id"],
                    "row_id_b": b["row_id"],
                    "bus_id": bus_id,
                }
                yield {
                    **pair,
                    **overlap,
                    "same_operator": a["operator_no"] == b["operator_no"],
                }


def off_shift_movement(t):
    shifts = group_rows(logs.shift_windows(t), "bus_id")
    moving = (
        row
        for row in logs.best_reading_per_second(t)
        if row["bus_id"] is not None and (row["speed"] or 0) > 0
    )
    off_shift = (
        {**row, "move_date": row["ts"].date()}
        for row in moving
        if not any(
            shift["pull_out"] <= row["ts"] <= shift["pull_in"]
            for shift in shifts.get(row["bus_id"], [])
        )
    )
    for rows in group_rows(off_shift, "bus_id", "move_date", order=["ts"]).values():
        counts = {
            "moving_seconds": distinct(rows, "ts"),
            "file_count": distinct(rows, "file_name"),
        }
        max_speed_mph = max(row["speed"] for row in rows) * 3600 / 5280
        yield {
            **select_columns(rows[0], "bus_id move_date"),
            **counts,
            "first_ts": rows[0]["ts"],
            "last_ts": rows[-1]["ts"],
            "max_speed": max_speed_mph,
        }


def shift_log_coverage(t):
    records = _records_by_bus(t)
    for shift in logs.shift_windows(t):
        start, end = shift["pull_out"], shift["pull_in"]
        rows = [
            row
            for row in records.get(shift["bus_id"], [])
            if start <= row["logged_at"].replace(microsecond=0) <= end
        ]
        logged_times = sorted({row["logged_at"].replace(microsecond=0) for row in rows})
        yield {
            **select_columns(shift, "row_id bus_id"),
            "shift_seconds": seconds_between(start, end),
            "logged_seconds": len(logged_times),
            "file_count": distinct(rows, "file_name"),
            "longest_silence": max(
                seconds_between(a, b) for a, b in pairwise([start, *logged_times, end])
            ),
        }


def missing_uploads(t):
    names = {row["archive_name"] for row in t.log_archives} | {
        row["file_name"] for row in t.log_lines + t.export_files
    }
    uploaded = set(filter(None, map(log_name, names)))
    for (bus_id, day), shifts in logs.shifts_by_day(t).items():
        if (bus_id, day) not in uploaded:
            last_seen = max(
                (
                    log_day
                    for bus, log_day in uploaded
                    if bus == bus_id and log_day < day
                ),
                default=None,
            )
            yield {
                "bus_id": bus_id,
                "service_date": day,
                "shift_count": len(shifts),
                "last_seen": last_seen,
            }


def pull_out_punctuality(t):
    for shifts in group_rows(
        logs.shift_windows(t), "service_date", "uts_depot"
    ).values():
        row = {
            **select_columns(shifts[0], "service_date uts_depot"),
            "shift_count": len(shifts),
        }
        for direction in ("out", "in"):
            scheduled = (shift for shift in shifts if shift[f"scheduled_{direction}"])
            minutes = (
                seconds_between(
                    shift[f"scheduled_{direction}"], shift[f"pull_{direction}"]
                )
                // 60
                % 1440
                for shift in scheduled
            )
            delays = [delay - 1440 if delay >= 720 else delay for delay in minutes]
            row[f"late_{direction}s"] = sum(delay > 0 for delay in delays)
            row[f"mean_{direction}_delay"] = fmean(delays) if delays else None
        yield row
