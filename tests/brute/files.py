"""Reference implementations of the queries on ``log_archives`` and ``export_files``."""

import hashlib
import io
import math
import re
import zipfile
import zlib
from datetime import date
from functools import cache

from tests.brute import logs, rules
from tests.brute.basics import (
    DIVISIONS,
    parse_bus_number,
    decimal,
    depot_of,
    group_rows,
    log_name,
    select_columns,
    seconds_between,
    timestamp,
)

DELIVERY_ORDER = ["modified_at", "archive_name", "member_no"]
GPS_HEADERS = [
    "Haversine",
    "Vincenty",
    "GPS Speed",
    "GPS_Acceleration",
    "GPS_G_Force",
    "GPS_G_Force_g",
]
HARSH_HEADERS = [
    "Harsh Acceleration",
    "Harsh Acceleration Unique",
    "Harsh Braking",
    "Harsh Braking Unique",
]
HEADER_TYPES = {
    **dict.fromkeys(["Lat", "Long", "Heading"], "double"),
    "DateTime": "timestamp_ntz",
    "Operator": "bigint",
    **dict.fromkeys(["Route", "Depot", "Division", "UTSDepot"], "string"),
    "Bus_ID": "bigint",
    **dict.fromkeys(
        ["Speed", "Acceleration", "G_Force", "G_Force_g", *GPS_HEADERS], "double"
    ),
    **dict.fromkeys(
        [
            *HARSH_HEADERS,
            *("division_" + name.lower().replace(" ", "_") for name in DIVISIONS),
        ],
        "boolean",
    ),
    "datetime_hour": "timestamp_ntz",
    "Hour of the Day": "int",
    **dict.fromkeys(["map_grouping", "map_grouping_unique"], "string"),
}
_COLUMN_NAME_OVERRIDES = {
    "Long": "lon",
    "DateTime": "ts",
    "Operator": "operator_id",
    "UTSDepot": "uts_depot",
    "Hour of the Day": "hour_of_day",
}


def _unzip(archive):
    """Return the members of an archive, or None if it is unreadable."""
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["body"]))
        entries = [
            (entry.filename, zip_file.read(entry)) for entry in zip_file.infolist()
        ]
    except (zipfile.BadZipFile, zlib.error, RuntimeError):
        return None
    files = [entry for entry in entries if not entry[0].endswith("/")]
    metadata = select_columns(archive, "archive_name modified_at")
    return [
        {
            **metadata,
            "member_no": member_no,
            "member_name": name,
            "content": content,
            "size_bytes": len(content),
        }
        for member_no, (name, content) in enumerate(files, 1)
    ]


def deliveries(archives):
    """Group the members of readable ZIP archives by name, in delivery order."""
    zips = (archive for archive in archives if archive["archive_name"].endswith(".zip"))
    return group_rows(
        (member for archive in zips for member in _unzip(archive) or []),
        "member_name",
        order=DELIVERY_ORDER,
    )


def decoded_lines(content):
    encoding = {b"\xff\xfe": "utf-16-le", b"\xfe\xff": "utf-16-be"}.get(
        content[:2], "utf-8"
    )
    text = content.decode(encoding, "replace").removeprefix("\ufeff")
    lines = text.removesuffix("\n").split("\n") if text else []
    return [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines, 1)]


def archive_manifest(t):
    for archive in t.log_archives:
        row = dict.fromkeys(
            ["bus_id", "short_bus_id", "digits_lost", "log_date", "delay_days"]
        )
        if parsed := log_name(archive["archive_name"]):
            short_id = int(archive["archive_name"][13:17])
            row = dict(
                zip(
                    row,
                    [
                        parsed[0],
                        short_id,
                        short_id != parsed[0],
                        parsed[1],
                        (archive["modified_at"].date() - parsed[1]).days,
                    ],
                )
            )
        yield {
            "archive_name": archive["archive_name"],
            **row,
            "size_kb": math.ceil(len(archive["body"]) / 1024),
        }


def select_archives(t):
    bus_depots = {
        (parse_bus_number(row["bus"]), row["list_depot"]) for row in t.fleet_lists
    }
    for archive, row in zip(t.log_archives, archive_manifest(t)):
        if row["log_date"] and date(2024, 4, 24) <= row["log_date"] <= date(
            2024, 4, 30
        ):
            for depot in (
                depot for bus_id, depot in bus_depots if bus_id == row["bus_id"]
            ):
                yield {
                    **select_columns(row, "archive_name bus_id log_date size_kb"),
                    "list_depot": depot,
                    **select_columns(archive, "modified_at"),
                }


def set_aside_archives(t):
    for archive in t.log_archives:
        destination = "kept" if "240430" in archive["archive_name"] else "extra"
        yield {
            "archive_name": archive["archive_name"],
            "destination": destination,
            "size_bytes": len(archive["body"]),
        }


def extract_archives(t):
    for members in deliveries(t.log_archives).values():
        digest = hashlib.sha256(members[-1]["content"]).hexdigest()
        yield {
            **select_columns(members[-1], "member_name archive_name size_bytes"),
            "sha256": digest,
            "deliveries": len(members),
        }


def extract_archives_versioned(t):
    columns = "archive_name member_no member_name size_bytes"
    for first, *redeliveries in deliveries(t.log_archives).values():
        yield {
            **select_columns(first, columns),
            "outcome": "written",
            "version_no": (version := 0),
        }
        for member in redeliveries:
            if (
                member["content"].split(b"\r\n")[0]
                == first["content"].split(b"\r\n")[0]
            ):
                yield {
                    **select_columns(member, columns),
                    "outcome": "skipped",
                    "version_no": None,
                }
            else:
                yield {
                    **select_columns(member, columns),
                    "outcome": "versioned",
                    "version_no": (version := version + 1),
                }


def stream_extract_archives(t):
    for archive in t.log_archives:
        is_zip = archive["archive_name"].endswith(".zip")
        members = _unzip(archive) if is_zip else []
        outcome = (
            "skipped"
            if not is_zip
            else (
                "unreadable" if members is None else "extracted" if members else "empty"
            )
        )
        sizes = [member["size_bytes"] for member in members or []]
        yield {
            **select_columns(archive, "archive_name"),
            "outcome": outcome,
            "member_count": len(sizes),
            "unpacked_bytes": sum(sizes),
        }


def archive_lines(t):
    for members in deliveries(t.log_archives).values():
        for member in members:
            for line in decoded_lines(member["content"]):
                yield {
                    **select_columns(member, "archive_name member_no member_name"),
                    **line,
                }


def archives_to_warehouse(t):
    selected_names = {row["archive_name"] for row in select_archives(t)}
    lines = [
        {"file_name": name, "bus": name[10:17], **line}
        for name, members in deliveries(
            row for row in t.log_archives if row["archive_name"] in selected_names
        ).items()
        if log_name(name)
        for line in decoded_lines(members[-1]["content"])
    ]
    for rows in group_rows(
        logs.curate_logs(logs.changed(t, log_lines=lines)), "file_name", "row_id"
    ).values():
        yield {
            **select_columns(
                rows[0], "file_name row_id bus_id operator_id route division"
            ),
            **_trip_totals(rows),
        }


def _trip_totals(rows):
    return {
        "row_count": len(rows),
        "first_ts": rows[0]["ts"],
        "last_ts": rows[-1]["ts"],
        "max_speed": max(row["speed"] for row in rows),
        "acceleration_events": sum(row["harsh_acceleration_unique"] for row in rows),
        "braking_events": sum(row["harsh_braking_unique"] for row in rows),
    }


def stream_publish_uploads(t):
    latest_exports = {}
    for name, members in deliveries(t.log_archives).items():
        for delivery_no, member in enumerate(members if log_name(name) else [], 1):
            lines = [
                {"file_name": name, "bus": name[10:17], **line}
                for line in decoded_lines(member["content"])
            ]
            delivery_tables = logs.changed(t, log_lines=lines)
            for file in logs.publish_operator_files(delivery_tables):
                latest_exports[name, file["operator_no"]] = {
                    **select_columns(file, "file_name operator_no export_name row_id"),
                    "archive_name": member["archive_name"],
                    "delivery_no": delivery_no,
                    **_trip_totals(
                        [
                            row
                            for row in logs.curate_logs(delivery_tables)
                            if row["row_id"] == file["row_id"]
                        ]
                    ),
                }
    return latest_exports.values()


def column_of(header):
    return _COLUMN_NAME_OVERRIDES.get(header, header.lower().replace(" ", "_"))


def _table(file):
    """Split a CSV file into its header and data rows, each a list of cells."""
    header, *rows = [
        line.split(",") for line in re.split(r"\r?\n", file["body"]) if line
    ] or [[]]
    return header, rows


def _parse_csv_rows(file):
    header, rows = _table(file)
    for row_no, cells in enumerate(rows, 1):
        cells_by_header = dict(reversed(list(zip(header, cells))))
        values = {
            column_of(name): cells_by_header.get(name) or None
            for name in [*HEADER_TYPES, "DateTime Backup"]
        }
        yield {**select_columns(file, "folder file_name"), "row_no": row_no, **values}


def _cast_cell(cell, header):
    """Cast a cell to its column's data type, raising ValueError if it is invalid."""
    data_type = HEADER_TYPES[header]
    if data_type == "string" or (data_type == "double" and not cell):
        return cell or None
    if data_type in ("bigint", "int"):
        limit = 2**63 if data_type == "bigint" else 2**31
        value = (
            int(cell) if re.fullmatch("[0-9]+", cell) and int(cell) < limit else None
        )
    else:
        parsers = {
            "double": decimal,
            "timestamp_ntz": timestamp,
            "boolean": {"True": True, "False": False}.get,
        }
        value = parsers[data_type](cell)
    if value is None:
        raise ValueError(f"{header} is no {data_type}")
    return value


def _load(file):
    """Return ``(typed_rows, None)`` for a valid file, or ``(None, reason)`` for a rejected one."""
    header, rows = _table(file)
    if sorted(header) not in (
        sorted(HEADER_TYPES),
        sorted(set(HEADER_TYPES) - set(GPS_HEADERS)),
    ):
        return None, "unknown layout"
    defaults = {
        **select_columns(file, "folder file_name"),
        **dict.fromkeys(map(column_of, GPS_HEADERS)),
    }
    typed_rows = []
    for row_no, cells in enumerate(rows, 1):
        if len(cells) != len(header):
            return None, f"row {row_no}: wrong number of cells"
        try:
            values = {
                column_of(name): _cast_cell(cell, name)
                for name, cell in zip(header, cells)
            }
        except ValueError as error:
            return None, f"row {row_no}: {error}"
        typed_rows.append({**defaults, "row_no": row_no, **values})
    return typed_rows, None


def loaded_rows(file):
    return _load(file)[0]


def rejected_exports(t):
    for file in t.export_files:
        if reason := _load(file)[1]:
            yield {
                **select_columns(file, "folder file_name"),
                "row_count": len(_table(file)[1]),
                "reason": reason,
            }


@cache
def _accepted_files(t):
    files = ({**file, "rows": loaded_rows(file)} for file in t.export_files)
    return [file for file in files if file["rows"] is not None]


def load_exports(t):
    return [row for file in _accepted_files(t) for row in file["rows"]]


def stream_load_exports(t):
    accepted_by_folder = group_rows(_accepted_files(t), "folder")
    for folder, files in group_rows(t.export_files, "folder").items():
        loaded = accepted_by_folder.get(folder, [])
        timestamps = [row["ts"] for file in loaded for row in file["rows"]]
        counts = {
            "files_loaded": len(loaded),
            "files_rejected": len(files) - len(loaded),
            "rows_loaded": len(timestamps),
        }
        yield {
            "folder": folder,
            **counts,
            "first_ts": min(timestamps, default=None),
            "last_ts": max(timestamps, default=None),
        }


def replace_redelivered_exports(t):
    for files in group_rows(
        _accepted_files(t), "file_name", order=["written_at", "folder"]
    ).values():
        for row in files[-1]["rows"]:
            yield {
                **select_columns(
                    row, "file_name row_no folder bus_id operator_id ts speed gps_speed"
                ),
                "versions": len(files),
            }


def upsert_export_rows(t):
    rows = (
        {**row, "written_at": file["written_at"]}
        for file in _accepted_files(t)
        for row in file["rows"]
    )
    sort_columns = ["written_at", "folder", "file_name", "row_no"]
    for versions in group_rows(
        rows, "bus_id", "operator_id", "ts", order=sort_columns
    ).values():
        columns = "bus_id operator_id ts folder file_name row_no route speed gps_speed map_grouping"
        yield {**select_columns(versions[-1], columns), "deliveries": len(versions)}


def combine_exports(t):
    week_files = (
        file
        for file in t.export_files
        if "Curated" in file["folder"] and "2024-04-24 - 2024-04-30" in file["folder"]
    )
    return [row for file in week_files for row in _parse_csv_rows(file)]


def reconcile_export_counts(t):
    file_stats = []
    for file in t.export_files:
        header, rows = _table(file)
        for key in (
            ("file", file["folder"], file["file_name"]),
            ("folder", file["folder"], None),
            ("total", None, None),
        ):
            file_stats.append({"key": key, "rows": len(rows), "width": len(header)})
    for key, files in group_rows(file_stats, "key", order=["width"]).items():
        totals = {
            "file_count": len(files),
            "row_count": sum(file["rows"] for file in files),
        }
        column_counts = {
            "min_columns": files[0]["width"],
            "max_columns": files[-1]["width"],
        }
        yield {
            **dict(zip(["grain", "folder", "file_name"], key)),
            **totals,
            **column_counts,
        }


def _export_files_by_name(t, folder):
    return {
        file["file_name"]: file for file in t.export_files if file["folder"] == folder
    }


def compare_export_folders(t):
    runs = {
        "baseline": _export_files_by_name(t, "Baseline"),
        "candidate": _export_files_by_name(t, "Candidate"),
    }
    for name in {*runs["baseline"], *runs["candidate"]}:
        row = {"file_name": name}
        for side, files in runs.items():
            shape = map(len, _table(files[name])) if name in files else (None, None)
            row[f"{side}_columns"], row[f"{side}_rows"] = shape
        if None in row.values():
            yield {
                **row,
                "verdict": (
                    "only_baseline" if name in runs["baseline"] else "only_candidate"
                ),
            }
        else:
            shape_diff = [
                row[f"candidate_{axis}"] - row[f"baseline_{axis}"]
                for axis in ("rows", "columns")
            ]
            yield {
                **row,
                "verdict": "same" if shape_diff == [0, 15] else "shape_differs",
            }


def export_comparison_summary(t):
    baseline_names = _export_files_by_name(t, "Baseline").keys()
    candidate_names = _export_files_by_name(t, "Candidate").keys()
    yield {
        "baseline_files": len(baseline_names),
        "candidate_files": len(candidate_names),
        "file_counts_equal": len(baseline_names) == len(candidate_names),
        "name_lists_equal": baseline_names == candidate_names,
        "differing_shapes": sum(
            row["verdict"] == "shape_differs" for row in compare_export_folders(t)
        ),
    }


def diff_export_rows(t):
    baseline = _export_files_by_name(t, "Baseline")
    candidate = _export_files_by_name(t, "Candidate")
    for name in baseline.keys() & candidate.keys():
        old, new = (
            {
                ts: select_columns(rows[0], "lat lon heading speed acceleration")
                for ts, rows in group_rows(_parse_csv_rows(file), "ts").items()
                if ts
            }
            for file in (baseline[name], candidate[name])
        )
        for ts in (ts for ts in {*old, *new} if old.get(ts) != new.get(ts)):
            difference = (
                "added" if ts not in old else "removed" if ts not in new else "changed"
            )
            speeds = {
                "baseline_speed": old.get(ts, {}).get("speed"),
                "candidate_speed": new.get(ts, {}).get("speed"),
            }
            yield {
                "file_name": name,
                "date_time": ts,
                "difference": difference,
                **speeds,
            }


def drop_backup_column(t):
    for file in t.export_files:
        (header, rows), body = _table(file), file["body"]
        if rewritten := "DateTime Backup" in header:
            index = header.index("DateTime Backup")
            body = "".join(
                ",".join(cells[:index] + cells[index + 1 :]) + "\n"
                for cells in [header, *rows]
            )
        yield {
            **select_columns(file, "folder file_name"),
            "rewritten": rewritten,
            "body": body,
        }


def upgrade_legacy_exports(t):
    gps_columns = list(map(column_of, GPS_HEADERS))
    for file in t.export_files:
        rows = loaded_rows(file)
        if not rows or "Haversine" in _table(file)[0]:
            continue
        gps_rows_by_ts = group_rows(
            (row for row in rows if None not in (row["lat"], row["lon"])),
            "ts",
            order=["row_no"],
        )
        readings = sorted(
            (group[0] for group in gps_rows_by_ts.values()), key=lambda row: row["ts"]
        )
        derived_by_row_no, prev_flags = {}, [False, False]
        for row, gps_metrics in zip(
            readings, rules.measure([{**row, "speed": 0} for row in readings])
        ):
            harsh_flags = [False, False]
            if None not in (row["speed"], row["g_force_g"]):
                lower_speed = min(row["speed"], gps_metrics["gps_speed"])
                g_forces = (row["g_force_g"], gps_metrics["gps_g_force_g"])
                harsh_flags = [
                    lower_speed > rules.MIN_SPEED and min(g_forces) > 0.3,
                    lower_speed > 0 and max(g_forces) < -0.4,
                ]
            derived_by_row_no[row["row_no"]] = (
                gps_metrics,
                harsh_flags,
                [curr and not prev for curr, prev in zip(harsh_flags, prev_flags)],
            )
            prev_flags = harsh_flags
        for row in rows:
            gps_metrics, harsh_flags, event_starts = derived_by_row_no.get(
                row["row_no"], ({}, [False, False], [False, False])
            )
            yield {
                **row,
                **{name: gps_metrics.get(name) for name in gps_columns},
                **dict(
                    zip(
                        map(column_of, HARSH_HEADERS),
                        (
                            harsh_flags[0],
                            event_starts[0],
                            harsh_flags[1],
                            event_starts[1],
                        ),
                    )
                ),
                "map_grouping": rules.harsh_event_label(*harsh_flags),
                "map_grouping_unique": rules.harsh_event_label(*event_starts),
            }


def _expected_cells(t, row, before):
    """Recompute the derived columns from the stored values, omitting any that cannot be determined."""
    flags = ["harsh_acceleration", "harsh_braking"]
    expected = {
        **depot_of(t, row["uts_depot"]),
        **{
            "division_" + name.lower().replace(" ", "_"): row["division"] == name
            for name in DIVISIONS
        },
        "datetime_hour": row["ts"].replace(minute=0, second=0),
        "hour_of_day": row["ts"].hour,
        "map_grouping": rules.harsh_event_label(*(row[flag] for flag in flags)),
        "map_grouping_unique": rules.harsh_event_label(
            *(row[f"{flag}_unique"] for flag in flags)
        ),
    }
    if before is None:
        numeric_columns = [
            "acceleration",
            "g_force",
            "g_force_g",
            *map(column_of, GPS_HEADERS),
        ]
        return (
            expected
            | dict.fromkeys(numeric_columns, 0.0)
            | dict.fromkeys(map(column_of, HARSH_HEADERS), False)
        )

    def derive_column(name, rule, *inputs):
        if None not in inputs:
            expected[name] = rule(*inputs)

    elapsed_seconds = seconds_between(before["ts"], row["ts"])
    coords = (before["lat"], before["lon"], row["lat"], row["lon"])
    if None not in coords and max(abs(coords[0]), abs(coords[2])) <= 90:
        expected["haversine"] = (
            rules.great_circle_metres(*coords) / 1609.344 / (elapsed_seconds / 3600)
        )
        expected["vincenty"] = (
            rules.ellipsoid_metres(*coords) / 1609.344 / (elapsed_seconds / 3600)
        )
    derive_column(
        "gps_speed", lambda a, b: (a + b) / 2, row["haversine"], row["vincenty"]
    )
    for prefix in ("", "gps_"):
        derive_column(
            f"{prefix}acceleration",
            lambda curr, prev: (curr - prev) / elapsed_seconds,
            row[f"{prefix}speed"],
            before[f"{prefix}speed"],
        )
        derive_column(
            f"{prefix}g_force",
            lambda a: a * 1609.34 / 3600,
            row[f"{prefix}acceleration"],
        )
        derive_column(
            f"{prefix}g_force_g",
            lambda a: a * 1609.34 / 3600 / 9.81,
            row[f"{prefix}acceleration"],
        )
    metrics = [
        row[name] for name in ("speed", "gps_speed", "g_force_g", "gps_g_force_g")
    ]
    derive_column(
        flags[0], lambda *m: min(m[:2]) > rules.MIN_SPEED and min(m[2:]) > 0.3, *metrics
    )
    derive_column(flags[1], lambda *m: min(m[:2]) > 0 and max(m[2:]) < -0.4, *metrics)
    return expected | {
        f"{flag}_unique": row[flag] and not before[flag] for flag in flags
    }


def audit_export_values(t):
    """Yield the audit findings, omitting the two display-only value columns."""
    for file in _accepted_files(t):
        missing_columns = [
            column_of(name) for name in GPS_HEADERS if name not in _table(file)[0]
        ]
        prev_row = None
        for row, *duplicates in group_rows(
            file["rows"], "ts", order=["ts", "row_no"]
        ).values():
            for duplicate in duplicates:
                yield {
                    **select_columns(duplicate, "folder file_name row_no"),
                    "column_name": "ts",
                    "finding": "repeated",
                }
            for name, expected in _expected_cells(t, row, prev_row).items():
                actual = (
                    None
                    if name in ("depot", "division") and row[name] == "0.0"
                    else row[name]
                )
                within_tolerance = isinstance(actual, float) and abs(
                    actual - expected
                ) <= max(0.01, abs(expected) / 200)
                if (
                    name not in missing_columns
                    and actual != expected
                    and not within_tolerance
                ):
                    finding = "missing" if actual is None else "differs"
                    yield {
                        **select_columns(row, "folder file_name row_no"),
                        "column_name": name,
                        "finding": finding,
                    }
            prev_row = row


def attribution(t, rows):
    shifts_by_bus = group_rows(logs.shift_windows(t), "bus_id")
    service_dates = {row["service_date"] for row in t.yard_rows}
    for row in rows:
        bus_shifts = shifts_by_bus.get(row["bus_id"], [])
        shifts = [
            shift
            for shift in bus_shifts
            if shift["pull_out"] <= row["ts"] <= shift["pull_in"]
        ]
        numeric_operator_shifts = (
            shift
            for shift in shifts
            if re.fullmatch("[0-9]{1,18}", shift["operator_no"])
        )
        operator_shifts = [
            shift
            for shift in numeric_operator_shifts
            if int(shift["operator_no"]) == row["operator_id"]
        ]
        conditions = {
            "no_sheet": not shifts and row["ts"].date() not in service_dates,
            "no_shift": not shifts,
            "other_operator": not operator_shifts,
            "shared": operator_shifts != shifts,
            "details_differ": all(
                select_columns(shift, "route uts_depot")
                != select_columns(row, "route uts_depot")
                for shift in operator_shifts
            ),
            "confirmed": True,
        }
        other_row_id = min(
            (shift["row_id"] for shift in shifts if shift not in operator_shifts),
            default=None,
        )
        yield row | {
            "shift_count": len(shifts),
            "other_row_id": other_row_id,
            "verdict": next(filter(conditions.get, conditions)),
        }


def audit_export_attribution(t):
    latest_files = (
        files[-1]
        for files in group_rows(
            _accepted_files(t), "file_name", order=["written_at", "folder"]
        ).values()
    )
    columns = "file_name row_no bus_id operator_id ts map_grouping_unique shift_count other_row_id verdict"
    return [
        select_columns(row, columns)
        for row in attribution(
            t, (row for file in latest_files for row in file["rows"])
        )
    ]
