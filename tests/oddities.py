"""Small input tables covering edge cases. All data is synthetic, including the malformed text and corrupt archives."""

import io
import random
import warnings
import zipfile
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute.basics import DIVISIONS
from tests.brute.files import GPS_HEADERS, HEADER_TYPES

WEEK = "2024-04-24 - 2024-04-30"
NOON = datetime(2024, 4, 25, 12)


def make_erratic_readings(rng, start, n_readings):
    """Yield (ts, lat, lon, heading, mph) readings with frequent zeros, spikes, frozen GPS fixes and position jumps."""
    ts, lat, lon, speed = start, 41.3, -52.6, 20.0
    for _ in range(n_readings):
        step_seconds = rng.choice([1] * 12 + [2, 3, 10, 11])
        ts += timedelta(seconds=step_seconds)
        speed = min(
            70.0, max(0.0, speed + rng.choice([0, 0, 0, 1, -1, 3, -3, 8, 8, -10, -10]))
        )
        reported_speed = rng.choice([speed] * 7 + [0.0, 0.0, -0.0, speed + 12, -1.0])
        movement = rng.choice(
            ["true"] * 6 + ["frozen", "frozen", "north", "east", "jump"]
        )
        if movement == "true":
            lat += speed * step_seconds * 0.44704 / 111_000
        lat += {"north": 0.00001, "jump": 0.0004}.get(movement, 0)
        lon += 0.00001 if movement == "east" else 0
        has_fix = rng.random() > 0.01
        yield ts, round(lat, 6) * has_fix, round(lon, 6) * has_fix, rng.choice(
            [90.0] * 5 + [91.0]
        ), reported_speed


def log_line(
    moment,
    module="Framework",
    lat="41.3",
    lon="-52.6",
    heading="90",
    speed="30",
    status="ok",
):
    timestamp = (
        moment if isinstance(moment, str) else moment.isoformat("|", "milliseconds")
    )
    return f"{timestamp}|I|Core|{module}|{lat}|{lon}|{heading}|{speed}|8|3D|D|0||r7|{status}"


def make_drive_log_lines(rng, start, n_readings):
    """Return a drive's log lines with mixed modules, half-second timestamps, missing values and out-of-order lines."""
    lines = []
    for ts, lat, lon, heading, mph in make_erratic_readings(rng, start, n_readings):
        for module in rng.choice(
            [["Framework"]] * 4
            + [["Framework", "Doors"], ["Gnss"], ["", "Framework", "framework"]]
        ):
            logged_at = ts + timedelta(
                milliseconds=rng.choice([0, 120, 499, 500, 500, 501, 960])
            )
            speed = rng.choice([f"{mph * 22 / 15:.4f}"] * 14 + ["0", ""])
            lines.append(
                log_line(
                    logged_at,
                    module,
                    lat,
                    lon,
                    heading,
                    speed,
                    rng.choice(["ok"] * 20 + [""]),
                )
                + "\r"
            )
        if rng.random() < 0.04:
            lines.append(rng.choice(lines))
    return lines


def make_zip(*members):
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def export_body(seconds, headers=tuple(HEADER_TYPES), end="\n", **cells):
    """Return CSV text with one row per value in ``seconds``; ``cells`` overrides the last row's values by header."""
    defaults = {
        "double": "1.5",
        "bigint": "7",
        "int": "9",
        "boolean": "False",
        "string": "None",
    }
    timestamps = (f"2024-04-24 09:00:{second:02}" for second in seconds)
    rows = [
        {name: defaults.get(HEADER_TYPES.get(name), ts) for name in headers}
        for ts in timestamps
    ]
    for row in rows[-1:]:
        row.update(cells)
    return "".join(
        ",".join(line) + end
        for line in [headers, *([row[name] for name in headers] for row in rows)]
    )


def _damaged_lines():
    ts = datetime(2024, 4, 24, 10, 0, 30, 250_000)
    numeric_cases = [
        "NaN",
        "Infinity",
        "12,5",
        " 1",
        "1.",
        ".5",
        "+1.5",
        "1e-05",
        "1E2",
        "1e999",
        "1d",
        "0x1p3",
        "-0",
        "٣",
        "9" * 400,
    ]
    timestamp_cases = [
        "2024-04-31|10:00:00.000",
        "2024-04-24|24:00:00.000",
        "2024-04-24|10:00:60.000",
        "2024-04-24|10:00:00",
        "2024-04-24|10:00:00.0000",
        "2024-4-24|10:00:00.000",
        "0000-01-01|10:00:00.000",
        "1500-03-01|10:00:01.500",
        "1969-12-31|23:59:58.500",
        "2024-03-10|02:30:00.500",
        "2001-01-01|00:00:05.217",
        "|10:00:00.000",
        "2024-04-24|",
    ]
    return [
        log_line(ts, status="VehicleId= 481.0"),
        log_line(ts, status="VehicleId=7"),
        *(
            log_line(ts + timedelta(seconds=n), speed=text)
            for n, text in enumerate(numeric_cases)
        ),
        *map(log_line, timestamp_cases),
        *[
            "",
            "\r",
            "\r\r",
            " ",
            ">",
            ">\r",
            " >",
            "\\r",
            "2024-04-2",
            "2024-04-2\r",
            "\x00\t\x7f\x85\xa0\xad\xa1",
            "\uffff",
            "🚌é",
        ],
        ">" + log_line(ts),
        ">" + log_line(ts) * 2,
        log_line(ts)
        + log_line(ts, status="🚌")
        + log_line("9999-99-99|99:99:99.999")
        + "\r",
        log_line(ts) + "|",
        log_line(ts)[:30] + log_line(ts),
        log_line(ts, status='"quoted|text"'),
        log_line(ts, status=' a,"b"  '),
        log_line(ts, status="x" * 10_000),
        log_line(ts, status="\r\r"),
        log_line(ts)[:23],
        log_line(ts)[:23] + "\r",
        log_line(ts)[:40] + "\r",
    ]


def _log_lines(rng):
    morning_lines = make_drive_log_lines(rng, datetime(2024, 4, 24, 9, 59), 500)
    gap_timestamps = [
        NOON + timedelta(seconds=offset) for offset in (0, 300, 600.001, 900, 1300)
    ]
    logs = {
        "OnboardLog0000481240424.txt": morning_lines,
        "OnboardLog0000481240424_101500.txt": [
            line.rstrip("\r") for line in morning_lines[-150:]
        ],
        "OnboardLog0000481240424": morning_lines[:90],
        "OnboardLog0000481240425.txt": _damaged_lines(),
        "OnboardLog0001527240424.txt": make_drive_log_lines(
            rng, datetime(2024, 4, 24, 23, 58), 150
        ),
        "OnboardLog0001527240425.txt": make_drive_log_lines(
            rng, datetime(2024, 4, 25, 0, 5), 40
        ),
        "OnboardLog5004817240424.txt": make_drive_log_lines(
            rng, datetime(2024, 4, 24, 10), 60
        ),
        "OnboardLog0000007240425.txt": [log_line(NOON)] * 120
        + [log_line(ts, status="VehicleId=8") for ts in gap_timestamps],
        "OnboardLog0000008240426.txt": [">", "\r"],
        "OnboardLog0000009240426.txt": [
            "cut|line",
            log_line(NOON + timedelta(1), lat="0", lon="0"),
        ],
        "no name 🚌.txt": make_drive_log_lines(rng, datetime(2024, 4, 24, 10), 30),
    }
    for file_index, (name, lines) in enumerate(logs.items()):
        for line_no, line in enumerate(lines, 1):
            bus = (
                name[10:17]
                if name.startswith("Onboard")
                else ["SPARE", " 481 ", "4817.0"][line_no % 3]
            )
            arrived_at = NOON - timedelta(hours=file_index % 3, minutes=line_no % 2)
            yield {
                "file_name": name,
                "line_no": line_no * 2,
                "line": line,
                "bus": bus,
                "arrived_at": arrived_at,
            }


def _yard_rows():
    defaults = {
        "unscheduled_po": None,
        "scheduled_po": "9:55",
        "actual_po": "10:00",
        "scheduled_pi": "10:30",
        "actual_pi": "10:20",
    }
    defaults |= {
        "bus": "481",
        "operator_no": "200001",
        "route": "K1",
        "uts_depot": "AA",
        "po_depot": "AA",
    }
    overrides = [
        {"actual_pi": "10:03"},
        {"route": "K2", "actual_po": "10:03", "actual_pi": "10:06"},
        {"actual_po": "10:05", "actual_pi": "10:09", "bus": " 481.0 "},
        {"route": "K3", "actual_po": "15:00", "actual_pi": "16:00"},
        {"operator_no": "200002", "published_at": datetime(2024, 4, 29)},
        {"operator_no": "200002", "published_at": NOON},
        {"operator_no": "../x y", "uts_depot": "aa", "actual_pi": "10:01"},
        {
            "operator_no": "9" * 19,
            "route": 'K,"4"',
            "actual_pi": "10:01",
            "unscheduled_po": "x",
        },
        {"operator_no": "200003", "uts_depot": ""},
        {
            "operator_no": "200004",
            "actual_pi": "10:00",
            "scheduled_po": "22:00",
            "uts_depot": None,
        },
        {"operator_no": "200005", "unscheduled_po": "X"},
        *({"operator_no": operator_no} for operator_no in ("*200006", "", None)),
        *({"operator_no": "200007", "route": route} for route in ("", None)),
        *(
            {"operator_no": "200008", "actual_po": time_str}
            for time_str in ("24:00", "9:5", " 9:00", "09:00:00", "", None)
        ),
        *({"bus": bus} for bus in ("SPARE", "", None, "481.00", "0000000481")),
        {"bus": "4817", "operator_no": "200009", "uts_depot": "ZZ"},
        {
            "bus": "1527",
            "actual_po": "23:59",
            "actual_pi": "0:06",
            "scheduled_po": "0:01",
            "scheduled_pi": "x",
        },
        {
            "bus": "1527",
            "actual_po": "0:06",
            "actual_pi": "0:05",
            "service_date": date(2024, 4, 25),
            "uts_depot": "FF",
        },
        {
            "bus": "1527",
            "service_date": date(2024, 4, 28),
            "scheduled_po": None,
            "scheduled_pi": "9:00",
        },
        {"bus": "7", "route": None, "service_date": date(2024, 4, 25)},
        {"bus": "0"},
    ]
    for row_id, override in enumerate(overrides):
        yield {
            "row_id": row_id,
            "service_date": date(2024, 4, 24),
            "published_at": datetime(2024, 4, 25),
            **defaults,
            **override,
        }


def _log_archives(rng):
    log = "\n".join(make_drive_log_lines(rng, datetime(2024, 4, 24, 10), 80)) + "\n"
    name = "OnboardLog0000481240424.txt"
    archives = {
        f"{name}.zip": make_zip((name, b"first\r\nsecond")),
        "OnboardLog0000481240424_1.zip": make_zip(
            (name, b"first\r\nother"), (name, b"new\r\n"), (name, b"new\r\n")
        ),
        "OnboardLog0000481240424_2.zip": make_zip(
            (name, b"first\nsecond"), (name, log.encode("utf-16"))
        ),
        "OnboardLog0004817240430.zip": make_zip(
            ("OnboardLog0004817240424.txt", log.encode("utf-8-sig") + b"\xff\xe2\x82")
        ),
        "OnboardLog0004817240501.zip": make_zip(
            ("diag/", b""), ("diag/unit.cfg", b""), ("diag", b"\n\n")
        ),
        "OnboardLog5004817240423.zip": make_zip(
            ("../escape.txt", b"\xfe\xff\x00a\x00\n\xd8"),
            ("/root.txt", b"\xef\xbb\xbf"),
        ),
        "OnboardLog0000481240431.zip": make_zip(
            ("n" * 300, b"\xef\xbb"), ("OnboardLog0000481240424~v1.txt", b"a\rb")
        ),
        "OnboardLog00004812404240.zip": make_zip(("only/", b"")),
        "onboardlog0000481240430.zip": make_zip(),
        "OnboardLog0240430240425.txt.ZIP": make_zip((name, b"ignored")),
        "OnboardLog0000481240425.zip": b"",
        "OnboardLog0000481240426.zip": make_zip((name, b"cut short"))[:-10],
        "OnboardLog0000481240427.zip": make_zip(
            ("a", b"sound"), (name, b"intact")
        ).replace(b"intact", b"broken"),
        "OnboardLog0000481240428 copy.tmp": b"x" * 1025,
    }
    for index, (archive_name, body) in enumerate(archives.items()):
        yield {
            "archive_name": archive_name,
            "modified_at": NOON + timedelta(hours=(index + 1) // 2),
            "body": body,
        }


def _export_files():
    all_headers = list(HEADER_TYPES)
    legacy_headers = [name for name in all_headers if name not in GPS_HEADERS]
    baseline_headers = [
        "Lat",
        "Long",
        "Heading",
        "DateTime",
        "Speed",
        "Acceleration",
        *"abcdefg",
    ]
    duplicate_backup_headers = ["Lat", "DateTime Backup", "Long", "DateTime Backup"]
    invalid_overrides = [
        {"Speed": "NaN"},
        {"Lat": "1e999"},
        {"Operator": ""},
        {"Operator": "-1"},
        {"Bus_ID": "9" * 19},
    ]
    invalid_overrides += [
        {"Hour of the Day": "3000000000"},
        {"Harsh Braking": "true"},
        {"DateTime": "2024-02-30 00:00:00"},
        {"Route": "a,b"},
    ]
    weekly_files = {
        "a.csv": export_body([1, 2, 2], Speed="1e-05", Route="", Lat="", Depot="0.0"),
        "b.csv": "\r\n\n"
        + export_body(
            [2, 3], legacy_headers[::-1], "\r\n\r\n", Operator="0" * 20 + "7"
        ),
        "c.csv": export_body([4], DateTime="2024-03-10 02:30:00").rstrip(),
        "leap.csv": export_body([8], DateTime="2024-02-29 00:00:00", Speed="+1E2"),
        "empty.csv": "",
        "blank.csv": "\r\n\n",
        "header.csv": export_body([]),
        "cut.csv": export_body([1, 2])[:-30],
        "twice.csv": export_body([1], [*all_headers, "Lat"]),
        "backup.csv": export_body([1, 2], duplicate_backup_headers, "\r\n")
        + "\n1\n1,2,3,4,5",
        "only backup.csv": "DateTime Backup\nx",
        **{
            f"misfit{index}.csv": export_body([1, 2], **cells)
            for index, cells in enumerate(invalid_overrides)
        },
    }
    folders = {
        f"Curated AA {WEEK}": weekly_files,
        f"curated BB {WEEK}": {"a.csv": export_body([2, 5], Speed="2.5")},
        "Redelivery": {
            "a.csv": export_body([1], Speed="x"),
            "b.csv": export_body([3], Speed=""),
            "c.csv": export_body([]),
        },
        "Baseline": {
            "same.csv": export_body([1, 2], baseline_headers),
            "other.csv": export_body([1, 2, 3, 3], baseline_headers, Speed="9")
            + "1,2,3,,5\n1\n1,2,3,short\n",
            "old.csv": "",
        },
        "Candidate": {
            "same.csv": export_body([2, 1], legacy_headers),
            "other.csv": export_body([3, 4, 2], legacy_headers, Speed="")
            + "1,2,3,short,,\n",
            "Old.csv": "",
            "OnboardLog0001527240427-1-curated.csv": export_body([6]),
        },
    }
    for index, (folder, files) in enumerate(folders.items()):
        for name, body in files.items():
            yield {
                "folder": folder,
                "file_name": name,
                "written_at": NOON + timedelta(index // 2),
                "body": body,
            }


def _trips():
    for trip_id in range(1, 40):
        pull_out = datetime(2024, 3, 10, 1, 55) + timedelta(days=trip_id - 1)
        assignment = {
            "bus_id": [1526, 1527, 2716, 2717][trip_id % 4],
            "operator_id": trip_id % 5,
        }
        route_fields = {
            "route": [None, "K1", "E2"][trip_id % 3],
            "uts_depot": ["AA", "aa", "FF"][trip_id % 3],
        }
        yield {
            "trip_id": trip_id,
            **assignment,
            **route_fields,
            "pull_out": pull_out,
            "pull_in": pull_out + timedelta(hours=2),
        }


def _trip_readings(rng):
    reading_counts = {1: 1500, 2: 1, 3: 2, 4: 3, 99: 50} | {
        trip_id: rng.randint(4, 120) for trip_id in range(6, 40)
    }
    for trip_id, count in reading_counts.items():
        for reading in make_erratic_readings(
            rng, datetime(2024, 3, 10, 1, 55) + timedelta(days=trip_id - 1), count
        ):
            yield {
                "trip_id": trip_id,
                **dict(zip(["ts", "lat", "lon", "heading", "speed"], reading)),
            }


def write_edge_case_tables(folder):
    rng = random.Random(7)
    fleet_entries = [
        ("481", "AA"),
        (" 481.0", "AA"),
        ("481", "../B"),
        ("4817", "AA"),
        ("TBD", "AA"),
        (None, "AA"),
        ("5004817", "CC"),
    ]
    tables = {
        "log_lines": _log_lines(rng),
        "yard_rows": _yard_rows(),
        "log_archives": _log_archives(rng),
        "export_files": _export_files(),
        "trips": _trips(),
        "trip_readings": _trip_readings(rng),
        "fleet_lists": (
            {"bus": bus, "list_depot": depot} for bus, depot in fleet_entries
        ),
        "depots": (
            {"code": letter * 2, "depot": f"DEPOT {letter}", "division": name}
            for letter, name in zip("ABCDEF", DIVISIONS)
        ),
    }
    for name, rows in tables.items():
        rows = list(rows)
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")
