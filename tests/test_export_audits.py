"""Tests for export audits on cases not covered by the sample tables. The invalid values are synthetic."""

import random
import re
from datetime import date, datetime, timedelta

from kerbline.operators.export_audits import with_attribution
from kerbline.plans.exports import audit_export_values
from kerbline.sources.tables import SCHEMAS, read_table
from tests.brute import files
from tests.brute.logs import changed
from tests.oddities import NOON, export_body
from tests.support import (
    SHOWN_COLUMNS,
    assert_same_rows,
    make_df,
    get_executed_plan,
    collect_rows,
)


def test_attribution_counts_many_overlapping_shifts_exactly_at_boundaries(spark, odd):
    rng = random.Random(0)
    start = datetime(2024, 4, 24)
    minutes = [0, 1439, *rng.sample(range(1440), 30)]
    null_row = dict.fromkeys(re.findall(r"(\w+) string", SCHEMAS["yard_rows"]))
    yard_rows = [
        null_row
        | {
            "row_id": n,
            "service_date": date(2024, 4, 24),
            "bus": str(1000 if n % 4 else rng.randrange(30)),
        }
        | {
            name: "{}:{:02}".format(*divmod(rng.choice(minutes), 60))
            for name in ("actual_po", "actual_pi")
        }
        | {"operator_no": rng.choice(["1", "01", "2", "x"]), "route": rng.choice("AB")}
        | {"uts_depot": rng.choice(["", "AA"])}
        for n in range(200)
    ]
    rows = [
        {
            "bus_id": rng.choice([1000, *range(30)]),
            "ts": start
            + timedelta(
                rng.randrange(2),
                60 * rng.choice(minutes) + rng.choice([-1, 0, 0, 1, 3333]),
            ),
            "operator_id": rng.randint(1, 2),
            "route": rng.choice(["A", "B", None]),
            "uts_depot": rng.choice([None, "AA"]),
        }
        for _ in range(5000)
    ]
    schema = "bus_id bigint, ts timestamp_ntz, operator_id bigint, route string, uts_depot string"
    attributed_df = with_attribution(
        make_df(spark, rows, schema), make_df(spark, yard_rows, SCHEMAS["yard_rows"])
    )
    expected = list(files.attribution(changed(odd, yard_rows=yard_rows), rows))
    assert len({row["verdict"] for row in expected}) == 6
    assert not re.search(
        "NestedLoop|Cartesian|pull_out", get_executed_plan(attributed_df)
    )
    assert_same_rows(attributed_df, expected)


def test_validates_values_against_stored_inputs_with_random_empty_fields(
    spark, odd, tmp_path
):
    rng = random.Random(0)
    choices = {
        "double": ["", "0", "0.004", "-9", "9", "9.04"],
        "boolean": ["True", "False"],
    }
    choices |= {"string": ["", "0.0", "AA", "Harbor", "None", "Harsh Acceleration"]}

    def make_body(headers):
        def make_row():
            cells = {
                name: rng.choice(choices[dtype])
                for name, dtype in files.HEADER_TYPES.items()
                if dtype in choices
            }
            return export_body([rng.randrange(60)], headers, **cells).splitlines(
                keepends=True
            )[1]

        return export_body([], headers) + "".join(make_row() for _ in range(40))

    legacy_headers = [
        name for name in files.HEADER_TYPES if name not in files.GPS_HEADERS
    ]
    bodies = [
        export_body([1, 3], Speed="5.5"),
        make_body(legacy_headers),
        *(make_body(list(files.HEADER_TYPES)) for _ in range(9)),
    ]
    exports = [
        {"folder": "a", "file_name": str(n), "written_at": NOON, "body": text}
        for n, text in enumerate(bodies)
    ]
    depots = read_table(spark, odd.folder, "depots")
    findings = audit_export_values(
        make_df(spark, exports, SCHEMAS["export_files"]), depots, f"{tmp_path}/out"
    )
    assert_same_rows(
        findings.drop(*SHOWN_COLUMNS),
        files.audit_export_values(changed(odd, export_files=exports)),
    )
    reported_values = findings.where(
        "file_name = '0' AND row_no = 2 AND column_name = 'acceleration'"
    ).select(*SHOWN_COLUMNS)
    assert collect_rows(reported_values) == [{"stored": "1.5", "expected": "2.0"}]
