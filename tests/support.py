"""Test helpers for comparing results and reading output files."""

import csv
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.queries.sql import build_sql
from kerbline.sources.tables import SCHEMAS

# Losing the GPS fix looks like moving thousands of miles in a second, so micrometre errors show up in these columns.
COLUMN_TOLERANCES = {
    "gps_acceleration": 1e-4,
    "gps_g_force": 1e-4,
    "gps_g_force_g": 1e-4,
}
# Display-only columns whose text depends on how Spark formats values.
SHOWN_COLUMNS = ("stored", "expected")


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_rows(data):
    return data.toArrow().to_pylist() if isinstance(data, DataFrame) else list(data)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql_query(name, folder):
    """Run the named query's SQL in DuckDB against the Parquet tables in ``folder`` and return the rows as dicts."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(build_sql(name))
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    if actual and expected:
        assert sorted(actual[0]) == sorted(expected[0])
    float_columns = sorted(
        {
            name
            for row in actual + expected
            for name, value in row.items()
            if isinstance(value, float)
        }
    )

    def exact_match_key(row):
        return repr(
            [(name, row[name]) for name in sorted(row) if name not in float_columns]
        )

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: (
                exact_match_key(row),
                [row[name] or 0 for name in float_columns],
            ),
        )

    unexpected = set(map(exact_match_key, actual))
    missing = set(map(exact_match_key, expected))
    unexpected, missing = (
        sorted(unexpected - missing)[:3],
        sorted(missing - unexpected)[:3],
    )
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for name in float_columns:
            if actual_row[name] != expected_row[name]:
                tolerance = COLUMN_TOLERANCES.get(name, 1e-8)
                assert None not in (
                    actual_row[name],
                    expected_row[name],
                ), f"{name}: {actual_row} != {expected_row}"
                is_close = math.isclose(
                    actual_row[name],
                    expected_row[name],
                    rel_tol=1e-8,
                    abs_tol=tolerance,
                )
                assert is_close, f"{name}: {actual_row} != {expected_row}"


def read_tree(folder):
    """Return the bytes of every file under ``folder``, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def read_csv_rows(folder, pattern="*.csv"):
    """Return the rows of the matching CSV files in ``folder`` as dicts keyed by header."""
    rows = []
    for path in sorted(Path(folder).glob(pattern)):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_tree(folder, contents):
    """Write files from a mapping of relative paths to text or bytes, and return ``folder`` as a string."""
    for name, content in contents.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def prefetch_results(request, func):
    """Run ``func`` in a thread pool with the parameters of each selected test that uses the calling fixture.

    On small test inputs, query planning dominates the runtime and leaves cores idle. Yields futures keyed by test ID.
    """
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_items = [
        item for item in module_items if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(func, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)
