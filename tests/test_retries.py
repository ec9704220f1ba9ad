"""Task retries are idempotent: a task that fails partway and is retried produces the same files and rows."""

import pytest
from pyspark import TaskContext

from kerbline.plans import curate, ingest
from kerbline.sources.tables import read_table, read_tables
from kerbline.streaming.arrivals import Inbox
from tests.brute import expected_rows
from tests.brute.files import deliveries
from tests.support import assert_same_rows, read_tree, settings


def fail_first_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it has emitted them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.fixture(autouse=True)
def small_batches(spark):
    """Use small Arrow batches so that rows reach the writers before the task fails."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        yield


def test_extraction_writes_each_member_once_on_retry(spark, odd, tmp_path):
    extracted_df = ingest.extract_archives(
        fail_first_attempt(read_table(spark, odd.folder, "log_archives")),
        str(tmp_path / "logs"),
    )
    assert_same_rows(extracted_df, expected_rows("extract_archives", odd))
    latest_contents = [
        members[-1]["content"] for members in deliveries(odd.log_archives).values()
    ]
    assert sorted(read_tree(tmp_path / "logs").values()) == sorted(latest_contents)


def test_inbox_emits_one_notification_per_object_on_retry(spark, odd, tmp_path):
    inbox = Inbox(spark, str(tmp_path), "log_archives")
    inbox.deliver(fail_first_attempt(read_table(spark, odd.folder, "log_archives")))
    assert_same_rows(
        inbox.fetch(spark.read.parquet(f"{tmp_path}/notices")), odd.log_archives
    )


def test_curation_returns_same_records_on_retry(spark, odd, tmp_path):
    lines_df, yard_df, depots_df = read_tables(
        spark, odd.folder, "log_lines", "yard_rows", "depots"
    )
    curated_df = curate.curate_logs(
        fail_first_attempt(lines_df),
        fail_first_attempt(yard_df),
        depots_df,
        str(tmp_path / "run"),
    )
    assert_same_rows(curated_df, expected_rows("curate_logs", odd))
