import os
from pathlib import Path

import pytest

from kerbline.session import build_session
from tests.brute.basics import Tables
from tests.oddities import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "kerbline-tests",
        {
            # Four cores, and two attempts per task.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "6g",
            # Disable the optimising JIT compiler (C2): its overhead outweighs the benefit on small test data.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:ReservedCodeCacheSize=512m"
            " -XX:TieredStopAtLevel=1 -XX:+UseTransparentHugePages",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(work_dir / "shared"),
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            # Daylight saving and a half-hour offset expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    """Sample tables with the data quality issues typical of a week's uploads."""
    return Tables(str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Small tables in which nearly every row is an edge case."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return Tables(str(data_dir))
