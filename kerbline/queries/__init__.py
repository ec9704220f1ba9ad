"""Entry points that run each job and report on a folder of input tables: ``query(spark, data_dir)``.

Queries use the reporting period in :mod:`kerbline.queries.period`. Any output is written to a new folder
under ``spark.checkpoint.dir``. For other periods and locations, call the jobs directly or use the CLI.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbline.queries import (
    archives,
    audits,
    curation,
    driving,
    exports,
    shifts,
    streams,
    trips,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            archives,
            audits,
            curation,
            driving,
            exports,
            shifts,
            streams,
            trips,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
