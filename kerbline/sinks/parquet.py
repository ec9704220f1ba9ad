"""Parquet sinks, optionally partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.columns import with_columns
from kerbline.layout import DAY_COLUMN
from kerbline.storage import Folder, literally

# Each task writes one file per day in its data. Above this many days, the output files would be too small.
MAX_DAYS_PER_TASK = 16


def write_parquet(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write rows to a new Parquet folder and return a DataFrame that reads them back."""
    location = Folder(folder).location
    df.write.parquet(location, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(literally(location))


def write_by_day(records: DataFrame, folder: str, n_days: int) -> DataFrame:
    """Like :func:`write_parquet`, but partitioned by a ``DAY_COLUMN`` derived from ``ts``.

    ``n_days`` is the approximate number of days in the data. A week or two is written without a shuffle. Longer
    periods are first rebalanced by day, which still splits a large day across tasks.
    """
    dated_df = with_columns(records, **{DAY_COLUMN: "date(ts)"})
    output_df = (
        dated_df.hint("rebalance", DAY_COLUMN)
        if n_days > MAX_DAYS_PER_TASK
        else dated_df
    )
    return write_parquet(output_df, folder, DAY_COLUMN)
