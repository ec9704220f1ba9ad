"""DataFrame helpers for adding columns, aggregating and joining on potentially skewed keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _to_column(value: str | Column) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def with_columns(rows: DataFrame, **columns: str | Column) -> DataFrame:
    """Add or replace columns, each given as a Column or a SQL expression."""
    return rows.withColumns(
        {name: _to_column(value) for name, value in columns.items()}
    )


def summarize(
    rows: DataFrame, keys: Iterable[str | Column], **aggregates: str | Column
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates, each given as a Column or a SQL expression."""
    return rows.groupBy(*keys).agg(
        *(_to_column(value).alias(name) for name, value in aggregates.items())
    )


def allow_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that a join on its grouping keys is eligible for skew join optimization.

    Spark splits a skewed join only if both sides come directly from a shuffle, which an aggregate does not.
    """
    return aggregated_df.hint("rebalance")


def with_group_aggregates(
    rows: DataFrame, keys: list[str], **aggregates: str | Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not send a hot key to a single task."""
    return rows.join(allow_skew_join(summarize(rows, keys, **aggregates)), keys).select(
        *rows.columns, *aggregates
    )


def semi_join(rows: DataFrame, right_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows whose join keys occur in ``right_df``. Tolerates key skew on either side."""
    return rows.join(
        allow_skew_join(right_df.select(*keys).distinct()), keys, "left_semi"
    )


def on_days(rows: DataFrame, date_col: str, dates_df: DataFrame) -> DataFrame:
    """Filter to the dates in the single-column ``dates_df``, inlined as literals so that the scan prunes other days."""
    epoch_days = (
        dates_df.toDF("day").selectExpr("collect_set(unix_date(day))").first()[0]
    )
    return rows.where(
        f"{date_col} IN ({', '.join(f'date_from_unix_date({day})' for day in epoch_days) or 'NULL'})"
    )


def first_per_group(
    rows: DataFrame, keys: Iterable[str], order_by: Iterable[str | Column]
) -> DataFrame:
    """Return the first row of each group in the given order.

    Spark applies this limit on both sides of the shuffle, so each task shuffles only one row for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")
