"""Distributed prefix sums over a table, with each task processing at most one range partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import summarize
from kerbline.llm.frames import with_lookup
from kerbline.runtime import materialize_as_parquet


def with_exclusive_prefix_sums(
    df: DataFrame, order_by: list[str], group_by: Sequence[str] = (), **sums: str
) -> DataFrame:
    """Add each named expression's sum over the preceding rows of its group. ``order_by`` must have no ties.

    Rows are range-partitioned and materialized so that a retried task sees the same range. Each range is then summed
    independently and offset by the total of the preceding ranges. The offsets take one row per group and range.
    """
    partitioned_df = materialize_as_parquet(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_totals = summarize(
        partitioned_df,
        [*group_by, "_range"],
        **{name: f"sum({value})" for name, value in sums.items()},
    )
    offsets = [
        _exclusive_prefix_sum(F.col(name), group_by, ["_range"]).alias(name)
        for name in sums
    ]
    offsets = materialize_as_parquet(range_totals.select(*group_by, "_range", *offsets))

    def add_offsets(offset_row: str) -> str:
        return f"struct({', '.join(f'{offset_row}.{name} + {name} AS {name}' for name in sums)})"

    local_sums = {
        name: _exclusive_prefix_sum(F.expr(value), [*group_by, "_range"], order_by)
        for name, value in sums.items()
    }
    join_keys = {name: F.col(name) for name in (*group_by, "_range")}
    return with_lookup(
        partitioned_df.withColumns(local_sums), offsets, add_offsets, **join_keys
    ).drop("_range")


def _exclusive_prefix_sum(
    value: Column, partition_by: Sequence[str], order_by: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - value
