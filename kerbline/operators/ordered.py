"""Skew-tolerant window operations over ordered groups of any size.

Most rules here compare a row with adjacent rows in a log or a trip. A standard window processes a whole
group in one task, which suits regular groups but fails for a skewed group holding a third of the
data. Rules are therefore written as *steps*: functions of ``(rows, sequence)`` that use the
:class:`Sequence` for lag/lead values and running aggregates. :func:`apply_ordered_steps` runs them

* on regular groups as standard windows, sharing one shuffle and one sort;
* on oversized groups in blocks, with one shuffle per step. Each block is padded with overlap rows from
  nearby blocks, and running aggregates carry across block boundaries through one summary row per block.

Both strategies produce identical rows. A step may depend on at most ``OVERLAP_ROWS`` rows on either
side, and must fetch their values before calling ``earlier`` or ``latch``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns, summarize
from kerbline.runtime import materialize_as_parquet, broadcast_if_small, materialize

MAX_GROUP_ROWS_SETTING = "spark.kerbline.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000
TASK_ROWS_SETTING = "spark.kerbline.sortedRowsPerTask"
DEFAULT_TASK_ROWS = 500_000
# Number of blocks in a maximum-size group, chosen so that blocks hash evenly across tasks.
BLOCKS_PER_MAX_GROUP = 8
OVERLAP_ROWS = 32

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

Step = Callable[[DataFrame, "Sequence"], DataFrame]


class Sequence:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, which must be unique within a group.

    Use it directly only when group size is bounded; :func:`apply_ordered_steps` handles groups of any size.
    """

    def __init__(self, keys: Iterable[str], order: Iterable[str]):
        self.keys = list(keys)
        self.order = list(order)

    def run(self, rows: DataFrame, *steps: Step) -> DataFrame:
        """Apply the steps in order."""
        return chain_steps(*steps)(rows, self)

    def neighbours(self, rows: DataFrame, **window_exprs: str) -> DataFrame:
        """Add values from nearby rows using window functions, such as ``speed_before="lag(speed)"``."""
        return rows.selectExpr(
            "*",
            *(
                f"{expr} {self._over()} AS {name}"
                for name, expr in window_exprs.items()
            ),
        )

    def earlier(
        self, rows: DataFrame, name: str, aggregate: str, value: str
    ) -> DataFrame:
        """Add the running ``sum`` or ``max`` of ``value`` over all preceding rows; null if there are none."""
        return rows.selectExpr(
            "*", f"{aggregate}({value}) {self._over(_PRECEDING_ROWS_FRAME)} AS {name}"
        )

    def overall(
        self, rows: DataFrame, name: str, aggregate: str, value: str
    ) -> DataFrame:
        """Add the ``sum`` or ``max`` of ``value`` over the whole group."""
        return rows.selectExpr(
            "*", f"{aggregate}({value}) {self._over(_ALL_ROWS_FRAME)} AS {name}"
        )

    def latch(self, rows: DataFrame, name: str, clear: str, flip: str) -> DataFrame:
        """Add the value of a boolean state, initially false, as it is before each row is applied.

        Each row first resets the state if ``clear`` is true, then toggles it if ``flip`` is true. The state is
        therefore the parity of the toggles since the last reset, so no iteration over the rows is needed.
        """
        flip_count = (
            f"coalesce(sum(int({flip})) {self._over(_PRECEDING_ROWS_FRAME)}, 0)"
        )
        flip_count_at_reset = f"coalesce(max(if({clear}, _flips, NULL)) {self._over(_PRECEDING_ROWS_FRAME)}, 0)"
        rows_with_counts = rows.selectExpr("*", f"{flip_count} AS _flips")
        return rows_with_counts.selectExpr(
            "* EXCEPT (_flips)", f"(_flips - {flip_count_at_reset}) % 2 = 1 AS {name}"
        )

    def _over(self, frame: str = "") -> str:
        partition_clause = f"PARTITION BY {', '.join(self.keys)}" if self.keys else ""
        return f"OVER ({partition_clause} ORDER BY {', '.join(self.order)} {frame})"


class _BlockedSequence(Sequence):
    """A sequence subpartitioned by an increasing ``_block`` number. Within a step, ``_own`` is false for overlap rows."""

    def __init__(self, keys: Iterable[str], order: Iterable[str]):
        self._blocks = Sequence(keys, ["_block"])
        self._has_unsaved_windows = False
        super().__init__([*self._blocks.keys, "_block"], order)

    def run(self, rows: DataFrame, *steps: Step) -> DataFrame:
        for step in steps:
            rows = self._saved(rows)
            padded_rows = with_columns(rows, _own="true").unionByName(
                with_columns(self._margins(rows), _own="false")
            )
            # Repartition explicitly: partitioning by group also satisfies a window over blocks,
            # which would leave the whole group in one task.
            rows = (
                step(padded_rows.repartition(*self.keys), self)
                .where("_own")
                .drop("_own")
            )
        return rows.drop("_block")

    def earlier(
        self, rows: DataFrame, name: str, aggregate: str, value: str
    ) -> DataFrame:
        rows = self._with_carry(rows, self._blocks.earlier, aggregate, value)
        rows = super().earlier(rows, "_local", aggregate, f"if(_own, {value}, NULL)")
        combined = {
            "sum": "coalesce(_carry + _local, _carry, _local)",
            "max": "greatest(_carry, _local)",
        }[aggregate]
        return rows.selectExpr("* EXCEPT (_carry, _local)", f"{combined} AS {name}")

    def overall(
        self, rows: DataFrame, name: str, aggregate: str, value: str
    ) -> DataFrame:
        return self._with_carry(
            rows, self._blocks.overall, aggregate, value
        ).withColumnRenamed("_carry", name)

    def latch(self, rows: DataFrame, name: str, clear: str, flip: str) -> DataFrame:
        """Carry the state across blocks by reducing each to one transition: an optional reset, then an optional toggle."""
        rows = with_columns(rows.where("_own"), _clear=clear, _flip=flip)
        rows = super().earlier(rows, "_cleared", "max", "_clear")
        rows = self._saved(super().latch(rows, "_local", "_clear", "_flip"))
        last_state = (
            f"max_by((_local AND NOT _clear) != _flip, struct({', '.join(self.order)}))"
        )
        transitions = summarize(rows, self.keys, _clear="max(_clear)", _flip=last_state)
        return self._attach(
            rows, self._blocks.latch(transitions, "_carry", "_clear", "_flip")
        ).selectExpr(
            "* EXCEPT (_clear, _flip, _cleared, _local, _carry)",
            f"_local != (_carry AND _cleared IS NOT TRUE) AS {name}",
        )

    def _over(self, frame: str = "") -> str:
        self._has_unsaved_windows = True
        return super()._over(frame)

    def _saved(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` if any windows are pending, so that reuse does not recompute a shuffle or window."""
        if self._has_unsaved_windows:
            rows, self._has_unsaved_windows = materialize(rows), False
        return rows

    def _with_carry(
        self, rows: DataFrame, block_window_fn: Callable, aggregate: str, value: str
    ) -> DataFrame:
        rows = self._saved(rows)
        block_totals = summarize(
            rows.where("_own"), self.keys, _total=f"{aggregate}({value})"
        )
        return self._attach(
            rows, block_window_fn(block_totals, "_carry", aggregate, "_total")
        )

    def _attach(self, rows: DataFrame, block_summaries: DataFrame) -> DataFrame:
        return rows.join(
            materialize_as_parquet(block_summaries.select(*self.keys, "_carry")),
            self.keys,
        )

    def _margins(self, rows: DataFrame) -> DataFrame:
        """Return the overlap rows: copies of the rows just before and after each block, assigned to that block."""
        row_struct = F.struct(
            *self.order,
            *(name for name in rows.columns if name not in self.keys + self.order),
        )

        def get_overlap_rows(from_later_blocks: bool) -> DataFrame:
            direction = F.asc if from_later_blocks else F.desc
            row_number = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(*map(direction, self.order))
            )
            boundary_rows = rows.withColumn("_place", row_number).where(
                f"_place <= {OVERLAP_ROWS}"
            )
            boundaries = summarize(
                boundary_rows, self.keys, _edge=F.collect_list(row_struct)
            )
            # A block may contain a single row, so the overlap can span up to OVERLAP_ROWS blocks.
            block_window = (
                Window.partitionBy(*self._blocks.keys)
                .orderBy(direction("_block"))
                .rowsBetween(1, OVERLAP_ROWS)
            )
            candidates = F.sort_array(
                F.flatten(F.collect_list("_edge").over(block_window)),
                asc=from_later_blocks,
            )
            return boundaries.withColumn(
                "_margin", F.slice(candidates, 1, OVERLAP_ROWS)
            ).select(*self.keys, F.inline("_margin"))

        return get_overlap_rows(from_later_blocks=True).unionByName(
            get_overlap_rows(from_later_blocks=False)
        )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_block_rows(spark: SparkSession) -> int:
    """Return the number of rows per block used to split oversized groups."""
    return math.ceil(get_max_group_rows(spark) / BLOCKS_PER_MAX_GROUP)


def find_oversized_groups(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the keys and ``count`` of groups too large for one task, or None if there are none."""
    oversized = materialize(
        rows.groupBy(*keys)
        .count()
        .where(f"count > {get_max_group_rows(rows.sparkSession)}")
    )
    return None if oversized.isEmpty() else oversized


def repartition_by_keys(rows: DataFrame, keys: list[str], row_count: int) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys``, using enough partitions to keep each task's sort small.

    Spark coalesces partitions by compressed size, but readings take twenty times that space once sorted.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        row_count
        / (cores * int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))))
    )
    return (
        rows.repartition(tasks_per_core * cores, *keys)
        if tasks_per_core > 1
        else rows.repartition(*keys)
    )


def apply_ordered_steps(
    rows: DataFrame,
    keys: Iterable[str],
    order: Iterable[str],
    *steps: Step,
    position: Column | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``steps`` to each ordered group of ``keys``, regardless of its size. Keys must not be null.

    ``position`` is an integer column that increases with the sort order, such as a line number. It is used to split
    oversized groups into blocks; without it they are range-partitioned on sampled boundaries.

    ``prepare`` is an expensive transformation that runs before the steps but is skipped when counting group sizes.
    It may drop rows and add columns, including additional keys, and must process each group independently.
    """
    sequence = Sequence(keys, order)
    input_keys = [key for key in sequence.keys if key in rows.columns]
    group_sizes = rows.groupBy(*input_keys).count()
    row_count, max_size = group_sizes.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()

    def process_regular_groups(regular_rows: DataFrame) -> DataFrame:
        return sequence.run(
            repartition_by_keys(
                prepare(regular_rows) if prepare else regular_rows,
                input_keys,
                row_count,
            ),
            *steps,
        )

    oversized_groups = (
        find_oversized_groups(rows, input_keys)
        if max_size > get_max_group_rows(rows.sparkSession)
        else None
    )
    if oversized_groups is None:
        return process_regular_groups(rows)

    oversized_keys = broadcast_if_small(oversized_groups.drop("count"))
    oversized_rows = rows.join(oversized_keys, input_keys, "left_semi")
    if prepare:
        oversized_rows = materialize(prepare(oversized_rows))
    block_rows = get_block_rows(rows.sparkSession)
    if position is None:
        block_count = math.ceil(
            oversized_groups.selectExpr("sum(count)").first()[0] / block_rows
        )
        blocks = _assign_range_blocks(
            oversized_rows, sequence.keys + sequence.order, block_count
        )
    else:
        blocks = oversized_rows.withColumn("_block", F.floor(position / block_rows))
    regular_result = process_regular_groups(
        rows.join(oversized_keys, input_keys, "left_anti")
    )
    return regular_result.unionByName(
        _BlockedSequence(sequence.keys, sequence.order).run(blocks, *steps)
    )


def chain_steps(*steps: Step) -> Step:
    """Compose steps into one to save shuffles on oversized groups. The result must meet a single step's constraints."""

    def run_steps(rows: DataFrame, sequence: Sequence) -> DataFrame:
        for step in steps:
            rows = step(rows, sequence)
        return rows

    return run_steps


def row_number_step(name: str) -> Step:
    """Return a step that adds a 1-based row number within each group."""

    def add_row_number(rows: DataFrame, sequence: Sequence) -> DataFrame:
        return with_columns(
            sequence.earlier(rows, name, "sum", "1"),
            **{name: f"coalesce({name}, 0) + 1"},
        )

    return add_row_number


def with_global_row_number(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add a global 1-based row number in the given order, without moving all rows to a single partition."""
    blocks = with_columns(_assign_range_blocks(rows, order), _own="true")
    return row_number_step(name)(blocks, _BlockedSequence([], order)).drop(
        "_own", "_block"
    )


def _assign_range_blocks(
    rows: DataFrame, order: list[str], block_count: int | None = None
) -> DataFrame:
    """Add ``_block`` by range partitioning. Boundaries are sampled, so the result is materialized to keep them stable."""
    partitioned = (
        rows.repartitionByRange(block_count, *order)
        if block_count
        else rows.repartitionByRange(*order)
    )
    return materialize(partitioned.withColumn("_block", F.spark_partition_id()))
