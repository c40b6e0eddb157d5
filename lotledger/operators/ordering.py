"""Distributed running totals and row numbers for data too large to sort in one task.

A window function processes each window partition in a single task. Here the rows are instead
range-partitioned into blocks; each block is summed independently and offset by the total of the
preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.scratch import materialize

_BLOCK_COLUMN = "_block"

Order = Sequence[Column | str]


class RunningTotals(NamedTuple):
    """Rows with running total columns, and the grand total for each column."""

    rows: DataFrame
    totals: dict[str, int]


def running_totals(df: DataFrame, order_by: Order, **exprs: Column) -> RunningTotals:
    """Add an inclusive running total of each integer expression, named after its keyword.

    ``order_by`` must have no ties. A running total of 1 gives consecutive row numbers.
    """
    blocks = _range_partition(df, order_by)
    sums = [F.sum(expr).alias(name) for name, expr in exprs.items()]
    sums_by_block = {
        row[_BLOCK_COLUMN]: row.asDict()
        for row in blocks.groupBy(_BLOCK_COLUMN).agg(*sums).collect()
    }
    ordered_sums = [
        sums_by_block.get(block_id, {})
        for block_id in range(max(sums_by_block, default=0) + 1)
    ]

    block_window = _cumulative_window([_BLOCK_COLUMN], order_by)
    columns, totals = {}, {}
    for name, expr in exprs.items():
        *offsets, totals[name] = accumulate(
            (block_sums.get(name) or 0 for block_sums in ordered_sums), initial=0
        )
        columns[name] = F.get(F.lit(offsets), _BLOCK_COLUMN) + F.sum(expr).over(
            block_window
        )
    return RunningTotals(blocks.withColumns(columns).drop(_BLOCK_COLUMN), totals)


def running_total_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Order,
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add a running total of ``value_column`` within each group. Group keys must not be null."""
    blocks = _range_partition(df, [*group_columns, *order_by])
    block_keys = [*group_columns, _BLOCK_COLUMN]
    offset = F.sum("_sum").over(
        _cumulative_window(group_columns, [_BLOCK_COLUMN])
    ) - F.col("_sum")
    block_sums = blocks.groupBy(*block_keys).agg(F.sum(value_column).alias("_sum"))
    return (
        blocks.join(block_sums.select(*block_keys, offset.alias("_before")), block_keys)
        .withColumn(
            output_column,
            F.col("_before")
            + F.sum(value_column).over(_cumulative_window(block_keys, order_by)),
        )
        .drop(_BLOCK_COLUMN, "_before")
    )


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep them stable across both reads.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def _cumulative_window(partition_by: Sequence[str], order_by: Order):
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
