"""Exact medians for groups of any size, without fully sorting each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.lookup import join_lookup
from lotledger.operators.ordering import running_total_per_group
from lotledger.scratch import materialize

# Each bin is about 0.4% wide, which bounds a group's histogram size regardless of its row count.
_BINS_PER_LOG_UNIT = 256


def lower_medians(
    df: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Return the ``median`` at rank ceil(n / 2) for each non-null group of n positive values.

    A histogram locates the bin containing that rank. Only the values in that bin are shuffled
    and sorted.
    """
    binned = df.select(
        *group_columns,
        value_column,
        F.floor(F.log(value_column) * _BINS_PER_LOG_UNIT).alias("bin"),
    )
    group_window = Window.partitionBy(*group_columns)
    median_rank = F.shiftright(F.sum("count").over(group_window) + 1, 1)
    preceding_count = F.sum("count").over(group_window.orderBy("bin")) - F.col("count")
    median_bins = materialize(
        binned.groupBy(*group_columns, "bin")
        .count()
        .withColumn("place", median_rank - preceding_count)
        .filter(F.col("place").between(1, F.col("count")))
        .drop("count")
    )
    candidates = join_lookup(binned, median_bins, [*group_columns, "bin"], "inner")
    value_counts = candidates.groupBy(*group_columns, value_column, "place").count()
    cumulative_counts = running_total_per_group(
        value_counts, group_columns, [value_column], "count", "reached"
    )
    is_median = F.col("place").between(
        F.col("reached") - F.col("count") + 1, F.col("reached")
    )
    return cumulative_counts.filter(is_median).select(
        *group_columns, F.col(value_column).alias("median")
    )
