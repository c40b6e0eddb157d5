"""Multiset operations for keyless tables, where duplicate counts matter."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lotledger.operators.sieve import BloomFilter
from lotledger.runtime import shuffle_partitions, union_all

_COPIES_PER_CHUNK = 10_000


def count_copies(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count as ``copies``."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def compare_copies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row from either side with its ``left_copies`` and ``right_copies``.

    The comparison is null-safe. Counts are partially aggregated before the only shuffle.
    """
    return _group_equal_rows(left, right).agg(
        F.count_if("_left").alias("left_copies"),
        F.count_if(~F.col("_left")).alias("right_copies"),
    )


def repeat_rows(row_counts: DataFrame) -> DataFrame:
    """Invert :func:`count_copies`, spreading heavily duplicated rows across tasks in chunks."""
    columns = row_counts.drop("copies").columns
    copies = F.col("copies")
    chunk_starts = F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_CHUNK))
    chunk_size = F.least(copies - F.col("_start"), F.lit(_COPIES_PER_CHUNK))
    return (
        row_counts.filter(copies > 0)
        .withColumn("_start", F.explode(chunk_starts))
        .repartition(shuffle_partitions(row_counts.sparkSession), *columns, "_start")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select(*columns)
    )


def subtract_copies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the multiset difference, equivalent to ``left.exceptAll(right)``."""
    remaining_copies = (F.col("left_copies") - F.col("right_copies")).alias("copies")
    return repeat_rows(
        compare_copies(left, right).select(*left.columns, remaining_copies)
    )


def subtract_small_multiset(rows: DataFrame, few: DataFrame) -> DataFrame:
    """Like :func:`subtract_copies`, but shuffle only rows that pass a Bloom filter of ``few``."""
    candidates, unmatched = BloomFilter.of(few.select(*rows.columns)).split(rows)
    is_left = F.col("_left")
    # Grouping normalizes -0.0 to 0.0, so take floating-point values from the original rows.
    float_aliases = {
        name: f"_held_{name}"
        for name, dtype in rows.dtypes
        if dtype in ("float", "double")
    }
    row_counts = _group_equal_rows(candidates, few).agg(
        (F.count_if(is_left) - F.count_if(~is_left)).alias("copies"),
        *(
            F.max(F.when(is_left, F.col(name))).alias(alias)
            for name, alias in float_aliases.items()
        ),
    )
    output_columns = (
        F.col(float_aliases.get(name, name)).alias(name) for name in rows.columns
    )
    return unmatched.unionByName(
        repeat_rows(row_counts.select(*output_columns, "copies"))
    )


def intersect_small_multiset(rows: DataFrame, few: DataFrame) -> DataFrame:
    """Return the multiset intersection, equivalent to ``rows.intersectAll(few)``."""
    candidates, _ = BloomFilter.of(few.select(*rows.columns)).split(rows)
    shared_copies = F.least("left_copies", "right_copies").alias("copies")
    return repeat_rows(
        compare_copies(candidates, few).select(*rows.columns, shared_copies)
    )


def _group_equal_rows(left: DataFrame, right: DataFrame) -> GroupedData:
    combined = union_all(
        left.withColumn("_left", F.lit(True)), right.withColumn("_left", F.lit(False))
    )
    return combined.groupBy(*left.columns)
