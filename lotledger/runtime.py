"""Shared job helpers for concurrent execution and common DataFrame operations."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def unique_token() -> str:
    """Return a short random token for making names unique across runs."""
    return uuid.uuid4().hex[:16]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Waits for all steps to finish before raising a failure, so no writes are left in progress.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_single_row_df(
    spark: SparkSession, schema: StructType, *values: Any
) -> DataFrame:
    """Create a single-row DataFrame from literals, so writing it needs no Python worker."""
    columns = [
        F.lit(v).cast(f.dataType).alias(f.name)
        for f, v in zip(schema, values, strict=True)
    ]
    return spark.range(1, numPartitions=1).select(*columns)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_max_value(df: DataFrame, column: str) -> Any:
    """Return a column's maximum non-null value, or None. Runs one job with no shuffle."""
    max_row = df.select(column).orderBy(column, ascending=False).first()
    return max_row[0] if max_row else None
