"""Approximate reports that run in a single pass with bounded memory and a small, known error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.dates import has_valid_month
from lotledger.functions.sales import is_priced, model_category, revenue_per_unit
from lotledger.runtime import shuffle_partitions
from lotledger.schemas import DIMENSIONS, IDS, PRODUCT_COLUMNS

# 2^14 registers: at most 16 KB per sketch and a standard error of about 0.8%.
_SKETCH_BITS = 14
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def branch_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of branch ids per category and month."""
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("branch_id"), _SKETCH_BITS)
    return (
        sales.dropna(subset=["branch_id", "model_id", "sale_year"])
        .filter(has_valid_month())
        .groupBy(model_category(), "sale_year", "sale_month")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def active_branches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct branches per category by month and year. Yearly rows have a null month."""
    year_keys = ["model_catogery", "sale_year"]
    month_keys = [*year_keys, "sale_month"]
    return sketches.groupingSets([month_keys, year_keys], *month_keys).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_branches"),
    )


def price_quantiles(sales: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the p10, p50 and p90 unit price per model and year, with the exact min and max."""
    quantiles = F.percentile_approx(
        "price", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        sales.dropna(subset=PRODUCT_COLUMNS)
        .filter(is_priced())
        .select(*PRODUCT_COLUMNS, revenue_per_unit().alias("price"))
        .groupBy(*PRODUCT_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.min("price").alias("min_price"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("price").alias("max_price"),
        )
    )


def frequent_members(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the ids in each dimension that appear in at least ``min_share`` of all rows.

    The frequent-items sketch never undercounts, and here overcounts by at most 5% of the
    threshold. Sketches are merged in two stages, so no task receives every other task's sketches.
    """
    max_items_tracked = F.lit(math.ceil(80 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    names = [dimension.name for dimension in DIMENSIONS]

    def build_sketch(column: str):
        return F.call_function("approx_top_k_accumulate", column, max_items_tracked)

    def estimate_top_k(column: str):
        combined = F.call_function("approx_top_k_combine", column, max_items_tracked)
        return F.call_function("approx_top_k_estimate", combined, top_k)

    bucket = F.spark_partition_id() % shuffle_partitions(sales.sparkSession)
    return (
        sales.select(*IDS, bucket.alias("lane"))
        .groupBy("lane")
        .agg(
            F.count("*").alias("rows"),
            *(build_sketch(d.id).alias(d.name) for d in DIMENSIONS),
        )
        # Group by a constant so that empty input, which has no sketches to merge, yields no rows.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            *(estimate_top_k(name).alias(name) for name in names),
        )
        .unpivot("total_rows", names, "dimension", "members")
        .select(
            "dimension",
            F.inline("members").alias("member_id", "estimated_rows"),
            "total_rows",
        )
        .filter(
            F.isnotnull("member_id")
            & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
        )
    )
